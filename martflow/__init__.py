"""martflow: bank-ledger marts and taxi-trip analytics as Spark DataFrame jobs.

The package is organised by role:

- ``sources``: table readers, delivered-file parsers and sinks (Parquet, JDBC).
- ``functions``: column expressions shared by several jobs (money rounding,
  UTC calendar fields, LIKE masks, trip measures, data-quality checks).
- ``operators``: DataFrame-in, DataFrame-out building blocks (rate as-of
  conversion, ledger legs, mask matching, exact distributed quantiles, top-k,
  graph iterations).
- ``plans``: the jobs a user runs; each takes ``(spark, root)`` where ``root``
  is a folder of Parquet tables, plus optional parameters.
- ``streaming``: Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"
