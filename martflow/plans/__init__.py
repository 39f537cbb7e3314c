"""The jobs a user runs.  Each job function takes ``(spark, root)``, where
``root`` is a folder of Parquet source tables, plus optional parameters, and
returns a DataFrame."""
