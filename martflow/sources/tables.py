"""Reading the source tables.

Every source table is a Parquet dataset named ``<root>/<name>.parquet``.  Reads
are lazy; Catalyst pushes each job's filters and column selection into the
scan, so a job that uses three of eighteen trip columns reads three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Bank tables
CLIENT = "bank_client"
ACCOUNT = "bank_account"
OPERATION = "ledger_operation"
RATE = "currency_rate"
PARAMS = "calc_params"
MASK_FILE_LINES = "mask_file_lines"
OPERATION_CSV_LINES = "operation_csv_lines"

# Trip tables
TRIP = "taxi_trip"
ZONE = "taxi_zone"
TRIP_CSV_LINES = "trip_csv_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one source table."""
    return spark.read.parquet(table_path(root, name))
