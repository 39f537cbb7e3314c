"""Copying stored marts to a database over JDBC.

Connection settings live in a one-object JSON file (keys ``user``,
``password``, ``address``) on any file system Spark reads, such as HDFS.  The
password is passed to the JDBC writer only; it is never logged or returned.
Executors insert their partitions in parallel over their own connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.plans.marts import ACCOUNT, INFO, MART_NAMES, PAYMENTS, read_mart
from martflow.sources import sinks

# The amount each export reports as a check total.
CHECK_COLUMN = {PAYMENTS: "PaymentAmt", ACCOUNT: "TotalAmt", INFO: "TotalAmt"}


def marts_export_jdbc(
    spark: SparkSession,
    marts_root: str,
    settings_path: str,
    url_prefix: str = "jdbc:postgresql://",
    driver: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite one database table per stored mart; report what the database holds.

    Returns TableName, RowCount and AmountTotal, read back from the database.
    """
    settings = sinks.read_connection_settings(spark, settings_path)
    url = sinks.jdbc_url(settings["address"], url_prefix)
    user, password = settings["user"], settings["password"]
    rows = []
    for name in MART_NAMES:
        table = f"{schema}.{name}" if schema else name
        mart = read_mart(spark, name, f"{marts_root.rstrip('/')}/{name}")
        sinks.write_jdbc(mart, url, table, user, password, driver)
        check = CHECK_COLUMN[name]
        stored = sinks.read_jdbc(
            spark, url, f"SELECT COUNT(*) AS n, SUM({check}) AS total FROM {table}", user, password, driver
        ).first()
        rows.append((name, int(stored[0]), stored[1]))
    return spark.createDataFrame(rows, "TableName string, RowCount bigint, AmountTotal decimal(28,2)").select(
        "TableName", "RowCount", F.col("AmountTotal").cast("decimal(28,2)")
    )
