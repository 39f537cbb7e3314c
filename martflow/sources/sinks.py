"""Writing tables: Parquet in three layouts, and JDBC."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Layouts of a stored mart.
PARTITIONED = "partitioned"  # partitioned by a column, files as the tasks produce them
SINGLE = "single"  # one Parquet file, unpartitioned
PER_DATE = "per_date"  # partitioned by a column, exactly one file per value
LAYOUTS = (PARTITIONED, SINGLE, PER_DATE)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    layout: str = PARTITIONED,
    sort_by: list[str] | None = None,
) -> None:
    """Overwrite the table at ``path``.

    ``partitioned`` writes each task's rows into its partition folders and is
    the layout for large tables.  ``per_date`` first hash-partitions on the
    partition column so each value is written by one task, hence one file.
    ``single`` funnels the table through one task, since one file has one
    writer; it suits small extracts only.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    if layout == SINGLE:
        df = df.repartition(1)
        partition_by = None
    elif layout == PER_DATE:
        if partition_by is None:
            raise ValueError("the per_date layout needs a partition column")
        df = df.repartition(partition_by)
    order = ([partition_by] if partition_by else []) + list(sort_by or [])
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table, with a declared schema when given (partition columns
    keep their declared types instead of inferred ones)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_connection_settings(spark: SparkSession, path: str) -> dict[str, str]:
    """Connection settings from a one-object JSON file on any Hadoop file system.

    Keys: ``user``, ``password``, ``address`` (``local_address`` is accepted as
    the older name).  The file is read by Spark so HDFS and object stores work.
    """
    text = spark.read.text(path, wholetext=True).first()
    if text is None:
        raise ValueError(f"empty connection settings file {path}")
    settings = json.loads(text[0])
    if "address" not in settings and "local_address" in settings:
        settings["address"] = settings["local_address"]
    missing = [k for k in ("user", "password", "address") if not settings.get(k)]
    if missing:
        raise ValueError(f"connection settings lack {missing}")
    return {k: str(v) for k, v in settings.items()}


def jdbc_url(address: str, prefix: str = "jdbc:postgresql://") -> str:
    """A JDBC URL from an address; an address that already is a URL is kept."""
    return address if address.startswith("jdbc:") else prefix + address


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    user: str,
    password: str,
    driver: str | None = None,
    column_types: str | None = None,
) -> None:
    """Overwrite a database table with the rows of ``df``; executors insert in
    parallel over their own connections."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("user", user)
        .option("password", password)
    )
    if driver:
        writer = writer.option("driver", driver)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def read_jdbc(
    spark: SparkSession, url: str, query: str, user: str, password: str, driver: str | None = None
) -> DataFrame:
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("user", user)
        .option("password", password)
    )
    if driver:
        reader = reader.option("driver", driver)
    return reader.load()
