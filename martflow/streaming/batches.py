"""Idempotent micro-batch writes and partition rebuilds shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All committed micro-batch rows under ``root`` (with a ``batch`` column)."""
    return spark.read.parquet(root)


def rebuild_partitions(
    spark: SparkSession,
    contributions_root: str,
    column: str,
    values: list,
    build: Callable[[DataFrame], DataFrame],
    target: str,
    target_column: str,
) -> None:
    """Recompute the ``target`` partitions for ``values`` of ``column`` from every
    contribution so far, replacing only those partitions."""
    if not values:
        return
    contributions = read_batches(spark, contributions_root).where(F.col(column).isin(values))
    rebuilt = build(contributions)
    (
        rebuilt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(target_column)
        .parquet(target)
    )


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a date column in one micro-batch (a handful of dates)."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, and surface failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
