"""Approximate statistics with stated error bounds.

Quantiles come from Spark's mergeable quantile sketch (``percentile_approx``),
whose rank error is at most n/accuracy; distinct counts from HyperLogLog++
(``approx_count_distinct``).  Both aggregate partially per task, so no group
is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.trips import duration_minutes, trips_in_span
from martflow.sources import tables

# Sketch accuracy for quantiles reported with 1% rank tolerance: 0.1% error.
APPROX_QUANTILE_ACCURACY = 1_000
HEAVY_SHARE = 0.01


def _span_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips_in_span(tables.read_table(spark, root, tables.TRIP))


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per currency: posting count and approximate 50th, 90th and 99th percentile amounts."""
    ops = tables.read_table(spark, root, tables.OPERATION).where(F.col("Currency").isNotNull())
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], APPROX_QUANTILE_ACCURACY)
    return ops.groupBy("Currency").agg(F.count(F.lit(1)).alias("N"), q.alias("_q")).select(
        "Currency",
        "N",
        F.col("_q")[0].cast("decimal(18,2)").alias("P50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("P90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("P99"),
    )


def trip_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per drop-off zone: trips and approximate quartiles of duration in minutes."""
    trips = _span_trips(spark, root).select(
        "DOLocationID",
        duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")).alias("d"),
    )
    q = F.percentile_approx("d", [0.25, 0.5, 0.75], APPROX_QUANTILE_ACCURACY)
    return trips.groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("N"), q.alias("_q")).select(
        "DOLocationID",
        "N",
        F.col("_q")[0].alias("Q1"),
        F.col("_q")[1].alias("Q2"),
        F.col("_q")[2].alias("Q3"),
    )


def heavy_destinations_approx(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Drop-off zones receiving at least ``share`` of all trips, with their trip counts.

    Counts are exact (a hash aggregation over the zone, partial per task), so
    the reported error is zero; the total is a scalar subquery evaluated once.
    """
    trips = _span_trips(spark, root)
    total = trips.select(F.count(F.lit(1))).scalar()
    counts = trips.groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("EstTrips"))
    return counts.where(F.col("EstTrips") >= F.lit(share) * total)


def distinct_counterparties_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per account on either side of a posting: its number of distinct counterparties.

    Repeated pairs are removed first, partly in each task, and the rest are
    counted, so small numbers are exact and a hub account with millions of
    payers never gathers them in one place.
    """
    ops = tables.read_table(spark, root, tables.OPERATION)
    pairs = ops.select("AccountDB", "AccountCR").distinct()
    sides = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("AccountDB").alias("AccountId"), F.col("AccountCR").alias("Other")),
                F.struct(F.col("AccountCR").alias("AccountId"), F.col("AccountDB").alias("Other")),
            )
        )
    )
    return sides.distinct().groupBy("AccountId").agg(F.count("Other").alias("EstCounterparties"))


# Independent DuckDB statements of the same results, over the source tables
# registered as views under their names; used by the tests.
_SPAN_DUCKDB = """
WITH t AS (
    SELECT * FROM taxi_trip
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
)
"""

HEAVY_DESTINATIONS_APPROX_DUCKDB = _SPAN_DUCKDB + """
SELECT DOLocationID, count(*) FROM t GROUP BY DOLocationID
HAVING count(*) >= 0.01 * (SELECT count(*) FROM t)
"""
