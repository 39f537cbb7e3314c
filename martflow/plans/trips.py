"""Trip price trimming and the most popular drop-off zones.

Price per kilometre is ``total_amount / (trip_distance * 1.6093)`` (distances
are in miles); it is NULL for a zero or missing distance or a missing total.
Trips in the cheapest or dearest tenth are trimmed, with bounds taken over all
trips, per drop-off zone, or per zone and month, and the zones with the most
remaining trips are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.calendar import month_start, utc_date
from martflow.functions.trips import TRIP_COLUMNS, price_per_km, trips_in_span
from martflow.operators.joins import bounded_broadcast
from martflow.operators.quantiles import exact_quantiles
from martflow.operators.topk import top_k_per_group
from martflow.sources import tables

LOWER_Q = 0.1
UPPER_Q = 0.9
TOP_K = 10
# Rank error of the approximate bounds: 1% (accuracy 100).
APPROX_ACCURACY = 100


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.TRIP)


def priced_trips(trips: DataFrame) -> DataFrame:
    """Trips of the reporting span with PricePerKm; only the columns the ranking needs."""
    return trips_in_span(trips).select(
        "DOLocationID",
        "tpep_pickup_datetime",
        price_per_km(F.col("total_amount"), F.col("trip_distance")).alias("PricePerKm"),
    )


def price_per_km_all(spark: SparkSession, root: str) -> DataFrame:
    """Every trip, unchanged, plus AmountPerKm."""
    trips = _trips(spark, root)
    return trips.select(
        *TRIP_COLUMNS,
        price_per_km(F.col("total_amount"), F.col("trip_distance")).alias("AmountPerKm"),
    )


def global_bounds(priced: DataFrame, lower: float = LOWER_Q, upper: float = UPPER_Q) -> DataFrame:
    """One row: N, Lo, Hi over all priced trips (exact)."""
    return exact_quantiles(priced, [], "PricePerKm", [lower, upper], ["Lo", "Hi"])


def group_bounds(
    priced: DataFrame, group_cols: Sequence[str], lower: float = LOWER_Q, upper: float = UPPER_Q
) -> DataFrame:
    """Per group: N, Lo, Hi (exact)."""
    return exact_quantiles(priced, group_cols, "PricePerKm", [lower, upper], ["Lo", "Hi"])


def global_quantile_bounds(
    spark: SparkSession, root: str, lower: float = LOWER_Q, upper: float = UPPER_Q
) -> DataFrame:
    """N, Lo, Hi of price per km over all trips of the span."""
    return global_bounds(priced_trips(_trips(spark, root)), lower, upper).select("N", "Lo", "Hi")


def destination_quantile_bounds(
    spark: SparkSession, root: str, lower: float = LOWER_Q, upper: float = UPPER_Q
) -> DataFrame:
    """Per drop-off zone: N, Lo, Hi of price per km."""
    priced = priced_trips(_trips(spark, root)).where(F.col("DOLocationID").isNotNull())
    return group_bounds(priced, ["DOLocationID"], lower, upper).select("DOLocationID", "N", "Lo", "Hi")


def _trimmed_counts(priced: DataFrame, bounds: DataFrame, bound_keys: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: TripCount and AvgAmountPerKm of trips strictly inside their bounds."""
    limits = bounded_broadcast(bounds.select(*bound_keys, "Lo", "Hi"))
    kept = priced.join(limits, list(bound_keys)).where(
        (F.col("PricePerKm") > F.col("Lo")) & (F.col("PricePerKm") < F.col("Hi"))
    )
    return kept.where(F.col("DOLocationID").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("TripCount"),
        F.round(F.avg("PricePerKm"), 2).alias("AvgAmountPerKm"),
    )


def _top(counts: DataFrame, k: int) -> DataFrame:
    return counts.orderBy(F.col("TripCount").desc(), F.col("DOLocationID").asc()).limit(k)


def top_destinations_global(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` drop-off zones after trimming on bounds over all trips."""
    priced = priced_trips(_trips(spark, root)).withColumn("_all", F.lit(0))
    bounds = global_bounds(priced).withColumn("_all", F.lit(0))
    counts = _trimmed_counts(priced, bounds, ["_all"], ["DOLocationID"])
    return _top(counts, k).select("DOLocationID", "TripCount", "AvgAmountPerKm")


def top_destinations_per_group(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` drop-off zones after trimming each zone on its own bounds."""
    priced = priced_trips(_trips(spark, root)).where(F.col("DOLocationID").isNotNull())
    bounds = group_bounds(priced, ["DOLocationID"])
    counts = _trimmed_counts(priced, bounds, ["DOLocationID"], ["DOLocationID"])
    return _top(counts, k).select("DOLocationID", "TripCount", "AvgAmountPerKm")


def top_destinations_approx(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """As :func:`top_destinations_global`, with bounds from a 1%-rank-error sketch."""
    priced = priced_trips(_trips(spark, root)).withColumn("_all", F.lit(0))
    sketch = priced.agg(
        F.percentile_approx("PricePerKm", [LOWER_Q, UPPER_Q], APPROX_ACCURACY).alias("b")
    ).select(F.lit(0).alias("_all"), F.col("b")[0].alias("Lo"), F.col("b")[1].alias("Hi"))
    counts = _trimmed_counts(priced, sketch, ["_all"], ["DOLocationID"])
    return _top(counts, k).select("DOLocationID", "TripCount", "AvgAmountPerKm")


def monthly_top_destinations(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Per pickup month, the top ``k`` zones after per-zone, per-month trimming."""
    priced = (
        priced_trips(_trips(spark, root))
        .where(F.col("DOLocationID").isNotNull())
        .withColumn("Month", month_start(utc_date(F.col("tpep_pickup_datetime"))))
    )
    bounds = group_bounds(priced, ["Month", "DOLocationID"])
    counts = _trimmed_counts(priced, bounds, ["Month", "DOLocationID"], ["Month", "DOLocationID"])
    ranked = top_k_per_group(
        counts, ["Month"], [F.col("TripCount").desc(), F.col("DOLocationID").asc()], k
    )
    return ranked.select("Month", "Rank", "DOLocationID", "TripCount", "AvgAmountPerKm")


# Independent DuckDB statements of the same results (default parameters), over
# the source tables registered as views under their names; used by the tests.
# Quantiles are picked by row number at rank ceil(q·n).
_PRICED_DUCKDB = """
WITH priced AS (
    SELECT DOLocationID, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS Month,
           total_amount / NULLIF(trip_distance * 1.6093, 0) AS ppk
    FROM taxi_trip
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
)
"""


def _bounds_duckdb(keys: str) -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
, ranked AS (
    SELECT *, row_number() OVER ({part} ORDER BY ppk) AS rn, count(*) OVER ({part}) AS n
    FROM priced WHERE ppk IS NOT NULL
), bounds AS (
    SELECT {sel} any_value(n) AS N,
           max(ppk) FILTER (WHERE rn = greatest(1, ceil(0.1 * n))) AS Lo,
           max(ppk) FILTER (WHERE rn = greatest(1, ceil(0.9 * n))) AS Hi
    FROM ranked {group}
)
"""


GLOBAL_QUANTILE_BOUNDS_DUCKDB = (
    _PRICED_DUCKDB
    + _bounds_duckdb("")
    + "SELECT coalesce(N, 0), Lo, Hi FROM (SELECT 1 AS one) LEFT JOIN bounds ON true"
)

DESTINATION_QUANTILE_BOUNDS_DUCKDB = (
    _PRICED_DUCKDB
    + _bounds_duckdb("DOLocationID")
    + "SELECT DOLocationID, N, Lo, Hi FROM bounds WHERE DOLocationID IS NOT NULL"
)

TOP_DESTINATIONS_GLOBAL_DUCKDB = (
    _PRICED_DUCKDB
    + _bounds_duckdb("")
    + """
SELECT p.DOLocationID, count(*) AS c, round(avg(p.ppk), 2)
FROM priced p, bounds b
WHERE p.ppk > b.Lo AND p.ppk < b.Hi AND p.DOLocationID IS NOT NULL
GROUP BY p.DOLocationID ORDER BY c DESC, p.DOLocationID LIMIT 10
"""
)

TOP_DESTINATIONS_PER_GROUP_DUCKDB = (
    _PRICED_DUCKDB
    + _bounds_duckdb("DOLocationID")
    + """
SELECT p.DOLocationID, count(*) AS c, round(avg(p.ppk), 2)
FROM priced p JOIN bounds b ON b.DOLocationID = p.DOLocationID
WHERE p.ppk > b.Lo AND p.ppk < b.Hi
GROUP BY p.DOLocationID ORDER BY c DESC, p.DOLocationID LIMIT 10
"""
)

MONTHLY_TOP_DESTINATIONS_DUCKDB = (
    _PRICED_DUCKDB
    + _bounds_duckdb("Month, DOLocationID")
    + """
, counts AS (
    SELECT p.Month, p.DOLocationID, count(*) AS c, round(avg(p.ppk), 2) AS a
    FROM priced p JOIN bounds b ON b.DOLocationID = p.DOLocationID AND b.Month = p.Month
    WHERE p.ppk > b.Lo AND p.ppk < b.Hi
    GROUP BY p.Month, p.DOLocationID
)
SELECT Month, CAST(r AS INTEGER), DOLocationID, c, a FROM (
    SELECT *, row_number() OVER (PARTITION BY Month ORDER BY c DESC, DOLocationID) AS r FROM counts
) WHERE r <= 10
"""
)

PRICE_PER_KM_DUCKDB = """
SELECT *, total_amount / NULLIF(trip_distance * 1.6093, 0) FROM taxi_trip
"""
