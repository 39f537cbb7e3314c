"""Trip feed quality: validation counts, quarantine, de-duplication and fare
component mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.checks import CHECK_NAMES, first_failed_check, trip_checks
from martflow.functions.trips import TRIP_COLUMNS, parts_sum
from martflow.plans.trip_reports import zone_names
from martflow.session import output_folder
from martflow.sources import sinks, tables

MISMATCH_TOLERANCE = 0.015


def with_zone_flags(spark: SparkSession, root: str, trips: DataFrame) -> DataFrame:
    """Trips with ``_pu_known`` and ``_do_known``: whether each zone id is in the lookup."""
    zones = zone_names(spark, root).select("LocationID")
    pu = zones.select(F.col("LocationID").alias("_pu"))
    do = zones.select(F.col("LocationID").alias("_do"))
    joined = trips.join(pu, trips["PULocationID"] == pu["_pu"], "left").join(
        do, trips["DOLocationID"] == do["_do"], "left"
    )
    return joined.withColumn("_pu_known", F.col("_pu").isNotNull()).withColumn(
        "_do_known", F.col("_do").isNotNull()
    )


def trip_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per check: trips failing it, and trips whose first failed check it is."""
    flagged = with_zone_flags(spark, root, tables.read_table(spark, root, tables.TRIP))
    first = first_failed_check()
    aggregates = []
    for name, cond in trip_checks():
        aggregates.append(F.count_if(cond).alias(f"f_{name}"))
        aggregates.append(F.count_if(first == F.lit(name)).alias(f"ff_{name}"))
    counts = flagged.agg(*aggregates)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("Check"),
                F.col(f"f_{name}").alias("FailCount"),
                F.col(f"ff_{name}").alias("FirstFailCount"),
            )
            for name in CHECK_NAMES
        ]
    )
    return counts.select(F.inline(rows))


def split_trips(spark: SparkSession, root: str, trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean trips, quarantined trips with Reason)."""
    reasoned = with_zone_flags(spark, root, trips).withColumn("Reason", first_failed_check())
    clean = reasoned.where(F.col("Reason").isNull()).select(*TRIP_COLUMNS)
    quarantined = reasoned.where(F.col("Reason").isNotNull()).select(*TRIP_COLUMNS, "Reason")
    return clean, quarantined


def trip_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write clean and quarantined trips; return the quarantine as stored.

    Each table is written by its own scan, so no copy of the whole feed is kept.
    """
    out = (out_root or output_folder(spark, "trip_quarantine")).rstrip("/")
    clean, quarantined = split_trips(spark, root, tables.read_table(spark, root, tables.TRIP))
    sinks.write_parquet(clean, f"{out}/clean")
    sinks.write_parquet(quarantined, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(*TRIP_COLUMNS, "Reason")


def trip_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trip records with Copies, the number of times each was delivered."""
    trips = tables.read_table(spark, root, tables.TRIP)
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("Copies"))


def fare_component_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose total differs from the sum of its components by 1.5 cents or more."""
    trips = tables.read_table(spark, root, tables.TRIP)
    with_parts = trips.select(*TRIP_COLUMNS, parts_sum().alias("PartsSum"))
    with_diff = with_parts.withColumn("Diff", F.col("total_amount") - F.col("PartsSum"))
    return with_diff.where(
        F.col("total_amount").isNotNull() & (F.abs(F.col("Diff")) >= MISMATCH_TOLERANCE)
    )


# Independent DuckDB statements of the same results, over the source tables
# registered as views under their names; used by the tests.
_PARTS_DUCKDB = (
    "coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)"
    " + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)"
    " + coalesce(congestion_surcharge, 0)"
)

_REASONS_DUCKDB = f"""
WITH r AS (
    SELECT t.*, CASE
        WHEN CAST(tpep_pickup_datetime AS DATE) NOT BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
            THEN 'pickup_out_of_span'
        WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
        WHEN trip_distance IS NULL OR total_amount IS NULL THEN 'null_distance_or_total'
        WHEN trip_distance = 0 THEN 'zero_distance'
        WHEN trip_distance > 500 THEN 'excess_distance'
        WHEN total_amount < 0 THEN 'negative_total'
        WHEN abs(total_amount - ({_PARTS_DUCKDB})) >= 0.015 THEN 'total_mismatch'
        WHEN PULocationID NOT IN (SELECT LocationID FROM taxi_zone)
          OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zone) THEN 'unknown_zone'
    END AS Reason
    FROM taxi_trip t
)
"""

TRIP_QUARANTINE_DUCKDB = _REASONS_DUCKDB + "SELECT * FROM r WHERE Reason IS NOT NULL"

TRIP_VALIDATION_REPORT_DUCKDB = _REASONS_DUCKDB + f"""
, t AS (SELECT * FROM taxi_trip),
fails AS (
    SELECT 'pickup_out_of_span' AS c, count(*) FILTER (WHERE CAST(tpep_pickup_datetime AS DATE)
        NOT BETWEEN DATE '2021-01-01' AND DATE '2021-07-31') AS n FROM t
    UNION ALL SELECT 'dropoff_before_pickup',
        count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) FROM t
    UNION ALL SELECT 'null_distance_or_total',
        count(*) FILTER (WHERE trip_distance IS NULL OR total_amount IS NULL) FROM t
    UNION ALL SELECT 'zero_distance', count(*) FILTER (WHERE trip_distance = 0) FROM t
    UNION ALL SELECT 'excess_distance', count(*) FILTER (WHERE trip_distance > 500) FROM t
    UNION ALL SELECT 'negative_total', count(*) FILTER (WHERE total_amount < 0) FROM t
    UNION ALL SELECT 'total_mismatch',
        count(*) FILTER (WHERE abs(total_amount - ({_PARTS_DUCKDB})) >= 0.015) FROM t
    UNION ALL SELECT 'unknown_zone', count(*) FILTER (
        WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zone)
           OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zone)) FROM t
), q AS (SELECT Reason, count(*) AS n FROM r GROUP BY Reason)
SELECT f.c, f.n, coalesce(q.n, 0) FROM fails f LEFT JOIN q ON q.Reason = f.c
"""

TRIP_DEDUP_DUCKDB = "SELECT *, count(*) FROM taxi_trip GROUP BY ALL"

FARE_COMPONENT_MISMATCH_DUCKDB = f"""
SELECT *, {_PARTS_DUCKDB} AS p, total_amount - ({_PARTS_DUCKDB})
FROM taxi_trip
WHERE total_amount IS NOT NULL AND abs(total_amount - ({_PARTS_DUCKDB})) >= 0.015
"""
