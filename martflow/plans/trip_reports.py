"""Trip activity reports: per zone, month, hour, vendor, rate code and borough.

All reports cover pickups of the reporting span (January to July 2021, UTC),
repeated rows counted.  Each is one aggregation with partial (map-side) sums,
so a hot zone such as the airport reaches its final task as one partial row
per upstream task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.calendar import iso_day_of_week, month_start, utc_date, utc_hour
from martflow.functions.trips import TRIP_COLUMNS, trips_in_span
from martflow.operators.joins import bounded_broadcast
from martflow.operators.quantiles import exact_quantiles
from martflow.operators.topk import top_k_per_group
from martflow.sources import tables


def _span_trips(spark: SparkSession, root: str) -> DataFrame:
    return trips_in_span(tables.read_table(spark, root, tables.TRIP))


def _month() -> F.Column:
    return month_start(utc_date(F.col("tpep_pickup_datetime")))


def zone_names(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup, broadcast after a size check (265 zones)."""
    return bounded_broadcast(tables.read_table(spark, root, tables.ZONE))


def monthly_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per month and pickup zone: trips, passengers, revenue and mean distance."""
    trips = _span_trips(spark, root)
    return trips.groupBy(_month().alias("Month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("Trips"),
        F.sum("passenger_count").cast("long").alias("Passengers"),
        F.sum("total_amount").alias("Revenue"),
        F.avg("trip_distance").alias("AvgDistance"),
    )


def hourly_pickup_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone, ISO day of week and UTC hour: trips and distinct active dates."""
    trips = _span_trips(spark, root)
    pickup = F.col("tpep_pickup_datetime")
    per_date = trips.groupBy(
        "PULocationID",
        iso_day_of_week(utc_date(pickup)).alias("DayOfWeek"),
        utc_hour(pickup).alias("Hour"),
        utc_date(pickup).alias("_date"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_date.groupBy("PULocationID", "DayOfWeek", "Hour").agg(
        F.sum("_n").alias("Trips"), F.count(F.lit(1)).alias("ActiveDays")
    )


def od_pair_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per pickup zone, the ``k`` most frequent drop-off zones with their share."""
    pairs = _span_trips(spark, root).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("Trips")
    )
    shares = pairs.withColumn(
        "Share", F.col("Trips") / F.sum("Trips").over(Window.partitionBy("PULocationID"))
    )
    ranked = top_k_per_group(
        shares, ["PULocationID"], [F.col("Trips").desc(), F.col("DOLocationID").asc()], k
    )
    return ranked.select("PULocationID", "Rank", "DOLocationID", "Trips", "Share")


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs (unknown zones as NULL)."""
    zones = zone_names(spark, root)
    pu = zones.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("PUBorough"))
    do = zones.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("DOBorough"))
    trips = _span_trips(spark, root)
    joined = trips.join(pu, trips["PULocationID"] == pu["_pu"], "left").join(
        do, trips["DOLocationID"] == do["_do"], "left"
    )
    return joined.groupBy("PUBorough", "DOBorough").agg(
        F.count(F.lit(1)).alias("Trips"), F.sum("total_amount").alias("Revenue")
    )


def tip_share_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Per payment type: trips, tip and fare totals, and tips over fares."""
    totals = _span_trips(spark, root).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("Trips"),
        F.sum("tip_amount").alias("TipTotal"),
        F.sum("fare_amount").alias("FareTotal"),
    )
    return totals.withColumn("TipShare", F.try_divide(F.col("TipTotal"), F.col("FareTotal")))


def trip_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup hour: trips with a positive distance and duration, and their exact median speed."""
    trips = _span_trips(spark, root).where(
        (F.col("trip_distance") > 0) & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    )
    hours = (F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")) / F.lit(
        3_600_000_000.0
    )
    speeds = trips.select(
        utc_hour(F.col("tpep_pickup_datetime")).alias("Hour"),
        (F.col("trip_distance") / hours).alias("Speed"),
    )
    medians = exact_quantiles(speeds, ["Hour"], "Speed", [0.5], ["MedianMph"])
    return medians.select("Hour", F.col("N").alias("Trips"), "MedianMph")


def rate_code_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and rate code: trips and mean fare."""
    return _span_trips(spark, root).groupBy(_month().alias("Month"), "RatecodeID").agg(
        F.count(F.lit(1)).alias("Trips"), F.avg("fare_amount").alias("AvgFare")
    )


def vendor_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per month and vendor: trips, revenue and refunds (negative totals)."""
    return _span_trips(spark, root).groupBy(_month().alias("Month"), "VendorID").agg(
        F.count(F.lit(1)).alias("Trips"),
        F.sum("total_amount").alias("Revenue"),
        F.count_if(F.col("total_amount") < 0).alias("Refunds"),
    )


def trip_zone_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every trip of the span with pickup and drop-off borough and zone names."""
    zones = zone_names(spark, root)
    pu = zones.select(
        F.col("LocationID").alias("_pu"), F.col("Borough").alias("PUBorough"), F.col("Zone").alias("PUZone")
    )
    do = zones.select(
        F.col("LocationID").alias("_do"), F.col("Borough").alias("DOBorough"), F.col("Zone").alias("DOZone")
    )
    trips = _span_trips(spark, root)
    joined = trips.join(pu, trips["PULocationID"] == pu["_pu"], "left").join(
        do, trips["DOLocationID"] == do["_do"], "left"
    )
    return joined.select(*TRIP_COLUMNS, "PUBorough", "PUZone", "DOBorough", "DOZone")


# Independent DuckDB statements of the same results (default parameters), over
# the source tables registered as views under their names; used by the tests.
_SPAN_DUCKDB = """
WITH t AS (
    SELECT *, CAST(tpep_pickup_datetime AS DATE) AS d,
           CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS m
    FROM taxi_trip
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
)
"""

MONTHLY_ZONE_STATS_DUCKDB = _SPAN_DUCKDB + """
SELECT m, PULocationID, count(*), CAST(sum(passenger_count) AS BIGINT), sum(total_amount),
       avg(trip_distance)
FROM t GROUP BY m, PULocationID
"""

HOURLY_PICKUP_DEMAND_DUCKDB = _SPAN_DUCKDB + """
SELECT PULocationID, CAST(isodow(d) AS INTEGER), CAST(hour(tpep_pickup_datetime) AS INTEGER),
       count(*), count(DISTINCT d)
FROM t GROUP BY 1, 2, 3
"""

OD_PAIR_TOP_K_DUCKDB = _SPAN_DUCKDB + """
, pairs AS (SELECT PULocationID, DOLocationID, count(*) AS n FROM t GROUP BY 1, 2)
SELECT PULocationID, CAST(r AS INTEGER), DOLocationID, n, s FROM (
    SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, DOLocationID) AS r,
           n / sum(n) OVER (PARTITION BY PULocationID) AS s
    FROM pairs
) WHERE r <= 5
"""

BOROUGH_FLOW_MATRIX_DUCKDB = _SPAN_DUCKDB + """
SELECT a.Borough, b.Borough, count(*), sum(t.total_amount)
FROM t LEFT JOIN taxi_zone a ON a.LocationID = t.PULocationID
       LEFT JOIN taxi_zone b ON b.LocationID = t.DOLocationID
GROUP BY 1, 2
"""

TIP_SHARE_BY_PAYMENT_TYPE_DUCKDB = _SPAN_DUCKDB + """
SELECT payment_type, count(*), sum(tip_amount), sum(fare_amount),
       sum(tip_amount) / NULLIF(sum(fare_amount), 0)
FROM t GROUP BY payment_type
"""

TRIP_SPEED_BY_HOUR_DUCKDB = _SPAN_DUCKDB + """
, s AS (
    SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h,
           trip_distance / ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))
                            / 3600000000.0) AS v
    FROM t WHERE trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
), r AS (
    SELECT h, v, row_number() OVER (PARTITION BY h ORDER BY v) AS rn, count(*) OVER (PARTITION BY h) AS n
    FROM s
)
SELECT h, any_value(n), max(v) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) FROM r GROUP BY h
"""

RATE_CODE_MONTHLY_DUCKDB = _SPAN_DUCKDB + """
SELECT m, RatecodeID, count(*), avg(fare_amount) FROM t GROUP BY 1, 2
"""

VENDOR_MONTHLY_REVENUE_DUCKDB = _SPAN_DUCKDB + """
SELECT m, VendorID, count(*), sum(total_amount), count(*) FILTER (WHERE total_amount < 0)
FROM t GROUP BY 1, 2
"""

TRIP_ZONE_ENRICH_DUCKDB = _SPAN_DUCKDB + """
SELECT t.* EXCLUDE (d, m), a.Borough, a.Zone, b.Borough, b.Zone
FROM t LEFT JOIN taxi_zone a ON a.LocationID = t.PULocationID
       LEFT JOIN taxi_zone b ON b.LocationID = t.DOLocationID
"""
