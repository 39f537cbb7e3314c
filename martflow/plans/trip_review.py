"""Fleet load over time, and trips priced far above what their route usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.calendar import utc_date
from martflow.functions.trips import KM_PER_MILE, TRIP_COLUMNS, in_span, price_per_km, trips_in_span
from martflow.operators.quantiles import exact_quantiles
from martflow.sources import tables

HOUR_MICROS = 3_600_000_000
ROUTE = ["PULocationID", "DOLocationID"]


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Per clock hour, the most trips under way at one moment, the first such moment, and their driving time.

    Trips last from pickup to drop-off, at most 24 hours; repeated records are
    one trip.  Each is cut at the full hours.  Starts and ends are summed by
    moment before an hour's moments are walked in order, so the window holds
    one row per distinct moment and not one per trip.
    """
    trips = trips_in_span(tables.read_table(spark, root, tables.TRIP))
    pickup, dropoff = F.unix_micros("tpep_pickup_datetime"), F.unix_micros("tpep_dropoff_datetime")
    spans = (
        trips.where((dropoff > pickup) & (dropoff - pickup <= 24 * HOUR_MICROS))
        .select(*TRIP_COLUMNS)
        .distinct()
        .select(pickup.alias("Pickup"), dropoff.alias("Dropoff"))
    )
    hour = F.lit(HOUR_MICROS)
    last = F.col("Dropoff") - 1
    hours = F.sequence(F.col("Pickup") - F.pmod("Pickup", hour), last - F.pmod(last, hour), hour)
    pieces = (
        spans.select("Pickup", "Dropoff", F.explode(hours).alias("Hour"))
        .where(in_span(utc_date(F.timestamp_micros("Hour"))))
        .select("Hour", F.greatest("Pickup", "Hour").alias("From"), F.least("Dropoff", F.col("Hour") + hour).alias("To"))
    )
    changes = F.array(
        F.struct(F.col("From").alias("Moment"), F.lit(1).alias("Change"), (F.col("To") - F.col("From")).alias("Micros")),
        F.struct(F.col("To").alias("Moment"), F.lit(-1).alias("Change"), F.lit(0).cast("long").alias("Micros")),
    )
    moments = (
        pieces.select("Hour", F.inline(changes))
        .groupBy("Hour", "Moment")
        .agg(F.sum("Change").alias("Change"), F.sum("Micros").alias("Micros"))
    )
    so_far = Window.partitionBy("Hour").orderBy("Moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("UnderWay", (-F.col("Moment")).alias("Earliest")))
    return (
        moments.withColumn("UnderWay", F.sum("Change").over(so_far))
        .groupBy("Hour")
        .agg(peak.alias("Peak"), F.sum("Micros").alias("Micros"))
        .select(
            F.timestamp_micros("Hour").alias("HourStart"),
            F.col("Peak.UnderWay").alias("PeakTrips"),
            F.timestamp_micros(-F.col("Peak.Earliest")).alias("PeakAt"),
            (F.col("Micros") / F.lit(float(HOUR_MICROS))).alias("TripHours"),
        )
    )


def overpriced_trips(spark: SparkSession, root: str, factor: float = 3.0, min_trips: int = 20) -> DataFrame:
    """Trips whose price per kilometre exceeds ``factor`` times the median between the same two zones.

    Routes with fewer than ``min_trips`` priced trips are too rare to have a
    usual price.  ``Excess`` is what the trip cost beyond it.
    """
    trips = trips_in_span(tables.read_table(spark, root, tables.TRIP)).select(
        *TRIP_COLUMNS, price_per_km(F.col("total_amount"), F.col("trip_distance")).alias("AmountPerKm")
    )
    known = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    routes = exact_quantiles(known, ROUTE, "AmountPerKm", [0.5], ["RouteMedian"]).where(
        (F.col("N") >= min_trips) & (F.col("RouteMedian") > 0)
    )
    usual = F.col("RouteMedian") * F.col("trip_distance") * F.lit(KM_PER_MILE)
    return (
        known.join(routes, ROUTE)
        .where(F.col("AmountPerKm") > factor * F.col("RouteMedian"))
        .select(
            *TRIP_COLUMNS,
            "AmountPerKm",
            F.col("N").alias("RouteTrips"),
            "RouteMedian",
            (F.col("total_amount") - usual).alias("Excess"),
        )
    )


# Independent DuckDB statements of the same results, over the source tables
# registered as views under their names; used by the tests.
TRIPS_UNDER_WAY_DUCKDB = """
WITH trip AS (
    SELECT DISTINCT * FROM taxi_trip
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
      AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR
), piece AS (
    SELECT h, greatest(tpep_pickup_datetime, h) AS a, least(tpep_dropoff_datetime, h + INTERVAL 1 HOUR) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime,
                                           INTERVAL 1 HOUR)) AS h FROM trip)
    WHERE h < tpep_dropoff_datetime AND CAST(h AS DATE) <= DATE '2021-07-31'
), busy AS (
    SELECT m.h, m.a, count(*) AS n
    FROM (SELECT DISTINCT h, a FROM piece) m JOIN piece p ON p.h = m.h AND p.a <= m.a AND p.b > m.a
    GROUP BY m.h, m.a
), hours AS (
    SELECT h, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS total FROM piece GROUP BY h
)
SELECT h, max(n), arg_max(a, (n, -epoch_us(a))), any_value(total) FROM busy JOIN hours USING (h) GROUP BY h
"""

OVERPRICED_TRIPS_DUCKDB = """
WITH trip AS (
    SELECT *, total_amount / nullif(trip_distance * 1.6093::DOUBLE, 0) AS per_km FROM taxi_trip
    WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
), route AS (
    SELECT PULocationID, DOLocationID, count(per_km) AS n, quantile_disc(per_km, 0.5) AS median
    FROM trip GROUP BY ALL
)
SELECT trip.*, n, median, total_amount - median * trip_distance * 1.6093::DOUBLE
FROM trip JOIN route USING (PULocationID, DOLocationID)
WHERE n >= 20 AND median > 0 AND per_km > 3 * median
"""
