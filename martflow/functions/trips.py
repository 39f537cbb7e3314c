"""Trip measures and the trip feed's reporting span."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.calendar import utc_date

KM_PER_MILE = 1.6093

# The months the trip feed covers: pickups from January to July 2021 (UTC).
SPAN_START = dt.date(2021, 1, 1)
SPAN_END = dt.date(2021, 7, 31)

# The 18 columns of a trip record, in file order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Amount columns that make up total_amount, in the order they are added.
FARE_PARTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
]


def price_per_km(total: Column, miles: Column) -> Column:
    """Price per kilometre; NULL for zero or missing distance or missing total."""
    return F.try_divide(total, miles * F.lit(KM_PER_MILE))


def pickup_date(df: DataFrame) -> Column:
    return utc_date(df["tpep_pickup_datetime"])


def in_span(date: Column, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> Column:
    return date.between(F.lit(start), F.lit(end))


def trips_in_span(trips: DataFrame) -> DataFrame:
    """Trips picked up in the reporting span, repeated rows kept."""
    return trips.where(in_span(utc_date(F.col("tpep_pickup_datetime"))))


def parts_sum() -> Column:
    """Sum of the fare components, NULL parts taken as 0, added left to right."""
    total = None
    for name in FARE_PARTS:
        part = F.coalesce(F.col(name), F.lit(0.0))
        total = part if total is None else total + part
    return total


def duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Minutes from pickup to drop-off, negative when drop-off precedes pickup."""
    return (F.unix_micros(dropoff) - F.unix_micros(pickup)) / F.lit(60_000_000.0)
