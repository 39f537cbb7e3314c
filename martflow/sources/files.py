"""Readers for delivered delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The declared schema of delivered trip files, bound by position.
TRIP_FILE_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)


def read_delimited_inferred(
    spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8"
) -> DataFrame:
    """Files with a header line, column types inferred by the reader.

    Inference reads the data an extra time; declare a schema
    (:func:`read_delimited_typed`) for large or recurring loads.
    """
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True, encoding=encoding)


def read_delimited_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    encoding: str = "UTF-8",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    time_zone: str = "UTC",
) -> DataFrame:
    """Files with a header line, fields bound by position to a declared schema.

    Malformed fields become NULL (permissive mode) and the rest of the line is
    kept; blank lines are skipped.  Timestamps are wall-clock times in
    ``time_zone`` (UTC by default), whatever the session's zone.
    """
    return spark.read.option("timeZone", time_zone).csv(
        path,
        sep=sep,
        header=True,
        schema=schema,
        mode="PERMISSIVE",
        encoding=encoding,
        timestampFormat=timestamp_format,
        recursiveFileLookup=True,
    )


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered trip CSV files with the declared 18-column schema."""
    return read_delimited_typed(spark, path, TRIP_FILE_SCHEMA, sep=",")
