"""Hourly pickup counts and revenue per zone from the trip feed read as a stream.

Each micro-batch counts its trips per pickup zone and one-hour tumbling
window (aligned to whole UTC hours) and stores those partial counts by batch
id; the totals of the days it touched are re-summed from all partials.  No
watermark is used, so a trip arriving out of order is never dropped, and the
state lives in the shared folder rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.functions.calendar import utc_date, utc_hour_start
from martflow.functions.trips import trips_in_span
from martflow.session import ddl_names as _names
from martflow.session import path_exists
from martflow.streaming.batches import rebuild_partitions, run_available, touched_values, write_batch

HOURLY_SCHEMA = "PULocationID int, WindowStart timestamp, Trips bigint, Revenue double"


def stream_hourly_pickups(
    spark: SparkSession, landing: str, state_root: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Run the hourly counts over the trip files in ``landing``; return the totals.

    Columns: PULocationID, WindowStart, Trips, Revenue (NULL totals ignored).
    """
    root = state_root.rstrip("/")
    partials, totals = f"{root}/partials", f"{root}/totals"

    def build(parts: DataFrame) -> DataFrame:
        return parts.groupBy("PULocationID", "WindowStart", "Day").agg(
            F.sum("Trips").alias("Trips"), F.sum("Revenue").alias("Revenue")
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        hourly = (
            trips_in_span(batch)
            .withColumn("WindowStart", utc_hour_start(F.col("tpep_pickup_datetime")))
            .groupBy("PULocationID", "WindowStart")
            .agg(F.count(F.lit(1)).alias("Trips"), F.sum("total_amount").alias("Revenue"))
            .withColumn("Day", utc_date(F.col("WindowStart")))
            .persist()
        )
        try:
            write_batch(hourly, partials, batch_id, partition_by="Day")
            days = touched_values(hourly, "Day")
            rebuild_partitions(spark, partials, "Day", days, build, totals, "Day")
        finally:
            hourly.unpersist()

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    if not path_exists(spark, totals):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.parquet(totals).select(*_names(HOURLY_SCHEMA))
