"""Learned models: metered-fare regression and payment-purpose classification.

Both are Spark ML pipelines, so feature extraction and training run as
distributed jobs over the whole training split; fitted models are saved to
the given folder (by default under the shared checkpoint root).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.calendar import iso_day_of_week, utc_date, utc_hour
from martflow.functions.checks import first_failed_check
from martflow.functions.masks import matches_any_mask
from martflow.functions.trips import duration_minutes, trips_in_span
from martflow.operators.masks import FOOD_LIST, VEHICLE_LIST, configured_masks, params_masks
from martflow.plans.trip_quality import with_zone_flags
from martflow.session import output_folder, scratch_folder
from martflow.sources import tables

TEST_MONTH = dt.date(2021, 7, 1)
CLASSIFIER_SPLIT = dt.date(2020, 11, 16)
# Tree training holds a partition's rows as objects and reads them again for every level.
MOST_ROWS_A_TASK = 500_000


def _rmse(label: str, prediction: F.Column) -> F.Column:
    return F.sqrt(F.avg(F.pow(F.col(label) - prediction, 2)))


def _in_small_parts(data: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly if any partition has more than ``MOST_ROWS_A_TASK``."""
    sizes = data.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    largest, total = sizes.agg(F.max("n"), F.sum("n")).first()
    if not total or largest <= MOST_ROWS_A_TASK:
        return data
    return data.repartition(math.ceil(total / MOST_ROWS_A_TASK))


def usable_fares(spark: SparkSession, root: str) -> DataFrame:
    """Trips of the span that pass every quality check and were paid by card or cash."""
    trips = tables.read_table(spark, root, tables.TRIP)
    checked = with_zone_flags(spark, root, trips).withColumn("_reason", first_failed_check())
    return checked.where(F.col("_reason").isNull() & F.col("payment_type").isin(1, 2))


def fare_features(trips: DataFrame) -> DataFrame:
    pickup = F.col("tpep_pickup_datetime")
    return trips.select(
        F.col("fare_amount").alias("label"),
        F.col("trip_distance").alias("distance"),
        duration_minutes(pickup, F.col("tpep_dropoff_datetime")).alias("minutes"),
        utc_hour(pickup).cast("double").alias("hour"),
        iso_day_of_week(utc_date(pickup)).cast("double").alias("weekday"),
        F.coalesce(F.col("RatecodeID"), F.lit(0)).cast("double").alias("ratecode"),
        F.col("PULocationID").cast("double").alias("pickup_zone"),
        F.col("DOLocationID").cast("double").alias("dropoff_zone"),
        (F.trunc(utc_date(pickup), "month") == F.lit(TEST_MONTH)).alias("is_test"),
    )


def fare_regression(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train on January to June, test on July; report Rows, BaselineRmse and Rmse per split."""
    data = _in_small_parts(fare_features(usable_fares(spark, root))).persist()
    try:
        train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
        features = ["distance", "minutes", "hour", "weekday", "ratecode", "pickup_zone", "dropoff_zone"]
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
                GBTRegressor(maxIter=20, maxDepth=6, maxBins=64, seed=7),
            ]
        )
        # Every usable trip counts in Rows; a trip without a fare cannot be learned
        # from or scored, so it is left out of training and of the error sums.
        model = pipeline.fit(train.where(F.col("label").isNotNull()))
        model.write().overwrite().save(model_path or output_folder(spark, "fare_model"))
        mean_label = train.agg(F.avg("label")).first()[0]
        rows = []
        for split, part in (("train", train), ("test", test)):
            scored = model.transform(part)
            stats = scored.agg(
                F.count(F.lit(1)).alias("n"),
                _rmse("label", F.lit(mean_label)).alias("base"),
                _rmse("label", F.col("prediction")).alias("rmse"),
            ).first()
            rows.append((split, stats["n"], stats["base"], stats["rmse"]))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "Split string, Rows bigint, BaselineRmse double, Rmse double")


def purpose_labels(spark: SparkSession, root: str) -> DataFrame:
    """Postings with a non-empty text and the mask label: food, vehicle or other."""
    ops = tables.read_table(spark, root, tables.OPERATION)
    masks = params_masks(tables.read_table(spark, root, tables.PARAMS))
    food = configured_masks(masks, FOOD_LIST)
    vehicle = configured_masks(masks, VEHICLE_LIST)
    text = F.col("Comment")
    label = (
        F.when(matches_any_mask(text, food), "food")
        .when(matches_any_mask(text, vehicle), "vehicle")
        .otherwise("other")
    )
    return ops.where(text.isNotNull() & (F.length(text) > 0)).select("DateOp", "Comment", label.alias("Purpose"))


def purpose_pipeline() -> Pipeline:
    """Character 3- and 4-grams of the raw text (case kept), hashed, TF-IDF weighted,
    into a multinomial logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="Purpose", outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(
                inputCol="Comment",
                outputCol="chars",
                pattern="",
                gaps=True,
                toLowercase=False,
                minTokenLength=1,
            ),
            NGram(n=3, inputCol="chars", outputCol="tri"),
            NGram(n=4, inputCol="chars", outputCol="quad"),
            HashingTF(inputCol="tri", outputCol="tri_tf", numFeatures=1 << 15),
            HashingTF(inputCol="quad", outputCol="quad_tf", numFeatures=1 << 15),
            VectorAssembler(inputCols=["tri_tf", "quad_tf"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(maxIter=20, regParam=1e-4, family="multinomial"),
        ]
    )


def payment_purpose_classifier(
    spark: SparkSession, root: str, model_path: str | None = None, predictions_path: str | None = None
) -> DataFrame:
    """Train on postings before 16 November 2020, test on the rest; report Rows and Accuracy.

    Saves the model, and writes the test-split predictions for texts the
    masks label 'other' (those the lists do not recognise).
    """
    data = purpose_labels(spark, root).persist()
    try:
        *text_stages, idf, classifier = purpose_pipeline().getStages()
        is_train = F.col("DateOp") < F.lit(CLASSIFIER_SPLIT)
        # Cutting texts into n-grams costs far more than learning from them, and both
        # learners and the scoring read them several times, so they are stored once.
        extractor = Pipeline(stages=text_stages).fit(data.where(is_train))
        folder = scratch_folder(spark, "purpose_features")
        dated = data.where(F.col("DateOp").isNotNull())
        extractor.transform(dated).select("DateOp", "Comment", "Purpose", "label", "tf").write.parquet(folder)
    finally:
        data.unpersist()
    counted = spark.read.parquet(folder)
    train, test = counted.where(is_train), counted.where(F.col("DateOp") >= F.lit(CLASSIFIER_SPLIT))
    learned = Pipeline(stages=[idf, classifier]).fit(train)
    model = PipelineModel(extractor.stages + learned.stages)
    model.write().overwrite().save(model_path or output_folder(spark, "purpose_model"))
    classes = model.stages[0].labels
    rows = []
    for split, part in (("train", train), ("test", test)):
        scored = learned.transform(part)
        stats = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        ).first()
        rows.append((split, stats["n"], stats["acc"]))
        if split == "test":
            names = F.array(*[F.lit(c) for c in classes])
            predicted = F.element_at(names, F.col("prediction").cast("int") + 1)
            (
                scored.where(F.col("Purpose") == "other")
                .select("DateOp", "Comment", predicted.alias("PredictedPurpose"))
                .write.mode("overwrite")
                .parquet(predictions_path or output_folder(spark, "purpose_predictions"))
            )
    return spark.createDataFrame(rows, "Split string, Rows bigint, Accuracy double")


def trip_duration_regression(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predict trip minutes from zones, distance and pickup time; train January to June, test July.

    Uses trips passing every quality check.  Reports Split, Rows, BaselineRmse
    (predicting the mean training duration) and Rmse.
    """
    trips = tables.read_table(spark, root, tables.TRIP)
    checked = with_zone_flags(spark, root, trips).withColumn("_reason", first_failed_check())
    pickup = F.col("tpep_pickup_datetime")
    data = checked.where(F.col("_reason").isNull()).select(
        duration_minutes(pickup, F.col("tpep_dropoff_datetime")).alias("label"),
        F.col("trip_distance").alias("distance"),
        utc_hour(pickup).cast("double").alias("hour"),
        iso_day_of_week(utc_date(pickup)).cast("double").alias("weekday"),
        F.col("PULocationID").cast("double").alias("pickup_zone"),
        F.col("DOLocationID").cast("double").alias("dropoff_zone"),
        (F.trunc(utc_date(pickup), "month") == F.lit(TEST_MONTH)).alias("is_test"),
    )
    data = _in_small_parts(data).persist()
    try:
        train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
        features = ["distance", "hour", "weekday", "pickup_zone", "dropoff_zone"]
        model = Pipeline(
            stages=[
                VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
                GBTRegressor(maxIter=20, maxDepth=6, maxBins=64, seed=11),
            ]
        ).fit(train)
        model.write().overwrite().save(model_path or output_folder(spark, "duration_model"))
        mean_label = train.agg(F.avg("label")).first()[0]
        rows = []
        for split, part in (("train", train), ("test", test)):
            stats = model.transform(part).agg(
                F.count(F.lit(1)).alias("n"),
                _rmse("label", F.lit(mean_label)).alias("base"),
                _rmse("label", F.col("prediction")).alias("rmse"),
            ).first()
            rows.append((split, stats["n"], stats["base"], stats["rmse"]))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "Split string, Rows bigint, BaselineRmse double, Rmse double")


def demand_forecast_zone_hour(spark: SparkSession, root: str, history_weeks: int = 4) -> DataFrame:
    """Forecast pickups per zone and hour for the week after the last pickup date.

    The forecast for a zone at a weekday and hour is its mean count at that
    weekday and hour over the last ``history_weeks`` weeks of the span (weeks
    without pickups count as zero).  Columns: PULocationID, HourStart,
    ForecastPickups.
    """
    trips = trips_in_span(tables.read_table(spark, root, tables.TRIP))
    pickup = F.col("tpep_pickup_datetime")
    dated = trips.select("PULocationID", utc_date(pickup).alias("day"), utc_hour(pickup).alias("hour"))
    last_day = dated.select(F.max("day")).scalar()
    first_day = F.date_sub(last_day, 7 * history_weeks - 1)
    profile = (
        dated.where(F.col("day").between(first_day, last_day))
        .groupBy("PULocationID", iso_day_of_week(F.col("day")).alias("weekday"), "hour")
        .agg((F.count(F.lit(1)) / F.lit(float(history_weeks))).alias("ForecastPickups"))
    )
    week_start = F.unix_date(F.date_add(last_day, 1)).cast("long") * 86400
    hour_start = F.timestamp_seconds(week_start + F.col("id") * 3600).alias("HourStart")
    week = spark.range(7 * 24).select(hour_start).select(
        "HourStart",
        iso_day_of_week(utc_date(F.col("HourStart"))).alias("weekday"),
        utc_hour(F.col("HourStart")).alias("hour"),
    )
    return profile.join(F.broadcast(week), ["weekday", "hour"]).select(
        "PULocationID", "HourStart", "ForecastPickups"
    )
