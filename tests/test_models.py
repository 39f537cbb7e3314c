from pyspark.ml.classification import LogisticRegression

from martflow.plans import models


def test_fare_model_halves_the_baseline_error(spark, root01, scratch):
    rows = {r["Split"]: r for r in models.fare_regression(spark, root01, f"{scratch}/model").collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"]["Rows"] > 0
    assert rows["test"]["Rmse"] <= 0.5 * rows["test"]["BaselineRmse"]


def test_purpose_classifier_accuracy(spark, root01, scratch):
    rows = {
        r["Split"]: r
        for r in models.payment_purpose_classifier(
            spark, root01, f"{scratch}/model", f"{scratch}/predictions"
        ).collect()
    }
    assert rows["test"]["Accuracy"] >= 0.9
    predictions = spark.read.parquet(f"{scratch}/predictions")
    assert set(predictions.columns) == {"DateOp", "Comment", "PredictedPurpose"}


def test_duration_model_beats_the_mean(spark, root01, scratch):
    rows = {r["Split"]: r for r in models.trip_duration_regression(spark, root01, f"{scratch}/m").collect()}
    assert rows["test"]["Rmse"] < rows["test"]["BaselineRmse"]


def test_demand_forecast_against_brute_force(spark, root):
    from collections import Counter

    from compare import duckdb_rows

    got = {(r[0], r[1]): r[2] for r in models.demand_forecast_zone_hour(spark, root).collect()}
    rows = duckdb_rows(root, """
        SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS d, hour(tpep_pickup_datetime) AS h
        FROM taxi_trip WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'""")
    import datetime as dt
    last = max(d for _, d, _ in rows)
    first = last - dt.timedelta(days=27)
    counts = Counter((z, d.isoweekday(), h) for z, d, h in rows if first <= d <= last)
    expected = {}
    for i in range(7 * 24):
        start = dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) + dt.timedelta(hours=i)
        for (z, wd, h), c in counts.items():
            if wd == start.isoweekday() and h == start.hour:
                expected[(z, start)] = c / 4.0
    assert got == expected


def test_training_rows_are_dealt_out_evenly(spark, monkeypatch):
    data = spark.range(0, 1000, 1, 2)
    assert models._in_small_parts(data) is data
    monkeypatch.setattr(models, "MOST_ROWS_A_TASK", 100)
    parts = models._in_small_parts(data).rdd.glom().map(len).collect()
    assert sum(parts) == 1000 and max(parts) <= 150


def test_purpose_classifier_learns_from_stored_features(spark, root, scratch, monkeypatch):
    plans, fit = [], LogisticRegression.fit

    def noted_fit(self, data, params=None):
        plans.append(data._jdf.queryExecution().toString())
        return fit(self, data, params)

    monkeypatch.setattr(LogisticRegression, "fit", noted_fit)
    models.payment_purpose_classifier(spark, root, f"{scratch}/model", f"{scratch}/predictions")
    assert len(plans) == 1 and "quad" not in plans[0]
    saved = models.PipelineModel.load(f"{scratch}/model")
    texts = spark.read.parquet(f"{scratch}/predictions")
    scored = saved.transform(texts.withColumn("Purpose", models.F.lit("other")))
    names = models.F.array(*map(models.F.lit, saved.stages[0].labels))
    named = models.F.element_at(names, models.F.col("prediction").cast("int") + 1)
    assert scored.where(named != models.F.col("PredictedPurpose")).isEmpty()
