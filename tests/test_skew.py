"""A hot collector account does not land in one task: with the account
dimension too large to broadcast, adaptive execution splits the skewed join
partition, and the fact stays exact."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.operators import ledger
from martflow.operators.masks import params_masks

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def _skewed_tables(spark):
    # Made-up ledger: 600 accounts of 300 clients; a third of 6,000 postings credit account 1.
    accounts = spark.range(1, 601).select(
        F.col("id").alias("AccountId"),
        F.concat(F.lit("40702810"), F.lpad(F.col("id").cast("string"), 12, "0")).alias("AccountNum"),
        ((F.col("id") % 300) + 1).alias("ClientId"),
        F.lit(dt.date(2015, 1, 1)).alias("DateOpen"),
    )
    clients = spark.range(1, 301).select(
        F.col("id").alias("ClientId"),
        F.concat(F.lit("client "), F.col("id").cast("string")).alias("ClientName"),
        F.lit("ЮЛ").alias("Type"),
        F.lit("ООО").alias("Form"),
        F.lit(dt.date(2010, 1, 1)).alias("RegisterDate"),
    )
    ops = spark.range(6000).select(
        ((F.col("id") % 599) + 2).alias("AccountDB"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise((F.col("id") * 7) % 599 + 2).cast("long").alias("AccountCR"),
        F.lit(dt.date(2020, 11, 2)).alias("DateOp"),
        (F.col("id") % 1000 + 1).cast("decimal(18,2)").alias("Amount"),
        F.lit("RUB").alias("Currency"),
        F.concat(F.lit("payment "), F.col("id").cast("string")).alias("Comment"),
        F.lit(dt.datetime(2020, 11, 3)).alias("LoadTs"),
    )
    rates = spark.createDataFrame([("RUB", Decimal("1"), dt.date(2020, 1, 1))], "Currency string, Rate decimal(12,4), RateDate date")
    params = spark.createDataFrame([("list2", "%payment 1%")], "ParamName string, Value string")
    return ops, rates, accounts, clients, params


def test_hot_account_join_is_split_and_exact(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        ops, rates, accounts, clients, params = _skewed_tables(spark)
        fact = ledger.account_day_fact(ops, rates, accounts, clients, params_masks(params))
        rows = {r["AccountId"]: r for r in fact.collect()}
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isSkewJoin=true" in plan or "skew=true" in plan, plan[:3000]
    hot = [r for r in ops.collect() if r["AccountCR"] == 1]
    assert rows[1]["EnrollementAmt"] == sum(r["Amount"] for r in hot)
    assert sum(r["PaymentAmt"] for r in rows.values()) == sum(r["Amount"] for r in ops.collect())
