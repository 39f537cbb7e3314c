"""Days on which an account's usual turnover changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date
from martflow.functions.money import MONEY
from martflow.plans.ledger_reports import HISTORY
from martflow.plans.marts import account_day_fact
from martflow.session import checkpoint_root


def change_points(turnover: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The clearest change in each account's daily turnover, by a rank test.

    ``turnover`` has one row per AccountId and CutoffDt with TotalAmt; all
    other days of the window count as 0 and are never made into rows.  The
    score of a day compares every day before it with every day from it on: how
    many pairs have more turnover later, less those with more earlier.

    The score follows from a running sum of ranks.  Between two active days it
    changes by the same amount every day, so its extremes lie on an active day
    or right after one, and only these are looked at.

    Returns AccountId, ChangeOn, Score, Chance (how likely a score that large
    is without any change) and the median turnovers UsualBefore and UsualAfter.
    Accounts whose scores are all 0 have no row.
    """
    start, end = as_date(start), as_date(end)
    total = (end - start).days + 1
    account = Window.partitionBy("AccountId")
    by_amount, by_day = account.orderBy("TotalAmt"), account.orderBy("Day")
    idle = total - F.count(F.lit(1)).over(account)
    checkpoint_root(turnover.sparkSession)
    # Read twice, for the scores and for the medians, so the turnover is computed once and kept.
    active = turnover.where(F.col("CutoffDt").between(F.lit(start), F.lit(end))).select(
        "AccountId", "TotalAmt", F.datediff("CutoffDt", F.lit(start)).cast("long").alias("Day")
    ).checkpoint(eager=True)
    # Twice the mean rank of equal amounts: a whole number.
    below = F.rank().over(by_amount) - 1 + F.when(F.col("TotalAmt") > 0, F.col("Idle")).otherwise(0)
    equal = F.count(F.lit(1)).over(Window.partitionBy("AccountId", "TotalAmt")) + F.when(
        F.col("TotalAmt") == 0, F.col("Idle")
    ).otherwise(0)
    idle_rank = 2 * F.count_if(F.col("TotalAmt") < 0).over(account) + F.count_if(F.col("TotalAmt") == 0).over(account) + F.col("Idle") + 1
    ranked = active.withColumn("Idle", idle).withColumns({"Rank": 2 * below + equal + 1, "IdleRank": idle_rank})
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    ranks_before = F.coalesce(F.sum("Rank").over(earlier), F.lit(0)) + F.col("IdleRank") * (
        F.col("Day") - F.row_number().over(by_day) + 1
    )
    scored = ranked.withColumn("Before", ranks_before).select(
        "AccountId",
        F.inline(
            F.array(
                _candidate(F.col("Day"), F.col("Before"), total),
                _candidate(F.col("Day") + 1, F.col("Before") + F.col("Rank"), total),
            )
        ),
    )
    best = (
        scored.where("Score <> 0")
        .groupBy("AccountId")
        .agg(F.max_by(F.struct("Change", "Score"), F.struct(F.abs("Score"), -F.col("Change"))).alias("best"))
        .select("AccountId", "best.Change", "best.Score")
    )
    sides = _medians(active.join(best, "AccountId"), total)
    chance = 2 * F.exp(-6 * F.col("Score").cast("double") ** 2 / float(total**3 + total**2))
    return best.join(sides, "AccountId").select(
        "AccountId",
        F.date_add(F.lit(start), F.col("Change").cast("int")).alias("ChangeOn"),
        "Score",
        F.least(F.lit(1.0), chance).alias("Chance"),
        F.coalesce("UsualBefore", F.lit(0)).cast(MONEY).alias("UsualBefore"),
        F.coalesce("UsualAfter", F.lit(0)).cast(MONEY).alias("UsualAfter"),
    )


def _candidate(days_before: Column, ranks_before: Column, total: int) -> Column:
    return F.struct(days_before.alias("Change"), (days_before * (total + 1) - ranks_before).alias("Score"))


def _medians(active: DataFrame, total: int) -> DataFrame:
    """Median turnover of the days before ``Change`` and from it on; a side without rows is left null."""
    side = Window.partitionBy("AccountId", "IsLater")
    days = F.when(F.col("IsLater"), total - F.col("Change")).otherwise(F.col("Change"))
    up_to = side.orderBy("TotalAmt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        active.withColumn("IsLater", F.col("Day") >= F.col("Change"))
        .withColumns({"Days": days, "Idle": days - F.count(F.lit(1)).over(side), "UpTo": F.count(F.lit(1)).over(up_to)})
        .withColumn("UpTo", F.col("UpTo") + F.when(F.col("TotalAmt") >= 0, F.col("Idle")).otherwise(0))
    )
    per_side = counted.groupBy("AccountId", "IsLater").agg(
        F.min(F.when(F.col("UpTo") * 2 >= F.col("Days"), F.col("TotalAmt"))).alias("active"),
        ((F.max("Idle") > 0) & ((F.count_if(F.col("TotalAmt") <= 0) + F.max("Idle")) * 2 >= F.max("Days"))).alias("idle"),
    )
    median = F.when(F.col("idle"), F.least("active", F.lit(0))).otherwise(F.col("active"))
    return per_side.groupBy("AccountId").agg(
        F.max(F.when(~F.col("IsLater"), median)).alias("UsualBefore"), F.max(F.when(F.col("IsLater"), median)).alias("UsualAfter")
    )


def turnover_change_points(
    spark: SparkSession, root: str, start: str | dt.date = HISTORY[0], end: str | dt.date = HISTORY[1]
) -> DataFrame:
    """The day on which each account's daily turnover changed most clearly, and how likely mere chance explains it."""
    return change_points(account_day_fact(spark, root, start, end), start, end)
