"""What accounts hold over time, and how sensitive the mask measures are to spelling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date, month_start
from martflow.functions.money import WIDE_MONEY, money_sum
from martflow.operators import ledger
from martflow.operators.joins import bounded_broadcast
from martflow.operators.masks import FOOD_LIST, VEHICLE_LIST, params_masks, with_mask_flags
from martflow.operators.rates import convert_postings, daily_rates
from martflow.plans.bank import bank_tables
from martflow.plans.ledger_reports import BEGINNING
from martflow.plans.marts import LEGS_DUCKDB, ledger_legs

START, END = ledger.DEFAULT_WINDOW
FIRST_MONTH, LAST_MONTH = dt.date(2020, 10, 1), dt.date(2020, 11, 1)

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZАБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯЁ"
# Latin letters and the Cyrillic ones that they are typed for.
LATIN, CYRILLIC = "abcehkmnopt", "авсенкмнорт"


def _signed(amount: str) -> Column:
    return F.when(F.col("Side") == "C", F.col(amount)).otherwise(-F.col(amount))


def turnover_balance_sheet(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Opening balance, debits, credits and closing balance per account, account class and in total.

    Accounts with any leg up to the window's end are listed.  Classes and the
    total add up the rounded account rows, so the sheet has no rounding gaps.
    """
    legs = ledger_legs(spark, root, BEGINNING, end)
    shown = F.col("DateOp") >= F.lit(as_date(start))

    def total(amount: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(WIDE_MONEY)

    accounts = legs.groupBy(F.substring("AccountNum", 1, 5).alias("AccountClass"), "AccountId").agg(
        total(_signed("AmountRub"), ~shown).alias("OpeningRub"),
        total(F.col("AmountRub"), shown & (F.col("Side") == "D")).alias("DebitRub"),
        total(F.col("AmountRub"), shown & (F.col("Side") == "C")).alias("CreditRub"),
    )
    sums = [F.sum(c).cast(WIDE_MONEY).alias(c) for c in ("OpeningRub", "DebitRub", "CreditRub")]
    sheet = accounts.rollup("AccountClass", "AccountId").agg(
        F.grouping_id().alias("Grouping"), F.count(F.lit(1)).alias("Accounts"), *sums
    )
    level = F.when(F.col("Grouping") == 0, "account").when(F.col("Grouping") == 1, "class").otherwise("total")
    closing = F.col("OpeningRub") - F.col("DebitRub") + F.col("CreditRub")
    return sheet.select(
        level.alias("Level"),
        "AccountClass",
        "AccountId",
        "Accounts",
        "OpeningRub",
        "DebitRub",
        "CreditRub",
        closing.cast(WIDE_MONEY).alias("ClosingRub"),
    )


def currency_revaluation(
    spark: SparkSession, root: str, first: str | dt.date = FIRST_MONTH, last: str | dt.date = LAST_MONTH
) -> DataFrame:
    """Monthly rouble gain or loss on each account's foreign-currency position from rate changes alone.

    Every month from an account's first leg in a currency to ``last`` has a
    row.  The gain is the change of the position's rouble value, at each
    month's closing rate, less the roubles that flowed in.
    """
    t = bank_tables(spark, root)
    start = as_date(first).replace(day=1)
    last_month = as_date(last).replace(day=1)
    end = (last_month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    foreign = t.operations.where(F.col("Currency") != "RUB")
    legs = ledger.split_legs(
        convert_postings(foreign, t.rates, start, end), t.accounts, t.clients, carry=["Currency", "Amount"]
    )
    pair = Window.partitionBy("AccountId", "Currency").orderBy("Month")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = (
        legs.groupBy("AccountId", "Currency", month_start(F.col("DateOp")).alias("Month"))
        .agg(F.sum(_signed("Amount")).alias("Net"), F.sum(_signed("AmountRub")).alias("Flow"))
        .withColumn("Closing", F.sum("Net").over(so_far).cast(WIDE_MONEY))
        .withColumn("Until", F.coalesce(F.add_months(F.lead("Month").over(pair), -1), F.lit(last_month)))
    )
    # Months without legs repeat the position of the month before them.
    every = active.withColumn(
        "Shown", F.explode(F.sequence("Month", "Until", F.expr("interval 1 month")))
    ).select(
        "AccountId",
        "Currency",
        F.col("Shown").alias("Month"),
        F.when(F.col("Shown") == F.col("Month"), F.col("Closing") - F.col("Net"))
        .otherwise(F.col("Closing")).cast(WIDE_MONEY).alias("OpeningAmount"),
        F.col("Closing").alias("ClosingAmount"),
        F.when(F.col("Shown") == F.col("Month"), F.col("Flow")).otherwise(F.lit(0)).alias("Flow"),
    )
    by_month = Window.partitionBy("Currency").orderBy("Month")
    closing_rates = (
        daily_rates(t.rates, start, end)
        .where(F.col("RateDay") == F.last_day("RateDay"))
        .select(F.col("RateCurrency").alias("Currency"), month_start(F.col("RateDay")).alias("Month"), "Rate")
        .withColumn("Before", F.coalesce(F.lag("Rate").over(by_month), F.lit(0)))
    )
    gain = F.col("ClosingAmount") * F.col("Rate") - F.col("OpeningAmount") * F.col("Before") - F.col("Flow")
    return every.join(bounded_broadcast(closing_rates), ["Currency", "Month"]).select(
        "AccountId",
        "Currency",
        "Month",
        "OpeningAmount",
        "ClosingAmount",
        F.col("Rate").cast("decimal(12,4)").alias("ClosingRate"),
        F.col("Flow").cast(WIDE_MONEY).alias("FlowRub"),
        gain.cast(WIDE_MONEY).alias("RevaluationRub"),
    )


def plain_spelling(text: Column) -> Column:
    """Lower case, with Latin look-alike letters turned into Cyrillic ones."""
    return F.translate(F.translate(text, CAPITALS, CAPITALS.lower()), LATIN, CYRILLIC)


def mask_spelling_gaps(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Account days whose vehicle or food measure changes once spelling no longer hides texts from masks.

    Both spellings are tested on each posting once, before it is split into legs.
    """
    t = bank_tables(spark, root)
    masks = params_masks(t.params)
    converted = convert_postings(t.operations, t.rates, start, end)
    flagged = with_mask_flags(converted, "Comment", masks, {VEHICLE_LIST: "Vehicle", FOOD_LIST: "Food"})
    flagged = with_mask_flags(
        flagged.withColumn("PlainComment", plain_spelling(F.col("Comment"))),
        "PlainComment",
        masks.withColumn("Mask", plain_spelling(F.col("Mask"))),
        {VEHICLE_LIST: "VehicleNorm", FOOD_LIST: "FoodNorm"},
    )
    legs = ledger.split_legs(flagged, t.accounts, t.clients, carry=["Vehicle", "Food", "VehicleNorm", "FoodNorm"])
    debit, credit = F.col("Side") == "D", F.col("Side") == "C"
    measures = legs.groupBy("AccountId", F.col("DateOp").alias("CutoffDt")).agg(
        money_sum(F.col("AmountRub"), debit & ~F.col("Vehicle")).alias("CarsAmt"),
        money_sum(F.col("AmountRub"), debit & ~F.col("VehicleNorm")).alias("CarsAmtNorm"),
        money_sum(F.col("AmountRub"), credit & F.col("Food")).alias("FoodAmt"),
        money_sum(F.col("AmountRub"), credit & F.col("FoodNorm")).alias("FoodAmtNorm"),
    )
    return measures.where((F.col("CarsAmt") != F.col("CarsAmtNorm")) | (F.col("FoodAmt") != F.col("FoodAmtNorm")))


# Independent DuckDB statement of the balance sheet, over the source tables
# registered as views under their names; used by the tests.
TURNOVER_BALANCE_SHEET_DUCKDB = LEGS_DUCKDB.replace("2020-11-01", "1000-01-01") + """
, sheet AS (
    SELECT substring(AccountNum, 1, 5) AS Class, AccountId,
           CAST(coalesce(sum(CASE Side WHEN 'C' THEN AmountRub ELSE -AmountRub END)
                         FILTER (WHERE DateOp < DATE '2020-11-01'), 0) AS DECIMAL(28,2)) AS o,
           CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D' AND DateOp >= DATE '2020-11-01'), 0)
                AS DECIMAL(28,2)) AS d,
           CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C' AND DateOp >= DATE '2020-11-01'), 0)
                AS DECIMAL(28,2)) AS c
    FROM legs GROUP BY ALL
)
SELECT 'account', Class, AccountId, 1, o, d, c, o - d + c FROM sheet
UNION ALL
SELECT 'class', Class, NULL, count(*), sum(o), sum(d), sum(c), sum(o - d + c) FROM sheet GROUP BY Class
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(o), sum(d), sum(c), sum(o - d + c) FROM sheet HAVING count(*) > 0
"""
