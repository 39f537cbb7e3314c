"""Rate history reports and the as-of conversion of postings to roubles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date, iso_day_of_week
from martflow.functions.money import MONEY, WIDE_MONEY
from martflow.operators import rates as rate_ops
from martflow.operators.ledger import DEFAULT_WINDOW
from martflow.plans.bank import bank_tables
from martflow.sources import tables

START, END = DEFAULT_WINDOW
AS_OF = dt.date(2020, 11, 4)
GAP_FROM = dt.date(2020, 10, 1)
GAP_TO = dt.date(2020, 11, 30)


def latest_rate_per_currency(spark: SparkSession, root: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Per currency, the rate in force on ``as_of``: Currency, RateDate, Rate, Copies."""
    return rate_ops.latest_rates(tables.read_table(spark, root, tables.RATE), as_of)


def rate_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Currency, ValidFrom, ValidTo (exclusive, NULL for the last), Rate."""
    return rate_ops.validity_intervals(tables.read_table(spark, root, tables.RATE))


def asof_rate_conversion(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Postings of the window converted at the latest rate on or before their date."""
    t = bank_tables(spark, root)
    return rate_ops.convert_postings(t.operations, t.rates, start, end)


def postings_without_rate(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Postings of the window that cannot be converted, with Reason."""
    t = bank_tables(spark, root)
    return rate_ops.postings_missing_rate(t.operations, t.rates, start, end)


def currency_exposure_daily(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Per currency and day: postings, original amount, rouble amount and the rate used."""
    converted = asof_rate_conversion(spark, root, start, end)
    return converted.groupBy("Currency", "DateOp", "Rate").agg(
        F.count(F.lit(1)).alias("Postings"),
        F.sum("Amount").cast(WIDE_MONEY).alias("Amount"),
        F.sum("AmountRub").cast(MONEY).alias("AmountRub"),
    ).select("Currency", "DateOp", "Postings", "Amount", "AmountRub", "Rate")


def rate_gap_report(
    spark: SparkSession,
    root: str,
    date_from: str | dt.date = GAP_FROM,
    date_to: str | dt.date = GAP_TO,
) -> DataFrame:
    """Working days without a rate, and days with conflicting rates, per currency.

    A day is missing for a currency when it is Monday to Friday, on or after
    the currency's first publication, and has no row.  A day conflicts when its
    rows carry two or more distinct rates.  Columns: Currency, Day, Kind, Rates.
    """
    lo, hi = F.lit(as_date(date_from)), F.lit(as_date(date_to))
    rates = tables.read_table(spark, root, tables.RATE)
    first = (
        rates.groupBy("Currency").agg(F.min("RateDate").alias("First")).where(F.col("First") <= hi)
    )
    days = first.select(
        "Currency", F.explode(F.sequence(F.greatest("First", lo), hi)).alias("Day")
    )
    published = rates.select("Currency", F.col("RateDate").alias("Day")).distinct()
    missing = (
        days.where(iso_day_of_week(F.col("Day")) <= 5)
        .join(published, ["Currency", "Day"], "left_anti")
        .select(
            "Currency",
            "Day",
            F.lit("missing").alias("Kind"),
            F.array().cast("array<decimal(12,4)>").alias("Rates"),
        )
    )
    conflicts = (
        rates.where(F.col("RateDate").between(lo, hi))
        .groupBy("Currency", F.col("RateDate").alias("Day"))
        .agg(F.array_sort(F.collect_set("Rate")).alias("Rates"))
        .where(F.size("Rates") >= 2)
        .select("Currency", "Day", F.lit("conflict").alias("Kind"), "Rates")
    )
    return missing.unionByName(conflicts)


_RATE_BY_DATE_DUCKDB = """
WITH rate AS (
    SELECT Currency, RateDate, max(Rate) AS Rate, count(*) AS Copies
    FROM currency_rate GROUP BY Currency, RateDate
)
"""

# Independent DuckDB statements of the same results (default parameters), over
# the source tables registered as views under their names; used by the tests.
LATEST_RATE_PER_CURRENCY_DUCKDB = _RATE_BY_DATE_DUCKDB + """
SELECT Currency, arg_max(RateDate, RateDate), arg_max(Rate, RateDate), arg_max(Copies, RateDate)
FROM rate WHERE RateDate <= DATE '2020-11-04' GROUP BY Currency
"""

RATE_VALIDITY_INTERVALS_DUCKDB = _RATE_BY_DATE_DUCKDB + """
SELECT a.Currency, a.RateDate,
       (SELECT min(b.RateDate) FROM rate b WHERE b.Currency = a.Currency AND b.RateDate > a.RateDate),
       a.Rate
FROM rate a
"""

ASOF_RATE_CONVERSION_DUCKDB = _RATE_BY_DATE_DUCKDB + """
SELECT o.AccountDB, o.AccountCR, o.DateOp, o.Amount, o.Currency, o.Comment, o.LoadTs,
       r.RateDate, r.Rate, CAST(o.Amount AS DECIMAL(25,2)) * r.Rate
FROM ledger_operation o
ASOF JOIN rate r ON o.Currency = r.Currency AND o.DateOp >= r.RateDate
WHERE o.DateOp BETWEEN DATE '2020-11-01' AND DATE '2020-11-04'
"""

POSTINGS_WITHOUT_RATE_DUCKDB = """
SELECT o.*, CASE WHEN o.Currency IS NULL THEN 'null_currency' ELSE 'no_rate' END
FROM ledger_operation o
WHERE o.DateOp BETWEEN DATE '2020-11-01' AND DATE '2020-11-04'
  AND NOT EXISTS (SELECT 1 FROM currency_rate r
                  WHERE r.Currency = o.Currency AND r.RateDate <= o.DateOp)
"""

CURRENCY_EXPOSURE_DAILY_DUCKDB = _RATE_BY_DATE_DUCKDB + """
, conv AS (
    SELECT o.Currency, o.DateOp, o.Amount, r.Rate, CAST(o.Amount AS DECIMAL(25,2)) * r.Rate AS AmountRub
    FROM ledger_operation o
    ASOF JOIN rate r ON o.Currency = r.Currency AND o.DateOp >= r.RateDate
    WHERE o.DateOp BETWEEN DATE '2020-11-01' AND DATE '2020-11-04'
)
SELECT Currency, DateOp, count(*), CAST(sum(Amount) AS DECIMAL(28,2)),
       CAST(sum(AmountRub) AS DECIMAL(18,2)), any_value(Rate)
FROM conv GROUP BY Currency, DateOp
"""

RATE_GAP_REPORT_DUCKDB = """
WITH firsts AS (
    SELECT Currency, min(RateDate) AS First FROM currency_rate GROUP BY Currency
), days AS (
    SELECT f.Currency, CAST(d.generate_series AS DATE) AS Day
    FROM firsts f, generate_series(TIMESTAMP '2020-10-01', TIMESTAMP '2020-11-30', INTERVAL 1 DAY) d
    WHERE CAST(d.generate_series AS DATE) >= f.First
)
SELECT Currency, Day, 'missing', CAST([] AS DECIMAL(12,4)[])
FROM days
WHERE isodow(Day) <= 5
  AND NOT EXISTS (SELECT 1 FROM currency_rate r WHERE r.Currency = days.Currency AND r.RateDate = days.Day)
UNION ALL
SELECT Currency, RateDate, 'conflict', list_sort(list(DISTINCT Rate))
FROM currency_rate
WHERE RateDate BETWEEN DATE '2020-10-01' AND DATE '2020-11-30'
GROUP BY Currency, RateDate
HAVING count(DISTINCT Rate) >= 2
"""
