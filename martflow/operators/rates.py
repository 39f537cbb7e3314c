"""Exchange rates: validity intervals and as-of conversion to roubles.

A posting dated ``d`` in currency ``c`` uses the rate of the latest
publication of ``c`` on or before ``d``; when one date carries several rates,
the highest wins.  Currency codes match exactly (case and spaces matter) and a
NULL currency matches nothing.

The as-of join is planned as an equi-join: each validity interval is expanded
to one row per day of the reporting window it covers, so postings join on
``(Currency, DateOp)``.  That table is bounded by currencies x window days, is
measured before it is broadcast, and avoids both a range join and a
fan-out-then-rank over the postings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date
from martflow.functions.money import rouble_amount
from martflow.operators.joins import bounded_broadcast


def rates_by_date(rates: DataFrame) -> DataFrame:
    """One row per (Currency, RateDate): the highest Rate and the number of rows."""
    return rates.groupBy("Currency", "RateDate").agg(
        F.max("Rate").alias("Rate"), F.count(F.lit(1)).alias("Copies")
    )


def validity_intervals(rates: DataFrame) -> DataFrame:
    """Currency, ValidFrom, ValidTo (exclusive, NULL for the last), Rate.

    The window runs per currency over its publication dates, a history that
    does not grow with the ledger.
    """
    by_date = rates_by_date(rates)
    order = Window.partitionBy("Currency").orderBy("RateDate")
    return by_date.select(
        "Currency",
        F.col("RateDate").alias("ValidFrom"),
        F.lead("RateDate").over(order).alias("ValidTo"),
        "Rate",
    )


def latest_rates(rates: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per currency, the rate in force on ``as_of``: Currency, RateDate, Rate, Copies."""
    latest = (
        rates_by_date(rates.where(F.col("RateDate") <= F.lit(as_date(as_of))))
        .groupBy("Currency")
        .agg(F.max(F.struct("RateDate", "Rate", "Copies")).alias("r"))
    )
    return latest.select("Currency", "r.RateDate", "r.Rate", "r.Copies")


def daily_rates(
    rates: DataFrame, start: str | dt.date, end: str | dt.date, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """One row per currency and day of ``[start, end]`` with a rate in force.

    With ``days``, only these days of the window get rows.

    Columns: RateCurrency, RateDay, RateDate (publication used), Rate.
    """
    lo, hi = F.lit(as_date(start)), F.lit(as_date(end))
    intervals = validity_intervals(rates).where(
        (F.col("ValidFrom") <= hi) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > lo))
    )
    first_day = F.greatest(F.col("ValidFrom"), lo)
    last_day = F.least(F.coalesce(F.date_sub(F.col("ValidTo"), 1), hi), hi)
    if days is None:
        covered = F.sequence(first_day, last_day)
    else:
        covered = F.filter(F.array(*map(F.lit, days)), lambda day: day.between(first_day, last_day))
    return intervals.select(
        F.col("Currency").alias("RateCurrency"),
        F.explode(covered).alias("RateDay"),
        F.col("ValidFrom").alias("RateDate"),
        "Rate",
    )


def window_postings(ops: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Postings dated in ``[start, end]``; the filter reaches the Parquet scan."""
    return ops.where(F.col("DateOp").between(F.lit(as_date(start)), F.lit(as_date(end))))


def convert_postings(
    ops: DataFrame,
    rates: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Windowed postings converted to roubles; postings without a rate drop out.

    Adds RateDate, Rate and AmountRub (exact, ``decimal(31,6)``) to the posting
    columns.  ``days`` names the only dates that occur, if they are known, so
    that a stray date far away does not fill the years between with rates.
    """
    day_rates = bounded_broadcast(daily_rates(rates, start, end, days))
    posted = window_postings(ops, start, end)
    joined = posted.join(
        day_rates,
        (posted["Currency"] == day_rates["RateCurrency"])
        & (posted["DateOp"] == day_rates["RateDay"]),
        "inner",
    )
    return joined.select(
        *[posted[c] for c in ops.columns],
        "RateDate",
        "Rate",
        rouble_amount(F.col("Amount"), F.col("Rate")).alias("AmountRub"),
    )


def postings_missing_rate(
    ops: DataFrame, rates: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Windowed postings with no rate on or before their date, with a Reason."""
    day_rates = bounded_broadcast(daily_rates(rates, start, end))
    posted = window_postings(ops, start, end)
    missing = posted.join(
        day_rates,
        (posted["Currency"] == day_rates["RateCurrency"])
        & (posted["DateOp"] == day_rates["RateDay"]),
        "left_anti",
    )
    reason = F.when(F.col("Currency").isNull(), "null_currency").otherwise("no_rate")
    return missing.select(*ops.columns, reason.alias("Reason"))
