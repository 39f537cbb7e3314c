"""Restating chosen date partitions of a stored mart.

Late postings change past days of the marts.  Rather than rebuilding the whole
mart, the job recomputes only the dates that received postings after the
previous build (or any chosen dates) and replaces just those partitions with
dynamic partition overwrite; every other partition stays as it was.  The
postings are read only for the restated dates, so the filter prunes the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date
from martflow.operators import ledger
from martflow.operators.masks import params_masks
from martflow.plans.bank import BankTables, bank_tables
from martflow.plans.ledger_quality import PREVIOUS_BUILD, mart_days_to_restate
from martflow.plans.marts import MART_SCHEMAS, PAYMENTS, marts_from_fact, read_mart, write_mart
from martflow.session import output_folder

START, END = ledger.DEFAULT_WINDOW


def payments_mart(
    postings: DataFrame,
    t: BankTables,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
) -> DataFrame:
    """The payments mart over the given postings."""
    fact = ledger.account_day_fact(
        postings, t.rates, t.accounts, t.clients, params_masks(t.params), start, end, individual_codes
    )
    return marts_from_fact(fact)[PAYMENTS]


def replace_mart_dates(mart: DataFrame, path: str) -> None:
    """Overwrite only the CutoffDt partitions present in ``mart``."""
    (
        mart.sortWithinPartitions("CutoffDt", "AccountId")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("CutoffDt")
        .parquet(path)
    )


def restate_payments(
    spark: SparkSession,
    t: BankTables,
    path: str,
    dates: Sequence[dt.date],
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
) -> None:
    """Rebuild the stored payments mart at ``path`` for ``dates`` from all postings."""
    if not dates:
        return
    postings = t.operations.where(F.col("DateOp").isin(*[as_date(d) for d in dates]))
    replace_mart_dates(payments_mart(postings, t, start, end, individual_codes), path)


def mart_partition_upsert(
    spark: SparkSession,
    root: str,
    previous_build: dt.datetime = PREVIOUS_BUILD,
    dates: Sequence[dt.date] | None = None,
    start: str | dt.date = START,
    end: str | dt.date = END,
    out: str | None = None,
) -> DataFrame:
    """Store the payments mart as built at ``previous_build``, then restate ``dates``.

    ``dates`` defaults to the days that received postings after the previous
    build.  Returns the stored mart after the upsert.
    """
    t = bank_tables(spark, root)
    path = out or output_folder(spark, "restated_payments")
    as_built = t.operations.where(F.col("LoadTs") <= F.lit(previous_build))
    write_mart(payments_mart(as_built, t, start, end), PAYMENTS, path)
    if dates is None:
        restate = mart_days_to_restate(spark, root, previous_build, start, end)
        dates = [r["CutoffDt"] for r in restate.select("CutoffDt").collect()]
    restate_payments(spark, t, path, dates, start, end)
    return read_mart(spark, PAYMENTS, path)


def restatement_preview(
    spark: SparkSession,
    root: str,
    previous_build: dt.datetime = PREVIOUS_BUILD,
    start: str | dt.date = START,
    end: str | dt.date = END,
) -> DataFrame:
    """What restating the days with late postings would change, before it is applied.

    Per CutoffDt with postings loaded after ``previous_build``: NewPostings,
    RowsAdded (account-days absent from the mart as built), RowsChanged
    (account-days whose measures change) and PaymentAmtDelta (restated minus
    as-built total of PaymentAmt).  Both marts are computed only for those days.
    """
    t = bank_tables(spark, root)
    days = mart_days_to_restate(spark, root, previous_build, start, end)
    dates = [r["CutoffDt"] for r in days.select("CutoffDt").collect()]
    postings = t.operations.where(F.col("DateOp").isin(*dates)) if dates else t.operations.limit(0)
    keys = ["AccountId", "CutoffDt"]
    measures = [c for c in MART_SCHEMAS[PAYMENTS].names if c not in (*keys, "ClientId")]
    before = payments_mart(postings.where(F.col("LoadTs") <= F.lit(previous_build)), t, start, end)
    after = payments_mart(postings, t, start, end)
    old = before.select(*keys, F.lit(True).alias("_old"), *[F.col(m).alias(f"old_{m}") for m in measures])
    compared = after.join(old, keys, "left")
    differs = F.greatest(*[F.col(m) != F.col(f"old_{m}") for m in measures])
    changed = F.col("_old").isNotNull() & differs
    per_day = compared.groupBy("CutoffDt").agg(
        F.count_if(F.col("_old").isNull()).alias("RowsAdded"),
        F.count_if(changed).alias("RowsChanged"),
        (F.sum("PaymentAmt") - F.coalesce(F.sum("old_PaymentAmt"), F.lit(0))).cast("decimal(28,2)").alias(
            "PaymentAmtDelta"
        ),
    )
    return days.join(per_day, "CutoffDt", "left").select(
        "CutoffDt",
        "NewPostings",
        F.coalesce("RowsAdded", F.lit(0)).alias("RowsAdded"),
        F.coalesce("RowsChanged", F.lit(0)).alias("RowsChanged"),
        F.coalesce("PaymentAmtDelta", F.lit(0).cast("decimal(28,2)")).alias("PaymentAmtDelta"),
    )
