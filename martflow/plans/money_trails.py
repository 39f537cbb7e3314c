"""Where money goes after it arrives: chains of payments, and accounts it only passes through."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.money import WIDE_MONEY
from martflow.operators.tracing import earliest_arrivals, returning_payments
from martflow.plans.ledger_quality import ownerless_accounts
from martflow.plans.ledger_reports import HISTORY, client_payments
from martflow.plans.marts import ledger_legs
from martflow.sources import tables


def funds_trace(spark: SparkSession, root: str, starts: DataFrame | None = None) -> DataFrame:
    """Accounts that money from suspect accounts could have reached, how early and in how few payments.

    ``starts`` holds the suspect ``AccountId``s, by default the accounts
    without a known owner.  A chain follows postings with a positive amount,
    each leaving the account that the one before reached, on the same date or
    later.  Returns AccountId, ReachedOn (the earliest date a chain ends
    there) and Hops (the fewest postings); a start account has no date and 0.
    """
    starts = ownerless_accounts(spark, root) if starts is None else starts
    postings = tables.read_table(spark, root, tables.OPERATION).where("Amount > 0")
    edges = postings.select(F.col("AccountDB").alias("src"), F.col("AccountCR").alias("dst"), F.col("DateOp").alias("day"))
    found = earliest_arrivals(starts.select(F.col("AccountId").alias("id")), edges)
    return found.select(F.col("id").alias("AccountId"), F.col("day").alias("ReachedOn"), F.col("steps").alias("Hops"))


def pass_through(legs: DataFrame, days: int) -> DataFrame:
    """How much of the money each account received left it again within ``days`` days.

    ``legs`` are ledger legs.  Money received on a day comes first, then that
    day's payments use up what is left of the oldest money; payments beyond
    that come from other funds and have no later effect.  Legs without a
    positive amount and transfers to the same account don't count.

    In the order of arrival, all received money lies on a line, and payments
    have used it up to some point by the end of each day.  The part of a day's
    money before the point reached ``days`` later has passed through.  How
    much is left at the end of a day is the running flow above its lowest
    value so far.  So windows over an account's days are enough, and legs
    are summed per day before.
    """
    amount = F.col("AmountRub").cast("decimal(38,6)")
    daily = (
        legs.where((F.col("AmountRub") > 0) & (F.col("AccountId") != F.col("CounterpartyId")))
        .groupBy("AccountId", F.datediff("DateOp", F.lit(dt.date(1970, 1, 1))).alias("Day"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("Side") == "C", amount)), F.lit(0)).cast("decimal(38,6)").alias("In"),
            F.coalesce(F.sum(F.when(F.col("Side") == "D", amount)), F.lit(0)).cast("decimal(38,6)").alias("Out"),
        )
    )
    by_day = Window.partitionBy("AccountId").orderBy("Day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_day.rangeBetween(Window.unboundedPreceding, days)
    zero = F.lit(0).cast("decimal(38,6)")
    used = (
        daily.withColumns({"Received": F.sum("In").over(so_far), "Flow": F.sum(F.col("In") - F.col("Out")).over(so_far)})
        .withColumn("Lowest", F.least(F.min("Flow").over(so_far), zero))
        .withColumn("Used", F.col("Received") - (F.col("Flow") - F.col("Lowest")))
        .withColumn("UsedLater", F.max("Used").over(later))
    )
    passed = F.greatest(zero, F.least(F.col("In"), F.col("UsedLater") - (F.col("Received") - F.col("In"))))
    totals = used.groupBy("AccountId").agg(F.sum("In").alias("Received"), F.sum(passed).alias("Passed")).where("Received > 0")
    return totals.select(
        "AccountId",
        F.col("Received").cast(WIDE_MONEY).alias("ReceivedRub"),
        F.col("Passed").cast(WIDE_MONEY).alias("PassedRub"),
        (F.col("Passed").cast("double") / F.col("Received").cast("double")).alias("PassedShare"),
    )


def transit_accounts(
    spark: SparkSession,
    root: str,
    start: str | dt.date = HISTORY[0],
    end: str | dt.date = HISTORY[1],
    days: int = 2,
) -> DataFrame:
    """Per account with money received, the share that left again within ``days`` days.

    A high share marks accounts used only to pass money on.  Columns:
    AccountId, ReceivedRub, PassedRub, PassedShare.
    """
    return pass_through(ledger_legs(spark, root, start, end), days)


def payment_cycles(
    spark: SparkSession, root: str, most: int = 4, days: int = 30, share: Decimal = Decimal("0.8")
) -> DataFrame:
    """Payments between clients whose money returns to the payer, a sign of turnover made up for show.

    The money may pass through up to ``most`` payments within ``days`` days,
    each of at least ``share`` of the first and never more.  Returns the first
    payment (ClientId, PayeeId, DateOp, AmountRub), Payments (the fewest of any
    such cycle) and ReturnedOn (the earliest day on which one ends).
    """
    payments = client_payments(spark, root).select(
        F.col("PayerClientId").alias("src"), F.col("PayeeClientId").alias("dst"), F.col("DateOp").alias("day"), F.col("AmountRub").alias("amount")
    )
    found = returning_payments(payments.where("amount > 0"), most, days, share)
    return found.select(
        F.col("src").alias("ClientId"),
        F.col("dst").alias("PayeeId"),
        F.col("day").alias("DateOp"),
        F.col("amount").alias("AmountRub"),
        F.col("steps").alias("Payments"),
        F.col("returned").alias("ReturnedOn"),
    )
