"""Reports over the converted ledger: balances, turnover by class, client and
day, running balances, top accounts, and client-to-client flows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date, month_start
from martflow.functions.money import MONEY, WIDE_MONEY, money_sum
from martflow.operators import ledger
from martflow.operators.rates import convert_postings
from martflow.operators.topk import top_k_per_group
from martflow.plans.bank import bank_tables
from martflow.plans.marts import (
    ACCOUNT_DAY_FACT_DUCKDB,
    LEGS_DUCKDB,
    account_day_fact,
    ledger_legs,
)

START, END = ledger.DEFAULT_WINDOW
# Earlier than any posting.
BEGINNING = dt.date(1000, 1, 1)
# Reports that follow the whole history default to all of October and November 2020.
HISTORY = (dt.date(2020, 10, 1), dt.date(2020, 11, 30))



def _debit():
    return F.col("Side") == "D"


def _credit():
    return F.col("Side") == "C"


def daily_debit_credit_balance(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Per day, kept debit and credit legs and their rouble totals, and the difference."""
    legs = ledger_legs(spark, root, start, end)
    daily = legs.groupBy(F.col("DateOp").alias("CutoffDt")).agg(
        F.count_if(_debit()).alias("DebitLegs"),
        F.count_if(_credit()).alias("CreditLegs"),
        money_sum(F.col("AmountRub"), _debit()).alias("DebitRub"),
        money_sum(F.col("AmountRub"), _credit()).alias("CreditRub"),
    )
    return daily.withColumn("Difference", (F.col("DebitRub") - F.col("CreditRub")).cast(MONEY))


def account_class_daily_turnover(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Per account class (first five characters of the number) and day: accounts and turnover.

    Two aggregation levels: per account first (exact sums), then per class, so
    the distinct-account count needs no separate distinct pass.
    """
    legs = ledger_legs(spark, root, start, end)
    per_account = legs.groupBy(
        F.substring("AccountNum", 1, 5).alias("AccountClass"),
        F.col("DateOp").alias("CutoffDt"),
        "AccountId",
    ).agg(
        F.sum(F.when(_debit(), F.col("AmountRub"))).alias("d"),
        F.sum(F.when(_credit(), F.col("AmountRub"))).alias("c"),
    )
    return per_account.groupBy("AccountClass", "CutoffDt").agg(
        F.count(F.lit(1)).alias("Accounts"),
        F.coalesce(F.sum("d"), F.lit(0)).cast(MONEY).alias("DebitRub"),
        F.coalesce(F.sum("c"), F.lit(0)).cast(MONEY).alias("CreditRub"),
    )


def client_monthly_turnover(
    spark: SparkSession, root: str, start: str | dt.date = HISTORY[0], end: str | dt.date = HISTORY[1]
) -> DataFrame:
    """Per client and month: legs, rouble payments and receipts over all the client's accounts."""
    legs = ledger_legs(spark, root, start, end)
    return legs.groupBy("ClientId", month_start(F.col("DateOp")).alias("Month")).agg(
        F.count(F.lit(1)).alias("Legs"),
        money_sum(F.col("AmountRub"), _debit()).alias("PaidRub"),
        money_sum(F.col("AmountRub"), _credit()).alias("ReceivedRub"),
    )


def account_running_balance(
    spark: SparkSession, root: str, start: str | dt.date = HISTORY[0], end: str | dt.date = HISTORY[1]
) -> DataFrame:
    """Per account and active day: net rouble flow (credits minus debits) and its running total.

    The window runs per account over its active days, at most the days of the
    period, so no partition grows with the ledger.
    """
    legs = ledger_legs(spark, root, start, end)
    signed = F.when(_credit(), F.col("AmountRub")).otherwise(-F.col("AmountRub"))
    daily = legs.groupBy("AccountId", F.col("DateOp").alias("CutoffDt")).agg(
        F.sum(signed).cast(MONEY).alias("NetRub")
    )
    running = Window.partitionBy("AccountId").orderBy("CutoffDt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("RunningNetRub", F.sum("NetRub").over(running).cast(WIDE_MONEY))


def account_statement(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Every kept leg of the window in date order, with its counterparty and the balance after it.

    An account's lines are ordered by date, load time, side, counterparty,
    amount and comment.  The balance starts from the account's legs before the
    window.  Lines are numbered and summed within days, and each day starts
    from the totals of the days before, so no task holds an account's history.
    """
    t = bank_tables(spark, root)
    converted = convert_postings(t.operations, t.rates, BEGINNING, end)
    legs = ledger.split_legs(converted, t.accounts, t.clients, carry=["LoadTs"]).withColumn(
        "Signed", F.when(_credit(), F.col("AmountRub")).otherwise(-F.col("AmountRub")).cast("decimal(38,6)")
    )
    shown = F.col("DateOp") >= F.lit(as_date(start))
    earlier = Window.partitionBy("AccountId").orderBy("DateOp").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        legs.groupBy("AccountId", "DateOp")
        .agg(F.sum("Signed").alias("Net"), F.count_if(shown).alias("Lines"))
        .select(
            "AccountId",
            "DateOp",
            F.coalesce(F.sum("Net").over(earlier), F.lit(0)).alias("Opening"),
            F.coalesce(F.sum("Lines").over(earlier), F.lit(0)).alias("LinesBefore"),
        )
    )
    day = Window.partitionBy("AccountId", "DateOp").orderBy(
        "LoadTs", "Side", "CounterpartyId", "AmountRub", F.col("Comment").asc_nulls_first()
    )
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = legs.where(shown).select(
        "*", F.row_number().over(day).alias("DayLine"), F.sum("Signed").over(so_far).alias("DayBalance")
    )
    return lines.join(days, ["AccountId", "DateOp"]).select(
        "AccountId",
        (F.col("LinesBefore") + F.col("DayLine")).alias("LineNo"),
        "DateOp",
        "Side",
        "CounterpartyId",
        "CpAccountNum",
        "Comment",
        "AmountRub",
        (F.col("Opening") + F.col("DayBalance")).cast("decimal(38,6)").alias("Balance"),
    )


def counterparty_concentration(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Per account and day, how much of its turnover was with its largest counterparty.

    Ties go to the smaller counterparty id.  The share is NULL when the
    day's amounts add up to nothing.
    """
    per_pair = (
        ledger_legs(spark, root, start, end)
        .groupBy("AccountId", F.col("DateOp").alias("CutoffDt"), "CounterpartyId")
        .agg(F.sum("AmountRub").alias("Rub"))
    )
    top = F.max(F.struct("Rub", (-F.col("CounterpartyId")).alias("Order"), "CounterpartyId")).alias("Top")
    total = F.sum("Rub").alias("Total")
    days = per_pair.groupBy("AccountId", "CutoffDt").agg(F.count(F.lit(1)).alias("Counterparties"), top, total)
    return days.select(
        "AccountId",
        "CutoffDt",
        "Counterparties",
        F.col("Top.CounterpartyId").alias("TopCounterpartyId"),
        F.col("Top.Rub").cast("decimal(28,2)").alias("TopRub"),
        F.col("Total").cast("decimal(28,2)").alias("TotalRub"),
        F.when(F.col("Total") != 0, F.col("Top.Rub").cast("double") / F.col("Total").cast("double")).alias("TopShare"),
    )


def top_accounts_by_turnover(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    k: int = 10,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
) -> DataFrame:
    """Per day, the ``k`` accounts with the largest total turnover (ties: smaller AccountId)."""
    fact = account_day_fact(spark, root, start, end, individual_codes)
    ranked = top_k_per_group(
        fact.select("CutoffDt", "AccountId", "ClientId", "TotalAmt"),
        ["CutoffDt"],
        [F.col("TotalAmt").desc(), F.col("AccountId").asc()],
        k,
    )
    return ranked.select("CutoffDt", "Rank", "AccountId", "ClientId", "TotalAmt")


def _owned_postings(spark: SparkSession, root: str, start, end, days=None) -> DataFrame:
    """Converted postings whose two accounts and owners are known, with both owners."""
    t = bank_tables(spark, root)
    dim = ledger.known_accounts(t.accounts, t.clients).select("AccountId", "ClientId")
    converted = convert_postings(t.operations, t.rates, start, end, days)
    payer = dim.select(F.col("AccountId").alias("db_id"), F.col("ClientId").alias("PayerClientId"))
    payee = dim.select(F.col("AccountId").alias("cr_id"), F.col("ClientId").alias("PayeeClientId"))
    return converted.join(payer, converted["AccountDB"] == payer["db_id"], "inner").join(
        payee, converted["AccountCR"] == payee["cr_id"], "inner"
    )


def client_payments(spark: SparkSession, root: str) -> DataFrame:
    """All converted postings between accounts of two different known clients, of any date."""
    days = [r.DateOp for r in bank_tables(spark, root).operations.select("DateOp").dropna().distinct().collect()]
    if not days:
        return _owned_postings(spark, root, *HISTORY)
    owned = _owned_postings(spark, root, min(days), max(days), days)
    return owned.where(F.col("PayerClientId") != F.col("PayeeClientId"))


def intra_client_transfers(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Converted postings between two accounts of one client."""
    owned = _owned_postings(spark, root, start, end)
    return owned.where(F.col("PayerClientId") == F.col("PayeeClientId")).select(
        F.col("PayerClientId").alias("ClientId"),
        "AccountDB",
        "AccountCR",
        "DateOp",
        "AmountRub",
        (F.col("AccountDB") == F.col("AccountCR")).alias("SameAccount"),
    )


def client_counterparty_pairs(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Per paying and receiving client: postings and rouble amount."""
    owned = _owned_postings(spark, root, start, end)
    return owned.groupBy("PayerClientId", "PayeeClientId").agg(
        F.count(F.lit(1)).alias("Postings"),
        F.sum("AmountRub").cast(MONEY).alias("AmountRub"),
    )


# Independent DuckDB statements of the same results (default parameters), over
# the source tables registered as views under their names; used by the tests.
# They build on the legs statement of the marts module.
def _legs_duckdb(start: str, end: str) -> str:
    return LEGS_DUCKDB.replace("2020-11-01", start).replace("2020-11-04", end)


DAILY_DEBIT_CREDIT_BALANCE_DUCKDB = _legs_duckdb("2020-11-01", "2020-11-04") + """
SELECT DateOp, count(*) FILTER (WHERE Side = 'D'), count(*) FILTER (WHERE Side = 'C'),
       CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D'), 0) AS DECIMAL(18,2)) AS d,
       CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C'), 0) AS DECIMAL(18,2)) AS c,
       CAST(d - c AS DECIMAL(18,2))
FROM legs GROUP BY DateOp
"""

ACCOUNT_CLASS_DAILY_TURNOVER_DUCKDB = _legs_duckdb("2020-11-01", "2020-11-04") + """
SELECT substring(AccountNum, 1, 5), DateOp, count(DISTINCT AccountId),
       CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D'), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C'), 0) AS DECIMAL(18,2))
FROM legs GROUP BY 1, 2
"""

CLIENT_MONTHLY_TURNOVER_DUCKDB = _legs_duckdb("2020-10-01", "2020-11-30") + """
SELECT ClientId, CAST(date_trunc('month', DateOp) AS DATE), count(*),
       CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D'), 0) AS DECIMAL(18,2)),
       CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C'), 0) AS DECIMAL(18,2))
FROM legs GROUP BY 1, 2
"""

ACCOUNT_RUNNING_BALANCE_DUCKDB = _legs_duckdb("2020-10-01", "2020-11-30") + """
, daily AS (
    SELECT AccountId, DateOp,
           CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C'), 0)
                - coalesce(sum(AmountRub) FILTER (WHERE Side = 'D'), 0) AS DECIMAL(18,2)) AS NetRub
    FROM legs GROUP BY AccountId, DateOp
)
SELECT a.AccountId, a.DateOp, a.NetRub,
       CAST((SELECT sum(b.NetRub) FROM daily b
             WHERE b.AccountId = a.AccountId AND b.DateOp <= a.DateOp) AS DECIMAL(28,2))
FROM daily a
"""

INTRA_CLIENT_TRANSFERS_DUCKDB = """
WITH rate AS (
    SELECT Currency, RateDate, max(Rate) AS Rate FROM currency_rate GROUP BY Currency, RateDate
), conv AS (
    SELECT o.AccountDB, o.AccountCR, o.DateOp, CAST(o.Amount AS DECIMAL(25,2)) * r.Rate AS AmountRub
    FROM ledger_operation o
    ASOF JOIN rate r ON o.Currency = r.Currency AND o.DateOp >= r.RateDate
    WHERE o.DateOp BETWEEN DATE '2020-11-01' AND DATE '2020-11-04'
), owner AS (
    SELECT a.AccountId, a.ClientId FROM bank_account a
    WHERE a.ClientId IN (SELECT ClientId FROM bank_client)
)
SELECT d.ClientId, c.AccountDB, c.AccountCR, c.DateOp, c.AmountRub, c.AccountDB = c.AccountCR
FROM conv c JOIN owner d ON d.AccountId = c.AccountDB JOIN owner e ON e.AccountId = c.AccountCR
WHERE d.ClientId = e.ClientId
"""

CLIENT_COUNTERPARTY_PAIRS_DUCKDB = INTRA_CLIENT_TRANSFERS_DUCKDB.replace(
    "SELECT d.ClientId, c.AccountDB, c.AccountCR, c.DateOp, c.AmountRub, c.AccountDB = c.AccountCR",
    "SELECT d.ClientId, e.ClientId, count(*), CAST(sum(c.AmountRub) AS DECIMAL(18,2))",
).replace("WHERE d.ClientId = e.ClientId", "GROUP BY d.ClientId, e.ClientId")

TOP_ACCOUNTS_BY_TURNOVER_DUCKDB = (
    "SELECT CutoffDt, CAST(rn AS INTEGER), AccountId, ClientId, TotalAmt FROM ("
    "SELECT *, row_number() OVER (PARTITION BY CutoffDt ORDER BY TotalAmt DESC, AccountId) AS rn "
    "FROM (" + ACCOUNT_DAY_FACT_DUCKDB + ")) WHERE rn <= 10"
)
