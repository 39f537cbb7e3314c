"""Data-quality checks on the bank tables, run before the marts are built.

They find what the marts would silently drop or misread: postings on unknown
accounts, accounts of unknown owners, re-sent postings, malformed client
codes and account numbers, and postings that arrived late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date, utc_date
from martflow.functions.masks import trimmed
from martflow.operators import ledger
from martflow.operators.joins import bounded_broadcast
from martflow.operators.rates import window_postings
from martflow.sources import tables

START, END = ledger.DEFAULT_WINDOW
# Time of the previous mart build: the morning after the reporting window.
PREVIOUS_BUILD = dt.datetime(2020, 11, 5, 6, 0, 0, tzinfo=dt.timezone.utc)

POSTING_COLUMNS = ["AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment", "LoadTs"]


def _posting_accounts(ops: DataFrame) -> DataFrame:
    """One row per posting and distinct account it touches (a self-transfer once)."""
    return ops.select(F.explode(F.array_distinct(F.array("AccountDB", "AccountCR"))).alias("AccountId"))


def _posting_counts(ops: DataFrame, accounts: DataFrame) -> DataFrame:
    """AccountId, PostingCount for ``accounts``: postings naming the account on either side.

    The postings are first narrowed to the given accounts (broadcast when the
    set is small), then counted with partial aggregation.
    """
    ids = bounded_broadcast(accounts.select("AccountId").distinct())
    touched = _posting_accounts(ops).join(ids, "AccountId", "left_semi")
    return touched.groupBy("AccountId").agg(F.count(F.lit(1)).alias("PostingCount"))


def orphan_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings naming a debit or credit account missing from the account table.

    The missing ids are found first, from distinct ids alone.  They are few, so
    whole postings are usually not shuffled.
    """
    ops = tables.read_table(spark, root, tables.OPERATION)
    accounts = tables.read_table(spark, root, tables.ACCOUNT).select("AccountId")
    missing = bounded_broadcast(_posting_accounts(ops).distinct().join(accounts, "AccountId", "left_anti"))
    db = missing.select(F.col("AccountId").alias("_db"), F.lit(True).alias("_db_missing"))
    cr = missing.select(F.col("AccountId").alias("_cr"), F.lit(True).alias("_cr_missing"))
    flagged = ops.join(db, ops["AccountDB"].eqNullSafe(db["_db"]), "left").join(
        cr, ops["AccountCR"].eqNullSafe(cr["_cr"]), "left"
    )
    db_missing, cr_missing = F.col("_db_missing").isNotNull(), F.col("_cr_missing").isNotNull()
    side = (
        F.when(db_missing & cr_missing, "both").when(db_missing, "D").when(cr_missing, "C")
    )
    return flagged.where(db_missing | cr_missing).select(*POSTING_COLUMNS, side.alias("MissingSide"))


def ownerless_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose owner is missing from the client table, with their posting count."""
    accounts = tables.read_table(spark, root, tables.ACCOUNT)
    clients = tables.read_table(spark, root, tables.CLIENT).select("ClientId")
    ownerless = accounts.join(clients, "ClientId", "left_anti").select(
        "AccountId", "AccountNum", "ClientId", "DateOpen"
    )
    counts = _posting_counts(tables.read_table(spark, root, tables.OPERATION), ownerless)
    return ownerless.join(counts, "AccountId", "left").select(
        "AccountId",
        "AccountNum",
        "ClientId",
        "DateOpen",
        F.coalesce("PostingCount", F.lit(0)).alias("PostingCount"),
    )


def account_number_check(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose number is not exactly twenty digits, with length, digits and postings."""
    accounts = tables.read_table(spark, root, tables.ACCOUNT)
    bad = accounts.where(~F.col("AccountNum").rlike(r"^[0-9]{20}\z")).select(
        "AccountId",
        "AccountNum",
        "ClientId",
        F.length("AccountNum").cast("int").alias("Length"),
        F.regexp_replace("AccountNum", "[^0-9]", "").alias("Digits"),
    )
    counts = _posting_counts(tables.read_table(spark, root, tables.OPERATION), bad)
    return bad.join(counts, "AccountId", "left").select(
        "AccountId",
        "AccountNum",
        "ClientId",
        "Length",
        "Digits",
        F.coalesce("PostingCount", F.lit(0)).alias("Postings"),
    )


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct postings delivered two or more times, with Copies."""
    ops = tables.read_table(spark, root, tables.OPERATION)
    return (
        ops.groupBy(*POSTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .where(F.col("Copies") >= 2)
    )


def client_quality_report(
    spark: SparkSession,
    root: str,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
    legal_entity_codes: Sequence[str] = ledger.LEGAL_ENTITY_CODES,
) -> DataFrame:
    """Clients whose type, form or name the marts would misread, with the Issues found."""
    clients = tables.read_table(spark, root, tables.CLIENT)
    client_type = F.col("Type")
    known = list(individual_codes) + list(legal_entity_codes)
    short = [c for c in known if len(c) == 1]
    checks = [
        ("type_null", client_type.isNull()),
        ("type_unknown", client_type.isNotNull() & ~client_type.isin(*known)),
        ("type_short", client_type.isin(*short)),
        ("form_missing", client_type.isin(*legal_entity_codes) & F.col("Form").isNull()),
        ("name_padded", F.col("ClientName") != trimmed(F.col("ClientName"))),
        ("register_date_null", F.col("RegisterDate").isNull()),
    ]
    issues = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return clients.select("ClientId", "ClientName", "Type", issues.alias("Issues")).where(
        F.size("Issues") > 0
    )


def late_postings(spark: SparkSession, root: str, allowed_lag_days: int = 1) -> DataFrame:
    """Postings whose UTC load date is more than ``allowed_lag_days`` after DateOp."""
    ops = tables.read_table(spark, root, tables.OPERATION)
    lag = F.datediff(utc_date(F.col("LoadTs")), F.col("DateOp")).cast("int")
    return ops.select(*POSTING_COLUMNS, lag.alias("LagDays")).where(
        F.col("LagDays") > allowed_lag_days
    )


def mart_days_to_restate(
    spark: SparkSession,
    root: str,
    previous_build: dt.datetime = PREVIOUS_BUILD,
    start: str | dt.date = START,
    end: str | dt.date = END,
) -> DataFrame:
    """Window dates with postings loaded after ``previous_build``: CutoffDt, NewPostings, LatestLoadTs."""
    ops = window_postings(tables.read_table(spark, root, tables.OPERATION), as_date(start), as_date(end))
    return (
        ops.where(F.col("LoadTs") > F.lit(previous_build))
        .groupBy(F.col("DateOp").alias("CutoffDt"))
        .agg(F.count(F.lit(1)).alias("NewPostings"), F.max("LoadTs").alias("LatestLoadTs"))
    )


# Independent DuckDB statements of the same results (default parameters), over
# the source tables registered as views under their names; used by the tests.
ORPHAN_POSTINGS_DUCKDB = """
SELECT o.*,
       CASE WHEN a.AccountId IS NULL AND b.AccountId IS NULL THEN 'both'
            WHEN a.AccountId IS NULL THEN 'D' ELSE 'C' END
FROM ledger_operation o
LEFT JOIN bank_account a ON a.AccountId = o.AccountDB
LEFT JOIN bank_account b ON b.AccountId = o.AccountCR
WHERE a.AccountId IS NULL OR b.AccountId IS NULL
"""

OWNERLESS_ACCOUNTS_DUCKDB = """
SELECT a.AccountId, a.AccountNum, a.ClientId, a.DateOpen,
       (SELECT count(*) FROM ledger_operation o
        WHERE o.AccountDB = a.AccountId OR o.AccountCR = a.AccountId)
FROM bank_account a
WHERE NOT EXISTS (SELECT 1 FROM bank_client c WHERE c.ClientId = a.ClientId)
"""

ACCOUNT_NUMBER_CHECK_DUCKDB = """
SELECT a.AccountId, a.AccountNum, a.ClientId, CAST(length(a.AccountNum) AS INTEGER),
       regexp_replace(a.AccountNum, '[^0-9]', '', 'g'),
       (SELECT count(*) FROM ledger_operation o
        WHERE o.AccountDB = a.AccountId OR o.AccountCR = a.AccountId)
FROM bank_account a
WHERE NOT regexp_full_match(a.AccountNum, '[0-9]{20}')
"""

DUPLICATE_POSTINGS_DUCKDB = """
SELECT AccountDB, AccountCR, DateOp, Amount, Currency, Comment, LoadTs, count(*)
FROM ledger_operation GROUP BY ALL HAVING count(*) >= 2
"""

CLIENT_QUALITY_REPORT_DUCKDB = r"""
SELECT ClientId, ClientName, Type, issues FROM (
    SELECT *, list_filter([
        CASE WHEN Type IS NULL THEN 'type_null' END,
        CASE WHEN Type IS NOT NULL AND Type NOT IN ('ФЛ', 'Ф', 'ЮЛ', 'Ю') THEN 'type_unknown' END,
        CASE WHEN Type IN ('Ф', 'Ю') THEN 'type_short' END,
        CASE WHEN Type IN ('ЮЛ', 'Ю') AND Form IS NULL THEN 'form_missing' END,
        CASE WHEN ClientName <> regexp_replace(ClientName, '^\s+|\s+$', '', 'g') THEN 'name_padded' END,
        CASE WHEN RegisterDate IS NULL THEN 'register_date_null' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM bank_client
) WHERE len(issues) > 0
"""

LATE_POSTINGS_DUCKDB = """
SELECT *, CAST(CAST(LoadTs AS DATE) - DateOp AS INTEGER) AS lag
FROM ledger_operation WHERE CAST(LoadTs AS DATE) - DateOp > 1
"""

MART_DAYS_TO_RESTATE_DUCKDB = """
SELECT DateOp, count(*), max(LoadTs) FROM ledger_operation
WHERE DateOp BETWEEN DATE '2020-11-01' AND DATE '2020-11-04'
  AND LoadTs > TIMESTAMPTZ '2020-11-05 06:00:00+00'
GROUP BY DateOp
"""
