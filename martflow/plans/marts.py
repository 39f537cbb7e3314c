"""The three daily marts and the jobs that store them.

- ``corporate_payments``: seven rouble payment measures per account and day.
- ``corporate_account``: account attributes and total turnover per account and day.
- ``corporate_info``: client attributes and total turnover per client and day.

All three derive from one account-day fact (:func:`account_day_fact`): postings
of the reporting window converted at the rate in force, split into legs on
known accounts, and summed per account and day.  Only account-days with
postings appear; there is no calendar fill.  Individuals' accounts are
included despite the ``corporate_`` names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from martflow.functions.money import MONEY
from martflow.operators import ledger
from martflow.operators.masks import params_masks
from martflow.plans.bank import bank_tables
from martflow.session import output_folder
from martflow.sources import sinks

START, END = ledger.DEFAULT_WINDOW

PAYMENTS = "corporate_payments"
ACCOUNT = "corporate_account"
INFO = "corporate_info"
MART_NAMES = (PAYMENTS, ACCOUNT, INFO)

PAYMENTS_COLUMNS = [
    "AccountId",
    "ClientId",
    "PaymentAmt",
    "EnrollementAmt",
    "TaxAmt",
    "ClearAmt",
    "CarsAmt",
    "FoodAmt",
    "FLAmt",
    "CutoffDt",
]
ACCOUNT_COLUMNS = ["AccountId", "AccountNum", "DateOpen", "ClientId", "ClientName", "TotalAmt", "CutoffDt"]
INFO_COLUMNS = ["ClientId", "ClientName", "Type", "Form", "RegisterDate", "TotalAmt", "CutoffDt"]



def _money_fields(names: Sequence[str]) -> list[StructField]:
    return [StructField(n, MONEY) for n in names]


MART_SCHEMAS = {
    PAYMENTS: StructType(
        [StructField("AccountId", LongType()), StructField("ClientId", LongType())]
        + _money_fields(PAYMENTS_COLUMNS[2:9])
        + [StructField("CutoffDt", DateType())]
    ),
    ACCOUNT: StructType(
        [
            StructField("AccountId", LongType()),
            StructField("AccountNum", StringType()),
            StructField("DateOpen", DateType()),
            StructField("ClientId", LongType()),
            StructField("ClientName", StringType()),
            StructField("TotalAmt", MONEY),
            StructField("CutoffDt", DateType()),
        ]
    ),
    INFO: StructType(
        [
            StructField("ClientId", LongType()),
            StructField("ClientName", StringType()),
            StructField("Type", StringType()),
            StructField("Form", StringType()),
            StructField("RegisterDate", DateType()),
            StructField("TotalAmt", MONEY),
            StructField("CutoffDt", DateType()),
        ]
    ),
}

MART_SORT = {PAYMENTS: ["AccountId"], ACCOUNT: ["AccountId"], INFO: ["ClientId"]}


def account_day_fact(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
) -> DataFrame:
    """All mart measures and attributes per active account and day."""
    t = bank_tables(spark, root)
    return ledger.account_day_fact(
        t.operations,
        t.rates,
        t.accounts,
        t.clients,
        params_masks(t.params),
        start,
        end,
        individual_codes,
    )


def marts_from_fact(fact: DataFrame) -> dict[str, DataFrame]:
    """The three marts as projections and one roll-up of the fact."""
    payments = fact.select(*PAYMENTS_COLUMNS)
    account = fact.select(*ACCOUNT_COLUMNS)
    info = (
        fact.groupBy("ClientId", "CutoffDt", "ClientName", "Type", "Form", "RegisterDate")
        .agg(F.sum("TotalAmt").cast(MONEY).alias("TotalAmt"))
        .select(*INFO_COLUMNS)
    )
    return {PAYMENTS: payments, ACCOUNT: account, INFO: info}


def write_mart(df: DataFrame, name: str, path: str, layout: str = sinks.PARTITIONED) -> None:
    """Overwrite a stored mart, partitioned by CutoffDt unless the layout is ``single``."""
    sinks.write_parquet(df, path, partition_by="CutoffDt", layout=layout, sort_by=MART_SORT[name])


def read_mart(spark: SparkSession, name: str, path: str) -> DataFrame:
    return sinks.read_parquet(spark, path, MART_SCHEMAS[name]).select(*MART_SCHEMAS[name].names)


def _stored_mart(
    spark: SparkSession,
    root: str,
    name: str,
    start: str | dt.date,
    end: str | dt.date,
    individual_codes: Sequence[str],
    out: str | None,
) -> DataFrame:
    fact = account_day_fact(spark, root, start, end, individual_codes)
    path = out or output_folder(spark, name)
    write_mart(marts_from_fact(fact)[name], name, path)
    return read_mart(spark, name, path)


def corporate_payments(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
    out: str | None = None,
) -> DataFrame:
    """Build and store the payments mart (partitioned by CutoffDt); return it as stored."""
    return _stored_mart(spark, root, PAYMENTS, start, end, individual_codes, out)


def corporate_account(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
    out: str | None = None,
) -> DataFrame:
    """Build and store the account mart (partitioned by CutoffDt); return it as stored."""
    return _stored_mart(spark, root, ACCOUNT, start, end, individual_codes, out)


def corporate_info(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
    out: str | None = None,
) -> DataFrame:
    """Build and store the client mart (partitioned by CutoffDt); return it as stored."""
    return _stored_mart(spark, root, INFO, start, end, individual_codes, out)


def publish_marts(
    spark: SparkSession,
    fact: DataFrame,
    out_root: str,
    layout: str = sinks.PER_DATE,
) -> DataFrame:
    """Write the three marts of one fact under ``out_root`` and report them.

    The fact is persisted so the three writes share one computation, and
    released afterwards.  Returns Mart, Layout, RowCount, DateCount, FileCount,
    counted from what was written.
    """
    fact = fact.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marts = marts_from_fact(fact)
        for name in MART_NAMES:
            write_mart(marts[name], name, f"{out_root.rstrip('/')}/{name}", layout)
    finally:
        fact.unpersist()
    rows = []
    for name in MART_NAMES:
        stored = read_mart(spark, name, f"{out_root.rstrip('/')}/{name}")
        counts = stored.agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("CutoffDt").alias("dates")
        ).first()
        files = [f for f in stored.inputFiles() if f.endswith(".parquet")]
        rows.append((name, layout, counts["rows"], counts["dates"], len(files)))
    return spark.createDataFrame(
        rows, "Mart string, Layout string, RowCount bigint, DateCount bigint, FileCount bigint"
    )


def marts_publish(
    spark: SparkSession,
    root: str,
    layout: str = sinks.PER_DATE,
    out_root: str | None = None,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
) -> DataFrame:
    """Compute the fact once, store the three marts in ``layout``, report what was written."""
    fact = account_day_fact(spark, root, start, end, individual_codes)
    return publish_marts(spark, fact, out_root or output_folder(spark, "marts"), layout)


def ledger_legs(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END
) -> DataFrame:
    """Debit and credit legs of the converted postings of the window."""
    t = bank_tables(spark, root)
    return ledger.ledger_legs(t.operations, t.rates, t.accounts, t.clients, start, end)


def own_account_amts(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
) -> DataFrame:
    """Per account and day, the four own-account measures: the class and owner type tested
    are the account's own, not its counterparty's."""
    legs = ledger_legs(spark, root, start, end)
    return ledger.sum_legs(
        legs,
        ["AccountId", F.col("DateOp").alias("CutoffDt")],
        ledger.own_account_measures(individual_codes),
    )


# Independent statements of the same results in DuckDB SQL, over the source
# tables registered as views under their own names, with the default window.
# The test suite runs them to check the Spark plans.  They convert with an
# ASOF join, flag texts with EXISTS over the mask rows and form legs with
# UNION ALL, unlike the Spark plan.
LEGS_DUCKDB = r"""
WITH rate AS (
    SELECT Currency, RateDate, max(Rate) AS Rate
    FROM currency_rate GROUP BY Currency, RateDate
), conv AS (
    SELECT o.*, r.RateDate, r.Rate, CAST(o.Amount AS DECIMAL(25,2)) * r.Rate AS AmountRub
    FROM ledger_operation o
    ASOF JOIN rate r ON o.Currency = r.Currency AND o.DateOp >= r.RateDate
    WHERE o.DateOp BETWEEN DATE '2020-11-01' AND DATE '2020-11-04'
), masks AS (
    SELECT ParamName, regexp_replace(Value, '^\s+|\s+$', '', 'g') AS Mask
    FROM calc_params WHERE ParamName IN ('list1', 'list2')
), flagged AS (
    SELECT c.*,
        EXISTS (SELECT 1 FROM masks m WHERE m.ParamName = 'list1' AND m.Mask <> ''
                AND c.Comment LIKE m.Mask) AS vehicle,
        EXISTS (SELECT 1 FROM masks m WHERE m.ParamName = 'list2' AND m.Mask <> ''
                AND c.Comment LIKE m.Mask) AS food
    FROM conv c
), acct AS (
    SELECT a.AccountId, a.AccountNum, a.ClientId, a.DateOpen,
           c.ClientName, c.Type, c.Form, c.RegisterDate
    FROM bank_account a JOIN bank_client c ON a.ClientId = c.ClientId
), legs AS (
    SELECT 'D' AS Side, own.AccountId, own.ClientId, own.AccountNum, own.Type AS ClientType,
           f.AccountCR AS CounterpartyId, cp.AccountNum AS CpAccountNum, cp.Type AS CpClientType,
           f.DateOp, f.AmountRub, f.Comment, f.vehicle, f.food
    FROM flagged f JOIN acct own ON own.AccountId = f.AccountDB
    LEFT JOIN acct cp ON cp.AccountId = f.AccountCR
    UNION ALL
    SELECT 'C', own.AccountId, own.ClientId, own.AccountNum, own.Type,
           f.AccountDB, cp.AccountNum, cp.Type,
           f.DateOp, f.AmountRub, f.Comment, f.vehicle, f.food
    FROM flagged f JOIN acct own ON own.AccountId = f.AccountCR
    LEFT JOIN acct cp ON cp.AccountId = f.AccountDB
)
"""

LEDGER_LEGS_DUCKDB = LEGS_DUCKDB + """
SELECT Side, AccountId, ClientId, AccountNum, ClientType, CounterpartyId, CpAccountNum,
       CpClientType, DateOp, AmountRub, Comment
FROM legs
"""

_FACT_DUCKDB = LEGS_DUCKDB + """
, sums AS (
    SELECT AccountId, DateOp AS CutoffDt,
        CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D'), 0) AS DECIMAL(18,2)) AS PaymentAmt,
        CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C'), 0) AS DECIMAL(18,2)) AS EnrollementAmt,
        CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D' AND CpAccountNum LIKE '40702%'), 0)
             AS DECIMAL(18,2)) AS TaxAmt,
        CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C' AND CpAccountNum LIKE '40802%'), 0)
             AS DECIMAL(18,2)) AS ClearAmt,
        CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D' AND NOT vehicle), 0)
             AS DECIMAL(18,2)) AS CarsAmt,
        CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C' AND food), 0)
             AS DECIMAL(18,2)) AS FoodAmt,
        CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D' AND CpClientType IN ('ФЛ', 'Ф')), 0)
             AS DECIMAL(18,2)) AS FLAmt
    FROM legs GROUP BY AccountId, DateOp
), fact AS (
    SELECT s.AccountId, a.ClientId, s.CutoffDt, s.PaymentAmt, s.EnrollementAmt, s.TaxAmt,
           s.ClearAmt, s.CarsAmt, s.FoodAmt, s.FLAmt,
           CAST(s.PaymentAmt + s.EnrollementAmt AS DECIMAL(18,2)) AS TotalAmt,
           a.AccountNum, a.DateOpen, a.ClientName, a.Type, a.Form, a.RegisterDate
    FROM sums s JOIN acct a ON a.AccountId = s.AccountId
)
"""

ACCOUNT_DAY_FACT_DUCKDB = _FACT_DUCKDB + "SELECT * FROM fact"

CORPORATE_PAYMENTS_DUCKDB = _FACT_DUCKDB + """
SELECT AccountId, ClientId, PaymentAmt, EnrollementAmt, TaxAmt, ClearAmt, CarsAmt, FoodAmt,
       FLAmt, CutoffDt
FROM fact
"""

CORPORATE_ACCOUNT_DUCKDB = _FACT_DUCKDB + """
SELECT AccountId, AccountNum, DateOpen, ClientId, ClientName, TotalAmt, CutoffDt FROM fact
"""

CORPORATE_INFO_DUCKDB = _FACT_DUCKDB + """
SELECT ClientId, any_value(ClientName), any_value(Type), any_value(Form),
       any_value(RegisterDate), CAST(sum(TotalAmt) AS DECIMAL(18,2)), CutoffDt
FROM fact GROUP BY ClientId, CutoffDt
"""

OWN_ACCOUNT_AMTS_DUCKDB = LEGS_DUCKDB + """
SELECT AccountId, DateOp AS CutoffDt,
    CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D' AND AccountNum LIKE '40702%'), 0)
         AS DECIMAL(18,2)) AS OwnTaxAmt,
    CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C' AND AccountNum LIKE '40802%'), 0)
         AS DECIMAL(18,2)) AS OwnClearAmt,
    CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'C' AND ClientType IN ('ФЛ', 'Ф')), 0)
         AS DECIMAL(18,2)) AS FLReceivedAmt,
    CAST(coalesce(sum(AmountRub) FILTER (WHERE Side = 'D' AND ClientType IN ('ФЛ', 'Ф')), 0)
         AS DECIMAL(18,2)) AS FLPaidAmt
FROM legs GROUP BY AccountId, DateOp
"""

MARTS_PUBLISH_DUCKDB = _FACT_DUCKDB + """
SELECT 'corporate_payments', 'per_date', count(*), count(DISTINCT CutoffDt), count(DISTINCT CutoffDt)
FROM fact
UNION ALL
SELECT 'corporate_account', 'per_date', count(*), count(DISTINCT CutoffDt), count(DISTINCT CutoffDt)
FROM fact
UNION ALL
SELECT 'corporate_info', 'per_date', count(DISTINCT (ClientId, CutoffDt)), count(DISTINCT CutoffDt),
       count(DISTINCT CutoffDt)
FROM fact
"""
