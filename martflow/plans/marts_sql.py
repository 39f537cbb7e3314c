"""The three marts in Spark SQL over temporary views of the source tables.

The views carry the bank's short table names: ``Client``, ``Account``,
``Operation``, ``Rate`` and ``ParamsTech``.  The statements follow the same
plan as the DataFrame marts (daily rate rows, an equi-join, one split into
legs, one aggregation) so the two builds can be compared and timed against
each other.  Mask patterns and the window are bound as named parameters: a
bound value is a literal, so Catalyst still turns ``%word%`` into a
substring test.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from martflow.functions.calendar import as_date
from martflow.functions.masks import like_pattern
from martflow.operators import ledger
from martflow.operators.joins import DEFAULT_BROADCAST_ROWS
from martflow.operators.masks import FOOD_LIST, VEHICLE_LIST, configured_masks, params_masks
from martflow.plans.bank import bank_tables
from martflow.plans.marts import ACCOUNT, INFO, MART_NAMES, PAYMENTS
from martflow.session import output_folder

START, END = ledger.DEFAULT_WINDOW

TIMINGS = "Mart string, Seconds double"
VIEW_NAMES = {
    "clients": "Client",
    "accounts": "Account",
    "operations": "Operation",
    "rates": "Rate",
    "params": "ParamsTech",
}

DAILY_RATES_SQL = """
WITH rate_by_date AS (
    SELECT Currency, RateDate, max(Rate) AS Rate FROM Rate GROUP BY Currency, RateDate
), intervals AS (
    SELECT Currency, RateDate AS ValidFrom,
           lead(RateDate) OVER (PARTITION BY Currency ORDER BY RateDate) AS ValidTo, Rate
    FROM rate_by_date
)
SELECT Currency AS RateCurrency,
       explode(sequence(greatest(ValidFrom, :start),
                        least(coalesce(date_sub(ValidTo, 1), :end), :end))) AS RateDay,
       Rate
FROM intervals
WHERE ValidFrom <= :end AND (ValidTo IS NULL OR ValidTo > :start)
"""

FACT_SQL = """
WITH converted AS (
    SELECT {hint} o.AccountDB, o.AccountCR, o.DateOp, o.Comment,
           CAST(o.Amount * d.Rate AS DECIMAL(31,6)) AS AmountRub,
           coalesce({vehicle}, false) AS VehicleHit,
           coalesce({food}, false) AS FoodHit
    FROM Operation o
    JOIN DailyRate d ON o.Currency = d.RateCurrency AND o.DateOp = d.RateDay
    WHERE o.DateOp BETWEEN :start AND :end
), owner AS (
    SELECT a.AccountId, a.AccountNum, a.ClientId, a.DateOpen,
           c.ClientName, c.Type, c.Form, c.RegisterDate
    FROM Account a JOIN Client c ON a.ClientId = c.ClientId
), legs AS (
    SELECT leg.*, p.DateOp, p.AmountRub, p.VehicleHit, p.FoodHit
    FROM converted p
    LEFT JOIN owner db ON db.AccountId = p.AccountDB
    LEFT JOIN owner cr ON cr.AccountId = p.AccountCR
    LATERAL VIEW inline(filter(array(
        named_struct('Side', 'D', 'AccountId', p.AccountDB, 'Known', db.AccountId IS NOT NULL,
                     'ClientId', db.ClientId, 'AccountNum', db.AccountNum, 'DateOpen', db.DateOpen,
                     'ClientName', db.ClientName, 'Type', db.Type, 'Form', db.Form,
                     'RegisterDate', db.RegisterDate,
                     'CpAccountNum', cr.AccountNum, 'CpClientType', cr.Type),
        named_struct('Side', 'C', 'AccountId', p.AccountCR, 'Known', cr.AccountId IS NOT NULL,
                     'ClientId', cr.ClientId, 'AccountNum', cr.AccountNum, 'DateOpen', cr.DateOpen,
                     'ClientName', cr.ClientName, 'Type', cr.Type, 'Form', cr.Form,
                     'RegisterDate', cr.RegisterDate,
                     'CpAccountNum', db.AccountNum, 'CpClientType', db.Type)
    ), x -> x.Known)) leg
)
SELECT AccountId, ClientId, DateOp AS CutoffDt,
    CAST(coalesce(sum(CASE WHEN Side = 'D' THEN AmountRub END), 0) AS DECIMAL(18,2)) AS PaymentAmt,
    CAST(coalesce(sum(CASE WHEN Side = 'C' THEN AmountRub END), 0) AS DECIMAL(18,2)) AS EnrollementAmt,
    CAST(coalesce(sum(CASE WHEN Side = 'D' AND startswith(CpAccountNum, '40702')
                           THEN AmountRub END), 0) AS DECIMAL(18,2)) AS TaxAmt,
    CAST(coalesce(sum(CASE WHEN Side = 'C' AND startswith(CpAccountNum, '40802')
                           THEN AmountRub END), 0) AS DECIMAL(18,2)) AS ClearAmt,
    CAST(coalesce(sum(CASE WHEN Side = 'D' AND NOT VehicleHit THEN AmountRub END), 0)
         AS DECIMAL(18,2)) AS CarsAmt,
    CAST(coalesce(sum(CASE WHEN Side = 'C' AND FoodHit THEN AmountRub END), 0)
         AS DECIMAL(18,2)) AS FoodAmt,
    CAST(coalesce(sum(CASE WHEN Side = 'D' AND CpClientType IN ({individual})
                           THEN AmountRub END), 0) AS DECIMAL(18,2)) AS FLAmt,
    AccountNum, DateOpen, ClientName, Type, Form, RegisterDate
FROM legs
GROUP BY AccountId, ClientId, DateOp, AccountNum, DateOpen, ClientName, Type, Form, RegisterDate
"""

PAYMENTS_SQL = """
SELECT AccountId, ClientId, PaymentAmt, EnrollementAmt, TaxAmt, ClearAmt, CarsAmt, FoodAmt, FLAmt,
       CutoffDt
FROM AccountDayFact
"""

ACCOUNT_SQL = """
SELECT AccountId, AccountNum, DateOpen, ClientId, ClientName,
       CAST(PaymentAmt + EnrollementAmt AS DECIMAL(18,2)) AS TotalAmt, CutoffDt
FROM AccountDayFact
"""

INFO_SQL = """
SELECT ClientId, ClientName, Type, Form, RegisterDate,
       CAST(sum(PaymentAmt + EnrollementAmt) AS DECIMAL(18,2)) AS TotalAmt, CutoffDt
FROM AccountDayFact
GROUP BY ClientId, CutoffDt, ClientName, Type, Form, RegisterDate
"""


def register_source_views(spark: SparkSession, root: str) -> None:
    """Register the bank tables as temporary views under their short names."""
    t = bank_tables(spark, root)
    for attr, view in VIEW_NAMES.items():
        getattr(t, attr).createOrReplaceTempView(view)


def _like_any(column: str, masks: list[str], prefix: str, args: dict) -> str:
    """A condition over named parameters, nested evenly so that long lists stay shallow."""
    if not masks:
        return "false"
    if len(masks) > 50:
        half = len(masks) // 2
        return f"({_like_any(column, masks[:half], prefix, args)} OR {_like_any(column, masks[half:], prefix, args)})"
    names = []
    for mask in masks:
        name = f"{prefix}{len(args)}"
        args[name] = like_pattern(mask)
        names.append(f":{name}")
    return f"{column} LIKE ANY ({', '.join(names)})"


def marts_via_sql(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
) -> dict[str, DataFrame]:
    """The three marts built with SQL statements over temporary views."""
    register_source_views(spark, root)
    args: dict = {"start": as_date(start), "end": as_date(end)}
    daily = spark.sql(DAILY_RATES_SQL, args=args)
    daily.createOrReplaceTempView("DailyRate")
    small = daily.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS
    masks = params_masks(spark.table("ParamsTech"))
    vehicle = configured_masks(masks, VEHICLE_LIST)
    food = configured_masks(masks, FOOD_LIST)
    for i, code in enumerate(individual_codes):
        args[f"code{i}"] = code
    statement = FACT_SQL.format(
        hint="/*+ BROADCAST(d) */" if small else "",
        vehicle=_like_any("o.Comment", vehicle, "vehicle", args),
        food=_like_any("o.Comment", food, "food", args),
        individual=", ".join(f":code{i}" for i in range(len(individual_codes))) or "NULL",
    )
    spark.sql(statement, args=args).createOrReplaceTempView("AccountDayFact")
    return {
        PAYMENTS: spark.sql(PAYMENTS_SQL),
        ACCOUNT: spark.sql(ACCOUNT_SQL),
        INFO: spark.sql(INFO_SQL),
    }


def corporate_payments_sql(
    spark: SparkSession,
    root: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
    out_root: str | None = None,
) -> DataFrame:
    """The payments mart built in SQL, after all three marts were stored and timed.

    Each mart is written under ``out_root`` (by default a new folder under the
    shared checkpoint folder), with ``timings``: Mart and Seconds.
    """
    out = (out_root or output_folder(spark, "marts_sql")).rstrip("/")
    marts = marts_via_sql(spark, root, start, end, individual_codes)
    rows = []
    # The first mart's time includes the fact, which the others read from the cache.
    fact = spark.table("AccountDayFact").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in MART_NAMES:
            began = time.perf_counter()
            marts[name].write.mode("overwrite").parquet(f"{out}/{name}")
            rows.append((name, round(time.perf_counter() - began, 3)))
    finally:
        fact.unpersist()
    spark.createDataFrame(rows, TIMINGS).coalesce(1).write.mode("overwrite").parquet(f"{out}/timings")
    stored = spark.read.parquet(f"{out}/{PAYMENTS}")
    return stored.select(*marts[PAYMENTS].columns)
