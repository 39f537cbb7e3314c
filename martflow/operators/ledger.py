"""Double-entry postings as legs, and the account-day fact behind the marts.

A posting moves money from its debit account (``AccountDB``, the payer) to its
credit account (``AccountCR``, the receiver).  It has two legs: a debit leg
booked to the payer and a credit leg booked to the receiver; on each leg the
other account is the counterparty.

Plan shape.  The account dimension (accounts whose owner exists) is joined to
the postings twice, once on each account column, *before* the postings are
split into legs: that shuffles each posting once per join instead of twice,
and both joins read one shared (reused) shuffle of the dimension.
``inline`` then emits the two legs from one row, and a leg is kept only when
its own account is known.  Every mart measure is a conditional sum over legs,
so the fact is one aggregation with partial (map-side) sums; a hot account
collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.money import MONEY, money_sum
from martflow.operators.masks import FOOD_LIST, VEHICLE_LIST, with_mask_flags
from martflow.operators.rates import convert_postings

# Client type codes of individuals and legal entities, long and short forms.
INDIVIDUAL_CODES = ("ФЛ", "Ф")
LEGAL_ENTITY_CODES = ("ЮЛ", "Ю")

# Account classes (first five digits of the account number) of the measures.
TAX_CLASS = "40702"
CLEARING_CLASS = "40802"

DEFAULT_WINDOW = (dt.date(2020, 11, 1), dt.date(2020, 11, 4))

LEG_COLUMNS = [
    "Side",
    "AccountId",
    "ClientId",
    "AccountNum",
    "ClientType",
    "CounterpartyId",
    "CpAccountNum",
    "CpClientType",
    "DateOp",
    "AmountRub",
    "Comment",
]

# Attributes of the own account and owner carried to the fact.
OWNER_ATTRIBUTES = ["DateOpen", "ClientName", "Form", "RegisterDate"]

FACT_MEASURES = [
    "PaymentAmt",
    "EnrollementAmt",
    "TaxAmt",
    "ClearAmt",
    "CarsAmt",
    "FoodAmt",
    "FLAmt",
]

FACT_COLUMNS = [
    "AccountId",
    "ClientId",
    "CutoffDt",
    *FACT_MEASURES,
    "TotalAmt",
    "AccountNum",
    "DateOpen",
    "ClientName",
    "Type",
    "Form",
    "RegisterDate",
]


def known_accounts(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Accounts whose owner is in the client table, with owner attributes."""
    return accounts.select("AccountId", "AccountNum", "ClientId", "DateOpen").join(
        clients.select("ClientId", "ClientName", "Type", "Form", "RegisterDate"),
        "ClientId",
        "inner",
    )


def _leg(side: str, own: str, cp: str, own_id: str, cp_id: str, extra: Sequence[str]) -> Column:
    fields = [
        F.lit(side).alias("Side"),
        F.col(own_id).alias("AccountId"),
        F.col(own + "ClientId").alias("ClientId"),
        F.col(own + "AccountNum").alias("AccountNum"),
        F.col(own + "Type").alias("ClientType"),
        F.col(cp_id).alias("CounterpartyId"),
        F.col(cp + "AccountNum").alias("CpAccountNum"),
        F.col(cp + "Type").alias("CpClientType"),
        *[F.col(own + c).alias(c) for c in extra],
        F.col(own + "AccountId").isNotNull().alias("_known"),
    ]
    return F.struct(*fields)


def split_legs(
    postings: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    carry: Sequence[str] = (),
    owner_attributes: Sequence[str] = (),
) -> DataFrame:
    """Legs of converted postings (see ``LEG_COLUMNS``).

    ``carry`` names further posting columns to keep on every leg (such as mask
    flags); ``owner_attributes`` names own-account attributes to add (any of
    ``OWNER_ATTRIBUTES``).  Legs on unknown accounts or owners are dropped;
    counterparty attributes are NULL when the counterparty is unknown.
    """
    columns = ["ClientId", "AccountNum", "Type", *owner_attributes]
    # Both joins use the dimension's own AccountId as the key and rename the
    # attributes only afterwards, so the two dimension shuffles are the same
    # plan and Spark reuses one exchange for both; the exchanges stay ones the
    # planner inserts, which adaptive execution can split for a hot account.
    dim = known_accounts(accounts, clients).select("AccountId", *columns)
    db, cr = dim.alias("db"), dim.alias("cr")
    joined = (
        postings.join(db, postings["AccountDB"] == F.col("db.AccountId"), "left")
        .join(cr, F.col("AccountCR") == F.col("cr.AccountId"), "left")
        .select(
            *[postings[c] for c in postings.columns],
            *[F.col(f"db.{c}").alias(f"db_{c}") for c in ["AccountId", *columns]],
            *[F.col(f"cr.{c}").alias(f"cr_{c}") for c in ["AccountId", *columns]],
        )
    )
    legs = F.filter(
        F.array(
            _leg("D", "db_", "cr_", "AccountDB", "AccountCR", owner_attributes),
            _leg("C", "cr_", "db_", "AccountCR", "AccountDB", owner_attributes),
        ),
        lambda leg: leg["_known"],
    )
    exploded = joined.select(
        F.inline(legs), "DateOp", "AmountRub", "Comment", *carry
    ).drop("_known")
    return exploded.select(*LEG_COLUMNS, *owner_attributes, *carry)


def ledger_legs(
    ops: DataFrame,
    rates: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    start: str | dt.date = DEFAULT_WINDOW[0],
    end: str | dt.date = DEFAULT_WINDOW[1],
) -> DataFrame:
    """Legs of the postings of ``[start, end]`` converted to roubles."""
    return split_legs(convert_postings(ops, rates, start, end), accounts, clients)


def fact_measures(individual_codes: Sequence[str] = INDIVIDUAL_CODES) -> list[tuple[str, Column]]:
    """The mart measures as (name, leg condition) pairs."""
    debit = F.col("Side") == "D"
    credit = F.col("Side") == "C"
    return [
        ("PaymentAmt", debit),
        ("EnrollementAmt", credit),
        ("TaxAmt", debit & F.col("CpAccountNum").startswith(TAX_CLASS)),
        ("ClearAmt", credit & F.col("CpAccountNum").startswith(CLEARING_CLASS)),
        ("CarsAmt", debit & ~F.col("VehicleHit")),
        ("FoodAmt", credit & F.col("FoodHit")),
        ("FLAmt", debit & F.col("CpClientType").isin(*individual_codes)),
    ]


FACT_KEYS = ["AccountId", "CutoffDt", "ClientId", "AccountNum", "Type", *OWNER_ATTRIBUTES]


def account_day_sums(
    ops: DataFrame,
    rates: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    masks: DataFrame,
    start: str | dt.date = DEFAULT_WINDOW[0],
    end: str | dt.date = DEFAULT_WINDOW[1],
    individual_codes: Sequence[str] = INDIVIDUAL_CODES,
) -> DataFrame:
    """Exact (unrounded) measure sums per account and day, with the account's attributes.

    Sums are additive: sums over disjoint sets of postings add up to the sums
    over their union, which the incremental mart relies on.  Columns:
    ``FACT_KEYS`` and one exact sum per measure (NULL when no leg qualifies).
    """
    converted = convert_postings(ops, rates, start, end)
    flagged = with_mask_flags(
        converted, "Comment", masks, {VEHICLE_LIST: "VehicleHit", FOOD_LIST: "FoodHit"}
    )
    legs = split_legs(
        flagged,
        accounts,
        clients,
        carry=["VehicleHit", "FoodHit"],
        owner_attributes=OWNER_ATTRIBUTES,
    )
    sums = [F.sum(F.when(cond, F.col("AmountRub"))).alias(name) for name, cond in fact_measures(individual_codes)]
    # The owner attributes depend on AccountId alone; grouping on them keeps
    # the aggregation a hash aggregation (string buffers would force a sort).
    keys = [
        "AccountId",
        F.col("DateOp").alias("CutoffDt"),
        "ClientId",
        "AccountNum",
        F.col("ClientType").alias("Type"),
        *OWNER_ATTRIBUTES,
    ]
    return legs.groupBy(*keys).agg(*sums)


def fact_from_sums(sums: DataFrame) -> DataFrame:
    """Round each measure once (0 when no leg qualified) and add TotalAmt; fact column order."""
    rounded = [F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m) for m in FACT_MEASURES]
    fact = sums.select(*FACT_KEYS, *rounded)
    total = (F.col("PaymentAmt") + F.col("EnrollementAmt")).cast(MONEY).alias("TotalAmt")
    return fact.select(
        "AccountId",
        "ClientId",
        "CutoffDt",
        *FACT_MEASURES,
        total,
        "AccountNum",
        "DateOpen",
        "ClientName",
        "Type",
        "Form",
        "RegisterDate",
    )


def add_sums(partials: DataFrame) -> DataFrame:
    """Combine partial sums of the same account and day."""
    return partials.groupBy(*FACT_KEYS).agg(*[F.sum(m).alias(m) for m in FACT_MEASURES])


def account_day_fact(
    ops: DataFrame,
    rates: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    masks: DataFrame,
    start: str | dt.date = DEFAULT_WINDOW[0],
    end: str | dt.date = DEFAULT_WINDOW[1],
    individual_codes: Sequence[str] = INDIVIDUAL_CODES,
) -> DataFrame:
    """All mart measures and attributes per active account and day.

    ``masks`` is a (ParamName, Mask) table as loaded from the parameter table.
    Mask flags are computed once per posting, before the split into legs;
    each measure is summed exactly and rounded half-up once.
    """
    return fact_from_sums(
        account_day_sums(ops, rates, accounts, clients, masks, start, end, individual_codes)
    )


def own_account_measures(individual_codes: Sequence[str] = INDIVIDUAL_CODES) -> list[tuple[str, Column]]:
    """The four own-account measures: class and owner type of the account itself."""
    debit = F.col("Side") == "D"
    credit = F.col("Side") == "C"
    individual = F.col("ClientType").isin(*individual_codes)
    return [
        ("OwnTaxAmt", debit & F.col("AccountNum").startswith(TAX_CLASS)),
        ("OwnClearAmt", credit & F.col("AccountNum").startswith(CLEARING_CLASS)),
        ("FLReceivedAmt", credit & individual),
        ("FLPaidAmt", debit & individual),
    ]


def sum_legs(legs: DataFrame, keys: Sequence[Column | str], measures: list[tuple[str, Column]]) -> DataFrame:
    """Group legs by ``keys`` and add one rounded conditional sum per measure."""
    return legs.groupBy(*keys).agg(
        *[money_sum(F.col("AmountRub"), cond).alias(name) for name, cond in measures]
    )
