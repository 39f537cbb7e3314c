"""Balance sheet, revaluation, mask spelling, fleet load and overpriced trips."""

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_matches_duckdb, assert_same_bag

from martflow.plans import ledger_positions as lp
from martflow.plans import trip_review as tr
from martflow.plans.marts import account_day_fact

CASES = [
    (lp.turnover_balance_sheet, lp.TURNOVER_BALANCE_SHEET_DUCKDB),
    (tr.trips_under_way, tr.TRIPS_UNDER_WAY_DUCKDB),
    (tr.overpriced_trips, tr.OVERPRICED_TRIPS_DUCKDB),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_matches_duckdb(job(spark, root), root, sql, job.__name__)


@pytest.fixture()
def ledger(spark, scratch):
    """A made-up ledger: account 10 receives dollars in October, and account 20 pays them."""
    day, loaded = dt.date, dt.datetime(2020, 12, 1)
    tables = {
        "bank_client": (
            "ClientId long, ClientName string, Type string, Form string, RegisterDate date",
            [(1, "one", "ЮЛ", None, None)],
        ),
        "bank_account": (
            "AccountId long, AccountNum string, ClientId long, DateOpen date",
            [(10, "40702" + "1" * 15, 1, None), (20, "40802" + "2" * 15, 1, None)],
        ),
        "ledger_operation": (
            "AccountDB long, AccountCR long, DateOp date, Amount decimal(18,2), Currency string,"
            " Comment string, LoadTs timestamp",
            [
                (20, 10, day(2020, 10, 5), Decimal(100), "USD", None, loaded),
                (20, 10, day(2020, 11, 2), Decimal(7), "RUB", "свежий ХЛЕБ", loaded),
                (20, 10, day(2020, 11, 3), Decimal(5), "RUB", "свежий хлеб", loaded),
            ],
        ),
        "currency_rate": (
            "Currency string, Rate decimal(12,4), RateDate date",
            [
                ("RUB", Decimal(1), day(2020, 1, 1)),
                ("USD", Decimal(70), day(2020, 10, 1)),
                ("USD", Decimal(75), day(2020, 10, 20)),
                ("USD", Decimal(72), day(2020, 11, 20)),
            ],
        ),
        "calc_params": ("ParamName string, Value string", [("list2", "%хлеб%")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_revaluation_follows_rates_in_months_without_postings(spark, ledger):
    october, november = dt.date(2020, 10, 1), dt.date(2020, 11, 1)
    rows = [tuple(r) for r in lp.currency_revaluation(spark, ledger).collect()]
    assert_same_bag(
        rows,
        [
            (10, "USD", october, Decimal(0), Decimal(100), Decimal(75), Decimal(7000), Decimal(500)),
            (10, "USD", november, Decimal(100), Decimal(100), Decimal(72), Decimal(0), Decimal(-300)),
            (20, "USD", october, Decimal(0), Decimal(-100), Decimal(75), Decimal(-7000), Decimal(-500)),
            (20, "USD", november, Decimal(-100), Decimal(-100), Decimal(72), Decimal(0), Decimal(300)),
        ],
    )


def test_flows_and_gains_add_up_to_the_final_value(spark, root):
    rows = lp.currency_revaluation(spark, root).collect()
    pairs = {}
    for r in rows:
        pairs.setdefault((r.AccountId, r.Currency), []).append(r)
    assert pairs
    for months in pairs.values():
        final = max(months, key=lambda r: r.Month)
        total = sum(r.FlowRub + r.RevaluationRub for r in months)
        assert abs(total - final.ClosingAmount * final.ClosingRate) <= Decimal("0.03")


def test_capitals_no_longer_hide_texts_from_masks(spark, ledger):
    rows = [tuple(r) for r in lp.mask_spelling_gaps(spark, ledger).select("AccountId", "CutoffDt", "FoodAmt", "FoodAmtNorm").collect()]
    assert rows == [(10, dt.date(2020, 11, 2), Decimal(0), Decimal(7))]


def test_spelling_gaps_show_the_measures_of_the_fact(spark, root):
    gaps = lp.mask_spelling_gaps(spark, root)
    fact = account_day_fact(spark, root)
    keys = ["AccountId", "CutoffDt", "CarsAmt", "FoodAmt"]
    assert gaps.select(keys).exceptAll(fact.select(keys)).isEmpty()
