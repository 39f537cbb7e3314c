"""Small made-up ledgers with expected rows written out."""

import datetime as dt
from decimal import Decimal

import pytest

from martflow.operators.rates import daily_rates
from martflow.plans import approx, ledger_quality, ledger_reports, marts, marts_sql, masks, models
from martflow.sources import delivered

DAY = dt.date(2020, 11, 2)
SCHEMAS = {
    "bank_client": "ClientId long, ClientName string, Type string, Form string, RegisterDate date",
    "bank_account": "AccountId long, AccountNum string, ClientId long, DateOpen date",
    "ledger_operation": "AccountDB long, AccountCR long, DateOp date, Amount decimal(18,2), Currency string,"
    " Comment string, LoadTs timestamp",
    "currency_rate": "Currency string, Rate decimal(12,4), RateDate date",
    "calc_params": "ParamName string, Value string",
}


def _posting(payer, payee, amount, comment=None, day=DAY, hour=1):
    return (payer, payee, day, Decimal(amount), "RUB", comment, dt.datetime(2020, 11, 9, hour))


@pytest.fixture()
def ledger(spark, scratch):
    """Writes a small ledger of three clients with one account each; returns its folder."""

    def write(postings, params=()):
        rows = {
            "bank_client": [(i, f"client {i}", "ЮЛ", None, None) for i in (1, 2, 3)],
            "bank_account": [(10 * i, "40702810" + "0" * 11 + str(i), i, None) for i in (1, 2, 3)],
            "ledger_operation": postings,
            "currency_rate": [("RUB", Decimal(1), dt.date(2020, 1, 1))],
            "calc_params": list(params),
        }
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows[name], schema).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_long_mask_lists_give_what_short_ones_do(spark, ledger):
    postings = [_posting(10, 20, "5", c) for c in ("milk and bread", "fuel", None, "", "other")]
    short = [("list1", "%fuel%"), ("list2", "%milk%"), ("list2", "%bread%")]
    padding = [(name, f"%never {i}%") for name in ("list1", "list2") for i in range(2500)]
    jobs = {
        "hits": masks.mask_hits_list2,
        "misses": masks.mask_misses_list1,
        "labels": models.purpose_labels,
        "mart": marts.corporate_payments,
        "sql": marts_sql.corporate_payments_sql,
        "counts": lambda s, r: masks.mask_hit_counts(s, r).where("Postings > 0"),
    }
    found = []
    for params in (short, short + padding):
        root = ledger(postings, params)
        found.append({name: sorted(map(str, job(spark, root).collect())) for name, job in jobs.items()})
    assert found[0] == found[1]
    assert len(found[0]["hits"]) == 1 and len(found[0]["counts"]) == 3


def test_keyword_filter_leaves_out_null_comments(spark, ledger):
    root = ledger([_posting(10, 20, "5", c) for c in (None, "a")])
    assert [r.Comment for r in masks.keyword_regex_filter(spark, root, mode=masks.EXCLUDE).collect()] == ["a"]
    assert masks.keyword_regex_filter(spark, root).count() == 0


def test_counterparties_are_exact_for_small_numbers(spark, ledger):
    root = ledger([_posting(i, 100 + k, "1") for i in range(1000, 1500) for k in range(10)])
    counts = approx.distinct_counterparties_approx(spark, root).where("AccountId >= 1000")
    assert [r[0] for r in counts.select("EstCounterparties").distinct().collect()] == [10]


def test_account_number_with_a_final_newline_is_reported(spark, ledger, scratch):
    root = ledger([])
    numbers = [(1, "1" * 20, 1, None), (2, "1" * 20 + "\n", 1, None), (3, "1" * 19, 1, None)]
    spark.createDataFrame(numbers, SCHEMAS["bank_account"]).write.mode("overwrite").parquet(f"{root}/bank_account.parquet")
    assert {r.AccountId for r in ledger_quality.account_number_check(spark, root).collect()} == {2, 3}


def test_quotes_are_read_from_the_left(spark):
    start = "1;2;2020-11-01;7;RUB;"
    lines = [start + '"' + '""' * 10_000 + '"', start + 'pipe 5" steel', start + '"a;b"', " \t ", start + "a;b"]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")
    got = {r.line_no: (r.Reason, r.Comment) for r in delivered.parse_operation_lines(rows).collect()}
    assert got == {0: (None, '"' * 10_000), 1: (None, 'pipe 5" steel'), 2: (None, "a;b"), 4: ("field_count", "a")}


def test_account_statement(spark, ledger):
    before = dt.date(2020, 10, 1)
    root = ledger([
        _posting(20, 10, "100", "old", before), _posting(10, 20, "30", "b", hour=2), _posting(30, 10, "5", None, hour=1),
        _posting(10, 20, "1", "next", dt.date(2020, 11, 3)), _posting(10, 99, "4", "unknown payee", dt.date(2020, 11, 3), 5),
        _posting(10, 10, "2", "self", dt.date(2020, 11, 4)), _posting(10, 20, "1", "after", dt.date(2020, 11, 5)),
    ])
    rows = ledger_reports.account_statement(spark, root).where("AccountId = 10").orderBy("LineNo").collect()
    assert [(r.LineNo, r.Side, r.CounterpartyId, r.Comment, int(r.AmountRub), int(r.Balance)) for r in rows] == [
        (1, "C", 30, None, 5, 105), (2, "D", 20, "b", 30, 75), (3, "D", 20, "next", 1, 74),
        (4, "D", 99, "unknown payee", 4, 70), (5, "C", 10, "self", 2, 72), (6, "D", 10, "self", 2, 70),
    ]


def test_counterparty_concentration(spark, ledger):
    root = ledger([_posting(10, 20, "30"), _posting(20, 10, "10"), _posting(10, 30, "40"), _posting(10, 99, "20"),
                   _posting(20, 30, "5"), _posting(20, 30, "-5")])
    rows = {r.AccountId: tuple(r)[2:] for r in ledger_reports.counterparty_concentration(spark, root).collect()}
    assert rows[10] == (3, 20, Decimal(40), Decimal(100), 0.4)
    assert rows[30] == (2, 10, Decimal(40), Decimal(40), 1.0)


def test_a_stray_date_does_not_fill_the_years_between_with_rates(spark):
    published = [("USD", Decimal(70), dt.date(2020, 1, 1)), ("USD", Decimal(80), dt.date(2020, 11, 2))]
    rates = spark.createDataFrame(published, SCHEMAS["currency_rate"])
    days = [dt.date(2019, 1, 1), dt.date(2020, 11, 1), DAY, dt.date(9999, 1, 1)]
    rows = daily_rates(rates, days[0], days[-1], days).orderBy("RateDay").collect()
    assert [(r.RateDay, int(r.Rate)) for r in rows] == [(days[1], 70), (days[2], 80), (days[3], 80)]


def test_orphan_postings_name_the_missing_side(spark, ledger):
    root = ledger([_posting(10, 20, "1"), _posting(99, 20, "2"), _posting(10, 98, "3"), _posting(99, 99, "4"), _posting(99, 20, "2")])
    rows = ledger_quality.orphan_postings(spark, root).collect()
    assert sorted((int(r.Amount), r.MissingSide) for r in rows) == [(2, "D"), (2, "D"), (3, "C"), (4, "both")]
