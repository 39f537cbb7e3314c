"""Change points of turnover against a comparison of all pairs of days."""

import datetime as dt
import math
import random
from decimal import Decimal

from martflow.plans.marts import account_day_fact
from martflow.plans.turnover_changes import change_points, turnover_change_points

START, END = dt.date(2020, 10, 1), dt.date(2020, 10, 12)


def by_all_pairs(rows, start, end):
    days = (end - start).days + 1
    accounts = {}
    for account, day, amount in rows:
        accounts.setdefault(account, [Decimal(0)] * days)[(day - start).days] = amount
    found = {}
    for account, series in accounts.items():
        scores = [
            sum((later > earlier) - (later < earlier) for earlier in series[:d] for later in series[d:]) for d in range(1, days)
        ]
        at = max(range(len(scores)), key=lambda i: (abs(scores[i]), -i))
        if scores[at]:
            sides = [sorted(part)[(len(part) + 1) // 2 - 1] for part in (series[: at + 1], series[at + 1 :])]
            chance = min(1.0, 2 * math.exp(-6 * scores[at] ** 2 / (days**3 + days**2)))
            found[account] = (start + dt.timedelta(at + 1), scores[at], round(chance, 9), *sides)
    return found


def as_dict(result):
    return {r.AccountId: (r.ChangeOn, r.Score, round(r.Chance, 9), r.UsualBefore, r.UsualAfter) for r in result.collect()}


def test_equals_all_pairs_on_random_series(spark):
    chance = random.Random(8)
    rows = [
        (account, START + dt.timedelta(day), Decimal(chance.choice([-5, 0, 1, 1, 3, 7])))
        for account in range(150)
        for day in range(12)
        if chance.random() < (account % 10 + 1) / 10
    ]
    rows += [(900, START + dt.timedelta(d), Decimal(4)) for d in range(12)]  # constant
    rows += [(901, START + dt.timedelta(d), Decimal(9 if d >= 7 else 2)) for d in range(12)]  # a planted change
    found = as_dict(change_points(spark.createDataFrame(rows, "AccountId long, CutoffDt date, TotalAmt decimal(18,2)"), START, END))
    assert found == by_all_pairs(rows, START, END)
    assert 900 not in found and found[901][0] == START + dt.timedelta(7)


def test_over_the_ledger(spark, root):
    window = (dt.date(2020, 10, 1), dt.date(2020, 11, 30))
    fact = [tuple(r) for r in account_day_fact(spark, root, *window).select("AccountId", "CutoffDt", "TotalAmt").collect()]
    assert fact and as_dict(turnover_change_points(spark, root)) == by_all_pairs(fact, *window)


def test_no_turnover_and_days_outside_the_window_give_no_rows(spark):
    rows = [(1, END + dt.timedelta(1), Decimal(5)), (1, None, Decimal(5))]
    turnover = spark.createDataFrame(rows, "AccountId long, CutoffDt date, TotalAmt decimal(18,2)")
    assert change_points(turnover, START, END).count() == 0
    assert change_points(turnover.limit(0), START, END).count() == 0


def test_turnover_is_computed_once(spark):
    """Scores and medians both read it, and it may be costly to compute."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(account, dt.date(2020, 10, day), Decimal(day * account)) for account in (1, 2) for day in range(1, 11)]
    turnover = spark.createDataFrame(rows, "AccountId bigint, CutoffDt date, TotalAmt decimal(18,2)")
    found = change_points(turnover.mapInArrow(count, turnover.schema), "2020-10-01", "2020-10-10").collect()
    assert sorted(r.AccountId for r in found) == [1, 2]
    assert computed.value == len(rows)


def test_postings_are_not_read_again_for_the_result(spark, root):
    plan = turnover_change_points(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in plan
