"""Payment chains and transit money against plain searches."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from martflow.operators.tracing import earliest_arrivals, returning_payments
from martflow.plans import money_trails
from martflow.plans.ledger_quality import ownerless_accounts
from martflow.plans.ledger_reports import client_payments
from martflow.plans.marts import ledger_legs
from martflow.sources import tables

FIRST = dt.date(2020, 10, 1)


def all_chains(starts, edges):
    """Earliest day and fewest steps of every vertex, by following every state of a search."""
    found = {s: (None, 0) for s in starts}
    states, steps = {(s, dt.date.min) for s in starts}, 0
    seen = set(states)
    while states:
        steps += 1
        states = {(b, day) for v, since in states for a, b, day in edges if a == v and day >= since} - seen
        seen |= states
        for vertex, day in states:
            if vertex not in starts:
                before, fewest = found.get(vertex, (day, steps))
                found[vertex] = (min(before, day), min(fewest, steps))
    return found


def test_arrivals_equal_a_search_of_all_chains(spark):
    chance = random.Random(4)
    for size in (6, 12, 25):
        edges = [
            (chance.randrange(size), chance.randrange(size), FIRST + dt.timedelta(chance.randrange(8))) for _ in range(2 * size)
        ]
        starts = {0, 1, size + 5}
        found = earliest_arrivals(
            spark.createDataFrame([(s,) for s in [*starts, 0]], "id long"),
            spark.createDataFrame(edges + edges[:5], "src long, dst long, day date"),
        )
        assert {r.id: (r.day, r.steps) for r in found.collect()} == all_chains(starts, edges)


def test_no_starts_reach_nothing(spark):
    edges = spark.createDataFrame([(1, 2, FIRST)], "src long, dst long, day date")
    assert earliest_arrivals(spark.createDataFrame([], "id long"), edges).count() == 0


def test_funds_trace_over_the_ledger(spark, root01):
    postings = tables.read_table(spark, root01, tables.OPERATION).where("Amount > 0")
    edges = {tuple(r) for r in postings.select("AccountDB", "AccountCR", "DateOp").collect()}
    onward = defaultdict(list)
    for a, b, day in edges:
        onward[a].append((a, b, day))
    starts = {r.AccountId for r in ownerless_accounts(spark, root01).collect()}
    found = {r.AccountId: (r.ReachedOn, r.Hops) for r in money_trails.funds_trace(spark, root01).collect()}
    assert starts and set(starts) <= set(found)
    earliest = {s: dt.date.min for s in starts}
    queue = list(starts)
    while queue:
        vertex = queue.pop()
        for _, b, day in onward[vertex]:
            if day >= earliest[vertex] and day < earliest.get(b, dt.date.max):
                earliest[b] = day
                queue.append(b)
    assert {a: d for a, (d, _) in found.items() if a not in starts} == {a: d for a, d in earliest.items() if a not in starts}


def by_the_day(legs, days):
    """Received and passed money of each account, payment by payment."""
    flows = defaultdict(lambda: defaultdict(lambda: [Decimal(0), Decimal(0)]))
    for leg in legs:
        if leg.AmountRub > 0 and leg.AccountId != leg.CounterpartyId:
            flows[leg.AccountId][leg.DateOp][leg.Side == "D"] += leg.AmountRub
    result = {}
    for account, active in flows.items():
        queue, passed = [], Decimal(0)
        for day in sorted(active):
            received, paid = active[day]
            queue.append([day, received])
            while paid and queue:
                used = min(paid, queue[0][1])
                passed += used if (day - queue[0][0]).days <= days else 0
                paid -= used
                queue[0][1] -= used
                if not queue[0][1]:
                    queue.pop(0)
        total = sum(received for received, _ in active.values())
        if total:
            cents = [x.quantize(Decimal("0.01"), ROUND_HALF_UP) for x in (total, passed)]
            result[account] = (*cents, float(passed) / float(total))
    return result


def test_transit_equals_a_day_by_day_loop(spark, root):
    legs = ledger_legs(spark, root, *money_trails.HISTORY).collect()
    for days in (0, 2, 9):
        found = {r.AccountId: tuple(r)[1:] for r in money_trails.transit_accounts(spark, root, days=days).collect()}
        expected = by_the_day(legs, days)
        assert found.keys() == expected.keys()
        for account, (received, passed, share) in expected.items():
            assert found[account][:2] == (received, passed) and abs(found[account][2] - share) < 1e-9


def all_cycles(payments, most, days, share):
    """Fewest payments and earliest return of each payment, by following every chain."""
    found = {}
    for first in payments:
        origin, payee, day, amount = first
        chains = {(payee, day)}
        for steps in range(2, most + 1):
            chains = {
                (b, d)
                for at, since in chains
                for a, b, d, paid in payments
                if a == at and since <= d <= day + dt.timedelta(days) and share * amount <= paid <= amount
            }
            for returned in (d for at, d in chains if at == origin):
                fewest, earliest = found.get(first, (steps, returned))
                found[first] = (min(fewest, steps), min(earliest, returned))
            chains = {(at, d) for at, d in chains if at != origin}
    return found


def test_cycles_equal_a_search_of_all_chains(spark):
    chance = random.Random(6)
    for share in (Decimal("0.8"), Decimal("0.3"), Decimal(1)):
        payments = set()
        while len(payments) < 120:
            a, b = chance.sample(range(9), 2)
            a = 0 if chance.random() < 0.3 else a  # one client makes a third of all payments
            if a != b:
                payments.add((a, b, FIRST + dt.timedelta(chance.randrange(25)), Decimal(chance.choice([80, 100, 125, 64, 1000]))))
        rows = spark.createDataFrame([*payments, *list(payments)[:9]], "src long, dst long, day date, amount decimal(31,6)")
        for most, days in ((2, 30), (4, 6)):
            found = {tuple(r)[:4]: (r.steps, r.returned) for r in returning_payments(rows, most, days, share).collect()}
            assert found == all_cycles(payments, most, days, share)


def test_a_busy_vertex_does_not_pair_all_its_payments(spark, monkeypatch):
    # Everyone pays vertex 0 and is paid by it, in other amounts of one range; only client 1 gets its money back.
    into = [(i, 0, FIRST, Decimal(1000 + i % 7)) for i in range(1, 601)]
    out = [(0, 1000 + i, FIRST, Decimal(990 + i % 7)) for i in range(1, 601)]
    on = [(1000 + i, 2000 + i, FIRST, Decimal(980)) for i in range(1, 601)]
    rows = spark.createDataFrame([*into, *out, *on, (2005, 1, FIRST, Decimal(970))], "src long, dst long, day date, amount decimal(31,6)")
    sizes, checkpoint = [], type(rows).checkpoint

    def counted(frame, *args, **options):
        kept = checkpoint(frame, *args, **options)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(type(rows), "checkpoint", counted)
    found = returning_payments(rows, 4, 30, Decimal("0.8")).collect()
    assert [(r.src, r.dst, r.steps) for r in found] == [(1, 0, 4)]
    assert sizes and max(sizes) < 5000


def test_cycles_over_the_ledger(spark, root):
    payments = {
        (r.PayerClientId, r.PayeeClientId, r.DateOp, r.AmountRub) for r in client_payments(spark, root).where("AmountRub > 0").collect()
    }
    found = {tuple(r)[:4]: (r.Payments, r.ReturnedOn) for r in money_trails.payment_cycles(spark, root, most=3).collect()}
    assert found == all_cycles(payments, 3, 30, Decimal("0.8"))


def test_payments_with_nulls_begin_no_cycle(spark):
    rows = [(1, None, FIRST, Decimal(5)), (None, 1, FIRST, Decimal(5)), (1, 1, FIRST, Decimal(5)), (1, 2, None, Decimal(5))]
    payments = spark.createDataFrame(rows, "src long, dst long, day date, amount decimal(31,6)")
    assert returning_payments(payments, 4, 30, Decimal("0.8")).count() == 0


def test_edges_stay_where_they_are_in_every_round(spark):
    from martflow.operators.tracing import _by_source

    edges = _by_source(spark.createDataFrame([(1, 2, dt.date(2020, 10, 1))], "src long, dst long, day date"))
    opened = spark.createDataFrame([(1,)], "id long").hint("merge")
    joined = edges.join(opened, edges["src"] == opened["id"])
    assert joined.count() == 1
    moves = [line for line in joined._jdf.queryExecution().toString().splitlines() if "ENSURE_REQUIREMENTS" in line]
    assert moves and not any("hashpartitioning(src" in line for line in moves)
    edges.unpersist()
