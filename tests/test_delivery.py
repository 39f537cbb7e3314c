"""Loading delivered files into a store, again and after a stop."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag
from martflow.functions.money import WIDE_MONEY
from martflow.operators import ledger
from martflow.operators.masks import params_masks
from martflow.plans import delivery, ingest
from martflow.plans.bank import bank_tables
from martflow.plans.marts import MART_NAMES, marts_from_fact
from martflow.sources import tables


def fresh_marts(t, postings):
    return marts_from_fact(ledger.account_day_fact(postings, t.rates, t.accounts, t.clients, params_masks(t.params)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def all_postings(spark, root, t):
    names = ["AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment"]
    return t.operations.select(names).unionByName(ingest.parse_operation_csv(spark, root).select(names))


def assert_store_is_whole(spark, root, store):
    t = bank_tables(spark, root)
    marts = fresh_marts(t, all_postings(spark, root, t))
    for name in MART_NAMES:
        assert_same_bag(rows(delivery.stored_mart(spark, store, name)), rows(marts[name]), name)
    assert delivery.stored_postings(spark, store).count() == all_postings(spark, root, t).count()


def test_marts_equal_fresh_ones_and_a_second_load_adds_nothing(spark, root, scratch):
    first = delivery.ledger_delivery_to_marts(spark, root, store=scratch).collect()
    assert_store_is_whole(spark, root, scratch)
    t = bank_tables(spark, root)
    before, after = (fresh_marts(t, p) for p in (t.operations, all_postings(spark, root, t)))
    new = {r[0]: r[1] for r in ingest.parse_operation_csv(spark, root).groupBy("DateOp").count().collect()}
    expected = []
    for name in MART_NAMES:
        amount = F.sum("PaymentAmt" if name == "corporate_payments" else "TotalAmt").cast(WIDE_MONEY)
        old, now = ({r[0]: r[1:] for r in m[name].groupBy("CutoffDt").agg(F.count("*"), amount).collect()} for m in (before, after))
        expected += [(name, d, new.get(d, 0), old.get(d, (0, 0))[0], n, old.get(d, (0, 0))[1], a) for d, (n, a) in now.items()]
    assert_same_bag([tuple(r) for r in first], expected)

    second = delivery.ledger_delivery_to_marts(spark, root, store=scratch).collect()
    assert all(r.Delivered == 0 and r.RowsBefore == r.RowsAfter and r.AmtBefore == r.AmtAfter for r in second)
    assert {(r.Mart, r.CutoffDt, r.AmtAfter) for r in second} == {(r.Mart, r.CutoffDt, r.AmtAfter) for r in first}
    assert_store_is_whole(spark, root, scratch)


@pytest.mark.parametrize("step", ["_finish", "publish"])
def test_load_after_a_stop(spark, root, scratch, monkeypatch, step):
    t = bank_tables(spark, root)
    delivery.start_store(spark, t, scratch)
    lines = tables.read_table(spark, root, tables.OPERATION_CSV_LINES)
    whole, calls = getattr(delivery, step), []

    def stopped(*args, **kwargs):
        calls.append(args)
        if step == "_finish" or len(calls) == 2:
            raise InterruptedError
        return whole(*args, **kwargs)

    monkeypatch.setattr(delivery, step, stopped)
    with pytest.raises(InterruptedError):
        delivery.load_delivery(spark, lines, t, scratch)
    monkeypatch.setattr(delivery, step, whole)
    delivery.load_delivery(spark, lines, t, scratch)
    assert_store_is_whole(spark, root, scratch)


def test_every_file_is_loaded_once_and_bad_lines_are_set_aside(spark, root, scratch):
    t = bank_tables(spark, root)
    lines = tables.read_table(spark, root, tables.OPERATION_CSV_LINES)
    names = [r[0] for r in lines.select("source_file").distinct().orderBy("source_file").collect()]
    delivery.start_store(spark, t, scratch)
    delivery.load_delivery(spark, lines.where(F.col("source_file") == names[0]), t, scratch)
    delivery.load_delivery(spark, lines, t, scratch)
    assert_store_is_whole(spark, root, scratch)
    aside = spark.read.parquet(f"{scratch}/quarantine").select("source_file", "line_no", "line", "Reason")
    assert_same_bag(rows(aside), rows(ingest.operation_csv_rejects(spark, root)))
