from compare import assert_matches_duckdb, assert_same_bag

from martflow.plans import marts


def test_account_day_fact_matches_duckdb(spark, root):
    fact = marts.account_day_fact(spark, root)
    assert fact.columns == [
        "AccountId", "ClientId", "CutoffDt", "PaymentAmt", "EnrollementAmt", "TaxAmt",
        "ClearAmt", "CarsAmt", "FoodAmt", "FLAmt", "TotalAmt", "AccountNum", "DateOpen",
        "ClientName", "Type", "Form", "RegisterDate",
    ]
    assert_matches_duckdb(fact, root, marts.ACCOUNT_DAY_FACT_DUCKDB, "account_day_fact")


def test_ledger_legs_match_duckdb(spark, root):
    assert_matches_duckdb(marts.ledger_legs(spark, root), root, marts.LEDGER_LEGS_DUCKDB, "legs")


def test_stored_marts_match_duckdb(spark, root, scratch):
    for name, fn, sql in [
        ("corporate_payments", marts.corporate_payments, marts.CORPORATE_PAYMENTS_DUCKDB),
        ("corporate_account", marts.corporate_account, marts.CORPORATE_ACCOUNT_DUCKDB),
        ("corporate_info", marts.corporate_info, marts.CORPORATE_INFO_DUCKDB),
    ]:
        stored = fn(spark, root, out=f"{scratch}/{name}")
        assert stored.columns == marts.MART_SCHEMAS[name].names
        assert_matches_duckdb(stored, root, sql, name)


def test_own_account_amts_match_duckdb(spark, root):
    assert_matches_duckdb(
        marts.own_account_amts(spark, root), root, marts.OWN_ACCOUNT_AMTS_DUCKDB, "own"
    )


def test_publish_layouts(spark, root, scratch):
    for layout in ("single", "per_date"):
        report = {r["Mart"]: r for r in marts.marts_publish(spark, root, layout, f"{scratch}/{layout}").collect()}
        assert set(report) == set(marts.MART_NAMES)
        fact = marts.account_day_fact(spark, root)
        assert report["corporate_payments"]["RowCount"] == fact.count()
        for row in report.values():
            expected_files = 1 if layout == "single" else row["DateCount"]
            assert row["FileCount"] == expected_files
    # A rerun overwrites: same counts.
    again = marts.marts_publish(spark, root, "per_date", f"{scratch}/per_date").collect()
    assert_same_bag([tuple(r) for r in again], [tuple(r) for r in marts.marts_publish(spark, root, "per_date", f"{scratch}/per_date").collect()])


def test_upsert_with_default_dates_equals_full_mart(spark, root, scratch):
    from martflow.plans import restate

    upserted = restate.mart_partition_upsert(spark, root, out=f"{scratch}/m")
    assert_matches_duckdb(upserted, root, marts.CORPORATE_PAYMENTS_DUCKDB, "upsert")


def test_upsert_leaves_other_dates_unchanged(spark, root, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from martflow.plans import restate
    from martflow.plans.bank import bank_tables
    from martflow.plans.ledger_quality import PREVIOUS_BUILD

    chosen = [dt.date(2020, 11, 2)]
    upserted = restate.mart_partition_upsert(spark, root, dates=chosen, out=f"{scratch}/m")
    t = bank_tables(spark, root)
    as_built = restate.payments_mart(t.operations.where(F.col("LoadTs") <= F.lit(PREVIOUS_BUILD)), t)
    full = restate.payments_mart(t.operations, t)
    expected = as_built.where(~F.col("CutoffDt").isin(chosen)).unionByName(
        full.where(F.col("CutoffDt").isin(chosen))
    )
    assert_same_bag([tuple(r) for r in upserted.collect()], [tuple(r) for r in expected.collect()])


def test_publish_report_matches_duckdb(spark, root, scratch):
    assert_matches_duckdb(
        marts.marts_publish(spark, root, "per_date", f"{scratch}/p"), root, marts.MARTS_PUBLISH_DUCKDB, "publish"
    )


def test_restatement_preview_against_separate_marts(spark, data_dir):
    from pyspark.sql import functions as F

    from martflow.plans import restate
    from martflow.plans.bank import bank_tables
    from martflow.plans.ledger_quality import PREVIOUS_BUILD

    for data in ("sf0.001", "odd"):
        root = f"{data_dir}/{data}"
        preview = {r["CutoffDt"]: r for r in restate.restatement_preview(spark, root).collect()}
        t = bank_tables(spark, root)
        before = {(r[0], r[9]): r for r in restate.payments_mart(
            t.operations.where(F.col("LoadTs") <= F.lit(PREVIOUS_BUILD)), t).collect()}
        after = {(r[0], r[9]): r for r in restate.payments_mart(t.operations, t).collect()}
        for day, row in preview.items():
            keys = [k for k in after if k[1] == day]
            added = sum(1 for k in keys if k not in before)
            changed = sum(1 for k in keys if k in before and tuple(before[k]) != tuple(after[k]))
            delta = sum(after[k][2] for k in keys) - sum(before[k][2] for k in before if k[1] == day)
            assert (row["RowsAdded"], row["RowsChanged"], row["PaymentAmtDelta"]) == (added, changed, delta)
        assert preview, data
