from martflow.plans import marts, marts_sql


def test_sql_marts_equal_dataframe_marts(spark, root):
    via_sql = marts_sql.marts_via_sql(spark, root)
    via_frames = marts.marts_from_fact(marts.account_day_fact(spark, root))
    for name in marts.MART_NAMES:
        a, b = via_sql[name], via_frames[name]
        assert a.columns == b.columns, name
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).count() == 0, name
        assert b.exceptAll(a).count() == 0, name


def test_sql_marts_on_odd_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    a = marts_sql.corporate_payments_sql(spark, odd)
    b = marts.marts_from_fact(marts.account_day_fact(spark, odd))[marts.PAYMENTS]
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
