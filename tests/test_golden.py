"""Hand-sized cases with known answers.

The clients, accounts, postings, rates, masks and trips below are made up for
the test; each posting covers one rule of the marts.
"""

import datetime as dt
from decimal import Decimal

from compare import assert_same_bag

from martflow.operators import ledger
from martflow.operators.masks import params_masks
from martflow.plans.marts import marts_from_fact

D = dt.date


def _bank(spark):
    clients = spark.createDataFrame(
        [(1, "Alpha", "Ю", "ООО", D(2010, 1, 1)), (2, "Beta", "Ю", "АО", D(2011, 1, 1)),
         (3, "Ivanov", "Ф", None, D(2012, 1, 1))],
        "ClientId bigint, ClientName string, Type string, Form string, RegisterDate date",
    )
    accounts = spark.createDataFrame(
        [(10, "40702810000000000010", 1, D(2015, 1, 1)), (11, "40702810000000000011", 1, D(2015, 1, 1)),
         (20, "40802810000000000020", 2, D(2016, 1, 1)), (30, "40817810000000000030", 3, D(2017, 1, 1))],
        "AccountId bigint, AccountNum string, ClientId bigint, DateOpen date",
    )
    rates = spark.createDataFrame(
        [("RUB", Decimal("1"), D(2020, 10, 1)), ("USD", Decimal("70"), D(2020, 10, 31)),
         ("USD", Decimal("80"), D(2020, 11, 2)), ("USD", Decimal("90"), D(2020, 11, 10))],
        "Currency string, Rate decimal(12,4), RateDate date",
    )
    params = spark.createDataFrame(
        [("list1", "%б\\т%"), ("list1", "%прокат%машин%"), ("list2", "%кефир%"), ("list2", "%свеж%овощ%")],
        "ParamName string, Value string",
    )
    load = dt.datetime(2020, 11, 6)
    ops = spark.createDataFrame(
        [
            (20, 10, D(2020, 11, 1), Decimal("100"), "RUB", "за кефир", load),
            (10, 30, D(2020, 11, 1), Decimal("2"), "USD", "аренда б\\т", load),
            (10, 30, D(2020, 11, 2), Decimal("2"), "USD", "аренда б\\т", load),
            (11, 20, D(2020, 11, 2), Decimal("50"), "RUB", None, load),
            (30, 11, D(2020, 11, 3), Decimal("10"), "RUB", "свежие овощи", load),
            (10, 10, D(2020, 11, 3), Decimal("5"), "RUB", "перевод", load),
            (20, 99, D(2020, 11, 4), Decimal("12000000"), "RUB", "заем", load),
            (10, 20, D(2020, 11, 4), Decimal("7"), "EUR", "услуги", load),
            (10, 20, D(2020, 11, 5), Decimal("9"), "RUB", "услуги", load),
        ],
        "AccountDB bigint, AccountCR bigint, DateOp date, Amount decimal(18,2), Currency string, "
        "Comment string, LoadTs timestamp",
    )
    return clients, accounts, rates, params, ops


def test_golden_payments_mart(spark):
    clients, accounts, rates, params, ops = _bank(spark)
    fact = ledger.account_day_fact(ops, rates, accounts, clients, params_masks(params))
    marts = marts_from_fact(fact)
    n = Decimal
    expected = [
        (10, 1, n(140), n(100), n(0), n(100), n(0), n(100), n(140), D(2020, 11, 1)),
        (20, 2, n(100), n(0), n(100), n(0), n(100), n(0), n(0), D(2020, 11, 1)),
        (30, 3, n(0), n(140), n(0), n(0), n(0), n(0), n(0), D(2020, 11, 1)),
        (10, 1, n(160), n(0), n(0), n(0), n(0), n(0), n(160), D(2020, 11, 2)),
        (11, 1, n(50), n(0), n(0), n(0), n(50), n(0), n(0), D(2020, 11, 2)),
        (20, 2, n(0), n(50), n(0), n(0), n(0), n(0), n(0), D(2020, 11, 2)),
        (30, 3, n(0), n(160), n(0), n(0), n(0), n(0), n(0), D(2020, 11, 2)),
        (10, 1, n(5), n(5), n(5), n(0), n(5), n(0), n(0), D(2020, 11, 3)),
        (11, 1, n(0), n(10), n(0), n(0), n(0), n(10), n(0), D(2020, 11, 3)),
        (30, 3, n(10), n(0), n(10), n(0), n(10), n(0), n(0), D(2020, 11, 3)),
        (20, 2, n(12000000), n(0), n(0), n(0), n(12000000), n(0), n(0), D(2020, 11, 4)),
    ]
    assert_same_bag([tuple(r) for r in marts["corporate_payments"].collect()], expected, "golden")
    info = {(r["ClientId"], r["CutoffDt"]): r["TotalAmt"] for r in marts["corporate_info"].collect()}
    assert info == {
        (1, D(2020, 11, 1)): 240, (1, D(2020, 11, 2)): 210, (1, D(2020, 11, 3)): 20,
        (2, D(2020, 11, 1)): 100, (2, D(2020, 11, 2)): 50, (2, D(2020, 11, 4)): 12000000,
        (3, D(2020, 11, 1)): 140, (3, D(2020, 11, 2)): 160, (3, D(2020, 11, 3)): 10,
    }


def test_golden_top_destinations(spark, scratch):
    from martflow.functions.trips import TRIP_COLUMNS
    from martflow.plans import trips

    pickup = dt.datetime(2021, 3, 1, 12, 0)
    rows = [(1, 1.0, float(c)) for c in range(1, 11)] + [(1, 0.0, 5.0)]
    rows += [(2, 1.0, float(c)) for c in range(101, 111)]
    columns = TRIP_COLUMNS
    records = []
    for zone, miles, total in rows:
        rec = {c: None for c in columns}
        rec.update(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(minutes=9),
                   PULocationID=5, DOLocationID=zone, trip_distance=miles, total_amount=total)
        records.append(tuple(rec[c] for c in columns))
    schema = ("VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
              "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
              "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
              "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
              "total_amount double, congestion_surcharge double")
    spark.createDataFrame(records, schema).write.mode("overwrite").parquet(f"{scratch}/taxi_trip.parquet")
    glob = [tuple(r) for r in trips.top_destinations_global(spark, scratch).collect()]
    per = [tuple(r) for r in trips.top_destinations_per_group(spark, scratch).collect()]
    assert glob == [(1, 8, 4.04), (2, 7, 64.62)]
    assert per == [(1, 7, 3.11), (2, 7, 65.25)]
