import math
from collections import defaultdict

from compare import duckdb_rows

from martflow.plans import approx, trips


def _rank_ok(sorted_values, q, reported, tol=0.01):
    n = len(sorted_values)
    target = max(1, math.ceil(q * n))
    return any(
        v == reported and abs((i + 1) - target) <= tol * n for i, v in enumerate(sorted_values)
    )


def test_amount_quantiles_within_rank_tolerance(spark, root):
    got = approx.amount_quantiles_approx(spark, root).collect()
    values = defaultdict(list)
    for cur, amt in duckdb_rows(root, "SELECT Currency, Amount FROM ledger_operation WHERE Currency IS NOT NULL ORDER BY Amount"):
        values[cur].append(amt)
    assert {r["Currency"] for r in got} == set(values)
    for r in got:
        vals = values[r["Currency"]]
        assert r["N"] == len(vals)
        for q, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            assert _rank_ok(vals, q, r[col]), (r["Currency"], col)


def test_duration_quartiles_within_rank_tolerance(spark, root):
    got = approx.trip_duration_quantiles_approx(spark, root).collect()
    values = defaultdict(list)
    sql = """SELECT DOLocationID, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0
             FROM taxi_trip WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
             ORDER BY 2"""
    for zone, d in duckdb_rows(root, sql):
        values[zone].append(d)
    for r in got:
        vals = values[r["DOLocationID"]]
        assert r["N"] == len(vals)
        for q, col in ((0.25, "Q1"), (0.5, "Q2"), (0.75, "Q3")):
            assert any(abs(v - r[col]) < 1e-9 for v in vals)
            close = [i + 1 for i, v in enumerate(vals) if abs(v - r[col]) < 1e-9]
            target = max(1, math.ceil(q * len(vals)))
            assert any(abs(i - target) <= 0.01 * len(vals) for i in close), (r["DOLocationID"], col)


def test_distinct_counterparties_error_bounds(spark, root01):
    got = {r[0]: r[1] for r in approx.distinct_counterparties_approx(spark, root01).collect()}
    exact = dict(duckdb_rows(root01, """
        SELECT a, count(DISTINCT b) FROM (
            SELECT AccountDB AS a, AccountCR AS b FROM ledger_operation
            UNION ALL SELECT AccountCR, AccountDB FROM ledger_operation) GROUP BY a"""))
    assert set(got) == set(exact)
    within10 = sum(abs(got[k] - v) <= 0.1 * v for k, v in exact.items())
    assert within10 >= 0.95 * len(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.3 * v
        if v <= 10:
            assert abs(got[k] - v) <= 1


def test_top_destinations_approx_within_admissible_bounds(spark, root01):
    got = trips.top_destinations_approx(spark, root01).collect()
    ppk = [r[0] for r in duckdb_rows(root01, """
        SELECT total_amount / NULLIF(trip_distance * 1.6093, 0) AS p FROM taxi_trip
        WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
          AND p IS NOT NULL ORDER BY p""")]
    n = len(ppk)
    slack = int(0.01 * n)

    def at(rank):
        return ppk[min(max(rank, 1), n) - 1]

    lo_t, hi_t = max(1, math.ceil(0.1 * n)), max(1, math.ceil(0.9 * n))
    narrow = (at(lo_t + slack), at(hi_t - slack))
    wide = (at(lo_t - slack), at(hi_t + slack))

    def counts(lo, hi):
        rows = duckdb_rows(root01, f"""
            SELECT DOLocationID, count(*) FROM taxi_trip
            WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2021-01-01' AND DATE '2021-07-31'
              AND total_amount / NULLIF(trip_distance * 1.6093, 0) > {lo!r}
              AND total_amount / NULLIF(trip_distance * 1.6093, 0) < {hi!r}
            GROUP BY 1""")
        return dict(rows)

    lo_counts, hi_counts = counts(*narrow), counts(*wide)
    assert len(got) == 10
    for r in got:
        assert lo_counts.get(r["DOLocationID"], 0) <= r["TripCount"] <= hi_counts[r["DOLocationID"]]
