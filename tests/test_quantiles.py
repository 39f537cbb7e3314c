"""Exact quantiles against a brute-force sort, including the narrowing passes."""

import math
import random

import pytest

from martflow.operators.quantiles import exact_quantiles


def _brute(values, q):
    vals = sorted(values)
    k = max(1, math.ceil(round(q * len(vals), 12)))
    return vals[k - 1]


@pytest.mark.parametrize("max_candidates", [1_000_000, 7])
def test_grouped_quantiles_match_sorting(spark, max_candidates):
    rng = random.Random(3)
    # Made-up groups: heavy tail, constant group, ties, tiny group and NULLs.
    rows = [("a", rng.lognormvariate(0, 2)) for _ in range(500)]
    rows += [("b", 5.0)] * 40
    rows += [("c", float(rng.randint(0, 3))) for _ in range(90)]
    rows += [("d", -1.5), ("e", None)]
    rows += [("a", -1e9), ("a", 1e12)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r["g"]: r
        for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["p10", "p50", "p90"],
                                 buckets=4, max_candidates=max_candidates).collect()
    }
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert set(got) == set(by_group)
    for g, vals in by_group.items():
        assert got[g]["N"] == len(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert got[g][col] == _brute(vals, q), (g, col)


def test_global_quantiles_of_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    rows = exact_quantiles(df, [], "v", [0.1, 0.9], ["Lo", "Hi"]).collect()
    assert len(rows) == 1 and rows[0]["N"] == 0 and rows[0]["Lo"] is None and rows[0]["Hi"] is None


def test_global_quantiles_with_passes(spark):
    rng = random.Random(5)
    vals = [rng.expovariate(0.01) for _ in range(3000)] + [7.0] * 200
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = exact_quantiles(df, [], "v", [0.1, 0.9], ["Lo", "Hi"], buckets=16, max_candidates=20).first()
    assert row["N"] == len(vals)
    assert row["Lo"] == _brute(vals, 0.1) and row["Hi"] == _brute(vals, 0.9)
