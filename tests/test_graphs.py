"""Graph jobs against brute-force versions computed in plain Python."""

from collections import defaultdict

import pytest
from compare import duckdb_rows

from martflow.plans import graphs


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_components_match_union_find(spark, root01):
    nodes = [r[0] for r in duckdb_rows(root01, "SELECT ClientId FROM bank_client")]
    edges = duckdb_rows(root01, """
        WITH owner AS (SELECT a.AccountId, a.ClientId FROM bank_account a
                       JOIN bank_client c ON a.ClientId = c.ClientId)
        SELECT DISTINCT p.ClientId, q.ClientId FROM ledger_operation o
        JOIN owner p ON p.AccountId = o.AccountDB JOIN owner q ON q.AccountId = o.AccountCR
        WHERE p.ClientId <> q.ClientId""")
    expected = _components(nodes, edges)
    got = {r[0]: (r[1], r[2]) for r in graphs.client_payment_components(spark, root01).collect()}
    assert got == expected


def test_components_on_made_up_chain(spark):
    from martflow.operators.graph import connected_components

    # A made-up path 5-4-3-2-1 plus an isolated vertex 9.
    vertices = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 9)], "id bigint")
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1)], "src bigint, dst bigint")
    got = {r[0]: r[1] for r in connected_components(vertices, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 9: 9}


@pytest.mark.parametrize("n", [150, 5000])
def test_long_chain_is_one_component(spark, n):
    """Payments in a single chain 1, n, n-1, ..., 2: the smallest id starts far from most."""
    from martflow.operators.graph import connected_components

    order = [1, *range(n, 1, -1)]
    vertices = spark.createDataFrame([(i,) for i in order], "id bigint")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    got = connected_components(vertices, edges)
    assert got.count() == n
    assert [r[0] for r in got.select("component").distinct().collect()] == [1]


def test_flow_rank_raises_without_convergence(spark):
    from martflow.operators.graph import flow_rank

    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 5), (1, 3, 2)], "src bigint, dst bigint, w bigint")
    with pytest.raises(RuntimeError, match="did not converge"):
        flow_rank(edges, max_iterations=2)


def _pagerank(edges, damping=0.85, iters=500):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    n = len(nodes)
    w = defaultdict(float)
    for a, b in edges:
        if a != b:
            w[(a, b)] += 1
    out = defaultdict(float)
    for (a, _), v in w.items():
        out[a] += v
    r = {x: 1.0 / n for x in nodes}
    for _ in range(iters):
        d = sum(r[x] for x in nodes if out[x] == 0)
        new = {x: (1 - damping) / n + damping * d / n for x in nodes}
        for (a, b), v in w.items():
            new[b] += damping * r[a] * v / out[a]
        r = new
    return r


def test_flow_rank_matches_power_iteration(spark, root):
    edges = duckdb_rows(root, "SELECT AccountDB, AccountCR FROM ledger_operation")
    expected = _pagerank(edges)
    got = {r[0]: r[1] for r in graphs.account_flow_rank(spark, root).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-4 * v


def test_components_match_recursive_statement(spark, root01):
    from compare import assert_matches_duckdb

    assert_matches_duckdb(
        graphs.client_payment_components(spark, root01), root01,
        graphs.CLIENT_PAYMENT_COMPONENTS_DUCKDB, "components",
    )


def test_flow_rank_keeps_ranks_off_the_driver(spark):
    from martflow.operators.graph import flow_rank

    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 5)], "src bigint, dst bigint, w bigint")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Only broadcasts that the code itself asks for are left.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # So large a tolerance ends it after one iteration, whose plan is still there.
        ranks = flow_rank(edges, tolerance=10.0)
        assert ranks.count() == 3
        plan = ranks._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
