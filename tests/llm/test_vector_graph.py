"""Near copies among vectors against a comparison of all pairs."""

import numpy as np

from martflow.llm import vector_graph

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def compare(spark, rows):
    """Links found and there, and whether all components are right."""
    given = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found = {r.vec_id: r for r in vector_graph.link_vectors(given).collect()}
    assert len(found) == len(rows)
    there, component = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for label in {label for _, _, label in rows} - {None}:
        usable = [(i, v) for i, v, k in rows if k == label and v and None not in v and np.isfinite(v).all() and any(v)]
        for size in {len(v) for _, v in usable}:
            ids = np.array([i for i, v in usable if len(v) == size])
            vectors = np.array([v for _, v in usable if len(v) == size], np.float32).astype(float)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = vectors @ vectors.T >= 0.98
            there |= dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist()))
            least = ids.copy()
            while (now := np.where(near, least, ids.max() + 1).min(axis=1)).tolist() != least.tolist():
                least = now
            component |= dict(zip(ids.tolist(), least.tolist()))
    assert all(row.n_links <= there[i] and row.kept == (i == row.component_id) for i, row in found.items())
    right = np.mean([row.component_id == component[i] for i, row in found.items()])
    return sum(row.n_links for row in found.values()), sum(there.values()), right


def planted(chance, n, size=24):
    """Random vectors, a dense group of near copies, chains of near copies, and equal ones."""
    rows = [(chance.normal(size=size), int(chance.integers(2))) for _ in range(n)]
    centre = chance.normal(size=size)
    rows += [(centre + chance.normal(size=size) * 0.06, 0) for _ in range(n // 4)]
    for vector, label in rows[: n // 10]:
        rows += [(vector * 3 + chance.normal(size=size) * 0.3, label), (vector, label)]
    order = chance.permutation(len(rows))
    return [(i, rows[k][0].astype(np.float32).tolist(), rows[k][1]) for i, k in enumerate(order)]


def test_finds_nearly_all_links_over_shards_and_parts(spark, monkeypatch):
    rows = planted(np.random.default_rng(3), 1200)
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 250)
    found, there, right = compare(spark, rows)
    assert there > 10_000 and found >= 0.95 * there and right > 0.98
    monkeypatch.setattr(vector_graph, "PART_VECTORS", 120)
    found, there, right = compare(spark, rows)
    assert found >= 0.95 * there and right > 0.98


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 2.0]
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, 2.0, 0.0], [1e30, 2e30]]
    rows = [(i, v, 1) for i, v in enumerate(odd)] + [(10, one, 1), (11, one, 1), (12, one, 2), (13, one, None), (14, one, None)]
    found, there, right = compare(spark, rows)
    assert found == there == 6 and right == 1


def test_empty_table(spark):
    assert vector_graph.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
