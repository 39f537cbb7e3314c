"""Near copies among embeddings, found by walking a graph of close vectors.

The vectors of a label are dealt to shards around pivots, each to its two
nearest, so that shards overlap.  Every shard builds a flat graph: it searches
the graph as it stands for each vector and links that to close vectors in
different directions (robust pruning), so that few links lead everywhere.  The
link lists that a vector got in its shards are united.

To find a vector's near copies, a greedy search walks from the shard's medoid
towards it, and once it arrives it widens over all links for as long as it
finds vectors in range.  Each shard audits a part of its searches by comparing
with all its vectors, and repeats them with a wider beam if too much was
missed.  Pairs count only after their cosine is verified in double precision.

Equal vectors are searched for once, and a shard returns counts and its
connected components, so no pairs leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.graph import connected_components
from martflow.session import checkpoint_root
from martflow.sources import tables

SIMILARITY = 0.98
SHARD_VECTORS = 500  # per pivot
MAX_PIVOTS = 16_384  # of all labels together; they are broadcast
PART_VECTORS = 50_000  # larger shards are split, and all pairs of parts searched
PIVOT_SIMILARITY = 0.8  # closer ones would part near copies
LINKS = 24
LEAST_INCOMING = 4
BEAM = 32
EXPANDED = 4
SLACK = 0.04  # how far out of range a vector may be for the search to go on through it
SPREAD = 1.44  # squared factor by which a detour must be shorter for robust pruning
AUDITED = 64
LEAST_RECALL = 0.98
QUERIES = 512
FRONTIER = 1 << 14


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and whether to keep it, for every row of ``embeddings``."""
    return link_vectors(tables.read_table(spark, root, "embeddings"))


class _Graph:
    """Unit vectors and their links; -1 fills up short link lists."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray):
        self.vectors, self.links = vectors, links
        self.medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))

    def walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Greedy search: the closest vectors found, and their similarities."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for no link
        seen[:, [self.medoid, -1]] = True
        found = np.full((len(queries), beam), -1)
        found[:, 0] = self.medoid
        near = np.full((len(queries), beam), -2.0, np.float32)
        near[:, 0] = queries @ self.vectors[self.medoid]
        is_open = near > -2
        while is_open.any():
            first = np.argsort(~is_open, axis=1, kind="stable")[:, :EXPANDED]
            chosen = np.where(is_open[rows, first], found[rows, first], -1)
            is_open[rows, first] = False
            reached = np.where(chosen[:, :, None] >= 0, self.links[chosen], -1).reshape(len(queries), -1)
            reached.sort(axis=1)
            new = ~seen[rows, reached]
            new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            query, at = np.nonzero(new)
            node = reached[query, at]
            seen[query, node] = True
            score = np.full(reached.shape, -2.0, np.float32)
            score[query, at] = np.einsum("ij,ij->i", queries[query], self.vectors[node])
            found, near = np.hstack([found, reached]), np.hstack([near, score])
            is_open = np.hstack([is_open, new])
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            found, near, is_open = found[rows, best], near[rows, best], is_open[rows, best]
        return found, near

    def in_range(self, rows: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(place in rows, vector) pairs of about ``least`` similarity or more.

        The search widens from where a walk ends, and from the vector itself.
        """
        queries = self.vectors[rows]
        found, near = self.walk(queries, beam)
        missed = np.flatnonzero((found != rows[:, None]).all(axis=1))
        found[missed, -1], near[missed, -1] = rows[missed], 1
        # What the walk saw and left may be in range, so the widening starts with a clean slate.
        seen = np.zeros((len(rows), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        np.put_along_axis(seen, found, True, 1)
        query, at = np.nonzero(near >= least - SLACK)
        waiting = [(query, found[query, at], near[query, at])]
        results = [(np.zeros(0, np.int64),) * 2]
        while waiting:
            query, node, score = waiting.pop()
            if len(query) > FRONTIER:
                waiting.append((query[FRONTIER:], node[FRONTIER:], score[FRONTIER:]))
                query, node, score = query[:FRONTIER], node[:FRONTIER], score[:FRONTIER]
            results.append((query[score >= least], node[score >= least]))
            reached = query[:, None] * seen.shape[1] + self.links[node] % seen.shape[1]
            reached = np.unique(reached[~seen.reshape(-1)[reached]])
            seen.reshape(-1)[reached] = True
            query, node = np.divmod(reached, seen.shape[1])
            score = np.einsum("ij,ij->i", queries[query], self.vectors[node])
            close = score >= least - SLACK
            if close.any():
                waiting.append((query[close], node[close], score[close]))
        return tuple(np.concatenate(side) for side in zip(*results))

    def prune(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Links for each row: the closest candidates that no closer link leads to."""
        near = np.einsum("ij,ikj->ik", self.vectors[rows], self.vectors[candidates])
        near[(candidates < 0) | (candidates == rows[:, None])] = -3
        order = np.argsort(-near, axis=1, kind="stable")
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        others = self.vectors[candidates]
        between = np.matmul(others, others.transpose(0, 2, 1))
        alive, count = near > -3, np.zeros(len(rows), np.int64)
        links = np.full((len(rows), LINKS), -1)
        for k in range(candidates.shape[1]):
            chosen = np.flatnonzero(alive[:, k] & (count < LINKS))
            links[chosen, count[chosen]] = candidates[chosen, k]
            count[chosen] += 1
            alive[chosen] &= SPREAD * (1 - between[chosen, k]) > 1 - near[chosen]
        return links


def _build(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links between a shard's vectors, as places from and to."""
    n = len(vectors)
    chance = np.random.default_rng(n)
    graph = _Graph(vectors, chance.integers(0, n, (n, LINKS)) if n > 1 else np.full((1, LINKS), -1))
    order = chance.permutation(n)
    for at in range(0, n, QUERIES):
        rows = order[at : at + QUERIES]
        found, _ = graph.walk(vectors[rows], BEAM)
        graph.links[rows] = graph.prune(rows, np.hstack([found, graph.links[rows]]))
        # Link back.  Where many link to one vector, the closest compete for its list.
        source, target = np.repeat(rows, LINKS), graph.links[rows].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        order_back = np.lexsort([-np.einsum("ij,ij->i", vectors[source], vectors[target]), target])
        source, target = source[order_back], target[order_back]
        back, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        offered = np.full((len(back), LINKS), -1)
        some = place < LINKS
        offered[np.searchsorted(back, target[some]), place[some]] = source[some]
        for part in range(0, len(back), QUERIES):
            b = back[part : part + QUERIES]
            both = np.sort(np.hstack([graph.links[b], offered[part : part + QUERIES]]), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            graph.links[b] = graph.prune(b, both)
    source, target = np.repeat(np.arange(n), LINKS), graph.links.reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    # Vectors that few links lead to are linked from those they link to.
    hidden = np.bincount(target, minlength=n)[source] < LEAST_INCOMING
    return np.concatenate([source, target[hidden]]), np.concatenate([target, source[hidden]])


def _matrix(shard: pa.Table) -> np.ndarray:
    """The vectors in double precision, of length one."""
    flat = shard["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    vectors = flat.reshape(shard.num_rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(shard: pa.Table) -> pa.Table:
    ids = shard["id"].to_numpy()
    source, target = _build(_matrix(shard).astype(np.float32))
    bounds = np.concatenate(([0], np.cumsum(np.bincount(source, minlength=len(ids)))))
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids[target[np.argsort(source, kind="stable")]])
    return pa.table({"id": ids, "links": lists})


def _join_components(parent: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Give linked vectors the same smallest parent."""
    while len(one):
        low, high = np.minimum(parent[one], parent[other]), np.maximum(parent[one], parent[other])
        apart = low < high
        one, other = one[apart], other[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _search_shard(similarity: float, shard: pa.Table) -> pa.Table:
    """For each vector of a shard its links that are counted here, and its component's first."""
    shard = shard.take(np.argsort(shard["id"].to_numpy(), kind="stable"))
    ids, exact = shard["id"].to_numpy(), _matrix(shard)
    vectors = exact.astype(np.float32)
    lists = shard["links"].combine_chunks()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    target = np.searchsorted(ids, lists.flatten().to_numpy())
    inside = ids[np.minimum(target, len(ids) - 1)] == lists.flatten().to_numpy()
    owner, target = owner[inside], target[inside]
    counts = np.bincount(owner, minlength=len(ids))
    links = np.full((len(ids), max(1, counts.max())), -1)
    links[owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)] = target
    graph = _Graph(vectors, links)

    least, beam = similarity - 1e-5, BEAM
    audited = np.arange(0, len(ids), max(1, len(ids) // AUDITED))
    there = (vectors[audited] @ vectors.T >= least).sum()
    while beam < len(ids) and len(graph.in_range(audited, least, beam)[0]) < LEAST_RECALL * there:
        beam *= 2

    copies, part, shard_id = shard["copies"].to_numpy(), shard["part"].to_numpy(), shard["shard"][0].as_py()
    other, is_mixed = shard["other"].to_numpy(), len(np.unique(part)) > 1
    total, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, len(ids), QUERIES):
        query, node = graph.in_range(np.arange(at, min(at + QUERIES, len(ids))), least, beam)
        query += at
        for k in range(0, len(query), 1 << 18):
            q, v = query[k : k + (1 << 18)], node[k : k + (1 << 18)]
            right = (q != v) & (np.einsum("ij,ij->i", exact[q], exact[v]) >= similarity)
            q, v = q[right], v[right]
            _join_components(parent, q, v)
            # A pair that is together in two shards, or a part that meets many others, counts once.
            here = ~((other[q] == other[v]) & (other[q] >= 0) & (other[q] < shard_id))
            if is_mixed:
                here &= part[q] != part[v]
            np.add.at(total, q[here], copies[v[here]])
    return pa.table({"id": ids, "n": total, "first": ids[parent]})


def _usable(vector: str) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pivots(points: DataFrame) -> dict[tuple, np.ndarray]:
    """Some vectors of each label with more than one shard's worth, none close to another.

    There are at most about ``MAX_PIVOTS``, whatever the number of vectors.
    """
    groups = points.groupBy("label", F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.where(F.col("n") > SHARD_VECTORS)
    total = groups.agg(F.sum("n")).first()[0] or 0
    if not total:
        return {}
    share = min(1 / SHARD_VECTORS, MAX_PIVOTS / total)
    chosen = points.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    rows = chosen.join(groups.select("label", "size"), (points["label"] == groups["label"]) & (F.size("vector") == F.col("size")), "left_semi")
    found: dict[tuple, list] = {}
    for row in rows.select("label", "vector").orderBy("id").toLocalIterator():
        vector = np.array(row.vector, float)
        vector /= np.linalg.norm(vector)
        near = found.setdefault((row.label, len(vector)), [])
        if not near or (np.array(near) @ vector).max() < PIVOT_SIMILARITY:
            near.append(vector)
    return {key: np.array(vectors, np.float32) for key, vectors in found.items()}


def _members(points: DataFrame) -> DataFrame:
    """Every vector once for each shard it is in, with the other shard it is in (or -1)."""
    shared = points.sparkSession.sparkContext.broadcast(_pivots(points))

    def nearest(batches):
        for batch in batches:
            shards = np.full((batch.num_rows, 2), -1)
            shards[:, 0] = 0
            keys = list(zip(batch["label"].to_pylist(), batch["vector"].value_lengths().to_pylist()))
            for key in set(keys) & set(shared.value):
                pivots = shared.value[key]
                rows = np.array([i for i, k in enumerate(keys) if k == key])
                near = _matrix(pa.Table.from_batches([batch.take(pa.array(rows))])) @ pivots.T
                best = np.argsort(-near, axis=1, kind="stable")[:, :2]
                shards[rows[:, None], np.arange(best.shape[1])] = best
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shards[:, 0]), pa.array(shards[:, 1])], names=[*batch.schema.names, "one", "two"]
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    dealt = points.mapInArrow(nearest, f"{schema}, one long, two long")
    both = F.array(F.struct(F.col("one").alias("shard"), F.col("two").alias("other")), F.struct(F.col("two").alias("shard"), F.col("one").alias("other")))
    return dealt.select(*points.columns, F.inline(both)).where("shard >= 0").withColumn("size", F.size("vector"))


def _parts(members: DataFrame) -> DataFrame:
    """Members of large shards once for each other part they meet; ``low`` and ``high`` name the two parts."""
    keys = ["label", "size", "shard"]
    large = members.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return (
        members.join(large, keys)
        .withColumn("part", part)
        .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")})
    )


def link_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Near copies of every vector among those with its label.

    Returns ``vec_id``, ``n_links`` (other vectors of at least this cosine),
    ``component_id`` (the smallest id that links lead to, its own included)
    and ``kept`` (whether that is the vector itself).  A null label, and a
    vector that is null, empty, zero or holds a null, NaN or infinite number,
    link with nothing, and neither do vectors of different length.  Ids are
    whole numbers without repeats.  Other columns are left out.
    """
    checkpoint_root(embeddings.sparkSession)
    given = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")
    )
    usable = given.where(F.col("label").isNotNull() & _usable("vector"))
    points = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    points = points.checkpoint(eager=True)
    members = _parts(_members(points)).checkpoint(eager=True)

    task = ["label", "size", "shard", "low", "high"]
    built = members.select(*task, "id", "vector").groupBy(*task).applyInArrow(_build_shard, "id long, links array<long>")
    united = built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    searched = (
        members.join(united, "id")
        .groupBy(*task)
        .applyInArrow(lambda shard: _search_shard(similarity, shard), "id long, n long, first long")
        .checkpoint(eager=True)
    )
    links = searched.groupBy("id").agg(F.sum("n").alias("n"))
    edges = searched.where("id != first").select(F.col("id").alias("src"), F.col("first").alias("dst"))
    components = connected_components(points.select("id"), edges)
    whole = points.join(links, "id").join(components, "id").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), (F.col("n") + F.col("copies") - 1).alias("n"), "component"
    )
    return given.join(whole, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
