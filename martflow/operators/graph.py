"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join of the edges with the current vertex values and an
aggregation per vertex, so work spreads over the edges; a hub vertex (a
collector account with millions of payers) is a skewed join key that
adaptive execution splits.  What passes from one iteration to the next is
checkpointed to the shared checkpoint folder (ranks every few iterations,
component edges in each), so a lost executor recomputes little.
Convergence is tested with one small aggregate per iteration.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import checkpoint_root

CHECKPOINT_EVERY = 2


class _Iterations:
    """Keeps the current vertex table persisted and periodically checkpointed.

    The previous table stays cached until the convergence test has compared
    the two, so no iteration is recomputed.
    """

    def __init__(self, df: DataFrame):
        checkpoint_root(df.sparkSession)
        self.count = 0
        self.previous: DataFrame | None = None
        self.current = df.persist(StorageLevel.MEMORY_AND_DISK)

    def advance(self, df: DataFrame) -> DataFrame:
        self.count += 1
        if self.count % CHECKPOINT_EVERY == 0:
            nxt = df.checkpoint(eager=True)
        else:
            nxt = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.release_previous()
        self.previous, self.current = self.current, nxt
        return nxt

    def release_previous(self) -> None:
        if self.previous is not None:
            self.previous.unpersist()
            self.previous = None


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices``: column ``id``; ``edges``: columns ``src``, ``dst`` (either
    direction).  Returns ``id``, ``component``.  Alternates two contractions
    until the edges no longer change: every vertex first hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each keeps
    the components as they are and shortens paths geometrically, so the rounds
    grow with the logarithm of a chain's length, never with the length itself.
    What remains is one edge from each vertex to its component's smallest.
    """
    checkpoint_root(edges.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = None
    while (now := _edge_fingerprint(links)) != before:
        before = now
        links = _link_smaller(_link_larger(links)).checkpoint(eager=True)
    return vertices.join(links.withColumnRenamed("high", "id"), "id", "left").select(
        "id", F.coalesce("low", "id").alias("component")
    )


def _edge_fingerprint(links: DataFrame) -> tuple[int, int | None, int | None]:
    """Count and two order-free hashes of a set of distinct edges."""
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.bit_xor(F.xxhash64("high", "low")),
            F.bit_xor(F.xxhash64("low", "high", F.lit(1))),
        ).first()
    )


def _link_larger(links: DataFrame) -> DataFrame:
    """Join every vertex's larger neighbours to the smallest of it and its neighbours."""
    both = links.select(F.col("high").alias("id"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("id"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("id").agg(F.min("other").alias("least_other"))
    return (
        links.join(smallest, F.col("low") == F.col("id"))
        .select("high", F.least("id", "least_other").alias("low"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    """Join every vertex and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least_low"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("least_low"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least_low").alias("low"))
        .unionByName(smallest.withColumnRenamed("least_low", "low"))
        .distinct()
    )


def flow_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
) -> DataFrame:
    """Weighted PageRank of the vertices of ``edges`` (``src``, ``dst``, ``w``).

    Vertices are every ``src`` and ``dst``.  Self-loops carry no weight.  Mass
    of vertices without outgoing weight is spread evenly.  Iterates until the
    summed absolute change falls below ``tolerance``.  Returns ``id``, ``rank``.
    Raises when ``max_iterations`` pass without reaching it, since the ranks
    would then be wrong by an unknown amount.
    """
    spark = edges.sparkSession
    vertices = (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double")
    weighted = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_weight = weighted.groupBy("src").agg(F.sum("w").alias("out"))
    # Laid out by source once, so that iterations move only ranks and partial sums.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    transitions = (
        weighted.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
        .repartition(parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sources = out_weight.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    start = vertices.join(sources, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("old")
    )
    state = _Iterations(start)
    ranks = state.current
    base = (1.0 - damping) / n
    # A broadcast would pass all ranks through the driver in every iteration,
    # so the joins are merge joins, whatever the number of vertices.
    for _ in range(max_iterations):
        dangling = ranks.where(~F.col("has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0)))
        spread = dangling.scalar() / F.lit(float(n))
        received = (
            transitions.join(ranks.select(F.col("id").alias("src"), "rank").hint("merge"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        updated = ranks.join(received.hint("merge"), "id", "left").select(
            "id",
            "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + spread)).alias("rank"),
            F.col("rank").alias("old"),
        )
        ranks = state.advance(updated)
        delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        state.release_previous()
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"flow rank did not converge to {tolerance} in {max_iterations} iterations")
    transitions.unpersist()
    vertices.unpersist()
    return ranks.select("id", "rank")
