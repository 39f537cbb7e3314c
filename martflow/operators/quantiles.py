"""Exact quantiles without gathering a group into one task.

The q-quantile of n non-NULL values is the smallest value v with at least
q·n values <= v, i.e. the k-th smallest with k = max(1, ceil(q·n)).  ``k`` is
computed in decimal arithmetic, so 0.1 x 30 is exactly 3.

Spark's ``percentile_disc`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a hot group holding a third of a
large table; a quantile sketch fine enough to be exact barely compresses and
ships most values to one task.  This operator narrows by counting instead:

1. per group and requested q, the target range starts as [min, max] with
   ``below`` = 0 values under it;
2. while a range still holds more than ``max_candidates`` values, one pass
   counts the range's values in ``buckets`` equal-width buckets (a partial
   aggregation: each task ships at most one row per bucket), and the range
   shrinks to the [min, max] of the bucket holding rank k.  Bucket numbers are
   monotone in the value, so a bucket is exactly the values in its
   [min, max].  The small per-target state is checkpointed between passes;
3. the few remaining candidates are grouped by value (duplicates collapse
   map-side) and walked in order with a running count to the k-th value.

Each pass is a scan of one column; ranges shrink by about ``buckets`` per
pass, and a range whose values are all equal stops at once.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.joins import bounded_broadcast
from martflow.session import checkpoint_root

DEFAULT_BUCKETS = 1024
DEFAULT_MAX_CANDIDATES = 1_000_000
MAX_PASSES = 16
ALL = "_all"


def quantile_rank(q: float, n: Column) -> Column:
    """k = max(1, ceil(q·n)) computed exactly."""
    exact_q = F.lit(decimal.Decimal(repr(q))).cast("decimal(20,18)")
    return F.greatest(F.lit(1), F.ceil(exact_q * n).cast("long"))


def _narrow(values: DataFrame, state: DataFrame, keys: list[str], buckets: int, max_candidates: int) -> DataFrame:
    """One counting pass: shrink every wide target range to the bucket holding rank k."""
    target = [*keys, "qi"]
    wide = (F.col("m") > max_candidates) & (F.col("lo") < F.col("hi"))
    active = bounded_broadcast(state.where(wide).select(*target, "k", "lo", "hi", "below"))
    in_range = values.join(active, keys).where(F.col("_v").between(F.col("lo"), F.col("hi")))
    position = (F.col("_v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(buckets))
    bucket = F.least(F.floor(position).cast("int"), F.lit(buckets - 1))
    counts = in_range.groupBy(*target, "k", "below", bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    order = Window.partitionBy(*target).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = counts.withColumn("_cum", F.sum("_c").over(order))
    reached = F.col("below") + F.col("_cum")
    chosen = walked.where((reached - F.col("_c") < F.col("k")) & (reached >= F.col("k"))).select(
        *target,
        F.col("_lo").alias("lo"),
        F.col("_hi").alias("hi"),
        (reached - F.col("_c")).alias("below"),
        F.col("_c").alias("m"),
    )
    narrowed = state.where(wide).drop("lo", "hi", "below", "m").join(chosen, target)
    return state.where(~wide).unionByName(narrowed)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    max_candidates: int = DEFAULT_MAX_CANDIDATES,
) -> DataFrame:
    """Per group: N (non-NULL values) and one column per name with the exact quantile.

    With no group columns the result has exactly one row (N = 0 and NULL
    quantiles for empty input).  Groups without non-NULL values are absent.
    """
    checkpoint_root(df.sparkSession)
    keys = list(group_cols)
    values = df.select(*keys, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    summary = [F.count(F.lit(1)).alias("N"), F.min("_v").alias("lo"), F.max("_v").alias("hi")]
    if keys:
        stats = values.groupBy(*keys).agg(*summary)
    else:
        stats = values.agg(*summary).withColumn(ALL, F.lit(0))
        values = values.withColumn(ALL, F.lit(0))
        keys = [ALL]
    targets = F.array(
        *[
            F.struct(F.lit(i).alias("qi"), quantile_rank(q, F.col("N")).alias("k"))
            for i, q in enumerate(probs)
        ]
    )
    state = stats.select(
        *keys, "N", "lo", "hi", F.lit(0).cast("long").alias("below"), F.col("N").alias("m"), F.inline(targets)
    ).checkpoint(eager=True)
    for _ in range(MAX_PASSES):
        if state.where((F.col("m") > max_candidates) & (F.col("lo") < F.col("hi"))).isEmpty():
            break
        state = _narrow(values, state, keys, buckets, max_candidates).checkpoint(eager=True)

    final = bounded_broadcast(state.where(F.col("N") > 0).select(*keys, "qi", "k", "lo", "hi", "below"))
    candidates = (
        values.join(final, keys)
        .where(F.col("_v").between(F.col("lo"), F.col("hi")))
        .groupBy(*keys, "qi", "k", "below", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys, "qi").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    picked = (
        candidates.withColumn("_run", F.col("below") + F.sum("_c").over(running))
        .where(F.col("_run") >= F.col("k"))
        .groupBy(*keys, "qi")
        .agg(F.min_by("_v", "_run").alias("_q"))
    )
    checked = state.select(*keys, "N", "qi").join(picked, [*keys, "qi"], "left").select(
        *keys,
        "N",
        "qi",
        F.when(
            (F.col("N") > 0) & F.col("_q").isNull(),
            F.raise_error(F.lit("quantile selection missed the target rank")),
        )
        .otherwise(F.col("_q"))
        .alias("_q"),
    )
    result = checked.groupBy(*keys, "N").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
    return result.drop(ALL) if keys == [ALL] else result
