"""Chat training texts from logged conversations, without snapshots that later ones extend.

A client that logs a conversation after every turn leaves a series of copies,
each a beginning of the next.  Rolling hashes over the turns give every
beginning of every conversation a fingerprint.  A conversation is dropped if
its whole fingerprint is a beginning of a longer one, and of equal ones the
first id stays.  The rest are rendered.

Turns are hashed in blocks, and texts are rendered in parts of limited length,
so no task gathers a conversation of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.sources import tables

BLOCK_TURNS = 256


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Rendered texts of all conversations that no longer one extends."""
    return render(maximal_turns(tables.read_table(spark, root, "conversations")))


def maximal_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (from 1), ``role`` and ``text`` of the turns of maximal conversations.

    Turns are in the order of ``turn``, then role and text; those without a
    number come last.  Exact repeats of a turn within a conversation count
    once.  Rows without a conversation id belong to none and are left out.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(1 << 40))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", number.alias("turn"), "role", "text", F.floor(number / BLOCK_TURNS).alias("block")
    )
    block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    hashes = F.struct(_turn_hash(0).alias("a"), _turn_hash(1).alias("b"))
    turns = (
        rows.withColumn("hash", hashes)
        .withColumn("repeats", F.coalesce(F.lag("hash").over(block) == F.col("hash"), F.lit(False)))
        .where(~F.col("repeats"))
    )
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.select(
        "conv_id", "block", "role", "text",
        F.count(F.lit(1)).over(so_far).alias("n"),
        F.bit_xor("hash.a").over(so_far).alias("a"),
        F.bit_xor("hash.b").over(so_far).alias("b"),
    )
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        turns.groupBy("conv_id", "block")
        .agg(F.max(F.struct("n", "a", "b")).alias("last"))
        .select(
            "conv_id", "block",
            F.coalesce(F.sum("last.n").over(earlier), F.lit(0)).alias("n_before"),
            F.coalesce(F.bit_xor("last.a").over(earlier), F.lit(0)).alias("a_before"),
            F.coalesce(F.bit_xor("last.b").over(earlier), F.lit(0)).alias("b_before"),
            F.sum("last.n").over(conversation).alias("total"),
        )
    )
    beginnings = turns.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "role", "text", "total",
        (F.col("n") + F.col("n_before")).alias("at"),
        F.col("a").bitwiseXOR(F.col("a_before")).alias("a"),
        F.col("b").bitwiseXOR(F.col("b_before")).alias("b"),
    )
    fingerprint = ["at", "a", "b"]
    extended = beginnings.where(F.col("at") < F.col("total")).select(*fingerprint).distinct()
    maximal = (
        beginnings.where(F.col("at") == F.col("total"))
        .groupBy(*fingerprint)
        .agg(F.min("conv_id").alias("conv_id"))
        .join(extended, fingerprint, "left_anti")
        .select("conv_id")
    )
    return beginnings.join(maximal, "conv_id", "left_semi").select("conv_id", "at", "role", "text")


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "turn", F.isnull("role"), "role", F.isnull("text"), "text")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``n_turns`` and ``text``: the turns between marks of their roles.

    A conversation has one part, and more only beyond ``BLOCK_TURNS`` turns.
    A null role is ``user`` and a null text empty.  Marks inside a text are
    broken up, so that they cannot end its turn.
    """
    content = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    rendered = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), content, F.lit("<|im_end|>\n"))
    return (
        turns.groupBy("conv_id", F.floor((F.col("at") - 1) / BLOCK_TURNS).alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("at", rendered.alias("text")))).alias("turns"))
        .select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.text", "").alias("text"))
    )
