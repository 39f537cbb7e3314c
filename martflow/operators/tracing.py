"""Following dated edges: what can be reached from some vertices, how early and in how few steps."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import checkpoint_root


def earliest_arrivals(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that chains of edges in date order lead to from any of ``starts``.

    ``starts``: column ``id``; ``edges``: ``src``, ``dst``, ``day``.  In a
    chain every edge leaves the vertex that the one before reached, on the
    same day or later.  Returns ``id``, ``day`` (the earliest on which a chain
    ends there) and ``steps`` (the fewest edges of any chain that ends there).
    Start vertices have no day and no steps.

    Round n finds what n edges reach, and how early at best.  A vertex that is
    reached earlier than before opens only its edges between the two days, so
    every edge is followed once at most, however many rounds it takes.  Edges
    are laid out by source once, and rounds move only what they reach.
    """
    checkpoint_root(edges.sparkSession)
    edges = _by_source(edges)
    reached = starts.select("id").dropna().distinct().select(
        "id",
        F.lit(True).alias("is_start"),
        F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("date").alias("before"),
        F.lit(0).alias("steps"),
        F.lit(0).alias("round"),
    ).checkpoint(eager=True)
    n = 0
    while not reached.where(F.col("round") == n).isEmpty():
        opened = reached.where(F.col("round") == n).select("id", F.col("day").alias("since"), "before")
        onward = (
            edges.join(opened.hint("merge"), edges["src"] == opened["id"])
            .where((F.col("since").isNull() | (edges["day"] >= F.col("since"))) & (F.col("before").isNull() | (edges["day"] < F.col("before"))))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min(edges["day"]).alias("found"))
        )
        n += 1
        known = reached.select("*", F.lit(None).cast("date").alias("found"))
        new = onward.select(
            "id", F.lit(False).alias("is_start"), F.lit(None).cast("date").alias("day"), F.lit(None).cast("date").alias("before"),
            F.lit(n).alias("steps"), F.lit(-1).alias("round"), "found",
        )
        both = known.unionByName(new).groupBy("id").agg(
            F.max("is_start").alias("is_start"),
            F.max("day").alias("old"),
            F.max("before").alias("before"),
            F.min("steps").alias("steps"),
            F.max("round").alias("round"),
            F.max("found").alias("found"),
        )
        is_earlier = ~F.col("is_start") & F.col("found").isNotNull() & (F.col("old").isNull() | (F.col("found") < F.col("old")))
        reached = both.select(
            "id",
            "is_start",
            F.when(is_earlier, F.col("found")).otherwise(F.col("old")).alias("day"),
            F.when(is_earlier, F.col("old")).otherwise(F.col("before")).alias("before"),
            "steps",
            F.when(is_earlier, F.lit(n)).otherwise(F.col("round")).alias("round"),
        ).checkpoint(eager=True)
    edges.unpersist()
    return reached.select("id", "day", "steps")


def _by_source(edges: DataFrame) -> DataFrame:
    """Distinct complete edges, kept in the layout that a join on ``src`` needs."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.dropna().repartition(parts, "src").distinct().persist(StorageLevel.MEMORY_AND_DISK)


def returning_payments(payments: DataFrame, most: int, days: int, share: Decimal) -> DataFrame:
    """Payments whose money comes back to the payer within ``most`` payments.

    ``payments``: ``src``, ``dst``, ``day``, ``amount`` (above 0); equal rows
    are one payment.  Each further payment leaves where the one before arrived,
    on the same day or later, at most ``days`` after the first, and has from
    ``share`` (above 0, at most 1) to all of the first's amount.  Returns the
    first payment's columns with ``steps``, the fewest payments of any such
    cycle, and ``returned``, the earliest day on which one ends.

    A chain grows from its lighter end: forward from where the money is, or
    backward from where it has to arrive, whichever vertex has fewer payments
    to try.  So a vertex with very many payments in and out is never passed by
    pairing them all, and its payments are only looked up once both their ends
    are known.  Payments are also divided into cells by day and amount, since a
    chain only takes those in a range of both.
    """
    if not 0 < share <= 1 or most < 2 or days < 0:
        raise ValueError("most must be 2 or more, days 0 or more, and share above 0 and at most 1")
    checkpoint_root(payments.sparkSession)
    payments = payments.select("src", "dst", "day", "amount").dropna().where("src <> dst").distinct().checkpoint(eager=True)
    paid = payments.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("ahead"))
    received = payments.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("behind"))
    payments = (
        payments.join(paid, "dst", "left").join(received, "src", "left")
        .select("src", "dst", "day", "amount", F.coalesce("ahead", F.lit(0)).alias("ahead"), F.coalesce("behind", F.lit(0)).alias("behind"))
        .checkpoint(eager=True)
    )
    first = ["src", "dst", "day", "amount"]
    # Money is ``at`` a vertex ``since`` a day, and has to be ``back`` at another ``until`` a day.
    chains = payments.select(
        *first, F.col("dst").alias("at"), F.col("day").alias("since"), "ahead",
        F.col("src").alias("back"), F.date_add("day", days).alias("until"), "behind", F.lit(None).cast("date").alias("returned"),
    )
    cycles = []
    returned = F.coalesce("returned", "next.day").alias("returned")
    for steps in range(2, most + 1):
        chains = chains.where("ahead > 0 and behind > 0")
        closed = _with_next(chains, payments, (F.col("at") == F.col("next.src")) & (F.col("back") == F.col("next.dst")), days, share, 8)
        cycles.append(closed.select(*(f"chain.{c}" for c in first), F.lit(steps).alias("steps"), returned))
        if steps == most:
            break
        onward = _with_next(chains.where("ahead <= behind"), payments, F.col("at") == F.col("next.src"), days, share, 4)
        onward = onward.where("next.dst <> back and next.dst <> chain.src").select(
            *(f"chain.{c}" for c in first), F.col("next.dst").alias("at"), F.col("next.day").alias("since"), "next.ahead",
            "back", "until", "chain.behind", "returned",
        )
        backward = _with_next(chains.where("ahead > behind"), payments, F.col("back") == F.col("next.dst"), days, share, 4)
        backward = backward.where("next.src <> at and next.src <> chain.src").select(
            *(f"chain.{c}" for c in first), "at", "since", "chain.ahead",
            F.col("next.src").alias("back"), F.col("next.day").alias("until"), "next.behind", returned,
        )
        chains = onward.unionByName(backward)
        if steps + 1 < most:
            # Whatever can follow a later arrival at a vertex can follow the earliest too.
            others = [c for c in chains.columns if c != "since"]
            chains = chains.groupBy(*others).agg(F.min("since").alias("since")).checkpoint(eager=True)
    found = reduce(DataFrame.unionByName, cycles).groupBy(*first)
    return found.agg(F.min("steps").alias("steps"), F.min("returned").alias("returned"))


def _with_next(chains: DataFrame, payments: DataFrame, meets: Column, days: int, share: Decimal, width: int) -> DataFrame:
    """Each of ``chains`` with each payment (``next``) that meets it and fits its days and amount.

    A cell is ``width`` times as wide as the range of amounts and days a chain
    may take.  Wider cells repeat fewer chains, but let more rows meet that
    don't fit.
    """
    size = max(-math.log(share), 0.01)
    level = F.log(F.col("amount").cast("double")) / size

    def period(day: str) -> Column:
        return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / ((days + 1) * width))

    levels = F.sequence(F.floor((level + math.log(share) / size - 1e-6) / width), F.floor((level + 1e-6) / width))
    chains = chains.withColumn("level", F.explode(levels)).withColumn("period", F.explode(F.sequence(period("since"), period("until"))))
    placed = payments.withColumns({"level": F.floor(level / width), "period": period("day")})
    same_cell = (F.col("chain.level") == F.col("next.level")) & (F.col("chain.period") == F.col("next.period"))
    fits = (
        F.col("next.day").between(F.col("since"), F.col("until"))
        & (F.col("next.amount") <= F.col("chain.amount"))
        & (F.col("next.amount") >= F.col("chain.amount") * F.lit(share))
    )
    return chains.alias("chain").join(placed.alias("next"), meets & same_cell & fits)
