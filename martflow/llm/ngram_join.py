"""Groups of near-duplicate texts by a similarity join on word shingles.

Two texts link when the Jaccard similarity of their sets of word windows
reaches a threshold.  The join is exact: it finds links by adaptive
multi-match prefixes.  Every text orders its shingles by one global order,
rare ones first.  If two texts link, then for any m their first
``n - ceil(t * n) + m`` shingles share at least m.  A text whose shingles are
common elsewhere gets a larger m, and so a longer prefix, and a pair is only
verified when it shares as many prefix shingles as these lengths demand.

Texts with equal shingle sets are one node from the start.  In a large group
of near copies nearly all pairs link, and listing them would take the square
of its size.  So each shingle first proposes only pairs with one pivot text,
the one that shares most with others, and what these link is joined into
components.  The full join then covers the pairs between different components,
which is all that is left to find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm import fingerprints
from martflow.operators.graph import connected_components
from martflow.session import checkpoint_root
from martflow.sources import tables

SLOTS = 1 << 20
CLASS_BITS = 4
MAX_MATCHES = 8


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id``, ``n_shingles``, ``component_id``.

    Texts link when their sets of 5-word shingles, A-Z in lower case, have a
    Jaccard similarity of 0.8 or more.
    """
    return jaccard_groups(tables.read_table(spark, root, "documents"))


def jaccard_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Label every text with the smallest id it can reach over links.

    Returns one row per input row: the id column, ``n_shingles`` (size of the
    text's set of ``width``-word shingles) and ``component_id``.  A text with
    fewer words has its whole sequence as its only shingle.  A null text, or
    one without words, has none, links with nothing and is its own component.
    Rows that repeat an id are compared by their texts like any others, and a
    row without an id takes the component of its text.  Other columns are
    ignored.  Shingles and sets are compared by 64-bit fingerprints.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    common = _common_shingles(texts, width)
    sets = _shingle_prefixes(texts, width, percent, common).checkpoint(eager=True)
    postings = _shared_postings(sets).checkpoint(eager=True)

    nodes = postings.select(F.col("node").alias("id")).distinct()
    links = _verified(_pivot_pairs(postings, percent), texts, sets, width, percent, common)
    grouped = connected_components(nodes, links)
    rest = _verified(_pairs_between(postings, grouped, percent), texts, sets, width, percent, common)
    joined = connected_components(nodes, links.unionByName(rest))

    members = sets.join(joined.withColumnRenamed("id", "node"), "node", "left").select(
        "id", "n", F.coalesce("component", "node").alias("component")
    )
    smallest = members.where(F.col("n") > 0).groupBy("component").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
    )


def one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``documents`` from each near-duplicate group, with the smallest id.

    A text without words is a group of its own.  Rows equal in id and text are
    the same document, of which any one row stays.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    groups = jaccard_groups(documents.select(key.alias("key"), F.col(text_column).alias("text")), "key")
    surplus = (
        groups.groupBy("key")
        .agg(F.count(F.lit(1)).alias("rows"), F.bool_or(~F.col("key").eqNullSafe(F.col("component_id"))).alias("dropped"))
        .where(F.col("dropped") | (F.col("rows") > 1))
        .checkpoint(eager=True)
    )
    # Only documents that may have to go are moved; all others stay in their partitions.
    may_go = _passes(documents.sparkSession, fingerprints.bitmap(surplus.select(F.xxhash64("key"))))(F.xxhash64(key))
    dropped = surplus.where("dropped").select(F.col("key").alias("dropped_key"))
    kept = (
        documents.where(may_go)
        .withColumn("_document_key", key)
        .join(dropped, F.col("_document_key").eqNullSafe(F.col("dropped_key")), "left_anti")
        .dropDuplicates(["_document_key"])
        .drop("_document_key")
    )
    return documents.where(~may_go).unionByName(kept)


def _passes(spark: SparkSession, filled: np.ndarray) -> Callable[[Column], Column]:
    """A function that tells which fingerprints of a column may be among those of a bitmap."""
    shared = spark.sparkContext.broadcast(filled)

    @F.arrow_udf(T.BooleanType())
    def passes(hashes: pa.Array) -> pa.Array:
        return pa.array(fingerprints.in_bitmap(shared.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return passes


def _each_text(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    data, bounds = fingerprints.text_bytes(batch.column("text"))
    hashes, starts = fingerprints.words(data, bounds, fold_case=True)
    return fingerprints.shingles(hashes, starts, width)


def _common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each hash slot are, as a class from 0 (rare) to 15.

    Any order of the shingles gives right results; this one keeps lines that
    many texts share out of the prefixes.  So each task reports only the slots
    that stand out among its own texts.  The result has ``SLOTS`` bytes,
    however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in fingerprints.small_batches(batches):
            for shingles in _each_text(batch, width):
                np.add.at(counts, np.unique(shingles >> np.uint64(44)).view(np.int64), 1)
        slots = np.flatnonzero(counts > 4 + 4 * counts.sum() // SLOTS)
        yield pa.RecordBatch.from_pydict(
            {"slot": np.append(slots, -1), "times": np.append(counts[slots], counts.sum())}
        )

    found = (
        texts.select("text").mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times"))
    ).toArrow()
    slots, times = found["slot"].to_numpy(), found["times"].to_numpy()
    usual = 4 + 4 * int(times[slots < 0].sum()) // SLOTS
    classes = np.zeros(SLOTS, np.uint8)
    classes[slots[slots >= 0]] = np.clip(np.log2(np.maximum(times[slots >= 0] / usual, 1)) + 1, 1, 15)
    return classes


def _ordered(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text in the global order, as integers that sort that way."""
    rank = classes[(shingles >> np.uint64(44)).view(np.int64)].astype(np.uint64) << np.uint64(63 - CLASS_BITS)
    keys = np.sort(rank | (shingles >> np.uint64(CLASS_BITS + 1)))
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _node(keys: np.ndarray) -> int:
    """A fingerprint of a whole set."""
    with np.errstate(over="ignore"):
        return int(fingerprints.mix(np.add.reduce(fingerprints.mix(keys), keepdims=True)).view(np.int64)[0])


def _shingle_prefixes(texts: DataFrame, width: int, percent: int, classes: np.ndarray) -> DataFrame:
    """Per text: ``id``, ``node`` (fingerprint of its set), ``n`` (its size) and ``prefix``.

    The prefix is long enough for ``MAX_MATCHES`` shared shingles.
    """
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.small_batches(batches):
            sizes, sets, heads = [], [], []
            for shingles in _each_text(batch, width):
                keys = _ordered(shingles, shared.value)
                n = len(keys)
                sizes.append(n)
                sets.append(_node(keys) if n else 0)
                heads.append(keys[: n + (-percent * n // 100) + MAX_MATCHES] if n else keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), _lists(heads)],
                names=["id", "node", "n", "prefix"],
            )

    schema = T.StructType(
        [
            texts.schema["id"],
            T.StructField("node", T.LongType()),
            T.StructField("n", T.LongType()),
            T.StructField("prefix", T.ArrayType(T.LongType())),
        ]
    )
    return texts.mapInArrow(prefixes, schema)


def _shared_postings(sets: DataFrame) -> DataFrame:
    """The prefix shingles that at least two different sets have in their prefixes.

    Columns: ``shingle``, ``node``, ``n``, ``at`` (place in the prefix, from 0)
    and ``others`` (how many more rows have it).  Each text gives as many
    shingles as a fifth of its own, so even a shingle that every text has is a
    small part of the rows.
    """
    rows = sets.where(F.col("n") > 0).select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
    same = Window.partitionBy("shingle")
    return (
        rows.withColumns(
            {
                "others": F.count(F.lit(1)).over(same) - 1,
                "first": F.min("node").over(same),
                "last": F.max("node").over(same),
            }
        )
        .where(F.col("first") != F.col("last"))
        .select("shingle", "node", "n", "at", "others")
        .distinct()
    )


def _needed(n: Column, percent: int) -> Column:
    """How many shingles a set of ``n`` must share with any set it links with."""
    return F.ceil(n * percent / 100)


def _may_link(a: Column, b: Column, matches: Column, beyond: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many matches in their prefixes can link.

    ``beyond`` is the larger number of shingles that either prefix leaves out.
    Two sets that link share at least ``percent / (100 + percent)`` of their
    total size, and all of these but ``beyond`` lie in both prefixes.
    """
    shared = F.ceil((a + b) * percent / (100 + percent))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (matches >= shared - beyond)


def _pivot_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """``src``, ``dst``: every text and the pivots that share much of its prefix."""
    central = postings.groupBy("node").agg((F.sum("others") / F.max("n")).alias("central"))
    pivot = F.max(F.struct("central", "node", "n")).over(Window.partitionBy("shingle"))
    beyond = F.greatest("n", "pivot_n") - F.least(_prefix_length(F.col("n"), percent), _prefix_length(F.col("pivot_n"), percent))
    return (
        postings.join(central, "node")
        .withColumn("pivot", pivot)
        .select("node", "n", F.col("pivot.node").alias("pivot"), F.col("pivot.n").alias("pivot_n"))
        .where(F.col("node") != F.col("pivot"))
        .groupBy("node", "pivot", "n", "pivot_n")
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(_may_link(F.col("n"), F.col("pivot_n"), F.col("matches") * 2, beyond, percent))
        .select(F.col("node").alias("src"), F.col("pivot").alias("dst"))
    )


def _prefix_length(n: Column, percent: int) -> Column:
    return F.least(n, n - _needed(n, percent) + MAX_MATCHES)


def _pairs_between(postings: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """``src``, ``dst``: every pair of texts of different components that may link.

    A text's expected number of candidates, counted from how many others have
    its shingles, sets the length of its prefix.  For each shingle the texts
    outside its largest component meet all the others, so a group that is
    already joined is never paired with itself.

    A prefix shingle that no other prefix has is shared with no text in which
    it would precede the current one.  So the places of a common shingle bound
    what two texts can share, which rules out most pairs on the spot.
    """
    needed = _needed(F.col("n"), percent)
    matches = (
        postings.where(F.col("at") <= F.col("n") - needed)
        .groupBy("node")
        .agg(F.ceil(F.log2(F.sum("others") + 1)).alias("wanted"))
    )
    shared_before = F.row_number().over(Window.partitionBy("node").orderBy("at")) - 1
    prefixes = (
        postings.withColumn("before", shared_before)
        .join(matches, "node", "left")
        .join(components.withColumnRenamed("id", "node"), "node")
        .withColumn("m", F.greatest(F.lit(1), F.least(F.coalesce("wanted", F.lit(1)), F.lit(MAX_MATCHES), needed)))
        .withColumn("left_out", needed - F.col("m"))
        .where(F.col("at") < F.col("n") - F.col("left_out"))
        .select("shingle", "node", "n", "left_out", "component", "before", (F.col("n") - F.col("at")).alias("after"))
    )
    largest = (
        prefixes.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("shingle")
        .agg(F.max_by("component", F.struct("texts", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
        .where(F.col("parts") > 1)
        .select("shingle", "largest")
    )
    split = prefixes.join(largest, "shingle")
    can_share = F.least("a.before", "b.before") + F.least("a.after", "b.after")
    few, every = split.where(F.col("component") != F.col("largest")).alias("a"), split.alias("b")
    return (
        few.join(
            every,
            (F.col("a.shingle") == F.col("b.shingle"))
            & (F.col("a.component") != F.col("b.component"))
            & ((F.col("b.component") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node")))
            & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
            & (can_share * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent),
        )
        .groupBy(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.first("a.n").alias("n"),
            F.first("b.n").alias("other_n"),
            F.first(F.greatest("a.left_out", "b.left_out")).alias("left_out"),
        )
        .where(_may_link(F.col("n"), F.col("other_n"), F.col("matches"), F.col("left_out"), percent))
        .select("src", "dst")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, sets: DataFrame, width: int, percent: int, classes: np.ndarray
) -> DataFrame:
    """The pairs whose whole sets reach the similarity."""
    pairs = pairs.checkpoint(eager=True)
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    owners = sets.select("node", "id").join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))
    wanted = fingerprints.bitmap(owners.select(_row_hash(F.col("node"), F.xxhash64("id"))))
    contents = _whole_sets(texts, width, classes, wanted).checkpoint(eager=True)
    a = contents.select(F.col("node").alias("src"), F.col("n").alias("src_n"), F.col("keys").alias("src_keys"))
    b = contents.select(F.col("node").alias("dst"), F.col("n").alias("dst_n"), F.col("keys").alias("dst_keys"))
    return (
        pairs.join(a, "src")
        .join(b, "dst")
        .select("src", "dst", "src_n", "dst_n", F.size(F.array_intersect("src_keys", "dst_keys")).alias("shared"))
        .where(F.col("shared") * 100 >= (F.col("src_n") + F.col("dst_n") - F.col("shared")) * percent)
        .select("src", "dst")
        .checkpoint(eager=True)
    )


def _row_hash(node: Column, id_hash: Column) -> Column:
    return node.bitwiseXOR(id_hash)


def _whole_sets(texts: DataFrame, width: int, classes: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """``node``, ``n`` and the whole set ``keys`` of the texts in the bitmap ``wanted``."""
    shared = texts.sparkSession.sparkContext.broadcast((classes, wanted))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, wanted = shared.value
        for batch in fingerprints.small_batches(batches):
            sets = [_ordered(s, classes) for s in _each_text(batch, width)]
            nodes = np.array([_node(s) if len(s) else 0 for s in sets], np.int64)
            hashes = nodes ^ batch.column("id_hash").to_numpy()
            some = np.flatnonzero(fingerprints.in_bitmap(wanted, hashes.view(np.uint64))).tolist()
            sets = [sets[i] for i in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some]), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                names=["node", "n", "keys"],
            )

    rows = texts.select(F.xxhash64("id").alias("id_hash"), "text")
    return rows.mapInArrow(whole, "node long, n long, keys array<long>")
