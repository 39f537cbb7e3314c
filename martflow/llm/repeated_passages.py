"""Passages that occur more than once in a corpus, removed byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere.  This is a question to the longest-previous-factor array of all
texts: suffixes in an order that puts equal beginnings next to each other, and
for each the neighbours at smaller (or any other) positions.  Only matches of
``length`` bytes count, so the order compares 64-bit fingerprints of the first
``length`` bytes instead of letters, and Spark sorts and groups it like any
other key.

Few suffixes need a place in that order.  The windows of a text are cut into
segments by the smallest fingerprint of a half-length string in them, which
equal windows share wherever they stand.  A segment whose key is unique holds
no repeat.  One that occurs as a whole elsewhere is a repeat throughout.  Only
distinct segments that share a key are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm import fingerprints
from martflow.sources import tables

LENGTH = 400
CHUNK = 1 << 19
_PLACE_BITS = np.uint64(20)
_VALUES = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x94D049BB133111EB)


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without any copy of passages that occur twice.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the remaining bytes.
    """
    left = without_repeats(tables.read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    keep_first: bool = False,
) -> DataFrame:
    """Every text without the bytes of strings of ``length`` bytes that also start elsewhere.

    Returns the id column, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes, for every input row.
    Matches may overlap and never cross texts; a null text is empty.  With
    ``keep_first`` the first copy stays, in the order of ids and then places.
    Rows equal in id and text are copies of each other, and none of them is
    first.  Other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.isnull(id_column), id_column, text_column).alias("doc"),
        F.col(text_column).alias("text"),
    )
    removed = _repeated_spans(texts, length, keep_first)
    spans = removed.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, "doc", "left").select("id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.small_batches(batches):
            data, bounds = fingerprints.text_bytes(batch.column("text"))
            rows = [_cut(data[a:b], s) for a, b, s in zip(bounds[:-1], bounds[1:], batch.column("spans"))]
            sizes, gone, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(v, pa.int64()) for v in (sizes, gone, runs)), pa.array(kept, pa.binary())],
                names=[id_column, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    counts = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    id_field = T.StructField(id_column, texts.schema["id"].dataType)
    return joined.mapInArrow(cut, T.StructType([id_field, *counts, T.StructField("kept", T.BinaryType())]))


def _cut(content: np.ndarray, spans: pa.Scalar) -> tuple[int, int, int, bytes]:
    if not spans.is_valid:
        return len(content), 0, 0, content.tobytes()
    change = np.zeros(len(content) + 1, np.int64)
    np.add.at(change, spans.values.field("start").to_numpy(), 1)
    np.add.at(change, spans.values.field("end").to_numpy(), -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(content), int(gone.sum()), runs, content[~gone].tobytes()


def _repeated_spans(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``doc``, ``start`` and ``end`` of spans to remove; they may overlap."""
    place = F.struct("id", "doc", "start")
    same_key, same_whole = Window.partitionBy("key"), Window.partitionBy("key", "whole")
    segments = (
        _segments(texts, length)
        .withColumns({"copies": F.count(F.lit(1)).over(same_whole), "first": F.min(place).over(same_whole)})
        .withColumns({"least": F.min("whole").over(same_key), "most": F.max("whole").over(same_key)})
        .where((F.col("copies") > 1) | (F.col("least") != F.col("most")))
        .select("doc", "start", "windows", "segment", "copies", (place == F.col("first")).alias("is_first"),
                (F.col("least") != F.col("most")).alias("is_mixed"))
        .checkpoint(eager=True)
    )
    whole = segments.where((F.col("copies") > 1) & ~(F.col("is_first") & F.lit(keep_first))).select(
        "doc", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")
    )
    compared = segments.where(F.col("is_mixed") & F.col("is_first")).select("segment")
    same = Window.partitionBy("factor")
    matches = _factors(texts, length, fingerprints.bitmap(compared)).withColumns(
        {"first": F.min(place).over(same), "last": F.max(place).over(same)}
    )
    later = (place != F.col("first")) if keep_first else (F.col("first") != F.col("last"))
    run = F.col("start") - F.row_number().over(Window.partitionBy("doc").orderBy("start"))
    runs = (
        matches.where(later)
        .select("doc", "start").distinct()
        .withColumn("run", run)
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), (F.max("start") + length).alias("end"))
    )
    return whole.unionByName(runs.select("doc", "start", "end"))


def _scan(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of a batch's texts, in chunks of bounded size.

    Yields for each chunk the segments' text, start in the text, number of
    windows, key and whole fingerprint, and the fingerprints of all windows
    with each segment's first among them.
    """
    data, bounds = fingerprints.text_bytes(batch.column("text"))
    part = length // 2
    span = length - part + 1  # strings of the part's length in a window
    for at in range(0, len(data) - length + 1, CHUNK):
        piece = data[at : at + CHUNK + length - 1]
        up, down = fingerprints.powers(CHUNK + length)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * up[: len(piece)], out=total[1:])
        windows = len(piece) - length + 1
        grams = fingerprints.mix((total[part:] - total[:-part]) * down[: len(piece) - part + 1])
        ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        place = (_sliding_min(ranked, span)[:windows] & np.uint64((1 << int(_PLACE_BITS)) - 1)).view(np.int64)
        text = np.searchsorted(bounds, np.arange(at, at + windows), "right") - 1
        inside = np.arange(at, at + windows) + length <= bounds[text + 1]
        starts = np.flatnonzero(
            inside & np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
        )
        ends = np.flatnonzero(
            inside & np.concatenate(((place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~inside[1:], [True]))
        )
        whole = fingerprints.mix((total[ends + length] - total[starts]) * down[starts]) ^ (ends - starts).view(np.uint64)
        factors = fingerprints.mix((total[length:] - total[:-length]) * down[:windows])
        rows = text[starts]
        yield rows, starts + at - bounds[rows], ends - starts + 1, grams[place[starts]], whole, factors, starts


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _segment_hash(docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return fingerprints.mix(docs.view(np.uint64) + fingerprints.mix(starts.astype(np.uint64) + np.uint64(1)))


def _segments(texts: DataFrame, length: int) -> DataFrame:
    """``id``, ``doc``, ``start``, ``windows``, ``key``, ``whole`` and ``segment`` (a hash of its place)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.small_batches(batches):
            for rows, starts, windows, keys, whole, _, _ in _scan(batch, length):
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(taken), batch.column("doc").take(taken), pa.array(starts.astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(_segment_hash(batch.column("doc").to_numpy()[rows], starts).view(np.int64))],
                    names=["id", "doc", "start", "windows", "key", "whole", "segment"],
                )

    names = {"start": T.IntegerType(), "windows": T.IntegerType(), "key": T.LongType(), "whole": T.LongType(), "segment": T.LongType()}
    return texts.mapInArrow(scan, T.StructType([*texts.schema[:2], *(T.StructField(n, t) for n, t in names.items())]))


def _factors(texts: DataFrame, length: int, wanted: np.ndarray) -> DataFrame:
    """``id``, ``doc``, ``start`` and ``factor`` of every window in the wanted segments."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.small_batches(batches):
            docs = batch.column("doc").to_numpy()
            for rows, starts, windows, _, _, factors, first in _scan(batch, length):
                hashes = _segment_hash(docs[rows], starts)
                some = np.flatnonzero(fingerprints.in_bitmap(shared.value, hashes))
                count = windows[some]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                taken = pa.array(np.repeat(rows[some], count))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(taken), batch.column("doc").take(taken),
                     pa.array((np.repeat(starts[some], count) + step).astype(np.int32)),
                     pa.array(factors[np.repeat(first[some], count) + step].view(np.int64))],
                    names=["id", "doc", "start", "factor"],
                )

    return texts.mapInArrow(
        scan, T.StructType([*texts.schema[:2], T.StructField("start", T.IntegerType()), T.StructField("factor", T.LongType())])
    )
