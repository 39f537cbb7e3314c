"""Toxic texts by a support vector machine over a subsequence string kernel.

The kernel of two words counts the letter triples both have in the same order,
weighing each by how much lies between its letters.  So an insult stays close
to its misspelt, gapped or stretched forms.  Landmarks are words that stand
out in toxic training texts.  A text's features are its best similarity to
each landmark, mapped by the Nyström method, and a linear machine on these is
trained on labelled texts.

Scoring a text needs only its distinct words, so it runs on whole texts in one
pass without a shuffle.  The model has a fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm import fingerprints
from martflow.sources import tables

MAX_TRAINING_TEXTS = 10_000
LANDMARKS = 256
DECAY = 0.6
MAX_SPAN = 5
LEAST_SIMILARITY = 0.6
MOST_ALIKE = 0.9
WORDS_AT_ONCE = 20_000
COMPARED_AT_ONCE = 2_000
BATCH_BYTES = 24 << 20
PIECE_BYTES = 2 << 20

_CODES = 64
_START, _END = "\x1e", "\x1f"
_PUNCTUATION = " .,;:!?\"'()[]{}<>|*#$%&/\\=+~`^_-…«»„“”‘’"
_SPELLED = r"(?:^|\s)(?:\S\s){2,}\S(?:\s|$)"


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fold.

    Returns ``doc_id``, ``held_out`` (the checksum of the id falls into the
    fold that is never trained on), ``score`` from 0 to 1 and ``predicted``.
    """
    documents = tables.read_table(spark, root, "documents")
    model = train(_labelled(spark, root, documents))
    scored = score(documents, model)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(spark: SparkSession, root: str, documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that a model trained on the labelled ones does not reject."""
    model = train(_labelled(spark, root, tables.read_table(spark, root, "documents")))
    return keep_mild(documents, model)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _labelled(spark: SparkSession, root: str, documents: DataFrame) -> DataFrame:
    """Texts and labels for training: which ones is decided before any text is read."""
    labels = tables.read_table(spark, root, "labels").where(F.col("toxic").isNotNull() & ~_held_out())
    known = labels.select("doc_id", F.col("toxic").alias("label")).join(documents.select("doc_id"), "doc_id")
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_TRAINING_TEXTS)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


@dataclass(frozen=True)
class Model:
    """Landmarks and the weights of a text's best similarities to them."""

    landmarks: tuple[str, ...]
    weights: np.ndarray
    bias: float


def _marked(word: str) -> str:
    return f"{_START}{word}{_END}"


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words as small numbers, and each word's end."""
    joined = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
    return (joined % _CODES).astype(np.int64), np.cumsum([len(w) for w in words])


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word number and code of every triple of letters, for each way to space them."""
    codes, ends = _codes(words)
    word = np.repeat(np.arange(len(words)), np.diff(np.concatenate(([0], ends))))
    left = ends[word] - np.arange(len(codes)) if len(words) else codes
    for b in range(1, MAX_SPAN):
        for c in range(b + 1, MAX_SPAN + 1):
            at = np.flatnonzero(left > c)
            yield word[at], (codes[at] * _CODES + codes[at + b]) * _CODES + codes[at + c], DECAY ** (c - 2)


class _Kernel:
    """Similarities of words to fixed landmarks."""

    def __init__(self, landmarks: tuple[str, ...]):
        self.count = len(landmarks)
        codes, weights, owners = [], [], []
        for word, code, weight in _triples(list(landmarks)):
            codes.append(code)
            owners.append(word)
            weights.append(np.full(len(code), weight))
        pairs, place = np.unique(np.concatenate(codes) * self.count + np.concatenate(owners), return_inverse=True)
        total = np.bincount(place, np.concatenate(weights))
        code, owner = pairs // self.count, pairs % self.count
        self.owner, self.weight = owner, total / np.bincount(owner, total**2, self.count)[owner]
        self.first = np.searchsorted(code, np.arange(_CODES**3 + 1)).astype(np.int32)
        self.sizes = np.array([len(word) for word in landmarks])

    def similarities(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per landmark: the kernel over the landmark's with itself, 1 at most.

        A long string holds many triples by chance, so words over twice as
        long as the landmark count less in proportion.
        """
        total = np.zeros(len(words) * self.count)
        for word, code, weight in _triples(words):
            first = self.first[code]
            size = self.first[code + 1] - first
            some = np.flatnonzero(size)
            first, size = first[some], size[some]
            entry = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
            cell = np.repeat(word[some] * self.count, size) + self.owner[entry]
            total += np.bincount(cell, self.weight[entry] * weight, len(total))
        alike = np.minimum(total, 1.0, out=total).astype(np.float32).reshape(len(words), self.count)
        sizes = np.array([len(word) for word in words])
        long = np.flatnonzero(sizes > 2 * self.sizes.min())
        alike[long] /= np.maximum(1, sizes[long, None] / (2 * self.sizes))
        return alike


def _join_spelled(text: str) -> str:
    """The text with words written letter by letter also joined, at its end."""
    spelled = ["".join(m[0].split()) for m in re.finditer(_SPELLED, text)]
    return " ".join([text, *spelled])


def _text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in lower case, the word number of each place, and each text's first place."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    spelled = pc.match_substring_regex(texts, _SPELLED)
    if pc.any(spelled).as_py():
        joined = [_join_spelled(t) for t in texts.filter(spelled).to_pylist()]
        texts = pc.replace_with_mask(texts, spelled, pa.array(joined, pa.large_string()))
    split = pc.utf8_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    trimmed = pc.utf8_trim(words.dictionary, _PUNCTUATION).dictionary_encode()
    return trimmed.dictionary, trimmed.indices.to_numpy()[words.indices.to_numpy()], split.offsets.to_numpy()


def _features(texts: pa.Array, kernel: _Kernel) -> np.ndarray:
    """Each text's best similarity to every landmark; slight ones count as none.

    Words are split off in small pieces, as that takes many times the memory
    of the text, but each distinct one is compared once for all pieces.
    """
    found, bounds = [], []
    for piece in fingerprints.small_batches(iter([pa.record_batch([texts], ["text"])]), most_bytes=PIECE_BYTES):
        distinct, places, starts = _text_words(piece.column(0))
        found.append(pa.DictionaryArray.from_arrays(places, distinct))
        bounds.append(starts)
    words = pa.chunked_array(found).unify_dictionaries()
    del found
    near, table = _similar_words(words.chunk(0).dictionary, kernel)
    best = np.zeros((len(texts), kernel.count), np.float32)
    begin = 0
    for piece, starts in zip(words.chunks, bounds):
        word = near[piece.indices.to_numpy()]
        used = np.flatnonzero(word)
        text = begin + np.searchsorted(starts, used, "right") - 1
        for at in range(0, len(used), WORDS_AT_ONCE):
            part = text[at : at + WORDS_AT_ONCE]
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            most = np.maximum.reduceat(table[word[used[at : at + WORDS_AT_ONCE]]], first)
            best[part[first]] = np.maximum(best[part[first]], most)
        begin += len(starts) - 1
    return best


def _similar_words(distinct: pa.Array, kernel: _Kernel) -> tuple[np.ndarray, np.ndarray]:
    """Each word's row in a table of similarities to the landmarks; row 0 is for words like none."""
    near, known = np.zeros(len(distinct), np.int32), [np.zeros((1, kernel.count), np.float32)]
    count = 1
    for at in range(0, len(distinct), COMPARED_AT_ONCE):
        found = kernel.similarities([_marked(w) for w in distinct[at : at + COMPARED_AT_ONCE].to_pylist()])
        rows = np.flatnonzero(found.max(axis=1) >= LEAST_SIMILARITY)
        near[at + rows] = count + np.arange(len(rows))
        known.append(found[rows])
        count += len(rows)
    table = np.concatenate(known)
    table[table < LEAST_SIMILARITY] = 0
    return near, table


def train(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> Model:
    """Fit a model on ``text`` and ``label`` (1: toxic).

    At most ``max_texts`` rows are used, chosen by a hash of the text.  Rows
    without a text or a label are left out.  Without rows of both labels the
    model scores every text by the share of toxic ones.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).dropna()
    sample = rows.orderBy(F.xxhash64("text"), "label").limit(max_texts).checkpoint(eager=True)
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    landmarks = _landmarks(sample, n, toxic) if 0 < toxic < n else ()
    if not landmarks:
        share = min(max((toxic + 1) / (n + 2), 1e-3), 1 - 1e-3)
        return Model((), np.zeros(0), float(np.log(share / (1 - share))))
    shared = sample.sparkSession.sparkContext.broadcast(landmarks)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = _Kernel(shared.value)
        for batch in fingerprints.small_batches(batches, most_bytes=BATCH_BYTES):
            found = _features(batch.column(0), kernel)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.reshape(-1)), kernel.count).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], names=["features", "label"])

    table = sample.mapInArrow(features, "features array<float>, label int").toArrow()
    x = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(landmarks)).astype(float)
    y = np.where(table["label"].to_numpy() > 0, 1.0, -1.0)
    own = _Kernel(landmarks).similarities(list(landmarks)).astype(float)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    nystroem = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    weights, bias = _fit_machine(x @ nystroem, y)
    slope, shift = _fit_probability((x @ nystroem) @ weights + bias, y)
    return Model(landmarks, nystroem @ weights * slope, float(bias * slope + shift))


def _landmarks(sample: DataFrame, n: int, toxic: int) -> tuple[str, ...]:
    """Words that stand out in toxic texts, each unlike those before it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.small_batches(batches, most_bytes=PIECE_BYTES):
            distinct, places, starts = _text_words(batch.column(0))
            bad, every = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
            for label, a, b in zip(batch.column(1).to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                found = np.unique(places[a:b])
                every[found] += 1
                bad[found] += label
            yield pa.RecordBatch.from_pydict({"word": distinct.cast(pa.string()), "bad": bad, "every": every})

    counts = (
        sample.mapInArrow(count, "word string, bad long, every long")
        .where(F.length("word").between(3, 40))
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("every").alias("every"))
    )
    expected = F.col("every") * toxic / n
    surprise = (F.col("bad") - expected) / F.sqrt(expected + 1)
    best = (
        counts.where((F.col("bad") >= 3) & (surprise > 2.2))
        .orderBy(surprise.desc(), "word")
        .limit(5 * LANDMARKS)
        .select("word")
        .collect()
    )
    candidates = [_marked(row.word) for row in best]
    if not candidates:
        return ()
    alike = _Kernel(tuple(candidates)).similarities(candidates)
    chosen: list[int] = []
    for i in range(len(candidates)):
        if len(chosen) < LANDMARKS and (not chosen or max(alike[i, chosen].max(), alike[chosen, i].max()) < MOST_ALIKE):
            chosen.append(i)
    return tuple(candidates[i] for i in chosen)


def _fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1]) * penalty
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    active = np.ones(len(x), bool)
    for _ in range(50):
        w = np.linalg.solve(x[active].T @ x[active] + ridge, x[active].T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w[:-1], float(w[-1])


def _fit_probability(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    x = np.stack([margin, np.ones_like(margin)], 1)
    w, t = np.array([1.0, 0.0]), (y > 0).astype(float)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (p - t) + 1e-2 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score``, from 0 to 1, of every whole text.

    A null or empty text is scored like one that resembles no landmark.  Every
    input row gives one output row; other columns are left out.
    """
    texts = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, probability in _scored(batches, "text", shared.value):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability)], names=[id_column, "score"])

    return texts.mapInArrow(scores, T.StructType([texts.schema[0], T.StructField("score", T.DoubleType())]))


def keep_mild(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns, in the pass that scores them."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, probability in _scored(batches, text_column, shared.value):
            yield batch.filter(pa.array(probability < 0.5))

    return documents.mapInArrow(keep, documents.schema)


def _scored(
    batches: Iterator[pa.RecordBatch], text_column: str, model: Model
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in batches of bounded size, with the score of each."""
    kernel = _Kernel(model.landmarks) if model.landmarks else None
    for batch in fingerprints.small_batches(batches, text_column, BATCH_BYTES):
        value = np.full(batch.num_rows, model.bias)
        if kernel:
            value += _features(batch.column(text_column), kernel) @ model.weights
        yield batch, 1 / (1 + np.exp(-np.clip(value, -30, 30)))
