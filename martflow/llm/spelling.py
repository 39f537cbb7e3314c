"""Grouping spelling variants: words that differ by one letter from a far more frequent one.

Letters fall into a few groups, and a word's vector says how many letters of
each group it has.  One letter inserted, deleted or replaced changes at most
one count by a surplus of one and at most one by a deficit of one.  So the
words are arranged in a trie by the counts of successive groups, and a
depth-first search for a word spends a budget of one surplus and one deficit
on its way to the leaves, whose words are compared letter by letter.

The trie's upper levels deal its branches out to tasks.  A word is stored in
one branch and searched for in the few that its budget can reach.  The upper
part is as deep as it takes to keep every branch small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm import fingerprints
from martflow.session import checkpoint_root

GROUPS = 11  # a letter's group is its code point modulo this
COUNT_BITS = 5
LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
FORM_FACTOR = 10
BRANCH_WORDS = 60_000
PAIRS_AT_ONCE = 1 << 18

_MOST = (1 << COUNT_BITS) - 1
_LEAD = 0xC3  # first byte of the letters from U+00C0 to U+00FF


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Where each run of Latin letters starts and ends in UTF-8 texts, and the runs with A-Z in lower case."""
    lower = data | 32
    wide = data == _LEAD
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ((lower >= 97) & (lower <= 122) & (data < 128)) | wide
    inside[2:-1] |= wide[:-1]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    first[cuts], last[cuts - 1] = True, True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    letters = np.where((data >= 65) & (data <= 90), lower, data)[inside[1:-1]]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    runs = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    return starts, ends, runs


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``: words of at least seven letters that occur at least twice in all texts.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z in lower case.  A null text has none.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.small_batches(batches):
            runs = letter_runs(*fingerprints.text_bytes(batch.column(0)))[2]
            counts = runs.filter(pc.greater_equal(pc.binary_length(runs), LEAST_LETTERS)).value_counts()
            words, n = counts.flatten()
            long = pc.greater_equal(pc.utf8_length(words), LEAST_LETTERS)
            yield pa.RecordBatch.from_arrays([words.filter(long).cast(pa.string()), n.filter(long)], names=["word", "n"])

    found = documents.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, one byte each, and where each word starts."""
    data, _ = fingerprints.text_bytes(words)
    sizes = pc.utf8_length(words).to_numpy()
    after_lead = np.concatenate(([False], data[:-1] == _LEAD))[: len(data)]
    letters = np.where(after_lead, data | 0x40, data)[data != _LEAD]
    return letters, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _vectors(letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each word's count of letters in every group."""
    sizes = np.diff(bounds)
    cell = np.repeat(np.arange(len(sizes)) * GROUPS, sizes) + letters % GROUPS
    return np.minimum(np.bincount(cell, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS), _MOST)


def _packed(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for a length and the counts of the first groups, in their order."""
    key = sizes.astype(np.int64)
    for column in counts.T:
        key = key << COUNT_BITS | column
    return key


def _branches(words: DataFrame, depth: int) -> DataFrame:
    """Every word in its own branch (``stored``) and in all others where near words may be."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, bounds = _letters(batch.column(0))
            top, sizes = _vectors(letters, bounds)[:, :depth], np.diff(bounds)
            unit = np.eye(depth, dtype=np.int64)
            none = np.zeros((1, depth), np.int64)
            own = _packed(sizes, top)
            changes = [(0, c) for c in (unit[:, None] - unit[None]).reshape(-1, depth)]
            changes += [(0, c) for c in np.concatenate([unit, -unit])] + [(1, c) for c in np.concatenate([none, -unit])]
            distinct = {(less, tuple(c.tolist())) for less, c in changes if less or c.any()}
            yield _dealt(batch, np.arange(batch.num_rows), own, True)
            for less, change in sorted(distinct):
                # Of two words of one length, only that of the lower branch is sent to the other's.
                if not less and next(c for c in change if c) < 0:
                    continue
                moved = top + np.array(change)
                some = np.flatnonzero((moved.min(axis=1) >= 0) & (moved.max(axis=1) <= _MOST))
                yield _dealt(batch, some, _packed(sizes[some] - less, moved[some]), False)

    return words.select("word", "n").mapInArrow(deal, "branch long, stored boolean, word string, n long")


def _dealt(batch: pa.RecordBatch, rows: np.ndarray, branch: np.ndarray, stored: bool) -> pa.RecordBatch:
    taken = batch.take(pa.array(rows))
    flags = pa.array(np.full(len(rows), stored))
    return pa.RecordBatch.from_arrays([pa.array(branch), flags, *taken.columns], names=["branch", "stored", "word", "n"])


class _Trie:
    """Words of one length, arranged by the counts of successive letter groups."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        ordered = vectors[self.order]
        self.levels = []
        node = np.zeros(len(ordered), np.int64)
        for column in ordered.T:
            edges, node = np.unique(node << COUNT_BITS | column, return_inverse=True)
            self.levels.append(edges)
        self.first = np.searchsorted(node, np.arange(len(self.levels[-1]) + 1))

    def search(self, vectors: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, word) pairs whose vectors differ by no more than the budget, leaf by leaf."""
        # Queries that have spent their budget at the same levels go down together.
        stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), surplus, deficit)]
        while stack:
            level, query, node, more, fewer = stack.pop()
            if level == len(self.levels):
                size = self.first[node + 1] - self.first[node]
                word = np.arange(size.sum()) + np.repeat(self.first[node] - (np.cumsum(size) - size), size)
                yield np.repeat(query, size), self.order[word]
                continue
            edges = self.levels[level]
            for change in range(-fewer, more + 1):
                count = vectors[query, level] + change
                wanted = node << COUNT_BITS | np.clip(count, 0, _MOST)
                child = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
                there = (edges[child] == wanted) & (count >= 0) & (count <= _MOST)
                if there.any():
                    left = more - (change > 0), fewer - (change < 0)
                    stack.append((level + 1, query[there], child[there], *left))


def _ends(letters: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """One number for the first letters of each row, and one for the last."""
    first, last = (np.zeros(len(letters), np.int32) for _ in range(2))
    for i in range(width):
        first, last = first << 8 | letters[:, i], last << 8 | letters[:, letters.shape[1] - width + i]
    return first, last


def _near(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Which rows differ by one letter replaced, or by one more in the first matrix."""
    if longer.shape[1] == shorter.shape[1]:
        return (longer != shorter).sum(axis=1) == 1
    before = np.cumprod(longer[:, :-1] == shorter, axis=1).sum(axis=1)
    after = np.cumprod((longer[:, 1:] == shorter)[:, ::-1], axis=1).sum(axis=1)
    return before + after >= shorter.shape[1]


def _search_branch(branch: pa.Table) -> pa.Table:
    """For the branch's words and queries, how many near words were found, and the most frequent."""
    branch = branch.combine_chunks()
    words, stored = branch["word"].combine_chunks(), branch["stored"].to_numpy()
    letters, bounds = _letters(words)
    sizes = np.diff(bounds)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    kept = np.flatnonzero(stored)
    if len(kept):
        size = sizes[kept[0]]
        vectors = _vectors(letters, bounds)
        trie, matrix = _Trie(vectors[kept]), letters[bounds[kept][:, None] + np.arange(size)]
        width = min(3, int(size) // 2)  # one changed letter leaves that many at the beginning or at the end
        first, last = _ends(matrix, width)
        for rows, surplus in ((np.flatnonzero(sizes == size), 1), (np.flatnonzero(sizes == size + 1), 0)):
            queries = letters[bounds[rows][:, None] + np.arange(size + 1 - surplus)]
            query_first, query_last = _ends(queries, width)
            for query, word in trie.search(vectors[rows], surplus, 1):
                alike = np.flatnonzero((query_first[query] == first[word]) | (query_last[query] == last[word]))
                query, word = query[alike], word[alike]
                once = ~stored[rows[query]] | (rows[query] < kept[word])
                query, word = query[once], word[once]
                for at in range(0, len(query), PAIRS_AT_ONCE):
                    q, w = query[at : at + PAIRS_AT_ONCE], word[at : at + PAIRS_AT_ONCE]
                    near = _near(queries[q], matrix[w])
                    found.append((rows[q[near]], kept[w[near]]))
    one, other = (np.concatenate(side) for side in zip(*found))
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    n = branch["n"].to_numpy()
    alphabetical = np.empty(len(words), np.int64)
    alphabetical[pc.sort_indices(words.cast(pa.binary())).to_numpy()] = np.arange(len(words))
    order = np.lexsort([alphabetical[other], -n[other], one])
    one, other = one[order], other[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(one)), bool), one[1:] != one[:-1])))
    best = pa.array(other[first])
    return pa.table(
        {
            "word": words.take(pa.array(one[first])),
            "n_near": np.diff(np.append(first, len(one))).astype(np.int64),
            "best": words.take(best),
            "best_n": branch["n"].combine_chunks().take(best),
        }
    )


def _depth(words: DataFrame) -> int:
    """How many groups deep the trie is split, so that no branch holds over ``BRANCH_WORDS`` words if possible."""
    letters = F.regexp_count  # counts letters of a group without leaving the JVM
    codes = [*range(97, 123), *range(0xC0, 0x100)]
    counts = []
    for depth in range(1, GROUPS + 1):
        group = "".join(chr(c) for c in codes if c % GROUPS == depth - 1)
        counts.append(F.least(letters("word", F.lit(f"[{group}]")), F.lit(_MOST)).alias(f"c{depth}"))
        largest = words.groupBy(F.length("word").alias("size"), *counts).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= BRANCH_WORDS:
            return depth
    return GROUPS


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word as ``best`` and ``best_n``.

    ``words`` holds distinct ``word``s of Latin letters and their count ``n``.
    Near words differ by one letter inserted, deleted or replaced.  Of equally
    frequent ones the first in code point order is named.  Words without a
    near word are left out.
    """
    found = (
        _branches(words, _depth(words))
        .groupBy("branch")
        .applyInArrow(_search_branch, "word string, n_near long, best string, best_n long")
    )
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.best", (-F.col("best.order")).alias("best_n")
    )


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each step at least multiplies the count."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint(eager=True)
    steps = 1
    while LEAST_OCCURRENCES * FORM_FACTOR ** (steps + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = roots.checkpoint(eager=True)
        steps *= 2
    return roots


def group_variants(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Words of the texts with the usual form that each is a variant of.

    Returns ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form``
    and ``form_n`` (the most frequent near word, if it is at least ten times
    as frequent as the word), and ``root``, where the forms lead in the end.
    A word without a form is its own root.  Texts that are null, empty or
    hold no long word add none; repeated rows count each time.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents, text_column).checkpoint(eager=True)
    most = words.agg(F.max("n")).first()[0] or 0
    is_form = F.col("best_n") >= FORM_FACTOR * F.col("n")
    variants = (
        words.join(near_words(words), "word", "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best")).alias("form"),
            F.when(is_form, F.col("best_n")).alias("form_n"),
        )
        .checkpoint(eager=True)
    )
    roots = _roots(variants.where("form IS NOT NULL"), most)
    return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
