"""Fingerprints of words and word windows, computed for a whole Arrow batch at once.

A word is a longest run of bytes other than ASCII white space, which for valid
UTF-8 is the same as a run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Equal words get equal 64-bit
fingerprints in every task; unequal ones collide with odds of 2**-64 a pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 1 << 22
BITS = 1 << 25
BITS_A_ROW = 1 << 15
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
_FOLDED_VALUE = _VALUE.copy()
_FOLDED_VALUE[65:91] = _VALUE[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the rolling base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts, end to end, and where each starts.

    The second array has one entry more than there are rows.  A null text has
    no bytes.
    """
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    first, last = int(bounds[0]), int(bounds[-1])
    content = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return content, bounds - first


def give_back_memory() -> None:
    """Return what was freed to the system: Spark keeps idle workers while later stages need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text, or of one row.

    The column may also hold lists of 32-bit numbers.  After each given
    batch, freed memory goes back to the system.
    """
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = pc.fill_null(pc.list_value_length(values), 0).to_numpy().astype(np.int64) * 4
        else:
            sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy()
        group = np.cumsum(sizes, dtype=np.int64) // (most_bytes or BATCH_BYTES)
        cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
        del batch, values
        give_back_memory()


def _blocks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split the bytes into blocks of about ``BLOCK_BYTES`` that cut no word."""
    at, end = 0, len(data)
    while at < end:
        to = at + BLOCK_BYTES
        if to >= end:
            yield at, end
            return
        boundary = int(bounds[np.searchsorted(bounds, to, "right") - 1])
        if boundary <= at:
            spaces = np.flatnonzero(_SPACE[data[at:to]])
            if len(spaces):
                boundary = at + int(spaces[-1]) + 1
            else:  # one word longer than a block: to its end, or the text's
                later = np.flatnonzero(_SPACE[data[to : int(bounds[np.searchsorted(bounds, to, "left")])]])
                boundary = to + int(later[0]) if len(later) else int(bounds[np.searchsorted(bounds, to, "left")])
        yield at, boundary
        at = boundary


def words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words in order, and the index of each text's first word.

    ``fold_case`` treats A-Z as a-z.  The second array has one entry more than
    there are texts.
    """
    value = _FOLDED_VALUE if fold_case else _VALUE
    found, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(data, bounds):
        part = data[lo:hi]
        inside = np.empty(len(part) + 2, bool)
        inside[0] = inside[-1] = False
        np.logical_not(_SPACE[part], out=inside[1:-1])
        cuts = bounds[np.searchsorted(bounds, lo, "right") : np.searchsorted(bounds, hi, "left")] - lo
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        starts[cuts] = inside[1:-1][cuts]
        ends[cuts - 1] = inside[1:-1][cuts - 1]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        up, down = powers(len(part) + 1)
        total = np.empty(len(part) + 1, np.uint64)
        total[0] = 0
        np.cumsum(value[part] * up[:-1], out=total[1:])
        found.append(mix((total[last] - total[first]) * down[first]))
        begins.append(first + lo)
    return np.concatenate(found), np.searchsorted(np.concatenate(begins), bounds, "left")


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of every ``width`` successive words, over text bounds too."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    n = len(hashes) - width + 1
    total, factor = hashes[:n].copy(), _WINDOW_BASE
    for k in range(1, width):
        total += hashes[k : k + n] * factor
        factor = np.uint64(int(factor) * int(_WINDOW_BASE) & _MASK)
    return mix(total)


def shingles(hashes: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the fingerprints of its word windows, repeats included.

    A text with fewer than ``width`` words gives one for its whole sequence,
    and a text without words none.
    """
    all_windows = windows(hashes, width)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= width:
            yield all_windows[a : b - width + 1]
        elif b > a:
            yield windows(hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield all_windows[:0]


def signed(h: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed 64-bit integers."""
    return h.view(np.int64)


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Which of ``BITS`` slots the 64-bit fingerprints in the only column fill, two each.

    Its size does not depend on how many there are.  The more there are, the
    more others pass the test as well, so what passes still needs a join.
    """
    value = F.col(hashes.columns[0])
    bits = hashes.select(F.explode(F.array(*(_slot(value, probe) for probe in (0, 1)))).alias("bit"))
    rows = (
        bits.groupBy(F.floor(F.col("bit") / BITS_A_ROW).alias("row"))
        .agg(F.bitmap_construct_agg(F.col("bit") % BITS_A_ROW).alias("bits"))
        .collect()
    )
    filled = np.zeros((BITS // BITS_A_ROW, BITS_A_ROW // 8), np.uint8)
    for row in rows:
        filled[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return filled.reshape(-1)


def _slot(hashes: Column, probe: int) -> Column:
    return F.shiftrightunsigned(hashes, 39 - 25 * probe) % BITS


def in_bitmap(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which fingerprints may be among those that fill the bitmap; none that is gets lost."""
    found = np.ones(len(hashes), bool)
    for probe in (0, 1):
        slot = ((hashes >> np.uint64(39 - 25 * probe)) % np.uint64(BITS)).view(np.int64)
        found &= (filled[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
    return found


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space."""
    return _SPACE[data]
