"""Removed bytes against a comparison of all strings of the given length."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from martflow.llm import repeated_passages
from martflow.llm.repeated_passages import without_repeats


def _expected(rows, length, keep_first):
    places = defaultdict(list)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, (row, content) in ((d, (i, c)) for i, (d, c) in enumerate(contents)):
        for at in range(len(content) - length + 1):
            places[content[at : at + length]].append((doc_id, at, row))
    gone = [bytearray(len(c)) for _, c in contents]
    for found in places.values():
        if len(found) > 1:
            for _, at, row in sorted(found)[keep_first:]:
                gone[row][at : at + length] = b"\1" * length
    return sorted(
        (doc_id, len(c), sum(g), len(bytes(g).split(b"\0")) - bytes(g).split(b"\0").count(b""), bytes(b for b, x in zip(c, g) if not x))
        for (doc_id, c), g in zip(contents, gone)
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_matches_all_strings(documents_of, keep_first):
    rng = random.Random(keep_first)
    letters = lambda n: "".join(rng.choice("abcdefghijé ") for _ in range(n))
    passages = [letters(n) for n in (39, 40, 41, 60, 90, 200, 200)]
    rows = [(0, None), (1, ""), (2, "a" * 39), (3, "b" * 40), (4, "c" * 41), (5, "ab" * 90), (6, "abc" * 200)]
    for i in range(7, 90):
        text = letters(rng.randrange(150))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            at = rng.randrange(len(text) + 1)
            text = text[:at] + passage[rng.randrange(10) : len(passage) - rng.randrange(10)] + text[at:]
        rows.append((i, text))
    base = letters(500)
    for i in range(100, 130):
        at = rng.randrange(500)
        rows.append((i, base[:at] + "#" + base[at + 1 :] if i % 5 else base))
    rng.shuffle(rows)
    got = [tuple(r)[:4] + (bytes(r.kept),) for r in without_repeats(documents_of(rows), length=40, keep_first=keep_first).collect()]
    assert sorted(got) == _expected(rows, 40, keep_first)


def test_chunks_cover_every_window_once_with_the_same_keys(monkeypatch):
    rng = random.Random(9)
    texts = ["".join(rng.choice("ab") for _ in range(n)) for n in (0, 39, 40, 41, 300, 5, 700)] + ["abcde" * 60]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    seen = []
    for chunk in (1 << 19, 64, 7):
        monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
        keys = {}
        for rows, starts, windows, segment_keys, _, factors, first in repeated_passages._scan(batch, 40):
            for row, start, n, key, at in zip(rows, starts, windows, segment_keys, first):
                for k in range(n):
                    assert (row, start + k) not in keys
                    keys[row, start + k] = (key, factors[at + k])
        seen.append(keys)
    assert set(seen[0]) == {(i, k) for i, t in enumerate(texts) for k in range(len(t) - 39)}
    assert seen[0] == seen[1] == seen[2]


def test_repeated_rows_clashing_columns_and_no_rows(documents_of):
    text = "".join(random.Random(1).choice("abcdef") for _ in range(450))
    rows = [(1, text, 1), (1, text, 2), (None, text[:399], 3), (None, "x" + text[50:], 4)]
    docs = documents_of(rows, "doc_id long, text string, start int")
    got = sorted((r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(docs).collect())
    assert got == [(399, 0, 0), (401, 400, 1), (450, 450, 1), (450, 450, 1)]
    assert without_repeats(documents_of([])).count() == 0
