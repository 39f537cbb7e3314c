"""Encoding against the tiktoken library, and decoding back to the same bytes."""

import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken

from martflow.llm import byte_bpe, fingerprints

ODD = [
    None, "", " ", "\n", "a", " a", "a ", "  a  b\t\tc\r\n d\n\n e", "it's we'll I'M 's 't", "x y　z\x1cw\x85v᠎u",
    "<|endoftext|> and <|im_start|>", "naïve café ÄÖÜ 漢字かな 🙂🙂🏽", "1234567890 12,345.67", "a\x00b \x00c", "word\nWord\n\nword",
    "zq" * 400, "=" * 300 + " end", "The cat. The cat! The cat? the,cat", "é ‍ ﻿",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_matches_tiktoken_and_round_trips(documents_of, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(ODD)) + [(0, "a repeated id")]
    encoded = byte_bpe.encode(documents_of(rows), ranks)
    got = sorted((r.doc_id, r.tokens, bytes(r.content)) for r in byte_bpe.decode(encoded, ranks).collect())
    assert got == sorted((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)


def test_real_texts_match_tiktoken(spark, root, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    documents = spark.read.parquet(f"{root}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    for row in byte_bpe.encode(documents, ranks).collect():
        assert row.tokens == library.encode_ordinary(texts[row.doc_id])


def test_clashing_columns_and_no_rows(documents_of, ranks):
    rows = documents_of([(None, "a b", 3, "c")], "doc_id long, text string, tokens int, content string")
    assert [r.content for r in byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).collect()] == [b"a b"]
    assert byte_bpe.encode(documents_of([]), ranks).count() == 0


def test_ids_outside_the_vocabulary_raise(spark, ranks):
    bad = spark.createDataFrame([(1, [5, 60_000])], "doc_id long, tokens array<int>")
    with pytest.raises(Exception, match="outside the vocabulary"):
        byte_bpe.decode(bad, ranks).collect()


def test_memory_does_not_grow_with_the_texts(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 0)
    vocabulary = byte_bpe._Vocabulary(ranks)
    rng = random.Random(4)
    peaks = []
    for count in (100, 400):
        # Words made up for the test; few of them repeat.
        texts = [" ".join("".join(rng.choices("abcdefgh", k=20)) for _ in range(1000)) for _ in range(count)]
        rows = pa.record_batch([pa.array(texts)], ["text"])
        del texts
        tracemalloc.start()
        for batch in fingerprints.small_batches(iter([rows]), "text", byte_bpe.BATCH_BYTES):
            vocabulary.encode(batch.column(0))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        vocabulary.forget()
    assert peaks[1] < 2 * peaks[0]


def test_words_kept_from_earlier_batches_keep_their_tokens(ranks, monkeypatch):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe._Vocabulary(ranks)
    for most in (byte_bpe.KEPT_WORDS, 5, 0):
        monkeypatch.setattr(byte_bpe, "KEPT_WORDS", most)
        for text in ("zqx one two", "three zqx's", "vwk\nvwk zqx", "", "one zqx vwk four five six", "two vwk"):
            assert vocabulary.encode(pa.array([text, text[::-1]])).to_pylist() == [
                library.encode_ordinary(text), library.encode_ordinary(text[::-1])
            ]
