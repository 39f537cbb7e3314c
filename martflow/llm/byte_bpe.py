"""Byte-level BPE encoding and decoding with recursive DuckDB queries in each partition.

A text is split into words by the tokenizer's pattern.  The distinct words of
each Arrow batch go to an in-process DuckDB.  A recursive query lays them out as
one row per word and position, joins neighbours with the merge table, contracts
each word's leftmost pair of minimum rank, and repeats that until no word has
a pair left to merge.  Decoding joins tokens with the vocabulary and
concatenates their bytes by an ordered aggregation, again once for each
distinct word of a batch.  There is no shuffle, and a task holds one batch.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm import fingerprints
from martflow.sources import tables

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

QUERY_WORDS = 50_000
# Splitting takes many times the memory of the text, so texts are taken in small batches.
BATCH_BYTES = 2 << 20
# Most words occur again in later batches.  Beyond this number only the last batch's are kept.
KEPT_WORDS = 250_000

MERGE_WORDS = """
WITH RECURSIVE parts(step, word, tokens) AS (
    SELECT 0, word, tokens FROM words
    UNION ALL
    (WITH neighbours AS (
        SELECT word, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token, unnest(tokens[2:]) AS next_token
        FROM parts
    ), best AS (
        SELECT word, min(merged::BIGINT << 32 | pos) AS pair
        FROM neighbours JOIN merges ON pair = (token::BIGINT << 32 | next_token)
        GROUP BY word
    ), chosen AS (
        SELECT word, (pair & 4294967295)::INTEGER AS pos, (pair >> 32)::INTEGER AS merged FROM best
    )
    SELECT step + 1, word, tokens[:pos - 1] || [merged] || tokens[pos + 2:]
    FROM parts JOIN chosen USING (word))
)
SELECT word, arg_max(tokens, step) AS tokens FROM parts GROUP BY word ORDER BY word
"""

DECODE_WORDS = """
SELECT word, unhex(string_agg(bytes, '' ORDER BY pos)) AS content
FROM letters JOIN vocabulary USING (token)
GROUP BY word ORDER BY word
"""


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's tokens and of the bytes they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256``.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = round_trip(tables.read_table(spark, root, "documents"), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a tokenizer's rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id column and ``tokens``, the token ids of every whole text.

    Strings that look like special tokens are ordinary text.  A null or empty
    text has no tokens.  Every input row gives one output row, in any order;
    other columns are left out.
    """
    texts = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary_of(shared.value)
        for batch in fingerprints.small_batches(batches, "text", BATCH_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), vocabulary.encode(batch.column(1))], names=[id_column, "tokens"]
            )
            fingerprints.give_back_memory()
        vocabulary.forget()

    return texts.mapInArrow(encoded, T.StructType([texts.schema[0], T.StructField("tokens", T.ArrayType(T.IntegerType()))]))


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", tokens_column: str = "tokens"
) -> DataFrame:
    """The id and token columns and ``content``, the bytes that the tokens stand for.

    Null or no tokens give no bytes.  An id outside the vocabulary, or a null
    among the ids, raises ``ValueError``.
    """
    rows = encoded.select(id_column, tokens_column)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary_of(shared.value)
        for batch in fingerprints.small_batches(batches, tokens_column, BATCH_BYTES):
            contents = vocabulary.decode(batch.column(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, contents], names=[id_column, tokens_column, "content"])

    return rows.mapInArrow(decoded, T.StructType([*rows.schema, T.StructField("content", T.BinaryType())]))


def round_trip(
    documents: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """What ``decode`` returns for the result of ``encode``, in one pass with one set of workers."""
    texts = documents.select(F.col(id_column), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary_of(shared.value)
        for batch in fingerprints.small_batches(batches, "text", BATCH_BYTES):
            tokens = vocabulary.encode(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), tokens, vocabulary.decode(tokens)], names=[id_column, "tokens", "content"]
            )
            fingerprints.give_back_memory()
        vocabulary.forget()

    found = [T.StructField("tokens", T.ArrayType(T.IntegerType())), T.StructField("content", T.BinaryType())]
    return texts.mapInArrow(both, T.StructType([texts.schema[0], *found]))


def _counts(bounds: np.ndarray) -> np.ndarray:
    return bounds[1:] - bounds[:-1]


class _Vocabulary:
    """One vocabulary in one worker process: its tables and its queries."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN)
        self.begins_word, self.known = np.zeros(size, bool), np.zeros(size, bool)
        for token, rank in ranks.items():
            self.begins_word[rank] = token[:1].isspace()
            self.known[rank] = True
        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.forget()
        merges = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        pairs, merged = zip(*merges) if merges else ((), ())
        self._load("merges", {"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int32())})
        self._load("vocabulary", {"token": pa.array(ranks.values(), pa.int32()), "bytes": [t.hex() for t in ranks]})

    def forget(self) -> None:
        """Give back what the batches took; Spark keeps idle workers for later stages."""
        self.kept_words: dict[str, int] = {}
        self.kept_tokens = pa.array([], pa.large_list(pa.int32()))
        for view in ("words", "letters"):
            self.db.unregister(view)
        fingerprints.give_back_memory()

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _each_word(self, query: str, bounds: np.ndarray, tokens: np.ndarray) -> list[pa.Array]:
        """Run a query over words and return its second column, in word order.

        ``words`` holds the list of each word's tokens, ``letters`` a row for
        each word and position.
        """
        results = []
        for at in range(0, len(bounds) - 1, QUERY_WORDS):
            part = bounds[at : at + QUERY_WORDS + 1]
            lists = pa.ListArray.from_arrays((part - part[0]).astype(np.int32), tokens[part[0] : part[-1]])
            numbers = np.arange(len(lists), dtype=np.int32)
            word = np.repeat(numbers, _counts(part))
            pos = (np.arange(part[0], part[-1]) - part[:-1][word]).astype(np.int32)
            self.db.register("words", pa.table({"word": numbers, "tokens": lists}))
            self.db.register("letters", pa.table({"word": word, "pos": pos, "token": lists.values}))
            results += self.db.sql(query).to_arrow_table().column(1).chunks
        return results

    def _encode_words(self, words: dict[str, int]) -> pa.LargeListArray:
        """The token ids of distinct words, numbered from 0 in order."""
        new = [word for word in words if word not in self.kept_words]
        self.kept_tokens = pa.concat_arrays([self.kept_tokens, self._encode_new_words(new)])
        self.kept_words.update(zip(new, range(len(self.kept_words), len(self.kept_tokens))))
        tokens = self.kept_tokens.take(pa.array([self.kept_words[word] for word in words], pa.int64()))
        if len(self.kept_words) > KEPT_WORDS:
            self.kept_words, self.kept_tokens = words, tokens
        return tokens

    def _encode_new_words(self, words: list[str]) -> pa.LargeListArray:
        """The token ids of distinct words; a word that is itself a token stays whole."""
        contents = [w.encode() for w in words]
        whole = np.array([self.ranks.get(c, -1) for c in contents], np.int32)
        parts = [c for c, rank in zip(contents, whole.tolist()) if rank < 0]
        bounds = np.cumsum([0, *map(len, parts)])
        merged = self._each_word(MERGE_WORDS, bounds, self.letters[np.frombuffer(b"".join(parts), np.uint8)])
        kind = pa.large_list(pa.int32())
        single = whole[whole >= 0]
        every = pa.concat_arrays(
            [pa.LargeListArray.from_arrays(np.arange(len(single) + 1), single), *(m.cast(kind) for m in merged)]
        )
        place = np.empty(len(words), np.int64)
        place[whole >= 0] = np.arange(len(single))
        place[whole < 0] = np.arange(len(single), len(words))
        return every.take(pa.array(place))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text.

        Where white space is only single spaces and line feeds between words,
        the pattern never matches across it.  So texts are cut before each of
        these, and each distinct piece is split by the pattern once.  Texts
        with other white space are split by the pattern as they are.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, r"[^\S \n]|\s\s|^\s|\s$|[^\x00-\x{7f}\p{L}\p{N}\p{P}\p{S}\p{M}]")
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n")
        odd = pc.or_(odd, pc.match_substring(texts, "\x00"))
        pieces = pc.split_pattern(pc.if_else(odd, "", marked), "\x00")
        plain = pieces.flatten().dictionary_encode()
        counts = _counts(pieces.offsets.to_numpy())

        words, of_piece, sizes = {}, [], []
        one_word = pc.match_substring_regex(plain.dictionary, r"^ ?[A-Za-z]+$")
        for piece, one in zip(plain.dictionary.to_pylist(), one_word.to_pylist()):
            found = [piece] if one else self.split.findall(piece)
            sizes.append(len(found))
            of_piece += [words.setdefault(w, len(words)) for w in found]
        odd_rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        for text in texts.take(pa.array(odd_rows)).to_pylist():
            found = self.split.findall(text)
            sizes.append(len(found))
            of_piece += [words.setdefault(w, len(words)) for w in found]

        per_word = self._encode_words(words).take(pa.array(of_piece, pa.int64()))
        bounds = per_word.offsets.to_numpy()[np.cumsum([0, *sizes])]
        per_piece = pa.LargeListArray.from_arrays(bounds, per_word.values)
        index = plain.indices.to_numpy().astype(np.int64)
        first = np.cumsum(counts) - counts
        index[first[odd_rows]] = len(plain.dictionary) + np.arange(len(odd_rows))
        in_order = per_piece.take(pa.array(index))
        bounds = in_order.offsets.to_numpy()[np.concatenate(([0], np.cumsum(counts)))]
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), in_order.values)

    def decode(self, lists: pa.Array) -> pa.Array:
        """The bytes of each list of token ids, cut where a token begins with white space."""
        lists = lists.cast(pa.large_list(pa.int32()))
        tokens = lists.flatten()
        if tokens.null_count:
            raise ValueError("a token id is null")
        tokens = tokens.to_numpy()
        if len(tokens) and not (tokens.min() >= 0 and tokens.max() < len(self.known) and self.known[tokens].all()):
            raise ValueError("a token id is outside the vocabulary")
        ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
        cuts = self.begins_word[tokens]
        cuts[ends[ends < len(tokens)]] = True
        cuts = np.append(np.flatnonzero(cuts), len(tokens))
        runs = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * 4), pa.py_buffer(tokens)]
        ).dictionary_encode()
        distinct = runs.dictionary
        bounds = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1) // 4
        content = np.frombuffer(distinct.buffers()[2] or b"", np.int32, int(bounds[-1]))
        decoded = [c.cast(pa.large_binary()) for c in self._each_word(DECODE_WORDS, bounds, content)]
        in_order = pa.concat_arrays(decoded or [pa.array([], pa.large_binary())]).take(runs.indices)
        if not len(in_order):
            return pa.array([b""] * len(lists), pa.binary())
        bounds = np.frombuffer(in_order.buffers()[1], np.int64, len(in_order) + 1)[np.searchsorted(cuts, ends)]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), in_order.buffers()[2]]
        ).cast(pa.binary())


_in_process: dict[str, _Vocabulary] = {}


def _vocabulary_of(ranks: dict[bytes, int]) -> _Vocabulary:
    """The worker process's tables of a vocabulary, built by its first task."""
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    if name not in _in_process:
        _in_process.clear()
        _in_process[name] = _Vocabulary(ranks)
    return _in_process[name]
