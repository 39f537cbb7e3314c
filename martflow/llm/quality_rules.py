"""Quality rules whose cutoffs bound the share of good texts they reject.

For each rule and stratum (language), cutoffs are tried on labelled texts.  A
cutoff is safe if the exact binomial bound on its rate of rejecting good texts
stays below the tolerated rate, at an error level divided by the number of
cutoffs tried in the stratum and by the number of rules.  The strictest safe
cutoff is used; a stratum with too few labels to prove any keeps all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm import fingerprints
from martflow.sources import tables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05

# Each rule rejects texts whose value lies above its cutoff.
RULES = {
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "bar_share": "n_bars / greatest(n_words, 1)",
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9)

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_bars")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``.
    """
    documents = tables.read_table(spark, root, "documents")
    counted = text_counts(documents)
    labels = tables.read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    cutoffs = safe_cutoffs(counted.join(labels, "doc_id", "left_semi"))
    return judged(counted, cutoffs).select("doc_id", *_COUNTS[:5], "base_failed", "kept")


def text_counts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``stratum`` and what the rules count in every whole text.

    Null and empty texts count as without words.  ``stratum`` is the text's
    ``lang`` if that is a code of two or three small letters, else ``other``.
    """
    lang = F.col("lang") if "lang" in documents.columns else F.lit("other")
    texts = documents.select(
        F.col(id_column),
        F.when(lang.rlike("^[a-z]{2,3}\\z"), lang).otherwise("other").alias("stratum"),
        F.col(text_column).alias("text"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.small_batches(batches):
            counts = _counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(counts[name]) for name in _COUNTS)],
                names=[id_column, "stratum", *_COUNTS],
            )

    return texts.mapInArrow(count, T.StructType([*texts.schema[:2], *(T.StructField(n, T.LongType()) for n in _COUNTS)]))


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = fingerprints.text_bytes(texts)
    hashes, starts = fingerprints.words(data, bounds)

    def among(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    repeated, doubled, lines = [], [], []
    content = data.tobytes()
    triples = fingerprints.windows(hashes, 3)
    for text, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        repeated.append(_repeat_words(triples[a : max(a, b - 2)]))
        found = [line for line in content[bounds[text] : bounds[text + 1]].split(b"\n") if line and not line.isspace()]
        lines.append(len(found))
        doubled.append(len(found) - len(set(found)))
    whole = (data & 0xC0) != 0x80
    return {
        "n_words": np.diff(starts),
        "word_chars": among(whole & ~fingerprints.is_space(data)),
        "n_symbols": among(_SYMBOL[data]),
        "n_dup_lines": np.array(doubled, np.int64),
        "n_repeat_words": np.array(repeated, np.int64),
        "n_lines": np.array(lines, np.int64),
        "n_upper": among(_UPPER[data]),
        "n_bars": among(data == ord("|")),
    }


def _repeat_words(triples: np.ndarray) -> int:
    """How many words lie in a window of three words that the text has at least twice."""
    if len(triples) < 2:
        return 0
    order = np.argsort(triples)
    same = triples[order[1:]] == triples[order[:-1]]
    if not same.any():
        return 0
    inside = np.zeros(len(triples) + 2, bool)
    for windows in (order[1:][same], order[:-1][same]):
        for k in range(3):
            inside[windows + k] = True
    return int(inside.sum())


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def safe_cutoffs(good: DataFrame) -> DataFrame:
    """``stratum`` and each rule's strictest safe cutoff, null where none is.

    ``good`` holds the counts of texts labelled as good; those that fail the
    base rules are no evidence.  There are at most as many strata as language
    codes, so the result is small.
    """
    judged_rows = good.where(~_base_failed())
    rejected = [F.sum((F.expr(value) > cutoff).cast("long")).alias(f"{rule}_{i}") for rule, value in RULES.items() for i, cutoff in enumerate(CUTOFFS)]
    counts = judged_rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), *rejected)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = ERROR_LEVEL / (len(RULES) * len(CUTOFFS))
        for batch in batches:
            rows = batch.to_pylist()
            chosen = {
                rule: [next((c for i, c in enumerate(CUTOFFS) if _proves(row[f"{rule}_{i}"], row["n"], level)), None) for row in rows]
                for rule in RULES
            }
            yield pa.RecordBatch.from_pydict(
                {"stratum": batch.column("stratum"), **{r: pa.array(v, pa.float64()) for r, v in chosen.items()}}
            )

    return counts.mapInArrow(choose, "stratum string, " + ", ".join(f"{rule} double" for rule in RULES))


def _proves(rejected: int, n: int, level: float) -> bool:
    """Whether so few rejections among ``n`` would be rarer than ``level`` at the tolerated rate."""
    rate = MAX_FALSE_REJECTION / len(RULES)
    if rejected > n * rate:
        return False
    log_terms = (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
        for k in range(rejected + 1)
    )
    return sum(map(math.exp, log_terms)) <= level


def judged(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The counts with ``base_failed`` and ``kept``: neither base nor any rule rejects the text."""
    limits = cutoffs.select(F.col("stratum"), *(F.col(rule).alias(f"max_{rule}") for rule in RULES))
    passes = [F.coalesce(F.expr(value) <= F.col(f"max_{rule}"), F.lit(True)) for rule, value in RULES.items()]
    kept = ~F.col("base_failed")
    for rule_passes in passes:
        kept = kept & rule_passes
    # One row per language code: small whatever the corpus.
    return (
        counted.join(F.broadcast(limits), "stratum", "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(kept))
    )
