"""From raw documents to a tokenized training corpus.

Each stage takes the rows that the one before it kept, is written as Parquet,
and is reread by the next.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import byte_bpe, decontamination, ngram_join, personal_data, toxicity
from martflow.session import scratch_folder
from martflow.sources import tables


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(spark, root, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, tables.read_table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = tables.read_table(spark, root, "documents")
    folder = scratch_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
