"""Streaming and incremental ledger jobs.

- :func:`maintain_payments_mart`: keeps the payments mart equal to the batch
  mart over every posting loaded so far, as posting files land.
- :func:`stream_account_day_totals`: daily debit and credit totals per account
  from the posting feed, setting too-late postings aside.
- :func:`stream_operation_files`: delivered posting files parsed as they land,
  each valid line appended once and bad lines quarantined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.functions.money import MONEY
from martflow.operators import ledger
from martflow.operators.masks import params_masks
from martflow.operators.rates import convert_postings
from martflow.plans.bank import BankTables
from martflow.plans.marts import MART_SCHEMAS, PAYMENTS, marts_from_fact
from martflow.session import ddl_names as _names
from martflow.session import path_exists
from martflow.sources import delivered
from martflow.streaming.batches import (
    read_batches,
    rebuild_partitions,
    run_available,
    touched_values,
    write_batch,
)

START, END = ledger.DEFAULT_WINDOW
ALLOWED_LATENESS_DAYS = 3
POSTING_COLUMNS = ["AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment", "LoadTs"]


def _posting_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def maintain_payments_mart(
    spark: SparkSession,
    landing: str,
    state_root: str,
    t: BankTables,
    start: str | dt.date = START,
    end: str | dt.date = END,
    individual_codes: Sequence[str] = ledger.INDIVIDUAL_CODES,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the incremental payments mart over the posting files in ``landing``.

    Each micro-batch converts and splits only its own postings and stores the
    exact (unrounded) measure sums per account and day, by batch id.  The mart
    partitions of the dates it touched are then re-summed from all stored
    partial sums and rounded once, so after each batch the stored mart equals
    the batch mart over the postings loaded so far, and a late posting never
    makes the job rescan a whole day of the ledger.  Returns the stored mart
    once the landed files are processed.
    """
    root = state_root.rstrip("/")
    partials, mart_path = f"{root}/partials", f"{root}/corporate_payments"
    masks = params_masks(t.params)
    columns = [*ledger.FACT_KEYS, *ledger.FACT_MEASURES]

    def build(parts: DataFrame) -> DataFrame:
        return marts_from_fact(ledger.fact_from_sums(ledger.add_sums(parts.select(*columns))))[PAYMENTS]

    def process(batch: DataFrame, batch_id: int) -> None:
        sums = ledger.account_day_sums(
            batch.select(*POSTING_COLUMNS), t.rates, t.accounts, t.clients, masks, start, end,
            individual_codes,
        ).persist()
        try:
            write_batch(sums, partials, batch_id, partition_by="CutoffDt")
            dates = touched_values(sums, "CutoffDt")
            rebuild_partitions(spark, partials, "CutoffDt", dates, build, mart_path, "CutoffDt")
        finally:
            sums.unpersist()

    query = (
        _posting_stream(spark, landing, t.operations.schema, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return _read_or_empty(spark, mart_path, MART_SCHEMAS[PAYMENTS])


def _read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The stored table at ``path``, or an empty one before anything was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = schema.names if isinstance(schema, StructType) else _names(schema)
    return spark.read.schema(schema).parquet(path).select(*names)


def too_late(allowed_days: int) -> F.Column:
    """LoadTs at or after midnight UTC starting day DateOp + 1 + allowed_days."""
    deadline_seconds = (F.unix_date(F.col("DateOp")).cast("long") + 1 + allowed_days) * 86400
    return F.unix_seconds(F.col("LoadTs")) >= deadline_seconds


ACCOUNT_DAY_SCHEMA = (
    "AccountId bigint, CutoffDt date, PaymentAmt decimal(18,2), EnrollementAmt decimal(18,2), "
    "Legs bigint"
)


def stream_account_day_totals(
    spark: SparkSession,
    landing: str,
    state_root: str,
    t: BankTables,
    allowed_days: int = ALLOWED_LATENESS_DAYS,
    files_per_batch: int = 1,
) -> DataFrame:
    """Daily rouble debit and credit totals per account from the posting feed.

    Postings loaded at or after midnight UTC of day DateOp + 1 + L go to the
    ``late`` side table.  Each micro-batch stores exact partial sums per
    account and day; the totals of the days it touched are re-summed from all
    partials and rounded once.  Returns AccountId, CutoffDt, PaymentAmt,
    EnrollementAmt, Legs after the landed files are processed.
    """
    root = state_root.rstrip("/")
    late_root, partials, totals = f"{root}/late", f"{root}/partials", f"{root}/totals"

    def build(parts: DataFrame) -> DataFrame:
        return parts.groupBy("AccountId", F.col("DateOp").alias("CutoffDt")).agg(
            F.coalesce(F.sum("Debit"), F.lit(0)).cast(MONEY).alias("PaymentAmt"),
            F.coalesce(F.sum("Credit"), F.lit(0)).cast(MONEY).alias("EnrollementAmt"),
            F.sum("Legs").alias("Legs"),
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_late", too_late(allowed_days)).persist()
        try:
            write_batch(batch.where("_late").drop("_late"), late_root, batch_id)
            on_time = batch.where(~F.col("_late")).drop("_late")
            posted = touched_values(on_time, "DateOp")
            if not posted:
                return
            legs = ledger.split_legs(
                convert_postings(on_time, t.rates, min(posted), max(posted), posted), t.accounts, t.clients
            )
            debit = F.col("Side") == "D"
            partial = legs.groupBy("AccountId", "DateOp").agg(
                F.sum(F.when(debit, F.col("AmountRub"))).alias("Debit"),
                F.sum(F.when(~debit, F.col("AmountRub"))).alias("Credit"),
                F.count(F.lit(1)).alias("Legs"),
            ).persist()
            try:
                write_batch(partial, partials, batch_id, partition_by="DateOp")
                dates = touched_values(partial, "DateOp")
                rebuild_partitions(spark, partials, "DateOp", dates, build, totals, "CutoffDt")
            finally:
                partial.unpersist()
        finally:
            batch.unpersist()

    query = (
        _posting_stream(spark, landing, t.operations.schema, files_per_batch)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return _read_or_empty(spark, totals, ACCOUNT_DAY_SCHEMA)


def late_postings_set_aside(spark: SparkSession, state_root: str) -> DataFrame:
    """The postings the account-day stream set aside as too late."""
    return read_batches(spark, f"{state_root.rstrip('/')}/late").select(*POSTING_COLUMNS)


OPERATION_ROWS_SCHEMA = (
    "source_file string, line_no bigint, AccountDB bigint, AccountCR bigint, DateOp date, "
    "Amount decimal(18,2), Currency string, Comment string"
)
QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, Reason string"


def stream_operation_files(
    spark: SparkSession, landing: str, state_root: str, bytes_per_batch: int = 256 << 20
) -> DataFrame:
    """Parse posting files as they land; append valid lines once, quarantine the rest.

    A micro-batch takes waiting files of about ``bytes_per_batch`` in all, so
    many small files don't cost a batch each.  The stream carries only the files' names.  Each micro-batch reads its files
    as splittable text, so a file can be of any size, with its lines numbered
    from 1, and parses them with the batch parser.  Valid rows go to ``appended`` and invalid lines to
    ``quarantine``, both written per batch id.  Returns the appended rows.
    """
    root = state_root.rstrip("/")
    appended, quarantine = f"{root}/appended", f"{root}/quarantine"

    def process(files: DataFrame, batch_id: int) -> None:
        paths = [row.path for row in files.collect()]
        if not paths:
            return
        parsed = delivered.parse_operation_lines(delivered.read_delivered_files(spark, paths)).persist()
        try:
            write_batch(delivered.valid_operations(parsed), appended, batch_id)
            write_batch(delivered.rejected_operations(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select("path")
    )
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return stored_operation_rows(spark, state_root)


def stored_operation_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """Rows appended by the file stream so far."""
    path = f"{state_root.rstrip('/')}/appended"
    if not path_exists(spark, path):
        return spark.createDataFrame([], OPERATION_ROWS_SCHEMA)
    return read_batches(spark, path).select(*_names(OPERATION_ROWS_SCHEMA))


def stored_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    return read_batches(spark, f"{state_root.rstrip('/')}/quarantine").select(*_names(QUARANTINE_SCHEMA))
