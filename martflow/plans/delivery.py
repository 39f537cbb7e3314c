"""From delivered posting files to the stored ledger and its marts.

A store is a folder with these tables:

- ``Operation``: postings, partitioned by DateOp; ``Load`` names the load.
- ``quarantine``: delivered lines that are no valid postings, with a reason.
- ``loads``: the files of every finished load.  A load counts from the moment
  its rows are here, so postings of a load that was stopped are never read,
  and its files are taken again by the next.
- ``published``: the loads that the marts cover.
- one folder for each mart, partitioned by CutoffDt.

A load writes in this order: quarantine and postings, loads, marts, published.
So a repeated load finds its files in ``loads`` and adds nothing, and one that
follows a stop first brings the marts up to date.  A store's marts cover one
reporting window, which every load has to name alike.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.calendar import as_date
from martflow.functions.money import WIDE_MONEY
from martflow.operators import ledger
from martflow.operators.masks import params_masks
from martflow.plans.bank import BankTables, bank_tables
from martflow.plans.marts import MART_NAMES, MART_SCHEMAS, MART_SORT, PAYMENTS, marts_from_fact
from martflow.session import checkpoint_root, output_folder, path_exists
from martflow.sources import delivered, tables

START, END = ledger.DEFAULT_WINDOW
POSTING = "AccountDB bigint, AccountCR bigint, DateOp date, Amount decimal(18,2), Currency string, Comment string"
STORED = f"{POSTING}, LoadTs timestamp, Load string"
LOADS = "Load string, source_file string, Lines bigint"
PUBLISHED = "Load string"


def _read(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    path = f"{store}/{name}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def stored_postings(spark: SparkSession, store: str) -> DataFrame:
    """Postings of all finished loads."""
    finished = _read(spark, store, "loads", LOADS).select("Load").distinct()
    return _read(spark, store, "Operation", STORED).join(finished, "Load", "left_semi")


def stored_mart(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One of the store's marts; empty before anything was published."""
    path = f"{store}/{name}"
    schema = MART_SCHEMAS[name]
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return found.select(*schema.names)


def _append_postings(postings: DataFrame, store: str, load: str) -> None:
    """Write postings under a load's name; they count once the load is finished."""
    rows = postings.select(*[part.split()[0] for part in STORED.split(", ")[:-1]], F.lit(load).alias("Load"))
    clustered = rows.repartitionByRange("DateOp", "AccountCR", "AccountDB")
    clustered.write.mode("append").partitionBy("DateOp").parquet(f"{store}/Operation")


def _finish(files: DataFrame, store: str, load: str) -> None:
    """Record a load's files, in one file so that all of them count at once."""
    files.select(F.lit(load).alias("Load"), "source_file", "Lines").coalesce(1).write.mode("append").parquet(f"{store}/loads")


def publish(
    spark: SparkSession, t: BankTables, store: str, start: str | dt.date = START, end: str | dt.date = END
) -> None:
    """Rebuild the marts for the dates of loads that they don't cover yet.

    Only these dates' partitions are replaced.  An interrupted run is repeated
    as a whole by the next one, with the same result.
    """
    loads = _read(spark, store, "loads", LOADS).select("Load").distinct()
    waiting = [r.Load for r in loads.join(_read(spark, store, "published", PUBLISHED), "Load", "left_anti").collect()]
    if not waiting:
        return
    in_window = F.col("DateOp").between(F.lit(as_date(start)), F.lit(as_date(end)))
    new = _read(spark, store, "Operation", STORED).where(F.col("Load").isin(waiting) & in_window)
    days = [r.DateOp for r in new.select("DateOp").distinct().collect()]
    if days:
        postings = stored_postings(spark, store).where(F.col("DateOp").isin(days))
        fact = ledger.account_day_fact(postings, t.rates, t.accounts, t.clients, params_masks(t.params), start, end)
        fact = fact.persist(StorageLevel.MEMORY_AND_DISK)
        for name, mart in marts_from_fact(fact).items():
            writer = mart.sortWithinPartitions("CutoffDt", *MART_SORT[name]).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy("CutoffDt").parquet(f"{store}/{name}")
        fact.unpersist()
    done = spark.createDataFrame([(load,) for load in waiting], PUBLISHED)
    done.coalesce(1).write.mode("append").parquet(f"{store}/published")


def load_delivery(
    spark: SparkSession,
    lines: DataFrame,
    t: BankTables,
    store: str,
    start: str | dt.date = START,
    end: str | dt.date = END,
) -> DataFrame:
    """Add the files among ``lines`` that the store does not hold yet, and report what the marts gained.

    ``lines`` holds ``source_file``, ``line_no`` and ``line``; a file is known
    by its name.  Every valid line is a new posting, even if it equals another.
    Returns one row per Mart and CutoffDt that the mart has rows for: Delivered
    (new postings of that day, whether or not they reach the marts), RowsBefore,
    RowsAfter, AmtBefore and AmtAfter (PaymentAmt of the payments mart, TotalAmt
    of the others).
    """
    checkpoint_root(spark)
    publish(spark, t, store, start, end)
    before = _mart_days(spark, store, start, end).checkpoint(eager=True)
    known = _read(spark, store, "loads", LOADS).select("source_file").dropna()
    new = delivered.parse_operation_lines(lines.join(known, "source_file", "left_anti")).checkpoint(eager=True)
    files = lines.join(known, "source_file", "left_anti").groupBy("source_file").agg(F.count(F.lit(1)).alias("Lines"))
    postings = delivered.valid_operations(new)
    files = files.checkpoint(eager=True)
    if not files.isEmpty():
        load = uuid.uuid4().hex
        rejected = delivered.rejected_operations(new).withColumn("Load", F.lit(load))
        rejected.write.mode("append").parquet(f"{store}/quarantine")
        _append_postings(postings.withColumn("LoadTs", F.current_timestamp()), store, load)
        _finish(files, store, load)
        publish(spark, t, store, start, end)
    counts = postings.groupBy(F.col("DateOp").alias("CutoffDt")).agg(F.count(F.lit(1)).alias("Delivered"))
    after = _mart_days(spark, store, start, end).withColumnsRenamed({"Rows": "RowsAfter", "Amt": "AmtAfter"})
    gained = after.join(before, ["Mart", "CutoffDt"], "left").join(counts, "CutoffDt", "left")
    zero = F.lit(0)
    return gained.select(
        "Mart",
        "CutoffDt",
        F.coalesce("Delivered", zero).alias("Delivered"),
        F.coalesce("Rows", zero).alias("RowsBefore"),
        "RowsAfter",
        F.coalesce("Amt", zero).cast(WIDE_MONEY).alias("AmtBefore"),
        "AmtAfter",
    )


def _mart_days(spark: SparkSession, store: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Mart, CutoffDt, Rows and Amt of the stored marts."""
    days = []
    for name in MART_NAMES:
        amount = "PaymentAmt" if name == PAYMENTS else "TotalAmt"
        mart = stored_mart(spark, store, name).where(F.col("CutoffDt").between(F.lit(as_date(start)), F.lit(as_date(end))))
        sums = mart.groupBy("CutoffDt").agg(F.count(F.lit(1)).alias("Rows"), F.sum(amount).cast(WIDE_MONEY).alias("Amt"))
        days.append(sums.select(F.lit(name).alias("Mart"), "CutoffDt", "Rows", "Amt"))
    return days[0].unionByName(days[1]).unionByName(days[2])


def start_store(
    spark: SparkSession, t: BankTables, store: str, start: str | dt.date = START, end: str | dt.date = END
) -> None:
    """Fill an empty store with the ledger's postings and build its marts."""
    load = uuid.uuid4().hex
    _append_postings(t.operations, store, load)
    _finish(spark.createDataFrame([(None, t.operations.count())], "source_file string, Lines bigint"), store, load)
    publish(spark, t, store, start, end)


def ledger_delivery_to_marts(
    spark: SparkSession, root: str, start: str | dt.date = START, end: str | dt.date = END, store: str | None = None
) -> DataFrame:
    """Take the delivered posting files into the stored ledger and marts; report what each mart gained.

    ``store`` is the folder of a store, filled from the ledger table if it
    holds no load yet; by default a new one.
    """
    t = bank_tables(spark, root)
    store = (store or output_folder(spark, "ledger_store")).rstrip("/")
    if not path_exists(spark, f"{store}/loads"):
        start_store(spark, t, store, start, end)
    return load_delivery(spark, tables.read_table(spark, root, tables.OPERATION_CSV_LINES), t, store, start, end)
