"""Parsing delivered text files, line by line, with built-in expressions.

A delivered file is a table of lines: ``source_file``, ``line_no`` (1-based)
and ``line``.  :func:`read_delivered_lines` produces that shape from a folder
of files; the parsers below turn it into typed rows.  Every step is a column
expression, so parsing runs inside generated code, one pass, no Python.

Posting files are ``;``-separated with six fields; a field may be quoted with
``"`` (inner quotes doubled), so a quoted comment can contain ``;``.  Trip
files are ``,``-separated with 18 fields bound by position.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.trips import TRIP_COLUMNS

OPERATION_HEADER = "AccountDB;AccountCR;DateOp;Amount;Currency;Comment"
OPERATION_FIELDS = ["AccountDB", "AccountCR", "DateOp", "Amount", "Currency", "Comment"]
# Stands for a separator outside quotes while a line is split; no line holds a line feed.
FIELD_MARK = "\n"
INTEGER = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
AMOUNT = r"^[+-]?[0-9]{1,16}([.,][0-9]{1,2})?$"

REJECT_REASONS = ["field_count", "account", "date", "amount", "currency"]

TRIP_HEADER = ",".join(TRIP_COLUMNS)
TRIP_TYPES = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "trip_distance": "double",
    "RatecodeID": "int",
    "store_and_fwd_flag": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}


def _file_name(path: Column) -> Column:
    """The file's name: the last path segment, or the value of a
    ``source_file=<name>`` folder holding the file.

    Spark reports paths as URLs, so the name is decoded; a plus stands for itself.
    """
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    folder_name = F.regexp_extract(path, r"source_file=([^/]+)/[^/]+$", 1)
    return F.when(folder_name != F.lit(""), folder_name).otherwise(F.regexp_extract(path, r"([^/]+)$", 1))


def read_delivered_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """source_file, line_no, line for every line of the given files.

    Paths are taken literally, also with characters that stand for patterns.
    Only a line feed ends a line; a carriage return before it is left out.
    """
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]
    lines = _numbered(spark.read.text(literal, lineSep="\n", recursiveFileLookup=True))
    return lines.withColumn("line", F.regexp_replace("line", "\r$", ""))


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """source_file, line_no, line for every line of the files under ``folder``."""
    return _numbered(spark.read.text(folder, recursiveFileLookup=True))


def _numbered(text: DataFrame) -> DataFrame:
    """source_file, line_no, line from text files as Spark reads them.

    Files are read as ordinary splittable text, so a large file is read by
    many tasks.  A line belongs to the split it starts in and splits read
    their lines in order: each line is numbered within its split, the line
    counts of the earlier splits of the same file (one small row per split)
    are added, and the result is the 1-based line number in the file.
    """
    raw = text.select(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    within = Window.partitionBy("path", "_block").orderBy("_seq")
    numbered = raw.withColumn("_n", F.row_number().over(within))
    blocks = numbered.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset")
    )
    lines = numbered.join(offsets, ["path", "_block"])
    return lines.select(
        _file_name(F.col("path")).alias("source_file"),
        (F.col("_offset") + F.col("_n")).cast("long").alias("line_no"),
        "line",
    )


def _unquote(field: Column) -> Column:
    quoted = field.rlike('(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _skipped(line: Column, header: str) -> Column:
    text = F.regexp_replace(line, r"^\s+|\s+$", "")
    return (text == F.lit(header)) | (text == F.lit(""))


def _split_outside_quotes(line: Column) -> Column:
    """Fields between semicolons, read from the left: every second piece between quotes is inside them."""
    pieces = F.transform(
        F.split(line, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(";"), F.lit(FIELD_MARK))).otherwise(piece),
    )
    return F.split(F.array_join(pieces, '"'), FIELD_MARK, -1)


def parse_operation_lines(lines: DataFrame) -> DataFrame:
    """Typed posting fields and the first failed check (``Reason``, NULL when valid).

    Header lines and blank lines are dropped.  Columns: source_file, line_no,
    line, AccountDB, AccountCR, DateOp, Amount, Currency, Comment, Reason.
    """
    kept = lines.where(~_skipped(F.col("line"), OPERATION_HEADER))
    fields = F.transform(_split_outside_quotes(F.col("line")), _unquote)
    parts = kept.select("source_file", "line_no", "line", fields.alias("f"))
    f = [F.get(F.col("f"), i) for i in range(6)]
    date_text = f[2]
    date = F.when(date_text.rlike(ISO_DATE), F.try_to_date(date_text, "yyyy-MM-dd")).when(
        date_text.rlike(DOTTED_DATE), F.try_to_date(date_text, "dd.MM.yyyy")
    )
    amount = F.when(
        f[3].rlike(AMOUNT), F.replace(f[3], F.lit(","), F.lit(".")).cast("decimal(18,2)")
    )
    typed = parts.select(
        "source_file",
        "line_no",
        "line",
        F.size("f").alias("_n"),
        F.when(f[0].rlike(INTEGER), f[0].try_cast("bigint")).alias("AccountDB"),
        F.when(f[1].rlike(INTEGER), f[1].try_cast("bigint")).alias("AccountCR"),
        date.alias("DateOp"),
        amount.alias("Amount"),
        f[4].alias("Currency"),
        F.when(f[5] != F.lit(""), f[5]).alias("Comment"),
    )
    reason = (
        F.when(F.col("_n") != 6, "field_count")
        .when(F.col("AccountDB").isNull() | F.col("AccountCR").isNull(), "account")
        .when(F.col("DateOp").isNull(), "date")
        .when(F.col("Amount").isNull(), "amount")
        .when(F.coalesce(F.length("Currency"), F.lit(0)) == 0, "currency")
    )
    return typed.withColumn("Reason", reason).drop("_n")


def valid_operations(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("Reason").isNull()).select("source_file", "line_no", *OPERATION_FIELDS)


def rejected_operations(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("Reason").isNotNull()).select("source_file", "line_no", "line", "Reason")


def _typed_field(text: Column, kind: str) -> Column:
    value = F.when(text != F.lit(""), text)
    if kind == "timestamp":
        # Timestamps are UTC wall-clock times: parse them with an explicit zone.
        return F.try_to_timestamp(F.concat(value, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    if kind == "string":
        return value
    return value.try_cast(kind)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """The 18 typed trip columns plus source_file and line_no.

    Fields bind by position; missing trailing fields are NULL, extra ones are
    ignored, and a field that does not parse as its type is NULL.
    """
    kept = lines.where(~_skipped(F.col("line"), TRIP_HEADER))
    parts = kept.select("source_file", "line_no", F.split(F.col("line"), ",", -1).alias("f"))
    typed = [
        _typed_field(F.get(F.col("f"), i), TRIP_TYPES[name]).alias(name)
        for i, name in enumerate(TRIP_COLUMNS)
    ]
    return parts.select(*typed, "source_file", "line_no")
