"""Loading jobs: source tables into partitioned Parquet, delivered files into
typed tables.

Large tables are range-partitioned on their date column before the write, so
each task writes one or two date folders and a busy date is spread over
several tasks; the number of files stays close to the number of tasks plus
the number of dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.calendar import month_start, utc_date
from martflow.functions.trips import SPAN_START, TRIP_COLUMNS
from martflow.session import checkpoint_root, output_folder
from martflow.sources import delivered, sinks, tables

# Source table, stored name, partition column, and clustering columns that
# spread one busy date over several tasks (a range partitioner cannot split a
# single key value).
BANK_TABLES = [
    (tables.CLIENT, "Client", "RegisterDate", ["ClientId"]),
    (tables.ACCOUNT, "Account", "DateOpen", ["AccountId"]),
    (tables.OPERATION, "Operation", "DateOp", ["AccountCR", "AccountDB"]),
    (tables.RATE, "Rate", "RateDate", ["Currency"]),
]

TRIP_MONTHS = (SPAN_START, dt.date(2021, 7, 1))


def write_by_date(df: DataFrame, path: str, date_col: str, order: list[str] | None = None) -> None:
    """Overwrite ``path`` partitioned by ``date_col``, range-clustered on it (then ``order``) first."""
    clustered = df.repartitionByRange(F.col(date_col), *[F.col(c) for c in order or []])
    clustered.sortWithinPartitions(date_col, *(order or [])).write.mode("overwrite").partitionBy(
        date_col
    ).parquet(path)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table back with the source's schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def bank_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the four bank tables partitioned by date; report rows per partition as read back.

    Columns: TableName, PartitionDate (NULL for rows without a date), RowCount.
    """
    out = (out_root or output_folder(spark, "bank")).rstrip("/")
    reports = []
    for source, name, date_col, cluster in BANK_TABLES:
        df = tables.read_table(spark, root, source)
        path = f"{out}/{name}"
        write_by_date(df, path, date_col, cluster)
        stored = read_stored(spark, path, df)
        reports.append(
            stored.groupBy(F.col(date_col).alias("PartitionDate"))
            .agg(F.count(F.lit(1)).alias("RowCount"))
            .select(F.lit(name).alias("TableName"), "PartitionDate", "RowCount")
        )
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def typed_trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips picked up (UTC) from January to July 2021, with pickup_date, the month start."""
    month = month_start(utc_date(F.col("tpep_pickup_datetime")))
    return trips.withColumn("pickup_date", month).where(
        F.col("pickup_date").between(F.lit(TRIP_MONTHS[0]), F.lit(TRIP_MONTHS[1]))
    )


def trip_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store trips of January to July 2021 partitioned by pickup month; return them as stored."""
    path = out or output_folder(spark, "trips")
    trips = typed_trips_by_month(tables.read_table(spark, root, tables.TRIP)).select(
        *TRIP_COLUMNS, "pickup_date"
    )
    write_by_date(trips, path, "pickup_date", ["tpep_pickup_datetime"])
    return read_stored(spark, path, trips)


def zone_lookup_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the zone lookup as one unpartitioned table; return it as stored."""
    path = out or output_folder(spark, "zones")
    zones = tables.read_table(spark, root, tables.ZONE)
    sinks.write_parquet(zones, path)
    return read_stored(spark, path, zones)


def operation_csv_ingest(
    spark: SparkSession, root: str, out_root: str | None = None
) -> DataFrame:
    """Parse delivered posting lines once; append valid rows to the Operation table
    (partitioned by DateOp), overwrite the quarantine, and return the valid rows."""
    out = (out_root or output_folder(spark, "operation_files")).rstrip("/")
    checkpoint_root(spark)
    lines = tables.read_table(spark, root, tables.OPERATION_CSV_LINES)
    parsed = delivered.parse_operation_lines(lines).checkpoint(eager=True)
    valid = delivered.valid_operations(parsed)
    clustered = valid.repartitionByRange("DateOp", "source_file", "line_no")
    clustered.write.mode("append").partitionBy("DateOp").parquet(f"{out}/Operation")
    delivered.rejected_operations(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid


def operation_csv_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store delivered posting lines that fail validation, with the first failed check; return them as stored."""
    path = out or output_folder(spark, "operation_quarantine")
    lines = tables.read_table(spark, root, tables.OPERATION_CSV_LINES)
    rejected = delivered.rejected_operations(delivered.parse_operation_lines(lines))
    rejected.write.mode("overwrite").parquet(path)
    return read_stored(spark, path, rejected)


def parse_operation_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid delivered posting lines as typed rows (no write)."""
    lines = tables.read_table(spark, root, tables.OPERATION_CSV_LINES)
    return delivered.valid_operations(delivered.parse_operation_lines(lines))


def trip_csv_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse delivered trip lines, keep January to July 2021, store by pickup month; return as stored."""
    path = out or output_folder(spark, "trip_files")
    lines = tables.read_table(spark, root, tables.TRIP_CSV_LINES)
    parsed = delivered.parse_trip_lines(lines).where(F.col("tpep_pickup_datetime").isNotNull())
    trips = typed_trips_by_month(parsed).select(*TRIP_COLUMNS, "pickup_date", "source_file", "line_no")
    write_by_date(trips, path, "pickup_date", ["source_file", "line_no"])
    return read_stored(spark, path, trips)


# Independent DuckDB statements of the same results, over the source tables
# registered as views under their names; used by the tests.
BANK_INGEST_DUCKDB = """
SELECT 'Client', RegisterDate, count(*) FROM bank_client GROUP BY 2
UNION ALL SELECT 'Account', DateOpen, count(*) FROM bank_account GROUP BY 2
UNION ALL SELECT 'Operation', DateOp, count(*) FROM ledger_operation GROUP BY 2
UNION ALL SELECT 'Rate', RateDate, count(*) FROM currency_rate GROUP BY 2
"""

TRIP_INGEST_DUCKDB = """
SELECT *, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_date
FROM taxi_trip
WHERE CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)
      BETWEEN DATE '2021-01-01' AND DATE '2021-07-01'
"""

ZONE_LOOKUP_INGEST_DUCKDB = "SELECT * FROM taxi_zone"

_OPERATION_FIELDS_DUCKDB = r"""
WITH kept AS (
    SELECT * FROM operation_csv_lines
    WHERE trim(line) <> '' AND trim(line) <> 'AccountDB;AccountCR;DateOp;Amount;Currency;Comment'
), split AS (
    SELECT source_file, line_no, line,
           list_transform(
               regexp_extract_all(line || ';', '((?:"(?:[^"]|"")*"|[^;"])*);', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                              THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
    FROM kept
), typed AS (
    SELECT source_file, line_no, line, len(f) AS n,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS db,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cr,
        CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE)
             WHEN regexp_full_match(f[3], '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                  THEN TRY_CAST(try_strptime(f[3], '%d.%m.%Y') AS DATE) END AS d,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{1,16}([.,][0-9]{1,2})?')
             THEN CAST(replace(f[4], ',', '.') AS DECIMAL(18,2)) END AS amt,
        f[5] AS cur, CASE WHEN f[6] <> '' THEN f[6] END AS cmt
    FROM split
), reasoned AS (
    SELECT *, CASE WHEN n <> 6 THEN 'field_count'
                   WHEN db IS NULL OR cr IS NULL THEN 'account'
                   WHEN d IS NULL THEN 'date'
                   WHEN amt IS NULL THEN 'amount'
                   WHEN coalesce(length(cur), 0) = 0 THEN 'currency' END AS reason
    FROM typed
)
"""

OPERATION_CSV_INGEST_DUCKDB = _OPERATION_FIELDS_DUCKDB + """
SELECT source_file, line_no, db, cr, d, amt, cur, cmt FROM reasoned WHERE reason IS NULL
"""

OPERATION_CSV_REJECTS_DUCKDB = _OPERATION_FIELDS_DUCKDB + """
SELECT source_file, line_no, line, reason FROM reasoned WHERE reason IS NOT NULL
"""

TRIP_CSV_INGEST_DUCKDB = r"""
WITH kept AS (
    SELECT source_file, line_no, string_split(line, ',') AS f FROM trip_csv_lines
    WHERE trim(line) <> '' AND trim(line) <> 'VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge'
), typed AS (
    SELECT TRY_CAST(nullif(f[1], '') AS INTEGER) AS VendorID,
           CAST(try_strptime(nullif(f[2], '') || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ) AS pu,
           CAST(try_strptime(nullif(f[3], '') || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ) AS dr,
           TRY_CAST(nullif(f[4], '') AS INTEGER), TRY_CAST(nullif(f[5], '') AS DOUBLE),
           TRY_CAST(nullif(f[6], '') AS INTEGER), nullif(f[7], ''),
           TRY_CAST(nullif(f[8], '') AS INTEGER), TRY_CAST(nullif(f[9], '') AS INTEGER),
           TRY_CAST(nullif(f[10], '') AS INTEGER), TRY_CAST(nullif(f[11], '') AS DOUBLE),
           TRY_CAST(nullif(f[12], '') AS DOUBLE), TRY_CAST(nullif(f[13], '') AS DOUBLE),
           TRY_CAST(nullif(f[14], '') AS DOUBLE), TRY_CAST(nullif(f[15], '') AS DOUBLE),
           TRY_CAST(nullif(f[16], '') AS DOUBLE), TRY_CAST(nullif(f[17], '') AS DOUBLE),
           TRY_CAST(nullif(f[18], '') AS DOUBLE),
           CAST(date_trunc('month', CAST(try_strptime(nullif(f[2], '') || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ)) AS DATE) AS m,
           source_file, line_no
    FROM kept
)
SELECT * FROM typed WHERE pu IS NOT NULL AND m BETWEEN DATE '2021-01-01' AND DATE '2021-07-01'
"""
