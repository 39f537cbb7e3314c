import pytest
from compare import assert_matches_duckdb, assert_same_bag

from martflow.plans import ingest
from martflow.sources import delivered
from martflow.streaming.ledger import stored_quarantine, stream_operation_files


def test_bank_ingest_counts_and_round_trip(spark, root, scratch):
    report = ingest.bank_ingest(spark, root, scratch)
    assert_matches_duckdb(report, root, ingest.BANK_INGEST_DUCKDB, "bank_ingest")
    ops = spark.read.parquet(f"{root}/ledger_operation.parquet")
    stored = ingest.read_stored(spark, f"{scratch}/Operation", ops)
    assert_same_bag([tuple(r) for r in stored.collect()], [tuple(r) for r in ops.collect()])


def test_bank_ingest_overwrites(spark, root, scratch):
    first = ingest.bank_ingest(spark, root, scratch).collect()
    second = ingest.bank_ingest(spark, root, scratch).collect()
    assert_same_bag([tuple(r) for r in first], [tuple(r) for r in second])


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_trip_and_zone_ingest(spark, data_dir, scratch, data):
    root = f"{data_dir}/{data}"
    assert_matches_duckdb(ingest.trip_ingest(spark, root, f"{scratch}/t"), root, ingest.TRIP_INGEST_DUCKDB, "trips")
    assert_matches_duckdb(
        ingest.zone_lookup_ingest(spark, root, f"{scratch}/z"), root, ingest.ZONE_LOOKUP_INGEST_DUCKDB, "zones"
    )


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_operation_lines_match_duckdb(spark, data_dir, data):
    root = f"{data_dir}/{data}"
    assert_matches_duckdb(ingest.parse_operation_csv(spark, root), root, ingest.OPERATION_CSV_INGEST_DUCKDB, "valid")
    assert_matches_duckdb(ingest.operation_csv_rejects(spark, root), root, ingest.OPERATION_CSV_REJECTS_DUCKDB, "rejects")


def test_operation_lines_partition_non_skipped(spark, root01):
    lines = spark.read.parquet(f"{root01}/operation_csv_lines.parquet")
    parsed = delivered.parse_operation_lines(lines)
    assert parsed.count() == lines.where(
        "trim(line) <> '' and trim(line) <> 'AccountDB;AccountCR;DateOp;Amount;Currency;Comment'"
    ).count()
    reasons = {r[0] for r in parsed.select("Reason").distinct().collect()}
    assert reasons <= {None, *delivered.REJECT_REASONS}


def test_operation_line_cases(spark):
    # Made-up delivered lines covering each validation rule.
    rows = [
        ("f", 1, "AccountDB;AccountCR;DateOp;Amount;Currency;Comment"),
        ("f", 2, '1;2;2020-11-01;10,5;RUB;"a; ""quoted"" text"'),
        ("f", 3, "1;2;01.11.2020;7;USD;"),
        ("f", 4, "1;2;2020-11-01;7"),
        ("f", 5, "1;;2020-11-01;7;RUB;x"),
        ("f", 6, "1;2;2020-02-30;7;RUB;x"),
        ("f", 7, "1;2;2020-11-01;7.123;RUB;x"),
        ("f", 8, "1;2;2020-11-01;abc;RUB;x"),
        ("f", 9, "1;2;2020-11-01;7;;x"),
        ("f", 10, "   "),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    parsed = {r["line_no"]: r for r in delivered.parse_operation_lines(lines).collect()}
    assert set(parsed) == set(range(2, 10))
    assert parsed[2]["Reason"] is None and parsed[2]["Comment"] == 'a; "quoted" text'
    assert str(parsed[2]["Amount"]) == "10.50"
    assert parsed[3]["Reason"] is None and parsed[3]["Comment"] is None
    assert str(parsed[3]["DateOp"]) == "2020-11-01"
    assert [parsed[i]["Reason"] for i in range(4, 10)] == [
        "field_count", "account", "date", "amount", "amount", "currency"
    ]


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_trip_lines_match_duckdb(spark, data_dir, scratch, data):
    root = f"{data_dir}/{data}"
    assert_matches_duckdb(ingest.trip_csv_ingest(spark, root, scratch), root, ingest.TRIP_CSV_INGEST_DUCKDB, "trip lines")


def test_delivered_files_are_numbered_by_line(spark, scratch):
    import os

    # Made-up delivered files: one plain, one under a source_file= folder, with CRLF and a blank line.
    with open(os.path.join(scratch, "ops_a.csv"), "w", newline="") as f:
        f.write("AccountDB;AccountCR;DateOp;Amount;Currency;Comment\r\n1;2;2020-11-01;5;RUB;x\r\n\r\n3;4;2020-11-02;6;RUB;y\r\n")
    os.makedirs(os.path.join(scratch, "source_file=ops_b.csv"))
    with open(os.path.join(scratch, "source_file=ops_b.csv", "part-0.txt"), "w") as f:
        f.write("AccountDB;AccountCR;DateOp;Amount;Currency;Comment\n9;8;2020-11-03;7;USD;z\n")
    lines = delivered.read_delivered_lines(spark, scratch)
    got = sorted((r["source_file"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [
        ("ops_a.csv", 1, "AccountDB;AccountCR;DateOp;Amount;Currency;Comment"),
        ("ops_a.csv", 2, "1;2;2020-11-01;5;RUB;x"),
        ("ops_a.csv", 3, ""),
        ("ops_a.csv", 4, "3;4;2020-11-02;6;RUB;y"),
        ("ops_b.csv", 1, "AccountDB;AccountCR;DateOp;Amount;Currency;Comment"),
        ("ops_b.csv", 2, "9;8;2020-11-03;7;USD;z"),
    ]
    valid = delivered.valid_operations(delivered.parse_operation_lines(lines))
    assert valid.count() == 3


def test_line_numbers_across_many_splits(spark, scratch):
    import os

    # A made-up 2,000-line file read in small splits, so lines are numbered across splits.
    lines = [f"{i};{i + 1};2020-11-01;{i}.5;RUB;text {i}" for i in range(1, 2001)]
    lines[700] = ""
    with open(os.path.join(scratch, "big.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 5
        df = delivered.read_delivered_lines(spark, scratch)
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_landed_files_are_read_in_splits(spark, scratch):
    import os

    # Made-up posting files, one with pattern characters in its name, read in small splits and never as one value.
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    names = ["big.csv", "part [1] {a} 50%.csv"]
    for name in names:
        os.makedirs(os.path.join(landing, name + ".d"))
        with open(os.path.join(landing, name + ".d", name), "w", newline="") as f:
            f.write("".join(f"{i};{i + 1};2020-11-01;{i}.5;{'RUB' if i % 100 else ''};a\rb {i}\r\n" for i in range(1, 2001)))
    conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.sources.binaryFile.maxLength": "1000",
    }
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        rows = stream_operation_files(spark, landing, state).collect()
        rejected = stored_quarantine(spark, state).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = {row.source_file for row in rows}
    assert len(files) == 2 and "big.csv" in files
    assert sorted((r.source_file, r.line_no, r.AccountDB, r.Comment) for r in rows) == sorted(
        (name, i, i, f"a\rb {i}") for name in files for i in range(1, 2001) if i % 100
    )
    assert sorted((r.source_file, r.line_no) for r in rejected) == sorted((name, i) for name in files for i in range(100, 2001, 100))
    for batch in os.listdir(os.path.join(state, "appended")):
        assert sum(f.endswith(".parquet") for f in os.listdir(os.path.join(state, "appended", batch))) > 1


def test_small_files_share_a_batch(spark, scratch):
    import os

    # Made-up posting files.
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    os.makedirs(landing)
    for n in range(7):
        with open(os.path.join(landing, f"{n}.csv"), "w") as f:
            f.write(f"{n};{n + 1};2020-11-01;5.00;RUB;a\n;;;;;\n")
    rows = stream_operation_files(spark, landing, state).collect()
    assert sorted((r.source_file, r.line_no, r.AccountDB) for r in rows) == [(f"{n}.csv", 1, n) for n in range(7)]
    assert stored_quarantine(spark, state).count() == 7
    assert sum(name.startswith("batch=") for name in os.listdir(os.path.join(state, "appended"))) == 1


def test_file_names_and_comments_keep_every_character(spark, scratch):
    import os

    # Made-up delivered files.
    names = ["выписка 1.csv", "a+b 100%.csv"]
    for name in names:
        with open(os.path.join(scratch, name), "w") as f:
            f.write("1;2;2020-11-01;5,00;RUB;mark \x01 \"inside;\" text\n")
    lines = delivered.read_delivered_lines(spark, scratch)
    parsed = delivered.parse_operation_lines(lines).orderBy("source_file").collect()
    assert [r.source_file for r in parsed] == sorted(names, key=str.encode)
    assert [(r.Reason, r.Comment) for r in parsed] == [(None, 'mark \x01 "inside;" text')] * 2
