import os

import pytest

from martflow.__main__ import available_jobs, main


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("corporate_payments", "top_destinations_per_group", "bank_ingest", "rate_gap_report"):
        assert name in jobs


def test_cli_writes_result_once(spark, root, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_destinations_global", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    with pytest.raises(Exception):
        main(["top_destinations_global", root, "--out", out])
