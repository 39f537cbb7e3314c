"""Results follow the UTC calendar whatever the session time zone."""

import pytest
from compare import assert_matches_duckdb

from martflow.plans import ingest, ledger_quality, trip_reports, trips

CASES = [
    (trip_reports.hourly_pickup_demand, trip_reports.HOURLY_PICKUP_DEMAND_DUCKDB),
    (trip_reports.monthly_zone_stats, trip_reports.MONTHLY_ZONE_STATS_DUCKDB),
    (trips.monthly_top_destinations, trips.MONTHLY_TOP_DESTINATIONS_DUCKDB),
    (ledger_quality.late_postings, ledger_quality.LATE_POSTINGS_DUCKDB),
    (ledger_quality.mart_days_to_restate, ledger_quality.MART_DAYS_TO_RESTATE_DUCKDB),
    (ingest.trip_csv_ingest, ingest.TRIP_CSV_INGEST_DUCKDB),
]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_utc_calendar_in_any_session_zone(spark, root, zone):
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for job, sql in CASES:
            assert_matches_duckdb(job(spark, root), root, sql, f"{job.__name__} in {zone}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
