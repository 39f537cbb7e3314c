import pytest
from compare import assert_matches_duckdb

from martflow.plans import approx, trip_quality as tq, trip_reports as tr

CASES = [
    (tr.monthly_zone_stats, tr.MONTHLY_ZONE_STATS_DUCKDB),
    (tr.hourly_pickup_demand, tr.HOURLY_PICKUP_DEMAND_DUCKDB),
    (tr.od_pair_top_k, tr.OD_PAIR_TOP_K_DUCKDB),
    (tr.borough_flow_matrix, tr.BOROUGH_FLOW_MATRIX_DUCKDB),
    (tr.tip_share_by_payment_type, tr.TIP_SHARE_BY_PAYMENT_TYPE_DUCKDB),
    (tr.trip_speed_by_hour, tr.TRIP_SPEED_BY_HOUR_DUCKDB),
    (tr.rate_code_monthly, tr.RATE_CODE_MONTHLY_DUCKDB),
    (tr.vendor_monthly_revenue, tr.VENDOR_MONTHLY_REVENUE_DUCKDB),
    (tr.trip_zone_enrich, tr.TRIP_ZONE_ENRICH_DUCKDB),
    (approx.heavy_destinations_approx, approx.HEAVY_DESTINATIONS_APPROX_DUCKDB),
    (tq.trip_validation_report, tq.TRIP_VALIDATION_REPORT_DUCKDB),
    (tq.trip_dedup, tq.TRIP_DEDUP_DUCKDB),
    (tq.fare_component_mismatch, tq.FARE_COMPONENT_MISMATCH_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb(spark, root, job, sql):
    assert_matches_duckdb(job(spark, root), root, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_on_odd_rows(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert_matches_duckdb(job(spark, odd), odd, sql, job.__name__)


def test_quarantine_matches_duckdb_and_report(spark, root, scratch):
    quarantined = tq.trip_quarantine(spark, root, scratch)
    assert_matches_duckdb(quarantined, root, tq.TRIP_QUARANTINE_DUCKDB, "quarantine")
    report = tq.trip_validation_report(spark, root)
    assert report.agg({"FirstFailCount": "sum"}).first()[0] == quarantined.count()
    clean = spark.read.parquet(f"{scratch}/clean")
    trips = spark.read.parquet(f"{root}/taxi_trip.parquet")
    assert clean.count() + quarantined.count() == trips.count()
