import pytest
from compare import assert_matches_duckdb

from martflow.plans import trips

CASES = [
    (trips.global_quantile_bounds, trips.GLOBAL_QUANTILE_BOUNDS_DUCKDB),
    (trips.destination_quantile_bounds, trips.DESTINATION_QUANTILE_BOUNDS_DUCKDB),
    (trips.top_destinations_global, trips.TOP_DESTINATIONS_GLOBAL_DUCKDB),
    (trips.top_destinations_per_group, trips.TOP_DESTINATIONS_PER_GROUP_DUCKDB),
    (trips.monthly_top_destinations, trips.MONTHLY_TOP_DESTINATIONS_DUCKDB),
    (trips.price_per_km_all, trips.PRICE_PER_KM_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb(spark, root, job, sql):
    assert_matches_duckdb(job(spark, root), root, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_on_odd_rows(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert_matches_duckdb(job(spark, odd), odd, sql, job.__name__)
