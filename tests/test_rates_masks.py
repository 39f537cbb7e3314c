import pytest
from compare import assert_matches_duckdb, assert_same_bag

from martflow.plans import masks, rates

RATE_CASES = [
    (rates.latest_rate_per_currency, rates.LATEST_RATE_PER_CURRENCY_DUCKDB),
    (rates.rate_validity_intervals, rates.RATE_VALIDITY_INTERVALS_DUCKDB),
    (rates.asof_rate_conversion, rates.ASOF_RATE_CONVERSION_DUCKDB),
    (rates.postings_without_rate, rates.POSTINGS_WITHOUT_RATE_DUCKDB),
    (rates.currency_exposure_daily, rates.CURRENCY_EXPOSURE_DAILY_DUCKDB),
    (rates.rate_gap_report, rates.RATE_GAP_REPORT_DUCKDB),
]

MASK_CASES = [
    (masks.params_table_load, masks.PARAMS_TABLE_LOAD_DUCKDB),
    (masks.mask_list_load, masks.MASK_LIST_LOAD_DUCKDB),
    (masks.mask_regex_compile, masks.MASK_REGEX_COMPILE_DUCKDB),
    (masks.keyword_regex_filter, masks.KEYWORD_REGEX_FILTER_DUCKDB),
    (masks.mask_hits_list2, masks.MASK_HITS_LIST2_DUCKDB),
    (masks.mask_misses_list1, masks.MASK_MISSES_LIST1_DUCKDB),
    (masks.mask_hit_counts, masks.MASK_HIT_COUNTS_DUCKDB),
]


@pytest.mark.parametrize("job,sql", RATE_CASES + MASK_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb(spark, root, job, sql):
    assert_matches_duckdb(job(spark, root), root, sql, job.__name__)


def test_conversion_and_missing_rates_partition_the_window(spark, root):
    ops = spark.read.parquet(f"{root}/ledger_operation.parquet")
    windowed = ops.where("DateOp between date'2020-11-01' and date'2020-11-04'")
    converted = rates.asof_rate_conversion(spark, root).select(*ops.columns)
    missing = rates.postings_without_rate(spark, root).select(*ops.columns)
    assert_same_bag(
        [tuple(r) for r in converted.unionAll(missing).collect()],
        [tuple(r) for r in windowed.collect()],
    )


def test_hits_and_misses_partition_postings(spark, root):
    ops = spark.read.parquet(f"{root}/ledger_operation.parquet")
    for name in ("list1", "list2"):
        hits = masks.mask_hits_list2(spark, root, name).drop("MaskCount")
        misses = masks.mask_misses_list1(spark, root, name)
        assert hits.count() + misses.count() == ops.count()


def test_keyword_modes_partition_non_null_comments(spark, root):
    ops = spark.read.parquet(f"{root}/ledger_operation.parquet")
    inc = masks.keyword_regex_filter(spark, root, "list2", "include").count()
    exc = masks.keyword_regex_filter(spark, root, "list2", "exclude").count()
    assert inc + exc == ops.where("Comment is not null").count()
