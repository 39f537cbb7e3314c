import pytest
from compare import assert_matches_duckdb

from martflow.plans import ledger_quality as q
from martflow.plans import ledger_reports as r

CASES = [
    (r.daily_debit_credit_balance, r.DAILY_DEBIT_CREDIT_BALANCE_DUCKDB),
    (r.account_class_daily_turnover, r.ACCOUNT_CLASS_DAILY_TURNOVER_DUCKDB),
    (r.client_monthly_turnover, r.CLIENT_MONTHLY_TURNOVER_DUCKDB),
    (r.account_running_balance, r.ACCOUNT_RUNNING_BALANCE_DUCKDB),
    (r.top_accounts_by_turnover, r.TOP_ACCOUNTS_BY_TURNOVER_DUCKDB),
    (r.intra_client_transfers, r.INTRA_CLIENT_TRANSFERS_DUCKDB),
    (r.client_counterparty_pairs, r.CLIENT_COUNTERPARTY_PAIRS_DUCKDB),
    (q.orphan_postings, q.ORPHAN_POSTINGS_DUCKDB),
    (q.ownerless_accounts, q.OWNERLESS_ACCOUNTS_DUCKDB),
    (q.account_number_check, q.ACCOUNT_NUMBER_CHECK_DUCKDB),
    (q.duplicate_postings, q.DUPLICATE_POSTINGS_DUCKDB),
    (q.client_quality_report, q.CLIENT_QUALITY_REPORT_DUCKDB),
    (q.late_postings, q.LATE_POSTINGS_DUCKDB),
    (q.mart_days_to_restate, q.MART_DAYS_TO_RESTATE_DUCKDB),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb(spark, root, job, sql):
    assert_matches_duckdb(job(spark, root), root, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_on_odd_rows(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    assert_matches_duckdb(job(spark, odd), odd, sql, job.__name__)
