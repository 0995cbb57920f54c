"""Every job with a reference SQL statement returns what that SQL returns, row for row.

The SQL runs in DuckDB over the same parquet tables. Each job is checked on the
smallest scale and on the table set with nulls, repeated rows and repeated
keys; the headline jobs are also checked at the next scale up.
"""

import os

import pytest
from cashcast.plans import changes, changes_sql, collections, collections_sql, evaluation, evaluation_sql, ledger, ledger_sql, reports, reports_sql, training, training_sql
from tests.oracle import compare, duck

CASES = [
    ("open_invoice_positions", ledger.open_invoice_positions, ledger_sql.OPEN_INVOICE_POSITIONS_SQL),
    ("build_ledger", ledger.build_ledger, ledger_sql.LEDGER_SQL),
    ("ledger_filter_report", ledger.ledger_filter_report, ledger_sql.LEDGER_FILTER_REPORT_SQL),
    ("validate_payments", ledger.validate_payments, ledger_sql.VALIDATE_PAYMENTS_SQL),
    ("validate_invoices", ledger.validate_invoices, ledger_sql.VALIDATE_INVOICES_SQL),
    ("orphan_payments", ledger.orphan_payments, ledger_sql.ORPHAN_PAYMENTS_SQL),
    ("validate_joined", ledger.validate_joined, ledger_sql.VALIDATE_JOINED_SQL),
    ("normalize_invoices", ledger.normalize_invoices, ledger_sql.NORMALIZE_INVOICES_SQL),
    ("invoice_payment_join", ledger.invoice_payment_join, ledger_sql.INVOICE_PAYMENT_JOIN_SQL),
    ("cumulative_paid", ledger.cumulative_paid, ledger_sql.CUMULATIVE_PAID_SQL),
    ("conversion_audit", ledger.conversion_audit, ledger_sql.CONVERSION_AUDIT_SQL),
    ("collected_dates", ledger.collected_dates, ledger_sql.COLLECTED_DATES_SQL),
    ("payment_state_as_of", ledger.payment_state_as_of, ledger_sql.PAYMENT_STATE_AS_OF_SQL),
    ("point_in_time_features", ledger.point_in_time_features, ledger_sql.POINT_IN_TIME_FEATURES_SQL),
    ("invoice_end_state", ledger.invoice_end_state, ledger_sql.INVOICE_END_STATE_SQL),
    ("forecast_dates", ledger.forecast_dates, ledger_sql.FORECAST_DATES_SQL),
    ("check_source", ledger.check_source, ledger_sql.CHECK_SOURCE_SQL),
    ("drop_incomplete_month", training.drop_incomplete_month, training_sql.DROP_INCOMPLETE_MONTH_SQL),
    ("invoice_outcomes", training.invoice_outcomes, training_sql.INVOICE_OUTCOMES_SQL),
    ("outcome_filter_report", training.outcome_filter_report, training_sql.OUTCOME_FILTER_REPORT_SQL),
    ("build_training_set", training.build_training_set, training_sql.BUILD_TRAINING_SET_SQL),
    ("company_share", training.company_share, training_sql.COMPANY_SHARE_SQL),
    ("company_weights", training.company_weights, training_sql.COMPANY_WEIGHTS_SQL),
    ("collection_labels", training.collection_labels, training_sql.COLLECTION_LABELS_SQL),
    ("time_folds", training.time_folds, training_sql.TIME_FOLDS_SQL),
    ("validate_features", training.validate_features, training_sql.VALIDATE_FEATURES_SQL),
    ("validate_training_set", training.validate_training_set, training_sql.VALIDATE_TRAINING_SET_SQL),
    ("write_training_splits", training.write_training_splits, training_sql.WRITE_TRAINING_SPLITS_SQL),
    ("training_filter_report", training.training_filter_report, training_sql.TRAINING_FILTER_REPORT_SQL),
    ("key_multiplicity", reports.key_multiplicity, reports_sql.KEY_MULTIPLICITY_SQL),
    ("unpaid_invoice_share", reports.unpaid_invoice_share, reports_sql.UNPAID_INVOICE_SHARE_SQL),
    ("terms_frequency", reports.terms_frequency, reports_sql.TERMS_FREQUENCY_SQL),
    ("months_to_clear_frequency", reports.months_to_clear_frequency, reports_sql.MONTHS_TO_CLEAR_FREQUENCY_SQL),
    ("distinct_per_company", reports.distinct_per_company, reports_sql.DISTINCT_PER_COMPANY_SQL),
    ("relationship_cardinality", reports.relationship_cardinality, reports_sql.RELATIONSHIP_CARDINALITY_SQL),
    ("monthly_volume", reports.monthly_volume, reports_sql.MONTHLY_VOLUME_SQL),
    ("currency_summary", reports.currency_summary, reports_sql.CURRENCY_SUMMARY_SQL),
    ("customer_averages", reports.customer_averages, reports_sql.CUSTOMER_AVERAGES_SQL),
    ("customer_risk", reports.customer_risk, reports_sql.CUSTOMER_RISK_SQL),
    ("collection_trend", reports.collection_trend, reports_sql.COLLECTION_TREND_SQL),
    ("collection_by_month_due", reports.collection_by_month_due, reports_sql.COLLECTION_BY_MONTH_DUE_SQL),
    ("cash_gap", reports.cash_gap, reports_sql.CASH_GAP_SQL),
    ("cash_gap_summary", reports.cash_gap_summary, reports_sql.CASH_GAP_SUMMARY_SQL),
    ("amount_histogram", reports.amount_histogram, reports_sql.AMOUNT_HISTOGRAM_SQL),
    ("rate_outliers", reports.rate_outliers, reports_sql.RATE_OUTLIERS_SQL),
    ("rate_spread", reports.rate_spread, reports_sql.RATE_SPREAD_SQL),
    ("status_date_audit", reports.status_date_audit, reports_sql.STATUS_DATE_AUDIT_SQL),
    ("column_mismatch_rates", reports.column_mismatch_rates, reports_sql.COLUMN_MISMATCH_RATES_SQL),
    ("payment_behaviour", reports.payment_behaviour, reports_sql.PAYMENT_BEHAVIOUR_SQL),
    ("cleared_vs_collected", reports.cleared_vs_collected, reports_sql.CLEARED_VS_COLLECTED_SQL),
    ("window_coverage", reports.window_coverage, reports_sql.WINDOW_COVERAGE_SQL),
    ("payment_arrival_lag", reports.payment_arrival_lag, reports_sql.PAYMENT_ARRIVAL_LAG_SQL),
    ("merge_invoice_changes", changes.merge_invoice_changes, changes_sql.MERGE_INVOICE_CHANGES_SQL),
    ("invoice_history", changes.invoice_history, changes_sql.INVOICE_HISTORY_SQL),
    ("collection_curve", collections.collection_curve, collections_sql.COLLECTION_CURVE_SQL),
    ("aging_roll_rates", collections.aging_roll_rates, collections_sql.AGING_ROLL_RATES_SQL),
    ("match_orphan_payments", collections.match_orphan_payments, collections_sql.MATCH_ORPHAN_PAYMENTS_SQL),
    ("benchmark_regression_metrics", evaluation.benchmark_regression_metrics, evaluation_sql.BENCHMARK_REGRESSION_METRICS_SQL),
    ("monthly_forecast_error", evaluation.monthly_forecast_error, evaluation_sql.MONTHLY_FORECAST_ERROR_SQL),
    ("due_date_benchmark", evaluation.due_date_benchmark, evaluation_sql.DUE_DATE_BENCHMARK_SQL),
    ("rate_to_month", evaluation.rate_to_month, evaluation_sql.RATE_TO_MONTH_SQL),
    ("select_best_run", evaluation.select_best_run, evaluation_sql.SELECT_BEST_RUN_SQL),
]

HEADLINE = {"open_invoice_positions", "build_ledger", "build_training_set", "merge_invoice_changes", "cash_gap"}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, name, job, sql):
    compare(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    compare(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in HEADLINE], ids=sorted(HEADLINE, key=[c[0] for c in CASES].index))
def test_mid_scale(spark, mid_dir, name, job, sql):
    compare(job(spark, mid_dir), duck(mid_dir), sql)
