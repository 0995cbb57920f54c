"""Reference SQL (DuckDB dialect) for the training-set jobs, used to test them."""

from cashcast.plans.ledger_sql import LEDGER_CTES, LEDGER_FILTER_REPORT_SQL, clip, draw, ledger_ctes, mdiff

TRAINING_PAYMENTS = "SELECT * FROM invoice_payments WHERE NOT coalesce(transaction_date >= DATE '2021-05-01', false)"

# Outcome candidates, outcome rules and the finished training table, as CTEs after the training ledger.
TRAINING_CTES = ledger_ctes(TRAINING_PAYMENTS) + f""",
per AS (
  SELECT invoice_id, any_value(company_id) AS company_id, any_value(customer_id) AS customer_id,
         any_value(currency) AS currency, any_value(status) AS status, any_value(invoice_date) AS invoice_date,
         any_value(due_date) AS due_date, any_value(cleared_date) AS cleared_date,
         any_value(invoice_month) AS invoice_month, any_value(months_allowed) AS months_allowed,
         any_value(final_date_open) AS final_date_open, any_value(amount_inv) AS amount_inv,
         any_value(root_exchange_rate_value_inv) AS root_exchange_rate_value_inv,
         min(CASE WHEN amount_pmt_pct_cum = 1 THEN transaction_date END) AS collected_date,
         arg_max(amount_pmt_pct_cum, transaction_date) AS final_cum
  FROM ledger GROUP BY invoice_id
),
drawn AS (
  SELECT *, coalesce({draw('42', 'invoice_id', 'invoice_date', 'collected_date')},
                     {draw('42', 'invoice_id', 'invoice_date', 'final_date_open')}) AS forecast_date
  FROM per
),
prior AS (
  SELECT l.invoice_id, l.amount_pmt_pct_cum FROM ledger l JOIN drawn d USING (invoice_id)
  WHERE d.forecast_date IS NOT NULL AND (l.transaction_date < d.forecast_date OR l.amount_pmt_pct_cum = 0)
  QUALIFY row_number() OVER (PARTITION BY l.invoice_id ORDER BY l.transaction_date DESC) = 1
),
cand AS (
  SELECT d.*, 1 - coalesce(d.final_cum, 0) AS final_remaining_inv_pct, p.amount_pmt_pct_cum,
         CASE WHEN d.forecast_date IS NULL THEN NULL ELSE 1 - coalesce(p.amount_pmt_pct_cum, 0) END AS remaining_inv_pct,
         {clip(mdiff('d.invoice_date', 'd.forecast_date') + ' + 1', 1, 13)} AS months_open,
         {clip(mdiff('d.forecast_date', 'd.due_date') + ' + 1', 1, 13)} AS month_due
  FROM drawn d LEFT JOIN prior p USING (invoice_id)
),
bounds AS (SELECT min(collected_date) AS lo, max(collected_date) AS hi FROM cand),
oflags AS (
  SELECT c.*,
    coalesce(collected_date < invoice_date, false) AS o1,
    coalesce(collected_date IS NOT NULL AND status <> 'CLEARED', false) AS o2,
    coalesce(cleared_date < collected_date, false) AS o3,
    coalesce(invoice_date < b.lo OR invoice_date > b.hi, false) AS o4,
    coalesce(currency = 'NZD', false) AS o5
  FROM cand c CROSS JOIN bounds b
),
outcomes AS (SELECT * EXCLUDE (o1, o2, o3, o4, o5) FROM oflags WHERE NOT (o1 OR o2 OR o3 OR o4 OR o5)),
shares AS (
  SELECT *, amount_inv * root_exchange_rate_value_inv AS converted_amount_inv,
         sum(amount_inv * root_exchange_rate_value_inv) OVER (PARTITION BY company_id) AS converted_amount_inv_company
  FROM outcomes
),
weighted AS (
  SELECT *, converted_amount_inv / converted_amount_inv_company AS inv_pct_of_company_total,
         converted_amount_inv / converted_amount_inv_company * (SELECT count(*) FROM outcomes)
           / (SELECT count(DISTINCT company_id) FROM outcomes) AS inv_company_weight
  FROM shares
),
labelled AS (
  SELECT *, CASE WHEN forecast_date IS NULL THEN NULL
                 ELSE {mdiff('forecast_date', 'coalesce(collected_date, final_date_open)')} + 1 END AS month_collected
  FROM weighted
),
ranked AS (
  SELECT *,
    CASE WHEN forecast_date IS NULL THEN NULL ELSE
      CAST(round_even(((rank() OVER (ORDER BY forecast_date) - 1)
        + (count(*) OVER (PARTITION BY forecast_date) + 1) / 2.0)
        / count(forecast_date) OVER () * 6, 0) AS INTEGER) END AS forecast_date_fold
  FROM labelled
),
training AS (
  SELECT *, 1.0 / month_due AS due_per_month,
    CASE WHEN month_collected = 0 THEN NULL
         ELSE (remaining_inv_pct - final_remaining_inv_pct) / month_collected END AS collected_per_month,
    CASE WHEN forecast_date_fold <= 3 THEN 'train' WHEN forecast_date_fold <= 4 THEN 'test'
         WHEN forecast_date_fold IS NOT NULL THEN 'validation' END AS split
  FROM ranked
)
"""

TRAINING_SELECT = """invoice_id, company_id, customer_id, currency, status, invoice_date, due_date, cleared_date,
  collected_date, final_date_open, forecast_date, amount_inv, root_exchange_rate_value_inv, converted_amount_inv,
  months_allowed, months_open, month_due, due_per_month, amount_pmt_pct_cum, remaining_inv_pct,
  final_remaining_inv_pct, inv_pct_of_company_total, inv_company_weight, month_collected, collected_per_month,
  forecast_date_fold, split"""

BUILD_TRAINING_SET_SQL = TRAINING_CTES + f"SELECT {TRAINING_SELECT} FROM training"

INVOICE_OUTCOMES_SQL = TRAINING_CTES + """
SELECT invoice_id, company_id, customer_id, currency, status, invoice_date, due_date, cleared_date, invoice_month,
       months_allowed, final_date_open, collected_date, forecast_date, amount_inv, root_exchange_rate_value_inv,
       final_remaining_inv_pct
FROM outcomes"""

DROP_INCOMPLETE_MONTH_SQL = """
SELECT payment_id, amount, root_exchange_rate_value, transaction_date, invoice_id, company_id, converted_amount,
       payment_seq, received_at
FROM invoice_payments
WHERE NOT coalesce(transaction_date >= DATE '2021-05-01', false)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1"""

OUTCOME_STEPS = """
ocounts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE o1) AS m1, count(*) FILTER (WHERE o2) AS m2, count(*) FILTER (WHERE o3) AS m3,
    count(*) FILTER (WHERE o4) AS m4, count(*) FILTER (WHERE o5) AS m5,
    count(*) FILTER (WHERE o1) AS x1,
    count(*) FILTER (WHERE o2 AND NOT o1) AS x2,
    count(*) FILTER (WHERE o3 AND NOT (o1 OR o2)) AS x3,
    count(*) FILTER (WHERE o4 AND NOT (o1 OR o2 OR o3)) AS x4,
    count(*) FILTER (WHERE o5 AND NOT (o1 OR o2 OR o3 OR o4)) AS x5
  FROM oflags
),
osteps AS (
  SELECT 1 AS step_num, 'Collected < opened' AS rule, m1 AS matched, n AS applied, x1 AS removed, n AS total FROM ocounts
  UNION ALL SELECT 2, 'Collected, not cleared', m2, n - x1, x2, n FROM ocounts
  UNION ALL SELECT 3, 'Cleared < collected', m3, n - x1 - x2, x3, n FROM ocounts
  UNION ALL SELECT 4, 'Opened outside of collections date range: could be missing payments', m4, n - x1 - x2 - x3, x4, n FROM ocounts
  UNION ALL SELECT 5, 'NZD currency: not enough rows', m5, n - x1 - x2 - x3 - x4, x5, n FROM ocounts
)"""

OUTCOME_FILTER_REPORT_SQL = TRAINING_CTES + "," + OUTCOME_STEPS + """
SELECT 'Filtering' AS step_type, 'preprocessed invoices' AS dataset, step_num, rule,
       CASE WHEN total = 0 THEN NULL ELSE matched / total END AS pct_of_unfiltered,
       applied AS rows_applied_to,
       CASE WHEN applied = 0 THEN NULL ELSE removed / applied END AS pct_filtered_at_step
FROM osteps"""

COMPANY_SHARE_SQL = TRAINING_CTES + """
SELECT invoice_id, company_id, converted_amount_inv, converted_amount_inv_company, inv_pct_of_company_total
FROM weighted"""

COMPANY_WEIGHTS_SQL = TRAINING_CTES + """
SELECT invoice_id, company_id, inv_pct_of_company_total, inv_company_weight FROM weighted"""

COLLECTION_LABELS_SQL = TRAINING_CTES + """
SELECT invoice_id, forecast_date, month_collected, collected_per_month FROM training"""

TIME_FOLDS_SQL = TRAINING_CTES + """
SELECT invoice_id, forecast_date, forecast_date_fold, split FROM training"""

VALIDATE_TRAINING_SET_SQL = TRAINING_CTES + """
SELECT 'duplicate_invoice' AS "check", count(*) - count(DISTINCT invoice_id) AS violations FROM training
UNION ALL SELECT 'company_share_sum_off',
  (SELECT count(*) FROM (SELECT company_id, sum(inv_pct_of_company_total) s FROM training GROUP BY company_id)
   WHERE abs(s - 1) > 1e-9)
UNION ALL SELECT 'missing_label', count(*) FILTER (WHERE forecast_date IS NOT NULL AND collected_per_month IS NULL)
  FROM training
UNION ALL SELECT 'open_with_collected_date', count(*) FILTER (WHERE status = 'OPEN' AND collected_date IS NOT NULL)
  FROM training"""

VALIDATE_FEATURES_SQL = TRAINING_CTES + """
SELECT 'missing_forecast_date' AS "check", count(*) FILTER (WHERE forecast_date IS NULL) AS violations FROM outcomes
UNION ALL SELECT 'forecast_before_invoice_month', count(*) FILTER (WHERE forecast_date < invoice_month) FROM outcomes
UNION ALL SELECT 'duplicate_invoice', count(*) - count(DISTINCT invoice_id) FROM training
UNION ALL SELECT 'invoices_lost',
  (SELECT count(*) FROM outcomes o WHERE NOT EXISTS (SELECT 1 FROM training t WHERE t.invoice_id = o.invoice_id))"""

WRITE_TRAINING_SPLITS_SQL = TRAINING_CTES + """
SELECT invoice_id, split, forecast_date, forecast_date_fold, months_open, month_due, due_per_month, remaining_inv_pct,
       inv_company_weight, collected_per_month, month_collected
FROM training WHERE split IN ('train', 'test')"""

# The ledger filter report's own steps, on the ledger built from the training payments.
_LEDGER_REPORT_STEPS = LEDGER_FILTER_REPORT_SQL[len(LEDGER_CTES):]

TRAINING_FILTER_REPORT_SQL = f"""
WITH month_report AS (
  SELECT 1 AS position, 'Filtering' AS step_type, 'payments' AS dataset, 1 AS step_num, 'Incomplete month (2021-05)' AS rule,
         count(*) FILTER (WHERE transaction_date >= DATE '2021-05-01') / count(*) AS pct_of_unfiltered,
         count(*) AS rows_applied_to,
         count(*) FILTER (WHERE transaction_date >= DATE '2021-05-01') / count(*) AS pct_filtered_at_step
  FROM (SELECT * FROM invoice_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
),
ledger_report AS ({ledger_ctes(TRAINING_PAYMENTS)}{_LEDGER_REPORT_STEPS}),
outcome_report AS ({OUTCOME_FILTER_REPORT_SQL})
SELECT * FROM month_report
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY CASE dataset WHEN 'payments' THEN 0 ELSE 1 END, step_num), * FROM ledger_report
UNION ALL
SELECT 1 + (SELECT count(*) FROM ledger_report) + step_num, * FROM outcome_report"""
