"""Reference SQL (DuckDB dialect) for the report jobs, used to test them."""

from cashcast.plans.ledger_sql import LEDGER_CTES, mdiff
from cashcast.plans.training_sql import TRAINING_CTES

DISTINCT_INVOICES = "(SELECT DISTINCT * FROM invoices)"
DISTINCT_PAYMENTS = (
    "(SELECT * FROM invoice_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)"
)

KEY_MULTIPLICITY_SQL = """
WITH a AS (SELECT id AS k, count(*) AS c FROM invoices WHERE id IS NOT NULL GROUP BY id),
b AS (SELECT invoice_id AS k, count(*) AS c FROM invoice_payments WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
SELECT 'rows_per_invoice_id' AS relation, c AS per_key, count(*) AS keys, count(*) / sum(count(*)) OVER () AS share
FROM a GROUP BY c
UNION ALL
SELECT 'payments_per_invoice', c, count(*), count(*) / sum(count(*)) OVER () FROM b GROUP BY c"""

UNPAID_INVOICE_SHARE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM invoices),
u AS (SELECT count(*) AS unpaid FROM ids WHERE id NOT IN (SELECT invoice_id FROM invoice_payments WHERE invoice_id IS NOT NULL))
SELECT (SELECT count(*) FROM ids) AS invoices, unpaid, unpaid / (SELECT count(*) FROM ids) AS unpaid_share FROM u"""

TERMS_FREQUENCY_SQL = f"""
SELECT CAST(due_date - invoice_date AS INTEGER) AS terms_days, count(*) AS invoices,
       count(*) / sum(count(*)) OVER () AS share
FROM {DISTINCT_INVOICES} WHERE due_date IS NOT NULL GROUP BY 1"""

MONTHS_TO_CLEAR_FREQUENCY_SQL = f"""
WITH v AS (SELECT {mdiff('invoice_date', 'cleared_date')} AS m FROM {DISTINCT_INVOICES} WHERE cleared_date IS NOT NULL),
c AS (SELECT m AS months_to_clear, count(*) AS invoices, count(*) / (SELECT count(*) FROM v) AS share
      FROM v WHERE m IS NOT NULL GROUP BY m)
SELECT CAST(row_number() OVER (ORDER BY invoices DESC, months_to_clear) AS INTEGER) AS place, months_to_clear,
       invoices, share
FROM c ORDER BY invoices DESC, months_to_clear LIMIT 20"""

DISTINCT_PER_COMPANY_SQL = f"""
SELECT company_id, count(DISTINCT id) AS invoices, count(DISTINCT customer_id) AS customers,
       count(DISTINCT currency) AS currencies, count(DISTINCT account_id) AS accounts
FROM {DISTINCT_INVOICES} GROUP BY company_id"""

RELATIONSHIP_CARDINALITY_SQL = f"""
WITH inv AS {DISTINCT_INVOICES},
a AS (SELECT customer_id, count(DISTINCT company_id) AS n FROM inv WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT customer_id, count(DISTINCT currency) AS n FROM inv WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT account_id, count(DISTINCT company_id) AS n FROM inv WHERE account_id IS NOT NULL GROUP BY 1)
SELECT 'companies_per_customer' AS relationship, n, count(*) AS keys FROM a GROUP BY n
UNION ALL SELECT 'currencies_per_customer', n, count(*) FROM b GROUP BY n
UNION ALL SELECT 'companies_per_account', n, count(*) FROM c GROUP BY n"""

MONTHLY_VOLUME_SQL = f"""
WITH inv AS {DISTINCT_INVOICES},
o AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(DISTINCT id) AS n FROM inv
      WHERE invoice_date IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, count(DISTINCT id) AS n FROM inv
      WHERE due_date IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT invoice_id) AS n
      FROM invoice_payments WHERE transaction_date IS NOT NULL GROUP BY 1),
m AS (SELECT month FROM o UNION SELECT month FROM d UNION SELECT month FROM p)
SELECT m.month, coalesce(o.n, 0) AS invoices_opened, coalesce(d.n, 0) AS invoices_due, coalesce(p.n, 0) AS invoices_paid
FROM m LEFT JOIN o USING (month) LEFT JOIN d USING (month) LEFT JOIN p USING (month)"""

FORECAST_ROWS = "(SELECT * FROM training WHERE forecast_date IS NOT NULL)"

CURRENCY_SUMMARY_SQL = TRAINING_CTES + f"""
SELECT currency, count(*) AS invoices, avg(collected_per_month) AS mean_collected_per_month,
       stddev_samp(collected_per_month) AS std_collected_per_month,
       avg(CASE WHEN collected_date IS NULL THEN 1.0 ELSE 0.0 END) AS uncollected_share
FROM {FORECAST_ROWS} GROUP BY currency"""

CUSTOMER_AVERAGES_SQL = TRAINING_CTES + f"""
SELECT customer_id, count(*) AS invoices, avg(amount_inv) AS mean_amount_inv,
       avg(months_allowed) AS mean_months_allowed, avg(months_open) AS mean_months_open,
       avg(month_due) AS mean_month_due, avg(due_per_month) AS mean_due_per_month,
       avg(remaining_inv_pct) AS mean_remaining_inv_pct, avg(collected_per_month) AS mean_collected_per_month,
       avg(inv_pct_of_company_total) AS mean_inv_pct_of_company_total,
       avg(CASE WHEN collected_date IS NULL THEN 1.0 ELSE 0.0 END) AS uncollected_share
FROM {FORECAST_ROWS} GROUP BY customer_id"""

CUSTOMER_RISK_SQL = TRAINING_CTES + f"""
SELECT customer_id, count(*) AS invoices, avg(CASE WHEN collected_date IS NULL THEN 1.0 ELSE 0.0 END) AS uncollected_share
FROM {FORECAST_ROWS} GROUP BY customer_id HAVING count(*) >= 30"""

COLLECTION_TREND_SQL = TRAINING_CTES + f"""
SELECT CAST(date_trunc('month', due_date) AS DATE) AS due_month, count(*) AS invoices,
       avg(collected_per_month) AS mean_collected_per_month, avg(due_per_month) AS mean_due_per_month,
       avg(CASE WHEN collected_date IS NULL THEN 1.0 ELSE 0.0 END) AS uncollected_share
FROM {FORECAST_ROWS} GROUP BY 1"""

COLLECTION_BY_MONTH_DUE_SQL = TRAINING_CTES + f"""
SELECT month_due, count(*) AS invoices, avg(collected_per_month) AS mean_collected_per_month,
       avg(CASE WHEN collected_date IS NULL THEN 1.0 ELSE 0.0 END) AS uncollected_share
FROM {FORECAST_ROWS} GROUP BY 1"""

CASH_GAP_CTES = LEDGER_CTES + f""",
due AS (SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, sum(amount * root_exchange_rate_value) AS d
        FROM inv_kept GROUP BY 1),
paid AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, sum(converted_amount) AS p
         FROM pay WHERE transaction_date IS NOT NULL GROUP BY 1),
win AS (SELECT CAST(date_trunc('month', min(transaction_date)) AS DATE) AS first_month,
               CAST(date_trunc('month', max(transaction_date)) - INTERVAL 1 MONTH AS DATE) AS last_complete_month
        FROM pay WHERE transaction_date IS NOT NULL),
gap AS (
  SELECT due.month, d AS amount_due_usd, p AS amount_paid_usd, d - p AS unpaid,
         1 - CASE WHEN d = 0 THEN NULL ELSE p / d END AS pct_unpaid
  FROM due JOIN paid USING (month) CROSS JOIN win
  WHERE due.month >= win.first_month AND due.month < win.last_complete_month
)"""

CASH_GAP_SQL = CASH_GAP_CTES + " SELECT * FROM gap"

CASH_GAP_SUMMARY_SQL = CASH_GAP_CTES + """
SELECT count(*) AS months, avg(pct_unpaid) AS mean_pct_unpaid, avg(abs(pct_unpaid)) AS mean_abs_pct_unpaid,
       avg(unpaid) AS mean_unpaid, avg(abs(unpaid)) AS mean_abs_unpaid FROM gap"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT amount_inv AS x FROM {DISTINCT_INVOICES} WHERE amount_inv IS NOT NULL AND NOT isnan(amount_inv)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS width FROM v),
c AS (SELECT CASE WHEN width = 0 THEN 1 ELSE least(CAST(floor((x - lo) / width) AS BIGINT) + 1, 50) END AS bin,
             count(*) AS n
      FROM v CROSS JOIN b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper,
       coalesce(c.n, 0) AS invoices
FROM range(1, 51) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin"""

RATE_OUTLIERS_SQL = f"""
WITH r AS (SELECT root_exchange_rate_value AS x FROM {DISTINCT_INVOICES}
           WHERE currency = 'USD' AND root_exchange_rate_value IS NOT NULL)
SELECT 'USD' AS currency, count(*) AS invoices, quantile_cont(x, 0.0001) AS q_low, quantile_cont(x, 0.9999) AS q_high,
       count(*) FILTER (WHERE x < 0.7) AS below, count(*) FILTER (WHERE x > 1.3) AS above
FROM r"""

RATE_SPREAD_SQL = f"""
SELECT currency, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS invoices,
       min(root_exchange_rate_value) AS min_rate, max(root_exchange_rate_value) AS max_rate,
       CASE WHEN min(root_exchange_rate_value) > 0 THEN max(root_exchange_rate_value) / min(root_exchange_rate_value) END
         AS spread
FROM {DISTINCT_INVOICES} WHERE root_exchange_rate_value IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2"""

STATUS_DATE_AUDIT_SQL = f"""
SELECT status, cleared_date, count(*) AS invoices, min(invoice_date) AS min_invoice_date,
       max(invoice_date) AS max_invoice_date
FROM {DISTINCT_INVOICES} WHERE (cleared_date IS NULL) <> coalesce(status = 'OPEN', false) GROUP BY 1, 2"""

COLUMN_MISMATCH_RATES_SQL = f"""
WITH j AS (SELECT i.company_id AS ci, p.company_id AS cp FROM {DISTINCT_INVOICES} i
           LEFT JOIN {DISTINCT_PAYMENTS} p ON p.invoice_id = i.id)
SELECT 'company_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE cp IS NOT NULL AND cp IS DISTINCT FROM ci) AS mismatched,
       count(*) FILTER (WHERE cp IS NOT NULL AND cp IS DISTINCT FROM ci) / count(*) AS share
FROM j"""

PAYMENT_BEHAVIOUR_SQL = LEDGER_CTES + """
SELECT count(*) AS rows, count(payment_id) AS paid_rows,
  avg(CASE WHEN coalesce(converted_amount_pmt > converted_amount_inv, false) THEN 1.0 ELSE 0.0 END) AS over_invoice_usd_share,
  avg(CASE WHEN coalesce(amount_pmt_pct <= 0.0001, false) THEN 1.0 ELSE 0.0 END) AS negligible_share,
  avg(CASE WHEN coalesce(amount_pmt_pct_cum > 1, false) THEN 1.0 ELSE 0.0 END) AS overpaid_share,
  avg(CASE WHEN payment_id IS NULL THEN NULL WHEN coalesce(amount_pmt_pct < 1, false) THEN 1.0 ELSE 0.0 END) AS partial_share,
  avg(CASE WHEN payment_id IS NOT NULL THEN amount_pmt_pct END) AS mean_pct,
  min(CASE WHEN payment_id IS NOT NULL THEN amount_pmt_pct END) AS min_pct,
  (SELECT avg(CASE WHEN date_trunc('month', transaction_date) < invoice_month THEN 1.0 ELSE 0.0 END)
   FROM ledger WHERE amount_pmt_pct_cum = 1) AS collected_before_open_share
FROM cum"""

CLEARED_VS_COLLECTED_SQL = LEDGER_CTES + f""",
ends AS (SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY transaction_date DESC) = 1),
e2 AS (SELECT *, amount_pmt_pct_cum = 1 AS collected, {mdiff('invoice_date', 'cleared_date')} AS mtc FROM ends)
SELECT collected, count(*) AS invoices, avg(CASE WHEN status = 'CLEARED' THEN 1.0 ELSE 0.0 END) AS cleared_share,
       avg(mtc) AS mean_months_to_clear,
       avg(CASE WHEN months_allowed + 1 <> 0 THEN mtc / (months_allowed + 1) END) AS mean_periods_to_clear,
       avg(amount_pmt_pct_cum) AS mean_paid_share,
       avg(CASE WHEN status = 'CLEARED' THEN amount_pmt_pct_cum END) AS mean_paid_share_cleared
FROM e2 GROUP BY collected"""

WINDOW_COVERAGE_SQL = f"""
WITH w AS (SELECT CAST(date_trunc('month', min(transaction_date)) AS DATE) AS first_month,
                  CAST(date_trunc('month', max(transaction_date)) - INTERVAL 1 MONTH AS DATE) AS last_complete_month
           FROM invoice_payments WHERE transaction_date IS NOT NULL),
inv AS {DISTINCT_INVOICES}
SELECT first_month, last_complete_month, count(*) AS invoices,
  avg(CASE WHEN due_date IS NULL THEN NULL WHEN date_trunc('month', due_date) > last_complete_month THEN 1.0 ELSE 0.0 END)
    AS due_after_data_share,
  count(*) FILTER (WHERE due_date < DATE '2011-10-01') AS due_before_cutoff,
  count(*) FILTER (WHERE date_trunc('month', invoice_date) > date_trunc('month', due_date)) AS opened_after_due,
  count(*) FILTER (WHERE date_trunc('month', invoice_date) < first_month) AS opened_before_payments
FROM inv CROSS JOIN w GROUP BY first_month, last_complete_month"""

PAYMENT_ARRIVAL_LAG_SQL = f"""
SELECT CAST(CAST(received_at AS DATE) - transaction_date AS INTEGER) AS lag_days, count(*) AS payments,
       count(*) / sum(count(*)) OVER () AS share
FROM {DISTINCT_PAYMENTS} GROUP BY 1"""
