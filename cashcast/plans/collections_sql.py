"""Reference SQL (DuckDB dialect) for the collections jobs, used to test them."""

from cashcast.plans.ledger_sql import LEDGER_CTES
from cashcast.plans.training_sql import TRAINING_CTES

COLLECTION_CURVE_SQL = TRAINING_CTES + """,
observed AS (
  SELECT company_id, date_diff('day', invoice_date, coalesce(collected_date, final_date_open)) AS days,
         collected_date IS NOT NULL AS was_collected
  FROM outcomes
),
steps AS (
  SELECT a.company_id, a.days, a.collected,
         (SELECT count(*) FROM observed o WHERE o.company_id = a.company_id AND o.days >= a.days) AS at_risk
  FROM (SELECT company_id, days, count(*) AS collected FROM observed WHERE was_collected AND days >= 0 GROUP BY ALL) a
)
SELECT company_id, CAST(days AS INTEGER) AS days, at_risk, collected,
       (SELECT product(1 - b.collected / b.at_risk) FROM steps b WHERE b.company_id = a.company_id AND b.days <= a.days) AS uncollected_share
FROM steps a"""

_INVOICES = """,
ends AS (
  SELECT invoice_id, any_value(company_id) AS company_id, any_value(customer_id) AS customer_id,
         any_value(invoice_date) AS invoice_date, any_value(due_date) AS due_date, any_value(final_date_open) AS final_date_open,
         any_value(amount_inv) AS amount_inv, any_value(amount_inv * root_exchange_rate_value_inv) AS usd,
         arg_max(amount_pmt_pct_cum, transaction_date) AS paid
  FROM ledger GROUP BY invoice_id
)"""


def _band(at: str) -> str:
    days = f"date_diff('day', due_date, {at})"
    return (
        f"CASE WHEN {days} <= 0 THEN 'not_due' WHEN {days} <= 30 THEN 'overdue_1_30' WHEN {days} <= 60 THEN 'overdue_31_60' "
        f"WHEN {days} <= 90 THEN 'overdue_61_90' WHEN {days} > 90 THEN 'overdue_over_90' END"
    )


AGING_ROLL_RATES_SQL = LEDGER_CTES + _INVOICES + f""",
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(transaction_date)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(transaction_date)) - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS m
  FROM ledger
),
paid AS (
  SELECT e.invoice_id, m, CAST(m + INTERVAL 1 MONTH AS DATE) AS n, e.company_id, e.due_date, e.final_date_open, e.usd,
         coalesce(max(l.amount_pmt_pct_cum) FILTER (WHERE l.transaction_date < m), 0) AS paid_m,
         coalesce(max(l.amount_pmt_pct_cum) FILTER (WHERE l.transaction_date < m + INTERVAL 1 MONTH), 0) AS paid_n
  FROM ends e JOIN months ON e.invoice_date < m AND e.final_date_open >= m JOIN ledger l USING (invoice_id)
  GROUP BY ALL
),
moves AS (
  SELECT company_id, m, {_band('m')} AS from_band, 'collected' AS to_band, (paid_n - paid_m) * usd AS usd FROM paid
  UNION ALL
  SELECT company_id, m, {_band('m')}, CASE WHEN final_date_open < n THEN 'closed' ELSE {_band('n')} END, (1 - paid_n) * usd FROM paid
)
SELECT company_id, m AS as_of_month, from_band, to_band, sum(usd) AS usd,
       sum(usd) / sum(sum(usd)) OVER (PARTITION BY company_id, m, from_band) AS share
FROM moves WHERE usd > 0 GROUP BY company_id, m, from_band, to_band"""

MATCH_ORPHAN_PAYMENTS_SQL = LEDGER_CTES + _INVOICES + """,
orphans AS (
  SELECT * FROM (SELECT * FROM invoice_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1) p
  WHERE invoice_id IS NOT NULL AND transaction_date IS NOT NULL AND root_exchange_rate_value > 0 AND amount > 0
    AND converted_amount IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = p.invoice_id)
),
candidates AS (
  SELECT o.payment_id, e.invoice_id, e.customer_id, abs(date_diff('day', e.due_date, o.transaction_date)) AS apart
  FROM orphans o JOIN ends e ON e.company_id = o.company_id AND e.invoice_date <= o.transaction_date
  WHERE e.paid < 1 AND round_even(e.paid + o.amount / e.amount_inv, 4) = 1
),
chosen AS (
  SELECT *, count(*) OVER (PARTITION BY payment_id) AS n FROM candidates
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY apart NULLS LAST, invoice_id) = 1
)
SELECT o.payment_id, o.invoice_id AS given_invoice_id, o.company_id, o.transaction_date, o.amount, coalesce(c.n, 0) AS candidates,
       c.invoice_id AS matched_invoice_id, c.customer_id AS matched_customer_id
FROM orphans o LEFT JOIN chosen c USING (payment_id)"""
