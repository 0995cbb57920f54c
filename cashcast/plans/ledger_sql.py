"""Reference SQL (DuckDB dialect) for the ledger jobs, used to test them.

Each constant is a complete query over views named like the stored tables
(``invoices``, ``invoice_payments``). The SQL states the same definitions
by a different route than the Spark plans (anti-joins instead of windows
for the joined-payment quarantine, explicit CASE clamps), so agreement is
a real check.
"""


def mdiff(a: str, b: str) -> str:
    """Calendar months from ``a`` to ``b`` as SQL text."""
    return f"CAST((year({b}) - year({a})) * 12 + month({b}) - month({a}) AS INTEGER)"


def clip(x: str, lo: int, hi: int) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) < {lo} THEN {lo} WHEN ({x}) > {hi} THEN {hi} ELSE ({x}) END"


ORDER = "PARTITION BY invoice_id ORDER BY transaction_date, payment_seq, payment_id"



def ledger_ctes(payments: str = "SELECT * FROM invoice_payments") -> str:
    """Deduplicated, checked, rule-filtered inputs, the joined rows and the ledger, as CTEs.

    ``payments`` is the query giving the payment rows the ledger is built on.
    """
    return f"""
WITH pay_src AS ({payments}),
inv AS (SELECT DISTINCT * FROM invoices),
pay AS (SELECT * FROM pay_src QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
inv_valid AS (
  SELECT id AS invoice_id, due_date, invoice_date, status, amount_inv AS amount, currency, company_id, customer_id,
         CASE WHEN status = 'OPEN' THEN NULL ELSE cleared_date END AS cleared_date,
         root_exchange_rate_value,
         CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
         {mdiff('invoice_date', 'due_date')} AS months_allowed
  FROM inv
  WHERE id IS NOT NULL AND invoice_date IS NOT NULL AND status IS NOT NULL AND amount_inv IS NOT NULL
    AND root_exchange_rate_value IS NOT NULL AND currency IS NOT NULL AND company_id IS NOT NULL
    AND customer_id IS NOT NULL AND root_exchange_rate_value > 0 AND amount_inv > 0
),
pay_valid AS (
  SELECT * FROM pay
  WHERE invoice_id IS NOT NULL AND transaction_date IS NOT NULL AND root_exchange_rate_value IS NOT NULL
    AND root_exchange_rate_value > 0 AND NOT coalesce(amount <= 0, false)
    AND (amount IS NULL) = (converted_amount IS NULL)
    AND invoice_id IN (SELECT id FROM invoices WHERE id IS NOT NULL)
),
inv_flags AS (
  SELECT *,
    coalesce(due_date IS NULL, false) AS r1,
    coalesce(due_date < invoice_date, false) AS r2,
    coalesce(months_allowed > 3, false) AS r3,
    coalesce(due_date < DATE '2011-10-01', false) AS r4,
    coalesce(currency = 'USD' AND NOT (root_exchange_rate_value BETWEEN 0.7 AND 1.3), false) AS r5,
    coalesce(cleared_date < invoice_date, false) AS r6,
    coalesce({mdiff('invoice_date', 'cleared_date')} > 12, false) AS r7
  FROM inv_valid
),
inv_kept AS (SELECT * EXCLUDE (r1, r2, r3, r4, r5, r6, r7) FROM inv_flags
             WHERE NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6 OR r7)),
pay_kept AS (SELECT * FROM pay_valid WHERE amount IS NOT NULL),
pay_final AS (
  SELECT p.* FROM pay_kept p
  WHERE NOT EXISTS (SELECT 1 FROM inv_kept i WHERE i.invoice_id = p.invoice_id
                    AND (p.amount > i.amount OR p.company_id <> i.company_id))
),
joined0 AS (
  SELECT i.invoice_id, i.company_id, i.customer_id, i.currency, i.status, i.invoice_date, i.due_date,
         i.cleared_date, i.invoice_month, i.months_allowed, i.amount AS amount_inv,
         i.root_exchange_rate_value AS root_exchange_rate_value_inv,
         i.amount * i.root_exchange_rate_value AS converted_amount_inv,
         p.payment_id, p.payment_seq, p.transaction_date AS pay_date, p.amount AS amount_pmt,
         p.root_exchange_rate_value AS root_exchange_rate_value_pmt, p.converted_amount AS converted_amount_pmt
  FROM inv_kept i LEFT JOIN pay_final p ON p.invoice_id = i.invoice_id
),
horizon AS (SELECT max(pay_date) AS h FROM joined0),
joined AS (
  SELECT j.* EXCLUDE (pay_date), coalesce(j.pay_date, horizon.h) AS transaction_date,
         CASE WHEN j.cleared_date IS NULL OR j.cleared_date > horizon.h THEN horizon.h ELSE j.cleared_date END
           AS final_date_open
  FROM joined0 j CROSS JOIN horizon
),
cum AS (
  SELECT *, amount_pmt / amount_inv AS amount_pmt_pct,
    coalesce(round_even(sum(amount_pmt / amount_inv) OVER ({ORDER}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 4), 0.0) AS amount_pmt_pct_cum
  FROM joined
),
w2 AS (SELECT * FROM cum WHERE amount_pmt_pct_cum <= 1),
w3 AS (SELECT * FROM w2
       QUALIFY coalesce(lead(transaction_date) OVER ({ORDER}) <> transaction_date, true)),
ledger AS (SELECT * FROM w3
       QUALIFY coalesce(lag(amount_pmt_pct_cum) OVER ({ORDER}) <> amount_pmt_pct_cum, true))
"""


LEDGER_CTES = ledger_ctes()

LEDGER_SELECT = """invoice_id, company_id, customer_id, currency, status, invoice_date, due_date, cleared_date,
  invoice_month, months_allowed, transaction_date, final_date_open, payment_id, amount_inv, amount_pmt,
  root_exchange_rate_value_inv, root_exchange_rate_value_pmt, converted_amount_inv, converted_amount_pmt,
  amount_pmt_pct, amount_pmt_pct_cum"""

LEDGER_SQL = LEDGER_CTES + f"SELECT {LEDGER_SELECT} FROM ledger"

INVOICE_PAYMENT_JOIN_SQL = LEDGER_CTES + """
SELECT invoice_id, payment_id, payment_seq, company_id, status, invoice_date, cleared_date, transaction_date,
       final_date_open, amount_inv, amount_pmt, root_exchange_rate_value_inv, root_exchange_rate_value_pmt,
       converted_amount_inv, converted_amount_pmt
FROM joined"""

CUMULATIVE_PAID_SQL = LEDGER_CTES + """
SELECT invoice_id, payment_id, transaction_date, payment_seq, amount_pmt_pct, amount_pmt_pct_cum FROM cum"""

LEDGER_FILTER_REPORT_SQL = LEDGER_CTES + """,
pr AS (SELECT count(*) AS n, count(*) FILTER (WHERE amount IS NULL) AS m FROM pay_valid),
ir AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE r1) AS m1, count(*) FILTER (WHERE r2) AS m2, count(*) FILTER (WHERE r3) AS m3,
    count(*) FILTER (WHERE r4) AS m4, count(*) FILTER (WHERE r5) AS m5, count(*) FILTER (WHERE r6) AS m6,
    count(*) FILTER (WHERE r7) AS m7,
    count(*) FILTER (WHERE r1) AS x1,
    count(*) FILTER (WHERE r2 AND NOT r1) AS x2,
    count(*) FILTER (WHERE r3 AND NOT (r1 OR r2)) AS x3,
    count(*) FILTER (WHERE r4 AND NOT (r1 OR r2 OR r3)) AS x4,
    count(*) FILTER (WHERE r5 AND NOT (r1 OR r2 OR r3 OR r4)) AS x5,
    count(*) FILTER (WHERE r6 AND NOT (r1 OR r2 OR r3 OR r4 OR r5)) AS x6,
    count(*) FILTER (WHERE r7 AND NOT (r1 OR r2 OR r3 OR r4 OR r5 OR r6)) AS x7
  FROM inv_flags
),
steps AS (
  SELECT 'payments' AS dataset, 1 AS step_num, 'Missing Amount' AS rule, m AS matched, n AS applied, m AS removed, n AS total FROM pr
  UNION ALL SELECT 'invoices', 1, 'Missing due date', m1, n, x1, n FROM ir
  UNION ALL SELECT 'invoices', 2, 'Due before opened', m2, n - x1, x2, n FROM ir
  UNION ALL SELECT 'invoices', 3, 'Due over 3 months after opened', m3, n - x1 - x2, x3, n FROM ir
  UNION ALL SELECT 'invoices', 4, 'Due before 2011-10', m4, n - x1 - x2 - x3, x4, n FROM ir
  UNION ALL SELECT 'invoices', 5, 'USD exchange rate out of range [0.7,1.3]', m5, n - x1 - x2 - x3 - x4, x5, n FROM ir
  UNION ALL SELECT 'invoices', 6, 'Cleared < opened', m6, n - x1 - x2 - x3 - x4 - x5, x6, n FROM ir
  UNION ALL SELECT 'invoices', 7, 'Cleared 13+ months after opened', m7, n - x1 - x2 - x3 - x4 - x5 - x6, x7, n FROM ir
)
SELECT 'Pre-processing' AS step_type, dataset, step_num, rule,
       CASE WHEN total = 0 THEN NULL ELSE matched / total END AS pct_of_unfiltered,
       applied AS rows_applied_to,
       CASE WHEN applied = 0 THEN NULL ELSE removed / applied END AS pct_filtered_at_step
FROM steps"""

VALIDATE_PAYMENTS_SQL = """
WITH pay AS (SELECT * FROM invoice_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
SELECT 'missing_invoice_id' AS "check", count(*) FILTER (WHERE invoice_id IS NULL) AS violations FROM pay
UNION ALL SELECT 'missing_transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM pay
UNION ALL SELECT 'missing_exchange_rate', count(*) FILTER (WHERE root_exchange_rate_value IS NULL) FROM pay
UNION ALL SELECT 'exchange_rate_not_positive', count(*) FILTER (WHERE root_exchange_rate_value <= 0) FROM pay
UNION ALL SELECT 'amount_not_positive', count(*) FILTER (WHERE amount <= 0) FROM pay
UNION ALL SELECT 'converted_amount_inconsistent',
  count(*) FILTER (WHERE (amount IS NULL) <> (converted_amount IS NULL)) FROM pay"""

VALIDATE_INVOICES_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices)
SELECT 'missing_id' AS "check", count(*) FILTER (WHERE id IS NULL) AS violations FROM inv
UNION ALL SELECT 'missing_invoice_date', count(*) FILTER (WHERE invoice_date IS NULL) FROM inv
UNION ALL SELECT 'missing_status', count(*) FILTER (WHERE status IS NULL) FROM inv
UNION ALL SELECT 'missing_amount', count(*) FILTER (WHERE amount_inv IS NULL) FROM inv
UNION ALL SELECT 'missing_exchange_rate', count(*) FILTER (WHERE root_exchange_rate_value IS NULL) FROM inv
UNION ALL SELECT 'missing_currency', count(*) FILTER (WHERE currency IS NULL) FROM inv
UNION ALL SELECT 'missing_company_id', count(*) FILTER (WHERE company_id IS NULL) FROM inv
UNION ALL SELECT 'missing_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM inv
UNION ALL SELECT 'exchange_rate_not_positive', count(*) FILTER (WHERE root_exchange_rate_value <= 0) FROM inv
UNION ALL SELECT 'amount_not_positive', count(*) FILTER (WHERE amount_inv <= 0) FROM inv"""

ORPHAN_PAYMENTS_SQL = """
WITH pay AS (SELECT * FROM invoice_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
SELECT payment_id, invoice_id, company_id, transaction_date, amount, received_at FROM pay p
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = p.invoice_id)"""

VALIDATE_JOINED_SQL = LEDGER_CTES + """
SELECT 'payment_exceeds_invoice' AS "check",
       count(*) FILTER (WHERE p.amount > i.amount) AS violations
FROM pay_kept p JOIN inv_kept i ON i.invoice_id = p.invoice_id
UNION ALL
SELECT 'company_mismatch', count(*) FILTER (WHERE p.company_id <> i.company_id)
FROM pay_kept p JOIN inv_kept i ON i.invoice_id = p.invoice_id"""

NORMALIZE_INVOICES_SQL = f"""
SELECT id AS invoice_id, due_date, invoice_date, status, amount_inv AS amount, currency, company_id, customer_id,
       CASE WHEN status = 'OPEN' THEN NULL ELSE cleared_date END AS cleared_date, root_exchange_rate_value,
       CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       {mdiff('invoice_date', 'due_date')} AS months_allowed
FROM (SELECT DISTINCT * FROM invoices)"""

CONVERSION_AUDIT_SQL = """
WITH pay AS (SELECT * FROM invoice_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
SELECT count(*) AS payments,
       max(abs(amount * root_exchange_rate_value - converted_amount)) AS max_abs_diff,
       count(*) FILTER (WHERE (amount IS NULL) <> (converted_amount IS NULL)) AS one_null
FROM pay"""

OPEN_INVOICE_POSITIONS_SQL = LEDGER_CTES + f""",
as_of_date AS (SELECT max(transaction_date) AS as_of FROM invoice_payments),
open_rows AS (SELECT l.*, a.as_of FROM ledger l CROSS JOIN as_of_date a
              WHERE l.status = 'OPEN' AND l.invoice_date <= a.as_of),
hdr AS (SELECT DISTINCT invoice_id, company_id, customer_id, currency, invoice_date, due_date, as_of, amount_inv,
               months_allowed, root_exchange_rate_value_inv FROM open_rows),
st AS (SELECT invoice_id, amount_pmt_pct_cum FROM open_rows
       WHERE transaction_date < as_of OR amount_pmt_pct_cum = 0
       QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY transaction_date DESC) = 1),
f AS (
  SELECT h.*, 1 - coalesce(st.amount_pmt_pct_cum, 0) AS remaining_inv_pct,
         {clip(mdiff('h.invoice_date', 'h.as_of') + ' + 1', 1, 13)} AS months_open,
         {clip(mdiff('h.as_of', 'h.due_date') + ' + 1', 1, 13)} AS month_due
  FROM hdr h LEFT JOIN st USING (invoice_id)
)
SELECT invoice_id, company_id, customer_id, currency, invoice_date, due_date, as_of AS forecast_date, amount_inv,
       months_allowed, months_open, month_due, 1.0 / month_due AS due_per_month, remaining_inv_pct,
       amount_inv * remaining_inv_pct AS unpaid_amount,
       amount_inv * remaining_inv_pct * root_exchange_rate_value_inv AS unpaid_usd
FROM f"""

COLLECTED_DATES_SQL = LEDGER_CTES + """
SELECT invoice_id, min(CASE WHEN amount_pmt_pct_cum = 1 THEN transaction_date END) AS collected_date,
       min(CASE WHEN amount_pmt_pct_cum = 1 THEN transaction_date END) IS NOT NULL AS collected
FROM ledger GROUP BY invoice_id"""

PAYMENT_STATE_AS_OF_SQL = LEDGER_CTES + """,
ids AS (SELECT DISTINCT invoice_id FROM ledger),
st AS (SELECT * FROM ledger WHERE transaction_date < DATE '2020-01-01' OR amount_pmt_pct_cum = 0
       QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY transaction_date DESC) = 1)
SELECT ids.invoice_id, DATE '2020-01-01' AS as_of, st.transaction_date, st.payment_id, st.amount_pmt,
       st.amount_pmt_pct, st.amount_pmt_pct_cum, 1 - coalesce(st.amount_pmt_pct_cum, 0) AS remaining_inv_pct
FROM ids LEFT JOIN st USING (invoice_id)"""

POINT_IN_TIME_FEATURES_SQL = LEDGER_CTES + f""",
hdr AS (SELECT DISTINCT invoice_id, invoice_date AS forecast_date, invoice_date, due_date, months_allowed FROM ledger),
st AS (SELECT l.invoice_id, l.amount_pmt_pct_cum FROM ledger l
       WHERE l.transaction_date < l.invoice_date OR l.amount_pmt_pct_cum = 0
       QUALIFY row_number() OVER (PARTITION BY l.invoice_id ORDER BY l.transaction_date DESC) = 1),
f AS (SELECT h.*, st.amount_pmt_pct_cum,
        {clip(mdiff('h.invoice_date', 'h.forecast_date') + ' + 1', 1, 13)} AS months_open,
        {clip(mdiff('h.forecast_date', 'h.due_date') + ' + 1', 1, 13)} AS month_due
      FROM hdr h LEFT JOIN st USING (invoice_id))
SELECT invoice_id, forecast_date, months_allowed, months_open, month_due, 1.0 / month_due AS due_per_month,
       amount_pmt_pct_cum, 1 - coalesce(amount_pmt_pct_cum, 0) AS remaining_inv_pct
FROM f"""

INVOICE_END_STATE_SQL = LEDGER_CTES + """
SELECT invoice_id, status, invoice_date, cleared_date, months_allowed, transaction_date, amount_pmt_pct_cum,
       1 - amount_pmt_pct_cum AS final_remaining_inv_pct, amount_pmt_pct_cum = 1 AS collected
FROM ledger QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY transaction_date DESC) = 1"""


def draw(seed: str, key: str, start: str, end: str) -> str:
    """Repeatable month draw as SQL text: md5-based offset into the open months."""
    h = f"CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 8)) AS UBIGINT)"
    span = mdiff(start, end)
    return (
        f"CASE WHEN {end} IS NULL OR {span} < 0 THEN NULL ELSE "
        f"CAST(date_trunc('month', {start}) + to_months(CAST({h} % ({span} + 1) AS INTEGER)) AS DATE) END"
    )


FORECAST_DATES_SQL = LEDGER_CTES + f""",
per AS (SELECT invoice_id, any_value(invoice_month) AS invoice_month, any_value(invoice_date) AS invoice_date,
               any_value(final_date_open) AS final_date_open,
               min(CASE WHEN amount_pmt_pct_cum = 1 THEN transaction_date END) AS collected_date
        FROM ledger GROUP BY invoice_id),
d AS (SELECT *, {draw('42', 'invoice_id', 'invoice_date', 'collected_date')} AS forecast_date_collected,
                {draw('42', 'invoice_id', 'invoice_date', 'final_date_open')} AS forecast_date_uncollected
      FROM per)
SELECT invoice_id, invoice_month, collected_date, final_date_open, forecast_date_collected,
       forecast_date_uncollected, coalesce(forecast_date_collected, forecast_date_uncollected) AS forecast_date
FROM d"""

CHECK_SOURCE_SQL = """
SELECT 'invoice_rows' AS "check", (SELECT count(*) FROM invoices) AS actual, 113085 AS expected,
       (SELECT count(*) FROM invoices) = 113085 AS passed
UNION ALL SELECT 'payment_rows', (SELECT count(*) FROM invoice_payments), 111623,
       (SELECT count(*) FROM invoice_payments) = 111623
UNION ALL SELECT 'cleared_date_missing', (SELECT count(*) FROM invoices WHERE cleared_date IS NULL), 0,
       (SELECT count(*) FROM invoices WHERE cleared_date IS NULL) = 0"""
