"""Reference SQL (DuckDB dialect) for the change-feed jobs, used to test them."""

MERGE_INVOICE_CHANGES_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoices),
latest AS (SELECT * FROM invoice_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT id, due_date, invoice_date, status, amount_inv, currency, company_id, customer_id, account_id, cleared_date,
       root_exchange_rate_value, change_id, changed_at
FROM latest WHERE op = 'upsert'
UNION ALL
SELECT id, due_date, invoice_date, status, amount_inv, currency, company_id, customer_id, account_id, cleared_date,
       root_exchange_rate_value, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ)
FROM inv WHERE id NOT IN (SELECT id FROM latest)"""

_IMAGE = "due_date, invoice_date, status, amount_inv, currency, company_id, customer_id, account_id, cleared_date, root_exchange_rate_value"

INVOICE_HISTORY_SQL = f"""
WITH feed AS (SELECT DISTINCT * FROM invoice_changes),
held AS (
  SELECT i.id, CAST(NULL AS TIMESTAMP) AS valid_from, (SELECT min(changed_at) FROM feed f WHERE f.id = i.id) AS valid_to,
         CAST(NULL AS BIGINT) AS change_id, {_IMAGE}
  FROM (SELECT DISTINCT * FROM invoices) i
  UNION ALL
  SELECT c.id, c.changed_at,
         (SELECT min(changed_at) FROM feed f WHERE f.id = c.id AND (f.changed_at, f.change_id) > (c.changed_at, c.change_id)),
         c.change_id, {_IMAGE}
  FROM feed c WHERE c.op = 'upsert'
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST, change_id) AS INTEGER) AS version,
       valid_from, valid_to, change_id, {_IMAGE}
FROM held WHERE valid_from IS DISTINCT FROM valid_to OR valid_from IS NULL"""
