"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables, used to test them."""

COLLECTIONS_BY_DAY_SQL = """
WITH pay AS (SELECT * FROM invoice_payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
SELECT company_id, transaction_date, count(*) AS payments, sum(converted_amount) AS amount_usd,
       max(received_at) AS last_received_at
FROM pay WHERE transaction_date IS NOT NULL GROUP BY company_id, transaction_date"""
