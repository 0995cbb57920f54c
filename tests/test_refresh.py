"""The refreshed ledger against reference SQL over the tables with all landed rows put in, for any order and number of runs."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cashcast import storage
from cashcast.plans import ledger_sql, refresh
from cashcast.sources import landing as ld
from tests.oracle import compare

COMBINED = """
CREATE VIEW invoices AS
WITH f AS (SELECT * FROM read_parquet('{tmp}/i/*.parquet') QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT * EXCLUDE (file_name, line_no) FROM f
UNION ALL BY NAME SELECT * FROM read_parquet('{data}/invoices.parquet') WHERE id NOT IN (SELECT id FROM f);
CREATE VIEW places AS
SELECT *, 1000000000000 + row_number() OVER (ORDER BY file_name, line_no) AS payment_id, 1000000000 AS payment_seq FROM read_parquet('{tmp}/p/*.parquet');
CREATE VIEW invoice_payments AS
SELECT * FROM read_parquet('{data}/invoice_payments.parquet')
UNION ALL BY NAME SELECT * EXCLUDE (file_name, line_no), TIMESTAMP '2021-05-19' AS received_at FROM places;
"""

PLACED = """
SELECT {first}, CASE WHEN p.payment_id IS NULL THEN l.payment_id END AS payment_id, p.file_name, p.line_no, {last}
FROM ({ledger}) l LEFT JOIN places p USING (payment_id)
"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def combined(spark, data_dir, landing, tmp):
    ld.parse_invoice_files(landing).rows.write.parquet(f"{tmp}/i")
    ld.parse_payment_files(landing).rows.write.parquet(f"{tmp}/p")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(COMBINED.format(tmp=tmp, data=data_dir))
    at = refresh.REFRESHED_COLUMNS.index("payment_id")
    first, last = refresh.REFRESHED_COLUMNS[:at], refresh.REFRESHED_COLUMNS[at + 3 :]
    return con, PLACED.format(first=", ".join(f"l.{c}" for c in first), last=", ".join(f"l.{c}" for c in last), ledger=ledger_sql.LEDGER_SQL)


def test_all_files_in_one_run(spark, data_dir, tmp_path):
    landing = spark.read.parquet(f"{data_dir}/landing_lines.parquet")
    con, sql = combined(spark, data_dir, landing, str(tmp_path))
    found = refresh.refresh_ledger(spark, data_dir, str(tmp_path / "ledger"))
    compare(found, con, sql)
    assert found.filter("file_name is not null").count() > 10


def test_many_runs_in_any_order(spark, data_dir, tmp_path):
    # Made-up files: payments land before their invoice, an invoice is replaced, and one payment is repeated.
    unpaid = spark.read.parquet(f"{data_dir}/invoices.parquet").filter("currency = 'USD' and due_date > '2019-01-01' and amount_inv > 50").first()
    invoice = "id,due_date,invoice_date,status,amount_inv,currency,company_id,customer_id,cleared_date,root_exchange_rate_value"
    payment = "amount,root_exchange_rate_value,transaction_date,invoice_id,company_id,converted_amount"
    new = "n1,2020-03-01,2020-02-01,CLEARED,100,USD,7,c,2020-05-01,1.0"
    files = {
        "landing/2021-06-01/invoice_payments_9.csv": [payment, "10,1,2020-02-05,n1,7,10", "10,1,2020-02-05,n1,7,10", "1,1,2020-02-05,nobody,7,1", "x"],
        "landing/2021-06-01/invoice_payments_10.csv": [payment, "5,1,2020-02-05,n1,7,5", "30,1,2021-06-01,n1,7,30"],
        "landing/2021-06-02/invoice_1.csv": [invoice, new.replace(",100,", ",20,"), new],
        "landing/2021-06-03/invoice_1.csv": [invoice, f"{unpaid.id},2020-03-01,2020-02-01,OPEN,77,USD,{unpaid.company_id},c,2022-01-01,1.0"],
        "landing/2021-06-03/invoice_2.csv": [invoice, new.replace("n1", "n2")],
    }
    lines = [(name, n, line) for name, rows in files.items() for n, line in enumerate(rows, 1)]
    landing = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    con, sql = combined(spark, data_dir, landing, str(tmp_path))
    for number, order in enumerate([[0, 1, 2, 3, 4], [2, 4, 0, 3, 1]]):
        folder = str(tmp_path / f"ledger{number}")
        refresh.start_ledger(spark, data_dir, folder)
        for run in (order[:2], order[:3], order):
            names = [list(files)[i] for i in run]
            assert refresh.load_files(spark, data_dir, landing.filter(F.col("file_name").isin(names)), folder)
        compare(refresh.refreshed_ledger(spark, folder), con, sql)
        version = storage.current_version(spark, folder)
        assert not refresh.load_files(spark, data_dir, landing, folder) and storage.current_version(spark, folder) == version
    assert {r.reason for r in storage.read_stored(spark, folder, "line_quarantine").collect()} == {"field_count"}
    orphans = storage.read_stored(spark, folder, "payment_quarantine").filter("file_name is not null").collect()
    assert [(r.invoice_id, r.reason, r.line_no) for r in orphans] == [("nobody", "orphan_payment", 4)]
