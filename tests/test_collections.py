"""Collections jobs on a few made-up rows with results worked out by hand."""

from cashcast.plans import collections
from tests.test_receivables import day, small_ledger


def test_survival(spark):
    """Two invoices collected after 10 and 30 days and one still open after 20."""
    rows = [("A", day("01-01"), day("01-11"), day("01-11")), ("A", day("01-01"), day("01-31"), day("01-31")), ("A", day("01-01"), None, day("01-21"))]
    rows.append(("B", day("01-05"), day("01-01"), day("02-01")))  # collected before it was opened
    outcomes = spark.createDataFrame(rows, "company_id string, invoice_date date, collected_date date, final_date_open date")
    found = sorted(tuple(r) for r in collections.survival(outcomes).collect())
    assert [(*r[:4], round(r[4], 9)) for r in found] == [("A", 10, 3, 1, round(2 / 3, 9)), ("A", 30, 1, 1, 0.0)]


def test_roll_rates(spark):
    """In March 40 of 100 are paid; in April 60 are, and 50 are closed unpaid."""
    found = sorted(tuple(r)[1:] for r in collections.roll_rates(small_ledger(spark)).collect())
    assert [(m.month, start, to, round(usd, 6), round(share, 6)) for m, start, to, usd, share in found] == [
        (4, "overdue_1_30", "closed", 50, round(50 / 110, 6)), (4, "overdue_1_30", "collected", 60, round(60 / 110, 6)),
    ]


def test_matched_payments(spark):
    """An invoice of 200 with 150 paid is settled by 50, not by 49 or 200; the one due nearest wins, then the smaller id."""
    invoices = [
        ("20", "A", "x", 200.0, 0.75, day("01-01"), day("03-01")), ("3", "A", "y", 50.0, 0.0, day("01-01"), day("02-01")),
        ("21", "A", "z", 200.0, 0.75, day("01-01"), day("03-01")), ("4", "B", "x", 50.0, 0.0, day("01-01"), day("03-01")),
        ("5", "A", "x", 50.0, 1.0, day("01-01"), day("03-01")), ("6", "A", "x", 50.0, 0.0, day("04-01"), day("04-02")),
        ("7", "A", "x", 1.2e6, 0.9999, day("01-01"), day("03-01")),
    ]
    schema = "invoice_id string, company_id string, customer_id string, amount_inv double, amount_pmt_pct_cum double, invoice_date date, due_date date"
    amounts = [50.0, 49.0, 200.0, 50.0, 140.0, 190.0, -5.0]
    payments = [(n, "lost", "A", day("02-28") if n != 3 else day("02-10"), amount) for n, amount in enumerate(amounts)]
    paid = spark.createDataFrame(payments, "payment_id long, invoice_id string, company_id string, transaction_date date, amount double")
    found = {r.payment_id: (r.candidates, r.matched_invoice_id, r.matched_customer_id) for r in
             collections.matched_payments(paid, spark.createDataFrame(invoices, schema)).collect()}
    none = (0, None, None)
    assert found == {0: (3, "20", "x"), 1: none, 2: none, 3: (3, "3", "y"), 4: (1, "7", "x"), 5: none, 6: none}
