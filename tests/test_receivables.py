"""Receivables jobs on a few made-up rows with results worked out by hand."""

import datetime as dt

from cashcast.operators import ledger as lg
from cashcast.plans import receivables
from cashcast.plans.training import training_build
from cashcast.storage import cut_lineage
from tests.test_worked_cases import INVOICE_SCHEMA, INVOICES, PAYMENT_SCHEMA, PAYMENTS, invoice, payments

LEDGER = (
    "invoice_id string, company_id string, status string, invoice_date date, due_date date, final_date_open date, "
    "transaction_date date, converted_amount_inv double, amount_pmt_pct_cum double"
)


def day(text):
    return dt.date.fromisoformat(f"2020-{text}")


def small_ledger(spark):
    """One invoice paid in two parts, one closed unpaid, one open and unpaid; the horizon is 20 May."""
    first = ("1", "A", "CLEARED", day("02-10"), day("03-15"), day("04-20"))
    rows = [
        (*first, day("03-05"), 100.0, 0.4),
        (*first, day("04-20"), 100.0, 1.0),
        ("2", "A", "CLEARED", day("03-01"), day("03-20"), day("04-02"), day("05-20"), 50.0, 0.0),
        ("3", "A", "OPEN", day("05-03"), day("06-01"), day("05-20"), day("05-20"), 30.0, 0.0),
    ]
    return spark.createDataFrame(rows, LEDGER)


def test_rollforward(spark):
    rows = sorted(tuple(r) for r in receivables.rollforward(small_ledger(spark)).collect())
    assert [(r[1].month, *(round(x, 6) for x in r[2:])) for r in rows] == [
        (2, 0, 100, 0, 0, 100), (3, 100, 50, 40, 0, 110), (4, 110, 0, 60, 50, 0), (5, 0, 30, 0, 0, 30),
    ]


def test_backtest(spark):
    """As of April invoice 1 still owes 60, invoice 2 its 50; both are overdue, and 60 come in."""
    rows = sorted(tuple(r)[1:] for r in receivables.backtest(small_ledger(spark)).collect())
    assert [(a.month, m.month, round(f, 6), round(p, 6)) for a, m, f, p in rows] == [(4, 4, 110, 60)]


def test_customer_history_matches_brute_force(spark):
    """Includes an invoice collected before it was opened, uncollected ones and equal dates."""
    rows = [
        ("a", "x", "01-05", "01-10", "01-20", "03-01"), ("b", "x", "01-20", "02-01", "03-01", "02-01"),
        ("c", "x", "02-15", "03-15", None, "03-01"), ("d", "x", "02-20", "03-15", "02-10", "02-20"),
        ("e", "y", "01-01", "01-31", "01-15", "02-01"), ("f", "x", "03-01", "03-31", "04-01", None),
    ]
    dated = [(i, c, *(d and day(d) for d in dates)) for i, c, *dates in rows]
    schema = "invoice_id string, customer_id string, invoice_date date, due_date date, collected_date date, forecast_date date"
    found = {r.invoice_id: tuple(r)[3:] for r in receivables.customer_history(spark.createDataFrame(dated, schema)).collect()}
    wanted = {}
    for number, customer, _, _, _, at in dated:
        if at:
            prior = [r for r in dated if r[5] and r[1] == customer and r[0] != number and r[2] < at]
            late = [(r[4] - r[3]).days for r in prior if r[4] and r[4] < at]
            wanted[number] = (len(prior), len(late), sum(late) / len(late) if late else None)
    assert found == wanted


def test_every_left_out_record_has_its_reasons(spark):
    invoices = [*INVOICES, invoice("6", "A", "02-01", "02-20", -5.0, cleared="03-01")]
    paid = [*PAYMENTS, *[(n + 100, *rest) for n, *rest in payments(("6", "A", "02-10", 5.0), ("9", "A", "02-10", 5.0), ("1", "B", "02-01", 1.0))]]
    built = lg.build_ledger(spark.createDataFrame(invoices, INVOICE_SCHEMA).selectExpr("*", "'x' as account_id"), spark.createDataFrame(paid, PAYMENT_SCHEMA))
    found = {(r.record_type, r.record_id, r.reason) for r in receivables.left_out(built).collect()}
    assert found == {
        ("invoice", "6", "amount_not_positive"), ("payment", "101", "invoice_excluded"), ("payment", "102", "orphan"),
        ("payment", "103", "company_mismatch"), ("payment", "6", "overpaid"),
    }


def test_aging_bands_add_up(spark):
    due = ["05-20", "05-19", "04-20", "04-19", "03-20", "02-20", "02-19"]
    rows = [("A", "x", day(d), day("05-20"), 2.0**n) for n, d in enumerate(due)] + [("A", "x", day("01-01"), day("05-20"), 0.0)]
    schema = "company_id string, customer_id string, due_date date, forecast_date date, unpaid_usd double"
    (row,) = receivables.aging(spark.createDataFrame(rows, schema)).collect()
    assert tuple(row)[2:] == (7, day("02-19"), 127.0, 1.0, 6.0, 8.0, 48.0, 64.0)


def test_customer_history_writes_no_training_table(spark, small_dir, monkeypatch):
    written = []
    monkeypatch.setattr(receivables, "cut_lineage", lambda df, name: written.append(name) or cut_lineage(df, name), raising=False)
    found = receivables.customer_history_features(spark, small_dir)
    expected = receivables.customer_history(training_build(spark, small_dir).table)
    assert found.count() > 0 and sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert not written
