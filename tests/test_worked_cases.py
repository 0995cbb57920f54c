"""Five invoices worked out by hand, from ledger to forecast error, and small cases of the shared rules.

The expected values are literals, so a misreading that job and reference SQL share would show here.
The invoices are made up for these tests.
"""

import datetime as dt
import functools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cashcast import storage
from cashcast.config import Settings
from cashcast.functions import draw_month, month_diff
from cashcast.operators import ledger as lg
from cashcast.operators import training as tr
from cashcast.operators.evaluation import best_run, forecast_error, rate_to_month
from cashcast.operators.features import payment_state_as_of, payment_states_as_of
from cashcast.operators.rules import apply_rules, rule_report
from cashcast.plans import ledger as ledger_plans
from cashcast.plans import training as training_plans

INVOICE_SCHEMA = (
    "id string, company_id string, customer_id string, invoice_date date, due_date date, amount_inv double, "
    "currency string, root_exchange_rate_value double, status string, cleared_date date"
)
PAYMENT_SCHEMA = (
    "payment_id long, invoice_id string, company_id string, transaction_date date, payment_seq long, amount double, "
    "root_exchange_rate_value double, converted_amount double, received_at timestamp"
)


def day(text):
    return dt.date.fromisoformat(f"2020-{text}")


def invoice(number, company, opened, due, amount, status="CLEARED", cleared=None):
    currency, rate = ("USD", 1.0) if company == "A" else ("EUR", 1.25)
    return (number, company, "c", day(opened), day(due), amount, currency, rate, status, cleared and day(cleared))


def payments(*rows):
    """(invoice, company, date, amount) rows, numbered in order."""
    out = []
    for n, (number, company, date, amount) in enumerate(rows, 1):
        rate = 1.0 if company == "A" else 1.25
        out.append((n, number, company, day(date), n, amount, rate, amount * rate, dt.datetime(2020, 7, 1)))
    return out


INVOICES = [
    invoice("1", "A", "01-15", "02-14", 100.0, cleared="04-10"),
    invoice("2", "A", "01-31", "02-01", 200.0, cleared="02-05"),
    invoice("3", "A", "02-10", "03-11", 100.0, cleared="05-01"),
    invoice("4", "A", "03-05", "06-03", 400.0, status="OPEN", cleared="12-31"),
    invoice("5", "B", "05-01", "05-31", 1000.0, cleared="06-15"),
]
PAYMENTS = payments(
    ("1", "A", "01-20", 40.0), ("1", "A", "04-10", 60.0),
    ("2", "A", "02-05", 100.0), ("2", "A", "02-05", 100.0),
    ("3", "A", "02-20", 60.0), ("3", "A", "03-20", 60.0),
    ("5", "B", "06-01", 999.96), ("5", "B", "06-15", 0.04),
)
FORECASTS = [("1", day("03-01")), ("2", day("01-01")), ("3", day("03-01")), ("4", day("04-01")), ("5", day("06-01"))]


def ledger_of(spark, invoices, paid):
    return lg.build_ledger(spark.createDataFrame(invoices, INVOICE_SCHEMA), spark.createDataFrame(paid, PAYMENT_SCHEMA))


@pytest.fixture(scope="module")
def rows(spark):
    return ledger_of(spark, INVOICES, PAYMENTS).rows


@pytest.fixture(scope="module")
def labelled(spark, rows):
    dated = rows.join(spark.createDataFrame(FORECASTS, "invoice_id string, forecast_date date"), "invoice_id")
    table = tr.company_weights(tr.company_share(tr.outcome_candidates(dated, forecast="forecast_date")))
    return tr.time_folds(tr.collection_labels(table))


def test_ledger_rows(rows):
    got = sorted((r.invoice_id, r.transaction_date, r.amount_pmt_pct_cum, r.final_date_open) for r in rows.collect())
    assert got == [
        ("1", day("01-20"), 0.4, day("04-10")),
        ("1", day("04-10"), 1.0, day("04-10")),
        ("2", day("02-05"), 1.0, day("02-05")),
        ("3", day("02-20"), 0.6, day("05-01")),
        ("4", day("06-15"), 0.0, day("06-15")),
        ("5", day("06-01"), 1.0, day("06-15")),
    ]


def test_predictors_labels_and_folds(labelled):
    columns = [
        "invoice_id", "collected_date", "months_allowed", "months_open", "month_due", "remaining_inv_pct",
        "final_remaining_inv_pct", "month_collected", "collected_per_month", "inv_pct_of_company_total",
        "inv_company_weight", "forecast_date_fold", "split",
    ]
    got = sorted(tuple(r) for r in labelled.select(*columns).collect())
    expected = [
        ("1", day("04-10"), 1, 3, 1, 0.6, 0.0, 2, 0.3, 0.125, 0.3125, 3, "train"),
        ("2", day("02-05"), 1, 1, 2, 1.0, 0.0, 2, 0.5, 0.25, 0.625, 1, "train"),
        ("3", None, 1, 2, 1, 0.4, 0.4, 3, 0.0, 0.125, 0.3125, 3, "train"),
        ("4", None, 3, 2, 3, 1.0, 1.0, 3, 0.0, 0.5, 1.25, 5, "validation"),
        ("5", day("06-01"), 0, 2, 1, 1.0, 0.0, 1, 1.0, 1.0, 2.5, 6, "validation"),
    ]
    for row, want in zip(got, expected, strict=True):
        assert [v if not isinstance(v, float) else pytest.approx(v, abs=1e-12) for v in want] == list(row)


def test_forecast_error(labelled):
    buckets = forecast_error(labelled, "month_due", "month_collected").collect()
    assert {r.month: r.forecast_share for r in buckets} == {1: 1.25, 2: 0.25, 3: 0.5}
    assert {r.month: r.actual_share for r in buckets} == {1: 1.0, 2: 0.375, 3: 0.625}
    assert {r.error for r in buckets} == {0.25}


def test_outcome_rules_remove_invoices_opened_before_the_first_collection(labelled):
    kept, _ = tr.filter_outcomes(labelled)
    assert sorted(r.invoice_id for r in kept.collect()) == ["3", "4", "5"]


@pytest.mark.parametrize("shares,last", [((30.0, 80.0), 0.3), ((80.0, 30.0), 0.8)])
def test_overpayment_on_the_same_day_depends_on_payment_order(spark, shares, last):
    paid = payments(*[("1", "A", "02-01", amount) for amount in shares])
    assert [r.amount_pmt_pct_cum for r in ledger_of(spark, INVOICES[:1], paid).rows.collect()] == [last]


def test_one_busy_day_is_spread_and_unchanged(spark):
    paid = payments(*[("1", "A", "02-01", 0.03)] * 3000, ("1", "A", "02-02", 9.99995), ("2", "A", "02-01", 30.0), ("1", "A", "02-03", 0.1))
    tables = spark.createDataFrame(INVOICES, INVOICE_SCHEMA), spark.createDataFrame(paid, PAYMENT_SCHEMA)
    whole, cut = (lg.build_ledger(*tables, Settings(payments_per_range=n)) for n in (1_000_000, 200))
    assert cut.joined._shares.filter("invoice_id = '1'").select("range").distinct().count() > 10
    assert sorted(map(str, cut.cumulative.collect())) == sorted(map(str, whole.cumulative.collect()))
    rows = sorted(map(tuple, cut.rows.filter("invoice_id in ('1', '2')").select("invoice_id", "transaction_date", "payment_id", "amount_pmt_pct_cum").collect()))
    assert rows == [("1", day("02-01"), 3000, 0.9), ("1", day("02-02"), 3001, 1.0), ("2", day("02-01"), 3002, 0.15)]


def test_rules_and_their_report(spark):
    numbers = spark.range(1, 11).select(F.col("id").alias("x"))
    rules = [("up to 2", F.col("x") <= 2), ("up to 5", F.col("x") <= 5)]
    assert apply_rules(numbers, rules).count() == 5
    report = rule_report(numbers, rules, "s", "d").orderBy("step_num").collect()
    assert [tuple(r)[4:] for r in report] == [(0.2, 10, 0.2), (0.5, 8, 0.375)]
    assert apply_rules(spark.sql("SELECT CAST(NULL AS INT) AS x"), rules).count() == 1


def test_months(spark):
    pairs = [("01-31", "02-01", 1), ("01-01", "01-31", 0), ("02-01", "01-31", -1)]
    dates = spark.createDataFrame([(day(a), day(b), n) for a, b, n in pairs] + [(None, day("01-01"), None)], "a date, b date, n int")
    assert dates.filter(~month_diff("a", "b").eqNullSafe(F.col("n"))).count() == 0
    drawn = spark.range(1).select(draw_month(F.lit("48171"), F.lit(day("01-10")), F.lit(day("04-10")), "42"))
    assert drawn.first()[0] == day("02-01")
    rates = spark.createDataFrame([(1.0, 1), (0.4, 2), (0.25, 4), (0.0, None), (-0.1, None)], "r double, m int")
    assert rates.filter(~rate_to_month("r").eqNullSafe(F.col("m"))).count() == 0


def test_best_run(spark):
    runs = [(1, 0.2, 0.1), (2, 0.2, 0.3), (3, 0.4, 0.9), (4, None, 1.0)]
    assert best_run(spark.createDataFrame(runs, "run_id long, monthly_mape_test double, test_r2 double")).first().run_id == 2


def test_jobs_store_what_they_set_aside_every_time(spark, small_dir, tmp_path):
    folder = {name: str(tmp_path / name) for name in ("ledger", "month", "training")}
    for _ in range(2):
        ledger = ledger_plans.build_ledger(spark, small_dir, folder["ledger"])
        table = training_plans.build_training_set(spark, small_dir, folder["training"])
    version = Path(storage.current_version(spark, folder["ledger"]))
    parts = {p.name for p in version.iterdir()}
    assert parts == {"ledger", "filter_report", "invoice_quarantine", "payment_quarantine", "join_quarantine"}
    assert ledger.count() == storage.read_stored(spark, folder["ledger"], "ledger").count() > 0
    report = storage.read_stored(spark, folder["ledger"], "filter_report")
    assert report.count() == len(lg.payment_rules()) + len(lg.invoice_rules())
    (old,) = storage.old_versions(spark, folder["ledger"])
    assert old != str(version) and spark.read.parquet(f"{old}/ledger").count() == ledger.count()
    cut = dt.date(2020, 1, 1)
    kept = training_plans.drop_incomplete_month(spark, small_dir, cut, folder["month"])
    assert kept.filter(F.col("transaction_date") >= F.lit(cut)).count() == 0
    assert storage.read_stored(spark, folder["month"], "filter_report").first().rule == "Incomplete month (2020-01)"
    assert table.count() > 0
    checks = storage.read_stored(spark, folder["training"], "checks")
    assert checks.count() == 8 and checks.agg(F.sum("violations")).first()[0] == 0


def test_a_broken_off_run_changes_nothing_for_readers(spark, tmp_path):
    folder, numbers = str(tmp_path), spark.range(3)
    with pytest.raises(FileNotFoundError):
        storage.read_stored(spark, folder, "n")
    storage.store_tables(spark, "n", {"n": numbers}, folder)
    with pytest.raises(ZeroDivisionError), storage.new_version(spark, folder) as version:
        storage.write_tables({"n": spark.range(9)}, version)
        1 / 0
    assert storage.read_stored(spark, folder, "n").count() == 3 and storage.old_versions(spark, folder) == []
    storage.store_tables(spark, "n", {"n": spark.range(5)}, folder)
    assert storage.read_stored(spark, folder, "n").count() == 5 and len(storage.old_versions(spark, folder)) == 2


def test_intermediate_tables_go_when_their_job_ends(spark):
    with storage.intermediate_tables(spark):
        (file,) = storage.cut_lineage(spark.range(3).coalesce(1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists()
    assert not path.parent.exists()
    assert storage.cut_lineage(spark.range(3)).count() == 3


def test_features_as_of_given_dates(spark, small_dir):
    dates = ledger_plans.build_ledger(spark, small_dir).select("invoice_id", F.col("due_date").alias("forecast_date")).distinct()
    got = ledger_plans.point_in_time_features(spark, small_dir, dates)
    assert got.count() == dates.count()
    assert got.filter("month_due <> 1").count() == 0


def test_states_of_fifty_dates_in_one_pass(spark, small_dir, rows):
    # The made-up ledger has dates that equal payment dates; one share is so small that it rounds to 0.
    tiny = ledger_of(spark, INVOICES[3:4], payments(("4", "A", "03-10", 0.01), ("4", "A", "04-10", 40.0))).rows
    ledger = rows.filter("invoice_id <> '4'").union(tiny).union(ledger_plans.build_ledger(spark, small_dir).withColumn("payment_seq", F.lit(1))).cache()
    dates = [dt.date(2020, 1, 15) + dt.timedelta(days=n) for n in [*range(0, 160, 4), *range(-3000, 300, 330)]]
    assert len(set(dates)) == 50
    found = payment_states_as_of(ledger, spark.createDataFrame([(d,) for d in dates + dates[:3]], "as_of date")).cache()
    each = [payment_state_as_of(ledger, F.lit(d), header=["invoice_id"]) for d in dates]
    wanted = functools.reduce(lambda a, b: a.union(b), each).cache()
    assert found.count() == wanted.count() == 50 * ledger.select("invoice_id").distinct().count()
    assert found.exceptAll(wanted).count() == 0


def test_a_training_table_without_its_report_writes_only_what_it_needs(spark, monkeypatch):
    written = {}

    def noted(df, name="stage"):
        written[name] = df.columns
        return storage.cut_lineage(df, name)

    monkeypatch.setattr(lg, "cut_lineage", noted)
    monkeypatch.setattr(training_plans, "cut_lineage", noted)
    tables = spark.createDataFrame(INVOICES, INVOICE_SCHEMA), spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA)
    alone = training_plans.build_training(*tables).table.sort("invoice_id").collect()
    assert set(written) == {"range-starts", "running-shares", "outcome-candidates"}
    assert not {"received_at", "converted_amount_pmt", "_running"} & set(written["running-shares"])
    reported = training_plans.build_training(*tables, reported=True)
    assert "checked-payments" in written and reported.filter_report().count() > 0
    assert reported.table.sort("invoice_id").collect() == alone


def test_outcomes_are_aggregated_by_hashing(rows):
    plan = tr.outcome_candidates(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_open_positions_write_only_the_ledger_columns_they_need(spark, small_dir, monkeypatch):
    written = {}

    def noted(df, name="stage"):
        written[name] = df.columns
        return storage.cut_lineage(df, name)

    monkeypatch.setattr(lg, "cut_lineage", noted)
    found = ledger_plans.open_invoice_positions(spark, small_dir)
    assert not {"payment_id", "received_at", "converted_amount_pmt"} & set(written["running-shares"])
    whole = lg.build_ledger(ledger_plans.read_invoices(spark, small_dir), ledger_plans.read_payments(spark, small_dir)).rows
    expected = ledger_plans.open_positions(whole, ledger_plans.read_payments(spark, small_dir))
    assert found.count() > 0 and sorted(found.collect()) == sorted(expected.collect())


def test_open_positions_build_the_ledger_of_open_invoices_only(spark, small_dir, monkeypatch):
    written = {}

    def noted(df, name="stage"):
        written[name] = storage.cut_lineage(df, name)
        return written[name]

    monkeypatch.setattr(lg, "cut_lineage", noted)
    assert ledger_plans.open_invoice_positions(spark, small_dir).count() > 0
    assert [r["status"] for r in written["running-shares"].select("status").distinct().collect()] == ["OPEN"]


def test_the_training_filter_report_makes_no_predictors(spark, small_dir, monkeypatch):
    written = {}

    def noted(df, name="stage"):
        written[name] = set(df.columns)
        return storage.cut_lineage(df, name)

    monkeypatch.setattr(lg, "cut_lineage", noted)
    monkeypatch.setattr(training_plans, "cut_lineage", noted)
    found = training_plans.training_filter_report(spark, small_dir).sort("position").collect()
    assert not {"amount_inv", "customer_id", "forecast_date"} & (written["running-shares"] | written["ruled-outcomes"])
    assert found == training_plans.training_build(spark, small_dir).filter_report().sort("position").collect()


def test_a_rule_report_decides_each_rule_once_a_row(spark):
    rules = [(f"above {n}", F.sqrt("id") > n) for n in (8, 5, 2)]
    report = rule_report(spark.range(100), rules, "Filtering", "numbers")
    assert [(r["rows_applied_to"], round(r["pct_of_unfiltered"] * 100)) for r in report.collect()] == [(100, 35), (65, 74), (26, 95)]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("SQRT") == len(rules)
    empty = rule_report(spark.range(0), rules, "Filtering", "numbers").collect()
    assert [(r["rows_applied_to"], r["pct_of_unfiltered"]) for r in empty] == [(0, None)] * len(rules)
