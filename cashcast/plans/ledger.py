"""Ledger jobs: input checks, the cleaned ledger, its audit report and per-invoice states."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.config import DEFAULTS, Settings
from cashcast.functions import draw_month, month_diff
from cashcast.operators import checks as ck
from cashcast.operators import ledger as lg
from cashcast.operators.features import date_features, remaining_share
from cashcast.operators.training import LEDGER_INPUT, outcome_candidates
from cashcast.operators.features import payment_state_as_of as state_as_of
from cashcast.operators.features import payment_states_as_of as states_as_of
from cashcast.operators.joins import with_scalars
from cashcast.storage import cut_lineage, intermediate_tables, store_tables
from cashcast.sources.tables import (
    distinct_invoices,
    distinct_payments,
    read_invoices,
    read_payments,
)


def _ledger(spark: SparkSession, data_dir: str, s: Settings = DEFAULTS) -> lg.Ledger:
    return lg.build_ledger(read_invoices(spark, data_dir), read_payments(spark, data_dir), s)


def ledger_tables(built: lg.Ledger) -> dict[str, DataFrame]:
    """The ledger, its filter report and its quarantines, ready to be written."""
    built.inputs.store_checked()
    return {
        "ledger": built.rows.select(*lg.LEDGER_COLUMNS),
        "filter_report": built.report(),
        "invoice_quarantine": built.inputs.invoice_quarantine,
        "payment_quarantine": built.inputs.payment_quarantine,
        "join_quarantine": built.joined.quarantine,
    }


def build_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The running payment ledger, stored with all that its build set aside.

    Writes ``ledger`` (one row per invoice and kept payment date),
    ``filter_report``, and the rows failing a check with its name as
    ``invoice_quarantine``, ``payment_quarantine`` and ``join_quarantine``, as the next version
    under ``out_dir``, by default a fresh folder. Returns the stored ledger.
    """
    with intermediate_tables(spark):
        version = store_tables(spark, "ledger", ledger_tables(_ledger(spark, data_dir)), out_dir)
    return spark.read.parquet(f"{version}/ledger")


def ledger_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exclusion rule of the ledger: share of input, rows applied to, share removed."""
    return _ledger(spark, data_dir).report()


def validate_payments(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Violations of each payment input check over distinct payments."""
    report = ck.violation_counts(distinct_payments(read_payments(spark, data_dir)), ck.payment_checks())
    return ck.raise_on_violations(report, "payment checks") if strict else report


def validate_invoices(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Violations of each invoice input check over distinct invoice rows."""
    report = ck.violation_counts(distinct_invoices(read_invoices(spark, data_dir)), ck.invoice_checks())
    return ck.raise_on_violations(report, "invoice checks") if strict else report


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments whose invoice id is in no invoice row."""
    pay = distinct_payments(read_payments(spark, data_dir))
    return lg.orphan_payments(pay, read_invoices(spark, data_dir)).select(
        "payment_id", "invoice_id", "company_id", "transaction_date", "amount", "received_at"
    )


def validate_joined(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Joined payments above their invoice amount or billed by another company."""
    led = _ledger(spark, data_dir)
    report = led.joined.checks
    return ck.raise_on_violations(report, "joined payment checks") if strict else report


def normalize_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices renamed, with invoice month, months allowed and no OPEN placeholder."""
    return lg.normalize_invoices(distinct_invoices(read_invoices(spark, data_dir)))


def invoice_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept invoices joined to kept payments, with each invoice's last open date."""
    return _ledger(spark, data_dir).joined.rows.select(*lg.JOIN_COLUMNS)


def cumulative_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share paid per invoice, before overpayments and duplicates are removed."""
    return _ledger(spark, data_dir).cumulative.select(
        "invoice_id", "payment_id", "transaction_date", "payment_seq", "amount_pmt_pct", "amount_pmt_pct_cum"
    )


def conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gap between amount times rate and the stored USD amount; one-sided nulls."""
    pay = distinct_payments(read_payments(spark, data_dir))
    c = F.col
    gap = F.abs(c("amount") * c("root_exchange_rate_value") - c("converted_amount"))
    return pay.agg(
        F.count(F.lit(1)).alias("payments"),
        F.max(gap).alias("max_abs_diff"),
        F.count_if(c("amount").isNull() != c("converted_amount").isNull()).alias("one_null"),
    )


def latest_payment_date(payments: DataFrame) -> DataFrame:
    """One row: the latest stored payment date, before any cleaning."""
    return payments.agg(F.max("transaction_date").alias("as_of"))


def open_positions(
    ledger: DataFrame, payments_raw: DataFrame, as_of: DataFrame | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Open invoices with their unpaid share and due month.

    They are taken as of the date in the one-row table ``as_of``, by default the latest payment date.
    ``extra`` names further invoice columns to return.
    """
    as_of = latest_payment_date(payments_raw) if as_of is None else as_of
    rows = with_scalars(ledger.filter(F.col("status") == F.lit("OPEN")), as_of)
    rows = rows.filter(F.col("invoice_date") <= F.col("as_of"))
    state = state_as_of(rows, F.col("as_of"), columns=["amount_pmt_pct_cum"]).withColumnRenamed("as_of", "forecast_date")
    state = date_features(state, "forecast_date")
    remaining = remaining_share()
    return state.select(
        "invoice_id",
        "company_id",
        "customer_id",
        "currency",
        "invoice_date",
        "due_date",
        "forecast_date",
        "amount_inv",
        "months_allowed",
        "months_open",
        "month_due",
        "due_per_month",
        remaining.alias("remaining_inv_pct"),
        (F.col("amount_inv") * remaining).alias("unpaid_amount"),
        (F.col("amount_inv") * remaining * F.col("root_exchange_rate_value_inv")).alias("unpaid_usd"),
        *extra,
    )


def open_ledger(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """The ledger that :func:`open_positions` takes, built from open invoices alone.

    An invoice's shares come from its own payments. Only the date of rows without a payment, which positions do not
    depend on, is another than in the whole ledger: the latest payment of an open invoice.
    """
    return lg.build_ledger(invoices.filter(F.col("status") == F.lit("OPEN")), payments, columns=LEDGER_INPUT).rows


def open_invoice_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which invoices are open now, how much of each is unpaid and when it falls due."""
    payments = read_payments(spark, data_dir)
    return open_positions(open_ledger(read_invoices(spark, data_dir), payments), payments)


def collected(ledger: DataFrame) -> DataFrame:
    """Per invoice, the date its running share reached 1, or null."""
    return ledger.groupBy("invoice_id").agg(
        F.min(F.when(F.col("amount_pmt_pct_cum") == 1, F.col("transaction_date"))).alias("collected_date")
    )


def collected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date on which each invoice's payments first covered its amount."""
    return collected(_ledger(spark, data_dir).rows).select(
        "invoice_id", "collected_date", F.col("collected_date").isNotNull().alias("collected")
    )


AS_OF_COLUMNS = ["invoice_id", "as_of", "transaction_date", "payment_id", "amount_pmt", "amount_pmt_pct", "amount_pmt_pct_cum"]


def payment_state_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Each invoice's last payment state known strictly before ``as_of``."""
    state = state_as_of(_ledger(spark, data_dir).rows, F.lit(as_of), header=["invoice_id"])
    return state.select(*AS_OF_COLUMNS, remaining_share().alias("remaining_inv_pct"))


def payment_states_as_of(spark: SparkSession, data_dir: str, dates: Sequence[dt.date]) -> DataFrame:
    """:func:`payment_state_as_of` for many dates from one ledger: a row per invoice and date."""
    asked = spark.createDataFrame([(d,) for d in dates], "as_of date")
    return states_as_of(_ledger(spark, data_dir).rows, asked).select(*AS_OF_COLUMNS, remaining_share().alias("remaining_inv_pct"))


def point_in_time_features(spark: SparkSession, data_dir: str, dates: DataFrame | None = None) -> DataFrame:
    """Predictors for every invoice as of a date of its own, from earlier payments only.

    ``dates`` has one row (invoice_id, forecast_date) per invoice; without it
    the invoice date is taken. An invoice missing from ``dates`` has null predictors.
    """
    ledger = _ledger(spark, data_dir).rows
    if dates is None:
        feats = outcome_candidates(ledger, forecast="invoice_date")
    else:
        dated = ledger.join(dates.select("invoice_id", "forecast_date"), "invoice_id", "left")
        feats = outcome_candidates(dated, forecast="forecast_date")
    return feats.select(
        "invoice_id",
        "forecast_date",
        "months_allowed",
        "months_open",
        "month_due",
        "due_per_month",
        "amount_pmt_pct_cum",
        "remaining_inv_pct",
    )


INVOICE_HEADER_WITH_DATES = lg.INVOICE_HEADER + ["final_date_open"]


def end_state(ledger: DataFrame) -> DataFrame:
    """Each invoice's last ledger row with its final unpaid share."""
    header = INVOICE_HEADER_WITH_DATES
    aggs = [F.any_value(F.col(c)).alias(c) for c in header if c != "invoice_id"]
    last = F.max_by(F.struct(*[F.col(c) for c in lg.PAYMENT_STATE]), F.col("transaction_date"))
    out = ledger.groupBy("invoice_id").agg(*aggs, last.alias("_last"))
    out = out.select(*header, *[F.col(f"_last.{c}").alias(c) for c in lg.PAYMENT_STATE])
    return out.withColumns(
        {
            "final_remaining_inv_pct": F.lit(1.0) - F.col("amount_pmt_pct_cum"),
            "collected": F.col("amount_pmt_pct_cum") == 1,
        }
    )


def invoice_end_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's final payment state: last paid level, unpaid share, collected."""
    return end_state(_ledger(spark, data_dir).rows).select(
        "invoice_id",
        "status",
        "invoice_date",
        "cleared_date",
        "months_allowed",
        "transaction_date",
        "amount_pmt_pct_cum",
        "final_remaining_inv_pct",
        "collected",
    )


def forecast_dates(spark: SparkSession, data_dir: str, seed: str = DEFAULTS.seed) -> DataFrame:
    """Repeatable pseudo-random forecast month per invoice within its open months."""
    ledger = _ledger(spark, data_dir).rows
    per_invoice = ledger.groupBy("invoice_id").agg(
        F.any_value("invoice_month").alias("invoice_month"),
        F.any_value("invoice_date").alias("invoice_date"),
        F.any_value("final_date_open").alias("final_date_open"),
        F.min(F.when(F.col("amount_pmt_pct_cum") == 1, F.col("transaction_date"))).alias("collected_date"),
    )
    out = per_invoice.withColumns(
        {
            "forecast_date_collected": draw_month("invoice_id", "invoice_date", "collected_date", seed),
            "forecast_date_uncollected": draw_month("invoice_id", "invoice_date", "final_date_open", seed),
        }
    )
    return out.select(
        "invoice_id",
        "invoice_month",
        "collected_date",
        "final_date_open",
        "forecast_date_collected",
        "forecast_date_uncollected",
        F.coalesce("forecast_date_collected", "forecast_date_uncollected").alias("forecast_date"),
    )


def open_positions_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices, their unpaid USD and its share of all billed USD for every company in the ledger."""
    ledger = cut_lineage(_ledger(spark, data_dir).rows, "ledger")
    billed = (
        ledger.groupBy("invoice_id", "company_id").agg(F.max("converted_amount_inv").alias("usd"))
        .groupBy("company_id").agg(F.sum("usd").alias("billed_usd"))
    )
    unpaid = open_positions(ledger, read_payments(spark, data_dir)).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("open_invoices"), F.sum("unpaid_usd").alias("unpaid_usd")
    )
    usd = F.coalesce("unpaid_usd", F.lit(0.0))
    return billed.join(unpaid, "company_id", "left").select(
        "company_id",
        F.coalesce("open_invoices", F.lit(0)).alias("open_invoices"),
        usd.alias("unpaid_usd"),
        "billed_usd",
        F.try_divide(usd, F.col("billed_usd")).alias("unpaid_share"),
    )


# Row counts of the original invoice and payment extracts the models were first built on.
ORIGINAL_EXTRACT_INVOICES = 113_085
ORIGINAL_EXTRACT_PAYMENTS = 111_623


def check_source(
    spark: SparkSession,
    data_dir: str,
    expected_invoices: int = ORIGINAL_EXTRACT_INVOICES,
    expected_payments: int = ORIGINAL_EXTRACT_PAYMENTS,
    strict: bool = False,
) -> DataFrame:
    """Raw row counts against expected counts, and raw invoices without a cleared date."""
    inv = read_invoices(spark, data_dir)
    pay = read_payments(spark, data_dir)
    counts = with_scalars(
        inv.agg(F.count(F.lit(1)).alias("inv_rows"), F.count_if(F.col("cleared_date").isNull()).alias("no_cleared")),
        pay.agg(F.count(F.lit(1)).alias("pay_rows")),
    )
    exp_i = F.lit(int(expected_invoices)).cast("long")
    exp_p = F.lit(int(expected_payments)).cast("long")

    def row(name, actual, expected):
        return F.struct(
            F.lit(name).alias("check"),
            actual.cast("long").alias("actual"),
            expected.cast("long").alias("expected"),
            (actual == expected).alias("passed"),
        )

    report = counts.select(
        F.inline(
            F.array(
                row("invoice_rows", F.col("inv_rows"), exp_i),
                row("payment_rows", F.col("pay_rows"), exp_p),
                row("cleared_date_missing", F.col("no_cleared"), F.lit(0).cast("long")),
            )
        )
    )
    if strict:
        failed = [r["check"] for r in report.collect() if not r["passed"]]
        if failed:
            raise ck.CheckFailed("source checks failed: " + ", ".join(failed))
    return report
