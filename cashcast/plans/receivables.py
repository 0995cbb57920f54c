"""Receivables jobs: aging, monthly roll-forward, forecast backtest, effects of the change feed, drift, payment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.operators import ledger as lg
from cashcast.operators.checks import failed_checks, invoice_checks, payment_checks
from cashcast.operators.joins import with_scalars
from cashcast.plans.changes import merged_invoices
from cashcast.plans.ledger import latest_payment_date, ledger_tables, open_invoice_positions, open_ledger, open_positions
from cashcast.plans.training import training_build
from cashcast.sources.tables import read_invoices, read_payments, read_table
from cashcast.storage import cut_lineage, intermediate_tables, store_tables


def aging(positions: DataFrame) -> DataFrame:
    """Unpaid USD per company and customer, split by days from the due date to the forecast date."""
    usd, days = F.col("unpaid_usd"), F.datediff("forecast_date", "due_date")

    def band(wanted: Column, name: str) -> Column:
        return F.sum(F.when(wanted, usd).otherwise(0.0)).alias(name)

    return positions.filter(usd > 0).groupBy("company_id", "customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min("due_date").alias("oldest_due_date"),
        F.sum(usd).alias("unpaid_usd"),
        band(days <= 0, "not_due_usd"),
        band(days.between(1, 30), "overdue_1_30_usd"),
        band(days.between(31, 60), "overdue_31_60_usd"),
        band(days.between(61, 90), "overdue_61_90_usd"),
        band(days > 90, "overdue_over_90_usd"),
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's unpaid USD by how long it is overdue."""
    return aging(open_invoice_positions(spark, data_dir))


def _steps(ledger: DataFrame) -> DataFrame:
    """Ledger rows with the share paid before them and the dates of their neighbours in the invoice."""
    in_order = Window.partitionBy("invoice_id").orderBy("transaction_date")
    return ledger.select(
        "company_id", "status", "invoice_date", "due_date", "final_date_open", "transaction_date",
        F.col("converted_amount_inv").alias("usd"),
        F.col("amount_pmt_pct_cum").alias("paid"),
        F.coalesce(F.lag("amount_pmt_pct_cum").over(in_order), F.lit(0.0)).alias("paid_before"),
        F.lag("transaction_date").over(in_order).alias("previous_date"),
        F.lead("transaction_date").over(in_order).alias("next_date"),
    )


def _month(date: str | Column) -> Column:
    return F.trunc(date, "month")


def rollforward(ledger: DataFrame) -> DataFrame:
    """Opening balance, billed, collected, closed unpaid and closing balance per company and month, in USD."""
    usd, zero = F.col("usd"), F.lit(0.0)

    def movement(month: str, billed: Column = zero, collected: Column = zero, closed: Column = zero) -> Column:
        return F.struct(_month(month).alias("month"), billed.alias("billed"), collected.alias("collected"), closed.alias("closed"))

    written_off = F.col("next_date").isNull() & (F.col("status") != "OPEN")
    moved = F.array(
        movement("invoice_date", billed=F.when(F.col("previous_date").isNull(), usd).otherwise(0.0)),
        movement("transaction_date", collected=(F.col("paid") - F.col("paid_before")) * usd),
        movement("final_date_open", closed=F.when(written_off, (1 - F.col("paid")) * usd).otherwise(0.0)),
    )
    sums = _steps(ledger).select("company_id", F.inline(moved)).groupBy("company_id", "month").agg(
        *[F.sum(c).alias(f"{name}_usd") for c, name in [("billed", "billed"), ("collected", "collected"), ("closed", "closed_unpaid")]]
    )
    amounts = ["billed_usd", "collected_usd", "closed_unpaid_usd"]
    active = cut_lineage(sums.filter(" or ".join(f"{c} <> 0" for c in amounts)), "monthly-movements")
    spans = with_scalars(active.groupBy("company_id").agg(F.min("month").alias("first")), active.agg(F.max("month").alias("last")))
    months = spans.select("company_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    filled = months.join(active, ["company_id", "month"], "left").fillna(0.0, amounts)
    until = Window.partitionBy("company_id").orderBy("month")
    change = F.col("billed_usd") - F.col("collected_usd") - F.col("closed_unpaid_usd")
    balance = filled.withColumn("closing_usd", F.sum(change).over(until))
    shown = F.when(F.abs("closing_usd") < 0.005, 0.0).otherwise(F.col("closing_usd"))
    return balance.withColumn("closing_usd", shown).select(
        "company_id", "month", F.coalesce(F.lag("closing_usd").over(until), zero).alias("opening_usd"), *amounts, "closing_usd"
    )


def receivables_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly receivables balance per company, from the ledger."""
    ledger = lg.build_ledger(read_invoices(spark, data_dir), read_payments(spark, data_dir))
    return rollforward(ledger.rows)


def backtest(ledger: DataFrame) -> DataFrame:
    """What the due-date forecast of every past month expected, by company and month, and what then came in.

    Each payment state of an invoice holds for the month starts up to its next payment, so states
    are spread over those months instead of joining invoices with every month.
    """
    ends = ledger.agg(
        F.add_months(_month(F.min("transaction_date")), 1).alias("first_as_of"),
        F.add_months(_month(F.max("transaction_date")), -1).alias("last"),
    )
    usd, zero = F.col("usd"), F.lit(0.0)
    opened = F.greatest(F.add_months(_month("invoice_date"), 1), F.col("first_as_of"))
    closed = F.least(_month("final_date_open"), F.col("last"))

    def spread(low: Column, high: Column, wanted: Column, row) -> Column:
        months = F.when(wanted & (low <= high), F.sequence(low, high, F.expr("interval 1 month")))
        return F.transform(F.coalesce(months, F.array().cast("array<date>")), row)

    def line(as_of: Column, month: Column, forecast: Column, actual: Column) -> Column:
        return F.struct(as_of.alias("as_of_month"), month.alias("month"), forecast.alias("forecast"), actual.alias("actual"))

    def expected(share: Column):
        return lambda m: line(m, F.greatest(_month("due_date"), m), share * usd, zero)

    left, rise, paid_in = 1 - F.col("paid"), F.col("paid") - F.col("paid_before"), _month("transaction_date")
    after_payment = F.greatest(opened, F.add_months(paid_in, 1))
    lines = F.concat(
        spread(opened, F.least(closed, paid_in), F.col("previous_date").isNull(), expected(F.lit(1.0))),
        spread(after_payment, F.least(closed, _month("next_date")), left > 0, expected(left)),
        spread(opened, F.least(closed, paid_in), rise > 0, lambda m: line(m, paid_in, zero, rise * usd)),
    )
    rows = with_scalars(_steps(ledger), ends).select("company_id", "last", F.inline(lines)).filter("month <= last")
    sums = rows.groupBy("company_id", "as_of_month", "month").agg(
        F.sum("forecast").alias("forecast_usd"), F.sum("actual").alias("actual_usd")
    )
    return sums.filter("forecast_usd > 0 or actual_usd > 0")


def cash_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The due-date cash forecast replayed for every past month and company, against the cash that came in."""
    ledger = lg.build_ledger(read_invoices(spark, data_dir), read_payments(spark, data_dir))
    return backtest(cut_lineage(ledger.rows, "ledger"))


def position_changes(invoices: DataFrame, payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Open invoices that the change feed opened, cleared, deleted, excluded or amended, with unpaid USD on both sides."""
    merged = cut_lineage(merged_invoices(invoices, changes), "merged-invoices")
    # The UTC date, whatever the session's time zone.
    changed = F.date_from_unix_date(F.floor(F.unix_seconds(F.max("changed_at")) / 86400).cast("int"))
    latest = with_scalars(latest_payment_date(payments), changes.agg(changed.alias("changed")))
    as_of = latest.select(F.greatest("as_of", "changed").alias("as_of"))
    terms = ["company_id", "due_date", "amount_inv", "root_exchange_rate_value_inv"]

    def side(table: DataFrame, name: str) -> DataFrame:
        found = open_positions(open_ledger(table, payments), payments, as_of, ["root_exchange_rate_value_inv"])
        return found.select("invoice_id", F.struct(*terms).alias(f"terms_{name}"), F.col("unpaid_usd").alias(f"unpaid_usd_{name}"))

    status = merged.groupBy(F.col("id").alias("invoice_id")).agg(F.max("status").alias("status"), F.lit(True).alias("known"))
    both = side(invoices, "before").join(side(merged, "after"), "invoice_id", "full").join(status, "invoice_id", "left")
    was, now = F.col("terms_before"), F.col("terms_after")
    movement = (
        F.when(was.isNull(), "opened").when(now.isNotNull(), "amended").when(F.col("known").isNull(), "deleted")
        .when(F.coalesce(F.col("status") != "OPEN", F.lit(True)), "cleared").otherwise("excluded")
    )
    shown = F.coalesce(now, was)
    return both.filter(~was.eqNullSafe(now)).select(
        "invoice_id",
        shown["company_id"].alias("company_id"),
        shown["due_date"].alias("due_date"),
        movement.alias("movement"),
        F.coalesce("unpaid_usd_before", F.lit(0.0)).alias("unpaid_usd_before"),
        F.coalesce("unpaid_usd_after", F.lit(0.0)).alias("unpaid_usd_after"),
    )


def open_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the invoice change feed did to open receivables."""
    return position_changes(
        read_invoices(spark, data_dir), read_payments(spark, data_dir), read_table(spark, data_dir, "invoice_changes")
    )


def scoring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices against training invoices by months open and months due; bands without the latter are unfamiliar."""
    bands = F.expr("stack(2, 'months_open', cast(months_open as int), 'month_due', cast(month_due as int)) as (predictor, band)")
    trained = training_build(spark, data_dir).table.filter("split = 'train'")
    both = open_invoice_positions(spark, data_dir).select(bands, F.lit(1).alias("is_open")).union(trained.select(bands, F.lit(0)))
    counts = both.groupBy("predictor", "band").agg(
        F.sum("is_open").alias("open_invoices"), F.sum(1 - F.col("is_open")).alias("training_invoices")
    )
    every_band = Window.partitionBy("predictor")
    shares = [
        F.try_divide(F.col(f"{name}_invoices"), F.sum(f"{name}_invoices").over(every_band)).alias(f"{name}_share")
        for name in ("open", "training")
    ]
    return counts.select("predictor", "band", "open_invoices", "training_invoices", *shares)


def customer_history(training: DataFrame) -> DataFrame:
    """How each training invoice's customer had paid other invoices before its forecast date.

    Counts are running sums over one row per customer and date, so a customer
    of any size costs no more than the calendar holds days.
    """
    rows = training.filter(F.col("forecast_date").isNotNull()).withColumns({
        "known_date": F.greatest("invoice_date", "collected_date"),
        "days_late": F.datediff("collected_date", "due_date").cast("long"),
    })
    collected = F.col("collected_date").isNotNull()

    def event(date: str, opened: Column, paid: Column, late: Column) -> Column:
        return F.struct(F.col(date).alias("date"), opened.alias("opened"), paid.alias("paid"), late.alias("late"))

    none = F.lit(0).cast("long")
    events = F.array(
        event("invoice_date", none + 1, none, none),
        event("known_date", none, collected.cast("long"), F.when(collected, F.col("days_late")).otherwise(none)),
        event("forecast_date", none, none, none),
    )
    days = rows.select("customer_id", F.inline(events)).groupBy("customer_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("opened", "paid", "late")]
    )
    before = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        "customer_id", F.col("date").alias("forecast_date"), *[F.coalesce(F.sum(c).over(before), none).alias(c) for c in ("opened", "paid", "late")]
    )
    own = (F.col("invoice_date") < F.col("forecast_date")).cast("long")
    own_paid = F.coalesce((collected & (F.col("known_date") < F.col("forecast_date"))).cast("long"), none)
    counted = rows.join(known, ["customer_id", "forecast_date"]).withColumns({
        "prior_invoices": F.col("opened") - own,
        "prior_collected": F.col("paid") - own_paid,
        "late": F.col("late") - F.when(own_paid == 1, F.col("days_late")).otherwise(none),
    })
    return counted.select(
        "invoice_id", "customer_id", "forecast_date", "prior_invoices", "prior_collected",
        F.try_divide("late", "prior_collected").alias("mean_days_late"),
    )


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment history of each training invoice's customer, known before the forecast date.

    It needs only dates that the outcomes have, so company weights, labels and folds are left out.
    """
    return customer_history(training_build(spark, data_dir).outcomes)


def left_out(built: lg.Ledger) -> DataFrame:
    """Every invoice and payment that the ledger leaves out, with each reason and its USD amount."""
    inputs = built.inputs

    def records(df: DataFrame, kind: str, key: str, reasons: Column, usd: Column) -> DataFrame:
        return df.select(
            F.lit(kind).alias("record_type"), F.col(key).cast("string").alias("record_id"), F.explode(reasons).alias("reason"), usd.alias("amount_usd")
        )

    rate, converted = F.col("root_exchange_rate_value"), F.col("converted_amount")
    orphan = ("orphan", F.col("_known").isNull())
    joined_checks = [
        ("payment_exceeds_invoice", F.col("amount_pmt") > F.col("amount_inv")),
        ("company_mismatch", F.col("company_id_pmt") != F.col("company_id")),
    ]
    excluded = inputs.kept_payments.join(inputs.kept_invoices.select("invoice_id"), "invoice_id", "left_anti")
    overpaid = built.cumulative.filter(F.col("payment_id").isNotNull() & (F.col("amount_pmt_pct_cum") > 1))
    parts = [
        records(inputs.invoice_quarantine, "invoice", "id", failed_checks(invoice_checks()), F.col("amount_inv") * rate),
        records(inputs.valid_invoices, "invoice", "invoice_id", failed_checks(inputs.invoice_rules), F.col("amount") * rate),
        records(inputs.checked_payments, "payment", "payment_id", failed_checks([*payment_checks(), orphan]), converted),
        records(inputs.valid_payments, "payment", "payment_id", failed_checks(inputs.payment_rules), converted),
        records(excluded, "payment", "payment_id", F.array(F.lit("invoice_excluded")), converted),
        records(built.joined.quarantine, "payment", "payment_id", failed_checks(joined_checks), F.col("converted_amount_pmt")),
        records(overpaid, "payment", "payment_id", F.array(F.lit("overpaid")), F.col("converted_amount_pmt")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def store_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the ledger, its filter report and quarantines; return every record left out with its reasons.

    The tables, with ``left_out``, are written as the next version under ``out_dir``, by default a fresh folder.
    """
    with intermediate_tables(spark):
        built = lg.build_ledger(read_invoices(spark, data_dir), read_payments(spark, data_dir))
        tables = ledger_tables(built)
        version = store_tables(spark, "ledger", tables | {"left_out": left_out(built)}, out_dir)
    return spark.read.parquet(f"{version}/left_out")
