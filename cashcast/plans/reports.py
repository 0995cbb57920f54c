"""Profiling and business reports over the inputs, the ledger and the training table.

All reports are hash aggregates; where a report needs a global bound (first
payment month, a histogram's range) it is a one-row aggregate broadcast back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.config import DEFAULTS
from cashcast.functions import month_diff, month_start
from cashcast.operators.joins import join_small, with_scalars
from cashcast.operators import ledger as lg
from cashcast.operators.profiling import equal_width_histogram, exact_quantiles, profile, value_counts
from cashcast.plans.ledger import end_state
from cashcast.plans.training import training_build
from cashcast.storage import cut_lineage
from cashcast.sources.tables import (
    distinct_invoices,
    distinct_payments,
    read_invoices,
    read_payments,
    read_table,
)


def column_profile(spark: SparkSession, data_dir: str, table: str = "invoices") -> DataFrame:
    """Counts, distinct values, top value, mean, spread and quartiles of every column of a stored table."""
    return profile(read_table(spark, data_dir, table))


def approx_column_profile(spark: SparkSession, data_dir: str, table: str = "invoices") -> DataFrame:
    """The column profile with sketched distinct counts and quartiles, for very large tables."""
    return profile(read_table(spark, data_dir, table), approx=True)


def key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ids have 1, 2, ... invoice rows, and how many payments each paid invoice has."""

    def count_of_counts(df: DataFrame, key: str, relation: str) -> DataFrame:
        per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("per_key"))
        counts = value_counts(per_key, "per_key", "per_key", "keys")
        return counts.select(F.lit(relation).alias("relation"), "per_key", "keys", "share")

    inv = read_invoices(spark, data_dir)
    pay = read_payments(spark, data_dir)
    return count_of_counts(inv, "id", "rows_per_invoice_id").unionByName(
        count_of_counts(pay, "invoice_id", "payments_per_invoice")
    )


def unpaid_invoice_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invoices with no payment at all."""
    ids = read_invoices(spark, data_dir).select("id").distinct()
    paid = read_payments(spark, data_dir).select(F.col("invoice_id").alias("id"))
    unpaid = ids.join(paid, "id", "left_anti")
    counts = with_scalars(ids.agg(F.count(F.lit(1)).alias("invoices")), unpaid.agg(F.count(F.lit(1)).alias("unpaid")))
    return counts.select(
        "invoices", "unpaid", F.try_divide(F.col("unpaid").cast("double"), F.col("invoices").cast("double")).alias("unpaid_share")
    )


def terms_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each payment term in days occurs."""
    inv = distinct_invoices(read_invoices(spark, data_dir)).filter(F.col("due_date").isNotNull())
    terms = F.datediff("due_date", "invoice_date").cast("int")
    return value_counts(inv, terms, "terms_days", "invoices")


def months_to_clear_frequency(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most common month counts from invoice date to stored cleared date (placeholder included)."""
    inv = distinct_invoices(read_invoices(spark, data_dir)).filter(F.col("cleared_date").isNotNull())
    m = month_diff("invoice_date", "cleared_date")
    counts = value_counts(inv, m, "months_to_clear", "invoices").filter(F.col("months_to_clear").isNotNull())
    # A top-k report: the k most frequent values, by count then value.
    best = counts.orderBy(F.col("invoices").desc(), F.col("months_to_clear").asc()).limit(top)
    # Numbering the k kept rows needs one global order, over at most k rows.
    ranked = best.withColumn(
        "place",
        F.row_number().over(Window.orderBy(F.col("invoices").desc(), F.col("months_to_clear").asc())).cast("int"),
    )
    return ranked.select("place", "months_to_clear", "invoices", "share")


def distinct_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and distinct customers, currencies and accounts per company."""
    inv = distinct_invoices(read_invoices(spark, data_dir))
    return inv.groupBy("company_id").agg(
        F.count_distinct("id").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("currency").alias("currencies"),
        F.count_distinct("account_id").alias("accounts"),
    )


def customer_sketches(inv: DataFrame, keys: list[str], rsd: float) -> DataFrame:
    """Exact invoices and sketched customers per group of ``keys``.

    They are aggregated apart: together with the distinct ids, Spark would keep and shuffle a sketch for every invoice.
    """
    invoices = inv.select(*keys, "id").distinct().groupBy(*keys).agg(F.count("id").alias("invoices"))
    customers = inv.groupBy(*keys).agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    named = customers.select(*[F.col(k).alias(f"_{k}") for k in keys], "approx_customers")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return invoices.join(named, same).select(*keys, "invoices", "approx_customers")


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = 64) -> DataFrame:
    """Sketched distinct customers per company and invoice month; exact for small groups.

    Groups whose sketch is below ``exact_below`` are recounted exactly over
    only their own rows, so small counts carry no sketch error while large
    groups never gather their customer sets.
    """
    inv = read_invoices(spark, data_dir).withColumn("invoice_month", month_start("invoice_date"))
    keys = ["company_id", "invoice_month"]
    approx = cut_lineage(customer_sketches(inv, keys, rsd), "customer-sketches")
    small = approx.filter(F.col("approx_customers") < exact_below).select(*keys)
    exact = (
        join_small(inv, small, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct("customer_id").alias("exact_customers"))
    )
    out = approx.join(exact, keys, "left")
    return out.select(
        *keys, "invoices", F.coalesce("exact_customers", "approx_customers").cast("long").alias("customers")
    )


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of companies per customer, currencies per customer and companies per account."""
    inv = distinct_invoices(read_invoices(spark, data_dir))

    def dist(key: str, val: str, name: str) -> DataFrame:
        per = inv.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count_distinct(val).alias("n"))
        return per.groupBy("n").agg(F.count(F.lit(1)).alias("keys")).select(
            F.lit(name).alias("relationship"), F.col("n").cast("long").alias("n"), "keys"
        )

    return (
        dist("customer_id", "company_id", "companies_per_customer")
        .unionByName(dist("customer_id", "currency", "currencies_per_customer"))
        .unionByName(dist("account_id", "company_id", "companies_per_account"))
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month: invoices opened, invoices due and distinct invoices paid."""
    inv = distinct_invoices(read_invoices(spark, data_dir))
    pay = read_payments(spark, data_dir)
    opened = inv.groupBy(month_start("invoice_date").alias("month")).agg(F.count_distinct("id").alias("invoices_opened"))
    due = inv.groupBy(month_start("due_date").alias("month")).agg(F.count_distinct("id").alias("invoices_due"))
    paid = pay.groupBy(month_start("transaction_date").alias("month")).agg(
        F.count_distinct("invoice_id").alias("invoices_paid")
    )
    out = opened.join(due, "month", "full").join(paid, "month", "full").filter(F.col("month").isNotNull())
    zero = F.lit(0).cast("long")
    return out.select(
        "month",
        F.coalesce("invoices_opened", zero).alias("invoices_opened"),
        F.coalesce("invoices_due", zero).alias("invoices_due"),
        F.coalesce("invoices_paid", zero).alias("invoices_paid"),
    )


def _forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_build(spark, data_dir).table.filter(F.col("forecast_date").isNotNull())


def _uncollected_share():
    return F.avg(F.col("collected_date").isNull().cast("double")).alias("uncollected_share")


def currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: mean and spread of the monthly collection rate, count, share never collected."""
    rows = _forecast_rows(spark, data_dir)
    return rows.groupBy("currency").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("collected_per_month").alias("mean_collected_per_month"),
        F.stddev_samp("collected_per_month").alias("std_collected_per_month"),
        _uncollected_share(),
    )


CUSTOMER_MEAN_COLUMNS = [
    "amount_inv",
    "months_allowed",
    "months_open",
    "month_due",
    "due_per_month",
    "remaining_inv_pct",
    "collected_per_month",
    "inv_pct_of_company_total",
]


def customer_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the mean of each numeric column of the training rows."""
    rows = _forecast_rows(spark, data_dir)
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in CUSTOMER_MEAN_COLUMNS],
        _uncollected_share(),
    )


def customer_risk(
    spark: SparkSession, data_dir: str, min_invoices: int = 30, currencies: list[str] | None = None
) -> DataFrame:
    """Customers with many invoices and the share never collected, optionally in some currencies."""
    rows = _forecast_rows(spark, data_dir)
    if currencies is not None:
        rows = rows.filter(F.col("currency").isin(list(currencies)))
    out = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"), _uncollected_share())
    return out.filter(F.col("invoices") >= min_invoices)


def collection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per due month: collection rate against due rate, and the share never collected."""
    rows = _forecast_rows(spark, data_dir)
    return rows.groupBy(month_start("due_date").alias("due_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("collected_per_month").alias("mean_collected_per_month"),
        F.avg("due_per_month").alias("mean_due_per_month"),
        _uncollected_share(),
    )


def collection_by_month_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average collection rate by how many months ahead of the forecast the invoice falls due."""
    rows = _forecast_rows(spark, data_dir)
    return rows.groupBy("month_due").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("collected_per_month").alias("mean_collected_per_month"),
        _uncollected_share(),
    )


def payment_window(payments: DataFrame) -> DataFrame:
    """One row: first payment month and the last complete month (the month before the latest)."""
    months = payments.filter(F.col("transaction_date").isNotNull()).agg(
        F.min(month_start("transaction_date")).alias("first_month"),
        F.max(month_start("transaction_date")).alias("_last"),
    )
    return months.select("first_month", F.add_months("_last", -1).alias("last_complete_month"))


def cash_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, USD falling due on kept invoices against USD paid on all payments."""
    inputs = lg.prepare_inputs(read_invoices(spark, data_dir), read_payments(spark, data_dir))
    kept = inputs.kept_invoices
    due = kept.groupBy(month_start("due_date").alias("month")).agg(
        F.sum(F.col("amount") * F.col("root_exchange_rate_value")).alias("amount_due_usd")
    )
    pay = inputs.payments
    paid = (
        pay.filter(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(F.sum("converted_amount").alias("amount_paid_usd"))
    )
    window = payment_window(pay)
    out = with_scalars(due.join(paid, "month", "inner"), window).filter(
        (F.col("month") >= F.col("first_month")) & (F.col("month") < F.col("last_complete_month"))
    )
    return out.select(
        "month",
        "amount_due_usd",
        "amount_paid_usd",
        (F.col("amount_due_usd") - F.col("amount_paid_usd")).alias("unpaid"),
        (F.lit(1.0) - F.try_divide(F.col("amount_paid_usd"), F.col("amount_due_usd"))).alias("pct_unpaid"),
    )


def cash_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and mean absolute monthly cash gap."""
    gap = cash_gap(spark, data_dir)
    return gap.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("pct_unpaid").alias("mean_pct_unpaid"),
        F.avg(F.abs("pct_unpaid")).alias("mean_abs_pct_unpaid"),
        F.avg("unpaid").alias("mean_unpaid"),
        F.avg(F.abs("unpaid")).alias("mean_abs_unpaid"),
    )


def amount_histogram(spark: SparkSession, data_dir: str, column: str = "amount_inv", bins: int = 50) -> DataFrame:
    """Equal-width histogram of a numeric invoice column from its minimum to its maximum."""
    inv = distinct_invoices(read_invoices(spark, data_dir))
    return equal_width_histogram(inv, column, bins, spark.range(1, bins + 1))


def rate_outliers(
    spark: SparkSession, data_dir: str, currency: str = "USD", lo: float = 0.7, hi: float = 1.3
) -> DataFrame:
    """Extreme quantiles of one currency's exchange rate and counts outside the accepted range."""
    inv = distinct_invoices(read_invoices(spark, data_dir))
    rate = F.col("root_exchange_rate_value")
    rows = inv.filter((F.col("currency") == F.lit(currency)) & rate.isNotNull())
    counts = rows.agg(
        F.count(F.lit(1)).alias("invoices"), F.count_if(rate < lo).alias("below"), F.count_if(rate > hi).alias("above")
    )
    ends = exact_quantiles(rows, [("rate", rate)], {"q_low": 0.0001, "q_high": 0.9999})
    return counts.withColumn("column_name", F.lit("rate")).join(ends, "column_name", "left").select(
        F.lit(currency).alias("currency"), "invoices", "q_low", "q_high", "below", "above"
    )


def rate_spread(spark: SparkSession, data_dir: str, month_of: str = "invoice_date") -> DataFrame:
    """Smallest and largest exchange rate per currency and month, and their ratio."""
    inv = lg.normalize_invoices(distinct_invoices(read_invoices(spark, data_dir)))
    rate = F.col("root_exchange_rate_value")
    rows = inv.filter(rate.isNotNull() & F.col(month_of).isNotNull())
    out = rows.groupBy("currency", month_start(month_of).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate")
    )
    return out.withColumn(
        "spread", F.when(F.col("min_rate") > 0, F.col("max_rate") / F.col("min_rate"))
    )


def status_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose status and stored cleared date disagree, grouped by status and date."""
    inv = distinct_invoices(read_invoices(spark, data_dir))
    odd = inv.filter(F.col("cleared_date").isNull() != F.coalesce(F.col("status") == F.lit("OPEN"), F.lit(False)))
    return odd.groupBy("status", "cleared_date").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min("invoice_date").alias("min_invoice_date"),
        F.max("invoice_date").alias("max_invoice_date"),
    )


def column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw joined invoice-payment rows whose payment carries another company."""
    inv = distinct_invoices(read_invoices(spark, data_dir)).select("id", "company_id")
    pay = distinct_payments(read_payments(spark, data_dir)).select(
        F.col("invoice_id").alias("id"), F.col("company_id").alias("company_id_pmt")
    )
    joined = inv.join(pay, "id", "left")
    mismatch = F.col("company_id_pmt").isNotNull() & F.coalesce(
        F.col("company_id_pmt") != F.col("company_id"), F.lit(True)
    )
    out = joined.agg(F.count(F.lit(1)).alias("rows"), F.count_if(mismatch).alias("mismatched"))
    return out.select(
        F.lit("company_id").alias("column_name"),
        "rows",
        "mismatched",
        F.try_divide(F.col("mismatched").cast("double"), F.col("rows").cast("double")).alias("share"),
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of over-invoice, negligible, overpaying and partial payments, and early collection."""
    led = lg.build_ledger(read_invoices(spark, data_dir), read_payments(spark, data_dir))
    rows = led.cumulative
    c = F.col
    paid = c("payment_id").isNotNull()

    def share_all(pred):
        return F.avg(F.coalesce(pred, F.lit(False)).cast("double"))

    def share_paid(pred):
        return F.avg(F.when(paid, F.coalesce(pred, F.lit(False)).cast("double")))

    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(paid).alias("paid_rows"),
        share_all(c("converted_amount_pmt") > c("converted_amount_inv")).alias("over_invoice_usd_share"),
        share_all(c("amount_pmt_pct") <= 0.0001).alias("negligible_share"),
        share_all(c("amount_pmt_pct_cum") > 1).alias("overpaid_share"),
        share_paid(c("amount_pmt_pct") < 1).alias("partial_share"),
        F.avg(F.when(paid, c("amount_pmt_pct"))).alias("mean_pct"),
        F.min(F.when(paid, c("amount_pmt_pct"))).alias("min_pct"),
    )
    early = led.rows.filter(c("amount_pmt_pct_cum") == 1).agg(
        F.avg((month_start("transaction_date") < c("invoice_month")).cast("double")).alias(
            "collected_before_open_share"
        )
    )
    return with_scalars(stats, early)


def cleared_vs_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected against uncollected invoices: clearing share and delay, and share paid."""
    led = lg.build_ledger(read_invoices(spark, data_dir), read_payments(spark, data_dir))
    ends = end_state(led.rows)
    months = month_diff("invoice_date", "cleared_date")
    cleared = F.col("status") == F.lit("CLEARED")
    periods = F.try_divide(months.cast("double"), (F.col("months_allowed") + 1).cast("double"))
    return ends.groupBy("collected").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(F.coalesce(cleared, F.lit(False)).cast("double")).alias("cleared_share"),
        F.avg(months.cast("double")).alias("mean_months_to_clear"),
        F.avg(periods).alias("mean_periods_to_clear"),
        F.avg("amount_pmt_pct_cum").alias("mean_paid_share"),
        F.avg(F.when(cleared, F.col("amount_pmt_pct_cum"))).alias("mean_paid_share_cleared"),
    )


def window_coverage(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULTS.due_cutoff) -> DataFrame:
    """How invoice dates fit the payment window: due after it ends, due before the cutoff, opened oddly."""
    inv = distinct_invoices(read_invoices(spark, data_dir))
    window = payment_window(read_payments(spark, data_dir))
    rows = with_scalars(inv, window)
    due_month = month_start("due_date")
    inv_month = month_start("invoice_date")
    has_due = F.col("due_date").isNotNull()
    stats = rows.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg(F.when(has_due, (due_month > F.col("last_complete_month")).cast("double"))).alias(
            "due_after_data_share"
        ),
        F.count_if(F.col("due_date") < F.lit(cutoff)).alias("due_before_cutoff"),
        F.count_if(inv_month > due_month).alias("opened_after_due"),
        F.count_if(inv_month < F.col("first_month")).alias("opened_before_payments"),
    )
    return with_scalars(window, stats).select(
        "first_month",
        "last_complete_month",
        "invoices",
        "due_after_data_share",
        "due_before_cutoff",
        "opened_after_due",
        "opened_before_payments",
    )


def payment_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their payment date payment rows arrive."""
    pay = distinct_payments(read_payments(spark, data_dir))
    lag = F.datediff(F.to_date("received_at"), F.col("transaction_date")).cast("int")
    return value_counts(pay, lag, "lag_days", "payments")
