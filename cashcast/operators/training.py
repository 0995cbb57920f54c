"""Outcomes, labels, company weights and time folds for model training.

Per-invoice work is a single aggregate over the ledger, which is already
partitioned by invoice: it yields the collected date, the drawn forecast
month, the final state and the payment state as of that month together.
Company totals, row counts and per-date counts are small aggregates joined
back through size-checked broadcasts, so the dominant company never lands
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.config import DEFAULTS, Settings
from cashcast.functions import draw_month, month_diff, round_even
from cashcast.operators.features import date_features, remaining_share
from cashcast.operators.joins import join_small, with_scalars
from cashcast.operators.ledger import INVOICE_HEADER
from cashcast.operators.rules import Rule, apply_rules, rule_report
from cashcast.sources.tables import distinct_payments

#: Ledger columns that outcomes and predictors are made from.
LEDGER_INPUT = [*INVOICE_HEADER, "final_date_open", "transaction_date", "amount_pmt_pct_cum"]

#: Ledger columns that the outcome rules are decided by.
RULE_INPUT = ["invoice_id", "currency", "status", "invoice_date", "cleared_date", "transaction_date", "amount_pmt_pct_cum"]

OUTCOME_COLUMNS = [
    "invoice_id",
    "company_id",
    "customer_id",
    "currency",
    "status",
    "invoice_date",
    "due_date",
    "cleared_date",
    "invoice_month",
    "months_allowed",
    "final_date_open",
    "collected_date",
    "forecast_date",
    "amount_inv",
    "root_exchange_rate_value_inv",
    "final_remaining_inv_pct",
]

TRAINING_COLUMNS = [
    "invoice_id",
    "company_id",
    "customer_id",
    "currency",
    "status",
    "invoice_date",
    "due_date",
    "cleared_date",
    "collected_date",
    "final_date_open",
    "forecast_date",
    "amount_inv",
    "root_exchange_rate_value_inv",
    "converted_amount_inv",
    "months_allowed",
    "months_open",
    "month_due",
    "due_per_month",
    "amount_pmt_pct_cum",
    "remaining_inv_pct",
    "final_remaining_inv_pct",
    "inv_pct_of_company_total",
    "inv_company_weight",
    "month_collected",
    "collected_per_month",
    "forecast_date_fold",
    "split",
]


def incomplete_month_rules(s: Settings = DEFAULTS) -> list[Rule]:
    return [(f"Incomplete month ({s.training_cutoff:%Y-%m})", F.col("transaction_date") >= F.lit(s.training_cutoff))]


def drop_incomplete_month(payments: DataFrame, s: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Distinct payments dated before the cutoff (or undated), and the one-row report."""
    pay = distinct_payments(payments)
    rules = incomplete_month_rules(s)
    return apply_rules(pay, rules), rule_report(pay, rules, "Filtering", "payments")


def outcome_candidates(ledger: DataFrame, s: Settings = DEFAULTS, forecast: str | None = None) -> DataFrame:
    """One row per ledger invoice with its outcome and its predictors as of the forecast date.

    The forecast date is drawn from the months the invoice was open (up to
    its collected date, else its last open date) unless ``forecast`` names a
    per-row date column to use instead. Predictors use every ledger row of
    the invoice dated strictly before the forecast date (or still at share 0).
    """
    rows = ledger.withColumn(
        "collected_date",
        F.min(F.when(F.col("amount_pmt_pct_cum") == 1, F.col("transaction_date"))).over(Window.partitionBy("invoice_id")),
    )
    if forecast is None:
        drawn = F.coalesce(
            draw_month("invoice_id", "invoice_date", "collected_date", s.seed),
            draw_month("invoice_id", "invoice_date", "final_date_open", s.seed),
        )
        rows = rows.withColumn("forecast_date", drawn)
    elif forecast != "forecast_date":
        rows = rows.withColumn("forecast_date", F.col(forecast))
    eligible = F.coalesce(
        F.col("forecast_date").isNotNull()
        & ((F.col("transaction_date") < F.col("forecast_date")) | (F.col("amount_pmt_pct_cum") == 0)),
        F.lit(False),
    )
    # Texts are the same in all rows of an invoice. Grouped on, they leave fixed-width values, which Spark aggregates by hashing.
    texts = ["company_id", "customer_id", "currency", "status"]
    header = [c for c in INVOICE_HEADER if c not in ("invoice_id", *texts)] + ["final_date_open", "collected_date", "forecast_date"]
    share = F.col("amount_pmt_pct_cum")
    out = rows.groupBy("invoice_id", *texts).agg(
        *[F.any_value(c).alias(c) for c in header],
        F.max_by(share, F.col("transaction_date")).alias("_final_cum"),
        F.max_by(share, F.when(eligible, F.col("transaction_date"))).alias("amount_pmt_pct_cum"),
    )
    out = out.withColumn("final_remaining_inv_pct", F.lit(1.0) - F.coalesce(F.col("_final_cum"), F.lit(0.0))).drop("_final_cum")
    out = date_features(out, "forecast_date")
    has_date = F.col("forecast_date").isNotNull()
    return out.withColumn("remaining_inv_pct", F.when(has_date, remaining_share()))


def ruled_outcomes(ledger: DataFrame) -> DataFrame:
    """One row per ledger invoice with only what the outcome rules read, for their report."""
    collected = F.when(F.col("amount_pmt_pct_cum") == 1, F.col("transaction_date"))
    return ledger.groupBy("invoice_id", "currency", "status").agg(
        F.any_value("invoice_date").alias("invoice_date"),
        F.any_value("cleared_date").alias("cleared_date"),
        F.min(collected).alias("collected_date"),
    )


def outcome_rules(s: Settings = DEFAULTS) -> list[Rule]:
    c = F.col
    return [
        ("Collected < opened", c("collected_date") < c("invoice_date")),
        ("Collected, not cleared", c("collected_date").isNotNull() & (c("status") != F.lit("CLEARED"))),
        ("Cleared < collected", c("cleared_date") < c("collected_date")),
        (
            "Opened outside of collections date range: could be missing payments",
            (c("invoice_date") < c("_min_collected")) | (c("invoice_date") > c("_max_collected")),
        ),
        (f"{s.thin_currency} currency: not enough rows", c("currency") == F.lit(s.thin_currency)),
    ]


def filter_outcomes(candidates: DataFrame, s: Settings = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Outcome rules with their report; the collected-date range is a broadcast one-row aggregate."""
    bounds = candidates.agg(
        F.min("collected_date").alias("_min_collected"), F.max("collected_date").alias("_max_collected")
    )
    framed = with_scalars(candidates, bounds)
    rules = outcome_rules(s)
    kept = apply_rules(framed, rules).drop("_min_collected", "_max_collected")
    report = rule_report(framed, rules, "Filtering", "preprocessed invoices")
    return kept, report


def company_share(df: DataFrame) -> DataFrame:
    """USD amount of each row as a share of its company's total over all rows."""
    df = df.withColumn(
        "converted_amount_inv", F.col("amount_inv") * F.col("root_exchange_rate_value_inv")
    )
    totals = df.groupBy("company_id").agg(F.sum("converted_amount_inv").alias("converted_amount_inv_company"))
    out = join_small(df, totals, "company_id", "left")
    return out.withColumn(
        "inv_pct_of_company_total",
        F.try_divide(F.col("converted_amount_inv"), F.col("converted_amount_inv_company")),
    )


def company_weights(df: DataFrame) -> DataFrame:
    """Weights that give every company the same total and sum to the row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("company_id").alias("_c")
    )
    out = with_scalars(df, counts)
    return out.withColumn(
        "inv_company_weight",
        F.try_divide(F.col("inv_pct_of_company_total") * F.col("_n"), F.col("_c").cast("double")),
    ).drop("_n", "_c")


def collection_labels(df: DataFrame) -> DataFrame:
    """Months from the forecast month to the final state, and the share collected per month."""
    end = F.coalesce(F.col("collected_date"), F.col("final_date_open"))
    months = (month_diff("forecast_date", end) + 1).cast("int")
    return df.withColumn("month_collected", months).withColumn(
        "collected_per_month",
        F.try_divide(
            F.col("remaining_inv_pct") - F.col("final_remaining_inv_pct"),
            F.col("month_collected").cast("double"),
        ),
    )


def time_folds(df: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Folds 0..n from the average-rank percentile of the forecast date, and the split they define.

    Ranks are computed on the per-date counts (one row per distinct date),
    never on invoice rows, then joined back.
    """
    per_date = df.filter(F.col("forecast_date").isNotNull()).groupBy("forecast_date").agg(
        F.count(F.lit(1)).alias("_same")
    )
    # Dates form a small table (one row per calendar date at most), so a global order is cheap.
    before = F.coalesce(
        F.sum("_same").over(Window.orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    total = F.sum("_same").over(Window.partitionBy(F.lit(1)))
    ranked = per_date.withColumn("_before", before).withColumn("_total", total)
    pct = (F.col("_before") + (F.col("_same") + 1) / 2.0) / F.col("_total")
    folds = ranked.select(
        "forecast_date", round_even(pct * s.time_folds).cast("int").alias("forecast_date_fold")
    )
    out = join_small(df, folds, "forecast_date", "left")
    fold = F.col("forecast_date_fold")
    split = (
        F.when(fold <= s.last_train_fold, F.lit("train"))
        .when(fold <= s.last_test_fold, F.lit("test"))
        .when(fold.isNotNull(), F.lit("validation"))
    )
    return out.withColumn("split", split)
