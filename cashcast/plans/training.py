"""Training-set jobs: outcomes, labels, weights, folds, splits and their audits."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.config import DEFAULTS, Settings
from cashcast.operators import checks as ck
from cashcast.operators import ledger as lg
from cashcast.operators import training as tr
from cashcast.operators.rules import stack_reports
from cashcast.sources.tables import read_invoices, read_payments
from cashcast.operators.profiling import profile
from cashcast.storage import cut_lineage, intermediate_tables, new_output_dir, new_version, store_tables, write_tables
from cashcast.operators.joins import with_scalars


@dataclass
class TrainingBuild:
    payments_report: DataFrame  # incomplete-month filter report
    ledger: lg.Ledger  # ledger built on the training payments, with the columns that outcomes need
    candidates: DataFrame  # one row per training-ledger invoice, before outcome rules
    outcomes: DataFrame  # after outcome rules, with predictors
    outcome_report: DataFrame
    table: DataFrame  # the training table, TRAINING_COLUMNS

    def filter_report(self) -> DataFrame:
        """Every rule applied while building the training set, in order, numbered."""
        return every_rule(self.payments_report, self.ledger, self.outcome_report)


def every_rule(payments_report: DataFrame, ledger: lg.Ledger, outcome_report: DataFrame) -> DataFrame:
    """The reports of a training build stacked in the order in which their rules are applied."""
    led = ledger.inputs
    return stack_reports(
        [
            (payments_report, len(tr.incomplete_month_rules())),
            (led.payment_report, led.n_payment_rules),
            (led.invoice_report, led.n_invoice_rules),
            (outcome_report, len(tr.outcome_rules())),
        ]
    )


def training_ledger(
    invoices: DataFrame, payments: DataFrame, s: Settings, columns: list[str], stored: bool
) -> tuple[lg.Ledger, DataFrame]:
    """The ledger on the training payments with these columns, and the report of the payments left out.

    With ``stored`` the checked inputs, which the filter report counts, are written once.
    """
    pay_kept, pay_report = tr.drop_incomplete_month(payments, s)
    ledger = lg.build_ledger(invoices, pay_kept, s, columns)
    ledger.inputs.payments = pay_kept  # distinct already
    if stored:
        ledger.inputs.store_checked()
    return ledger, pay_report


def build_training(
    invoices: DataFrame, payments: DataFrame, s: Settings = DEFAULTS, materialize: bool = True, reported: bool = False
) -> TrainingBuild:
    """Assemble the training table from raw invoices and payments.

    The per-invoice outcome rows are materialised once (a reliable
    checkpoint) because the outcome rules, company totals, row counts and
    date ranks all aggregate over them; without the cut, each of those would
    rebuild the ledger. ``reported`` is for jobs that read the whole filter report
    too: the checked inputs, which it counts, are then written once as well.
    """
    ledger, pay_report = training_ledger(invoices, payments, s, tr.LEDGER_INPUT, stored=materialize and reported)
    candidates = tr.outcome_candidates(ledger.rows, s)
    if materialize:
        candidates = cut_lineage(candidates, "outcome-candidates")
    outcomes, outcome_report = tr.filter_outcomes(candidates, s)
    table = tr.company_share(outcomes)
    table = tr.company_weights(table)
    table = tr.collection_labels(table)
    table = tr.time_folds(table, s)
    has_date = F.col("forecast_date").isNotNull()
    table = table.withColumn("collected_per_month", F.when(has_date, F.col("collected_per_month")))
    table = table.withColumn("month_collected", F.when(has_date, F.col("month_collected")))
    return TrainingBuild(
        payments_report=pay_report,
        ledger=ledger,
        candidates=candidates,
        outcomes=outcomes,
        outcome_report=outcome_report,
        table=table.select(*tr.TRAINING_COLUMNS),
    )


def training_build(spark: SparkSession, data_dir: str, s: Settings = DEFAULTS, reported: bool = False) -> TrainingBuild:
    return build_training(read_invoices(spark, data_dir), read_payments(spark, data_dir), s, reported=reported)


def build_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """The model training table, checked and stored: one row per invoice with predictors, labels, weights and split.

    Writes ``table`` partitioned by split, ``checks`` and ``filter_report``
    as the next version under ``out_dir``, by default a fresh folder. With ``strict`` a check with violations fails the
    job, and the version before stays the current one.
    """
    with intermediate_tables(spark), new_version(spark, out_dir or new_output_dir(spark, "training-set")) as version:
        store_training_set(training_build(spark, data_dir, reported=True), version)
        if strict:
            ck.raise_on_violations(spark.read.parquet(f"{version}/checks"), "training set")
    return read_training_table(spark, version)


def drop_incomplete_month(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULTS.training_cutoff, out_dir: str | None = None
) -> DataFrame:
    """Distinct payments dated before ``cutoff`` or undated; the rule's report row is written as ``filter_report``."""
    kept, report = tr.drop_incomplete_month(read_payments(spark, data_dir), replace(DEFAULTS, training_cutoff=cutoff))
    store_tables(spark, "incomplete-month", {"filter_report": report}, out_dir)
    return kept.select(
        "payment_id",
        "amount",
        "root_exchange_rate_value",
        "transaction_date",
        "invoice_id",
        "company_id",
        "converted_amount",
        "payment_seq",
        "received_at",
    )


def invoice_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One outcome row per training invoice after the outcome rules, whose report is written as ``filter_report``."""
    build = training_build(spark, data_dir)
    store_tables(spark, "invoice-outcomes", {"filter_report": build.outcome_report}, out_dir)
    return build.outcomes.select(*tr.OUTCOME_COLUMNS)


def outcome_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit report of the outcome rules."""
    return training_build(spark, data_dir).outcome_report


def training_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule applied while building the training set, labelled by stage and dataset.

    The rules see the same rows as in a build of the training table, but predictors, labels and folds are not made.
    """
    ledger, payments_report = training_ledger(
        read_invoices(spark, data_dir), read_payments(spark, data_dir), DEFAULTS, tr.RULE_INPUT, stored=True
    )
    # No rule reads the date of an unpaid invoice's row, so the base rows do.
    outcomes = cut_lineage(tr.ruled_outcomes(ledger.base_rows), "ruled-outcomes")
    return every_rule(payments_report, ledger, tr.filter_outcomes(outcomes)[1])


def company_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training invoice's USD amount as a share of its company's total."""
    outcomes = training_build(spark, data_dir).outcomes
    return tr.company_share(outcomes).select(
        "invoice_id", "company_id", "converted_amount_inv", "converted_amount_inv_company", "inv_pct_of_company_total"
    )


def company_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights giving every company the same total, summing to the row count."""
    return training_build(spark, data_dir).table.select(
        "invoice_id", "company_id", "inv_pct_of_company_total", "inv_company_weight"
    )


def collection_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months to the final state and the share collected per month."""
    return training_build(spark, data_dir).table.select("invoice_id", "forecast_date", "month_collected", "collected_per_month")


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered folds and the split they define."""
    return training_build(spark, data_dir).table.select("invoice_id", "forecast_date", "forecast_date_fold", "split")


def feature_checks(outcomes: DataFrame, features: DataFrame) -> DataFrame:
    """Forecast date present and not before the invoice month; one feature row per invoice; none lost."""
    o = outcomes.agg(
        F.count_if(F.col("forecast_date").isNull()).alias("a"),
        F.count_if(F.coalesce(F.col("forecast_date") < F.col("invoice_month"), F.lit(False))).alias("b"),
    )
    f = features.agg((F.count(F.lit(1)) - F.count_distinct("invoice_id")).alias("c"))
    lost = outcomes.select("invoice_id").join(features.select("invoice_id"), "invoice_id", "left_anti").agg(
        F.count(F.lit(1)).alias("d")
    )
    row = with_scalars(with_scalars(o, f), lost)
    pairs = [
        F.struct(F.lit(n).alias("check"), F.col(c).cast("long").alias("violations"))
        for n, c in [
            ("missing_forecast_date", "a"),
            ("forecast_before_invoice_month", "b"),
            ("duplicate_invoice", "c"),
            ("invoices_lost", "d"),
        ]
    ]
    return row.select(F.inline(F.array(*pairs)))


def validate_features(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Checks of the training feature rows against their outcome rows."""
    build = training_build(spark, data_dir)
    report = feature_checks(build.outcomes, build.table)
    return ck.raise_on_violations(report, "feature checks") if strict else report


def training_set_checks(table: DataFrame) -> DataFrame:
    """One row per invoice, company shares summing to 1, labels present, no OPEN invoice collected."""
    dup = table.agg((F.count(F.lit(1)) - F.count_distinct("invoice_id")).alias("a"))
    shares = (
        table.groupBy("company_id")
        .agg(F.sum("inv_pct_of_company_total").alias("s"))
        .agg(F.count_if(F.abs(F.col("s") - 1) > 1e-9).alias("b"))
    )
    rest = table.agg(
        F.count_if(F.col("forecast_date").isNotNull() & F.col("collected_per_month").isNull()).alias("c"),
        F.count_if((F.col("status") == "OPEN") & F.col("collected_date").isNotNull()).alias("d"),
    )
    row = with_scalars(with_scalars(dup, shares), rest)
    pairs = [
        F.struct(F.lit(n).alias("check"), F.col(c).cast("long").alias("violations"))
        for n, c in [
            ("duplicate_invoice", "a"),
            ("company_share_sum_off", "b"),
            ("missing_label", "c"),
            ("open_with_collected_date", "d"),
        ]
    ]
    return row.select(F.inline(F.array(*pairs)))


def validate_training_set(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Checks of the finished training table."""
    report = training_set_checks(training_build(spark, data_dir).table)
    return ck.raise_on_violations(report, "training set checks") if strict else report


SPLIT_COLUMNS = [
    "invoice_id",
    "split",
    "forecast_date",
    "forecast_date_fold",
    "months_open",
    "month_due",
    "due_per_month",
    "remaining_inv_pct",
    "inv_company_weight",
    "collected_per_month",
    "month_collected",
]


def read_training_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored training table, all splits."""
    return spark.read.parquet(f"{out_dir}/table").withColumn("split", F.col("split").cast("string")).select(*tr.TRAINING_COLUMNS)


def store_training_set(build: TrainingBuild, out_dir: str) -> None:
    """Write the training table, its checks and the filter report of its build.

    Layout under ``out_dir``: ``table/split=<name>/`` (rows without a split
    under the null partition), ``checks/`` and ``filter_report/``. The checks
    run on the written table, so the ledger is built only once.
    """
    spark = build.table.sparkSession
    build.table.write.partitionBy("split").parquet(f"{out_dir}/table")
    stored = read_training_table(spark, out_dir)
    checks = feature_checks(build.outcomes, stored).unionByName(training_set_checks(stored))
    write_tables({"checks": checks, "filter_report": build.filter_report()}, out_dir)


def store_training_splits(build: TrainingBuild, out_dir: str) -> None:
    """:func:`store_training_set` and each split's column profile, as ``profile/split=<name>/``."""
    spark = build.table.sparkSession
    store_training_set(build, out_dir)
    stored = read_training_table(spark, out_dir)
    splits = [r["split"] for r in stored.select("split").distinct().collect()]
    for name in splits:
        part = stored.filter(F.col("split").isNull() if name is None else F.col("split") == name)
        label = "none" if name is None else name
        profile(part.drop("split")).write.parquet(f"{out_dir}/profile/split={label}")


def read_training_splits(spark: SparkSession, out_dir: str, splits: list[str]) -> DataFrame:
    """Rows of the named splits only; the filter on the partition column prunes the other folders."""
    return spark.read.parquet(f"{out_dir}/table").filter(F.col("split").isin(list(splits)))


def write_training_splits(spark: SparkSession, data_dir: str, splits: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the training table by split with its profiles and filter report; read back the named splits.

    The tables are the next version under ``out_dir``, by default a fresh folder.
    """
    with intermediate_tables(spark), new_version(spark, out_dir or new_output_dir(spark, "training-splits")) as version:
        store_training_splits(training_build(spark, data_dir, reported=True), version)
    return read_training_splits(spark, version, ["train", "test"] if splits is None else splits).select(*SPLIT_COLUMNS)


def invoices_by_forecast_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training invoices per month they are forecast from, with the split that month belongs to."""
    rows = training_build(spark, data_dir).table.filter(F.col("forecast_date").isNotNull())
    return rows.groupBy(F.trunc("forecast_date", "month").alias("forecast_month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.min("split").alias("split")
    )
