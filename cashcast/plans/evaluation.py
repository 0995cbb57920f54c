"""Evaluation jobs: the due-date yardstick, monthly forecast error, month conversion, run choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.functions import reciprocal, round_even
from cashcast.operators import evaluation as ev
from cashcast.plans.training import training_build
from cashcast.sources.tables import read_table

WEIGHT = "inv_company_weight"
SHARE = "inv_pct_of_company_total"


def split_rows(table: DataFrame) -> DataFrame:
    """Training rows that belong to a split."""
    return table.filter(F.col("split").isNotNull())


def labelled_rows(table: DataFrame, label: str = "collected_per_month") -> DataFrame:
    """Training rows with a split and a non-null label, the rows models are fit and scored on."""
    return split_rows(table).filter(F.col(label).isNotNull())


def benchmark_metrics(table: DataFrame) -> DataFrame:
    """Weighted fit of the due-date rule (``due_per_month``) to the monthly collection rate, per split."""
    return ev.regression_metrics(
        labelled_rows(table), "collected_per_month", "due_per_month", WEIGHT, by=["split"]
    )


def benchmark_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mae, mse, rmse, r2 and rmsle per split of the due-date rule, the yardstick for models."""
    return benchmark_metrics(training_build(spark, data_dir).table)


def monthly_error(table: DataFrame, forecast: str = "month_due") -> DataFrame:
    """Per split and forecast month, forecast and collected company share and the split's error.

    An uncollected invoice counts in its last open month (``month_collected``).
    """
    return ev.forecast_error(split_rows(table), forecast, "month_collected", SHARE, by=["split"])


def monthly_forecast_error(spark: SparkSession, data_dir: str, forecast: str = "month_due") -> DataFrame:
    """Monthly cash forecast error per split with the due month as the forecast."""
    return monthly_error(training_build(spark, data_dir).table, forecast)


def due_date_error(table: DataFrame, split: str = "validation") -> DataFrame:
    """The notebook's benchmark: due-date forecast months against months implied by the collection rate."""
    rows = table.filter(F.col("split") == F.lit(split))
    rate = F.col("collected_per_month")
    framed = rows.select(
        F.col(SHARE),
        round_even(reciprocal("due_per_month")).cast("int").alias("_forecast"),
        F.when(rate.isNotNull() & (rate != 0), round_even(reciprocal(rate))).cast("int").alias("_actual"),
    )
    return ev.forecast_error(framed, "_forecast", "_actual", SHARE, matched_only=True)


def due_date_benchmark(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """Monthly forecast error of the due date alone on one split, months matched on both sides."""
    return due_date_error(training_build(spark, data_dir).table, split)


def months_from_values(table: DataFrame, target: str = "rate") -> DataFrame:
    """Each split row's label read as a prediction and turned into its collection month."""
    value = "collected_per_month" if target == "rate" else "month_collected"
    return split_rows(table).select(
        "invoice_id",
        "split",
        F.col(value).cast("double").alias("value"),
        ev.rate_to_month(F.col(value), target).alias("predicted_month"),
    )


def rate_to_month(spark: SparkSession, data_dir: str, target: str = "rate") -> DataFrame:
    """Collection month implied by a monthly rate (or a month), shown on the training labels."""
    return months_from_values(training_build(spark, data_dir).table, target)


RUN_COLUMNS = [
    "run_id",
    "created_at",
    "algorithm",
    "distribution",
    "response",
    "predictors",
    "monthly_mape_test",
    "test_r2",
]


def select_best_run(spark: SparkSession, data_dir: str, sort_column: str = "monthly_mape_test") -> DataFrame:
    """The logged run with the lowest test forecast error, ties to the higher test r2."""
    return ev.best_run(read_table(spark, data_dir, "model_runs"), sort_column).select(*RUN_COLUMNS)
