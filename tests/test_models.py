"""Model, scoring and evaluation jobs: the laws their results must obey, and small worked cases."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cashcast.operators import evaluation as ev
from cashcast.operators import models as md
from cashcast.plans.ingest import source_manifest


def test_rate_to_month_examples(spark):
    df = spark.createDataFrame([(1.0,), (0.4,), (0.25,), (0.0,), (-0.1,), (None,)], "v double")
    got = [r[0] for r in df.select(ev.rate_to_month("v", "rate")).collect()]
    assert got == [1, 2, 4, None, None, None]
    months = spark.createDataFrame([(2.5,), (3.5,), (1.2,)], "v double")
    assert [r[0] for r in months.select(ev.rate_to_month("v", "month")).collect()] == [2, 4, 1]


def test_best_run_example(spark):
    runs = spark.createDataFrame(
        [(1, 0.2, 0.1), (2, 0.2, 0.3), (3, 0.4, 0.9), (4, None, 1.0), (5, float("nan"), 2.0)],
        "run_id long, monthly_mape_test double, test_r2 double",
    )
    assert [r["run_id"] for r in ev.best_run(runs).collect()] == [2]
    none = runs.filter(F.col("run_id") >= 4)
    assert ev.best_run(none).count() == 0
    tied = spark.createDataFrame([(7, 0.1, None), (3, 0.1, None), (9, 0.1, float("nan"))], "run_id long, monthly_mape_test double, test_r2 double")
    assert [r["run_id"] for r in ev.best_run(tied).collect()] == [3]


def test_weighted_metrics_match_brute_force(spark):
    rows = [("a", 1.0, 0.5, 2.0), ("a", 0.0, 0.25, 1.0), ("a", 0.5, 0.5, 0.5), ("b", 2.0, 1.0, 1.0), ("b", -2.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "g string, y double, p double, w double")
    got = {r["g"]: r for r in ev.regression_metrics(df, "y", "p", "w", by=["g"]).collect()}
    for g in ("a", "b"):
        part = [r for r in rows if r[0] == g]
        sw = sum(r[3] for r in part)
        mean = sum(r[3] * r[1] for r in part) / sw
        sse = sum(r[3] * (r[1] - r[2]) ** 2 for r in part)
        sst = sum(r[3] * (r[1] - mean) ** 2 for r in part)
        logs = [r for r in part if r[1] > -1 and r[2] > -1]
        rmsle = math.sqrt(sum(r[3] * (math.log1p(r[2]) - math.log1p(r[1])) ** 2 for r in logs) / sum(r[3] for r in logs))
        assert got[g]["rows"] == len(part)
        assert got[g]["mae"] == pytest.approx(sum(r[3] * abs(r[1] - r[2]) for r in part) / sw)
        assert got[g]["mse"] == pytest.approx(sse / sw)
        assert got[g]["r2"] == pytest.approx(1 - sse / sst)
        assert got[g]["rmsle"] == pytest.approx(rmsle)


def test_forecast_error_worked_case(spark):
    # Forecast months 1, 1, 2, 3 with shares .1 .2 .3 .4; collected in months 1, 2, 2, null.
    rows = [(1, 1, 0.1), (1, 2, 0.2), (2, 2, 0.3), (3, None, 0.4)]
    df = spark.createDataFrame(rows, "f int, a int, s double")
    got = {r["month"]: r for r in ev.forecast_error(df, "f", "a", "s").collect()}
    assert got[1]["forecast_share"] == pytest.approx(0.3) and got[1]["actual_share"] == pytest.approx(0.1)
    assert got[2]["actual_share"] == pytest.approx(0.5)
    assert got[3]["actual_share"] is None
    assert got[1]["error"] == pytest.approx((0.2 + 0.2) / 1.0)
    matched = {r["month"]: r for r in ev.forecast_error(df, "f", "a", "s", matched_only=True).collect()}
    assert set(matched) == {1, 2}
    assert matched[1]["error"] == pytest.approx(0.4 / 0.6)


def test_source_manifest_counts_every_row(spark, small_dir):
    rows = source_manifest(spark, small_dir).collect()
    for name in ("invoices", "invoice_payments"):
        part = [r for r in rows if r["source_table"] == name]
        assert part
        assert sum(r["rows"] for r in part) == spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).count()
        for r in part:
            assert r["file_size"] == os.path.getsize(r["file_path"].replace("file:", ""))


def test_fits_see_alike_rows_once(spark, monkeypatch):
    """Boosting is given one row for all that are alike; the other families see every row."""
    rows = [(n % 3 / 2, n % 2 / 4 + n % 3 / 5, 1.0 + n % 5) for n in range(600)]
    table = spark.createDataFrame(rows, "due_per_month double, collected_per_month double, inv_company_weight double")
    s, fitted_on, estimator = md.ModelSettings(), {}, md.estimator

    def watched(algorithm, settings):
        regressor = estimator(algorithm, settings)
        fit = regressor.fit

        def counted(examples):
            fitted_on[algorithm] = examples.count()
            return fit(examples)

        regressor.fit = counted
        return regressor

    assembled, _ = md.assemble(table, s.predictors)
    plain = estimator("ridge", s).fit(assembled)
    monkeypatch.setattr(md, "estimator", watched)
    models = md.fit_assembled(assembled, s.algorithms, s)
    assert fitted_on == {"ridge": 600, "generalized_linear": 600, "random_forest": 600, "gradient_boosting": 6}
    assert models["ridge"].coefficients[0] == pytest.approx(plain.coefficients[0], abs=1e-4)
    assert models["ridge"].intercept == pytest.approx(plain.intercept, abs=1e-4)


def test_large_tables_sum_alike_rows_in_parts(spark):
    """Made-up rows of six examples: none is lost, and linear fits stay close to those on single rows."""
    rows = [(n % 3 / 2, n % 2 / 4 + n % 3 / 5, 1.0 + n % 50) for n in range(3000)]
    table = spark.createDataFrame(rows, "due_per_month double, collected_per_month double, inv_company_weight double")
    s = md.ModelSettings()
    assembled, _ = md.assemble(table, s.predictors)
    assert md.fitted_rows(assembled, s).count() == 3000
    summed = md.fitted_rows(assembled, s, singly=2999, parts=40)
    assert 6 < summed.count() <= 6 * 40
    assert summed.agg(F.sum(s.weight_column)).first()[0] == sum(r[2] for r in rows)
    for algorithm in ("ridge", "generalized_linear"):
        single, parts = (md.estimator(algorithm, s).fit(x) for x in (assembled, summed))
        assert parts.coefficients[0] == pytest.approx(single.coefficients[0], abs=1e-3)
        assert parts.intercept == pytest.approx(single.intercept, abs=1e-3)
