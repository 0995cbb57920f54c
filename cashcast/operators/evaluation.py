"""Forecast evaluation: weighted fit metrics, monthly cash forecast error, month conversion.

Every metric is a single grouped aggregate over the scored rows, so the
work is a map-side partial aggregate followed by a shuffle of a handful of
partial sums per split (or per split and month); nothing grows with the
number of rows except the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.functions import reciprocal, round_even
from cashcast.operators.joins import with_scalars

SPLITS = ["train", "test", "validation"]


def rate_to_month(value, target: str = "rate") -> Column:
    """Whole month in which an invoice is expected to be collected; month 1 is the forecast month.

    ``target='rate'``: ``1 / value`` rounded half to even, null when the rate
    is null or at most 0. ``target='month'``: ``value`` rounded half to even.
    A month too large for an int is null.
    """
    v = F.col(value) if isinstance(value, str) else value
    if target == "rate":
        month = F.when(v > 0, round_even(reciprocal(v)))
    elif target == "month":
        month = round_even(v.cast("double"))
    else:
        raise ValueError(f"target must be 'rate' or 'month', not {target!r}")
    return month.try_cast("int")


def regression_metrics(
    scored: DataFrame, label: str, prediction: str, weight: str, by: list[str] | None = None
) -> DataFrame:
    """Weighted mae, mse, rmse, r2 and rmsle of ``prediction`` against ``label``, per group.

    Sums are taken in one pass; r2 uses the identity
    ``sum(w (y - m)^2) = sum(w y^2) - (sum(w y))^2 / sum(w)`` so the weighted
    mean needs no second pass. rmsle covers rows where both values exceed -1.
    """
    by = by or []
    y, p, w = F.col(label).cast("double"), F.col(prediction).cast("double"), F.col(weight).cast("double")
    err = y - p
    log_ok = (p > -1) & (y > -1)
    log_err = F.log1p(p) - F.log1p(y)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(w).alias("_sw"),
        F.sum(w * F.abs(err)).alias("_sae"),
        F.sum(w * err * err).alias("_sse"),
        F.sum(w * y).alias("_swy"),
        F.sum(w * y * y).alias("_swyy"),
        (F.min(y) < F.max(y)).alias("_varied"),
        F.sum(F.when(log_ok, w)).alias("_swl"),
        F.sum(F.when(log_ok, w * log_err * log_err)).alias("_ssl"),
    )
    sst = F.col("_swyy") - F.col("_swy") * F.col("_swy") / F.col("_sw")
    mse = F.try_divide(F.col("_sse"), F.col("_sw"))
    return agg.select(
        *by,
        F.col("rows"),
        F.try_divide(F.col("_sae"), F.col("_sw")).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.col("_varied") & (sst != 0), 1 - F.col("_sse") / sst).alias("r2"),
        F.sqrt(F.try_divide(F.col("_ssl"), F.col("_swl"))).alias("rmsle"),
    )


def forecast_error(
    rows: DataFrame,
    forecast: str,
    actual: str,
    share: str = "inv_pct_of_company_total",
    by: list[str] | None = None,
    matched_only: bool = False,
) -> DataFrame:
    """Monthly cash forecast error, companies pooled, as one ratio of sums per group.

    ``F(m)`` and ``A(m)`` sum ``share`` over rows forecast for month ``m`` and
    rows actually collected in month ``m``. One row per group and forecast
    month; ``error = sum |A(m) - F(m)| / sum F(m)``. By default every forecast
    month counts in the denominator and a month nobody was collected in has a
    null actual share; with ``matched_only`` only months present on both sides
    count, which is the notebook's benchmark form.
    """
    by = by or []
    fc = (
        rows.filter(F.col(forecast).isNotNull())
        .groupBy(*by, F.col(forecast).cast("int").alias("month"))
        .agg(F.sum(share).alias("forecast_share"))
    )
    ac = (
        rows.filter(F.col(actual).isNotNull())
        .groupBy(*by, F.col(actual).cast("int").alias("month"))
        .agg(F.sum(share).alias("actual_share"))
    )
    # Both sides hold one row per group and month, a few hundred rows at most.
    buckets = fc.join(F.broadcast(ac), [*by, "month"], "inner" if matched_only else "left")
    totals = buckets.groupBy(*by).agg(
        F.try_divide(
            F.sum(F.abs(F.col("actual_share") - F.col("forecast_share"))), F.sum("forecast_share")
        ).alias("error")
    )
    out = buckets.join(F.broadcast(totals), by, "left") if by else with_scalars(buckets, totals)
    return out.select(*by, "month", "forecast_share", "actual_share", "error")


def best_run(runs: DataFrame, sort_column: str = "monthly_mape_test") -> DataFrame:
    """The run with the smallest ``sort_column``; ties go to the larger test r2, then the smaller run id.

    Runs whose ``sort_column`` is null or NaN are not eligible; null or NaN
    test r2 counts as smallest. The pick is a global ``max_by`` over a
    struct key, a single partial aggregate rather than a sort of the runs.
    """
    metric = F.col(sort_column)
    r2 = F.col("test_r2")
    r2_key = F.when(r2.isNull() | F.isnan(r2), F.lit(float("-inf"))).otherwise(r2)
    eligible = runs.filter(metric.isNotNull() & ~F.isnan(metric))
    key = F.struct((-metric).alias("m"), r2_key.alias("r2"), (-F.col("run_id")).alias("id"))
    record = F.struct(*[F.col(c) for c in runs.columns])
    picked = eligible.agg(F.max_by(record, key).alias("_run")).filter(F.col("_run").isNotNull())
    return picked.select("_run.*")
