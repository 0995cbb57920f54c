"""Reference SQL (DuckDB dialect) for the evaluation jobs, used to test them."""

from cashcast.plans.training_sql import TRAINING_CTES

BENCHMARK_REGRESSION_METRICS_SQL = TRAINING_CTES + """,
r AS (SELECT split, collected_per_month AS y, due_per_month AS p, inv_company_weight AS w
      FROM training WHERE split IS NOT NULL AND collected_per_month IS NOT NULL),
m AS (SELECT split, sum(w * y) / sum(w) AS mean_y FROM r GROUP BY split)
SELECT split, count(*) AS rows,
  sum(w * abs(y - p)) / sum(w) AS mae,
  sum(w * (y - p) ^ 2) / sum(w) AS mse,
  sqrt(sum(w * (y - p) ^ 2) / sum(w)) AS rmse,
  CASE WHEN sum(w * (y - mean_y) ^ 2) = 0 THEN NULL ELSE 1 - sum(w * (y - p) ^ 2) / sum(w * (y - mean_y) ^ 2) END AS r2,
  sqrt(sum(w * (ln(1 + p) - ln(1 + y)) ^ 2) FILTER (WHERE p > -1 AND y > -1)
       / sum(w) FILTER (WHERE p > -1 AND y > -1)) AS rmsle
FROM r JOIN m USING (split) GROUP BY split"""

MONTHLY_FORECAST_ERROR_SQL = TRAINING_CTES + """,
r AS (SELECT * FROM training WHERE split IS NOT NULL),
f AS (SELECT split, month_due AS month, sum(inv_pct_of_company_total) AS forecast_share
      FROM r WHERE month_due IS NOT NULL GROUP BY 1, 2),
a AS (SELECT split, month_collected AS month, sum(inv_pct_of_company_total) AS actual_share
      FROM r WHERE month_collected IS NOT NULL GROUP BY 1, 2),
b AS (SELECT f.split, f.month, forecast_share, actual_share FROM f LEFT JOIN a USING (split, month)),
e AS (SELECT split, sum(abs(actual_share - forecast_share)) / sum(forecast_share) AS error FROM b GROUP BY split)
SELECT split, CAST(month AS INTEGER) AS month, forecast_share, actual_share, error FROM b JOIN e USING (split)"""

DUE_DATE_BENCHMARK_SQL = TRAINING_CTES + """,
r AS (SELECT * FROM training WHERE split = 'validation'),
f AS (SELECT CAST(round_even(1.0 / due_per_month, 0) AS INTEGER) AS month, sum(inv_pct_of_company_total) AS forecast_share
      FROM r WHERE due_per_month IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(round_even(1.0 / collected_per_month, 0) AS INTEGER) AS month,
             sum(inv_pct_of_company_total) AS actual_share
      FROM r WHERE collected_per_month IS NOT NULL AND collected_per_month <> 0 GROUP BY 1),
b AS (SELECT month, forecast_share, actual_share FROM f JOIN a USING (month))
SELECT month, forecast_share, actual_share,
       (SELECT sum(abs(actual_share - forecast_share)) / sum(forecast_share) FROM b) AS error
FROM b"""

RATE_TO_MONTH_SQL = TRAINING_CTES + """
SELECT invoice_id, split, CAST(collected_per_month AS DOUBLE) AS value,
       CASE WHEN collected_per_month > 0 THEN CAST(round_even(1.0 / collected_per_month, 0) AS INTEGER) END AS predicted_month
FROM training WHERE split IS NOT NULL"""

SELECT_BEST_RUN_SQL = """
SELECT run_id, created_at, algorithm, distribution, response, predictors, monthly_mape_test, test_r2
FROM model_runs
WHERE monthly_mape_test IS NOT NULL AND NOT isnan(monthly_mape_test)
ORDER BY monthly_mape_test ASC,
         CASE WHEN test_r2 IS NULL OR isnan(test_r2) THEN '-inf'::DOUBLE ELSE test_r2 END DESC,
         run_id ASC
LIMIT 1"""
