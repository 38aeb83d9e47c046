"""DuckDB SQL reference queries for the jobs in `chronopanel.jobs.backtests`."""

from chronopanel.plans.series_sql import CUTOFFS, ERROR_METRICS

BACKTEST_SUPPLIED_MODEL = f"""
WITH {CUTOFFS},
trained AS (
    SELECT c.site_id, cutoff_date, count(x)::INT AS n_train, list_avg(list(x ORDER BY obs_date DESC)[:4]) AS yhat
    FROM cutoffs c LEFT JOIN valued v ON v.site_id = c.site_id AND obs_date <= cutoff_date GROUP BY 1, 2
),
tested AS (
    SELECT t.*, x AS actual, x - yhat AS error
    FROM trained t LEFT JOIN valued v ON v.site_id = t.site_id AND obs_date - cutoff_date BETWEEN 1 AND 15
)
SELECT site_id, cutoff_date AS test_start, cutoff_date + 15 AS test_end, 'RECENT_MEAN' AS model_type, n_train,
    count(actual)::INT AS n_test, {ERROR_METRICS}
FROM tested GROUP BY site_id, cutoff_date, n_train
"""
