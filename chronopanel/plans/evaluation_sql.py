"""DuckDB SQL reference implementations of the queries in `chronopanel.plans.evaluation`."""

from chronopanel.plans.series_sql import ERROR_METRICS, SCORED_FORECASTS, finite_or_null

HISTORY_WITH_FORECAST = f"""
WITH {SCORED_FORECASTS}
SELECT site_id, 'forecast' AS origin, model, target_date AS obs_date, yhat AS pm_centre,
    {finite_or_null("yhat_lower")} AS yhat_lower, {finite_or_null("yhat_upper")} AS yhat_upper
FROM standing QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY site_id, model)
UNION ALL
SELECT site_id, 'history', 'NONE', obs_date, x, NULL, NULL FROM valued
"""

FORECAST_ACTUAL_JOIN = f"""
WITH {SCORED_FORECASTS}
SELECT forecast_id, site_id, model, cutoff_date, target_date, lead_days, yhat, actual, error,
    CASE WHEN isfinite(yhat_lower) AND isfinite(yhat_upper)
        THEN actual BETWEEN yhat_lower - 1e-9 AND yhat_upper + 1e-9
    END AS is_covered
FROM scored
"""

FORECAST_ACCURACY = f"""
WITH {SCORED_FORECASTS},
scores AS (
    SELECT site_id, model, count(*) AS n, count(*) FILTER (actual = 0) AS n_zero_actual, {ERROR_METRICS}
    FROM scored GROUP BY ALL
)
SELECT *, printf('MAE:%.0f MAPE:%s', round(mae, 9), coalesce(printf('%.2f', mape), 'n/a')) AS caption FROM scores
"""

DIRECTIONAL_ACCURACY = f"""
WITH {SCORED_FORECASTS},
moves AS (
    SELECT s.*, if(abs(actual - x) < 1e-9, 0, sign(actual - x)) = if(abs(yhat - x) < 1e-9, 0, sign(yhat - x)) AS is_hit
    FROM scored s JOIN valued v ON v.site_id = s.site_id AND v.obs_date = s.target_date - 1
)
SELECT site_id, model, lead_days, count(*) AS n, count(*) FILTER (is_hit) AS n_hits, n_hits / n AS mda
FROM moves GROUP BY site_id, model, lead_days
"""

MODEL_LEADERBOARD = f"""
WITH {SCORED_FORECASTS},
fields AS (SELECT site_id, count(DISTINCT model) AS n_models FROM standing GROUP BY site_id),
common AS (
    SELECT * FROM scored JOIN fields USING (site_id) WHERE actual <> 0
    QUALIFY count(*) OVER (PARTITION BY site_id, cutoff_date, target_date) = n_models
),
scores AS (SELECT site_id, model, count(*) AS n_cases, {ERROR_METRICS} FROM common GROUP BY ALL)
SELECT * EXCLUDE (rmse), row_number() OVER (PARTITION BY site_id ORDER BY round(mape, 10), model)::INT AS place
FROM scores
"""

_ONE_DAY_ERRORS = f"""{SCORED_FORECASTS},
errors AS (
    SELECT site_id, model, count(*) OVER w AS n, error - avg(error) OVER w AS e, stddev_samp(error) OVER w AS s,
        n >= 4 AND s > 1e-9 AS is_testable
    FROM scored WHERE lead_days = 1 WINDOW w AS (PARTITION BY site_id, model)
)"""

JARQUE_BERA_TEST = f"""
WITH {_ONE_DAY_ERRORS}
SELECT site_id, model, n::INT AS n,
    CASE WHEN is_testable THEN avg(e ** 3) / avg(e ** 2) ** 1.5 END AS skewness,
    CASE WHEN is_testable THEN avg(e ** 4) / avg(e ** 2) ** 2 - 3 END AS excess_kurtosis,
    n / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS statistic,
    exp(-statistic / 2) AS p_value
FROM errors GROUP BY site_id, model, n, is_testable
"""

RESIDUAL_DENSITY = f"""
WITH {_ONE_DAY_ERRORS},
grid AS (SELECT *, e / s AS z, n ** -0.2 AS h, unnest(range(-16, 17))::INT AS grid_no FROM errors WHERE is_testable)
SELECT site_id, model, grid_no, grid_no / 4 AS grid_value,
    sum(exp(-0.5 * ((grid_no / 4 - z) / h) ** 2) / sqrt(2 * pi()) / (n * h)) AS kernel_density,
    exp(-0.5 * grid_value ** 2) / sqrt(2 * pi()) AS normal_density,
    count(*) FILTER (
        (z >= grid_no / 4 - 0.125 OR grid_no = -16) AND (z < grid_no / 4 + 0.125 OR grid_no = 16)
    )::INT AS n_in_bin
FROM grid GROUP BY site_id, model, grid_no
"""
