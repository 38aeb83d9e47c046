"""DuckDB reference queries for the jobs in `chronopanel.jobs.stores`."""

from chronopanel.jobs.ingest_sql import DAILY_FILE_INGEST
from chronopanel.plans.series_sql import (
    DAILY_TABLE,
    DATED_READINGS,
    LATEST_FORECASTS,
    averages,
    finite_or_null,
)

FOLD_RESULTS_STORE = f"""
WITH {LATEST_FORECASTS}
SELECT upper(model_type) AS model, cutoff_date, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
    max(issued_at) AS last_issued, avg({finite_or_null("yhat")}) AS mean_yhat
FROM issued_forecasts
WHERE cutoff_date < DATE '2015-12-01' OR forecast_id IN (SELECT forecast_id FROM latest_issues)
GROUP BY 1, 2
"""

INCREMENTAL_MONTHLY_ROLLUP = f"""
WITH {DATED_READINGS}
SELECT site_id, strftime(obs_date, '%Y-%m') AS month_key, count(*) AS n_readings, min(season) AS season,
    {averages(["pm_centre", "temperature"])},
    max(nullif({finite_or_null("precip_cum")}, 999990)) AS precip_cum,
    max(1 + (received_at >= DATE '2015-01-01')::INT + (received_at >= DATE '2015-12-01')::INT) AS last_load
FROM dated GROUP BY 1, 2
"""

DAILY_UPLOAD_MERGE = f"""
WITH {DAILY_TABLE},
corrections AS (
    SELECT p.* EXCLUDE (line_id, status)
    FROM ({DAILY_FILE_INGEST}) p JOIN upload_lines u ON u.line_id = p.line_id WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY p.site_id, obs_date ORDER BY uploaded_at DESC, p.line_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM days ANTI JOIN corrections USING (site_id, obs_date)
UNION ALL
SELECT *, 'updated' FROM corrections SEMI JOIN days USING (site_id, obs_date)
UNION ALL
SELECT *, 'inserted' FROM corrections ANTI JOIN days USING (site_id, obs_date)
"""
