"""DuckDB reference queries for the jobs in `chronopanel.jobs.reports`."""

from chronopanel.plans.series_sql import (
    DAILY_SERIES,
    DATED_READINGS,
    charted,
    decomposition_query,
)

EXPLORATION_REPORT = f"""
WITH {DATED_READINGS}, {charted("dated")}
SELECT site_id, measure, count(x) AS n_days, count(*) - count(x) AS n_missing_days,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM charted GROUP BY site_id, measure
"""

SEASONALITY_REPORT = f"""
WITH {DAILY_SERIES},
positive AS (SELECT * FROM series QUALIFY min(x) OVER (PARTITION BY site_id) > 0)
SELECT site_id, obs_date, a.observed, a.trend, a.seasonal AS add_seasonal, a.residual AS add_residual,
    m.seasonal AS mul_seasonal, m.residual AS mul_residual
FROM ({decomposition_query("series", "site_id", 365, "-")}) a
LEFT JOIN ({decomposition_query("positive", "site_id", 365, "/")}) m USING (site_id, obs_date)
"""

SERIES_PANEL = f"""
WITH {DAILY_SERIES}
SELECT site_id, obs_date, series.x AS pm_centre, valued.x IS NULL AS is_filled
FROM series LEFT JOIN valued USING (site_id, obs_date)
"""
