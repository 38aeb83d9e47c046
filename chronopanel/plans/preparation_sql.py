"""DuckDB SQL equivalents of the queries in `chronopanel.plans.preparation`."""

from chronopanel.plans.series_sql import (
    COALESCED_READINGS,
    DATED_READINGS,
    DENSE_DAYS,
    MONTHLY_SERIES,
    NON_NULL_DAILY_MEANS,
    WEEK_END,
    averages,
    densify_query,
    finite_or_null,
    interpolated,
)
from chronopanel.sources.tables import HOURLY_MEASURES

SMOOTHED_DAILY_LEVEL = f"""
WITH {DATED_READINGS},
valued AS (SELECT site_id, obs_date, avg(pm_centre) AS x FROM dated WHERE isfinite(pm_centre) GROUP BY ALL),
levels AS (SELECT site_id, obs_date, {interpolated("x")} AS level, x IS NULL AS is_filled FROM ({densify_query("valued")})),
offsets AS (SELECT *, (bool_or(abs(level) < 1e-9) OVER (PARTITION BY site_id))::INT AS log_offset FROM levels),
logs AS (SELECT *, CASE WHEN level + log_offset >= 1e-9 THEN ln(level + log_offset) END AS log_level FROM offsets)
SELECT *, CASE WHEN count(log_level) OVER w = 7 THEN avg(log_level) OVER w END AS smoothed
FROM logs
WINDOW w AS (PARTITION BY site_id ORDER BY obs_date ROWS 6 PRECEDING)
"""

DAILY_MEASURE_MEANS = f"""
WITH {DATED_READINGS}
SELECT site_id, obs_date, avg(season) AS season, {averages(HOURLY_MEASURES)}, count(*) AS n_readings
FROM dated GROUP BY site_id, obs_date
"""

FALLBACK_ROLLUPS = f"""
WITH {COALESCED_READINGS},
periods AS (
    SELECT *, coalesce({finite_or_null("pm_park")}, {finite_or_null("pm_south")}, {finite_or_null("pm_east")}) AS backup,
        unnest(['day', 'week', 'month']) AS grain,
        unnest([obs_date::VARCHAR, strftime(obs_date, '%Y%V'), strftime(obs_date, '%Y%m')]) AS period_key
    FROM completed
)
SELECT site_id, grain, period_key,
    {averages(["pm_final", "dew_point", "humidity", "temperature", "wind_speed"])},
    coalesce(sum({finite_or_null("precip")}), 0) AS precip,
    max({finite_or_null("precip_cum")}) AS precip_cum,
    count(*) AS n_readings,
    count(*) FILTER ({finite_or_null("pm_centre")} IS NULL AND backup IS NOT NULL) AS n_backup,
    count(*) FILTER ({finite_or_null("pm_centre")} IS NULL AND backup IS NULL) AS n_default
FROM periods GROUP BY site_id, grain, period_key
"""

REGULAR_SERIES_INDEX = f"""
WITH {MONTHLY_SERIES},
numbered AS (
    SELECT *, (row_number() OVER w - 1)::INT AS pos, (first_value(month_text) OVER w || '-01')::DATE AS first_month
    FROM months WINDOW w AS (PARTITION BY route_name ORDER BY month_text)
),
counted AS (SELECT *, first_month + to_months(pos) AS counted_month FROM numbered)
SELECT route_name, month_text, x AS passengers, pos,
    year(counted_month)::INT AS cycle_year,
    month(counted_month)::INT AS phase,
    strftime(counted_month, '%Y-%m') <> month_text AS is_shifted
FROM counted
"""

DENSIFY_DAYS = f"""
WITH {DENSE_DAYS}
SELECT site_id, obs_date, coalesce(n_rows, 0) AS n_rows, dense.n_rows IS NULL AS is_added, x AS pm_centre FROM dense
"""

MONDAY_ALIGNMENT = f"""
WITH {NON_NULL_DAILY_MEANS},
weeks AS (SELECT site_id, {WEEK_END} AS week_end, count(*)::INT AS n_days, avg(x) AS week_mean FROM valued GROUP BY ALL)
SELECT w.*, v.x AS monday_value
FROM weeks w LEFT JOIN valued v ON v.site_id = w.site_id AND v.obs_date = w.week_end
"""

DIFFERENCES_AND_CHANGES = f"""
WITH {DENSE_DAYS},
carried AS (SELECT *, last_value(x IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY obs_date) AS held FROM dense)
SELECT site_id, obs_date, x AS pm_centre,
    x - lag(x, 1) OVER w AS diff_1,
    x - lag(x, 7) OVER w AS diff_7,
    held / nullif(lag(held) OVER w, 0) - 1 AS rel_change
FROM carried
WINDOW w AS (PARTITION BY site_id ORDER BY obs_date)
"""

TRANSFORM_CHAIN = f"""
WITH {DENSE_DAYS},
blanked AS (SELECT site_id, obs_date, CASE WHEN abs(x) >= 1e-9 THEN x END AS x FROM dense),
filled AS (SELECT site_id, obs_date, {interpolated("x")} AS x FROM blanked),
logged AS (SELECT site_id, obs_date, CASE WHEN x >= 1e-9 THEN ln(x) END AS x FROM filled),
changes AS (SELECT site_id, obs_date, x - lag(x) OVER (PARTITION BY site_id ORDER BY obs_date) AS x FROM logged),
averaged AS (
    SELECT site_id, obs_date, (x + lag(x) OVER (PARTITION BY site_id ORDER BY obs_date)) / 2 AS smoothed FROM changes
)
SELECT *, CASE WHEN count(*) OVER w = 7 THEN sum(smoothed) OVER w END AS accumulated
FROM averaged WHERE smoothed IS NOT NULL
WINDOW w AS (PARTITION BY site_id ORDER BY obs_date ROWS 6 PRECEDING)
"""
