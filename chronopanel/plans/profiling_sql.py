"""DuckDB SQL equivalents of the queries in `chronopanel.plans.profiling`."""

from chronopanel.plans.series_sql import (
    DATED_READINGS,
    NON_NULL_DAILY_MEANS,
    charted,
    finite_or_null,
    unpivot_query,
)
from chronopanel.sources.tables import DAILY_MEASURES, HOURLY_MEASURES

_HOURLY_VALUES = (
    f"hourly_values AS ({unpivot_query('hourly_readings', 'site_id', HOURLY_MEASURES)})"
)

MISSING_COUNTS = f"""
WITH {_HOURLY_VALUES}
SELECT site_id, measure, count(*) AS n_rows,
    count(*) FILTER (x IS NULL OR isnan(x)) AS n_missing,
    count(*) FILTER (isinf(x)) AS n_infinite,
    count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (x = 999990) AS n_fault_code,
    n_missing / n_rows AS missing_share
FROM hourly_values GROUP BY site_id, measure
"""

COLUMN_PROFILE = f"""
WITH {_HOURLY_VALUES},
usable AS (SELECT measure, {finite_or_null("x")} AS x FROM hourly_values),
centred AS (SELECT *, x - avg(x) OVER (PARTITION BY measure) AS e FROM usable)
SELECT measure, count(x) AS n, count(*) - count(x) AS n_unusable, count(DISTINCT x) AS n_distinct,
    count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) AS max_value,
    CASE WHEN n_distinct > 1 THEN skewness(e) END AS skewness,
    CASE WHEN n_distinct > 1 THEN kurtosis(e) END AS kurtosis,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hourly_readings)) AS n_duplicate_rows
FROM centred GROUP BY measure
"""

COLUMN_TOP_VALUES = f"""
WITH {_HOURLY_VALUES},
counts AS (SELECT measure, x, count(*) AS n_rows FROM hourly_values WHERE isfinite(x) GROUP BY ALL),
lists AS (
    SELECT *, unnest(['frequent', 'smallest', 'largest']) AS list_name, unnest([-n_rows, x, -x]) AS sort_key FROM counts
)
SELECT measure, list_name, row_number() OVER (PARTITION BY measure, list_name ORDER BY sort_key, x)::INT AS place,
    x AS measured, n_rows
FROM lists QUALIFY place <= 10
"""

CORRELATION_MATRIX = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM daily_readings),
cells AS (SELECT row_no, measure, {finite_or_null("x")} AS x FROM ({unpivot_query("numbered", "row_no", DAILY_MEASURES)})),
pairs AS (
    SELECT l.measure AS measure_a, r.measure AS measure_b, l.x + 0 * r.x AS a, r.x + 0 * l.x AS b
    FROM cells l JOIN cells r ON l.row_no = r.row_no AND l.measure < r.measure
),
ranked AS (
    SELECT *,
        rank() OVER (pair ORDER BY a) + (count(*) OVER (PARTITION BY measure_a, measure_b, a) - 1) / 2 AS rank_a,
        rank() OVER (pair ORDER BY b) + (count(*) OVER (PARTITION BY measure_a, measure_b, b) - 1) / 2 AS rank_b
    FROM pairs WINDOW pair AS (PARTITION BY measure_a, measure_b)
)
SELECT measure_a, measure_b, count(a) AS n,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(rank_a, rank_b) FILTER (a IS NOT NULL) END AS spearman
FROM ranked GROUP BY measure_a, measure_b
"""

SERIES_CHECKS = f"""
WITH days AS (
    SELECT site_id, obs_date, count(*) AS n, count({finite_or_null("pm_centre")}) AS n_values,
        bool_or(pm_centre = 0) AS zero, bool_or({finite_or_null("pm_centre")} < 0) AS negative
    FROM daily_readings GROUP BY ALL
)
SELECT site_id, sum(n)::BIGINT AS n_rows, sum(if(obs_date IS NULL, n, 0))::BIGINT AS n_undated,
    min(obs_date) AS first_date, max(obs_date) AS last_date, count(obs_date) AS n_days,
    coalesce(last_date - first_date + 1 - n_days, 0) AS n_absent,
    count(obs_date) FILTER (n > 1) AS n_repeated,
    count(obs_date) FILTER (n_values = 0) AS n_valueless,
    count(obs_date) FILTER (zero) > 0 AS has_zero,
    count(obs_date) FILTER (negative) > 0 AS has_negative,
    coalesce(last_date - first_date + 1 >= 730, false) AS has_two_years
FROM days GROUP BY site_id
"""

HISTOGRAMS = f"""
WITH {charted("daily_readings")},
ranges AS (
    SELECT site_id, measure, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
        (max(x) + margin - lo) / 10 AS w
    FROM charted WHERE x IS NOT NULL GROUP BY site_id, measure
),
bins AS (SELECT *, unnest(range(10))::INT AS bin_no FROM ranges)
SELECT site_id, measure, bin_no, lo + bin_no * w AS bin_lower, lo + bin_no * w + w AS bin_upper,
    count(x) FILTER (least(9, floor((x - lo) / w + 1e-9)) = bin_no) AS n_days
FROM bins JOIN charted USING (site_id, measure) GROUP BY ALL
"""

_IQR_FENCES = """
quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3,
q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
x < fence_low - 1e-9 OR x > fence_high + 1e-9 AS is_outlier"""

BOX_STATISTICS = f"""
WITH {NON_NULL_DAILY_MEANS},
grouped AS (
    SELECT site_id, x, unnest(['year', 'month', 'day_bucket', 'weekday']) AS group_kind,
        unnest([
            strftime(obs_date, '%Y'), strftime(obs_date, '%Y%m'),
            least((day(obs_date) + 4) // 5, 6)::VARCHAR, (isodow(obs_date) - 1)::VARCHAR
        ]) AS group_key
    FROM valued
),
fenced AS (SELECT *, {_IQR_FENCES} FROM grouped WINDOW box AS (PARTITION BY site_id, group_kind, group_key))
SELECT site_id, group_kind, group_key, count(*) AS n_days, q1, median(x) AS median, q3,
    least(q1, min(x) FILTER (NOT is_outlier)) AS whisker_low,
    greatest(q3, max(x) FILTER (NOT is_outlier)) AS whisker_high,
    count(*) FILTER (is_outlier) AS n_outliers
FROM fenced GROUP BY site_id, group_kind, group_key, q1, q3
"""

BOX_OUTLIERS = f"""
WITH {charted("daily_readings")},
fenced AS (SELECT *, {_IQR_FENCES} FROM charted WINDOW box AS (PARTITION BY site_id, measure, last_day(obs_date)))
SELECT site_id, measure, obs_date, x AS day_value, fence_low, fence_high, if(x < fence_low, 'low', 'high') AS side
FROM fenced WHERE is_outlier
"""

VOLATILITY_BANDS = f"""
WITH {DATED_READINGS}, {charted("dated")}
SELECT site_id, measure, strftime(obs_date, '%Y%m') AS month_key, count(*)::INT AS n_days,
    avg(x) AS mean, stddev_samp(x) AS std, mean - 2 * std AS band_low, mean + 2 * std AS band_high
FROM charted WHERE x IS NOT NULL GROUP BY 1, 2, 3
"""

SEASONAL_PROFILE = f"""
WITH {NON_NULL_DAILY_MEANS},
periods AS (
    SELECT site_id, unnest(['month', 'week']) AS periodicity, year(obs_date)::INT AS obs_year,
        unnest([month(obs_date), week(obs_date)])::INT AS period_no, x
    FROM valued
)
SELECT site_id, periodicity, obs_year, period_no, count(*)::INT AS n_days, avg(x) AS mean,
    mean - 1.96 * stddev_samp(x) / sqrt(n_days) AS band_low,
    mean + 1.96 * stddev_samp(x) / sqrt(n_days) AS band_high
FROM periods GROUP BY 1, 2, 3, 4
"""
