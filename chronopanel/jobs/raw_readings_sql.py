"""DuckDB reference queries for the `raw_readings` jobs that can be expressed in SQL."""

from chronopanel.plans.series import CHARTED_MEASURES
from chronopanel.plans.series_sql import TIMED_READINGS, unpivot_query

CYCLE_POWER = f"""
WITH {TIMED_READINGS},
readings AS (
    SELECT DISTINCT ON (reading_id) *, date_diff('hour', TIMESTAMP '2010-01-01', obs_time) AS t FROM timed
),
centred AS (
    SELECT *, if(min(x) OVER series < max(x) OVER series, x - avg(x) OVER series, 0) AS deviation
    FROM ({unpivot_query("readings", "site_id, t", CHARTED_MEASURES)})
    WHERE isfinite(x)
    WINDOW series AS (PARTITION BY site_id, measure)
),
sums AS (
    SELECT site_id, measure, period_hours, count(*) AS n, (max(t) - min(t) + 1) / period_hours AS n_cycles,
        sum(deviation * cos(2 * pi() * t / period_hours)) ** 2
            + sum(deviation * sin(2 * pi() * t / period_hours)) ** 2 AS power,
        sum(deviation ** 2) AS squares
    FROM (SELECT *, unnest([24, 168, 8766]) AS period_hours FROM centred)
    GROUP BY site_id, measure, period_hours
)
SELECT site_id, measure, period_hours, n, n_cycles, 2 * power / n AS density, 2 * sqrt(power) / n AS amplitude,
    density / nullif(squares, 0) AS relative_power
FROM sums
"""
