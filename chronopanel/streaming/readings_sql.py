"""DuckDB reference queries for the final results of the streams in `chronopanel.streaming.readings`."""

from chronopanel.plans.series_sql import (
    DATED_READINGS,
    SENSOR_LEVEL,
    TIMED_READINGS,
    averages,
    finite_or_null,
)

STREAM_CLEAN_READINGS = f"""
WITH {TIMED_READINGS}
SELECT DISTINCT reading_id, site_id, obs_time, {SENSOR_LEVEL} AS level,
    CASE
        WHEN isfinite(pm_centre) THEN 'pm_centre'
        WHEN isfinite(pm_park) THEN 'pm_park'
        WHEN isfinite(pm_south) THEN 'pm_south'
        WHEN isfinite(pm_east) THEN 'pm_east'
        ELSE 'none'
    END AS sensor
FROM timed
"""

STREAM_DAILY_ROLLUP = f"""
WITH {DATED_READINGS}
SELECT site_id, obs_date, count(*) AS n_readings, min(season) AS season,
    {averages(["pm_centre", "humidity", "temperature", "wind_speed"])},
    coalesce(sum(nullif({finite_or_null("precip")}, 999990)), 0) AS precip,
    max(nullif({finite_or_null("precip_cum")}, 999990)) AS precip_cum
FROM dated GROUP BY site_id, obs_date
"""

STREAM_SLIDING_BANDS = f"""
WITH {DATED_READINGS},
windows AS (SELECT site_id, obs_date + unnest([0, 1, 2, 3]) AS window_end, pm_centre FROM dated)
SELECT site_id, window_end, count(*) AS n, avg(pm_centre) AS mean, stddev_samp(pm_centre) AS std,
    mean - 2 * std AS band_low, mean + 2 * std AS band_high
FROM windows WHERE isfinite(pm_centre) GROUP BY site_id, window_end
"""

STREAM_LATEST_STATISTICS = f"""
WITH {TIMED_READINGS},
readings AS (SELECT DISTINCT site_id, reading_id, obs_time, pm_centre AS x FROM timed WHERE isfinite(pm_centre))
SELECT site_id, reading_id AS last_reading_id, obs_time AS last_time, x AS last_level,
    x - lag(x) OVER w AS last_change,
    CASE WHEN count(*) OVER w = 4 THEN avg(x) OVER w END AS rolling_mean,
    CASE WHEN count(*) OVER w = 4 THEN stddev_samp(x) OVER w END AS rolling_std
FROM readings
WINDOW w AS (PARTITION BY site_id ORDER BY obs_time, reading_id ROWS 3 PRECEDING)
QUALIFY lead(reading_id) OVER w IS NULL
"""
