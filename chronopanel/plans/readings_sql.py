"""DuckDB SQL equivalents of the queries in `chronopanel.plans.readings`."""

from chronopanel.plans.series_sql import (
    ALL_READINGS,
    DATED_READINGS,
    TIMED_READINGS,
    finite_or_null,
    interpolated,
    unpivot_query,
)
from chronopanel.sources.tables import SENSORS

READINGS_LONG_FORM = f"""
WITH {TIMED_READINGS}
SELECT reading_id, site_id, obs_time, measure AS sensor, {finite_or_null("x")} AS level
FROM ({unpivot_query("timed", "reading_id, site_id, obs_time", SENSORS)})
"""

COMPLETE_READINGS_EXTRACT = f"""
WITH {DATED_READINGS}
SELECT reading_id, site_id, obs_date, obs_hour, pm_centre, humidity, temperature, wind_speed
FROM dated
WHERE obs_date BETWEEN DATE '2013-01-01' AND DATE '2015-11-01'
  AND isfinite(pm_centre) AND isfinite(humidity) AND isfinite(temperature) AND isfinite(wind_speed)
"""

CALENDAR_FEATURES = f"""
WITH {ALL_READINGS}
SELECT DISTINCT reading_id, obs_date,
    strftime(obs_date, '%d/%m/%Y') AS date_text,
    obs_date - 1 AS day_before,
    (isodow(obs_date) - 1)::INT AS day_of_week,
    week(obs_date)::INT AS iso_week,
    isoyear(obs_date)::INT AS iso_year,
    strftime(obs_date, '%Y%m') AS month_key,
    strftime(obs_date, '%Y%V') AS week_key,
    (CASE WHEN day(obs_date) = 31 THEN 6 ELSE (day(obs_date) + 4) // 5 END)::INT AS day_bucket,
    '0' || isodow(obs_date) || '. ' || dayname(obs_date) AS weekday_label
FROM all_readings
"""

_SEQUENCES = f"""{TIMED_READINGS},
sequences AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY obs_time, reading_id) AS pos
    FROM (SELECT DISTINCT reading_id, site_id, obs_time, {finite_or_null("pm_centre")} AS x FROM timed)
)"""

INTERPOLATE_READINGS = f"""
WITH {_SEQUENCES}
SELECT reading_id, site_id, {interpolated("x", position="pos")} AS repaired,
    CASE
        WHEN x IS NOT NULL THEN 'observed'
        WHEN count(x) OVER (PARTITION BY site_id ORDER BY pos) = 0 THEN 'missing'
        WHEN count(x) OVER (PARTITION BY site_id ORDER BY pos DESC) = 0 THEN 'carried'
        ELSE 'interpolated'
    END AS how
FROM (SELECT * REPLACE (nullif(x, 0) AS x) FROM sequences)
"""

ROLLING_STATISTICS = f"""
WITH {_SEQUENCES}
SELECT reading_id, site_id,
    CASE WHEN count(x) OVER w = 4 THEN avg(x) OVER w END AS rolling_mean,
    CASE WHEN count(x) OVER w = 4 THEN sum(x) OVER w END AS rolling_sum,
    CASE WHEN count(x) OVER w = 4 THEN stddev_samp(x) OVER w END AS rolling_std
FROM sequences
WINDOW w AS (PARTITION BY site_id ORDER BY pos ROWS 3 PRECEDING)
"""

DAY_FIRST_DATES = r"""
WITH texts AS (
    SELECT line_id, site_id,
        regexp_replace(trim(regexp_extract(line_text, '^[^;]*'), ' ' || chr(13)), '^"(.*)"$', '\1', 's') AS date_text
    FROM upload_lines WHERE line_no > 1
),
parsed AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date_text, '%d/%m/%Y')
        WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date_text, '%Y-%m-%d')
    END::DATE AS day
    FROM texts
)
SELECT line_id, site_id, date_text,
    if(year(day) > 0, if(contains(date_text, '/'), 'day_first', 'iso'), 'unreadable') AS date_form,
    if(year(day) > 0, day, NULL) AS obs_date
FROM parsed
"""
