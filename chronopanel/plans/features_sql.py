"""DuckDB SQL reference implementations of the queries in `chronopanel.plans.features`."""

from chronopanel.plans.series_sql import (
    CUTOFFS,
    SITE_DAYS,
    NON_NULL_DAILY_MEANS,
    WEEK_END,
    averages,
)

SERIES_SPLITS = f"""
WITH {NON_NULL_DAILY_MEANS},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY obs_date) - 1)::INT AS pos,
        count(*) OVER (PARTITION BY site_id) AS n
    FROM valued
)
SELECT site_id, obs_date, x AS pm_centre, pos,
    if(pos < n - 15, 'train', 'test') AS by_holdout,
    if(pos < 1031, 'train', 'test') AS by_position,
    if(pos < 7 * n // 10, 'train', 'test') AS by_fraction,
    if(obs_date < DATE '2015-11-01', 'train', 'test') AS by_date
FROM numbered
"""

SERIES_SLICES = f"""
WITH {NON_NULL_DAILY_MEANS},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY obs_date) - 1)::INT AS pos,
        count(*) OVER (PARTITION BY site_id) AS n
    FROM valued
)
SELECT site_id, slice_name, obs_date, pos, x AS pm_centre
FROM numbered, LATERAL (
    VALUES ('head', pos < 5), ('tail', pos >= n - 365), ('all_but_last', pos < n - 15),
        ('middle', pos BETWEEN 1100 AND 2130)
) slices(slice_name, holds)
WHERE holds
"""

WALK_FORWARD_FOLDS = f"""
WITH {CUTOFFS}
SELECT site_id, ((cutoff_date - DATE '2015-11-01') // 15)::INT AS fold_no, cutoff_date, obs_date,
    if(obs_date <= cutoff_date, 'train', 'test') AS split, x AS pm_centre
FROM cutoffs JOIN valued USING (site_id)
WHERE obs_date <= cutoff_date + 5
"""

REGRESSOR_SCENARIOS = f"""
WITH days AS (
    SELECT site_id, obs_date, {averages(["humidity", "precip", "precip_cum"], skip_faults=True)},
        row_number() OVER (PARTITION BY site_id ORDER BY obs_date DESC) <= 15 AS is_test
    FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY site_id, obs_date
)
SELECT site_id, obs_date, if(is_test, 'test', 'train') AS split,
    if(precip > 0, 1, 0)::DOUBLE AS rain_flag,
    CASE WHEN humidity > 0 THEN ln(humidity) END AS log_humidity,
    precip_cum,
    CASE WHEN humidity > 0 THEN ln(if(is_test, 0.9, 1) * humidity) END AS scenario_log_humidity,
    if(is_test, 0, precip_cum) AS scenario_precip_cum
FROM days
"""

INTERVENTION_REGRESSORS = f"""
WITH {SITE_DAYS},
cleaned AS (SELECT * REPLACE (lower(trim(effect_kind, ' ')) AS effect_kind) FROM interventions)
SELECT intervention_id, obs_date, site_id, effect_kind,
    if(effect_kind = 'step', obs_date >= start_date, obs_date = start_date)::DOUBLE AS regressor
FROM cleaned JOIN site_days USING (site_id)
WHERE start_date IS NOT NULL AND effect_kind IN ('step', 'impulse')
"""

HOLIDAY_FEATURES = f"""
WITH {SITE_DAYS}
SELECT d.site_id, d.obs_date, s.country_code,
    list_sort(list_distinct(list(h.holiday_name))) AS holiday_names,
    (count(h.holiday_name) > 0)::DOUBLE AS is_holiday
FROM site_days d
LEFT JOIN sites s ON s.site_id = d.site_id
LEFT JOIN holiday_dates h ON h.country_code = s.country_code AND h.holiday_date = d.obs_date
GROUP BY ALL
"""

FUTURE_FRAME = f"""
WITH {SITE_DAYS},
history AS (
    SELECT DISTINCT site_id, unnest(['day', 'week', 'month']) AS freq,
        unnest([obs_date, {WEEK_END}, last_day(obs_date)]) AS period_end
    FROM site_days
),
steps AS (
    SELECT site_id, freq, max(period_end) AS last_end, unnest(range(1, 16))::INT AS step FROM history GROUP BY 1, 2
)
SELECT *, 0 AS step FROM history
UNION ALL
SELECT site_id, freq,
    CASE freq
        WHEN 'day' THEN last_end + step
        WHEN 'week' THEN last_end + 7 * step
        ELSE last_day(last_end + to_months(step))
    END,
    step
FROM steps
"""
