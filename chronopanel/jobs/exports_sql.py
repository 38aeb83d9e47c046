"""DuckDB SQL reference queries for the jobs in `chronopanel.jobs.exports`."""

from chronopanel.plans.series_sql import (
    DAILY_TABLE,
    DATED_READINGS,
    WEEK_END,
    averages,
    densify_query,
    finite_or_null,
    interpolated,
)
from chronopanel.sources.tables import DAILY_MEASURES, HOURLY_MEASURES

_IMPUTED_COLUMNS = [
    "pm_centre",
    "dew_point",
    "humidity",
    "temperature",
    "wind_speed",
    "precip",
    "precip_cum",
]


def _impute_and_log_sql(dense_query: str) -> str:
    imputed_exprs = ", ".join(
        f"{interpolated(name)} AS {name}" for name in _IMPUTED_COLUMNS
    )
    shifted_exprs = {
        name: f"{name} + bool_or(abs({name}) < 1e-9) OVER (PARTITION BY site_id)::INT"
        for name in _IMPUTED_COLUMNS
    }
    log_exprs = ", ".join(
        f"CASE WHEN {expr} >= 1e-9 THEN ln({expr}) END AS log_{name}"
        for name, expr in shifted_exprs.items()
    )
    return f"SELECT *, {log_exprs} FROM (SELECT * REPLACE ({imputed_exprs}) FROM ({dense_query}))"


DAILY_MODELLING_TABLE = f"""
WITH {DAILY_TABLE}
SELECT *, (isodow(obs_date) - 1)::INT AS day_of_week, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month
FROM ({_impute_and_log_sql(densify_query("days"))})
"""

WEEKLY_MODELLING_TABLE = f"""
WITH {DAILY_TABLE},
weeks AS (
    SELECT site_id, {WEEK_END} AS obs_date, min(season) AS season, {averages(DAILY_MEASURES[:-2])},
        sum(precip) AS precip, max(precip_cum) AS precip_cum
    FROM days GROUP BY 1, 2
),
dense AS (SELECT * REPLACE (coalesce(precip, 0) AS precip) FROM ({densify_query("weeks", days=7)}))
SELECT * RENAME (obs_date AS week_end), year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month
FROM ({_impute_and_log_sql("SELECT * FROM dense")})
"""

_ZERO_FILLED_AGGREGATES = ", ".join(
    [
        "coalesce(min(season), 0) AS season",
        *(
            f"coalesce(avg({finite_or_null(name)}), 0) AS {name}"
            for name in HOURLY_MEASURES[:-2]
        ),
        f"coalesce(max({finite_or_null('precip_cum')}), 0) AS precip_cum",
    ]
)

DAILY_ROLLUP_EXPORT = f"""
WITH {DATED_READINGS}
SELECT site_id, obs_date, {_ZERO_FILLED_AGGREGATES}, count(*) AS n_readings FROM dated GROUP BY 1, 2
"""

WEEKLY_ROLLUP_EXPORT = f"""
WITH {DATED_READINGS},
numbered AS (SELECT *, week(obs_date)::INT AS iso_week, make_date(obs_year, 1, 1) AS new_year FROM dated)
SELECT site_id, obs_year, iso_week, new_year + ((8 - isodow(new_year)) % 7 + 7 * iso_week - 1)::INT AS week_date,
    {_ZERO_FILLED_AGGREGATES}, count(*) AS n_readings
FROM numbered GROUP BY 1, 2, 3, 4
"""

MONTHLY_ROLLUP_EXPORT = f"""
WITH {DATED_READINGS},
months AS (
    SELECT site_id, strftime(obs_date, '%Y-%m') AS month_key, {_ZERO_FILLED_AGGREGATES}, count(*) AS n FROM dated GROUP BY 1, 2
)
SELECT * EXCLUDE (n), CASE WHEN pm_centre > 0 THEN ln(pm_centre) END AS log_pm_centre, n AS n_readings FROM months
"""

_SCALED_COLUMNS = ["pm_centre", "humidity", "precip"]
_Z_SCORES = ", ".join(
    f"""CASE WHEN stddev_pop({name}) FILTER (split = 'train') OVER site > 1e-10 THEN
        ({name} - avg({name}) FILTER (split = 'train') OVER site)
        / stddev_pop({name}) FILTER (split = 'train') OVER site
    END AS z_{name}""" for name in _SCALED_COLUMNS
)

NORMALIZED_HOLDOUT = f"""
WITH days AS (
    SELECT site_id, obs_date, {averages(_SCALED_COLUMNS, skip_faults=True)},
        if(row_number() OVER (PARTITION BY site_id ORDER BY obs_date DESC) <= 60, 'test', 'train') AS split
    FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY site_id, obs_date
)
SELECT site_id, obs_date, split, {_Z_SCORES} FROM days WINDOW site AS (PARTITION BY site_id)
"""
