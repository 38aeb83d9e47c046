"""DuckDB SQL common table expressions (CTEs) for the series in `chronopanel.plans.series`."""

from __future__ import annotations

from collections.abc import Sequence

from chronopanel.sources.tables import DAILY_MEASURES


def finite_or_null(column: str) -> str:
    """Return an expression that evaluates to `column` if it is finite, and to null otherwise."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def averages(columns: Sequence[str], *, skip_faults: bool = False) -> str:
    """Return a select list that averages the finite values of each column."""
    fault_code = "999990" if skip_faults else "NULL"
    return ", ".join(
        f"avg(nullif({finite_or_null(column)}, {fault_code})) AS {column}"
        for column in columns
    )


def unpivot_query(table: str, id_columns: str, columns: Sequence[str]) -> str:
    """Return a query that unpivots `columns` of `table` into (`measure`, `x`) rows."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS measure, {name} AS x FROM {table}"
        for name in columns
    )


def densify_query(
    table: str, keys: str = "site_id", time_col: str = "obs_date", days: int = 1
) -> str:
    """Return a query that fills the gaps in each series of `table` with a null-valued row per missing period."""
    return f"""
        SELECT * FROM (
            SELECT {keys}, unnest(generate_series(min({time_col}), max({time_col}), INTERVAL {days} DAY))::DATE AS {time_col}
            FROM {table} GROUP BY {keys}
        ) LEFT JOIN {table} USING ({keys}, {time_col})"""


def interpolated(
    column: str, keys: str = "site_id", position: str = "(obs_date - DATE '1970-01-01')"
) -> str:
    """Return an expression that linearly interpolates interior nulls in `column` and forward-fills trailing ones."""
    window_spec = f"PARTITION BY {keys} ORDER BY {position}"
    point_exprs = [column, f"CASE WHEN {column} IS NOT NULL THEN {position} END"]
    x0, t0 = (
        f"last_value({expr} IGNORE NULLS) OVER ({window_spec})" for expr in point_exprs
    )
    x1, t1 = (
        f"last_value({expr} IGNORE NULLS) OVER ({window_spec} DESC)"
        for expr in point_exprs
    )
    return f"coalesce({column}, {x0} + ({x1} - {x0}) * ({position} - {t0}) / ({t1} - {t0}), {x0})"


WEEK_END = "(obs_date + ((8 - isodow(obs_date)) % 7)::INT)"

ALL_READINGS = """
all_readings AS (
    SELECT *, CASE WHEN obs_year BETWEEN 1 AND 9999 THEN try(make_date(obs_year, obs_month, obs_day)) END AS obs_date
    FROM hourly_readings
)"""

DATED_READINGS = (
    f"{ALL_READINGS}, dated AS (SELECT * FROM all_readings WHERE obs_date IS NOT NULL)"
)

TIMED_READINGS = f"""{DATED_READINGS},
timed AS (SELECT *, obs_date + to_hours(obs_hour) AS obs_time FROM dated WHERE obs_hour BETWEEN 0 AND 23)"""

SENSOR_LEVEL = f"coalesce({finite_or_null('pm_centre')}, {finite_or_null('pm_park')}, {finite_or_null('pm_south')}, {finite_or_null('pm_east')}, 0)"

COALESCED_READINGS = f"""{DATED_READINGS},
completed AS (SELECT *, {SENSOR_LEVEL} AS pm_final FROM dated WHERE obs_date > DATE '2010-01-01')"""

WEEKLY_SERIES = f"""{COALESCED_READINGS},
weeks AS (SELECT site_id, {WEEK_END} AS obs_date, avg(pm_final) AS x FROM completed GROUP BY 1, 2),
series AS (SELECT site_id, obs_date, {interpolated("x")} AS x FROM ({densify_query("weeks", days=7)}))"""

NON_NULL_DAILY_MEANS = """
valued AS (
    SELECT site_id, obs_date, avg(pm_centre) AS x
    FROM daily_readings WHERE obs_date IS NOT NULL AND isfinite(pm_centre) GROUP BY ALL
)"""

DAILY_SERIES = f"""{NON_NULL_DAILY_MEANS},
series AS (SELECT site_id, obs_date, {interpolated("x")} AS x FROM ({densify_query("valued")}))"""

DENSE_DAYS = f"""
days AS (
    SELECT site_id, obs_date, count(*) AS n_rows, avg({finite_or_null("pm_centre")}) AS x
    FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY ALL
),
dense AS ({densify_query("days")})"""

DAILY_TABLE = f"""
days AS (
    SELECT site_id, obs_date, min(season) AS season, {averages(DAILY_MEASURES)}
    FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY site_id, obs_date
)"""

SITE_DAYS = "site_days AS (SELECT DISTINCT site_id, obs_date FROM daily_readings WHERE obs_date IS NOT NULL)"


def charted(table: str) -> str:
    """Return the `charted` CTE: daily sensor and temperature means from `table`, null if no value is finite."""
    measures = ["pm_centre", "pm_park", "pm_south", "pm_east", "temperature"]
    return f"""
    charted AS (
        SELECT site_id, measure, obs_date, avg({finite_or_null("x")}) AS x
        FROM ({unpivot_query(table, "site_id, obs_date", measures)}) WHERE obs_date IS NOT NULL GROUP BY ALL
    )"""


MONTHLY_SERIES = """
months AS (
    SELECT route_name, month_text, avg(passengers) AS x FROM monthly_counts
    WHERE passengers IS NOT NULL AND regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY ALL
)"""

LATEST_FORECASTS = """
latest_issues AS (
    SELECT *, upper(model_type) AS model, (target_date - cutoff_date)::INT AS lead_days
    FROM issued_forecasts WHERE target_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, upper(model_type), cutoff_date, target_date ORDER BY issued_at DESC, forecast_id DESC
    ) = 1
)"""

SCORED_FORECASTS = f"""{NON_NULL_DAILY_MEANS}, {LATEST_FORECASTS},
standing AS (SELECT * FROM latest_issues WHERE isfinite(yhat)),
scored AS (
    SELECT f.*, v.x AS actual, v.x - f.yhat AS error
    FROM standing f JOIN valued v ON v.site_id = f.site_id AND v.obs_date = f.target_date
)"""

ERROR_METRICS = """
avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, 100 * avg(abs(error / nullif(actual, 0))) AS mape"""

CUTOFFS = f"""{NON_NULL_DAILY_MEANS},
cutoffs AS (
    SELECT site_id, unnest(range(DATE '2015-11-01', max(obs_date), INTERVAL 15 DAY))::DATE AS cutoff_date
    FROM valued GROUP BY site_id
)"""


def decomposition_query(table: str, keys: str, period: int, operator: str) -> str:
    """Return a query for the classical decomposition of `x`; `operator` is '-' (additive) or '/' (multiplicative)."""
    half_period = period // 2
    endpoint_correction = (
        f"(lag(x, {half_period}) OVER w + lead(x, {half_period}) OVER w) / 2"
        if period % 2 == 0
        else "0"
    )
    return f"""
    WITH trended AS (
        SELECT *, (row_number() OVER w - 1) % {period} AS phase,
            CASE WHEN count(*) OVER centred = {2 * half_period + 1}
                THEN (sum(x) OVER centred - {endpoint_correction}) / {period}
            END AS trend
        FROM {table}
        WINDOW w AS (PARTITION BY {keys} ORDER BY obs_date),
            centred AS (PARTITION BY {keys} ORDER BY obs_date ROWS BETWEEN {half_period} PRECEDING AND {half_period} FOLLOWING)
        QUALIFY count(*) OVER (PARTITION BY {keys}) >= {2 * period}
    ),
    phases AS (
        SELECT {keys}, phase, mean {operator} avg(mean) OVER (PARTITION BY {keys}) AS seasonal
        FROM (SELECT {keys}, phase, avg(x {operator} trend) AS mean FROM trended GROUP BY ALL)
    )
    SELECT {keys}, obs_date, x AS observed, trend, seasonal, x {operator} trend {operator} seasonal AS residual
    FROM trended JOIN phases USING ({keys}, phase)"""
