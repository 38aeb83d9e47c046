"""DuckDB SQL reference implementations of the queries in `chronopanel.plans.diagnostics`."""

from chronopanel.plans.series_sql import (
    DAILY_SERIES,
    WEEKLY_SERIES,
    averages,
    densify_query,
    charted,
    decomposition_query,
    interpolated,
)

_CENTRED = f"""{DAILY_SERIES},
centred AS (
    SELECT site_id, row_number() OVER (site ORDER BY obs_date) - 1 AS t, count(*) OVER site AS n,
        x - avg(x) OVER site AS e, max(x) OVER site - min(x) OVER site > 1e-9 AS varies
    FROM series WINDOW site AS (PARTITION BY site_id)
)"""

_LAG_PRODUCTS = f"""{_CENTRED},
products AS (
    SELECT a.site_id, a.n, a.lag_no, sum(a.e * b.e) AS product
    FROM (SELECT *, unnest(range(111))::INT AS lag_no FROM centred WHERE varies) a
    JOIN centred b ON b.site_id = a.site_id AND b.t = a.t - a.lag_no
    GROUP BY ALL
)"""

AUTOCORRELATION = f"""
WITH {_LAG_PRODUCTS},
ratios AS (SELECT *, product / first_value(product) OVER (PARTITION BY site_id ORDER BY lag_no) AS acf FROM products)
SELECT site_id, lag_no, acf,
    coalesce(1.96 * sqrt((1 + 2 * sum(if(lag_no = 0, 0, acf * acf)) OVER shorter) / n), 0) AS bartlett_band,
    1.96 / sqrt(n) AS flat_band
FROM ratios
WINDOW shorter AS (PARTITION BY site_id ORDER BY lag_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

KPSS_TEST = f"""
WITH {_LAG_PRODUCTS},
walks AS (
    SELECT site_id, n, ceil(12 * (n / 100) ** 0.25)::INT AS n_lags, sum(s * s) AS squares
    FROM (SELECT *, sum(e) OVER (PARTITION BY site_id ORDER BY t) AS s FROM centred) GROUP BY ALL
),
statistics AS (
    SELECT site_id, n::INT AS n, n_lags, squares / n / (
        SELECT sum(if(lag_no = 0, 1, 2 * (1 - lag_no / (n_lags + 1))) * product)
        FROM products p WHERE p.site_id = walks.site_id AND lag_no <= n_lags AND p.n >= 12
    ) AS statistic
    FROM walks
)
SELECT *,
    CASE
        WHEN statistic <= 0.347 THEN 0.10
        WHEN statistic <= 0.463 THEN 0.10 - 0.05 * (statistic - 0.347) / (0.463 - 0.347)
        WHEN statistic <= 0.574 THEN 0.05 - 0.025 * (statistic - 0.463) / (0.574 - 0.463)
        WHEN statistic <= 0.739 THEN 0.025 - 0.015 * (statistic - 0.574) / (0.739 - 0.574)
        WHEN statistic > 0.739 THEN 0.01
    END AS p_value
FROM statistics
"""

PERIODOGRAM = f"""
WITH {_CENTRED},
terms AS (SELECT *, unnest(range(1, n // 2 + 1))::INT AS k FROM centred)
SELECT site_id, k, k / n AS frequency, n / k AS period_days,
    if(2 * k = n, 1, 2) * (sum(e * cos(angle)) ** 2 + sum(e * sin(angle)) ** 2) / n AS density
FROM (SELECT *, 2 * pi() * (k * t % n) / n AS angle FROM terms)
GROUP BY site_id, n, k
"""

WIND_CROSS_CORRELATION = f"""
WITH days AS (
    SELECT site_id, obs_date, {averages(["pm_centre", "wind_speed"])}
    FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY site_id, obs_date
),
filled AS (
    SELECT site_id, obs_date, {interpolated("pm_centre")} AS pm, {interpolated("wind_speed")} AS wind
    FROM ({densify_query("days")})
),
based AS (
    SELECT *, lag(pm) OVER w AS pm_base, lag(wind) OVER w AS wind_base
    FROM filled WHERE obs_date > DATE '2013-01-01' WINDOW w AS (PARTITION BY site_id ORDER BY obs_date)
),
changes AS (
    SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY obs_date) AS t,
        pm / pm_base - 1 AS a, wind / wind_base - 1 AS b
    FROM based WHERE abs(pm_base) >= 1e-9 AND abs(wind_base) >= 1e-9
),
totals AS (
    SELECT site_id, count(*)::INT AS n, nullif(sqrt(sum(a * a) * sum(b * b)), 0) AS norm,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS pearson
    FROM changes GROUP BY site_id HAVING n > 20
)
SELECT s.site_id, lag_no, n, sum(later.a * earlier.b) / norm AS correlation, pearson
FROM (SELECT *, unnest(range(-20, 21))::INT AS lag_no FROM changes) earlier
JOIN changes later ON later.site_id = earlier.site_id AND later.t = earlier.t + lag_no
JOIN totals s ON s.site_id = earlier.site_id
GROUP BY s.site_id, lag_no, n, norm, pearson
"""

DECOMPOSE_ADDITIVE = f"""
WITH {charted("daily_readings")},
valued AS (SELECT * FROM charted WHERE x IS NOT NULL),
series AS (
    SELECT site_id, measure, obs_date, {interpolated("x", "site_id, measure")} AS x
    FROM ({densify_query("valued", "site_id, measure")})
)
SELECT * FROM ({decomposition_query("series", "site_id, measure", 120, "-")})
"""

DECOMPOSE_MULTIPLICATIVE = f"""
WITH {WEEKLY_SERIES},
above AS (SELECT * FROM series QUALIFY min(x) OVER (PARTITION BY site_id) > -50),
roots AS (SELECT site_id, obs_date, sqrt(x + 50) AS x FROM above)
SELECT * RENAME (obs_date AS week_end) FROM ({decomposition_query("roots", "site_id", 120, "/")})
"""
