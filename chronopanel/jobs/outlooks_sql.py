"""DuckDB reference queries for the jobs in `chronopanel.jobs.outlooks` that do not fit a model."""

EXPECTED_WEATHER = """
WITH means AS (
    SELECT site_id, obs_date,
        avg(humidity) FILTER (isfinite(humidity) AND humidity > 0) AS humidity,
        avg(precip_cum) FILTER (isfinite(precip_cum) AND precip_cum <> 999990) AS precip_cum
    FROM daily_readings WHERE obs_date IS NOT NULL GROUP BY ALL
), known AS (
    UNPIVOT (FROM means WHERE humidity IS NOT NULL AND precip_cum IS NOT NULL)
    ON humidity, precip_cum INTO NAME measure VALUE x
), usual AS (
    SELECT site_id, measure, (dayofyear(obs_date) + shift + 365) % 366 + 1 AS day_no, avg(x) AS usual
    FROM (SELECT *, unnest(range(-15, 16)) AS shift FROM known) GROUP BY ALL
), departures AS (
    SELECT site_id, measure, obs_date, x, x - usual AS departure
    FROM (SELECT *, dayofyear(obs_date) AS day_no FROM known) JOIN usual USING (site_id, measure, day_no)
), series AS (
    SELECT d.site_id, d.measure, max(d.obs_date) AS last_date, arg_max(d.departure, d.obs_date) AS departure,
        avg(d.x) AS mean, min(d.x) AS lowest, max(d.x) AS highest,
        sum(d.departure * b.departure) / nullif(sum(b.departure * b.departure), 0) AS slope
    FROM departures d
    LEFT JOIN departures b ON b.site_id = d.site_id AND b.measure = d.measure AND b.obs_date = d.obs_date - 1
    GROUP BY ALL
), ahead AS (
    SELECT *, last_date + step AS obs_date, dayofyear(last_date + step) AS day_no,
        departure * pow(least(greatest(coalesce(slope, 0), 0), 1), step) AS left_over
    FROM (SELECT *, unnest(range(1, 16))::INT AS step FROM series)
), expected AS (
    SELECT site_id, obs_date, step, measure, least(greatest(coalesce(usual, mean) + left_over, lowest), highest) AS x
    FROM ahead LEFT JOIN usual USING (site_id, measure, day_no)
)
SELECT site_id, obs_date, step,
    max(x) FILTER (measure = 'humidity') AS humidity, max(x) FILTER (measure = 'precip_cum') AS precip_cum
FROM expected GROUP BY ALL
"""
