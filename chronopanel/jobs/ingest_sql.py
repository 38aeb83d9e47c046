"""DuckDB reference queries for the results of the jobs in `chronopanel.jobs.ingest`."""

from chronopanel.plans.series_sql import ALL_READINGS, finite_or_null
from chronopanel.sources.tables import DAILY_MEASURES

_TYPED_MEASURES = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast(fields[{field_index}] AS DOUBLE) END AS {measure}"
    for field_index, measure in enumerate(DAILY_MEASURES, start=3)
)

DAILY_FILE_INGEST = f"""
WITH trimmed AS (
    SELECT *, [trim(field, ' ' || chr(13)) FOR field IN string_split(line_text, ';')] AS raw
    FROM upload_lines WHERE line_no > 1
),
unquoted AS (SELECT *, [if(field LIKE '"%"', field[2:-2], field) FOR field IN raw] AS fields FROM trimmed),
checked AS (
    SELECT *,
        CASE
            WHEN line_text IS NULL OR len(fields) <> 12 THEN 'bad_shape'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                OR coalesce(year(try_cast(fields[1] AS DATE)), 0) = 0 THEN 'bad_date'
            WHEN NOT regexp_full_match(fields[2], '|NA|[0-9]')
                OR false IN [regexp_full_match(field, '|NA|-?[0-9]+([.][0-9]+)?') FOR field IN fields[3:]]
                THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM unquoted
)
SELECT line_id, site_id, status,
    CASE WHEN status = 'ok' THEN try_cast(fields[1] AS DATE) END AS obs_date,
    CASE WHEN status = 'ok' THEN try_cast(fields[2] AS INT) END AS season,
    {_TYPED_MEASURES}
FROM checked
"""

HOURLY_FILE_INGEST = f"""
WITH {ALL_READINGS}
SELECT site_id,
    CASE WHEN obs_date IS NULL THEN 'bad_date' WHEN obs_hour BETWEEN 0 AND 23 THEN 'ok' ELSE 'bad_hour' END AS status,
    count(*) AS n_rows,
    count(DISTINCT reading_id) AS n_ids,
    count(*) FILTER (pm_centre IS NULL) AS n_null,
    count(*) FILTER (isnan(pm_centre)) AS n_nan,
    count(*) FILTER (isinf(pm_centre)) AS n_infinite,
    avg({finite_or_null("pm_centre")}) AS mean_pm,
    max(received_at) AS last_received
FROM all_readings GROUP BY 1, 2
"""
