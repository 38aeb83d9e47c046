"""DuckDB SQL reference queries for the final output of the jobs in `chronopanel.streaming.forecasts`."""

from chronopanel.plans.series_sql import ERROR_METRICS, SCORED_FORECASTS

STREAM_FORECAST_ERRORS = f"""
WITH {SCORED_FORECASTS}
SELECT model, lead_days, count(*) AS n, {ERROR_METRICS} FROM scored GROUP BY model, lead_days
"""
