"""Shared series definitions, so that all queries and jobs apply the same rules to the raw tables.

Duplicate rows are kept unless a function says otherwise, and non-finite values are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.dates import (
    date_from_parts,
    hour_start,
    is_year_month,
    is_valid_date,
)
from chronopanel.functions.values import (
    finite,
    first_finite,
    is_finite,
    positive,
    nullify_codes,
)
from chronopanel.operators.blocks import split_into_blocks, deduplicate_in_blocks
from chronopanel.operators.gaps import densify, fill_gaps
from chronopanel.operators.per_series import repartition_by_series
from chronopanel.operators.regressors import with_holidays
from chronopanel.operators.reshape import unpivot_to_series
from chronopanel.operators.rollup import (
    ROW_COUNT_COLUMN,
    AggregationSpec,
    means,
    rollup,
)
from chronopanel.operators.scoring import get_latest_records
from chronopanel.operators.sequences import WindowLayout, prepare_features
from chronopanel.operators.skew import split_hot_keys
from chronopanel.operators.splits import CUTOFF_COLUMN
from chronopanel.panel import WEEK, Panel
from chronopanel.session import repartition_by_keys
from chronopanel.sources.tables import (
    DAILY_MEASURES,
    FAULT_CODE,
    HOLIDAY_DATES,
    SENSORS,
    SITES,
)

SITE_DAYS = Panel(("site_id",), "obs_date")
SITE_WEEKS = Panel(("site_id",), "week_end", WEEK)
SITE_FOLDS = SITE_DAYS.by(CUTOFF_COLUMN)
MEASURE_DAYS = SITE_DAYS.by("measure")
ROUTE_MONTHS = Panel(("route_name",), "month_text")
MODEL_ERRORS = Panel(("site_id", "model"), "target_date")

TARGET = "pm_centre"
CHARTED_MEASURES = (*SENSORS, "temperature")
WEATHER = ("humidity", "temperature", "wind_speed", "precip", "precip_cum")
SEQUENCE_FEATURES = (
    "season",
    "obs_month",
    "humidity",
    "wind_speed",
    "precip",
    "precip_cum",
)

# Aggregations that combine a site's rows for the same day.
DAY_RECIPE: AggregationSpec = {"season": "min", **means(DAILY_MEASURES)}
WEATHER_RECIPE: AggregationSpec = {
    **means(["dew_point", "humidity", "temperature", "wind_speed"]),
    "precip": "sum",
    "precip_cum": "max",
}

# The network's first day is incomplete, so it is excluded from the series that fall back to backup sensors.
OPENING_DAY = date(2010, 1, 1)

# Default cutoff date at which validation starts.
FIRST_CUTOFF = date(2015, 11, 1)

# Sort key for the output of `deduplicate_readings` within a site, across all of its devices.
READING_ORDER = ("hour_no", "reading_id")

# Hot-key threshold: a site with more rows than this has several rows per day or decades of history.
CROWDED_SITE_ROWS = 10_000

DATE_PARTS = ("obs_year", "obs_month", "obs_day")
FORECAST_KEY = ("site_id", "model", "cutoff_date", "target_date")


def _has_valid_hour() -> Column:
    return F.col("obs_hour").between(0, 23)


def time_status() -> Column:
    """Return 'ok' for an hourly reading with a valid date and hour, otherwise 'bad_date' or 'bad_hour'."""
    return F.when(
        is_valid_date(*DATE_PARTS),
        F.when(_has_valid_hour(), "ok").otherwise("bad_hour"),
    ).otherwise("bad_date")


def with_date(hourly: DataFrame) -> DataFrame:
    """Add `obs_date` to the hourly readings, null where the date parts do not form a valid date."""
    return hourly.withColumn("obs_date", date_from_parts(*DATE_PARTS))


def dated(hourly: DataFrame) -> DataFrame:
    """Keep the hourly readings with a valid date and add `obs_date`. The hour is not validated."""
    return with_date(hourly.filter(is_valid_date(*DATE_PARTS)))


def timed(hourly: DataFrame) -> DataFrame:
    """Keep the hourly readings with a valid date and hour, and add `obs_date` and `obs_time`, the start of the hour."""
    return dated(hourly.filter(_has_valid_hour())).withColumn(
        "obs_time", hour_start("obs_date", "obs_hour")
    )


def deduplicate_readings(
    hourly: DataFrame, measures: Sequence[str], block_rows: int | None = None
) -> DataFrame:
    """Return distinct `timed` readings: `site_id`, `hour_no` since 1970, `reading_id` and finite values of `measures`.

    Duplicates are rare, so map-side deduplication would only make each scan task buffer all of its rows. Instead, the
    readings are counted and repartitioned by site and hour, so deduplication needs no further shuffle. With
    `block_rows`, they are partitioned by site and `_block` of `READING_ORDER`, for steps that depend on that order.
    """
    hour_no = (F.unix_date("obs_date") * 24 + F.col("obs_hour")).alias("hour_no")
    measure_cols = [finite(measure).alias(measure) for measure in measures]
    readings = timed(hourly).select("site_id", hour_no, "reading_id", *measure_cols)
    if block_rows:
        return deduplicate_in_blocks(
            split_into_blocks(readings, ["site_id"], READING_ORDER, block_rows),
            hourly.count(),
        )
    return repartition_by_keys(
        readings, ["site_id", "hour_no"], hourly.count()
    ).distinct()


def nullify_fault_codes(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace the fault code with null in the `measures` columns."""
    return readings.withColumns(
        {measure: nullify_codes(measure, FAULT_CODE) for measure in measures}
    )


def aggregate_daily(readings: DataFrame, recipe: AggregationSpec) -> DataFrame:
    """Aggregate the readings to one row per site and day, dropping rows with a null date."""
    return rollup(
        readings.filter(F.isnotnull("obs_date")), SITE_DAYS.index, recipe
    ).drop(ROW_COUNT_COLUMN)


def preaggregate_hot_sites(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pre-aggregate hot sites to daily means of `measures` to limit skew when partitioning by site.

    Daily means are preserved. Other sites are not aggregated, since that would cost a shuffle and save few rows.
    """
    hot_rows, other_rows = split_hot_keys(
        readings.select(*SITE_DAYS.index, *measures), SITE_DAYS.keys, CROWDED_SITE_ROWS
    )
    return other_rows.unionByName(aggregate_daily(hot_rows, means(measures)))


def site_days(daily: DataFrame) -> DataFrame:
    """Return the distinct site and date pairs, excluding null dates."""
    return daily.select(*SITE_DAYS.index).filter(F.isnotnull("obs_date")).distinct()


def non_null_daily_means(readings: DataFrame, measure: str = TARGET) -> DataFrame:
    """Compute the mean of `measure` per site and day, omitting days without a finite value."""
    valid_readings = readings.filter(F.isnotnull("obs_date") & is_finite(measure))
    return valid_readings.groupBy(*SITE_DAYS.index).agg(F.avg(measure).alias(measure))


def daily_series(readings: DataFrame, measure: str = TARGET) -> DataFrame:
    """Build each site's gap-filled daily series of `measure`, from its first to its last day with a value."""
    return fill_gaps(non_null_daily_means(readings, measure), SITE_DAYS, measure)


def daily_sensor_means(
    readings: DataFrame, n_rows: int, partition_keys: Sequence[str] = SITE_DAYS.index
) -> DataFrame:
    """Average the particle sensors and temperature per site and day, sizing partitions for `n_rows` total rows.

    If `partition_keys` is the site alone, apply `preaggregate_hot_sites` first to limit skew.
    """
    return aggregate_daily(
        repartition_by_keys(readings, partition_keys, n_rows), means(CHARTED_MEASURES)
    )


def daily_sensor_series(readings: DataFrame) -> DataFrame:
    """Unpivot `daily_sensor_means` into the `MEASURE_DAYS` panel. Triggers a count of the readings."""
    n_rows = readings.count()
    return unpivot_to_series(
        daily_sensor_means(readings, n_rows), SITE_DAYS, CHARTED_MEASURES, n_rows
    )


def daily_means(
    daily: DataFrame, measures: Sequence[str], positive_measures: Sequence[str]
) -> DataFrame:
    """Compute the daily means of `measures`, using only positive values for those in `positive_measures`.

    The fault code is treated as null in the remaining weather measures.
    """
    positive_cols = {
        name: positive(name) for name in measures if name in positive_measures
    }
    readings = nullify_fault_codes(
        daily, [name for name in measures if name not in (TARGET, *positive_cols)]
    )
    return aggregate_daily(readings.withColumns(positive_cols), means(measures))


def complete_daily_means(
    daily: DataFrame, measures: Sequence[str], positive_measures: Sequence[str]
) -> DataFrame:
    """Return `daily_means` for the days on which all `measures` are non-null."""
    return daily_means(daily, measures, positive_measures).dropna(subset=list(measures))


def apply_log_transform(days: DataFrame, logged: Sequence[str]) -> DataFrame:
    """Log-transform the `logged` columns that are present in `days`."""
    return days.withColumns(
        {name: F.log(name) for name in logged if name in days.columns}
    )


def prepare_model_input(
    daily: DataFrame, measures: Sequence[str], logged: Sequence[str]
) -> DataFrame:
    """Build model input from `complete_daily_means`, log-transforming the measures in `logged`."""
    return apply_log_transform(complete_daily_means(daily, measures, logged), logged)


def with_site_holidays(days: DataFrame, data_dir: str) -> DataFrame:
    """Add the site's `country_code` and the day's `holiday_names`. An unknown site has no holidays."""
    sites, calendar = (
        table.read(days.sparkSession, data_dir) for table in (SITES, HOLIDAY_DATES)
    )
    with_country = days.join(sites.select("site_id", "country_code"), "site_id", "left")
    return with_holidays(with_country, "obs_date", calendar)


def sequence_features(daily: DataFrame, layout: WindowLayout) -> DataFrame:
    """Build the standardised daily features and target for sequence windows. Triggers a count of the readings.

    The readings are repartitioned by site before aggregation, so the means and all later steps share one shuffle.
    """
    measures = [name for name in (*SEQUENCE_FEATURES, TARGET) if name != "obs_month"]
    readings = preaggregate_hot_sites(nullify_fault_codes(daily, measures), measures)
    days = aggregate_daily(
        repartition_by_series(
            readings, SITE_DAYS, n_rows=daily.count() * len(measures)
        ),
        means(measures),
    )
    with_month = densify(days, SITE_DAYS).withColumn(
        "obs_month", F.month("obs_date").cast("double")
    )
    return prepare_features(with_month, SITE_DAYS, [*SEQUENCE_FEATURES, TARGET], layout)


def coalesce_sensors(hourly: DataFrame) -> DataFrame:
    """Keep the readings after `OPENING_DAY` and add `pm_final`: the first finite sensor value, defaulting to 0."""
    return (
        dated(hourly)
        .filter(F.col("obs_date") > OPENING_DAY)
        .withColumn("pm_final", first_finite(SENSORS, 0.0))
    )


def aggregate_weekly(hourly: DataFrame) -> DataFrame:
    """Compute the mean `pm_final` and the weather aggregates for each site and week with readings."""
    week_end = WEEK.period_end("obs_date").alias("week_end")
    return rollup(
        coalesce_sensors(hourly),
        ["site_id", week_end],
        {"pm_final": "mean", **WEATHER_RECIPE},
    )


def weekly_series(hourly: DataFrame) -> DataFrame:
    """Build each site's gap-filled weekly series of `pm_final`."""
    return fill_gaps(aggregate_weekly(hourly), SITE_WEEKS, "pm_final")


def monthly_series(counts: DataFrame) -> DataFrame:
    """Average `passengers` per route and month, skipping malformed months and null counts. Gaps are not filled."""
    valid_counts = counts.filter(
        is_year_month("month_text") & F.isnotnull("passengers")
    )
    return valid_counts.groupBy(*ROUTE_MONTHS.index).agg(
        F.avg("passengers").alias("passengers")
    )


def with_model_label(forecasts: DataFrame) -> DataFrame:
    """Add `model`, the provider's `model_type` label in upper case."""
    return forecasts.withColumn("model", F.upper("model_type"))


def latest_issues(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per site, model, cutoff and target date. Expects `with_model_label` output."""
    return get_latest_records(
        forecasts.filter(F.isnotnull("target_date")),
        FORECAST_KEY,
        ["issued_at", "forecast_id"],
    )


def get_active_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per key, with `lead_days`. A key is dropped if its latest `yhat` is not finite."""
    active = latest_issues(with_model_label(forecasts)).filter(is_finite("yhat"))
    return active.withColumn("lead_days", F.datediff("target_date", "cutoff_date"))


def get_actuals(daily: DataFrame) -> DataFrame:
    """Return the `actual` value per site and `target_date`, used to score forecasts."""
    return non_null_daily_means(daily).withColumnsRenamed(
        {"obs_date": "target_date", TARGET: "actual"}
    )


def scored_forecasts(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Inner-join the active forecasts to their actuals and add `error`."""
    scored = get_active_forecasts(forecasts).join(
        get_actuals(daily), ["site_id", "target_date"]
    )
    return scored.withColumn("error", F.col("actual") - F.col("yhat"))


def one_day_errors(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the `error` of each one-day-ahead forecast as the `MODEL_ERRORS` panel."""
    one_day_ahead = forecasts.filter(F.datediff("target_date", "cutoff_date") == 1)
    return scored_forecasts(one_day_ahead, daily).select(*MODEL_ERRORS.index, "error")
