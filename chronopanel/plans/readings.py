"""Queries that keep the grain of the raw rows: hourly readings and uploaded lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions import dates
from chronopanel.functions.values import is_finite, nullify_codes
from chronopanel.operators.blocks import (
    BLOCK_ROWS,
    Blocks,
    split_into_blocks,
    with_trailing_columns,
)
from chronopanel.operators.gaps import interpolate_blocks
from chronopanel.operators.reshape import to_long
from chronopanel.operators.transform import rolling_mean, rolling_std, rolling_sum
from chronopanel.plans.series import (
    READING_ORDER,
    TARGET,
    dated,
    deduplicate_readings,
    timed,
    with_date,
)
from chronopanel.sources.storage import materialize
from chronopanel.sources.tables import HOURLY_READINGS, SENSORS, UPLOAD_LINES


def readings_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot readings with a valid timestamp to one row per reading and particle sensor."""
    readings = timed(HOURLY_READINGS.read(spark, data_dir))
    return to_long(
        readings,
        ["reading_id", "site_id", "obs_time"],
        SENSORS,
        label="sensor",
        value="level",
    )


def complete_readings_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2013, 1, 1),
    end: date = date(2015, 11, 1),
) -> DataFrame:
    """Return the readings from `start` through `end` whose target and weather values are all finite."""
    required_measures = [TARGET, "humidity", "temperature", "wind_speed"]
    # `obs_date` is derived, so only this filter on the stored year can be pushed down to skip files and row groups.
    year_filtered = HOURLY_READINGS.read(spark, data_dir).filter(
        F.col("obs_year").between(start.year, end.year)
    )
    extract = dated(year_filtered).filter(F.col("obs_date").between(start, end))
    for measure in required_measures:
        extract = extract.filter(is_finite(measure))
    return extract.select(
        "reading_id", "site_id", "obs_date", "obs_hour", *required_measures
    )


def day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date of every uploaded non-header line, including day-first dates that the loader rejects.

    `date_text` is the first field without padding and quotes, and `date_form` is 'day_first', 'iso' or 'unreadable'.
    """
    first_field = F.btrim(F.substring_index("line_text", ";", 1), F.lit(" \r"))
    lines = UPLOAD_LINES.read(spark, data_dir).filter(F.col("line_no") > 1)
    with_date_text = lines.withColumn(
        "date_text", F.regexp_replace(first_field, r'(?s)\A"(.*)"\z', "$1")
    )
    parsed = with_date_text.withColumns(
        {fmt: dates.parse_date("date_text", fmt) for fmt in dates.DATE_FORMATS}
    )
    matched_format = F.coalesce(
        *[F.when(F.isnotnull(fmt), fmt) for fmt in dates.DATE_FORMATS],
        F.lit("unreadable"),
    )
    return parsed.select(
        "line_id",
        "site_id",
        "date_text",
        matched_format.alias("date_form"),
        F.coalesce(*dates.DATE_FORMATS).alias("obs_date"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's date and the calendar fields, period keys and labels used for grouping.

    All derived columns are null when the date parts do not form a valid date.
    """
    readings = (
        with_date(HOURLY_READINGS.read(spark, data_dir))
        .select("reading_id", "obs_date")
        .distinct()
    )
    return readings.withColumns(
        {
            "date_text": dates.date_text("obs_date"),
            "day_before": F.date_sub("obs_date", 1),
            "day_of_week": F.weekday("obs_date"),
            "iso_week": F.weekofyear("obs_date"),
            "iso_year": dates.iso_year("obs_date"),
            "month_key": dates.month_key("obs_date"),
            "week_key": dates.week_key("obs_date"),
            "day_bucket": dates.day_bucket("obs_date"),
            "weekday_label": dates.weekday_label("obs_date"),
        }
    )


def _site_sequences(hourly: DataFrame, block_rows: int) -> Blocks:
    """Split each site's deduplicated readings into blocks ordered by time and ID, across all of its devices."""
    return split_into_blocks(
        materialize(deduplicate_readings(hourly, [TARGET])),
        ["site_id"],
        READING_ORDER,
        block_rows,
    )


def interpolate_readings(
    spark: SparkSession, data_dir: str, *, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Interpolate missing target values by row position, treating zeros as missing."""
    hourly = HOURLY_READINGS.read(spark, data_dir).withColumn(
        TARGET, nullify_codes(TARGET, 0.0)
    )
    interpolated = interpolate_blocks(_site_sequences(hourly, block_rows), TARGET)
    return interpolated.select(
        "reading_id", "site_id", F.col(TARGET).alias("repaired"), "how"
    )


def rolling_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    window_rows: int = 4,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the target's mean, sum and standard deviation per site over a trailing window of `window_rows` readings."""
    blocks = _site_sequences(HOURLY_READINGS.read(spark, data_dir), block_rows)
    statistics = {
        "rolling_mean": rolling_mean(TARGET, blocks.within, window_rows),
        "rolling_sum": rolling_sum(TARGET, blocks.within, window_rows),
        "rolling_std": rolling_std(TARGET, blocks.within, window_rows),
    }
    return with_trailing_columns(blocks, window_rows - 1, statistics).select(
        "reading_id", "site_id", *statistics
    )
