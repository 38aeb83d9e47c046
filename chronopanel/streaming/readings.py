"""Structured Streaming jobs over incoming hourly readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import band
from chronopanel.functions.values import first_finite, first_finite_name, is_finite
from chronopanel.operators.rollup import (
    ROW_COUNT_COLUMN,
    AggregationSpec,
    finalise_rollup,
    means,
    merge_partials,
    partial_rollup,
)
from chronopanel.operators.scoring import get_latest_records
from chronopanel.panel import get_grain
from chronopanel.plans.series import (
    DATE_PARTS,
    SITE_DAYS,
    TARGET,
    dated,
    time_status,
    timed,
    nullify_fault_codes,
)
from chronopanel.sources.storage import resolve_output_dir
from chronopanel.sources.tables import HOURLY_READINGS, SENSORS
from chronopanel.streaming.runner import (
    FILES_PER_BATCH,
    AppendSink,
    MergeSink,
    upsert_stream,
)

DAILY_RECIPE: AggregationSpec = {
    "season": "min",
    **means([TARGET, "humidity", "temperature", "wind_speed"]),
    "precip": "sum",
    "precip_cum": "max",
}


def _deduplicate(readings: DataFrame) -> DataFrame:
    return readings.distinct()


def _clean_readings(readings: DataFrame) -> DataFrame:
    level = first_finite(SENSORS, 0.0).alias("level")
    sensor = first_finite_name(SENSORS, "none").alias("sensor")
    return _deduplicate(
        timed(readings).select("reading_id", "site_id", "obs_time", level, sensor)
    )


def _get_rejected_readings(readings: DataFrame) -> DataFrame:
    return _deduplicate(
        readings.withColumn("reason", time_status()).filter(F.col("reason") != "ok")
    )


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stored_by: str = "month",
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append deduplicated readings to `clean_readings/table`, taking `level` from the first working `sensor`.

    Readings with an invalid timestamp go to `clean_readings/quarantine` with the rejection reason. Tracking every id
    would require unbounded state, so each batch is deduplicated against only the table partitions it touches.
    `stored_by` sets the partition grain ('day', 'week' or 'month') and must not change once the table exists.
    """
    stream_df = HOURLY_READINGS.read_stream(spark, data_dir, files_per_batch)
    return upsert_stream(
        stream_df.select("reading_id", "site_id", *DATE_PARTS, "obs_hour", *SENSORS),
        f"{resolve_output_dir(spark, output_dir)}/clean_readings",
        every_seconds,
        AppendSink(
            "table", _clean_readings, "reading_id", "obs_time", get_grain(stored_by)
        ),
        MergeSink("quarantine", _get_rejected_readings, _deduplicate),
    )


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain the daily rollup in `daily_rollup_store` by merging in each batch's partial aggregates per day."""
    readings = dated(HOURLY_READINGS.read_stream(spark, data_dir, files_per_batch))
    readings = nullify_fault_codes(readings, ["precip", "precip_cum"]).select(
        *SITE_DAYS.index, *DAILY_RECIPE
    )
    steps = (
        partial(step, by=SITE_DAYS.index, recipe=DAILY_RECIPE)
        for step in (partial_rollup, merge_partials)
    )
    base_dir = f"{resolve_output_dir(spark, output_dir)}/daily_rollup_store"
    state_df = upsert_stream(
        readings, base_dir, every_seconds, MergeSink("table", *steps)
    )
    return finalise_rollup(state_df, DAILY_RECIPE).select(
        *SITE_DAYS.index, ROW_COUNT_COLUMN, *DAILY_RECIPE
    )


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge counts, means and sums of squared deviations per window, avoiding catastrophic cancellation."""
    keys = ["site_id", "window_end"]
    n = F.col("n")
    mean = F.col("mean")
    window = Window.partitionBy(keys)
    pooled_df = moments.withColumn(
        "centre", F.sum(n * mean).over(window) / F.sum(n).over(window)
    )
    squares = F.sum(F.col("squares") + n * (mean - F.col("centre")) ** 2)
    return pooled_df.groupBy(keys).agg(
        F.sum(n).alias("n"), F.first("centre").alias("mean"), squares.alias("squares")
    )


def stream_sliding_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = 4,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain mean pollution per sliding calendar-day window in `sliding_bands`, with a two-sigma band."""
    window_ends = F.explode(
        F.array(*[F.date_add("obs_date", offset) for offset in range(window_days)])
    )

    def compute_moments(batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy(SITE_DAYS.index).agg(
            F.count("*").alias("n"),
            F.avg(TARGET).alias("mean"),
            (F.var_pop(TARGET) * F.count("*")).alias("squares"),
        )
        return _merge_moments(daily_df.withColumn("window_end", window_ends))

    readings = dated(
        HOURLY_READINGS.read_stream(spark, data_dir, files_per_batch)
    ).filter(is_finite(TARGET))
    base_dir = f"{resolve_output_dir(spark, output_dir)}/sliding_bands"
    sink = MergeSink("table", compute_moments, _merge_moments)
    state_df = upsert_stream(
        readings.select(*SITE_DAYS.index, TARGET), base_dir, every_seconds, sink
    )
    stats_df = state_df.withColumn(
        "std", F.sqrt(F.try_divide("squares", F.col("n") - 1))
    ).drop("squares")
    return stats_df.withColumns(band("mean", F.col("std") * 2))


def stream_latest_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_rows: int = 4,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Return each site's latest level, last change and rolling statistics, regardless of arrival order.

    `latest_readings` stores only the latest `window_rows` readings per site. A late reading is kept if it falls within
    that window and ignored otherwise. Duplicates of evicted readings are likewise too old to affect the result.
    """
    if window_rows < 2:
        raise ValueError("window_rows must be at least 2")
    order_cols = ["obs_time", "reading_id"]

    def keep_latest(readings: DataFrame) -> DataFrame:
        return get_latest_records(
            readings.distinct(), ["site_id"], order_cols, window_rows
        )

    readings = timed(
        HOURLY_READINGS.read_stream(spark, data_dir, files_per_batch)
    ).filter(is_finite(TARGET))
    state_df = upsert_stream(
        readings.select("site_id", *order_cols, TARGET),
        f"{resolve_output_dir(spark, output_dir)}/latest_readings",
        every_seconds,
        MergeSink("table", keep_latest, keep_latest),
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order_cols, TARGET)), asc=False)
    last = F.get(sorted_rows, 0)
    previous = F.get(sorted_rows, 1)
    is_window_full = F.count("*") == window_rows
    return state_df.groupBy("site_id").agg(
        last["reading_id"].alias("last_reading_id"),
        last["obs_time"].alias("last_time"),
        last[TARGET].alias("last_level"),
        (last[TARGET] - previous[TARGET]).alias("last_change"),
        F.when(is_window_full, F.avg(TARGET)).alias("rolling_mean"),
        F.when(is_window_full, F.stddev_samp(TARGET)).alias("rolling_std"),
    )
