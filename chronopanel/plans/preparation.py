"""Queries that build regular series and transform them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import count_as_int
from chronopanel.functions.dates import month_key, split_date, week_key
from chronopanel.functions.values import (
    first_finite,
    is_finite,
    offset_log,
    yeo_johnson,
)
from chronopanel.operators.gaps import densify
from chronopanel.operators.power import fit_yeo_johnson
from chronopanel.operators.reshape import stack_variants
from chronopanel.operators.rollup import (
    ROW_COUNT_COLUMN,
    finalise_rollup,
    means,
    build_mean_spec,
    merge_partials,
    partial_rollup,
    rollup,
)
from chronopanel.operators.transform import (
    difference,
    log_offset,
    relative_change,
    rolling_mean,
    transform_series,
)
from chronopanel.panel import WEEK
from chronopanel.plans.series import (
    ROUTE_MONTHS,
    SITE_DAYS,
    TARGET,
    WEATHER_RECIPE,
    coalesce_sensors,
    daily_series,
    dated,
    monthly_series,
    non_null_daily_means,
)
from chronopanel.sources.tables import (
    DAILY_READINGS,
    HOURLY_MEASURES,
    HOURLY_READINGS,
    MONTHLY_COUNTS,
    SENSORS,
)


def smoothed_daily_level(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Aggregate hourly readings per site and day, fill gaps, log-transform and apply a rolling mean."""
    levels = daily_series(
        dated(HOURLY_READINGS.read(spark, data_dir))
    ).withColumnRenamed(TARGET, "level")
    return (
        levels.withColumn("log_offset", log_offset("level", SITE_DAYS))
        .withColumn("log_level", offset_log("level", F.col("log_offset")))
        .withColumn("smoothed", rolling_mean("log_level", SITE_DAYS.forward, days))
    )


def daily_measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean of every numeric measure per site, without imputation."""
    readings = dated(HOURLY_READINGS.read(spark, data_dir)).select(
        *SITE_DAYS.index, "season", *HOURLY_MEASURES
    )
    return rollup(
        readings, SITE_DAYS.index, build_mean_spec(readings, except_for=SITE_DAYS.keys)
    )


def fallback_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the primary sensor and the weather by day, week and month, falling back to backup sensors.

    `n_backup` counts readings taken from a backup sensor, and `n_default` those where no sensor had a value. Weeks
    and months are merged from daily sums and counts, so their means are weighted by reading and need only one scan.
    """
    has_any_sensor = first_finite(SENSORS).isNotNull()
    has_primary = F.coalesce(is_finite(TARGET), F.lit(False))
    readings = coalesce_sensors(HOURLY_READINGS.read(spark, data_dir)).withColumns(
        {
            "n_backup": (has_any_sensor & ~has_primary).cast("long"),
            "n_default": (~has_any_sensor).cast("long"),
        }
    )
    agg_spec = {
        "pm_final": "mean",
        **WEATHER_RECIPE,
        "n_backup": "sum",
        "n_default": "sum",
    }
    partials = partial_rollup(readings, SITE_DAYS.index, agg_spec).repartition(
        "site_id"
    )
    period_keys = {
        "day": F.col("obs_date").cast("string"),
        "week": week_key("obs_date"),
        "month": month_key("obs_date"),
    }
    periods = partials.select(
        "*",
        stack_variants(
            "grain", {grain: {"period_key": key} for grain, key in period_keys.items()}
        ),
    )
    group_keys = ["site_id", "grain", "period_key"]
    aggregated = finalise_rollup(
        merge_partials(periods, group_keys, agg_spec), agg_spec
    )
    return aggregated.select(
        *group_keys,
        "pm_final",
        *WEATHER_RECIPE,
        ROW_COUNT_COLUMN,
        "n_backup",
        "n_default",
    )


def regular_series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index monthly series by row position and flag rows where missing months shift the cycle and phase."""
    months = monthly_series(MONTHLY_COUNTS.read(spark, data_dir))
    date_parts = split_date("month_text")
    calendar_index = date_parts["year"] * 12 + date_parts["month"] - 1
    positional_index = (
        F.first(calendar_index).over(ROUTE_MONTHS.forward) + ROUTE_MONTHS.position
    )
    return months.withColumns(
        {
            "pos": ROUTE_MONTHS.position,
            "cycle_year": F.floor(positional_index / 12).cast("int"),
            "phase": positional_index % 12 + 1,
            "is_shifted": positional_index != calendar_index,
        }
    )


def densify_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series per site, adding a row with a null target for each missing day."""
    readings = DAILY_READINGS.read(spark, data_dir).filter(F.isnotnull("obs_date"))
    days = densify(rollup(readings, SITE_DAYS.index, means([TARGET])), SITE_DAYS)
    return days.select(
        *SITE_DAYS.index,
        F.coalesce(ROW_COUNT_COLUMN, F.lit(0)).alias("n_rows"),
        "is_added",
        TARGET,
    )


def monday_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's mean of daily values and the value on the Monday that ends the week."""
    days = non_null_daily_means(DAILY_READINGS.read(spark, data_dir)).withColumn(
        "week_end", WEEK.period_end("obs_date")
    )
    return days.groupBy("site_id", "week_end").agg(
        count_as_int().alias("n_days"),
        F.avg(TARGET).alias("week_mean"),
        F.max(F.when(F.col("obs_date") == F.col("week_end"), F.col(TARGET))).alias(
            "monday_value"
        ),
    )


def differences_and_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend each daily series with lag-1 and lag-7 differences and the relative change."""
    return densify_days(spark, data_dir).select(
        *SITE_DAYS.index,
        TARGET,
        difference(TARGET, SITE_DAYS.forward, 1).alias("diff_1"),
        difference(TARGET, SITE_DAYS.forward, 7).alias("diff_7"),
        relative_change(TARGET, SITE_DAYS.forward).alias("rel_change"),
    )


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage of `transform_series` to get the smoothed daily log growth and its 7-day rolling sum."""
    transformed = transform_series(
        densify_days(spark, data_dir),
        SITE_DAYS,
        TARGET,
        zeros_are_missing=True,
        fill_missing=True,
        log=True,
        detrend=True,
        smooth=True,
        accumulate=True,
        accumulation_rows=7,
    )
    return transformed.select(
        *SITE_DAYS.index, F.col(TARGET).alias("smoothed"), "accumulated"
    )


def yeo_johnson_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply the Yeo-Johnson transform that brings each daily series closest to a normal distribution."""
    # Repartition by site so that the fit and the subsequent join share one shuffle.
    days = non_null_daily_means(DAILY_READINGS.read(spark, data_dir)).repartition(
        "site_id"
    )
    fitted = days.join(fit_yeo_johnson(days, SITE_DAYS, TARGET), "site_id", "left")
    return fitted.withColumn("transformed", yeo_johnson(TARGET, "best_lambda"))
