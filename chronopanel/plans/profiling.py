"""Profiling queries for data quality, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.dates import month_key
from chronopanel.operators import profile, summaries
from chronopanel.operators.correlation import correlate_pairs
from chronopanel.operators.per_series import repartition_by_series
from chronopanel.operators.reshape import stack_variants
from chronopanel.plans.series import (
    MEASURE_DAYS,
    SITE_DAYS,
    TARGET,
    daily_sensor_series,
    dated,
    non_null_daily_means,
)
from chronopanel.sources.tables import (
    DAILY_MEASURES,
    DAILY_READINGS,
    FAULT_CODE,
    HOURLY_MEASURES,
    HOURLY_READINGS,
)

TWO_YEARS = 730


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, infinite, zero and fault-code values per site and measure, over all raw hourly rows."""
    return profile.count_missing(
        HOURLY_READINGS.read(spark, data_dir), ["site_id"], HOURLY_MEASURES, FAULT_CODE
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every hourly measure, with the number of duplicate rows in the table."""
    hourly = HOURLY_READINGS.read(spark, data_dir)
    duplicate_count = profile.duplicate_row_count(hourly, identity=["reading_id"])
    return profile.exact_profile(hourly, HOURLY_MEASURES).withColumn(
        "n_duplicate_rows", duplicate_count
    )


def approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost profile of the raw hourly values per site, using distinct-count and quantile sketches."""
    measures = [TARGET, "humidity", "temperature", "wind_speed"]
    approx_stats = profile.sketch_profile(
        HOURLY_READINGS.read(spark, data_dir), ["site_id"], measures
    )
    return approx_stats.filter(F.col("n") > 0).select(
        "site_id",
        "measure",
        "n",
        "min_value",
        "max_value",
        "approx_distinct",
        "p25",
        "p50",
        "p75",
        "p95",
    )


def column_top_values(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """List each hourly measure's most frequent, smallest and largest values to reveal fault codes and stuck sensors."""
    top_values = profile.top_values(
        HOURLY_READINGS.read(spark, data_dir), HOURLY_MEASURES, places
    )
    return top_values.withColumnRenamed("value", "measured")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation of every pair of daily measures, across all sites."""
    return correlate_pairs(DAILY_READINGS.read(spark, data_dir), DAILY_MEASURES)


def series_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each site's daily series: date range, gaps, duplicates, zeros and length."""
    checks = profile.check_series(
        DAILY_READINGS.read(spark, data_dir), SITE_DAYS, TARGET
    )
    has_two_years = F.col("n_periods") + F.col("n_absent") >= TWO_YEARS
    return checks.withColumn("has_two_years", has_two_years).withColumnRenamed(
        "n_periods", "n_days"
    )


def histograms(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute histograms of each site's daily sensor and temperature values."""
    series = daily_sensor_series(DAILY_READINGS.read(spark, data_dir))
    return summaries.histogram(series, MEASURE_DAYS, "value", bins).withColumnRenamed(
        "n", "n_days"
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily pollution by year, month, day-of-month bucket and weekday."""
    days = repartition_by_series(
        non_null_daily_means(DAILY_READINGS.read(spark, data_dir)), SITE_DAYS
    )
    return summaries.box_plots(days, SITE_DAYS, TARGET).withColumnRenamed("n", "n_days")


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sensor and temperature values outside the IQR fences for their site and month."""
    series = daily_sensor_series(DAILY_READINGS.read(spark, data_dir))
    outliers = summaries.find_outliers(
        series, MEASURE_DAYS, "value", F.trunc("obs_date", "month")
    )
    return outliers.withColumnRenamed("value", "day_value")


def monthly_bands(series: DataFrame) -> DataFrame:
    """Compute the monthly means of `daily_sensor_series` output, with a band of two standard deviations."""
    with_month = series.withColumn("month", F.trunc("obs_date", "month"))
    bands = summaries.deviation_band(with_month, MEASURE_DAYS.by("month"), "value")
    return bands.withColumn("month", month_key("month")).withColumnsRenamed(
        {"month": "month_key", "n": "n_days"}
    )


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bands from the daily means of the hourly readings to show when volatility rises."""
    return monthly_bands(
        daily_sensor_series(dated(HOURLY_READINGS.read(spark, data_dir)))
    )


def yearly_profiles(days: DataFrame, measure: str) -> DataFrame:
    """Average daily values by month and by ISO week within each calendar year, with a 95% confidence interval."""
    periods = stack_variants(
        "periodicity",
        {
            "month": {"period_no": F.month("obs_date")},
            "week": {"period_no": F.weekofyear("obs_date")},
        },
    )
    with_periods = days.select("*", F.year("obs_date").alias("obs_year"), periods)
    profiles = summaries.confidence_band(
        with_periods, SITE_DAYS.by("periodicity", "obs_year", "period_no"), measure
    )
    return profiles.withColumnRenamed("n", "n_days")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution by month and by week within each year, for year-over-year comparison."""
    return yearly_profiles(
        non_null_daily_means(DAILY_READINGS.read(spark, data_dir)), TARGET
    )


def seasonal_bootstrap_band(
    spark: SparkSession, data_dir: str, *, resamples: int = 1000
) -> DataFrame:
    """Compute monthly mean pollution with a 95% bootstrap interval, which suits skewed data better than a normal one."""
    days = non_null_daily_means(DAILY_READINGS.read(spark, data_dir)).withColumn(
        "month", F.trunc("obs_date", "month")
    )
    return summaries.bootstrap_band(days, SITE_DAYS, TARGET, "month", resamples).select(
        "site_id",
        F.year("month").alias("obs_year"),
        F.month("month").alias("obs_month"),
        F.col("n").alias("n_days"),
        "mean",
        "band_low",
        "band_high",
    )
