"""Time series diagnostic queries: correlation, spectral analysis, decomposition and stationarity tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.values import is_near_zero, shifted_sqrt
from chronopanel.operators import stationarity
from chronopanel.operators.autocorrelation import correlogram, power_spectrum
from chronopanel.operators.correlation import (
    correlation_significance,
    cross_correlation,
)
from chronopanel.operators.decompose import decompose, periodic_stl
from chronopanel.operators.gaps import densify, fill_gaps, interpolate
from chronopanel.operators.reshape import to_long
from chronopanel.operators.rollup import means
from chronopanel.operators.transform import difference, relative_change
from chronopanel.plans.series import (
    MEASURE_DAYS,
    ROUTE_MONTHS,
    SITE_DAYS,
    SITE_WEEKS,
    TARGET,
    WEATHER,
    daily_sensor_series,
    daily_series,
    monthly_series,
    aggregate_daily,
    weekly_series,
    nullify_fault_codes,
)
from chronopanel.sources.tables import DAILY_READINGS, HOURLY_READINGS, MONTHLY_COUNTS


def autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 110
) -> DataFrame:
    """Compute the autocorrelation function (ACF) of each daily series, with significance bands."""
    series = daily_series(DAILY_READINGS.read(spark, data_dir))
    return correlogram(series, SITE_DAYS, TARGET, max_lag).drop("pacf")


def partial_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 50
) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of each differenced daily series, for model order selection."""
    diff_range = F.max("change").over(SITE_DAYS.whole) - F.min("change").over(
        SITE_DAYS.whole
    )
    diff_df = (
        daily_series(DAILY_READINGS.read(spark, data_dir))
        .withColumn("change", difference(TARGET, SITE_DAYS.forward))
        .withColumn("is_steady", is_near_zero(diff_range))
        .filter(F.isnotnull("change") & ~F.col("is_steady"))
    )
    lags = correlogram(
        diff_df, SITE_DAYS, "change", lambda n: max(min(max_lag, n // 2 - 1), 0)
    )
    return lags.filter(F.col("lag_no") > 0).select(
        "site_id", "lag_no", "acf", "pacf", F.col("flat_band").alias("band")
    )


def periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full power spectrum of each daily series, for detecting periodicity."""
    series = daily_series(DAILY_READINGS.read(spark, data_dir))
    return power_spectrum(series, SITE_DAYS, TARGET).withColumnRenamed(
        "period", "period_days"
    )


def pearson_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Pearson correlation between daily pollution and each weather measure, per site."""
    measures = [TARGET, *WEATHER]
    daily_df = aggregate_daily(
        nullify_fault_codes(DAILY_READINGS.read(spark, data_dir), measures),
        means(measures),
    )
    return correlation_significance(
        to_long(daily_df, ["site_id", TARGET], WEATHER), MEASURE_DAYS, TARGET, "value"
    )


def wind_cross_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    after: date = date(2013, 1, 1),
    max_lag: int = 20,
) -> DataFrame:
    """Cross-correlate daily relative changes in pollution and wind speed. At positive lags, wind leads pollution."""
    measures = [TARGET, "wind_speed"]
    daily_df = densify(
        aggregate_daily(DAILY_READINGS.read(spark, data_dir), means(measures)),
        SITE_DAYS,
    )
    recent_df = interpolate(daily_df, SITE_DAYS, measures).filter(
        F.col("obs_date") > after
    )
    changes = recent_df.withColumns(
        {measure: relative_change(measure, SITE_DAYS.forward) for measure in measures}
    )
    return cross_correlation(changes, SITE_DAYS, *measures, max_lag)


def decompose_additive(
    spark: SparkSession, data_dir: str, *, period: int = 120
) -> DataFrame:
    """Decompose each daily sensor and temperature series into additive trend, seasonal and residual components."""
    series = fill_gaps(
        daily_sensor_series(DAILY_READINGS.read(spark, data_dir)), MEASURE_DAYS, "value"
    )
    return decompose(series, MEASURE_DAYS, "value", period)


def decompose_multiplicative(
    spark: SparkSession, data_dir: str, *, period: int = 120, shift: float = 50.0
) -> DataFrame:
    """Decompose sqrt(value + shift) of each weekly series into trend, seasonal index and residual ratio.

    Series that are not strictly positive after the shift are dropped.
    """
    min_value = F.min("pm_final").over(SITE_WEEKS.whole)
    sqrt_df = (
        weekly_series(HOURLY_READINGS.read(spark, data_dir))
        .withColumn("root", F.when(min_value > -shift, shifted_sqrt("pm_final", shift)))
        .filter(F.isnotnull("root"))
    )
    return decompose(sqrt_df, SITE_WEEKS, "root", period, "multiplicative")


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly series with STL into a loess trend, fixed yearly seasonality and a remainder."""
    return periodic_stl(
        monthly_series(MONTHLY_COUNTS.read(spark, data_dir)),
        ROUTE_MONTHS,
        "passengers",
        12,
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test on each monthly series, selecting the lag order by AIC."""
    return stationarity.adf(
        monthly_series(MONTHLY_COUNTS.read(spark, data_dir)), ROUTE_MONTHS, "passengers"
    )


def adf_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ADF test with a linear trend on each monthly series, testing a unit root against trend stationarity."""
    monthly_df = monthly_series(MONTHLY_COUNTS.read(spark, data_dir))
    return stationarity.adf_with_trend(monthly_df, ROUTE_MONTHS, "passengers")


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPSS test for level stationarity on each daily series."""
    return stationarity.kpss(
        daily_series(DAILY_READINGS.read(spark, data_dir)), SITE_DAYS, TARGET
    )
