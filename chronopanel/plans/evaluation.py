"""Queries that evaluate forecasts purchased from third-party providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronopanel.functions.values import ZERO_TOLERANCE, finite, is_finite
from chronopanel.operators import residuals, scoring
from chronopanel.plans.series import (
    FORECAST_KEY,
    MODEL_ERRORS,
    TARGET,
    get_actuals,
    one_day_errors,
    scored_forecasts,
    get_active_forecasts,
    non_null_daily_means,
)
from chronopanel.sources.tables import DAILY_READINGS, ISSUED_FORECASTS


def _read_forecasts_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ISSUED_FORECASTS.read(spark, data_dir), DAILY_READINGS.read(spark, data_dir)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each site's daily history with the forecasts from each model's latest cutoff."""
    forecasts, readings = _read_forecasts_and_readings(spark, data_dir)
    history_df = non_null_daily_means(readings).select(
        "site_id",
        F.lit("history").alias("origin"),
        F.lit("NONE").alias("model"),
        "obs_date",
        TARGET,
    )
    cutoff_rank = F.rank().over(
        Window.partitionBy("site_id", "model").orderBy(F.desc("cutoff_date"))
    )
    latest_df = (
        get_active_forecasts(forecasts)
        .withColumn("recency", cutoff_rank)
        .filter(F.col("recency") == 1)
    )
    forecast_df = latest_df.select(
        "site_id",
        F.lit("forecast").alias("origin"),
        "model",
        F.col("target_date").alias("obs_date"),
        F.col("yhat").alias(TARGET),
        finite("yhat_lower").alias("yhat_lower"),
        finite("yhat_upper").alias("yhat_upper"),
    )
    return history_df.unionByName(forecast_df, allowMissingColumns=True)


def forecast_actual_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active forecasts to actuals, adding the error and a prediction interval coverage flag."""
    in_interval = F.col("actual").between(
        F.col("yhat_lower") - ZERO_TOLERANCE, F.col("yhat_upper") + ZERO_TOLERANCE
    )
    is_covered = F.when(
        is_finite("yhat_lower") & is_finite("yhat_upper"), in_interval
    ).alias("is_covered")
    scored_df = scored_forecasts(*_read_forecasts_and_readings(spark, data_dir))
    return scored_df.select(
        "forecast_id", *FORECAST_KEY, "lead_days", "yhat", "actual", "error", is_covered
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE per site and model across all lead times, with a caption for reports."""
    scores = scoring.accuracy(
        scored_forecasts(*_read_forecasts_and_readings(spark, data_dir)),
        ["site_id", "model"],
    )
    return scores.withColumn("caption", scoring.format_score_label())


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean directional accuracy (MDA) relative to the previous day's actual, per site, model and lead time."""
    forecasts, readings = _read_forecasts_and_readings(spark, data_dir)
    date_window = Window.partitionBy("site_id").orderBy("target_date")
    is_next_day = F.datediff("target_date", F.lag("target_date").over(date_window)) == 1
    actuals = get_actuals(readings).withColumn(
        "base", F.when(is_next_day, F.lag("actual").over(date_window))
    )
    joined_df = get_active_forecasts(forecasts).join(
        actuals.filter(F.isnotnull("base")), ["site_id", "target_date"]
    )
    return scoring.mean_directional_accuracy(
        joined_df, ["site_id", "model", "lead_days"], "base"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's models, using only the cutoff and target date pairs common to all of them."""
    forecasts, readings = _read_forecasts_and_readings(spark, data_dir)
    joined_df = get_active_forecasts(forecasts).join(
        get_actuals(readings), ["site_id", "target_date"], "left"
    )
    return scoring.leaderboard(joined_df, ["site_id"], ["cutoff_date", "target_date"])


def ljung_box_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ljung-Box test for autocorrelation in one-day-ahead forecast errors, per site and model."""
    return residuals.ljung_box(
        one_day_errors(*_read_forecasts_and_readings(spark, data_dir)),
        MODEL_ERRORS,
        "error",
    )


def jarque_bera_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Jarque-Bera normality test on one-day-ahead forecast errors, per site and model."""
    return residuals.jarque_bera(
        one_day_errors(*_read_forecasts_and_readings(spark, data_dir)),
        MODEL_ERRORS,
        "error",
    )


def arch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ARCH test for volatility clustering in one-day-ahead forecast errors, per site and model."""
    return residuals.arch(
        one_day_errors(*_read_forecasts_and_readings(spark, data_dir)),
        MODEL_ERRORS,
        "error",
    )


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for the standardised one-day-ahead forecast errors."""
    return residuals.normal_quantile_pairs(
        one_day_errors(*_read_forecasts_and_readings(spark, data_dir)),
        MODEL_ERRORS,
        "error",
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram, kernel density and reference normal density for standardised one-day-ahead errors."""
    return residuals.error_density(
        one_day_errors(*_read_forecasts_and_readings(spark, data_dir)),
        MODEL_ERRORS,
        "error",
    )
