"""Queries that fit a model to each series and return the results without persisting them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import error_metrics
from chronopanel.functions.values import finite
from chronopanel.models.additive import AdditiveSpec
from chronopanel.models.arima import Arima
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.autoregression import (
    fit_autoregression,
    forecast_autoregressions,
)
from chronopanel.models.forest import feature_importance
from chronopanel.models.validation import join_actuals
from chronopanel.operators.gaps import densify, fill_gaps, interpolate
from chronopanel.operators.regressors import STEP, filter_valid_interventions
from chronopanel.operators.residuals import variance_ratio
from chronopanel.operators.splits import CUTOFF_COLUMN, WalkForward, is_training
from chronopanel.plans.series import (
    FIRST_CUTOFF,
    ROUTE_MONTHS,
    SITE_DAYS,
    SITE_FOLDS,
    SITE_WEEKS,
    TARGET,
    WEATHER,
    WEATHER_RECIPE,
    aggregate_weekly,
    daily_series,
    prepare_model_input,
    monthly_series,
    non_null_daily_means,
    nullify_fault_codes,
)
from chronopanel.sources.storage import materialize
from chronopanel.sources.tables import (
    DAILY_READINGS,
    HOURLY_READINGS,
    INTERVENTIONS,
    MONTHLY_COUNTS,
)

# Order for the weekly pollution model. The seasonal period of 4 weeks approximates a month.
WEEKLY_ORDER = ArimaOrder(1, 1, 1, seasonal_p=1, period=4)
DAILY_ORDER = ArimaOrder(1, 1, 2)
AIRLINE_ORDER = ArimaOrder(0, 1, 1, seasonal_d=1, seasonal_q=1, period=12)


def weather_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather measures by feature importance in a single random forest fitted to all sites' daily pollution."""
    measures = [TARGET, *WEATHER]
    readings = nullify_fault_codes(DAILY_READINGS.read(spark, data_dir), measures)
    return feature_importance(
        readings.withColumns({name: finite(name) for name in measures}), TARGET, WEATHER
    )


def autoregression_fit(
    spark: SparkSession, data_dir: str, *, order: int = 4
) -> DataFrame:
    """Fit an autoregressive (AR) model to each daily series and return its coefficients with significance tests."""
    return fit_autoregression(
        daily_series(DAILY_READINGS.read(spark, data_dir)), SITE_DAYS, TARGET, order
    )


def backtest_autoregression(
    spark: SparkSession,
    data_dir: str,
    *,
    orders: tuple[int, ...] = (1, 2, 3),
    start: date = FIRST_CUTOFF,
    step: int = 15,
    horizon: int = 5,
) -> DataFrame:
    """Backtest AR models of several orders with walk-forward validation and return per-fold error metrics.

    Gaps are filled within each fold's training set to avoid leaking future values into the forecasts.
    """
    splitter = WalkForward(start, step, horizon)
    daily_df = materialize(non_null_daily_means(DAILY_READINGS.read(spark, data_dir)))
    folds = splitter.tested_folds(daily_df, SITE_DAYS)
    train_df = fill_gaps(
        folds.filter(is_training()), SITE_FOLDS, TARGET, through=CUTOFF_COLUMN
    )
    forecasts = forecast_autoregressions(train_df, SITE_FOLDS, TARGET, orders, horizon)
    keys = [*SITE_FOLDS.keys, "p"]
    joined_df = join_actuals(
        forecasts, splitter.test_rows(daily_df, SITE_DAYS), SITE_FOLDS, TARGET
    )
    scores = joined_df.groupBy(keys).agg(*error_metrics("actual", "yhat"))
    fold_order_grid = splitter.sizes(daily_df, SITE_DAYS).withColumn(
        "p", F.explode(F.lit(list(orders)))
    )
    return fold_order_grid.select(*keys, "n_test").join(scores, keys, "left")


def arima_fitted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(1,1,2) to each site's log daily pollution and return one-step-ahead fitted values and residuals."""
    daily_df = prepare_model_input(
        DAILY_READINGS.read(spark, data_dir), [TARGET], logged=[TARGET]
    )
    models = Arima(DAILY_ORDER, min_rows=60).fit(daily_df, SITE_DAYS, TARGET)
    return models.fitted().select(
        *SITE_DAYS.index, "observed", "fitted", "residual", *models.parameter_columns()
    )


def seasonal_arima_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the airline model to each route's log monthly counts and return coefficient tests and information criteria.

    A `variance_ratio` above 1 means that residual variance increases over time. Routes with any zero count are dropped.
    """
    log_counts = (
        monthly_series(MONTHLY_COUNTS.read(spark, data_dir))
        .withColumn("lowest", F.min("passengers").over(ROUTE_MONTHS.whole))
        .filter(F.col("lowest") > 0)
        .withColumn("passengers", F.log("passengers"))
    )
    models = (
        Arima(AIRLINE_ORDER, min_rows=48)
        .fit(log_counts, ROUTE_MONTHS, "passengers")
        .materialized()
    )
    ratios = variance_ratio(
        models.standardised_residuals(), ROUTE_MONTHS, "standardised"
    )
    coefficients = (
        models.coefficients()
        .filter(F.col("term") != "sigma2")
        .join(ratios, "route_name")
    )
    fit_stat_cols = ["sigma2", "loglik", "aic", "bic", "hqic", "variance_ratio"]
    return coefficients.select(
        "route_name",
        "term",
        "n",
        "estimate",
        "std_error",
        "z",
        "p_value",
        *fit_stat_cols,
    )


def weekly_sarimax_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress weekly pollution on six weather measures with seasonal ARIMA errors and return the coefficients.

    Missing weekly weather values are filled with 0.
    """
    weather_cols = tuple(WEATHER_RECIPE)
    weekly_df = densify(
        aggregate_weekly(
            nullify_fault_codes(HOURLY_READINGS.read(spark, data_dir), weather_cols)
        ),
        SITE_WEEKS,
    )
    filled_df = interpolate(weekly_df, SITE_WEEKS, ["pm_final"]).fillna(
        0.0, weather_cols
    )
    coefficients = (
        Arima(WEEKLY_ORDER, weather_cols)
        .fit(filled_df, SITE_WEEKS, "pm_final")
        .coefficients()
    )
    return coefficients.select(
        "site_id",
        "term",
        F.col("n").alias("n_weeks"),
        "estimate",
        "std_error",
        "loglik",
        "aic",
        "bic",
        "hqic",
    )


def trend_changepoints(
    spark: SparkSession, data_dir: str, *, changepoints: int = 10
) -> DataFrame:
    """Estimate each site's trend changes at its step interventions, or at evenly spaced changepoints if it has none."""
    steps = filter_valid_interventions(INTERVENTIONS.read(spark, data_dir)).filter(
        F.col("effect_kind") == STEP
    )
    step_flags = steps.select(
        "site_id", F.col("start_date").alias("obs_date"), F.lit(True).alias("is_step")
    ).distinct()
    daily_df = non_null_daily_means(DAILY_READINGS.read(spark, data_dir)).join(
        step_flags, SITE_DAYS.index, "full"
    )
    return (
        AdditiveSpec(changepoints, changepoint_flag="is_step")
        .fit(daily_df, SITE_DAYS, TARGET)
        .changepoints()
    )
