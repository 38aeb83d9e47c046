"""Walk-forward validation of pollution forecasts, with the model refitted for every site and fold."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import error_metrics, count_as_int
from chronopanel.jobs.forecasts import OUTLOOK_MODELS
from chronopanel.models.arima import Arima, predict_candidates
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.validation import (
    FORECAST_COLUMNS,
    FunctionForecaster,
    predict_filled_folds,
    predict_folds,
    invert_log_transform,
    join_actuals,
)
from chronopanel.operators.scoring import with_rank
from chronopanel.operators.splits import CUTOFF_COLUMN, WalkForward
from chronopanel.panel import get_grain
from chronopanel.plans.contenders import ModelSpec, get_model_spec
from chronopanel.plans.series import (
    FIRST_CUTOFF,
    SITE_DAYS,
    SITE_FOLDS,
    TARGET,
    prepare_model_input,
    non_null_daily_means,
    apply_log_transform,
)
from chronopanel.session import run_concurrently
from chronopanel.sources.fold_store import read_folds, overwrite_folds, read_model_folds
from chronopanel.sources.storage import (
    materialize,
    resolve_output_dir,
    overwrite_partitions,
)
from chronopanel.sources.tables import DAILY_READINGS

# ARIMA configurations to compare: with a weather regressor, without regressors or differencing, and weekly seasonal.
ARIMA_RUNS = {
    "log_humidity": {
        "order": (1, 1, 2),
        "regressors": ("humidity",),
        "logged": (TARGET, "humidity"),
    },
    "log_level": {"order": (2, 0, 0), "trend": "c", "logged": (TARGET,)},
    "raw_seasonal": {"order": (1, 1, 1), "seasonal_order": (1, 0, 0, 7), "logged": ()},
}

# ARIMA seasonal period for weekly and monthly series, in weeks and months respectively.
ARIMA_SEASONS = {"week": 4, "month": 12}


def recent_mean(train: pd.DataFrame, future: pd.DataFrame, rows: int) -> float:
    """Return the mean of the last `rows` training values as a baseline forecast for every future day."""
    return train["y"].to_numpy()[-rows:].mean()


def _normalize_prediction_schema(
    predictions: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the standard prediction columns and `extra_columns`, adding nulls for any the model does not produce."""
    optional_types = {
        **dict.fromkeys(FORECAST_COLUMNS, "double"),
        "params": "array<double>",
        "fit_status": "string",
    }
    missing = {
        column: F.lit(None).cast(dtype)
        for column, dtype in optional_types.items()
        if column not in predictions.columns
    }
    return predictions.withColumns(missing).select(
        *SITE_FOLDS.index, "actual", *optional_types, *extra_columns
    )


def _predict(
    days: DataFrame, model_spec: ModelSpec, schedule: WalkForward
) -> DataFrame:
    predictions = predict_folds(days, SITE_DAYS, TARGET, model_spec.model, schedule)
    return model_spec.on_original_scale(
        _normalize_prediction_schema(
            predictions, F.col("yhat").alias("model_scale_yhat")
        )
    )


def _overwrite_run_range(
    rows: DataFrame, path: str, run_name: str, schedule: WalkForward
) -> None:
    """Replace all of this run's stored folds between the schedule's start and end with `rows`."""
    existing_folds = read_model_folds(
        rows.sparkSession, path, run_name, schedule.start, schedule.end or date.max
    )
    overwrite_folds(
        rows.withColumn("model", F.lit(run_name)), path, replacing=existing_folds
    )


def backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    supplied: Mapping[str, ModelSpec] | None = None,
    *,
    model: str = "SARIMAX",
    run_name: str | None = None,
    start: date = FIRST_CUTOFF,
    end: date | None = None,
    step: int = 15,
    horizon: int = 5,
    regressors: tuple[str, ...] | None = None,
    logged: tuple[str, ...] | None = None,
    required: tuple[str, ...] | None = None,
    order: tuple[int, ...] | None = None,
    seasonal_order: tuple[int, ...] | None = None,
    trend: str | None = None,
    changepoints: int | None = None,
    changepoint_dates: tuple[date, ...] | None = None,
    change_scale: float | None = None,
) -> DataFrame:
    """Backtest a model and return one row of error metrics per site and fold.

    `model` is a case-insensitive key of `MODEL_SPECS` or of the custom models in `supplied`. The options from
    `regressors` onward override its settings; see `ModelSpec`, `Arima` and `AdditiveSpec`. Metrics are null for folds
    that cannot be fitted or have no test days.

    Predictions are written to `folds/model=<run>/cutoff_date=<date>` and metrics to `fold_scores`, with the same
    partitioning. `run_name` defaults to the model name. A rerun overwrites that run's folds from `start` to `end` and
    leaves all others untouched.
    """
    model_spec = get_model_spec(model, supplied).with_settings(
        regressors=regressors,
        logged=logged,
        required=required,
        order=order,
        seasonal_order=seasonal_order,
        trend=trend,
        changepoints=changepoints,
        changepoint_dates=changepoint_dates,
        change_scale=change_scale,
    )
    schedule = WalkForward(start, step, horizon, end)
    keys = list(SITE_FOLDS.keys)
    days = model_spec.days(DAILY_READINGS.read_checked(spark, data_dir), data_dir)
    days = materialize(apply_log_transform(days, model_spec.logged))
    results = _predict(days, model_spec, schedule), schedule.sizes(days, SITE_DAYS)
    predictions, fold_sizes = run_concurrently(
        spark, [partial(materialize, result) for result in results]
    )

    sorted_predictions = F.sort_array(
        F.collect_list(F.struct("obs_date", "model_scale_yhat"))
    )
    scores = predictions.groupBy(keys).agg(
        sorted_predictions["model_scale_yhat"].alias("predictions"),
        F.first("params").alias("params"),
        *error_metrics("actual", "yhat"),
        F.first("fit_status").alias("fit_status"),
    )
    folds = fold_sizes.select(
        *keys, "test_end", F.lit(model.upper()).alias("model_type"), "n_train", "n_test"
    )
    base_dir = resolve_output_dir(spark, output_dir)
    name = run_name or model.upper()
    tables = {
        f"{base_dir}/folds": predictions,
        f"{base_dir}/fold_scores": folds.join(scores, keys),
    }
    run_concurrently(
        spark,
        [
            partial(_overwrite_run_range, df, path, name, schedule)
            for path, df in tables.items()
        ],
    )
    return folds.join(scores, keys, "left").withColumnRenamed(
        CUTOFF_COLUMN, "test_start"
    )


def backtest_named_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each of `ARIMA_RUNS` on the same days and return the fold scores of all stored runs."""
    base_dir = resolve_output_dir(spark, output_dir)
    required = (TARGET, "humidity")
    for name, settings in ARIMA_RUNS.items():
        folds = backtest(
            spark,
            data_dir,
            base_dir,
            model="SARIMA",
            run_name=name,
            required=required,
            **settings,
        )
    schema = (
        folds.withColumnRenamed("test_start", CUTOFF_COLUMN)
        .withColumn("model", F.lit(""))
        .schema
    )
    stored_scores = read_folds(spark, f"{base_dir}/fold_scores", schema)
    return stored_scores.withColumnsRenamed(
        {"model": "run_name", CUTOFF_COLUMN: "test_start"}
    ).select(
        "run_name",
        "site_id",
        "test_start",
        "n_train",
        "n_test",
        "params",
        "mae",
        "rmse",
        "mape",
    )


def backtest_additive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the additive trend, seasonality and holiday model; `predictions` lists a fold's log-scale forecasts."""
    folds = backtest(spark, data_dir, output_dir, model="ADDITIVE")
    return folds.drop("model_type", "params", "fit_status").withColumnRenamed(
        "n_train", "n"
    )


def backtest_sarimax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest ARIMA(1,1,2) with log humidity and rain; `params` lists both coefficients, ar1, ma1, ma2 and sigma2."""
    return backtest(spark, data_dir, output_dir, model="SARIMAX").drop(
        "model_type", "predictions", "fit_status"
    )


def backtest_supplied_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows: int = 4,
    start: date = FIRST_CUTOFF,
    end: date | None = None,
    step: int = 15,
    horizon: int = 15,
) -> DataFrame:
    """Backtest a custom model defined as a plain function: the `recent_mean` baseline over the last `rows` values."""
    custom_models = {
        "recent_mean": ModelSpec(FunctionForecaster(recent_mean, {"rows": rows}))
    }
    folds = backtest(
        spark,
        data_dir,
        output_dir,
        custom_models,
        model="recent_mean",
        start=start,
        end=end,
        step=step,
        horizon=horizon,
    )
    return folds.drop("predictions", "params", "fit_status")


def backtest_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    frequency: str = "week",
    model: str = "SARIMA",
    start: date = date(2014, 1, 1),
    end: date | None = None,
    step: int = 15,
    horizon: int = 5,
) -> DataFrame:
    """Backtest a model of each site's mean pollution by 'week' or 'month' and return error metrics per scored fold.

    `model` is SARIMA or ADDITIVE (case-insensitive). `step` and `horizon` are in periods, and the first cutoff is the
    end of the period containing `start`. Each fold imputes gaps from its own training data. Predictions are written to
    `period_folds/freq=<frequency>/model=<model>/cutoff_date=<date>` and overwritten on rerun.
    """
    frequency = frequency.lower()
    model_name = model.upper().replace("PROPHET", "ADDITIVE")
    if frequency not in ARIMA_SEASONS or model_name not in ("SARIMA", "ADDITIVE"):
        raise ValueError(
            f"choose a frequency from {', '.join(ARIMA_SEASONS)} and a model from SARIMA, ADDITIVE"
        )
    seasonal_arima = Arima(
        ArimaOrder(1, 1, 1, seasonal_p=1, period=ARIMA_SEASONS[frequency])
    )
    forecaster = (
        seasonal_arima if model_name == "SARIMA" else OUTLOOK_MODELS[frequency][1]
    )
    grain = get_grain(frequency)
    panel = replace(SITE_DAYS, grain=grain)
    schedule = WalkForward(start, step, horizon, end, grain)

    days = non_null_daily_means(DAILY_READINGS.read_checked(spark, data_dir))
    periods = materialize(
        non_null_daily_means(days.withColumn("obs_date", grain.period_end("obs_date")))
    )
    predictions = materialize(
        _normalize_prediction_schema(
            predict_filled_folds(periods, panel, TARGET, forecaster, schedule),
            "n_train",
        )
    )
    _overwrite_run_range(
        predictions,
        f"{resolve_output_dir(spark, output_dir)}/period_folds/freq={frequency}",
        model_name,
        schedule,
    )

    fold_keys = [
        F.lit(frequency).alias("freq"),
        F.col(CUTOFF_COLUMN).alias("test_start"),
    ]
    return predictions.groupBy(
        "site_id",
        *fold_keys,
        grain.shift(CUTOFF_COLUMN, horizon).alias("test_end"),
        "n_train",
    ).agg(
        count_as_int().alias("n_test"),
        F.first("params").alias("params"),
        *error_metrics("actual", "yhat"),
    )


def backtest_weeks_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `backtest_periods` with weekly and monthly SARIMA; `params` lists ar1, ma1, seasonal_ar1 and sigma2."""
    run_backtest = partial(
        backtest_periods, spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    weekly_scores, monthly_scores = run_concurrently(
        spark,
        [partial(run_backtest, frequency=frequency) for frequency in ARIMA_SEASONS],
    )
    return weekly_scores.union(monthly_scores)


def arima_order_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_order: tuple[int, ...] = (3, 2, 2),
    start: date = FIRST_CUTOFF,
    step: int = 15,
    horizon: int = 5,
) -> DataFrame:
    """Grid search ARIMA orders (p, d, q) up to `max_order`, and rank each site's orders by mean backtest MAPE.

    Log pollution is regressed on log humidity. An order with any failed fit has a null score and ranks last. Per-fold
    scores are written to `order_scores`, partitioned by p, d and q.
    """
    orders = list(product(*(range(max_value + 1) for max_value in max_order)))
    candidates = [
        Arima(ArimaOrder(*order), ("humidity",), min_rows=60) for order in orders
    ]
    measures = [TARGET, "humidity"]
    days = materialize(
        prepare_model_input(
            DAILY_READINGS.read_checked(spark, data_dir), measures, logged=measures
        )
    )
    schedule = WalkForward(start, step, horizon)
    predictions = predict_candidates(days, SITE_DAYS, TARGET, candidates, schedule)

    order_names = ["p", "d", "q"]
    order_columns = [
        F.get(F.lit(list(values)), "candidate").alias(name)
        for name, values in zip(order_names, zip(*orders))
    ]
    with_actuals = join_actuals(
        predictions, schedule.test_rows(days, SITE_DAYS), SITE_FOLDS, TARGET
    )
    scores = materialize(
        invert_log_transform(with_actuals)
        .groupBy(*SITE_FOLDS.keys, *order_columns)
        .agg(*error_metrics("actual", "yhat"))
    )
    overwrite_partitions(
        scores, f"{resolve_output_dir(spark, output_dir)}/order_scores", order_names
    )

    mean_mape = F.when(F.count("mape") == F.count("*"), F.avg("mape"))
    mean_scores = scores.groupBy("site_id", *order_names).agg(
        count_as_int().alias("n_folds"), mean_mape.alias("mean_mape")
    )
    return with_rank(mean_scores, "mean_mape", ["site_id"], order_names)
