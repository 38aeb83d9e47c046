"""Jobs that forecast beyond each site's last observation using stored models, future weather or model selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.models.additive_store import StoredAdditiveModels
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.arima_store import StoredArimaModels, drift, fit_model_table
from chronopanel.models.validation import (
    FORECAST_COLUMNS,
    Forecaster,
    ExAnteForecaster,
    predict_folds,
    predict_variants,
)
from chronopanel.operators.future_regressors import (
    SERIES_MEAN,
    future_regressors,
    with_expected_regressors,
)
from chronopanel.operators.gaps import extend, append_future_periods
from chronopanel.operators.scoring import leaderboard
from chronopanel.operators.splits import CUTOFF_COLUMN, WalkForward
from chronopanel.plans.contenders import ModelSpec, get_model_spec
from chronopanel.plans.series import (
    FIRST_CUTOFF,
    SITE_DAYS,
    SITE_FOLDS,
    TARGET,
    daily_means,
    complete_daily_means,
    apply_log_transform,
)
from chronopanel.sources.storage import (
    exists,
    materialize,
    resolve_output_dir,
    write_table,
    write_tables,
)
from chronopanel.sources.tables import DAILY_MEASURES, DAILY_READINGS

STORED_RUN = "stored_arima"
STORED_ADDITIVE_RUN = "stored_additive"


def _build_history_and_future(
    readings: DataFrame,
    regressors: Sequence[str],
    logged: Sequence[str],
    horizon: int,
    weather_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each site's complete daily rows, and its future rows with `step`, regressors and `weather_source`."""
    days = materialize(daily_means(readings, [TARGET, *regressors], logged))
    history = days.dropna()
    if not regressors:
        return history, extend(history, SITE_DAYS, horizon).filter("step > 0")
    weather_sources = {"reported": days.filter(F.isnull(TARGET))}
    if weather_path:
        weather_sources = {
            "supplied": daily_means(
                readings.sparkSession.read.parquet(weather_path), regressors, logged
            ),
            **weather_sources,
        }
    future = future_regressors(history, SITE_DAYS, regressors, horizon, weather_sources)
    return history, future.replace(
        SERIES_MEAN, "site_mean", "source"
    ).withColumnRenamed("source", "weather_source")


def _build_model_input(
    history: DataFrame, future: DataFrame, logged: Sequence[str]
) -> DataFrame:
    return apply_log_transform(
        history.unionByName(future, allowMissingColumns=True).select(history.columns),
        logged,
    )


def _forecast(
    model_spec: ModelSpec, history: DataFrame, future: DataFrame, data_dir: str
) -> DataFrame:
    """Return the rows of `future` with their forecasts on the original scale, and the model's `params` if present."""
    model_input = model_spec.enriched(
        _build_model_input(history, future, model_spec.logged), data_dir
    )
    predictions = model_spec.model.predict(model_input, SITE_DAYS, TARGET)
    result_columns = [
        name for name in (*FORECAST_COLUMNS, "params") if name in predictions.columns
    ]
    return future.join(
        model_spec.on_original_scale(
            predictions.select(*SITE_DAYS.index, *result_columns)
        ),
        SITE_DAYS.index,
    )


def _predict_folds(
    name: str, model_spec: ModelSpec, days: DataFrame, schedule: WalkForward
) -> DataFrame:
    """Return `actual` and `yhat` on the original scale for each fold's test days, with `model` set to `name`."""
    predictions = predict_folds(
        apply_log_transform(days, model_spec.logged),
        SITE_DAYS,
        TARGET,
        model_spec.model,
        schedule,
    )
    return model_spec.on_original_scale(
        predictions.select(
            *SITE_FOLDS.index, F.lit(name).alias("model"), "actual", "yhat"
        )
    )


def _rank_models(predictions: Sequence[DataFrame], folder: str) -> DataFrame:
    """Write `fold_predictions` and a per-site `ranking`, scored on the test days that every model predicted."""
    stored_df = write_table(
        reduce(DataFrame.union, predictions), f"{folder}/fold_predictions"
    )
    return write_table(
        leaderboard(stored_df, ["site_id"], [CUTOFF_COLUMN, "obs_date"]),
        f"{folder}/ranking",
    )


def _rank_variants(
    model_spec: ModelSpec,
    variants: Mapping[str, Forecaster],
    days: DataFrame,
    schedule: WalkForward,
    folder: str,
) -> DataFrame:
    """Backtest each variant in place of `model_spec.model` and rank the results with `_rank_models`."""
    predictions = predict_variants(
        apply_log_transform(days, model_spec.logged),
        SITE_DAYS,
        TARGET,
        variants,
        schedule,
    )
    return _rank_models([model_spec.on_original_scale(predictions)], folder)


def _fit_site_models(
    model_spec: ModelSpec, days: DataFrame, train_end: date | None, version: int = 1
) -> DataFrame:
    models = fit_model_table(
        model_spec.model,
        apply_log_transform(days, model_spec.logged),
        SITE_DAYS,
        TARGET,
        train_end,
        version,
    )
    return models.withColumn(
        "logged", F.lit(list(model_spec.logged)).cast("array<string>")
    )


def _load_run(spark: SparkSession, folder: str) -> tuple[StoredArimaModels, ModelSpec]:
    """Load a run's latest models and the spec of its latest fit, or the default spec if the model table is empty."""
    model_versions = spark.read.parquet(f"{folder}/models")
    default_spec = get_model_spec("SARIMA")
    latest_order = F.max_by("order", F.struct("version", "order"))
    input_configs = (
        model_versions.groupBy("regressors", "logged").agg(latest_order).take(2)
    )
    if len(input_configs) > 1:
        raise ValueError(
            f"the models in {folder} must all take the same measures on the same scale"
        )
    if not input_configs:
        return StoredArimaModels(model_versions, SITE_DAYS), default_spec
    regressors, logged, order = input_configs[0]
    model = replace(
        default_spec.model,
        order=ArimaOrder(**order.asDict()),
        regressors=tuple(regressors),
    )
    return StoredArimaModels.newest(model_versions, SITE_DAYS), ModelSpec(
        model, tuple(logged)
    )


def _ensure_models_stored(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_name: str
) -> str:
    """Fit and store models with default settings if the run has none, and return the output directory."""
    output_root = resolve_output_dir(spark, output_dir)
    if not exists(spark, f"{output_root}/{run_name}/models"):
        store_arima_models(spark, data_dir, output_root, run_name=run_name)
    return output_root


def store_arima_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = STORED_RUN,
    order: tuple[int, ...] = (1, 1, 2),
    seasonal_order: tuple[int, ...] = (0, 0, 0, 0),
    trend: str = "n",
    regressors: tuple[str, ...] = (),
    logged: tuple[str, ...] = (TARGET,),
    train_end: date = FIRST_CUTOFF,
) -> DataFrame:
    """Fit an ARIMA model per site on data through `train_end`, and store it for `forecast_from_stored_models`.

    `order` is (p, d, q), `seasonal_order` is (P, D, Q, period), and `logged` lists the measures to log-transform.
    Writes one row per site, with these settings and the fitted parameters, to `models` in the run directory.
    """
    model_spec = get_model_spec("SARIMA").with_settings(
        order=order,
        seasonal_order=seasonal_order,
        trend=trend,
        regressors=regressors,
        logged=logged,
    )
    models = _fit_site_models(
        model_spec,
        model_spec.days(DAILY_READINGS.read_checked(spark, data_dir), data_dir),
        train_end,
    )
    return write_table(
        models, f"{resolve_output_dir(spark, output_dir)}/{run_name}/models"
    )


def forecast_from_stored_models(
    spark: SparkSession,
    readings_dir: str,
    output_dir: str,
    *,
    run_name: str = STORED_RUN,
    horizon: int = 15,
    level: float = 0.5,
    weather_path: str | None = None,
) -> DataFrame:
    """Apply each site's latest stored model to new observations and forecast `horizon` days, without refitting.

    Days observed since the fit have `step` 0 and get one-step-ahead predictions. `observed`, `expected`, `std_error`
    and `residual` are on the model scale; `yhat` and its bounds are on the original scale. Models with regressors get
    future weather as in `sarimax_weather_outlook`. Writes `forecasts` and `sites_without_model` (sites with readings
    but no model) to the run directory.
    """
    run_dir = f"{output_dir}/{run_name}"
    readings = DAILY_READINGS.read_checked(spark, readings_dir)
    models, model_spec = _load_run(spark, run_dir)
    regressors = model_spec.regressors
    logged = model_spec.logged
    model_input = _build_model_input(
        *_build_history_and_future(readings, regressors, logged, horizon, weather_path),
        logged,
    )
    original_scale_exprs = map(
        F.exp if TARGET in logged else F.col, ("expected", "lower", "upper")
    )
    forecasts = models.follow(model_input, TARGET, level).withColumns(
        dict(zip(FORECAST_COLUMNS, original_scale_exprs))
    )
    columns = [
        *SITE_DAYS.index,
        "step",
        "observed",
        "expected",
        "std_error",
        "residual",
        *FORECAST_COLUMNS,
        "params",
    ]
    tables = {
        "forecasts": forecasts.select(columns),
        "sites_without_model": models.lacking(readings),
    }
    return write_tables(run_dir, tables)["forecasts"]


def stored_model_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `store_arima_models` and then `forecast_from_stored_models`, both with default settings."""
    output_root = resolve_output_dir(spark, output_dir)
    store_arima_models(spark, data_dir, output_root)
    return forecast_from_stored_models(spark, data_dir, output_root)


def stored_model_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = STORED_RUN,
    significance: float = 0.01,
) -> DataFrame:
    """Test each stored model for drift on its site's new observations, and flag those that need refitting.

    A well-specified model's standardised residuals are independent with mean 0 and variance 1. `bias` is their mean and
    `variance_ratio` their mean square; `is_stale` is true if `bias` differs significantly from 0 or `variance_ratio` is
    significantly above 1. If the run has no models yet, they are first fitted and stored with default settings.
    """
    output_root = _ensure_models_stored(spark, data_dir, output_dir, run_name)
    predictions = forecast_from_stored_models(
        spark, data_dir, output_root, run_name=run_name
    )
    return drift(predictions, SITE_DAYS, significance).withColumnRenamed(
        "n_new", "n_new_days"
    )


def refresh_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = STORED_RUN,
    significance: float = 0.01,
    max_new_days: int = 365,
) -> DataFrame:
    """Refit only the sites that need it, each on its full history, and return them with their `reason` and new fit.

    `reason` is 'stale' (see `stored_model_drift`), 'old' (more than `max_new_days` observed days since the fit) or
    'no_model'. Successful fits are appended to the run's `models` as the next `version`, which later forecasts use.
    Failed fits have a null `version` and leave the site unchanged. A rerun on the same readings adds no models. If the
    run has no models yet, they are first fitted and stored with default settings.
    """
    run_dir = (
        f"{_ensure_models_stored(spark, data_dir, output_dir, run_name)}/{run_name}"
    )
    readings, (models, model_spec) = DAILY_READINGS.read_checked(
        spark, data_dir
    ), _load_run(spark, run_dir)
    days = materialize(model_spec.days(readings, data_dir))
    drift_results = drift(
        models.follow(apply_log_transform(days, model_spec.logged), TARGET),
        SITE_DAYS,
        significance,
    )
    reason = (
        F.when(F.col("is_stale"), "stale")
        .when(F.col("n_new") > max_new_days, "old")
        .alias("reason")
    )
    sites_without_model = models.lacking(readings).withColumn(
        "reason", F.lit("no_model")
    )
    sites_to_refit = materialize(
        drift_results.select("site_id", reason).dropna().union(sites_without_model)
    )

    next_version = (models.table.agg(F.max("version")).first()[0] or 0) + 1
    fits = materialize(
        _fit_site_models(
            model_spec,
            days.join(sites_to_refit, "site_id", "left_semi"),
            None,
            next_version,
        )
    )
    fits.filter(F.isnotnull("params")).write.mode("append").parquet(f"{run_dir}/models")
    return sites_to_refit.join(fits, "site_id", "left").select(
        "site_id",
        "reason",
        F.coalesce("status", F.lit("no_training_values")).alias("status"),
        F.when(F.isnotnull("params"), F.col("version")).alias("version"),
        "train_end",
        "params",
    )


def backtest_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = STORED_RUN,
    start: date = FIRST_CUTOFF,
    step: int = 15,
    horizon: int = 15,
) -> DataFrame:
    """Measure the accuracy lost by not refitting: rank each site's 'STORED' model against one 'REFITTED' per fold.

    Both use all observations through the fold's cutoff. Folds that the stored model was trained on are excluded; if
    none remain, only 'REFITTED' is listed. Writes `fold_predictions` and `ranking` to the run directory. If the run has
    no models yet, they are first fitted and stored with default settings.
    """
    schedule = WalkForward(start, step, horizon)
    run_dir = (
        f"{_ensure_models_stored(spark, data_dir, output_dir, run_name)}/{run_name}"
    )
    models, model_spec = _load_run(spark, run_dir)
    days = materialize(
        model_spec.days(DAILY_READINGS.read_checked(spark, data_dir), data_dir)
    )
    return _rank_variants(
        model_spec,
        {"STORED": models, "REFITTED": model_spec.model},
        days,
        schedule,
        run_dir,
    )


def store_additive_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = STORED_ADDITIVE_RUN,
    changepoints: int = 20,
    change_scale: float = 0.05,
    regressors: tuple[str, ...] = (),
    logged: tuple[str, ...] = (TARGET,),
    train_end: date = FIRST_CUTOFF,
) -> DataFrame:
    """Fit an additive model per site on data through `train_end`, and store it for `stored_additive_forecast`.

    The model has trend, seasonality and holiday components. Writes one row of coefficients to `models` in the run
    directory for each site with at least two years of non-constant values.
    """
    model_spec = get_model_spec("ADDITIVE").with_settings(
        changepoints=changepoints,
        change_scale=change_scale,
        regressors=regressors,
        logged=logged,
        allow_drift=True,
    )
    readings = DAILY_READINGS.read_checked(spark, data_dir).filter(
        F.col("obs_date") <= train_end
    )
    models = model_spec.model.fit(
        apply_log_transform(model_spec.days(readings, data_dir), logged),
        SITE_DAYS,
        TARGET,
    )
    path = f"{resolve_output_dir(spark, output_dir)}/{run_name}/models"
    return StoredAdditiveModels(models, train_end, logged).write(path).models.table


def _days_after_fit(
    stored: StoredAdditiveModels,
    readings: DataFrame,
    horizon: int,
    weather_path: str | None,
) -> DataFrame:
    """Return the complete daily rows after `stored.train_end`, with `step` 0, plus `horizon` future days per site."""
    regressors = stored.models.model.regressors
    is_new = F.col("obs_date") > stored.train_end
    if regressors:
        history, future = _build_history_and_future(
            readings, regressors, stored.logged, horizon, weather_path
        )
    else:
        history = materialize(
            complete_daily_means(readings.filter(is_new), [TARGET], stored.logged)
        )
        observed_dates = history.select(SITE_DAYS.index).union(
            stored.models.table.select("site_id", "last_date")
        )
        future = extend(observed_dates, SITE_DAYS, horizon).filter("step > 0")
    return future.unionByName(
        history.filter(is_new).withColumn("step", F.lit(0)), allowMissingColumns=True
    )


def stored_additive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = STORED_ADDITIVE_RUN,
    horizon: int = 15,
    level: float = 0.8,
    weather_path: str | None = None,
) -> DataFrame:
    """Apply the stored additive models to new observations and forecast `horizon` days, without refitting.

    Days observed since the fit have `step` 0 and an `actual`. `actual`, `yhat` and its bounds are on the original scale;
    the components are on the model scale. Only readings after the training period are read, unless the models have
    regressors, in which case they get future weather as in `sarimax_weather_outlook`. Writes `forecasts` and
    `sites_without_model` (sites with new observations but no model) to the run directory. If the run has no models yet,
    they are first fitted and stored with default settings.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/{run_name}/models"
    if not exists(spark, path):
        store_additive_models(spark, data_dir, output_root, run_name=run_name)
    stored = StoredAdditiveModels.read(spark, path)
    models = replace(stored.models, model=replace(stored.models.model, level=level))
    model_spec = replace(
        get_model_spec("ADDITIVE"), model=models.model, logged=stored.logged
    )

    days = _days_after_fit(
        stored, DAILY_READINGS.read_checked(spark, data_dir), horizon, weather_path
    )
    model_input = model_spec.enriched(
        apply_log_transform(days, stored.logged), data_dir
    ).withColumnRenamed(TARGET, "actual")
    components = [
        "trend",
        *(season.name for season in models.model.seasons),
        "holidays",
        "multiplicative_terms",
    ]
    columns = [
        *days.drop(TARGET, *model_spec.regressors).columns,
        "actual",
        *FORECAST_COLUMNS,
        *components,
    ]
    sites_with_new_data = days.filter("step = 0").select("site_id").distinct()
    tables = {
        "forecasts": model_spec.on_original_scale(models.explain(model_input)).select(
            columns
        ),
        "sites_without_model": sites_with_new_data.join(
            models.table, "site_id", "left_anti"
        ),
    }
    return write_tables(f"{output_root}/{run_name}", tables)["forecasts"]


def expected_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = 15,
    regressors: tuple[str, ...] = ("humidity", "precip_cum"),
    positive: tuple[str, ...] = ("humidity",),
    reach: int = 15,
) -> DataFrame:
    """Forecast each site's weather as its seasonal mean plus the latest anomaly, decayed over the horizon.

    Only days with all `regressors` present, and those in `positive` above zero, are used; the forecast starts after a
    site's last such day. The seasonal mean is taken over all years, within `reach` days of the day of year. The result
    is written to `expected_weather` and can be passed to any job that takes a `weather_path`.
    """
    if not regressors or set(regressors) - set(DAILY_MEASURES):
        raise ValueError(f"choose regressors from {', '.join(DAILY_MEASURES)}")
    history = materialize(
        complete_daily_means(
            DAILY_READINGS.read_checked(spark, data_dir), regressors, positive
        )
    )
    days = append_future_periods(history, SITE_DAYS, horizon)
    future_weather = with_expected_regressors(
        days, SITE_DAYS, regressors[0], regressors, reach
    ).filter("step > 0")
    path = f"{resolve_output_dir(spark, output_dir)}/expected_weather"
    return write_table(
        future_weather.select(*SITE_DAYS.index, "step", *regressors), path
    )


def sarimax_weather_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "weather_outlook",
    model: str = "SARIMAX",
    horizon: int = 15,
    regressors: tuple[str, ...] = ("humidity", "precip_cum"),
    logged: tuple[str, ...] = (TARGET, "humidity"),
    weather_path: str | None = None,
    level: float = 0.5,
) -> DataFrame:
    """Forecast the days after each site's last complete observation from future weather, and record its source.

    `weather_source` is the first of these to have all regressors for the day: 'supplied' (the Parquet table at
    `weather_path`, with `site_id`, `obs_date` and the regressors), 'reported' (the site's own readings), 'calendar_day'
    (the site's means for that calendar day) or 'site_mean'. `model` is SARIMAX or ADDITIVE. Writes `future_weather` and
    `forecasts` to the run directory.
    """
    model_spec = get_model_spec(model).with_settings(
        regressors=regressors, logged=logged, level=level
    )
    run_dir = f"{resolve_output_dir(spark, output_dir)}/{run_name}"
    readings = DAILY_READINGS.read_checked(spark, data_dir)
    history, future = _build_history_and_future(
        readings, regressors, logged, horizon, weather_path
    )
    future = write_table(future, f"{run_dir}/future_weather")
    return write_table(
        _forecast(model_spec, history, future, data_dir), f"{run_dir}/forecasts"
    )


def backtest_weather_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "weather_sources",
    model: str = "SARIMAX",
    regressors: tuple[str, ...] = ("humidity", "precip_cum"),
    logged: tuple[str, ...] = (TARGET, "humidity"),
    start: date = FIRST_CUTOFF,
    step: int = 15,
    horizon: int = 15,
) -> DataFrame:
    """Measure the value of a weather forecast per site by backtesting one model with different weather inputs.

    'OBSERVED_WEATHER' simulates a perfect forecast. 'USUAL_WEATHER' uses the fallback means of
    `sarimax_weather_outlook` and 'EXPECTED_WEATHER' uses the `expected_weather` forecast, both computed only from each
    fold's training days. 'NO_WEATHER' has no regressors. All variants use the same days and folds. Writes
    `fold_predictions` and `ranking` to the run directory.
    """
    model_spec = get_model_spec(model).with_settings(
        regressors=regressors, logged=logged
    )
    variants = {
        "OBSERVED_WEATHER": model_spec.model,
        "USUAL_WEATHER": ExAnteForecaster(model_spec.model, regressors, logged),
        "EXPECTED_WEATHER": ExAnteForecaster(
            model_spec.model, regressors, logged, with_expected_regressors
        ),
        "NO_WEATHER": model_spec.with_settings(regressors=()).model,
    }
    schedule = WalkForward(start, step, horizon)
    run_dir = f"{resolve_output_dir(spark, output_dir)}/{run_name}"
    days = materialize(
        model_spec.days(DAILY_READINGS.read_checked(spark, data_dir), data_dir)
    )
    return _rank_variants(model_spec, variants, days, schedule, run_dir)


def best_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "best_model",
    models: tuple[str, ...] = ("SARIMA", "ADDITIVE"),
    start: date = FIRST_CUTOFF,
    step: int = 15,
    horizon: int = 15,
    level: float = 0.8,
) -> DataFrame:
    """Backtest `models` on the same folds, then refit each site's best model on its full history and forecast.

    The backtest and the forecast use the same `horizon`. Models are ranked per site by `mape` over the `n_cases` test
    days that all of them predicted; a model that fails to fit on all of a site's folds is excluded. Writes
    `fold_predictions`, `ranking`, `forecasts` and `unranked_sites` (sites with no fold to score, which get no forecast)
    to the run directory.
    """
    run_dir = f"{resolve_output_dir(spark, output_dir)}/{run_name}"
    readings = DAILY_READINGS.read_checked(spark, data_dir)
    model_specs = {
        name.upper(): get_model_spec(name).with_settings(level=level) for name in models
    }
    schedule = WalkForward(start, step, horizon)
    input_configs = {
        name: (model_spec.regressors, model_spec.logged)
        for name, model_spec in model_specs.items()
    }
    inputs_by_config = {
        config: _build_history_and_future(readings, *config, horizon)
        for config in dict.fromkeys(input_configs.values())
    }

    def backtest_model(name: str) -> DataFrame:
        model_spec, (history, _) = (
            model_specs[name],
            inputs_by_config[input_configs[name]],
        )
        return _predict_folds(
            name, model_spec, model_spec.enriched(history, data_dir), schedule
        )

    def forecast_selected_sites(name: str, best_models: DataFrame) -> DataFrame:
        selected_sites = best_models.filter(F.col("model") == name).select(
            "site_id", "model", "n_cases", "mape"
        )
        history, future = (
            df.join(selected_sites, "site_id", "left_semi")
            for df in inputs_by_config[input_configs[name]]
        )
        forecasts = _forecast(model_specs[name], history, future, data_dir)
        return forecasts.select(*SITE_DAYS.index, "step", *FORECAST_COLUMNS).join(
            selected_sites, "site_id"
        )

    ranking = _rank_models(list(map(backtest_model, model_specs)), run_dir)
    tables = {
        "forecasts": reduce(
            DataFrame.union,
            map(
                partial(
                    forecast_selected_sites, best_models=ranking.filter("place = 1")
                ),
                model_specs,
            ),
        ),
        "unranked_sites": readings.select("site_id")
        .distinct()
        .join(ranking, "site_id", "left_anti"),
    }
    return write_tables(run_dir, tables)["forecasts"]
