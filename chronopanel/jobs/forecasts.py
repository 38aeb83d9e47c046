"""Forecasting jobs. Each writes its predictions and reports as Parquet tables to a directory named after the run."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.functions.values import presence_flag
from chronopanel.models.additive import YEARLY, AdditiveSpec
from chronopanel.models.arima import Arima
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.validation import (
    FORECAST_COLUMNS,
    mask_test_target,
    predict_test_rows,
    invert_log_transform,
    join_actuals,
)
from chronopanel.operators import stationarity
from chronopanel.operators.autocorrelation import correlogram
from chronopanel.operators.gaps import append_future_periods
from chronopanel.operators.regressors import (
    BASELINE,
    expand_scenarios,
    with_intervention_events,
)
from chronopanel.operators.rollup import means
from chronopanel.operators.scoring import accuracy, format_score_label
from chronopanel.operators.splits import (
    SPLIT,
    TEST,
    TRAIN,
    is_training,
    split_by_holdout,
)
from chronopanel.panel import DAY, MONTH, WEEK
from chronopanel.plans.contenders import ModelSpec, get_model_spec
from chronopanel.plans.modelling import WEEKLY_ORDER
from chronopanel.plans.series import (
    SITE_DAYS,
    SITE_WEEKS,
    TARGET,
    prepare_model_input,
    aggregate_daily,
    non_null_daily_means,
    weekly_series,
    apply_log_transform,
    with_site_holidays,
    nullify_fault_codes,
)
from chronopanel.sources.storage import (
    materialize,
    resolve_output_dir,
    write_table,
    write_tables,
)
from chronopanel.sources.tables import DAILY_READINGS, HOURLY_READINGS, INTERVENTIONS

HOLIDAY_MODEL = AdditiveSpec(changepoints=20, holidays="holiday_names")

WEATHER_SCENARIOS = (
    "less_humid:humidity*0.9",
    "no_rain:precip_cum=0",
    "both:humidity*0.9,precip_cum=0",
)

# Each model needs two years of history. Monthly data (12 points per year) supports at most five Fourier harmonics.
OUTLOOK_MODELS = {
    "day": (DAY, HOLIDAY_MODEL),
    "week": (WEEK, AdditiveSpec(seasons=(YEARLY,), min_rows=104)),
    "month": (
        MONTH,
        AdditiveSpec(seasons=(YEARLY._replace(harmonics=5),), min_rows=24),
    ),
}


def _site_accuracy(predictions: DataFrame) -> DataFrame:
    return accuracy(predictions, ["site_id"]).withColumn(
        "caption", format_score_label()
    )


def _add_holdout_split(days: DataFrame, test_days: int) -> DataFrame:
    return materialize(days.withColumn(SPLIT, split_by_holdout(SITE_DAYS, test_days)))


def weekly_sarima_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "weekly_sarima",
    weeks: int = 100,
    level: float = 0.95,
) -> DataFrame:
    """Forecast each site's weekly pollution from raw hourly readings using seasonal ARIMA, with prediction intervals.

    Writes to the run directory a combined history and forecast table, the ADF and KPSS test results for each series,
    and each model's summary, coefficients and residual autocorrelations.
    """
    history = materialize(weekly_series(HOURLY_READINGS.read_checked(spark, data_dir)))
    model_input = append_future_periods(history, SITE_WEEKS, weeks)
    models = (
        Arima(WEEKLY_ORDER, level=level)
        .fit(model_input, SITE_WEEKS, "pm_final")
        .materialized()
    )
    forecasts = models.forecasts()
    forecast_series = forecasts.select(
        *SITE_WEEKS.index, *FORECAST_COLUMNS
    ).withColumnRenamed("yhat", "pm_final")
    tables = {
        "history_and_forecast": history.withColumn(
            "origin", F.lit("history")
        ).unionByName(
            forecast_series.withColumn("origin", F.lit("forecast")),
            allowMissingColumns=True,
        ),
        "unit_root": stationarity.adf(history, SITE_WEEKS, "pm_final"),
        "level_stationarity": stationarity.kpss(history, SITE_WEEKS, "pm_final"),
        "summary": models.summary(),
        "coefficients": models.coefficients(),
        "residual_autocorrelations": correlogram(
            models.standardised_residuals(), SITE_WEEKS, "standardised", 50
        ),
    }
    write_tables(f"{resolve_output_dir(spark, output_dir)}/{run_name}", tables)
    return forecasts.select(
        "site_id", "step", "week_end", *FORECAST_COLUMNS, *models.parameter_columns()
    )


def sarimax_holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "sarimax_holdout",
    order: tuple[int, ...] = (1, 1, 2),
    seasonal_order: tuple[int, ...] = (0, 0, 0, 0),
    trend: str = "n",
    regressors: tuple[str, ...] = ("humidity", "precip_cum"),
    logged: tuple[str, ...] = (TARGET, "humidity"),
    test_days: int = 15,
    level: float = 0.5,
) -> DataFrame:
    """Forecast each site's holdout period on the original scale, using regression on weather with ARIMA errors.

    `order` is (p, d, q), `seasonal_order` is (P, D, Q, period), and `logged` lists the measures to log-transform.
    Writes the fitted and forecast values, per-site accuracy, and each model's summary and coefficients to the run
    directory.
    """
    model = Arima(
        ArimaOrder(*order, *seasonal_order, trend=trend),
        regressors,
        min_rows=60,
        level=level,
    )
    days = _add_holdout_split(
        prepare_model_input(
            DAILY_READINGS.read_checked(spark, data_dir), [TARGET, *regressors], logged
        ),
        test_days,
    )
    models = model.fit(mask_test_target(days, TARGET), SITE_DAYS, TARGET).materialized()
    forecasts = join_actuals(models.forecasts(), days, SITE_DAYS, TARGET)
    fitted = models.fitted().select(
        *SITE_DAYS.index,
        F.col("observed").alias("actual"),
        F.col("fitted").alias("yhat"),
    )
    if TARGET in logged:
        forecasts = invert_log_transform(forecasts)
        fitted = invert_log_transform(fitted)
    tables = {
        "fitted_and_forecast": fitted.withColumn(SPLIT, F.lit(TRAIN)).unionByName(
            forecasts.drop("params").withColumn(SPLIT, F.lit(TEST)),
            allowMissingColumns=True,
        ),
        "accuracy": _site_accuracy(forecasts),
        "summary": models.summary(),
        "coefficients": models.coefficients(),
    }
    write_tables(f"{resolve_output_dir(spark, output_dir)}/{run_name}", tables)
    return forecasts.select(
        *SITE_DAYS.index, "step", "actual", *FORECAST_COLUMNS, "params"
    )


def weather_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "weather_scenarios",
    model: str = "SARIMAX",
    scenarios: tuple[str, ...] = WEATHER_SCENARIOS,
    regressors: tuple[str, ...] = ("humidity", "precip_cum"),
    logged: tuple[str, ...] = (TARGET, "humidity"),
    test_days: int = 15,
    level: float = 0.5,
) -> DataFrame:
    """Forecast each site's holdout period from a single fit, under the observed weather and each what-if scenario.

    `model` is SARIMAX or ADDITIVE. A scenario scales regressors or sets them to a constant on their original scale, as
    in 'dry:humidity*0.9,precip_cum=0', and must keep those in `logged` positive. `change_pct` is the percentage change
    from the 'baseline' scenario's forecast. Writes the forecasts to the run directory.
    """
    model_spec = get_model_spec(model).with_settings(
        regressors=regressors, logged=logged, level=level
    )
    days = _add_holdout_split(
        model_spec.days(DAILY_READINGS.read_checked(spark, data_dir), data_dir),
        test_days,
    )
    test_df = days.filter(~is_training()).drop(TARGET)
    scenario_df = expand_scenarios(test_df, regressors, scenarios, logged)
    models = model_spec.model.fit(
        mask_test_target(apply_log_transform(days, logged), TARGET), SITE_DAYS, TARGET
    )
    forecasts = model_spec.on_original_scale(
        models.forecasts_under(
            apply_log_transform(scenario_df, logged),
            apply_log_transform(test_df, logged),
        )
    )

    baseline = F.max(F.when(F.col("scenario") == BASELINE, F.col("yhat"))).over(
        SITE_DAYS.by("obs_date").whole
    )
    comparison_df = forecasts.withColumn(
        "change_pct", 100 * (F.try_divide("yhat", baseline) - 1)
    )
    stored_df = write_table(
        comparison_df, f"{resolve_output_dir(spark, output_dir)}/{run_name}/forecasts"
    )
    param_columns = ["params"] if isinstance(model_spec.model, Arima) else []
    return stored_df.select(
        *SITE_DAYS.index, "scenario", *FORECAST_COLUMNS, "change_pct", *param_columns
    )


def _run_additive_holdout(
    days: DataFrame, model: AdditiveSpec, test_days: int, run_dir: str
) -> DataFrame:
    predictions = predict_test_rows(
        _add_holdout_split(days, test_days), SITE_DAYS, TARGET, model
    )
    stored_df = write_table(predictions, f"{run_dir}/predictions")
    write_table(_site_accuracy(stored_df), f"{run_dir}/accuracy")
    return stored_df


def additive_holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "additive_holdout",
    changepoints: int = HOLIDAY_MODEL.changepoints,
    changepoint_dates: tuple[date, ...] = (),
    change_scale: float = HOLIDAY_MODEL.change_scale,
    regressors: tuple[str, ...] = (),
    test_days: int = 15,
) -> DataFrame:
    """Forecast each site's holdout period from a piecewise trend, yearly and weekly seasonality, and national holidays.

    The trend uses the `changepoint_dates` within a site's history, or `changepoints` evenly spaced dates if there are
    none. `regressors` are measures that scale the trend. A site without a holiday calendar is forecast without holiday
    effects. Writes the predictions with their components, and per-site accuracy, to the run directory.
    """
    model_spec = ModelSpec(HOLIDAY_MODEL, enrich=with_site_holidays).with_settings(
        changepoints=changepoints,
        changepoint_dates=changepoint_dates,
        change_scale=change_scale,
        regressors=regressors,
    )
    days = model_spec.days(DAILY_READINGS.read_checked(spark, data_dir), data_dir)
    model = model_spec.model
    predictions = _run_additive_holdout(
        days, model, test_days, f"{resolve_output_dir(spark, output_dir)}/{run_name}"
    )
    return predictions.select(*SITE_DAYS.index, "actual", *FORECAST_COLUMNS)


def additive_regressor_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "additive_regressors",
    test_days: int = 15,
) -> DataFrame:
    """Forecast as in `additive_holdout_forecast`, with daily weather and active interventions scaling the trend.

    The test days use their observed weather, so the errors reflect performance given a perfect weather forecast.
    `multiplicative_terms` is the fraction by which weather and interventions raise the trend.
    """
    weather_columns = ["humidity", "temperature", "wind_speed", "precip"]
    readings = nullify_fault_codes(
        DAILY_READINGS.read_checked(spark, data_dir), weather_columns
    )
    regressors = {
        "humidity": F.col("humidity"),
        "temperature": F.col("temperature"),
        "log_wind_speed": F.log1p("wind_speed"),
        "rain_flag": presence_flag("precip"),
    }
    days = (
        aggregate_daily(readings, means([TARGET, *weather_columns]))
        .dropna(subset=TARGET)
        .withColumns(regressors)
    )
    days = with_intervention_events(
        with_site_holidays(days, data_dir),
        SITE_DAYS,
        INTERVENTIONS.read(spark, data_dir),
    )
    model = replace(
        HOLIDAY_MODEL, regressors=tuple(regressors), events="events", allow_drift=True
    )
    predictions = _run_additive_holdout(
        days, model, test_days, f"{resolve_output_dir(spark, output_dir)}/{run_name}"
    )
    components = ["trend", "multiplicative_terms", "additive_terms"]
    return predictions.select(
        *SITE_DAYS.index, "actual", *FORECAST_COLUMNS, *components
    )


def additive_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "additive_outlook",
    grain: str = "day",
    periods: int = 15,
) -> DataFrame:
    """Forecast the `periods` days, weeks or months after each site's last observation, using its full history.

    Day-of-week and holiday effects average out over weeks and months, so only the daily model includes them. The
    prediction intervals account for future trend changes. Writes the predictions with their components to the run
    directory.
    """
    if grain not in OUTLOOK_MODELS:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {', '.join(OUTLOOK_MODELS)}"
        )
    time_grain, model = OUTLOOK_MODELS[grain]
    panel = replace(SITE_DAYS, grain=time_grain)
    days = non_null_daily_means(DAILY_READINGS.read_checked(spark, data_dir))
    history = materialize(
        non_null_daily_means(
            days.withColumn("obs_date", time_grain.period_end("obs_date"))
        )
    )
    model_input = with_site_holidays(
        append_future_periods(history, panel, periods), data_dir
    )
    predictions = replace(model, allow_drift=True).predict(model_input, panel, TARGET)
    stored_df = write_table(
        predictions, f"{resolve_output_dir(spark, output_dir)}/{run_name}/predictions"
    )
    return stored_df.select(*SITE_DAYS.index, "step", *FORECAST_COLUMNS)


def forecast_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "components",
) -> DataFrame:
    """Decompose each day's fitted pollution into trend, yearly, weekly and holiday components.

    Writes the fitted models and the per-site effect of each named holiday to the run directory.
    """
    days = materialize(
        with_site_holidays(
            non_null_daily_means(DAILY_READINGS.read_checked(spark, data_dir)), data_dir
        )
    )
    run_dir = f"{resolve_output_dir(spark, output_dir)}/{run_name}"
    models = HOLIDAY_MODEL.fit(days, SITE_DAYS, TARGET).stored(f"{run_dir}/models")
    write_table(models.holiday_effects(), f"{run_dir}/holiday_effects")
    components = ["trend", "yearly", "weekly", "holidays", "additive_terms", "yhat"]
    return models.explain(days).select(
        *SITE_DAYS.index, F.col(TARGET).alias("actual"), *components
    )
