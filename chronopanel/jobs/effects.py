"""Jobs that estimate the effects of holidays, seasonality, weather and interventions on each site's pollution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.jobs.forecasts import HOLIDAY_MODEL
from chronopanel.models.additive import AdditiveModels
from chronopanel.models.interventions import InterventionModels
from chronopanel.operators.gaps import append_future_periods
from chronopanel.plans.contenders import get_model_spec
from chronopanel.plans.series import (
    SITE_DAYS,
    TARGET,
    non_null_daily_means,
    apply_log_transform,
    with_site_holidays,
)
from chronopanel.sources.storage import (
    materialize,
    resolve_output_dir,
    write_table,
    write_tables,
)
from chronopanel.sources.tables import DAILY_READINGS, INTERVENTIONS


def _fit_with_future_days(
    spark: SparkSession, data_dir: str, horizon: int
) -> tuple[DataFrame, AdditiveModels]:
    """Return each site's observed days plus the next `horizon` days (flagged `is_future`), and the fitted models."""
    history = materialize(
        non_null_daily_means(DAILY_READINGS.read_checked(spark, data_dir))
    )
    days = append_future_periods(history, SITE_DAYS, horizon).withColumn(
        "is_future", F.isnull(TARGET)
    )
    days = materialize(with_site_holidays(days, data_dir))
    return days, HOLIDAY_MODEL.fit(days, SITE_DAYS, TARGET)


def term_contributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = 15,
) -> DataFrame:
    """Decompose each day's fitted or forecast pollution into one row per model term.

    The terms are the trend (with its bounds), each seasonality and each holiday. A day's contributions sum to its
    `yhat`. The result is written to `contributions`.
    """
    days, models = _fit_with_future_days(spark, data_dir, horizon)
    return write_table(
        models.contributions(days, "is_future"),
        f"{resolve_output_dir(spark, output_dir)}/contributions",
    )


def holiday_contributions(
    spark: SparkSession, data_dir: str, *, horizon: int = 15
) -> DataFrame:
    """Return each holiday's `effect` on each date's fitted or forecast `yhat`, with the date's total in `holidays`.

    Holidays that always coincide share their effect equally. A holiday that never fell on a day with an observed value
    has no effect.
    """
    days, models = _fit_with_future_days(spark, data_dir, horizon)
    holiday_terms = models.contributions(
        days.filter(F.size("holiday_names") > 0), "is_future"
    ).filter("kind = 'holiday'")
    return holiday_terms.select(
        "site_id",
        F.col("obs_date").alias("holiday_date"),
        F.col("term").alias("holiday_name"),
        "is_future",
        F.col("contribution").alias("effect"),
        F.sum("contribution").over(SITE_DAYS.by("obs_date").whole).alias("holidays"),
        "yhat",
    )


def intervention_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_name: str = "intervention_effects",
    order: tuple[int, ...] = (1, 1, 2),
    seasonal_order: tuple[int, ...] = (0, 0, 0, 0),
    regressors: tuple[str, ...] = ("humidity", "precip_cum"),
    logged_regressors: tuple[str, ...] = ("humidity",),
) -> DataFrame:
    """Estimate the percentage change in site pollution from each step or pulse intervention, controlling for weather.

    `estimate` is the change in log pollution from a regression with ARIMA errors. The `effects` table and a per-model
    `summary` are written under `output_dir/<run_name>`.
    """
    model_spec = get_model_spec("SARIMAX").with_settings(
        order=order,
        seasonal_order=seasonal_order,
        regressors=regressors,
        logged=(TARGET, *logged_regressors),
    )
    days = apply_log_transform(
        model_spec.days(DAILY_READINGS.read_checked(spark, data_dir), data_dir),
        model_spec.logged,
    )
    interventions = INTERVENTIONS.read_checked(spark, data_dir)
    models = InterventionModels.fit(
        model_spec.model, days, SITE_DAYS, TARGET, interventions
    )
    effects = models.effects().withColumn("effect_pct", 100 * F.expm1("estimate"))
    tables = {
        "effects": effects.select(*effects.drop("params").columns, "params"),
        "summary": models.summary(),
    }
    return write_tables(f"{resolve_output_dir(spark, output_dir)}/{run_name}", tables)[
        "effects"
    ]
