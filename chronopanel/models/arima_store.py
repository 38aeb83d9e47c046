"""Persist fitted ARIMA models as a table and apply them to new data without refitting.

Each row is a self-contained model for one series, so tables fitted with different orders or training end dates can be
unioned. Applying a model costs one filter pass per series, whereas fitting takes hundreds. Refitting a series adds a
row with a higher `version`, so the table is append-only and retains its history.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.distributions import chi_squared_sf, normal_two_sided_p_value
from chronopanel.models.arima import Arima, regressor_matrix
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.arima_series import ArimaFilter
from chronopanel.models.validation import FORECAST_COLUMNS
from chronopanel.operators.per_series import Columns, Record, Series, map_series_with
from chronopanel.operators.scoring import get_latest_records
from chronopanel.panel import Panel


def fit_model_table(
    model: Arima,
    df: DataFrame,
    panel: Panel,
    target: str,
    train_end: date | None = None,
    version: int = 1,
) -> DataFrame:
    """Fit each series on data through `train_end` and return one row per series with settings, `status` and `params`.

    If `train_end` is omitted, each series is trained through its last non-null value, and `df` is read twice. `terms`
    holds the names of the `params`, which are null for a series that could not be fitted (see `ArimaModels`).
    """
    train_df = df.filter(F.col(panel.time) <= train_end) if train_end else df
    fits = model.fit(train_df, panel, target, diagnose=False).summary()
    if train_end:
        fits = fits.withColumn("train_end", F.lit(train_end))
    else:
        end_dates = (
            df.filter(F.isnotnull(target))
            .groupBy(*panel.keys)
            .agg(F.max(panel.time).alias("train_end"))
        )
        fits = fits.join(end_dates, list(panel.keys), "left")
    settings = {
        "order": F.struct(
            *[F.lit(value).alias(name) for name, value in asdict(model.order).items()]
        ),
        "regressors": F.lit(list(model.regressors)).cast("array<string>"),
        "terms": F.lit(model.terms),
        "version": F.lit(version),
    }
    return fits.withColumns(settings)


def drift(predictions: DataFrame, panel: Panel, significance: float) -> DataFrame:
    """Test each series in the output of `StoredArimaModels.follow` for model drift over its `n_new` new observations.

    A well-specified model has independent standardised residuals with mean 0 and variance 1. `bias` is their mean and
    `variance_ratio` their mean square. `is_stale` is true if the bias differs significantly from 0 or the variance
    ratio significantly exceeds 1. Series without new observations are omitted.
    """
    z = F.try_divide("residual", "std_error")
    n = F.col("n_new")
    p_values = {
        "bias_p_value": normal_two_sided_p_value(F.col("bias") * F.sqrt(n)),
        "variance_p_value": chi_squared_sf(F.col("variance_ratio") * n, n),
    }
    return (
        predictions.filter("step = 0")
        .groupBy(*panel.keys)
        .agg(
            F.count(z).alias("n_new"),
            F.avg(z).alias("bias"),
            F.avg(z * z).alias("variance_ratio"),
        )
        .withColumns(p_values)
        .withColumn("is_stale", F.least(*p_values) < significance / len(p_values))
    )


@dataclass(frozen=True)
class StoredArimaModels:
    """A table from `fit_model_table`, freshly fitted or loaded from storage, with one row per series of `panel`."""

    table: DataFrame
    panel: Panel

    @classmethod
    def newest(cls, versions: DataFrame, panel: Panel) -> StoredArimaModels:
        """Select the latest fitted `version` of each series, so that a failed refit never replaces a working model."""
        flagged_df = versions.withColumn("_is_fitted", F.isnotnull("params"))
        return cls(
            get_latest_records(
                flagged_df, panel.keys, ["_is_fitted", "version", "train_end"]
            ).drop("_is_fitted"),
            panel,
        )

    def follow(self, df: DataFrame, target: str, level: float = 0.95) -> DataFrame:
        """Predict each period after a series' training end, conditional on all earlier observations.

        `df` must contain the full history with the models' regressors; trailing rows with a null target are forecast.
        The output columns are `step`, `observed`, `expected`, its `std_error` and bounds `lower` and `upper`,
        `residual` and `params`. Observed periods have step 0, and forecast steps start at 1. A series is omitted if it
        has no model, has missing values, or has no observations left after differencing.
        """
        time = self.panel.time

        def apply_model(series: Series, model: Record) -> Columns:
            order = ArimaOrder(**model["order"])
            regressors = regressor_matrix(model["regressors"], series)
            n = np.flatnonzero(~np.isnan(series[target])).max(initial=-1) + 1
            values = series[target][:n]
            steps = np.maximum(np.arange(len(series[time])) + 1 - n, 0)
            if n <= sum(order.difference_lags) or not (
                np.isfinite(values).all() and np.isfinite(regressors).all()
            ):
                return None
            arima_filter = ArimaFilter(order, values, regressors, model["params"])
            errors, error_stds = arima_filter.one_step_errors()
            forecasts, forecast_stds = (
                arima_filter.forecast() if steps.any() else ([], [])
            )
            columns = {time: series[time], "step": steps, "observed": series[target]}
            columns |= {
                "expected": np.r_[values - errors, forecasts],
                "std_error": np.r_[error_stds, forecast_stds],
            }
            is_new = (series[time] > np.datetime64(model["train_end"])) | (steps > 0)
            params = [model["params"]] * is_new.sum()
            return {name: column[is_new] for name, column in columns.items()} | {
                "params": params
            }

        model_cols = [*self.panel.keys, "train_end", "order", "regressors", "params"]
        models = self.table.filter(F.isnotnull("params")).select(model_cols)
        input_cols = df.drop(*self.panel.index).columns
        schema = f"{time} date, step int, observed double, expected double, std_error double, params array<double>"
        expected = F.col("expected")
        margin = F.col("std_error") * NormalDist().inv_cdf((1 + level) / 2)
        return map_series_with(
            df, self.panel, input_cols, models, apply_model, schema
        ).withColumns(
            {
                "lower": expected - margin,
                "upper": expected + margin,
                "residual": F.col("observed") - expected,
            }
        )

    def predict(self, df: DataFrame, panel: Panel, target: str) -> DataFrame:
        """Forecast rows with a null target, with 95% intervals, so stored models can be validated as a `Forecaster`.

        `panel` may have additional keys, such as a fold. To prevent leakage, a series is omitted if its forecast
        period starts within the model's training period.
        """
        forecast_starts = (
            df.filter(F.isnull(target))
            .groupBy(*panel.keys)
            .agg(F.min(panel.time).alias("_start"))
        )
        eligible_models = forecast_starts.join(
            self.table, list(self.panel.keys)
        ).filter(F.col("_start") > F.col("train_end"))
        forecasts = (
            StoredArimaModels(eligible_models, panel)
            .follow(df, target)
            .filter("step > 0")
        )
        return forecasts.select(*panel.index, "expected", "lower", "upper").toDF(
            *panel.index, *FORECAST_COLUMNS
        )

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the keys in `df` that have no fitted model, with a `reason`: the fit status or 'no_training_values'."""
        keys = list(self.panel.keys)
        unfitted_df = (
            df.select(keys)
            .distinct()
            .join(self.table, keys, "left")
            .filter(F.isnull("params"))
        )
        return unfitted_df.select(
            *keys, F.coalesce("status", F.lit("no_training_values")).alias("reason")
        )
