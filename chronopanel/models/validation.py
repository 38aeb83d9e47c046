"""Out-of-sample validation of any model, using a single holdout or walk-forward folds.

The fold is treated as an additional panel key, so all folds of all series are fitted in one Spark job. Test targets are
masked before the rows reach a model and joined back afterwards, which prevents leakage by construction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.values import inverse_offset_log
from chronopanel.operators.future_regressors import with_usual_regressors
from chronopanel.operators.gaps import fill_gaps
from chronopanel.operators.per_fold import can_slice_folds
from chronopanel.operators.per_series import Series, map_series
from chronopanel.operators.splits import CUTOFF_COLUMN, SPLIT, WalkForward, is_training
from chronopanel.panel import Panel

FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


class Forecaster(Protocol):
    """The interface a model must implement to be validated."""

    def predict(self, df: DataFrame, panel: Panel, target: str) -> DataFrame:
        """Train on each series' rows with a non-null target, and return keys, time and `yhat` for the other rows."""


@dataclass(frozen=True)
class FunctionForecaster:
    """Adapts a single-series function `forecast(train, future, **parameters)` to the `Forecaster` protocol.

    `train` is a pandas DataFrame indexed by time with the column `y` and the `regressors`; `future` has only the
    regressors. The function returns one prediction per future row, or a scalar that applies to all of them.
    """

    forecast: Callable[..., Sequence[float] | float]
    parameters: Mapping[str, Any] = field(default_factory=dict)
    regressors: tuple[str, ...] = ()

    def predict(self, df: DataFrame, panel: Panel, target: str) -> DataFrame:
        """Call the function on every series that has both training rows and rows to forecast."""
        time = panel.time

        def forecast_series(series: Series) -> dict[str, np.ndarray] | None:
            is_future = np.isnan(series[target])
            if is_future.all() or not is_future.any():
                return None
            columns = {
                "y": series[target],
                **{name: series[name] for name in self.regressors},
            }
            pdf = pd.DataFrame(columns, index=pd.Index(series[time], name=time))
            yhat = self.forecast(
                pdf[~is_future], pdf.iloc[is_future, 1:], **self.parameters
            )
            return {
                time: series[time][is_future],
                "yhat": np.full(is_future.sum(), yhat, dtype=float),
            }

        schema = f"{time} {dict(df.dtypes)[time]}, yhat double"
        return map_series(
            df, panel, [target, *self.regressors], forecast_series, schema
        )


@dataclass(frozen=True)
class ExAnteForecaster:
    """Wraps `model` to forecast from typical values of its `regressors`, as required when future values are unknown.

    A backtest that uses the regressors observed in the test period has look-ahead bias and overstates accuracy.
    Regressors listed in `logged` are averaged on their original scale. `guess` can be any imputation function with the
    same signature, such as `with_expected_regressors`.
    """

    model: Forecaster
    regressors: tuple[str, ...]
    logged: tuple[str, ...] = ()
    guess: Callable[[DataFrame, Panel, str, Sequence[str]], DataFrame] = (
        with_usual_regressors
    )

    def predict(self, df: DataFrame, panel: Panel, target: str) -> DataFrame:
        """Return the model's predictions using the regressors imputed by `guess`."""
        return self.model.predict(self.guessed(df, panel, target), panel, target)

    def guessed(self, df: DataFrame, panel: Panel, target: str) -> DataFrame:
        """Return `df` with the regressors replaced by imputed values in rows with a null target."""
        log_cols = [name for name in self.regressors if name in self.logged]
        original_scale_df = df.withColumns({name: F.exp(name) for name in log_cols})
        imputed_df = self.guess(original_scale_df, panel, target, self.regressors)
        return imputed_df.withColumns({name: F.log(name) for name in log_cols})


def mask_test_target(split_df: DataFrame, target: str) -> DataFrame:
    """Set `target` to null on test rows and drop the `split` column, so the result is safe to pass to a model."""
    return split_df.withColumn(target, F.when(is_training(), F.col(target))).drop(SPLIT)


def join_actuals(
    predictions: DataFrame, split_df: DataFrame, panel: Panel, target: str
) -> DataFrame:
    """Join predictions to the test rows of `split_df`, adding the observed target as `actual`."""
    actuals = split_df.where(~is_training()).select(
        *panel.index, F.col(target).alias("actual")
    )
    return actuals.join(predictions, panel.index)


def predict_test_rows(
    split_df: DataFrame, panel: Panel, target: str, model: Forecaster
) -> DataFrame:
    """Train `model` on the training rows of every series, and join its predictions to the test actuals."""
    return join_actuals(
        model.predict(mask_test_target(split_df, target), panel, target),
        split_df,
        panel,
        target,
    )


def _forecast_folds(
    df: DataFrame, panel: Panel, target: str, model: Forecaster, schedule: WalkForward
) -> DataFrame:
    """Use the model's `predict_folds` where possible, passing each series once; otherwise replicate it per fold."""
    if hasattr(model, "predict_folds") and can_slice_folds(df, panel, schedule):
        return model.predict_folds(df, panel, target, schedule)
    return model.predict(
        mask_test_target(schedule.tested_folds(df, panel), target),
        panel.by(CUTOFF_COLUMN),
        target,
    )


def predict_folds(
    df: DataFrame, panel: Panel, target: str, model: Forecaster, schedule: WalkForward
) -> DataFrame:
    """Run `predict_test_rows` for every fold of `schedule` that has test rows, keyed by its `cutoff_date`."""
    predictions = _forecast_folds(df, panel, target, model, schedule)
    return join_actuals(
        predictions, schedule.test_rows(df, panel), panel.by(CUTOFF_COLUMN), target
    )


def predict_variants(
    df: DataFrame,
    panel: Panel,
    target: str,
    variants: Mapping[str, Forecaster],
    schedule: WalkForward,
) -> DataFrame:
    """Run `predict_folds` for several models.

    Returns keys, `cutoff_date`, time, the variant name as `model`, `actual` and `yhat`. Variants that use the same
    model, with or without an `ExAnteForecaster` wrapper, train on the same rows. If that model implements
    `predict_under` for alternative regressor values, they share one fit per fold.
    """
    fold_panel = panel.by(CUTOFF_COLUMN)
    test_df = schedule.test_rows(df, panel)
    masked_folds, masked_test = (
        mask_test_target(split_df, target)
        for split_df in (schedule.tested_folds(df, panel), test_df)
    )

    def build_scenario(name: str) -> DataFrame:
        variant = variants[name]
        variant_df = (
            variant.guessed(masked_folds, fold_panel, target)
            if isinstance(variant, ExAnteForecaster)
            else masked_test
        )
        return (
            variant_df.where(F.isnull(target))
            .drop(target)
            .withColumn("model", F.lit(name))
        )

    variants_by_model, predictions = {}, []
    for name, variant in variants.items():
        model = variant.model if isinstance(variant, ExAnteForecaster) else variant
        variants_by_model.setdefault(id(model), (model, []))[1].append(name)
    for model, names in variants_by_model.values():
        if len(names) > 1 and hasattr(model, "predict_under"):
            scenarios = reduce(DataFrame.unionByName, map(build_scenario, names))
            predictions.append(
                model.predict_under(
                    masked_folds, fold_panel, target, scenarios, masked_test
                )
            )
        else:
            for name in names:
                predictions.append(
                    variants[name]
                    .predict(masked_folds, fold_panel, target)
                    .withColumn("model", F.lit(name))
                )
    with_actuals = (
        join_actuals(prediction_df, test_df, fold_panel, target)
        for prediction_df in predictions
    )
    return reduce(
        DataFrame.union,
        (
            result_df.select(*fold_panel.index, "model", "actual", "yhat")
            for result_df in with_actuals
        ),
    )


def predict_filled_folds(
    df: DataFrame, panel: Panel, target: str, model: Forecaster, schedule: WalkForward
) -> DataFrame:
    """Run `predict_folds` for a model that requires gap-free series, adding the training period count `n_train`.

    Each fold fills gaps using only its own training values, and forward-fills the last value up to its cutoff. Every
    period of the horizon is forecast, so a gap in the test data does not shift later predictions.
    """
    fold_panel = panel.by(CUTOFF_COLUMN)
    train_df = schedule.tested_folds(df.select(*panel.index, target), panel).where(
        is_training()
    )
    with_test_end = train_df.withColumn(
        "_test_end", panel.grain.shift(CUTOFF_COLUMN, schedule.horizon)
    )
    masked_target = F.when(
        F.col(panel.time) <= F.col(CUTOFF_COLUMN), F.col(target)
    ).alias(target)
    filled_df = fill_gaps(
        with_test_end, fold_panel, target, through="_test_end"
    ).select(*fold_panel.index, masked_target)
    with_actuals = join_actuals(
        model.predict(filled_df, fold_panel, target),
        schedule.test_rows(df, panel),
        fold_panel,
        target,
    )
    series_starts = df.groupBy(*panel.keys).agg(F.min(panel.time).alias("_first"))
    n_train = panel.grain.between("_first", CUTOFF_COLUMN) + 1
    return (
        with_actuals.join(series_starts, list(panel.keys))
        .withColumn("n_train", n_train)
        .drop("_first")
    )


def invert_log_transform(df: DataFrame) -> DataFrame:
    """Back-transform actuals, predictions and bounds from the log scale together, so that all share one scale."""
    return df.withColumns(
        {
            name: inverse_offset_log(name)
            for name in ("actual", *FORECAST_COLUMNS)
            if name in df.columns
        }
    )
