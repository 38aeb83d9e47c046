"""Estimate the effects of interventions on a series, with regressors and ARIMA errors (Box and Tiao, 1975).

Interventions differ between series, so their dummy variables are never added as panel columns. The task that fits a
series receives its list of interventions and estimates all of them jointly in a single fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.distributions import normal_two_sided_p_value
from chronopanel.models.arima import (
    Arima,
    information_criteria,
    regressor_matrix,
    try_fit,
)
from chronopanel.models.arima_order import TRENDS
from chronopanel.operators.per_series import (
    Columns,
    Record,
    Series,
    map_series_with,
    to_single_row,
)
from chronopanel.operators.regressors import STEP, filter_valid_interventions
from chronopanel.panel import Panel
from chronopanel.sources.storage import materialize


@dataclass(frozen=True)
class InterventionModels:
    """One fitted model per series that has interventions, with the effect estimates stored in array columns."""

    panel: Panel
    table: DataFrame

    @classmethod
    def fit(
        cls,
        model: Arima,
        df: DataFrame,
        panel: Panel,
        target: str,
        interventions: DataFrame,
    ) -> InterventionModels:
        """Fit `model` with a dummy for each distinct `start_date` and `effect_kind` of a series in `interventions`.

        The dummies are appended after the model's own regressors, ordered by date with impulses before steps.
        """
        time = panel.time
        dummy_offset = len(TRENDS[model.order.trend]) + len(model.regressors)

        def fit_series(series: Series, series_interventions: Record) -> Columns:
            starts = series_interventions["start_date"]
            kinds = series_interventions["effect_kind"]
            dummies = (series[time] == starts[:, None]) | (
                (series[time] > starts[:, None]) & (kinds == STEP)[:, None]
            )
            # Drop constant dummies: they are uninformative, and any number may fall outside the series' date range.
            is_varying = dummies.any(axis=1) & ~dummies.all(axis=1)
            regressors = np.vstack(
                [regressor_matrix(model.regressors, series), dummies[is_varying]]
            )
            status, fit = try_fit(model, series[target], regressors)
            row = {"n": len(series[time]), "status": status}
            if fit:
                dummy_slice, (estimates, std_errors) = slice(
                    dummy_offset, dummy_offset + is_varying.sum()
                ), np.full((2, len(starts)), np.nan)
                estimates[is_varying], std_errors[is_varying] = (
                    fit.estimates[dummy_slice],
                    fit.slope_errors()[dummy_slice],
                )
                row |= {
                    "n_obs": fit.n_obs,
                    "loglik": fit.loglik,
                    "params": np.delete(fit.estimates, dummy_slice),
                }
                row |= {
                    "start_date": starts,
                    "effect_kind": kinds,
                    "std_error": std_errors,
                }
                row["estimate"] = np.where(np.isnan(std_errors), np.nan, estimates)
            return to_single_row(row)

        sorted_interventions = F.sort_array(
            F.collect_set(F.struct("start_date", "effect_kind"))
        )
        array_cols = [
            sorted_interventions[name].alias(name)
            for name in ("start_date", "effect_kind")
        ]
        schema = (
            "n int, status string, n_obs int, loglik double, params array<double>, "
            "start_date array<date>, effect_kind array<string>, estimate array<double>, std_error array<double>"
        )
        by_series = (
            filter_valid_interventions(interventions)
            .groupBy(*panel.keys)
            .agg(*array_cols)
        )
        fits = map_series_with(
            df, panel, [target, *model.regressors], by_series, fit_series, schema
        )
        return cls(panel, materialize(fits))

    def effects(self) -> DataFrame:
        """Return `estimate`, `std_error`, `p_value` and the other model `params` per intervention of a fitted series.

        All four are null, and `is_estimable` is false, if the dummy vanishes after differencing or is collinear with
        earlier regressors, for example when its date falls outside the series.
        """
        exploded_effects = F.inline(
            F.arrays_zip("start_date", "effect_kind", "estimate", "std_error")
        )
        is_estimable = F.isnotnull("estimate")
        return self.table.select(*self.panel.keys, "params", exploded_effects).select(
            *self.panel.keys,
            "start_date",
            "effect_kind",
            is_estimable.alias("is_estimable"),
            "estimate",
            "std_error",
            normal_two_sided_p_value(F.try_divide("estimate", "std_error")).alias(
                "p_value"
            ),
            F.when(is_estimable, F.col("params")).alias("params"),
        )

    def summary(self) -> DataFrame:
        """Return each series' status, estimated effect count, other parameters, likelihood and information criteria."""
        with_counts = self.table.withColumn(
            "n_effects", F.array_size(F.array_compact("estimate"))
        )
        criteria = information_criteria(F.array_size("params") + F.col("n_effects"))
        return with_counts.select(
            *self.panel.keys, "n", "status", "n_effects", "params", "loglik", *criteria
        )
