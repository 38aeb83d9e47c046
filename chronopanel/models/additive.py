"""Piecewise linear trend with seasonality and holidays (Taylor and Letham, 2018), fitted to each series of a panel.

    yhat = trend * (1 + multiplicative_terms) + additive_terms

Fitting reduces each series to one row of coefficients in the series' original units. Predictions and their components
are native column expressions over a join with that row, so scoring needs no Python workers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.dates import to_epoch_days, from_epoch_days
from chronopanel.models.additive_series import (
    DesignSpec,
    Seasonality,
    multi_hot_encode,
    distinct_names,
    find_posterior_mode,
)
from chronopanel.operators.least_squares import varies
from chronopanel.operators.per_fold import Fold, map_folds
from chronopanel.operators.per_series import (
    Series,
    repartition_by_series,
    summarise_series,
)
from chronopanel.operators.splits import CUTOFF_COLUMN, SPLIT, WalkForward
from chronopanel.panel import Panel
from chronopanel.sources.storage import write_table

YEARLY = Seasonality("yearly", 365.25, 10)
WEEKLY = Seasonality("weekly", 7.0, 3)
DAILY = Seasonality("daily", 1.0, 4)

# Schema of the model table. `{time}` is the data type of the time column.
MODEL_SCHEMA_TEMPLATE = (
    "fit_status string, first_date {time}, last_date {time}, sigma double, intercept double, slope double, "
    "is_given boolean, changepoint_days array<double>, slope_changes array<double>, "
    "amplitudes array<double>, phases array<double>, "
    "holiday_keys array<string>, holiday_effects array<double>, "
    "event_keys array<string>, event_effects array<double>, "
    "regressor_means array<double>, regressor_effects array<double>"
)


@dataclass(frozen=True)
class AdditiveSpec:
    """Additive model specification. Rows with a null target are excluded from the fit.

    changepoints: number of candidate changepoints, evenly spaced over the first `changepoint_range` of the rows.
    changepoint_flag: boolean column marking known changepoints, used instead of the candidates in series that have any.
    changepoint_dates: additional known changepoints for all series. Dates outside a series' training span are ignored.
    change_scale: scale of the Laplace prior on slope changes; larger values make the trend more flexible.
    seasons: seasonal components. Omit `WEEKLY` for weekly or monthly data.
    holidays: array column of holiday names; each name has its own additive effect.
    regressors: numeric columns, centred on their training mean, with a multiplicative effect. Nulls have no effect.
    events: array column of event names; each name has its own multiplicative effect.
    level: coverage of the prediction interval. With `allow_drift`, it also covers future trend changes like past ones.
    """

    changepoints: int = 10
    changepoint_range: float = 0.95
    changepoint_flag: str | None = None
    changepoint_dates: tuple[date, ...] = ()
    change_scale: float = 0.05
    seasons: tuple[Seasonality, ...] = (YEARLY, WEEKLY)
    holidays: str | None = None
    regressors: tuple[str, ...] = ()
    events: str | None = None
    level: float = 0.8
    allow_drift: bool = False
    min_rows: int = 730

    def _inputs(self) -> dict[str, Column]:
        return {
            "_holidays": null_if_empty(self.holidays),
            "_events": null_if_empty(self.events),
            "_is_changepoint": F.coalesce(
                self.changepoint_flag or F.lit(False), F.lit(False)
            ),
        }

    def fit(self, df: DataFrame, panel: Panel, target: str) -> AdditiveModels:
        """Fit a model to each series, skipping series that are too short or constant."""
        time_col, inputs = panel.time, self._inputs()
        models_df = summarise_series(
            repartition_by_series(df.withColumns(inputs), panel),
            panel,
            [target, *self.regressors, *inputs],
            lambda series: _fit_series(self, series, time_col, target),
            MODEL_SCHEMA_TEMPLATE.format(time="date"),
        )
        return AdditiveModels(self, panel, models_df)

    def predict(self, df: DataFrame, panel: Panel, target: str) -> DataFrame:
        """Fit each series and forecast the rows with a null target."""
        return self.fit(df, panel, target).explain(
            df.filter(F.isnull(target)).drop(target)
        )

    def predict_under(
        self,
        df: DataFrame,
        panel: Panel,
        target: str,
        scenario_df: DataFrame,
        baseline_df: DataFrame,
    ) -> DataFrame:
        """Fit each series once and forecast `scenario_df`, the modified versions of the future `baseline_df` rows."""
        return self.fit(df, panel, target).forecasts_under(scenario_df, baseline_df)

    def fit_folds(
        self, df: DataFrame, panel: Panel, target: str, schedule: WalkForward
    ) -> AdditiveModels:
        """Refit each daily series for every tested fold, using a single copy of the series for all its folds."""
        time_col, inputs = panel.time, self._inputs()

        def fit_series_folds(
            folds: Mapping[int, Fold], _: dict
        ) -> Iterator[tuple[int, dict]]:
            for fold_index, fold in folds.items():
                if row := _fit_series(self, fold.rows, time_col, target):
                    yield fold_index, row

        columns = [*self.regressors, *inputs]
        schema = MODEL_SCHEMA_TEMPLATE.format(time="date")
        models_df = map_folds(
            df.withColumns(inputs),
            panel,
            target,
            columns,
            schedule,
            fit_series_folds,
            schema,
        )
        return AdditiveModels(self, panel.by(CUTOFF_COLUMN), models_df)

    def predict_folds(
        self, df: DataFrame, panel: Panel, target: str, schedule: WalkForward
    ) -> DataFrame:
        """Forecast each fold's test rows using the models from `fit_folds`."""
        return self.fit_folds(df, panel, target, schedule).explain(
            schedule.test_rows(df, panel).drop(target, SPLIT)
        )

    def changepoint_rows(self, n_rows: int) -> np.ndarray:
        """Return the zero-based row indices of evenly spaced candidate changepoints in a series of `n_rows` rows."""
        last_index = math.floor(self.changepoint_range * n_rows + 1e-9) - 1
        indices = np.rint(
            np.arange(1, self.changepoints + 1) * last_index / max(self.changepoints, 1)
        ).astype(int)
        return indices[indices > 0]


def _names(column: str | None) -> Column:
    return F.col(column) if column else F.array().cast("array<string>")


def null_if_empty(column: str | None) -> Column:
    """Replace empty arrays of names with null, which is much cheaper to convert to NumPy."""
    return F.when(F.size(_names(column)) > 0, _names(column))


def _changepoint_days(
    model: AdditiveSpec, days: np.ndarray, flagged_days: np.ndarray
) -> tuple[np.ndarray, bool]:
    given_days = np.unique(
        flagged_days[(flagged_days > days[0]) & (flagged_days < days[-1])]
    )
    if len(given_days):
        return given_days, True
    return days[np.unique(model.changepoint_rows(len(days)))], False


def _fit_series(
    model: AdditiveSpec, series: Series, time_col: str, target: str
) -> dict:
    given_dates = np.array(model.changepoint_dates, "datetime64[D]")
    flagged_days = np.append(
        series[time_col][series["_is_changepoint"]], given_dates
    ).astype(int)
    series = {
        name: column[np.isfinite(series[target])] for name, column in series.items()
    }
    days = series[time_col].astype(int)
    values = series[target]
    if len(days) < max(model.min_rows, 2) or not varies(values):
        return {}

    knots, is_given = _changepoint_days(model, days, flagged_days)
    design = DesignSpec(
        days[0], days[-1], knots, model.seasons, distinct_names(series["_holidays"])
    )
    scale = np.abs(values).max()
    event_keys = distinct_names(series["_events"])
    regressors = np.reshape(
        [series[name] for name in model.regressors], (-1, len(days))
    )
    is_valid = np.isfinite(regressors)
    means = regressors.sum(axis=1, where=is_valid) / np.maximum(is_valid.sum(axis=1), 1)

    trend = design.trend(days)
    additive = design.additive(days, series["_holidays"])
    multiplicative = np.vstack(
        [
            np.where(is_valid, regressors - means[:, None], 0),
            multi_hot_encode(series["_events"], event_keys),
        ]
    )
    try:
        coefs, sigma, converged = find_posterior_mode(
            values / scale, trend, additive, multiplicative, model.change_scale
        )
    except np.linalg.LinAlgError:
        return {}
    trend_coefs, additive_coefs, multiplicative_coefs = coefs
    return {
        "fit_status": "ok" if converged else "not_converged",
        "first_date": series[time_col][0].item(),
        "last_date": series[time_col][-1].item(),
        "sigma": sigma * scale,
        "is_given": is_given,
        **design.described(trend_coefs * scale, additive_coefs * scale),
        "event_keys": event_keys,
        "event_effects": multiplicative_coefs[len(means) :],
        "regressor_means": means,
        "regressor_effects": multiplicative_coefs[: len(means)],
    }


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _trend_at(day: Column) -> Column:
    """Evaluate the trend `day` days after the first training date."""
    hinges = F.zip_with(
        "changepoint_days",
        "slope_changes",
        lambda knot, delta: delta * F.greatest(day - knot, F.lit(0)),
    )
    return F.col("intercept") + F.col("slope") * day + _array_sum(hinges)


def _sum_named_effects(column: str | None, keys_col: str, effects_col: str) -> Column:
    """Sum the effects of a row's holiday or event names. Names not seen in training contribute 0."""
    names = _names(column)
    effects = F.zip_with(
        keys_col,
        effects_col,
        lambda key, effect: F.when(F.array_contains(names, key), effect).otherwise(0.0),
    )
    return F.when(F.size(names) > 0, _array_sum(effects)).otherwise(0.0)


@dataclass(frozen=True)
class AdditiveModels:
    """Fitted models: one row of coefficients per series, with a `fit_status` of 'ok' or 'not_converged'."""

    model: AdditiveSpec
    panel: Panel
    table: DataFrame

    def stored(self, path: str) -> AdditiveModels:
        """Write the model table to `path` as Parquet and return models backed by it, so fitting runs only once."""
        return replace(self, table=write_table(self.table, path))

    @property
    def _time_type(self) -> str:
        return dict(self.table.dtypes)["first_date"]

    def _days(self, time_col: str) -> Column:
        return (
            F.unix_date(time_col)
            if self._time_type == "date"
            else to_epoch_days(time_col)
        )

    def _seasons(self) -> dict[str, Column]:
        seasons, offset = {}, 0
        for season in self.model.seasons:
            angle = F.pmod(self._days(self.panel.time), season.days) * (
                2 * math.pi / season.days
            )
            seasons[season.name] = sum(
                F.get("amplitudes", offset + i)
                * F.cos(angle * (i + 1) - F.get("phases", offset + i))
                for i in range(season.harmonics)
            )
            offset += season.harmonics
        return seasons

    def _drift_variance(self) -> Column:
        """Return the trend variance, assuming Laplace slope changes continue at their historical rate and mean size."""
        first_day = self._days("first_date")
        last_day = self._days("last_date")
        horizon = F.greatest(self._days(self.panel.time) - last_day, F.lit(0))
        n_changepoints = F.greatest(F.size("slope_changes"), F.lit(1))
        mean_abs_change = (
            _array_sum(F.transform("slope_changes", F.abs)) / n_changepoints
        )
        return (
            n_changepoints
            / (last_day - first_day)
            * mean_abs_change**2
            * horizon**3
            * (2 / 3)
        )

    def _margin(self, variance: Column) -> Column:
        return F.sqrt(variance) * NormalDist().inv_cdf((1 + self.model.level) / 2)

    def _trend(self) -> Column:
        return _trend_at(self._days(self.panel.time) - self._days("first_date"))

    def _lifts(self) -> dict[str, Column]:
        """Return each regressor's effect as a fraction of the trend."""
        means = F.col("regressor_means")
        effects = F.col("regressor_effects")
        return {
            name: F.coalesce((F.col(name) - means[i]) * effects[i], F.lit(0.0))
            for i, name in enumerate(self.model.regressors)
        }

    def explain(self, df: DataFrame, *model_cols: str) -> DataFrame:
        """Add `yhat`, its interval, its components and `model_cols` to `df`, dropping series that have no model."""
        seasons = self._seasons()
        lifts = self._lifts().values()
        drift_variance = self._drift_variance() if self.model.allow_drift else 0
        components = {
            "trend": self._trend(),
            **seasons,
            "holidays": _sum_named_effects(
                self.model.holidays, "holiday_keys", "holiday_effects"
            ),
            "multiplicative_terms": sum(
                lifts,
                _sum_named_effects(self.model.events, "event_keys", "event_effects"),
            ),
            "_margin": self._margin(F.col("sigma") ** 2 + drift_variance),
        }
        yhat, margin = F.col("yhat"), F.col("_margin")
        return (
            df.join(self.table, list(self.panel.keys))
            .select(
                *df.columns,
                "fit_status",
                *model_cols,
                *[expr.alias(name) for name, expr in components.items()],
            )
            .withColumn("additive_terms", sum(map(F.col, [*seasons, "holidays"])))
            .withColumn(
                "yhat",
                F.col("trend") * (1 + F.col("multiplicative_terms"))
                + F.col("additive_terms"),
            )
            .withColumns({"yhat_lower": yhat - margin, "yhat_upper": yhat + margin})
            .drop("_margin")
        )

    def contributions(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Decompose each prediction into one row per term, with the keys, time, `passthrough_cols` and `yhat`.

        Each term has a `kind` ('trend', 'season', 'holiday', 'regressor' or 'event'), a name in `term`, and a
        `contribution` in the units of the series. A prediction's contributions sum to its `yhat`. Holidays and events
        have rows only where they occur, and contribute 0 if not seen in training. The trend also has `lower` and
        `upper` bounds, which diverge after the last training date.
        """
        trend = F.col("_trend")
        null_margin = F.lit(None).cast("double")

        def build_term(
            kind: str, name: Column | str, value: Column, margin: Column = null_margin
        ) -> Column:
            bounds = (value - margin).alias("lower"), (value + margin).alias("upper")
            return F.struct(
                F.lit(kind).alias("kind"),
                F.lit(name).alias("term"),
                value.alias("contribution"),
                *bounds,
            )

        def build_named_terms(
            kind: str, column: str | None, scale: Column | float
        ) -> Column:
            effects = F.map_from_arrays(f"{kind}_keys", f"{kind}_effects")
            names = F.array_distinct(F.coalesce(_names(column), _names(None)))
            return F.transform(
                names,
                lambda name: build_term(
                    kind, name, F.coalesce(effects[name], F.lit(0.0)) * scale
                ),
            )

        base_terms = F.array(
            build_term("trend", "trend", trend, self._margin(self._drift_variance())),
            *[
                build_term("season", name, season)
                for name, season in self._seasons().items()
            ],
            *[
                build_term("regressor", name, lift * trend)
                for name, lift in self._lifts().items()
            ],
        )
        terms = F.concat(
            base_terms,
            build_named_terms("holiday", self.model.holidays, 1),
            build_named_terms("event", self.model.events, trend),
        )
        joined_df = df.join(self.table, list(self.panel.keys)).withColumn(
            "_trend", self._trend()
        )
        terms_df = joined_df.withColumn("_terms", terms).withColumn(
            "yhat", _array_sum(F.col("_terms.contribution"))
        )
        return terms_df.select(
            *self.panel.index, *passthrough_cols, "yhat", F.inline_outer("_terms")
        )

    def forecasts_under(
        self, scenario_df: DataFrame, baseline_df: DataFrame
    ) -> DataFrame:
        """Forecast rows with modified regressors. Future rows do not affect the fit, so `baseline_df` is unused."""
        return self.explain(scenario_df)

    def holiday_effects(self) -> DataFrame:
        """Return the `effect` per series and `holiday_name` seen in training, in the units of the series."""
        effects = F.arrays_zip(
            F.col("holiday_keys").alias("holiday_name"),
            F.col("holiday_effects").alias("effect"),
        )
        return self.table.select(*self.panel.keys, F.inline(effects))

    def changepoints(self) -> DataFrame:
        """Return one row per series and changepoint, with the trend value, preceding daily slope and slope change."""
        changepoints_df = self.table.select(
            "*", F.posexplode("changepoint_days").alias("place", "day")
        )
        changepoint_time = from_epoch_days(self._days("first_date") + F.col("day"))
        return changepoints_df.select(
            *self.panel.keys,
            changepoint_time.cast(self._time_type).alias("changepoint_date"),
            "is_given",
            _trend_at(F.col("day")).alias("trend"),
            (
                F.col("slope") + _array_sum(F.slice("slope_changes", 1, F.col("place")))
            ).alias("slope_before"),
            F.get("slope_changes", "place").alias("slope_change"),
        )
