"""Regression with seasonal ARIMA errors, fitted to every series of a panel by exact maximum likelihood.

One pass over the series yields a model table with a row per series. Coefficient tests, information criteria,
residuals and forecasts are all queries on that table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.distributions import normal_two_sided_p_value
from chronopanel.models.arima_order import TRENDS, ArimaOrder
from chronopanel.models.arima_series import ArimaFit
from chronopanel.models.arima_stack import ArimaStack, Fitted
from chronopanel.operators import residuals
from chronopanel.operators.least_squares import varies
from chronopanel.operators.per_fold import Fold, map_folds
from chronopanel.operators.per_series import (
    Series,
    map_series,
    repartition_by_series,
    summarise_series,
)
from chronopanel.operators.splits import CUTOFF_COLUMN, WalkForward
from chronopanel.panel import DAY, Panel
from chronopanel.sources.storage import materialize

# DDL schema of the model table. `{time}` is the data type of the time column.
_MODEL_COLUMNS = (
    "n int, status string, n_obs int, loglik double, params array<double>, std_errors array<double>, "
    "times array<{time}>, observed array<double>, residual array<double>, standardised array<double>, "
    "future_times array<{time}>, yhat array<double>, deviation array<double>"
)


@dataclass(frozen=True)
class Arima:
    """An ARIMA model specification. Rows are treated as consecutive periods, so time gaps are ignored.

    Trailing rows with a null target are the periods to forecast. `level` is the prediction interval coverage.
    """

    order: ArimaOrder
    regressors: tuple[str, ...] = ()
    min_rows: int = 30
    level: float = 0.95

    @property
    def terms(self) -> list[str]:
        """The names of the estimated parameters, in the same order as the `params` column."""
        return [
            *TRENDS[self.order.trend],
            *self.regressors,
            *self.order.terms,
            "sigma2",
        ]

    @property
    def fewest_rows(self) -> int:
        """The minimum series length required to fit the model."""
        return max(self.min_rows, sum(self.order.difference_lags) + len(self.terms))

    def fit(
        self, df: DataFrame, panel: Panel, target: str, *, diagnose: bool = True
    ) -> ArimaModels:
        """Fit the model to every series. If `diagnose` is False, skip standard errors and residuals."""
        time_col = panel.time
        time_type = dict(df.dtypes)[panel.time]

        def fit_series(series: Series) -> dict:
            values = _trim_trailing_nans(series[target])
            n = len(values)
            status, fit = try_fit(
                self, values, regressor_matrix(self.regressors, series)
            )
            row = {"n": n, "status": status}
            if fit:
                row |= {
                    "n_obs": fit.n_obs,
                    "loglik": fit.loglik,
                    "params": fit.estimates,
                }
            if fit and diagnose:
                row |= {
                    "std_errors": fit.std_errors(),
                    "times": series[time_col][:n],
                    "observed": values,
                }
                row["residual"], row["standardised"] = fit.one_step_errors()
            if fit and n < len(series[time_col]):
                row["future_times"] = series[time_col][n:]
                row["yhat"], row["deviation"] = fit.forecast()
            return row

        schema = _MODEL_COLUMNS.format(time=time_type)
        table = summarise_series(
            repartition_by_series(df, panel),
            panel,
            [target, *self.regressors],
            fit_series,
            schema,
        )
        return ArimaModels(self, panel, table)

    def predict(self, df: DataFrame, panel: Panel, target: str) -> DataFrame:
        """Fit every series and forecast its trailing rows with a null target."""
        return self.fit(df, panel, target, diagnose=False).forecasts()

    def predict_under(
        self,
        df: DataFrame,
        panel: Panel,
        target: str,
        scenario_df: DataFrame,
        baseline_df: DataFrame,
    ) -> DataFrame:
        """Fit every series once and forecast each `scenario_df` variant of the future rows in `baseline_df`."""
        return self.fit(df, panel, target, diagnose=False).forecasts_under(
            scenario_df, baseline_df
        )

    def fit_folds(
        self, df: DataFrame, panel: Panel, target: str, schedule: WalkForward
    ) -> ArimaModels:
        """Fit every fold that has test rows from scratch, without diagnostics, using one copy of each daily series."""
        time_col = panel.time

        def fit_batch(folds: Mapping[int, Fold], _: dict) -> Iterator[tuple[int, dict]]:
            series = {
                idx: (
                    _trim_trailing_nans(fold.rows[target]),
                    regressor_matrix(self.regressors, fold.rows),
                )
                for idx, fold in folds.items()
            }
            for idx, status, fit in _Fitter(self, series).fit(self, {}):
                n = len(series[idx][0])
                row = {"n": n, "status": status}
                if fit:
                    row |= {
                        "n_obs": fit.n_obs,
                        "loglik": fit.loglik,
                        "params": fit.estimates,
                    }
                    row |= {
                        "future_times": folds[idx].rows[time_col][n:],
                        "yhat": fit.yhat,
                        "deviation": fit.deviation,
                    }
                yield idx, row

        schema = _MODEL_COLUMNS.format(time="date")
        batch_size = _Fitter.capacity(self)
        table = map_folds(
            df, panel, target, self.regressors, schedule, fit_batch, schema, batch_size
        )
        return ArimaModels(self, panel.by(CUTOFF_COLUMN), table)

    def predict_folds(
        self, df: DataFrame, panel: Panel, target: str, schedule: WalkForward
    ) -> DataFrame:
        """Fit every fold with `fit_folds` and return the forecasts."""
        return self.fit_folds(df, panel, target, schedule).forecasts()


def _trim_trailing_nans(values: np.ndarray) -> np.ndarray:
    return values[: np.flatnonzero(~np.isnan(values)).max(initial=-1) + 1]


def regressor_matrix(columns: Sequence[str], series: Series) -> np.ndarray:
    """Stack the given columns into a matrix of shape (len(columns), series length), even if `columns` is empty."""
    length = len(next(iter(series.values())))
    return np.array([series[name] for name in columns], dtype=float).reshape(-1, length)


def _get_skip_status(
    model: Arima, values: np.ndarray, regressors: np.ndarray
) -> str | None:
    """Return the status explaining why a series should be skipped, or None if it can be fitted."""
    if len(values) < model.fewest_rows:
        return "too_short"
    if not (np.isfinite(values).all() and np.isfinite(regressors).all()):
        return "missing_values"
    return None if varies(values) else "constant"


def try_fit(
    model: Arima,
    values: np.ndarray,
    regressors: np.ndarray,
    warm_start: ArimaFit | None = None,
) -> tuple[str, ArimaFit | None]:
    """Fit one series, reporting failures as a status instead of raising.

    Return the status and the fit, which is None unless the status is 'ok' or 'not_converged'.
    """
    if skip_status := _get_skip_status(model, values, regressors):
        return skip_status, None
    try:
        fit = ArimaFit(model.order, values, regressors, warm_start)
    except np.linalg.LinAlgError:
        return "failed", None
    if not np.isfinite(fit.loglik):
        return "failed", None
    return "ok" if fit.has_converged else "not_converged", fit


class _Fitter:
    """Batched `try_fit` over a mapping of series index to (values, regressors).

    An instance can be reused for any model with the same `needs` key as the model it was created for.
    """

    def __init__(
        self, model: Arima, series: Mapping[int, tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._obstacles = {
            idx: _get_skip_status(model, *arrays) for idx, arrays in series.items()
        }
        self._usable = [
            idx for idx, skip_status in self._obstacles.items() if not skip_status
        ]
        self._stack = (
            ArimaStack(model.order, [series[idx] for idx in self._usable])
            if self._usable
            else None
        )

    @staticmethod
    def needs(model: Arima) -> tuple:
        return (
            tuple(model.order.difference_lags),
            model.order.trend,
            model.regressors,
            model.fewest_rows,
        )

    @staticmethod
    def capacity(model: Arima) -> int:
        """Return the number of series per batch. Memory per series is quadratic in the number of columns."""
        return (
            1024
            // max(2, 1 + len(TRENDS[model.order.trend]) + len(model.regressors)) ** 2
        )

    def fit(
        self, model: Arima, warm_starts: Mapping[int, Fitted | None]
    ) -> Iterator[tuple[int, str, Fitted | None]]:
        """Yield the index, status and fit of each series."""
        fits = (
            self._stack.fit(model.order, [warm_starts.get(idx) for idx in self._usable])
            if self._usable
            else []
        )
        for idx, fit in zip(self._usable, fits):
            yield idx, (
                "failed" if not fit else "ok" if fit.has_converged else "not_converged"
            ), fit
        yield from (
            (idx, skip_status, None)
            for idx, skip_status in self._obstacles.items()
            if skip_status
        )


def information_criteria(n_parameters: Column | int) -> list[Column]:
    """Return `aic`, `bic` and `hqic` columns computed from the `loglik` and `n_obs` columns."""
    penalties = {
        "aic": F.lit(2),
        "bic": F.log("n_obs"),
        "hqic": F.log(F.log("n_obs")) * 2,
    }
    return [
        (F.col("loglik") * -2 + penalty * n_parameters).alias(name)
        for name, penalty in penalties.items()
    ]


@dataclass(frozen=True)
class ArimaModels:
    """Fitted models. `table` has one row per series, with its length `n` and a `status`.

    A series has estimates if its status is 'ok' or 'not_converged' (the optimiser hit its iteration limit before
    reaching a maximum). The other statuses are 'too_short', 'missing_values', 'constant' and 'failed'.
    """

    model: Arima
    panel: Panel
    table: DataFrame

    def materialized(self) -> ArimaModels:
        """Return a copy with the model table materialized, so that multiple reports do not refit the models."""
        return replace(self, table=materialize(self.table))

    def parameter_columns(self) -> list[Column]:
        """Return one column per element of `params`, aliased to its term name."""
        return [
            F.get("params", idx).alias(term)
            for idx, term in enumerate(self.model.terms)
        ]

    def _criteria(self) -> list[Column]:
        return information_criteria(len(self.model.terms))

    def summary(self) -> DataFrame:
        """Return the status, parameters, log-likelihood and information criteria of each series."""
        return self.table.select(
            *self.panel.keys, "n", "status", "params", "loglik", *self._criteria()
        )

    def coefficients(self) -> DataFrame:
        """Return one row per series and term, with the estimate, its two-sided z-test and model-level statistics."""
        terms = F.arrays_zip(
            F.lit(self.model.terms).alias("term"),
            F.col("params").alias("estimate"),
            F.col("std_errors").alias("std_error"),
        )
        model_stats = [
            "n",
            F.element_at("params", -1).alias("sigma2"),
            "loglik",
            *self._criteria(),
        ]
        return (
            self.table.select(*self.panel.keys, *model_stats, F.inline(terms))
            .withColumn("z", F.try_divide("estimate", "std_error"))
            .withColumn("p_value", normal_two_sided_p_value(F.col("z")))
        )

    def fitted(self) -> DataFrame:
        """Return the one-step-ahead prediction and the raw and standardised residuals for each training row."""
        rows = F.arrays_zip(
            F.col("times").alias(self.panel.time),
            "observed",
            "residual",
            "standardised",
        )
        history_df = self.table.select(*self.panel.keys, F.inline(rows), "params")
        return history_df.withColumn("fitted", F.col("observed") - F.col("residual"))

    def standardised_residuals(self) -> DataFrame:
        """Return the panel of `standardised` residuals, excluding the rows lost to differencing."""
        return (
            self.fitted()
            .filter(F.isnotnull("standardised"))
            .select(*self.panel.index, "standardised")
        )

    def residual_tests(self) -> DataFrame:
        """Test each series' residuals for normality, autocorrelation and volatility clustering, with p-values."""
        residuals_df = self.standardised_residuals().repartition(*self.panel.keys)
        keys = list(self.panel.keys)
        results_df = residuals.variance_ratio(residuals_df, self.panel, "standardised")
        for test in (residuals.jarque_bera, residuals.ljung_box, residuals.arch):
            name = test.__name__
            test_df = test(residuals_df, self.panel, "standardised")
            stats_df = test_df.select(
                *keys,
                F.col("statistic").alias(name),
                F.col("p_value").alias(f"{name}_p_value"),
            )
            results_df = results_df.join(stats_df, keys)
        return results_df

    def forecasts(self) -> DataFrame:
        """Return the 1-based `step`, `yhat`, normal prediction interval and fit details for each forecast period."""
        steps = F.posexplode(F.arrays_zip("future_times", "yhat", "deviation")).alias(
            "offset", "ahead"
        )
        yhat = F.col("ahead.yhat")
        margin = F.col("ahead.deviation") * NormalDist().inv_cdf(
            (1 + self.model.level) / 2
        )
        return self.table.select(*self.panel.keys, "params", "status", steps).select(
            *self.panel.keys,
            F.col("ahead.future_times").alias(self.panel.time),
            (F.col("offset") + 1).alias("step"),
            yhat.alias("yhat"),
            (yhat - margin).alias("yhat_lower"),
            (yhat + margin).alias("yhat_upper"),
            "params",
            F.col("status").alias("fit_status"),
        )

    def forecasts_under(
        self, scenario_df: DataFrame, baseline_df: DataFrame
    ) -> DataFrame:
        """Return forecasts with the future regressors from `scenario_df` replacing the `baseline_df` ones in the fit.

        `scenario_df` may hold several variants of a row. The forecast of the ARIMA errors does not depend on future
        regressors, so each regressor only shifts the forecast by its slope times the change in its value.
        """
        names = self.model.regressors
        previous_df = baseline_df.select(
            *self.panel.index, *[F.col(name).alias(f"_was_{name}") for name in names]
        )
        slopes = {name: F.get("params", self.model.terms.index(name)) for name in names}
        shift = sum(
            slopes[name] * (F.col(name) - F.col(f"_was_{name}")) for name in names
        )
        forecasts_df = self.forecasts()
        shifted_cols = {
            name: F.col(name) + shift for name in ("yhat", "yhat_lower", "yhat_upper")
        }
        joined_df = scenario_df.join(previous_df, self.panel.index).join(
            forecasts_df, self.panel.index
        )
        return joined_df.withColumns(shifted_cols).select(
            *dict.fromkeys([*scenario_df.columns, *forecasts_df.columns])
        )


def predict_candidates(
    df: DataFrame,
    panel: Panel,
    target: str,
    candidates: Sequence[Arima],
    schedule: WalkForward,
) -> DataFrame:
    """Forecast every fold that has test rows with every candidate model.

    The result has the series keys, `candidate` (its index in `candidates`), `cutoff_date`, the time column and `yhat`.

    A task shares one copy of each series across all candidates and fits the series in batches. Each fit is
    warm-started from a related fit of the same series: the same candidate's previous fold, or else the best nested
    candidate. No information leaks from later folds. Folds that are too short or constant produce no rows, and fits
    that fail or do not converge produce a null `yhat`.
    """
    if schedule.grain != DAY:
        raise ValueError("candidates can be compared on daily series only")
    time_col = panel.time
    is_nested = [
        [model.order.contains(other.order) for other in candidates]
        for model in candidates
    ]

    def get_warm_start(candidate: int, fits: Mapping[int, Fitted]) -> Fitted | None:
        nested_fits = (
            fit for other, fit in fits.items() if is_nested[candidate][other]
        )
        return fits.get(candidate) or max(
            nested_fits, key=lambda fit: fit.loglik, default=None
        )

    def fit_batch(
        folds: Mapping[int, Fold], last_fits: dict[int, dict[int, Fitted]]
    ) -> Iterator[tuple[int, dict]]:
        fitters = {}
        for candidate, model in enumerate(candidates):
            if (fitter_key := _Fitter.needs(model)) not in fitters:
                series = {
                    idx: (
                        rows[target][:n_train],
                        regressor_matrix(model.regressors, rows),
                    )
                    for idx, (_, n_train, rows) in folds.items()
                }
                fitters[fitter_key] = _Fitter(model, series)
            warm_starts = {
                idx: get_warm_start(candidate, last_fits.setdefault(idx, {}))
                for idx in folds
            }
            for idx, status, fit in fitters[fitter_key].fit(model, warm_starts):
                if fit:
                    last_fits[idx][candidate] = fit
                if fit or status == "failed":
                    times = folds[idx].rows[time_col][folds[idx].n_train :]
                    yhat = fit.yhat if status == "ok" else [None] * len(times)
                    yield idx, {"candidate": candidate, time_col: times, "yhat": yhat}

    columns = [name for model in candidates for name in model.regressors]
    schema = f"candidate int, {time_col} array<date>, yhat array<double>"
    batch_size = min(map(_Fitter.capacity, candidates), default=1)
    forecasts_df = map_folds(
        df, panel, target, columns, schedule, fit_batch, schema, batch_size
    )
    return forecasts_df.select(
        *panel.keys,
        "candidate",
        CUTOFF_COLUMN,
        F.inline(F.arrays_zip(time_col, "yhat")),
    )
