"""Autoregressive models with an intercept, fitted to gap-free series by ordinary least squares."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.distributions import normal_two_sided_p_value
from chronopanel.operators.factors import (
    FACTOR_COLUMN,
    map_merged_factors,
    unflatten_factor,
    triangular_factor,
)
from chronopanel.operators.least_squares import (
    LeastSquares,
    lag_matrix,
    regress_on_lags,
)
from chronopanel.operators.long_series import LongSeries, Tile
from chronopanel.operators.per_series import (
    Columns,
    Record,
    Series,
    map_series,
    to_single_row,
)
from chronopanel.panel import Panel

_TERMS_SCHEMA = (
    "term string, n_obs {count}, estimate double, std_error double, sigma2 double"
)


def _terms(fit: LeastSquares, scales: np.ndarray) -> Columns:
    if fit.is_degenerate:
        return None
    return {
        "term": ["const", *(f"ar{lag}" for lag in range(1, fit.terms))],
        "n_obs": [fit.rows] * fit.terms,
        "estimate": fit.estimates * scales,
        "std_error": fit.std_errors * scales,
        "sigma2": [fit.residual_variance * scales[0] ** 2] * fit.terms,
    }


def _tested(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    z = F.try_divide("estimate", "std_error")
    with_z_tests = terms.withColumns({"z": z, "p_value": normal_two_sided_p_value(z)})
    return with_z_tests.select(
        *keys, "term", "n_obs", "estimate", "std_error", "z", "p_value", "sigma2"
    )


def fit_autoregression(
    df: DataFrame, panel: Panel, value_col: str, order: int, min_rows: int = 30
) -> DataFrame:
    """Return the estimate, z-test and residual variance for each series and term ('const', 'ar1', ...).

    Stationarity is not enforced. A series is omitted if it is too short or its fit is singular or perfect.
    """

    def fit_series(series: Series) -> Columns:
        return (
            None
            if len(series[value_col]) < max(min_rows, order + 1)
            else _terms(*regress_on_lags(series[value_col], order))
        )

    return _tested(
        map_series(
            df, panel, [value_col], fit_series, _TERMS_SCHEMA.format(count="int")
        ),
        panel.keys,
    )


def fit_long_autoregression(
    series: LongSeries, value_col: str, order: int, min_rows: int = 30
) -> DataFrame:
    """Compute `fit_autoregression` for series of any length by merging the triangular factors of their tiles."""

    def factorise(tile: Tile) -> Columns:
        if tile.n < max(min_rows, order + 1):
            return None
        values = tile.with_earlier(value_col, order)
        lags = (
            lag_matrix(values, order)
            if len(values) > order
            else np.zeros((0, order + 1))
        )
        augmented = np.column_stack([np.ones(len(lags)), lags[:, 1:], lags[:, 0]])
        return to_single_row(
            {"n_obs": tile.n - order, FACTOR_COLUMN: triangular_factor(augmented)}
        )

    def solve(merged: Record) -> Columns:
        factor = unflatten_factor(merged[FACTOR_COLUMN])
        scale = np.linalg.norm(factor[:, -1]) / np.sqrt(merged["n_obs"])
        design = np.column_stack([factor[:, 0], factor[:, 1:-1] / scale])
        return _terms(
            LeastSquares(design, factor[:, -1] / scale, 1.0, merged["n_obs"]),
            np.r_[scale, np.ones(order)],
        )

    factors = series.map_tiles(
        [value_col], order, factorise, f"n_obs bigint, {FACTOR_COLUMN} array<double>"
    )
    terms = map_merged_factors(
        factors,
        series.keys,
        series.most_tiles,
        solve,
        _TERMS_SCHEMA.format(count="bigint"),
    )
    return _tested(terms, series.keys)


def forecast_autoregressions(
    df: DataFrame,
    panel: Panel,
    value_col: str,
    orders: Sequence[int],
    horizon: int,
    min_rows: int = 30,
) -> DataFrame:
    """Return the recursive forecast `yhat` for each series, order `p` and each of the next `horizon` periods.

    Series that are too short and orders with a singular fit are omitted.
    """
    time = panel.time

    def forecast_series(series: Series) -> dict[str, np.ndarray] | None:
        values, results = series[value_col], []
        if len(values) < max(min_rows, max(orders) + 1):
            return None
        for order in orders:
            fit, scales = regress_on_lags(values, order)
            if fit.is_singular:
                continue
            intercept, *ar_coefs = fit.estimates * scales
            path = list(values[len(values) - order :])
            for _ in range(horizon):
                path.append(
                    intercept
                    + sum(
                        coef * lagged for coef, lagged in zip(ar_coefs, reversed(path))
                    )
                )
            results.append(
                np.broadcast_arrays(
                    order, series[time][-1], np.arange(1, horizon + 1), path[order:]
                )
            )
        return dict(
            zip(("p", "origin", "step", "yhat"), map(np.concatenate, zip(*results)))
        )

    forecasts = map_series(
        df,
        panel,
        [value_col],
        forecast_series,
        "p int, origin date, step int, yhat double",
    )
    return forecasts.select(
        *panel.keys, "p", panel.grain.shift("origin", F.col("step")).alias(time), "yhat"
    )
