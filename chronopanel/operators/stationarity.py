"""Unit-root and stationarity tests for series without gaps. Untestable series produce nulls instead of raising."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import is_constant, count_as_int
from chronopanel.operators.autocorrelation import lag_products
from chronopanel.operators.least_squares import LeastSquares, lag_matrix, varies
from chronopanel.operators.per_series import summarise_series
from chronopanel.panel import Panel

# MacKinnon (1994), regression with a constant: the valid range of the p-value approximation, the breakpoint
# between its two polynomials, and the coefficients that give the z-score below and above that breakpoint.
MACKINNON_RANGE = (-18.83, 2.74)
MACKINNON_SWITCH = -1.61
MACKINNON_BELOW = (2.1659, 1.4412, 0.038269)
MACKINNON_ABOVE = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010): critical values at 1%, 5% and 10%, as polynomials in 1 / n_obs.
CRITICAL_VALUES = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809),
}

# Fuller (1976), regression with constant and trend: percentiles of the statistic by sample size. The last
# row holds the asymptotic values.
FULLER_PROBABILITIES = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)
FULLER_PERCENTILES = {
    25: (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    50: (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    100: (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    250: (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    500: (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
    100_000: (-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33),
}

# Kwiatkowski et al. (1992), level stationarity: critical values and their p-values.
KPSS_STATISTICS = (0.347, 0.463, 0.574, 0.739)
KPSS_PROBABILITIES = (0.10, 0.05, 0.025, 0.01)

# Output schema template for the ADF test; `{count}` is the data type of `n_obs`.
ADF_COLUMNS = (
    "used_lag int, n_obs {count}, statistic double, p_value double, "
    "crit_1 double, crit_5 double, crit_10 double, aic double"
)


def series_status(
    df: DataFrame, panel: Panel, value: str, min_length: int
) -> DataFrame:
    """Return `n`, `n_filled` and `status` ('too_short', 'constant' or 'ok') for each series of `fill_gaps` output."""
    status = (
        F.when(F.count("*") < min_length, "too_short")
        .when(is_constant(value), "constant")
        .otherwise("ok")
    )
    return df.groupBy(*panel.keys).agg(
        count_as_int().alias("n"),
        F.count_if("is_filled").cast("int").alias("n_filled"),
        status.alias("status"),
    )


def schwert_lags(n: int) -> int:
    """Return the lag order for a series of length `n` using Schwert's rule."""
    return math.ceil(12 * (n / 100) ** 0.25)


def _dickey_fuller(
    values: np.ndarray, lags: int, *, with_trend: bool = False
) -> LeastSquares:
    """Regress the first difference on the lagged level, a constant, an optional trend and `lags` lagged differences."""
    diffs = lag_matrix(np.diff(values), lags)
    scale = np.abs(values).max()
    n_obs = len(diffs)
    deterministic_terms = scale * np.vander(
        np.arange(n_obs) / n_obs, 2 if with_trend else 1, increasing=True
    )
    return LeastSquares(
        np.column_stack([values[lags:-1], deterministic_terms, diffs[:, 1:]]),
        diffs[:, 0],
        scale,
    )


def mackinnon_p_value(statistic: float) -> float:
    """Return the approximate p-value of a Dickey-Fuller statistic from a regression with a constant."""
    lower_bound, upper_bound = MACKINNON_RANGE
    if not lower_bound <= statistic <= upper_bound:
        return float(statistic > upper_bound)
    z_score = polyval(
        statistic, MACKINNON_BELOW if statistic <= MACKINNON_SWITCH else MACKINNON_ABOVE
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2


def max_adf_lag(n: int) -> int:
    """Return the maximum lag order the ADF test considers for a series of length `n`."""
    return min(schwert_lags(n), n // 2 - 2)


def adf_by_aic(
    n: int, fit_regression: Callable[[int], LeastSquares]
) -> dict[str, float]:
    """Select the lag order by AIC and return `n` and the `ADF_COLUMNS` fields for one series.

    `fit_regression` fits the series' Dickey-Fuller regression for a given lag order.
    """
    max_lag_fit = fit_regression(max_adf_lag(n))
    if max_lag_fit.is_degenerate:
        return {"n": n}
    n_terms = np.arange(2, max_lag_fit.terms + 1)
    aic = (
        max_lag_fit.rows
        * (
            np.log(
                2 * np.pi * max_lag_fit.nested_residual_sums[n_terms] / max_lag_fit.rows
            )
            + 1
        )
        + 2 * n_terms
    )
    lags = int(aic.argmin())
    fit = fit_regression(lags)
    statistic = fit.estimates[0] / fit.std_errors[0]
    return {
        "n": n,
        "used_lag": lags,
        "n_obs": fit.rows,
        "statistic": statistic,
        "p_value": mackinnon_p_value(statistic),
        **{
            name: polyval(1 / fit.rows, coefficients)
            for name, coefficients in CRITICAL_VALUES.items()
        },
        "aic": aic[lags],
    }


def _adf(values: np.ndarray, min_length: int) -> dict[str, float]:
    n = len(values)
    return (
        {"n": n} if n < min_length else adf_by_aic(n, partial(_dickey_fuller, values))
    )


def adf(df: DataFrame, panel: Panel, value: str, min_length: int = 24) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant. A small p-value rejects a unit root.

    All lag orders up to Schwert's bound are compared by AIC on the same sample, and the best one is refitted on all
    observations available at that order.
    """
    schema = "n int, " + ADF_COLUMNS.format(count="int")
    required_length = max(min_length, 4)
    return summarise_series(
        df, panel, [value], lambda series: _adf(series[value], required_length), schema
    )


def _adf_with_trend(values: np.ndarray, min_length: int) -> dict[str, float]:
    n = len(values)
    result = {"n": n, "used_lag": int((n - 0.5) ** (1 / 3))}
    if n < min_length:
        return result
    fit = _dickey_fuller(values, result["used_lag"], with_trend=True)
    if fit.is_degenerate:
        return result
    statistic = fit.estimates[0] / fit.std_errors[0]
    sample_sizes = list(FULLER_PERCENTILES)
    percentiles = [
        np.interp(n - 1, sample_sizes, column)
        for column in zip(*FULLER_PERCENTILES.values())
    ]
    return {
        **result,
        "statistic": statistic,
        "p_value": np.interp(statistic, percentiles, FULLER_PROBABILITIES),
    }


def adf_with_trend(
    df: DataFrame, panel: Panel, value: str, min_length: int = 12
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with stationarity around a linear trend as the alternative.

    The lag order is the floor of the cube root of n - 1, and the p-value is clipped to [0.01, 0.99].
    """
    schema = "n int, used_lag int, statistic double, p_value double"
    required_length = max(min_length, 4)
    return summarise_series(
        df,
        panel,
        [value],
        lambda series: _adf_with_trend(series[value], required_length),
        schema,
    )


def _kpss(values: np.ndarray, min_length: int) -> dict[str, float]:
    n = len(values)
    lags = schwert_lags(n)
    if n < min_length or not varies(values):
        return {"n": n, "n_lags": lags}
    products = lag_products(values, lags)
    long_run_variance = (
        2 * products.dot(1 - np.arange(lags + 1) / (lags + 1)) - products[0]
    ) / n
    statistic = np.sum(np.cumsum(values - values.mean()) ** 2) / (
        n * n * long_run_variance
    )
    p_value = np.interp(statistic, KPSS_STATISTICS, KPSS_PROBABILITIES)
    return {"n": n, "n_lags": lags, "statistic": statistic, "p_value": p_value}


def kpss(df: DataFrame, panel: Panel, value: str, min_length: int = 12) -> DataFrame:
    """Run the KPSS test. A small p-value rejects level stationarity; p-values are clipped to [0.01, 0.10]."""
    schema = "n int, n_lags int, statistic double, p_value double"
    return summarise_series(
        df, panel, [value], lambda series: _kpss(series[value], min_length), schema
    )
