"""Autocorrelation and spectral analysis of gap-free series.

In SQL, a hundred lags would need a hundred window frames and a full spectrum would take quadratic time, so each
series is processed in a single NumPy pass instead.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.operators.least_squares import varies
from chronopanel.operators.per_series import Series, map_series
from chronopanel.operators.summaries import Z_95
from chronopanel.panel import Panel

CORRELOGRAM_SCHEMA = (
    "lag_no int, acf double, pacf double, bartlett_band double, flat_band double"
)


def customary_lags(n: int) -> int:
    """Return the default maximum lag for a series of length `n`: 10 * log10(n)."""
    return int(10 * np.log10(n))


def lag_products(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return the sums of (x[t] - mean) * (x[t-k] - mean) for k from 0 to `max_lag`."""
    centred = values - values.mean()
    return np.correlate(np.concatenate([centred, np.zeros(max_lag)]), centred)


def partial_autocorrelations(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF (last Yule-Walker coefficient of each order) by Durbin-Levinson recursion; 1 at lag 0."""
    pacf = np.ones(len(acf))
    coefficients = np.zeros(len(acf))
    variance = 1.0
    for order in range(1, len(acf)):
        prev_coefficients = coefficients[: order - 1]
        reflection = (
            acf[order] - prev_coefficients.dot(acf[order - 1 : 0 : -1])
        ) / variance
        prev_coefficients -= reflection * prev_coefficients[::-1]
        pacf[order] = coefficients[order - 1] = reflection
        variance *= 1 - reflection * reflection
    return pacf


def correlogram_from_covariances(
    covariances: np.ndarray, n: int
) -> dict[str, np.ndarray]:
    """Build the `CORRELOGRAM_SCHEMA` columns from the autocovariances of a series of length `n`.

    `covariances` starts at lag 0 and may be scaled by any constant.
    """
    acf = covariances / covariances[0]
    prior_sum_squares = np.cumsum(acf**2) - acf**2
    return {
        "lag_no": np.arange(len(acf)),
        "acf": acf,
        "pacf": partial_autocorrelations(acf),
        "bartlett_band": Z_95 * np.sqrt(np.maximum(2 * prior_sum_squares - 1, 0) / n),
        "flat_band": np.full(len(acf), Z_95 / np.sqrt(n)),
    }


def correlogram(
    df: DataFrame,
    panel: Panel,
    value: str,
    max_lag: int | Callable[[int], int] = customary_lags,
    *,
    adjusted: bool = False,
) -> DataFrame:
    """Compute `acf`, `pacf` and the half-widths of two 95% confidence bands per series and `lag_no` (from 0).

    `flat_band` assumes white noise. `bartlett_band` accounts for the correlation at shorter lags. `max_lag`
    is a number or a function of the series length, and is capped at n - 1. With `adjusted`, the autocovariance
    at lag k is divided by n - k instead of n. A constant series produces no rows.
    """

    def compute(series: Series) -> dict[str, np.ndarray] | None:
        values = series[value]
        if not varies(values):
            return None
        n = len(values)
        lags = np.arange(min(max_lag(n) if callable(max_lag) else max_lag, n - 1) + 1)
        return correlogram_from_covariances(
            lag_products(values, lags[-1]) / (n - lags if adjusted else n), n
        )

    return map_series(df, panel, [value], compute, CORRELOGRAM_SCHEMA)


def power_spectrum(df: DataFrame, panel: Panel, value: str) -> DataFrame:
    """Compute the one-sided periodogram of each series at k cycles per series, without tapering or smoothing.

    The densities of a series add up to its sum of squared deviations from the mean.
    """

    def compute(series: Series) -> dict[str, np.ndarray]:
        values = series[value]
        n = len(values)
        cycles = np.arange(1, n // 2 + 1)
        power = np.abs(np.fft.rfft(values - values.mean())[1:]) ** 2 / n
        return {
            "k": cycles,
            "n": np.full(len(cycles), n),
            "density": np.where(2 * cycles == n, 1, 2) * power,
        }

    k, n = F.col("k"), F.col("n")
    spectrum = map_series(df, panel, [value], compute, "k int, n int, density double")
    return spectrum.select(
        *panel.keys, "k", (k / n).alias("frequency"), (n / k).alias("period"), "density"
    )
