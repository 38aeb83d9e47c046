"""Estimate the Yeo-Johnson power that brings a series closest to a normal distribution."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from chronopanel.functions.values import CONSTANT_TOLERANCE
from chronopanel.operators.per_series import summarise_series
from chronopanel.panel import Panel

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_TOLERANCE = 1e-6


def _box_cox(logs: np.ndarray, exponent: float) -> np.ndarray:
    return np.expm1(exponent * logs) / exponent if exponent else logs


def _log_likelihood(
    power: float, nonneg_logs: np.ndarray, neg_logs: np.ndarray
) -> float:
    """Compute the profile log-likelihood from ln(1 + |x|) of the non-negative and the negative values."""
    if len(nonneg_logs) and len(neg_logs):
        log_variance = np.log(
            np.concatenate(
                [_box_cox(nonneg_logs, power), -_box_cox(neg_logs, 2 - power)]
            ).var()
        )
    else:
        # Centre the logs to avoid catastrophic cancellation for large values with a negative exponent.
        logs, exponent = (
            (nonneg_logs, power) if len(nonneg_logs) else (neg_logs, 2 - power)
        )
        mean_log = logs.mean()
        log_variance = (
            np.log(_box_cox(logs - mean_log, exponent).var()) + 2 * exponent * mean_log
        )
    return (power - 1) * (nonneg_logs.sum() - neg_logs.sum()) - (
        len(nonneg_logs) + len(neg_logs)
    ) / 2 * log_variance


def _find_best_power(values: np.ndarray, low: float, high: float) -> float | None:
    """Maximise the log-likelihood by golden-section search, which is valid because it is concave in the power."""
    if (np.diff(np.sort(values)) > CONSTANT_TOLERANCE * np.abs(values).max()).sum() < 2:
        return None
    logs_by_sign = np.log1p(values[values >= 0]), np.log1p(-values[values < 0])
    best_power = low + _GOLDEN_SECTION * (high - low)
    best_score = _log_likelihood(best_power, *logs_by_sign)
    far_bound, near_bound = low, high
    while abs(far_bound - near_bound) > _TOLERANCE:
        candidate = near_bound + _GOLDEN_SECTION * (far_bound - near_bound)
        score = _log_likelihood(candidate, *logs_by_sign)
        if score > best_score:
            near_bound = best_power
            best_power = candidate
            best_score = score
        else:
            far_bound, near_bound = near_bound, candidate
    return best_power


def fit_yeo_johnson(
    df: DataFrame, panel: Panel, value_col: str, low: float = -3.0, high: float = 5.0
) -> DataFrame:
    """Estimate the maximum-likelihood power `best_lambda` between `low` and `high` for each series.

    It is null for a series with fewer than three distinct values. Apply it with `values.yeo_johnson`.
    """
    return summarise_series(
        df.dropna(subset=[value_col]),
        panel,
        [value_col],
        lambda series: {"best_lambda": _find_best_power(series[value_col], low, high)},
        "best_lambda double",
    )
