"""Decomposition of gap-free series into trend, seasonal and residual components."""

from __future__ import annotations

import math
import operator
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.operators.per_series import Series, map_series
from chronopanel.panel import Panel

# The operator each model uses to remove a component from a series.
_REMOVE_COMPONENT = {"additive": operator.sub, "multiplicative": F.try_divide}


def with_centred_trend(
    df: DataFrame, panel: Panel, value: str, period: int
) -> DataFrame:
    """Add `pos` and the centred moving average `trend`, dropping series shorter than two periods.

    For an even period, the two outermost values get half weight. The trend is null for half a period at
    each end. Only values inside the window are summed, so an outlier elsewhere causes no loss of precision.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    half_period = period // 2
    end_weight = 0.5 if period % 2 == 0 else 1.0
    # Spark recomputes a sliding frame for every row. Summing in chunks reduces that cost to its square root.
    chunk_size = math.isqrt(2 * half_period - 1)
    chunk_starts = range(1 - half_period, half_period - chunk_size + 1, chunk_size)
    terms = [
        F.lead(value, offset).over(panel.forward) * end_weight
        for offset in (-half_period, half_period)
    ]
    terms += [F.lead("_stretch", start).over(panel.forward) for start in chunk_starts]
    if chunk_starts[-1] + chunk_size < half_period:
        terms.append(
            F.sum(value).over(
                panel.forward.rowsBetween(
                    chunk_starts[-1] + chunk_size, half_period - 1
                )
            )
        )
    chunk_sum = F.sum(value).over(panel.forward.rowsBetween(0, chunk_size - 1))
    return (
        df.withColumns(
            {"pos": panel.position, "_stretch": chunk_sum, "_length": panel.length}
        )
        .filter(F.col("_length") >= 2 * period)
        .withColumn("trend", sum(terms) / period)
        .drop("_stretch", "_length")
    )


def with_seasonal_components(
    trend_df: DataFrame,
    panel: Panel,
    value: str,
    period: int,
    models: dict[str, Literal["additive", "multiplicative"]],
) -> DataFrame:
    """Add `<prefix>seasonal` and `<prefix>residual` to `with_centred_trend` output, for each prefix and model.

    The seasonal component of a phase is its mean detrended value, normalised over all phases. The multiplicative
    model returns nulls for the whole series unless it is strictly positive.
    """
    if unknown := set(models.values()) - set(_REMOVE_COMPONENT):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {sorted(_REMOVE_COMPONENT)}"
        )
    phase_window = Window.partitionBy(*panel.keys, "_phase")
    phase_means, components = {}, {}
    for prefix, model in models.items():
        remove = _REMOVE_COMPONENT[model]
        name = f"{prefix}seasonal"
        detrended = remove(F.col(value), F.col("trend"))
        phase_means[name] = F.avg(detrended).over(phase_window)
        seasonal = remove(
            F.col(name),
            F.avg(F.when(F.col("pos") < period, F.col(name))).over(panel.whole),
        )
        if model == "multiplicative":
            seasonal = F.when(F.min(value).over(panel.whole) > 0, seasonal)
        components |= {name: seasonal, f"{prefix}residual": remove(detrended, seasonal)}
    phase_df = trend_df.withColumn("_phase", F.col("pos") % period)
    return (
        phase_df.withColumns(phase_means).withColumns(components).drop("_phase", "pos")
    )


def decompose(
    df: DataFrame,
    panel: Panel,
    value: str,
    period: int,
    model: Literal["additive", "multiplicative"] = "additive",
) -> DataFrame:
    """Run a classical seasonal decomposition, returning `observed`, `trend`, `seasonal` and `residual`."""
    components = with_seasonal_components(
        with_centred_trend(df, panel, value, period), panel, value, period, {"": model}
    )
    return components.select(
        *panel.index, F.col(value).alias("observed"), "trend", "seasonal", "residual"
    )


def _loess_weights(span: int) -> np.ndarray:
    """Return weights whose row i evaluates, at point i, a tricube-weighted line fit to `span` equally spaced points."""
    points = np.arange(span // 2 + 1)[:, None]
    offsets = np.arange(span) - points
    weights = (1 - (np.abs(offsets) / (span - 1 - points)) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    mean_offset = (weights * offsets).sum(axis=1, keepdims=True)
    variance = (weights * (offsets - mean_offset) ** 2).sum(axis=1, keepdims=True)
    return weights * (1 - mean_offset * (offsets - mean_offset) / variance)


def _loess(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    edge_weights = weights[:-1]
    span = weights.shape[1]
    interior = np.correlate(values, weights[-1])
    return np.concatenate(
        [
            edge_weights @ values[:span],
            interior,
            (edge_weights @ values[::-1][:span].copy())[::-1],
        ]
    )


def periodic_stl(
    df: DataFrame, panel: Panel, value: str, period: int | Column
) -> DataFrame:
    """Run a seasonal-trend decomposition by loess (Cleveland et al., 1990) with a fixed seasonal pattern.

    Returns `observed`, `trend`, `seasonal` and `remainder` for series longer than two periods, using two inner
    iterations and no robustness iterations. In periodic mode the seasonal window is ten times the series length, so
    the seasonal smoother reduces to the mean of each phase and the low-pass filter to the mean of those means.
    """
    weights_by_span: dict[int, np.ndarray] = {}
    time = panel.time

    def compute(series: Series) -> dict[str, np.ndarray] | None:
        observed = series[value]
        season_length = int(series["_period"][0])
        n = len(observed)
        if n <= 2 * season_length:
            return None
        span = math.ceil(1.5 * season_length / (1 - 1.5 / (10 * n + 1))) | 1
        if span not in weights_by_span:
            weights_by_span[span] = _loess_weights(span)
        phase = np.arange(n) % season_length
        trend = np.zeros(n)
        for _ in range(2):
            phase_means = np.bincount(phase, observed - trend) / np.bincount(phase)
            seasonal = (phase_means - phase_means.mean())[phase]
            trend = _loess(observed - seasonal, weights_by_span[span])
        return {
            time: series[time],
            "observed": observed,
            "trend": trend,
            "seasonal": seasonal,
        }

    schema = f"{time} {dict(df.dtypes)[time]}, observed double, trend double, seasonal double"
    components = map_series(
        df.withColumn("_period", F.lit(period)),
        panel,
        [value, "_period"],
        compute,
        schema,
    )
    return components.withColumn(
        "remainder", F.col("observed") - F.col("trend") - F.col("seasonal")
    )
