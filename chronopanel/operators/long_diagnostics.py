"""Correlograms, cross-correlations, unit-root and stationarity tests for series of any length.

Results match the equivalent panel operators, but series are processed in tiles, so no task needs a whole series.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.functions.values import finite, is_flat
from chronopanel.operators.autocorrelation import (
    CORRELOGRAM_SCHEMA,
    correlogram_from_covariances,
)
from chronopanel.operators.factors import (
    FACTOR_COLUMN,
    map_merged_factors,
    unflatten_factor,
    triangular_factor,
)
from chronopanel.operators.least_squares import LeastSquares, lag_matrix
from chronopanel.operators.long_series import PART_COLUMN, LongSeries, Tile
from chronopanel.operators.per_series import (
    Columns,
    Record,
    Series,
    map_series,
    to_single_row,
)
from chronopanel.operators.stationarity import (
    ADF_COLUMNS,
    KPSS_PROBABILITIES,
    KPSS_STATISTICS,
    adf_by_aic,
    schwert_lags,
    max_adf_lag,
)
from chronopanel.panel import Panel

# Approximate batch size for factorising a tile's regression matrix, since very long series have over a thousand lags.
_MAX_CELLS_PER_BATCH = 2**18


def _lag_products(
    current: np.ndarray, lagged: np.ndarray, overlap: int, max_lag: int
) -> np.ndarray:
    """Sum current[t] * lagged[t - k] over a tile's rows t after the overlap, for k from 0 to `max_lag`."""
    return np.correlate(np.pad(lagged, (max_lag - overlap, 0)), current[overlap:])[::-1]


def correlogram(series: LongSeries, value_col: str, max_lag: int) -> DataFrame:
    """Compute `acf`, `pacf` and two confidence bands per series and `lag_no`, from 0 to at most n - 1.

    Constant series produce no rows.
    """
    lookback = max(max_lag, 1)
    output_cols = ("lag_no", "product", "n", "varies")

    def compute_lag_products(tile: Tile) -> Columns:
        values = tile.values[value_col]
        lags = np.arange(min(max_lag + 1, tile.n))
        centred = values - tile.means[value_col]
        products = _lag_products(centred, centred, tile.lead, lookback)[lags]
        # Tiles overlap, so a series is non-constant only if at least one of its tiles is.
        return dict(
            zip(
                output_cols,
                np.broadcast_arrays(lags, products, tile.n, np.ptp(values) > 0),
            )
        )

    def compute_correlogram(lag_sums: Series) -> Columns:
        return correlogram_from_covariances(lag_sums["product"], lag_sums["n"][0])

    sums = (
        series.map_tiles(
            [value_col],
            lookback,
            compute_lag_products,
            "lag_no int, product double, n bigint, varies boolean",
        )
        .groupBy(*series.keys, "lag_no", "n")
        .agg(F.sum("product").alias("product"), F.bool_or("varies").alias("varies"))
    )
    return map_series(
        sums.filter("varies"),
        Panel(tuple(series.keys), "lag_no"),
        ["product", "n"],
        compute_correlogram,
        CORRELOGRAM_SCHEMA,
    )


def relative_changes(series: LongSeries, *columns: str) -> LongSeries:
    """Compute each column's change relative to its previous value, keeping rows where it is defined for all columns."""

    def compute_changes(tile: Tile) -> dict[str, np.ndarray]:
        values = np.array([tile.with_earlier(name, 1) for name in columns])
        previous, current = values[:, :-1], values[:, 1:]
        is_valid = (np.isfinite(previous) & np.isfinite(current) & (previous != 0)).all(
            axis=0
        )
        return dict(zip(columns, current[:, is_valid] / previous[:, is_valid] - 1))

    return series.derive(columns, 1, compute_changes)


def cross_correlation(series: LongSeries, a: str, b: str, max_lag: int) -> DataFrame:
    """Return `n` and the correlation sum(a[t+k] * b[t]) / sqrt(sum(a^2) * sum(b^2)) per series and `lag_no` k.

    Values are not mean-centred. A series no longer than `max_lag` produces no rows, and the correlation is null if
    either column is all zeros.
    """
    output_cols = ("lag_no", "n", "ab", "aa", "bb")

    def compute_cross_products(tile: Tile) -> Columns:
        a_values = tile.values[a]
        b_values = tile.values[b]
        forward, backward = (
            _lag_products(*pair, tile.lead, max_lag)
            for pair in ((a_values, b_values), (b_values, a_values))
        )
        sums_of_squares = [np.sum(tile.with_earlier(name) ** 2) for name in (a, b)]
        lags = np.arange(-max_lag, max_lag + 1)
        return dict(
            zip(
                output_cols,
                np.broadcast_arrays(
                    lags, tile.n, np.r_[backward[:0:-1], forward], *sums_of_squares
                ),
            )
        )

    products = series.map_tiles(
        [a, b],
        max_lag,
        compute_cross_products,
        "lag_no int, n bigint, ab double, aa double, bb double",
    )
    correlation = finite(
        F.try_divide(F.sum("ab"), F.sqrt(F.sum("aa")) * F.sqrt(F.sum("bb")))
    ).alias("correlation")
    return (
        products.filter(F.col("n") > max_lag)
        .groupBy(*series.keys, "lag_no", "n")
        .agg(correlation)
    )


def _dickey_fuller_rows(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Build the complete ADF regression rows: lagged level, intercept, `n_lags` lagged differences, current difference."""
    if len(values) <= n_lags + 1:
        return np.zeros((0, n_lags + 3))
    diffs = lag_matrix(np.diff(values), n_lags)
    return np.column_stack(
        [values[n_lags:-1], np.ones(len(diffs)), diffs[:, 1:], diffs[:, 0]]
    )


def adf(series: LongSeries, value_col: str, min_length: int = 24) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant and AIC lag selection on series of `min_length` or more.

    A single pass is enough: the refit at the selected lag reuses columns of the maximum-lag regression's triangular
    factor, and rebuilds the few rows that regression dropped from the first values of the series.
    """

    def factorise_tile(tile: Tile) -> Columns:
        if tile.n < max(min_length, 4):
            return None
        max_lag = max_adf_lag(tile.n)
        values = tile.with_earlier(value_col, max_lag + 1)
        factor = np.zeros((max_lag + 3) ** 2)
        batch_size = max(_MAX_CELLS_PER_BATCH // (max_lag + 3), 4 * max_lag)
        for start in range(0, len(values), batch_size):
            rows = _dickey_fuller_rows(
                values[start : start + batch_size + max_lag + 1], max_lag
            )
            factor = triangular_factor(np.vstack([unflatten_factor(factor), rows]))
        return to_single_row(
            {"n": tile.n, "head": values[: max_lag + 1], FACTOR_COLUMN: factor}
        )

    def run_test(merged: Record) -> Columns:
        n = merged["n"]
        factor = unflatten_factor(merged[FACTOR_COLUMN])
        scale = np.linalg.norm(factor[:, 0]) / np.linalg.norm(factor[:, 1])

        def fit_regression(n_lags: int) -> LeastSquares:
            rows = np.vstack(
                [
                    factor[:, np.r_[: n_lags + 2, -1]],
                    _dickey_fuller_rows(merged["head"], n_lags),
                ]
            )
            rows[:, 1] *= scale
            return LeastSquares(rows[:, :-1], rows[:, -1], scale, n - n_lags - 1)

        return to_single_row(adf_by_aic(n, fit_regression))

    lookback = max(max_adf_lag(series.longest_divided), 0) + 1
    if lookback > series.tile_rows:
        raise ValueError(f"the longest series needs tiles of at least {lookback} rows")
    factors = series.map_tiles(
        [value_col],
        lookback,
        factorise_tile,
        f"n bigint, head array<double>, {FACTOR_COLUMN} array<double>",
    )
    schema = "n bigint, " + ADF_COLUMNS.format(count="bigint")
    return map_merged_factors(factors, series.keys, series.most_tiles, run_test, schema)


def _kpss_p_value(statistic: Column) -> Column:
    """Interpolate the p-value linearly between the tabulated critical values, clamping outside their range."""
    increments = [
        (F.least(F.greatest(statistic, F.lit(low)), F.lit(high)) - low)
        * (p_at_high - p_at_low)
        / (high - low)
        for (low, p_at_low), (high, p_at_high) in pairwise(
            zip(KPSS_STATISTICS, KPSS_PROBABILITIES)
        )
    ]
    return F.when(
        statistic.isNotNull(), F.round(sum(increments, KPSS_PROBABILITIES[0]), 12)
    )


def kpss(series: LongSeries, value_col: str, min_length: int = 12) -> DataFrame:
    """Run the KPSS level-stationarity test, returning `n`, `n_lags`, `statistic` and `p_value` per series.

    `statistic` and `p_value` are null for series that are too short or constant.

    The statistic squares the cumulative sum of the whole series. Each tile reports the mean and variance of its local
    cumulative sum, and the total of the preceding tiles is only a constant offset, so a single pass is enough.
    """

    def summarise_tile(tile: Tile) -> Columns:
        n_lags = schwert_lags(tile.n)
        values = tile.with_earlier(value_col, n_lags)
        overlap = min(tile.lead, n_lags)
        centred = values - tile.means[value_col]
        products = _lag_products(centred, centred, overlap, n_lags)
        cumsum = np.cumsum(centred[overlap:])
        return to_single_row(
            {
                "n": tile.n,
                "n_lags": n_lags,
                "rows": len(cumsum),
                "total": cumsum[-1],
                "centre": cumsum.mean(),
                "scatter": cumsum.var(),
                "long_run": 2 * products.dot(1 - np.arange(n_lags + 1) / (n_lags + 1))
                - products[0],
                "low": values.min(),
                "high": values.max(),
            }
        )

    stats_schema = ", ".join(
        f"{name} double"
        for name in ("total", "centre", "scatter", "long_run", "low", "high")
    )
    lookback = schwert_lags(series.longest_divided)
    tile_stats = series.map_tiles(
        [value_col],
        lookback,
        summarise_tile,
        f"n bigint, n_lags int, rows bigint, {stats_schema}",
    )
    offset = F.sum("total").over(
        Window.partitionBy(series.keys).orderBy(PART_COLUMN)
    ) - F.col("total")
    is_testable = (F.col("n") >= min_length) & ~is_flat(F.min("low"), F.max("high"))
    statistic = F.when(
        is_testable,
        finite(F.try_divide(F.sum("squares"), F.col("n") * F.sum("long_run"))),
    )
    return (
        tile_stats.withColumn(
            "squares",
            F.col("rows") * (F.col("scatter") + (offset + F.col("centre")) ** 2),
        )
        .groupBy(*series.keys, "n", "n_lags")
        .agg(statistic.alias("statistic"))
        .withColumn("p_value", _kpss_p_value(F.col("statistic")))
    )
