"""Time series transformations. Window frames are row-based, so densify a series first if it has gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chronopanel.functions.values import (
    CONSTANT_TOLERANCE,
    is_flat,
    is_near_zero,
    offset_log,
)
from chronopanel.operators.gaps import interpolate
from chronopanel.panel import Panel


def _rolling(aggregate: Column, value: str, window: WindowSpec, size: int) -> Column:
    if size < 1:
        raise ValueError("a window needs at least one row")
    frame = window.rowsBetween(1 - size, 0)
    return F.when(F.count(value).over(frame) == size, aggregate.over(frame))


def rolling_mean(value: str, window: WindowSpec, size: int) -> Column:
    """Return the trailing mean over `size` rows, or null unless all `size` values are present."""
    return _rolling(F.avg(value), value, window, size)


def rolling_sum(value: str, window: WindowSpec, size: int) -> Column:
    """Return the trailing sum over `size` rows, or null unless all `size` values are present."""
    return _rolling(F.sum(value), value, window, size)


def rolling_std(value: str, window: WindowSpec, size: int) -> Column:
    """Return the trailing sample standard deviation over `size` rows, or null unless all `size` values are present."""
    return _rolling(F.stddev_samp(value), value, window, size)


def difference(value: str, window: WindowSpec, lag: int = 1) -> Column:
    """Return the current value minus the value `lag` rows earlier."""
    return F.col(value) - F.lag(value, lag).over(window)


def relative_change(value: str, window: WindowSpec) -> Column:
    """Return the fractional change from the previous row, after forward-filling nulls.

    The result is null if the previous value is missing or zero. Floating-point noise is treated as no change.
    """
    previous = F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    change = F.when(
        ~is_near_zero(previous), F.try_divide(F.coalesce(value, previous), previous) - 1
    )
    return F.when(F.abs(change) < CONSTANT_TOLERANCE, 0.0).otherwise(change)


def log_offset(value: str, panel: Panel) -> Column:
    """Return the offset to add before a log transform: 1 if the series contains a zero, otherwise 0."""
    return F.max(F.when(is_near_zero(value), 1).otherwise(0)).over(panel.whole)


def adaptive_log(value: str, panel: Panel) -> Column:
    """Return ln(x + 1) if the series contains a zero, otherwise ln(x). Non-positive log arguments give null."""
    return offset_log(value, log_offset(value, panel))


def standardise(
    df: DataFrame, panel: Panel, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Replace `columns` with z-scores, using the mean and population standard deviation of the training rows only.

    A column becomes null if its training values are missing or constant.
    """
    z_scores = {}
    for name in columns:
        train_value = F.when(is_training, F.col(name))
        min_value, max_value, mean, stddev = [
            agg_func(train_value).over(panel.whole)
            for agg_func in (F.min, F.max, F.avg, F.stddev_pop)
        ]
        z_scores[name] = F.when(
            ~is_flat(min_value, max_value), F.try_divide(F.col(name) - mean, stddev)
        )
    return df.withColumns(z_scores)


def transform_series(
    df: DataFrame,
    panel: Panel,
    value: str,
    *,
    zeros_are_missing: bool = False,
    fill_missing: bool = False,
    log: bool = False,
    detrend: bool = False,
    lag: int = 1,
    smooth: bool = False,
    smoothing_rows: int = 2,
    accumulate: bool = False,
    accumulation_rows: int | None = None,
) -> DataFrame:
    """Apply the enabled transformations to `value`, always in the order of the parameters.

    If both `fill_missing` and `smooth` are set, rows that are null after smoothing are dropped, so the result
    has no gaps. `accumulate` writes a trailing sum to a new `accumulated` column.
    """
    if accumulate and accumulation_rows is None:
        raise ValueError("accumulation needs accumulation_rows")
    if zeros_are_missing:
        df = df.withColumn(value, F.when(~is_near_zero(value), F.col(value)))
    if fill_missing:
        df = interpolate(df, panel, [value])
    if log:
        df = df.withColumn(
            value,
            offset_log(value) if zeros_are_missing else adaptive_log(value, panel),
        )
    if detrend:
        df = df.withColumn(value, difference(value, panel.forward, lag))
    if smooth:
        df = df.withColumn(value, rolling_mean(value, panel.forward, smoothing_rows))
    if smooth and fill_missing:
        df = df.filter(F.isnotnull(value))
    if accumulate:
        df = df.withColumn(
            "accumulated", rolling_sum(value, panel.forward, accumulation_rows)
        )
    return df
