"""Aggregate expressions for series statistics and forecast error metrics. Undefined results are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronopanel.functions.values import as_column, is_flat


def count_as_int(value: Column | str = "*") -> Column:
    """Return a count cast to int, which is wide enough for counts bounded by the number of calendar periods."""
    return F.count(value).cast("int")


def is_constant(value: Column | str) -> Column:
    """Check whether all values in a group are equal within floating-point tolerance."""
    return is_flat(F.min(value), F.max(value))


def correlation(a: Column | str, b: Column | str) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either column is constant.

    The built-in `corr` raises on a constant column in ANSI mode, and treats rounding error as real variance.
    """
    a, b = F.when(F.isnotnull(b), as_column(a)), F.when(F.isnotnull(a), as_column(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    clipped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return F.when(~is_constant(a) & ~is_constant(b), clipped)


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(as_column(actual) - as_column(predicted)))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the root mean squared error."""
    error = as_column(actual) - as_column(predicted)
    return F.sqrt(F.avg(error * error))


def mape(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean absolute percentage error, ignoring rows where the actual value is zero."""
    return (
        F.avg(F.abs(F.try_divide(as_column(actual) - as_column(predicted), actual)))
        * 100
    )


def error_metrics(actual: Column | str, predicted: Column | str) -> list[Column]:
    """Return the `mae`, `rmse` and `mape` aggregate columns."""
    return [
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        mape(actual, predicted).alias("mape"),
    ]


def band(centre: Column | str, half_width: Column) -> dict[str, Column]:
    """Return the `band_low` and `band_high` bounds of a symmetric interval around `centre`."""
    centre = as_column(centre)
    return {"band_low": centre - half_width, "band_high": centre + half_width}
