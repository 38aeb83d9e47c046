"""Expressions for validating, cleaning and transforming measurement values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Averaging and interpolation introduce rounding error, so magnitudes below this are treated as zero.
ZERO_TOLERANCE = 1e-9

# Relative tolerance: a series is treated as constant if its range is within this fraction of its magnitude.
CONSTANT_TOLERANCE = 1e-11


def as_column(value: Column | str) -> Column:
    """Convert a column name to a `Column`, or return a `Column` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, and false for infinities and NaN (which Spark sorts above infinity)."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null, so that aggregates skip them."""
    value = as_column(value)
    return F.when(is_finite(value), value)


def positive(value: Column | str) -> Column:
    """Return `value` if it is finite and greater than zero, else null."""
    value = as_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def nullify_codes(value: Column | str, *codes: float) -> Column:
    """Replace sentinel values, such as fault codes or spurious zeros, with null."""
    value = as_column(value)
    return F.when(~value.isin(*codes), value)


def first_finite(columns: Sequence[str], default: float | None = None) -> Column:
    """Return the first finite value among `columns`, e.g. to fall back from a primary sensor to its backups."""
    return F.coalesce(*map(finite, columns), F.lit(default))


def first_finite_name(columns: Sequence[str], default: str | None = None) -> Column:
    """Return the name of the column that `first_finite` takes its value from."""
    return F.coalesce(
        *[F.when(is_finite(name), name) for name in columns], F.lit(default)
    )


def is_near_zero(value: Column | str) -> Column:
    """Check whether `value` is zero within `ZERO_TOLERANCE`."""
    return F.abs(value) < ZERO_TOLERANCE


def is_flat(low: Column, high: Column) -> Column:
    """Check whether the range from `low` to `high` is zero within the relative `CONSTANT_TOLERANCE`."""
    return high - low <= F.greatest(F.abs(low), F.abs(high)) * CONSTANT_TOLERANCE


def sign_with_tolerance(delta: Column) -> Column:
    """Return the sign of `delta`, treating values within `ZERO_TOLERANCE` as zero."""
    return F.when(is_near_zero(delta), 0.0).otherwise(F.signum(delta))


def presence_flag(value: Column | str) -> Column:
    """Return 1.0 if `value` is greater than zero, else 0.0 (including for null and NaN)."""
    return F.when(F.nanvl(value, F.lit(0.0)) > 0, 1.0).otherwise(0.0)


def offset_log(value: Column | str, offset: Column | float = 0) -> Column:
    """Return ln(value + offset), or null if the sum is below `ZERO_TOLERANCE`."""
    shifted = as_column(value) + offset
    return F.when(shifted >= ZERO_TOLERANCE, F.log(shifted))


def inverse_offset_log(log_value: Column | str, offset: Column | float = 0) -> Column:
    """Invert `offset_log`."""
    return F.exp(log_value) - offset


def shifted_sqrt(value: Column | str, shift: float) -> Column:
    """Return sqrt(value + shift), or null if the sum is negative."""
    shifted = as_column(value) + shift
    return F.when(shifted >= 0, F.sqrt(shifted))


def yeo_johnson(value: Column | str, power: Column | str) -> Column:
    """Apply the Yeo-Johnson transformation, which extends Box-Cox to zero and negative values."""
    value, power = as_column(value), as_column(power)
    exponent = F.when(value >= 0, power).otherwise(2 - power)
    log_value = F.log1p(F.abs(value))
    return F.signum(value) * F.when(exponent == 0, log_value).otherwise(
        F.expm1(exponent * log_value) / exponent
    )
