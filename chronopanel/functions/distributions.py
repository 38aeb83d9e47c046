"""Tail probabilities and quantiles for test statistics.

Spark SQL has no special functions, but it ships Apache Commons Math and can call its static methods,
so p-values are exact to double precision and need no Python worker.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronopanel.functions.values import is_finite


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.try_reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    all_finite = reduce(lambda left, right: left & right, map(is_finite, double_args))
    return F.when(all_finite, result.cast("double"))


def normal_density(z: Column) -> Column:
    """Return the standard normal probability density (PDF) at `z`."""
    return F.exp(z * z / -2) / math.sqrt(2 * math.pi)


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) at `probability`."""
    return _call_special_function("Erf", "erfInv", probability * 2 - 1) * math.sqrt(2)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t-distribution with `dof` degrees of freedom."""
    return _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(dof, dof + t * t), dof / 2, F.lit(0.5)
    )


def chi_squared_sf(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared survival function (1 - CDF) at `statistic` with `dof` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
