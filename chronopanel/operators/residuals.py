"""Residual diagnostics that test whether a model's errors are independent and normally distributed.

Series that are constant or have fewer than four residuals produce null statistics or no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import correlation, is_constant, count_as_int
from chronopanel.functions.distributions import (
    chi_squared_sf,
    normal_density,
    normal_quantile,
)
from chronopanel.functions.values import is_flat
from chronopanel.operators.least_squares import regress_on_lags, varies
from chronopanel.operators.per_series import Series, summarise_series
from chronopanel.panel import Panel

MIN_ERRORS = 4

# ceil(ln n) for the longest possible daily series, spanning the years 1 to 9999.
_MAX_DEFAULT_LAG = 16


def _is_testable(error: str) -> Column:
    return (F.count("*") >= MIN_ERRORS) & ~is_constant(error)


def ljung_box(
    df: DataFrame, panel: Panel, error: str, lags: int | None = None
) -> DataFrame:
    """Run the Ljung-Box test for autocorrelation up to lag `lags`, which defaults to ceil(ln n)."""
    lag_range = range(1, (lags or _MAX_DEFAULT_LAG) + 1)
    centred = F.col("_centred")
    n = F.col("n").cast("double")
    sums_df = (
        df.withColumn("_centred", F.col(error) - F.avg(error).over(panel.whole))
        .withColumns(
            {
                f"_product{lag}": centred * F.lag(centred, lag).over(panel.forward)
                for lag in lag_range
            }
        )
        .groupBy(*panel.keys)
        .agg(
            count_as_int().alias("n"),
            (F.lit(lags) if lags else F.ceil(F.log(F.count("*"))))
            .cast("int")
            .alias("n_lags"),
            F.when(_is_testable(error), F.sum(centred * centred)).alias("_squares"),
            F.array(*[F.sum(f"_product{lag}") for lag in lag_range]).alias("_products"),
        )
    )
    terms = F.transform(
        F.slice("_products", 1, F.col("n_lags")),
        lambda product, index: F.try_divide(
            F.try_divide(product, "_squares") ** 2, n - index - 1
        ),
    )
    statistic = F.when(
        F.isnotnull("_squares"),
        n * (n + 2) * F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x),
    )
    return sums_df.select(
        *panel.keys, "n", "n_lags", statistic.alias("statistic")
    ).withColumn("p_value", chi_squared_sf(F.col("statistic"), F.col("n_lags")))


def jarque_bera(df: DataFrame, panel: Panel, error: str) -> DataFrame:
    """Run the Jarque-Bera normality test, using population skewness and excess kurtosis."""
    statistic = (
        F.col("n") / 6 * (F.col("skewness") ** 2 + F.col("excess_kurtosis") ** 2 / 4)
    )
    return (
        df.groupBy(*panel.keys)
        .agg(
            count_as_int().alias("n"),
            F.when(_is_testable(error), F.skewness(error)).alias("skewness"),
            F.when(_is_testable(error), F.kurtosis(error)).alias("excess_kurtosis"),
        )
        .withColumn("statistic", statistic)
        .withColumn("p_value", F.exp(F.col("statistic") / -2))
    )


def arch(df: DataFrame, panel: Panel, error: str, lags: int = 1) -> DataFrame:
    """Run Engle's ARCH test for volatility clustering by regressing squared residuals on `lags` lagged values."""
    squared_df = df.withColumn("_square", F.col(error) * F.col(error))

    def fit_autoregression(series: Series) -> dict[str, float]:
        values = series["_square"]
        if len(values) < MIN_ERRORS + lags or not varies(values[lags:]):
            return {"n": len(values)}
        fit, _ = regress_on_lags(values, lags)
        _, total_ss, *_, residual_ss = fit.nested_residual_sums
        return {
            "n": len(values),
            "r_squared": None if fit.is_singular else 1 - residual_ss / total_ss,
        }

    if lags == 1:
        # With one regressor, R squared equals the squared correlation, so no Python UDF is needed.
        r_squared = F.when(
            _is_testable(error), correlation("_square", "_previous") ** 2
        )
        lagged_df = squared_df.withColumn(
            "_previous", F.lag("_square").over(panel.forward)
        )
        fits_df = lagged_df.groupBy(*panel.keys).agg(
            count_as_int().alias("n"), r_squared.alias("r_squared")
        )
    else:
        fits_df = summarise_series(
            squared_df,
            panel,
            ["_square"],
            fit_autoregression,
            "n int, r_squared double",
        )
    statistic = (F.col("n") - lags) * F.col("r_squared")
    return fits_df.withColumns(
        {"statistic": statistic, "p_value": chi_squared_sf(statistic, F.lit(lags))}
    )


def variance_ratio(df: DataFrame, panel: Panel, error: str) -> DataFrame:
    """Divide the sum of squared errors in the last third of each series by that in the first third."""
    segment_length = F.round(panel.length / 3)
    squared_error = F.col(error) * F.col(error)
    segments_df = df.withColumns(
        {
            "_early": F.when(panel.position < segment_length, squared_error),
            "_late": F.when(
                panel.position >= panel.length - segment_length, squared_error
            ),
        }
    )
    return segments_df.groupBy(*panel.keys).agg(
        F.try_divide(F.sum("_late"), F.sum("_early")).alias("variance_ratio")
    )


def _standardise_errors(df: DataFrame, panel: Panel, error: str) -> DataFrame:
    """Return the length `n` and residual z-scores `z` of each testable series, using the sample standard deviation."""
    min_value, max_value, mean, stddev = [
        agg_func(error).over(panel.whole)
        for agg_func in (F.min, F.max, F.avg, F.stddev_samp)
    ]
    z = F.when(
        ~is_flat(min_value, max_value), F.try_divide(F.col(error) - mean, stddev)
    )
    standardised_df = df.select(*panel.keys, panel.length.alias("n"), z.alias("z"))
    return standardised_df.filter(F.isnotnull("z") & (F.col("n") >= MIN_ERRORS))


def normal_quantile_pairs(df: DataFrame, panel: Panel, error: str) -> DataFrame:
    """Return the points of a normal Q-Q plot, using the plotting positions `place` / (n + 1)."""
    ranked_df = _standardise_errors(df, panel, error).withColumn(
        "place", F.row_number().over(panel.whole.orderBy("z"))
    )
    # Normal quantiles are expensive, so compute them once for all series of the same length.
    quantile = normal_quantile(F.col("place") / (F.col("n") + 1))
    quantiles_df = (
        ranked_df.select("n", "place")
        .distinct()
        .withColumn("normal_quantile", quantile)
    )
    pairs_df = ranked_df.join(quantiles_df, ["n", "place"])
    return pairs_df.select(
        *panel.keys, "place", F.col("z").alias("sample_quantile"), "normal_quantile"
    )


def error_density(
    df: DataFrame, panel: Panel, error: str, n_per_side: int = 16, spacing: float = 0.25
) -> DataFrame:
    """Return a histogram and Gaussian kernel density estimate of the standardised residuals, with the normal density.

    The grid has `n_per_side` points on each side of zero. Out-of-range values are counted in the two outermost bins,
    and the bandwidth follows Scott's rule.
    """
    bin_index = F.greatest(
        F.least(F.floor(F.col("z") / spacing + 0.5), F.lit(n_per_side)),
        F.lit(-n_per_side),
    )
    grid_value = F.col("grid_no") * spacing
    bandwidth = F.col("_bandwidth")
    kernel = normal_density((grid_value - F.col("z")) / bandwidth) / bandwidth
    return (
        _standardise_errors(df, panel, error)
        .withColumns({"_bandwidth": F.col("n") ** -0.2, "_bin": bin_index})
        .withColumn(
            "grid_no", F.explode(F.sequence(F.lit(-n_per_side), F.lit(n_per_side)))
        )
        .groupBy(*panel.keys, "grid_no")
        .agg(
            F.avg(kernel).alias("kernel_density"),
            F.count_if(F.col("_bin") == F.col("grid_no")).alias("n_in_bin"),
        )
        .select(
            *panel.keys,
            "grid_no",
            grid_value.alias("grid_value"),
            "kernel_density",
            normal_density(grid_value).alias("normal_density"),
            F.col("n_in_bin").cast("int"),
        )
    )
