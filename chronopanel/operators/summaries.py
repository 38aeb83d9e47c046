"""Summary statistics for exploratory charts: quartiles, histograms, box plots and bands around a mean.

Each group is a panel series or a subset of one, so the size of collected arrays is bounded by the number of dates.
Null values are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import band, count_as_int
from chronopanel.functions.dates import day_bucket
from chronopanel.functions.values import ZERO_TOLERANCE, is_flat
from chronopanel.operators.per_series import Series, map_series
from chronopanel.panel import Panel

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Distance from a quartile to its Tukey fence (outlier threshold), in interquartile ranges.
IQR_MULTIPLIER = 1.5

# Half-width of a 95% normal confidence interval, in standard errors.
Z_95 = 1.96


def _quartiles(sorted_column: str) -> dict[str, Column]:
    """Return the quartiles of a sorted array column, linearly interpolated at rank p * (n - 1)."""
    columns = {}
    for name, fraction in QUARTILES.items():
        rank = (F.size(sorted_column) - 1) * fraction
        lower = F.get(sorted_column, F.floor(rank).cast("int"))
        upper = F.get(sorted_column, F.ceil(rank).cast("int"))
        columns[name] = lower + (upper - lower) * (rank - F.floor(rank))
    return columns


def _fences() -> dict[str, Column]:
    margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER
    return {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}


def _is_inside_fences(value: Column) -> Column:
    return value.between(
        F.col("fence_low") - ZERO_TOLERANCE, F.col("fence_high") + ZERO_TOLERANCE
    )


def describe(df: DataFrame, panel: Panel, value: str) -> DataFrame:
    """Return non-null and null counts, mean, sample standard deviation, min, max and exact quartiles per series."""
    summary_df = df.groupBy(*panel.keys).agg(
        F.count(value).alias("n"),
        F.count_if(F.isnull(value)).alias("n_missing"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        F.sort_array(F.collect_list(value)).alias("_ordered"),
    )
    return summary_df.withColumns(
        {**_quartiles("_ordered"), "max_value": F.array_max("_ordered")}
    ).drop("_ordered")


def histogram(df: DataFrame, panel: Panel, value: str, bins: int = 10) -> DataFrame:
    """Return `bins` equal-width bins per series, from its minimum to its maximum, including empty bins.

    Bins are left-closed, and the last also includes the maximum. The range of a constant series is padded by 0.5
    on each side.
    """
    min_value = F.min(value).over(panel.whole)
    max_value = F.max(value).over(panel.whole)
    padding = F.when(is_flat(min_value, max_value), 0.5).otherwise(0.0)
    start, width = F.col("_start"), F.col("_width")
    counts_df = (
        df.filter(F.isnotnull(value))
        .withColumns(
            {
                "_start": min_value - padding,
                "_width": ((max_value + padding) - (min_value - padding)) / bins,
            }
        )
        .withColumn(
            "_bin",
            F.least(
                F.floor(F.try_divide(F.col(value) - start, width) + ZERO_TOLERANCE),
                F.lit(bins - 1),
            ),
        )
        .groupBy(*panel.keys, "_start", "_width")
        .agg(
            F.array(
                *[F.count_if(F.col("_bin") == bin_no) for bin_no in range(bins)]
            ).alias("_counts")
        )
    )
    bin_lower = start + F.col("bin_no") * width
    return counts_df.select("*", F.posexplode("_counts").alias("bin_no", "n")).select(
        *panel.keys,
        "bin_no",
        bin_lower.alias("bin_lower"),
        (bin_lower + width).alias("bin_upper"),
        "n",
    )


def box_plots(df: DataFrame, panel: Panel, value: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for each daily series, under four calendar groupings.

    `group_kind` and `group_key` are 'year' and yyyy, 'month' and yyyyMM, 'day_bucket' and 1 to 6, or 'weekday' and 0
    (Monday) to 6.
    """
    date = panel.time
    numeric_keys = {
        "year": F.year(date),
        "month": F.year(date) * 100 + F.month(date),
        "day_bucket": day_bucket(date),
        "weekday": F.weekday(date),
    }
    # Grouping by integer keys is much faster, so string labels are only added after the aggregation.
    group_kind = F.get(F.lit(list(numeric_keys)), "_kind").alias("group_kind")
    group_key = F.lpad(
        F.col("_number").cast("string"), F.get(F.lit([4, 6, 1, 1]), "_kind"), "0"
    ).alias("group_key")
    stats_df = (
        df.filter(F.isnotnull(value))
        .select(
            *panel.keys,
            F.posexplode(F.array(*numeric_keys.values())).alias("_kind", "_number"),
            value,
        )
        .groupBy(*panel.keys, "_kind", "_number")
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list(value)).alias("_ordered"),
        )
        .withColumns(_quartiles("_ordered"))
        .withColumns(_fences())
        .withColumn("_inside", F.filter("_ordered", _is_inside_fences))
    )
    return stats_df.select(
        *panel.keys,
        group_kind,
        group_key,
        "n",
        *QUARTILES,
        F.least("q1", F.array_min("_inside")).alias("whisker_low"),
        F.greatest("q3", F.array_max("_inside")).alias("whisker_high"),
        (F.col("n") - F.size("_inside")).alias("n_outliers"),
    )


def find_outliers(df: DataFrame, panel: Panel, value: str, group: Column) -> DataFrame:
    """Return the rows outside the Tukey fences of their series and `group`, with the fences and the `side` exceeded."""
    points = F.sort_array(F.collect_list(F.struct(value, panel.time)))
    outliers = F.filter("_points", lambda point: ~_is_inside_fences(point[value]))
    return (
        df.filter(F.isnotnull(value))
        .groupBy(*panel.keys, group)
        .agg(points.alias("_points"))
        .withColumn("_ordered", F.col("_points")[value])
        .withColumns(_quartiles("_ordered"))
        .withColumns(_fences())
        .select(*panel.keys, F.inline(outliers), "fence_low", "fence_high")
        .select(*panel.index, value, "fence_low", "fence_high")
        .withColumn(
            "side", F.when(F.col(value) < F.col("fence_low"), "low").otherwise("high")
        )
    )


def _mean_and_deviation(df: DataFrame, panel: Panel, value: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(value))
        .groupBy(*panel.keys)
        .agg(
            count_as_int().alias("n"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
        )
    )


def deviation_band(
    df: DataFrame, panel: Panel, value: str, n_std: float = 2.0
) -> DataFrame:
    """Return each series' mean +/- `n_std` sample standard deviations, showing the spread of individual values."""
    return _mean_and_deviation(df, panel, value).withColumns(
        band("mean", F.col("std") * n_std)
    )


def confidence_band(df: DataFrame, panel: Panel, value: str) -> DataFrame:
    """Return each series' mean with its 95% normal confidence interval."""
    half_width = F.col("std") * Z_95 / F.sqrt("n")
    return (
        _mean_and_deviation(df, panel, value)
        .withColumns(band("mean", half_width))
        .drop("std")
    )


def bootstrap_band(
    df: DataFrame,
    panel: Panel,
    value: str,
    period: str,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the mean and its 95% percentile bootstrap interval for each series and date in the `period` column.

    Each resample is a vector of multinomial weights, so one matrix product gives the resampled means of all periods
    with the same sample size. The weights depend only on the seed and that size, so results are reproducible.
    """
    weights_by_size: dict[int, np.ndarray] = {}

    def get_weights(size: int) -> np.ndarray:
        if size not in weights_by_size:
            draws = np.random.default_rng([seed, size]).multinomial(
                size, np.full(size, 1 / size), n_resamples
            )
            weights_by_size[size] = draws.T / size
        return weights_by_size[size]

    def bootstrap_series(series: Series) -> dict[str, np.ndarray]:
        periods, starts, sizes = np.unique(
            series[period], return_index=True, return_counts=True
        )
        results = np.empty((3, len(periods)))
        for size in np.unique(sizes):
            samples = series[value][starts[sizes == size, None] + np.arange(size)]
            bounds = np.percentile(
                np.sort(samples @ get_weights(size)), [2.5, 97.5], axis=1
            )
            statistics = np.vstack([samples.mean(axis=1), bounds])
            results[:, sizes == size] = statistics.clip(
                samples.min(axis=1), samples.max(axis=1)
            )
        return {
            period: periods,
            "n": sizes,
            **dict(zip(("mean", "band_low", "band_high"), results)),
        }

    schema = f"{period} date, n int, mean double, band_low double, band_high double"
    return map_series(
        df.filter(F.isnotnull(value)), panel, [value, period], bootstrap_series, schema
    )
