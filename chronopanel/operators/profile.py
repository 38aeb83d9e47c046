"""Table profiling: missing values, value distributions and frequent values.

Exact results are computed from a table of value counts, which uses map-side aggregation and is never collected
into a single task, regardless of column cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.functions.values import finite, is_finite
from chronopanel.operators.blocks import (
    BLOCK_ROWS,
    split_into_blocks,
    with_running_totals,
)
from chronopanel.operators.reshape import stack_variants
from chronopanel.panel import Panel
from chronopanel.sources.storage import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def aggregate_per_measure(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and measure, using a single aggregation over the wide-format input."""

    def build_summary(measure: str) -> Column:
        aggregates = [
            value.alias(name) for name, value in build_aggregates(measure).items()
        ]
        return F.struct(F.lit(measure).alias("measure"), *aggregates).alias(measure)

    return (
        df.groupBy(*by)
        .agg(*map(build_summary, measures))
        .select(*by, F.inline(F.array(*measures)))
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count null or NaN values in every column of any type, reporting its name as `measure` along with its `type`."""
    dtypes = dict(df.dtypes)

    def build_counts(name: str) -> dict[str, Column]:
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if dtypes[name] in ("float", "double")
            else F.isnull(name)
        )
        return {
            "type": F.lit(dtypes[name]),
            "n_rows": F.count("*"),
            "n_missing": F.count_if(is_missing),
        }

    return aggregate_per_measure(df, [], df.columns, build_counts)


def count_missing(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], fault_code: float
) -> DataFrame:
    """Count missing (null or NaN), infinite, zero and fault-code values per group and measure."""

    def build_counts(measure: str) -> dict[str, Column]:
        value = F.col(measure)
        return {
            "n_rows": F.count("*"),
            "n_missing": F.count_if(F.isnull(value) | F.isnan(value)),
            "n_infinite": F.count_if(F.abs(value) == math.inf),
            "n_zero": F.count_if(value == 0),
            "n_fault_code": F.count_if(value == fault_code),
        }

    return aggregate_per_measure(df, by, measures, build_counts).withColumn(
        "missing_share", F.try_divide("n_missing", "n_rows")
    )


def sketch_profile(
    df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Profile each group's finite values in a single pass with bounded memory.

    Counts, moments, minimum and maximum are exact. `approx_distinct` has a standard error of about 1%, and the
    quantiles have a rank error of about 0.3%.
    """

    def build_statistics(measure: str) -> dict[str, Column]:
        value = finite(measure) + 0.0
        hll_sketch = F.hll_sketch_agg(F.when(is_finite(measure), F.xxhash64(value)), 13)
        kll_sketch = F.when(F.count(value) > 0, F.kll_sketch_agg_double(value, 1000))
        quantiles = F.kll_sketch_get_quantile_double(
            kll_sketch, F.lit(list(QUANTILES.values()))
        )
        return {
            "n": F.count(value),
            "n_unusable": F.count_if(F.isnull(value)),
            "n_zero": F.count_if(value == 0),
            "approx_distinct": F.hll_sketch_estimate(hll_sketch),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            **{name: F.get(quantiles, idx) for idx, name in enumerate(QUANTILES)},
            "max_value": F.max(value),
        }

    return aggregate_per_measure(df, by, measures, build_statistics)


def count_values(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return `n_rows` per `measure` and distinct `value`. Non-finite values are counted as null."""
    values = F.array(*[finite(measure).cast("double") for measure in measures])
    counts = (
        df.select(F.posexplode(values).alias("_place", "value"))
        .groupBy("_place", "value")
        .count()
    )
    return counts.select(
        F.get(F.lit(list(measures)), F.col("_place")).alias("measure"),
        "value",
        F.col("count").alias("n_rows"),
    )


def top_values(df: DataFrame, measures: Sequence[str], places: int = 10) -> DataFrame:
    """Return each measure's most 'frequent', 'smallest' and 'largest' finite values. Ties go to smaller values."""
    sort_keys = {
        "frequent": -F.col("n_rows").cast("double"),
        "smallest": F.col("value"),
        "largest": -F.col("value"),
    }
    rankings = stack_variants(
        "list_name", {name: {"_sort_key": key} for name, key in sort_keys.items()}
    )
    # Spark applies the row-number filter within each task before the window shuffle.
    rank = F.row_number().over(
        Window.partitionBy("measure", "list_name").orderBy("_sort_key", "value")
    )
    return (
        count_values(df, measures)
        .filter(F.isnotnull("value"))
        .select("*", rankings)
        .select("measure", "list_name", rank.alias("place"), "value", "n_rows")
        .filter(F.col("place") <= places)
    )


def _quantile_from_counts(fraction: float) -> Column:
    """Interpolate the quantile at rank fraction * (n - 1) from value counts and their running total `_through`."""

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, F.col("value")))

    rank = (F.col("n") - 1) * fraction
    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return lower + (upper - lower) * F.first(rank - F.floor(rank))


def exact_profile(
    df: DataFrame, measures: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per measure with the counts, moments and linearly interpolated quantiles of its finite values.

    `skewness` and `kurtosis` (excess) are bias-corrected, and null for a constant column.
    """
    value = F.col("value")
    weight = F.col("n_rows")
    n = F.col("n")
    # Add a zero count per measure so that it gets a row even if the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(measures))).alias("measure"), F.lit(0).alias("n_rows")
    )
    counts = materialize(
        count_values(df, measures).unionByName(zero_counts, allowMissingColumns=True)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    totals = counts.groupBy("measure").agg(
        count_rows_where(value.isNotNull()).alias("n"),
        count_rows_where(value.isNull()).alias("n_unusable"),
        F.count(value).alias("n_distinct"),
        count_rows_where(value == 0).alias("n_zero"),
        F.try_divide(F.sum(value * weight), count_rows_where(value.isNotNull())).alias(
            "mean"
        ),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    blocks = split_into_blocks(
        counts.filter(value.isNotNull()), ["measure"], ["value"], block_rows
    )
    # `totals` has one row per measure, so it is safe to broadcast.
    distribution_stats = (
        with_running_totals(blocks, {"_through": "n_rows"})
        .join(F.broadcast(totals), "measure")
        .groupBy("measure")
        .agg(
            *[
                F.sum(weight * (value - F.col("mean")) ** power).alias(f"_sum{power}")
                for power in (2, 3, 4)
            ],
            *[
                _quantile_from_counts(fraction).alias(name)
                for name, fraction in QUANTILES.items()
            ],
        )
    )

    is_non_constant = F.col("n_distinct") > 1
    size = n.cast("double")
    variance = F.try_divide(
        F.when(is_non_constant, F.col("_sum2")).when(n > 0, 0.0), size - 1
    )
    skewness = F.try_divide(
        size * F.col("_sum3"), (size - 1) * (size - 2) * variance**1.5
    )
    fourth_moment_term = F.try_divide(
        size * (size + 1) * F.col("_sum4"), (size - 1) * variance**2
    )
    kurtosis = F.try_divide(
        fourth_moment_term - 3 * (size - 1) ** 2, (size - 2) * (size - 3)
    )
    moments = {"std": F.sqrt(variance), "skewness": skewness, "kurtosis": kurtosis}
    profile = totals.join(
        F.broadcast(distribution_stats), "measure", "left"
    ).withColumns(moments)
    stat_cols = [
        "mean",
        "std",
        "min_value",
        *QUANTILES,
        "max_value",
        "skewness",
        "kurtosis",
    ]
    return profile.select(
        "measure", "n", "n_unusable", "n_distinct", "n_zero", *stat_cols
    )


def duplicate_row_count(df: DataFrame, identity: Sequence[str] | None = None) -> Column:
    """Return the total row count minus the distinct row count, as a scalar subquery.

    Pass columns that determine the whole row as `identity` to avoid shuffling the other columns.
    """
    duplicate_counts = df.groupBy(*(identity or df.columns)).agg(
        (F.count("*") - 1).alias("_copies")
    )
    return duplicate_counts.agg(F.coalesce(F.sum("_copies"), F.lit(0))).scalar()


def check_series(readings: DataFrame, panel: Panel, value_col: str) -> DataFrame:
    """Report each raw series' date range, undated rows, and periods that are missing, duplicated or lack a finite value."""
    periods = readings.groupBy(*panel.index).agg(
        F.count("*").alias("_rows"),
        F.min(finite(value_col)).alias("_lowest"),
        F.bool_or(F.col(value_col) == 0).alias("_has_zero"),
    )
    is_dated = F.isnotnull(panel.time)

    def count_dated_periods(condition: Column) -> Column:
        return F.count_if(is_dated & condition)

    period_idx = panel.grain.number_of(panel.time).cast("long")
    n_expected_periods = F.coalesce(F.max(period_idx) - F.min(period_idx) + 1, F.lit(0))
    return periods.groupBy(*panel.keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum(F.when(is_dated, 0).otherwise(F.col("_rows"))).alias("n_undated"),
        F.min(panel.time).alias("first_date"),
        F.max(panel.time).alias("last_date"),
        F.count(panel.time).alias("n_periods"),
        (n_expected_periods - F.count(panel.time)).alias("n_absent"),
        count_dated_periods(F.col("_rows") > 1).alias("n_repeated"),
        count_dated_periods(F.isnull("_lowest")).alias("n_valueless"),
        (count_dated_periods(F.col("_has_zero")) > 0).alias("has_zero"),
        (count_dated_periods(F.col("_lowest") < 0) > 0).alias("has_negative"),
    )
