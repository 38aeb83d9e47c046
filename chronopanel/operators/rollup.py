"""Aggregate readings into time periods.

Rollups use map-side aggregation before the shuffle, so they are not affected by key skew. They run in three steps
(partial, merge, finalise), so that days can be merged into weeks, or an incremental load into a stored table,
without rescanning the raw readings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chronopanel.functions.values import finite

# Maps each column to its aggregation. Only finite values are used; if there are none, a sum is 0 and the rest are null.
AggregationSpec = Mapping[str, Literal["mean", "sum", "min", "max"]]

ROW_COUNT_COLUMN = "n_readings"

_REDUCERS = {"mean": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def means(columns: Iterable[str]) -> AggregationSpec:
    """Return an aggregation spec that averages each of `columns`."""
    return dict.fromkeys(columns, "mean")


def build_mean_spec(df: DataFrame, except_for: Sequence[str] = ()) -> AggregationSpec:
    """Return an aggregation spec that averages every numeric column of `df` not listed in `except_for`."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return means(name for name in numeric_columns if name not in except_for)


def _count_column_names(recipe: AggregationSpec) -> dict[str, str]:
    return {
        column: f"{column}_count"
        for column, agg_name in recipe.items()
        if agg_name == "mean"
    }


def partial_rollup(
    df: DataFrame, by: Sequence[str | Column], recipe: AggregationSpec
) -> DataFrame:
    """Compute one mergeable partial aggregate per group, storing each mean as a sum and a count."""
    if unknown := set(recipe.values()) - set(_REDUCERS):
        raise ValueError(
            f"unknown reductions {sorted(unknown)}; choose from {sorted(_REDUCERS)}"
        )
    finite_values = {column: finite(column) for column in recipe}
    return df.groupBy(*by).agg(
        *[
            _REDUCERS[agg_name](finite_values[column]).alias(column)
            for column, agg_name in recipe.items()
        ],
        *[
            F.count(finite_values[column]).alias(alias)
            for column, alias in _count_column_names(recipe).items()
        ],
        F.count("*").alias(ROW_COUNT_COLUMN),
    )


def merge_partials(
    partials: DataFrame, by: Sequence[str | Column], recipe: AggregationSpec
) -> DataFrame:
    """Combine partial rollups into one partial rollup per group."""
    count_columns = [*_count_column_names(recipe).values(), ROW_COUNT_COLUMN]
    return partials.groupBy(*by).agg(
        *[
            _REDUCERS[agg_name](column).alias(column)
            for column, agg_name in recipe.items()
        ],
        *[F.sum(count_column).alias(count_column) for count_column in count_columns],
    )


def finalise_rollup(partials: DataFrame, recipe: AggregationSpec) -> DataFrame:
    """Convert partial rollups to final aggregate values."""
    count_columns = _count_column_names(recipe)
    averages = {
        column: F.try_divide(column, count_column)
        for column, count_column in count_columns.items()
    }
    totals = {
        column: F.coalesce(column, F.lit(0))
        for column, agg_name in recipe.items()
        if agg_name == "sum"
    }
    return partials.withColumns({**averages, **totals}).drop(*count_columns.values())


def rollup(
    df: DataFrame, by: Sequence[str | Column], recipe: AggregationSpec
) -> DataFrame:
    """Return one row per group with the aggregates in `recipe`, followed by the input row count as `n_readings`."""
    return finalise_rollup(partial_rollup(df, by, recipe), recipe)
