"""Reshape DataFrames from wide format (a column per measure) to long format (a row per measure)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.values import finite
from chronopanel.panel import Panel
from chronopanel.session import repartition_by_keys


def stack_variants(label: str, variants: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per variant: its name in `label`, then its columns.

    Unlike `DataFrame.unpivot`, a generator preserves the partitioning of its input, so downstream windows and
    aggregations need no additional shuffle.
    """
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *[value.alias(column) for column, value in columns.items()],
        )
        for name, columns in variants.items()
    ]
    return F.inline(F.array(*structs))


def to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    measures: Sequence[str],
    label: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and measure. Non-finite values become null."""
    return df.select(
        *id_columns,
        stack_variants(
            label, {measure: {value: finite(measure)} for measure in measures}
        ),
    )


def unpivot_to_series(
    df: DataFrame, panel: Panel, measures: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Unpivot each measure into its own series of `panel.by("measure")`, with values in the `value` column.

    Repartitioning before the unpivot shuffles each key and date once instead of once per measure. The partition
    count is derived from `n_rows`, an upper bound on the row count of `df`; if omitted, `df` is counted.
    """
    n_values = (df.count() if n_rows is None else n_rows) * len(measures)
    return to_long(repartition_by_keys(df, panel.keys, n_values), panel.index, measures)
