"""Apply NumPy functions to one series at a time, for linear algebra and Fourier transforms that SQL lacks.

Spark groups rows by series and passes them to Python as Arrow data. Each group is one series of a panel, so its
size is bounded by the number of calendar periods.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from chronopanel.panel import Panel
from chronopanel.session import parallelism, partition_count_for_rows

# The columns of one series in time order. Numbers are doubles with NaN for null, and dates are datetime64[D].
Series = Mapping[str, np.ndarray]

# One row of a table. Array columns are NumPy arrays, as in `Series`, and other values are native Python objects.
Record = Mapping[str, Any]

# Equal-length result columns, or None for no rows.
Columns = Mapping[str, Sequence] | None

# Number of input records whose results are combined into one output batch.
_RECORDS_PER_BATCH = 256


def repartition_by_series(
    df: DataFrame, panel: Panel, tasks_per_core: int = 2, n_rows: int = 0
) -> DataFrame:
    """Repartition by series key before expensive work, since adaptive execution would coalesce partitions by size.

    The partition count is increased if it would be too low to sort `n_rows` rows.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            parallelism(spark, tasks_per_core), partition_count_for_rows(spark, n_rows)
        ),
        *panel.keys,
    )


def _group_by_series(
    df: DataFrame, panel: Panel, columns: Sequence[str]
) -> GroupedData:
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    cast_df = df.withColumns({name: df[name].cast("double") for name in numeric_cols})
    return cast_df.select(*dict.fromkeys([*panel.index, *columns])).groupBy(*panel.keys)


def _to_series(rows: pa.Table, time_col: str, columns: Sequence[str]) -> Series:
    rows = rows.select(list(dict.fromkeys([time_col, *columns]))).sort_by(time_col)
    return {name: rows[name].to_numpy() for name in rows.column_names}


def _to_record(rows: pa.Table | pa.RecordBatch, row_idx: int) -> Record:
    def convert_scalar(scalar: pa.Scalar) -> Any:
        return (
            scalar.values.to_numpy(False)
            if isinstance(scalar, pa.ListScalar) and scalar.is_valid
            else scalar.as_py()
        )

    return {name: convert_scalar(rows[name][row_idx]) for name in rows.column_names}


class _OutputLayout:
    """The output layout of a UDF: the `keys` columns of its input, followed by the computed columns of `schema`."""

    def __init__(self, df: DataFrame, keys: Sequence[str], schema: str) -> None:
        result_schema = StructType.fromDDL(schema)
        self._keys = keys
        self._fields = to_arrow_schema(result_schema)
        self.schema = StructType([*(df.schema[name] for name in keys), *result_schema])

    def table(
        self, key: Sequence[pa.Scalar], compute: Callable[..., Columns], *inputs: Any
    ) -> pa.Table:
        with np.errstate(all="ignore"):
            result = compute(*inputs) or {}
        length = len(next(iter(result.values()), ()))
        output = {
            name: pa.repeat(value, length) for name, value in zip(self._keys, key)
        }
        for field in self._fields:
            values = result[field.name] if field.name in result else [None] * length
            output[field.name] = pa.array(values, field.type, from_pandas=True)
        return pa.table(output)


def map_series(
    df: DataFrame,
    panel: Panel,
    columns: Sequence[str],
    compute: Callable[[Series], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to the time column and `columns` of each series, adding the series keys to its output.

    `compute` returns equal-length columns matching `schema`, or None for no rows. NaN values and omitted
    columns become null.
    """
    layout = _OutputLayout(df, panel.keys, schema)
    time_col = panel.time

    def process_group(key: tuple, rows: pa.Table) -> pa.Table:
        return layout.table(key, compute, _to_series(rows, time_col, columns))

    return _group_by_series(df, panel, columns).applyInArrow(
        process_group, layout.schema
    )


def map_series_with(
    df: DataFrame,
    panel: Panel,
    columns: Sequence[str],
    table: DataFrame,
    compute: Callable[[Series, Record], Columns],
    schema: str,
    n_rows: int = 0,
) -> DataFrame:
    """Like `map_series`, but also pass each series' row in `table` to `compute`, skipping series without one.

    The inputs are cogrouped rather than joined, so that row is not duplicated for every period. `n_rows` is an upper
    bound on the row count of `df`, if known.
    """
    layout = _OutputLayout(df, panel.keys, schema)
    time_col = panel.time

    def compute_if_matched(rows: pa.Table, lookup_rows: pa.Table) -> Columns:
        return (
            compute(_to_series(rows, time_col, columns), _to_record(lookup_rows, 0))
            if rows.num_rows and lookup_rows.num_rows
            else None
        )

    def process_cogroup(key: tuple, rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return layout.table(key, compute_if_matched, rows, lookup_rows)

    # `toDF` assigns new attribute IDs, which avoids ambiguous column references when `table` is derived from `df`.
    grouped_lookup = repartition_by_series(
        table.toDF(*table.columns), panel, n_rows=n_rows
    ).groupBy(*panel.keys)
    return (
        _group_by_series(
            repartition_by_series(df, panel, n_rows=n_rows), panel, columns
        )
        .cogroup(grouped_lookup)
        .applyInArrow(process_cogroup, layout.schema)
    )


def map_records(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[Record], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_series`, for input where each row already holds a series or a segment of one. Does not shuffle."""
    layout = _OutputLayout(df, keys, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = _RECORDS_PER_BATCH
        for batch in (
            full_batch.slice(start, batch_size)
            for full_batch in batches
            for start in range(0, len(full_batch), batch_size)
        ):
            row_keys = zip(*(batch[name] for name in keys))
            tables = [
                layout.table(key, compute, _to_record(batch, idx))
                for idx, key in enumerate(row_keys)
            ]
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return df.mapInArrow(process_batches, layout.schema)


def map_record_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[list[Record]], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_records`, but pass all records of a key to `compute` in arbitrary order. Groups must be small."""
    layout = _OutputLayout(df, keys, schema)

    def process_group(key: tuple, rows: pa.Table) -> pa.Table:
        return layout.table(
            key, compute, [_to_record(rows, idx) for idx in range(rows.num_rows)]
        )

    return df.groupBy(*keys).applyInArrow(process_group, layout.schema)


def to_single_row(values: Mapping[str, Any]) -> Columns:
    """Convert `values` to single-row columns, or to no rows if it is empty. NumPy arrays become Arrow lists."""

    def to_column(value: Any) -> Sequence:
        if isinstance(value, np.ndarray):
            return pa.ListArray.from_arrays(
                [0, len(value)], pa.array(value, from_pandas=True)
            )
        return [value]

    return {name: to_column(value) for name, value in values.items()}


def summarise_series(
    df: DataFrame,
    panel: Panel,
    columns: Sequence[str],
    compute: Callable[[Series], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Like `map_series`, for a `compute` that returns one row of values per series, as accepted by `to_single_row`."""
    return map_series(
        df, panel, columns, lambda series: to_single_row(compute(series)), schema
    )
