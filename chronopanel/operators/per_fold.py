"""Apply NumPy functions to the walk-forward folds of batches of series.

The folds of a series overlap almost entirely, so each series is shuffled once and sliced into folds within a task.
Series are hash-partitioned into groups with a bounded row count, so the number of groups grows with the panel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import zip_longest
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from chronopanel.operators.per_series import Record, Series
from chronopanel.operators.splits import CUTOFF_COLUMN, WalkForward
from chronopanel.panel import DAY, Panel
from chronopanel.session import ROWS_PER_TASK, partition_count_for_rows


class Fold(NamedTuple):
    """The `rows` of a series through the end of one test window. The first `n_train` are on or before `cutoff`."""

    cutoff: np.datetime64
    n_train: int
    rows: Series


# Takes one fold per series, keyed by series index, and a state dict that persists across folds. Returns (index, row) pairs.
FoldFunction = Callable[[Mapping[int, Fold], dict], Iterable[tuple[int, Record]]]


def can_slice_folds(df: DataFrame, panel: Panel, schedule: WalkForward) -> bool:
    """Return whether `map_folds` supports this input, which requires a daily schedule and a date-typed time column."""
    return schedule.grain == DAY and dict(df.dtypes)[panel.time] == "date"


def map_folds(
    df: DataFrame,
    panel: Panel,
    target: str,
    columns: Sequence[str],
    schedule: WalkForward,
    compute: FoldFunction,
    schema: str,
    max_batch_size: int = 256,
) -> DataFrame:
    """Apply `compute` to each fold that has test rows, returning the keys, `cutoff_date` and the columns of `schema`.

    `compute` receives the first fold of up to `max_batch_size` series, then their second fold, and so on. Each fold
    contains the time column, `columns` and `target`, which is masked with NaN on test rows. NaN and omitted result
    values become null.
    """
    if not can_slice_folds(df, panel, schedule):
        raise ValueError("folds can be sliced from daily series only")
    keys = panel.keys
    time_col = panel.time
    horizon = schedule.horizon
    result_schema = StructType.fromDDL(f"{CUTOFF_COLUMN} date, {schema}")
    arrow_schema = to_arrow_schema(result_schema)

    def iter_folds(group: pa.Table, series_idx: int) -> Iterator[tuple[int, Fold]]:
        rows = pa.Table.from_struct_array(group["_rows"][series_idx].values).sort_by(
            time_col
        )
        series = {name: rows[name].to_numpy() for name in rows.column_names}
        for cutoff in np.unique(group["_cutoffs"][series_idx].values.to_numpy(False)):
            n_train, end = np.searchsorted(
                series[time_col], [cutoff, cutoff + horizon], side="right"
            )
            masked_target = np.concatenate(
                [series[target][:n_train], np.full(end - n_train, np.nan)]
            )
            yield series_idx, Fold(
                cutoff,
                n_train,
                {name: series[name][:end] for name in series} | {target: masked_target},
            )

    def process_group(group: pa.Table) -> pa.Table:
        series_indices = []
        tables = [arrow_schema.empty_table()]
        for batch in _batch_by_length(group["_length"].to_numpy(), max_batch_size):
            state = {}
            for indexed_folds in zip_longest(
                *(iter_folds(group, idx) for idx in batch)
            ):
                folds = dict(filter(None, indexed_folds))
                with np.errstate(all="ignore"):
                    results = list(compute(folds, state))
                series_indices += [idx for idx, _ in results]
                tables.append(
                    _to_arrow_table(
                        [
                            {**row, CUTOFF_COLUMN: folds[idx].cutoff}
                            for idx, row in results
                        ],
                        arrow_schema,
                    )
                )
        key_table = group.select(list(keys)).take(np.array(series_indices, int))
        result_table = pa.concat_tables(tables)
        return pa.table(
            [*key_table.columns, *result_table.columns], [*keys, *arrow_schema.names]
        ).combine_chunks()

    input_cols = list(dict.fromkeys([time_col, target, *columns]))
    numeric_cols = {
        name for name in input_cols if isinstance(df.schema[name].dataType, NumericType)
    }
    row_struct = F.struct(
        *[
            F.col(name).cast("double").alias(name) if name in numeric_cols else name
            for name in input_cols
        ]
    )
    n_groups = partition_count_for_rows(df.sparkSession, df.count())
    bucketed_df = df.where(F.isnotnull(time_col)).withColumn(
        "_group", F.pmod(F.hash(F.lit(0), *keys), F.lit(n_groups))
    )
    packed_df = (
        bucketed_df.repartitionById(n_groups, "_group")
        .groupBy("_group", *keys)
        .agg(
            F.collect_list(row_struct).alias("_rows"),
            F.count("*").alias("_length"),
            F.flatten(F.collect_set(schedule.cutoffs_testing(time_col))).alias(
                "_cutoffs"
            ),
        )
    )
    output_schema = StructType([*(df.schema[name] for name in keys), *result_schema])
    return (
        packed_df.where(F.size("_cutoffs") > 0)
        .groupBy("_group")
        .applyInArrow(process_group, output_schema)
    )


def _batch_by_length(lengths: np.ndarray, max_batch_size: int) -> Iterator[list[int]]:
    """Yield batches of series indices, sized to stay small even when padded to the longest series in the batch."""
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        batch, remaining = np.split(
            remaining,
            [max(1, min(max_batch_size, ROWS_PER_TASK // lengths[remaining[0]]))],
        )
        yield batch.tolist()


def _to_arrow_table(rows: Sequence[Record], schema: pa.Schema) -> pa.Table:
    def to_python(value: Any) -> Any:
        return value.tolist() if isinstance(value, (np.ndarray, np.generic)) else value

    columns = [
        pa.array(
            [to_python(row.get(field.name)) for row in rows],
            field.type,
            from_pandas=True,
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema)
