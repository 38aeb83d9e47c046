"""Distributed least squares by tall-and-skinny QR (Demmel et al., 2012), for more rows than fit in one task.

The R factor of a set of rows has the same cross products as those rows, so it can replace them in any
regression, and the factors of several blocks can be stacked and factored again. Unlike the normal equations, this
does not square the condition number, so singular and perfect fits can still be distinguished.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.operators.long_series import PART_COLUMN
from chronopanel.operators.per_series import (
    Columns,
    Record,
    map_record_groups,
    map_records,
)

FACTOR_COLUMN = "_factor"

# Maximum number of factors a task merges at once.
FAN_IN = 16


def triangular_factor(rows: np.ndarray) -> np.ndarray:
    """Return the flattened R factor of the QR decomposition of `rows`, zero-padded to a square if needed."""
    r_factor = np.linalg.qr(rows, mode="r")
    return np.pad(r_factor, ((0, rows.shape[1] - len(r_factor)), (0, 0))).ravel()


def unflatten_factor(factor: np.ndarray) -> np.ndarray:
    """Reshape a flattened factor into a square matrix."""
    return factor.reshape(math.isqrt(len(factor)), -1)


def _merged(factors: Iterable[np.ndarray]) -> np.ndarray:
    return triangular_factor(
        np.vstack([unflatten_factor(factor) for factor in factors])
    )


def map_merged_factors(
    parts: DataFrame,
    keys: Sequence[str],
    max_parts: int,
    compute: Callable[[Record], Columns],
    schema: str,
) -> DataFrame:
    """Merge `FACTOR_COLUMN` across each key's parts and apply `compute`, taking other columns from the first part.

    `PART_COLUMN` numbers a key's parts from 0 to at most `max_parts` - 1. The tree reduction has a fixed order, so the
    result does not depend on the cluster. The final merge is fused with `compute`, because each step in a task needs
    its own Python worker.
    """

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(PART_COLUMN)
        factor = _merged(group[FACTOR_COLUMN].to_numpy())
        return group.slice(0, 1).set_column(
            group.column_names.index(FACTOR_COLUMN), FACTOR_COLUMN, pa.array([factor])
        )

    def merge_and_compute(records: list[Record]) -> Columns:
        records = sorted(records, key=lambda record: record[PART_COLUMN])
        return compute(
            {
                **records[0],
                FACTOR_COLUMN: _merged(record[FACTOR_COLUMN] for record in records),
            }
        )

    if max_parts == 1:
        return map_records(parts, keys, compute, schema)
    parts_per_group = 1
    while parts_per_group * FAN_IN < max_parts:
        parts_per_group *= FAN_IN
        grouped_parts = parts.withColumn(
            "_group", F.floor(F.col(PART_COLUMN) / parts_per_group)
        )
        parts = grouped_parts.groupBy(*keys, "_group").applyInArrow(
            merge_group, grouped_parts.schema
        )
    return map_record_groups(parts.drop("_group"), keys, merge_and_compute, schema)
