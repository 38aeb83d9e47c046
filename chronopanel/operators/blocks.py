"""Window operations on skewed keys whose sequences are too long for one task.

A window partitioned by a key sends all rows of that key to one task, which fails once a single site holds
a third of the raw readings. This module range-partitions a long sequence into blocks of roughly equal size, runs
windows within each block, and passes state across block boundaries in a few rows per block. Boundaries are sampled
from the rows, so blocks stay balanced however the rows cluster in time. Results never depend on the boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chronopanel.session import repartition_by_keys

BLOCK_COLUMN = "_block"
BLOCK_ROWS = 100_000

# Caps the size of everything this module collects or broadcasts. With more data, blocks grow instead.
MAX_BOUNDARIES = 200_000

# A sequence with fewer sampled boundaries than this is short enough to leave unsplit.
MIN_BOUNDARIES = 3


@dataclass(frozen=True)
class Blocks:
    """Rows tagged with their block number in `_block`, which is null for unsplit sequences."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    any_cut: bool = True

    @property
    def index(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK_COLUMN]

    @property
    def within(self) -> WindowSpec:
        """The ordered window over the rows of one block."""
        return Window.partitionBy(*self.index).orderBy(*self.order)

    @property
    def across(self) -> WindowSpec:
        """The ordered window over the per-block summaries of one sequence."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def summarise(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the split sequences to one row per block, fewer than 2 * MAX_BOUNDARIES rows in total."""
        return (
            rows.filter(F.isnotnull(BLOCK_COLUMN)).groupBy(*self.index).agg(*aggregates)
        )

    def attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        """Broadcast-join each row to its block's summary. Rows of unsplit sequences get nulls."""
        return rows.join(F.broadcast(summaries), self.index, "left")


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> Blocks:
    """Split each key's rows into blocks of `block_rows` rows on average. `order` must be unique within a key.

    Runs one small job to sample the boundaries, which are the rows with the lowest hashes. `df` is read
    several times, so materialize it first if it is expensive to compute.
    """
    sort_key = F.struct(*order)
    row_hash = F.xxhash64(*keys, *order)
    boundaries = (
        df.filter(row_hash <= -(2**63) + (2**64 - 1) // block_rows)
        .orderBy(row_hash)
        .limit(MAX_BOUNDARIES)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
        .filter(F.size("_cuts") >= MIN_BOUNDARIES)
        .toArrow()
    )
    if boundaries.num_rows == 0:
        # A literal null lets the optimizer prune all cross-block work from the plan.
        return Blocks(
            df.withColumn(BLOCK_COLUMN, F.lit(None).cast("int")),
            tuple(keys),
            tuple(order),
            any_cut=False,
        )

    rows = df.join(
        F.broadcast(df.sparkSession.createDataFrame(boundaries)), list(keys), "left"
    )
    rows = rows.withColumn(BLOCK_COLUMN, F.when(F.isnotnull("_cuts"), 0))
    # A row's block number is the count of boundaries at or before it, found by binary search, one bit per step.
    max_boundary_count = pc.max(pc.list_value_length(boundaries["_cuts"])).as_py()
    for bit in reversed(range(max_boundary_count.bit_length())):
        candidate = F.col(BLOCK_COLUMN) + 2**bit
        reaches_boundary = F.get("_cuts", candidate - 1) <= sort_key
        rows = rows.withColumn(
            BLOCK_COLUMN,
            F.when(reaches_boundary, candidate).otherwise(F.col(BLOCK_COLUMN)),
        )
    # The explode blocks predicate pushdown: a filter pushed through these steps would triple in size at each one.
    return Blocks(
        rows.drop("_cuts").withColumn(BLOCK_COLUMN, F.explode(F.array(BLOCK_COLUMN))),
        tuple(keys),
        tuple(order),
    )


def deduplicate_in_blocks(blocks: Blocks, n_rows: int) -> DataFrame:
    """Drop exact duplicates from up to `n_rows` rows, keeping `_block`. Later block windows need no shuffle or sort.

    Duplicates always fall in the same block and are adjacent once it is sorted. Partitions are sized for twice
    the row count, because a task buffers a block here and again in the downstream operation.
    """
    # Spark drops a constant `_block` from window specs, so partitioning by it would cause a second shuffle.
    rows = repartition_by_keys(
        blocks.rows, blocks.index if blocks.any_cut else blocks.keys, 2 * n_rows
    )
    other_columns = rows.drop(*blocks.index, *blocks.order).columns
    dedup_window = Window.partitionBy(*blocks.index).orderBy(
        *blocks.order, *other_columns
    )
    is_first = F.row_number().over(dedup_window) == F.rank().over(dedup_window)
    return rows.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def with_running_totals(blocks: Blocks, totals: Mapping[str, str]) -> DataFrame:
    """Add cumulative sums that include the current row. `totals` maps each output column to its source column."""
    preceding_blocks = blocks.across.rowsBetween(Window.unboundedPreceding, -1)
    block_sums = blocks.summarise(
        blocks.rows, *[F.sum(source).alias(name) for name, source in totals.items()]
    )
    block_offsets = block_sums.select(
        *blocks.index,
        *[F.sum(name).over(preceding_blocks).alias(name) for name in totals],
    )
    running_window = blocks.within.rowsBetween(Window.unboundedPreceding, 0)
    columns = {
        name: F.sum(source).over(running_window) + F.coalesce(name, F.lit(0))
        for name, source in totals.items()
    }
    return (
        blocks.attach(blocks.rows, block_offsets)
        .withColumns(columns)
        .drop(BLOCK_COLUMN)
    )


def with_trailing_columns(
    blocks: Blocks, lookback: int, columns: Mapping[str, Column]
) -> DataFrame:
    """Add `columns`, which are window expressions over `blocks.within` that look back at most `lookback` rows.

    Each block is padded with copies of the rows just before it. These may come from several blocks if those are tiny.
    """
    descending_window = Window.partitionBy(*blocks.index).orderBy(
        *map(F.desc, blocks.order)
    )
    tail_rows = (
        blocks.rows.filter(F.isnotnull(BLOCK_COLUMN))
        .withColumn("_from_end", F.row_number().over(descending_window))
        .filter(F.col("_from_end") <= lookback)
    )
    lookahead = (
        Window.partitionBy(*blocks.keys).orderBy(*blocks.order).rowsBetween(0, lookback)
    )
    overlap_rows = (
        tail_rows.withColumn(
            "_borrowers",
            F.array_remove(
                F.collect_set(BLOCK_COLUMN).over(lookahead), F.col(BLOCK_COLUMN)
            ),
        )
        .withColumn(BLOCK_COLUMN, F.explode("_borrowers"))
        .select(*blocks.rows.columns, F.lit(True).alias("_is_borrowed"))
    )
    return (
        blocks.rows.withColumn("_is_borrowed", F.lit(False))
        .unionByName(overlap_rows)
        .withColumns(dict(columns))
        .filter(~F.col("_is_borrowed"))
        .drop(BLOCK_COLUMN, "_is_borrowed")
    )
