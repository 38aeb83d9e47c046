"""Tiled processing of raw series of unbounded length, stored as arrays of values.

Rows are sorted and packed into segments once. A computation with a short lookback then runs on fixed-length tiles,
each prefixed with the values it needs from preceding tiles, and returns a mergeable partial result such as sums of
products or a triangular factor. A series that fits in one segment is used as a single tile and is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.operators.blocks import (
    BLOCK_COLUMN,
    BLOCK_ROWS,
    Blocks,
    split_into_blocks,
)
from chronopanel.operators.per_series import Columns, Record, map_records, to_single_row
from chronopanel.session import (
    repartition_by_keys,
    parallelism,
    partition_count_for_rows,
)
from chronopanel.sources.storage import materialize

# Sort key for the segments of a series, or the zero-based index of its tiles.
PART_COLUMN = "_part"

_MAX_BROADCAST_SEGMENTS = 500_000


class Tile(NamedTuple):
    """Consecutive values from a series of length `n`, of which the first `lead` overlap with earlier tiles.

    `means` are computed over the whole series and are valid only for columns without missing values.
    """

    values: Mapping[str, np.ndarray]
    means: Mapping[str, float]
    lead: int
    n: int

    def with_earlier(self, column: str, lookback: int = 0) -> np.ndarray:
        """Return the tile's own values, prefixed with up to `lookback` preceding values."""
        return self.values[column][max(self.lead - lookback, 0) :]


def _array_sum(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda acc, x: acc + x)


class LongSeries:
    """Series stored as ordered segments, each a row of `keys`, `PART_COLUMN` and equal-length arrays of doubles."""

    def __init__(
        self, segments: DataFrame, keys: Sequence[str], tile_rows: int
    ) -> None:
        self.keys = list(keys)
        self.tile_rows = tile_rows
        self._stretches = materialize(segments)
        columns = segments.drop(*keys, PART_COLUMN).columns
        series_window = Window.partitionBy(*keys)
        self._size = F.size(columns[0]).cast("bigint")
        totals = [_array_sum(name).alias(name) for name in columns]
        segment_stats = self._stretches.select(
            *keys, PART_COLUMN, self._size.alias("_size"), *totals
        )
        n = F.sum("_size").over(series_window)
        start = F.sum("_size").over(series_window.orderBy(PART_COLUMN)) - F.col("_size")
        means = F.struct(
            *[
                F.try_divide(F.sum(name).over(series_window), n).alias(name)
                for name in columns
            ]
        )
        offsets = segment_stats.withColumns({"_n": n, "_start": start, "_means": means})
        # Offsets are only needed for series that span multiple segments.
        self._places = materialize(offsets.filter("_n > _size").drop("_size", *columns))
        self._n_placed, self.longest_divided = self._places.agg(
            F.count("*"), F.coalesce(F.max("_n"), F.lit(0))
        ).first()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        columns: Sequence[str],
        tile_rows: int = BLOCK_ROWS,
    ) -> LongSeries:
        """Build one series of `columns` per key, sorted by `order_by`, which must be unique within a key.

        Input with a `_block` column keeps its partitioning. Other input is split into blocks and repartitioned here,
        which scans it three times. Python receives thousands of segments per batch regardless of their length, so
        batch memory is bounded by keeping partitions small.
        """
        if BLOCK_COLUMN in df.columns:
            blocks = Blocks(df, tuple(keys), tuple(order_by))
            partitioned_df = df
        else:
            blocks = split_into_blocks(df, keys, order_by, tile_rows)
            partitioned_df = repartition_by_keys(blocks.rows, blocks.index, df.count())
        segment_idx = F.floor((F.row_number().over(blocks.within) - 1) / tile_rows)
        segmented_df = partitioned_df.withColumn(
            PART_COLUMN, F.coalesce(BLOCK_COLUMN, F.lit(0)) * 2**32 + segment_idx
        )
        sorted_rows = F.sort_array(F.collect_list(F.struct(*order_by, *columns)))
        packed_df = segmented_df.groupBy(*blocks.index, PART_COLUMN).agg(
            sorted_rows.alias("_rows")
        )
        arrays = [
            F.col("_rows")[name].cast("array<double>").alias(name) for name in columns
        ]
        return cls(packed_df.select(*keys, PART_COLUMN, *arrays), keys, tile_rows)

    @property
    def most_tiles(self) -> int:
        """The number of tiles in the longest series."""
        return max(-(-self.longest_divided // self.tile_rows), 1)

    def lengths(self) -> DataFrame:
        """Return the row count `n` of each series."""
        return self._stretches.groupBy(self.keys).agg(F.sum(self._size).alias("n"))

    def map_tiles(
        self,
        columns: Sequence[str],
        lookback: int,
        compute: Callable[[Tile], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `compute` to each tile plus `lookback` preceding rows, adding the keys and `PART_COLUMN` to its output."""

        def process_tile(row: Record) -> Columns:
            return compute(
                Tile(
                    {name: row[name] for name in columns},
                    row["_means"],
                    row["_lead"],
                    row["_n"],
                )
            )

        return map_records(
            self._tiles(columns, lookback),
            [*self.keys, PART_COLUMN],
            process_tile,
            schema,
        )

    def derive(
        self,
        columns: Sequence[str],
        lookback: int,
        compute: Callable[[Tile], Mapping[str, np.ndarray]],
    ) -> LongSeries:
        """Transform `columns` tile by tile into a new series. Rows that `compute` drops leave no gaps."""
        schema = ", ".join(f"`{name}` array<double>" for name in columns)
        segments = self.map_tiles(
            columns, lookback, lambda tile: to_single_row(compute(tile)), schema
        )
        return LongSeries(segments, self.keys, self.tile_rows)

    def _tiles(self, columns: Sequence[str], lookback: int) -> DataFrame:
        segments = self._stretches.withColumn("_size", self._size).filter("_size > 0")
        if not self._n_placed:
            return self._as_tiles(segments, columns)
        offsets = (
            F.broadcast(self._places)
            if self._n_placed <= _MAX_BROADCAST_SEGMENTS
            else self._places
        )
        single_segment_df, multi_segment_df = (
            segments.join(offsets, [*self.keys, PART_COLUMN], how)
            for how in ("left_anti", "inner")
        )
        return self._as_tiles(single_segment_df, columns).unionByName(
            self._retiled(multi_segment_df, columns, lookback)
        )

    def _as_tiles(
        self, single_segment_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        means = F.struct(
            *[(_array_sum(name) / F.col("_size")).alias(name) for name in columns]
        )
        tiles = single_segment_df.select(
            *self.keys, F.col("_size").alias("_n"), means.alias("_means"), *columns
        )
        return tiles.withColumns(
            dict.fromkeys([PART_COLUMN, "_lead"], F.lit(0).cast("bigint"))
        )

    def _retiled(
        self, multi_segment_df: DataFrame, columns: Sequence[str], lookback: int
    ) -> DataFrame:
        """Assemble each tile from slices of the segments that overlap it or its lookback window."""
        start = F.col("_start")
        size = F.col("_size")
        tile_start = F.col(PART_COLUMN) * self.tile_rows
        last_dependent_row = F.least(start + size + lookback, "_n") - 1
        tile_indices = F.sequence(
            *[
                F.call_function("div", row, F.lit(self.tile_rows))
                for row in (start, last_dependent_row)
            ]
        )
        slice_start = F.greatest(tile_start - lookback - start, F.lit(0)).cast("int")
        slice_end = F.least(tile_start + self.tile_rows - start, size).cast("int")
        slices = [
            F.slice(name, slice_start + 1, slice_end - slice_start).alias(name)
            for name in columns
        ]
        means = F.struct(
            *[F.col("_means")[name].alias(name) for name in columns]
        ).alias("_means")
        spark = multi_segment_df.sparkSession
        n_partitions = max(
            parallelism(spark),
            min(
                partition_count_for_rows(spark, self._n_placed * self.tile_rows),
                self._n_placed,
            ),
        )
        return (
            multi_segment_df.withColumn(PART_COLUMN, F.explode(tile_indices))
            .select(
                *self.keys,
                PART_COLUMN,
                "_n",
                means,
                F.struct(start, *slices).alias("_piece"),
            )
            .repartition(n_partitions, *self.keys, PART_COLUMN)
            .groupBy(*self.keys, PART_COLUMN, "_n")
            .agg(
                F.first("_means").alias("_means"),
                F.sort_array(F.collect_list("_piece")).alias("_pieces"),
            )
            .withColumns({name: F.flatten(F.col("_pieces")[name]) for name in columns})
            .withColumn("_lead", F.least(tile_start, F.lit(lookback)))
            .drop("_pieces")
        )
