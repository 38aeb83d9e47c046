"""Handling of missing periods and values: gap filling, future periods and linear interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chronopanel.operators.blocks import BLOCK_COLUMN, Blocks
from chronopanel.panel import Panel


def _explode_gaps(df: DataFrame, panel: Panel, through: str | None = None) -> DataFrame:
    """Repeat each row as `_step` 0, 1, ... for the `_gap` periods until the next row of its series."""
    period_index = panel.grain.number_of(panel.time)
    end_index = panel.grain.number_of(through) if through else period_index
    gap = (
        F.coalesce(F.lead(period_index).over(panel.forward), end_index + 1)
        - period_index
    )
    return df.withColumn("_gap", gap).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1))
    )


def count_periods(df: DataFrame, panel: Panel) -> int:
    """Return the total row count of all series after gap filling. `df` may have several rows per period."""
    length = panel.grain.between(F.min(panel.time), F.max(panel.time)) + 1
    return (
        df.groupBy(*panel.keys)
        .agg(length.alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )


def densify(df: DataFrame, panel: Panel) -> DataFrame:
    """Add a row of nulls, flagged by `is_added`, for each missing period within a series."""
    is_original = F.col("_step") == 0
    masked_columns = {
        name: F.when(is_original, F.col(name))
        for name in df.columns
        if name not in panel.index
    }
    time = panel.grain.shift(panel.time, F.col("_step"))
    dense_df = _explode_gaps(df, panel).withColumns(
        {**masked_columns, panel.time: time}
    )
    return dense_df.select(*df.columns, (~is_original).alias("is_added"))


def fill_gaps(
    df: DataFrame, panel: Panel, value: str, through: str | None = None
) -> DataFrame:
    """Return each series without gaps from its first to its last non-null value, flagging new values with `is_filled`.

    Missing periods are interpolated linearly. If the column `through` holds a date after the end of the
    series, the last value is forward-filled up to that date.
    """
    non_null_df = df.filter(F.isnotnull(value))
    current = F.col(value)
    delta_df = non_null_df.withColumn(
        "_rise", F.coalesce(F.lead(value).over(panel.forward) - current, F.lit(0.0))
    )
    step = F.col("_step")
    return _explode_gaps(delta_df, panel, through).select(
        *panel.keys,
        panel.grain.shift(panel.time, step).alias(panel.time),
        (current + F.col("_rise") * step / F.col("_gap")).alias(value),
        (step > 0).alias("is_filled"),
    )


def extend(df: DataFrame, panel: Panel, periods: int) -> DataFrame:
    """Return the existing time index with `step` 0, plus the next `periods` periods with `step` 1, 2, ..."""
    if periods < 0:
        raise ValueError("periods must not be negative")
    is_last = F.lead(panel.time).over(panel.forward).isNull()
    return (
        df.withColumn("_reach", F.when(is_last, periods).otherwise(0))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "_reach")))
        .select(
            *panel.keys,
            panel.grain.shift(panel.time, F.col("step")).alias(panel.time),
            "step",
        )
    )


def append_future_periods(df: DataFrame, panel: Panel, periods: int) -> DataFrame:
    """Build model input by appending `periods` future rows per series, with only the keys, time and `step` set."""
    return df.unionByName(
        extend(df, panel, periods).filter(F.col("step") > 0), allowMissingColumns=True
    )


def _anchor(position: Column, value: Column) -> Column:
    """Return an interpolation anchor, a (position, value) struct, or null if the value is null."""
    return F.when(
        value.isNotNull(), F.struct(position.alias("position"), value.alias("value"))
    )


def _previous(column: str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _next_non_null(column: str, window: WindowSpec) -> Column:
    # `first` over all following rows would take quadratic time, and `F.lead` cannot skip nulls.
    return F.expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def _interpolate_linear(position: Column, before: Column, after: Column) -> Column:
    """Interpolate linearly between two anchors, falling back to the earlier value if there is no later one."""
    start = before["position"]
    start_value = before["value"]
    interpolated = start_value + (after["value"] - start_value) * (position - start) / (
        after["position"] - start
    )
    return F.coalesce(interpolated, start_value)


def interpolate(
    df: DataFrame, panel: Panel, columns: Sequence[str], *, hold_start: bool = False
) -> DataFrame:
    """Fill nulls in `columns` by linear interpolation on row position.

    Trailing nulls are forward-filled. Leading nulls are kept, or back-filled if `hold_start` is set.
    """
    position = F.col("_position")
    anchors = {name: f"_anchor_{name}" for name in columns}
    neighbours, filled = {}, {}
    for name, anchor in anchors.items():
        neighbours[f"_before_{name}"] = _previous(anchor, panel.forward)
        neighbours[f"_after_{name}"] = _next_non_null(anchor, panel.forward)
        before = F.col(f"_before_{name}")
        after = F.col(f"_after_{name}")
        backfill = after["value"] if hold_start else F.lit(None)
        filled[name] = F.coalesce(
            name, _interpolate_linear(position, before, after), backfill
        )
    return (
        df.withColumn("_position", panel.position)
        .withColumns(
            {anchor: _anchor(position, F.col(name)) for name, anchor in anchors.items()}
        )
        .withColumns(neighbours)
        .withColumns(filled)
        .select(*df.columns)
    )


def interpolate_blocks(blocks: Blocks, value: str) -> DataFrame:
    """Fill nulls like `interpolate`, but block by block, so sequences can be of any length.

    Adds `how`: 'observed', 'interpolated', 'carried' after the last value, or 'missing' before the first.
    """
    position = F.col("_position")
    anchored = blocks.rows.withColumn(
        "_position", F.row_number().over(blocks.within).cast("long")
    ).withColumn("_anchor", _anchor(position, F.col(value)))

    def shift_anchor(anchor: Column, offset: Column) -> Column:
        return _anchor(anchor["position"] + offset, anchor["value"])

    # Find the nearest anchors outside each block, with positions relative to the start of that block.
    block_start = F.col("_start")
    cross_block_anchors = (
        blocks.summarise(
            anchored,
            F.count("*").alias("_size"),
            F.min("_anchor").alias("_first"),
            F.max("_anchor").alias("_last"),
        )
        .withColumn("_start", F.sum("_size").over(blocks.across) - F.col("_size"))
        .withColumns(
            {
                name: shift_anchor(F.col(name), block_start)
                for name in ("_first", "_last")
            }
        )
        .select(
            *blocks.index,
            shift_anchor(_previous("_last", blocks.across), -block_start).alias(
                "_earlier"
            ),
            shift_anchor(_next_non_null("_first", blocks.across), -block_start).alias(
                "_later"
            ),
        )
    )
    in_block_anchors = anchored.withColumns(
        {
            "_before": _previous("_anchor", blocks.within),
            "_after": _next_non_null("_anchor", blocks.within),
        }
    )
    before = F.coalesce("_before", "_earlier")
    after = F.coalesce("_after", "_later")
    fill_method = (
        F.when(F.isnotnull(value), "observed")
        .when(before.isNull(), "missing")
        .when(after.isNull(), "carried")
        .otherwise("interpolated")
    )
    return (
        blocks.attach(in_block_anchors, cross_block_anchors)
        .withColumns(
            {
                value: F.coalesce(value, _interpolate_linear(position, before, after)),
                "how": fill_method,
            }
        )
        .select(*blocks.rows.drop(BLOCK_COLUMN).columns, "how")
    )
