"""Fit the `chronopanel.models.additive` model to any number of raw readings at arbitrary timestamps.

All features depend only on time, so readings are first aggregated per timestamp into a count, mean and variance with
no loss of information. The timestamps are split into blocks, each block is reduced to the triangular factor of its
weighted rows, and the posterior mode is computed from each series' merged factor. No task holds more than one block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.functions.dates import to_epoch_days, from_epoch_days
from chronopanel.functions.values import is_finite
from chronopanel.models.additive import (
    MODEL_SCHEMA_TEMPLATE,
    AdditiveSpec,
    AdditiveModels,
    null_if_empty,
)
from chronopanel.models.additive_series import DesignSpec, find_posterior_mode
from chronopanel.operators.blocks import BLOCK_COLUMN, Blocks, split_into_blocks
from chronopanel.operators.factors import (
    FACTOR_COLUMN,
    map_merged_factors,
    unflatten_factor,
    triangular_factor,
)
from chronopanel.operators.long_series import PART_COLUMN
from chronopanel.operators.per_series import (
    Columns,
    Record,
    Series,
    map_series_with,
    to_single_row,
)
from chronopanel.panel import Panel
from chronopanel.sources.storage import materialize

BLOCK_TIMESTAMPS = 4096

# Series-level fields that must be identical across all blocks of a series.
_LAYOUT_FIELDS = {
    "n": "bigint",
    "scale": "double",
    "first_day": "double",
    "last_day": "double",
    "knots": "array<double>",
    "holiday_keys": "array<string>",
}


def pool_readings(readings_df: DataFrame, panel: Panel, target: str) -> DataFrame:
    """Aggregate readings with a finite `target` into one row of summary statistics per series and timestamp."""
    return (
        readings_df.filter(is_finite(target) & F.isnotnull(panel.time))
        .groupBy(panel.index)
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(target).alias("mean"),
            F.var_pop(target).alias("variance"),
            F.min(target).alias("lowest"),
            F.max(target).alias("highest"),
        )
    )


def fit_pooled(
    model: AdditiveSpec,
    pooled_df: DataFrame,
    panel: Panel,
    min_days: float = 0,
    block_rows: int = BLOCK_TIMESTAMPS,
) -> AdditiveModels:
    """Fit each series in the output of `pool_readings`, as if each reading were a separate row.

    The time column is a timestamp without a time zone. A series is skipped if it has fewer than `model.min_rows`
    readings, spans less than `min_days`, or is constant. Changepoints are evenly spaced over the readings, and
    multiplicative terms are not supported. The model table also includes the reading count `n`.
    """
    if (
        model.regressors
        or model.events
        or model.changepoint_flag
        or model.changepoint_dates
    ):
        raise ValueError(
            "a fit to raw readings takes no regressors, events or given changepoints"
        )
    inputs = {
        "_day": to_epoch_days(panel.time),
        "_holidays": null_if_empty(model.holidays),
    }
    columns = ["n_readings", "mean", "variance", "_holidays"]
    input_df = materialize(
        pooled_df.withColumns(inputs).select(
            *panel.keys, "_day", *columns, "lowest", "highest"
        )
    )
    blocks = split_into_blocks(input_df, panel.keys, ["_day"], block_rows)
    keys = list(panel.keys)
    block_panel = Panel(tuple(blocks.index), "_day")
    layouts_df = _compute_block_layouts(blocks)

    # Allow a tolerance because fractional days are only accurate to a microsecond.
    has_min_span = F.col("last_day") - F.col("first_day") > max(min_days - 1e-9, 0)
    layouts_df = materialize(
        layouts_df.filter(
            (F.col("n") >= model.min_rows) & has_min_span & F.col("varies")
        )
    )
    last_block, n_readings = layouts_df.agg(
        F.max(BLOCK_COLUMN), F.sum(F.when(F.col("before") == 0, F.col("n")))
    ).first()
    n_blocks = (last_block or 0) + 1
    map_blocks = partial(map_series_with, blocks.rows, n_rows=n_readings or 0)
    block_knots_df = map_blocks(
        block_panel,
        ["n_readings"],
        layouts_df,
        partial(_find_block_knots, model),
        "knot double",
    )
    knots_df = block_knots_df.groupBy(keys).agg(
        F.sort_array(F.collect_set("knot")).alias("knots")
    )
    layouts_df = layouts_df.join(knots_df, keys, "left").withColumn(
        "knots", F.coalesce("knots", F.array())
    )

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**_LAYOUT_FIELDS, FACTOR_COLUMN: "array<double>"}.items()
    )
    factors_df = map_blocks(
        block_panel, columns, layouts_df, partial(_factorise_block, model), schema
    )
    parts_df = factors_df.withColumn(PART_COLUMN, F.coalesce(BLOCK_COLUMN, F.lit(0)))
    solve = partial(_solve, model)
    models_df = map_merged_factors(
        parts_df,
        keys,
        n_blocks,
        solve,
        "n bigint, " + MODEL_SCHEMA_TEMPLATE.format(time="double"),
    )
    date_cols = {
        name: from_epoch_days(F.col(name)) for name in ("first_date", "last_date")
    }
    return AdditiveModels(model, panel, models_df.withColumns(date_cols))


def _compute_block_layouts(blocks: Blocks) -> DataFrame:
    """Compute each block's reading offset (`before`), series-level `varies` flag and `_LAYOUT_FIELDS` except knots."""
    series_window = Window.partitionBy(*blocks.keys)
    block_stats_df = blocks.rows.groupBy(blocks.index).agg(
        F.sum("n_readings").alias("size"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("_holidays")))).alias(
            "names"
        ),
    )
    series_min = F.min("lowest").over(series_window)
    series_max = F.max("highest").over(series_window)
    return block_stats_df.select(
        *blocks.index,
        (F.sum("size").over(blocks.across) - F.col("size")).alias("before"),
        (series_min < series_max).alias("varies"),
        F.sum("size").over(series_window).alias("n"),
        F.greatest(-series_min, series_max).alias("scale"),
        F.min("first_day").over(series_window).alias("first_day"),
        F.max("last_day").over(series_window).alias("last_day"),
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("names").over(series_window)))
        ).alias("holiday_keys"),
    )


def _find_block_knots(model: AdditiveSpec, block: Series, layout: Record) -> Columns:
    """Return the times of the candidate changepoints that fall in this block."""
    offsets = model.changepoint_rows(layout["n"]) - layout["before"]
    cum_counts = np.cumsum(block["n_readings"])
    return {
        "knot": block["_day"][
            np.searchsorted(
                cum_counts,
                offsets[(offsets >= 0) & (offsets < cum_counts[-1])],
                side="right",
            )
        ]
    }


def _build_design(model: AdditiveSpec, layout: Record) -> DesignSpec:
    return DesignSpec(
        layout["first_day"],
        layout["last_day"],
        layout["knots"],
        model.seasons,
        layout["holiday_keys"],
    )


def _factorise_block(model: AdditiveSpec, block: Series, layout: Record) -> Columns:
    """Factorise one count-weighted row per timestamp, plus a target-only row for the within-timestamp variance."""
    design = _build_design(model, layout)
    days = block["_day"]
    weights = block["n_readings"]
    columns = np.vstack(
        [design.trend(days), design.additive(days, block["_holidays"]), block["mean"]]
    )
    rows = np.pad((columns * np.sqrt(weights)).T, ((0, 1), (0, 0)))
    rows[-1, -1] = np.sqrt(weights @ block["variance"])
    rows[:, -1] /= layout["scale"]
    return to_single_row(
        {
            **{name: layout[name] for name in _LAYOUT_FIELDS},
            FACTOR_COLUMN: triangular_factor(rows),
        }
    )


def _solve(model: AdditiveSpec, merged: Record) -> Columns:
    trend, additive, (target,) = np.split(
        unflatten_factor(merged[FACTOR_COLUMN]).T, [2 + len(merged["knots"]), -1]
    )
    if not np.isfinite(target).all():
        return None
    try:
        coefs, sigma, converged = find_posterior_mode(
            target, trend, additive, additive[:0], model.change_scale, merged["n"]
        )
    except np.linalg.LinAlgError:
        return None
    row = {
        "n": merged["n"],
        "first_date": merged["first_day"],
        "last_date": merged["last_day"],
        "is_given": False,
    }
    row |= {
        "fit_status": "ok" if converged else "not_converged",
        "sigma": sigma * merged["scale"],
    }
    return to_single_row(
        row
        | _build_design(model, merged).described(
            *(group * merged["scale"] for group in coefs[:2])
        )
    )
