"""Correlation between measures: over a whole table, per series, and at leads and lags."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import correlation
from chronopanel.functions.distributions import student_t_two_sided_p_value
from chronopanel.functions.values import finite
from chronopanel.operators.blocks import (
    BLOCK_ROWS,
    split_into_blocks,
    with_running_totals,
)
from chronopanel.operators.least_squares import varies
from chronopanel.operators.per_series import Series, map_series
from chronopanel.operators.skew import skew_join
from chronopanel.panel import Panel
from chronopanel.sources.storage import materialize

# Caps the broadcast ranks at 32 MB across all measures.
MAX_BROADCAST_RANKS = 4_000_000


def _cells(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null measure, with the measure's index in `_place` and its value in `_value`."""
    return rows.select(
        "*", F.posexplode(F.array(*measures)).alias("_place", "_value")
    ).filter(F.isnotnull("_value"))


def _average_ranks(
    df: DataFrame, measures: Sequence[str], block_rows: int
) -> DataFrame:
    """Compute the average ranks of each distinct `_value` per measure (`_place`).

    `_ranks[i]` is the rank among the rows where measure i is also non-null.
    """
    indices = range(len(measures))
    value_counts = (
        _cells(df, measures)
        .groupBy("_place", "_value")
        .agg(*[F.count(measures[i]).alias(f"_with{i}") for i in indices])
    )
    blocks = split_into_blocks(
        materialize(value_counts), ["_place"], ["_value"], block_rows
    )
    cumulative_counts = with_running_totals(
        blocks, {f"_through{i}": f"_with{i}" for i in indices}
    )
    ranks = [F.col(f"_through{i}") - (F.col(f"_with{i}") - 1) / 2 for i in indices]
    return cumulative_counts.select("_place", "_value", F.array(*ranks).alias("_ranks"))


def _join_ranks_broadcast(
    rows: DataFrame, measures: Sequence[str], ranks: DataFrame
) -> DataFrame:
    """Look up ranks with one broadcast join per measure, returning each row's `_values` and `_ranks`.

    `_ranks[a][b]` is the rank of measure a among the rows where measure b is also non-null.
    """
    rank_columns = [f"_ranks{i}" for i in range(len(measures))]
    for i, (measure, rank_column) in enumerate(zip(measures, rank_columns)):
        measure_ranks = (
            ranks.filter(F.col("_place") == i)
            .select("_value", "_ranks")
            .toDF(measure, rank_column)
        )
        rows = rows.join(F.broadcast(measure_ranks), measure, "left")
    return rows.select(
        F.array(*measures).alias("_values"), F.array(*rank_columns).alias("_ranks")
    )


def _join_ranks_shuffle(
    rows: DataFrame, measures: Sequence[str], ranks: DataFrame
) -> DataFrame:
    """Return the same result as `_join_ranks_broadcast` using a shuffle join, for any number of distinct values."""
    # Materialize the row IDs so they stay stable across task retries.
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    cells = _cells(rows, measures).select("_row", "_place", "_value")
    ranked = skew_join(cells, ranks, ["_place", "_value"], spread_by="_row")
    cells_by_measure = F.map_from_entries(
        F.collect_list(F.struct("_place", F.struct("_value", "_ranks")))
    )
    # A row's cells come from different tasks, so partial aggregation before the shuffle would gain nothing.
    regrouped = (
        ranked.repartition("_row").groupBy("_row").agg(cells_by_measure.alias("_cells"))
    )
    ordered_cells = [F.col("_cells")[i] for i in range(len(measures))]
    return regrouped.select(
        F.array(*[cell["_value"] for cell in ordered_cells]).alias("_values"),
        F.array(*[cell["_ranks"] for cell in ordered_cells]).alias("_ranks"),
    )


def correlate_pairs(
    df: DataFrame,
    measures: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    max_broadcast_ranks: int = MAX_BROADCAST_RANKS,
) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each pair of measures over the rows where both are finite.

    Ranks are computed from value counts over each pair's complete rows, so `df` is read twice. Instruments have a
    fixed resolution, so cardinality stays low regardless of row count: up to `max_broadcast_ranks` ranks are broadcast
    and no rows are shuffled. Above that limit, the unpivoted values are shuffled twice, with the same result: once to
    join their ranks, with hot keys salted, and once to regroup into rows. Rows are exploded into pairs only within
    the aggregation stage.
    """
    measures = sorted(measures)
    rows = df.select(
        *[finite(measure).cast("double").alias(measure) for measure in measures]
    )
    a_indices, b_indices = map(list, zip(*combinations(range(len(measures)), 2)))
    exploded_pairs = F.inline(
        F.arrays_zip(F.lit(a_indices).alias("a"), F.lit(b_indices).alias("b"))
    )
    value_a = F.get("_values", "a")
    value_b = F.get("_values", "b")
    rank_a = F.get(F.get("_ranks", "a"), "b")
    rank_b = F.get(F.get("_ranks", "b"), "a")
    ranks = materialize(_average_ranks(rows, measures, block_rows))
    join_ranks = (
        _join_ranks_broadcast
        if ranks.count() * len(measures) <= max_broadcast_ranks
        else _join_ranks_shuffle
    )
    correlations = (
        join_ranks(rows, measures, ranks)
        .select("*", exploded_pairs)
        .filter(value_a.isNotNull() & value_b.isNotNull())
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n"),
            correlation(value_a, value_b).alias("pearson"),
            correlation(rank_a, rank_b).alias("spearman"),
        )
    )
    pairs = df.sparkSession.range(1, numPartitions=1).select(exploded_pairs)
    return pairs.join(correlations, ["a", "b"], "left").select(
        F.get(F.lit(measures), "a").alias("measure_a"),
        F.get(F.lit(measures), "b").alias("measure_b"),
        F.coalesce("n", F.lit(0)).alias("n"),
        "pearson",
        "spearman",
    )


def correlation_significance(df: DataFrame, panel: Panel, a: str, b: str) -> DataFrame:
    """Compute the correlation `r` of two columns over each series' `n` complete rows, with a two-sided t-test.

    The results are null if there are fewer than three rows or either column is constant. A perfect correlation
    has a null t-ratio and a p-value of 0.
    """
    n, r = F.col("n"), F.col("r")
    is_perfect = F.abs(r) >= 1 - 1e-12
    return (
        df.groupBy(*panel.keys)
        .agg(F.regr_count(a, b).cast("int").alias("n"), correlation(a, b).alias("r"))
        .withColumn("r", F.when(n >= 3, r))
        .withColumn(
            "t_ratio", F.when(~is_perfect, r * F.sqrt(F.try_divide(n - 2, 1 - r * r)))
        )
        .withColumn(
            "p_value",
            F.when(is_perfect, 0.0).otherwise(
                student_t_two_sided_p_value(F.col("t_ratio"), n - 2)
            ),
        )
    )


def cross_correlation(
    df: DataFrame, panel: Panel, a: str, b: str, max_lag: int | None = None
) -> DataFrame:
    """Compute sum(a[t+k] * b[t]) / sqrt(sum(a^2) * sum(b^2)) per series and `lag_no` k.

    Rows missing either value are dropped and the rest treated as consecutive; values are not mean-centred.
    `max_lag` defaults to a tenth of the series length, but at least 20. A series no longer than `max_lag`
    produces no rows. `pearson` is the Pearson correlation at lag 0.
    """

    def compute(series: Series) -> dict[str, np.ndarray] | None:
        values_a, values_b = series[a], series[b]
        n = len(values_a)
        lag_limit = max(20, n // 10) if max_lag is None else max_lag
        if n <= lag_limit:
            return None
        lags = np.arange(-lag_limit, lag_limit + 1)
        products = np.correlate(np.pad(values_a, lag_limit), values_b)
        pearson = (
            np.corrcoef(values_a, values_b)[0, 1]
            if varies(values_a) and varies(values_b)
            else np.nan
        )
        return {
            "lag_no": lags,
            "n": np.full(len(lags), n),
            "correlation": products
            / (np.linalg.norm(values_a) * np.linalg.norm(values_b)),
            "pearson": np.full(len(lags), pearson),
        }

    schema = "lag_no int, n int, correlation double, pearson double"
    return map_series(df.dropna(subset=[a, b]), panel, [a, b], compute, schema)
