"""Random forest feature importance for a numeric target.

All trees are grown together, one level per pass over the data (Panda et al., 2009). Each task aggregates its partition
into a histogram per tree, node and feature; Spark groups the histograms by tree, and the best split is chosen for each
node. Bootstrap weights are regenerated from the same seed in every pass, so no state is stored per row and tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.aggregates import is_constant
from chronopanel.session import parallelism, create_small_dataframe
from chronopanel.sources.storage import materialize

_MAX_BINS = 64

# Approximate sample size for computing bin edges. The histograms are still built from all rows.
_BINNING_SAMPLE_ROWS = 100_000


class _BinningSpec(NamedTuple):
    """Bin edges for each feature, and the offset (`origin`) and scale (`unit`) used to normalise the target."""

    edges: list[np.ndarray]
    origin: float
    unit: float


class _LevelSplits(NamedTuple):
    """The split feature and the last bin assigned to the left child, for each tree and node of one level."""

    feature: np.ndarray
    last_bin: np.ndarray


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges. Counts are capped so a very frequent value uses only one bin."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= _MAX_BINS:
        return midpoints
    for _ in range(_MAX_BINS):
        counts = np.minimum(counts, counts.sum() / _MAX_BINS)
    edge_indices = np.searchsorted(
        counts.cumsum(), counts.sum() * np.arange(1, _MAX_BINS) / _MAX_BINS
    )
    return np.unique(midpoints.take(edge_indices, mode="clip"))


def _columns(table: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [np.asarray(column, dtype=float) for column in table.columns]


def _assign_nodes(
    bins: np.ndarray, levels: Sequence[_LevelSplits], tree: int
) -> np.ndarray:
    """Return the node index of each row. Comparing bytes node by node is faster than looking up each row's split."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(levels)))
    for level in levels:
        goes_right = np.zeros(len(nodes), bool)
        for node, (feature, last_bin) in enumerate(
            zip(level.feature[tree], level.last_bin[tree].tolist())
        ):
            goes_right |= (nodes == node) & (bins[feature] > last_bin)
        nodes += nodes + goes_right
    return nodes.astype(np.intp)


def _build_histograms(
    grid: _BinningSpec,
    levels: Sequence[_LevelSplits],
    trees: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the bootstrap weights and weighted targets of one partition by tree, feature, node and bin.

    The two are packed into the real and imaginary parts of a complex number, so one pass accumulates both.
    """
    partition_id = TaskContext.get().partitionId()
    n_cells = _MAX_BINS << len(levels)
    rng = np.random.default_rng([seed, 0, partition_id])
    sums = np.zeros((trees, len(grid.edges), n_cells), complex)
    for batch in filter(len, batches):
        (target, *values), size = _columns(batch), len(batch)
        row_stats = 1 + 1j * ((target - grid.origin) / grid.unit)
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(grid.edges, values)
            ]
        )
        bins_uint8 = bins.astype(np.uint8)
        for tree in range(trees):
            # Poisson bootstrap: a Poisson-distributed number of draws gives each row an independent Poisson(1) weight.
            weighted_stats = (
                np.bincount(rng.integers(size, size=rng.poisson(size)), minlength=size)
                * row_stats
            )
            node_offsets = _assign_nodes(bins_uint8, levels, tree) * _MAX_BINS
            for histogram, feature_bins in zip(sums[tree], bins):
                np.add.at(histogram, node_offsets + feature_bins, weighted_stats)
    yield pa.record_batch(
        {
            "tree": np.arange(trees),
            "part": [partition_id] * trees,
            "sums": [tree_sums.tobytes() for tree_sums in sums],
        }
    )


def _find_best_splits(
    histograms: pa.Table, depth: int, features_per_split: int, seed: int
) -> pa.Table:
    """Return the best split and its `gain` for each node of one tree. A node with no split sends all rows left."""
    tree = histograms["tree"][0].as_py()
    n_nodes = 2**depth
    # Sum in partition order so that floating-point rounding breaks ties between splits the same way on every run.
    sums = sum(
        np.frombuffer(partition_sums.as_py())
        for partition_sums in histograms.sort_by("part")["sums"]
    )
    sums = sums.reshape(-1, n_nodes, _MAX_BINS, 2).transpose(3, 1, 0, 2)
    (n_left, left), (n_right, right) = (
        sums.cumsum(axis=-1)[..., :-1],
        sums[..., :0:-1].cumsum(axis=-1)[..., ::-1],
    )
    left = left / np.maximum(n_left, 1)
    right = right / np.maximum(n_right, 1)
    gains = (left - right) ** 2 * n_left * n_right / np.maximum(n_left + n_right, 1)
    gains[np.isclose(left, right, rtol=1e-12, atol=0)] = 0
    random_ranks = (
        np.random.default_rng([seed, 1, tree, depth])
        .random(gains.shape[:2])
        .argsort(axis=1)
    )
    gains[random_ranks >= features_per_split] = 0

    gains = gains.reshape(n_nodes, -1)
    (feature, last_bin), gain = np.divmod(
        gains.argmax(axis=1), _MAX_BINS - 1
    ), gains.max(axis=1)
    splits = {
        "feature": feature,
        "last_bin": np.where(gain > 0, last_bin, _MAX_BINS),
        "gain": gain,
    }
    return pa.table({"node": tree * n_nodes + np.arange(n_nodes), **splits})


def _train_forest(
    df: DataFrame,
    n_rows: int,
    trees: int,
    max_depth: int,
    features_per_split: int,
    seed: int,
) -> np.ndarray:
    """Train on `df`, whose first column is the target, and return the squared error reduction per tree and feature."""
    target, *values = _columns(
        df.sample(fraction=min(1.0, _BINNING_SAMPLE_ROWS / n_rows), seed=seed).toArrow()
    )
    grid, seed = (
        _BinningSpec(
            list(map(_compute_bin_edges, values)),
            np.median(target),
            np.ptp(target) or 1.0,
        ),
        seed % 2**64,
    )
    levels, gains = [], np.zeros((trees, len(values)))
    for depth in range(max_depth):
        histogram_fn = partial(_build_histograms, grid, tuple(levels), trees, seed)
        by_tree = df.mapInArrow(
            histogram_fn, "tree bigint, part bigint, sums binary"
        ).groupBy("tree")
        splits = by_tree.applyInArrow(
            lambda histograms: _find_best_splits(
                histograms, depth, features_per_split, seed
            ),
            "node bigint, feature bigint, last_bin bigint, gain double",
        )
        _, feature, last_bin, gain = (
            column.to_numpy().reshape(trees, -1)
            for column in splits.toArrow().sort_by("node")
        )
        levels.append(_LevelSplits(feature, last_bin))
        np.add.at(gains, (np.arange(trees)[:, None], feature), gain)
    return gains


def feature_importance(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    *,
    trees: int = 100,
    max_depth: int = 5,
    features_per_split: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each feature's `importance` (its share of the forest's squared error reduction) and rank (`place`).

    The forest is trained on all rows without nulls. Importances sum to 1, or are all 0 if no split is possible.
    """
    columns = [target, *features]
    # Bootstrap weights are assigned by position, so reproducible results require a deterministic row order.
    non_null_df = df.select(columns).dropna().repartition(parallelism(df.sparkSession))
    train_df = materialize(non_null_df.sortWithinPartitions(columns))
    n_rows, target_is_constant, *features_are_constant = train_df.agg(
        F.count("*"), *map(is_constant, columns)
    ).first()

    importances = [0.0] * len(features)
    if n_rows and not target_is_constant and not all(features_are_constant):
        gains = _train_forest(
            train_df,
            n_rows,
            trees,
            max_depth,
            features_per_split or len(features),
            seed,
        )
        if len(gains := gains[gains.any(axis=1)]):
            importances = (
                (gains / gains.sum(axis=1, keepdims=True))
                .mean(axis=0)
                .round(12)
                .tolist()
            )

    ranked = sorted(zip(features, importances), key=lambda entry: (-entry[1], entry[0]))
    report = [
        (feature, n_rows, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        df.sparkSession,
        report,
        "feature string, n_rows bigint, importance double, place int",
    )
