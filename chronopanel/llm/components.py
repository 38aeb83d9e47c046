"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopanel.operators.skew import skew_join
from chronopanel.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `component_id`, the smallest id in its connected component.

    The first two columns of `edge_list` are the edge endpoints. The smallest id of each component gets no row. The
    number of iterations is logarithmic in the longest path, no step increases the edge count, and a node's neighbours
    are never collected in one place.
    """
    endpoints = edge_list.columns[:2]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    ).filter("high > low")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), ["high"], spread_by="low")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("lowest").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges, _min_neighbours(edges, "low"), ["low"], spread_by="high", how="left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
