"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with path length rather than linearly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tillroll.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest id reachable via ``edges`` (a, b)."""
    current_edges = materialize(
        edges.filter("a != b")
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return nodes.join(current_edges.hint("merge"), "node", "left").select(
        "node", coalesce("other", "node").alias("component")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum id among each node and its out-neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        F.min(least("node", "other")).alias("lowest")
    )
    return edges.join(materialize(min_neighbours).hint("merge"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _add_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return edges_to_larger.select("other", "lowest").toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return (
        _add_min_neighbour(edges)
        .select(source_node, "lowest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
        .filter("degree > 1 AND lowest < node")
        .isEmpty()
    )
