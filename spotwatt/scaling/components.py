"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = materialize(edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_apply_small_star(_apply_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    by_node = _symmetrise_edges(edges).groupBy("node")
    not_converged = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    return by_node.agg(not_converged.alias("unsettled")).where("unsettled").isEmpty()


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = edges.join(min_neighbours, F.col("root") == F.col("via"), "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_edges = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    other_edges = edges.join(min_edges, "node").where(
        F.col("root") != F.col("smallest")
    )
    return (
        min_edges.union(other_edges.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )
