"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in about log n steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `input_edges` has two columns, the endpoints of an undirected edge.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges point from larger to smaller nodes, so local minima are omitted."""
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "other")
    joined_df = lookup_join(edges, {"other": min_neighbours}, spread_by="node")
    return joined_df.select("node", F.coalesce("smallest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges, {"node": _smallest_neighbours(edges)}, spread_by="other"
    )
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("smallest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
