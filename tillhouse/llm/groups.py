"""Group linked near duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import find_component_roots
from tillhouse.operators.lookup import lookup_join

MAX_BUFFERED_EDGES = 1 << 20


class SpanningForest:
    """Buffers a task's edges and compacts them to fewer edges than nodes while preserving connectivity."""

    def __init__(self):
        self._links = [np.empty((2, 0), np.int64)]
        self._added = 0

    def add(self, src_nodes: np.ndarray, dst_nodes: np.ndarray) -> None:
        self._links.append(np.stack([src_nodes, dst_nodes]))
        self._added += len(src_nodes)
        if self._added > MAX_BUFFERED_EDGES:
            self._links, self._added = [np.stack(self.links())], 0

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots, where a root is the minimum node in its component."""
        nodes, edges = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
            edges = parents[edges]
        is_non_root = nodes[parents] != nodes
        return nodes[is_non_root], nodes[parents[is_non_root]]


def with_group(members_df: DataFrame, id_col: str, edges_df: DataFrame) -> DataFrame:
    """Add `group`, the minimum node in the connected component of each member's `node`. Members may share a node."""
    joined_df = lookup_join(
        members_df, {"node": find_component_roots(edges_df)}, spread_by=id_col
    )
    return joined_df.withColumn("group", F.coalesce("root", "node")).drop("root")


def with_component_id(grouped_df: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id`, the minimum member id in each group. Members without a group use their own id."""
    stats_df = grouped_df.groupBy("group").agg(
        F.min(id_col).alias("smallest"), F.count("*").alias("members")
    )
    joined_df = lookup_join(
        grouped_df,
        {"group": stats_df.filter(F.col("members") > 1).drop("members")},
        spread_by=id_col,
    )
    return joined_df.withColumn("component_id", F.coalesce("smallest", id_col)).drop(
        "smallest"
    )
