"""Distributed connected components for graphs too large for a single machine.

Each edge points from a ``node`` to a smaller ``parent``. Following Kiveris et al. (2014), two steps
alternate until every component is a star centred on its smallest node: each task runs union-find on
its local edges, then every edge is redirected to its parent's smallest parent (pointer jumping).
Neither step adds edges, and each iteration halves the length of a long chain.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigatlas.llm.batches import Batches, map_batches, rebatch_by_group
from gigatlas.operators.lookups import join_lookup
from gigatlas.sources.scratch import materialise

EDGE_SCHEMA = "node bigint, parent bigint"
LINKS_AT_ONCE = 500_000


class UnionFind:
    """Union-find over an array of node ids, addressed by row index."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._node_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def connect(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        root_pairs = self._roots[self._node_of_row[np.stack([rows, other_rows])]]
        while (root_pairs := root_pairs[:, root_pairs[0] != root_pairs[1]]).size:
            np.minimum.at(self._roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            root_pairs = self._roots[root_pairs]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def _merge_local_components(edges_df: DataFrame) -> DataFrame:
    def merge_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, ["node"], LINKS_AT_ONCE):
            union_find = UnionFind(np.concatenate([batch["node"], batch["parent"]]))
            union_find.connect(*np.arange(2 * batch.num_rows).reshape(2, -1))
            yield union_find.links()

    return map_batches(
        edges_df.repartition("node").sortWithinPartitions("node"),
        merge_edges,
        EDGE_SCHEMA,
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "inline(array((node AS id, 1 AS up), (parent AS id, 0 AS up)))"
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        F.expr("sum(up) > 0 AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``."""
    while True:
        edges_df = materialise(_merge_local_components(edges_df), "links")
        if _is_star_forest(edges_df):
            return edges_df
        grandparents_df = (
            edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges_df = join_lookup(
            edges_df, grandparents_df, ["parent"], "left", spread_by="node"
        ).selectExpr("node", "coalesce(grandparent, parent) AS parent")
