"""Connected components. Each task reduces its edges to a spanning forest, and joins compress paths across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.arrays import rebatch_by_group
from tunelake.workspace import Materializer

EDGE_SCHEMA = "node long, root long"
_EDGE_BATCH_SIZE = 1 << 20


class UnionFind:
    """Union-find over the ids in one task. Its size is independent of the number of edges."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._places = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of ids, given as indices into the array passed to the constructor."""
        left = self._places[left]
        right = self._places[right]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def roots(self) -> np.ndarray:
        """For each id passed to the constructor, return the smallest id in its component."""
        return self._ids[self._roots[self._places]]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each id to the smallest id in its component, omitting self-loops."""
        nodes = np.flatnonzero(self._roots != np.arange(len(self._ids)))
        return pa.record_batch(
            {"node": self._ids[nodes], "root": self._ids[self._roots[nodes]]}
        )


def find_component_roots(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, map each non-root node to its component's smallest id.

    Each pass merges the roots of each node, then points every node at its grandparent (pointer jumping), which
    halves all path lengths. Leaves are then pruned, so the next pass runs on a much smaller graph. The members
    of a large component share a key only in joins, where Spark can split skewed partitions.
    """
    sorted_edges = edges.repartition("node").sortWithinPartitions("node")
    forest = keep(
        sorted_edges.mapInArrow(_merge_roots, f"{EDGE_SCHEMA}, at_home boolean")
    )
    parents = forest.filter("at_home").selectExpr("node AS root", "root AS above")
    compressed = forest.join(parents, "root", "left").selectExpr(
        "node", "coalesce(above, root) AS root", "at_home"
    )
    inner_nodes = compressed.selectExpr(
        "explode(if(at_home, array(root), array(root, node))) AS node",
        "true AS is_inner",
    )
    flagged = keep(compressed.join(inner_nodes.distinct(), "node", "left"))

    inner, leaves = (
        flagged.filter(condition).select("node", "root")
        for condition in ("is_inner", "is_inner IS NULL")
    )
    if inner.isEmpty():
        return leaves
    inner = find_component_roots(inner, keep)
    leaves = leaves.join(inner.toDF("root", "above"), "root", "left").selectExpr(
        "node", "coalesce(above, root)"
    )
    return keep(inner.union(leaves))


def _merge_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge edges with union-find. An output edge is ``at_home`` if its batch holds all input edges of its node."""
    for edges in rebatch_by_group(batches, ["node"], _EDGE_BATCH_SIZE):
        forest = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        forest.link(*np.arange(2 * len(edges)).reshape(2, -1))
        merged = forest.links()
        yield merged.append_column("at_home", pc.is_in(merged["node"], edges["node"]))
