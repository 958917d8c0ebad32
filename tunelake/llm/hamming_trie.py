"""Link 64-bit keys within a small Hamming distance using a binary trie self-join.

Pairs of trie nodes are traversed together and pruned when the Hamming distance between their prefixes exceeds the
error budget. Spark traverses the upper levels until the keys under a pair fit in one task, and that task traverses
the remaining levels.

The budget grows with depth. Split the bits into ``max_bits + 1`` blocks. By the cycle lemma, any two matching keys
have a starting block from which, in cyclic order, they differ in no bits of the first block, at most one bit of the
first two, and so on. There is therefore one trie per starting block, and near its root a node pairs only with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from tunelake.llm.arrays import run_starts, rebatch_by_group
from tunelake.llm.components import EDGE_SCHEMA, UnionFind
from tunelake.workspace import Materializer

BITS = 64
KEYS_PER_TASK = 1 << 18
_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 15
# Columns that identify a node pair: `low` and `high` are the nodes' bit prefixes.
_PAIR_COLUMNS = ("trie", "depth", "low", "high")


def hamming_links(
    keys: DataFrame,
    max_bits: int,
    keep: Materializer,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting ids whose distinct keys are within Hamming distance ``max_bits``.

    ``keys`` must have ``id`` and ``key`` columns. Each task returns a spanning forest, so the number of edges in a
    dense cluster is linear in its number of keys.
    """
    if not 0 <= max_bits < BITS or keys_per_task < 2:
        raise ValueError(
            f"max_bits must be from 0 to {BITS - 1}, and a task must take two keys."
        )
    block_starts = [BITS * i // (max_bits + 1) for i in range(max_bits + 1)]
    budgets = np.array(
        [
            [
                sum(0 < (start - shift) % BITS < depth for start in block_starts)
                for depth in range(BITS + 1)
            ]
            for shift in block_starts
        ]
    )
    rotations = [
        shiftleft("key", shift).bitwiseOR(shiftrightunsigned("key", -shift % BITS))
        for shift in block_starts
    ]
    rotated = keys.select("id", posexplode(array(*rotations)).alias("trie", "key"))

    depth = BITS // len(block_starts)
    assignments = _assign_node_pairs(rotated, depth, _path(depth))
    task_inputs = []
    while not (
        oversized_pairs := keep(
            _find_oversized_pairs(assignments, depth, keys_per_task)
        )
    ).isEmpty():
        task_inputs.append(
            assignments.join(oversized_pairs, list(_PAIR_COLUMNS), "left_anti")
        )
        next_depth = min(depth + _LEVELS_PER_JOIN, BITS)
        to_expand = assignments.join(
            oversized_pairs.filter("has_both_nodes"), list(_PAIR_COLUMNS), "left_semi"
        )
        assignments, depth = (
            keep(
                _expand_child_pairs(
                    to_expand, depth, next_depth, budgets[:, next_depth].tolist()
                )
            ),
            next_depth,
        )

    sorted_df = (
        reduce(DataFrame.unionByName, task_inputs, assignments)
        .repartition(*_PAIR_COLUMNS)
        .sortWithinPartitions(*_PAIR_COLUMNS)
    )
    return sorted_df.mapInArrow(
        partial(_link_subtrees, budgets=budgets, rows=keys_per_task), EDGE_SCHEMA
    )


def _path(depth: int) -> Column:
    return shiftrightunsigned("key", BITS - depth)


def _assign_node_pairs(keys: DataFrame, depth: int, partner: Column) -> DataFrame:
    """Assign each key to the pair formed by its own node and the ``partner`` node."""
    prefixes = (
        least(_path(depth), partner).alias("low"),
        greatest(_path(depth), partner).alias("high"),
    )
    return keys.select("trie", lit(depth).alias("depth"), *prefixes, "id", "key")


def _find_oversized_pairs(
    assignments: DataFrame, depth: int, keys_per_task: int
) -> DataFrame:
    has_both_nodes = (F.min(_path(depth)) == col("low")) & (
        F.max(_path(depth)) == col("high")
    )
    pairs = assignments.groupBy(*_PAIR_COLUMNS).agg(
        count("*").alias("keys"), has_both_nodes.alias("has_both_nodes")
    )
    return pairs.filter(col("keys") > keys_per_task)


def _expand_child_pairs(
    assignments: DataFrame, depth: int, next_depth: int, budgets: list[int]
) -> DataFrame:
    """Pair each key's node at ``next_depth`` with the descendants of its partner that are within the error budget."""
    first_child = shiftleft(
        col("low").bitwiseXOR(col("high")).bitwiseXOR(_path(depth)), next_depth - depth
    )
    children = array(
        *(first_child + branch for branch in range(1 << (next_depth - depth)))
    )
    distance = bit_count(col("partner").bitwiseXOR(_path(next_depth)))
    candidates = assignments.withColumn("partner", explode(children)).filter(
        distance <= lit(budgets)[col("trie")]
    )
    return _assign_node_pairs(candidates, next_depth, col("partner"))


def _link_subtrees(
    batches: Iterator[pa.RecordBatch], budgets: np.ndarray, rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _PAIR_COLUMNS, rows):
        trie, depth, low, high = (batch[name].to_numpy() for name in _PAIR_COLUMNS)
        starts = run_starts(trie, depth, low, high)
        stops = np.append(starts[1:], len(batch))
        keys = batch["key"].to_numpy().view(np.uint64)
        in_low_node = keys >> (BITS - depth).astype(np.uint64) == low.view(np.uint64)
        order = np.lexsort((keys, ~in_low_node, np.repeat(starts, stops - starts)))
        low_stops = starts + np.add.reduceat(in_low_node, starts)
        high_starts = np.where(low[starts] == high[starts], starts, low_stops)
        distances = np.bitwise_count((low ^ high)[starts].view(np.uint64))
        pairs = np.array(
            [
                starts,
                low_stops,
                high_starts,
                stops,
                trie[starts],
                depth[starts],
                distances,
            ]
        )

        forest = UnionFind(batch["id"].to_numpy()[order])
        for left, right in _find_close_keys(keys[order], pairs, budgets):
            forest.link(left, right)
        yield forest.links()


def _find_close_keys(
    keys: np.ndarray, pairs: np.ndarray, budgets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching keys under the given node pairs, using depth-first search to bound memory.

    A node is a range of the sorted ``keys``. Each column of ``pairs`` holds two ranges, followed by their trie,
    depth and prefix Hamming distance.
    """
    stack = [pairs]
    while stack:
        pairs, remaining = np.hsplit(stack.pop(), [_PAIRS_PER_BATCH])
        if remaining.size:
            stack.append(remaining)
        start, stop, other_start, other_stop, trie, depth, distances = pairs
        is_candidate = (
            (start < stop)
            & (other_start < other_stop)
            & (distances <= budgets[trie, depth])
        )
        is_leaf = is_candidate & (stop - start == 1) & (other_stop - other_start == 1)
        left, right = start[is_leaf], other_start[is_leaf]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= budgets[0, BITS]
        yield left[is_match], right[is_match]
        if (is_internal := is_candidate & ~is_leaf).any():
            stack.append(_descend_one_level(keys, *pairs[:, is_internal]))


def _descend_one_level(keys: np.ndarray, *pairs: np.ndarray) -> np.ndarray:
    start, stop, other_start, other_stop, trie, depth, distances = pairs
    bit_mask = np.uint64(1) << (BITS - 1 - depth).astype(np.uint64)
    bounds = (start, _find_split_points(keys, start, stop, bit_mask), stop)
    other_bounds = (
        other_start,
        _find_split_points(keys, other_start, other_stop, bit_mask),
        other_stop,
    )
    children = []
    for a, b in ((0, 0), (1, 1), (0, 1), (1, 0)):
        # When a node is paired with itself, skip (1, 0) because it duplicates (0, 1).
        is_valid = (
            (bounds[a] < bounds[a + 1])
            & (other_bounds[b] < other_bounds[b + 1])
            & ((a <= b) | (start != other_start))
        )
        child = (
            bounds[a],
            bounds[a + 1],
            other_bounds[b],
            other_bounds[b + 1],
            trie,
            depth + 1,
            distances + (a != b),
        )
        children.append(np.array([field[is_valid] for field in child]))
    return np.hstack(children)


def _find_split_points(
    keys: np.ndarray, start: np.ndarray, stop: np.ndarray, bit_mask: np.ndarray
) -> np.ndarray:
    """Find the start index of each node's right child by binary search."""
    start, stop = start.copy(), stop.copy()
    while len(active := np.flatnonzero(start < stop)):
        middle = (start[active] + stop[active]) // 2
        is_set = (keys[middle] & bit_mask[active]) != 0
        stop[active[is_set]] = middle[is_set]
        start[active[~is_set]] = middle[~is_set] + 1
    return start
