"""Compute Markov chain hitting probabilities by blockwise state elimination.

Eliminating a block replaces the transitions into it with transitions to the states a walk exits to, after any number
of internal steps. Once all blocks are eliminated, only direct transitions to the goal remain. There is no subtraction
or truncation, so a state retains such a transition if and only if it can reach the goal.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tunelake import workspace

BLOCK_SIZE = 512


@workspace.tidy
def reach_probability(
    transitions: DataFrame, goal: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ``state`` that can reach ``goal`` with its ``probability`` of eventually doing so.

    ``transitions`` has one row per ``src`` and ``dst`` with its probability in ``share``, and is read twice. A walk
    may terminate at a state whose shares sum to less than 1. Runs about one pass per ``block_size`` states.
    """
    transitions = transitions.filter(col("src") != goal).select("src", "dst", "share")
    num_blocks = max(
        ceil(
            transitions.select(explode(array("src", "dst"))).distinct().count()
            / block_size
        ),
        1,
    )
    src_block, dst_block = (
        when(col(state_col) == goal, num_blocks).otherwise(
            pmod(xxhash64(state_col), lit(num_blocks))
        )
        for state_col in ("src", "dst")
    )
    for block_id in range(num_blocks):
        # A tile groups the transitions from one block into this one, within this one, and from this one to a later one.
        tile_rows = when(
            src_block == block_id, sequence(lit(0), lit(num_blocks - 1))
        ).otherwise(array(src_block))
        tile_columns = when(
            dst_block == block_id, sequence(lit(block_id + 1), lit(num_blocks))
        ).otherwise(array(dst_block))
        tiles = (
            transitions.withColumns(
                {"from_block": src_block == block_id, "to_block": dst_block == block_id}
            )
            .filter("from_block OR to_block")
            .withColumn("row", explode(tile_rows))
            .withColumn("column", explode(tile_columns))
            .withColumn("is_source", col("to_block") & (col("row") == src_block))
            .groupBy("row", "column")
        )
        next_transitions = transitions.filter(dst_block != block_id).union(
            tiles.applyInArrow(_block_transition_probabilities, transitions.schema)
        )
        transitions = workspace.materialize(
            next_transitions.groupBy("src", "dst").agg(F.sum("share").alias("share"))
        )
    probabilities = transitions.select(
        col("src").alias("state"), least("share", lit(1.0)).alias("probability")
    )
    return probabilities.union(
        transitions.sparkSession.range(1).select(lit(goal), lit(1.0))
    )


def _block_transition_probabilities(tile: pa.Table) -> pa.Table:
    """Compute the probability of entering the block from each source and exiting to each target."""
    encoded_states = (
        pa.chunked_array([*tile["src"].chunks, *tile["dst"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    src, dst = encoded_states.indices.to_numpy().reshape(2, -1)
    transition_matrix = np.zeros((len(encoded_states.dictionary),) * 2)
    transition_matrix[src, dst] = tile["share"].to_numpy()
    is_source, from_block, to_block = (
        tile[name].to_numpy() for name in ("is_source", "from_block", "to_block")
    )
    sources = np.unique(src[is_source])
    block_states = np.unique(src[from_block])
    targets = np.unique(dst[~to_block])

    # Prune states that cannot reach a target: they contribute nothing, and a walk might never leave them.
    reaching_states = targets
    while len(
        expanded := np.union1d(
            reaching_states,
            block_states[
                transition_matrix[np.ix_(block_states, reaching_states)].any(axis=1)
            ],
        )
    ) > len(reaching_states):
        reaching_states = expanded
    block_states = np.intersect1d(block_states, reaching_states)

    # Repeated squaring: each iteration covers walks with up to twice as many internal steps, until convergence.
    stay_probs = transition_matrix[np.ix_(block_states, block_states)]
    exit_probs = transition_matrix[np.ix_(block_states, targets)]
    while not np.array_equal(
        squared := stay_probs @ stay_probs, stay_probs, equal_nan=True
    ):
        stay_probs, exit_probs = squared, exit_probs + stay_probs @ exit_probs
    path_probs = transition_matrix[np.ix_(sources, block_states)] @ exit_probs
    rows, columns = np.nonzero(path_probs)
    states = {
        "src": encoded_states.dictionary.take(sources[rows]),
        "dst": encoded_states.dictionary.take(targets[columns]),
    }
    return pa.table({**states, "share": path_probs[rows, columns]})
