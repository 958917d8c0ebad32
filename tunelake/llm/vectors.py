"""Matrix helpers for embeddings, and a blockwise cross join of queries and candidates with bounded block size."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tunelake import workspace

VALUES_PER_BLOCK = 1 << 21
_MIN_BLOCK_SIZE = 512


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` length (at least 1)."""
    count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, max(width or 0, 1)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities between the rows of ``left`` and ``right``. Rows must be non-zero."""
    left = rescale_rows(left)
    right = rescale_rows(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


def search_block_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], dict],
    schema: str,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Apply ``search(query ids, query matrix, candidate ids, candidate matrix)`` to every pair of blocks.

    Neither side is broadcast or collected. Rows without an id or a finite vector are ignored. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """
    is_valid = col("vec_id").isNotNull() & is_finite("embedding")
    queries = queries.filter(is_valid)
    candidates = candidates.filter(is_valid)
    (query_count, query_width), (candidate_count, width) = count_and_width(
        queries
    ), count_and_width(candidates)
    width = max(width, query_width)
    block_rows = max(values_per_block // width, 1)
    query_blocks = max(ceil(query_count / block_rows), 1)
    num_partitions = workspace.get_shuffle_partitions(queries.sparkSession)
    blocks_for_parallelism = min(
        num_partitions // query_blocks, candidate_count // _MIN_BLOCK_SIZE
    )
    candidate_blocks = max(
        ceil(candidate_count / block_rows), blocks_for_parallelism, 1
    )

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        other_blocks: int,
    ) -> DataFrame:
        deduped = df.groupBy(col("vec_id").cast("long").alias("id")).agg(
            F.min("embedding").alias("embedding")
        )
        return deduped.select(
            "*",
            lit(block_col == "query_block").alias("asks"),
            pmod(xxhash64("id"), lit(num_blocks)).cast("int").alias(block_col),
            explode(sequence(lit(0), lit(other_blocks - 1))).alias(other_col),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"]))
        query_args, candidate_args = (
            (side["id"].to_numpy(), as_matrix(side["embedding"], width))
            for side in sides
        )
        return pa.table(search(*query_args, *candidate_args))

    tile_keys = ("query_block", "candidate_block")
    tiled = assign_tiles(
        queries, tile_keys[0], query_blocks, tile_keys[1], candidate_blocks
    ).unionByName(
        assign_tiles(
            candidates, tile_keys[1], candidate_blocks, tile_keys[0], query_blocks
        )
    )
    # Use a fixed partition count, because size in bytes is a poor estimate of the compute cost.
    return (
        tiled.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search_tile, schema)
    )
