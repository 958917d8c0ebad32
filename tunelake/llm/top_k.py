"""Exact maximum inner product search using columnar branch and bound (de Vries et al., SIGMOD 2002).

Each task stores its candidates in columnar layout. For each query it accumulates partial scores one block of
dimensions at a time, starting with the query's largest magnitudes. The unprocessed dimensions can add at most the
product of the two residual norms, so candidates that can no longer reach the top k are pruned after each block.
"""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tunelake.llm.vectors import VALUES_PER_BLOCK, search_block_pairs
from tunelake.operators.ranking import top_per_group

_DIMENSION_BLOCKS = 4
# Bounds are widened by this fraction of the product of the two norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-6
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_COMPONENT = 2.0**400
_LONG = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 10,
    scale: int = 1024,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``count`` top candidates per query.

    Each component ``x`` is quantized to ``floor(scale * x)``. The score is the exact inner product of these
    integers, clamped to the range of a long. Ties go to the smaller id, and self-matches are excluded.

    Rows with a null id, a null vector, or null or non-finite components are ignored. Rows are deduplicated
    by id, and shorter vectors are zero-padded.
    """
    if count < 1:
        raise ValueError("count must be 1 or more.")
    search = partial(_search, count=count, scale=scale)
    hits = search_block_pairs(
        queries,
        candidates,
        search,
        "query_id long, vec_id long, score long",
        values_per_block,
    )
    top_k = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], count, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    count: int,
    scale: int,
) -> dict:
    queries, candidates = (
        np.floor(scale * matrix.clip(-_MAX_COMPONENT, _MAX_COMPONENT))
        for matrix in (queries, candidates)
    )
    columns = np.ascontiguousarray(candidates.T)
    sq_norms = np.einsum("ij,ij->j", columns, columns)
    hits = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(query_ids, queries):
        active = _prune_candidates(
            query, columns, sq_norms, np.flatnonzero(ids != query_id), count
        )
        scores = _exact_scores(query, columns[:, active])
        top_k = np.lexsort((ids[active], ~scores))[:count]
        hits.append(
            np.array([np.full(len(top_k), query_id), ids[active[top_k]], scores[top_k]])
        )
    return dict(zip(("query_id", "vec_id", "score"), np.hstack(hits)))


def _prune_candidates(
    query: np.ndarray,
    columns: np.ndarray,
    sq_norms: np.ndarray,
    active: np.ndarray,
    count: int,
) -> np.ndarray:
    """Prune the ``active`` indices to the true top ``count``, their ties, and possibly a few false positives."""
    pending_dims = np.argsort(-np.abs(query))
    block_size = ceil(len(pending_dims) / _DIMENSION_BLOCKS)
    scores, residual_sq = np.zeros(len(active)), sq_norms[active]
    tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(query) * np.sqrt(residual_sq)
    threshold = -np.inf
    while len(pending_dims) and len(active) > count:
        block_dims = pending_dims[:block_size]
        pending_dims = pending_dims[block_size:]
        block = columns[np.ix_(block_dims, active)]
        scores += query[block_dims] @ block
        residual_sq -= np.einsum("ij,ij->j", block, block)

        # The full scores of the current top k give a lower bound on the final k-th best score.
        top_k = np.argpartition(scores, -count)[-count:]
        full_scores = (
            scores[top_k]
            + query[pending_dims] @ columns[np.ix_(pending_dims, active[top_k])]
        )
        threshold = max(
            threshold, min((full_scores - tolerance[top_k]).min(), _LONG.max)
        )
        upper_bounds = (
            scores
            + np.linalg.norm(query[pending_dims]) * np.sqrt(residual_sq.clip(0))
            + tolerance
        )
        keep = upper_bounds.clip(_LONG.min) >= threshold
        active, scores, residual_sq, tolerance = (
            values[keep] for values in (active, scores, residual_sq, tolerance)
        )
    return active


def _exact_scores(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    if (np.abs(query) @ np.abs(columns) < _EXACT_DOUBLE_LIMIT).all():
        return (query @ columns).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(query) @ to_python_int(columns))
        .clip(_LONG.min, _LONG.max)
        .astype(np.int64)
    )
