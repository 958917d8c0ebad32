"""Find near-duplicate vectors with a pivot-permutation index, verifying candidates by cosine similarity.

The cost of a large duplicate group is linear in its size. Identical vectors are indexed once, with a weight.
A pivot's core is the set of vectors within half the threshold angle of it. By the triangle inequality, they all
link to each other and to no other core, so they are compared only with non-core vectors. Long posting lists are
searched in tiles, and each tile returns link counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tunelake import workspace
from tunelake.llm.components import UnionFind, find_component_roots
from tunelake.llm.frames import (
    arrow_batch_column,
    scratch_steps,
    seeded_sample,
    with_fields,
)
from tunelake.llm.pivots import (
    IndexSettings,
    choose_pivots,
    assign_pivots,
    random_unit_vectors,
    count_shared_pivots,
)
from tunelake.llm.vectors import (
    VALUES_PER_BLOCK,
    as_matrix,
    cosine_similarities,
    count_and_width,
    is_finite,
    search_block_pairs,
)

COSINE_THRESHOLD = 0.9
_MIN_BLOCK_ROWS = 64
_BATCH_ROWS = 1024
_LIST_KEY = ["pivot", "subpivot"]
_TILE_KEY = (*_LIST_KEY, "low", "high")


def _is_valid_vector() -> Column:
    return (
        col("vec_id").isNotNull()
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    index: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for every row.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. The index may
    miss a few links close to the threshold; use :func:`link_recall` to measure recall.

    Rows with a null id, and vectors that are null, zero or contain null or non-finite elements, have no links.
    Duplicate rows link to each other. Each distinct vector is identified by its smallest id, and different vectors
    identified by the same id share their links. Shorter vectors are padded with zeros.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    content_hash = struct(
        xxhash64("embedding").alias("high"), xxhash64(lit(1), "embedding").alias("low")
    )
    rows = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        when(_is_valid_vector(), content_hash).alias("content"),
    )
    by_content = rows.dropna(subset="content").groupBy("content", "embedding")
    with scratch_steps(vectors.sparkSession) as keep:
        unique_vectors = keep(
            by_content.agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
        )
        edges = keep(_find_similarity_edges(unique_vectors, threshold, index, keep))
        link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
        roots = find_component_roots(
            edges.filter("root < id").select(col("id").alias("node"), "root"), keep
        )
        labels = workspace.materialize(
            unique_vectors.join(link_counts, "id", "left")
            .join(roots.toDF("id", "root"), "id", "left")
            .selectExpr(
                "content",
                "weight - 1 + coalesce(links, 0) AS links",
                "coalesce(root, id) AS root",
            )
        )
    component_id = coalesce("root", "vec_id")
    return rows.join(labels, "content", "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def link_recall(
    vectors: DataFrame,
    groups: DataFrame,
    queries: DataFrame,
    threshold: float = COSINE_THRESHOLD,
) -> float:
    """Return the link recall of ``groups`` for ``queries``, against a brute-force search of ``vectors``."""

    def count_links(
        query_ids: np.ndarray,
        query_matrix: np.ndarray,
        ids: np.ndarray,
        matrix: np.ndarray,
    ) -> dict:
        link_counts = np.zeros(len(query_ids), np.int64)
        for rows, cols in product(
            _split_into_batches(np.arange(len(query_ids))),
            _split_into_batches(np.arange(len(ids))),
        ):
            linked = (
                cosine_similarities(query_matrix[rows], matrix[cols]) >= threshold
            ) & (query_ids[rows, None] != ids[cols])
            link_counts[rows] += linked.sum(axis=1)
        return {"vec_id": query_ids, "links": link_counts}

    queries = queries.filter(_is_valid_vector())
    exact_counts = search_block_pairs(
        queries,
        vectors.filter(_is_valid_vector()),
        count_links,
        "vec_id long, links long",
    )
    (true_links,) = exact_counts.agg(F.sum("links")).first()
    (found_links,) = (
        groups.join(queries, "vec_id", "left_semi").agg(F.sum("n_links")).first()
    )
    return found_links / true_links if true_links else 1.0


def _find_similarity_edges(
    vectors: DataFrame,
    threshold: float,
    index: IndexSettings,
    keep: workspace.Materializer,
) -> DataFrame:
    """Return rows with an ``id``, a partial count of its ``links``, and a ``root`` it is connected to."""
    count, width = count_and_width(vectors)
    num_pivots = index.pivot_count(count)
    sample = seeded_sample(vectors, "id", count, num_pivots, index.seed).toArrow()[
        "embedding"
    ]
    pivots = choose_pivots(as_matrix(sample, width), num_pivots, threshold, index.seed)
    avg_list_size = count * index.listed_under // len(pivots)
    subpivots = random_unit_vectors(
        index.subpivot_count(avg_list_size), width, index.seed + 1
    )
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast((pivots, subpivots))
    pivot_assignment = arrow_batch_column(
        lambda embeddings: assign_pivots(
            embeddings, *broadcast_pivots.value, index, threshold
        ),
        "nearest array<int>, sublists array<int>, core boolean",
        col("embedding"),
    )
    indexed = keep(with_fields(vectors.drop("content"), pivot_assignment))

    core_members = indexed.filter("core").select(
        "id", "weight", col("nearest")[0].alias("pivot")
    )
    cores = core_members.groupBy("pivot").agg(
        F.sum("weight").alias("total"), F.min("id").alias("root")
    )
    core_edges = core_members.join(broadcast(cores), "pivot").selectExpr(
        "id", "total - weight AS links", "root"
    )

    block_rows = max(min(2 * avg_list_size, VALUES_PER_BLOCK // width), _MIN_BLOCK_ROWS)
    search = partial(_search_tile, threshold=threshold, index=index, width=width)
    tiles = _build_tiles(indexed, index.listed_under, block_rows, keep).groupBy(
        *_TILE_KEY
    )
    return tiles.applyInArrow(
        lambda tile: search(tile), "id long, links long, root long"
    ).union(core_edges)


def _build_tiles(
    indexed: DataFrame, listed_under: int, block_rows: int, keep: workspace.Materializer
) -> DataFrame:
    """Hash-partition each posting list into blocks and replicate each vector to its tiles (pairs of blocks).

    Most lists fit in one block. If a list has at least a full block of core vectors, they go into separate blocks,
    numbered after the mixed blocks. Core blocks are never paired with each other.
    """
    postings = indexed.withColumn("pivot", explode(F.slice("nearest", 1, listed_under)))
    postings = postings.withColumn("subpivot", explode("sublists"))
    rows_in_core_blocks = when(
        count_if("core") >= block_rows, count_if("core")
    ).otherwise(0)
    block_counts = postings.groupBy(_LIST_KEY).agg(
        ceil((F.count("*") - rows_in_core_blocks) / block_rows).alias("mixed_blocks"),
        ceil(rows_in_core_blocks / block_rows).alias("core_blocks"),
    )
    mixed_blocks = coalesce("mixed_blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    long_lists = keep(block_counts.filter((mixed_blocks > 1) | (core_blocks > 0)))

    id_hash = xxhash64("id")
    in_core_block = col("core") & (core_blocks > 0)
    block = when(in_core_block, mixed_blocks + pmod(id_hash, core_blocks)).otherwise(
        pmod(id_hash, mixed_blocks)
    )
    num_partners = when(in_core_block, mixed_blocks).otherwise(
        mixed_blocks + core_blocks
    )
    return (
        postings.join(long_lists, _LIST_KEY, "left")
        .filter(mixed_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            *_TILE_KEY,
            "block",
            "id",
            "weight",
            "core",
            "nearest",
            "sublists",
            "embedding",
        )
        # Repartition to avoid skew: a shuffle join would leave all tiles of a posting list in one task.
        .repartition(*_TILE_KEY)
    )


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BATCH_ROWS] for start in range(0, len(rows), _BATCH_ROWS)
    ]


def _search_tile(
    tile: pa.Table, threshold: float, index: IndexSettings, width: int
) -> pa.Table:
    pivot, subpivot, low, high = (tile[name][0].as_py() for name in _TILE_KEY)
    ids, weights, blocks, is_core = (
        tile[name].to_numpy() for name in ("id", "weight", "block", "core")
    )
    nearest, sublists = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1)
        for name in ("nearest", "sublists")
    )
    lists = nearest[:, : index.listed_under]
    earlier_lists = np.where(lists < pivot, lists, -1)
    earlier_sublists = np.where(sublists < subpivot, sublists, -1)
    min_shared = min(index.min_shared, nearest.shape[1])

    link_counts = np.zeros(len(tile), np.int64)
    forest = UnionFind(ids)
    for left, right in product(
        *(_split_into_batches(np.flatnonzero(blocks == block)) for block in (low, high))
    ):
        candidates = count_shared_pivots(nearest[left], nearest[right]) >= min_shared
        candidates &= ~np.outer(is_core[left], is_core[right])
        # Two vectors may share several posting lists. Count the pair only in the first to avoid double counting.
        candidates &= count_shared_pivots(earlier_lists[left], lists[right]) == 0
        candidates &= count_shared_pivots(earlier_sublists[left], sublists[right]) == 0
        if low == high:
            candidates &= left[:, None] < right
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        if not left_mask.any():
            continue
        left, right = left[left_mask], right[right_mask]
        similar = (
            cosine_similarities(
                *(
                    as_matrix(tile["embedding"].take(side), width)
                    for side in (left, right)
                )
            )
            >= threshold
        )
        linked = candidates[np.ix_(left_mask, right_mask)] & similar
        link_counts[left] += linked @ weights[right]
        link_counts[right] += weights[left] @ linked
        left_matches, right_matches = np.nonzero(linked)
        forest.link(left[left_matches], right[right_matches])
    return pa.table({"id": ids, "links": link_counts, "root": forest.roots()}).filter(
        link_counts > 0
    )
