"""Tests for embedding deduplication and exact top-k search, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_VECTORS, VECTOR_SCHEMA
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tunelake import workspace
from tunelake.llm import embedding_dedup, top_k
from tunelake.llm.embedding_dedup import link_recall, near_duplicate_vectors
from tunelake.llm.pivots import IndexSettings
from tunelake.llm.top_k import top_inner_products


def _normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _vectors_at_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = _normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("shift", [0.0, 1.0], ids=["spread evenly", "in a narrow cone"])
def test_index_has_90_percent_recall_at_threshold_and_no_false_positives(spark, shift):
    rng = np.random.default_rng(3)
    originals = _normalize(rng.normal(size=(1500, 64)) + shift)
    neighbours = _vectors_at_cosine(
        originals, np.where(np.arange(1500) < 1000, 0.901, 0.899)[:, None], rng
    )
    vectors = dict(enumerate(np.vstack([originals, neighbours]).tolist()))
    vectors_df = create_df(spark, vectors.items(), VECTOR_SCHEMA)
    groups_df = near_duplicate_vectors(vectors_df)

    actual, expected = (
        [row[1] for row in collect_sorted_rows(rows)]
        for rows in (groups_df, brute_force.cosine_components(vectors))
    )
    assert all(
        count <= true_count for count, true_count in zip(actual, expected, strict=True)
    )
    assert sum(actual) / sum(expected) >= 0.9
    assert link_recall(vectors_df, groups_df, vectors_df) == pytest.approx(
        sum(actual) / sum(expected)
    )


def test_link_counts_include_duplicates_cores_and_loose_clusters(spark):
    rng = np.random.default_rng(4)
    centres = _normalize(rng.normal(size=(600, 32)))
    clusters = [
        np.repeat(centres[:1], 300, axis=0),
        _vectors_at_cosine(np.repeat(centres[:1], 300, axis=0), 0.999, rng),
        _vectors_at_cosine(np.repeat(centres[:1], 20, axis=0), 0.97, rng),
        _vectors_at_cosine(np.repeat(centres[1:2], 400, axis=0), 0.982, rng),
    ]
    vectors = dict(
        enumerate([*EDGE_CASE_VECTORS, *np.vstack([centres, *clusters]).tolist()])
    )
    assert_same_rows(
        near_duplicate_vectors(create_df(spark, vectors.items(), VECTOR_SCHEMA)),
        brute_force.cosine_components(vectors),
    )


def _build_single_list_tiles(spark, rows: int, core_expr: str):
    constant_exprs = (
        "1 AS weight",
        "array(1F) AS embedding",
        "array(7, 8) AS nearest",
        "array(0) AS sublists",
    )
    vectors_df = spark.range(rows).selectExpr(
        "id", *constant_exprs, f"{core_expr} AS core"
    )
    return embedding_dedup._build_tiles(
        vectors_df, listed_under=1, block_rows=100, keep=workspace.materialize
    )


def test_core_members_are_not_paired_with_each_other(spark):
    tile_sizes_df = (
        _build_single_list_tiles(spark, 5000, "id > 0").groupBy("low", "high").count()
    )
    total_rows, max_tile_rows = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows < 5100 and max_tile_rows < 200


def test_short_list_with_core_does_not_replicate_vectors(spark):
    assert _build_single_list_tiles(spark, 90, "id < 5").count() == 90


def test_sublists_count_each_link_once_and_preserve_recall(spark):
    rng = np.random.default_rng(5)
    originals = _normalize(rng.normal(size=(600, 64)))
    cluster = _vectors_at_cosine(np.repeat(originals[:1], 20, axis=0), 0.99, rng)
    vectors = dict(
        enumerate(
            np.vstack(
                [originals, _vectors_at_cosine(originals, 0.901, rng), cluster]
            ).tolist()
        )
    )
    index = IndexSettings(max_pivots=48, sublist_rows=24)
    assert index.subpivot_count(len(vectors) * index.listed_under // 48) > 36
    groups_df = near_duplicate_vectors(
        create_df(spark, vectors.items(), VECTOR_SCHEMA), index=index
    )

    actual, expected = (
        [row[1] for row in collect_sorted_rows(rows)]
        for rows in (groups_df, brute_force.cosine_components(vectors))
    )
    assert all(
        count <= true_count for count, true_count in zip(actual, expected, strict=True)
    )
    assert np.mean(np.equal(actual, expected)) >= 0.9


@pytest.mark.parametrize("vectors", [10**power for power in range(4, 11)])
def test_comparisons_per_vector_stay_bounded_as_table_grows(vectors):
    index = IndexSettings()
    rows_per_list = vectors * index.listed_under // index.pivot_count(vectors)
    num_subpivots = index.subpivot_count(rows_per_list)
    assert (
        index.listed_under
        * rows_per_list
        * min(index.listed_under, num_subpivots) ** 2
        / num_subpivots
        < 100_000
    )


def test_edge_case_vector_rows_return_documented_results(spark):
    rows = [
        (1, [3.0, 1.0, 0.0]),
        (2, [3.0, 0.0, 1.0]),
        (None, [3.0, 1.0, 0.0]),
        (5, [-1e30]),
        (5, [-1e30]),
    ]
    rows.append((6, [-1e-30, 0.0]))
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).withColumns(
        {"content": lit(1), "id": lit(2), "kept": lit(3)}
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
        *[(5, 2, 5, True)] * 2,
        (6, 2, 5, False),
    ]
    assert_same_rows(near_duplicate_vectors(vectors_df), expected)


@pytest.mark.parametrize("values_per_block", [200, 1 << 21])
def test_top_k_is_exact_with_ties_edge_cases_and_large_scores(spark, values_per_block):
    rng = np.random.default_rng(6)
    random_vectors = (
        (rng.normal(size=(150, 9)) * rng.lognormal(size=(150, 1)))
        .astype(np.float32)
        .tolist()
    )
    large_vectors = [
        [2.0**20 + 1, 2.0**20 + 3, 0.5],
        [2.0**20 + 5, 2.0**20 + 7, 0.25],
        [2.0**100],
        [-(2.0**100)],
    ]
    vectors = dict(
        enumerate(
            [
                *EDGE_CASE_VECTORS,
                *large_vectors,
                *random_vectors,
                *random_vectors[:1] * 30,
            ],
            -6,
        )
    )
    df = create_df(
        spark,
        [*vectors.items(), (20, vectors[20]), (None, random_vectors[0])],
        VECTOR_SCHEMA,
    ).withColumn("id", lit(0))
    actual_df = top_inner_products(
        df.filter("vec_id < 40"), df, values_per_block=values_per_block
    )
    assert_same_rows(
        actual_df, brute_force.top_k_dot_products(vectors, range(-6, 40), 10)
    )


def test_top_k_returns_all_candidates_when_fewer_than_k(spark):
    df = create_df(spark, [(0, [1.0]), (1, [-0.0001]), (2, [0.5])], VECTOR_SCHEMA)
    assert_same_rows(
        top_inner_products(df.limit(1), df), [(0, 1, 2, 1024 * 512), (0, 2, 1, -1024)]
    )
    assert top_inner_products(df.limit(1), df.limit(1)).isEmpty()


def test_pruning_skips_trailing_dimensions_of_most_candidates():
    class ReadCountingArray(np.ndarray):
        read = 0

        def __getitem__(self, indices):
            values = self.view(np.ndarray)[indices]
            ReadCountingArray.read += values.size
            return values

    vectors = np.floor(
        1024 * _normalize(np.random.default_rng(7).normal(size=(20_001, 64)))
    )
    columns = vectors[1:].T
    candidates = top_k._prune_candidates(
        vectors[0],
        columns.view(ReadCountingArray),
        (columns**2).sum(axis=0),
        np.arange(20_000),
        10,
    )
    assert set(candidates) == set(np.argsort(vectors[0] @ columns)[-10:])
    assert ReadCountingArray.read < 0.6 * columns.size
