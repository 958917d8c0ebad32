"""Tests for the factorisation machine and for the quality model on held-out documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from tests.support import create_df
from tunelake.llm import recipe
from tunelake.llm.factorization import SparseRows, gradient, probabilities
from tunelake.llm.quality import TrainingConfig, fit_quality_model

LABEL_SCHEMA = "doc_id long, label int"
SPARSE_ROWS = SparseRows(
    np.array([0, 3, 3, 7]),
    np.array([0, 2, 5, 1, 2, 2, 4]),
    np.array([1, 0.5, -1, 2, 0.3, 0.7, 1]),
)
PARAMETERS = np.random.default_rng(13).normal(0, 0.5, (6, 4))


def test_linear_time_score_matches_pairwise_sum():
    margins = []
    for start, stop in zip(SPARSE_ROWS.offsets, SPARSE_ROWS.offsets[1:]):
        terms = (
            PARAMETERS[SPARSE_ROWS.slots[start:stop]]
            * SPARSE_ROWS.values[start:stop, None]
        )
        margins.append(
            terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert probabilities(PARAMETERS, SPARSE_ROWS) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])

    def loss(parameters):
        return -np.log(
            np.abs(1 - labels - probabilities(parameters, SPARSE_ROWS))
        ).mean()

    perturbations = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (loss(PARAMETERS + delta) - loss(PARAMETERS - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradient(PARAMETERS, SPARSE_ROWS, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [
        (
            n,
            f"{('north', 'south')[n % 2]} {random_text(2, n)}",
            n // 2 % 2,
            int(n % 4 in (0, 3)),
        )
        for n in range(800)
    ]
    docs = create_df(spark, rows, "doc_id long, text string, shelf int, label int")
    model = fit_quality_model(
        docs,
        docs.filter("doc_id < 600"),
        [col("shelf")],
        TrainingConfig(rows_per_task=200, max_rows=500),
    )
    held_out_rows = model.score(docs.filter("doc_id >= 600")).collect()
    assert np.mean([(row.score > 0.5) == row.label for row in held_out_rows]) > 0.95


def test_scores_ignore_held_out_labels_other_columns_and_partitioning(spark, corpora):
    docs, labels = (
        recipe.read_table(spark, corpora["awkward"], table)
        for table in ("documents", "labels")
    )
    expected = collect_by_doc_id(
        recipe.train_quality_model(docs, labels).score(docs), "score"
    )

    flipped_labels = labels.withColumn(
        "quality", col("quality").bitwiseXOR(recipe.is_held_out().cast("int"))
    )
    modified_docs = docs.withColumns(
        {"source": lit("other"), "lang": lit("xx"), "label": lit(0)}
    ).repartition(5)
    model = recipe.train_quality_model(
        modified_docs.union(modified_docs), flipped_labels.union(flipped_labels)
    )
    assert (
        collect_by_doc_id(
            model.score(modified_docs.withColumn("doc_id", col("doc_id") + 1)), "score"
        )
        == expected
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("in the way"))
    model = fit_quality_model(
        docs, create_df(spark, [(None, 1), (1, None), (999, 0)], LABEL_SCHEMA)
    )
    assert collect_by_doc_id(model.score(docs), "score") == [0.5] * len(EDGE_CASE_TEXTS)
