"""Tests for the built-in corpus queries on realistic, edge-case and empty tables."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.support import assert_same_rows, run_sql
from tunelake.llm import queries
from tunelake.specs import load_sql

pytestmark = pytest.mark.parametrize("tables", ["small", "awkward", "empty"])


@pytest.fixture
def result_of(spark, corpora, side_by_side):
    return lambda query: side_by_side(
        lambda tables: query(spark, corpora[tables]).toArrow()
    )


@pytest.fixture
def column(corpora, tables):
    """Provide a function that reads a column of an input table into a dict keyed by id."""

    def read_column(table_name: str, column_name: str) -> dict:
        table = pq.read_table(f"{corpora[tables]}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))

    return read_column


def test_simhash_clusters_match_brute_force(result_of, column):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in column("documents", "text").items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force.hamming_components(fingerprints, 3).items()
    ]
    assert_same_rows(result_of(queries.simhash_near_duplicates), expected)


def test_embedding_clusters_match_brute_force(result_of, column):
    expected = brute_force.cosine_components(column("embeddings", "embedding"))
    assert_same_rows(result_of(queries.embedding_near_duplicates), expected)


def test_line_dedup_removes_reported_lines_and_leaves_no_frequent_lines(
    result_of, column
):
    texts = column("documents", "text")
    doc_ids_by_line = defaultdict(set)
    rows = result_of(queries.template_line_dedup).to_pylist()
    for row in rows:
        lines = (texts[row["doc_id"]] or "").split("\n")
        retained_lines = [
            line for i, line in enumerate(lines) if i not in row["removed_lines"]
        ]
        assert (row["text"] or "") == "\n".join(retained_lines)
        for line in filter(brute_force.words, retained_lines):
            doc_ids_by_line[line].add(row["doc_id"])
    assert len(rows) == len(texts) and all(
        len(ids) < 5 for ids in doc_ids_by_line.values()
    )
    assert sum(len(row["text"] or "") for row in rows) >= 0.95 * sum(
        len(text or "") for text in texts.values()
    )


def test_bpe_round_trip_digests_match_tiktoken_and_input_text(result_of, column):
    encoding = brute_force.build_tiktoken_encoding(brute_force.ranks())
    expected = []
    for doc_id, text in column("documents", "text").items():
        token_ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert_same_rows(result_of(queries.bpe_round_trip), expected)


def test_token_counts_match_reference_tokenizer(result_of, column):
    texts = column("documents", "text")
    counts = zip(texts, brute_force.reference_token_counts(texts.values()))
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 1024)
        for doc_id, count in counts
    ]
    assert_same_rows(result_of(queries.token_counts), expected)


def test_source_mix_is_within_tolerance_of_capped_targets(result_of, column):
    texts = column("documents", "text")
    rows_by_source = defaultdict(list)
    for row in result_of(queries.source_mix).to_pylist():
        assert row["size"] == len(brute_force.words(texts.pop(row["doc_id"])))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        rows_by_source[row["source"]].append(row)
    assert not texts

    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = dict(
        zip(sorted(sizes, key=lambda source: source or "\U0010ffff"), cycle([5, 2, 1]))
    )
    targets = dict.fromkeys(sizes, 0.0)
    unallocated = 1.5 * sum(sizes.values())
    while unallocated > 1e-6:
        weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }
        for source, weight in weights.items():
            targets[source] = min(
                targets[source] + unallocated * weight / sum(weights.values()),
                2 * sizes[source],
            )
        unallocated = 1.5 * sum(sizes.values()) - sum(targets.values())
    for source, rows in rows_by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1
        )


def test_exact_top_k_matches_reference_sql(result_of, corpora, tables):
    assert_same_rows(
        result_of(queries.exact_top_k),
        run_sql(corpora[tables], load_sql("exact_top_k")),
    )


def test_pseudonymization_replaces_pii_and_preserves_other_text(result_of, column):
    texts = column("documents", "text")
    for row in result_of(queries.pii_pseudonyms).to_pylist():
        original_text = texts.pop(row["doc_id"])
        assert (row["text"] != original_text) == (row["n_replaced"] > 0)
        pii_values = re.findall(
            r"\b\S{1,64}@\S+|\+1 \(\d+\) [\d-]+|\b\d+\.\d+\.\d+\.\d+",
            original_text or "",
        )
        assert not [value for value in pii_values if value in row["text"]]
        word_pairs = zip(
            brute_force.words(original_text),
            brute_force.words(row["text"]),
            strict=True,
        )
        assert all(
            old == new or re.search(r"[\d@]|AKIA", old) for old, new in word_pairs
        )
    assert not texts


def test_substring_dedup_matches_reference_sql(result_of, corpora, tables):
    assert_same_rows(
        result_of(queries.substring_dedup),
        run_sql(corpora[tables], load_sql("substring_dedup")),
    )


def test_predicts_quality_of_held_out_documents(result_of, column):
    rows = result_of(queries.quality_scores).to_pylist()
    labels = column("labels", "quality")
    assert sorted(row["doc_id"] for row in rows) == sorted(column("documents", "text"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in {0, 1} & set(labels.values()):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
