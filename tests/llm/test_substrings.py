"""Tests that substring deduplication matches a brute-force comparison of all windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from tests.support import assert_same_rows, create_df
from tunelake import workspace
from tunelake.llm import substrings
from tunelake.llm.frames import map_text_batches
from tunelake.llm.substrings import drop_repeated_spans


def _overlapping_texts() -> list[str | None]:
    """Generate overlapping excerpts, edited copies, periodic texts and two-word-vocabulary texts for a highly branched graph."""
    rng = random.Random(9)
    source_words = random_text(400, "source").split()
    texts = [" ".join(rng.choices(["a", "b"], k=rng.randint(0, 60))) for _ in range(40)]
    for seed in range(30):
        start = rng.randrange(400)
        excerpt = " ".join(source_words[start : start + rng.randint(1, 70)])
        texts.append(
            f"{random_text(rng.randint(0, 50), seed)}\n{excerpt}\t {random_text(rng.randint(0, 50), -seed)}"
        )
    for _ in range(20):
        texts.append(
            " ".join(
                word if rng.random() > 0.01 else "edit"
                for word in random_text(200, "edited").split()
            )
        )
    for period in (1, 2, 7):
        texts += [
            f"{random_text(period, (period, extra))} " * (35 // period + extra)
            for extra in range(3)
        ]
    return [
        *texts,
        f"first {random_text(9000, 'long')}",
        f"{random_text(9000, 'long')} last",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("window", [1, 2, 9, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, side_by_side, window):
    texts = _overlapping_texts()
    cleaned_df = side_by_side(
        lambda window: drop_repeated_spans(documents(spark, texts), window)
    )
    actual = [
        (brute_force.words(text), *counts)
        for text, *counts in collect_by_doc_id(
            cleaned_df, "text", "n_words", "n_removed"
        )
    ]
    word_counts = [len(brute_force.words(text)) for text in texts]
    expected_words = brute_force.remove_repeated_spans(texts, window)
    assert actual == [
        (words, total, total - len(words))
        for words, total in zip(expected_words, word_counts)
    ]


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, " keep\tthis a b\nc\n\nand  this ", 1),
        (None, "x a b c", 2),
        (3, None, 3),
        *[(4, "p q r", 4)] * 2,
    ]
    cleaned_df = drop_repeated_spans(
        create_df(spark, rows, "doc_id long, text string, content int"), window=3
    )
    expected = [
        (1, " keep\tthis and  this ", 1, [2], [5]),
        (None, "x ", 2, [1], [4]),
        (3, None, 3, [], []),
    ]
    actual_df = cleaned_df.select(
        "doc_id", "text", "content", "removed_spans.start", "removed_spans.stop"
    )
    assert_same_rows(actual_df, expected + [(4, "", 4, [0], [3])] * 2)


def _create_pieces_df(spark, texts):
    rows = [(bytes([i]), 0, text.encode(), i << 12) for i, text in enumerate(texts)]
    return create_df(
        spark, rows, "content binary, first_word int, text binary, piece long"
    )


def test_compacted_paths_end_at_branch_points(spark):
    passage = random_text(100, "passage").split()
    pieces_df = _create_pieces_df(
        spark,
        [" ".join(words) for words in (["x", *passage], ["y", *passage], passage[:40])],
    )
    edges_df = map_text_batches(
        pieces_df,
        lambda batch: substrings._build_edges(batch, 5),
        substrings._EDGE_SCHEMA,
    )
    assert sorted(
        row.length
        for row in substrings._compact_paths(edges_df, workspace.materialize).collect()
    ) == [36, 60]


def test_verification_rejects_spans_with_mismatched_words(spark):
    pieces_df = _create_pieces_df(spark, ["a b c", "a b c", "a b d"])
    candidates_df = pieces_df.select(
        col("piece").alias("place"), lit(2).alias("length")
    )
    verified_df = substrings._verify_spans(
        candidates_df, pieces_df, 2, workspace.materialize
    )
    assert_same_rows(verified_df, [(b"\x00", 0, 3), (b"\x01", 0, 3)])
