"""Tests for source mixing: target allocation, min-cost flow from patterns to sources, and document sampling."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, create_df
from tunelake.llm.mixing import plan_mix
from tunelake.llm.quotas import COST_STEPS, allocate_capped_shares, min_cost_flow

SIZED_DOC_SCHEMA = "doc_id long, sources array<string>, size long"


def _build_mix_plan(docs, weights, **kwargs):
    return plan_mix(docs, col("sources"), col("size"), weights, **kwargs)


def test_redistributes_excess_until_all_shares_are_within_caps():
    shares = allocate_capped_shares(
        Fraction(100),
        {"a": 6, "b": 3, "c": 1, "d": 0},
        {"a": 10, "b": 50, "c": 90, "d": 5, "e": 5},
    )
    assert shares == {"a": 10, "b": 50, "c": 40, "d": 0, "e": 0}
    assert allocate_capped_shares(
        Fraction(100), {"a": 1, None: 1}, {"a": 10, None: 0}
    ) == {"a": 10, None: 0}


def test_assigns_shared_documents_to_minimize_repeats():
    flows = min_cost_flow(
        {("a", "b"): 160, ("a",): 320, ("b",): 160}, {"a": 320, "b": 320}, max_repeats=4
    )
    assert flows == {"a": {("a",): 320}, "b": {("a", "b"): 160, ("b",): 160}}


@pytest.mark.parametrize("seed", range(25))
def test_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    subsets = [subset for count in range(5) for subset in combinations("abcd", count)]
    sizes = {pattern: rng.randint(0, 90) for pattern in rng.sample(subsets[1:], 7)}
    quotas = {source: rng.randint(0, 200) for source in "abcd"}
    flows = min_cost_flow(sizes, quotas, max_repeats=2)

    flow_by_pattern = sum(map(Counter, flows.values()), Counter())
    assert all(source in pattern for source in flows for pattern in flows[source])
    assert all(sum(flows[source].values()) <= quotas[source] for source in quotas)
    assert all(flow_by_pattern[pattern] <= 2 * size for pattern, size in sizes.items())
    # A flow has minimum cost if, at every cost level, the flow routed at or below that cost equals the minimum cut.
    for step in range(1, 2 * COST_STEPS + 1):
        supply = {pattern: size * step / COST_STEPS for pattern, size in sizes.items()}
        min_cut = min(
            sum(map(quotas.get, cut))
            + sum(
                amount for pattern, amount in supply.items() if set(pattern) - set(cut)
            )
            for cut in subsets
        )
        assert (
            sum(
                min(flow_by_pattern[pattern], amount)
                for pattern, amount in supply.items()
            )
            == min_cut
        )


def test_sampled_documents_meet_pattern_quotas_regardless_of_partitioning(spark):
    rng = random.Random(12)
    patterns = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web", "news"],
        ["books"],
        [None],
    ]
    rows = [
        (doc_id, rng.choice(patterns), rng.randint(0, 400)) for doc_id in range(3000)
    ]
    docs = create_df(spark, rows, SIZED_DOC_SCHEMA)
    weights = {"web": 1, "news": 1.5, "books": 9, None: 1.2}
    plan = _build_mix_plan(docs, weights, total_share=1.1)
    result_rows = plan.with_copies(docs).collect()

    assert plan.targets["books"] == 2 * plan.source_sizes["books"]
    assert sum(plan.targets.values()) == pytest.approx(
        1.1 * sum(row[2] for row in rows)
    )
    assert all(
        row.routed == pytest.approx(row.target, abs=1)
        for row in plan.summary().collect()
    )
    for pattern, amount in sum(map(Counter, plan.flows.values()), Counter()).items():
        pattern_rows = [row for row in result_rows if set(row.sources) == set(pattern)]
        assert sum(row.size * row.copies for row in pattern_rows) == pytest.approx(
            amount, abs=10
        )
        assert max(row.copies for row in pattern_rows) <= min(
            min(row.copies for row in pattern_rows) + 1, 2
        )

    expected_ids = [(row.doc_id,) for row in result_rows for _ in range(row.copies)]
    assert_same_rows(
        _build_mix_plan(docs.repartition(7), weights, total_share=1.1)
        .take(docs)
        .select("doc_id"),
        expected_ids,
    )
    assert (
        _build_mix_plan(docs, weights, total_share=1.1, seed=1)
        .with_copies(docs)
        .collect()
        != result_rows
    )


@pytest.mark.parametrize("share", [0.2, 0.5, 1.8])
def test_meets_source_targets_with_skewed_document_sizes(spark, share):
    sizes = [3000, *[60] * 100]
    sources = [f"source {i}" for i in range(60)]
    docs = create_df(
        spark,
        [
            (i, [source], size)
            for i, (source, size) in enumerate(product(sources, sizes))
        ],
        SIZED_DOC_SCHEMA,
    )
    result_rows = (
        _build_mix_plan(docs, dict.fromkeys(sources, 1), total_share=share)
        .with_copies(docs)
        .collect()
    )

    for source in sources:
        sampled_size = sum(
            row.size * row.copies for row in result_rows if row.sources == [source]
        )
        assert sampled_size == pytest.approx(share * sum(sizes), abs=30)
    # Only at share=0.5 can the target be met both with and without the large document.
    mean_copies = sum(row.copies for row in result_rows if row.size == 3000) / len(
        sources
    )
    assert mean_copies == {0.2: 0, 0.5: pytest.approx(0.5, abs=0.2), 1.8: 2}[share]


def test_small_source_yields_closest_achievable_size(spark):
    docs = create_df(
        spark,
        [(doc_id, ["a"], size) for doc_id, size in enumerate([640, 200, 100, 50, 10])],
        SIZED_DOC_SCHEMA,
    )
    for share, sizes in (
        (0.75, [640, 100, 10]),
        (0.4, [200, 100, 50, 10]),
        (0.6, [640]),
    ):
        assert_same_rows(
            _build_mix_plan(docs, {"a": 1}, total_share=share)
            .take(docs)
            .select("size"),
            zip(sizes),
        )


def test_edge_case_rows_get_expected_copy_counts(spark):
    rows = [
        (1, ["a"], 5),
        (1, ["a"], 5),
        (None, ["a"], None),
        (2, None, 7),
        (3, [], 7),
        (4, ["b"], 7),
        (5, ["c"], 0),
    ]
    docs = create_df(spark, rows, SIZED_DOC_SCHEMA).withColumns(
        {"copies": lit("own"), "pattern": lit("own")}
    )
    sampled_df = _build_mix_plan(docs, {"a": 1, "c": 1}).take(docs)
    assert sampled_df.columns == docs.columns
    assert_same_rows(sampled_df, [(*row, "own", "own") for row in rows[:3] * 2])
    with pytest.raises(ValueError, match="max_patterns"):
        _build_mix_plan(docs, {"a": 1}, max_patterns=2)
