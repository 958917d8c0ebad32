"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_sorted_rows, run_sql
from tunelake.analytics import artists, queries
from tunelake.specs import load_sql

ALL_EXPORTS = pytest.mark.parametrize("tables", ["small", "large", "awkward", "empty"])


@pytest.fixture
def estimated_and_exact(spark, exports, side_by_side):
    def compare(query, sql_name: str) -> tuple[dict, dict]:
        def run(tables):
            results = (
                query(spark, exports[tables]),
                run_sql(exports[tables], load_sql(sql_name)),
            )
            return [
                {row[:2]: row[2:] for row in collect_sorted_rows(result)}
                for result in results
            ]

        return side_by_side(run)

    return compare


@ALL_EXPORTS
def test_listener_counts_are_exact_below_sketch_capacity(estimated_and_exact, tables):
    estimated, exact = estimated_and_exact(
        queries.approx_artist_listeners, "exact_artist_listeners"
    )
    assert estimated == exact


def test_high_cardinality_estimate_is_accurate_with_bounded_sketch_size(spark):
    listens = spark.range(600_000).selectExpr(
        "'Abe' AS artist",
        "id % 200000 + 1 AS userid",
        "make_timestamp_ntz(2025, 1, 1 + id % 3, 0, 0, 0) AS ts",
    )
    sketches = artists.daily_listener_sketches(listens)
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 2**17
    estimates = [
        row[1:] for row in collect_sorted_rows(artists.listeners_by_period(sketches))
    ]
    assert estimates == [
        (period, 600_000, pytest.approx(200_000, rel=0.05))
        for period in ("2025-01", "all")
    ]


@ALL_EXPORTS
def test_lag_quantiles_are_observed_values_within_rank_tolerance(
    estimated_and_exact, tables
):
    estimated, exact = estimated_and_exact(
        queries.approx_arrival_lag_quantiles, "sorted_arrival_lags"
    )
    assert estimated.keys() == exact.keys()
    for group, (count, min_lag, *quantiles, max_lag) in estimated.items():
        (lags,) = exact[group]
        assert (count, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


@ALL_EXPORTS
def test_audience_overlap_finds_similar_pairs_and_excludes_dissimilar_pairs(
    estimated_and_exact, tables
):
    estimated, exact = estimated_and_exact(
        queries.approx_artist_audience_overlap, "exact_audience_overlap"
    )
    assert estimated.keys() <= exact.keys()
    similar_pairs = [pair for pair in exact if exact[pair][2] >= 0.35]
    assert sum(pair in estimated for pair in similar_pairs) >= 0.9 * len(similar_pairs)
    assert sum(
        abs(estimated[pair][2] - exact[pair][2]) <= 0.1 for pair in estimated
    ) >= 0.95 * len(estimated)
    for pair, (*audience_sizes, overlap) in estimated.items():
        assert tuple(audience_sizes) == exact[pair][:2] and 0.25 <= overlap <= 1
