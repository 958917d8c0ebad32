"""Test the operators against brute-force results on skewed random data, where one hot key has a third of the rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby, permutations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lag, lead, md5, struct

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    get_executed_plan,
    collect_sorted_rows,
)
from tunelake import workspace
from tunelake.operators import (
    asof,
    combine,
    cooccurrence,
    graph,
    history,
    intervals,
    ordered,
    ranking,
    sessions,
)
from tunelake.operators.communities import find_communities
from tunelake.operators.fuzzy import join_within_edits
from tunelake.operators.markov import reach_probability
from tunelake.operators.minhash import similar_sets
from tunelake.operators.products import top_products
from tunelake.operators.tiles import tiled_pairs

START = at("2024-03-10 00:00")
EVENT_SCHEMA = "key int, ts timestamp_ntz, amount long"


def random_events(seed: int, count: int = 400) -> list[tuple]:
    """Generate distinct events on a five-minute grid, so that ties and exact boundary gaps are common."""
    rng = random.Random(seed)

    def make_event() -> tuple:
        key = 0 if rng.random() < 1 / 3 else rng.randrange(1, 30)
        return (
            key,
            START + timedelta(minutes=5 * rng.randrange(300)),
            rng.randrange(-2, 4),
        )

    return sorted({make_event() for _ in range(count)})


def group_by_key(events: list[tuple]) -> dict[int, list[tuple]]:
    return {key: list(group) for key, group in groupby(events, lambda event: event[0])}


@pytest.mark.parametrize(
    "operator, shift", [(ordered.with_previous, lag), (ordered.with_next, lead)]
)
def test_previous_and_next_match_window_lag_and_lead(spark, operator, shift):
    events_df = create_df(
        spark,
        [*random_events(1), (0, None, 1), (0, None, 2), (None, START, 1)],
        EVENT_SCHEMA,
    )
    key_window = Window.partitionBy("key").orderBy(asc_nulls_last("ts"), "amount")
    actual = operator(events_df, ["key"], ["ts", "amount"], ordered.hourly()).toDF(
        *events_df.columns, "other"
    )
    expected = events_df.withColumn(
        "other", shift(struct("ts", "amount")).over(key_window)
    )
    assert_same_rows(
        *(
            df.select(*events_df.columns, "other.ts", "other.amount")
            for df in (actual, expected)
        )
    )


def test_with_next_supports_multiple_offsets_across_buckets(spark):
    events_df = create_df(spark, random_events(1, 1500), EVENT_SCHEMA)
    key_window = Window.partitionBy("key").orderBy("ts", "amount")
    actual = ordered.with_next(
        events_df, ["key"], ["ts", "amount"], ordered.hourly(), ["a", "b", "c"]
    )
    lead_cols = (
        lead(name, offset).over(key_window)
        for offset in (1, 2, 3)
        for name in ("ts", "amount")
    )
    assert_same_rows(
        actual.select(*events_df.columns, "a.*", "b.*", "c.*").collect(),
        events_df.select("*", *lead_cols),
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregates_match_window_aggregates(spark, aggregate):
    events_df = create_df(spark, random_events(2), EVENT_SCHEMA)
    actual = ordered.with_running_aggregate(
        events_df, ["key"], ["ts"], ordered.hourly(), aggregate, {"so_far": "amount"}
    )
    assert_same_rows(
        actual,
        events_df.select(
            "*", aggregate("amount").over(Window.partitionBy("key").orderBy("ts"))
        ),
    )


def test_dense_ids_do_not_depend_on_partitioning(spark):
    names_df = spark.range(300).select(md5(col("id").cast("string")).alias("name"))
    first, second = (
        collect_sorted_rows(
            ordered.with_dense_ids(names_df.repartition(n), ["name"], "id")
        )
        for n in (1, 7)
    )
    assert first == second
    assert sorted(dense_id for _, dense_id in first) == list(range(300))


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_match_within_tolerance(spark, forward):
    left_rows = random_events(3, 150)
    right_rows = random_events(4)
    tolerance = timedelta(minutes=90)

    def find_nearest(key, ts) -> tuple:
        candidates = [
            ((t - ts) if forward else (ts - t), t, amount)
            for k, t, amount in right_rows
            if k == key
        ]
        return min(
            (c for c in candidates if timedelta(0) <= c[0] <= tolerance),
            default=[None] * 3,
        )[1:]

    joined_df = asof.join_as_of(
        create_df(spark, left_rows, EVENT_SCHEMA),
        create_df(spark, right_rows * 2, EVENT_SCHEMA),
        ["key"],
        forward,
        tolerance,
    )
    expected = [(key, ts, *find_nearest(key, ts)) for key, ts, _ in left_rows]
    assert_same_rows(
        joined_df.select("key", "ts", "match.ts", "match.amount"), expected
    )


def test_sessions_split_only_when_inactivity_exceeds_gap(spark):
    events = random_events(5)
    gap = timedelta(minutes=30)
    expected = []
    for key, group in group_by_key(events).items():
        starts = [
            i
            for i in range(len(group))
            if i == 0 or group[i][1] - group[i - 1][1] > gap
        ]
        for session_number, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(group)]), start=1
        ):
            expected.append(
                (
                    key,
                    session_number,
                    group[start][1],
                    group[end - 1][1],
                    sum(e[2] for e in group[start:end]),
                )
            )
    assert_same_rows(
        sessions.sessionize(
            create_df(spark, events, EVENT_SCHEMA), ["key"], gap, {"amount": F.sum}
        ),
        expected,
    )


def test_runs_are_numbered_across_hour_boundaries(spark):
    events = sorted(
        {
            (key, ts): (key, ts, amount % 2) for key, ts, amount in random_events(6)
        }.values()
    )
    runs = {
        key: [list(run) for _, run in groupby(group, lambda e: e[2])]
        for key, group in group_by_key(events).items()
    }
    expected = [
        (key, n, run[0][2], run[0][1], len(run))
        for key in runs
        for n, run in enumerate(runs[key])
    ]
    segments_df = history.build_run_segments(
        create_df(spark, events, EVENT_SCHEMA), ["key"], "amount"
    )
    assert_same_rows(
        history.number_runs(segments_df, ["key"], "amount").drop("next"), expected
    )


def test_observations_are_deduplicated_only_on_days_without_changes(spark):
    def make_day_events(key, day_offset, *amounts) -> list[tuple]:
        return [
            (key, START + timedelta(days=day_offset, hours=hour), amount)
            for hour, amount in enumerate(amounts)
        ]

    unchanged = [make_day_events(0, 0, 1, 1, 1), make_day_events(None, 1, None, None)]
    changed = make_day_events(0, 1, 1, 2, 2) + make_day_events(1, 1, 1, None, 1)
    actual = history.drop_redundant_observations(
        create_df(spark, [*unchanged[0], *unchanged[1], *changed], EVENT_SCHEMA),
        ["key"],
    )
    assert_same_rows(actual, [unchanged[0][0], unchanged[1][0], *changed])


def test_salted_join_matches_regular_join(spark):
    events_df = create_df(spark, random_events(7), EVENT_SCHEMA)
    lookup_df = create_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key int, label string"
    )
    assert_same_rows(
        combine.join_salted(events_df, lookup_df, ["key"], ordered.hourly()),
        events_df.join(lookup_df, "key"),
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    events = random_events(8)
    top_df = ranking.top_per_group(
        create_df(spark, events, EVENT_SCHEMA), ["key"], ["ts", "amount"], 2
    )
    assert_same_rows(
        top_df,
        [
            (*e, n)
            for group in group_by_key(events).values()
            for n, e in enumerate(group[:2], start=1)
        ],
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_overlapping_pair_counts_match_brute_force(spark):
    rng = random.Random(9)
    spans = [
        (rng.randrange(3), *(date(2025, 1, rng.randrange(1, 9)) for _ in range(2)))
        for _ in range(90)
    ]
    pair_counts = Counter(
        a[0]
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and max(a[1], b[1]) < min(a[2], b[2])
    )
    intervals_df = create_df(
        spark, [*spans, (0, None, date(2025, 1, 9))], "key int, since date, until date"
    )
    assert_same_rows(
        intervals.overlapping_pairs(intervals_df, "key", "since", "until"),
        pair_counts.items(),
    )


def test_active_intervals_are_counted_across_periods(spark):
    rng = random.Random(10)
    spans = [
        (start := rng.randrange(-30, 60), start + rng.randrange(1, 35))
        for _ in range(200)
    ]
    start_counts = Counter(start for start, _ in spans)
    expected = [
        (point, count, sum(a <= point < b for a, b in spans))
        for point, count in start_counts.items()
    ]
    actual = intervals.count_active_at_starts(
        create_df(spark, spans, "start long, end long"), period=10
    )
    assert_same_rows(actual.drop("period"), expected)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance_join_finds_all_pairs(spark, edits):
    rng = random.Random(11)
    words = sorted(
        {"".join(rng.choices("ab\U0001f3b5", k=rng.randrange(9))) for _ in range(220)}
    )
    words_df = create_df(spark, [(1, word) for word in words], "key int, a string")
    joined_df = join_within_edits(
        words_df, words_df.toDF("key", "b"), ["key"], "a", "b", edits
    )
    expected = [
        (a, b, distance)
        for a in words
        for b in words
        if (distance := edit_distance(a, b)) <= edits
    ]
    assert_same_rows(joined_df.select("a", "b", "distance").distinct(), expected)


def random_baskets(seed: int, sizes: list[int]) -> list[list[int]]:
    rng = random.Random(seed)
    return [sorted(rng.sample(range(60), size)) for size in sizes]


def create_membership_df(spark, baskets: list[list[int]]):
    return create_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "group long, item long",
    )


def test_tiled_pairs_emits_each_pair_once_per_group(spark):
    baskets = random_baskets(12, [1, 2, 5, 50])
    expected = [pair for basket in baskets for pair in combinations(basket, 2)]
    assert_same_rows(
        tiled_pairs(create_membership_df(spark, baskets), tile=8), expected
    )


@pytest.mark.parametrize("long_baskets", [0, 1, 200])
def test_top_cooccurrences_are_exact_without_exploding_large_baskets(
    spark, long_baskets
):
    baskets = random_baskets(13, [1, 2, 3, 6] * 25 + [40] * long_baskets)
    cooccurrences = defaultdict(list)
    for (item, other), support in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        if support >= 2:
            cooccurrences[item].append((-support, other))
    expected = [
        (item, o, -s, n)
        for item, candidates in cooccurrences.items()
        for n, (s, o) in enumerate(sorted(candidates)[:3], 1)
    ]
    exploded_basket_counts = []

    def tiled_pairs_spy(members, tile):
        exploded_basket_counts.append(members.select("group").distinct().count())
        return tiled_pairs(members, tile)

    with mock.patch.object(cooccurrence, "tiled_pairs", tiled_pairs_spy):
        assert_same_rows(
            cooccurrence.top_partners(
                create_membership_df(spark, baskets), 3, long_basket=10
            ),
            expected,
        )
    assert exploded_basket_counts == [len(baskets) - long_baskets]


@pytest.mark.parametrize("block", [1000, 25])
def test_top_dot_products_are_exact_for_single_and_multiple_blocks(spark, block):
    rng = np.random.default_rng(16)
    queries = rng.integers(-2, 3, (30, 3))
    items = rng.integers(-1, 2, (90, 3)) * rng.integers(1, 5, (90, 1))
    exclusion_mask = rng.random((30, 90)) < 0.3
    exclusion_mask[0], exclusion_mask[1] = True, np.arange(90) >= 2
    scores = np.where(exclusion_mask, -np.inf, queries @ items.T)
    top_items = np.argsort(-scores, kind="stable")[:, :4]
    ranked = [
        (q, item, scores[q, item], n)
        for q in range(30)
        for n, item in enumerate(top_items[q], start=1)
    ]

    vector_dfs = (
        create_df(spark, enumerate(matrix.tolist()), "id int, vector array<double>")
        for matrix in (queries, items)
    )
    actual = top_products(
        *vector_dfs,
        4,
        create_df(spark, np.argwhere(exclusion_mask).tolist(), "query int, item int"),
        block,
    )
    assert_same_rows(actual, [row for row in ranked if np.isfinite(row[2])])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(14).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 260), 500)
    ]
    assert_same_rows(
        graph.connected_components(create_df(spark, edges, "src long, dst long")),
        expected,
    )


def test_page_rank_matches_power_iteration_with_dangling_nodes(spark):
    weights = (
        np.random.default_rng(15).integers(0, 4, (8, 8)) * (np.arange(8) > 1)[:, None]
    )
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(8, 1 / 8) for row in weights]
    )
    scores = np.full(8, 1 / 8)
    for _ in range(4):
        scores = 0.15 / 8 + 0.85 * scores @ transition_matrix
    edges_df = create_df(
        spark,
        [(*pair, w) for pair, w in np.ndenumerate(weights) if w],
        "src long, dst long, weight long",
    )
    assert_same_rows(
        graph.page_rank(spark.range(8), edges_df, 4), enumerate(scores.tolist())
    )


@pytest.mark.parametrize("block", [1000, 1])
def test_reach_probability_with_cycles_and_absorbing_states(spark, block):
    transitions = [
        ("a", "goal", 0.5),
        ("a", "b", 0.01),
        ("b", "a", 0.01),
        ("b", "trap", 0.5),
        ("trap", "trap", 1.0),
    ]
    transitions_df = create_df(
        spark,
        [*transitions, ("goal", "a", 1.0)],
        "src string, dst string, share double",
    )
    prob_from_a = 0.5 / (1 - 0.01 * 0.01)
    assert_same_rows(
        reach_probability(transitions_df, "goal", block),
        [("goal", 1.0), ("a", prob_from_a), ("b", prob_from_a / 100)],
    )


def test_reach_probability_on_long_random_walk_and_low_probability_chain(spark):
    random_walk = [
        (str(n), str(n + step), 0.5) for n in range(1, 1200) for step in (-1, 1)
    ]
    low_prob_chain = [
        (f"far {n}", f"far {n - 1}" if n else "1200", 1e-20) for n in range(7)
    ]
    transitions_df = create_df(
        spark, random_walk + low_prob_chain, "src string, dst string, share double"
    )
    expected = {str(n): n / 1200 for n in range(1, 1201)} | {
        f"far {n}": 1e-20 ** (n + 1) for n in range(7)
    }
    assert dict(reach_probability(transitions_df, "1200").collect()) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_member_common_to_all_sets_does_not_make_them_similar(spark):
    sets = {f"lone {n}": {0, *range(100 * n, 100 * n + 12)} for n in range(1, 60)}
    sets |= {"twin a": set(range(40)), "twin b": set(range(10, 50))}
    members_df = create_df(
        spark,
        [(name, member) for name in sets for member in sets[name]],
        "item string, member long",
    )
    assert collect_sorted_rows(similar_sets(members_df, 0.25)) == [
        ("twin a", "twin b", 40, 40, pytest.approx(0.6, abs=0.1))
    ]


def test_finds_one_community_per_disjoint_clique(spark):
    memberships = [
        (f"{clique} {repeat}", 4 * clique + n)
        for clique in range(300)
        for repeat in range(3)
        for n in range(4)
    ]
    result = find_communities(create_df(spark, memberships, "group string, node long"))
    members = defaultdict(list)
    for node, community, _ in collect_sorted_rows(result.rows):
        members[community].append(node)
    assert sorted(members.values()) == np.arange(1200).reshape(300, 4).tolist()
    assert result.modularity == pytest.approx(1 - 1 / 300)


def test_modularity_is_locally_optimal_when_groups_span_many_communities(spark):
    rng = np.random.default_rng(3)
    groups = [
        range(4 * clique, 4 * clique + 4) for clique in range(24) for _ in range(12)
    ]
    groups += [
        rng.choice(120, size, replace=False).tolist() for size in [60] * 4 + [3] * 30
    ]
    adjacency = np.zeros((120, 120))
    for group in groups:
        adjacency[np.ix_(group, group)] += (1 - np.eye(len(group))) / (len(group) + 15)
    modularity_matrix = (
        adjacency - np.outer(adjacency.sum(0), adjacency.sum(0)) / adjacency.sum()
    ) / adjacency.sum()

    memberships = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    result = find_communities(create_df(spark, memberships, "group long, node long"))
    assignments = np.zeros((120, 120))
    for node, community, _ in collect_sorted_rows(result.rows):
        assignments[node, community] = 1
    community_modularity = assignments.T @ modularity_matrix @ assignments
    node_gains = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ assignments
    assert max(assignments[list(group)].any(0).sum() for group in groups) > 16
    assert result.modularity == pytest.approx(community_modularity.trace())
    assert (node_gains.max(1) - (node_gains * assignments).sum(1)).max() < 1e-9
    assert np.triu(community_modularity, 1).max() < 1e-9


def test_community_detection_iterations_do_not_shuffle_memberships(spark):
    memberships = [
        (3 * clique + repeat, 2 * clique + n)
        for clique in range(5)
        for repeat in range(3)
        for n in range(2)
    ]
    with mock.patch.object(
        workspace, "materialize", wraps=workspace.materialize
    ) as materialize_spy:
        result = find_communities(
            create_df(spark, memberships, "group long, node long")
        )
    assert result.modularity == pytest.approx(1 - 1 / 5)
    assert not any(
        "Exchange hashpartitioning(group" in get_executed_plan(call.args[0])
        for call in materialize_spy.call_args_list
    )
    assert not spark.catalog.listTables(pattern="scratch_*")


def test_finds_communities_with_auto_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    memberships = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (2, "d"),
        (3, "alone"),
        (None, "a"),
        (None, "c"),
    ]
    communities_df = find_communities(
        create_df(session, memberships, "group long, node string")
    ).rows
    summary_df = (
        communities_df.groupBy("community")
        .agg(F.min("node"), F.max("node"), F.sum("loyalty"))
        .drop("community")
    )
    assert_same_rows(summary_df, [("a", "b", 2.0), ("c", "d", 2.0)])
