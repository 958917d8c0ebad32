"""Test the models against independent baselines on holdout weeks, and on synthetic data with known ground truth."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, substring_index

from tests.support import (
    LISTEN_SCHEMA,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from tunelake import schemas
from tunelake.cli import discover_queries
from tunelake.functions import clock
from tunelake.learning import (
    abuse,
    forecast,
    queries,
    recommend,
    retention,
    segments,
    skips,
    taste,
)
from tunelake.learning.queries import LAST_TWO_WEEKS_CUTOFF, LAST_WEEK_CUTOFF
from tunelake.sources.datasets import read_table
from tunelake.specs import load_sql

MODELS = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
}
SONG_KEY = ["artist", "song"]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_predicts(predictions, ground_truth, label_col: str, max_bias: float) -> None:
    """Assert that scores are probabilities with at least the baseline's AUC and a mean bias within ``max_bias``.

    ``ground_truth`` must match ``predictions``, with a ``baseline`` column in place of ``score``.
    """
    predictions = predictions.toArrow()
    assert_same_rows(predictions.drop(["score"]), ground_truth.drop(["baseline"]))
    merged_pdf = predictions.to_pandas().merge(ground_truth.to_pandas())
    assert merged_pdf["score"].between(0, 1).all()
    model_auc, baseline_auc = (
        roc_auc(merged_pdf[name], merged_pdf[label_col])
        for name in ("score", "baseline")
    )
    assert model_auc >= baseline_auc
    assert abs(merged_pdf["score"].mean() - merged_pdf[label_col].mean()) <= max_bias


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", MODELS)
def test_models_return_finite_values_on_sparse_or_empty_data(
    spark, exports, side_by_side, name, tables
):
    result_pdf = side_by_side(
        lambda name, tables: MODELS[name](spark, exports[tables]).toArrow().to_pandas()
    )
    assert len(result_pdf) or tables == "empty"
    assert np.isfinite(
        result_pdf.drop(columns="loyalty", errors="ignore").select_dtypes("number")
    ).all(axis=None)


def test_churn_auc_meets_recency_baseline(spark, exports):
    truth_sql = """
        SELECT userid, count(*) FILTER (ts < '2024-12-30') AS recent_plays, max(ts) < '2024-12-30' AS churned,
               -epoch(max(ts) FILTER (ts < '2024-12-30')) AS baseline
        FROM listen_events WHERE userid <> 0 AND ts >= '2024-12-16' AND ts < '2025-01-13'
        GROUP BY userid HAVING recent_plays > 0
    """
    assert_predicts(
        queries.predict_churn(spark, exports["large"]),
        run_sql(exports["large"], truth_sql),
        "churned",
        0.1,
    )


def test_upgrade_auc_meets_activity_baseline(spark, exports):
    truth_sql = """
        SELECT userid, count(level) FILTER (ts < '2024-12-30') AS recent_views,
               count(*) FILTER (ts >= '2024-12-30' AND page = 'Submit Upgrade') > 0 AS upgraded,
               recent_views AS baseline
        FROM page_view_events WHERE userid <> 0 AND ts >= '2024-12-16' AND ts < '2025-01-13'
        GROUP BY userid HAVING last(level ORDER BY ts, level) FILTER (ts < '2024-12-30' AND level IS NOT NULL) = 'free'
    """
    predictions_df = queries.predict_upgrade(spark, exports["large"])
    assert_predicts(
        predictions_df, run_sql(exports["large"], truth_sql), "upgraded", 0.06
    )


def test_skip_auc_meets_per_song_skip_rate_baseline(spark, exports):
    truth_sql = f"""
        SELECT sessionid, ts, artist, song, skipped,
               coalesce(avg(earlier) OVER (PARTITION BY artist, song), avg(earlier) OVER ()) AS baseline
        FROM (SELECT *, if(ts < '2025-01-06', skipped::INT, NULL) AS earlier FROM ({load_sql("consecutive_plays")}))
        WHERE skipped IS NOT NULL
        QUALIFY ts >= '2025-01-06'
    """
    assert_predicts(
        queries.predict_skips(spark, exports["large"]),
        run_sql(exports["large"], truth_sql),
        "skipped",
        0.1,
    )


def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, exports
):
    plays_sql = """
        SELECT DISTINCT userid, artist, song, ts < '2025-01-06' FROM listen_events
        WHERE userid <> 0 AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    listener_counts = defaultdict(int)
    for user, artist, song, is_train in collect_sorted_rows(
        run_sql(exports["large"], plays_sql)
    ):
        (train if is_train else holdout)[user].add((artist, song))
        listener_counts[artist, song] += is_train
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    recommended = defaultdict(set)
    scores = defaultdict(list)
    for user, _, artist, song, score in collect_sorted_rows(
        queries.recommend_songs(spark, exports["large"])
    ):
        recommended[user].add((artist, song))
        scores[user].append(score)

    assert recommended.keys() == train.keys()
    assert all(
        len(recommended[user] - train[user]) == 10
        and scores[user] == sorted(scores[user])[::-1]
        for user in train
    )
    baseline = {
        user: [s for s in popular_songs[: len(played) + 10] if s not in played][:10]
        for user, played in train.items()
    }
    hits = [
        sum(len(holdout[user].intersection(top_k[user])) for user in train)
        for top_k in (recommended, baseline)
    ]
    assert hits[0] >= 1.2 * hits[1]


def test_recommends_all_unplayed_songs_when_fewer_than_k_remain(spark):
    plays = [(5, song) for song in range(30)] + [(6, song) for song in range(27)]
    rows = [
        {"userid": user, "ts": at("2025-01-01"), "artist": "Abe", "song": str(song)}
        for user, song in plays
    ]
    recommended_df = recommend.recommend_songs(
        create_df(spark, rows, LISTEN_SCHEMA), LAST_WEEK_CUTOFF
    ).rows
    assert_same_rows(
        recommended_df.select("userid", "song"), [(6, "27"), (6, "28"), (6, "29")]
    )


@pytest.mark.parametrize("tables", ["small", "large"])
def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, exports, tables):
    counts_sql = (
        "SELECT level, date_trunc('hour', ts), count(*) FROM listen_events GROUP BY ALL"
    )
    plays = defaultdict(
        int,
        {
            row[:2]: row[2]
            for row in collect_sorted_rows(run_sql(exports[tables], counts_sql))
        },
    )
    rows = collect_sorted_rows(queries.forecast_hourly_plays(spark, exports[tables]))
    assert len(rows) == 336 and all(
        actual == plays[level, hour] and predicted >= 0
        for level, hour, actual, predicted in rows
    )
    baseline_error = sum(
        abs(plays[level, hour - clock.WEEK] - actual) for level, hour, actual, _ in rows
    )
    assert (
        sum(abs(predicted - actual) for _, _, actual, predicted in rows)
        <= baseline_error
    )


@pytest.mark.parametrize("burst_at", ["2024-12-28 14:10", "2025-01-05 23:59"])
def test_forecast_is_robust_to_duplicate_burst_and_outlier_timestamps(
    spark, exports, burst_at
):
    listens_df = read_table(spark, exports["large"], schemas.LISTENS).select(
        "ts", "level"
    )
    burst_df = spark.range(listens_df.count() // 2).select(
        clock.at(at(burst_at)), lit("paid")
    )
    outliers_df = spark.range(3000).select(
        clock.at(at("2024-12-01")) - col("id") * lit(7 * clock.HOUR), lit("free")
    )
    clean_metrics = forecast.forecast_hourly_plays(listens_df, LAST_WEEK_CUTOFF).quality
    noisy_metrics = forecast.forecast_hourly_plays(
        listens_df.union(burst_df).union(outliers_df), LAST_WEEK_CUTOFF
    ).quality
    assert noisy_metrics["forecast_error"] <= min(
        1.02 * clean_metrics["forecast_error"], clean_metrics["baseline_error"]
    )


CUTOFF_MODELS = {
    "churn": (
        retention.predict_churn,
        schemas.LISTENS,
        LAST_TWO_WEEKS_CUTOFF,
        ["userid", "score"],
    ),
    "upgrade": (
        retention.predict_upgrade,
        schemas.PAGE_VIEWS,
        LAST_TWO_WEEKS_CUTOFF,
        ["userid", "score"],
    ),
    "forecast": (
        forecast.forecast_hourly_plays,
        schemas.LISTENS,
        LAST_WEEK_CUTOFF,
        ["level", "hour_start", "forecast"],
    ),
    "recommend": (
        recommend.recommend_songs,
        schemas.LISTENS,
        LAST_WEEK_CUTOFF,
        ["userid", *SONG_KEY],
    ),
}


@pytest.mark.parametrize("name", CUTOFF_MODELS)
def test_holdout_events_do_not_leak_into_predictions(
    spark, exports, side_by_side, name
):
    def run(name):
        model, table, cutoff, columns = CUTOFF_MODELS[name]
        events_df = read_table(spark, exports["small"], table)
        input_dfs = (events_df, events_df.where(col("ts") < clock.at(cutoff)))
        return [model(df, cutoff).rows.select(columns).toArrow() for df in input_dfs]

    assert_same_rows(*side_by_side(run))


def test_skip_score_is_independent_of_other_holdout_plays(spark, exports):
    listens_df = read_table(spark, exports["small"], schemas.LISTENS)
    is_sampled = col("sessionid") % 2 == 0
    subset_df = listens_df.where(is_sampled | (col("ts") < clock.at(LAST_WEEK_CUTOFF)))
    assert_same_rows(
        *(
            skips.predict_skips(df, LAST_WEEK_CUTOFF).rows.where(is_sampled)
            for df in (listens_df, subset_df)
        )
    )


@pytest.mark.parametrize("tables", ["small", "large"])
def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, exports, tables):
    users_pdf = queries.segment_listeners(spark, exports[tables]).toPandas()
    features = np.column_stack(
        [np.log(users_pdf["plays"]), users_pdf[list(segments.SHARE_FEATURES)]]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        labels = np.random.default_rng(seed).integers(0, 6, len(features))
        for _ in range(100):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    segment_ids = users_pdf["segment"].to_numpy()
    assert set(segment_ids) == set(range(6))
    assert (
        compute_squared_distances(segment_ids).argmin(axis=1) == segment_ids
    ).mean() >= 0.95
    assert compute_squared_distances(segment_ids)[
        np.arange(len(segment_ids)), segment_ids
    ].sum() <= 1.2 * min(map(compute_kmeans_inertia, range(10)))


@pytest.fixture(scope="module")
def history_and_later_moves(spark, exports):
    """Return the listens before the holdout week, and that week's song transitions between different artists."""
    history_df = read_table(spark, exports["large"], schemas.LISTENS).where(
        col("ts") < clock.at(LAST_WEEK_CUTOFF)
    )
    transitions_sql = f"FROM ({load_sql('consecutive_plays')}) WHERE ts >= '2025-01-06' AND artist <> next_artist ORDER BY ALL"
    return history_df, run_sql(exports["large"], transitions_sql).to_pandas()


def test_next_song_embedding_is_more_similar_than_random_song(history_and_later_moves):
    history_df, transitions_pdf = history_and_later_moves
    embeddings_pdf = taste.song_embeddings(history_df).toPandas()
    transitions_pdf = transitions_pdf.merge(embeddings_pdf).merge(
        embeddings_pdf.add_prefix("next_")
    )
    vectors = np.stack(transitions_pdf["vector"])
    next_vectors = np.stack(transitions_pdf["next_vector"])
    shuffled_vectors = np.random.default_rng(0).permutation(next_vectors)
    assert (
        (vectors * next_vectors).sum(axis=1) > (vectors * shuffled_vectors).sum(axis=1)
    ).mean() > 0.7


def test_holdout_transitions_mostly_stay_within_community(history_and_later_moves):
    history_df, transitions_pdf = history_and_later_moves
    community_by_artist = (
        taste.artist_communities(history_df)
        .rows.toPandas()
        .set_index("artist")["community"]
    )
    communities = transitions_pdf["artist"].map(community_by_artist)
    next_communities = transitions_pdf["next_artist"].map(community_by_artist)
    chance_rate = (communities.value_counts(normalize=True) ** 2).sum()
    assert (communities == next_communities).mean() > max(0.5, 4 * chance_rate)


@pytest.fixture(scope="module")
def three_genres(spark):
    """Return single-genre sessions plus one isolated song. An artist's first letter identifies the genre."""
    rng, start = random.Random(6), at("2025-01-01")
    plays = [
        {
            "sessionid": session_id,
            "ts": start + position * clock.MINUTE,
            "artist": f"{genre}{rng.randrange(6)}",
            "song": song,
        }
        for session_id, genre in enumerate("abc" * 30)
        for position, song in enumerate(rng.choices("xyz", k=8))
    ]
    return create_df(
        spark, [*plays, {"artist": "solo", "song": "x"}, {}], LISTEN_SCHEMA
    )


def test_same_genre_songs_have_similar_embeddings(three_genres):
    embeddings_df = taste.song_embeddings(three_genres, dimensions=4)
    assert [
        np.linalg.norm(row.vector) for row in embeddings_df.collect()
    ] == pytest.approx([1] * 55, abs=1e-5)
    assert {
        row.artist[0]
        for row in taste.similar_songs(embeddings_df, "b0", "x", size=17).collect()
    } == {"b"}


def test_same_genre_artists_form_one_community(three_genres):
    communities_df = taste.artist_communities(three_genres).rows
    summary_df = communities_df.selectExpr(
        "left(artist, 1)", "left(community, 1)", "community_artists", "loyalty"
    ).distinct()
    assert_same_rows(
        summary_df, [*((genre, genre, 6, 1.0) for genre in "abc"), ("s", "s", 1, None)]
    )


def test_niche_genres_are_not_merged_into_popular_community(spark):
    rng = random.Random(8)
    genres = {"popular": (300, 1500), **{f"niche {i}": (30, 45) for i in range(10)}}
    sessions = [
        [f"{genre}/{artist}" for artist in rng.sample(range(num_artists), 10)]
        for genre, (num_artists, num_sessions) in genres.items()
        for _ in range(num_sessions)
    ]
    sessions += [["popular/0", f"niche {i}/0"] for i in range(10)]
    sessions.append(sorted({artist for session in sessions for artist in session}))
    plays = [
        {"sessionid": session_id, "artist": artist}
        for session_id, session in enumerate(sessions)
        for artist in session
    ]
    communities_df = taste.artist_communities(
        create_df(spark, plays, LISTEN_SCHEMA)
    ).rows
    summary_df = communities_df.select(
        substring_index("artist", "/", 1), "community", "community_artists"
    ).distinct()
    assert_same_rows(
        summary_df.drop("community"),
        [(genre, num_artists) for genre, (num_artists, _) in genres.items()],
    )


def test_flags_only_injected_abusive_accounts(spark):
    """All accounts and attacks in this test are synthetic."""
    rng, start = random.Random(7), at("2025-01-01")
    farming_user = 901
    shared_user = 902
    compromised_user = 50

    def make_session(
        user: int,
        start_ts,
        num_plays: int,
        interval_seconds: int = 200,
        **overrides: object,
    ) -> list[dict]:
        defaults = {
            "userid": user,
            "sessionid": rng.randrange(10**9),
            "duration": 200.0,
            "lat": 40.0,
            "lon": -70.0,
        }
        timestamps = (
            start_ts + timedelta(seconds=n * interval_seconds) for n in range(num_plays)
        )
        return [
            {**defaults, "ts": ts, "artist": str(rng.randrange(200)), **overrides}
            for ts in timestamps
        ]

    listens = make_session(farming_user, start, 2000, interval_seconds=35, artist="own")
    for user in range(10, 110):
        listens += [
            play
            for day in range(3)
            for play in make_session(
                user, start + day * clock.DAY, rng.randrange(3, 20)
            )
        ]
    for member in range(12):
        listens += make_session(
            shared_user,
            start + member * clock.MINUTE,
            5,
            lon=10.0 * member,
            city=str(member),
        )
    logins = [
        {"userid": compromised_user, "ts": start + n * clock.MINUTE, "success": n == 20}
        for n in range(21)
    ]
    page_views = [
        {"userid": compromised_user, "ts": start + clock.HOUR, "page": "Settings"}
    ]

    tables = zip(
        (listens, page_views, logins), map(schemas.export_schema, schemas.EVENT_SCHEMAS)
    )
    scored_df = abuse.detect_abusive_accounts(
        *(create_df(spark, rows, schema) for rows, schema in tables)
    ).rows
    flagged_df = scored_df.where("suspicion IS NOT NULL").select("userid", "suspicion")
    assert_same_rows(
        flagged_df,
        [
            (farming_user, "farming"),
            (shared_user, "sharing"),
            (compromised_user, "takeover"),
        ],
    )
