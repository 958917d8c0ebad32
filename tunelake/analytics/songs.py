"""Song metrics derived from play sequences within sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    posexplode,
    sqrt,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import SONG_KEY, all_not_null
from tunelake.operators.cooccurrence import MIN_SHARED, top_partners
from tunelake.operators.graph import page_rank
from tunelake.operators.ordered import hourly, with_next

PLAY_KEY = ("sessionid", "ts", *SONG_KEY)


def consecutive_plays(listens: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Deduplicate plays, applying ``agg_exprs`` per play, and add the session's next play as the struct ``next``."""
    valid = listens.filter(all_not_null(*PLAY_KEY))
    plays = (
        valid.groupBy(*PLAY_KEY).agg(*agg_exprs)
        if agg_exprs
        else valid.select(*PLAY_KEY).distinct()
    )
    return with_next(plays, ["sessionid"], ["ts", *SONG_KEY], hourly())


def nearby_plays(listens: DataFrame, max_distance: int) -> DataFrame:
    """Pair each distinct play with up to ``max_distance`` following plays in its session, with their ``distance``."""
    plays = listens.filter(all_not_null(*PLAY_KEY)).select(*PLAY_KEY).distinct()
    lead_cols = [f"next_{offset}" for offset in range(1, max_distance + 1)]
    return (
        with_next(plays, ["sessionid"], ["ts", *SONG_KEY], hourly(), lead_cols)
        .select(*SONG_KEY, posexplode(array(*lead_cols)).alias("between", "other"))
        .filter(all_not_null("other"))
        .select(*SONG_KEY, col("between") + 1, "other.artist", "other.song")
        .toDF(*SONG_KEY, "distance", "other_artist", "other_song")
    )


def plays_with_outcome(listens: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Flag a play as ``skipped`` if the next play starts before its halfway point.

    Only plays with a positive duration and a next play in the session are returned.
    """
    plays = consecutive_plays(listens, F.max("duration").alias("length"), *agg_exprs)
    is_skipped = clock.seconds_between("ts", "next.ts") < col("length") / 2
    return plays.filter((col("length") > 0) & all_not_null("next")).withColumn(
        "skipped", is_skipped
    )


def skip_rates(listens: DataFrame) -> DataFrame:
    """Compute the skip rate for each song."""
    return (
        plays_with_outcome(listens)
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("judged_plays"), count_if("skipped").alias("skips"))
        .withColumn("skip_rate", col("skips") / col("judged_plays"))
    )


def _assign_song_ids(songs: DataFrame) -> DataFrame:
    """Assign a surrogate ``id`` in song key order, materialized to keep IDs stable across task retries."""
    return workspace.materialize(
        songs.orderBy(*SONG_KEY).withColumn("id", monotonically_increasing_id())
    )


@workspace.tidy
def heard_together(listens: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each song's ``top_n`` co-occurring songs, ranked by shared sessions (minimum two)."""
    session_songs = (
        listens.filter(all_not_null("sessionid", *SONG_KEY))
        .select("sessionid", *SONG_KEY)
        .distinct()
    )
    session_songs = workspace.materialize(session_songs)
    songs = session_songs.groupBy(*SONG_KEY).agg(count("*").alias("sessions"))
    songs = _assign_song_ids(
        songs.filter(col("sessions") >= MIN_SHARED)
    ).withColumnRenamed("id", "item")
    session_items = workspace.materialize(
        session_songs.join(songs, list(SONG_KEY)).select(
            col("sessionid").alias("group"), "item"
        )
    )

    other_songs = songs.toDF("other_artist", "other_song", "other_sessions", "other")
    cosine = col("shared") / sqrt(
        col("sessions").cast("double") * col("other_sessions")
    )
    return (
        top_partners(session_items, top_n)
        .join(songs, "item")
        .join(other_songs, "other")
        .withColumns({"shared_sessions": col("shared"), "cosine": cosine})
        .select(
            *SONG_KEY,
            "position",
            "other_artist",
            "other_song",
            "shared_sessions",
            "cosine",
        )
    )


@workspace.tidy
def flow_rank(listens: DataFrame, iterations: int = 20) -> DataFrame:
    """Score songs by PageRank over song-to-song transitions within sessions."""
    next_song_key = ["next_artist", "next_song"]
    transitions = (
        consecutive_plays(listens)
        .select(*SONG_KEY, "next.artist", "next.song")
        .toDF(*SONG_KEY, *next_song_key)
    )
    transitions = workspace.materialize(
        transitions.groupBy(transitions.columns).agg(count("*").alias("weight"))
    )
    songs = _assign_song_ids(transitions.select(*SONG_KEY).distinct())
    edges = workspace.materialize(
        transitions.join(songs.toDF(*SONG_KEY, "src"), list(SONG_KEY))
        .join(songs.toDF(*next_song_key, "dst"), next_song_key)
        .filter(col("src") != col("dst"))
        .select("src", "dst", "weight")
    )
    in_weights = edges.groupBy(col("dst").alias("id")).agg(
        F.sum("weight").alias("in_weight")
    )
    ranked = (
        page_rank(songs, edges, iterations)
        .join(in_weights, "id", "left")
        .fillna({"in_weight": 0})
    )
    return ranked.select(*SONG_KEY, "in_weight", "score")
