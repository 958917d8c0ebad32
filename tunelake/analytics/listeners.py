"""Listener-level and event-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    lit,
    row_number,
    struct,
    year,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import (
    SONG_KEY,
    is_known_user,
    played_seconds,
    all_not_null,
)
from tunelake.operators.asof import join_as_of
from tunelake.operators.ranking import first_per_group

_USER_YEAR_KEY = ["userid", "year"]


@workspace.tidy
def attribute_nameless_events(events: DataFrame) -> DataFrame:
    """Attribute anonymous events to a user in the same session, adding ``resolved_userid`` and ``sighted_at``.

    Use the first known user at or after the event (likely a new login), falling back to the session's last one.
    ``sighted_at`` is the timestamp of the matched event. Ties are broken by the smallest user ID.
    """
    join_keys = ["sessionid", "ts"]
    anonymous = events.filter(~coalesce(is_known_user(), lit(False)))
    anonymous_keys = workspace.materialize(
        anonymous.filter(all_not_null(*join_keys)).select(join_keys).distinct()
    )
    identified = events.filter(is_known_user() & all_not_null(*join_keys)).select(
        *join_keys, "userid"
    )
    latest = first_per_group(identified, ["sessionid"], [desc("ts"), "userid"])
    user_lookup = (
        join_as_of(anonymous_keys, identified, ["sessionid"], forward=True)
        .join(
            workspace.materialize(
                latest.select("sessionid", struct("ts", "userid").alias("last"))
            ),
            "sessionid",
        )
        .withColumn("seen", coalesce("match", "last"))
        .select(
            *join_keys,
            col("seen.userid").alias("resolved_userid"),
            col("seen.ts").alias("sighted_at"),
        )
    )
    resolved = anonymous.join(workspace.materialize(user_lookup), join_keys, "left")
    return resolved.select(*events.columns, "resolved_userid", "sighted_at")


@workspace.tidy
def year_in_review(listens: DataFrame) -> DataFrame:
    """Return totals, longest daily streak, top song, top artist and fan rank for that artist per user and year.

    Duplicate listen events count as one play. Ties for top artist and top song are broken by name, ascending.
    """
    play_key = ("userid", "ts", *SONG_KEY)
    plays = (
        listens.filter(is_known_user() & all_not_null(*play_key))
        .groupBy(*play_key)
        .agg(F.max(played_seconds()).alias("seconds"))
    )
    plays = plays.withColumns(
        {"day": clock.day_of("ts"), "year": year(clock.day_of("ts"))}
    )
    totals = [F.sum(name).alias(name) for name in ("plays", "seconds")]
    songs = workspace.materialize(
        plays.withColumn("plays", lit(1))
        .groupBy(*_USER_YEAR_KEY, *SONG_KEY)
        .agg(*totals)
    )
    artist_totals = workspace.materialize(
        songs.groupBy(*_USER_YEAR_KEY, "artist").agg(*totals)
    )

    top_artists = (
        first_per_group(artist_totals, _USER_YEAR_KEY, [desc("plays"), "artist"])
        .join(
            workspace.materialize(_fan_ranks(artist_totals)),
            ["year", "artist", "plays"],
        )
        .selectExpr(
            *_USER_YEAR_KEY,
            "artist AS top_artist",
            "plays AS top_artist_plays",
            "fans",
            "fan_rank",
        )
    )
    top_songs = first_per_group(songs, _USER_YEAR_KEY, [desc("plays"), *SONG_KEY])
    summary = (
        artist_totals.groupBy(_USER_YEAR_KEY)
        .agg(*totals, count("*").alias("artists"))
        .join(_longest_streaks(plays), _USER_YEAR_KEY)
        .join(top_artists, _USER_YEAR_KEY)
        .join(
            top_songs.selectExpr(
                *_USER_YEAR_KEY, "artist AS top_song_artist", "song AS top_song"
            ),
            _USER_YEAR_KEY,
        )
    )
    return summary.select(*summary.drop("fans", "fan_rank").columns, "fans", "fan_rank")


def _longest_streaks(plays: DataFrame) -> DataFrame:
    """Return the longest daily streak per user and year.

    Uses gaps and islands: the date minus its row number is constant across consecutive days.
    """
    streak_id = date_sub(
        "day", row_number().over(Window.partitionBy(_USER_YEAR_KEY).orderBy("day"))
    )
    active_days = (
        plays.select(*_USER_YEAR_KEY, "day").distinct().withColumn("streak", streak_id)
    )
    streaks = active_days.groupBy(*_USER_YEAR_KEY, "streak").count()
    return streaks.groupBy(_USER_YEAR_KEY).agg(
        F.max("count").cast("int").alias("longest_streak")
    )


def _fan_ranks(artist_totals: DataFrame) -> DataFrame:
    """Map each play count to a fan rank per artist and year.

    Ranking distinct play counts avoids sorting every listener of a popular artist.
    """
    artist_window = Window.partitionBy("year", "artist")
    cumulative_fans = F.sum("count").over(artist_window.orderBy(desc("plays")))
    rank_cols = {
        "fans": F.sum("count").over(artist_window),
        "fan_rank": 1 + cumulative_fans - col("count"),
    }
    return (
        artist_totals.groupBy("year", "artist", "plays")
        .count()
        .withColumns(rank_cols)
        .drop("count")
    )
