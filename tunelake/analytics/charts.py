"""Song and artist rankings.

Reports on the wide view take ``streams``: a subset of its columns, plus a ``copies`` column holding the
number of source rows that each row represents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_add,
    desc,
    row_number,
    struct,
    when,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import PAID, SONG_KEY, count_listeners, all_not_null
from tunelake.operators.combine import join_null_safe
from tunelake.operators.ranking import top_n, top_per_group

TOP_SONGS_COLUMNS = ("artistName", "songName", "userId", "level")
TOP_ARTISTS_COLUMNS = ("state", "artistName")


def _order_by_streams(*tiebreakers: str) -> list[Column]:
    return [desc("streams"), *map(asc_nulls_last, tiebreakers)]


def top_songs(streams: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most streamed songs with their listener counts and the share of streams by paying users."""
    paid_streams = F.sum(when(col("level") == PAID, col("copies")).otherwise(0))
    song_stats = streams.groupBy("artistName", "songName").agg(
        F.sum("copies").alias("streams"),
        count_listeners().alias("listeners"),
        (paid_streams / F.sum("copies")).alias("paid_share"),
    )
    return top_n(song_stats, _order_by_streams("artistName", "songName"), limit).select(
        "position", *song_stats.columns
    )


def top_artists_by_state(streams: DataFrame, limit: int = 5) -> DataFrame:
    """Return each state's most streamed artists. ``lift`` is the ratio of in-state to overall stream share."""
    stream_counts = workspace.checkpoint(
        streams.groupBy("state", "artistName").agg(F.sum("copies").alias("streams"))
    )
    state_totals = stream_counts.groupBy("state").agg(
        F.sum("streams").alias("in_state")
    )
    artist_totals = stream_counts.groupBy("artistName").agg(
        F.sum("streams").alias("of_artist")
    )
    total_streams = stream_counts.agg(F.sum("streams")).first()[0]

    top_artists = top_per_group(
        stream_counts, ["state"], _order_by_streams("artistName"), limit
    ).join(state_totals, "state")
    state_share = col("streams") / col("in_state")
    lift = state_share / (col("of_artist") / total_streams)
    return join_null_safe(top_artists, artist_totals, ["artistName"]).select(
        "state",
        "position",
        "artistName",
        "streams",
        state_share.alias("state_share"),
        lift.alias("lift"),
    )


def weekly_chart(listens: DataFrame, limit: int = 20) -> DataFrame:
    """Return each week's most played songs with their previous week's position and cumulative weeks on the chart.

    The previous position may be far outside the top ``limit``. It is computed by counting higher-ranked songs,
    which needs ``limit`` comparisons per song and avoids sorting all of a week's songs in a single task.
    """
    by_week_song = listens.filter(all_not_null("ts", *SONG_KEY)).groupBy(
        clock.week_of("ts").alias("week_start"), *SONG_KEY
    )
    play_counts = workspace.materialize(by_week_song.agg(count("*").alias("plays")))
    chart = workspace.materialize(
        top_per_group(play_counts, ["week_start"], [desc("plays"), *SONG_KEY], limit)
    )

    join_keys = ["week_start", *SONG_KEY]
    sort_key = struct((-col("plays")).alias("behind"), *SONG_KEY)
    previous_week = play_counts.select(
        date_add("week_start", 7).alias("week_start"),
        *SONG_KEY,
        sort_key.alias("standing"),
    )
    chart_previous_sort_keys = previous_week.join(
        chart, join_keys, "left_semi"
    ).withColumnRenamed("standing", "own")
    previous_positions = (
        previous_week.drop(*SONG_KEY)
        .join(workspace.materialize(chart_previous_sort_keys), "week_start")
        .filter(col("standing") <= col("own"))
        .groupBy(join_keys)
        .agg(count("*").cast("int").alias("previous_position"))
    )
    weeks_on_chart = row_number().over(
        Window.partitionBy(*SONG_KEY).orderBy("week_start")
    )
    return chart.join(previous_positions, join_keys, "left").select(
        "week_start",
        "position",
        *SONG_KEY,
        "plays",
        "previous_position",
        weeks_on_chart.alias("weeks_on_chart"),
    )
