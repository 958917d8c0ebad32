"""Artist metrics: audience size, audience overlap and share of paid listening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    year,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import PAID, SONG_KEY, is_known_user, all_not_null
from tunelake.operators.minhash import similar_sets

WHOLE_PERIOD = "all"
# Each sketch retains 2^13 hashes. Counts are exact below that many listeners, with about 1.1% error above.
_SKETCH_LG_NOM_ENTRIES = 13


def listening_share(listens: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid listening time, both pro rata and weighting listeners equally."""
    is_payable = (
        is_known_user()
        & all_not_null("ts", "artist")
        & (col("level") == PAID)
        & (col("duration") > 0)
    )
    user_artist_totals = workspace.materialize(
        listens.filter(is_payable)
        .select("userid", "ts", *SONG_KEY, "duration")
        .distinct()
        .groupBy(
            trunc(clock.day_of("ts"), "month").alias("month_start"), "userid", "artist"
        )
        .agg(count("*").alias("plays"), F.sum("duration").alias("seconds"))
    )
    user_totals = user_artist_totals.groupBy("month_start", "userid").agg(
        F.sum("seconds").alias("user_seconds")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        count("*").alias("users"), F.sum("user_seconds").alias("pool")
    )
    artist_totals = (
        user_artist_totals.join(user_totals, ["month_start", "userid"])
        .groupBy("month_start", "artist")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
            F.sum(col("seconds") / col("user_seconds")).alias("votes"),
        )
    )
    return artist_totals.join(monthly_totals, "month_start").select(
        "month_start",
        "artist",
        "plays",
        "seconds",
        (col("seconds") / col("pool")).alias("pooled_share"),
        (col("votes") / col("users")).alias("listener_share"),
    )


def daily_listener_sketches(listens: DataFrame) -> DataFrame:
    """Compute the play count and a mergeable, bounded-size sketch of distinct listeners per artist and day.

    Theta sketches are used because their union is unaffected by row order or duplicates.
    """
    by_artist_day = listens.filter(
        is_known_user() & all_not_null("ts", "artist")
    ).groupBy("artist", clock.day_of("ts").alias("day"))
    return by_artist_day.agg(
        count("*").alias("plays"),
        theta_sketch_agg("userid", _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
    )


def listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into each artist's plays and estimated listeners, per month and overall."""
    month = format_string("%04d-%02d", year("day"), F.month("day"))
    estimated_listeners = theta_sketch_estimate(
        theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    )
    return (
        sketches.withColumn("period", explode(array(month, lit(WHOLE_PERIOD))))
        .groupBy("artist", "period")
        .agg(F.sum("plays").alias("plays"), estimated_listeners.alias("listeners"))
    )


def audience_overlap(
    listens: DataFrame, threshold: float = 0.25, min_listeners: int = 5
) -> DataFrame:
    """Find artist pairs whose audiences have an estimated Jaccard similarity of at least ``threshold``."""
    artist_listeners = (
        listens.filter(is_known_user() & all_not_null("artist"))
        .select("artist", "userid")
        .distinct()
    )
    pairs = similar_sets(
        artist_listeners.toDF("item", "member"), threshold, min_listeners
    )
    return pairs.toDF("artist_a", "artist_b", "listeners_a", "listeners_b", "overlap")
