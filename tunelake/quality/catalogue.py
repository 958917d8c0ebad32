"""Data quality checks for the song catalogue: unmatched plays and duplicate artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    struct,
)

from tunelake import workspace
from tunelake.functions.events import SONG_KEY, all_not_null
from tunelake.functions.text import fold, strip_marks
from tunelake.operators.fuzzy import join_within_edits
from tunelake.operators.graph import connected_components


def match_unknown_songs(
    listens: DataFrame, songs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return played songs missing from the catalogue, with the same artist's closest title within ``max_edits``."""
    catalogue = songs.select(
        strip_marks("artist_name").alias("plain_artist"),
        col("title").alias("song"),
        "song_id",
    )
    unmatched_songs = workspace.materialize(
        listens.filter(all_not_null(*SONG_KEY))
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"), strip_marks("artist").alias("plain_artist"))
        .join(catalogue, ["plain_artist", "song"], "left_anti")
        .withColumns({"performer": fold("plain_artist"), "played": fold("song")})
    )
    candidate_titles = (
        catalogue.filter(all_not_null("song_id", "song"))
        .groupBy(fold("plain_artist").alias("performer"), fold("song").alias("title"))
        .agg(F.min("song_id").alias("song_id"))
    )
    join_keys = ["performer", "played"]
    best_matches = (
        join_within_edits(
            unmatched_songs.select(join_keys).distinct(),
            candidate_titles,
            ["performer"],
            "played",
            "title",
            max_edits,
        )
        .groupBy(join_keys)
        .agg(F.min(struct("distance", "song_id")).alias("nearest"))
    )
    return unmatched_songs.join(best_matches, join_keys, "left").select(
        *SONG_KEY, "plays", "nearest.song_id", "nearest.distance"
    )


def group_artist_ids(songs: DataFrame) -> DataFrame:
    """Assign each artist ID to its connected component, where IDs are linked transitively by shared names."""
    normalized_name = nullif(fold(strip_marks("artist_name")), lit("")).alias("name")
    artist_names = workspace.checkpoint(
        songs.filter(all_not_null("artist_id"))
        .select("artist_id", normalized_name)
        .distinct()
    )
    # Linking each ID to the minimum ID for its name yields the same components as linking all pairs.
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("dst"))
    components = connected_components(
        artist_names.join(min_ids, "name").select(col("artist_id").alias("src"), "dst")
    )

    artist_groups = artist_names.join(
        components.toDF("artist_id", "root"), "artist_id", "left"
    )
    artist_groups = artist_groups.withColumn("group_id", coalesce("root", "artist_id"))
    group_sizes = artist_groups.groupBy("group_id").agg(
        count_distinct("artist_id").alias("group_ids"),
        count_distinct("name").alias("group_names"),
    )
    group_members = artist_groups.select("artist_id", "group_id").distinct()
    return group_members.join(group_sizes, "group_id").select(
        "artist_id", *group_sizes.columns
    )
