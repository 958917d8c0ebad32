"""Song embeddings and artist communities learned from co-occurrence in listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lit,
    log1p,
    sqrt,
    struct,
    zip_with,
)

from tunelake import workspace
from tunelake.analytics.songs import nearby_plays
from tunelake.functions.events import SONG_KEY, all_not_null
from tunelake.functions.vectors import dot, scale_to_norm
from tunelake.learning.common import ModelResult, factorize
from tunelake.operators.communities import find_communities
from tunelake.operators.ordered import with_dense_ids
from tunelake.operators.ranking import top_n
from tunelake.operators.tiles import symmetrize_pairs

# Plays up to this many positions apart in a session count as co-occurring.
CONTEXT_WINDOW = 5
# The play count at which a song's own vector and its artist's vector have equal weight.
_ARTIST_PRIOR_PLAYS = 6.0


@workspace.tidy
def song_embeddings(listens: DataFrame, dimensions: int = 16) -> DataFrame:
    """Return each played song's ``plays`` and unit ``vector``. Songs with similar contexts get similar vectors.

    Factorising the song co-occurrence matrix learns embeddings like skip-gram's without holding the vocabulary
    on one machine. A song's artist is added as an extra context, so even a song with no co-occurrences gets a
    vector. The fewer plays a song has, the more its vector is shrunk towards its artist's.
    """
    play_counts = (
        listens.filter(all_not_null(*SONG_KEY))
        .groupBy(*SONG_KEY)
        .agg(count("*").alias("plays"))
    )
    songs = workspace.materialize(with_dense_ids(play_counts, SONG_KEY, "row"))
    song_ids = songs.select(*SONG_KEY, "row")
    cooccurrences = (
        nearby_plays(listens, CONTEXT_WINDOW)
        .join(song_ids, list(SONG_KEY))
        .join(
            song_ids.toDF("other_artist", "other_song", "column"),
            ["other_artist", "other_song"],
        )
        .filter(col("row") != col("column"))
        .select("row", "column", (1 / sqrt("distance")).alias("closeness"))
    )
    cooccurrences = symmetrize_pairs(cooccurrences, "row", "column").groupBy(
        "row", "column"
    )
    # Artists use negative column ids to avoid collisions with song ids.
    artist_ids = song_ids.groupBy("artist").agg((-1 - F.min("row")).alias("column"))
    entries = cooccurrences.agg(
        log1p(F.sum("closeness")).alias("strength")
    ).unionByName(
        song_ids.join(artist_ids, "artist").select(
            "row", "column", lit(1.0).alias("strength")
        )
    )

    vectors, _ = factorize(workspace.materialize(entries), dimensions, iterations=6)
    song_vectors = songs.join(vectors.toDF("row", "vector"), "row")
    artist_vectors = song_vectors.groupBy("artist").agg(
        array(*(F.sum(col("vector")[i]) for i in range(dimensions)))
    )
    blended = zip_with(
        scale_to_norm("vector", col("plays")),
        scale_to_norm("style", _ARTIST_PRIOR_PLAYS),
        lambda a, b: a + b,
    )
    return (
        song_vectors.join(artist_vectors.toDF("artist", "style"), "artist")
        .withColumn("vector", blended)
        .select(
            *SONG_KEY,
            "plays",
            scale_to_norm("vector", 1.0).cast("array<float>").alias("vector"),
        )
    )


def similar_songs(
    embeddings: DataFrame, artist: str, song: str, size: int = 10
) -> DataFrame:
    """Return a song's nearest neighbours by cosine similarity, for example to recommend what to play next."""
    is_seed = (col("artist") == artist) & (col("song") == song)
    seed = embeddings.filter(is_seed).first()
    if seed is None:
        raise KeyError(f"There is no vector for {song!r} by {artist!r}.")
    scored = embeddings.filter(~is_seed).select(
        *SONG_KEY, dot("vector", lit(seed.vector)).alias("similarity")
    )
    return top_n(scored, [desc("similarity"), *SONG_KEY], size)


@workspace.tidy
def artist_communities(listens: DataFrame) -> ModelResult:
    """Assign each played artist to a ``community``, named after its most played artist.

    Every session that plays two artists contributes to the edge between them, however far apart the plays are.
    ``loyalty`` is the share of an artist's edges that stay within the community, and null for isolated artists.
    """
    session_artists = (
        listens.filter(all_not_null("sessionid", "artist"))
        .select("sessionid", "artist")
        .distinct()
    )
    clustering = find_communities(session_artists.toDF("group", "node"))
    artists = (
        listens.filter(all_not_null("artist"))
        .groupBy("artist")
        .agg(count("*").alias("plays"))
    )
    # Labels are names of connected artists, so an isolated artist can use their own name without a collision.
    artists = artists.join(
        clustering.rows.toDF("artist", "label", "loyalty"), "artist", "left"
    )
    artists = workspace.materialize(
        artists.withColumn("label", coalesce("label", "artist"))
    )
    top_artist = F.min(struct(-col("plays"), "artist"))["artist"]
    communities = artists.groupBy("label").agg(
        top_artist.alias("community"), count("*").alias("community_artists")
    )
    rows = artists.join(communities, "label").select(
        "artist", "community", "community_artists", "plays", "loyalty"
    )
    return ModelResult(rows, {"modularity": clustering.modularity})
