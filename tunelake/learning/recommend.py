"""Collaborative filtering recommendations for songs a listener hasn't played yet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, least, lit, log1p, sequence

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import SONG_KEY, is_known_user, all_not_null
from tunelake.learning.common import ModelResult, factorize
from tunelake.operators.combine import union_with_label
from tunelake.operators.ordered import with_dense_ids, with_rank
from tunelake.operators.products import top_products
from tunelake.operators.ranking import top_per_group

_PAIR_KEY = ["row", "column"]
_SONGS_PER_ARRAY = 4096


@workspace.tidy
def recommend_songs(
    listens: DataFrame, cutoff: datetime, size: int = 10, num_factors: int = 12
) -> ModelResult:
    """Recommend ``size`` unplayed songs for each user with listens before ``cutoff``.

    Users and songs are represented by ``num_factors`` latent factors, and all songs in the history are ranked by
    their dot product with the user's vector. The baseline recommends the songs with the most listeners. Listens at
    or after ``cutoff`` are held out and used only to count hits.
    """
    valid_listens = listens.filter(is_known_user() & all_not_null("ts", *SONG_KEY))
    is_history = col("ts") < clock.at(cutoff)
    history = workspace.materialize(
        valid_listens.filter(is_history).groupBy("userid", *SONG_KEY).count()
    )
    users = history.groupBy("userid").agg(count("*").alias("heard"))
    users = workspace.materialize(with_dense_ids(users, ["userid"], "row"))
    songs = history.groupBy(*SONG_KEY).agg(count("*").alias("listeners"))
    songs = workspace.materialize(
        with_rank(songs, [desc("listeners"), *SONG_KEY], "column")
    )

    def with_matrix_indices(plays: DataFrame) -> DataFrame:
        return plays.join(users, "userid").join(songs, list(SONG_KEY))

    ratings = workspace.materialize(
        with_matrix_indices(history).select(
            *_PAIR_KEY, log1p("count").alias("strength")
        )
    )
    factors = factorize(ratings, num_factors, iterations=8, nonnegative=True)
    top_k = top_products(*factors, size, excluded=ratings.select(_PAIR_KEY)).toDF(
        *_PAIR_KEY, "score", "position"
    )

    # Of the `heard + size` most popular songs, at least `size` are new to the user.
    chunk_start = col("first")
    max_rank = col("heard") + size - 1
    chunks = users.withColumn(
        "first", explode(sequence(lit(0), max_rank, lit(_SONGS_PER_ARRAY)))
    )
    chunk_ranks = sequence(
        chunk_start, least(chunk_start + _SONGS_PER_ARRAY - 1, max_rank)
    )
    candidates = chunks.repartition("row", "first").select(
        "row", explode(chunk_ranks).alias("column")
    )
    baseline = top_per_group(
        candidates.join(ratings, _PAIR_KEY, "left_anti"), ["row"], ["column"], size
    )
    holdout = with_matrix_indices(
        valid_listens.filter(~is_history).select("userid", *SONG_KEY).distinct()
    )
    hits = union_with_label(
        {"model_hits": top_k, "baseline_hits": baseline}, "source"
    ).join(holdout, _PAIR_KEY, "left_semi")

    recommendations = (
        top_k.join(users, "row")
        .join(songs, "column")
        .select("userid", "position", *SONG_KEY, "score")
    )
    return ModelResult(
        recommendations,
        {
            "model_hits": 0,
            "baseline_hits": 0,
            **dict(hits.groupBy("source").count().collect()),
        },
    )
