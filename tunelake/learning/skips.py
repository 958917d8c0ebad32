"""Predict whether a play will be skipped, using only information available when it starts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    log,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tunelake import workspace
from tunelake.analytics.songs import PLAY_KEY, plays_with_outcome
from tunelake.functions import clock
from tunelake.functions.events import SONG_KEY
from tunelake.learning.common import ModelResult, fit_probability, evaluate_ranking

_HISTORY_KEYS = {"user": ("userid",), "artist": ("artist",), "song": SONG_KEY}
_NUM_FOLDS = 5
_SCORING_FOLD = -1
# Smoothing strength: the weight of the prior skip rate, as a pseudo-count of plays.
_PRIOR_PLAYS = {"user": 8, "artist": 40, "song": 15}


@workspace.tidy
def predict_skips(listens: DataFrame, cutoff: datetime) -> ModelResult:
    """Score plays at or after ``cutoff`` using the historical skip rates of their user, artist and song.

    Training plays use out-of-fold skip rates, with folds assigned by session, to prevent target leakage.
    The baseline is the song's unsmoothed skip rate.
    """
    cutoff_ts = clock.at(cutoff)
    fold = (
        when(col("ts") >= cutoff_ts, _SCORING_FOLD)
        .when(col("next.ts") < cutoff_ts, pmod(xxhash64("sessionid"), lit(_NUM_FOLDS)))
        .alias("fold")
    )
    plays = plays_with_outcome(listens, F.max("userid").alias("userid"))
    plays = workspace.materialize(
        plays.select(*PLAY_KEY, "userid", "length", "skipped", fold).dropna(
            subset="fold"
        )
    )
    is_training = col("fold") != _SCORING_FOLD
    play_count, skip_count = (
        plays.filter(is_training).agg(F.count("*"), count_if("skipped")).first()
    )
    global_rate = lit((skip_count + 0.5) / (play_count + 1))

    def count_out_of_fold(entity: str) -> DataFrame:
        """For each key and fold, count the key's plays and skips in the other training folds."""
        keys = _HISTORY_KEYS[entity]
        counts = {
            "plays": count_if(is_training),
            "skips": count_if(is_training & col("skipped")),
        }
        fold_counts = plays.groupBy(*keys, "fold").agg(
            *(count.alias(metric) for metric, count in counts.items())
        )
        key_window = Window.partitionBy(*keys)
        out_of_fold = (
            (F.sum(metric).over(key_window) - col(metric)).alias(f"{entity}_{metric}")
            for metric in counts
        )
        return workspace.materialize(fold_counts.select(*keys, "fold", *out_of_fold))

    enriched = plays
    for entity, counts in workspace.run_in_parallel(
        listens.sparkSession, count_out_of_fold, _HISTORY_KEYS
    ).items():
        enriched = enriched.join(counts, [*_HISTORY_KEYS[entity], "fold"], "left")

    artist_rate = _smoothed_rate("artist", global_rate)
    rates = [
        _smoothed_rate("user", global_rate),
        artist_rate,
        _smoothed_rate("song", artist_rate),
    ]
    capped_length = least("length", lit(clock.DAY.total_seconds()))
    features = [*(log(rate / (1 - rate)) for rate in rates), log1p(capped_length)]
    score = fit_probability(enriched.filter(is_training), features, "skipped")

    baseline = coalesce(try_divide("song_skips", "song_plays"), global_rate)
    scored = enriched.filter(~is_training).select(
        *PLAY_KEY, "skipped", score.alias("score"), baseline.alias("baseline")
    )
    scored = workspace.materialize(scored)
    return ModelResult(scored.drop("baseline"), evaluate_ranking(scored, "skipped"))


def _smoothed_rate(entity: str, prior_rate: Column) -> Column:
    skips, plays = (
        coalesce(f"{entity}_{metric}", lit(0)) for metric in ("skips", "plays")
    )
    return (skips + prior_rate * _PRIOR_PLAYS[entity]) / (plays + _PRIOR_PLAYS[entity])
