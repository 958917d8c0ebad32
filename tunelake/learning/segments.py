"""Segment listeners by play count, listening time and subscription level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    hour,
    lit,
    log,
    stddev_pop,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import PAID, is_known_user, all_not_null
from tunelake.learning.common import SEED, ModelResult
from tunelake.operators.ranking import top_n

SHARE_FEATURES = ("paid_share", "weekend_share", "evening_share")
EVENING_START_HOUR = 18
_RESTARTS_PER_ROUND = 3
_MAX_RESTARTS = 30
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def listening_habits(listens: DataFrame) -> DataFrame:
    """Return each user's play count and their shares of paid, weekend and evening plays."""
    conditions = (
        col("level") == PAID,
        clock.is_weekend("ts"),
        hour("ts") >= EVENING_START_HOUR,
    )
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(SHARE_FEATURES, conditions)
    )
    return (
        listens.filter(is_known_user() & all_not_null("ts"))
        .groupBy("userid")
        .agg(count("*").alias("plays"), *shares)
    )


def segment_listeners(listens: DataFrame, num_segments: int = 6) -> ModelResult:
    """Cluster users with k-means on standardised listening features, and report each segment's size and centroid."""
    habits = workspace.materialize(listening_habits(listens))
    features = [log("plays"), *map(col, SHARE_FEATURES)]
    means, stddevs = habits.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled_features = (
        (
            (feature - mean) / stddev
            if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
            else lit(0.0)
        )
        for feature, mean, stddev in zip(features, means, stddevs)
    )
    points = habits.withColumn("point", array(*scaled_features))

    distinct_points = workspace.checkpoint(
        top_n(points.select("point").distinct(), ["point"], num_segments + 1)
    )
    if distinct_points.count() <= num_segments:
        labelled = points.join(distinct_points, "point").withColumn(
            "segment", col("position") - 1
        )
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        labelled = _fit_best_kmeans(vectors, num_segments).transform(vectors)

    assignments = labelled.select(*habits.columns, "segment")
    centroid = [
        exp(avg(features[0])).alias("typical_plays"),
        *(avg(name).alias(name) for name in SHARE_FEATURES),
    ]
    summary = (
        assignments.groupBy("segment")
        .agg(count("*").alias("users"), *centroid)
        .collect()
    )
    return ModelResult(
        assignments, {"segments": [segment.asDict() for segment in sorted(summary)]}
    )


def _fit_best_kmeans(vectors: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means with several seeds and pick the model with the most non-empty clusters, then the lowest cost.

    Another round of restarts runs only if every model has an empty cluster.
    """

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            predictionCol="segment",
            maxIter=40,
            tol=0.02,
            seed=SEED + restart,
        ).fit(vectors)

    def count_nonempty_clusters(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    for offset in range(0, _MAX_RESTARTS, _RESTARTS_PER_ROUND):
        models = workspace.run_in_parallel(
            vectors.sparkSession, fit, range(offset, offset + _RESTARTS_PER_ROUND)
        )
        best_model = min(
            models.values(),
            key=lambda model: (
                -count_nonempty_clusters(model),
                model.summary.trainingCost,
            ),
        )
        if count_nonempty_clusters(best_model) == num_segments:
            break
    return best_model
