"""Graph algorithms implemented as joins and aggregations over edges from ``src`` to ``dst``.

No step collects a node's adjacency list, and every iteration is checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from tunelake import workspace
from tunelake.operators.tiles import symmetrize_pairs

_EDGES_PER_TASK = 50_000


def with_shares(edges: DataFrame) -> DataFrame:
    """Add ``share``: each edge's ``weight`` as a fraction of its source's total outgoing weight."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("_total"))
    return (
        edges.join(totals, "src")
        .withColumn("share", col("weight") / col("_total"))
        .drop("_total")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until every component is
    a star. The number of iterations is logarithmic in the length of the longest path.
    """
    src, dst = col("src"), col("dst")

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        return df.join(
            df.groupBy("src").agg(least(F.min(dst), src).alias("smallest")), "src"
        )

    def canonicalize_edges(df: DataFrame) -> DataFrame:
        endpoints = (greatest(src, dst).alias("src"), least(src, dst).alias("dst"))
        return workspace.checkpoint(df.filter(src != dst).select(*endpoints).distinct())

    def is_star_forest(df: DataFrame) -> bool:
        nodes = (
            symmetrize_pairs(df, "src", "dst")
            .groupBy("src")
            .agg(count("*").alias("degree"), F.min(dst))
        )
        return nodes.filter((col("min(dst)") < src) & (col("degree") > 1)).isEmpty()

    current_edges = canonicalize_edges(edges)
    while not is_star_forest(current_edges):
        larger_neighbours = with_min_neighbour(
            symmetrize_pairs(current_edges, "src", "dst")
        ).filter(dst > src)
        current_edges = canonicalize_edges(
            larger_neighbours.select(dst.alias("src"), col("smallest").alias("dst"))
        )
        endpoints = (explode(array(src, dst)).alias("end"), "smallest")
        current_edges = canonicalize_edges(
            with_min_neighbour(current_edges).select(*endpoints).toDF("src", "dst")
        )
    return current_edges.toDF("node", "root")


@workspace.tidy
def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add a weighted PageRank ``score`` to ``nodes`` (keyed by ``id``), starting from a uniform distribution.

    Each score is a base score common to all nodes plus the contributions from incoming edges. The rank held
    by dangling nodes is redistributed uniformly through the base score.
    """
    num_nodes = nodes.count()
    transitions = workspace.materialize(
        with_shares(edges).select("src", "dst", "share")
    )
    # Partition the edges once so that each iteration shuffles only the scores.
    partitions = min(
        1 + transitions.count() // _EDGES_PER_TASK,
        workspace.get_shuffle_partitions(edges.sparkSession),
    )
    transitions = transitions.repartition(partitions, "src").persist()
    base_score = 1 / max(num_nodes, 1)
    contributions = nodes.select("id", lit(0.0).alias("received")).limit(0)
    incoming_score = damping * coalesce("received", lit(0.0))
    try:
        for _ in range(iterations if num_nodes else 0):
            observation = Observation()
            contributions = workspace.materialize(
                transitions.join(
                    contributions.withColumnRenamed("id", "src"), "src", "left"
                )
                .groupBy(col("dst").alias("id"))
                .agg(
                    F.sum(col("share") * (base_score + incoming_score)).alias(
                        "received"
                    )
                )
                .observe(observation, F.sum("received").alias("total"))
            )
            base_score = (
                1 - damping * (observation.get.get("total") or 0.0)
            ) / num_nodes
    finally:
        transitions.unpersist()
    return (
        nodes.join(contributions, "id", "left")
        .withColumn("score", base_score + incoming_score)
        .drop("received")
    )
