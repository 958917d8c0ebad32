"""Generate item pairs within each group using tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tunelake import workspace

TILE_SIZE = 512


def tiled_pairs(members: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Generate each pair ``item < other`` once per shared group from distinct ``(group, item)`` rows.

    This is the last step of a similarity search, after filtering has reduced the group sizes. A group that
    is still large is hashed into chunks of about ``tile`` items, and each pair of chunks is processed
    independently. The result should be aggregated in the same stage, before any shuffle.
    """
    group_sizes = members.groupBy("group").count().filter(col("count") > 1)
    chunks = workspace.materialize(
        members.join(
            group_sizes.select("group", ceil(col("count") / tile).alias("lists")),
            "group",
        )
        .groupBy("group", "lists", pmod(xxhash64("item"), "lists").alias("own"))
        .agg(collect_list("item").alias("items"))
    )
    # Use a fixed partition count, because input size in bytes is a poor estimate of the compute cost.
    num_partitions = workspace.get_shuffle_partitions(members.sparkSession)
    within_chunks = chunks.repartition(num_partitions, "group", "own").selectExpr(
        "items", "items AS others", "false AS apart"
    )

    replicated = chunks.filter("lists > 1").withColumn(
        "partner", explode(sequence(lit(0), col("lists") - 1))
    )
    left_chunks = replicated.filter(col("own") < col("partner")).select(
        "group", "own", "partner", "items"
    )
    right_chunks = replicated.filter(col("own") > col("partner")).select(
        "group",
        col("partner").alias("own"),
        col("own").alias("partner"),
        col("items").alias("others"),
    )
    join_keys = ["group", "own", "partner"]
    across_chunks = left_chunks.repartition(num_partitions, *join_keys).join(
        right_chunks.repartition(num_partitions, *join_keys), join_keys
    )

    item, other = col("item"), col("other")
    return (
        within_chunks.unionByName(
            across_chunks.select("items", "others", lit(True).alias("apart"))
        )
        .select(explode("items").alias("item"), "others", "apart")
        .select(item, explode("others").alias("other"), "apart")
        .filter(col("apart") | (item < other))
        .select(least(item, other).alias("item"), greatest(item, other).alias("other"))
    )


def symmetrize_pairs(
    pairs: DataFrame, left: str = "item", right: str = "other"
) -> DataFrame:
    """Return each pair in both directions, using a single pass over ``pairs``."""
    directions = (
        struct(col(a).alias(left), col(b).alias(right))
        for a, b in ((left, right), (right, left))
    )
    return pairs.select(inline(array(*directions)), *pairs.drop(left, right).columns)
