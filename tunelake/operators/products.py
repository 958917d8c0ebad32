"""The items with the greatest inner product for each query vector, exactly (Teflioudi et al., SIGMOD 2015).

Items are cut into blocks from the longest vector to the shortest, and every query first meets the first block. No
product exceeds the product of the two lengths, so that tells each query how many further blocks could enter its
list, and it meets only those. The lengths of learned vectors follow popularity, and most queries never see the
long tail. Blocks meet on the executors; only each block's greatest length is collected.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    transform,
    xxhash64,
)

from tunelake import workspace
from tunelake.functions.vectors import length
from tunelake.operators.combine import union_with_label
from tunelake.operators.ordered import with_rank
from tunelake.operators.ranking import top_per_group

BLOCK_SIZE = 16_384
_PRODUCTS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9
_TILE_KEYS = ("block", "shard")


@workspace.tidy
def top_products(
    queries: DataFrame,
    items: DataFrame,
    count: int,
    excluded: DataFrame | None = None,
    block: int = BLOCK_SIZE,
) -> DataFrame:
    """``query``, ``item``, ``score`` and ``position`` of each query's ``count`` best items; ties go to smaller ids.

    ``queries`` and ``items`` have an integer ``id`` and a ``vector``. The ``(query, item)`` pairs in ``excluded``
    are passed over. A task holds ``block`` items and about as many queries.
    """
    ranked = with_rank(
        items.withColumn("length", length("vector")), [desc("length"), "id"], "place"
    )
    items = workspace.materialize(
        ranked.withColumn("block", expr(f"place div {block}"))
    )
    longest = [
        size
        for _, size in sorted(items.groupBy("block").agg(F.max("length")).collect())
    ]
    shards = max(
        ceil(queries.count() / block),
        workspace.get_shuffle_partitions(queries.sparkSession),
    )
    shard = pmod(xxhash64(col("id").cast("long")), lit(shards)).alias("shard")
    excluded = items.select("id", "id").limit(0) if excluded is None else excluded
    barred = excluded.toDF("id", "item").join(
        items.select(col("id").alias("item"), "block"), "item"
    )

    def best_in_blocks(visits: DataFrame) -> DataFrame:
        visits = visits.select("block", shard, "id", "vector")
        tiles = workspace.materialize(visits.select(*_TILE_KEYS).distinct())
        parts = {
            "query": visits,
            "item": items.join(tiles, "block").select(*_TILE_KEYS, "id", "vector"),
            "barred": barred.select("block", shard, "id", "item").join(
                tiles, list(_TILE_KEYS), "left_semi"
            ),
        }
        # A fixed number of tasks, because the size in bytes says little about the work.
        met = (
            union_with_label(parts, "part")
            .repartition(
                workspace.get_shuffle_partitions(visits.sparkSession), *_TILE_KEYS
            )
            .groupBy(*_TILE_KEYS)
        )
        return met.applyInArrow(
            lambda tile: _top_k_in_tile(tile, count),
            "query long, item long, score double",
        )

    def ranking(contenders: DataFrame) -> DataFrame:
        return top_per_group(contenders, ["query"], [desc("score"), "item"], count)

    best = ranking(best_in_blocks(queries.withColumn("block", lit(0))))
    if len(longest) < 2:
        return best
    best = workspace.materialize(best)
    last_places = best.filter(col("position") == count).select(
        col("query").alias("id"), "score"
    )
    needed = coalesce("score", lit(float("-inf")))
    in_reach = F.filter(
        lit(longest[1:]),
        lambda size: col("length") * size * (1 + _ROUNDING_TOLERANCE) >= needed,
    )
    further = queries.withColumn("length", length("vector")).join(
        last_places, "id", "left"
    )
    further = further.withColumn(
        "block", explode(transform(in_reach, lambda _, number: number + 1))
    )
    return ranking(best_in_blocks(further).unionByName(best.drop("position")))


def _top_k_in_tile(tile: pa.Table, count: int) -> pa.Table:
    """Multiply a tile's queries with its items. Only the winners become rows."""
    tile = tile.sort_by("id")
    queries, items, barred = (
        tile.filter(pc.equal(tile["part"], part))
        for part in ("query", "item", "barred")
    )
    asking, offered = (
        side["id"].to_numpy().astype(np.int64) for side in (queries, items)
    )
    found = [pa.table({"query": asking[:0], "item": offered[:0], "score": np.zeros(0)})]
    if not len(items):
        return found[0]
    vectors = (
        pc.list_flatten(items["vector"])
        .to_numpy()
        .reshape(len(items), -1)
        .astype(np.float64)
    )
    barred = barred.filter(pc.is_in(barred["id"], queries["id"]))
    barred_rows = np.searchsorted(asking, barred["id"])
    barred_columns = np.searchsorted(offered, barred["item"])

    step = max(_PRODUCTS_PER_BATCH // len(items), 1)
    for start in range(0, len(queries), step):
        part = queries["vector"][start : start + step]
        rows = np.arange(len(part))
        these = slice(*np.searchsorted(barred_rows, [start, start + step]))
        products = pc.list_flatten(part).to_numpy().reshape(len(part), -1) @ vectors.T
        products[barred_rows[these] - start, barred_columns[these]] = -np.inf
        for _ in range(count):
            columns = products.argmax(axis=1)
            scores, products[rows, columns] = products[rows, columns], -np.inf
            winners = pa.table(
                {
                    "query": asking[start + rows],
                    "item": offered[columns],
                    "score": scores,
                }
            )
            found.append(winners.filter(np.isfinite(scores)))
    return pa.concat_tables(found)
