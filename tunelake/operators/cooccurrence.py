"""Exact top-k item co-occurrence in baskets, even when some baskets contain nearly every item."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    getbit,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    zip_with,
)

from tunelake import workspace
from tunelake.operators.ordered import with_dense_ids
from tunelake.operators.products import BLOCK_SIZE, top_products
from tunelake.operators.ranking import top_per_group
from tunelake.operators.tiles import TILE_SIZE, symmetrize_pairs, tiled_pairs

MIN_SHARED = 2
_WORD_BITS = 64
_BITS_PER_BLOCK = 1 << 23


@workspace.tidy
def top_partners(
    basket_items: DataFrame, count: int, long_basket: int = TILE_SIZE
) -> DataFrame:
    """Return ``item``, ``other``, ``shared`` and ``position`` for each item's top ``count`` co-occurring items.

    ``basket_items`` has distinct ``(group, item)`` rows and is read several times. Pairs must share at least two
    baskets and are ranked by shared basket count descending, then by item ascending.

    Long baskets are never expanded into pairs, however many there are. Each is encoded as one bit in a per-item
    bitmask, and the number that two items share is the popcount of their masks' bitwise AND.
    """
    long_baskets = workspace.materialize(
        basket_items.groupBy("group").count().filter(col("count") > long_basket)
    )
    pairs = tiled_pairs(
        basket_items.join(long_baskets, "group", "left_anti"), long_basket
    )
    pair_counts = pairs.groupBy("item", "other").agg(F.count("*").alias("shared"))
    if num_bits := long_baskets.count():
        basket_bits = workspace.materialize(
            with_dense_ids(long_baskets, ["group"], "bit")
        )
        masks = _build_bitmasks(basket_items.join(basket_bits, "group"), num_bits)
        candidates = (
            symmetrize_pairs(
                _add_long_basket_counts(pair_counts, masks).filter(
                    col("shared") >= MIN_SHARED
                )
            )
            .unionByName(_top_neighbours_by_mask(masks, num_bits, count))
            .groupBy("item", "other")
            .agg(F.max("shared").alias("shared"))
        )
    else:
        candidates = symmetrize_pairs(pair_counts.filter(col("shared") >= MIN_SHARED))
    return top_per_group(candidates, ["item"], [desc("shared"), "other"], count)


def _build_bitmasks(basket_items: DataFrame, num_bits: int) -> DataFrame:
    """Build a ``mask`` for each ``item``: an array of 64-bit words with the ``bit`` of each of its baskets set."""
    words = basket_items.groupBy(
        "item", expr(f"int(bit div {_WORD_BITS})").alias("number")
    ).agg(expr(f"bit_or(shiftleft(1L, bit % {_WORD_BITS}))").alias("word"))
    word_maps = words.groupBy("item").agg(
        map_from_entries(collect_list(struct("number", "word"))).alias("words")
    )
    word_indices = sequence(lit(0), lit(ceil(num_bits / _WORD_BITS) - 1))
    mask = transform(word_indices, lambda index: coalesce(col("words")[index], lit(0)))
    return workspace.materialize(word_maps.select("item", mask.alias("mask")))


def _add_long_basket_counts(pair_counts: DataFrame, masks: DataFrame) -> DataFrame:
    popcounts = zip_with(
        "mask", "other_mask", lambda left, right: bit_count(left.bitwiseAND(right))
    )
    shared_long_baskets = coalesce(
        aggregate(popcounts, lit(0), lambda acc, x: acc + x), lit(0)
    )
    pairs_with_masks = pair_counts.join(masks, "item", "left").join(
        masks.toDF("other", "other_mask"), "other", "left"
    )
    return pairs_with_masks.select(
        "item", "other", (col("shared") + shared_long_baskets).alias("shared")
    )


def _top_neighbours_by_mask(masks: DataFrame, num_bits: int, count: int) -> DataFrame:
    """Return each item's top co-occurring items, counting only long baskets.

    Items with equal masks differ only in tie-break order, so masks are compared instead of items. Only the
    ``count + 1`` smallest items per mask can appear in a result; the extra one allows for dropping the self-match.
    """
    masks = masks.filter(
        aggregate("mask", lit(0), lambda acc, word: acc + bit_count(word)) >= MIN_SHARED
    )
    bit_offsets = sequence(lit(0), lit(_WORD_BITS - 1))
    bits_by_word = transform(
        "mask", lambda word: transform(bit_offsets, lambda offset: getbit(word, offset))
    )
    basket_vector = F.slice(flatten(bits_by_word), 1, num_bits)
    candidates = workspace.materialize(
        top_per_group(masks, ["mask"], ["item"], count + 1)
    )
    candidates = candidates.select(
        col("item").alias("id"), basket_vector.alias("vector"), "mask", "position"
    )
    unique_masks = candidates.filter(col("position") == 1)
    block_size = max(min(BLOCK_SIZE, _BITS_PER_BLOCK // num_bits), 1)
    top_k = top_products(
        unique_masks.select("id", "vector"),
        candidates.select("id", "vector"),
        count + 1,
        block=block_size,
    )
    return (
        masks.join(unique_masks.select("mask", "id"), "mask")
        .join(top_k.toDF("id", "other", "shared", "position"), "id")
        .filter((col("item") != col("other")) & (col("shared") >= MIN_SHARED))
        .select("item", "other", col("shared").cast("long"))
    )
