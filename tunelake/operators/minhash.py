"""Find pairs of similar sets using MinHash with LSH banding (Broder 1997; Li and König 2010).

Each set, regardless of size, is reduced to 390 min-hashes using map-side aggregation. Sets that match on a
band of three min-hashes become candidates, which covers 99.6% of pairs with Jaccard similarity 0.35. The
similarity is then estimated from four bits of each min-hash, with a standard error of about 0.025.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    zip_with,
)

from tunelake import workspace
from tunelake.operators.tiles import tiled_pairs

_WORDS, _HASHES_PER_WORD, _BAND = 26, 15, 3
_NUM_HASHES = _WORDS * _HASHES_PER_WORD
_TAG_BITS = 16
_TAG_MASK = (1 << _TAG_BITS) - 1
_EVERY_FOURTH_BIT = 0x111111111111111


def _compute_min_hashes(members: DataFrame) -> DataFrame:
    """Compute the min-hashes per item and signature word. The low bits tag the member that produced each hash."""
    member_tag = xxhash64("member").bitwiseAND(_TAG_MASK)
    seeded = members.select(
        "item",
        "member",
        member_tag.alias("tag"),
        explode(lit(list(range(_WORDS)))).alias("word"),
    )
    seeded = seeded.withColumn("seed", xxhash64("member", "word"))

    def compute_min_hash(index: int) -> Column:
        hashed = xxhash64(col("seed").bitwiseXOR(index))
        return F.min(hashed.bitwiseAND(~_TAG_MASK).bitwiseOR(col("tag"))).alias(
            f"h{index}"
        )

    return seeded.groupBy("item", "word").agg(
        count("*").alias("size"), *map(compute_min_hash, range(_HASHES_PER_WORD))
    )


def _buckets(min_hashes: DataFrame) -> DataFrame:
    """Assign each item to one LSH bucket per band, skipping bands whose min-hashes all come from one member.

    Such a band indicates only one shared member, and a very common member would put nearly all sets in one bucket.
    """

    def hash_band(offset: int) -> Column:
        hashes = [col(f"h{index}") for index in range(offset, offset + _BAND)]
        tags = [value.bitwiseAND(_TAG_MASK) for value in hashes]
        return when(least(*tags) != greatest(*tags), xxhash64(*hashes))

    bands = array(*map(hash_band, range(0, _HASHES_PER_WORD, _BAND)))
    return min_hashes.select("item", explode(bands).alias("group")).filter(
        col("group").isNotNull()
    )


def _build_signatures(min_hashes: DataFrame) -> DataFrame:
    nibbles = (
        shiftleft(shiftright(f"h{index}", _TAG_BITS).bitwiseAND(15), 4 * index)
        for index in range(_HASHES_PER_WORD)
    )
    packed = min_hashes.withColumn("bits", reduce(add, nibbles))
    words = (F.max(when(col("word") == word, col("bits"))) for word in range(_WORDS))
    return packed.groupBy("item", "size").agg(array(*words).alias("signature"))


def _estimate_jaccard(left: str, right: str) -> Column:
    def count_mismatched_nibbles(a: Column, b: Column) -> Column:
        diff_bits = reduce(
            lambda x, y: x.bitwiseOR(y),
            (shiftright(a.bitwiseXOR(b), n) for n in range(4)),
        )
        return bit_count(diff_bits.bitwiseAND(_EVERY_FOURTH_BIT))

    num_mismatches = aggregate(
        zip_with(left, right, count_mismatched_nibbles),
        lit(0),
        lambda total, n: total + n,
    )
    # Correct for collisions: different min-hashes share the same four bits with probability 1/16.
    return 1 - num_mismatches / (_NUM_HASHES * 15 / 16)


@workspace.tidy
def similar_sets(members: DataFrame, threshold: float, min_size: int = 5) -> DataFrame:
    """Find pairs with estimated Jaccard similarity of at least ``threshold`` in distinct ``(item, member)`` rows.

    Returns ``item < other``, their exact ``size`` and ``other_size``, and ``overlap``. Sets below ``min_size``
    are excluded. ``min_size`` must exceed ``1 / threshold``, because pairs that share only one member are skipped.
    """
    min_hashes = workspace.materialize(
        _compute_min_hashes(members).filter(col("size") >= min_size)
    )
    signatures = workspace.materialize(_build_signatures(min_hashes))
    return (
        tiled_pairs(_buckets(min_hashes))
        .distinct()
        .join(signatures, "item")
        .join(signatures.toDF("other", "other_size", "other_signature"), "other")
        .withColumn("overlap", _estimate_jaccard("signature", "other_signature"))
        .filter(col("overlap") >= threshold)
        .select("item", "other", "size", "other_size", "overlap")
    )
