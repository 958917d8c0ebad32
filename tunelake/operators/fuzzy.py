"""Exact edit-distance similarity join (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    length,
    levenshtein,
    lit,
    transform,
    xxhash64,
)


def join_within_edits(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    probe_col: str,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Join rows with equal ``keys`` whose strings are at most ``max_edits`` apart, adding their edit ``distance``.

    When a target is split into ``max_edits + 1`` segments, any match contains at least one of them unchanged near
    its original position. Joining on segments therefore finds every match without an all-pairs comparison per key.
    A pair may be returned once per segment.
    """
    num_segments = max_edits + 1

    def hash_segment(
        text_col: str, target_length: Column, index: Column, shift: Column | int
    ) -> Column:
        start, end = (
            (target_length * boundary / num_segments).cast("int")
            for boundary in (index, index + 1)
        )
        return xxhash64(
            target_length, index, col(text_col).substr(start + shift + 1, end - start)
        )

    # At least one unchanged segment has at most `index` edits before it and `max_edits - index` after it.
    alignments = [
        [length_diff, index, shift]
        for length_diff in range(-max_edits, max_edits + 1)
        for index in range(num_segments)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    probe_hashes = transform(
        lit(alignments),
        lambda a: hash_segment(probe_col, length(probe_col) - a[0], a[1], a[2]),
    )
    target_hashes = transform(
        lit(list(range(num_segments))),
        lambda i: hash_segment(target_col, length(target_col), i, 0),
    )
    return (
        probes.withColumn("_segment", explode(array_distinct(probe_hashes)))
        .join(
            targets.withColumn("_segment", explode(target_hashes)), [*keys, "_segment"]
        )
        .withColumn("distance", levenshtein(probe_col, target_col, max_edits))
        .filter(col("distance") >= 0)
        .drop("_segment")
    )
