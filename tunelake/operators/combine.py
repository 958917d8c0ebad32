"""Union and join helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length

_BROADCAST_BYTES = 32 << 20
# Estimated broadcast overhead per field, on top of its string length.
_FIELD_BYTES = 16


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``lookup`` is small enough. Runs a job to measure it."""
    if lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    row_text = concat_ws("", *(col(name).cast("string") for name in lookup.columns))
    [(size_bytes,)] = lookup.select(
        F.sum(octet_length(row_text) + _FIELD_BYTES * len(lookup.columns))
    ).collect()
    return (size_bytes or 0) <= _BROADCAST_BYTES


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join ``rows`` to ``lookup``, using ``salt`` to spread each key's rows across tasks.

    Adaptive query execution doesn't split a skewed join whose partitioning is reused downstream; salting does.
    Lookup rows are replicated only for the salts that occur with their key, so small keys add no overhead.
    """
    salted = rows.withColumn("_salt", salt)
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")
