"""Select the top N rows, per group or globally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    count: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1.

    Spark also applies the row number limit before the shuffle, so each map task emits at most ``count``
    rows per group, regardless of the group's size.
    """
    numbered = rows.withColumn(
        position_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.filter(col(position_col) <= count)


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order_by, 1, "_position").drop("_position")


def top_n(
    rows: DataFrame, order_by: Order, count: int, position_col: str = "position"
) -> DataFrame:
    """Return the top ``count`` rows overall, numbered from 1. Only those rows go through the unpartitioned window."""
    return (
        rows.orderBy(*order_by)
        .limit(count)
        .withColumn(position_col, row_number().over(Window.orderBy(*order_by)))
    )
