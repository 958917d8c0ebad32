"""Skew-resistant lag, lead and running aggregates that avoid sorting all of a key's rows in one task.

A plain window partitioned by user sends a shared account with a third of all events to one task. Here each
key is split into ordered *slices*, such as clock hours. Windows run within each slice, and only a row or two
per slice goes through a second window across slices. ``slice_by`` must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tunelake import workspace
from tunelake.functions import clock

SLICE_COLUMN = "_slice"
_ID_BUCKETS = 1024
_RANK_SLICE_BITS = 20


def hourly(ts_col: str = "ts") -> Column:
    """Return the epoch hour, the usual slice. It has at most 3.6 million distinct timestamps, even for a hot key."""
    return clock.to_epoch_units(ts_col, clock.HOUR)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row for the same key, or null if there is none.

    Rows must be unique on ``keys`` and ``order_by``. Nulls sort last.
    """
    return _with_neighbours(rows, keys, order_by, slice_by, ["previous"], lag, lead)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    names: Sequence[str] = ("next",),
) -> DataFrame:
    """Add the following rows as structs, one per entry in ``names``. Counterpart of :func:`with_previous`."""
    return _with_neighbours(rows, keys, order_by, slice_by, names, lead, lag)


def _with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    names: Sequence[str],
    offset_fn: Callable[[Column, int], Column],
    reverse_offset_fn: Callable[[Column, int], Column],
) -> DataFrame:
    payload = struct(*(column for column in rows.columns if column not in keys))
    ordering = [asc_nulls_last(column) for column in order_by]

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: offset_fn(payload, offset).over(window)
            for offset, name in enumerate(names, start=1)
        }

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*ordering)
    within_slices = (
        rows.withColumn(SLICE_COLUMN, slice_by)
        .withColumns(
            {
                **build_neighbour_columns(slice_window),
                "_far_end": reverse_offset_fn(lit(True), len(names))
                .over(slice_window)
                .isNull(),
            }
        )
        .withColumn("_unlinked", col(names[-1]).isNull())
    )
    across_slices = (
        within_slices.filter(col("_unlinked") | col("_far_end"))
        .withColumns(
            build_neighbour_columns(Window.partitionBy(*keys).orderBy(*ordering))
        )
        .filter("_unlinked")
    )
    return (
        within_slices.filter(~col("_unlinked"))
        .unionByName(across_slices)
        .select(*rows.columns, *names)
    )


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    agg_fn: Callable[[str], Column],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row and its ties.

    ``agg_fn`` is ``F.sum``, ``F.min`` or ``F.max``; ``columns`` maps output names to input columns.
    The aggregate of earlier slices is prepended to each slice as a carry-over row, which avoids a join.
    """
    input_columns = list(dict.fromkeys(columns.values()))
    sliced = rows.withColumn(SLICE_COLUMN, slice_by)
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_rows = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*(agg_fn(column).alias(column) for column in input_columns))
        .withColumns(
            {
                column: agg_fn(column).over(prior_slices_window)
                for column in input_columns
            }
        )
        .withColumn("_opening", lit(True))
    )
    running_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        asc_nulls_last("_opening"), *order_by
    )
    return (
        sliced.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(column).over(running_window)
                for name, column in columns.items()
            }
        )
        .filter(col("_opening").isNull())
        .drop(SLICE_COLUMN, "_opening")
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per key. Rows must be unique on ``keys`` and ``order_by``."""
    counted = with_running_aggregate(
        rows.withColumn("_one", lit(1)),
        keys,
        order_by,
        slice_by,
        F.sum,
        {output_col: "_one"},
    )
    return counted.withColumn(output_col, col(output_col) - 1).drop("_one")


def with_rank(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global rank without a single-partition sort. ``order_by`` must have no ties."""
    # Materialize increasing but non-consecutive ids for the sorted rows, then renumber them slice by slice.
    sorted_rows = workspace.materialize(
        rows.orderBy(*order_by).withColumn("_order", monotonically_increasing_id())
    )
    numbered = with_position(
        sorted_rows, [], ["_order"], shiftright("_order", _RANK_SLICE_BITS), output_col
    )
    return numbered.withColumn(output_col, col(output_col).cast("int")).drop("_order")


def with_dense_ids(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive 32-bit ids starting at 0. Rows must be unique on ``keys``.

    The ids depend only on the set of rows, not on how it is stored or partitioned.
    """
    bucket = pmod(xxhash64(*keys), lit(_ID_BUCKETS))
    numbered = with_position(rows, [], keys, bucket, output_col)
    return numbered.withColumn(output_col, col(output_col).cast("int"))
