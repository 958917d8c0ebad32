"""Collapse observations of a changing value into runs of consecutive equal values (gaps and islands).

A key's observations are ordered by ``ts``, value and attributes, nulls last. A *change* is a non-null value
that differs from a non-null predecessor. Runs are first computed per key and hour, then merged across hour
boundaries. A skewed or frequently changing key is therefore never processed in full by a single task, and
new observations invalidate only the hours they fall into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    first,
    lag,
    last,
    struct,
    when,
    xxhash64,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.operators.ordered import hourly, with_next

_RUNS_PER_SLICE = 1 << 16
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def drop_redundant_observations(
    observations: DataFrame,
    keys: Sequence[str],
    keep: workspace.Materializer = workspace.materialize,
) -> DataFrame:
    """Keep only the first observation of each day on which a key's observations differ only in ``ts``.

    Every change and the start of every run are preserved. Because changes are rare, map-side aggregation
    removes most rows before the shuffle, and only the remaining days need to be sorted.
    """
    non_ts_columns = observations.drop("ts").columns
    dated = observations.withColumn("_day", clock.day_of("ts"))
    daily_variants = keep(
        dated.groupBy(*non_ts_columns, "_day")
        .agg(F.min("ts").alias("ts"))
        .withColumn("_steady", count("*").over(Window.partitionBy(*keys, "_day")) == 1)
    )
    # Hash collisions are harmless: they only cause an unchanged day to be kept in full as well.
    key_day_hash = xxhash64(*keys, "_day").alias("_key_day")
    changed_day_rows = dated.select("*", key_day_hash).join(
        keep(daily_variants.filter("NOT _steady").select(key_day_hash)),
        "_key_day",
        "semi",
    )
    return (
        daily_variants.filter("_steady")
        .select(observations.columns)
        .unionByName(changed_day_rows.select(observations.columns))
    )


def build_run_segments(
    observations: DataFrame,
    keys: Sequence[str],
    value_col: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Aggregate distinct observations into run segments per key and ``hour``.

    Each segment has its ``first_ts``, its number of ``observations``, the running count of ``changes`` in the
    hour, the total ``hour_changes``, and the hour's ``opening`` and ``closing`` values.
    """
    hour_window = Window.partitionBy(*keys, "hour")
    ordered_window = hour_window.orderBy(
        *map(asc_nulls_last, ("ts", value_col, *attributes))
    )
    time_window = hour_window.orderBy(asc_nulls_last("ts"))
    change_columns = {
        "changed": lag(value_col).over(ordered_window) != col(value_col),
        "opening": first(value_col).over(ordered_window.rowsBetween(*_ALL_ROWS)),
        "closing": last(value_col).over(ordered_window.rowsBetween(*_ALL_ROWS)),
    }
    return (
        observations.withColumn("hour", hourly())
        .withColumns(change_columns)
        .withColumn("changes", count_if("changed").over(time_window))
        .groupBy(*keys, "hour", "opening", "closing", "changes", value_col, *attributes)
        .agg(F.min("ts").alias("first_ts"), count("*").alias("observations"))
        .withColumn("hour_changes", F.max("changes").over(hour_window))
    )


def is_intra_hour_run() -> Column:
    """Return whether the segment is a complete run and the next run starts in the same hour."""
    return (col("changes") > 0) & (col("changes") < col("hour_changes"))


def find_cross_hour_runs(
    segments: DataFrame,
    keys: Sequence[str],
    value_col: str,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the ``first_ts`` per key, value, attributes and run, excluding intra-hour runs.

    ``run`` orders these runs but doesn't count the intra-hour runs between them. At most two runs per hour
    are included, so each key's task stays small. The result is partitioned by ``keys`` for downstream windows.
    """
    key_window = Window.partitionBy(*keys).orderBy(asc_nulls_last("hour"), "changes")
    segment_position = struct("hour", "changes")
    follows_change = (col("changes") > 0) | (
        lag("closing").over(key_window) != col("opening")
    )
    return (
        segments.filter(~is_intra_hour_run())
        .withColumn(
            "opens_run",
            follows_change
            & (lag(segment_position).over(key_window) != segment_position),
        )
        .withColumn("run", count_if("opens_run").over(key_window))
        .groupBy(*keys, "run", value_col, *attributes)
        .agg(F.min("first_ts").alias("first_ts"))
    )


def number_runs(segments: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return every run with its zero-based ``run`` number, ``first_ts``, ``observations`` and ``next`` struct.

    Assumes one observation per key and timestamp. ``segments`` is read twice.
    """
    key_window = Window.partitionBy(*keys).orderBy("hour")
    boundary_change = when(
        lag("closing").over(key_window) != col("opening"), 1
    ).otherwise(0)
    run_offsets = (
        segments.filter(col("changes") == 0)
        .withColumn("in_all", col("hour_changes") + boundary_change)
        .select(
            *keys,
            "hour",
            (F.sum("in_all").over(key_window) - col("hour_changes")).alias("shift"),
        )
    )
    runs = (
        segments.join(run_offsets, [*keys, "hour"])
        .groupBy(*keys, (col("shift") + col("changes")).alias("run"), value_col)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.sum("observations").alias("observations"),
        )
    )
    return with_next(runs, keys, ["run"], clock.floor_div("run", _RUNS_PER_SLICE))
