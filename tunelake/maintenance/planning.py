"""Compaction and snapshot expiry planning, based on the commit logs of any number of tables.

``snapshots`` has ``snapshot_id``, ``table_name``, ``committed_at`` and ``operation``. ``files`` has
``file_path``, ``table_name``, ``event_day``, ``record_count``, ``file_size_in_bytes``,
``added_snapshot_id`` and ``deleted_snapshot_id``, which is null while a file is live.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    posexplode,
    when,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.operators.asof import join_as_of
from tunelake.operators.ordered import hourly, with_running_aggregate
from tunelake.operators.ranking import top_per_group

TARGET_FILE_BYTES = 512 * 1024 * 1024
# Files within these multiples of the target size are not compaction candidates.
SMALLEST_SHARE, LARGEST_SHARE = 0.75, 1.8
MIN_CANDIDATES = 5
RETENTION = timedelta(days=7)


def is_candidate(target_bytes: int) -> Column:
    """Return a predicate that matches undersized and oversized files."""
    return ~col("file_size_in_bytes").between(
        SMALLEST_SHARE * target_bytes, LARGEST_SHARE * target_bytes
    )


def plan_compaction(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the day partitions with enough candidate files or bytes to compact, and their output file counts."""

    def sum_candidates(column: str) -> Column:
        return F.sum(when(is_candidate(target_bytes), col(column)))

    size = col("candidate_bytes")
    return (
        files.filter(col("deleted_snapshot_id").isNull())
        .groupBy("table_name", "event_day")
        .agg(
            count("*").alias("live_files"),
            count_if(is_candidate(target_bytes)).alias("candidate_files"),
            sum_candidates("file_size_in_bytes").alias("candidate_bytes"),
            sum_candidates("record_count").alias("candidate_records"),
        )
        .filter((col("candidate_files") >= MIN_CANDIDATES) | (size > target_bytes))
        .withColumn(
            "planned_files", greatest(-clock.floor_div(-size, target_bytes), lit(1))
        )
    )


def plan_snapshot_expiry(
    snapshots: DataFrame,
    now: datetime,
    retention: timedelta = RETENTION,
    keep_last: int = 1,
) -> DataFrame:
    """Set ``expire`` on snapshots older than ``retention``, except each table's latest ``keep_last``."""
    if keep_last < 1:
        raise ValueError("A table must keep at least one snapshot.")
    latest_first = [desc("committed_at"), desc("snapshot_id")]
    latest = top_per_group(snapshots, ["table_name"], latest_first, keep_last).select(
        "snapshot_id", "position"
    )
    should_expire = (col("committed_at") < clock.at(now - retention)) & col(
        "position"
    ).isNull()
    return snapshots.join(latest, "snapshot_id", "left").select(
        "snapshot_id", "table_name", "committed_at", should_expire.alias("expire")
    )


def find_deletable_files(files: DataFrame, expiry_plan: DataFrame) -> DataFrame:
    """Return the removed files that are not referenced by any snapshot retained in ``expiry_plan``.

    A file is still referenced if its table's first retained snapshot at or after its addition precedes its
    removal. This is evaluated once for all files added and removed by the same pair of commits.
    """
    expiry_plan = workspace.materialize(expiry_plan)

    def get_commit_times(id_column: str, time_column: str) -> DataFrame:
        return expiry_plan.select(
            col("snapshot_id").alias(id_column), col("committed_at").alias(time_column)
        )

    keys = ["table_name", "added_snapshot_id", "deleted_snapshot_id"]
    removed_files = files.filter(col("deleted_snapshot_id").isNotNull())
    lifetimes = (
        removed_files.select(keys)
        .distinct()
        .join(get_commit_times("added_snapshot_id", "ts"), "added_snapshot_id")
        .join(
            get_commit_times("deleted_snapshot_id", "removed_at"), "deleted_snapshot_id"
        )
    )
    retained = expiry_plan.filter(~col("expire")).select(
        "table_name", col("committed_at").alias("ts")
    )
    is_unused = col("match.ts").isNull() | (col("match.ts") >= col("removed_at"))
    expired = (
        join_as_of(lifetimes, retained, ["table_name"], forward=True)
        .filter(is_unused)
        .select(*keys, "removed_at")
    )
    deletable_files = removed_files.join(workspace.materialize(expired), keys)
    return deletable_files.select(
        "file_path", "table_name", "file_size_in_bytes", "removed_at"
    )


def snapshot_history(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Return the file and record counts each commit added and removed, with its table's running totals."""
    metrics = {
        "files": lit(1),
        "records": col("record_count"),
        "bytes": col("file_size_in_bytes"),
    }
    change_types = ("added", "removed")
    commits = posexplode(array("added_snapshot_id", "deleted_snapshot_id")).alias(
        "side", "snapshot_id"
    )
    changes = (
        files.select("*", commits)
        .groupBy("snapshot_id")
        .agg(
            *(
                F.sum(when(col("side") == index, metric)).alias(f"{change_type}_{name}")
                for index, change_type in enumerate(change_types)
                for name, metric in metrics.items()
            )
        )
    )
    snapshot_columns = ["snapshot_id", "table_name", "committed_at", "operation"]
    history = (
        snapshots.select(snapshot_columns)
        .join(changes, "snapshot_id", "left")
        .fillna(0)
    )

    keys = ["table_name", "committed_at"]
    deltas = (
        F.sum(col(f"added_{name}") - col(f"removed_{name}")).alias(name)
        for name in metrics
    )
    totals = {f"total_{name}": name for name in metrics}
    table_sizes = with_running_aggregate(
        history.groupBy(keys).agg(*deltas),
        ["table_name"],
        ["committed_at"],
        hourly("committed_at"),
        F.sum,
        totals,
    )
    change_columns = (
        f"{change_type}_{name}"
        for change_type in change_types
        for name in ("files", "records")
    )
    return history.join(table_sizes, keys).select(
        *snapshot_columns, *change_columns, *totals
    )
