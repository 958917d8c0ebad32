"""Compaction, snapshot expiry and backfill for tables partitioned by day.

Iceberg tables use Iceberg's own procedures. For Parquet tables, table metadata is passed to the
planners in :mod:`tunelake.maintenance.planning`, and each change is a single commit.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_extract,
    when,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.maintenance import planning
from tunelake.operators.combine import join_null_safe
from tunelake.operators.layout import pack_files
from tunelake.sources.day_table import (
    COMPACT,
    EXPIRE,
    DayTable,
    IcebergDayTable,
    ParquetDayTable,
    read_commits,
)
from tunelake.sources.files import list_files

# A partition is rewritten in full, which is only worthwhile if at least this fraction of its files are candidates.
_MIN_CANDIDATE_SHARE = 0.1


def _unexpired_commits(table: ParquetDayTable) -> DataFrame:
    """Return the unexpired commits that changed rows or files."""
    commits = read_commits(
        table.spark, table.root, since=table.last_commit().oldest_kept
    )
    return commits.filter(col("operation") != EXPIRE)


def list_snapshots(table: DayTable) -> DataFrame:
    """List the table's unexpired snapshots."""
    if isinstance(table, IcebergDayTable):
        commits = table.spark.table(f"{table.name}.snapshots")
        commits = commits.withColumn(
            "committed_at", clock.instant_to_utc("committed_at")
        )
    else:
        commits = _unexpired_commits(table).withColumnRenamed("version", "snapshot_id")
    return commits.select(
        "snapshot_id", lit(table.name).alias("table_name"), "committed_at", "operation"
    )


def list_data_files(
    table: ParquetDayTable, partition_dirs: Collection[str] | None = None
) -> DataFrame:
    """List the files in ``partition_dirs`` (by default, the live partitions), each with its ``event_day``."""
    partition_dirs = (
        table.folders().values() if partition_dirs is None else partition_dirs
    )
    return list_files(
        table.spark, *(f"{table.root}/{directory}" for directory in partition_dirs)
    ).select(
        col("path").alias("file_path"),
        lit(table.name).alias("table_name"),
        regexp_extract("path", "=([^/]+)/[^/]+$", 1)
        .try_cast("date")
        .alias("event_day"),
        col("bytes").alias("file_size_in_bytes"),
    )


def compact(
    table: DayTable, now: datetime, target_bytes: int = planning.TARGET_FILE_BYTES
) -> dict:
    """Compact partitions with many poorly sized files and return a summary. Concurrent appends are preserved."""
    if isinstance(table, IcebergDayTable):
        return table.call(
            "rewrite_data_files",
            options=f"map('target-file-size-bytes', '{target_bytes}')",
        )

    day_dirs = table.folders()
    null_columns = {
        name: lit(None).cast("long") for name in ("record_count", "deleted_snapshot_id")
    }
    files = list_data_files(table, day_dirs.values()).withColumns(null_columns)
    is_eligible = col("candidate_files") >= _MIN_CANDIDATE_SHARE * col("live_files")
    candidates = (
        join_null_safe(
            files,
            planning.plan_compaction(files, target_bytes).filter(is_eligible),
            ["event_day"],
            "semi",
        )
        .groupBy(col("event_day").cast("string"))
        .agg(
            ceil(F.sum("file_size_in_bytes") / target_bytes),
            count_distinct(
                regexp_extract("file_path", r"part-\d+-([^/]{36})[^/]*$", 1)
            ),
        )
    )

    def was_compacted(partition_dir: str) -> bool:
        prefix, version = partition_dir.split("/")[:2]
        return (
            prefix == "rewritten"
            and table.journal.read(int(version))["operation"] == COMPACT
        )

    # Compacted files may still miss the target size, but rewriting them without new data would gain nothing.
    plan = {
        day: count
        for day, count, writes in candidates.collect()
        if writes > 1 or not was_compacted(day_dirs[day])
    }
    if plan:
        table.rewrite(
            plan,
            lambda df: pack_files(df, table.day_of(df), plan),
            operation=COMPACT,
            at=now,
        )
    return {"rewritten_days": len(plan), "written_files": sum(plan.values())}


def expire(
    table: DayTable,
    now: datetime,
    retention: timedelta = planning.RETENTION,
    keep_last: int = 1,
) -> dict:
    """Expire snapshots older than ``retention``, except the latest ``keep_last``, and return a summary.

    For a Parquet table, files that no retained snapshot references are counted and listed under ``<root>/freed``
    for the storage layer to clean up. They are not deleted here.
    """
    if isinstance(table, IcebergDayTable):
        cutoff = (
            f"TIMESTAMP '{clock.to_naive_utc(now - retention).isoformat(sep=' ')}Z'"
        )
        return table.call("expire_snapshots", older_than=cutoff, retain_last=keep_last)

    plan = workspace.checkpoint(
        planning.plan_snapshot_expiry(list_snapshots(table), now, retention, keep_last)
    )
    expired, oldest_kept = plan.agg(
        count_if("expire"), F.min(when(~plan["expire"], plan["snapshot_id"]))
    ).first()
    summary = {"expired_snapshots": expired, "freed_files": 0}
    if not expired:
        return summary

    # Commit times are non-decreasing, so the retained snapshots are exactly those from `oldest_kept` onwards.
    commits = _unexpired_commits(table).filter(
        col("version").between(table.last_commit().oldest_kept + 1, oldest_kept)
    )
    if removed_dirs := [
        directory for (directory,) in commits.select(explode("removed")).collect()
    ]:
        manifest_path = (
            f"{table.root}/freed/{workspace.unique_name(f'before_{oldest_kept}')}"
        )
        list_data_files(table, removed_dirs).write.parquet(manifest_path)
        summary["freed_files"] = table.spark.read.parquet(manifest_path).count()
    table.expire_before(oldest_kept)
    return summary


ACTIONS: dict[str, Callable[[DayTable, datetime], dict]] = {
    "compact": compact,
    "expire": expire,
}


def maintain(table: DayTable, action: str, now: datetime | None = None) -> dict:
    """Run ``compact`` or ``expire``, report its summary as metrics and return it."""
    if action not in ACTIONS:
        raise ValueError(f"action must be one of {', '.join(ACTIONS)}, not {action!r}.")
    summary = ACTIONS[action](table, now or clock.utc_now())
    workspace.report_metrics(table.spark, action, {"table": table.name, **summary})
    return summary


def run_daily(table: DayTable, now: datetime | None = None) -> dict[str, dict]:
    """Run nightly maintenance: compaction, then snapshot expiry. The table's rows are unchanged."""
    return {action: maintain(table, action, now) for action in ACTIONS}


def backfill_days(
    table: DayTable,
    start: date,
    end: date,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
) -> None:
    """Rewrite the days from ``start`` to ``end`` inclusive with ``transform``, which deduplicates by default.

    The rewrite is a single commit that doesn't touch other partitions, so an interrupted backfill is safe to rerun.
    """
    if isinstance(table, IcebergDayTable):
        df = table.spark.table(table.name)
        bounds = (datetime.combine(day, time()) for day in (start, end + clock.DAY))
        in_range = clock.in_time_range(df, "ts", *bounds)
        transform(df.filter(in_range)).writeTo(table.name).overwrite(in_range)
    else:
        table.rewrite(
            {
                (start + n * clock.DAY).isoformat()
                for n in range((end - start).days + 1)
            },
            transform,
        )
