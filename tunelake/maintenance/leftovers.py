"""Find orphaned data files left by replaced tables, merged batches and failed jobs.

Jobs never delete the output of earlier runs. The storage layer's own cleanup uses this list instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, regexp_extract

from tunelake.functions import clock
from tunelake.maintenance.planning import RETENTION
from tunelake.sources import batches, files
from tunelake.sources.day_table import read_commits
from tunelake.sources.journal import Journal

GRACE_PERIOD = timedelta(hours=6)


def find_unused_files(
    spark: SparkSession,
    pattern: str,
    now: datetime,
    grace: timedelta = GRACE_PERIOD,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return the unused files of the tables stored under the directories matching the glob ``pattern``.

    ``grace`` must exceed the duration of any query or write, and applies to replaced tables and incomplete writes.
    ``retention`` applies to rewritten daily partitions of tables that keep snapshots. Each returned file's entire
    ``folder`` is safe to delete.
    """
    folders = []
    for root in files.glob(spark, f"{pattern}/*"):
        folders += _find_superseded_batches(spark, root, now - grace)
        if files.exists(spark, f"{root}/staged"):
            folders += _find_abandoned_writes(
                spark, root, now - grace
            ) + _find_rewritten_partitions(spark, root, now - retention)
    unused_files = files.list_files(spark, *folders).filter(
        clock.instant_to_utc("modified_at") < clock.at(now - grace)
    )
    return unused_files.withColumn(
        "folder", regexp_extract("path", r"^(.*/(?:batches_|staged/)\w+|.*)/", 1)
    )


def _find_superseded_batches(
    spark: SparkSession, root: str, cutoff: datetime
) -> list[str]:
    """Return the batch folders that existed at ``cutoff`` and were already inactive by then."""
    old_folders = [
        folder
        for folder in batches.list_batch_folders(spark, root)
        if files.modified_at(spark, folder.path) < cutoff
    ]
    active_folders = set(batches.get_active_folders(spark, old_folders))
    return [folder.path for folder in old_folders if folder not in active_folders]


def _find_abandoned_writes(
    spark: SparkSession, root: str, cutoff: datetime
) -> list[str]:
    """Return the staged folders older than ``cutoff``.

    The latest commit is excluded, as only its files may still be waiting to be moved into the table.
    """
    journal = Journal(spark, f"{root}/log")
    pending_path = (
        version := journal.last_number()
    ) and f"{root}/{journal.read(version)['staged']}"
    staged_paths = files.glob(spark, f"{root}/staged/*")
    return [
        path
        for path in staged_paths
        if path != pending_path and files.modified_at(spark, path) < cutoff
    ]


def _find_rewritten_partitions(
    spark: SparkSession, root: str, cutoff: datetime
) -> list[str]:
    removed = (
        read_commits(spark, root)
        .filter(col("committed_at") < clock.at(cutoff))
        .select(explode("removed"))
    )
    return [
        path
        for (folder,) in removed.collect()
        if files.exists(spark, path := f"{root}/{folder}")
    ]
