"""Maintenance plans for the exported commit logs, and maintenance jobs on a lake and a table of exported events."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tunelake import schemas, workspace
from tunelake.functions import clock
from tunelake.functions.events import played_seconds
from tunelake.maintenance import planning, upkeep
from tunelake.maintenance.lake import (
    YEAR_PARTITION_COLUMNS,
    compact_lake,
    lake_inventory,
)
from tunelake.operators.combine import join_null_safe, union_with_label
from tunelake.sources.datasets import read_table
from tunelake.sources.day_table import ParquetDayTable
from tunelake.sources.queries import create_listens_table
from tunelake.sources.warehouse import Warehouse
from tunelake.streaming.queries import build_lake

NOW = datetime(2025, 1, 14, 3)
HOLIDAY_WEEK = (date(2024, 12, 23), date(2024, 12, 29))


def plan_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day partitions to compact and the output file count for each."""
    return planning.plan_compaction(read_table(spark, data_dir, "table_files"))


def plan_snapshot_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot, flagged for expiry if it is older than seven days and not its table's latest."""
    return planning.plan_snapshot_expiry(
        read_table(spark, data_dir, "table_snapshots"), NOW
    )


def files_freed_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that can be deleted once the flagged snapshots have expired."""
    return planning.find_deletable_files(
        read_table(spark, data_dir, "table_files"),
        plan_snapshot_expiry(spark, data_dir),
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every commit with its changes and the resulting table size."""
    log_tables = (
        read_table(spark, data_dir, name) for name in ("table_snapshots", "table_files")
    )
    return planning.snapshot_history(*log_tables)


def list_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows, years, files and bytes in each hourly partition of the ingested lake."""
    return lake_inventory(build_lake(spark, data_dir))


def compact_lake_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ingested lake and return statistics for each partition."""
    lake = compact_lake(
        build_lake(spark, data_dir), workspace.new_folder(spark, "compacted")
    )
    columns = (*YEAR_PARTITION_COLUMNS, "userId", "ts", "_metadata.file_path")
    events = union_with_label(
        {topic: lake.read(topic).select(*columns) for topic in schemas.EVENT_SCHEMAS},
        "topic",
    )
    return events.groupBy("topic", *YEAR_PARTITION_COLUMNS).agg(
        count("*").alias("row_count"),
        count_distinct("userId").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct("file_path").alias("files"),
    )


def maintain_and_compare(table: ParquetDayTable, now: datetime) -> DataFrame:
    """Run nightly maintenance on a listens table; return daily totals and the file counts before and after."""

    def count_files_per_day(count_column: str) -> DataFrame:
        return (
            upkeep.list_data_files(table)
            .groupBy("event_day")
            .agg(count("*").alias(count_column))
        )

    before = workspace.checkpoint(count_files_per_day("files_before"))
    upkeep.run_daily(table, now)
    by_day = table.read().groupBy(clock.day_of("ts").alias("event_day"))
    totals = by_day.agg(
        count("*").alias("row_count"),
        count_distinct("userid").alias("users"),
        F.sum(played_seconds()).alias("seconds"),
    )
    return join_null_safe(
        join_null_safe(totals, before, ["event_day"]),
        count_files_per_day("files_after"),
        ["event_day"],
    )


def backfill_table_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the holiday week of the listens table and compare each day before and after."""
    table = create_listens_table(Warehouse.fresh(spark, "backfill"), data_dir)
    day = clock.day_of("ts").alias("event_day")
    before = table.read().groupBy(day).agg(count("*").alias("rows_before"))
    upkeep.backfill_days(table, *HOLIDAY_WEEK)
    totals = (
        count("*").alias("rows_after"),
        F.sum(played_seconds()).alias("seconds_after"),
    )
    return join_null_safe(
        before, table.read().groupBy(day).agg(*totals), ["event_day"], "left"
    )
