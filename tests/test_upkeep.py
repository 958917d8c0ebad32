"""Tests that compaction, snapshot expiry and backfill update table files without losing data."""

from __future__ import annotations

import shutil
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriterV2
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    create_df,
    list_parquet_files,
    collect_sorted_rows,
    run_sql,
    stopped_at_commit,
)
from tunelake import schemas
from tunelake.functions import clock
from tunelake.maintenance import planning, queries, upkeep
from tunelake.maintenance.lake import (
    compact_lake,
    get_latest_compacted_lake,
    lake_inventory,
)
from tunelake.maintenance.leftovers import find_unused_files
from tunelake.sources.day_table import IcebergDayTable
from tunelake.sources.journal import Journal
from tunelake.specs import load_sql
from tunelake.streaming.queries import build_lake

NOW = at("2025-01-14 03:00")
BUSY_DAY = date(2025, 1, 1)
QUIET_DAY = date(2025, 1, 2)


def create_df_for_days(spark, *days: date | None):
    return create_df(
        spark, [(day and at(f"{day} 23:30"),) for day in days], "ts timestamp_ntz"
    )


def count_files_per_day(table) -> dict:
    return dict(upkeep.list_data_files(table).groupBy("event_day").count().collect())


@pytest.fixture
def table(spark, warehouse):
    """Create a table with five old commits: five files each in the busy and null partitions, two in the quiet one."""
    table = warehouse.day_table("listens").create(create_df_for_days(spark).schema)
    for commit_index in range(5):
        days = (BUSY_DAY, None, QUIET_DAY) if commit_index < 2 else (BUSY_DAY, None)
        table.append(
            create_df_for_days(spark, *days),
            at=at("2025-01-04") + commit_index * clock.DAY,
        )
    return table


def test_daily_maintenance_compacts_only_fragmented_partitions_and_frees_files_after_retention(
    spark, warehouse, table
):
    rows_before = collect_sorted_rows(table.read())
    files_before = list_parquet_files(table.root)
    assert upkeep.run_daily(table, NOW) == {
        "compact": {"rewritten_days": 2, "written_files": 2},
        "expire": {"expired_snapshots": 4, "freed_files": 0},
    }
    assert count_files_per_day(table) == {BUSY_DAY: 1, None: 1, QUIET_DAY: 2}
    assert_same_rows(
        upkeep.list_snapshots(table).select("operation"), [("append",), ("replace",)]
    )

    last_commit = table.last_commit()
    reopened_table = warehouse.day_table("listens")
    upkeep.run_daily(reopened_table, NOW)
    assert table.last_commit() == last_commit

    assert upkeep.expire(reopened_table, NOW + 9 * clock.DAY) == {
        "expired_snapshots": 1,
        "freed_files": 10,
    }
    assert files_before < list_parquet_files(table.root)
    for (path,) in (
        spark.read.parquet(f"{table.root}/freed/*").select("file_path").collect()
    ):
        Path(path.removeprefix("file:")).unlink()
    assert len(files_before & list_parquet_files(table.root)) == 2
    assert_same_rows(spark.table(table.name).select("ts"), rows_before)


def test_compaction_recovers_from_crash_and_preserves_concurrent_append(
    spark, warehouse, table
):
    with stopped_at_commit(table):
        upkeep.compact(table, NOW)
    assert spark.table(table.name).count() == 12

    def append_then_pack(*args, original_pack_files=upkeep.pack_files):
        warehouse.day_table("listens").append(create_df_for_days(spark, BUSY_DAY))
        return original_pack_files(*args)

    with mock.patch.object(upkeep, "pack_files", append_then_pack):
        upkeep.compact(table, NOW)
    assert spark.table(table.name).count() == 13
    assert count_files_per_day(table)[BUSY_DAY] == 2


def test_compaction_splits_oversized_partition_into_similarly_sized_files(
    spark, warehouse
):
    df = spark.range(0, 200_000, 1, 1).select(
        clock.at(NOW).alias("ts"), xxhash64("id").alias("noise")
    )
    table = warehouse.day_table("large").create(df.schema)
    table.append(df, rebalance=False)
    assert upkeep.compact(table, NOW, target_bytes=450_000)["written_files"] == 4
    sizes = [
        size
        for (size,) in upkeep.list_data_files(table)
        .select("file_size_in_bytes")
        .collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 3 * min(sizes)
    assert table.read().exceptAll(df).isEmpty() and table.read().count() == 200_000
    assert upkeep.compact(table, NOW, target_bytes=600_000)["rewritten_days"] == 0


def test_maintain_rejects_unknown_action():
    with pytest.raises(ValueError, match="compact, expire"):
        upkeep.maintain(mock.Mock(), "vacuum")


def test_backfill_is_idempotent_and_leaves_other_partitions_untouched(table):
    other_partition_files = table.read({QUIET_DAY.isoformat(), None}).inputFiles()
    with stopped_at_commit(table):
        upkeep.backfill_days(table, BUSY_DAY, BUSY_DAY)
    assert table.read().count() == 12
    for _ in range(2):
        upkeep.backfill_days(table, BUSY_DAY, BUSY_DAY)
        assert table.read().count() == 8
    assert set(other_partition_files) < set(table.read().inputFiles())


def test_snapshot_expiry_respects_retention_and_keep_last(spark):
    snapshots = create_df(
        spark,
        [(n, "t", None, NOW - n * clock.DAY, "append") for n in range(1, 6)],
        schemas.SNAPSHOT_SCHEMA,
    )

    def get_expired_ids(retention_days: int, keep_last: int) -> list[int]:
        plan = planning.plan_snapshot_expiry(
            snapshots, NOW, timedelta(retention_days), keep_last
        )
        return [row[0] for row in collect_sorted_rows(plan.filter("expire"))]

    assert [get_expired_ids(3, 1), get_expired_ids(0, 1), get_expired_ids(0, 4)] == [
        [4, 5],
        [2, 3, 4, 5],
        [5],
    ]
    with pytest.raises(ValueError):
        get_expired_ids(3, 0)


def test_finds_unused_files_from_replaced_versions_and_failed_jobs(spark, warehouse):
    day_table = warehouse.day_table("days").create(create_df_for_days(spark).schema)
    tables_dir = f"{warehouse.root}/tables"
    warehouse.store("numbers", spark.range(1))
    with stopped_at_commit(day_table):
        day_table.append(create_df_for_days(spark, BUSY_DAY))
    orphan_files = [(f"file:{path}",) for path in list_parquet_files(tables_dir)]
    warehouse.store("numbers", spark.range(2))
    day_table.append(create_df_for_days(spark, BUSY_DAY, None))
    spark.range(1).write.insertInto(
        warehouse.ensure_table("plain", spark.range(1).schema)
    )

    rewritten_files = [
        (f"file:{path}",)
        for path in list_parquet_files(f"{day_table.root}/data/event_day={BUSY_DAY}")
    ]
    upkeep.backfill_days(day_table, BUSY_DAY, BUSY_DAY)

    def list_unused_paths(elapsed: timedelta, **kwargs: timedelta):
        return find_unused_files(
            spark, tables_dir, clock.utc_now() + elapsed, **kwargs
        ).select("path")

    assert list_unused_paths(2 * clock.HOUR).isEmpty()
    assert_same_rows(list_unused_paths(2 * clock.HOUR, grace=clock.HOUR), orphan_files)
    assert_same_rows(list_unused_paths(8 * clock.DAY), orphan_files + rewritten_files)


def test_iceberg_maintenance_delegates_to_stored_procedures():
    session = mock.MagicMock()
    table = IcebergDayTable(session, "lakehouse.raw.listens").create(
        schemas.lake_schema(schemas.LISTENS)
    )
    upkeep.compact(table, NOW)
    upkeep.expire(table, NOW)
    namespace_sql, create_sql, compact_sql, expire_sql = (
        call.args[0].strip() for call in session.sql.call_args_list
    )
    assert namespace_sql == "CREATE NAMESPACE IF NOT EXISTS lakehouse.raw"
    assert (
        create_sql.endswith("`day` int) USING iceberg PARTITIONED BY (days(ts))")
        and create_sql.count("`") == 2 * 23
    )
    assert compact_sql.startswith(
        "CALL lakehouse.system.rewrite_data_files(table => 'lakehouse.raw.listens'"
    )
    assert expire_sql.endswith(
        "older_than => TIMESTAMP '2025-01-07 03:00:00Z', retain_last => 1)"
    )


def test_iceberg_backfill_overwrites_exactly_the_partitions_it_reads(spark):
    session = mock.Mock(
        **{
            "table.return_value": create_df_for_days(
                spark, BUSY_DAY, BUSY_DAY, QUIET_DAY, None
            )
        }
    )
    with mock.patch.object(DataFrameWriterV2, "overwrite", autospec=True) as overwrite:
        upkeep.backfill_days(
            IcebergDayTable(session, "raw.listens"), BUSY_DAY, BUSY_DAY
        )
    writer, condition = overwrite.call_args.args
    assert_same_rows(writer._df, create_df_for_days(spark, BUSY_DAY))
    assert_same_rows(
        session.table().filter(condition), create_df_for_days(spark, BUSY_DAY, BUSY_DAY)
    )


LAKE_PARTITIONS_SQL = f"""
SELECT topic, month, day, hour, sum(row_count)::BIGINT, count(year) FROM ({load_sql("lake_hours")}) GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_lake_contains_all_messages_before_and_after_compaction(
    spark, exports, side_by_side, tables
):
    def run_jobs(tables):
        jobs = (queries.list_lake_files, queries.compact_lake_by_year)
        return [job(spark, exports[tables]).toArrow() for job in jobs]

    inventory, compacted = side_by_side(run_jobs)
    assert_same_rows(
        inventory.drop(["files", "bytes"]),
        run_sql(exports[tables], LAKE_PARTITIONS_SQL),
    )
    assert_same_rows(
        compacted.drop(["files"]), run_sql(exports[tables], load_sql("lake_hours"))
    )
    assert set(compacted["files"].to_pylist()) <= {1}


def test_lake_compaction_is_atomic_and_ignores_uncommitted_files(
    spark, exports, tmp_path
):
    lake = build_lake(spark, exports["awkward"])
    target_dir = str(tmp_path)
    committed_file = min(list_parquet_files(lake.folder(schemas.LOGINS)))
    shutil.copy(committed_file, committed_file.with_name("unfinished.parquet"))
    files_on_disk = list_parquet_files(lake.root)
    expected_totals = [
        (len(files_on_disk), sum(path.stat().st_size for path in files_on_disk))
    ]
    assert_same_rows(
        lake_inventory(lake).agg(F.sum("files"), F.sum("bytes")), expected_totals
    )

    with mock.patch.object(
        Journal, "try_write", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        compact_lake(lake, target_dir)
    with pytest.raises(FileNotFoundError):
        get_latest_compacted_lake(spark, target_dir)

    logins = lake.read(schemas.LOGINS)
    assert_same_rows(
        compact_lake(lake, target_dir).read(schemas.LOGINS).select(logins.columns),
        logins,
    )
    assert list_parquet_files(lake.root) == files_on_disk
