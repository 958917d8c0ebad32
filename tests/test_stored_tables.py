"""Tests for atomic table writes, job leases and intermediate results in the cluster's shared directory."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    create_df,
    list_parquet_files,
    write_parquet,
)
from tunelake import workspace
from tunelake.analytics.songs import flow_rank
from tunelake.functions.clock import utc_now
from tunelake.maintenance.leftovers import find_unused_files
from tunelake.schemas import LISTENS
from tunelake.sources import files
from tunelake.sources.batches import BatchDataset
from tunelake.sources.datasets import read_table
from tunelake.sources.day_table import ConcurrentModificationError, read_time_range
from tunelake.sources.journal import (
    AlreadyRunningError,
    Journal,
    LeaseLostError,
    exclusive_run,
)
from tunelake.sources.warehouse import Warehouse


def events(spark, *timestamps: str | None):
    return create_df(
        spark,
        [(n, ts and at(ts)) for n, ts in enumerate(timestamps)],
        "id int, ts timestamp_ntz",
    )


def test_overwriting_table_from_itself_does_not_affect_existing_reader(
    spark, warehouse
):
    original_df = warehouse.store("numbers", spark.range(2))
    warehouse.store("numbers", original_df.withColumn("id", col("id") + 10))
    assert_same_rows(spark.table(warehouse.name("numbers")), [(10,), (11,)])
    assert_same_rows(original_df, [(0,), (1,)])
    assert warehouse.store("numbers", spark.range(1).toDF("renamed")).columns == [
        "renamed"
    ]


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    warehouse.store("numbers", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.store("numbers", spark.range(9).selectExpr("8 div (8 - id) AS id"))
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_new_catalog_discovers_existing_tables(spark, warehouse):
    warehouse.store("numbers", spark.range(2))
    assert (
        Warehouse(spark, warehouse.root, workspace.unique_name("other"))
        .read("numbers")
        .count()
        == 2
    )


def test_day_table_supports_sql_inserts_and_registration_in_new_catalog(
    spark, warehouse
):
    df = events(spark, "2025-01-01 10:00", "2025-01-02 10:00", None)
    table = warehouse.day_table("events").create(df.schema)
    table.append(df)
    table.rewrite(
        {"2025-01-01", "2025-01-02", None},
        lambda existing_df: existing_df.filter("id <> 1"),
    )
    spark.sql(
        f"INSERT INTO {table.name} VALUES (7, NULL, DATE '2025-01-01'), (8, NULL, DATE '2025-01-09')"
    )
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"

    new_catalog_table = Warehouse(
        spark, warehouse.root, workspace.unique_name("other")
    ).day_table("events")
    new_catalog_table.publish()
    for actual_df in (
        table.read(),
        spark.table(table.name),
        spark.table(new_catalog_table.name),
    ):
        assert_same_rows(actual_df.select("id"), [(0,), (2,), (7,), (8,)])


def test_rewrite_preserves_concurrent_append_and_fails_on_concurrent_rewrite(
    spark, warehouse
):
    df = events(spark, "2025-01-01 10:00")
    partitions = {"2025-01-01"}
    table, other_writer = (
        warehouse.day_table("events").create(df.schema) for _ in range(2)
    )
    table.append(df)

    def with_concurrent_write(write_fn):
        def transform(existing_df):
            write_fn()
            return existing_df.withColumn("id", lit(5))

        return transform

    table.rewrite(partitions, with_concurrent_write(lambda: other_writer.append(df)))
    assert_same_rows(table.read().select("id"), [(0,), (5,)])
    with pytest.raises(ConcurrentModificationError):
        table.rewrite(
            partitions,
            with_concurrent_write(
                lambda: other_writer.rewrite(partitions, lambda existing_df: df)
            ),
        )
    with pytest.raises(ValueError, match="other days"):
        table.rewrite({"2025-01-02"}, lambda existing_df: df)
    assert_same_rows(table.read(), df)


def test_next_job_completes_write_interrupted_after_commit_is_logged(spark, warehouse):
    df = events(spark, "2025-01-01 10:00")
    table = warehouse.day_table("events").create(df.schema)
    operations = [
        lambda table: table.append(df, {"stream": 0}),
        lambda table: table.rewrite(
            {"2025-01-01"},
            lambda existing_df: existing_df.union(existing_df),
            {"stream": 1},
        ),
    ]
    for expected_count, operation in enumerate(operations, start=1):
        with mock.patch.object(
            files, "move", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            operation(table)
        assert spark.table(table.name).count() == expected_count - 1
        operation(warehouse.day_table("events"))
        assert spark.table(table.name).count() == expected_count


def test_commit_log_entry_size_does_not_grow_with_batch_count(spark, warehouse):
    table = warehouse.day_table("events").create(events(spark).schema)
    root = Path(table.root.removeprefix("file:"))

    def stage_without_spark(rows, rebalance):
        staging_dir = f"staged/{workspace.unique_name('files')}"
        day = date(2025, 1, 1) + timedelta(table.last_commit().version % 20)
        write_parquet(
            root
            / staging_dir
            / f"event_day={day}/{workspace.unique_name('part')}.parquet",
            [(1,)],
            "id int",
        )
        return staging_dir

    with mock.patch.object(table, "_stage", stage_without_spark):
        for batch_id in range(200):
            table.append(None, {"stream": batch_id}, at=at("2025-01-01"))
    sizes = [path.stat().st_size for path in sorted((root / "log").glob("*.json"))]
    extra_digits = 2 * len("00")
    assert len(sizes) == 200 and sizes[-1] == sizes[1] + extra_digits
    assert (
        spark.table(table.name).count(),
        spark.sql(f"SHOW PARTITIONS {table.name}").count(),
    ) == (200, 20)


def test_batch_deltas_are_preserved_by_views_and_compaction(spark, warehouse):
    schema = "id int, note string"
    table = BatchDataset(
        spark, warehouse.location("notes"), schema, col("id") % 2, keys=["id"]
    )
    snapshots = [
        {1: "a", 2: "b", None: "c"},
        {1: "a", 2: None, None: "c"},
        {1: "a", 2: None, None: "d"},
    ]
    snapshots += [
        {1: "a", 2: None, None: "d", 3: "e"},
        {2: None, 3: "e"},
        {2: None, 3: "f"},
    ]
    for batch_id, notes in enumerate(snapshots):
        table.exchange(table.read(), create_df(spark, notes.items(), schema), batch_id)
        if batch_id in (3, 5):
            table.fold(min_folders=2)
    table.add(create_df(spark, [(9, "a repeated batch")], schema), 5)

    assert [(folder.first, folder.last) for folder in table.folders()] == [
        (5, 5),
        (3, 4),
        (0, 2),
    ]
    assert spark.read.parquet(table.folders()[0].path).count() == 1
    assert_same_rows(table.read(before=5), snapshots[4].items())
    assert_same_rows(spark.sql(table.query()), snapshots[5].items())
    unused_folders = (
        find_unused_files(spark, f"{warehouse.root}/tables", utc_now() + timedelta(1))
        .select("folder")
        .distinct()
    )
    assert unused_folders.count() == 5


def test_read_time_range_prunes_partitions(spark, warehouse):
    df = events(
        spark,
        "2025-01-01 17:59:59.999",
        "2025-01-01 18:00",
        "2025-01-02 23:59",
        "2025-01-03 00:00",
        None,
    )
    table = warehouse.day_table("events").create(df.schema)
    table.append(df)
    for folder in table.folders({"2025-01-03", None}).values():
        for path in list_parquet_files(f"{table.root}/{folder}"):
            path.write_bytes(b"Damaged on purpose.")
    bounds = (at("2025-01-01 18:00"), at("2025-01-03 00:00"))
    assert_same_rows(
        read_time_range(spark, table.name, *bounds).select("id"), [(1,), (2,)]
    )
    assert read_time_range(spark, table.name, *bounds, limit=1).count() == 1


def test_exactly_one_concurrent_write_to_journal_entry_succeeds(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    succeeded = workspace.run_in_parallel(
        spark, lambda writer: journal.try_write(1, {"by": writer}), range(8)
    )
    assert [writer for writer in succeeded if succeeded[writer]] == [
        journal.read(1)["by"]
    ]


def test_lease_blocks_other_runs_until_released_or_expired(spark, tmp_path):
    Journal(spark, str(tmp_path)).try_write(
        1, {"held_until": (utc_now() - timedelta(seconds=1)).isoformat()}
    )
    for _ in range(2):
        with exclusive_run(spark, str(tmp_path)):
            with pytest.raises(AlreadyRunningError), exclusive_run(
                spark, str(tmp_path)
            ):
                pass


def test_lost_lease_aborts_run_before_output_is_committed(spark, tmp_path):
    with pytest.raises(LeaseLostError), exclusive_run(
        spark, str(tmp_path / "lease"), timedelta(seconds=0.3)
    ):
        other_writer = Journal(spark, str(tmp_path / "lease"))
        while not other_writer.try_write(
            other_writer.last_number() + 1, {"held_until": "2100-01-01"}
        ):
            pass
        slow_df = spark.range(0, 2000, 1, 200).select(
            expr("reflect('java.lang.Thread', 'sleep', 100L)").alias("pause")
        )
        slow_df.write.parquet(str(tmp_path / "result"))
    assert not (tmp_path / "result" / "_SUCCESS").exists()


def test_scratch_space_writes_to_shared_folder_and_cleans_up(spark):
    with workspace.ScratchSpace(spark) as scratch:
        (path,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert path.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")
    assert not list_parquet_files(path.rpartition("/")[0])


def test_iterative_job_keeps_only_files_backing_its_result(spark, exports):
    listens = read_table(spark, exports["awkward"], LISTENS)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_parquet_files(checkpoint_dir)
    ranked_df = flow_rank(listens, iterations=3)
    assert list_parquet_files(checkpoint_dir) - files_before == {
        Path(path.removeprefix("file://")) for path in ranked_df.inputFiles()
    }


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
