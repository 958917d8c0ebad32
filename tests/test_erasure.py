"""Tests for erasing users from a streaming lake and its warehouse. All users and events are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import (
    SimulatedCrash,
    create_df,
    make_message,
    to_epoch_millis,
    list_parquet_files,
    count_rows_read,
    write_parquet,
)
from tunelake import schemas, workspace
from tunelake.maintenance.erasure import erase_users
from tunelake.maintenance.lake import compact_lake, lake_inventory
from tunelake.plans import star
from tunelake.plans.wide import WIDE_VIEW
from tunelake.sources import rewrites, seeds, sinks, staging
from tunelake.sources.datasets import read_table
from tunelake.sources.journal import AlreadyRunningError, Journal
from tunelake.sources.lake import Lake
from tunelake.sources.topics import FolderBroker
from tunelake.sources.warehouse import Warehouse
from tunelake.streaming.ingest import ingest_to_lake


class Deployment:
    """Test deployment with a broker, lake and warehouse. Each user has a unique location and user agent."""

    def __init__(self, warehouse: Warehouse, folder: Path) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.folder = folder
        self._offsets = count()
        self.lake = Lake(self.spark, str(folder / "lake"), str(folder / "checkpoints"))
        song = dict.fromkeys(["song_id", "title", "artist_id", "artist_name"], "One")
        warehouse.store(seeds.SONGS, create_df(self.spark, [song], schemas.SONG_SCHEMA))

    def receive(self, *user_ids: int | None) -> None:
        common_fields = {
            "ts": to_epoch_millis("2025-01-13 10:00"),
            "level": "free",
            "artist": "One",
            "song": "One",
            "state": "AA",
        }
        payloads = [
            {
                **common_fields,
                "userId": uid,
                "city": f"{uid}",
                "lat": 1,
                "lon": 2,
                "userAgent": f"{uid}",
            }
            for uid in user_ids
        ]
        messages = [
            make_message(next(self._offsets), payload, topic)
            for payload in payloads
            for topic in schemas.EVENT_SCHEMAS
        ]
        write_parquet(
            self.folder / f"broker/{messages[0]['offset']}.parquet",
            messages,
            schemas.MESSAGE_SCHEMA,
        )
        ingest_to_lake(FolderBroker(str(self.folder / "broker")), self.lake, every=None)

    def hourly(self) -> None:
        star.run_hourly(
            self.warehouse,
            self.lake.folders(),
            create_df(self.spark, [("AA", "Alder")], schemas.STATE_CODE_SCHEMA),
        )

    def erase(self, *user_ids: int | None) -> set[Path]:
        files_df = erase_users(
            self.warehouse,
            self.lake,
            create_df(self.spark, zip(user_ids), "userid long"),
        )
        return {Path(unquote(urlparse(row.path).path)) for row in files_df.collect()}

    def follow(self, stream_name: str) -> list[int | None]:
        """Run the named stream over the lake and return the user IDs of all listens it has consumed so far."""
        output_path, checkpoint = (
            str(self.folder / stream_name / subdir) for subdir in ("rows", "checkpoint")
        )
        sinks.await_streams(
            [
                sinks.write_files(
                    self.lake.stream(schemas.LISTENS, checkpoint),
                    output_path,
                    checkpoint,
                )
            ]
        )
        return collect_user_ids(self.spark.read.parquet(output_path))

    def assert_holds(self, *user_ids: int | None) -> None:
        for topic in schemas.EVENT_SCHEMAS:
            assert (
                collect_user_ids(self.lake.read(topic))
                == collect_user_ids(self.warehouse.read(topic))
                == list(user_ids)
            )
        assert collect_user_ids(
            read_table(self.spark, self.lake.root, schemas.LISTENS)
        ) == list(user_ids)
        assert collect_user_ids(self.warehouse.read(WIDE_VIEW)) == [
            user_id for user_id in user_ids if user_id
        ]
        assert {row.city for row in self.warehouse.read("dim_location").collect()} == {
            "NA",
            *map(str, user_ids),
        }


class CrashingJournal(Journal):
    def try_write(self, number: int, record: dict) -> bool:
        raise SimulatedCrash


def collect_user_ids(rows) -> list[int | None]:
    return [user_id for (user_id,) in rows.select("userId").orderBy("userId").collect()]


@pytest.fixture
def site(warehouse, tmp_path) -> Deployment:
    site = Deployment(warehouse, tmp_path)
    site.receive(None, 5, 6, 6, 7)
    site.hourly()
    return site


def test_erasure_removes_users_from_all_layers_and_later_loads_stay_incremental(site):
    multi_user_files = list_parquet_files(site.lake.root)
    site.receive(8)
    deletable_files = site.erase(5, 5, None)
    assert deletable_files & list_parquet_files(site.lake.root) == multi_user_files
    site.assert_holds(None, 6, 6, 7, 8)

    site.receive(7, 9)
    for path in site.erase(5, 7):
        path.unlink()
    for path in list_parquet_files(site.lake.root) | list_parquet_files(
        site.warehouse.root
    ):
        assert not {5, 7} & set(
            pq.ParquetFile(path).read().to_pydict().get("userId", ())
        )
    site.receive(10)
    site.hourly()
    site.assert_holds(None, 6, 6, 8, 9, 10)
    assert site.follow("late") == [None, 6, 6, 8, 9, 10]
    assert [row.row_count for row in lake_inventory(site.lake).collect()] == [6, 6, 6]
    compacted = compact_lake(site.lake, str(site.folder / "compacted"))
    assert collect_user_ids(compacted.read(schemas.PAGE_VIEWS)) == [
        None,
        6,
        6,
        8,
        9,
        10,
    ]
    new_catalog = Warehouse(
        site.spark, site.warehouse.root, workspace.unique_name("test")
    )
    assert collect_user_ids(staging.staged_events(new_catalog, schemas.LOGINS)) == [
        None,
        6,
        6,
        8,
        9,
        10,
    ]


def test_erasure_requires_lock_and_can_be_retried_after_crash(site):
    assert site.follow("running") == [None, 5, 6, 6, 7]
    with site.warehouse.exclusive(), pytest.raises(AlreadyRunningError):
        site.erase(5)
    # Crash first between the rewrite and its commit, then between the lake update and the staging load.
    with mock.patch.object(rewrites, "Journal", CrashingJournal), pytest.raises(
        SimulatedCrash
    ):
        site.erase(5)
    site.assert_holds(None, 5, 6, 6, 7)
    with mock.patch.object(
        staging, "load_events", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        site.erase(5)
    files_after_rewrite = list_parquet_files(site.lake.root)
    site.erase(5)
    assert list_parquet_files(site.lake.root) == files_after_rewrite
    site.assert_holds(None, 6, 6, 7)
    site.receive(8)
    assert site.follow("running") == [None, 5, 6, 6, 7, 8]


def test_rewrite_compacts_small_files_without_repartitioning_large_files(
    warehouse, tmp_path
):
    site = Deployment(warehouse, tmp_path)
    rng = random.Random(1)
    site.lake = replace(site.lake, partition_by=("month",))
    for topic in schemas.EVENT_SCHEMAS:
        file_schema = StructType(
            [column for column in schemas.lake_schema(topic) if column.name != "month"]
        )
        for user_id, num_bytes in {6: 1, 7: 1, 8: 1 << 20}.items():
            events = [
                {"userId": uid, "userAgent": rng.randbytes(num_bytes).hex()}
                for uid in (5, user_id, user_id)
            ]
            write_parquet(
                Path(site.lake.folder(topic), "month=1", f"{user_id}.parquet"),
                events,
                file_schema,
            )
    original_files = list_parquet_files(site.lake.root)
    with mock.patch.object(
        staging, "load_events", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        site.erase(5)
    new_files = (
        path
        for path in list_parquet_files(site.lake.root) - original_files
        if path.parent.name == "month=1"
    )
    user_ids_per_file = (pq.ParquetFile(path).read()["userId"] for path in new_files)
    assert (
        sorted(sorted(user_ids.to_pylist()) for user_ids in user_ids_per_file)
        == [[6, 6, 7, 7]] * 3 + [[8, 8]] * 3
    )
    assert collect_user_ids(site.lake.read(schemas.LISTENS)) == [6, 6, 7, 7, 8, 8]
    assert site.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def populate_lake(
    site: Deployment, user_ids_by_file: dict[str, list[int | None]]
) -> None:
    site.lake = replace(site.lake, partition_by=("month",))
    for topic in schemas.EVENT_SCHEMAS:
        file_schema = StructType([schemas.lake_schema(topic)["userId"]])
        for name, user_ids in user_ids_by_file.items():
            write_parquet(
                Path(site.lake.folder(topic), "month=1", f"{name}.parquet"),
                zip(user_ids),
                file_schema,
            )


def erase_from_lake(site: Deployment, *user_ids: int | None) -> None:
    with mock.patch.object(
        staging, "load_events", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        site.erase(*user_ids)


def test_rewrite_skips_unaffected_files_and_later_reads_skip_replaced_files(
    warehouse, tmp_path
):
    site = Deployment(warehouse, tmp_path)
    rows_per_file = 1000
    populate_lake(
        site, {"leaving": [5] * rows_per_file, "staying": [6] * rows_per_file}
    )
    # For each topic, both files are scanned for the user and the affected file is read again for the rewrite.
    assert count_rows_read(
        site.spark, lambda: erase_from_lake(site, 5)
    ) // rows_per_file == 3 * len(schemas.EVENT_SCHEMAS)
    assert (
        count_rows_read(site.spark, site.lake.read(schemas.LISTENS).collect)
        == rows_per_file
    )
    rows_read = count_rows_read(
        site.spark, lambda: staging.load_events(warehouse, site.lake.folders())
    )
    assert rows_read // rows_per_file == len(schemas.EVENT_SCHEMAS)


@pytest.mark.parametrize("most_names", [0, 100])
def test_short_and_long_file_lists_preserve_same_edge_case_rows(
    warehouse, tmp_path, most_names
):
    site = Deployment(warehouse, tmp_path)
    populate_lake(
        site,
        {
            "it's 100% a+b": [5, 5, None, 6, 6],
            "été": [7, None, 8],
            "a b": [9, 9],
            "empty": [],
        },
    )
    with mock.patch.object(rewrites, "_MOST_NAMES_IN_FILTER", most_names):
        erase_from_lake(site, 5, 7, None)
        assert collect_user_ids(site.lake.read(schemas.LOGINS)) == [
            None,
            None,
            6,
            6,
            8,
            9,
            9,
        ]
        # This user appears only in already rewritten rows, so the list of affected files is empty.
        erase_from_lake(site, 8)
        for topic, staged_df in staging.load_events(
            warehouse, site.lake.folders()
        ).items():
            assert (
                collect_user_ids(staged_df)
                == collect_user_ids(site.lake.read(topic))
                == [None, None, 6, 6, 9, 9]
            )
