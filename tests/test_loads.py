"""Tests for staging loads, seeds and idempotent inserts. All test data is synthetic."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    make_message,
    to_epoch_millis,
    list_parquet_files,
    write_parquet,
)
from tunelake import schemas
from tunelake.sources import catalog, files, rides, seeds, staging
from tunelake.sources.lake import Lake
from tunelake.sources.topics import FolderBroker
from tunelake.streaming.ingest import ingest_to_lake

SONG_HEADER = ",".join(schemas.SONG_SCHEMA.names)


def make_song_line(song_id: str, title: str, year: str = "1999") -> str:
    return f"{song_id},{title},A1,Abe,,,,100.5,1,0.5,-3,0.1,120,{year}"


@pytest.fixture
def load(warehouse, tmp_path):
    return lambda: staging.load_events(
        warehouse, {schemas.LOGINS: str(tmp_path / "inbox")}
    )[schemas.LOGINS]


@pytest.fixture
def deliver(spark, tmp_path):
    def write_and_read_lines(filename: str, *lines: str):
        (tmp_path / filename).write_text("\n".join(lines), encoding="utf-8-sig")
        return seeds.read_lines(spark, str(tmp_path / filename))

    return write_and_read_lines


def test_load_skips_processed_files_and_matches_columns_by_name(load, tmp_path):
    write_parquet(
        tmp_path / "inbox/a.parquet", [(1, "free")] * 2, "userid int, level string"
    )
    (tmp_path / "inbox/notes.txt").write_text("Not a delivery.")
    assert [load().count(), load().count()] == [2, 2]
    write_parquet(
        tmp_path / "inbox/deeper/b.parquet", [("x", 1)], "surplus string, USERID long"
    )
    assert_same_rows(
        load().select("userId", "level"), [(1, "free"), (1, "free"), (1, None)]
    )


@pytest.mark.parametrize("withdrawn", [False, True], ids=["repaired", "withdrawn"])
def test_corrupt_file_aborts_load_and_retry_loads_each_file_once(
    load, warehouse, tmp_path, withdrawn
):
    corrupt_file = tmp_path / "inbox/c.parquet"
    write_parquet(tmp_path / "inbox/a.parquet", [(1,)], "userid long")
    load()
    write_parquet(tmp_path / "inbox/b.parquet", [(2,)], "userid long")
    corrupt_file.write_bytes(b"This is not Parquet.")
    with pytest.raises(StreamingQueryException):
        load()
    assert_same_rows(warehouse.read(schemas.LOGINS).select("userId"), [(1,)])

    if withdrawn:
        corrupt_file.unlink()
    else:
        write_parquet(corrupt_file, [(3,)], "userid long")
    assert_same_rows(
        load().select("userId"), [(1,), (2,)] if withdrawn else [(1,), (2,), (3,)]
    )


def test_load_skips_uncommitted_ingest_files(spark, warehouse, tmp_path):
    message = make_message(
        0, {"ts": to_epoch_millis("2024-03-10 02:30:00.123")}, schemas.LOGINS
    )
    write_parquet(tmp_path / "broker/0.parquet", [message], schemas.MESSAGE_SCHEMA)
    lake = Lake.fresh(spark)
    ingest_to_lake(FolderBroker(str(tmp_path / "broker")), lake, every=None)
    (committed_file,) = list_parquet_files(lake.folder(schemas.LOGINS))
    shutil.copy(committed_file, committed_file.with_name("unfinished.parquet"))
    staged = staging.load_events(warehouse, lake.folders())
    assert_same_rows(
        staged[schemas.LOGINS].select("ts"), [(at("2024-03-10 02:30:00.123"),)]
    )


def test_load_songs_overwrites_seed_and_quarantines_malformed_lines(warehouse, deliver):
    seeds.load_songs(warehouse, deliver("old.csv", make_song_line("S0", "Old")))
    lines = [
        SONG_HEADER,
        make_song_line("S1", '"A, ""B"" \\"'),
        "",
        make_song_line("S2", "C", "n/a"),
        "S3,short",
    ]
    songs_df = seeds.load_songs(warehouse, deliver("new.csv", *lines))
    assert_same_rows(
        songs_df.select("song_id", "title", "artist_location"),
        [("S1", 'A, "B" \\', None)],
    )
    expected_rejects = [
        (lines[3], "not a number: year"),
        (lines[4], "wrong number of fields"),
    ]
    assert_same_rows(
        warehouse.read(seeds.REJECTED_SONG_LINES_TABLE).select("line", "problem"),
        expected_rejects,
    )


def test_upsert_songs_keeps_last_line_per_key_and_is_idempotent(warehouse, deliver):
    seeds.load_songs(
        warehouse,
        deliver(
            "old.csv",
            *(make_song_line(song_id, "Old") for song_id in ("S1", "S1", "S2", "")),
        ),
    )
    lines_df = deliver(
        "new.csv",
        *(make_song_line("S1", title) for title in ("Draft", "Final")),
        make_song_line("S3", "New"),
    )
    expected = [
        ("S1", "Final", "replaced"),
        ("S2", "Old", "kept"),
        (None, "Old", "kept"),
        ("S3", "New", "inserted"),
    ]
    assert_same_rows(
        seeds.upsert_songs(warehouse, lines_df).select("song_id", "title", "outcome"),
        expected,
    )
    assert_same_rows(
        seeds.upsert_songs(warehouse, lines_df).select("song_id", "title"),
        [row[:2] for row in expected],
    )


@pytest.mark.parametrize("trim, code", [(False, "DC "), (True, "DC")])
def test_read_state_codes_strips_bom_and_optionally_trims_whitespace(
    spark, tmp_path, trim, code
):
    (tmp_path / "codes.csv").write_text(
        'stateCode,stateName\nDC ,"Dög, wood"\n', encoding="utf-8-sig"
    )
    assert_same_rows(
        seeds.read_state_codes(spark, str(tmp_path / "codes.csv"), trim),
        [(code, "Dög, wood")],
    )


def test_malformed_rides_are_reported_instead_of_published(
    spark, warehouse, deliver, tmp_path, caplog
):
    ride_template = "1,t,t,{},1.5,1,N,10,20,1,7,0,0,0,0,0,9.15,0"
    broker = FolderBroker(str(tmp_path / "broker"))
    with caplog.at_level("INFO", "tunelake"):
        rides.publish_rides(
            deliver("rides.csv", ride_template.format(2), ride_template.format("")),
            broker,
            warehouse,
        )
    assert broker.read(spark).count() == 1
    assert_same_rows(
        warehouse.read(rides.UNPUBLISHED_LINES_TABLE).select("problem"),
        [("not a number: passenger_count",)],
    )
    assert '"rejected_lines": 1' in caplog.text


def test_insert_adds_only_absent_keys(spark, warehouse):
    initial_df = create_df(
        spark, [(1, "a"), (1, "a"), (None, "b")], "id long, note string"
    )
    table = warehouse.ensure_table("known", initial_df.schema)
    for batch_df in (
        initial_df,
        create_df(spark, [("changed", 1), ("c", 2)], "note string, id long"),
        initial_df,
    ):
        catalog.insert_if_absent(batch_df, table, ["id"])
    assert_same_rows(spark.table(table), [(1, "a"), (None, "b"), (2, "c")])


def test_list_files_returns_only_data_files_with_sizes(spark, tmp_path):
    data_file = tmp_path / "month=1/a.parquet"
    for path in (data_file, tmp_path / "_log/b.parquet", tmp_path / "month=1/c.crc"):
        write_parquet(path, [(1,)], "id int")
    files_df = files.list_files(spark, str(tmp_path))
    assert_same_rows(
        files_df.drop("modified_at"), [(f"file:{data_file}", data_file.stat().st_size)]
    )
