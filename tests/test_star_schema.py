"""Tests for the star schema models on handcrafted rows, and for the jobs that build and refresh them."""

from __future__ import annotations

import random
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import events
from tests.support import (
    LISTEN_SCHEMA,
    SimulatedCrash,
    assert_same_rows,
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopped_at_commit,
    write_parquet,
)
from tunelake import schemas
from tunelake.plans import dimensions as dim
from tunelake.plans import facts, star
from tunelake.plans.incremental import IncrementalStar
from tunelake.plans.queries import RUN_DATE, star_inputs
from tunelake.plans.wide import FACT_TABLE, WIDE_VIEW
from tunelake.sources import files, seeds
from tunelake.sources.journal import AlreadyRunningError
from tunelake.specs import load_sql

END_OF_TIME = dim.END_OF_TIME
VERSION_COLUMNS = ("level", "rowActivationDate", "rowExpirationDate", "currentRow")


def january(day: int) -> date:
    return date(2025, 1, day)


def make_listen(
    day: int, level: str | None = "free", time: str = "12:00", **overrides: object
) -> dict:
    defaults = {
        "userid": 5,
        "artist": "Abe",
        "song": "One",
        "city": "Alba",
        "state": "AA",
        "useragent": "Web",
    }
    return {
        **defaults,
        "ts": at(f"{january(day)} {time}"),
        "level": level,
        "lat": 1.0,
        "lon": 2.0,
        **overrides,
    }


@pytest.fixture
def songs(spark):
    return create_df(
        spark,
        [{"song_id": "S1", "title": "One", "artist_id": "A1", "artist_name": '"Abe"'}],
        schemas.SONG_SCHEMA,
    )


@pytest.fixture
def codes(spark):
    return create_df(
        spark,
        [("AA", "Alder"), ("DC ", "Dogwood"), ("NA", "Nutmeg")],
        schemas.STATE_CODE_SCHEMA,
    )


def rebuild_fact_streams(inputs: star.StarInputs):
    return facts.fact_streams(
        inputs.listens, {name: inputs.dimension(name) for name in dim.SURROGATE_KEYS}
    )


SCD2_CASES = {
    "a change closes one version and opens the next": (
        [make_listen(1), make_listen(2), make_listen(3, "paid"), make_listen(5)],
        [
            ("free", january(1), january(3), 0),
            ("paid", january(3), january(5), 0),
            ("free", january(5), END_OF_TIME, 1),
        ],
    ),
    "changes within a day leave versions that cover no day": (
        [
            make_listen(1, "free", "12:00"),
            make_listen(1, "paid", "12:01"),
            make_listen(1, "free", "12:02"),
        ],
        [
            ("free", january(1), january(1), 0),
            ("paid", january(1), january(1), 0),
            ("free", january(1), END_OF_TIME, 1),
        ],
    ),
    "a missing level hides the change around it": (
        [make_listen(1), make_listen(2, None), make_listen(3, "paid")],
        [
            ("free", january(1), january(2), 1),
            (None, january(2), january(3), 1),
            ("paid", january(3), END_OF_TIME, 1),
        ],
    ),
    "the anonymous user has a lasting row per level and a missing one has none": (
        [
            make_listen(1, userid=0),
            make_listen(2, "paid", userid=0),
            make_listen(3, userid=0),
            make_listen(1, userid=None),
        ],
        [("free", january(1), END_OF_TIME, 1), ("paid", january(2), END_OF_TIME, 1)],
    ),
}


@pytest.mark.parametrize("case", SCD2_CASES)
def test_dim_users_scd2_history(spark, case):
    listens, expected_versions = SCD2_CASES[case]
    assert_same_rows(
        dim.dim_users(create_df(spark, listens, LISTEN_SCHEMA)).select(
            *VERSION_COLUMNS
        ),
        expected_versions,
    )


def test_user_one_gets_scd2_history_alongside_open_ended_rows_unless_disabled(spark):
    listens = create_df(
        spark,
        [make_listen(1, userid=1), make_listen(2, "paid", userid=1)],
        LISTEN_SCHEMA,
    )
    assert [
        dim.dim_users(listens, with_history).count() for with_history in (True, False)
    ] == [4, 2]


def test_dim_users_matches_reference_sql_with_frequent_level_changes(spark, tmp_path):
    rng = random.Random(3)
    listens = [
        {
            "userid": rng.choice([7, 7, 7, 8, 9]),
            "ts": at("2025-01-01 20:00") + timedelta(minutes=4 * rng.randrange(500)),
            "level": rng.choice(["free", "free", "paid", "paid", None]),
            "registration": rng.choice([1, 1, 1, 2, None]),
        }
        for _ in range(1500)
    ]
    write_parquet(tmp_path / "listen_events.parquet", listens, LISTEN_SCHEMA)
    assert_same_rows(
        dim.dim_users(create_df(spark, listens, LISTEN_SCHEMA)),
        run_sql(tmp_path, load_sql("dim_users")),
    )


def test_dim_datetime_ends_on_run_date(spark):
    calendar = dim.dim_datetime(spark, date(2024, 12, 30), start=at("2024-12-29 23:00"))
    sunday, monday, *_, last = collect_sorted_rows(calendar.drop("dateKey"))
    assert sunday == (at("2024-12-29 23:00"), 7, 29, 52, 12, 2024, True)
    assert monday == (at("2024-12-30 00:00"), 1, 30, 1, 12, 2024, False)
    assert last[0] == at("2024-12-30 23:00")
    assert dim.dim_datetime(spark, date(2040, 1, 1)).selectExpr("max(date)").first()[
        0
    ] == at("2040-01-01 23:00")


def test_unmatched_lookups_yield_null_keys_and_duplicate_songs_fan_out(
    spark, warehouse, songs, codes
):
    listens = create_df(
        spark,
        [
            make_listen(1),
            make_listen(2, song="Unlisted"),
            make_listen(3, state="DC"),
            make_listen(20),
        ],
        LISTEN_SCHEMA,
    )
    star.build_star(
        warehouse, star.StarInputs(listens, songs.union(songs), codes, RUN_DATE)
    )

    null_key_exprs = (
        "day(ts)",
        "songKey IS NULL",
        "locationKey IS NULL",
        "dateKey IS NULL",
    )
    duplicated_rows = [
        (1, False, False, False),
        (3, False, True, False),
        (20, False, False, True),
    ]
    assert_same_rows(
        warehouse.read(FACT_TABLE).selectExpr(*null_key_exprs),
        [*duplicated_rows, *duplicated_rows, (2, True, False, False)],
    )
    assert_same_rows(
        warehouse.read(WIDE_VIEW).select("dayOfMonth", "artistName", "state"),
        [(1, "Abe", "Alder")] * 4,
    )
    assert spark.catalog.getTable(warehouse.name(WIDE_VIEW)).tableType == "VIEW"


def test_hourly_job_rejects_concurrent_runs_and_recovers_from_failed_load(
    warehouse, songs, codes, tmp_path
):
    def run_and_count() -> int:
        star.run_hourly(
            warehouse, {schemas.LISTENS: str(tmp_path / "lake")}, codes, RUN_DATE
        )
        return warehouse.read(WIDE_VIEW).count()

    warehouse.store(seeds.SONGS, songs)
    write_parquet(tmp_path / "lake/1.parquet", [make_listen(1)], LISTEN_SCHEMA)
    with warehouse.exclusive(), pytest.raises(AlreadyRunningError):
        run_and_count()
    assert run_and_count() == 1

    version_before = warehouse.replaceable(FACT_TABLE).edition()
    (tmp_path / "lake/2.parquet").write_bytes(b"Damaged on purpose.")
    with pytest.raises(StreamingQueryException):
        run_and_count()
    assert warehouse.replaceable(FACT_TABLE).edition() == version_before

    write_parquet(tmp_path / "lake/2.parquet", [make_listen(2, "paid")], LISTEN_SCHEMA)
    assert run_and_count() == 2


def test_out_of_order_batches_match_full_rebuild(spark, warehouse, exports):
    lookups = star_inputs(spark, exports["awkward"])
    model = IncrementalStar(warehouse)
    listens = events(random.Random(4), 300)
    for batch_id, batch in enumerate([listens[:200], listens[200:320], listens[320:]]):
        model.add(create_df(spark, batch, LISTEN_SCHEMA), batch_id)
        fact_df = model.refresh(lookups.songs, lookups.state_codes, RUN_DATE)

    inputs = star.StarInputs(
        create_df(spark, listens, LISTEN_SCHEMA),
        lookups.songs,
        lookups.state_codes,
        RUN_DATE,
    )
    assert_same_rows(fact_df, rebuild_fact_streams(inputs))
    for name in (dim.USERS, dim.LOCATION, dim.USER_AGENTS):
        assert_same_rows(model.dimensions[name].read(), inputs.dimension(name))


def test_rerun_completes_interrupted_refresh_and_rewrites_only_affected_partitions(
    spark, warehouse, songs, codes
):
    affected_by_late_listen = make_listen(5)
    unaffected = make_listen(6, userid=6)
    missing_location_key = make_listen(7, userid=7, state="NA")
    missing_date_key = make_listen(15, userid=8)
    first_batch = create_df(
        spark,
        [affected_by_late_listen, unaffected, missing_location_key, missing_date_key],
        LISTEN_SCHEMA,
    )
    late_batch = create_df(spark, [make_listen(2, state="unlisted")], LISTEN_SCHEMA)
    next_run_date = january(15)
    model = IncrementalStar(warehouse)
    model.add(first_batch, 0)
    rows_before = collect_sorted_rows(model.refresh(songs, codes, RUN_DATE))

    model.add(late_batch, 1)
    with stopped_at_commit(model.dimensions[dim.USERS]):
        model.refresh(songs, codes, next_run_date)
    assert_same_rows(model.facts.read(), rows_before)
    assert warehouse.read(dim.USERS).count() == 4

    model = IncrementalStar(warehouse)
    for _ in range(2):
        model.add(late_batch, 1)
        fact_df = model.refresh(songs, codes, next_run_date)
    assert_same_rows(
        fact_df,
        rebuild_fact_streams(
            star.StarInputs(first_batch.union(late_batch), songs, codes, next_run_date)
        ),
    )
    assert set(map(files.day_in, model.facts.last_commit().added)) == {
        str(january(d)) for d in (2, 5, 7, 15)
    }


def test_refresh_detects_changed_seeds(spark, warehouse, songs, codes):
    listens = create_df(spark, [make_listen(1)], LISTEN_SCHEMA)
    model = IncrementalStar(warehouse)
    model.add(listens, 0)
    assert (
        model.refresh(songs.limit(0), codes.limit(0), RUN_DATE).first().songKey is None
    )
    assert_same_rows(
        model.refresh(songs, codes, RUN_DATE),
        rebuild_fact_streams(star.StarInputs(listens, songs, codes, RUN_DATE)),
    )


def test_refresh_repairs_stale_catalog_after_failed_publish(
    spark, warehouse, songs, codes
):
    model = IncrementalStar(warehouse)
    model.add(create_df(spark, [make_listen(1)], LISTEN_SCHEMA), 0)
    model.merge_users()
    model.add(create_df(spark, [make_listen(2, "paid")], LISTEN_SCHEMA), 1)
    with mock.patch.object(
        model.dimensions[dim.USERS], "publish", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        model.merge_users()
    model.refresh(songs, codes, RUN_DATE)
    assert_same_rows(warehouse.read(WIDE_VIEW).select("level"), [("free",), ("paid",)])
