"""Tests that builds reuse the listen summary where possible and write the same rows as builds without it."""

from __future__ import annotations

import random

import pytest

from tests.awkward_tables import events
from tests.support import (
    LISTEN_SCHEMA,
    assert_same_rows,
    at,
    list_parquet_files,
    count_rows_read,
    write_parquet,
)
from tunelake import schemas, workspace
from tunelake.plans import dimensions as dim
from tunelake.plans import facts, star
from tunelake.plans.queries import RUN_DATE, star_inputs
from tunelake.plans.reseed import reload_seed
from tunelake.plans.summary import ListenSummaryCache
from tunelake.plans.wide import FACT_TABLE
from tunelake.sources import seeds, staging

# Large enough that rows read from all other tables add up to less than one scan of the listens.
LARGE_ROW_COUNT = 200_000


@pytest.fixture
def lookups(spark, exports) -> star.StarInputs:
    return star_inputs(spark, exports["awkward"])


@pytest.fixture
def hourly(warehouse, lookups, tmp_path):
    warehouse.store(seeds.SONGS, lookups.songs)
    lake_paths = {schemas.LISTENS: str(tmp_path / "lake")}
    return lambda cache=None: star.run_hourly(
        warehouse, lake_paths, lookups.state_codes, RUN_DATE, summaries=cache
    )


@pytest.fixture
def scans(spark, warehouse, tmp_path):
    """Stage a large listens table and return a function that counts how many times a job scans it."""
    upgrade_events = [
        {"userid": 5, "ts": at("2025-01-01"), "level": level}
        for level in ("free", "paid")
    ]
    write_parquet(
        tmp_path / "lake/many.parquet",
        upgrade_events * (LARGE_ROW_COUNT // 2),
        LISTEN_SCHEMA,
    )
    staging.load_events(warehouse, {schemas.LISTENS: str(tmp_path / "lake")})
    return lambda job: count_rows_read(spark, job) // LARGE_ROW_COUNT


def edge_case_listens(seed: int) -> list[dict]:
    """Return synthetic listens with duplicates, an all-null row, and users missing a timestamp or level."""
    return [
        *events(random.Random(seed), 150),
        {},
        {"userid": 77},
        {"userid": 78, "ts": at("2025-01-02")},
    ] * 2


def assert_models_match_staging(warehouse) -> None:
    inputs = star.StarInputs(
        *map(warehouse.read, (schemas.LISTENS, seeds.SONGS, seeds.STATE_CODES)),
        RUN_DATE,
    )
    dimensions = {name: warehouse.read(name) for name in dim.SURROGATE_KEYS}
    for name in (dim.USERS, dim.LOCATION, dim.USER_AGENTS):
        assert_same_rows(dimensions[name], inputs.dimension(name))
    assert_same_rows(
        warehouse.read(FACT_TABLE), facts.fact_streams(inputs.listens, dimensions)
    )


def test_build_scans_listens_four_times_uncached_and_once_with_cached_summary(
    spark, hourly, scans
):
    assert scans(hourly) == 4
    files_before = list_parquet_files(workspace.get_shared_folder(spark))
    with ListenSummaryCache(spark) as cache:
        assert [scans(lambda: hourly(cache)) for _ in range(2)] == [4, 1]
    assert list_parquet_files(workspace.get_shared_folder(spark)) == files_before


def test_cached_summary_refreshes_when_empty_staging_receives_edge_case_rows(
    spark, warehouse, hourly, tmp_path
):
    with ListenSummaryCache(spark) as cache:
        for batch_index, listens in enumerate([[], edge_case_listens(1)]):
            write_parquet(
                tmp_path / f"lake/{batch_index}.parquet", listens, LISTEN_SCHEMA
            )
            hourly(cache)
            assert warehouse.read(schemas.LISTENS).count() == len(listens)
            assert_models_match_staging(warehouse)


def test_reload_with_cached_summary_scans_only_listens_and_both_fact_tables(
    warehouse, lookups, hourly, scans
):
    with ListenSummaryCache(warehouse.spark) as cache:
        hourly(cache)
        assert (
            scans(
                lambda: reload_seed(
                    warehouse, seeds.STATE_CODES, lookups.state_codes, summaries=cache
                )
            )
            == 3
        )
        assert (
            scans(
                lambda: reload_seed(
                    warehouse, seeds.SONGS, lookups.songs, summaries=cache
                )
            )
            == 3
        )


def test_reload_with_cached_summary_picks_up_new_seeds_and_newly_staged_listens(
    warehouse, lookups, hourly, tmp_path
):
    write_parquet(tmp_path / "lake/1.parquet", edge_case_listens(1), LISTEN_SCHEMA)
    with ListenSummaryCache(warehouse.spark) as cache:
        hourly(cache)
        reload_seed(
            warehouse, seeds.STATE_CODES, lookups.state_codes.limit(0), summaries=cache
        )
        assert_models_match_staging(warehouse)

        write_parquet(tmp_path / "lake/2.parquet", edge_case_listens(2), LISTEN_SCHEMA)
        staging.load_events(warehouse, {schemas.LISTENS: str(tmp_path / "lake")})
        reload_seed(warehouse, seeds.STATE_CODES, lookups.state_codes, summaries=cache)
        rerun_diff = reload_seed(warehouse, seeds.STATE_CODES, lookups.state_codes)
        assert_same_rows(rerun_diff.select("rows_removed", "rows_added"), [(0, 0)] * 3)

        hourly(cache)
        assert_models_match_staging(warehouse)
