"""Tests that skewed join keys are split across tasks when, as on a cluster, neither side is small enough to broadcast."""

from __future__ import annotations

import pytest

from tests.support import at, create_df, get_executed_plan
from tunelake import schemas
from tunelake.maintenance import planning
from tunelake.plans import facts, star
from tunelake.plans.queries import RUN_DATE
from tunelake.plans.wide import WIDE_VIEW, build_weighted_streams
from tunelake.sources.warehouse import Warehouse

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def scaled_down(spark):
    """Return a session with size thresholds scaled down so the test data behaves like a production-size lake."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_skewed_df(spark):
    """Return a DataFrame where ``n`` is 0 in a third of the rows and ``noise`` is unique per row."""
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS n", "xxhash64(id) AS noise"
    )


def count_skew_joins(rows) -> int:
    rows.toArrow()
    return get_executed_plan(rows).partition("== Initial Plan ==")[0].count("skew=true")


@pytest.fixture(scope="module")
def model(scaled_down):
    string_exprs = (
        f"string(n) AS {name}" for name in ("artist", "song", "city", "useragent")
    )
    literal_exprs = (
        f"'AA' AS {name}"
        for name in ("firstname", "lastname", "gender", "level", "state")
    )
    ts_expr = "timestamp_ntz'2024-12-01' + make_dt_interval(0, int(n), 0, pmod(noise, 3600000000) / 1e6) AS ts"
    listens = create_skewed_df(scaled_down).selectExpr(
        ts_expr,
        "n + 7 AS userid",
        "1L AS registration",
        "1D AS lat",
        "1D AS lon",
        *string_exprs,
        *literal_exprs,
    )
    song_columns = ("song_id", "title", "artist_id", "artist_name")
    songs = create_df(
        scaled_down,
        [dict.fromkeys(song_columns, str(n)) for n in range(500)],
        schemas.SONG_SCHEMA,
    )
    state_codes = create_df(scaled_down, [("AA", "Alder")], schemas.STATE_CODE_SCHEMA)
    warehouse = Warehouse.fresh(scaled_down, "hot")
    star.build_star(
        warehouse,
        star.StarInputs(
            warehouse.store("listens", listens), songs, state_codes, RUN_DATE
        ),
    )
    return warehouse


@pytest.mark.parametrize(
    "build", [facts.fact_streams, facts.fact_streams_one_per_listen]
)
def test_all_fact_table_joins_use_skew_optimization(model, build):
    dimensions = {name: model.read(name) for name in facts.JOIN_KEYS}
    assert count_skew_joins(build(model.read("listens"), dimensions)) == len(dimensions)


def test_all_wide_view_and_report_joins_use_skew_optimization(model):
    dimensions = {name: model.read(name) for name in facts.JOIN_KEYS}
    assert count_skew_joins(model.read(WIDE_VIEW)) == len(dimensions)
    assert count_skew_joins(
        build_weighted_streams(model.read("listens"), dimensions, ["level"])
    ) == len(dimensions)


def test_find_deletable_files_uses_skew_join_for_large_commit(scaled_down):
    commits = [(n, "t", None, at("2025-01-01"), "append") for n in range(501)]
    expiry_plan = planning.plan_snapshot_expiry(
        create_df(scaled_down, commits, schemas.SNAPSHOT_SCHEMA), at("2025-02-01")
    )
    files = create_skewed_df(scaled_down).selectExpr(
        "string(noise) AS file_path",
        "'t' AS table_name",
        "1L AS file_size_in_bytes",
        "n AS added_snapshot_id",
        "500L AS deleted_snapshot_id",
    )
    assert count_skew_joins(planning.find_deletable_files(files, expiry_plan)) == 1
