"""Tests that deduplicating replayed listens shuffles full rows once, without skew. All listens are synthetic."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    LISTEN_SCHEMA,
    at,
    create_df,
    list_parquet_files,
    get_executed_plan,
)
from tunelake import workspace
from tunelake.sources import batches
from tunelake.streaming.listens import DistinctListens

NOON = at("2025-01-01 12:00")


@pytest.fixture
def live(spark, tmp_path) -> DistinctListens:
    """Return a table whose target partition size is about 100 listens."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return DistinctListens(session, str(tmp_path))


def apply_batch(live: DistinctListens, listens: list[dict]) -> list[str]:
    """Apply a batch and return the partitioning type of each shuffle in its write plan, in reverse execution order."""
    batch_df = live.prepare(create_df(live.spark, listens, LISTEN_SCHEMA))
    with mock.patch.object(
        batches, "write_folder", wraps=batches.write_folder
    ) as write_spy:
        live.apply(
            workspace.materialize(batch_df),
            live.table.last_batch() + 1,
            workspace.materialize,
        )
    return re.findall(
        r"Exchange (\w+)partitioning", get_executed_plan(write_spy.call_args.args[0])
    )


def test_single_shuffle_deduplicates_and_balances_identical_timestamps(live):
    listens = [{"userid": user_id, "ts": NOON} for user_id in range(1000)]
    assert apply_batch(live, listens[:500] * 2) == ["range"]
    assert 8 <= len(list_parquet_files(live.table.root)) <= 12
    assert apply_batch(live, listens[490:]) == ["range"]
    assert sorted(row.userid for row in live.read().collect()) == list(range(1000))


def test_heavily_duplicated_rows_are_pre_aggregated_to_avoid_skew(live):
    listens = [{"userid": user_id, "ts": NOON} for user_id in range(1000)]
    assert apply_batch(live, listens + [{}] * 500 + listens[:1] * 500) == [
        "range",
        "hash",
    ]
    assert live.read().count() == 1001


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_case_rows_are_duplicates_only_if_all_columns_match(live, broadcast_limit):
    live.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    text_rows = [
        {column: text}
        for column in ("artist", "song")
        for text in ("", " ", "e", "E", "\u00e9", "e\u0301")
    ]
    edge_cases = [
        {},
        {"ts": at("1970-01-01")},
        {"lat": float("nan")},
        {"lat": -0.0},
        *text_rows,
    ]
    micro_batches = [
        [],
        edge_cases[:10] * 2,
        [*edge_cases, *edge_cases, {"lat": 0.0}],
        edge_cases,
    ]
    for listens in micro_batches:
        apply_batch(live, listens)
    expected_df = create_df(live.spark, edge_cases, LISTEN_SCHEMA).distinct()
    assert sorted(map(repr, live.read().collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_hash_collisions_do_not_drop_distinct_listens(live):
    listens = [{"userid": user_id, "ts": NOON} for user_id in range(6)]
    with mock.patch.object(F, "xxhash64", lambda *columns: col("userid") % 2):
        apply_batch(live, listens[:4] * 2)
        apply_batch(live, listens[2:])
    assert sorted(row.userid for row in live.read().collect()) == list(range(6))
