"""A live table's final rows are independent of arrival order, batch boundaries, failures, restarts and compaction."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    LISTEN_SCHEMA,
    assert_same_rows,
    at,
    create_df,
    list_parquet_files,
    run_sql,
    stopped_at_commit,
)
from tunelake import workspace
from tunelake.schemas import EVENT_SCHEMAS, LISTENS, LOGINS
from tunelake.sources.datasets import read_table, stream_table
from tunelake.specs import load_sql
from tunelake.streaming.lateness import LateMessages
from tunelake.streaming.listens import DistinctListens, start_enrichment
from tunelake.streaming.summaries import HourlyPlays, TrendingSongs
from tunelake.streaming.users import (
    CurrentUsers,
    FirstListenAfterLogin,
    LevelChanges,
    ListeningSessions,
)

MESSAGES = "topic_messages"
NUM_BATCHES = 3

# Reference SQL name -> (live table class, input tables, attribute of the table that each batch commits last).
LIVE_TABLES = {
    "stream_dedupe_listens": (DistinctListens, [LISTENS], "table"),
    "stream_hourly_plays": (HourlyPlays, [LISTENS], "table"),
    "stream_trending_songs": (TrendingSongs, [LISTENS], "_slots"),
    "stream_current_users": (CurrentUsers, [LISTENS], "table"),
    "stream_listening_sessions": (ListeningSessions, [LISTENS], "table"),
    "stream_level_changes": (LevelChanges, [LISTENS], "_observations"),
    "stream_login_to_first_listen": (
        FirstListenAfterLogin,
        [LOGINS, LISTENS],
        "_listens",
    ),
    "stream_late_messages": (LateMessages, [MESSAGES], "_marks"),
}


def write_input_batch(
    source_dir: str, input_dir, table: str, batch_id: int, sort_by: str | None = None
) -> None:
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    batch_size = len(rows) // NUM_BATCHES + 1
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        (rows.sort_by(sort_by) if sort_by else rows).slice(
            batch_id * batch_size, batch_size
        ),
        table_dir / f"{batch_id}.parquet",
    )


@pytest.mark.parametrize(
    "name, order",
    [*((name, None) for name in LIVE_TABLES), ("stream_late_messages", "offset")],
)
def test_matches_sql_after_out_of_order_batches_failure_and_restarts(
    spark, exports, side_by_side, tmp_path, name, order
):
    def run(name, order):
        table_cls, input_tables, last_commit_attr = LIVE_TABLES[name]
        input_dir = tmp_path / f"{name}_{order}"

        def read_streams():
            for table in input_tables:
                df = stream_table(spark, str(input_dir), table)
                yield (
                    df.filter(df["topic"].isin(*EVENT_SCHEMAS))
                    if table == MESSAGES
                    else df
                )

        for batch_id in range(NUM_BATCHES):
            for table in input_tables:
                write_input_batch(exports["awkward"], input_dir, table, batch_id, order)
            live_table = table_cls(spark, str(input_dir / "live"))
            if batch_id == 1:
                with stopped_at_commit(getattr(live_table, last_commit_attr)):
                    live_table.catch_up(*read_streams())
            live_table.catch_up(*read_streams())
            live_table.compact(min_folders=2)
        assert len(live_table.table.folders()) <= 2
        assert_same_rows(spark.sql(live_table.table.query()), live_table.read())
        return live_table.read().toArrow()

    assert_same_rows(side_by_side(run), run_sql(exports["awkward"], load_sql(name)))


@pytest.mark.parametrize(
    "name", [name for name, (_, inputs, _) in LIVE_TABLES.items() if LISTENS in inputs]
)
def test_small_batch_has_low_write_amplification(
    spark, exports, side_by_side, tmp_path, name
):
    def run(name):
        table_cls, input_tables, _ = LIVE_TABLES[name]
        live_table = table_cls(spark, str(tmp_path / name))
        history_dfs = [read_table(spark, exports["small"], t) for t in input_tables]
        late_dfs = [
            df.filter("userid > 7 AND ts >= '2024-12-20'").limit(3)
            for df in history_dfs
        ]
        late_dfs = [
            df.withColumn("ts", expr("ts - INTERVAL 1 SECOND")) for df in late_dfs
        ]
        row_counts = []
        for batch_id, batch in enumerate([history_dfs, late_dfs]):
            live_table.apply(
                live_table.prepare(*batch), batch_id, workspace.materialize
            )
            row_counts.append(
                sum(
                    pq.read_metadata(path).num_rows
                    for path in list_parquet_files(live_table.root)
                )
            )
        return row_counts

    before, after = side_by_side(run)
    assert before > 150 and 0 < after - before <= min(before / 50, 125)


def apply_batch(live_table, *listens: tuple[str, str]) -> None:
    batch_df = create_df(
        live_table.spark,
        [{"userid": 5, "ts": at(ts), "level": level} for ts, level in listens],
        LISTEN_SCHEMA,
    )
    live_table.apply(
        live_table.prepare(batch_df),
        live_table.table.last_batch() + 1,
        workspace.materialize,
    )


def test_late_listen_merges_multi_day_session_with_next_session(spark, tmp_path):
    live_table = ListeningSessions(spark, str(tmp_path))
    timestamps = [
        f"2025-01-0{day} {hour:02}:{minute:02}"
        for day in (1, 2, 3)
        for hour in range(24)
        for minute in (0, 30)
    ]
    apply_batch(live_table, *((ts, "free") for ts in [*timestamps, "2025-01-04 00:30"]))
    assert live_table.read().count() == 2
    apply_batch(live_table, ("2025-01-04 00:00", "free"))
    assert_same_rows(
        live_table.read(),
        [(5, at("2025-01-01 00:00"), at("2025-01-04 00:30"), len(timestamps) + 2, 0.0)],
    )


def test_late_listen_moves_level_change_to_earlier_month(spark, tmp_path):
    live_table = LevelChanges(spark, str(tmp_path))
    apply_batch(live_table, ("2024-11-01 10:00", "free"), ("2025-01-01 10:00", "paid"))
    apply_batch(live_table, ("2024-12-01 10:00", "paid"))
    assert_same_rows(
        live_table.read(),
        [(5, at("2024-12-01 10:00"), at("2024-11-01 10:00"), "free", "paid")],
    )


def test_enrichment_resumes_without_data_loss_or_duplicates(
    spark, exports, warehouse, tmp_path
):
    lookup_dfs = [
        spark.read.parquet(f"{exports['awkward']}/{name}.parquet")
        for name in ("songs", "state_codes")
    ]
    for batch_id in range(NUM_BATCHES):
        write_input_batch(exports["awkward"], tmp_path, LISTENS, batch_id)
        start_enrichment(
            warehouse, stream_table(spark, str(tmp_path), LISTENS), *lookup_dfs
        ).awaitTermination()
    assert_same_rows(
        warehouse.read("enriched_listens"),
        run_sql(exports["awkward"], load_sql("stream_enrich_listens")),
    )
