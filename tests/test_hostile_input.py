"""Tests that no single message or CSV line can fail a job. All inputs are synthetic and deliberately adversarial."""

from __future__ import annotations

import json
import shutil

import pytest

from tests.support import make_message, write_parquet
from tunelake import schemas
from tunelake.cli import discover_queries
from tunelake.functions.clock import MAX_EPOCH_MILLIS

EXTREME_TIMES = [
    sign * ms
    for ms in (2**63 - 1, 2**63 // 1000, MAX_EPOCH_MILLIS, 10**15)
    for sign in (1, -1)
]
PAYLOADS = [
    *(
        {"ts": ts, "userId": 5, "level": "free", "registration": ts}
        for ts in EXTREME_TIMES
    ),
    b'{"city":' + b"[" * 50_000 + b"]" * 50_000 + b"}",
    b'{"lat":' + b"9" * 50_000 + b"}",
    b'{"lat":1e999999999,"zip":1e-999999999}',
    b'{"city":"a","city":"b","nested":{"twice":1,"twice":2}}',
    b"\0" * 100,
    json.dumps({"artist": chr(0xD800), "song": "\\101" * 100_000}).encode(),
]
LINES = ["," * 100_000, '"' * 100_001, "9" * 100_000 + "," * 17, "\0"]

EXPECTED_ROW_COUNTS = {
    "ingest_topics_to_lake": len(PAYLOADS),
    "ingest_listens_to_table": len(PAYLOADS),
    "repair_song_text": 2,
    "approx_arrival_lag_quantiles": 1,
    "stream_late_messages": len(EXTREME_TIMES) - 1,
    "topic_to_wide_streams": 0,
    "load_songs_seed": 0,
    "publish_rides_as_json": 0,
}
OTHER_QUERIES = [
    "compact_lake_by_year",
    "quarantine_bad_messages",
    "payload_schema_drift",
    "merge_user_history",
]


@pytest.fixture(scope="module")
def hostile_dir(exports, tmp_path_factory) -> str:
    data_dir = shutil.copytree(
        exports["empty"], tmp_path_factory.mktemp("hostile"), dirs_exist_ok=True
    )
    write_parquet(
        data_dir / "topic_messages.parquet",
        [make_message(*args) for args in enumerate(PAYLOADS)],
        schemas.MESSAGE_SCHEMA,
    )
    lines = [
        (line_number, "delivery.csv", line) for line_number, line in enumerate(LINES)
    ]
    for table in ("song_lines", "ride_lines"):
        write_parquet(data_dir / f"{table}.parquet", lines, schemas.CSV_LINE_SCHEMA)
    return str(data_dir)


@pytest.mark.parametrize("name", [*EXPECTED_ROW_COUNTS, *OTHER_QUERIES])
def test_job_completes_on_adversarial_input(spark, hostile_dir, side_by_side, name):
    row_count = side_by_side(
        lambda name: discover_queries()[name](spark, hostile_dir).toArrow().num_rows
    )
    assert (
        row_count == EXPECTED_ROW_COUNTS[name]
        if name in EXPECTED_ROW_COUNTS
        else row_count > 0
    )
