"""Tests for ingesting topics into the lake, the listens table and the quarantine. All payloads are synthetic."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    create_df,
    make_message,
    to_epoch_millis,
    list_parquet_files,
    get_executed_plan,
    collect_sorted_rows,
    stopped_at_commit,
    write_parquet,
)
from tunelake import schemas
from tunelake.quality import messages as quality
from tunelake.quality.replay import start_replay
from tunelake.schemas import LISTENS, LOGINS, MESSAGE_SCHEMA, PAGE_VIEWS
from tunelake.sources import sinks
from tunelake.sources.day_table import IcebergDayTable
from tunelake.sources.lake import Lake
from tunelake.sources.topics import (
    EARLIEST,
    LATEST,
    FolderBroker,
    KafkaBroker,
    publish_json,
)
from tunelake.streaming import ingest
from tunelake.streaming.normalize import normalize_events, parse_messages


def make_event_message(
    offset: int, topic: str = LISTENS, ts: str = "2025-01-13 23:30", **fields: object
) -> dict:
    return make_message(
        offset, {"userId": offset, "ts": to_epoch_millis(ts), **fields}, topic
    )


@pytest.fixture
def broker(tmp_path) -> FolderBroker:
    return FolderBroker(str(tmp_path / "broker"))


@pytest.fixture
def send(tmp_path):
    def write_messages(*messages: dict) -> None:
        write_parquet(
            tmp_path / "broker" / f"{messages[0]['offset']}.parquet",
            messages,
            MESSAGE_SCHEMA,
        )

    return write_messages


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), str(tmp_path / "checkpoints"))


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    message = make_event_message(
        2**40,
        zip="123",
        sessionId=5,
        itemInSession=2**31,
        city=7,
        artist='"CafÃ©"',
        lat=[1],
        lon=2,
    )
    events = normalize_events(create_df(spark, [message], MESSAGE_SCHEMA), LISTENS)
    assert events.columns == schemas.lake_schema(LISTENS).names
    assert_same_rows(
        events.select("zip", "sessionid", "itemInSession", "lat"), [(None,) * 4]
    )
    assert_same_rows(
        events.select("userId", "city", "artist", "lon"), [(2**40, "7", "Café", 2.0)]
    )
    assert_same_rows(
        events.select("ts", *schemas.TIME_PARTS),
        [(at("2025-01-13 23:30"), 2025, 1, 23, 13)],
    )


def test_unparsed_messages_become_null_rows_unless_dropped(spark):
    messages = create_df(
        spark, [make_message(0, b"{"), make_message(1, {"vendorId": 2})], MESSAGE_SCHEMA
    )
    assert_same_rows(
        parse_messages(messages, schemas.RIDE_SCHEMA).select("vendorId"),
        [(None,), ("2",)],
    )
    assert_same_rows(
        parse_messages(messages, schemas.RIDE_SCHEMA, drop_unparsed=True).select(
            "vendorId"
        ),
        [("2",)],
    )


def test_valid_payload_is_parsed_once_without_shuffle_or_python_udf(
    spark, broker, send
):
    send(make_event_message(0))
    plan = get_executed_plan(normalize_events(broker.read(spark, [LISTENS]), LISTENS))
    assert re.findall(r"\w*json\w*(?=\()", plan, re.IGNORECASE) == [
        "from_json",
        "jsonObjectKeys",
    ]
    assert re.search(
        r"jsonObjectKeys\([^()]*\.trouble\)", plan
    ), "the second parse sees only payloads with an error"
    assert "Exchange" not in plan and "Python" not in plan


def test_lake_ingest_resumes_after_offset_gap_without_loss_or_duplicates(
    broker, send, lake, tmp_path
):
    send(
        make_event_message(1),
        make_event_message(2, PAGE_VIEWS),
        make_event_message(3, LOGINS),
        make_event_message(4, "unknown_topic"),
    )
    ingest.ingest_to_lake(broker, lake, every=None)
    send(make_event_message(900, ts="2024-01-13 23:00"))
    ingest.ingest_to_lake(broker, lake, every=None)

    assert_same_rows(
        lake.read(LISTENS).select("userId", "year"), [(1, 2025), (900, 2024)]
    )
    assert [lake.read(topic).count() for topic in (PAGE_VIEWS, LOGINS)] == [1, 1]
    partition_dirs = {path.parent for path in list_parquet_files(lake.folder(LISTENS))}
    assert partition_dirs == {
        tmp_path / "lake" / LISTENS / "month=1" / "day=13" / "hour=23"
    }
    assert {path.name for path in (tmp_path / "checkpoints").iterdir()} == set(
        schemas.EVENT_SCHEMAS
    )


def test_lake_file_format_and_partitioning_are_configurable(
    spark, broker, send, tmp_path
):
    send(make_event_message(1))
    lake = Lake(
        spark,
        str(tmp_path / "lake"),
        str(tmp_path / "checkpoints"),
        "orc",
        ("year", "month"),
    )
    ingest.ingest_to_lake(broker, lake, [LISTENS], every=None)
    assert list((tmp_path / "lake" / LISTENS / "year=2025" / "month=1").glob("*.orc"))
    assert lake.read(LISTENS).count() == 1


@pytest.mark.parametrize("task_size, busy_files", [("1m", 1), ("1b", 3)])
def test_rebalancing_by_hour_splits_files_by_advisory_partition_size(
    spark, broker, send, task_size, busy_files
):
    lake = Lake.fresh(spark.newSession())
    lake.spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", task_size
    )
    lake.spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_size)
    for start_offset in range(0, 400, 100):
        send(
            make_event_message(start_offset, ts="2025-01-11 05:00"),
            *(make_event_message(start_offset + n) for n in range(1, 50)),
        )
    ingest.ingest_to_lake(broker, lake, [LISTENS], every=None, gather_hours=True)
    assert Counter(path.parent.name for path in list_parquet_files(lake.root)) == {
        "hour=5": 1,
        "hour=23": busy_files,
    }
    assert lake.read(LISTENS).select("userId").distinct().count() == 200


def test_all_lake_streams_stop_when_one_fails(spark, broker, send, lake):
    send(make_event_message(1, artist="café"))
    existing_query_ids = {query.id for query in spark.streams.active}
    with pytest.raises(StreamingQueryException, match="can't be repaired"):
        ingest.ingest_to_lake(broker, lake, every="1 second", strict=True)
    assert {query.id for query in spark.streams.active} <= existing_query_ids


def test_table_ingest_recovers_from_crashes_before_and_after_commit(
    spark, broker, send, warehouse, tmp_path
):
    table = warehouse.day_table("listens")
    checkpoint = tmp_path / "checkpoint"

    def run_ingest() -> None:
        ingest.ingest_to_table(broker, table, str(checkpoint), every=None)

    send(make_event_message(1))
    run_ingest()
    send(make_event_message(2, ts="2025-01-14 00:00"), make_message(3, None))
    with stopped_at_commit(table):
        run_ingest()
    assert spark.table(table.name).count() == 1
    run_ingest()
    # Delete the checkpoint's commit marker so the stream replays the last micro-batch.
    for commit_file in ("1", ".1.crc"):
        (checkpoint / "commits" / commit_file).unlink()
    run_ingest()

    expected = [(1, date(2025, 1, 13)), (2, date(2025, 1, 14)), (None, None)]
    assert_same_rows(spark.table(table.name).select("userId", "event_day"), expected)


@pytest.mark.parametrize(
    "start, vendors", [(EARLIEST, [("1",), ("2",)]), (LATEST, [("2",)])]
)
def test_stream_starts_from_earliest_or_latest_offset(
    spark, send, tmp_path, start, vendors
):
    send(
        *(
            make_message(n, {"vendorId": n}, "rides", timestamp=at(f"2025-01-1{n}"))
            for n in (1, 2)
        )
    )
    broker = FolderBroker(str(tmp_path / "broker"), opened_at=at("2025-01-12"))
    rides = ingest.stream_json(spark, broker, "rides", schemas.RIDE_SCHEMA, start)
    sinks.await_streams(
        [
            sinks.write_files(
                rides, str(tmp_path / "rides"), str(tmp_path / "checkpoint")
            )
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rides")).select("vendorId"), vendors
    )


def test_each_message_is_accepted_or_quarantined_with_raw_payload(
    spark, broker, send, tmp_path
):
    send(
        make_event_message(0),
        make_message(1, b""),
        make_message(2, b"\xff{"),
        make_event_message(3, zip="1", lat=True),
        make_message(4, {"ts": None}),
    )
    path = str(tmp_path / "validated")
    sinks.await_streams(
        [
            quality.start_quarantine(
                broker.stream(spark, [LISTENS]), path, str(tmp_path / "checkpoint")
            )
        ]
    )

    quarantined = quality.read_messages_by_verdict(spark, path, quality.QUARANTINED)
    expected_reasons = [
        (1, "empty", None),
        (2, "malformed", None),
        (3, "bad_field", "lat,zip"),
        (4, "no_ts", None),
    ]
    assert_same_rows(
        quarantined.select("offset", "reason", "bad_fields"), expected_reasons
    )
    assert_same_rows(quarantined.filter("offset = 2").select("value"), [(b"\xff{",)])
    assert_same_rows(
        quality.read_messages_by_verdict(spark, path, quality.ACCEPTED).select(
            "offset"
        ),
        [(0,)],
    )


def test_replay_moves_repaired_messages_out_of_quarantine_exactly_once(
    spark, broker, send, tmp_path
):
    path = str(tmp_path / "validated")
    unchanged_fields = {
        "city": "",
        "level": "5",
        'é"': {"zip": "7", "list": [1.5, None]},
        "nothing": None,
    }
    unrepairable = [
        make_event_message(n, zip=zip_code)
        for n, zip_code in enumerate([" 5", "+5", "05", "5.0", str(2**31)], start=10)
    ]
    batches = [
        [
            make_event_message(0),
            make_event_message(
                1, LOGINS, userId=str(2**40), zip="", lat="-1.5e1", **unchanged_fields
            ),
            make_message(2, {"ts": ""}),
        ],
        [
            *unrepairable,
            make_event_message(20, LOGINS, success="true"),
            make_event_message(21, PAGE_VIEWS, userId=2**40),
        ],
    ]
    for batch in batches:
        send(*batch)
        messages = broker.stream(spark, list(schemas.EVENT_SCHEMAS))
        sinks.await_streams(
            [quality.start_quarantine(messages, path, str(tmp_path / "checkpoint"))]
        )
        for _ in range(2):
            sinks.await_streams([start_replay(spark, path, str(tmp_path / "replay"))])

    accepted = collect_sorted_rows(
        quality.read_messages_by_verdict(spark, path, quality.ACCEPTED).select(
            "offset", "value"
        )
    )
    assert [offset for offset, _ in accepted] == [0, 1, 21]
    expected_payload = {
        "userId": 2**40,
        "ts": to_epoch_millis("2025-01-13 23:30"),
        "zip": None,
        "lat": -15,
        **unchanged_fields,
    }
    assert json.loads(accepted[1][1]) == expected_payload
    expected_quarantined = [
        (message["value"], "bad_field") for message in (batches[0][2], *batches[1][:-1])
    ]
    assert_same_rows(
        quality.read_messages_by_verdict(spark, path, quality.QUARANTINED).select(
            "value", "reason"
        ),
        expected_quarantined,
    )


def test_republishing_continues_from_last_offset(spark, broker):
    df = create_df(spark, [(1, "é")], "id int, note string").coalesce(1)
    for _ in range(2):
        publish_json(df, broker, "notes", key=["id"])
    expected = [
        (offset, b'{"id":1}', '{"id":1,"note":"é"}'.encode()) for offset in (0, 1)
    ]
    assert_same_rows(
        broker.read(spark, ["notes"]).select("offset", "key", "value"), expected
    )


def test_kafka_reads_from_earliest_offset_and_tolerates_data_loss():
    assert KafkaBroker("host:9092", {"minPartitions": "64"}).read_options(
        ["a", "b"]
    ) == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }


def test_kafka_broker_passes_connector_options_and_converts_timestamps_to_utc(spark):
    kafka = KafkaBroker("host:9092")
    mock_spark = mock.Mock()
    records = create_df(spark, [make_event_message(1)], MESSAGE_SCHEMA).withColumn(
        "timestamp", expr("TIMESTAMP '2025-01-13 05:00:00Z'")
    )
    mock_spark.read.load.return_value = mock_spark.readStream.load.return_value = (
        records
    )
    for messages in (
        kafka.read(mock_spark, ["a"]),
        kafka.stream(mock_spark, ["a"], LATEST),
    ):
        assert_same_rows(
            messages.select("offset", "timestamp"), [(1, at("2025-01-13 05:00"))]
        )
    mock_spark.read.load.assert_called_once_with(
        format="kafka", endingOffsets="latest", **kafka.read_options(["a"])
    )
    options = {**kafka.read_options(["a"]), "startingOffsets": "latest"}
    mock_spark.readStream.load.assert_called_once_with(format="kafka", **options)

    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        kafka.publish(records)
    assert mock_save.call_args.args[0]._df.columns == ["topic", "key", "value"]
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "host:9092",
    }


def test_iceberg_stream_appends_by_table_name_with_own_checkpoint():
    mock_df = mock.Mock()
    IcebergDayTable(mock.Mock(), "lakehouse.raw.listens").append_stream(
        mock_df, "/checkpoints/listens", "1 minute"
    )
    writer = mock.call.writeStream.outputMode("append").option(
        "checkpointLocation", "/checkpoints/listens"
    )
    writer = (
        writer.trigger(processingTime="1 minute")
        .format("iceberg")
        .option("fanout-enabled", True)
    )
    assert mock_df.mock_calls == writer.toTable("lakehouse.raw.listens").call_list()


def test_default_trigger_is_two_minutes_for_lake_and_one_minute_for_table(
    broker, send, lake, warehouse
):
    send(make_event_message(1))
    with mock.patch.object(
        DataStreamWriter, "trigger", side_effect=SimulatedCrash
    ) as mock_trigger:
        with pytest.raises(SimulatedCrash):
            ingest.ingest_to_lake(broker, lake)
        with pytest.raises(SimulatedCrash):
            ingest.ingest_to_table(
                broker, warehouse.day_table("listens"), warehouse.checkpoint("ingest")
            )
    assert mock_trigger.call_args_list == [
        mock.call(processingTime="120 seconds"),
        mock.call(processingTime="1 minute"),
    ]
