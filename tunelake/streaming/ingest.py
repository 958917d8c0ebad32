"""Streaming ingestion from topics to the lake, the listens table and the console.

Each stream has its own checkpoint, so they run concurrently and resume without losing or duplicating messages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tunelake import schemas
from tunelake.functions.payloads import event_millis
from tunelake.sources import sinks
from tunelake.sources.day_table import DayTable
from tunelake.sources.lake import Lake
from tunelake.sources.topics import LATEST, Broker
from tunelake.streaming.normalize import normalize_events, parse_messages

LAKE_TRIGGER = "120 seconds"
TABLE_TRIGGER = "1 minute"


def ingest_to_lake(
    broker: Broker,
    lake: Lake,
    topics: Iterable[str] = schemas.EVENT_SCHEMAS,
    every: str | None = LAKE_TRIGGER,
    output_mode: str = "append",
    strict: bool = False,
    gather_hours: bool = False,
) -> None:
    """Stream each event topic into its lake folder, starting from the earliest offsets.

    With a trigger interval, the job ends as soon as any stream terminates, so that no topic silently falls
    behind. Without one, it ends when all streams have caught up.

    Each task writes a file to every hourly partition its late events belong to. For topics with hundreds of
    partitions, set ``gather_hours``: at the cost of one shuffle, a batch writes about one file per task or hour.
    """

    def start_stream(topic: str) -> StreamingQuery:
        messages = broker.stream(lake.spark, [topic])
        if gather_hours:
            # Use range rather than hash partitioning, so the current hour is split across tasks by its volume.
            messages = messages.repartitionByRange(
                event_millis(messages["value"]), "partition", "offset"
            )
        events = normalize_events(messages, topic, strict)
        sink_paths = (lake.folder(topic), lake.checkpoint(topic))
        return sinks.write_files(
            events, *sink_paths, every, lake.partition_by, lake.file_format, output_mode
        )

    sinks.await_streams(map(start_stream, topics), until=any if every else all)


def ingest_to_table(
    broker: Broker,
    table: DayTable,
    checkpoint: str,
    every: str | None = TABLE_TRIGGER,
    strict: bool = False,
) -> None:
    """Append the listens topic to a table partitioned by day, creating the table if it does not exist."""
    listens = normalize_events(
        broker.stream(table.spark, [schemas.LISTENS]), schemas.LISTENS, strict
    )
    table.create(schemas.lake_schema(schemas.LISTENS))
    sinks.await_streams([table.append_stream(listens, checkpoint, every)])


def stream_json(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    schema: StructType,
    start: str = LATEST,
) -> DataFrame:
    """Stream a topic of JSON objects as typed rows. By default, only new messages are read."""
    return parse_messages(broker.stream(spark, [topic], start), schema)
