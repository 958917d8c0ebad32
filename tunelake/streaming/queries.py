"""Queries that run each streaming job from scratch over all available data in a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake import schemas, workspace
from tunelake.operators.combine import union_with_label
from tunelake.sources import seeds, sinks
from tunelake.sources.datasets import read_table, stream_table
from tunelake.sources.lake import Lake
from tunelake.sources.topics import EARLIEST, open_exported_broker
from tunelake.sources.warehouse import Warehouse
from tunelake.streaming import ingest
from tunelake.streaming.lateness import LateMessages
from tunelake.streaming.listens import (
    ENRICHED_LISTENS,
    DistinctListens,
    start_enrichment,
)
from tunelake.streaming.live import LiveTable
from tunelake.streaming.summaries import HourlyPlays, TrendingSongs
from tunelake.streaming.users import (
    CurrentUsers,
    FirstListenAfterLogin,
    LevelChanges,
    ListeningSessions,
)


def build_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a new lake and ingest the three event topics into it."""
    lake = Lake.fresh(spark)
    ingest.ingest_to_lake(open_exported_broker(spark, data_dir), lake, every=None)
    return lake


def _stream_listens_to_table(
    spark: SparkSession, data_dir: str, table_cls: type[LiveTable]
) -> DataFrame:
    listens = stream_table(spark, data_dir, schemas.LISTENS)
    return table_cls(spark, workspace.new_folder(spark, "live")).catch_up(listens)


def ingest_topics_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event topics and return the union of the three lake datasets, one row per message."""
    lake = build_lake(spark, data_dir)
    events = union_with_label(
        {topic: lake.read(topic) for topic in schemas.EVENT_SCHEMAS}, "topic"
    )
    return events.select(
        "topic",
        *schemas.EVENT_SCHEMAS[schemas.PAGE_VIEWS].names,
        "success",
        *schemas.TIME_PARTS,
    )


def ingest_listens_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listens topic into a catalog table and return it, one row per message."""
    warehouse = Warehouse.fresh(spark, "raw")
    table = warehouse.day_table(schemas.LISTENS)
    ingest.ingest_to_table(
        open_exported_broker(spark, data_dir),
        table,
        warehouse.checkpoint("ingest"),
        every=None,
    )
    return spark.table(table.name).select(schemas.lake_schema(schemas.LISTENS).names)


def stream_rides_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rides topic with the ride schema, append it to a Parquet folder and read it back."""
    rides = ingest.stream_json(
        spark,
        open_exported_broker(spark, data_dir),
        schemas.RIDES_TOPIC,
        schemas.RIDE_SCHEMA,
        EARLIEST,
    )
    folder = workspace.new_folder(spark, "rides")
    sinks.await_streams(
        [sinks.write_files(rides, f"{folder}/data", f"{folder}/checkpoint")]
    )
    return spark.read.schema(schemas.RIDE_SCHEMA).parquet(f"{folder}/data")


def stream_dedupe_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listens with duplicates removed."""
    return _stream_listens_to_table(spark, data_dir, DistinctListens)


def stream_enrich_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listens enriched with catalogue ids and state names."""
    warehouse = Warehouse.fresh(spark, "live")
    lookups = (
        read_table(spark, data_dir, name) for name in (seeds.SONGS, seeds.STATE_CODES)
    )
    listens = stream_table(spark, data_dir, schemas.LISTENS)
    sinks.await_streams([start_enrichment(warehouse, listens, *lookups)])
    return warehouse.read(ENRICHED_LISTENS)


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts and listening time per hour, state and level."""
    return _stream_listens_to_table(spark, data_dir, HourlyPlays)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs per 24-hour window, sliding every six hours."""
    return _stream_listens_to_table(spark, data_dir, TrendingSongs)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions, split on inactivity gaps of more than thirty minutes."""
    return _stream_listens_to_table(spark, data_dir, ListeningSessions)


def stream_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription level changes."""
    return _stream_listens_to_table(spark, data_dir, LevelChanges)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each user."""
    return _stream_listens_to_table(spark, data_dir, CurrentUsers)


def stream_login_to_first_listen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login with its time to first listen."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in (schemas.LOGINS, schemas.LISTENS)
    )
    return FirstListenAfterLogin(spark, workspace.new_folder(spark, "live")).catch_up(
        *streams
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose event time is more than ten minutes behind their partition's high-water mark."""
    messages = open_exported_broker(spark, data_dir).stream(
        spark, list(schemas.EVENT_SCHEMAS)
    )
    return LateMessages(spark, workspace.new_folder(spark, "live")).catch_up(messages)
