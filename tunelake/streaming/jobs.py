"""Long-running jobs that update live tables from the lake and the broker, and publish them as warehouse views."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tunelake.schemas import EVENT_SCHEMAS, LISTENS, LOGINS
from tunelake.sources.lake import Lake
from tunelake.sources.topics import Broker
from tunelake.sources.warehouse import Warehouse
from tunelake.streaming.lateness import LateMessages
from tunelake.streaming.listens import DistinctListens
from tunelake.streaming.live import LiveTable
from tunelake.streaming.summaries import HourlyPlays, TrendingSongs
from tunelake.streaming.users import (
    CurrentUsers,
    FirstListenAfterLogin,
    LevelChanges,
    ListeningSessions,
)

# Live tables sourced from the lake: table name -> (class, input topics).
LAKE_LIVE_TABLES: dict[str, tuple[type[LiveTable], tuple[str, ...]]] = {
    "distinct_listens": (DistinctListens, (LISTENS,)),
    "hourly_plays": (HourlyPlays, (LISTENS,)),
    "trending_songs": (TrendingSongs, (LISTENS,)),
    "current_users": (CurrentUsers, (LISTENS,)),
    "listening_sessions": (ListeningSessions, (LISTENS,)),
    "level_changes": (LevelChanges, (LISTENS,)),
    "first_listens": (FirstListenAfterLogin, (LOGINS, LISTENS)),
}
LATE_MESSAGES_TABLE = "late_messages"


def open_live_table(warehouse: Warehouse, name: str) -> LiveTable:
    """Open a table from :data:`LAKE_LIVE_TABLES`, or :data:`LATE_MESSAGES_TABLE`, creating it empty if missing."""
    table_cls = (
        LateMessages if name == LATE_MESSAGES_TABLE else LAKE_LIVE_TABLES[name][0]
    )
    return table_cls(warehouse.spark, f"{warehouse.root}/live/{name}")


def start_live_table_stream(
    warehouse: Warehouse, lake: Lake, name: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates a live table with the events that ingestion commits to the lake."""
    table = open_live_table(warehouse, name)
    streams = (
        lake.stream(topic, table.checkpoint) for topic in LAKE_LIVE_TABLES[name][1]
    )
    return table.start(*streams, every=every, view=warehouse.name(name))


def watch_lateness(
    warehouse: Warehouse, broker: Broker, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the late messages table. It reads from the broker, as the lake has no offsets."""
    messages = broker.stream(warehouse.spark, list(EVENT_SCHEMAS))
    return open_live_table(warehouse, LATE_MESSAGES_TABLE).start(
        messages, every=every, view=warehouse.name(LATE_MESSAGES_TABLE)
    )
