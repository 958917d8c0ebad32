"""Parsing of broker messages into typed rows. All steps are shuffle-free and support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, hour, month, year
from pyspark.sql.types import StructType

from tunelake import schemas
from tunelake.functions import clock
from tunelake.functions.events import SONG_KEY
from tunelake.functions.payloads import from_wire, json_object, wire_schema
from tunelake.functions.text import repair_text


def parse_messages(
    messages: DataFrame, schema: StructType, drop_unparsed: bool = False
) -> DataFrame:
    """Parse each message into a row with the fields of ``schema``, matched case-sensitively.

    Fields that are missing or have the wrong type are null. A message that is not a JSON object produces an
    all-null row, unless ``drop_unparsed`` is set.
    """
    parsed = messages.select(
        json_object(col("value"), wire_schema(schema)).alias("payload")
    )
    if drop_unparsed:
        parsed = parsed.filter(col("payload").isNotNull())
    return parsed.select(
        [from_wire(col("payload")[f.name], f.dataType).alias(f.name) for f in schema]
    )


def normalize_events(
    messages: DataFrame, topic: str, strict: bool = False
) -> DataFrame:
    """Convert an event topic's messages to the lake schema.

    Converts ``ts`` from epoch milliseconds to a timestamp and adds its UTC year, month, day and hour. Artist and
    song text is repaired; unrepairable text is left unchanged, or fails the job if ``strict`` is set.
    """
    events = parse_messages(messages, schemas.EVENT_SCHEMAS[topic]).withColumn(
        "ts", clock.instant_from_millis("ts")
    )
    day = clock.day_of("_utc")
    time_parts = {
        "year": year(day),
        "month": month(day),
        "hour": hour("_utc"),
        "day": dayofmonth(day),
    }
    repaired_cols = {
        name: repair_text(col(name), strict)
        for name in SONG_KEY
        if name in events.columns
    }
    return (
        events.withColumn("_utc", clock.instant_to_utc("ts"))
        .withColumns({**repaired_cols, **time_parts})
        .drop("_utc")
    )
