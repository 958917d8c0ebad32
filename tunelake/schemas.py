"""Declared shapes of messages, events, staging tables and seeds. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES = {
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "float": FloatType(),
    "int": IntegerType(),
    "long": LongType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _parse_schema(fields: str) -> StructType:
    """Like ``StructType.fromDDL`` for flat schemas, but usable before a session exists."""
    pairs = (field.split() for field in fields.split(","))
    return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])


LISTENS = "listen_events"
PAGE_VIEWS = "page_view_events"
LOGINS = "auth_events"
RIDES_TOPIC = "yellow_taxi_ride.json"

MESSAGE_SCHEMA = _parse_schema(
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz"
)

# The JSON fields of each event topic, spelled as its producers spell them. Names are case-sensitive.
EVENT_SCHEMAS = {
    LISTENS: _parse_schema(
        "artist string, song string, duration double, ts long, sessionid int, auth string, level string, "
        "itemInSession int, city string, zip int, state string, userAgent string, lon double, lat double, "
        "userId long, lastName string, firstName string, gender string, registration long"
    ),
    PAGE_VIEWS: _parse_schema(
        "ts long, sessionId int, page string, auth string, method string, status int, level string, "
        "itemInSession int, city string, zip int, state string, userAgent string, lon double, lat double, "
        "userId int, lastName string, firstName string, gender string, registration long, "
        "artist string, song string, duration double"
    ),
    LOGINS: _parse_schema(
        "ts long, sessionId int, level string, "
        "itemInSession int, city string, zip int, state string, userAgent string, lon double, lat double, "
        "userId int, lastName string, firstName string, gender string, registration long, success boolean"
    ),
}

RIDE_SCHEMA = _parse_schema(
    "vendorId string, passenger_count int, trip_distance float, pickup_location int, dropoff_location int, "
    "payment_type int, total_amount float, pickup_datetime timestamp"
)

SONG_SCHEMA = _parse_schema(
    "song_id string, title string, artist_id string, artist_name string, artist_location string, "
    "artist_latitude double, artist_longitude double, duration double, key int, key_confidence double, "
    "loudness double, song_hotttnesss double, tempo double, year int"
)

STATE_CODE_SCHEMA = _parse_schema("stateCode string, stateName string")

CSV_LINE_SCHEMA = _parse_schema("line_id long, file_name string, line string")

SNAPSHOT_SCHEMA = _parse_schema(
    "snapshot_id long, table_name string, parent_id long, committed_at timestamp_ntz, operation string"
)

DATA_FILE_SCHEMA = _parse_schema(
    "file_path string, table_name string, event_day date, record_count long, file_size_in_bytes long, "
    "added_snapshot_id long, deleted_snapshot_id long"
)

TIME_PARTS = ("year", "month", "hour", "day")
_STAGING_EXCLUDED_COLUMNS = {"sessionid", "iteminsession", "zip"}


def lake_schema(topic: str) -> StructType:
    """An event as it is stored: ``ts`` has become a timestamp, followed by its UTC parts."""
    fields = [
        StructField("ts", TimestampType()) if f.name == "ts" else f
        for f in EVENT_SCHEMAS[topic]
    ]
    return StructType(
        fields + [StructField(part, IntegerType()) for part in TIME_PARTS]
    )


def staging_schema(topic: str) -> StructType:
    """An event as the models read it: fewer columns, 64-bit integers and ``ts`` as UTC wall-clock time."""

    def staged_type(field: StructField) -> DataType:
        if field.name == "ts":
            return TimestampNTZType()
        return LongType() if field.dataType == IntegerType() else field.dataType

    kept = [
        field
        for field in EVENT_SCHEMAS[topic]
        if field.name.lower() not in _STAGING_EXCLUDED_COLUMNS
    ]
    return StructType([StructField(field.name, staged_type(field)) for field in kept])


def export_schema(topic: str) -> StructType:
    """An event as it is exported for analysis: lower-case names, 64-bit ids and UTC wall-clock time."""
    types = {"ts": TimestampNTZType(), "userid": LongType(), "sessionid": LongType()}
    fields = ((field.name.lower(), field.dataType) for field in EVENT_SCHEMAS[topic])
    return StructType(
        [StructField(name, types.get(name, kind)) for name, kind in fields]
    )
