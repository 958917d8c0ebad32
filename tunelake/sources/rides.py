"""Publish CSV taxi rides as JSON messages: a simple secondary feed that exercises the broker end to end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, get, lit, split, when
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tunelake import schemas, workspace
from tunelake.functions import clock
from tunelake.functions.delimited import parse_field
from tunelake.sources.seeds import quarantine_invalid_lines
from tunelake.sources.topics import Broker, publish_json
from tunelake.sources.warehouse import Warehouse

UNPUBLISHED_LINES_TABLE = "unpublished_ride_lines"

# Numeric fields to publish, mapped to their 1-based CSV position and data type.
CSV_FIELDS = {
    "vendorId": (1, IntegerType()),
    "passenger_count": (4, IntegerType()),
    "trip_distance": (5, DoubleType()),
    "pickup_location": (8, IntegerType()),
    "dropoff_location": (9, IntegerType()),
    "payment_type": (10, IntegerType()),
    "total_amount": (17, DoubleType()),
}
VALUE_SCHEMA = StructType(
    [StructField(name, dtype) for name, (_, dtype) in CSV_FIELDS.items()]
).add("pickup_datetime", "string")


def parse_rides(lines: DataFrame) -> DataFrame:
    """Parse the numeric fields from unquoted CSV lines, listing any unparseable ones in a ``problem`` column."""
    numeric_cols = {
        name: parse_field(get("_fields", pos - 1), dtype)
        for name, (pos, dtype) in CSV_FIELDS.items()
    }
    invalid_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in CSV_FIELDS)
    )
    return (
        lines.withColumn("_fields", split("line", ","))
        .withColumns(numeric_cols)
        .withColumn(
            "problem",
            when(invalid_fields != "", concat(lit("not a number: "), invalid_fields)),
        )
        .drop("_fields")
    )


def publish_rides(
    lines: DataFrame,
    broker: Broker,
    warehouse: Warehouse,
    published_at: datetime | None = None,
) -> None:
    """Publish one message per valid line, keyed by vendor, with the publish time as ``pickup_datetime``.

    Invalid lines are quarantined in the warehouse and reported.
    """
    timestamp = clock.to_naive_utc(published_at or clock.utc_now()).isoformat(sep=" ")
    with workspace.ScratchSpace(lines.sparkSession) as scratch:
        valid_df = quarantine_invalid_lines(
            warehouse, UNPUBLISHED_LINES_TABLE, scratch.materialize(parse_rides(lines))
        )
        payload_df = valid_df.withColumn("pickup_datetime", lit(timestamp)).select(
            VALUE_SCHEMA.names
        )
        publish_json(payload_df, broker, schemas.RIDES_TOPIC, key=["vendorId"])
