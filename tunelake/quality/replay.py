"""Recovery of events quarantined for quoted numbers, empty numeric fields or 64-bit user ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    inline,
    lit,
    map_entries,
    map_values,
    schema_of_variant,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import (
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)
from pyspark.sql.streaming import StreamingQuery

from tunelake import schemas
from tunelake.functions.payloads import json_object
from tunelake.quality.messages import (
    ACCEPTED,
    BAD_FIELD,
    VALIDATED_SCHEMA,
    get_recovered_path,
    validate_messages,
)
from tunelake.sources import sinks
from tunelake.sources.datasets import stream_parquet

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_LONG_USER_ID_SCHEMAS = {
    topic: StructType(
        [StructField(f.name, LongType()) if f.name == "userId" else f for f in schema]
    )
    for topic, schema in schemas.EVENT_SCHEMAS.items()
}


def repair_numeric_fields(payload: Column, numeric_fields: Column) -> Column:
    """Unquote numbers and set empty strings to null in a JSON object's ``numeric_fields``. Preserve other values."""

    def serialize_entry(entry: Column, text: Column) -> Column:
        is_string = schema_of_variant(entry.value) == "STRING"
        is_quoted_numeric = is_string & array_contains(numeric_fields, entry.key)
        value = (
            when(is_quoted_numeric & (text == ""), "null")
            .when(
                is_string & ~(is_quoted_numeric & text.rlike(_JSON_NUMBER)),
                to_json(entry.value),
            )
            .otherwise(coalesce(text, lit("null")))
        )
        return concat(to_json(entry.key.cast("variant")), lit(":"), value)

    variant_map, string_map = (
        json_object(payload, MapType(StringType(), value_type))
        for value_type in (VariantType(), StringType())
    )
    json_entries = zip_with(
        map_entries(variant_map), map_values(string_map), serialize_entry
    )
    return concat(lit("{"), array_join(json_entries, ","), lit("}")).cast("binary")


def get_recoverable_messages(quarantined_df: DataFrame) -> DataFrame:
    """Repair messages with invalid fields and return those that pass validation with 64-bit user ids allowed."""
    numeric_fields_by_topic = {
        topic: [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        for topic, schema in schemas.EVENT_SCHEMAS.items()
    }
    numeric_fields = create_map(
        *(lit(part) for entry in numeric_fields_by_topic.items() for part in entry)
    )[col("topic")]
    repaired_df = quarantined_df.filter(col("reason") == BAD_FIELD).withColumn(
        "value", repair_numeric_fields(col("value"), numeric_fields)
    )
    # Block predicate pushdown of the filter below, which would duplicate the repair expressions.
    repaired_df = repaired_df.select(
        inline(array(struct(*schemas.MESSAGE_SCHEMA.names)))
    )
    return validate_messages(repaired_df, _LONG_USER_ID_SCHEMAS).filter(
        col("verdict") == ACCEPTED
    )


def start_replay(
    spark: SparkSession, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Retry the quarantined messages under ``path`` that no earlier replay has processed.

    A single write both accepts a recovered message and releases it from quarantine, so it is always in exactly
    one of the two states.
    """
    stream = stream_parquet(
        spark,
        path,
        StructType([field for field in VALIDATED_SCHEMA if field.name != "verdict"]),
    )
    return sinks.write_files(
        get_recoverable_messages(stream),
        get_recovered_path(path),
        checkpoint,
        trigger_interval,
    )
