"""Strict parsing of JSON message payloads."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BODY, _TROUBLE = "body", "trouble"
# Producers can't predict this key, so a payload can't forge the end of the envelope.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def read_json(payload: Column, schema: StructType | MapType) -> Column:
    """Parse a payload into a struct of ``body`` (see :func:`json_object`) and ``is_clean`` (all field types matched).

    ``from_json`` alone ignores content after the first object and can't distinguish a malformed payload from ``{}``,
    so the payload is wrapped in an envelope that must parse to exactly its two keys. ``from_json`` also continues
    after both type and syntax errors. Only payloads with an error are parsed again to distinguish the two.
    """
    text = try_validate_utf8(payload.cast("string"))
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":{{"{_BODY}":'),
        text,
        lit(f',"{_SENTINEL_FIELD}":null}}}}'),
    )
    envelope_schema = (
        StructType()
        .add(_SENTINEL_FIELD, MapType(StringType(), schema))
        .add(_TROUBLE, StringType())
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_clean = parsed[_TROUBLE].isNull()
        is_well_formed = (
            map_keys(parsed[_SENTINEL_FIELD]) == lit([_BODY, _SENTINEL_FIELD])
        ) & (is_clean | (json_object_keys(parsed[_TROUBLE]) == lit([_SENTINEL_FIELD])))
        return struct(
            when(is_well_formed, parsed[_SENTINEL_FIELD][_BODY]).alias(_BODY),
            is_clean.alias("is_clean"),
        )

    parsed = from_json(
        envelope,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _TROUBLE},
    )
    return transform(array(parsed), unwrap_envelope)[0]


def json_object(payload: Column, schema: StructType | MapType) -> Column:
    """Parse the payload with ``schema``, returning null unless it is exactly one UTF-8 JSON object."""
    return read_json(payload, schema)[_BODY]


def wire_schema(schema: StructType) -> StructType:
    """Return the JSON wire format of ``schema``, with timestamp fields as strings."""
    return StructType(
        [
            StructField(f.name, StringType()) if f.dataType == TimestampType() else f
            for f in schema
        ]
    )


def from_wire(value: Column, data_type: DataType) -> Column:
    """Convert a :func:`wire_schema` field to ``data_type``. Invalid UTC timestamps and overflows become null."""
    if data_type == TimestampType():
        return when(
            value.rlike(_TIMESTAMP_PATTERN), concat(value, lit("Z")).try_cast(data_type)
        )
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(F.abs(value) < float("inf"), value)
    return value


def event_millis(payload: Column) -> Column:
    """Extract the event time from the payload's top-level integer field ``ts``."""
    return json_object(payload, StructType().add("ts", LongType()))["ts"]


def _json_type(value: Column) -> Column:
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def field_types(payload: Column) -> Column:
    """Return the distinct ``(field, json_type)`` pairs at a payload's top level."""
    entries = map_entries(json_object(payload, MapType(StringType(), VariantType())))

    def to_field_type(entry: Column) -> Column:
        return struct(
            entry["key"].alias("field"), _json_type(entry["value"]).alias("json_type")
        )

    return array_distinct(transform(entries, to_field_type))
