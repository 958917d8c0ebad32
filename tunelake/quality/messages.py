"""Message validation, quarantine, schema drift detection and broker offset audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    inline,
    length,
    lit,
    nullif,
    pmod,
    shiftleft,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from tunelake import schemas
from tunelake.functions.clock import floor_div
from tunelake.functions.events import SONG_KEY
from tunelake.functions.payloads import field_types, json_object, read_json
from tunelake.functions.text import try_repair_text
from tunelake.operators.ordered import with_previous
from tunelake.sources import files, sinks
from tunelake.sources.topics import PARTITION

ACCEPTED, QUARANTINED = "accepted", "quarantined"
BAD_FIELD = "bad_field"
VALIDATED_SCHEMA = StructType(
    [
        *schemas.MESSAGE_SCHEMA,
        *(
            StructField(name, StringType())
            for name in ("reason", "bad_fields", "verdict")
        ),
    ]
)
_WORD_BITS = 64
_WORDS_PER_SLICE = 1 << 16


def _string_schema(names: list[str] | tuple[str, ...]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _inspect_payload(schema: StructType) -> Column:
    """Return a struct of ``bad_fields`` and ``has_ts``, or null if the payload is not a JSON object.

    Any value can be parsed as a string, so a field is invalid if it is non-null as a string but null as its
    declared type. A clean payload has no such fields and is parsed only once.
    """
    typed_fields = sorted(
        (field for field in schema if field.dataType != StringType()),
        key=lambda f: f.name,
    )
    names = [field.name for field in typed_fields]

    def check_parsed_payload(parsed: Column) -> Column:
        def find_bad_fields(strings: Column) -> Column:
            return concat_ws(
                ",",
                *(
                    when(strings[n].isNotNull() & parsed.body[n].isNull(), n)
                    for n in names
                ),
            )

        as_strings = when(
            ~parsed.is_clean, json_object(col("value"), _string_schema(names))
        )
        bad_fields = transform(array(as_strings), find_bad_fields)[0].alias(
            "bad_fields"
        )
        return when(
            parsed.body.isNotNull(),
            struct(bad_fields, parsed.body["ts"].isNotNull().alias("has_ts")),
        )

    return transform(
        array(read_json(col("value"), StructType(typed_fields))), check_parsed_payload
    )[0]


def validate_messages(
    messages: DataFrame, topic_schemas: Mapping[str, StructType] = schemas.EVENT_SCHEMAS
) -> DataFrame:
    """Add a ``verdict`` to each event message, and the first applicable failure ``reason`` to invalid ones."""
    topic_checks = (
        when(col("topic") == topic, _inspect_payload(schema))
        for topic, schema in topic_schemas.items()
    )
    check_result = col("_found")
    bad_fields = nullif(check_result["bad_fields"], lit(""))
    reason = (
        when(coalesce(length("value"), lit(0)) == 0, "empty")
        .when(check_result.isNull(), "malformed")
        .when(bad_fields.isNotNull(), BAD_FIELD)
        .when(~check_result["has_ts"], "no_ts")
    )
    verdict = when(reason.isNull(), ACCEPTED).otherwise(QUARANTINED)
    checked_df = messages.withColumn("_found", coalesce(*topic_checks))
    return checked_df.withColumns(
        {"reason": reason, "bad_fields": bad_fields, "verdict": verdict}
    ).drop("_found")


def start_quarantine(
    messages: DataFrame, path: str, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Validate a stream of event messages and write them, raw bytes included, partitioned by verdict.

    Both partitions share one sink and one commit, so each message is written to exactly one of them.
    """
    return sinks.write_files(
        validate_messages(messages), path, checkpoint, trigger_interval, ["verdict"]
    )


def get_recovered_path(path: str) -> str:
    """Return the output path for messages recovered by replaying the quarantine at ``path``."""
    return f"{path}/recovered"


def read_original_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages under ``path`` with the verdicts assigned at ingestion."""
    return spark.read.schema(VALIDATED_SCHEMA).parquet(path)


def read_recovered_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the repaired messages recovered by replaying the quarantine at ``path``."""
    if not files.exists(spark, get_recovered_path(path)):
        return files.read_parquet(spark, [], VALIDATED_SCHEMA)
    return spark.read.schema(VALIDATED_SCHEMA).parquet(get_recovered_path(path))


def read_messages_by_verdict(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    """Read the messages under ``path`` with the given verdict, treating recovered messages as accepted."""
    original_df = read_original_verdicts(spark, path).filter(col("verdict") == verdict)
    recovered_df = read_recovered_messages(spark, path)
    if verdict == ACCEPTED:
        return original_df.unionByName(recovered_df).drop("verdict")
    return (
        original_df.join(recovered_df, [*PARTITION, "offset"], "left_anti")
        .select(VALIDATED_SCHEMA.names)
        .drop("verdict")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report every top-level field and JSON type seen on each event topic, and whether the field is declared."""
    declared_fields = create_map(
        *(
            lit(v)
            for topic, schema in schemas.EVENT_SCHEMAS.items()
            for v in (topic, schema.names)
        )
    )
    return (
        messages.select("topic", "timestamp", inline(field_types(col("value"))))
        .groupBy("topic", "field", "json_type")
        .agg(
            count("*").alias("messages"),
            array_contains(declared_fields[col("topic")], col("field")).alias(
                "declared"
            ),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def get_song_text_repairs(messages: DataFrame) -> DataFrame:
    """Return each distinct artist and song string with its repaired value. Each is repaired only once."""
    names_df = messages.select(
        json_object(col("value"), _string_schema(SONG_KEY)).alias("names")
    )
    repaired_text = col("repair")
    return (
        names_df.select(explode(array("names.*")).alias("raw_text"))
        .filter(col("raw_text").isNotNull())
        .groupBy("raw_text")
        .agg(
            count("*").alias("occurrences"),
            try_repair_text(col("raw_text")).alias("repair"),
        )
        .select(
            "raw_text",
            coalesce(repaired_text, "raw_text").alias("repaired_text"),
            repaired_text.isNull().alias("failed"),
            "occurrences",
        )
    )


def audit_topic_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range and the number of missing offsets and gaps for each topic partition.

    Offsets are packed into a bitmap of 64-bit words before the shuffle. A contiguous run of offsets starts at
    every set bit whose predecessor, in the same word or the highest bit of the previous word, is unset.
    """
    offset, bits = col("offset"), col("bits")
    min_max_aggs = {
        "first_offset": (F.min, offset),
        "last_offset": (F.max, offset),
        "oldest": (F.min, "timestamp"),
        "newest": (F.max, "timestamp"),
    }
    offset_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, lit(_WORD_BITS)).cast("int")
    )
    bitmap_words = messages.groupBy(
        *PARTITION, floor_div(offset, _WORD_BITS).alias("word")
    ).agg(
        bit_or(offset_mask).alias("bits"),
        count("*").alias("messages"),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in min_max_aggs.items()
        ),
    )

    has_carry_bit = (col("previous.word") == col("word") - 1) & (
        col("previous.bits") < 0
    )
    predecessor_bits = shiftleft(bits, 1).bitwiseOR(when(has_carry_bit, 1).otherwise(0))
    partition_stats = (
        with_previous(
            bitmap_words, PARTITION, ["word"], floor_div("word", _WORDS_PER_SLICE)
        )
        .groupBy(*PARTITION)
        .agg(
            F.sum("messages").alias("messages"),
            (
                F.sum(bit_count(bits.bitwiseAND(bitwise_not(predecessor_bits)))) - 1
            ).alias("gaps"),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in min_max_aggs.items()
            ),
        )
    )
    lost_offsets = (
        col("last_offset") - col("first_offset") + 1 - col("messages")
    ).alias("lost_offsets")
    return partition_stats.select(
        *PARTITION,
        "messages",
        "first_offset",
        "last_offset",
        lost_offsets,
        "gaps",
        "oldest",
        "newest",
    )
