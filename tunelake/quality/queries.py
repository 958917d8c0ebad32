"""Entry points that run the data quality checks on a folder of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tunelake import schemas, workspace
from tunelake.functions.payloads import json_object
from tunelake.operators.combine import union_with_label
from tunelake.plans.facts import fact_streams
from tunelake.plans.queries import dim_users, listens_and_dimensions
from tunelake.quality import catalogue, events, messages, replay, star
from tunelake.sources import seeds, sinks, staging
from tunelake.sources.datasets import read_table
from tunelake.sources.topics import PARTITION, open_exported_broker
from tunelake.sources.warehouse import Warehouse
from tunelake.streaming.normalize import normalize_events
from tunelake.streaming.queries import build_lake


def check_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset range and the number of missing offsets for each topic partition."""
    return messages.audit_topic_offsets(
        open_exported_broker(spark, data_dir).read(spark)
    )


def repair_song_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct artist and song string on the broker with its repaired value."""
    broker = open_exported_broker(spark, data_dir)
    return messages.get_song_text_repairs(
        broker.read(spark, [schemas.LISTENS, schemas.PAGE_VIEWS])
    )


def _write_validated_messages(spark: SparkSession, data_dir: str) -> str:
    """Write the exported event messages to ``data`` in a new folder, partitioned by verdict. Return the folder."""
    folder = workspace.new_folder(spark, "validated")
    stream = open_exported_broker(spark, data_dir).stream(
        spark, list(schemas.EVENT_SCHEMAS)
    )
    sinks.await_streams(
        [messages.start_quarantine(stream, f"{folder}/data", f"{folder}/checkpoint")]
    )
    return folder


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid event messages and return their offsets and failure reasons."""
    quarantined_df = messages.read_messages_by_verdict(
        spark,
        f"{_write_validated_messages(spark, data_dir)}/data",
        messages.QUARANTINED,
    )
    return quarantined_df.select(*PARTITION, "offset", "reason", "bad_fields")


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine and return each message's recovery status and, if recovered, its main numeric fields."""
    folder = _write_validated_messages(spark, data_dir)
    join_keys = [*PARTITION, "offset"]
    path = f"{folder}/data"
    sinks.await_streams(
        [replay.start_replay(spark, path, f"{folder}/replay_checkpoint")]
    )
    numeric_schema = StructType.fromDDL(
        "ts long, userId long, itemInSession int, zip int, lon double, lat double"
    )
    recovered_df = messages.read_recovered_messages(spark, path).withColumn(
        "numbers", json_object(col("value"), numeric_schema)
    )
    return (
        messages.read_original_verdicts(spark, path)
        .filter(col("verdict") == messages.QUARANTINED)
        .join(recovered_df.select(*join_keys, "numbers"), join_keys, "left")
        .select(
            *join_keys,
            "reason",
            col("numbers").isNotNull().alias("recovered"),
            "numbers.*",
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types that producers send, and whether each field is declared."""
    return messages.detect_schema_drift(
        open_exported_broker(spark, data_dir).read(spark, list(schemas.EVENT_SCHEMAS))
    )


def reconcile_listens_with_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listens with song page views by day to detect lost or replayed events."""
    return events.reconcile_plays(
        *(read_table(spark, data_dir, t) for t in (schemas.LISTENS, schemas.PAGE_VIEWS))
    )


def reconcile_broker_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per topic and day, whether the lake and staging contain exactly the events on the broker."""
    broker = open_exported_broker(spark, data_dir)
    lake = build_lake(spark, data_dir)
    staging_tables = staging.load_events(
        Warehouse.fresh(spark, "staging"), lake.folders()
    )

    def reconcile_topic(topic: str) -> DataFrame:
        stages = {
            "on_broker": normalize_events(broker.read(spark, [topic]), topic),
            "in_lake": lake.read(topic),
            "in_staging": staging_tables[topic],
        }
        return events.reconcile_stages(
            {name: staging.to_staging_schema(df, topic) for name, df in stages.items()}
        )

    return union_with_label(
        {topic: reconcile_topic(topic) for topic in schemas.EVENT_SCHEMAS}, "topic"
    )


def profile_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three event tables."""
    profiles = {
        name: events.profile_columns(read_table(spark, data_dir, name))
        for name in schemas.EVENT_SCHEMAS
    }
    return union_with_label(profiles, "table_name")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, artists, songs and cities that account for at least 0.5% of listens."""
    return events.find_heavy_hitters(
        read_table(spark, data_dir, schemas.LISTENS),
        ["userid", "artist", "song", "city"],
    )


def audit_fact_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listens that are unmatched or fanned out by each dimension join."""
    return star.audit_fact_joins(*listens_and_dimensions(spark, data_dir))


def audit_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys and count the fact rows they fan out in the wide view."""
    listens, dimensions = listens_and_dimensions(spark, data_dir)
    return star.audit_dimension_keys(fact_streams(listens, dimensions), dimensions)


def audit_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with an invalid SCD Type 2 history in the user dimension."""
    return star.audit_user_history(dim_users(spark, data_dir))


def audit_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find states in listens that are missing from the lookup table, and suggest a likely code for each."""
    return star.audit_state_codes(
        *(read_table(spark, data_dir, t) for t in (schemas.LISTENS, seeds.STATE_CODES))
    )


def match_unknown_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played songs that are missing from the catalogue, and suggest a likely match for each."""
    return catalogue.match_unknown_songs(
        *(read_table(spark, data_dir, t) for t in (schemas.LISTENS, seeds.SONGS))
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogue's artist ids by shared names."""
    return catalogue.group_artist_ids(read_table(spark, data_dir, seeds.SONGS))
