"""Load and publish jobs that run against a directory of exported tables, starting from an empty warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tunelake import schemas
from tunelake.functions.payloads import json_object
from tunelake.operators.combine import union_with_label
from tunelake.sources import catalog, rides, seeds, staging
from tunelake.sources.datasets import read_table, resolve_table_path
from tunelake.sources.day_table import ParquetDayTable, read_time_range
from tunelake.sources.topics import FolderBroker
from tunelake.sources.warehouse import Warehouse

PUBLISHED_AT = datetime(2025, 1, 14, 0, 5)
NEW_YEAR_RANGE = (datetime(2024, 12, 30, 18), datetime(2025, 1, 2, 6))


def get_event_sources(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the paths of the exported event tables, used in place of the three lake datasets."""
    return {
        event: resolve_table_path(spark, data_dir, event)
        for event in schemas.EVENT_SCHEMAS
    }


def create_listens_table(warehouse: Warehouse, data_dir: str) -> ParquetDayTable:
    """Load the exported listens into a catalog table partitioned by day."""
    listens_df = read_table(warehouse.spark, data_dir, schemas.LISTENS)
    table = warehouse.day_table("listens").create(listens_df.schema)
    table.append(listens_df)
    return table


def load_lake_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three staging tables twice and return their union. The second load finds no new files."""
    warehouse = Warehouse.fresh(spark, "staging")
    staging.load_events(warehouse, get_event_sources(spark, data_dir))
    staging_tables = staging.load_events(warehouse, get_event_sources(spark, data_dir))
    columns = schemas.staging_schema(schemas.PAGE_VIEWS).names
    return union_with_label(staging_tables, "source_table").select(
        "source_table", *columns, "success"
    )


def load_songs_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song catalog from raw CSV lines."""
    return seeds.load_songs(
        Warehouse.fresh(spark, "seeds"), read_table(spark, data_dir, "song_lines")
    )


def upsert_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV updates into the stored song catalog and return the result."""
    warehouse = Warehouse.fresh(spark, "seeds")
    warehouse.store(seeds.SONGS, read_table(spark, data_dir, seeds.SONGS))
    return seeds.upsert_songs(warehouse, read_table(spark, data_dir, "song_lines"))


def publish_rides_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rides as JSON, then read the messages back from the topic and parse them."""
    warehouse = Warehouse.fresh(spark, "rides")
    broker = FolderBroker(f"{warehouse.root}/topics")
    rides.publish_rides(
        read_table(spark, data_dir, "ride_lines"), broker, warehouse, PUBLISHED_AT
    )
    key = json_object(col("key"), StructType([rides.VALUE_SCHEMA["vendorId"]]))
    return (
        broker.read(spark, [schemas.RIDES_TOPIC])
        .withColumn("ride", json_object(col("value"), rides.VALUE_SCHEMA))
        .select("topic", key["vendorId"].alias("key_vendorId"), "ride.*")
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each user from the first table containing them, loading logins, listens, page views, then logins again."""
    schema = StructType.fromDDL("id long, source_table string, first_ts timestamp_ntz")
    table = Warehouse.fresh(spark, "users").ensure_table("known_users", schema)
    for event in (schemas.LOGINS, schemas.LISTENS, schemas.PAGE_VIEWS, schemas.LOGINS):
        users_df = (
            read_table(spark, data_dir, event)
            .filter(col("userid").isNotNull())
            .groupBy(col("userid").alias("id"))
            .agg(lit(event).alias("source_table"), F.min("ts").alias("first_ts"))
        )
        catalog.insert_if_absent(users_df, table, ["id"])
    return spark.table(table).orderBy("id")


def read_table_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listens around New Year by table name, scanning only the four matching day partitions."""
    table = create_listens_table(Warehouse.fresh(spark, "range"), data_dir)
    return read_time_range(spark, table.name, *NEW_YEAR_RANGE)
