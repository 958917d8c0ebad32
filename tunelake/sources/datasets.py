"""Readers for a directory of exported tables, each a Parquet file or directory named ``<table>.parquet`` or ``<table>``.

A lake root has the same layout, so jobs that need only events can read it directly.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake import schemas
from tunelake.sources import files
from tunelake.sources.rewrites import DatasetSnapshot

TABLES = {
    **{event: schemas.export_schema(event) for event in schemas.EVENT_SCHEMAS},
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "songs": schemas.SONG_SCHEMA,
    "state_codes": schemas.STATE_CODE_SCHEMA,
    "song_lines": schemas.CSV_LINE_SCHEMA,
    "ride_lines": schemas.CSV_LINE_SCHEMA,
    "table_snapshots": schemas.SNAPSHOT_SCHEMA,
    "table_files": schemas.DATA_FILE_SCHEMA,
}

# By default, Spark ignores files over a week older than the newest one, which would skip late-arriving files.
_MAX_FILE_AGE = "36500d"


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the table's path, with the ``.parquet`` suffix if that path exists."""
    base_path = f"{data_dir.rstrip('/')}/{table}"
    return (
        f"{base_path}.parquet"
        if files.exists(spark, f"{base_path}.parquet")
        else base_path
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the :data:`TABLES` using its declared schema."""

    def load(path: str, **options: object) -> DataFrame:
        return spark.read.load(path, "parquet", TABLES[table], **options)

    return (
        DatasetSnapshot(spark, resolve_table_path(spark, data_dir, table))
        .rows(load)
        .select(TABLES[table].names)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Stream the ``.parquet`` files at or below ``path``, matching column names case-insensitively.

    ``options`` are passed to the file source, for example ``maxBytesPerTrigger`` to process a backlog incrementally.
    """
    if files.is_file(spark, path):
        # The file source accepts only directories and glob patterns.
        path = files.to_literal_glob(path)
    defaults = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.parquet",
        "maxFileAge": _MAX_FILE_AGE,
        "ignoreCorruptFiles": False,
    }
    return (
        spark.readStream.schema(schema).options(**{**defaults, **options}).parquet(path)
    )


def stream_dataset(
    spark: SparkSession, folder: str, schema: StructType, checkpoint: str
) -> DataFrame:
    """Stream a lake dataset so that the query using ``checkpoint`` reads each row once, even across rewrites."""
    return (
        DatasetSnapshot(spark, folder)
        .as_begun_by(checkpoint)
        .rows(partial(stream_parquet, spark, schema=schema))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options: object
) -> DataFrame:
    """Read one of the :data:`TABLES` as a file stream."""
    loader = partial(stream_parquet, spark, schema=TABLES[table], **options)
    return DatasetSnapshot(spark, resolve_table_path(spark, data_dir, table)).rows(
        loader
    )
