"""Incremental, exactly-once loading of lake files into staging tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tunelake import schemas, workspace
from tunelake.functions import clock
from tunelake.sources import catalog, files, sinks
from tunelake.sources.datasets import stream_dataset
from tunelake.sources.rewrites import DatasetSnapshot
from tunelake.sources.warehouse import Warehouse


def load_incremental(
    warehouse: Warehouse, table: str, source: str, schema: StructType
) -> DataFrame:
    """Append the Parquet files under ``source`` that have not been loaded yet, and return the table.

    Columns are matched by name, case-insensitively; extra columns are ignored and missing ones are null.
    The checkpoint tracks files, not rows. All new files are loaded in one batch, so an error in any of
    them leaves the table unchanged, and the next run retries the same files.

    If the source was rewritten, the table is fully reloaded into a new folder, and its location is switched
    once the reload completes.
    """
    spark = warehouse.spark
    loaded_version = _register_table(warehouse, table, schema)
    version = max(DatasetSnapshot(spark, source).number, loaded_version)
    checkpoint = warehouse.checkpoint(f"load_{_folder(table, version)}")
    new_rows = stream_dataset(spark, source, schema, checkpoint)
    sinks.await_streams(
        [
            sinks.write_files(
                new_rows, warehouse.location(_folder(table, version)), checkpoint
            )
        ]
    )
    if version > loaded_version:
        files.make_folder(spark, warehouse.checkpoint(f"reloads_of_{table}/{version}"))
        _register_table(warehouse, table, schema)
    return warehouse.read(table)


def list_outdated_folders(warehouse: Warehouse, table: str) -> list[str]:
    """Return the table's folders that have been superseded by a full reload."""
    old_folders = (
        warehouse.location(_folder(table, version))
        for version in range(_get_loaded_version(warehouse, table))
    )
    return [folder for folder in old_folders if files.exists(warehouse.spark, folder)]


def _folder(table: str, version: int) -> str:
    return f"{table}_reload_{version}" if version else table


def _get_loaded_version(warehouse: Warehouse, table: str) -> int:
    return max(
        map(
            int,
            files.list_child_names(
                warehouse.spark, warehouse.checkpoint(f"reloads_of_{table}")
            ),
        ),
        default=0,
    )


def _register_table(warehouse: Warehouse, table: str, schema: StructType) -> int:
    """Point the catalog table at its latest fully loaded folder, and return that folder's source version."""
    name = warehouse.ensure_table(table, schema)
    if version := _get_loaded_version(warehouse, table):
        catalog.set_location(
            warehouse.spark, name, warehouse.location(_folder(table, version))
        )
    return version


def load_events(
    warehouse: Warehouse, sources: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Run one load per event type in parallel. ``sources`` maps each type to its folder in the lake."""

    def load(event_type: str) -> DataFrame:
        return load_incremental(
            warehouse,
            event_type,
            sources[event_type],
            schemas.staging_schema(event_type),
        )

    return workspace.run_in_parallel(warehouse.spark, load, sources)


def staged_events(warehouse: Warehouse, event_type: str) -> DataFrame:
    """Return an event type's staging table without loading new files."""
    _register_table(warehouse, event_type, schemas.staging_schema(event_type))
    return warehouse.read(event_type)


def to_staging_schema(
    events: DataFrame, event_type: str = schemas.LISTENS
) -> DataFrame:
    """Select and cast the columns of parsed events to match their staging schema."""
    events = events.withColumn("ts", clock.utc_column(events, "ts"))
    return events.select(
        [
            col(f.name).cast(f.dataType).alias(f.name)
            for f in schemas.staging_schema(event_type)
        ]
    )
