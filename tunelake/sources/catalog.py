"""Helpers for managing the catalog tables and views exposed to other jobs and SQL users."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake.operators.combine import join_null_safe
from tunelake.sources import batches, files


def to_sql_literal(text: str | None) -> str:
    """Escape ``text`` as an SQL literal, for DDL clauses that do not support parameters."""
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def schema_to_ddl(schema: StructType) -> str:
    """Format ``schema`` as the column list of a DDL statement."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist."""
    location_clause = f"LOCATION {to_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause}")


def build_create_table_ddl(
    name: str,
    schema: StructType,
    location: str | None = None,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> str:
    """Build a ``CREATE TABLE IF NOT EXISTS`` statement. With a ``location``, the table is external."""
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_to_ddl(schema)}) USING {table_format}"
    ]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    if location:
        clauses.append(f"LOCATION {to_sql_literal(location)}")
    return " ".join(clauses)


def set_location(spark: SparkSession, name: str, location: str) -> None:
    """Change a table's location. Files at the previous location are left in place."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(location)}")


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or alter it in place so that it remains available to readers."""
    command = (
        "ALTER VIEW" if spark.catalog.tableExists(name) else "CREATE VIEW IF NOT EXISTS"
    )
    spark.sql(f"{command} {name} AS {query}")


def insert_if_absent(rows: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Insert one row for each key not yet in the table. Existing rows are never updated, so reruns are idempotent."""
    existing_df = rows.sparkSession.table(table)
    new_df = join_null_safe(
        rows.dropDuplicates(list(keys)), existing_df, keys, "left_anti"
    )
    new_df.select(existing_df.columns).write.insertInto(table)


class ReplaceableTable:
    """A catalog table that is fully replaced by writing a new folder and switching the table location to it.

    Unlike ``mode("overwrite")``, this preserves files in use by readers and lets new rows be derived from old ones.
    """

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark = spark
        self.name = name
        self.root = files.qualify_path(spark, root)

    def edition(self, up_to: float = math.inf) -> int:
        """Return the latest committed version at or below ``up_to``, or -1 if there is none."""
        return max((folder.last for folder in self._finished(up_to)), default=-1)

    def read(self, version: float = math.inf) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self.spark.read.parquet(self._location(version))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the data and schema, creating the table if it does not exist. Version numbers must increase."""
        batches.write_folder(
            rows, self.root, 0, self.edition() + 1 if version is None else version
        )
        self.publish(rows.schema)

    def publish(self, schema: StructType | None = None) -> None:
        """Point the catalog table at the latest committed folder."""
        schema = schema or self.read().schema
        location = self._location()
        if self.spark.catalog.tableExists(self.name):
            if schema_to_ddl(self.spark.table(self.name).schema) == schema_to_ddl(
                schema
            ):
                set_location(self.spark, self.name, location)
                return
            self._forget_definition()
        self.spark.sql(build_create_table_ddl(self.name, schema, location))

    def _finished(self, version: float = math.inf) -> list[batches.BatchFolder]:
        return batches.get_active_folders(
            self.spark, batches.list_batch_folders(self.spark, self.root), version + 1
        )

    def _location(self, version: float = math.inf) -> str:
        if not (committed_folders := self._finished(version)):
            raise FileNotFoundError(f"There is no table in {self.root}.")
        return committed_folders[0].path

    def _forget_definition(self) -> None:
        """Drop the table so it can be recreated with a new schema. Dropping an external table keeps its files."""
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name} has other columns and is not an external table."
            )
        self.spark.sql(f"DROP TABLE {self.name}")
