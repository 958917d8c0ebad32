"""A catalog namespace and the root folder that holds its tables and checkpoints."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake import workspace
from tunelake.sources import catalog, files
from tunelake.sources.day_table import ParquetDayTable
from tunelake.sources.journal import exclusive_run


class Warehouse:
    """Manages the tables and checkpoints of a namespace, which is created on initialization if missing."""

    def __init__(self, spark: SparkSession, root: str, namespace: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.namespace = namespace
        catalog.ensure_namespace(spark, namespace, f"{self.root}/tables")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared folder, for a job that runs from scratch."""
        return cls(
            spark, workspace.new_folder(spark, label), workspace.unique_name(label)
        )

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

    def ensure_table(self, table: str, schema: StructType) -> str:
        """Create a plain, append-only Parquet table if it does not exist, and return its qualified name."""
        self.spark.sql(
            catalog.build_create_table_ddl(
                self.name(table), schema, self.location(table)
            )
        )
        return self.name(table)

    def replaceable(self, table: str) -> catalog.ReplaceableTable:
        return catalog.ReplaceableTable(
            self.spark, self.name(table), self.location(table)
        )

    def day_table(self, table: str, time_column: str = "ts") -> ParquetDayTable:
        return ParquetDayTable(
            self.spark, self.name(table), self.location(table), time_column
        )

    def exclusive(self) -> AbstractContextManager[None]:
        """Return the exclusive lease that jobs hold while modifying staging, the seeds or the star schema."""
        return exclusive_run(self.spark, self.checkpoint("hourly_lease"))

    def store(self, table: str, rows: DataFrame) -> DataFrame:
        """Atomically overwrite a table and read it back. Readers see the old or the new rows, never a mix."""
        self.replaceable(table).replace(rows)
        return self.spark.table(self.name(table))

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table or view. A stored table missing from the catalog is registered first."""
        if not self.spark.catalog.tableExists(self.name(table)):
            self.replaceable(table).publish()
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))
