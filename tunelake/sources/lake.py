"""Data lake layout: one dataset per topic, partitioned by hour."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake import schemas, workspace
from tunelake.sources.datasets import stream_dataset
from tunelake.sources.rewrites import Loader, DatasetSnapshot


@dataclass(frozen=True)
class Lake:
    """The default partitioning omits the year; put ``year`` first in ``partition_by`` for a new lake."""

    spark: SparkSession
    root: str
    checkpoint_root: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ("month", "day", "hour")
    schema_of: Callable[[str], StructType] = schemas.lake_schema

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared workspace for a job that runs from scratch."""
        folder = workspace.new_folder(spark, "lake")
        return cls(spark, f"{folder}/data", f"{folder}/checkpoints")

    def folder(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def folders(self) -> dict[str, str]:
        """Map each event topic to its dataset directory."""
        return {topic: self.folder(topic) for topic in schemas.EVENT_SCHEMAS}

    def checkpoint(self, topic: str) -> str:
        return f"{self.checkpoint_root}/{topic}"

    def rewrites(self, topic: str) -> DatasetSnapshot:
        return DatasetSnapshot(self.spark, self.folder(topic))

    def loader(self, topic: str) -> Loader:
        return lambda path, **options: self.spark.read.load(
            path, self.file_format, self.schema_of(topic), **options
        )

    def read(self, topic: str) -> DataFrame:
        """Read a topic's committed events. Spark uses the sink's metadata log to skip uncommitted files."""
        return self.rewrites(topic).rows(self.loader(topic))

    def stream(self, topic: str, checkpoint: str) -> DataFrame:
        """Stream a topic's events as they are committed to a Parquet lake, in the export schema used by reports."""
        return stream_dataset(
            self.spark, self.folder(topic), schemas.export_schema(topic), checkpoint
        )
