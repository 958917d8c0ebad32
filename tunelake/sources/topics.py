"""Topics of keyed messages, backed by a Kafka cluster or a Parquet folder with the Kafka connector's columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
)

from tunelake import schemas
from tunelake.functions import clock
from tunelake.sources import files
from tunelake.sources.datasets import stream_parquet, resolve_table_path

EARLIEST, LATEST = "earliest", "latest"
PARTITION = ("topic", "partition")


class Broker(Protocol):
    """Message broker interface. Returned messages follow :data:`tunelake.schemas.MESSAGE_SCHEMA`."""

    def stream(
        self, spark: SparkSession, topics: Sequence[str], start: str = EARLIEST
    ) -> DataFrame:
        """Stream messages from ``topics``, starting at the earliest or latest offsets."""

    def read(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Batch-read ``topics`` (all by default) from the earliest to the latest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with ``topic``, ``key`` and ``value`` columns."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to the connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(
        self, topics: Sequence[str] | None, start: str = EARLIEST
    ) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "(?!__).*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            "startingOffsets": start,
            # Messages deleted by the broker's retention policy must not block ingestion of the rest.
            "failOnDataLoss": "false",
            **self.options,
        }

    def stream(
        self, spark: SparkSession, topics: Sequence[str], start: str = EARLIEST
    ) -> DataFrame:
        return _to_messages(
            spark.readStream.load(format="kafka", **self.read_options(topics, start))
        )

    def read(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        options = {"endingOffsets": LATEST, **self.read_options(topics)}
        return _to_messages(spark.read.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        messages.select("topic", "key", "value").write.save(
            format="kafka", mode="append", **options
        )


def _to_messages(records: DataFrame) -> DataFrame:
    return records.withColumn("timestamp", clock.instant_to_utc("timestamp")).select(
        schemas.MESSAGE_SCHEMA.names
    )


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by a Parquet archive or export. ``options`` are passed to the file source.

    Streams that start at ``LATEST`` skip messages that arrived before ``opened_at``.
    """

    path: str
    options: Mapping[str, object] = field(default_factory=dict)
    opened_at: datetime = field(default_factory=clock.utc_now)

    def stream(
        self, spark: SparkSession, topics: Sequence[str], start: str = EARLIEST
    ) -> DataFrame:
        if start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}."
            )
        messages = stream_parquet(
            spark, self.path, schemas.MESSAGE_SCHEMA, **self.options
        )
        if start == LATEST:
            messages = messages.filter(col("timestamp") >= clock.at(self.opened_at))
        return messages.filter(col("topic").isin(*topics))

    def read(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        messages = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return messages.filter(col("topic").isin(*topics)) if topics else messages

    def publish(self, messages: DataFrame) -> None:
        """Append messages, one topic partition per task, with offsets continuing from the last stored offset."""
        spark = messages.sparkSession
        row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records = messages.withColumns(
            {
                "partition": spark_partition_id(),
                "offset": row_index,
                "timestamp": clock.at(clock.utc_now()),
            }
        )
        if files.exists(spark, self.path):
            end_offsets = (
                self.read(spark)
                .groupBy(*PARTITION)
                .agg((F.max("offset") + 1).alias("next_offset"))
            )
            records = records.join(end_offsets, list(PARTITION), "left").withColumn(
                "offset", col("offset") + coalesce("next_offset", lit(0))
            )
        records.select(schemas.MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.path
        )


def open_exported_broker(spark: SparkSession, data_dir: str) -> FolderBroker:
    """Return a broker over the exported ``topic_messages`` table in ``data_dir``."""
    return FolderBroker(resolve_table_path(spark, data_dir, "topic_messages"))


def publish_json(
    rows: DataFrame, broker: Broker, topic: str, key: Sequence[str]
) -> None:
    """Publish each row as a JSON object, keyed by a JSON object of its ``key`` columns."""
    broker.publish(
        rows.select(
            lit(topic).alias("topic"),
            to_json(struct(*key)).cast("binary").alias("key"),
            to_json(struct("*")).cast("binary").alias("value"),
        )
    )
