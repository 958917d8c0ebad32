"""Helpers for starting streaming queries and awaiting their termination.

Every sink takes a ``trigger_interval`` such as ``"2 minutes"``. ``None`` processes all available data
and then stops (``availableNow``), which turns the same job into an incremental batch job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunelake.sources import files

_POLL_SECONDS = 0.2


def build_stream_writer(
    rows: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a stream writer with a checkpoint, trigger and output mode, leaving the sink unset."""
    writer = rows.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def write_files(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    output_mode: str = "append",
) -> StreamingQuery:
    """Append to a file sink with exactly-once semantics. Spark readers see only files from committed batches."""
    writer = build_stream_writer(rows, checkpoint, trigger_interval, output_mode)
    return writer.format(file_format).partitionBy(*partition_by).start(path)


def write_console(
    rows: DataFrame, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Print rows to the console as they arrive."""
    return (
        build_stream_writer(rows, checkpoint, trigger_interval)
        .format("console")
        .option("truncate", False)
        .start()
    )


def write_batches(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    return (
        build_stream_writer(rows, checkpoint, trigger_interval)
        .foreachBatch(batch_fn)
        .start()
    )


def get_or_create_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return an ID stored in the checkpoint, so a new checkpoint restarting at batch 0 isn't mistaken for a replay."""
    files.create_file_if_absent(spark, f"{checkpoint}/stream-id", uuid.uuid4().hex)
    return files.read_text(spark, f"{checkpoint}/stream-id")


def await_streams(
    streams: Iterable[StreamingQuery], until: Callable[[list[bool]], bool] = all
) -> None:
    """Wait until ``all`` or ``any`` of the streams terminate. All are stopped on exit, even on failure."""
    queries = []
    try:
        queries.extend(streams)
        while not until([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
