"""Base class for tables that are updated incrementally from a stream.

Events arrive days late, and some device clocks are off by years in either direction. A watermark would drop the
late events and be advanced years by the clock skew, and without one Spark's state store grows unbounded. State is
therefore stored in Parquet, partitioned by day. Each micro-batch reads the rows for its own days and keys, and
writes only its changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tunelake import workspace
from tunelake.functions import clock
from tunelake.sources import catalog, sinks
from tunelake.sources.batches import BatchDataset, collect_distinct_days
from tunelake.sources.files import Day


def collect_days_in_ranges(rows: DataFrame, start: Column, end: Column) -> set[Day]:
    """Return the distinct days covered by the rows' ``start`` to ``end`` ranges, inclusive."""
    return collect_distinct_days(
        rows.select(explode(sequence(clock.day_of(start), clock.day_of(end))))
    )


class LiveTable(ABC):
    """A table stored under ``root`` whose final rows don't depend on arrival order, batch boundaries or restarts.

    The stream's checkpoint is also under ``root``. It tracks the batch ids, so it must not be deleted on its own.
    """

    table: BatchDataset

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.checkpoint = f"{root}/checkpoint"
        self._tables: list[BatchDataset] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply filters and projections to the input streams."""

    @abstractmethod
    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        """Write one micro-batch's changes. Read state with ``before=batch_id`` to keep retries idempotent."""

    def start(
        self, *streams: DataFrame, every: str | None = None, view: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. If ``view`` is given, it is republished after each batch."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id < self.table.last_batch():
                raise RuntimeError(
                    f"The checkpoint in {self.root} is older than the table."
                )
            with workspace.ScratchSpace(self.spark) as scratch:
                self.apply(batch, batch_id, scratch.materialize)
            if view:
                self.publish(view)

        return sinks.write_batches(
            self.prepare(*streams), process_batch, self.checkpoint, every
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        sinks.await_streams([self.start(*streams)])
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.table.read()

    def publish(self, view: str) -> None:
        """Create or update a catalog view over the table's current rows."""
        catalog.create_or_alter_view(self.spark, view, self.table.query())

    def compact(self, min_folders: int = 5) -> None:
        """Compact the per-batch folders to keep reads fast. Safe to call while the stream is running."""
        for table in self._tables:
            table.fold(min_folders)

    def open_table(
        self,
        name: str,
        schema: StructType | str,
        day: Column | None = None,
        keys: Sequence[str] = (),
        merge: Mapping[str, str] | None = None,
    ) -> BatchDataset:
        self._tables.append(
            BatchDataset(self.spark, f"{self.root}/{name}", schema, day, keys, merge)
        )
        return self._tables[-1]
