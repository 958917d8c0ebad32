"""Detection of late messages, which reach the broker well after newer events in the same partition."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_subtract

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.payloads import event_millis
from tunelake.operators.ordered import with_running_aggregate
from tunelake.sources.topics import PARTITION
from tunelake.streaming.live import LiveTable

_OFFSETS_PER_SLICE = 1 << 16


def late_messages(event_times: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return rows whose ``event_ms`` is more than ``tolerance`` behind their partition's maximum at earlier offsets."""
    slice_by = clock.floor_div("offset", _OFFSETS_PER_SLICE)
    with_running_max = with_running_aggregate(
        event_times, PARTITION, ["offset"], slice_by, F.max, {"high_mark": "event_ms"}
    )
    lateness_ms = coalesce(try_subtract("high_mark", "event_ms"), lit(2**63 - 1))
    event_ts = clock.instant_to_utc(clock.instant_from_millis("event_ms"))
    late_rows = with_running_max.filter(lateness_ms > tolerance // clock.MILLISECOND)
    return late_rows.select(
        *PARTITION, "offset", event_ts.alias("event_ts"), lateness_ms.alias("behind_ms")
    )


class LateMessages(LiveTable):
    """A side table of late messages, showing which hourly lake partitions are receiving late data.

    A broker delivers offsets in order, so a batch normally needs only each partition's stored high-water mark.
    Archived files may arrive out of order, in which case the table is recomputed from all event times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tolerance: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, root)
        self._tolerance = tolerance
        offset_schema = "topic string, partition int, offset long"
        event_times_schema = f"{offset_schema}, timestamp timestamp_ntz, event_ms long"
        self._times = self.open_table(
            "event_times", event_times_schema, clock.day_of("timestamp")
        )
        self._marks = self.open_table("high_marks", f"{offset_schema}, event_ms long")
        late_messages_schema = (
            f"{offset_schema}, event_ts timestamp_ntz, behind_ms long"
        )
        self.table = self.open_table(
            "late_messages", late_messages_schema, clock.day_of("event_ts")
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            *PARTITION,
            "offset",
            "timestamp",
            event_millis(col("value")).alias("event_ms"),
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        incoming = keep(batch.filter(col("event_ms").isNotNull()))
        high_water_marks = self._marks.read(before=batch_id)
        incoming_with_marks = high_water_marks.unionByName(incoming.drop("timestamp"))
        self._times.add(incoming, batch_id)

        start_offsets = incoming.groupBy(*PARTITION).agg(F.min("offset").alias("start"))
        if (
            start_offsets.join(high_water_marks, list(PARTITION))
            .filter(col("start") <= col("offset"))
            .isEmpty()
        ):
            # A high-water mark row summarizes all previous batches and is never flagged as late itself.
            self.table.add(
                late_messages(incoming_with_marks, self._tolerance), batch_id
            )
        else:
            self.table.replace(
                late_messages(self._times.read().distinct(), self._tolerance), batch_id
            )

        max_exprs = (F.max(name).alias(name) for name in ("offset", "event_ms"))
        self._marks.replace(
            incoming_with_marks.groupBy(*PARTITION).agg(*max_exprs), batch_id
        )
