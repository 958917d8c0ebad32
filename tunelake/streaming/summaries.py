"""Streaming aggregations. Each batch writes partial aggregates, which are merged on read."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import SONG_KEY, played_seconds, all_not_null
from tunelake.operators.ranking import top_per_group
from tunelake.streaming.live import LiveTable, collect_days_in_ranges


class HourlyPlays(LiveTable):
    """Play counts and listening time per hour, state and level. Late listens update their event-time hour."""

    _GROUP = ("hour_start", "state", "level")
    _TOTALS = {
        "plays": "sum(plays)",
        "seconds": "sum(seconds)",
        "last_ts": "max(last_ts)",
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = (
            "hour_start timestamp_ntz, state string, level string, "
            "plays long, seconds double, last_ts timestamp_ntz"
        )
        self.table = self.open_table(
            "hourly_plays", schema, keys=self._GROUP, merge=self._TOTALS
        )

    def prepare(self, listens: DataFrame) -> DataFrame:
        measures = (
            lit(1).alias("plays"),
            played_seconds().alias("seconds"),
            col("ts").alias("last_ts"),
        )
        return listens.filter(all_not_null("ts")).select(
            clock.hour_of("ts").alias("hour_start"), "state", "level", *measures
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        agg_exprs = (F.expr(expr).alias(name) for name, expr in self._TOTALS.items())
        self.table.add(batch.groupBy(*self._GROUP).agg(*agg_exprs), batch_id)


class TrendingSongs(LiveTable):
    """The most played songs in each sliding window, including windows that are still open.

    Plays are pre-aggregated per song and slot, a time bucket of one slide interval. Each batch sums the slots
    for the songs it contains, and re-ranks only the affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        size: int = 10,
    ) -> None:
        if length % slide:
            raise ValueError("A window's length must be a multiple of its slide.")
        super().__init__(spark, root)
        self._length = length
        self._slide = slide
        self._size = size
        slot_schema = "slot timestamp_ntz, artist string, song string, plays long"
        self._slots = self.open_table(
            "slots",
            slot_schema,
            clock.day_of("slot"),
            ["slot", *SONG_KEY],
            {"plays": "sum(plays)"},
        )
        ranking_schema = "window_start timestamp_ntz, position int, artist string, song string, plays long"
        self.table = self.open_table(
            "trending_songs", ranking_schema, keys=["window_start", "position"]
        )

    def prepare(self, listens: DataFrame) -> DataFrame:
        slot = clock.from_epoch_units(
            clock.to_epoch_units("ts", self._slide), self._slide
        )
        return listens.filter(all_not_null("ts", *SONG_KEY)).select(
            slot.alias("slot"), *SONG_KEY
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        """Update the rankings. Counts only increase, so only previously ranked or newly updated songs can qualify."""
        batch_counts = keep(
            batch.groupBy("slot", *SONG_KEY).agg(count("*").alias("plays"))
        )
        slot = col("slot")
        window_overlap = lit(self._length - self._slide)
        days = collect_days_in_ranges(
            batch_counts, slot - window_overlap, slot + window_overlap
        )
        previous_counts = self._slots.read(
            days, among=batch_counts.select(*SONG_KEY), before=batch_id
        )
        window_starts = array(
            *(slot - lit(i * self._slide) for i in range(self._length // self._slide))
        )
        totals = (
            batch_counts.withColumn("changed", lit(True))
            .unionByName(previous_counts, allowMissingColumns=True)
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start", *SONG_KEY)
            .agg(F.sum("plays").alias("plays"), F.max("changed").alias("changed"))
        )
        top_updated_songs = keep(self._chart(totals.filter("changed").drop("changed")))

        previous_rankings = self.table.read(
            among=top_updated_songs.select("window_start"), before=batch_id
        )
        candidates = (
            previous_rankings.unionByName(top_updated_songs)
            .groupBy("window_start", *SONG_KEY)
            .agg(F.max("plays").alias("plays"))
        )
        self.table.exchange(previous_rankings, self._chart(candidates), batch_id)
        self._slots.add(batch_counts, batch_id)

    def _chart(self, counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["window_start"], [desc("plays"), *SONG_KEY], self._size
        )
