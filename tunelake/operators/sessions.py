"""Sessionize each key's events by inactivity gap."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tunelake.functions import clock

# Maps a column to an aggregate function that can be reapplied to partial results: F.sum, F.min or F.max.
Measures = Mapping[str, Callable[[str], Column]]


def _span_aggregations(
    start_col: str, end_col: str, measures: Measures
) -> list[Column]:
    measure_aggs = (agg_fn(name).alias(name) for name, agg_fn in measures.items())
    return [
        F.min(start_col).alias("started_at"),
        F.max(end_col).alias("ended_at"),
        *measure_aggs,
    ]


def event_spans(
    events: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Pre-aggregate events into one span per key and time bucket of length ``gap``.

    Events in the same bucket always share a session, so a plain aggregation with a map-side combine suffices.
    The number of spans per key is bounded by the time range rather than the event count.
    """
    buckets = events.groupBy(*keys, clock.to_epoch_units("ts", gap).alias("_period"))
    return buckets.agg(*_span_aggregations("ts", "ts", measures)).drop("_period")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart. ``number`` indexes the results from 1."""
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("started_at") - previous_max_end > lit(gap), lit(True)
    )
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("number", count_if("_opens").over(key_window).cast("int"))
        .groupBy(*keys, "number")
        .agg(*_span_aggregations("started_at", "ended_at", measures))
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Return one row per session: a maximal run of a key's events with consecutive ``ts`` at most ``gap`` apart."""
    return merge_spans(event_spans(events, keys, gap, measures), keys, gap, measures)
