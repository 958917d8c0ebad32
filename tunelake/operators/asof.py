"""Temporal joins: backward and forward as-of joins, and point-in-time version lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    explode,
    last,
    struct,
    when,
)

from tunelake.functions import clock
from tunelake.functions.events import all_not_null
from tunelake.operators.ordered import with_running_aggregate


def join_as_of(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    forward: bool = False,
    within: timedelta | None = None,
    ts_column: str = "ts",
) -> DataFrame:
    """Add a ``match`` struct to distinct probe rows: the key's latest candidate at or before their time, or null.

    With ``forward``, match the earliest candidate at or after that time. ``within`` limits the time difference.
    Timestamp ties are broken by the smallest values in the remaining columns. Both sides are unioned into one
    timeline and scanned in a single pass, so no probe is ever paired with more than one candidate.
    """
    value_columns = [
        column for column in candidates.columns if column not in (*keys, ts_column)
    ]
    position = (
        clock.to_epoch_units(ts_column, clock.MICROSECOND) * (-1 if forward else 1)
    ).alias("_position")
    candidate_struct = struct(position, ts_column, *value_columns).alias("_offer")
    candidate_rows = (
        candidates.filter(all_not_null(*keys, ts_column))
        .distinct()
        .select(*keys, position, candidate_struct)
    )
    probe_rows = probes.select("*", position)
    if within is None:
        matched = _match_latest_candidate(probe_rows, candidate_rows, keys)
    else:
        matched = _match_latest_candidate_within(
            probe_rows, candidate_rows, keys, within // clock.MICROSECOND
        )
    return matched.select(
        *probes.columns, col("match").dropFields("_position").alias("match")
    )


def _match_latest_candidate(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match with unbounded lookback by forward-filling the latest candidate across hourly buckets."""
    candidates = candidates.groupBy(*keys, "_position").agg(
        F.min("_offer").alias("_offer")
    )
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    hour = clock.floor_div("_position", clock.HOUR // clock.MICROSECOND)
    matched = with_running_aggregate(
        timeline, keys, ["_position"], hour, F.max, {"match": "_offer"}
    )
    return matched.filter(col("_offer").isNull())


def _match_latest_candidate_within(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Match within ``tolerance`` microseconds, searching the current and previous time buckets of that width."""
    bucket = clock.floor_div("_position", max(tolerance, 1))
    bucketed_probes = probes.withColumn("_period", explode(array(bucket - 1, bucket)))
    window = Window.partitionBy(*keys, "_period").orderBy(
        "_position", desc_nulls_last("_offer")
    )
    latest = last("_offer", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = col("_position") - col("match._position") <= tolerance
    return (
        bucketed_probes.unionByName(
            candidates.withColumn("_period", bucket), allowMissingColumns=True
        )
        .withColumn("match", latest)
        .filter(col("_offer").isNull())
        .groupBy(probes.columns)
        .agg(F.max(when(within_tolerance, col("match"))).alias("match"))
    )


def versions_valid_on(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    valid_from: str,
    valid_to: str,
) -> DataFrame:
    """Return the versions with ``valid_from <= day < valid_to`` for each ``key`` and ``day`` in ``events``.

    The range condition is evaluated once per key and day instead of once per event. Events can then be
    equi-joined to the result on both columns, which also spreads a skewed key across its days.
    """
    days = events.select(key, day).filter(all_not_null(key, day)).distinct()
    nonempty_versions = versions.filter(col(valid_from) < col(valid_to))
    return days.join(nonempty_versions, key).filter(
        (col(valid_from) <= col(day)) & (col(day) < col(valid_to))
    )
