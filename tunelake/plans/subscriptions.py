"""Subscription history at timestamp granularity, without the user dimension's empty and overlapping periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunelake import workspace
from tunelake.functions.events import is_known_user, all_not_null
from tunelake.operators.history import number_runs, build_run_segments


def level_observations(events: DataFrame) -> DataFrame:
    """Return one level per user and timestamp. Conflicts resolve to the maximum, so ``paid`` overrides ``free``."""
    valid_events = events.filter(is_known_user() & all_not_null("ts", "level"))
    return valid_events.groupBy("userid", "ts").agg(F.max("level").alias("level"))


def build_subscription_periods(events: DataFrame) -> DataFrame:
    """Return one row per consecutive run of the same level for a user. Each user's periods are contiguous."""
    segments = workspace.materialize(
        build_run_segments(level_observations(events), ["userid"], "level")
    )
    return number_runs(segments, ["userid"], "level").select(
        "userid",
        (col("run") + 1).cast("int").alias("version"),
        "level",
        col("first_ts").alias("valid_from"),
        col("next.first_ts").alias("valid_to"),
        col("next").isNull().alias("is_current"),
        "observations",
    )
