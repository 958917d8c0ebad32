"""Reports that detect possible account attacks and account sharing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tunelake.functions.events import is_known_user, all_not_null
from tunelake.functions.geo import great_circle_km
from tunelake.operators.asof import join_as_of
from tunelake.operators.ordered import hourly, with_previous
from tunelake.operators.sessions import sessionize


def failed_login_bursts(
    logins: DataFrame, gap: timedelta = timedelta(minutes=5), min_failures: int = 5
) -> DataFrame:
    """Detect bursts of failed logins at most ``gap`` apart, flagging those followed by a success within ``gap``."""
    attempts = logins.filter(is_known_user() & all_not_null("ts"))
    failures, successes = (
        attempts.filter(col("success") == ok).select("userid", "ts")
        for ok in (False, True)
    )
    sessions = sessionize(
        failures.distinct().withColumn("failures", lit(1)),
        ["userid"],
        gap,
        {"failures": F.sum},
    )
    bursts = sessions.filter(col("failures") >= min_failures).withColumn(
        "ts", col("ended_at")
    )
    return join_as_of(bursts, successes, ["userid"], forward=True, within=gap).select(
        "userid",
        "started_at",
        "ended_at",
        "failures",
        col("match").isNotNull().alias("then_succeeded"),
    )


def impossible_travel(
    listens: DataFrame,
    within: timedelta = timedelta(minutes=30),
    threshold_km: float = 500,
) -> DataFrame:
    """Find users with consecutive listens more than ``threshold_km`` apart and a time gap of at most ``within``."""
    point_cols = ["ts", "lat", "lon"]
    points = (
        listens.filter(is_known_user() & all_not_null(*point_cols))
        .select("userid", *point_cols)
        .distinct()
    )
    distance = great_circle_km(
        *map(col, ("previous.lat", "previous.lon", "lat", "lon"))
    )
    return (
        with_previous(points, ["userid"], point_cols, hourly())
        .withColumn("km", distance)
        .filter(
            (col("ts") - col("previous.ts") <= lit(within)) & (col("km") > threshold_km)
        )
        .groupBy("userid")
        .agg(
            count("*").alias("jumps"),
            F.max("km").alias("max_km"),
            F.min("ts").alias("first_jump_at"),
        )
    )
