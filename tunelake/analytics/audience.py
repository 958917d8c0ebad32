"""Audience metrics: demographics, devices, active users, retention and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tunelake.functions import clock
from tunelake.functions.events import (
    FREE,
    PAID,
    count_listeners,
    is_known_user,
    all_not_null,
)
from tunelake.functions.text import parse_user_agent
from tunelake.operators.history import drop_redundant_observations
from tunelake.operators.ordered import hourly, with_previous
from tunelake.plans.subscriptions import level_observations

CUBE_DIMENSIONS = ("state", "gender", "level")
CUBE_COLUMNS = (*CUBE_DIMENSIONS, "userId", "songDuration")
ACTIVITY_WINDOWS = (1, 7, 28)


def audience_cube(streams: DataFrame) -> DataFrame:
    """Aggregate streams, listeners and seconds for every combination of state, gender and level, with subtotals.

    Rows are pre-aggregated per user, so the cube's eightfold expansion applies to users rather than streams.
    """
    seconds = F.sum(coalesce("songDuration", lit(0.0)) * col("copies"))
    user_totals = streams.groupBy(*CUBE_DIMENSIONS, "userId").agg(
        F.sum("copies").alias("streams"), seconds.alias("seconds")
    )
    cube = user_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("streams").alias("streams"),
        count_listeners().alias("listeners"),
        F.sum("seconds").alias("seconds"),
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, "streams", "listeners", "seconds")


def agent_families(listens: DataFrame) -> DataFrame:
    """Count plays, listeners and distinct user agents per browser, operating system and device."""
    play_counts = listens.groupBy("useragent", "userid").count()
    family_columns = parse_user_agent("useragent")
    return (
        play_counts.withColumns(family_columns)
        .groupBy(*family_columns)
        .agg(
            F.sum("count").alias("plays"),
            count_listeners().alias("listeners"),
            count_distinct("useragent").alias("agents"),
        )
    )


def rolling_active_users(listens: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for every day with a listener.

    For each date, only a user's most recent active day contributes. This avoids double counting, so the
    windows are sums over a small table of (day, days until the user's next visit) instead of distinct counts.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    user_window = Window.partitionBy("userid").orderBy("day")
    active_days = (
        listens.filter(is_known_user() & all_not_null("ts"))
        .select("userid", clock.day_of("ts").alias("day"))
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(user_window), "day"), lit(max_window_days)
            ).alias("latest_for"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
    )
    days_since_active = col("age")
    user_count = col("count")
    return (
        active_days.groupBy(active_days.columns)
        .count()
        .withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("day", days_since_active).alias("event_day"))
        .agg(
            *(
                F.sum(when(days_since_active < days, user_count)).alias(
                    f"active_{days}d"
                )
                for days in ACTIVITY_WINDOWS
            ),
            F.sum(
                when((days_since_active == 0) & col("is_first"), user_count).otherwise(
                    0
                )
            ).alias("new_users"),
        )
        .filter(all_not_null("active_1d"))
        .withColumn("stickiness", col("active_1d") / col(f"active_{max_window_days}d"))
    )


def cohort_retention(listens: DataFrame) -> DataFrame:
    """Compute the share of listeners in each weekly sign-up cohort who are active in each week since sign-up."""
    registration_millis = F.min("registered").over(Window.partitionBy("userid"))
    user_weeks = (
        listens.filter(is_known_user())
        .groupBy("userid", clock.week_of("ts").alias("week"))
        .agg(F.min("registration").alias("registered"))
        .withColumn(
            "cohort_week",
            clock.week_of(
                clock.instant_to_utc(clock.instant_from_millis(registration_millis))
            ),
        )
        .withColumn(
            "stands_for_user",
            row_number().over(Window.partitionBy("userid").orderBy("week")) == 1,
        )
    )
    return (
        user_weeks.groupBy("cohort_week", "week")
        .agg(
            count("*").alias("active_users"), count_if("stands_for_user").alias("users")
        )
        .select(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
            F.sum("users").over(Window.partitionBy("cohort_week")).alias("cohort_size"),
            "active_users",
        )
        .filter(col("week_number") >= 0)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def subscriber_movement(listens: DataFrame) -> DataFrame:
    """Count daily upgrades, downgrades and new subscribers, with a running total of paying users."""
    valid_listens = listens.filter(
        is_known_user() & all_not_null("ts") & col("level").isin(FREE, PAID)
    )
    observations = level_observations(
        drop_redundant_observations(
            valid_listens.select("userid", "ts", "level"), ["userid"]
        )
    )
    is_paid = col("level") == PAID
    previous_level = col("previous.level")
    daily_changes = (
        with_previous(observations, ["userid"], ["ts"], hourly())
        .groupBy(clock.day_of("ts").alias("event_day"))
        .agg(
            count_if(is_paid & (previous_level == FREE)).alias("upgrades"),
            count_if(~is_paid & (previous_level == PAID)).alias("downgrades"),
            count_if(is_paid & previous_level.isNull()).alias("new_paid"),
        )
    )
    # The unpartitioned window is safe because its input has only one row per calendar day.
    net_change = col("new_paid") + col("upgrades") - col("downgrades")
    return daily_changes.withColumn(
        "paid_users", F.sum(net_change).over(Window.orderBy("event_day"))
    )
