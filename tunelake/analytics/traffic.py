"""Hourly load, error and latency metrics for monitoring and capacity planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    try_subtract,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import PAID, count_listeners, all_not_null
from tunelake.functions.payloads import event_millis
from tunelake.operators.intervals import count_active_at_starts, trailing_sums
from tunelake.operators.ordered import hourly

CURRENT_HOUR_WINDOW = range(1)
MAX_STREAM_SECONDS = 86_400
LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _hour_start(hour_col: str = "hour") -> Column:
    return clock.from_epoch_units(hour_col, clock.HOUR).alias("hour_start")


def listening_activity(listens: DataFrame) -> DataFrame:
    """Count plays and listeners for every hour of each day with at least one listen.

    Also includes plays over the trailing 24 hours and in the same hour of the previous week.
    """
    counts = {
        "plays": F.count("*"),
        "paid_plays": count_if(col("level") == PAID),
        "listeners": count_listeners(),
    }
    by_hour = listens.filter(all_not_null("ts")).groupBy(hourly().alias("hour"))
    hourly_counts = workspace.checkpoint(
        by_hour.agg(*(count.alias(name) for name, count in counts.items()))
    )

    day_starts = hourly_counts.select(
        (clock.floor_div("hour", 24) * 24).alias("midnight")
    ).distinct()
    hour_spine = day_starts.select(
        explode(sequence("midnight", col("midnight") + 23)).alias("hour")
    )
    sum_specs = {name: (name, CURRENT_HOUR_WINDOW) for name in counts}
    sum_specs |= {
        "plays_24h": ("plays", range(24)),
        "plays_week_before": ("plays", range(168, 169)),
    }
    series = hour_spine.join(
        trailing_sums(hourly_counts, "hour", sum_specs), "hour", "left"
    ).fillna(0)
    return series.select(
        _hour_start(), clock.is_weekend(_hour_start()).alias("weekend"), *sum_specs
    )


def calendar_plays(listens: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add hourly ``plays`` to the calendar dimension so dashboards can slice by its attributes."""
    plays = listens.groupBy(clock.hour_of("ts").alias("date")).agg(
        F.count("*").alias("plays")
    )
    return (
        calendar.join(plays, "date", "left")
        .select(*calendar.columns, "plays")
        .fillna({"plays": 0})
    )


def error_spikes(
    page_views: DataFrame, min_errors: int = 3, factor: int = 5
) -> DataFrame:
    """Compute the hourly server error rate and flag spikes.

    A spike has at least ``min_errors`` server errors and exceeds ``factor`` times the rate of the previous 24 hours.
    """
    status = col("status")
    counts = {
        "requests": F.count("*"),
        "client_errors": count_if(status.between(400, 499)),
        "server_errors": count_if(status.between(500, 599)),
    }
    by_hour = page_views.filter(all_not_null("ts", "status")).groupBy(
        hourly().alias("hour")
    )
    sum_specs = {name: (name, CURRENT_HOUR_WINDOW) for name in counts}
    sum_specs |= {
        "past_requests": ("requests", range(1, 25)),
        "past_errors": ("server_errors", range(1, 25)),
    }
    series = trailing_sums(
        by_hour.agg(*(count.alias(name) for name, count in counts.items())),
        "hour",
        sum_specs,
    )

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18, 0)")

    exceeds_threshold = (
        to_decimal("server_errors") * to_decimal("past_requests")
        > to_decimal("past_errors") * to_decimal("requests") * factor
    )
    return series.filter(col("requests") > 0).select(
        _hour_start(),
        *counts,
        try_divide("server_errors", "requests").alias("error_rate"),
        try_divide("past_errors", "past_requests").alias("baseline_rate"),
        ((col("server_errors") >= min_errors) & exceeds_threshold).alias("spike"),
    )


def peak_concurrency(listens: DataFrame) -> DataFrame:
    """Return the peak number of concurrent streams per hour and the first second it is reached."""
    duration = col("duration")
    streams = (
        listens.filter(
            all_not_null("ts") & (duration > 0) & (duration <= MAX_STREAM_SECONDS)
        )
        .withColumn("start", clock.to_epoch_units("ts", clock.SECOND))
        .select("start", (col("start") + ceil(duration)).alias("end"))
    )
    by_hour = count_active_at_starts(streams, clock.HOUR // clock.SECOND).groupBy(
        "period"
    )
    peak = F.max(struct("running", (-col("at")).alias("earliness")))
    return by_hour.agg(F.sum("started").alias("started"), peak.alias("peak")).select(
        _hour_start("period"),
        "started",
        col("peak.running").alias("peak_streams"),
        clock.from_epoch_units(-col("peak.earliness"), clock.SECOND).alias("peak_at"),
    )


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Summarize the lag between event time and broker arrival time per topic and arrival hour."""
    lag = try_subtract(
        clock.to_epoch_units("timestamp", clock.MILLISECOND), event_millis(col("value"))
    )
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    # Aggregates skip messages without an event time; filtering first would parse each payload twice.
    return (
        messages.select(
            "topic", clock.hour_of("timestamp").alias("hour_start"), lag.alias("lag")
        )
        .groupBy("topic", "hour_start")
        .agg(
            F.count("lag").alias("messages"),
            F.min("lag").alias("min_ms"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max("lag").alias("max_ms"),
        )
        .filter(col("messages") > 0)
    )
