"""Forecasting of next week's hourly plays per subscription level."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hour,
    least,
    lit,
    log1p,
    percentile,
    pmod,
    sequence,
    try_divide,
    weekday,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import FREE, PAID, all_not_null
from tunelake.learning.common import ModelResult

HOURS_PER_DAY, HOURS_PER_WEEK = 24, 168
_TREND_HALF_LIFE_DAYS = 7
_PATTERN_HALF_LIFE_DAYS = 28
_TREND_DAMPING = 0.7
# Play count at which a level's own seasonality has the same weight as the smoother pooled seasonality.
_SEASONALITY_PRIOR_PLAYS = 1_000_000
# An hour is a burst if its plays exceed factor * (upper quartile for that hour of day) + margin.
_BURST_FACTOR, _BURST_MARGIN = 3, 20
# Scale factor for quantile weights, which must be integers.
_WEIGHT_STEPS = 1 << 20


@workspace.tidy
def forecast_hourly_plays(listens: DataFrame, cutoff: datetime) -> ModelResult:
    """Forecast the week starting at ``cutoff`` as each level's trend times its weekly seasonality.

    Uses the full history but downweights older hours, sparse days and unusually high counts, making the forecast
    robust to bad timestamps and bursts of replayed events. Events are aggregated by hour first, so later steps
    process only 48 rows per day. The baseline repeats the previous week.
    """
    step = clock.floor_div(
        clock.to_epoch_units("ts", clock.SECOND)
        - clock.to_epoch_units(clock.at(cutoff), clock.SECOND),
        3600,
    )
    plays = listens.filter(all_not_null("ts") & col("level").isin(FREE, PAID))
    counts = workspace.materialize(
        plays.groupBy("level", step.alias("step")).agg(count("*").alias("actual"))
    )
    history = workspace.materialize(
        _weighted_history(counts.filter(col("step") < 0), cutoff)
    )
    seasonality = workspace.materialize(_fit_weekly_seasonality(history))
    trend = _fit_trend(history.join(seasonality, ["level", "slot"]))

    days_ahead = col("step") / HOURS_PER_DAY - col("centre")
    volume = greatest(
        col("volume") + _TREND_DAMPING * col("slope") * days_ahead, lit(0.0)
    )
    last_week = counts.select("level", col("step") + HOURS_PER_WEEK, "actual").toDF(
        "level", "step", "baseline"
    )
    forecast = workspace.materialize(
        _build_hourly_grid(
            listens.sparkSession.range(0, 7, 1, 1).toDF("day"), counts, cutoff
        )
        .join(last_week, ["level", "step"], "left")
        .fillna({"baseline": 0})
        .join(seasonality, ["level", "slot"], "left")
        .join(trend, "level", "left")
        .withColumn("forecast", volume * coalesce("factor", lit(1.0)))
    )
    errors = (
        avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    return ModelResult(
        forecast.select("level", "hour_start", "actual", "forecast"),
        forecast.agg(*errors).first().asDict(),
    )


def _build_hourly_grid(
    days: DataFrame, counts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return zero-filled play counts for every level and hour of the given days.

    ``day`` and ``step`` are offsets from the cutoff in days and hours. ``slot`` is the hour of the week, and
    ``hour_start`` is that slot's timestamp in the forecast week.
    """
    first_step = col("day") * HOURS_PER_DAY
    slot = pmod("step", lit(HOURS_PER_WEEK))
    return (
        days.withColumn(
            "step", explode(sequence(first_step, first_step + HOURS_PER_DAY - 1))
        )
        .withColumn("level", explode(lit([FREE, PAID])))
        .join(counts, ["level", "step"], "left")
        .fillna({"actual": 0})
        .withColumns(
            {"slot": slot, "hour_start": clock.at(cutoff) + lit(clock.HOUR) * slot}
        )
    )


def _decay_weight(half_life_days: int) -> Column:
    return F.pow(2.0, col("day") / half_life_days)


def _weighted_quantile(col_name: str, q: float, weight: Column) -> Column:
    return percentile(
        col_name,
        lit(q),
        ceil(_WEIGHT_STEPS * weight * _decay_weight(_PATTERN_HALF_LIFE_DAYS)),
    )


def _weighted_history(counts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return every hour of each day with plays, with a reliability weight (``trust``) from 0 to 1.

    A day's ``fullness`` is the sum of its log hourly play counts, so a single burst has little effect on it.
    Days far below the median are assumed to contain only spurious events.
    """
    day = clock.floor_div("step", HOURS_PER_DAY).alias("day")
    days = counts.groupBy(day).agg(F.sum(log1p("actual")).alias("fullness"))
    (median_activity,) = days.agg(
        _weighted_quantile("fullness", 0.5, col("fullness"))
    ).first()
    day_weight = F.pow(
        least(col("fullness") / (0.6 * (median_activity or 1)), lit(1.0)), 4
    )
    hours = _build_hourly_grid(
        days.select("day", day_weight.alias("trust")), counts, cutoff
    ).withColumn("hour", hour("hour_start"))

    burst_threshold = (
        _BURST_FACTOR * _weighted_quantile("actual", 0.75, col("trust")) + _BURST_MARGIN
    )
    thresholds = hours.groupBy("level", "hour").agg(burst_threshold.alias("ceiling"))
    burst_discount = F.pow(col("ceiling") / greatest("actual", "ceiling"), 2)
    return hours.join(thresholds, ["level", "hour"]).withColumn(
        "trust", col("trust") * burst_discount
    )


def _fit_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Estimate the seasonal ``factor`` for each level and slot, relative to an average hour.

    The pooled seasonality is a day-of-week factor times an hour-of-day factor for weekdays or weekends.
    """
    weight = col("trust") * _decay_weight(_PATTERN_HALF_LIFE_DAYS)
    slots = history.groupBy("level", "slot", "hour_start").agg(
        F.sum(weight * col("actual")).alias("plays"), F.sum(weight).alias("hours")
    )

    def mean_by(*partition_cols: Column | str) -> Column:
        return try_divide(
            *(
                F.sum(name).over(Window.partitionBy(*partition_cols))
                for name in ("plays", "hours")
            )
        )

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(1.0))

    is_weekend = clock.is_weekend("hour_start")
    overall_mean = lit(slots.agg(try_divide(F.sum("plays"), F.sum("hours"))).first()[0])
    weekday_factor = safe_ratio(
        mean_by(weekday(clock.day_of("hour_start"))), overall_mean
    )
    pooled_factor = weekday_factor * safe_ratio(
        mean_by(is_weekend, hour("hour_start")), mean_by(is_weekend)
    )
    level_factor = safe_ratio(try_divide("plays", "hours"), mean_by("level"))
    level_plays = F.sum("plays").over(Window.partitionBy("level"))
    level_weight = level_plays / (level_plays + _SEASONALITY_PRIOR_PLAYS)
    return slots.select(
        "level",
        "slot",
        (level_weight * level_factor + (1 - level_weight) * pooled_factor).alias(
            "factor"
        ),
    )


def _fit_trend(history: DataFrame) -> DataFrame:
    """Fit a linear trend to each level's deseasonalised plays, returning ``volume`` at day ``centre`` and ``slope``."""
    day = col("step") / HOURS_PER_DAY
    plays = col("actual") / col("factor")
    weight = col("trust") * col("factor") * _decay_weight(_TREND_HALF_LIFE_DAYS)

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    # Regularise by adding to the variance, so that only a day or two of history can't produce a steep slope.
    slope = (mean(day * plays) - mean(day) * mean(plays)) / (
        mean(day * day) - mean(day) ** 2 + 4
    )
    by_level = history.filter(weight > 0).groupBy("level")
    return by_level.agg(
        mean(day).alias("centre"), mean(plays).alias("volume"), slope.alias("slope")
    )
