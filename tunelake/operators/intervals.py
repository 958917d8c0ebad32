"""Sweep-line interval counts and trailing sums that avoid self-joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tunelake.functions.clock import floor_div


def _endpoints(start: Column, end: Column) -> Column:
    def make_endpoint(position: Column, opens: int) -> Column:
        return struct(
            position.alias("at"),
            lit(opens).alias("opens"),
            lit(1 - opens).alias("closes"),
        )

    return inline(array(make_endpoint(start, 1), make_endpoint(end, 0)))


def overlapping_pairs(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Count the ``overlapping_pairs`` of half-open date intervals for each key."""
    endpoints = (
        intervals.filter(col(start_col) < col(end_col))
        .select(key, _endpoints(col(start_col), col(end_col)))
        .groupBy(key, "at")
        .agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
    )
    opens = col("opens")
    already_open = (
        F.sum(opens - col("closes")).over(Window.partitionBy(key).orderBy("at")) - opens
    )
    new_pairs = opens * already_open + floor_div(opens * (opens - 1), 2)
    return (
        endpoints.withColumn("pairs", new_pairs)
        .groupBy(key)
        .agg(F.sum("pairs").alias("overlapping_pairs"))
    )


def count_active_at_starts(intervals: DataFrame, period: int) -> DataFrame:
    """Count the integer intervals ``[start, end)`` that are active (``running``) at each start point (``at``).

    ``started`` counts the intervals that begin at that point. Intervals are split at multiples of ``period``,
    so each period is swept independently over at most ``period`` points.
    """
    periods = sequence(floor_div("start", period), floor_div(col("end") - 1, period))
    period_start = col("period") * period
    endpoints = (
        intervals.withColumn("period", explode(periods))
        .select(
            "period",
            "start",
            _endpoints(
                greatest("start", period_start), least("end", period_start + period)
            ),
        )
        .groupBy("period", "at")
        .agg(
            F.sum(col("opens") - col("closes")).alias("change"),
            count_if(col("at") == col("start")).alias("started"),
        )
    )
    active_count = F.sum("change").over(Window.partitionBy("period").orderBy("at"))
    return endpoints.select(
        "period", "at", "started", active_count.alias("running")
    ).filter(col("started") > 0)


def trailing_sums(
    series: DataFrame, step_col: str, sum_specs: Mapping[str, tuple[str, range]]
) -> DataFrame:
    """Compute trailing sums over a sparse series. ``sum_specs`` maps output names to (column, lag range).

    Each row is exploded to the later steps it contributes to, which avoids a global sort.
    The result has one row for each of those steps.
    """
    lags = sorted({lag for _, lag_range in sum_specs.values() for lag in lag_range})
    exploded = series.withColumn("_back", explode(lit(lags)))
    return exploded.groupBy((col(step_col) + col("_back")).alias(step_col)).agg(
        *(
            F.sum(
                when(
                    col("_back").between(lag_range[0], lag_range[-1]), col(column)
                ).otherwise(0)
            ).alias(name)
            for name, (column, lag_range) in sum_specs.items()
        )
    )
