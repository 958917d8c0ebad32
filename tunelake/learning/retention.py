"""Churn and upgrade prediction.

Both models build user features from the period before a cutoff and predict the outcome in the period after it.
Training uses the same windows shifted back one period, so data at or after the cutoff can't leak into the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import (
    FREE,
    PAID,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_known_user,
    all_not_null,
)
from tunelake.learning.common import ModelResult, fit_probability, evaluate_ranking

PERIOD = timedelta(days=14)
_TREND_PRIOR_USERS = 1000


def _events_around_cutoff(
    events: DataFrame, cutoff: datetime, period: timedelta
) -> DataFrame:
    """Return known users' events within one period of the cutoff, with ``age`` in days for those before it."""
    age = clock.seconds_between("ts", clock.at(cutoff)) / clock.DAY.total_seconds()
    window_events = events.filter(
        is_known_user()
        & clock.in_time_range(events, "ts", cutoff - period, cutoff + period)
    )
    return window_events.withColumn("age", when(col("ts") < clock.at(cutoff), age))


def _active_days() -> Column:
    """Count the days with an event before the cutoff, using a bitmask instead of a distinct count."""
    return bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("long"), col("age").cast("int")))
    )


def _fit_and_predict(
    build_examples: Callable[[datetime], DataFrame],
    cutoff: datetime,
    period: timedelta,
    features: Sequence[Column],
    activity_col: str,
    label_col: str,
    drift: float = 0.0,
) -> ModelResult:
    score = fit_probability(build_examples(cutoff - period), features, label_col, drift)
    predictions = workspace.checkpoint(
        build_examples(cutoff).withColumn("score", score)
    )
    return ModelResult(
        predictions.select("userid", activity_col, label_col, "score"),
        evaluate_ranking(predictions, label_col),
    )


def _estimate_churn_drift(
    listens: DataFrame, cutoff: datetime, period: timedelta
) -> float:
    """Estimate the drift in churn log odds over one period, which occurs as the user base matures.

    The training labels are one period old. Inactivity over half a period can be measured both at the training
    cutoff and half a period later, so the trend between those two measurements is extrapolated.
    """

    def measure_inactivity(as_of: datetime) -> tuple[float, int]:
        window_events = listens.filter(
            is_known_user()
            & clock.in_time_range(listens, "ts", as_of - period, as_of + period / 2)
        )
        is_before = col("ts") < clock.at(as_of)
        users = window_events.groupBy("userid").agg(
            bool_or(is_before).alias("active"), bool_and(is_before).alias("silent")
        )
        num_active, num_churned = users.agg(
            count_if("active"), count_if("silent")
        ).first()
        return (
            math.log((num_churned + 0.5) / (num_active - num_churned + 0.5)),
            num_active,
        )

    (train_log_odds, num_users), (recent_log_odds, _) = measure_inactivity(
        cutoff - period
    ), measure_inactivity(cutoff - period / 2)
    return (
        2
        * (recent_log_odds - train_log_odds)
        * num_users
        / (num_users + _TREND_PRIOR_USERS)
    )


def predict_churn(
    listens: DataFrame, cutoff: datetime, period: timedelta = PERIOD
) -> ModelResult:
    """Predict the probability that a recently active listener has no listens in the next period.

    The baseline ranks users by the time since their last listen.
    """
    age = col("age")

    def build_examples(as_of: datetime) -> DataFrame:
        by_user = _events_around_cutoff(listens, as_of, period).groupBy("userid")
        return by_user.agg(
            count(age).alias("recent_plays"),
            F.min(age).alias("baseline"),
            F.max(age).alias("first_seen"),
            _active_days().alias("active_days"),
            count_if(all_not_null("age") & (col("level") == PAID)).alias("paid_plays"),
            bool_and(all_not_null("age")).alias("churned"),
        ).filter(col("recent_plays") > 0)

    features = [
        col("baseline"),
        log1p("baseline"),
        col("first_seen"),
        log("recent_plays"),
        log("active_days"),
        col("paid_plays") / col("recent_plays"),
        # Interaction term: inactivity is a stronger churn signal for regular listeners.
        col("baseline") * log("active_days"),
    ]
    drift = _estimate_churn_drift(listens, cutoff, period)
    return _fit_and_predict(
        build_examples, cutoff, period, features, "recent_plays", "churned", drift
    )


def predict_upgrade(
    page_views: DataFrame, cutoff: datetime, period: timedelta = PERIOD
) -> ModelResult:
    """Predict the probability that a user last seen on the free plan submits an upgrade in the next period.

    The baseline ranks users by their number of recent views.
    """
    is_recent = all_not_null("age", "level")
    page = col("page")

    def build_examples(as_of: datetime) -> DataFrame:
        by_user = _events_around_cutoff(page_views, as_of, period).groupBy("userid")
        examples = by_user.agg(
            count_if(is_recent).alias("recent_views"),
            F.max(when(is_recent, struct("ts", "level"))).alias("latest"),
            F.min("age").alias("silent_days"),
            _active_days().alias("active_days"),
            count_if(is_recent & (page == UPGRADE_PAGE)).alias("upgrade_views"),
            (count_if(~all_not_null("age") & (page == SUBMIT_UPGRADE_PAGE)) > 0).alias(
                "upgraded"
            ),
        )
        return examples.filter(col("latest.level") == FREE).withColumn(
            "baseline", col("recent_views")
        )

    features = [
        log("recent_views"),
        log("active_days"),
        col("silent_days"),
        log1p("upgrade_views"),
    ]
    return _fit_and_predict(
        build_examples, cutoff, period, features, "recent_views", "upgraded"
    )
