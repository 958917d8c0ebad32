"""Anomaly detection for stream farming, account sharing and account takeover.

There are no labels, so each signal is converted to a robust z-score relative to the median account. Each abuse
type is scored as the mean of its two highest z-scores, so a single outlying signal can't flag an account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
)

from tunelake import workspace
from tunelake.analytics.security import failed_login_bursts, impossible_travel
from tunelake.functions import clock
from tunelake.functions.events import is_known_user, all_not_null
from tunelake.learning.common import ModelResult
from tunelake.operators.combine import union
from tunelake.operators.ordered import hourly, with_previous

# Abuse type -> signal -> minimum standard deviation, which applies when nearly all accounts have the same value.
SIGNALS = {
    "farming": {
        "log_peak_daily_plays": 0.5,
        "peak_daily_hours": 3.0,
        "top_artist_share": 0.08,
        "rapid_share": 0.08,
    },
    "sharing": {
        "overlap_share": 0.03,
        "jump_share": 0.02,
        "log_peak_daily_devices": 0.35,
    },
    "takeover": {
        "log_failed_logins": 0.6,
        "log_cracked_bursts": 0.2,
        "log_account_changes": 0.7,
    },
}
FLAG_THRESHOLD = 3.0
ACCOUNT_PAGES = ("Settings", "Submit Downgrade", "Cancel")

_RAPID_SECONDS = 45
# Added to the denominator of each share so that accounts with few plays don't get extreme values.
_SMOOTHING_PLAYS = 20
_MAX_DEVIATION = 5.5


def _smoothed_share(count: Column, total: Column) -> Column:
    return count / (total + _SMOOTHING_PLAYS)


def _daily_peaks(plays: DataFrame) -> DataFrame:
    hour_bit = call_function("shiftleft", lit(1), hour("ts"))
    by_device = plays.groupBy("userid", clock.day_of("ts").alias("day"), "device")
    return (
        by_device.agg(F.count("*").alias("plays"), bit_or(hour_bit).alias("hours"))
        .groupBy("userid", "day")
        .agg(
            F.sum("plays").alias("plays"),
            bit_or("hours").alias("hours"),
            F.count("*").alias("devices"),
        )
        .groupBy("userid")
        .agg(
            F.sum("plays").alias("plays"),
            log(F.max("plays")).alias("log_peak_daily_plays"),
            F.max(bit_count("hours")).alias("peak_daily_hours"),
            log(F.max("devices")).alias("log_peak_daily_devices"),
        )
    )


def _artist_concentration(plays: DataFrame) -> DataFrame:
    by_user = (
        plays.filter(all_not_null("artist"))
        .groupBy("userid", "artist")
        .count()
        .groupBy("userid")
    )
    return by_user.agg(
        _smoothed_share(F.max("count"), F.sum("count")).alias("top_artist_share")
    )


def _play_timing_signals(plays: DataFrame) -> DataFrame:
    """Compute each user's share of rapid plays within a session and of overlapping plays across sessions."""
    play_times = plays.select("userid", "ts", "sessionid", "duration")
    lagged_plays = with_previous(play_times, ["userid"], ["ts", "sessionid"], hourly())
    gap = clock.seconds_between("previous.ts", "ts")
    same_session = col("sessionid") == col("previous.sessionid")
    return lagged_plays.groupBy("userid").agg(
        _smoothed_share(
            count_if(same_session & (gap < _RAPID_SECONDS)), F.count("*")
        ).alias("rapid_share"),
        _smoothed_share(
            count_if(~same_session & (gap < col("previous.duration"))), F.count("*")
        ).alias("overlap_share"),
    )


def account_signals(
    listens: DataFrame, page_views: DataFrame, logins: DataFrame
) -> DataFrame:
    """Compute ``plays`` and all :data:`SIGNALS` for each account in any input table, deduplicating replayed events."""
    is_valid = is_known_user() & all_not_null("ts")
    device_hash = xxhash64("useragent", "city")
    plays = workspace.materialize(
        listens.filter(is_valid)
        .groupBy("userid", "ts", "sessionid")
        .agg(
            F.max("artist").alias("artist"),
            F.max("duration").alias("duration"),
            F.max(device_hash).alias("device"),
        )
    )

    def compute_log_count(
        events: DataFrame, condition: Column, output_col: str
    ) -> DataFrame:
        count = count_distinct(when(condition, col("ts")))
        return (
            events.filter(is_valid)
            .groupBy("userid")
            .agg(log1p(count).alias(output_col))
        )

    log_successful_bursts = log1p(count_if("then_succeeded")).alias(
        "log_cracked_bursts"
    )
    signals = union(
        [
            _daily_peaks(plays),
            _artist_concentration(plays),
            _play_timing_signals(plays),
            impossible_travel(listens).select("userid", "jumps"),
            compute_log_count(logins, ~col("success"), "log_failed_logins"),
            compute_log_count(
                page_views, col("page").isin(*ACCOUNT_PAGES), "log_account_changes"
            ),
            failed_login_bursts(logins).groupBy("userid").agg(log_successful_bursts),
        ]
    )
    accounts = (
        signals.groupBy("userid")
        .agg(*(F.max(name).alias(name) for name in signals.columns[1:]))
        .fillna(0)
    )
    # Adjust for activity, since heavy users legitimately open their settings and mistype passwords more often.
    expected_log_count = log1p(col("plays") / 100)
    adjusted = {
        name: col(name) - expected_log_count
        for name in ("log_failed_logins", "log_account_changes")
    }
    return accounts.withColumns(
        {**adjusted, "jump_share": _smoothed_share(col("jumps"), col("plays"))}
    ).drop("jumps")


def detect_abusive_accounts(
    listens: DataFrame, page_views: DataFrame, logins: DataFrame
) -> ModelResult:
    """Return each account's score per abuse type, the maximum as ``score``, and its anomalous signals."""
    accounts = workspace.checkpoint(account_signals(listens, page_views, logins))
    min_stddevs = {
        name: stddev for signals in SIGNALS.values() for name, stddev in signals.items()
    }
    # In a normal distribution, the 0.841 quantile is one standard deviation above the median.
    quantiles = accounts.agg(
        *(percentile_approx(name, [0.5, 0.841]) for name in min_stddevs)
    ).first()

    def standardize(name: str, quantile_pair: list[float] | None) -> Column:
        median, upper_quantile = quantile_pair or (0, 0)
        z_score = (col(name) - median) / max(upper_quantile - median, min_stddevs[name])
        return least(greatest(z_score, lit(0.0)), lit(_MAX_DEVIATION))

    def score_abuse_type(abuse_type: str) -> Column:
        sorted_z_scores = sort_array(array(*SIGNALS[abuse_type]), asc=False)
        return (sorted_z_scores[0] + sorted_z_scores[1]) / 2

    scores = {
        f"{abuse_type}_score": score_abuse_type(abuse_type) for abuse_type in SIGNALS
    }
    max_score = greatest(*scores)
    top_type = coalesce(
        *(
            when(col(f"{abuse_type}_score") == max_score, abuse_type)
            for abuse_type in SIGNALS
        )
    )
    scored_accounts = (
        accounts.withColumns(
            {
                name: standardize(name, pair)
                for name, pair in zip(min_stddevs, quantiles)
            }
        )
        .withColumns(scores)
        .select(
            "userid",
            "plays",
            *scores,
            max_score.alias("score"),
            when(max_score >= FLAG_THRESHOLD, top_type).alias("suspicion"),
            concat_ws(
                ",", *(when(col(name) >= FLAG_THRESHOLD, name) for name in min_stddevs)
            ).alias("evidence"),
        )
    )
    counts_by_type = dict(
        scored_accounts.groupBy(coalesce("suspicion", lit("none"))).count().collect()
    )
    return ModelResult(scored_accounts, {"accounts_by_suspicion": counts_by_type})
