"""Analytics queries that run on a directory of exported tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tunelake.analytics import (
    artists,
    audience,
    charts,
    journeys,
    listeners,
    security,
    songs,
    traffic,
)
from tunelake.operators.combine import union_with_label
from tunelake.plans.dimensions import dim_datetime
from tunelake.plans.queries import RUN_DATE, listens_and_dimensions
from tunelake.plans.wide import build_weighted_streams
from tunelake.schemas import EVENT_SCHEMAS, LISTENS, LOGINS, PAGE_VIEWS
from tunelake.sources.datasets import read_table
from tunelake.sources.topics import open_exported_broker
from tunelake.sources.warehouse import Warehouse


def _load_wide_streams(
    spark: SparkSession, data_dir: str, columns: Collection[str]
) -> DataFrame:
    return build_weighted_streams(*listens_and_dimensions(spark, data_dir), columns)


def top_songs_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most streamed songs in the wide view."""
    return charts.top_songs(
        _load_wide_streams(spark, data_dir, charts.TOP_SONGS_COLUMNS)
    )


def top_artists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most streamed artists per state in the wide view."""
    return charts.top_artists_by_state(
        _load_wide_streams(spark, data_dir, charts.TOP_ARTISTS_COLUMNS)
    )


def weekly_chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 songs per week with their rank changes."""
    return charts.weekly_chart(read_table(spark, data_dir, LISTENS))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide view by state, gender and level, with all subtotals."""
    return audience.audience_cube(
        _load_wide_streams(spark, data_dir, audience.CUBE_COLUMNS)
    )


def user_agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listens by browser, operating system and device."""
    return audience.agent_families(read_table(spark, data_dir, LISTENS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listeners over rolling 1-, 7- and 28-day windows."""
    return audience.rolling_active_users(read_table(spark, data_dir, LISTENS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by sign-up week."""
    return audience.cohort_retention(read_table(spark, data_dir, LISTENS))


def daily_subscriber_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and paying users per day."""
    return audience.subscriber_movement(read_table(spark, data_dir, LISTENS))


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of paid listening, as a basis for payouts."""
    return artists.listening_share(read_table(spark, data_dir, LISTENS))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct listeners per artist from stored daily sketches."""
    sketches = artists.daily_listener_sketches(read_table(spark, data_dir, LISTENS))
    return artists.listeners_by_period(
        Warehouse.fresh(spark, "sketches").store("artist_days", sketches)
    )


def approx_artist_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience overlap between artist pairs for "fans also like" lists."""
    return artists.audience_overlap(read_table(spark, data_dir, LISTENS))


def sessionize_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page views, splitting on inactivity gaps longer than 30 minutes."""
    return journeys.sessionize_visits(read_table(spark, data_dir, PAGE_VIEWS))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from a free play to a submitted upgrade."""
    return journeys.upgrade_funnel(read_table(spark, data_dir, PAGE_VIEWS))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page-to-page transitions and session exits."""
    return journeys.page_transitions(read_table(spark, data_dir, PAGE_VIEWS))


def page_upgrade_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a free-tier user on each page upgrades in the same session."""
    return journeys.upgrade_probability(read_table(spark, data_dir, PAGE_VIEWS))


def song_before_page_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song that preceded each like, upgrade, downgrade and cancellation."""
    return journeys.song_before_action(
        *(read_table(spark, data_dir, name) for name in (PAGE_VIEWS, LISTENS))
    )


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skip rate for each song."""
    return songs.skip_rates(read_table(spark, data_dir, LISTENS))


def songs_heard_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each song, return the five songs that co-occur with it in the most sessions."""
    return songs.heard_together(read_table(spark, data_dir, LISTENS))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over song-to-song transitions."""
    return songs.flow_rank(read_table(spark, data_dir, LISTENS))


def hourly_listening_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per hour, including hours with no activity."""
    return traffic.listening_activity(read_table(spark, data_dir, LISTENS))


def plays_by_calendar_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension up to the run date with hourly play counts."""
    return traffic.calendar_plays(
        read_table(spark, data_dir, LISTENS), dim_datetime(spark, RUN_DATE)
    )


def hourly_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly error rate and flag spikes relative to the previous 24 hours."""
    return traffic.error_spikes(read_table(spark, data_dir, PAGE_VIEWS))


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent streams per hour."""
    return traffic.peak_concurrency(read_table(spark, data_dir, LISTENS))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between event time and broker arrival time."""
    return traffic.arrival_lag(
        open_exported_broker(spark, data_dir).read(spark, list(EVENT_SCHEMAS))
    )


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least five failed logins."""
    return security.failed_login_bursts(read_table(spark, data_dir, LOGINS))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose location changes by more than 500 km within 30 minutes."""
    return security.impossible_travel(read_table(spark, data_dir, LISTENS))


def attribute_logged_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous event to the next known user in its session, falling back to the last one."""
    events = {
        name: read_table(spark, data_dir, name).select("sessionid", "ts", "userid")
        for name in EVENT_SCHEMAS
    }
    return listeners.attribute_nameless_events(union_with_label(events, "source_table"))


def listener_year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening time, longest streak, top artist, top song and fan rank per listener and year."""
    return listeners.year_in_review(read_table(spark, data_dir, LISTENS))
