"""Entry points that train the models on a directory of exported tables and report their evaluation metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tunelake import workspace
from tunelake.learning import (
    abuse,
    forecast,
    recommend,
    retention,
    segments,
    skips,
    taste,
)
from tunelake.learning.common import ModelResult
from tunelake.schemas import LISTENS, LOGINS, PAGE_VIEWS
from tunelake.sources.datasets import read_table

# Training cutoffs. Events at or after these times are held out for evaluation.
LAST_WEEK_CUTOFF = datetime(2025, 1, 6)
LAST_TWO_WEEKS_CUTOFF = datetime(2024, 12, 30)


def _report_metrics(job_name: str, result: ModelResult) -> DataFrame:
    workspace.report_metrics(result.rows.sparkSession, job_name, result.quality)
    return result.rows


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs for each listener."""
    listens = read_table(spark, data_dir, LISTENS)
    return _report_metrics(
        "recommend_songs", recommend.recommend_songs(listens, LAST_WEEK_CUTOFF)
    )


def predict_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent listener's probability of being inactive for two weeks."""
    listens = read_table(spark, data_dir, LISTENS)
    return _report_metrics(
        "predict_churn", retention.predict_churn(listens, LAST_TWO_WEEKS_CUTOFF)
    )


def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each free user's probability of submitting an upgrade within two weeks."""
    page_views = read_table(spark, data_dir, PAGE_VIEWS)
    return _report_metrics(
        "predict_upgrade", retention.predict_upgrade(page_views, LAST_TWO_WEEKS_CUTOFF)
    )


def predict_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each play's probability of being skipped."""
    return _report_metrics(
        "predict_skips",
        skips.predict_skips(read_table(spark, data_dir, LISTENS), LAST_WEEK_CUTOFF),
    )


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's behavioural features and assign one of six segments."""
    return _report_metrics(
        "segment_listeners",
        segments.segment_listeners(read_table(spark, data_dir, LISTENS)),
    )


def forecast_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a week of forecast and actual hourly plays for free and paid listeners."""
    listens = read_table(spark, data_dir, LISTENS)
    return _report_metrics(
        "forecast_hourly_plays",
        forecast.forecast_hourly_plays(listens, LAST_WEEK_CUTOFF),
    )


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each played song."""
    return taste.song_embeddings(read_table(spark, data_dir, LISTENS))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each played artist to a community based on listener preferences."""
    return _report_metrics(
        "artist_communities",
        taste.artist_communities(read_table(spark, data_dir, LISTENS)),
    )


def detect_abusive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for stream farming, account sharing and account takeover."""
    event_tables = (
        read_table(spark, data_dir, name) for name in (LISTENS, PAGE_VIEWS, LOGINS)
    )
    return _report_metrics(
        "detect_abusive_accounts", abuse.detect_abusive_accounts(*event_tables)
    )
