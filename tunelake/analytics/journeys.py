"""Clickstream analytics: sessionization, funnels, page transitions and attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct, when

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import (
    FREE,
    PLAY_PAGE,
    SONG_KEY,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_known_user,
    all_not_null,
)
from tunelake.operators.asof import join_as_of
from tunelake.operators.combine import join_salted, union
from tunelake.operators.graph import with_shares
from tunelake.operators.markov import reach_probability
from tunelake.operators.ordered import hourly, with_next
from tunelake.operators.sessions import sessionize

SESSION_END = "(end)"
ACTION_PAGES = ("Like", SUBMIT_UPGRADE_PAGE, "Submit Downgrade", "Cancel")


def sessionize_visits(
    page_views: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's page views into visits with entry page, exit page, and view and song counts.

    A new visit starts after a period of inactivity longer than ``gap``.
    """
    view = struct("ts", "page")
    view_metrics = (
        page_views.filter(is_known_user() & all_not_null("ts", "page"))
        .select("userid", "ts", "page")
        .distinct()
        .withColumns({"entry": view, "exit": view})
        .withColumns({"views": lit(1), "songs": (col("page") == PLAY_PAGE).cast("int")})
    )
    aggregations = {"entry": F.min, "exit": F.max, "views": F.sum, "songs": F.sum}
    return sessionize(view_metrics, ["userid"], gap, aggregations).select(
        "userid",
        col("number").alias("visit_number"),
        "started_at",
        "ended_at",
        col("entry.page").alias("entry_page"),
        col("exit.page").alias("exit_page"),
        "views",
        "songs",
    )


def upgrade_funnel(page_views: DataFrame) -> DataFrame:
    """Count daily sessions at each funnel step: play a song for free, view the upgrade page, submit an upgrade."""
    valid_views = page_views.filter(all_not_null("sessionid", "ts"))

    def match_next_step(previous_step: DataFrame, page: str) -> DataFrame:
        """Return the sessions that reach ``page`` after the previous step, with the time they first do so."""
        step_views = (
            valid_views.filter(col("page") == page).select("sessionid", "ts").distinct()
        )
        step_views = join_salted(
            step_views, previous_step, ["sessionid"], hourly()
        ).filter(col("ts") > col("reached_at"))
        return step_views.groupBy("sessionid", "played_at").agg(
            F.min("ts").alias("reached_at")
        )

    free_plays = valid_views.filter((col("page") == PLAY_PAGE) & (col("level") == FREE))
    played = free_plays.groupBy("sessionid").agg(
        *(F.min("ts").alias(name) for name in ("played_at", "reached_at"))
    )
    played = workspace.materialize(played)
    viewed_upgrade = workspace.materialize(match_next_step(played, UPGRADE_PAGE))
    steps = {
        "played": played,
        "viewed_upgrade": viewed_upgrade,
        "submitted": match_next_step(viewed_upgrade, SUBMIT_UPGRADE_PAGE),
    }

    step = col("step")
    seconds_to_convert = when(
        step == "submitted", clock.seconds_between("played_at", "reached_at")
    )
    daily_funnel = (
        union(
            sessions.withColumn("step", lit(name)) for name, sessions in steps.items()
        )
        .groupBy(clock.day_of("played_at").alias("event_day"))
        .agg(
            *(count_if(step == name).alias(name) for name in steps),
            avg(seconds_to_convert).alias("mean_seconds"),
        )
    )
    conversion_rate = col("submitted") / col("played")
    return daily_funnel.select(
        "event_day", *steps, conversion_rate.alias("conversion"), "mean_seconds"
    )


def _count_transitions(page_views: DataFrame) -> DataFrame:
    """Count transitions from page ``src`` to page ``dst`` within sessions. ``dst`` is null at the end of a session."""
    columns = ["sessionid", "ts", "page"]
    valid_views = page_views.filter(all_not_null(*columns)).select(columns).distinct()
    views_with_next = with_next(valid_views, ["sessionid"], ["ts", "page"], hourly())
    transitions = views_with_next.groupBy(
        col("page").alias("src"), col("next.page").alias("dst")
    )
    return with_shares(
        workspace.checkpoint(transitions.agg(count("*").alias("weight")))
    )


def page_transitions(page_views: DataFrame) -> DataFrame:
    """Return page-to-page transition counts within sessions and the probability of each given its source page."""
    page_columns = (
        col("src").alias("from_page"),
        coalesce("dst", lit(SESSION_END)).alias("to_page"),
    )
    transitions = _count_transitions(page_views).groupBy(*page_columns)
    return transitions.agg(
        F.sum("weight").alias("transitions"), F.sum("share").alias("probability")
    )


def upgrade_probability(page_views: DataFrame) -> DataFrame:
    """Estimate the probability that a free visitor on each page upgrades before the session ends.

    Navigation is modelled as a Markov chain over the observed page transitions.
    """
    transitions = workspace.checkpoint(
        _count_transitions(page_views.filter(col("level") == FREE))
    )
    view_counts = transitions.groupBy(col("src").alias("page")).agg(
        F.sum("weight").alias("views")
    )
    probabilities = reach_probability(
        transitions.filter(all_not_null("dst")), SUBMIT_UPGRADE_PAGE
    )
    return view_counts.join(
        probabilities.withColumnRenamed("state", "page"), "page", "left"
    ).fillna({"probability": 0.0})


def song_before_action(
    page_views: DataFrame,
    listens: DataFrame,
    lookback: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Join each like, upgrade, downgrade and cancellation to the last song the user started within ``lookback``."""
    actions = page_views.filter(
        is_known_user() & all_not_null("ts") & col("page").isin(*ACTION_PAGES)
    )
    actions = actions.select("userid", "ts", "page").distinct()
    song_starts = listens.filter(is_known_user() & all_not_null(*SONG_KEY)).select(
        "userid", "ts", *SONG_KEY
    )
    return join_as_of(actions, song_starts, ["userid"], within=lookback).select(
        *actions.columns,
        col("match.ts").alias("listen_ts"),
        "match.artist",
        "match.song",
    )
