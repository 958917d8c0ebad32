"""Constants and column expressions for site events, shared across jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, count_distinct, when

ANONYMOUS_USER = 0
FREE, PAID = "free", "paid"
SONG_KEY = ("artist", "song")

PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"


def all_not_null(*col_names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def is_known_user() -> Column:
    """Check that the event's user is neither null nor anonymous."""
    return col("userid") != ANONYMOUS_USER


def count_listeners() -> Column:
    """Return the exact distinct count of known users in a group."""
    return count_distinct(when(is_known_user(), col("userid")))


def played_seconds() -> Column:
    """Return a listen's duration, treating null and negative values as 0."""
    return when(col("duration") > 0, col("duration")).otherwise(0.0)
