"""The six dimensions of the star schema. Each function takes and returns DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dayofmonth,
    lead,
    lit,
    month,
    weekday,
    weekofyear,
    when,
    year,
)

from tunelake import workspace
from tunelake.functions import clock
from tunelake.functions.events import ANONYMOUS_USER, is_known_user, all_not_null
from tunelake.functions.keys import coordinate_text, surrogate_key
from tunelake.functions.text import strip_marks
from tunelake.operators.combine import union
from tunelake.operators.history import (
    is_intra_hour_run,
    find_cross_hour_runs,
    build_run_segments,
    drop_redundant_observations,
)

USERS = "dim_users"
ARTISTS = "dim_artists"
SONGS = "dim_songs"
DATETIME = "dim_datetime"
LOCATION = "dim_location"
USER_AGENTS = "dim_user_agents"

SURROGATE_KEYS = {
    USERS: "userKey",
    ARTISTS: "artistKey",
    SONGS: "songKey",
    DATETIME: "dateKey",
    LOCATION: "locationKey",
    USER_AGENTS: "userAgentKey",
}

UNKNOWN = "NA"

# The unknown member (default row) of each dimension that has one.
UNKNOWN_MEMBERS = {
    ARTISTS: {
        "artistId": "N" * 15,
        "latitude": 0.0,
        "longitude": 0.0,
        "location": UNKNOWN,
        "name": UNKNOWN,
    },
    SONGS: {
        "songId": "N" * 19,
        "artistName": UNKNOWN,
        "duration": 0.0,
        "key": -1,
        "keyConfidence": -1.0,
        "loudness": -1.0,
        "songHotness": -1.0,
        "tempo": -1.0,
        "title": UNKNOWN,
        "year": 0,
    },
    LOCATION: {
        "city": UNKNOWN,
        "stateCode": UNKNOWN,
        "stateName": UNKNOWN,
        "latitude": 0.0,
        "longitude": 0.0,
    },
    USER_AGENTS: {"userAgent": UNKNOWN},
}

# The columns that each surrogate key is computed from, in order.
NATURAL_KEYS = {
    USERS: ("userId", "rowActivationDate", "level"),
    ARTISTS: ("artistId",),
    SONGS: ("songId",),
    LOCATION: ("latitude", "longitude", "city", "stateName"),
    USER_AGENTS: ("userAgent",),
}

PERSON_COLUMNS = ("userId", "firstName", "lastName", "gender")
OBSERVATION_COLUMNS = (*PERSON_COLUMNS, "registration", "level", "ts")
PLACEHOLDER_USERS = (ANONYMOUS_USER, 1)
END_OF_TIME = date(9999, 12, 31)

CALENDAR_START = datetime(2018, 10, 1)


def _key(dimension: str, get_column: Callable[[str], Column] = col) -> Column:
    def build_key_part(name: str) -> Column:
        return (
            coordinate_text(get_column(name))
            if name in ("latitude", "longitude")
            else get_column(name)
        )

    return surrogate_key(*map(build_key_part, NATURAL_KEYS[dimension]))


def unknown_key(dimension: str) -> Column:
    """Return the surrogate key of a dimension's unknown member."""
    return _key(dimension, lambda name: lit(UNKNOWN_MEMBERS[dimension][name]))


def _finalize_dimension(dimension: str, members: DataFrame) -> DataFrame:
    """Add the unknown member, if the dimension has one, and prepend the surrogate key column."""
    if dimension in UNKNOWN_MEMBERS:
        values = (
            lit(value).alias(name) for name, value in UNKNOWN_MEMBERS[dimension].items()
        )
        members = members.unionByName(
            members.sparkSession.range(0, 1, 1, 1).select(*values)
        )
    return members.select(_key(dimension).alias(SURROGATE_KEYS[dimension]), "*")


def user_activity(
    listens: DataFrame, keep: workspace.Materializer = workspace.materialize
) -> DataFrame:
    """Reduce listens to each user's subscription level run segments, the only input the user dimension needs."""
    observations = drop_redundant_observations(
        listens.filter(all_not_null("userId")).select(*OBSERVATION_COLUMNS),
        PERSON_COLUMNS,
        keep,
    )
    return build_run_segments(
        observations.distinct(), PERSON_COLUMNS, "level", ["registration"]
    )


def users_from_activity(
    activity: DataFrame, placeholder_history: bool = True
) -> DataFrame:
    """Build the user dimension for the users in ``activity``; see :func:`dim_users`."""
    is_placeholder = col("userId").isin(*PLACEHOLDER_USERS)
    user_columns = (*PERSON_COLUMNS, "level", "registration")
    activation_date = clock.day_of("first_ts")

    def build_versions(
        runs: DataFrame, expiration_date: Column, is_current: Column
    ) -> DataFrame:
        return runs.select(
            *user_columns,
            activation_date.alias("rowActivationDate"),
            expiration_date.alias("rowExpirationDate"),
            is_current.cast("int").alias("currentRow"),
        )

    tracked_activity = activity.filter(
        is_known_user() if placeholder_history else ~is_placeholder
    )
    user_window = Window.partitionBy(*PERSON_COLUMNS)
    version_window = user_window.orderBy(
        "run", *map(asc_nulls_last, (activation_date, "registration", "level"))
    )
    cross_hour_versions = build_versions(
        find_cross_hour_runs(
            tracked_activity, PERSON_COLUMNS, "level", ["registration"]
        ),
        when(lead("run").over(version_window).isNull(), END_OF_TIME).otherwise(
            lead(activation_date).over(version_window)
        ),
        col("run") == F.max("run").over(user_window),
    )
    intra_hour_versions = build_versions(
        tracked_activity.filter(is_intra_hour_run()), activation_date, lit(False)
    )
    placeholders = (
        activity.filter(is_placeholder)
        .groupBy(*user_columns)
        .agg(F.min("first_ts").alias("first_ts"))
    )
    return _finalize_dimension(
        USERS,
        union(
            [
                cross_hour_versions,
                intra_hour_versions,
                build_versions(placeholders, lit(END_OF_TIME), lit(True)),
            ]
        ),
    )


def dim_users(
    listens: DataFrame,
    placeholder_history: bool = True,
    keep: workspace.Materializer = workspace.materialize,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Build the user dimension, with one row per user and subscription level period (SCD Type 2, daily grain).

    A row is valid from its activation date (inclusive) to its expiration date (exclusive), so two changes in one
    day produce a row with an empty validity range. Users 0 and 1 are placeholders shared by many people and get one
    non-expiring row per level; user 1 also gets a regular history unless ``placeholder_history`` is false.

    Pass ``activity`` to reuse an already materialized :func:`user_activity` result for these listens.
    """
    if activity is None:
        activity = keep(user_activity(listens, keep))
    return users_from_activity(activity, placeholder_history)


def dim_artists(songs: DataFrame) -> DataFrame:
    """Build the artist dimension, with one row per raw catalogue artist name and the maximum of each attribute."""
    source_columns = {
        "artistId": "artist_id",
        "latitude": "artist_latitude",
        "longitude": "artist_longitude",
        "location": "artist_location",
    }
    artists = songs.groupBy("artist_name").agg(
        *(F.max(source).alias(name) for name, source in source_columns.items())
    )
    return _finalize_dimension(
        ARTISTS,
        artists.select(*source_columns, strip_marks("artist_name").alias("name")),
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Build the song dimension, with one row per catalogue record."""
    column_renames = {
        "song_id": "songId",
        "key_confidence": "keyConfidence",
        "song_hotttnesss": "songHotness",
    }
    renamed = songs.withColumnsRenamed(column_renames).withColumn(
        "artistName", strip_marks("artist_name")
    )
    return _finalize_dimension(SONGS, renamed.select(*UNKNOWN_MEMBERS[SONGS]))


def dim_location(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Build the dimension of distinct listen locations. States without an exact lookup match become ``NA``."""
    locations = listens.select(
        "city", "state", col("lat").alias("latitude"), col("lon").alias("longitude")
    )
    enriched = locations.distinct().join(
        state_codes, col("state") == col("stateCode"), "left"
    )
    members = enriched.select(*UNKNOWN_MEMBERS[LOCATION]).fillna(
        UNKNOWN, ["stateCode", "stateName"]
    )
    return _finalize_dimension(LOCATION, members.distinct())


def dim_user_agents(listens: DataFrame) -> DataFrame:
    """Build the user agent dimension, with one row per distinct raw user agent string in the listens."""
    return _finalize_dimension(USER_AGENTS, listens.select("userAgent").distinct())


def dim_datetime(
    spark: SparkSession, run_date: date, start: datetime = CALENDAR_START
) -> DataFrame:
    """Build the hourly datetime dimension from ``start`` to the end of ``run_date``, keyed by epoch second."""
    num_hours = (datetime.combine(run_date, time()) + clock.DAY - start) // clock.HOUR
    hour = clock.at(start) + lit(clock.HOUR) * col("id")
    day = clock.day_of(hour)
    return spark.range(0, num_hours, 1, 1).select(
        clock.to_epoch_units(hour, clock.SECOND).alias(SURROGATE_KEYS[DATETIME]),
        hour.alias("date"),
        (weekday(day) + 1).alias("dayOfWeek"),
        dayofmonth(day).alias("dayOfMonth"),
        weekofyear(day).alias("weekOfYear"),
        month(day).alias("month"),
        year(day).alias("year"),
        clock.is_weekend(day).alias("weekendFlag"),
    )
