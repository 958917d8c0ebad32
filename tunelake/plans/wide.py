"""The denormalized wide view: facts that have all six keys, joined to the attributes used by dashboards.

A duplicate key in a dimension fans out the fact rows that reference it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tunelake import workspace
from tunelake.plans import dimensions as dim
from tunelake.plans.facts import (
    JOIN_KEYS,
    Dimensions,
    build_key_lookup,
    with_join_columns,
)

FACT_TABLE = "fact_streams"
WIDE_VIEW = "wide_streams"


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


# Columns selected from each dimension: view column -> dimension column.
DIMENSION_COLUMNS = {
    dim.USERS: {
        **_identity_mapping("firstName", "lastName", "gender", "level", "userId"),
        "currentUserRow": "currentRow",
    },
    dim.SONGS: {"songDuration": "duration", "tempo": "tempo", "songName": "title"},
    dim.LOCATION: {
        "city": "city",
        "state": "stateName",
        **_identity_mapping("latitude", "longitude"),
    },
    dim.DATETIME: {"dateHour": "date", **_identity_mapping("dayOfMonth", "dayOfWeek")},
    dim.ARTISTS: {
        "artistLatitude": "latitude",
        "artistLongitude": "longitude",
        "artistName": "name",
    },
    dim.USER_AGENTS: {},
}


def build_wide_streams_query(qualify_name: Callable[[str], str]) -> str:
    """Build the SQL for the wide view. ``qualify_name`` resolves a stored table to its catalog name."""
    columns = [
        key for name, key in dim.SURROGATE_KEYS.items() if DIMENSION_COLUMNS[name]
    ] + ["ts AS `timestamp`"]
    columns += [
        f"{name}.{dim_col} AS {view_col}"
        for name in DIMENSION_COLUMNS
        for view_col, dim_col in DIMENSION_COLUMNS[name].items()
    ]
    joins = [
        f"JOIN {qualify_name(name)} AS {name} USING ({dim.SURROGATE_KEYS[name]})"
        for name in DIMENSION_COLUMNS
    ]
    return (
        f"SELECT {', '.join(columns)} FROM {qualify_name(FACT_TABLE)} {' '.join(joins)}"
    )


def build_weighted_streams(
    listens: DataFrame, dimensions: Dimensions, columns: Collection[str]
) -> DataFrame:
    """Return the given wide view columns, weighted by ``copies``, the number of view rows each row represents.

    Each key lookup is first joined back to its dimension and pre-aggregated by join key and attributes.
    The listens are therefore joined once per dimension instead of twice, and reports get the view's totals
    without producing its full fan-out.
    """
    events = with_join_columns(listens)

    def build_attribute_lookup(name: str) -> DataFrame:
        attribute_cols = {
            f"_{view_col}": col(dim_col)
            for view_col, dim_col in DIMENSION_COLUMNS[name].items()
            if view_col in columns
        }
        attribute_counts = (
            dimensions[name]
            .withColumns(attribute_cols)
            .groupBy(dim.SURROGATE_KEYS[name], *attribute_cols)
            .count()
        )
        matches = build_key_lookup(name, dimensions[name], events).join(
            attribute_counts, dim.SURROGATE_KEYS[name]
        )
        return workspace.materialize(
            matches.groupBy(*JOIN_KEYS[name], *attribute_cols).agg(
                F.sum("count").alias("ways")
            )
        )

    streams = events.withColumn("copies", lit(1))
    for name, lookup in workspace.run_in_parallel(
        listens.sparkSession, build_attribute_lookup, JOIN_KEYS
    ).items():
        streams = streams.join(lookup, list(JOIN_KEYS[name]))
        streams = streams.withColumn("copies", col("copies") * col("ways")).drop("ways")
    return streams.select(
        *(col(f"_{column}").alias(column) for column in columns), "copies"
    )
