"""Fact tables: events with their attributes replaced by the surrogate keys of the matching dimension rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    monotonically_increasing_id,
)

from tunelake import schemas, workspace
from tunelake.functions import clock
from tunelake.functions.text import strip_marks
from tunelake.operators.asof import versions_valid_on
from tunelake.operators.combine import fits_broadcast, union_with_label
from tunelake.operators.ranking import first_per_group
from tunelake.plans import dimensions as dim

Dimensions = Mapping[str, DataFrame]

# Join keys for each dimension: event column -> dimension column. Null keys never match.
JOIN_KEYS = {
    dim.USER_AGENTS: {"userAgent": "userAgent"},
    dim.USERS: {"userId": "userId", "event_day": "event_day"},
    dim.LOCATION: {
        "city": "city",
        "state": "stateCode",
        "lat": "latitude",
        "lon": "longitude",
    },
    dim.SONGS: {"plain_artist": "artistName", "song": "title"},
    dim.ARTISTS: {"plain_artist": "name"},
    dim.DATETIME: {"event_hour": "date"},
}

SITE_DIMENSIONS = (dim.USERS, dim.DATETIME, dim.LOCATION, dim.USER_AGENTS)


def with_join_columns(events: DataFrame) -> DataFrame:
    """Add the derived columns referenced by :data:`JOIN_KEYS`."""
    events = events.withColumns(
        {"event_day": clock.day_of("ts"), "event_hour": clock.hour_of("ts")}
    )
    return (
        events.withColumn("plain_artist", strip_marks("artist"))
        if "artist" in events.columns
        else events
    )


def build_key_lookup(
    name: str, dimension_df: DataFrame, events: DataFrame, single: bool = False
) -> DataFrame:
    """Build an equi-join lookup from event join columns to a dimension's surrogate key.

    With ``single``, deduplicate to one row per join key, preferring the latest user version, then the smallest key.
    """
    surrogate_key = dim.SURROGATE_KEYS[name]
    order_by = [asc(surrogate_key)]
    if name == dim.USERS:
        validity_cols = ("rowActivationDate", "rowExpirationDate")
        dimension_df = versions_valid_on(
            events, dimension_df, "userId", "event_day", *validity_cols
        )
        order_by.insert(0, desc("rowActivationDate"))
    if single and name != dim.DATETIME:
        dimension_df = first_per_group(
            dimension_df, list(JOIN_KEYS[name].values()), order_by
        )
    return dimension_df.select(
        *(
            col(dim_col).alias(event_col)
            for event_col, dim_col in JOIN_KEYS[name].items()
        ),
        surrogate_key,
    )


def _with_surrogate_keys(
    events: DataFrame,
    dimensions: Dimensions,
    keep: workspace.Materializer,
    single: bool,
    user_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join each dimension's surrogate key onto the events.

    Lookups that require a shuffle are materialized first, so Spark knows their size and shuffles the events only
    if a lookup is too large to broadcast. This also enables skew join optimization, which Spark won't apply when
    the other side is already partitioned.

    If the events must be shuffled, their string join columns are first replaced by row IDs from the small lookups,
    which are resolved to surrogate keys afterwards. A row ID is far cheaper to shuffle than a string or a key.
    """
    spark = events.sparkSession
    facts = events = with_join_columns(events)

    def build_lookup(name: str) -> DataFrame:
        if name == dim.USERS and user_keys is not None:
            return user_keys
        lookup = build_key_lookup(name, dimensions[name], events, single)
        return keep(lookup) if single or name == dim.USERS else lookup

    def with_row_ids(name: str) -> DataFrame:
        return keep(
            lookups[name].withColumn(f"_{name}_row", monotonically_increasing_id())
        )

    lookups = workspace.run_in_parallel(
        spark, build_lookup, [name for name in JOIN_KEYS if name in dimensions]
    )
    can_broadcast = workspace.run_in_parallel(
        spark, lambda name: fits_broadcast(lookups[name]), lookups
    )
    small_dims = [name for name in lookups if can_broadcast[name]]
    large_dims = [name for name in lookups if not can_broadcast[name]]
    indexed_lookups = workspace.run_in_parallel(
        spark, with_row_ids, small_dims if large_dims else ()
    )
    for name in small_dims:
        broadcast_lookup = (
            indexed_lookups[name].drop(dim.SURROGATE_KEYS[name])
            if large_dims
            else lookups[name]
        )
        facts = facts.join(broadcast(broadcast_lookup), list(JOIN_KEYS[name]), "left")
    for name in large_dims:
        facts = facts.join(lookups[name], list(JOIN_KEYS[name]), "left")
    for name, lookup in indexed_lookups.items():
        row_id_col = f"_{name}_row"
        facts = facts.join(
            broadcast(lookup.select(row_id_col, dim.SURROGATE_KEYS[name])),
            row_id_col,
            "left",
        ).drop(row_id_col)
    return facts


def fact_streams(
    listens: DataFrame,
    dimensions: Dimensions,
    keep: workspace.Materializer = workspace.materialize,
    user_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per listen and combination of matching dimension rows.

    A dimension with no match yields a null key, and multiple matches fan the listen out into several rows.
    Pass ``user_keys`` to reuse a materialized user lookup from :func:`build_key_lookup` for these listens.
    """
    return _with_surrogate_keys(
        listens, dimensions, keep, single=False, user_keys=user_keys
    ).select(*dim.SURROGATE_KEYS.values(), "ts")


def fact_streams_one_per_listen(
    listens: DataFrame,
    dimensions: Dimensions,
    keep: workspace.Materializer = workspace.materialize,
) -> DataFrame:
    """Return exactly one row per listen, so totals match the source. Unmatched keys default to the unknown members."""
    coalesced_keys = {
        dim.SURROGATE_KEYS[name]: coalesce(
            dim.SURROGATE_KEYS[name], dim.unknown_key(name)
        )
        for name in dim.UNKNOWN_MEMBERS
    }
    facts = _with_surrogate_keys(listens, dimensions, keep, single=True)
    return facts.withColumns(coalesced_keys).select(*dim.SURROGATE_KEYS.values(), "ts")


def fact_site_events(
    page_views: DataFrame,
    logins: DataFrame,
    dimensions: Dimensions,
    keep: workspace.Materializer = workspace.materialize,
) -> DataFrame:
    """Return exactly one row per page view and per login, keyed to the dimensions they share with listens."""
    events = union_with_label(
        {schemas.PAGE_VIEWS: page_views, schemas.LOGINS: logins}, "source_table"
    )
    facts = _with_surrogate_keys(
        events, {name: dimensions[name] for name in SITE_DIMENSIONS}, keep, single=True
    )
    key_cols = (dim.SURROGATE_KEYS[name] for name in SITE_DIMENSIONS)
    return facts.select("source_table", "ts", *key_cols, "page", "status", "success")
