"""Full build of the star schema, and the hourly job that loads new data and rebuilds it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tunelake import schemas, workspace
from tunelake.functions.clock import DAY, utc_now, in_time_range
from tunelake.operators.combine import union
from tunelake.plans import dimensions as dim
from tunelake.plans.facts import (
    Dimensions,
    fact_site_events,
    fact_streams,
    fact_streams_one_per_listen,
)
from tunelake.plans.summary import ListenSummary, ListenSummaryCache
from tunelake.plans.wide import FACT_TABLE, WIDE_VIEW, build_wide_streams_query
from tunelake.sources import catalog, seeds, staging
from tunelake.sources.warehouse import Warehouse

EXACT_FACT = "fact_streams_one_per_listen"
SITE_FACT = "fact_site_events"

OBJECTS = {
    "staging": tuple(schemas.EVENT_SCHEMAS),
    "seed": (seeds.SONGS, seeds.STATE_CODES),
    "table": (*dim.SURROGATE_KEYS, FACT_TABLE),
    "view": (WIDE_VIEW,),
}


@dataclass(frozen=True)
class StarInputs:
    """Source data for the dimensions.

    The datetime dimension runs through ``run_date``. An optional ``summary`` avoids rescanning the listens.
    """

    listens: DataFrame
    songs: DataFrame
    state_codes: DataFrame
    run_date: date
    summary: ListenSummary | None = None

    def dimension(
        self, name: str, keep: workspace.Materializer = workspace.materialize
    ) -> DataFrame:
        summary = self.summary
        builders: dict[str, Callable[[], DataFrame]] = {
            dim.USERS: lambda: dim.dim_users(
                self.listens, keep=keep, activity=summary.activity if summary else None
            ),
            dim.ARTISTS: lambda: dim.dim_artists(self.songs),
            dim.SONGS: lambda: dim.dim_songs(self.songs),
            dim.DATETIME: lambda: dim.dim_datetime(
                self.listens.sparkSession, self.run_date
            ),
            dim.LOCATION: lambda: dim.dim_location(
                summary.places if summary else self.listens, self.state_codes
            ),
            dim.USER_AGENTS: lambda: dim.dim_user_agents(
                summary.user_agents if summary else self.listens
            ),
        }
        return builders[name]()


def store_dimensions(
    warehouse: Warehouse, inputs: StarInputs, names: Iterable[str] = dim.SURROGATE_KEYS
) -> Dimensions:
    """Overwrite the named dimension tables. They are independent, so they are built in parallel."""
    with workspace.ScratchSpace(warehouse.spark) as scratch:

        def store_dimension(name: str) -> DataFrame:
            return warehouse.store(name, inputs.dimension(name, scratch.materialize))

        return workspace.run_in_parallel(warehouse.spark, store_dimension, names)


def store_calendar(
    warehouse: Warehouse, listens: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Overwrite only the datetime dimension, through today by default, and report the out-of-range listen count."""
    run_date = run_date or utc_now().date()
    calendar = warehouse.store(
        dim.DATETIME, dim.dim_datetime(warehouse.spark, run_date)
    )
    out_of_range_df = listens.filter(
        ~in_time_range(
            listens, "ts", dim.CALENDAR_START, datetime.combine(run_date + DAY, time())
        )
    )
    workspace.report_metrics(
        warehouse.spark,
        dim.DATETIME,
        {"run_date": run_date, "listens_outside": out_of_range_df.count()},
    )
    return calendar


def build_star(
    warehouse: Warehouse, inputs: StarInputs, names: Iterable[str] = dim.SURROGATE_KEYS
) -> None:
    """Overwrite the named dimensions (all by default), then the fact table, and publish the wide view."""
    names = list(names)
    with workspace.ScratchSpace(warehouse.spark) as scratch:
        # User activity dominates the cost of a summary, so only create one when the user dimension needs it anyway.
        if inputs.summary is None and dim.USERS in names:
            inputs = replace(
                inputs, summary=ListenSummary(inputs.listens, scratch.materialize)
            )
        dimensions = store_dimensions(warehouse, inputs, names)
        dimensions |= {
            name: warehouse.read(name)
            for name in dim.SURROGATE_KEYS
            if name not in dimensions
        }
        user_keys = (
            inputs.summary.user_keys(dimensions[dim.USERS]) if inputs.summary else None
        )
        warehouse.store(
            FACT_TABLE,
            fact_streams(inputs.listens, dimensions, scratch.materialize, user_keys),
        )
    catalog.create_or_alter_view(
        warehouse.spark,
        warehouse.name(WIDE_VIEW),
        build_wide_streams_query(warehouse.name),
    )


def build_exact_facts(warehouse: Warehouse) -> None:
    """Overwrite the two fact tables that have exactly one row per staged event, using the stored dimensions."""
    dimensions = {name: warehouse.read(name) for name in dim.SURROGATE_KEYS}
    listens, page_views, logins = map(
        warehouse.read, (schemas.LISTENS, schemas.PAGE_VIEWS, schemas.LOGINS)
    )
    with workspace.ScratchSpace(warehouse.spark) as scratch:
        warehouse.store(
            EXACT_FACT,
            fact_streams_one_per_listen(listens, dimensions, scratch.materialize),
        )
        warehouse.store(
            SITE_FACT,
            fact_site_events(page_views, logins, dimensions, scratch.materialize),
        )


def rebuild_models(
    warehouse: Warehouse,
    dimensions: Iterable[str],
    summaries: ListenSummaryCache | None = None,
) -> None:
    """Rebuild the given dimensions and all existing fact tables from the current staging and seed tables."""
    staged_events = {
        event_type: staging.staged_events(warehouse, event_type)
        for event_type in schemas.EVENT_SCHEMAS
    }
    seed_tables = map(warehouse.read, (seeds.SONGS, seeds.STATE_CODES))
    summary = summaries.of(staged_events[schemas.LISTENS]) if summaries else None
    build_star(
        warehouse,
        StarInputs(
            staged_events[schemas.LISTENS], *seed_tables, utc_now().date(), summary
        ),
        dimensions,
    )
    if warehouse.replaceable(EXACT_FACT).edition() >= 0:
        build_exact_facts(warehouse)


def run_hourly(
    warehouse: Warehouse,
    lake_paths: Mapping[str, str],
    state_codes: DataFrame,
    run_date: date | None = None,
    exact_facts: bool = False,
    summaries: ListenSummaryCache | None = None,
) -> None:
    """Load the lake's new files, refresh the state lookup and rebuild the star schema.

    ``lake_paths`` maps event types to directories. The song catalogue must already be loaded. A failed step
    aborts the run, but every step is idempotent, so the next run converges to the same warehouse state.
    """
    with warehouse.exclusive():
        staged_events = staging.load_events(warehouse, lake_paths)
        state_lookup = seeds.load_state_codes(warehouse, state_codes)
        songs = warehouse.read(seeds.SONGS)
        summary = summaries.of(staged_events[schemas.LISTENS]) if summaries else None
        build_star(
            warehouse,
            StarInputs(
                staged_events[schemas.LISTENS],
                songs,
                state_lookup,
                run_date or utc_now().date(),
                summary,
            ),
        )
        if exact_facts:
            build_exact_facts(warehouse)


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table and view that the hourly job maintains."""
    return union(
        warehouse.read(name).select(
            lit(name).alias("object_name"),
            lit(kind).alias("kind"),
            count("*").alias("row_count"),
        )
        for kind, names in OBJECTS.items()
        for name in names
    )
