"""Queries that build the star schema in an empty warehouse from a directory of exported tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelake import schemas
from tunelake.operators.combine import union
from tunelake.plans import dimensions as dim
from tunelake.plans import facts, star
from tunelake.plans.incremental import IncrementalStar
from tunelake.plans.reseed import reload_seed
from tunelake.plans.subscriptions import build_subscription_periods
from tunelake.plans.summary import ListenSummaryCache
from tunelake.plans.wide import FACT_TABLE, WIDE_VIEW
from tunelake.sources import seeds
from tunelake.sources.datasets import read_table, resolve_table_path
from tunelake.sources.lake import Lake
from tunelake.sources.queries import get_event_sources
from tunelake.sources.topics import open_exported_broker
from tunelake.sources.warehouse import Warehouse
from tunelake.streaming.ingest import ingest_to_lake
from tunelake.streaming.normalize import normalize_events

RUN_DATE = date(2025, 1, 14)


def star_inputs(spark: SparkSession, data_dir: str) -> star.StarInputs:
    """Read the exported tables as star schema inputs, in place of the staging and seed tables."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (schemas.LISTENS, seeds.SONGS, seeds.STATE_CODES)
    )
    return star.StarInputs(*tables, RUN_DATE)


def listens_and_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, facts.Dimensions]:
    """Return the exported listens and their six stored dimensions, for downstream reports and audits."""
    inputs = star_inputs(spark, data_dir)
    return inputs.listens, star.store_dimensions(Warehouse.fresh(spark, "star"), inputs)


def _build_stored_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return star.store_dimensions(
        Warehouse.fresh(spark, "star"), star_inputs(spark, data_dir), [name]
    )[name]


def _build_star_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, "star")
    star.build_star(warehouse, star_inputs(spark, data_dir))
    return warehouse


def _warehouse_with_songs(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, "hourly")
    warehouse.store(seeds.SONGS, read_table(spark, data_dir, seeds.SONGS))
    return warehouse


def _read_broker_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_events(
        open_exported_broker(spark, data_dir).read(spark, [schemas.LISTENS]),
        schemas.LISTENS,
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the user dimension, with one row per subscription level period."""
    return _build_stored_dimension(spark, data_dir, dim.USERS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the artist dimension."""
    return _build_stored_dimension(spark, data_dir, dim.ARTISTS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the song dimension."""
    return _build_stored_dimension(spark, data_dir, dim.SONGS)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the location dimension."""
    return _build_stored_dimension(spark, data_dir, dim.LOCATION)


def dim_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the user-agent dimension."""
    return _build_stored_dimension(spark, data_dir, dim.USER_AGENTS)


def dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the hourly datetime dimension, and report the number of listens outside its range."""
    return star.store_calendar(
        Warehouse.fresh(spark, "star"),
        read_table(spark, data_dir, schemas.LISTENS),
        RUN_DATE,
    )


def fact_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact table of listens."""
    return _build_star_warehouse(spark, data_dir).read(FACT_TABLE)


def wide_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the wide view of listens with their user, song, location, time and artist attributes."""
    return _build_star_warehouse(spark, data_dir).read(WIDE_VIEW)


def fact_streams_one_per_listen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact table with exactly one row per listen."""
    warehouse = Warehouse.fresh(spark, "star")
    inputs = star_inputs(spark, data_dir)
    fact_df = facts.fact_streams_one_per_listen(
        inputs.listens, star.store_dimensions(warehouse, inputs)
    )
    return warehouse.store(star.EXACT_FACT, fact_df)


def fact_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the fact table of page views and logins."""
    warehouse = Warehouse.fresh(spark, "star")
    dimensions = star.store_dimensions(
        warehouse, star_inputs(spark, data_dir), facts.SITE_DIMENSIONS
    )
    page_views, logins = (
        read_table(spark, data_dir, name)
        for name in (schemas.PAGE_VIEWS, schemas.LOGINS)
    )
    return warehouse.store(
        star.SITE_FACT, facts.fact_site_events(page_views, logins, dimensions)
    )


def user_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's subscription periods, derived from all three event types."""
    events = (
        read_table(spark, data_dir, name).select("userid", "ts", "level")
        for name in schemas.EVENT_SCHEMAS
    )
    return build_subscription_periods(union(events))


def hourly_load_and_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job once and return the row count of each table and view."""
    warehouse = _warehouse_with_songs(spark, data_dir)
    state_codes = read_table(spark, data_dir, seeds.STATE_CODES)
    star.run_hourly(
        warehouse, get_event_sources(spark, data_dir), state_codes, RUN_DATE
    )
    return star.row_counts(warehouse)


def reseed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse and return the row changes from trimming the state codes, then merging newer songs."""
    warehouse = _warehouse_with_songs(spark, data_dir)
    state_codes = read_table(spark, data_dir, seeds.STATE_CODES)
    with ListenSummaryCache(spark) as summary_cache:
        star.run_hourly(
            warehouse,
            {schemas.LISTENS: resolve_table_path(spark, data_dir, schemas.LISTENS)},
            state_codes,
            RUN_DATE,
            summaries=summary_cache,
        )
        incoming_songs = seeds.validate_song_lines(
            warehouse, read_table(spark, data_dir, "song_lines")
        )
        updated_seeds = {
            seeds.STATE_CODES: seeds.trim_state_codes(state_codes),
            seeds.SONGS: seeds.merge_songs(warehouse.read(seeds.SONGS), incoming_songs),
        }
        return union(
            [
                reload_seed(warehouse, seed, rows, summaries=summary_cache)
                for seed, rows in updated_seeds.items()
            ]
        )


def topic_to_wide_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the broker's listens through the lake, staging and the star schema, and return the wide view."""
    warehouse = _warehouse_with_songs(spark, data_dir)
    lake = Lake.fresh(spark)
    ingest_to_lake(
        open_exported_broker(spark, data_dir), lake, [schemas.LISTENS], every=None
    )
    state_codes = read_table(spark, data_dir, seeds.STATE_CODES)
    star.run_hourly(
        warehouse,
        {schemas.LISTENS: lake.folder(schemas.LISTENS)},
        state_codes,
        RUN_DATE,
    )
    return warehouse.read(WIDE_VIEW)


def merge_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the broker's listens into the stored user dimension and return it."""
    model = IncrementalStar(Warehouse.fresh(spark, "incremental"))
    model.add(read_table(spark, data_dir, schemas.LISTENS), 0)
    model.merge_users()
    model.add(_read_broker_listens(spark, data_dir), 1)
    return model.merge_users()


def refresh_fact_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored fact table with the broker's listens and return it."""
    model = IncrementalStar(Warehouse.fresh(spark, "incremental"))
    inputs = star_inputs(spark, data_dir)
    model.add(inputs.listens, 0)
    model.refresh(inputs.songs, inputs.state_codes, RUN_DATE)
    model.add(_read_broker_listens(spark, data_dir), 1)
    return model.refresh(inputs.songs, inputs.state_codes, RUN_DATE)
