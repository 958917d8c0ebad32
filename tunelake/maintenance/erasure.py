"""User data erasure across the lake, staging and the star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tunelake import schemas, workspace
from tunelake.operators.combine import union_with_label, union
from tunelake.operators.layout import unsorted_writes
from tunelake.plans import dimensions as dim
from tunelake.plans import star
from tunelake.plans.incremental import REFRESH_JOB
from tunelake.plans.summary import ListenSummaryCache
from tunelake.plans.wide import FACT_TABLE, WIDE_VIEW
from tunelake.sources import batches, files, staging
from tunelake.sources.lake import Lake
from tunelake.sources.rewrites import FILE_COLUMN, FileList
from tunelake.sources.warehouse import Warehouse

_LISTEN_DERIVED_DIMENSIONS = (dim.USERS, dim.LOCATION, dim.USER_AGENTS)
# These ids don't identify an individual user.
_PLACEHOLDER_USER_IDS = (0, 1)
_SMALL_FILE_BYTES = 1 << 20


def cancelled_users(page_views: DataFrame) -> DataFrame:
    """Return the distinct ``userid`` values of users who cancelled their account."""
    cancellations = page_views.filter(
        (col("page") == "Cancel") & ~col("userid").isin(*_PLACEHOLDER_USER_IDS)
    )
    return cancellations.select("userid").distinct()


def erase_users(
    warehouse: Warehouse,
    lake: Lake,
    users: DataFrame,
    summaries: ListenSummaryCache | None = None,
) -> DataFrame:
    """Delete all rows for ``users``, a DataFrame of any size with ``userid``, from a lake and its built warehouse.

    Only lake files containing matching rows are rewritten, and ingestion can run concurrently. Staging is then
    reloaded from the lake, and the models are rebuilt. Each step is atomic, so an interrupted erasure can be
    rerun. Null ids are ignored, and events that arrive later require another erasure.

    Returns the stale files. The erased rows are not permanently removed until these files are deleted.
    """
    if files.exists(warehouse.spark, warehouse.checkpoint(REFRESH_JOB)):
        raise ValueError(
            f"{warehouse.namespace} is refreshed incrementally; erasing needs the hourly job's warehouse."
        )
    with warehouse.exclusive(), workspace.ScratchSpace(lake.spark) as scratch:
        ids = scratch.materialize(users.select(col("userid").cast("long")).distinct())
        rewrite_topic = partial(
            _rewrite_affected_files, lake, ids=ids, keep=scratch.materialize
        )
        with unsorted_writes(lake.spark):
            workspace.run_in_parallel(lake.spark, rewrite_topic, schemas.EVENT_SCHEMAS)
        staging.load_events(warehouse, lake.folders())
        star.rebuild_models(warehouse, _LISTEN_DERIVED_DIMENSIONS, summaries)
        return workspace.materialize(_find_stale_files(warehouse, lake))


def row_counts(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Eagerly compute ``layer``, ``object_name`` and ``row_count`` for every dataset that contains user data."""

    def count_rows(read: Callable[[str], DataFrame], names: Iterable[str]) -> DataFrame:
        return union_with_label(
            {name: read(name).select(count("*").alias("row_count")) for name in names},
            "object_name",
        )

    layers = {
        "lake": count_rows(lake.read, schemas.EVENT_SCHEMAS),
        "staging": count_rows(
            partial(staging.staged_events, warehouse), schemas.EVENT_SCHEMAS
        ),
        "model": count_rows(
            warehouse.read, (*_LISTEN_DERIVED_DIMENSIONS, FACT_TABLE, WIDE_VIEW)
        ),
    }
    return workspace.materialize(union_with_label(layers, "layer"))


def _rewrite_affected_files(
    lake: Lake, topic: str, ids: DataFrame, keep: workspace.Materializer
) -> None:
    dataset = lake.rewrites(topic)
    events = dataset.rows_with_file(lake.loader(topic))
    affected = keep(
        events.select(FILE_COLUMN, "userid")
        .distinct()
        .join(ids, "userid", "left_semi")
        .select(FILE_COLUMN)
        .distinct()
    )
    if affected.isEmpty():
        return
    replaced_files = FileList(affected.dropna())

    def read_retained_rows(file_filter: Column) -> DataFrame:
        df = dataset.rows_with_file(
            lambda path, **options: lake.loader(topic)(path, **options).filter(
                file_filter
            )
        )
        rows_to_rewrite = union(
            [replaced_files.inside(df), df.filter(col(FILE_COLUMN).isNull())]
        ).drop(FILE_COLUMN)
        return rows_to_rewrite.join(ids, "userid", "left_anti")

    # Rebalance to compact small files. Larger files don't benefit from a shuffle, so they keep their partitioning.
    is_small = col("_metadata.file_size") < _SMALL_FILE_BYTES
    retained = union(
        [
            read_retained_rows(~is_small),
            read_retained_rows(is_small).hint("rebalance", *lake.partition_by),
        ]
    )
    dataset.replace(
        affected.dropna(),
        retained.write.format(lake.file_format).partitionBy(*lake.partition_by),
    )


def _find_stale_files(warehouse: Warehouse, lake: Lake) -> DataFrame:
    folders = [
        folder
        for event in schemas.EVENT_SCHEMAS
        for folder in staging.list_outdated_folders(warehouse, event)
    ]
    for model in (
        *_LISTEN_DERIVED_DIMENSIONS,
        FACT_TABLE,
        star.EXACT_FACT,
        star.SITE_FACT,
    ):
        all_folders = batches.list_batch_folders(lake.spark, warehouse.location(model))
        folders += [
            folder.path
            for folder in set(all_folders)
            - set(batches.get_active_folders(lake.spark, all_folders))
        ]
    lake_files = (
        lake.rewrites(topic).outdated_files(f"*.{lake.file_format}")
        for topic in schemas.EVENT_SCHEMAS
    )
    return union([*lake_files, files.list_files(lake.spark, *folders)])
