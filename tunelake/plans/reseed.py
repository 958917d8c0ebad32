"""Reload one seed table in an existing warehouse and rebuild only its downstream models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tunelake import schemas, workspace
from tunelake.functions.keys import fingerprint
from tunelake.operators.combine import union_with_label
from tunelake.plans import dimensions as dim
from tunelake.plans import star
from tunelake.plans.summary import ListenSummaryCache
from tunelake.plans.wide import FACT_TABLE
from tunelake.sources import seeds
from tunelake.sources.warehouse import Warehouse

DEPENDENT_DIMENSIONS = {
    seeds.STATE_CODES: (dim.LOCATION,),
    seeds.SONGS: (dim.ARTISTS, dim.SONGS),
}
_SCHEMAS = {
    seeds.STATE_CODES: schemas.STATE_CODE_SCHEMA,
    seeds.SONGS: schemas.SONG_SCHEMA,
}


def reload_seed(
    warehouse: Warehouse,
    seed: str,
    rows: DataFrame,
    with_models: bool = True,
    summaries: ListenSummaryCache | None = None,
) -> DataFrame:
    """Overwrite a seed, rebuild its dependent dimensions and the facts, and return row change counts per table.

    No lake files are loaded. Every step overwrites a whole table, so rerunning after a failure is idempotent.
    In an incrementally refreshed warehouse, pass ``with_models=False`` and let the next refresh rebuild the models.

    When reloading after an hourly run, pass that run's ``summaries`` so the listens are scanned only once.
    """
    dimensions = DEPENDENT_DIMENSIONS[seed]
    affected_tables = (seed, *dimensions, FACT_TABLE) if with_models else (seed,)
    with warehouse.exclusive():
        snapshots = {
            name: warehouse.replaceable(name).read() for name in affected_tables
        }
        warehouse.store(seed, rows.to(_SCHEMAS[seed]))
        if with_models:
            star.rebuild_models(warehouse, dimensions, summaries)
        changes = {
            name: count_row_changes(old_df, warehouse.read(name))
            for name, old_df in snapshots.items()
        }
        return workspace.materialize(
            union_with_label(changes, "table_name").select(lit(seed).alias("seed"), "*")
        )


def count_row_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row with the before, after, removed and added row counts, comparing the inputs as multisets.

    Rows are compared by a 128-bit fingerprint of all columns, which is much smaller than a full fact row.
    """
    combined_df = old_df.select(*new_df.columns, lit(True).alias("_old")).union(
        new_df.withColumn("_old", lit(False))
    )
    by_fingerprint = combined_df.groupBy(fingerprint(*new_df.columns))
    counts = by_fingerprint.agg(
        count_if("_old").alias("_was"), count_if(~col("_old")).alias("_is")
    )
    metrics = {
        "rows_before": "_was",
        "rows_after": "_is",
        "rows_removed": "greatest(_was - _is, 0)",
        "rows_added": "greatest(_is - _was, 0)",
    }
    return counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )
