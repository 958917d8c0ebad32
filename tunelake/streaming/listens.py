"""Streaming deduplication of listens, and enrichment with catalogue ids and state names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tunelake import schemas, workspace
from tunelake.functions import clock
from tunelake.functions.text import strip_marks
from tunelake.operators.combine import join_null_safe
from tunelake.operators.layout import advisory_partition_bytes, estimate_row_bytes
from tunelake.operators.ranking import first_per_group
from tunelake.plans.dimensions import UNKNOWN
from tunelake.sources import sinks
from tunelake.sources.batches import collect_distinct_days
from tunelake.sources.files import Day
from tunelake.sources.warehouse import Warehouse
from tunelake.streaming.live import LiveTable

ENRICHED_LISTENS = "enriched_listens"
SONG_LOOKUP = "enrichment_songs"
STATE_LOOKUP = "enrichment_states"
_HASH_COLUMN = "_hash"
# Aggregate sizes by hash bucket, so the number of groups scales with a batch's days rather than its row count.
_NUM_BUCKETS = 1024


class DistinctListens(LiveTable):
    """Deduplicated listens, with no limit on how late a duplicate may arrive.

    Events have no id, so all columns are compared. Duplicates share a timestamp and hash, so a batch scans
    only the hashes in the affected day partitions, and reads full rows only for matching hashes.
    A single range shuffle on timestamp and hash both co-locates a batch's duplicates and clusters the output by day.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = StructType([*schemas.export_schema(schemas.LISTENS)]).add(
            _HASH_COLUMN, "long"
        )
        self.table = self.open_table("listens", schema, clock.day_of("ts"))

    def prepare(self, listens: DataFrame) -> DataFrame:
        return listens.to(schemas.export_schema(schemas.LISTENS))

    def read(self) -> DataFrame:
        return self.table.read().drop(_HASH_COLUMN)

    def apply(
        self, batch: DataFrame, batch_id: int, keep: workspace.Materializer
    ) -> None:
        hashed = batch.withColumn(_HASH_COLUMN, xxhash64(*batch.columns))
        bucket = pmod(_HASH_COLUMN, lit(_NUM_BUCKETS))
        target_bytes = advisory_partition_bytes(self.spark)
        sizes = _estimate_partition_sizes(hashed, bucket, target_bytes)
        # Range partitioning can't split identical rows, so deduplicate skewed buckets first to avoid oversized tasks.
        is_skewed = bucket.isin(
            [size.crowd for size in sizes if size.crowd is not None]
        )
        incoming = hashed.filter(~is_skewed).union(hashed.filter(is_skewed).distinct())

        def read_hash_matches(rows: DataFrame, days: set[Day]) -> DataFrame:
            return self.table.read(
                days, among=rows.select(_HASH_COLUMN), before=batch_id
            )

        candidates = keep(
            read_hash_matches(incoming, {size.day for size in sizes}).select(
                "ts", _HASH_COLUMN
            )
        )
        existing_rows = keep(
            read_hash_matches(
                candidates, collect_distinct_days(candidates.select(clock.day_of("ts")))
            )
        )
        new_rows = join_null_safe(
            incoming, existing_rows, incoming.columns, "left_anti"
        )
        num_partitions = sum(size.bytes for size in sizes) // target_bytes + 1
        self.table.add(
            _deduplicate_by_sort(
                new_rows.repartitionByRange(num_partitions, "ts", _HASH_COLUMN)
            ),
            batch_id,
            rebalance=False,
        )


def _deduplicate_by_sort(hashed: DataFrame) -> DataFrame:
    """Drop duplicate rows with one sort, avoiding the two hash maps ``distinct()`` would hold in the write task."""
    window = Window.partitionBy("ts", _HASH_COLUMN).orderBy(
        hashed.drop("ts", _HASH_COLUMN).columns
    )
    deduplicated = hashed.withColumn(
        "_first", rank().over(window) == row_number().over(window)
    ).filter("_first")
    # Adding zero normalizes -0.0 to 0.0. They compare equal, so the result would otherwise depend on row order.
    normalized_doubles = {
        name: col(name) + 0.0 for name, dtype in hashed.dtypes if dtype == "double"
    }
    return deduplicated.drop("_first").withColumns(normalized_doubles)


def _estimate_partition_sizes(
    hashed: DataFrame, bucket: Column, skew_threshold_bytes: int
) -> list[Row]:
    """Estimate the size in ``bytes`` of each ``day``.

    A bucket that exceeds ``skew_threshold_bytes`` on a day is reported separately, with its id in ``crowd``.
    """
    grouped = hashed.groupBy(clock.day_of("ts").alias("day"), bucket.alias("bucket"))
    bucket_sizes = grouped.agg(F.sum(estimate_row_bytes(hashed)).alias("bytes"))
    skewed_bucket = when(col("bytes") > skew_threshold_bytes, col("bucket")).alias(
        "crowd"
    )
    day_sizes = bucket_sizes.groupBy("day", skewed_bucket).agg(
        F.sum("bytes").alias("bytes")
    )
    return day_sizes.withColumn("day", col("day").cast("string")).collect()


def build_song_lookup(songs: DataFrame) -> DataFrame:
    """Return the row with the smallest catalogue ids per artist (stripped of quotes and backslashes) and title."""
    normalized_songs = songs.select(
        strip_marks("artist_name").alias("plain_artist"),
        col("title").alias("song"),
        "song_id",
        "artist_id",
    )
    order_by = [asc_nulls_last("song_id"), asc_nulls_last("artist_id")]
    return first_per_group(normalized_songs, ["plain_artist", "song"], order_by)


def enrich_listens(
    listens: DataFrame, song_lookup: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Return one row per listen with its state name and :func:`build_song_lookup` ids, in batch or streaming mode."""
    return (
        listens.withColumn("plain_artist", strip_marks("artist"))
        .join(song_lookup, ["plain_artist", "song"], "left")
        .join(state_codes, col("state") == col("stateCode"), "left")
        .withColumn("state_name", coalesce("stateName", lit(UNKNOWN)))
        .select("ts", "userid", "artist", "song", "song_id", "artist_id", "state_name")
    )


def start_enrichment(
    warehouse: Warehouse,
    listens: DataFrame,
    songs: DataFrame,
    state_codes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich a stream of listens and append it to ``enriched_listens`` with exactly-once semantics."""
    # Snapshot the lookups into dedicated tables, since seed files are replaced and cleaned up while the stream runs.
    lookups = warehouse.store(SONG_LOOKUP, build_song_lookup(songs)), warehouse.store(
        STATE_LOOKUP, state_codes
    )
    enriched = enrich_listens(listens, *lookups)
    table = warehouse.ensure_table(ENRICHED_LISTENS, enriched.schema)
    return sinks.build_stream_writer(
        enriched, warehouse.checkpoint(ENRICHED_LISTENS), every
    ).toTable(table, "parquet")
