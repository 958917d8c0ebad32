"""Inventory and small-file compaction for the streaming lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, regexp_extract

from tunelake import schemas, workspace
from tunelake.maintenance.planning import TARGET_FILE_BYTES
from tunelake.operators.combine import join_null_safe, union_with_label
from tunelake.operators.layout import pack_files
from tunelake.sources.journal import Journal
from tunelake.sources.lake import Lake

YEAR_PARTITION_COLUMNS = ("year", "month", "day", "hour")


def lake_inventory(lake: Lake) -> DataFrame:
    """Return row, year, file and byte counts per partition. ``years`` above 1 means a partition mixes years."""

    def get_topic_inventory(topic: str) -> DataFrame:
        partition_cols = [
            regexp_extract("path", rf".*/{column}=([^/]+)/", 1)
            .try_cast("int")
            .alias(column)
            for column in lake.partition_by
        ]
        data_files = lake.rewrites(topic).current_files(f"*.{lake.file_format}")
        file_stats = data_files.groupBy(partition_cols).agg(
            count("*").alias("files"), F.sum("bytes").alias("bytes")
        )
        aggs = (count("*").alias("row_count"), count_distinct("year").alias("years"))
        return join_null_safe(
            lake.read(topic).groupBy(*lake.partition_by).agg(*aggs),
            file_stats,
            lake.partition_by,
        )

    return union_with_label(
        workspace.run_in_parallel(
            lake.spark, get_topic_inventory, schemas.EVENT_SCHEMAS
        ),
        "topic",
    )


def compact_lake(
    lake: Lake, target: str, target_bytes: int = TARGET_FILE_BYTES
) -> Lake:
    """Compact the lake's committed rows into a new root under ``target``, partitioned by year, month, day and hour.

    The streaming lake can't be compacted in place: the ingestion log references its files, and downstream loads
    would treat rewritten files as new. The copy is visible to :func:`get_latest_compacted_lake` only once complete.
    """
    root = f"{target}/{workspace.unique_name('lake')}"

    def compact_topic(topic: str) -> None:
        def load_with_metadata(path: str, **options: object) -> DataFrame:
            return lake.loader(topic)(path, **options).select("*", "_metadata")

        repartitioned = _repartition_to_target_size(
            lake.rewrites(topic).rows(load_with_metadata), target_bytes
        )
        repartitioned.drop("_metadata").write.partitionBy(
            *YEAR_PARTITION_COLUMNS
        ).parquet(f"{root}/{topic}")

    workspace.run_in_parallel(lake.spark, compact_topic, schemas.EVENT_SCHEMAS)
    journal = Journal(lake.spark, f"{target}/log")
    while not journal.try_write(journal.last_number() + 1, {"root": root}):
        pass
    return get_latest_compacted_lake(lake.spark, target)


def get_latest_compacted_lake(spark: SparkSession, target: str) -> Lake:
    """Return the latest fully written compacted lake under ``target``."""
    journal = Journal(spark, f"{target}/log")
    if not (version := journal.last_number()):
        raise FileNotFoundError(f"There is no complete lake below {target}.")
    return Lake(
        spark,
        journal.read(version)["root"],
        f"{target}/checkpoints",
        partition_by=YEAR_PARTITION_COLUMNS,
    )


def _repartition_to_target_size(events: DataFrame, target_bytes: int) -> DataFrame:
    """Repartition events to produce files of about ``target_bytes``.

    Small files are mostly overhead, so sizes are estimated from the file with the fewest bytes per row.
    """
    partition = concat_ws("/", *YEAR_PARTITION_COLUMNS)
    file_stats = events.groupBy(
        partition.alias("folder"), "_metadata.file_path", "_metadata.file_size"
    ).count()
    min_row_bytes = F.min(col("file_size") / col("count"))
    stats = file_stats.groupBy("folder").agg(F.sum("count"), min_row_bytes).collect()
    if not stats:
        return events
    row_bytes = min(size for _, _, size in stats)
    return pack_files(
        events,
        partition,
        {name: max(1, int(rows * row_bytes / target_bytes)) for name, rows, _ in stats},
    )
