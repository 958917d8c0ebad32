"""Incremental datasets stored as one Parquet folder per batch.

A folder is named after its batch id range and is committed once Spark writes its ``_SUCCESS`` marker. This makes
batch writes atomic and lets retries be detected by batch id, with no additional metadata. A folder that covers
multiple batches supersedes their individual folders.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from tunelake.sources import files
from tunelake.sources.files import Day

SUCCESS_MARKER = "_SUCCESS"
_FOLDER_NAME_PATTERN = re.compile(r"batches_(\d+)_(\d+)_\w+")
_DAY = "stored_day"
_BATCH = "_batch"
_GONE = "_gone"


@dataclass(frozen=True)
class BatchFolder:
    """A folder containing the rows of batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    path: str


def list_batch_folders(spark: SparkSession, root: str) -> list[BatchFolder]:
    """List the batch folders under ``root``, committed or not. Each is sorted before those it would supersede."""
    matches = filter(
        None, map(_FOLDER_NAME_PATTERN.fullmatch, files.list_child_names(spark, root))
    )
    folders = (
        BatchFolder(int(match[1]), int(match[2]), f"{root}/{match[0]}")
        for match in matches
    )
    return sorted(folders, key=lambda folder: (-folder.last, folder.first))


def get_active_folders(
    spark: SparkSession, folders: Iterable[BatchFolder], before: float = math.inf
) -> list[BatchFolder]:
    """Return the folders from :func:`list_batch_folders` that were active prior to batch ``before``, newest first."""
    active_folders = []
    for folder in folders:
        if folder.last < before and files.exists(
            spark, f"{folder.path}/{SUCCESS_MARKER}"
        ):
            active_folders.append(folder)
            before = folder.first
    return active_folders


def write_folder(
    rows: DataFrame, root: str, first: int, last: int, *partition_by: str
) -> None:
    """Write the folder for a batch range. Each attempt uses a unique name, so existing data is never overwritten."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).parquet(
        f"{root}/batches_{first}_{last}_{uuid.uuid4().hex[:12]}"
    )


def collect_distinct_days(days: DataFrame) -> set[Day]:
    """Return a single column's distinct values as partition names. Only one value per day is collected."""
    return {day for (day,) in days.distinct().select(days[0].cast("string")).collect()}


class BatchDataset:
    """A dataset stored under ``root``, optionally partitioned by the expression ``day``.

    With ``keys``, a batch stores only changed rows, and each key's rows are merged on read. Columns in ``merge``
    use the given SQL aggregates, and other columns take the latest value. Columns that start with an underscore
    are excluded from :meth:`query`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        day: Column | None = None,
        keys: Sequence[str] = (),
        merge: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._day = lit("all") if day is None else day
        self._keys = list(keys)
        value_columns = (
            name for name in [*self.schema.names, _GONE] if name not in keys
        )
        self._merged = {
            name: (merge or {}).get(name, f"max_by({name}, {_BATCH})")
            for name in value_columns
        }
        self._merged[_BATCH] = f"max({_BATCH})"
        self._days_in = lru_cache(maxsize=4096)(partial(files.day_folders, spark))

    def folders(self, before: float = math.inf) -> list[BatchFolder]:
        """Return the active folders, newest first."""
        return get_active_folders(
            self.spark, list_batch_folders(self.spark, self.root), before
        )

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max((folder.last for folder in self.folders()), default=-1)

    def days(self, since: int = 0) -> set[Day]:
        """Return the day partitions that may contain rows from batch ``since`` onward."""
        return {
            day
            for folder in self.folders()
            if folder.last >= since
            for day in self._days_in(folder.path)
        }

    def read(
        self,
        days: Collection[Day] | None = None,
        among: DataFrame | None = None,
        since: int = 0,
        before: float = math.inf,
    ) -> DataFrame:
        """Read the dataset, optionally filtered by ``days``, a batch range or a semi join with ``among``."""
        folders = [folder for folder in self.folders(before) if folder.last >= since]
        rows = self._stored(folders, days).filter(col(_BATCH) >= since)
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        return self._merge(rows, folders).filter(~col(_GONE)).select(self.schema.names)

    def query(self) -> str:
        """Return an SQL query that selects the current rows, for use in a view definition."""
        public_fields = [
            field for field in self.schema if not field.name.startswith("_")
        ]
        folder_names = [
            folder.path.rpartition("/")[2]
            for folder in self.folders()
            if self._days_in(folder.path)
        ]
        if not folder_names:
            return f"SELECT {', '.join(f'NULL::{f.dataType.simpleString()} AS `{f.name}`' for f in public_fields)} LIMIT 0"
        source = f"parquet.`{self.root}/{{{','.join(folder_names)}}}/{_DAY}=*`"
        if self._keys and len(folder_names) > 1:
            keys = ", ".join(self._keys)
            aggregates = ", ".join(
                f"{sql} AS {name}" for name, sql in self._merged.items()
            )
            source = f"(SELECT {keys}, {aggregates} FROM {source} GROUP BY {keys})"
        return f"SELECT {', '.join(f'`{field.name}`' for field in public_fields)} FROM {source} WHERE NOT {_GONE}"

    def add(self, rows: DataFrame, batch_id: int, rebalance: bool = True) -> None:
        """Append a batch. Like all batch writes, this is a no-op if ``batch_id`` or a later batch is committed.

        Rows that are range-partitioned by time already produce few files and do not need ``rebalance``.
        """
        self._store(self._marked(rows), batch_id, batch_id, rebalance)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch that replaces all existing rows."""
        self._store(self._marked(rows), 0, batch_id)

    def exchange(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Write the upserts and tombstones needed to replace the stored rows in ``old_df`` with ``new_df``."""
        row = struct(*self.schema.names)
        sides = [
            df.to(self.schema).select(*self._keys, row.alias(side))
            for side, df in (("a", old_df), ("b", new_df))
        ]
        changes_df = (
            sides[0]
            .unionByName(sides[1], allowMissingColumns=True)
            .groupBy(self._keys)
            .agg(F.max("a").alias("old"), F.max("b").alias("new"))
            .filter(~col("old").eqNullSafe(col("new")))
            .select(coalesce("new", "old").alias("row"), isnull("new").alias(_GONE))
        )
        self._store(changes_df.select("row.*", _GONE), batch_id, batch_id)

    def fold(self, min_folders: int) -> None:
        """Compact recent folders into one if at least ``min_folders`` qualify. Batches may be added concurrently.

        An older folder is included once the newer ones cover as many batches, so a row is rewritten a logarithmic
        number of times. The latest folder is excluded because a retried batch reads the dataset's previous state.
        """
        to_compact: list[BatchFolder] = []
        for folder in self.folders()[1:]:
            if (
                to_compact
                and folder.last - folder.first
                > to_compact[0].last - to_compact[-1].first
            ):
                break
            to_compact.append(folder)
        if len(to_compact) >= max(min_folders, 2):
            rows = self._merge(self._stored(to_compact), to_compact)
            first = to_compact[-1].first
            self._write(
                self._by_day(rows if first else rows.filter(~col(_GONE))),
                first,
                to_compact[0].last,
            )

    def _marked(self, rows: DataFrame) -> DataFrame:
        return rows.to(self.schema).withColumn(_GONE, lit(False))

    def _store(
        self, rows: DataFrame, first: int, batch_id: int, rebalance: bool = True
    ) -> None:
        if batch_id > self.last_batch():
            self._write(
                self._by_day(
                    rows.withColumn(_BATCH, lit(batch_id).cast("long")), rebalance
                ),
                first,
                batch_id,
            )

    def _by_day(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        df_with_day = rows.withColumn(_DAY, self._day)
        # Rebalancing coalesces small day partitions into few files and splits large ones across many tasks.
        return df_with_day.hint("rebalance", _DAY) if rebalance else df_with_day

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        write_folder(rows, self.root, first, last, _DAY)

    def _stored(
        self, folders: Iterable[BatchFolder], days: Collection[Day] | None = None
    ) -> DataFrame:
        partitions = (
            partition
            for folder in folders
            for partition in self._days_in(folder.path).items()
        )
        schema = StructType([*self.schema]).add(_GONE, "boolean").add(_BATCH, "long")
        return files.read_parquet(
            self.spark,
            [path for day, path in partitions if days is None or day in days],
            schema,
        )

    def _merge(self, rows: DataFrame, folders: Collection[BatchFolder]) -> DataFrame:
        if not self._keys or len(folders) < 2:
            return rows
        return rows.groupBy(self._keys).agg(
            *(expr(sql).alias(name) for name, sql in self._merged.items())
        )
