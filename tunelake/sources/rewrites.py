"""Datasets in which some files are superseded because their rows have been rewritten elsewhere.

The ingestion log references every file of a lake dataset, so files cannot be modified in place. A rewrite is a
folder next to the dataset with two tables: the ``files`` it replaces and the replacement ``rows``. Rewrites are
cumulative: each one includes the previous one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, url_decode

from tunelake import workspace
from tunelake.operators.combine import union
from tunelake.sources import files
from tunelake.sources.journal import AlreadyRunningError, Journal

FILE_COLUMN = "dataset_file"
# About 1 MB of file names, which are sent to every executor as part of the query plan.
_MOST_NAMES_IN_FILTER = 10_000

# Reads a folder as a batch or streaming DataFrame. Accepts reader options as keyword arguments.
Loader = Callable[..., DataFrame]


class FileList:
    """Filters a dataset's rows by source file, using a table of non-null :data:`FILE_COLUMN` values.

    Short lists use an ``isin`` predicate, which lets Spark skip excluded files. Longer lists fall back to a join.
    """

    def __init__(self, table: DataFrame) -> None:
        file_names = [name for (name,) in table.take(_MOST_NAMES_IN_FILTER + 1)]
        self._table = table
        self._listed = (
            col(FILE_COLUMN).isin(file_names)
            if len(file_names) <= _MOST_NAMES_IN_FILTER
            else None
        )

    def inside(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self._table, FILE_COLUMN, "left_semi")
            if self._listed is None
            else rows.filter(self._listed)
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self._table, FILE_COLUMN, "left_anti")
            if self._listed is None
            else rows.filter(~self._listed)
        )


class DatasetSnapshot:
    """The dataset in ``folder`` as of a given rewrite version (default: latest). Version 0 is the original dataset."""

    def __init__(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._name, self._root = (
            self._folder.rpartition("/")[2],
            f"{self._folder}_rewrites",
        )
        self._journal = Journal(spark, f"{self._root}/log")
        self.number = self._journal.last_number() if version is None else version

    def as_begun_by(self, checkpoint: str) -> DatasetSnapshot:
        """Return the snapshot pinned when the stream first started, so rows rewritten later aren't read as new."""
        version_path = f"{checkpoint}/rewrite-of-{self._name}"
        files.create_file_if_absent(self._spark, version_path, str(self.number))
        return DatasetSnapshot(
            self._spark, self._folder, int(files.read_text(self._spark, version_path))
        )

    def rows(self, load: Loader) -> DataFrame:
        """Return the snapshot's active rows, whether or not the replaced files have been deleted yet."""
        return (
            self.rows_with_file(load).drop(FILE_COLUMN)
            if self.number
            else load(self._folder)
        )

    def rows_with_file(self, load: Loader) -> DataFrame:
        """Return the rows with their dataset-relative file path in :data:`FILE_COLUMN` (null for rewritten rows)."""
        source_file_col = self._within_dataset("_metadata.file_path")
        if not self.number:
            return load(self._folder).select("*", source_file_col)
        original_df = load(self._folder, ignoreMissingFiles=True).select(
            "*", source_file_col
        )
        return union(
            [FileList(self._replaced()).outside(original_df), load(self._table("rows"))]
        )

    def replace(self, replaced_files: DataFrame, rows: DataFrameWriter) -> None:
        """Atomically replace ``replaced_files`` and all previously rewritten rows with ``rows``."""
        name = workspace.unique_name("rewrite")
        rows.save(f"{self._root}/{name}/rows")
        (
            replaced_files.union(self._replaced()) if self.number else replaced_files
        ).write.parquet(f"{self._root}/{name}/files")
        if not self._journal.try_write(self.number + 1, {"folder": name}):
            raise AlreadyRunningError(
                f"Another run has rewritten {self._folder} meanwhile."
            )
        self.number += 1

    def current_files(self, pattern: str) -> DataFrame:
        """List the active files: originals that haven't been replaced, plus the replacement files."""
        if not self.number:
            return files.list_files(self._spark, self._folder, pattern=pattern)
        rewritten_files = files.list_files(
            self._spark, self._table("rows"), pattern=pattern
        )
        return union([self._written_files(pattern, "left_anti"), rewritten_files])

    def outdated_files(self, pattern: str) -> DataFrame:
        """List the replaced files that still exist, plus the data files of earlier or aborted rewrites."""
        stale_dirs = set(files.glob(self._spark, f"{self._root}/*/rows"))
        if not self.number:
            return files.list_files(self._spark, *stale_dirs, pattern=pattern)
        stale_dirs.remove(files.qualify_path(self._spark, self._table("rows")))
        replaced_files = self._written_files(pattern, "left_semi")
        return union(
            [
                replaced_files,
                files.list_files(self._spark, *stale_dirs, pattern=pattern),
            ]
        )

    def _written_files(self, pattern: str, join_type: str) -> DataFrame:
        """Join the original files with the replaced files. Paths are URL-encoded in a scan but not in a listing."""
        original_files = files.list_files(
            self._spark, self._folder, pattern=pattern
        ).select("*", self._within_dataset("path"))
        decoded_path = url_decode(F.replace(FILE_COLUMN, lit("+"), lit("%2B"))).alias(
            FILE_COLUMN
        )
        return original_files.join(
            self._replaced().select(decoded_path), FILE_COLUMN, join_type
        ).drop(FILE_COLUMN)

    def _within_dataset(self, path: str) -> Column:
        return substring_index(path, f"/{self._name}/", -1).alias(FILE_COLUMN)

    def _table(self, name: str) -> str:
        return f"{self._root}/{self._journal.read(self.number)['folder']}/{name}"

    def _replaced(self) -> DataFrame:
        return self._spark.read.schema(f"{FILE_COLUMN} string").parquet(
            self._table("files")
        )
