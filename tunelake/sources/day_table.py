"""Catalog tables of events partitioned by UTC event date, backed by Iceberg or plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tunelake import workspace
from tunelake.functions import clock
from tunelake.sources import catalog, files, sinks
from tunelake.sources.catalog import to_sql_literal
from tunelake.sources.files import Day
from tunelake.sources.journal import Journal, record_file_name

# The last committed batch ID for each source.
Progress = Mapping[str, int]

DAY_COLUMN = "event_day"
APPEND = "append"
OVERWRITE = "overwrite"
COMPACT = "replace"
EXPIRE = "expire"


@dataclass(frozen=True)
class IcebergDayTable:
    """Requires the Iceberg runtime and a configured catalog; ``name`` is ``catalog.namespace.table``."""

    spark: SparkSession
    name: str

    def create(self, schema: StructType) -> IcebergDayTable:
        catalog.ensure_namespace(self.spark, self.name.rpartition(".")[0])
        self.spark.sql(
            catalog.build_create_table_ddl(
                self.name, schema, None, ["days(ts)"], "iceberg"
            )
        )
        return self

    def append_stream(
        self, rows: DataFrame, checkpoint: str, trigger_interval: str | None
    ) -> StreamingQuery:
        writer = sinks.build_stream_writer(rows, checkpoint, trigger_interval)
        return (
            writer.format("iceberg").option("fanout-enabled", True).toTable(self.name)
        )

    def call(self, procedure: str, **arguments: object) -> dict:
        """Run one of Iceberg's maintenance procedures on this table and return its summary."""
        named_args = ", ".join(
            f"{k} => {v}"
            for k, v in {"table": to_sql_literal(self.name), **arguments}.items()
        )
        statement = (
            f"CALL {self.name.partition('.')[0]}.system.{procedure}({named_args})"
        )
        return self.spark.sql(statement).first().asDict()


class ConcurrentModificationError(RuntimeError):
    """A concurrent job rewrote the same partitions first. Nothing was committed, so it is safe to retry."""


@dataclass(frozen=True)
class Commit:
    """A commit log entry listing the partition directories that received ``staged`` files and those removed."""

    version: int = 0
    operation: str = ""
    committed_at: str = clock.EPOCH.isoformat()
    staged: str | None = None
    added: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    oldest_kept: int = 1

    def includes(self, progress: Progress | None) -> bool:
        """Return whether all batches in ``progress`` have already been committed."""
        return bool(progress) and all(
            self.progress.get(source, -1) >= batch_id
            for source, batch_id in progress.items()
        )


class ParquetDayTable:
    """A standard Spark table partitioned by an additional trailing column, ``event_day``.

    Appends move staged files into their partition directories. Rewrites point partitions at new directories under
    ``rewritten/<version>/``, so each partition is replaced atomically. Both operations are first recorded in a
    write-ahead log, which lets the next job recover an interrupted commit.

    Plain ``INSERT INTO`` also works, but not while the same partition is being rewritten.
    """

    def __init__(
        self, spark: SparkSession, name: str, root: str, time_column: str = "ts"
    ) -> None:
        self.spark = spark
        self.name = name
        self.time_column = time_column
        self.root = files.qualify_path(spark, root)
        self.journal = Journal(spark, f"{self.root}/log")
        self._completed = 0

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.root}/columns")

    def create(self, schema: StructType) -> ParquetDayTable:
        """Create the table if it does not exist."""
        files.create_file_if_absent(
            self.spark, f"{self.root}/columns", catalog.schema_to_ddl(schema)
        )
        self.publish()
        return self

    def schema(self) -> StructType:
        """Return the table schema without the partition column."""
        return StructType.fromDDL(files.read_text(self.spark, f"{self.root}/columns"))

    def day_of(self, rows: DataFrame) -> Column:
        return clock.day_of(clock.utc_column(rows, self.time_column))

    def publish(self) -> None:
        """Register the table in the catalog if it is missing, and recover any interrupted commit."""
        if not self.spark.catalog.tableExists(self.name):
            catalog.ensure_namespace(
                self.spark, self.name.rpartition(".")[0], self.root.rpartition("/")[0]
            )
            schema = self.schema().add(DAY_COLUMN, "date")
            self.spark.sql(
                catalog.build_create_table_ddl(
                    self.name, schema, f"{self.root}/data", [DAY_COLUMN]
                )
            )
            self._add_partitions(self._day_folders().values())
        self.last_commit()

    def last_commit(self) -> Commit:
        """Return the latest commit, applying it first if necessary."""
        while (version := self.journal.last_number()) != self._completed:
            self._complete(Commit(**self.journal.read(version)))
            self._completed = version
        return Commit(**self.journal.read(version)) if version else Commit()

    def folders(self, days: Collection[Day] | None = None) -> dict[Day, str]:
        """Map each stored day to its partition directory, relative to the table root."""
        self.last_commit()
        return {
            day: folder
            for day, folder in self._day_folders().items()
            if days is None or day in days
        }

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table's current rows, optionally restricted to the partitions in ``days``."""
        paths = [f"{self.root}/{folder}" for folder in self.folders(days).values()]
        return files.read_parquet(self.spark, paths, self.schema())

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        at: datetime | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append rows, unless the batch identified by ``progress`` has already been committed."""
        if self.last_commit().includes(progress):
            return
        staging_dir = self._stage(rows, rebalance)
        while not (head := self.last_commit()).includes(progress):
            partition_dirs = self._day_folders()
            added = [
                partition_dirs.get(files.day_in(name), f"data/{name}")
                for name in self._day_names(staging_dir)
            ]
            if self._commit(
                head, APPEND, progress, at, staged=staging_dir, added=added
            ):
                break
        files.remove_owned_folder(self.spark, f"{self.root}/{staging_dir}")

    def append_stream(
        self, rows: DataFrame, checkpoint: str, trigger_interval: str | None
    ) -> StreamingQuery:
        stream_id = sinks.get_or_create_stream_id(self.spark, checkpoint)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Nearly all rows in a micro-batch belong to the current day, so shuffling by day would not help.
            self.append(batch_df, {stream_id: batch_id}, rebalance=False)

        return sinks.write_batches(rows, append_batch, checkpoint, trigger_interval)

    def rewrite(
        self,
        days: Collection[Day],
        transform: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
        operation: str = OVERWRITE,
        at: datetime | None = None,
    ) -> None:
        """Rewrite partitions using ``transform``, preserving concurrent appends. Output must stay within ``days``."""
        if self.last_commit().includes(progress):
            return
        old_dirs = self.folders(days)
        existing_df = self.read(days)
        processed_files = set(existing_df.inputFiles())
        staging_dir = self._stage(
            transform(existing_df), rebalance=operation != COMPACT
        )
        for folder in old_dirs.values():
            files.make_folder(
                self.spark, f"{self.root}/{staging_dir}/{folder.rpartition('/')[2]}"
            )
        if unexpected_days := set(
            map(files.day_in, self._day_names(staging_dir))
        ).difference(days):
            raise ValueError(
                f"The rewritten rows belong to other days, such as {unexpected_days.pop()}."
            )

        while True:
            head, current_dirs = self.last_commit(), self.folders(days)
            if any(
                folder != old_dirs.get(day) and not folder.startswith("data/")
                for day, folder in current_dirs.items()
            ):
                raise ConcurrentModificationError(self.root)
            if new_files := set(self.read(days).inputFiles()) - processed_files:
                self._stage(
                    files.read_parquet(
                        self.spark, list(map(unquote, new_files)), self.schema()
                    ),
                    into=staging_dir,
                )
                processed_files |= new_files
            added = [
                f"rewritten/{head.version + 1}/{name}"
                for name in self._day_names(staging_dir)
            ]
            if self._commit(
                head,
                operation,
                progress,
                at,
                staged=staging_dir,
                added=added,
                removed=[*current_dirs.values()],
            ):
                return

    def expire_before(self, version: int) -> None:
        """Mark the snapshots before ``version`` as expired."""
        while (head := self.last_commit()).oldest_kept < version:
            self._commit(head, EXPIRE, None, clock.EPOCH, oldest_kept=version)

    def _day_folders(self) -> dict[Day, str]:
        """Map each day to its latest rewrite directory, falling back to Spark's default partition location."""
        rewritten = (
            path.split("/")[-3:]
            for path in files.glob(
                self.spark, f"{self.root}/rewritten/*/{DAY_COLUMN}=*"
            )
        )
        folders = [f"data/{name}" for name in self._day_names("data")]
        folders += map("/".join, sorted(rewritten, key=lambda parts: int(parts[1])))
        return {files.day_in(folder): folder for folder in folders}

    def _day_names(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_child_names(self.spark, f"{self.root}/{folder}")
            if name.startswith(DAY_COLUMN)
        ]

    def _stage(
        self, rows: DataFrame, rebalance: bool = True, into: str | None = None
    ) -> str:
        staging_dir = into or f"staged/{workspace.unique_name('files')}"
        rows = rows.to(self.schema()).withColumn(DAY_COLUMN, self.day_of(rows))
        # Rebalancing coalesces small partitions into fewer files and splits skewed ones across tasks.
        rows = rows.hint("rebalance", DAY_COLUMN) if rebalance else rows
        rows.write.parquet(
            f"{self.root}/{staging_dir}", mode="append", partitionBy=DAY_COLUMN
        )
        return staging_dir

    def _commit(
        self,
        head: Commit,
        operation: str,
        progress: Progress | None,
        at: datetime | None,
        **changes: object,
    ) -> bool:
        """Log and apply a commit. Return ``False`` if another job has committed since ``head``."""
        committed_at = max(
            head.committed_at, clock.to_naive_utc(at or clock.utc_now()).isoformat()
        )
        inherited_fields = {
            "progress": {**head.progress, **(progress or {})},
            "oldest_kept": head.oldest_kept,
        }
        commit = Commit(
            head.version + 1, operation, committed_at, **inherited_fields | changes
        )
        committed = self.journal.try_write(commit.version, asdict(commit))
        self.last_commit()
        return committed

    def _complete(self, commit: Commit) -> None:
        """Apply a logged commit. Every step is idempotent and safe for multiple jobs to run concurrently."""
        staging_path = f"{self.root}/{commit.staged}"
        if commit.operation == APPEND:
            for folder in commit.added:
                for path in files.glob(
                    self.spark, f"{staging_path}/{folder.rpartition('/')[2]}/*.parquet"
                ):
                    files.move(
                        self.spark,
                        path,
                        f"{self.root}/{folder}/{path.rpartition('/')[2]}",
                    )
        elif commit.staged and files.exists(self.spark, staging_path):
            files.move(
                self.spark, staging_path, f"{self.root}/rewritten/{commit.version}"
            )

        if self.spark.catalog.tableExists(self.name):
            current_dirs = self._day_folders()
            self._add_partitions(
                [current_dirs[files.day_in(folder)] for folder in commit.added]
            )
            for folder in (
                current_dirs[files.day_in(folder)] for folder in commit.removed
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} {self._partition(folder, 'SET LOCATION')}"
                )
            self.spark.catalog.refreshTable(self.name)

    def _add_partitions(self, folders: Collection[str]) -> None:
        if folders:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(self._partition, folders))}"
            )

    def _partition(self, folder: str, clause: str = "LOCATION") -> str:
        return f"PARTITION ({DAY_COLUMN} = {to_sql_literal(files.day_in(folder))}) {clause} {to_sql_literal(f'{self.root}/{folder}')}"


DayTable = IcebergDayTable | ParquetDayTable


def read_commits(spark: SparkSession, root: str, since: int = 1) -> DataFrame:
    """Read the commit log of the Parquet table at ``root``, starting at version ``since``."""
    schema = StructType.fromDDL(
        "version long, operation string, committed_at string, removed array<string>"
    )
    if files.exists(spark, f"{root}/log"):
        commits_df = spark.read.json(f"{root}/log", schema, pathGlobFilter="*.json")
        commits_df = commits_df.filter(
            col("_metadata.file_name") >= record_file_name(since)
        )
    else:
        commits_df = spark.createDataFrame([], schema)
    return commits_df.withColumn(
        "committed_at", col("committed_at").cast("timestamp_ntz")
    )


def read_time_range(
    spark: SparkSession,
    name: str,
    start: datetime,
    end: datetime,
    limit: int | None = None,
) -> DataFrame:
    """Read events in table ``name`` from ``start`` (inclusive) to ``end`` (exclusive), both in UTC.

    Partitions outside the range are pruned. Set ``limit`` to preview the result.
    """
    df = spark.table(name)
    df = df.filter(clock.in_time_range(df, "ts", start, end))
    if DAY_COLUMN in df.columns:
        first_day = clock.to_naive_utc(start).date()
        last_day = (clock.to_naive_utc(end) - clock.MICROSECOND).date()
        df = df.filter(col(DAY_COLUMN).between(first_day, last_day)).drop(DAY_COLUMN)
    return df if limit is None else df.limit(limit)
