"""Storage for intermediate results that survives executor loss.

Everything is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import json
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from dataclasses import replace
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tunelake.sources import files

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

# Materializes a DataFrame that is read more than once: either `materialize` or `ScratchSpace.materialize`.
Materializer = Callable[[DataFrame], DataFrame]

_current_scratch: ContextVar[ScratchSpace | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. In local mode, fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tunelake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(label: str) -> str:
    """Return a name that is unique across runs and valid as both a directory name and a catalog identifier."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, fully qualified path under the shared directory."""
    return files.qualify_path(
        spark, f"{get_shared_folder(spark)}/tunelake/{unique_name(label)}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly to truncate the lineage. Cheap enough to call on every iteration."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that downstream steps get column pruning and accurate size statistics.

    Inside a :func:`tidy` job, the files are deleted when that job ends.
    """
    if scratch := _current_scratch.get():
        return scratch.materialize(rows)
    return _materialize_to_parquet(
        rows.sparkSession, rows, new_folder(rows.sparkSession, "step")
    )


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager that stores intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_folder(spark, "scratch")
        self._tables: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
        files.remove_owned_folder(self._spark, self._folder)

    def materialize(self, rows: DataFrame) -> DataFrame:
        return _materialize_to_parquet(
            self._spark, rows, f"{self._folder}/{unique_name('step')}"
        )

    def bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Save ``rows`` as a bucketed table, so that joins, aggregations and windows on ``key`` avoid a shuffle."""
        self._tables.append(table := unique_name("scratch"))
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table, "parquet", path=f"{self._folder}/{table}")
        return self._spark.table(table)


def tidy(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a multi-step job to materialize its output and clean up its intermediate results.

    The job must take a DataFrame as its first argument and return either a DataFrame or a dataclass with a
    DataFrame field named ``rows``.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> Result:
        with ScratchSpace(rows.sparkSession) as scratch:
            token = _current_scratch.set(scratch)
            try:
                result = job(rows, *args, **kwargs)
            finally:
                _current_scratch.reset(token)
            if isinstance(result, DataFrame):
                return materialize(result)
            return replace(result, rows=materialize(result.rows))

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Submit one independent Spark job per item, wait for all, and raise the first failure."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def report_metrics(spark: SparkSession, job: str, metrics: Mapping[str, object]) -> str:
    """Log a job's summary metrics, write them as JSON under the shared directory, and return the file path."""
    metrics_json = json.dumps(metrics, default=str)
    path = f"{new_folder(spark, job)}/report.json"
    files.create_file_if_absent(spark, path, metrics_json)
    log.info("%s: %s", job, metrics_json)
    return path
