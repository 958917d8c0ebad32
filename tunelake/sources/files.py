"""Utilities for listing files and managing small metadata files on any file system that Spark can read."""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from contextlib import suppress
from datetime import datetime
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tunelake.functions import clock

# A partition value as a string, usually a date.
Day = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that the catalog and all executors resolve it the same way."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> datetime:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        clock.EPOCH
        + fs.getFileStatus(hadoop_path).getModificationTime() * clock.MILLISECOND
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, fetched from the JVM in a single transfer."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    return sorted(path.rpartition("/")[2] for path in glob(spark, f"{folder}/*"))


def day_in(path: str) -> Day:
    """Parse the partition value from a Hive-style partition path."""
    value = unquote(path.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


def day_folders(spark: SparkSession, folder: str) -> dict[Day, str]:
    """Map each partition value to its directory under ``folder``."""
    return {
        day_in(name): f"{folder}/{name}"
        for name in list_child_names(spark, folder)
        if "=" in name
    }


def read_parquet(
    spark: SparkSession, paths: Collection[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet files or directories without partition discovery."""
    if not paths:
        return (
            spark.range(1)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to an unused path, tolerating the same move by a concurrent job."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    try:
        fs.rename(_get_fs_and_path(spark, source)[1], target_path)
    except Py4JJavaError:
        if exists(spark, source):
            raise
    if not fs.exists(target_path):
        raise OSError(f"{source} could not be renamed to {target}.")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_file_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file if it does not exist. Among concurrent writers, only one gets ``True``."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # Unlike a POSIX rename, a hard link fails if the target exists. Not all mounts support hard links.
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                return True
        return not fs.exists(target_path) and fs.rename(temp_path, target_path)
    finally:
        fs.delete(temp_path, False)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller itself named and wrote during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def to_literal_glob(path: str) -> str:
    """Return a glob matching only ``path``, for readers that special-case plain paths."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent or '.'}/{{{name}}}"


def list_files(
    spark: SparkSession, *prefixes: str, pattern: str = "*.parquet"
) -> DataFrame:
    """List ``path``, ``bytes`` and ``modified_at`` for the data files under ``prefixes`` without reading them.

    Includes files from uncommitted micro-batches, which Spark would hide if given the plain path.
    """
    if len(prefixes) == 1 and exists(spark, f"{prefixes[0]}/_spark_metadata"):
        prefixes = (to_literal_glob(prefixes[0]),)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return reader.load(list(prefixes)).select(
        "path",
        col("length").alias("bytes"),
        col("modificationTime").alias("modified_at"),
    )
