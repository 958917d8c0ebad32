"""Repartition rows so that a partitioned write produces a target number of files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from tunelake.operators.combine import join_null_safe

_ROW_BLOCK_BITS = 10
_FIELD_BYTES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that partitioned writes skip the per-task sort by partition.

    A task that exceeds the writer limit still sorts its remaining rows. An existing session setting is preserved.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(setting)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of a row of numeric, datetime and string columns."""
    string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
    return octet_length(concat_ws("", *string_columns)) + _FIELD_BYTES * len(
        rows.columns
    )


def pack_files(
    scan: DataFrame, folder: Column, files_per_folder: Mapping[str | None, int]
) -> DataFrame:
    """Repartition a Parquet scan into one task per planned output file of each partition ``folder``.

    Rows are distributed in blocks by their position in the source files. This keeps adjacent rows together for
    compression, balances even duplicate rows across tasks, and is deterministic across task retries.
    """
    file_counts = list(files_per_folder.values())
    file_plan = pa.table(
        {
            "_folder": pa.array(files_per_folder.keys(), pa.string()),
            "_files": file_counts,
            "_first_task": [0, *accumulate(file_counts[:-1])],
        }
    )
    block_hash = xxhash64(
        "_metadata.file_path", shiftright("_metadata.row_index", _ROW_BLOCK_BITS)
    )
    tagged_rows = scan.withColumns(
        {"_block": block_hash, "_folder": folder.cast("string")}
    )
    partition_id = col("_first_task") + pmod("_block", "_files")
    rows_with_plan = join_null_safe(
        tagged_rows, scan.sparkSession.createDataFrame(file_plan), ["_folder"]
    )
    return rows_with_plan.repartitionById(
        sum(file_counts), partition_id.cast("int")
    ).select(scan.columns)
