"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from tunelake import workspace
from tunelake.llm.arrays import iter_slices

Built = TypeVar("Built")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def arrow_batch_column(
    func: Callable[..., pa.Array], result_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` to ``inputs`` as an Arrow UDF, slicing batches to bound the size of the first input."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each reference.
    return arrow_udf(process_batches, result_type).asNondeterministic()(input_struct)


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map ``func`` over Arrow batches of ``rows``, each with a bounded amount of ``text`` cast to binary."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]))

    return rows.withColumn("text", col("text").cast("binary")).mapInArrow(
        process_batches, schema
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    temp_col = workspace.unique_name("fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_lookup(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``lookup`` on ``key`` and add the fields of ``build_fields(value)`` as columns.

    ``lookup`` must hold unique keys and their values. The value is null for unmatched rows.
    """
    key_col = workspace.unique_name("key")
    value_col = workspace.unique_name("value")
    joined = rows.withColumn(key_col, key).join(
        lookup.toDF(key_col, value_col), key_col, "left"
    )
    return with_fields(joined, build_fields(col(value_col))).drop(key_col, value_col)


def seeded_sample(
    rows: DataFrame, key: str, total_rows: int, count: int, seed: int
) -> DataFrame:
    """Deterministically sample at most ``count`` of the ``total_rows`` rows, using a seeded hash of ``key``."""
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    # Pre-filter so that each task doesn't send `count` rows to the global limit.
    return (
        rows.filter(key_hash / 2.0**63 <= (1.2 * count + 100) / max(total_rows, 1))
        .orderBy(key_hash)
        .limit(count)
    )


@contextmanager
def scratch_steps(spark: SparkSession) -> Iterator[workspace.Materializer]:
    """Yield a function that materialises intermediate results in shared scratch space until the context exits.

    Shuffle files are deleted as soon as each result is materialised.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with workspace.ScratchSpace(spark) as scratch:
            yield scratch.materialize
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


class WorkerLocal(Generic[Built]):
    """An object that each Python worker lazily builds from plain broadcast data and caches across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *data: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
