"""Data profiling and reconciliation checks for the event tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tunelake.functions import clock
from tunelake.functions.events import PLAY_PAGE, SONG_KEY
from tunelake.functions.keys import content_checksum
from tunelake.operators.combine import union_with_label


def reconcile_plays(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Return daily counts of one-to-one listen and song page view matches, and of unmatched rows on each side."""
    match_keys = ["userid", "ts", *SONG_KEY]
    sources = {
        "listens": listens,
        "song_views": page_views.filter(col("page") == PLAY_PAGE),
    }
    plays = union_with_label(
        {name: df.select(match_keys) for name, df in sources.items()}, "side"
    ).groupBy(match_keys)
    return (
        plays.agg(*(count_if(col("side") == name).alias(name) for name in sources))
        .groupBy(clock.day_of("ts").alias("event_day"))
        .agg(
            *(F.sum(name).alias(name) for name in sources),
            F.sum(least(*sources)).alias("matched"),
        )
        .withColumn("only_listens", col("listens") - col("matched"))
        .withColumn("only_views", col("song_views") - col("matched"))
    )


def reconcile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return daily row counts for each pipeline stage, and whether all stages contain the same rows.

    The stages must have the same columns. Rows are compared using a sum of hashes, which is independent of
    ordering and partitioning, so only one row per day and task is shuffled.
    """

    def summarize_by_day(rows: DataFrame) -> DataFrame:
        by_day = rows.groupBy(clock.day_of("ts").alias("event_day"))
        return by_day.agg(
            F.count("*").alias("rows"), content_checksum(*rows.columns).alias("content")
        )

    counts = (
        F.sum(when(col("stage") == name, col("rows")).otherwise(0)).alias(name)
        for name in stages
    )
    summary = struct("rows", "content")
    is_identical = (F.count("*") == len(stages)) & (F.min(summary) == F.max(summary))
    by_day = union_with_label(
        {name: summarize_by_day(df) for name, df in stages.items()}, "stage"
    ).groupBy("event_day")
    return by_day.agg(*counts, is_identical.alias("identical"))


def _to_typed_cell(position: int, field: StructField) -> Column:
    """Wrap a value in a struct's long, double or string field, so distinct values stay distinct without formatting."""
    value, data_type = col(field.name), field.dataType
    if data_type == TimestampNTZType():
        value, target_type = clock.to_epoch_units(value, clock.MICROSECOND), "long"
    elif isinstance(data_type, (IntegralType, BooleanType)):
        target_type = "long"
    else:
        target_type = (
            "double" if isinstance(data_type, (FloatType, DoubleType)) else "string"
        )
    typed_values = (
        (value if name == target_type else lit(None)).cast(name).alias(name)
        for name in ("long", "double", "string")
    )
    return struct(lit(position).alias("position"), *typed_values)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's null count, exact cardinality, top value frequency and max string length in one scan."""
    cells = rows.select(
        inline(array(*(_to_typed_cell(*entry) for entry in enumerate(rows.schema))))
    )
    is_null = col("long").isNull() & col("double").isNull() & col("string").isNull()
    position = col("position")
    count = col("count")
    is_string = position.isin(
        [i for i, field in enumerate(rows.schema) if field.dataType == StringType()]
    )
    return (
        cells.groupBy(cells.columns)
        .count()
        .groupBy(position)
        .agg(
            lit([name.lower() for name in rows.columns])[position].alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, count).otherwise(0)).alias("top_count"),
            F.max(when(is_string, length("string"))).alias("max_length"),
        )
        .drop("position")
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return the values in each of ``columns`` that account for at least ``min_share`` of all rows.

    The first pass finds candidates with a fixed number of counters per column, and the second counts only
    those candidates. Neither pass shuffles more than a few hundred values per task.
    """
    join_keys = ["column_name", "key_value"]
    frequent_items = rows.freqItems(list(columns), min_share / 2).toDF(*columns)
    candidates = (
        frequent_items.select([col(name).cast("array<string>") for name in columns])
        .unpivot([], list(columns), "column_name", "candidates")
        .select(
            "column_name",
            explode("candidates").alias("key_value"),
            lit(True).alias("is_candidate"),
        )
    )
    cells = rows.select([col(name).cast("string") for name in columns]).unpivot(
        [], list(columns), *join_keys
    )
    # A column has at most 2 / min_share candidates. All its other values are grouped under a null key.
    return (
        cells.join(broadcast(candidates), join_keys, "left")
        .groupBy(
            "column_name",
            when(col("is_candidate"), col("key_value")).alias("key_value"),
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "all_rows", F.sum("estimated_rows").over(Window.partitionBy("column_name"))
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") / col("all_rows") >= min_share)
        )
        .drop("all_rows")
    )
