"""Loaders for the two CSV lookup tables: the song catalog and the state codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tunelake import schemas, workspace
from tunelake.functions.delimited import csv_fields, parse_field, strip_byte_order_mark
from tunelake.operators.ranking import first_per_group
from tunelake.sources.warehouse import Warehouse

SONGS, STATE_CODES = "songs", "state_codes"
REJECTED_SONG_LINES_TABLE = "rejected_song_lines"
LINE_COLUMNS = ("line_id", "file_name", "line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``line_id``, ``file_name`` and ``line``. IDs sort by file, then by position."""
    file_name = col("_metadata.file_path").alias("file_name")
    position = struct(
        file_name,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        position.alias("line_id"), file_name, col("value").alias("line")
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines, adding the typed columns of ``schema`` and a ``problem`` column that is null for valid lines.

    Empty lines and headers are skipped.
    """
    text = strip_byte_order_mark("line")
    is_header = text.rlike(rf'\A("?){schema.names[0]}\1(,|\z)')

    def get_field(index: int) -> Column:
        return get("_fields", index)

    invalid_fields = concat_ws(
        ",",
        *(
            when(get_field(i).isNotNull() & col(name).isNull(), name)
            for i, name in enumerate(schema.names)
        ),
    )
    parse_error = (
        when(col("_fields").isNull(), "broken quoting")
        .when(size("_fields") != len(schema), "wrong number of fields")
        .when(invalid_fields != "", concat(lit("not a number: "), invalid_fields))
    )
    return (
        lines.filter((text != "") & ~is_header)
        .withColumn("_fields", csv_fields(text))
        .withColumns(
            {
                column.name: parse_field(get_field(i), column.dataType)
                for i, column in enumerate(schema)
            }
        )
        .withColumn("problem", parse_error)
        .drop("_fields")
    )


def quarantine_invalid_lines(
    warehouse: Warehouse, table: str, parsed_df: DataFrame
) -> DataFrame:
    """Write lines with a non-null ``problem`` to ``table``, report their count, and return the valid lines."""
    rejected_df = parsed_df.filter(col("problem").isNotNull()).select(
        *LINE_COLUMNS, "problem"
    )
    observation = Observation()
    warehouse.store(
        table, rejected_df.observe(observation, count("*").alias("rejected_lines"))
    )
    workspace.report_metrics(
        warehouse.spark,
        table,
        {"rejected_lines": 0, **observation.get, "table": warehouse.name(table)},
    )
    return parsed_df.filter(col("problem").isNull())


def validate_song_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    keep: workspace.Materializer = workspace.materialize,
) -> DataFrame:
    """Parse song CSV lines, quarantine the invalid ones, and return the valid records."""
    return quarantine_invalid_lines(
        warehouse,
        REJECTED_SONG_LINES_TABLE,
        keep(parse_lines(lines, schemas.SONG_SCHEMA)),
    )


def load_songs(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the song catalog with the valid records in ``lines``."""
    with workspace.ScratchSpace(warehouse.spark) as scratch:
        return warehouse.store(
            SONGS,
            validate_song_lines(warehouse, lines, scratch.materialize).select(
                schemas.SONG_SCHEMA.names
            ),
        )


def merge_songs(catalog_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge updates into the catalog, setting each row's ``outcome`` to ``kept``, ``replaced`` or ``inserted``.

    For each ``song_id``, the update with the highest ``line_id`` replaces all matching catalog rows.
    """
    keyed_df = updates_df.filter(col("song_id").isNotNull()).select(
        "line_id", *schemas.SONG_SCHEMA.names
    )
    latest_df = first_per_group(keyed_df, ["song_id"], [desc("line_id")])
    existing_ids_df = catalog_df.select(
        "song_id", lit("replaced").alias("outcome")
    ).distinct()
    upserted_df = latest_df.join(existing_ids_df, "song_id", "left").fillna(
        {"outcome": "inserted"}
    )
    unchanged_df = catalog_df.join(latest_df, "song_id", "left_anti").withColumn(
        "outcome", lit("kept")
    )
    columns = [*schemas.SONG_SCHEMA.names, "outcome"]
    return unchanged_df.select(columns).unionByName(upserted_df.select(columns))


def upsert_songs(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert the valid records in ``lines`` into the stored song catalog."""
    with workspace.ScratchSpace(warehouse.spark) as scratch:
        updates_df = validate_song_lines(warehouse, lines, scratch.materialize)
        return warehouse.store(SONGS, merge_songs(warehouse.read(SONGS), updates_df))


def read_state_codes(spark: SparkSession, path: str, trim: bool = False) -> DataFrame:
    """Read the state lookup table from a CSV file with a header. Whitespace is preserved unless ``trim`` is set."""
    return spark.read.csv(
        path,
        schemas.STATE_CODE_SCHEMA,
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
        # Any non-default null marker distinguishes a quoted empty string from a missing value.
        nullValue="\0",
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
    )


def trim_state_codes(codes_df: DataFrame) -> DataFrame:
    """Trim and deduplicate state codes, keeping the lexicographically smallest name for each code."""
    return codes_df.groupBy(F.trim("stateCode").alias("stateCode")).agg(
        F.min("stateName").alias("stateName")
    )


def load_state_codes(warehouse: Warehouse, codes_df: DataFrame) -> DataFrame:
    """Overwrite the state lookup table."""
    return warehouse.store(STATE_CODES, codes_df.to(schemas.STATE_CODE_SCHEMA))
