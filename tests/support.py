"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tunelake import schemas
from tunelake.functions.clock import EPOCH, MILLISECOND, to_naive_utc
from tunelake.session import get_session
from tunelake.sources import batches
from tunelake.sources.catalog import ReplaceableTable
from tunelake.sources.day_table import ParquetDayTable

LISTEN_SCHEMA = schemas.export_schema(schemas.LISTENS)


def start_test_session(base_dir: Path) -> SparkSession:
    """Start a local Spark session in a non-UTC time zone with DST, since no result may depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.shuffle.compress": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = get_session("tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def at(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string)


def to_epoch_millis(timestamp: datetime | str) -> int:
    return (
        (at(timestamp) if isinstance(timestamp, str) else timestamp) - EPOCH
    ) // MILLISECOND


def _to_arrow_table(rows: Iterable[Sequence | dict], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, _parse_schema(schema)), _parse_schema(schema)
    )


def write_parquet(
    path: Path, rows: Iterable[Sequence | dict], schema: StructType | str
) -> None:
    """Write a Parquet file atomically, so a running stream never sees a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, _parse_schema(schema)), temp_path)
    temp_path.replace(path)


def make_message(
    offset: int,
    payload: dict | bytes | None,
    topic: str = schemas.LISTENS,
    **overrides: object,
) -> dict:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return {
        "value": value,
        "topic": topic,
        "partition": 0,
        "offset": offset,
        "timestamp": at("2025-01-13"),
        **overrides,
    }


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [
        tuple(to_naive_utc(v) if isinstance(v, datetime) else v for v in row)
        for row in result
    ]
    return sorted(
        rows,
        key=lambda row: [
            (v is None, float(f"{v:.7g}") if isinstance(v, float) else v) for v in row
        ],
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and allowing for floating-point error."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    diffs = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(_values_equal(a, b) for a, b in zip(*pair, strict=True))
    ]
    assert (
        not diffs
    ), f"got {diffs[0][0]} instead of {diffs[0][1]}; {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows instead of {len(expected_rows)}"


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of rows the session's tasks read from files while it ran."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def list_parquet_files(directory: str | Path) -> set[Path]:
    return set(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(
    table: ParquetDayTable | ReplaceableTable | batches.BatchDataset,
) -> Iterator[None]:
    """Simulate a crash between writing data files for ``table`` and committing them, and assert that the block fails."""

    def write_uncommitted(rows: DataFrame, *batch_ids: int) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(f"{table.root}/batches_0_{batch_ids[-1]}_stopped")
        raise SimulatedCrash("stopped here")

    if isinstance(table, ParquetDayTable):
        crash_patch = mock.patch.object(
            table.journal, "try_write", side_effect=SimulatedCrash("stopped here")
        )
    else:
        method_name = "replace" if isinstance(table, ReplaceableTable) else "_write"
        crash_patch = mock.patch.object(table, method_name, write_uncommitted)
    with crash_patch, pytest.raises(Exception, match="stopped here"):
        yield
