"""Every query with reference SQL returns exactly the same rows as that SQL on realistic, edge-case and empty tables."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, get_executed_plan, run_sql
from tunelake.cli import discover_queries
from tunelake.specs import load_sql, list_statement_names

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(rows) -> None:
    plan = get_executed_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked():
    """Check the plan of every Parquet write for unscalable operators.

    Most queries return a materialized table, so the plans that matter are those of the intermediate writes.
    """

    def check_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_statement_names()))
def test_query_matches_reference_sql(spark, exports, side_by_side, name, tables):
    def run(name, tables):
        result_df = QUERIES[name](spark, exports[tables])
        assert_scalable(result_df)
        return result_df.toArrow(), run_sql(exports[tables], load_sql(name))

    actual, expected = side_by_side(run)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert expected.num_rows or tables == "empty"


def test_inserted_users_are_returned_sorted_by_id(spark, exports):
    ids = [
        row.id for row in QUERIES["insert_if_absent"](spark, exports["small"]).collect()
    ]
    assert len(ids) > 100 and ids == sorted(ids)
