"""Tests for the corpus query CLI."""

from __future__ import annotations

from unittest import mock

from tunelake.llm import __main__ as command_line


def test_runs_query_by_name_and_writes_full_result(spark, corpora, tmp_path):
    with mock.patch.object(command_line, "get_session", return_value=spark):
        command_line.main(["exact_top_k", corpora["small"], str(tmp_path / "best")])
    assert (
        spark.read.parquet(str(tmp_path / "best")).filter("query_id = 0").count() == 10
    )
    assert len(command_line.QUERIES) == 10
