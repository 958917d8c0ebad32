"""Test that results are independent of extra columns, row order and file layout, even with duplicate or null ids."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tunelake.llm import queries

JOBS = [
    queries.simhash_near_duplicates,
    queries.embedding_near_duplicates,
    queries.template_line_dedup,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.source_mix,
    queries.exact_top_k,
    queries.pii_pseudonyms,
    queries.substring_dedup,
    queries.quality_scores,
    corpus_pipeline.run,
]


def _internal_column_names() -> set[str]:
    """Extract the column names that the operators use internally from their source code."""
    code = "".join(
        path.read_text(encoding="utf-8")
        for path in Path(queries.__file__).parent.glob("*.py")
    )
    return set(re.findall(r'(?:alias\("|withColumn\("|F\.col\("| AS )([a-z_]+)', code))


def _add_duplicate_and_null_ids(table: pa.Table) -> pa.Table:
    """Append duplicate rows, rows with null ids, rows that reuse another row's id, and an all-null row."""
    sample = table.slice(20, 6)
    id_field = table.field(0)
    null_id_rows = sample.set_column(0, id_field, pa.nulls(len(sample), id_field.type))
    reused_id_rows = sample.set_column(0, id_field, table[0].slice(30, len(sample)))
    return pa.concat_tables(
        [
            table,
            sample,
            null_id_rows,
            reused_id_rows,
            pa.Table.from_pylist([{}], table.schema),
        ]
    )


@pytest.fixture(scope="module")
def twins(corpora, tmp_path_factory) -> list[str]:
    """Write baseline tables and variants with reversed rows, three files and columns colliding with internal names."""
    baseline_dir = tmp_path_factory.mktemp("plain")
    variant_dir = tmp_path_factory.mktemp("crowded")
    for path in Path(corpora["awkward"]).glob("*.parquet"):
        table = _add_duplicate_and_null_ids(pq.read_table(path))
        pq.write_table(table, baseline_dir / path.name)
        for name in sorted(_internal_column_names() - set(table.column_names)) + [
            "with.dot",
            "with blank",
        ]:
            table = table.append_column(name.upper(), pa.repeat("own", len(table)))
        (variant_dir / path.name).mkdir()
        for part in range(3):
            pq.write_table(
                table[::-1][part::3], variant_dir / path.name / f"{part}.parquet"
            )
    return [str(baseline_dir), str(variant_dir)]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_independent_of_extra_columns_and_row_order(
    spark, twins, side_by_side, job
):
    def run(job):
        baseline, variant = (job(spark, data_dir) for data_dir in twins)
        return [
            sorted(map(repr, df.toArrow().to_pylist()))
            for df in (baseline, variant.select(baseline.columns))
        ]

    baseline, variant = side_by_side(run)
    assert baseline and len(baseline) == len(variant)
    assert not [
        (expected[:200], actual[:200])
        for expected, actual in zip(baseline, variant)
        if expected != actual
    ]
