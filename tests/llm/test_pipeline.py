"""End-to-end tests that each pipeline stage's output propagates to the next stage."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import random_text
from tunelake import workspace
from tunelake.llm import recipe


def test_stages_clean_mix_and_encode_edge_case_documents(spark, corpora):
    input_df = recipe.read_table(spark, corpora["awkward"], "documents")
    null_id_df = input_df.filter("doc_id = 1000").withColumn(
        "doc_id", lit(None).cast("long")
    )
    colliding_cols = dict.fromkeys(
        ["score", "n_removed", "others", "row", "fingerprint", "copies"], lit("own")
    )
    docs = input_df = (
        input_df.union(input_df.filter("doc_id = 1050"))
        .union(null_id_df)
        .withColumns(colliding_cols)
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = workspace.materialize(stage(spark, docs, corpora["awkward"]))
        results.append(docs.collect())
    filtered, cleaned, deduplicated, mixed, encoded = results

    def count_containing(rows, substring):
        return sum(substring in (row.text or "") for row in rows)

    assert (
        count_containing(filtered, "!!"),
        count_containing(filtered, "of the archive"),
    ) == (0, 42)
    assert (
        len(cleaned) == len(filtered)
        and count_containing(cleaned, "of the archive") == 0
    )
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text)
    assert (
        count_containing(cleaned, random_text(80, "copied")),
        count_containing(deduplicated, random_text(80, "copied")),
    ) == (3, 1)
    assert all(
        count_containing(deduplicated, random_text(70, seed)) for seed in range(40)
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    digests = Counter(
        (row.doc_id, sha256((row.text or "").encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests
    assert all(row[name] == "own" for row in encoded for name in colliding_cols)


def test_empty_input_produces_empty_output(spark, corpora):
    encoded_df = corpus_pipeline.run(spark, corpora["empty"])
    assert encoded_df.isEmpty() and {"doc_id", "token_ids", "n_tokens"} <= set(
        encoded_df.columns
    )
