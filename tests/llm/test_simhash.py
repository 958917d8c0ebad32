"""Tests for SimHash fingerprints, the trie self-join and the resulting connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, documents, random_text
from tests.support import assert_same_rows, create_df
from tunelake import workspace
from tunelake.llm.arrays import rebatch_by_group
from tunelake.llm.components import EDGE_SCHEMA, find_component_roots
from tunelake.llm.hamming_trie import hamming_links
from tunelake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def _clustered_keys() -> dict[int, int]:
    """Generate key pairs 1 to 7 bits apart, the min and max keys, and a dense cluster varying only in its low 14 bits."""
    rng = random.Random(5)
    keys = {0, 2**64 - 1}
    for _ in range(300):
        key = rng.getrandbits(64)
        keys |= {
            key,
            key ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))),
        }
    centre = rng.getrandbits(64)
    keys |= {centre ^ rng.getrandbits(14) for _ in range(40)}
    keys |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(60)
    }
    return dict(enumerate(keys))


@pytest.mark.parametrize(
    ("max_bits", "keys_per_task"),
    [(0, 1000), (2, 1000), (3, 1000), (6, 1000), (3, 12), (4, 30)],
)
def test_trie_join_components_match_brute_force(
    spark, side_by_side, max_bits, keys_per_task
):
    keys = _clustered_keys()

    def run(max_bits, keys_per_task):
        signed_keys = [(node, key - (key >> 63 << 64)) for node, key in keys.items()]
        return hamming_links(
            create_df(spark, signed_keys, "id long, key long"),
            max_bits,
            workspace.materialize,
            keys_per_task,
        )

    edges = side_by_side(run).collect()
    assert brute_force.connected_components(
        keys, edges
    ) == brute_force.hamming_components(keys, max_bits)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    keys_df = spark.range(1024).selectExpr("id", "id AS key")
    assert 1023 <= hamming_links(keys_df, 3, workspace.materialize).count() <= 4 * 1023


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 5000) for leaf in range(1000, 1600)),
        (7001, 7000),
        (7001, 7000),
    ]
    edges_df = create_df(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = find_component_roots(edges_df, workspace.materialize)
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_rebatching_does_not_split_groups():
    keys = np.repeat(np.arange(6), [1, 9, 2, 2, 7, 1])
    tables = list(
        rebatch_by_group(iter(pa.table({"key": keys}).to_batches(3)), ["key"], rows=4)
    )
    assert (
        len(tables) > 2
        and sum((table["key"].to_pylist() for table in tables), []) == keys.tolist()
    )
    assert sum(len(table["key"].unique()) for table in tables) == 6


def test_groups_near_duplicates_and_keeps_unrelated_texts_separate(spark):
    original = random_text(3000, "original")
    texts = [
        random_text(300, 0),
        original,
        original.upper(),
        f"{original} more",
        random_text(300, 1),
        None,
        "",
        *[original] * 50,
    ]
    assert collect_by_doc_id(
        find_near_duplicate_groups(documents(spark, texts)), "component_id"
    ) == [0, 1, 1, 1, 4, 5, 5, *[1] * 50]


def test_texts_sharing_a_doc_id_are_grouped_by_fingerprint(spark):
    first, second, third = (random_text(50, seed) for seed in range(3))
    docs_df = create_df(
        spark,
        [(3, first), (5, first), (5, second), (5, third), (8, third)],
        "doc_id long, text string",
    )
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(groups_df, [(3, 3), (5, 3), (5, 5), (5, 5), (8, 5)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(50, 1)
    other_text = random_text(50, 2)
    rows = [
        (3, text, "a", 1),
        (3, text, "a", 1),
        (4, text, "b", 2),
        (5, other_text, None, None),
        (None, text, "c", 3),
    ]
    docs_df = create_df(
        spark, rows, "doc_id long, text string, row string, component_id int"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, [rows[0], rows[3], rows[4]])
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(groups_df, [(3, 3), (3, 3), (4, 3), (5, 5), (None, 3)])
