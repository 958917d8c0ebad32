"""Tests that encoding, decoding and token counts match the reference tokenizer libraries."""

from __future__ import annotations

import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from tests.support import create_df, get_executed_plan
from tunelake.llm import recipe
from tunelake.llm.bpe import BytePairCodec
from tunelake.llm.hash_table import build_table, look_up
from tunelake.llm.pretokens import (
    SPLIT_PATTERN,
    character_classes,
    pretokenize,
    resolve_tokenizer_path,
)
from tunelake.llm.token_counts import Cache, count_tokens
from tunelake.llm.token_trees import TokenTrees

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def _edge_case_texts() -> list[str | None]:
    rng = random.Random(10)
    unicode_chars = [
        chr(codepoint)
        for codepoint in rng.sample(range(0x33500), 6000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    mixed_text = "".join(
        char + rng.choice(["", "a", "1", " ", "'s", "!"]) for char in unicode_chars
    )
    long_pieces = [
        " " + "a" * 100_001,
        "=" * 30_000,
        " " * 9_999,
        "ab" * 20_000,
        random_text(9000, 1).replace(" ", ""),
    ]
    return [*EDGE_CASE_TEXTS, mixed_text, *long_pieces, random_text(250_000, 2)]


@pytest.mark.parametrize("name", [recipe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    texts = _edge_case_texts()
    codec = BytePairCodec(spark, resolve_tokenizer_path(name))
    reference = brute_force.build_tiktoken_encoding(brute_force.ranks(name))
    docs_df = documents(spark, texts).withColumn("token_ids", lit("in the way"))
    actual = collect_by_doc_id(
        codec.decode(codec.encode(docs_df)), "token_ids", "decoded"
    )
    assert actual == [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]


def _encode_pieces(trees: TokenTrees, pieces: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in trees.encode(pa.array(pieces, pa.binary())).to_pylist()
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=80), max_size=4),
    st.sampled_from([1, 2, 3, 8, 100]),
)
def test_merging_halves_matches_tiktoken_for_any_ranks_and_leaf_size(
    tokens, pieces, leaf_bytes
):
    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    pieces += [piece * 9 for piece in pieces]
    expected = map(brute_force.build_tiktoken_encoding(ranks).encode_ordinary, pieces)
    assert _encode_pieces(TokenTrees(ranks, leaf_bytes), pieces) == list(expected)


def test_merge_can_retokenize_entire_right_half():
    assert _encode_pieces(
        TokenTrees(SINGLE_BYTE_VOCAB | {b"aa": 256}), ["b" + "a" * 254]
    ) == [[ord("b"), *[256] * 127]]


def test_null_or_unknown_token_ids_decode_to_null(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(recipe.RANKS_FILE))
    array_df = create_df(
        spark,
        enumerate([None, [], [0], [0, None], [-1], [50_256]]),
        "doc_id long, token_ids array<int>",
    )
    assert collect_by_doc_id(codec.decode(array_df), "decoded") == [
        None,
        b"",
        b"!",
        None,
        None,
        None,
    ]
    packed_df = create_df(
        spark,
        enumerate([None, b"", bytes(4), bytes(5)]),
        "doc_id long, token_ids binary",
    )
    assert collect_by_doc_id(codec.decode(packed_df), "decoded") == [
        None,
        b"",
        b"!",
        None,
    ]


@pytest.mark.parametrize("table_entries", [1, 50, 1 << 18])
def test_token_counts_match_reference_for_any_lookup_table_size(
    spark, side_by_side, table_entries
):
    texts = _edge_case_texts()

    def run(table_entries):
        docs_df = documents(spark, texts).withColumn("n_tokens", lit("in the way"))
        return collect_by_doc_id(
            count_tokens(
                docs_df, resolve_tokenizer_path(recipe.TOKENIZER_FILE), table_entries
            ),
            "n_bytes",
            "n_tokens",
        )

    byte_counts = [len((text or "").encode()) for text in texts]
    assert side_by_side(run) == list(
        zip(byte_counts, brute_force.reference_token_counts(texts))
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The bytes are corrupted on purpose.
    docs_df = spark.sql(
        "SELECT CAST(NULL AS LONG) AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    codec = BytePairCodec(spark, resolve_tokenizer_path(recipe.RANKS_FILE))
    assert (
        codec.decode(codec.encode(docs_df)).select("decoded").first()[0]
        == "a�b".encode()
    )
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(recipe.TOKENIZER_FILE))
    assert list(
        counts_df.select("n_tokens").first()
    ) == brute_force.reference_token_counts(["a�b"])


def test_texts_are_encoded_once_without_shuffle(spark, corpora):
    docs_df = recipe.read_table(spark, corpora["awkward"], "documents")
    count_plan = get_executed_plan(
        count_tokens(docs_df, resolve_tokenizer_path(recipe.TOKENIZER_FILE)).filter(
            "n_tokens > 5"
        )
    )
    round_trip_plan = get_executed_plan(recipe.encode_with_digests(docs_df))
    assert (count_plan.count("in_slices("), round_trip_plan.count("in_slices(")) == (
        1,
        1,
    )
    assert "Exchange" not in count_plan + round_trip_plan


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_word_and_sentencepiece_token_counts_match_reference(spark, side_by_side, name):
    rng = random.Random(12)
    fragments = [
        *"  \n\t\u2581\xa0\u0301\0aΣİ7'🙂",
        "the",
        "'s",
        "<s>",
        "<|endoftext|>",
        " " * 17,
    ]
    texts = [
        *_edge_case_texts(),
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    # Normalisation expands these characters, so the token count exceeds what a lookup table entry can hold.
    texts += ["\u0958" * 84, "\U0001d160" * 63] * 2

    def run(name):
        return collect_by_doc_id(
            count_tokens(documents(spark, texts), resolve_tokenizer_path(name)),
            "n_tokens",
        )

    assert side_by_side(run) == brute_force.reference_token_counts(texts, name)


@pytest.mark.parametrize(
    "name, change",
    [
        (recipe.TOKENIZER_FILE, {"normalizer": {"type": "Lowercase"}}),
        ("word_bpe_49k.json", {"pre_tokenizer": None}),
        ("word_bpe_49k.json", {"normalizer": {"type": "Prepend", "prepend": "x"}}),
    ],
)
def test_rejects_tokenizer_with_potentially_non_additive_counts(
    spark, tmp_path, name, change
):
    tokenizer_config = (
        json.loads(Path(resolve_tokenizer_path(name)).read_bytes()) | change
    )
    (tmp_path / name).write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="can't be counted by pre-tokens"):
        count_tokens(documents(spark, ["a"]), str(tmp_path / name))


def test_hash_table_returns_stored_values_and_zero_for_missing_keys():
    hashes = np.random.default_rng(11).integers(0, 2**64, 4000, np.uint64)
    counts = np.arange(3000) % 255 + 1
    assert look_up(build_table(hashes[:3000], counts), hashes).tolist() == [
        *counts,
        *[0] * 1000,
    ]


@pytest.fixture(scope="module")
def classes():
    return character_classes(
        lambda char_class, text: regex.sub(f"[^{char_class}]+", "", text)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"as'' \n 1!é²\u3000\xa0🙂", "re", "l", "'l", "'s"])
        ).map("".join)
    )
)
def test_pretokenize_matches_split_pattern(classes, texts):
    pieces, offsets = pretokenize(pa.array(texts, pa.binary()), classes)
    actual = [
        [piece.decode() for piece in pieces[start:stop].to_pylist()]
        for start, stop in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_cache_size_is_bounded():
    cache = Cache(len, capacity=10_000)
    assert [cache[str(number)] for number in range(5000)] == [
        len(str(number)) for number in range(5000)
    ]
    assert len(cache) < 100
