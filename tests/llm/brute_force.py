"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
import xxhash

from tunelake.llm import recipe
from tunelake.llm.pretokens import SPLIT_PATTERN, resolve_tokenizer_path


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_components(hashes: Mapping[int, int], max_distance: int) -> dict[int, int]:
    return connected_components(
        hashes,
        (
            (a, b)
            for a, b in combinations(hashes, 2)
            if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
        ),
    )


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def cosine_components(
    vectors: Mapping[int, list | None],
) -> list[tuple[int, int, int, bool]]:
    valid_vectors = {
        vec_id: np.float32(vector).tolist()
        for vec_id, vector in vectors.items()
        if is_finite(vector) and any(vector)
    }
    edges = []
    if valid_vectors:
        matrix, ids = np.array(list(valid_vectors.values())), list(valid_vectors)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        edges = [
            (ids[a], ids[b]) for a, b in np.argwhere(matrix @ matrix.T >= 0.9) if a != b
        ]
    degrees = Counter(a for a, _ in edges)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in connected_components(vectors, edges).items()
    ]


def top_k_dot_products(
    vectors: Mapping[int, list | None], query_ids: Iterable[int], count: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if is_finite(vector)
    }
    results = []
    for query_id in quantized.keys() & set(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], vector))
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        }
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, score in scores.items()
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:count], 1)
        ]
    return results


def remove_repeated_spans(texts: Iterable[str | None], window: int) -> list[list[str]]:
    tokenized = [words(text) for text in texts]
    doc_ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for tokens, ngrams in zip(tokenized, doc_ngrams):
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in duplicate_positions]
        )
    return deduplicated


@cache
def ranks(name: str = recipe.RANKS_FILE) -> dict[bytes, int]:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tiktoken_encoding(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )


def reference_token_counts(
    texts: Iterable[str | None], name: str = recipe.TOKENIZER_FILE
) -> list[int]:
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        )
        return [len(model.encode(text or "")) for text in texts]
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
