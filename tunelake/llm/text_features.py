"""Feature extraction for the quality model: structural statistics, hashed words and hashed metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import (
    expand_segments,
    counts_to_offsets,
    run_starts,
    segment_sums,
)
from tunelake.llm.factorization import SparseRows
from tunelake.llm.words import WordBatch, sequence_hashes

# RE2 patterns applied to each word's bytes. Each yields one statistic: the fraction of words that match.
_WORD_SHAPES = {
    "capitalised": r"^[A-Z]",
    "shouted": r"^[^a-z]*[A-Z]{2}[^a-z]*$",
    "with digits": r"[0-9]",
    "with symbols": r"[#$%&*<=>\\^_{|}~]",
    "without letters": r"^[^A-Za-z\x80-\xff]*$",
    "with stacked punctuation": r"[[:punct:]]{2}",
    "ending a sentence": r"[.?!]$",
}
_OTHER_STATISTICS = (
    "constant",
    "words",
    "word length",
    "line breaks",
    "repeated words",
    "commonest word",
    "stutters",
    "repeated phrases",
)
# Statistics occupy the first feature indices, followed by the hashed features.
NUM_STATISTICS = len(_OTHER_STATISTICS) + len(_WORD_SHAPES)
_PHRASE_WORDS = 3
# Fractions are square-root transformed and scaled by this factor so that small values still have an effect.
_SHARE_SCALE = 3


def extract_text_features(
    texts: pa.Array, metadata: pa.Array, num_buckets: int
) -> SparseRows:
    """Build one sparse feature vector from each full text. ``metadata`` holds a list of hashes per text."""
    words = WordBatch(texts)
    vocabulary = words.vocabulary()
    hashes = vocabulary.hashes()
    word_rows, positions = expand_segments(words.counts)
    doc_rows = np.arange(len(texts))
    inv_word_counts = 1 / np.maximum(words.counts, 1)

    term_rows, term_hashes, term_frequencies = _count_hashes(word_rows, hashes)
    max_term_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_repeats, term_rows, term_frequencies - 1)
    ngram_ends = np.flatnonzero(positions >= _PHRASE_WORDS - 1)
    ngram_hashes = sequence_hashes(hashes, _PHRASE_WORDS)[
        ngram_ends - (_PHRASE_WORDS - 1)
    ]
    ngram_rows, _, ngram_frequencies = _count_hashes(
        word_rows[ngram_ends], ngram_hashes
    )
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.bounds)),
        np.bincount(term_rows, term_frequencies - 1, len(texts)),
        max_term_repeats,
        segment_sums((hashes == np.roll(hashes, 1)) & (positions > 0), words.offsets),
        np.bincount(ngram_rows, ngram_frequencies - 1, len(texts)),
        *(
            segment_sums(vocabulary.matches(pattern), words.offsets)
            for pattern in _WORD_SHAPES.values()
        ),
    ]
    statistics = np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(words.counts) / 5,
            np.log1p(
                segment_sums(words.ends - words.starts, words.offsets) * inv_word_counts
            ),
            *(
                _SHARE_SCALE * np.sqrt(np.minimum(count * inv_word_counts, 1))
                for count in counts
            ),
        ]
    )

    metadata_hashes = metadata.flatten().to_numpy()
    metadata_rows = np.repeat(doc_rows, len(metadata_hashes) // len(texts))
    rows = np.concatenate(
        [np.repeat(doc_rows, NUM_STATISTICS), term_rows, metadata_rows]
    )
    hashed_indices = (
        NUM_STATISTICS + np.concatenate([term_hashes, metadata_hashes]) % num_buckets
    )
    indices = np.concatenate(
        [np.tile(np.arange(NUM_STATISTICS), len(texts)), hashed_indices]
    )
    # Word features have unit L2 norm, regardless of text length.
    values = np.concatenate(
        [
            statistics.ravel(),
            np.sqrt(term_frequencies * inv_word_counts[term_rows]),
            np.ones(len(metadata_hashes)),
        ]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        counts_to_offsets(np.bincount(rows)),
        indices[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _count_hashes(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each hash per text, after truncating to 32 bits. Return row indices, hashes and counts."""
    keys = np.sort(rows << 32 | (hashes >> 32).view(np.int64))
    starts = run_starts(keys)
    return (
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )
