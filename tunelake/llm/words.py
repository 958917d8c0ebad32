"""Word splitting, counting and hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from tunelake.llm.arrays import (
    hash_bytes,
    counts_to_offsets,
    pack_bytes,
    mix64,
    unpack_bytes,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_ROLLING_BASE = 0x9E3779B97F4A7C15


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Returns null for null input."""
    return regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null input."""
    return coalesce(array_size(split_words(text)), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Returns an empty string for null input."""
    irregular_whitespace = rf"[{_WHITESPACE_CHARS}](?:[{_WHITESPACE_CHARS}]+|(?<!\x20))"
    return trim(regexp_replace(coalesce(text, lit("")), irregular_whitespace, " "))


class WordBatch:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch.

    Text ``t`` is ``data[bounds[t]:bounds[t + 1]]`` and has ``counts[t]`` words starting at index ``offsets[t]``.
    Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.bounds, self.data = unpack_bytes(texts)
        self._solid = is_word_byte = (self.data != 0x20) & (
            (self.data < 0x09) | (self.data > 0x0D)
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(
            pack_bytes(
                counts_to_offsets(self.ends - self.starts), self.data[self._solid]
            )
        )


class Vocabulary:
    """Dictionary-encodes words so that per-word values are computed only once per distinct word."""

    def __init__(self, words: pa.Array) -> None:
        encoded = words.dictionary_encode()
        self._distinct = encoded.dictionary
        self._codes = encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        return hash_bytes(self._distinct)[self._codes]

    def matches(self, pattern: str) -> np.ndarray:
        """Return whether each word contains a match for the byte-level RE2 ``pattern``."""
        return pc.match_substring_regex(self._distinct, pattern).to_numpy(
            zero_copy_only=False
        )[self._codes]


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash over every ``length`` consecutive word hashes, in time independent of ``length``."""
    num_windows = max(len(hashes) - length + 1, 0)
    powers = np.cumprod(np.full(len(hashes), _ROLLING_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(_ROLLING_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[length:] - prefix_sums[:num_windows]) * inverse_powers)
