"""Split texts into the pre-tokens that a tokenizer encodes independently."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from tunelake.llm.arrays import pack_bytes, unpack_bytes

# The pre-tokenization regex for GPT-2 style vocabularies. `pretokenize` produces the same matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_WHITESPACE_CLASS = 1
_CLASSES = {r"\s": _WHITESPACE_CLASS, r"\p{L}": 2, r"\p{N}": 3}
_SURROGATES = range(0xD800, 0xE000)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files."
        )
    return os.path.join(directory, filename)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text).cast("binary")


def character_classes(match_chars: Callable[[str, str], str]) -> np.ndarray:
    """Map every code point to its character class in a tokenizer library, which depends on its Unicode version.

    ``match_chars(char_class, text)`` must return the characters of ``text`` that the library matches to ``[char_class]``.
    """
    all_chars = "".join(
        map(
            chr,
            chain(
                range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
            ),
        )
    )
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for char_class, class_id in _CLASSES.items():
        classes[_code_points(match_chars(char_class, all_chars))] = class_id
    return classes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def pretokenize(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split valid UTF-8 texts into a flat array of pre-tokens and per-text offsets. Null texts have no pre-tokens."""
    offsets, data = unpack_bytes(texts)
    byte_classes = classes[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    byte_classes[non_ascii] = classes[_code_points(data[non_ascii].tobytes().decode())][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = False
    # The last whitespace character before non-whitespace is its own pre-token, except that a space prefixes the next.
    last_whitespace = np.flatnonzero(
        is_boundary[1:] & (byte_classes == _WHITESPACE_CLASS)
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation_byte
    is_boundary[last_whitespace] = is_boundary[offsets] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for i, byte in enumerate(contraction):
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True

    starts = np.flatnonzero(is_boundary)
    return pack_bytes(starts, data).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


def split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts like :func:`pretokenize`, but only at the start of each run of spaces."""
    offsets, data = unpack_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return pack_bytes(starts, data).dictionary_encode(), np.searchsorted(
        starts, offsets
    )
