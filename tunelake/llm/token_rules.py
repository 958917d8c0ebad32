"""Counting rules per tokenizer family: how to split text without changing its tokens, and how to count each part."""

from __future__ import annotations

import json
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tunelake.llm.arrays import counts_to_offsets
from tunelake.llm.pretokens import character_classes, pretokenize, split_before_spaces

# Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Normalizers that process each word independently, and pre-tokenizers that split on all whitespace and drop it.
_PER_WORD_NORMALIZERS = (
    *(
        {"type": name}
        for name in (
            "NFC",
            "NFD",
            "NFKC",
            "NFKD",
            "Lowercase",
            "StripAccents",
            "BertNormalizer",
        )
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_DROPPING_STEPS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# The symbol SentencePiece uses for a space.
_SPACE_MARK = "▁"

# A batch's pre-tokens, each text's start offset into them, and each text's count of special tokens between them.
PretokenizedBatch = tuple[pa.DictionaryArray, np.ndarray, np.ndarray | int]


class CountingRule(Protocol):
    def cut(self, texts: pa.Array) -> PretokenizedBatch:
        """Split binary texts into pre-tokens at boundaries that no token can span."""

    def length(self, pretoken: bytes) -> int:
        """Return the token count of one pre-token."""


def load_counting_rule(path: str) -> tuple[type[CountingRule], tuple]:
    """Return the rule class for a tokenizer file and its serializable constructor arguments.

    Raises ``ValueError`` if token counts may not be additive across pre-tokens.
    """
    content = Path(path).read_bytes()
    if path.endswith(".model"):
        if _respects_word_boundaries(
            sentencepiece.SentencePieceProcessor(model_proto=content)
        ):
            return _SentencePieceRule, (content,)
    elif _is_plain_byte_level(config := json.loads(content)):
        return _ByteLevelRule, (content, character_classes(_matched_by_tokenizers))
    elif _drops_whitespace(config):
        return _WholeWordRule, (content,)
    raise ValueError(
        f"The tokens of {path} may depend on their context, so it can't be counted by pre-tokens."
    )


def _respects_word_boundaries(model: sentencepiece.SentencePieceProcessor) -> bool:
    preserves_spaces = model.normalize(" a  b\n ") == "  a  b\n ".replace(
        " ", _SPACE_MARK
    )
    pieces = map(model.id_to_piece, range(len(model)))
    return preserves_spaces and not any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )


def _is_plain_byte_level(config: dict) -> bool:
    pretokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    modifies_text = pretokenizer.get("add_prefix_space") or config.get("normalizer")
    depends_on_context = any(
        token[flag]
        for token in added_tokens
        for flag in ("single_word", "lstrip", "rstrip")
    )
    has_default_pattern = pretokenizer.get("type") == "ByteLevel" and pretokenizer.get(
        "use_regex", True
    )
    return has_default_pattern and not (modifies_text or depends_on_context)


def _drops_whitespace(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if (step := config.get(section)) else []

    def matches_any(step: dict, supported: tuple[dict, ...]) -> bool:
        return any(settings.items() <= step.items() for settings in supported)

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        matches_any(first, _WHITESPACE_DROPPING_STEPS)
        and all(step["type"] in ("ByteLevel", "Digits", "Punctuation") for step in rest)
        and all(
            matches_any(step, _PER_WORD_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            char.isspace()
            for token in config["added_tokens"]
            for char in token["content"]
        )
    )


def _matched_by_tokenizers(char_class: str, text: str) -> str:
    return tokenizers.normalizers.Replace(
        tokenizers.Regex(f"[^{char_class}]+"), ""
    ).normalize_str(text)


class _ByteLevelRule:
    """Splits text on special tokens, which count as one token each, then pre-tokenizes with the split pattern."""

    def __init__(self, content: bytes, char_classes: np.ndarray) -> None:
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._classes = char_classes
        self._model = tokenizer.model
        special_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = "|".join(
            "".join(rf"\x{byte:02x}" for byte in token) for token in longest_first
        )
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        self._spelling = [
            256 + unprintable.index(byte) if byte in unprintable else byte
            for byte in range(256)
        ]

    def cut(self, texts: pa.Array) -> PretokenizedBatch:
        if not self._specials:
            return *pretokenize(texts, self._classes), 0
        parts = pc.split_pattern_regex(texts.fill_null(b""), self._specials)
        part_counts = pc.list_value_length(parts).to_numpy()
        pretokens, part_offsets = pretokenize(parts.flatten(), self._classes)
        return pretokens, part_offsets[counts_to_offsets(part_counts)], part_counts - 1

    def length(self, pretoken: bytes) -> int:
        return len(
            self._model.tokenize(pretoken.decode("latin-1").translate(self._spelling))
        )


class _WholeWordRule:
    """Counts word by word. Whitespace produces no tokens, so a word tokenizes the same alone as in context."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def cut(self, texts: pa.Array) -> PretokenizedBatch:
        return *split_before_spaces(texts), 0

    def length(self, pretoken: bytes) -> int:
        return len(self._tokenizer.encode(pretoken.decode(), add_special_tokens=False))


class _SentencePieceRule:
    """Splits before spaces. The model prepends a space to each text, and its tokens contain only leading spaces."""

    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def cut(self, texts: pa.Array) -> PretokenizedBatch:
        prefixed = pc.binary_join_element_wise(
            b"", pc.replace_substring(texts, _SPACE_MARK, " "), b" "
        )
        return (
            *split_before_spaces(pc.if_else(pc.equal(texts, b""), texts, prefixed)),
            0,
        )

    def length(self, pretoken: bytes) -> int:
        # The model restores the leading space, unless the rest of the pre-token is empty.
        return len(self._model.encode(pretoken[1:].decode())) or 1
