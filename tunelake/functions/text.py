"""Text cleaning for artist names, song titles and user agents."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    create_map,
    decode,
    encode,
    length,
    lit,
    lower,
    lpad,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    trim,
    try_element_at,
    try_validate_utf8,
    unhex,
    when,
)

# Backslash escapes that map to a single fixed character.
_FIXED_ESCAPES = {
    r"\a": "\a",
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\v": "\v",
    r"\\": "\\",
    r"\'": "'",
    r"\"": '"',
}

# Matches a run of plain text or a single, possibly incomplete, escape sequence.
_TOKEN_PATTERN = r"(?s)[^\\]+|\\(?:[0-7]{1,3}|x\p{XDigit}{2}|u\p{XDigit}{4}|.?)"

_USER_AGENT_PATTERN = (
    r'^[ "]*([A-Za-z]+)/[0-9]+\.[0-9]+ \(([A-Za-z]+) [0-9.]+; ([A-Za-z]+)\)'
)


def strip_marks(name: Column | str) -> Column:
    """Remove double quotes and backslashes from ``name``, since producers and the catalogue use them differently."""
    return replace(replace(name, lit('"')), lit("\\"))


def fold(text: Column | str) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces."""
    return lower(trim(text))


def _token_to_hex(token: Column) -> Column:
    """Return a token's bytes in hex, or ``--`` if its escape is incomplete or doesn't fit in a byte."""
    invalid_marker = lit("--")

    def to_hex_byte(digits: Column, base: int) -> Column:
        digits = conv(digits, base, 16)
        return when(length(digits) <= 2, lpad(digits, 2, "0")).otherwise(invalid_marker)

    escape_map = create_map(
        *(lit(text) for pair in _FIXED_ESCAPES.items() for text in pair)
    )
    return (
        when(token.rlike(r"^\\[0-7]"), to_hex_byte(token.substr(2, 3), 8))
        .when(token.isin("\\", r"\x", r"\u"), invalid_marker)
        .when(token.rlike(r"^\\[xu]"), to_hex_byte(token.substr(3, 4), 16))
        .otherwise(
            F.hex(
                encode(coalesce(try_element_at(escape_map, token), token), "ISO-8859-1")
            )
        )
    )


def try_repair_text(text: Column, encoding: str = "utf-8") -> Column:
    """Repair UTF-8 text that was escaped, quoted or decoded as Latin-1, returning null on failure.

    Escapes are resolved from left to right, each resulting character is treated as one byte, the bytes are
    decoded with ``encoding``, and surrounding double quotes are removed. Only text with a backslash is tokenised.
    """
    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    raw_bytes = (
        when(text.rlike(r"[^\x00-\xFF]"), None)
        .when(
            text.contains("\\"), unhex(array_join(transform(tokens, _token_to_hex), ""))
        )
        .otherwise(encode(text, "ISO-8859-1"))
    )
    # These are the only encodings for which Spark can detect invalid bytes without failing the job.
    decoded_by_encoding = {
        "utf-8": try_validate_utf8(raw_bytes.cast("string")),
        "iso8859-1": decode(raw_bytes, "ISO-8859-1"),
    }
    if codecs.lookup(encoding).name not in decoded_by_encoding:
        raise ValueError(f"encoding must be one of {', '.join(decoded_by_encoding)}.")
    return btrim(decoded_by_encoding[codecs.lookup(encoding).name], lit('"'))


def repair_text(text: Column, strict: bool = False, encoding: str = "utf-8") -> Column:
    """Like :func:`try_repair_text`, but leave unrepairable text unchanged, or fail the job if ``strict``."""
    error_expr = raise_error(concat(lit("Text can't be repaired: "), text))
    return coalesce(
        try_repair_text(text, encoding),
        when(text.isNotNull(), error_expr) if strict else text,
    )


def parse_user_agent(
    user_agent: Column | str, default: str = "NA"
) -> dict[str, Column]:
    """Extract the browser, OS and device from a user agent that starts like ``Browser/31.4 (System 9.2; device)``."""
    return {
        name: coalesce(
            nullif(
                lower(regexp_extract(user_agent, _USER_AGENT_PATTERN, group)), lit("")
            ),
            lit(default),
        )
        for group, name in enumerate(("browser", "os", "device"), start=1)
    }
