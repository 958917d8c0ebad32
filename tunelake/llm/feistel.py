"""Keyed, format-preserving permutations implemented as Spark SQL expressions.

A value is a sequence of mixed-radix digits. An alternating Feistel network adds a keyed hash of the digits at odd
positions to the digits at even positions, and vice versa. Every round is invertible, so distinct inputs never
collide.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    position,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from tunelake.llm.frames import bind

_ROUNDS = 10


def replace_matches(
    text: Column, pattern: str, replace: Callable[[Column], Column]
) -> Column:
    """Replace all matches of ``pattern`` in ``text``. ``replace`` maps the array of matches to their replacements."""
    return interleave(
        split(text, pattern), bind(regexp_extract_all(text, lit(pattern), 0), replace)
    )


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating elements of two string arrays, starting and ending with a separator."""
    return array_join(
        zip_with(
            separators, values, lambda separator, value: concat_ws("", separator, value)
        ),
        "",
    )


class Feistel:
    """A keyed Feistel network. The ``tweak`` selects a permutation, giving domain separation between value types."""

    def __init__(self, key: str, backwards: bool = False) -> None:
        if not key:
            raise ValueError("The key can't be empty.")
        self._key = hashlib.sha256(key.encode()).hexdigest()
        self._sign = -1 if backwards else 1

    def digits(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Apply the permutation to an array of digits, keeping each digit below its radix in ``radices``."""

        def permute(params: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                fixed_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 1)
                message = to_json(
                    struct(
                        params.tweak,
                        params.radices,
                        round_num.alias("round"),
                        fixed_half.alias("resting"),
                    )
                )

                def shift_digit(digest: Column, digit: Column, i: Column) -> Column:
                    shift = conv(
                        substring(sha2(concat(digest, i), 256), 1, 14), 16, 10
                    ).cast("long")
                    shifted = pmod(digit + self._sign * shift, params.radices[i])
                    return when((i + round_num) % 2 == 0, shifted).otherwise(digit)

                keyed_hash = sha2(concat(lit(self._key), message), 256)
                return bind(
                    keyed_hash,
                    lambda digest: transform(
                        state, lambda digit, i: shift_digit(digest, digit, i)
                    ),
                )

            return aggregate(
                lit(list(range(_ROUNDS))[:: self._sign]),
                digits.cast("array<long>"),
                apply_round,
            )

        return bind(struct(tweak.alias("tweak"), radices.alias("radices")), permute)

    def characters(
        self, text: Column, alphabets: Sequence[str], tweak: Column
    ) -> Column:
        """Replace each character of ``text`` with one from the same alphabet.

        Characters outside ``alphabets`` are preserved and don't affect the other replacements.
        """

        def permute(chars: Column, char_alphabets: Column) -> Column:
            indices = zip_with(
                char_alphabets,
                chars,
                lambda alphabet, char: position(char, alphabet) - 1,
            )
            indices = self.digits(
                indices,
                transform(char_alphabets, lambda alphabet: length(alphabet)),
                tweak,
            )
            return zip_with(
                char_alphabets,
                indices,
                lambda alphabet, i: substring(alphabet, i.cast("int") + 1, 1),
            )

        def find_alphabet(char: Column) -> Column:
            return F.filter(
                lit(list(alphabets)), lambda alphabet: alphabet.contains(char)
            )[0]

        return replace_matches(
            text,
            f"[{re.escape(''.join(alphabets))}]",
            lambda chars: bind(
                transform(chars, find_alphabet),
                lambda char_alphabets: permute(chars, char_alphabets),
            ),
        )
