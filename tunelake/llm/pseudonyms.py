"""Format-preserving pseudonymization of PII and credentials, using only Spark SQL functions.

Each value is matched by a regex, validated, and mapped by a keyed permutation to a valid value of the same format:
card numbers still pass the Luhn check, and dates remain valid. Equal values get the same pseudonym across
documents, regardless of punctuation, without a lookup table or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    forall,
    format_string,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    try_to_date,
    when,
    zip_with,
)

from tunelake.llm.feistel import Feistel, replace_matches, interleave
from tunelake.llm.frames import bind, with_fields

# Non-ASCII letters allowed in email addresses.
_NON_ASCII_LETTERS = (
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_NAME_ALPHABETS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    *_NON_ASCII_LETTERS,
    *map(str.upper, _NON_ASCII_LETTERS),
)
# Hex letters get separate alphabets so that hex values remain valid hex.
_CODE_ALPHABETS = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)
_NAME_CHARS = "a-zA-Z0-9À-žА-я"
_HEX = "[0-9A-Fa-f]{1,4}"

_MONTH = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
    "|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
)
# Order matters: the first format that round-trips a date string is used.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
)
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# The product of these radices is the number of days in the supported date range.
_DAY_RADICES = (17, 4297)

_KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-|sk_live_)"
_SECRET_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?"""
)


def _transform_after_prefix(
    value: Column, prefix: str, transform: Callable[[Column], Column]
) -> Column:
    """Preserve the leading match of the ``prefix`` regex and apply ``transform`` to the rest of ``value``."""
    return concat(
        regexp_extract(value, f"^(?:{prefix})", 0),
        transform(regexp_replace(value, f"^(?:{prefix})", "")),
    )


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an email address, preserving only the TLD. Equal domains get the same pseudonym."""
    mailbox, domain, tld = (
        regexp_extract(value, r"(.+@)(.+)(\..+)", part) for part in (1, 2, 3)
    )
    new_mailbox = cipher.characters(mailbox, _NAME_ALPHABETS, lit("mailbox"))
    return concat(
        new_mailbox, cipher.characters(domain, _NAME_ALPHABETS, lit("domain")), tld
    )


def _pseudonymize_secret(value: Column, cipher: Feistel) -> Column:
    prefix = rf"{_SECRET_LABEL}[:=]\W*{_KEY_PREFIX}?|{_KEY_PREFIX}"
    return _transform_after_prefix(
        value,
        prefix,
        lambda secret: cipher.characters(secret, _CODE_ALPHABETS, lit("secret")),
    )


def _luhn_digit(payload: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(payload), lit(r"\d"), 0).cast(
        "array<int>"
    )
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (2 - i % 2))
    total = aggregate(
        weighted,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    return pmod(-total, lit(10)).cast("string")


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the check digit."""
    payload = left(value, length(value) - 1)
    permuted = _transform_after_prefix(
        payload,
        r"\d",
        lambda account: cipher.characters(account, [digits], lit("card")),
    )
    return when(
        value.endswith(_luhn_digit(payload)),
        bind(permuted, lambda x: concat(x, _luhn_digit(x))),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    characters = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numbers = F.transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    country, check_digits, account = (
        regexp_extract(value, "(..)(..)(.+)", part) for part in (1, 2, 3)
    )
    permuted = cipher.characters(account, [digits, ascii_uppercase], country)
    new_iban = bind(
        permuted, lambda x: concat(country, _iban_check_digits(country, x), x)
    )
    return when(check_digits == _iban_check_digits(country, account), new_iban)


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a valid SSN: area 001-899 excluding 666, with a nonzero group and serial."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    radix_digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return when(
        is_valid,
        bind(cipher.digits(radix_digits, lit([898, 99, 9999]), lit("ssn")), format_ssn),
    )


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a phone number, preserving up to two leading digits of the country code."""
    country_prefix = r"\+[17]|\+\d\d|1(?=(?:\D*\d){10})"
    return _transform_after_prefix(
        value,
        country_prefix,
        lambda number: cipher.characters(number, [digits], lit("phone")),
    )


def _pseudonymize_ipv4(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def permute_octets(octets: Column) -> Column:
        def lookup_by_width(choices: list[int]) -> Column:
            return F.transform(
                octets, lambda octet: lit(choices)[length(octet.cast("int")) - 1]
            )

        lower_bounds = lookup_by_width([0, 10, 100])
        radix_digits = zip_with(
            octets, lower_bounds, lambda octet, low: octet.cast("int") - low
        )
        radix_digits = cipher.digits(
            radix_digits, lookup_by_width([10, 90, 156]), lit("ipv4")
        )
        new_octets = zip_with(
            radix_digits, lower_bounds, lambda digit, low: (digit + low).cast("string")
        )
        return zip_with(
            new_octets,
            octets,
            lambda new_octet, octet: lpad(new_octet, length(octet), "0"),
        )

    is_valid = forall(split(value, r"\."), lambda octet: octet.cast("int") <= 255)
    return when(is_valid, replace_matches(value, r"\d+", permute_octets))


def _pseudonymize_ipv6(value: Column, cipher: Feistel) -> Column:
    return cipher.characters(value, _CODE_ALPHABETS, lit("ipv6"))


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    first_day = lit(_FIRST_DAY)
    low_radix = _DAY_RADICES[1]

    def try_parse(fmt: str) -> Column:
        day = try_to_date(value, fmt)
        is_valid = day.between(_FIRST_DAY, _LAST_DAY) & (date_format(day, fmt) == value)
        return when(
            is_valid,
            struct(datediff(day, first_day).alias("number"), lit(fmt).alias("layout")),
        )

    def permute_date(parsed: Column) -> Column:
        radix_digits = array(
            floor(parsed.number / low_radix), parsed.number % low_radix
        )
        radix_digits = cipher.digits(radix_digits, lit(list(_DAY_RADICES)), lit("date"))
        day_offset = bind(
            radix_digits, lambda parts: (parts[0] * low_radix + parts[1]).cast("int")
        )
        return call_function(
            "date_format", date_add(first_day, day_offset), parsed.layout
        )

    return bind(
        coalesce(*map(try_parse, _DATE_FORMATS)),
        lambda parsed: when(parsed.isNotNull(), permute_date(parsed)),
    )


@dataclass(frozen=True)
class PiiType:
    """A Java regex and a function that pseudonymizes a match, returning null if it fails validation."""

    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


# When several patterns match at the same position, the first takes precedence.
PII_TYPES = {
    "email": PiiType(
        rf"[{_NAME_CHARS}][{_NAME_CHARS}._%+-]{{0,63}}+@(?:[{_NAME_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymize_email,
    ),
    "secret": PiiType(
        rf"(?:AKIA|ASIA)[A-Z0-9]{{16}}|{_KEY_PREFIX}(?=[\w-]{{0,40}}\d)[\w-]{{20,255}}"
        rf"""|{_SECRET_LABEL}(?:=|:(?= ?\S{{0,40}}\d)) ?["']?[!#-&(-~]{{8,4096}}""",
        _pseudonymize_secret,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)",
        _pseudonymize_iban,
    ),
    "card": PiiType(
        r"(?=[1-9])(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ipv4": PiiType(
        r"(?=\d)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4
    ),
    "ipv6": PiiType(
        rf"{_HEX}:(?:(?:{_HEX}:){{6}}{_HEX}|(?:{_HEX}:){{1,5}}(?::{_HEX}){{1,5}})",
        _pseudonymize_ipv6,
    ),
    "phone": PiiType(
        r"(?=[\d+(])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+1 \d{3} \d{3}[ -]\d{4}"
        r"|\+[1-9](?:[ ()-]{0,2}\d){7,14}(?![./-]\d))",
        _pseudonymize_phone,
    ),
    "date": PiiType(
        rf"\d{{4}}[-/]\d\d[-/]\d\d|\d\d?(?:[./]\d\d?[./]| {_MONTH} )\d{{4}}|(?=[A-S]){_MONTH} \d\d?, \d{{4}}",
        _pseudonymize_date,
    ),
}


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = tuple(PII_TYPES),
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize the given PII ``kinds`` in ``text``. Add ``n_replaced`` and ``replaced_kinds`` (in match order).

    Values that fail validation, such as a card number with a bad check digit or 30 February, are left unchanged, as
    is all other text. Only dates from 1900 to 2099 are replaced. Null text stays null with zero replacements. Rows
    are processed independently.

    With ``restore``, the same key recovers the original values, unless a pseudonymized date also parses in another
    format. This is not anonymization: anyone with the key or access to the job's query plans can reverse it.
    """
    if not kinds or set(kinds) - PII_TYPES.keys():
        raise ValueError(f"kinds must be some of {', '.join(PII_TYPES)}.")
    cipher = Feistel(key, backwards=restore)
    selected_types = {
        name: pii_type for name, pii_type in PII_TYPES.items() if name in kinds
    }
    # Don't match inside a longer word or number, but allow a time suffix after a date.
    pattern = rf"(?<![{_NAME_CHARS}])(?:{'|'.join(pii_type.pattern for pii_type in selected_types.values())})(?:(?![{_NAME_CHARS}])|(?=T\d\d:))"

    def build_replacement(value: Column) -> Column:
        def try_pii_type(name: str, pii_type: PiiType) -> Column:
            replacement = struct(
                lit(name).alias("kind"), pii_type.pseudonym(value, cipher).alias("text")
            )
            return when(value.rlike(f"^(?:{pii_type.pattern})$"), replacement)

        return coalesce(
            *(try_pii_type(name, pii_type) for name, pii_type in selected_types.items())
        )

    def apply_replacements(originals: Column, replacements: Column) -> Column:
        valid_replacements = F.filter(
            replacements, lambda replacement: replacement.text.isNotNull()
        )
        values = zip_with(
            replacements, originals, lambda new, old: coalesce(new.text, old)
        )
        return struct(
            when(
                size(valid_replacements) > 0, interleave(split("text", pattern), values)
            )
            .otherwise(col("text"))
            .alias("text"),
            size(valid_replacements).cast("long").alias("n_replaced"),
            valid_replacements.getField("kind").alias("replaced_kinds"),
        )

    matches = regexp_extract_all(coalesce("text", lit("")), lit(pattern), 0)
    result = bind(
        matches,
        lambda old: bind(
            F.transform(old, build_replacement),
            lambda new: apply_replacements(old, new),
        ),
    )
    return with_fields(docs, result)
