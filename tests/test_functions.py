"""Tests comparing column expressions with plain Python. All garbled text and malformed payloads are synthetic."""

from __future__ import annotations

import codecs
import csv
import hashlib
import io
import json
import random
import warnings
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import DoubleType, IntegerType, StructType

from tests.awkward_tables import MALFORMED_PAYLOADS
from tests.support import at, create_df
from tunelake.functions import clock, delimited, geo, keys, payloads, text


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, enumerate(values), f"position int, value {data_type}")
    return (
        df.orderBy("position")
        .select(expression(col("value")).alias("result"))
        .toArrow()[0]
        .to_pylist()
    )


REPAIR_CASES = {
    "CafÃ©": "Café",
    r'"Ren\303\251e"': "Renée",
    r"\xc3\xa9 \u00c3\u00a9": "é é",
    r"a\tb\'c\\": "a\tb'c\\",
    r"\Kept \8": r"\Kept \8",
    r"\1011": "A1",
    '""inner " stays""': 'inner " stays',
    " Spaces ": " Spaces ",
    "": "",
    "café": None,
    "中": None,
    r"\u4e2d": None,
    r"\777": None,
    r"\x4": None,
    "end\\": None,
    "CafÃ©\\": None,
    "end\\\\\\": None,
}


def test_try_repair_text_returns_repaired_text_or_null(spark):
    assert (
        dict(zip(REPAIR_CASES, evaluate(spark, text.try_repair_text, REPAIR_CASES)))
        == REPAIR_CASES
    )


def test_repair_matches_python_on_random_escapes(spark):
    def repair_in_python(raw_text: str) -> str | None:
        """Repair text with newlines masked, since Python, unlike the expression, treats backslash-newline as an escape."""
        escaped = bytes(map(ord, raw_text.replace("\n", "\r")))
        try:
            with warnings.catch_warnings(action="ignore"):
                return (
                    codecs.escape_decode(escaped)[0]
                    .decode()
                    .strip('"')
                    .replace("\r", "\n")
                )
        except ValueError:
            return None

    rng = random.Random(5)
    parts = [
        "\\",
        "\\",
        "x",
        "c3",
        "a9",
        "303",
        "251",
        "0",
        "n",
        '"',
        "'",
        "Ã©",
        "Ã",
        " ",
        "\n",
        "q",
    ]
    samples = ["".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(3000)]
    assert evaluate(spark, text.try_repair_text, samples) == list(
        map(repair_in_python, samples)
    )


def test_unrepairable_text_is_unchanged_by_default_and_raises_in_strict_mode(spark):
    assert evaluate(spark, text.repair_text, ['"café"', None]) == ['"café"', None]
    assert evaluate(
        spark, lambda value: text.repair_text(value, strict=True), ["CafÃ©", None]
    ) == ["Café", None]
    with pytest.raises(Exception, match="can't be repaired: café"):
        evaluate(spark, lambda value: text.repair_text(value, strict=True), ["café"])


def test_strip_marks_removes_all_double_quotes_and_backslashes(spark):
    assert evaluate(spark, text.strip_marks, ['"A\\"b"', "it's", None]) == [
        "Ab",
        "it's",
        None,
    ]


def test_repair_text_supports_latin_1_and_rejects_unsupported_encoding(spark):
    assert evaluate(
        spark, lambda value: text.repair_text(value, encoding="latin-1"), ['"caf\\xe9"']
    ) == ["café"]
    with pytest.raises(ValueError, match="utf-8"):
        text.repair_text(lit("a"), encoding="utf-16")


def test_parse_user_agent_requires_exact_format(spark):
    def format_user_agent(user_agent):
        return concat_ws(" ", *text.parse_user_agent(user_agent).values())

    user_agents = [
        ' "Web/31.4 (Sys 9.2; Phone) E/1"',
        "Web/31.4  (Sys 9.2; phone)",
        "Web/31 (Sys 9; phone)",
        None,
    ]
    assert (
        evaluate(spark, format_user_agent, user_agents)
        == ["web sys phone"] + ["NA NA NA"] * 3
    )


def test_payload_must_be_single_complete_json_object(spark):
    schema = StructType().add("ts", "long")
    parsed = evaluate(
        spark,
        lambda value: payloads.json_object(value, schema),
        MALFORMED_PAYLOADS,
        "binary",
    )
    assert [
        payload for payload, result in zip(MALFORMED_PAYLOADS, parsed) if result
    ] == [b"{}", b'{"nested":{"ts":3}}']


def test_json_object_rejects_envelope_injection(spark):
    # These suffixes mimic the end of the JSON envelope that wraps the payload during parsing.
    suffixes = [
        ',"end of envelope":null} junk',
        ',"seal":null}} junk',
        ',"body":{"ts":2}',
        '},"more":{"body":{}',
        "}}",
    ]
    raw_payloads = [
        (prefix + suffix).encode()
        for prefix in ('{"ts":1}', '{"ts":"wrong"}')
        for suffix in suffixes
    ]
    schema = StructType().add("ts", "long")
    assert evaluate(
        spark, lambda value: payloads.json_object(value, schema), raw_payloads, "binary"
    ) == [None] * len(raw_payloads)


def test_json_validation_matches_python_on_single_byte_mutations(spark):
    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_json = b'{"ts":12,"zip":"1","city":{"b":[1]},"other":[null],"level":"free"}'
    edits = [b"", *(bytes([byte]) for byte in b"{}[]\"',:0e\\\t")]
    mutations = [
        valid_json[:pos] + edit + valid_json[pos + skip :]
        for pos in range(len(valid_json))
        for skip in (0, 1)
        for edit in edits
    ]
    schema = StructType.fromDDL("ts long, zip int, city string, level string")
    accepted = evaluate(
        spark,
        lambda value: payloads.json_object(value, schema).isNotNull(),
        mutations,
        "binary",
    )
    assert accepted == list(map(is_json_object, mutations))


def test_event_time_must_be_an_unquoted_64_bit_integer(spark):
    raw_payloads = [
        b' {"ts":-5} ',
        b'{"ts":"5"}',
        b'{"ts":5.0}',
        b'{"ts":9223372036854775808}',
        b'{"TS":5}',
    ]
    assert evaluate(spark, payloads.event_millis, raw_payloads, "binary") == [
        -5,
        None,
        None,
        None,
        None,
    ]


def test_field_types_identifies_each_json_type(spark):
    payload = b'{"a":"1","b":1e400,"c":true,"d":null,"e":[],"f":{"g":1},"A":123456789012345678901234567890}'
    (inferred_types,) = evaluate(spark, payloads.field_types, [payload], "binary")
    expected_types = [
        "string",
        "number",
        "boolean",
        "null",
        "array",
        "object",
        "number",
    ]
    assert {entry["field"]: entry["json_type"] for entry in inferred_types} == dict(
        zip("abcdefA", expected_types)
    )


def test_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate(spark, delimited.csv_fields, buffer.getvalue().splitlines())
        == expected
    )


def test_csv_fields_rejects_malformed_quoting_and_handles_long_lines(spark):
    long_field = 'x"' * 100_000
    lines = ['a,"open', '"closed"early,b', 'a,"' + long_field.replace('"', '""') + '"']
    assert evaluate(spark, delimited.csv_fields, lines) == [
        None,
        None,
        ["a", long_field],
    ]


def test_numbers_must_be_finite_and_fit_their_type(spark):
    raw_values = [" 7 ", "1.5", "1e3", "3000000000", "1d", "NaN", "1e999", "n/a"]
    integers = evaluate(
        spark, lambda value: delimited.parse_field(value, IntegerType()), raw_values
    )
    doubles = evaluate(
        spark, lambda value: delimited.parse_field(value, DoubleType()), raw_values
    )
    assert integers == [7] + [None] * 7
    assert doubles == [7.0, 1.5, 1000.0, 3e9] + [None] * 4


def test_timestamp_truncation_ignores_session_timezone_and_floors_before_epoch(spark):
    new_york_dst_gap = at("2024-03-10 02:30:01.5")
    before_epoch = at("1969-12-31 23:59:59.999")
    timestamps = [new_york_dst_gap, before_epoch]
    expected_hours = [at("2024-03-10 02:00"), at("1969-12-31 23:00")]
    assert evaluate(spark, clock.hour_of, timestamps, "timestamp_ntz") == expected_hours
    assert evaluate(spark, clock.week_of, timestamps, "timestamp_ntz") == [
        date(2024, 3, 4),
        date(1969, 12, 29),
    ]


def test_out_of_range_epoch_millis_become_null(spark):
    def millis_to_utc(millis):
        return clock.instant_to_utc(clock.instant_from_millis(millis))

    assert evaluate(spark, millis_to_utc, [1_736_726_400_123, 2**62], "long") == [
        at("2025-01-13 00:00:00.123"),
        None,
    ]


def test_timezone_aware_datetimes_are_converted_to_utc():
    assert clock.to_naive_utc(
        datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == at("2024-12-31 22:00")


def test_surrogate_key_is_md5_of_concatenated_parts(spark):
    hashed = evaluate(
        spark, lambda value: keys.surrogate_key(lit(7), value), ["é", None]
    )
    assert hashed == [
        hashlib.md5(f"7-{part}".encode()).hexdigest()
        for part in ("é", keys.NULL_MARKER)
    ]


def test_coordinates_round_half_away_from_zero_to_six_decimals(spark):
    formatted = evaluate(
        spark,
        keys.coordinate_text,
        [-71.5, 1e7, 0.0078125, -0.0078125, -1e-9, None],
        "double",
    )
    assert formatted == [
        "-71.500000",
        "10000000.000000",
        "0.007813",
        "-0.007813",
        "0.000000",
        None,
    ]


def test_distances_along_the_equator(spark):
    def distance_from_origin(lon):
        return geo.great_circle_km(lit(0.0), lit(0.0), lit(0.0), lon)

    distances = evaluate(spark, distance_from_origin, [0.0, 90.0, 180.0], "double")
    assert distances == pytest.approx([0, 10_007.543, 20_015.087], abs=1e-3)
