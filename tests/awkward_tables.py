"""Small tables sampled from a few edge-case values to cover combinations of ties, nulls and duplicates.

All names, payloads and corrupted texts are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StringType, StructType

from tests.support import at, make_message, to_epoch_millis, write_parquet
from tunelake import schemas

# Times around midnight, year end, the job cutoffs and New York's daylight saving time gap.
PEAK_TIMESTAMPS = [
    "2024-03-10 02:30",
    "2024-12-10 12:00",
    "2024-12-22 23:55",
    "2024-12-29 23:30",
    "2024-12-30 18:00",
    "2024-12-31 23:30",
    "2025-01-02 06:00",
    "2025-01-05 23:55",
    "2025-01-12 23:30",
    "2025-01-13 09:00",
]
OUTLIER_TIMESTAMPS = ["1969-12-31 23:30", "2025-01-14 23:30", "2031-03-01 00:00"]
OFFSET_SECONDS = [
    0,
    0,
    0.001,
    60,
    100,
    200,
    299.999,
    300,
    600,
    1799.999,
    1800,
    1800.001,
    3600,
    3600.001,
    5400,
]

ARTISTS = [
    "Abe",
    '"Abe"',
    "A\\be",
    " abe",
    "Éva",
    "E\u0301va",
    "NA",
    "",
    "\U0001f3b5",
    "\uffee",
    None,
]
TITLES = [
    "One",
    "one ",
    "Onee",
    "Two Words",
    "Two Wrods",
    "Twö Wörds",
    "NA",
    "",
    "a",
    "\U0001f3b5b",
    None,
]
LOCATIONS = [
    ("Alba", "AA", 40.5, -71.5),
    ("Alba", "aa", 40.5, -71.5),
    ("Alba ", "AA", 40.5, -71.5),
    ("Bree", "DC", 30.25, -120.0),
    ("Bree", "DC ", 30.25, -120.0),
    ("Cole", None, 0.0, 0.0),
    ("NA", "NA", 0.0, 0.0),
    (None, "BB", 44.9, -71.5),
    ("Dune", "BB", None, 10.0),
    ("Dune", "CC", 45.000001, -71.5),
]
USER_AGENTS = [
    "Web/31.4 (Sys 9.2; phone) E/1.1",
    ' "web/1.0 (SYS 9; Phone)"',
    "Web/31 (Sys 9.2; phone)",
    "NA",
    "",
    "x" * 3000,
    None,
]
PAGES = [
    "NextSong",
    "NextSong",
    "Home",
    "Like",
    "Upgrade",
    "Submit Upgrade",
    "Submit Downgrade",
    "Cancel",
    "home",
    "(end)",
    None,
]
RAW_TEXTS = [
    "Abe",
    '"Abe"',
    "One",
    '""One"',
    "Ã\x89va",
    "\\303\\211va",
    "\\xc3\\x89va",
    "\\u00c3\\u0089va",
    "Éva",
    "中",
    "end\\",
    "end\\\\",
    "\\x4",
    "\\u00e",
    "\\u4e2d",
    "\\777",
    "\\Kept",
    "a\\tb\\'",
    '\\"One\\"',
    "\\1011",
    "",
    '"',
    7,
    None,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[1]",
    b'[{"ts":1}]',
    b"{}",
    b'{"ts":1',
    b'{"ts":1} x',
    b'{"ts":1}{"ts":2}',
    b"{'ts':1}",
    b'{"ts":1,"city":"\xff"}',
    b"text",
    b'"{}"',
    b'{"nested":{"ts":3}}',
    b'{"ts":01}',
    b'{"ts":1},"more":{"ts":2}',
    b'{"ts":1}}',
    b'{"ts":1,}',
]
INVALID_VALUES = ["12", "", 2**31, -(2**31), 1.5, True, None, [1], {"a": 1}]
EDGE_CASE_FIELDS = ["", "n/a", " 7 ", "1e3", "1.5", "NaN", "1d", "3000000000", "-4"]

STATE_CODE_SCHEMA = (
    StructType().add("statecode", StringType()).add("statename", StringType())
)
STATE_CODES = [
    ("AA", "Alder"),
    ("BB", 'Birch, "Old"'),
    ("CC", "Alder"),
    ("DC ", "Dögwood "),
    ("NA", "Nutmeg"),
    ("", ""),
]


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.04:
        return None
    start = rng.choice(OUTLIER_TIMESTAMPS if rng.random() < 0.04 else PEAK_TIMESTAMPS)
    return at(start) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _random_event(rng: random.Random) -> dict:
    """Generate a random event, skewed so that user 7 gets about a third of all events."""
    choice = rng.choice
    user_id = (
        7
        if rng.random() < 1 / 3
        else choice([0, 1, 2, 3, 4, None, rng.randrange(10, 40)])
    )
    city, state, lat, lon = LOCATIONS[0] if rng.random() < 0.4 else choice(LOCATIONS)

    def perturb(value: object, *alternatives: object) -> object:
        return value if rng.random() < 0.9 else choice(alternatives)

    return {
        "ts": _random_timestamp(rng),
        "userid": user_id,
        "sessionid": choice([1, 1, 2, 3, None, rng.randrange(10, 60)]),
        "level": perturb(choice(["free", "free", "paid"]), None, "Paid", "NA"),
        "firstname": perturb("Ann", None),
        "lastname": perturb("Lee", "Ray"),
        "gender": perturb("F", "M", None),
        "registration": perturb(
            1_733_000_000_000 + (user_id or 0) * 10**8, 1_700_000_000_000, None
        ),
        "city": city,
        "state": state,
        "lat": lat,
        "lon": lon,
        "zip": perturb(1000, None),
        "useragent": choice(USER_AGENTS),
        "artist": choice(ARTISTS),
        "song": choice(TITLES),
        "auth": "Logged In",
        "iteminsession": 0,
        "method": "GET",
        "duration": choice(
            [
                120.0,
                200.0,
                200.002,
                599.5,
                7200.0,
                86_400.0,
                86_400.5,
                0.25,
                0.0,
                -1.0,
                None,
            ]
        ),
        "page": choice(PAGES),
        "status": choice([200] * 6 + [399, 400, 499, 500, 599, 600, None]),
        "success": choice([True, False, False, False, None]),
    }


def events(rng: random.Random, count: int) -> list[dict]:
    """Generate events with the columns of all three event tables, plus duplicate and all-null rows."""
    rows = [_random_event(rng) for _ in range(count)]
    rows += rng.choices(rows, k=count // 10) + [{}, {}]
    rng.shuffle(rows)
    return rows


def songs(rng: random.Random, count: int) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "song_id": choice([f"S{rng.randrange(count * 2)}"] * 9 + [None]),
            "title": choice(TITLES),
            "artist_id": choice([f"A{rng.randrange(count)}"] * 9 + [None]),
            "artist_name": choice(ARTISTS),
            "artist_location": choice(["", "Alba, AA", None]),
            "artist_latitude": choice([1.5, -2.0, None]),
            "artist_longitude": choice([3.5, None]),
            "duration": choice([100.5, 200.0, None]),
            "key": choice([0, 11, None]),
            "tempo": choice([0.0, 120.5]),
            "year": choice([0, 1999]),
        }
        for _ in range(count)
    ]
    return rows + rows[:2]


def _random_event_payload(rng: random.Random, topic: str) -> dict:
    event = _random_event(rng) | {"artist": rng.choice(RAW_TEXTS[:8] * 3 + RAW_TEXTS)}
    event["song"] = rng.choice(RAW_TEXTS + TITLES * 3)
    event["ts"] = event["ts"] and to_epoch_millis(event["ts"])
    payload = {name: event[name.lower()] for name in schemas.EVENT_SCHEMAS[topic].names}
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        payload[rng.choice([*payload, "sessionId", "Level", "page", "success"])] = (
            rng.choice(INVALID_VALUES)
        )
    return {name: value for name, value in payload.items() if rng.random() > 0.02}


def _random_ride_payload(rng: random.Random) -> dict:
    timestamps = [
        "2024-03-10 02:30:00",
        "2025-01-13 08:18:08.10881",
        "2025-02-30 00:00:00",
        "2025-01-13",
        "now",
        5,
    ]
    payload = dict(
        zip(
            schemas.RIDE_SCHEMA.names,
            [2, 1, 1.9, 10, 20, 1, 15, rng.choice(timestamps)],
        )
    )
    return payload | {rng.choice([*payload, "other"]): rng.choice(INVALID_VALUES)}


def messages(rng: random.Random, count: int) -> list[dict]:
    """Generate messages in random order, with gaps in their offsets."""
    rows, last_offset = [], {}
    for _ in range(count):
        topic = rng.choice(
            [
                *schemas.EVENT_SCHEMAS,
                schemas.LISTENS,
                schemas.LISTENS,
                schemas.RIDES_TOPIC,
                "other",
            ]
        )
        partition = rng.randrange(2)
        offset = last_offset.get((topic, partition), 65_500) + rng.choice(
            [1] * 30 + [2, 64, 65, 70_000]
        )
        last_offset[topic, partition] = offset
        if rng.random() < 0.12 or topic == "other":
            payload = rng.choice(MALFORMED_PAYLOADS)
        else:
            fields = (
                _random_event_payload(rng, topic)
                if topic in schemas.EVENT_SCHEMAS
                else _random_ride_payload(rng)
            )
            payload = json.dumps(
                fields, separators=(",", ":"), ensure_ascii=rng.random() < 0.5
            ).encode()
        arrival_time = at("2025-01-13 09:00") + timedelta(
            seconds=rng.choice(OFFSET_SECONDS)
        )
        rows.append(
            make_message(
                offset, payload, topic, partition=partition, timestamp=arrival_time
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(
    rng: random.Random, header: str, records: list[list]
) -> list[tuple]:
    lines = ["\ufeff" + header, "", header]
    for record in records:
        record[rng.randrange(len(record))] = rng.choice(EDGE_CASE_FIELDS)
        record = rng.choice(
            [record] * 8 + [record[:-1], record[:3], [*record, "surplus"]]
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        lines.append(buffer.getvalue())
    return [
        (line_number, "delivery.csv", line)
        for line_number, line in enumerate(lines + lines[5:8])
    ]


def _generate_commit_log(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate a log with tied commit times, an idle table, and files referencing unknown or cross-table snapshots."""
    cutoff = at("2025-01-07 03:00")
    target_bytes = 512 * 1024 * 1024
    hour_offsets = {
        "busy": range(-60, 40, 10),
        "quiet": (-55, -30, 0),
        "idle": (-45, -20),
    }
    snapshot_ids = rng.sample(range(10**6), 40)
    snapshots = [
        (
            snapshot_id,
            table := rng.choice(list(hour_offsets)),
            None,
            cutoff + timedelta(hours=rng.choice(hour_offsets[table])),
            "append",
        )
        for snapshot_id in snapshot_ids
    ]
    sizes = [
        0,
        10,
        10,
        target_bytes * 3 // 4 - 1,
        target_bytes * 3 // 4,
        target_bytes,
        int(target_bytes * 1.8),
        int(target_bytes * 1.8) + 1,
    ]
    files = [
        (
            f"file-{i}",
            rng.choice([*hour_offsets, "unlogged"]),
            rng.choice([None, date(2025, 1, rng.randrange(1, 6))]),
            rng.randrange(100),
            rng.choice(sizes),
            rng.choice([*snapshot_ids[3:], -1]),
            rng.choice([None, rng.choice([*snapshot_ids, -1])]),
        )
        for i in range(300)
    ]
    return snapshots, files


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, rows: int | None = None
) -> str:
    """Write all ten tables to ``output_dir`` as Parquet. ``rows`` optionally limits each table's row count."""
    rng = random.Random(seed)
    song_records = [
        [song.get(name) for name in schemas.SONG_SCHEMA.names]
        for song in songs(rng, 80)
    ]
    ride_records = [
        [1, "t", "t", 2, 1.5, 1, "N", 10, 20, 1, 7.0, 0, 0, 0, 0, 0, 9.15, 0]
        for _ in range(80)
    ]
    snapshots, files = _generate_commit_log(rng)
    tables = {
        **{
            name: (events(rng, 500), schemas.export_schema(name))
            for name in schemas.EVENT_SCHEMAS
        },
        "songs": (songs(rng, 60), schemas.SONG_SCHEMA),
        "state_codes": (STATE_CODES, STATE_CODE_SCHEMA),
        "topic_messages": (messages(rng, 700), schemas.MESSAGE_SCHEMA),
        "song_lines": (
            _generate_csv_lines(rng, ",".join(schemas.SONG_SCHEMA.names), song_records),
            schemas.CSV_LINE_SCHEMA,
        ),
        "ride_lines": (
            _generate_csv_lines(rng, "vendor_id,pickup_at", ride_records),
            schemas.CSV_LINE_SCHEMA,
        ),
        "table_snapshots": (snapshots, schemas.SNAPSHOT_SCHEMA),
        "table_files": (files, schemas.DATA_FILE_SCHEMA),
    }
    for name, (records, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", records[:rows], schema)
    return str(output_dir)
