"""Building and comparing fact tables shuffles only narrow columns, not strings or wide keys."""

from __future__ import annotations

import re
from unittest import mock

from tests.support import assert_same_rows, create_df
from tunelake.plans import facts
from tunelake.plans.queries import listens_and_dimensions
from tunelake.plans.reseed import count_row_changes


def shuffled_columns(rows, capsys) -> set[str]:
    rows.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs).lower()))


def test_count_row_changes_does_not_shuffle_data_columns(spark, capsys):
    common_rows = [(None, None, None), ("a", "b", float("nan"))]
    old_rows = [
        *common_rows,
        *[("a", "b", 1.0)] * 3,
        ("x", None, 1.0),
        ("ab", "c", 1.0),
        ("", "", 0.0),
        ("", None, 2.0),
    ]
    new_rows = [
        *common_rows,
        ("a", "b", 1.0),
        (None, "x", 1.0),
        ("a", "bc", 1.0),
        ("", "", -0.0),
        ("", "", 2.0),
        *common_rows,
    ]
    changes_df = count_row_changes(
        *(
            create_df(spark, rows, "artist string, song string, tempo double")
            for rows in (old_rows, new_rows)
        )
    )
    assert_same_rows(changes_df, [(9, 9, 5, 5)])
    shuffled = shuffled_columns(changes_df, capsys)
    assert shuffled and not shuffled & {"artist", "song", "tempo"}


def test_large_user_dimension_join_does_not_shuffle_listen_text_columns(
    spark, exports, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    listens_df, dimensions = listens_and_dimensions(session, exports["awkward"])
    expected = facts.fact_streams(listens_df, dimensions)
    with mock.patch.object(
        facts, "fits_broadcast", lambda lookup_df: "userKey" not in lookup_df.columns
    ):
        actual = facts.fact_streams(listens_df, dimensions)
    shuffled = {
        name for name in shuffled_columns(actual, capsys) if not name.endswith("_row")
    }
    assert shuffled == {"ts", "userid", "event_day", "userkey"}
    assert_same_rows(actual, expected)
