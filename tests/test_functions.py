"""Text and time helpers: splitting, strict integers, decimals and timestamps."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicklens.functions import access_request_epoch, click_event_time, finite_decimal, java_split, strict_int


@pytest.mark.parametrize(
    "line, expected",
    [
        ("a,b,a", ["a", "b", "a"]),
        ("a,b,,", ["a", "b"]),
        (",a", ["", "a"]),
        ("A,, b", ["A", "", " b"]),
        ("", [""]),
        (",,", []),
        ("a,\n", ["a", "\n"]),
        ("x\t,", ["x\t"]),
    ],
)
def test_java_split_keeps_leading_and_inner_empties(spark, line, expected):
    got = spark.createDataFrame([(line,)], "v string").select(java_split(F.col("v"), ",")).first()[0]
    assert got == expected


def test_java_split_null_stays_null(spark):
    assert spark.createDataFrame([(None,)], "v string").select(java_split(F.col("v"), ",")).first()[0] is None


@pytest.mark.parametrize(
    "text, expected",
    [("4", 4), ("+4", 4), ("-3", -3), ("007", 7), (" 4", None), ("4\r", None), ("４", None), ("4.0", None),
     ("2147483647", 2147483647), ("2147483648", None), ("", None), ("OK", None), ("2OO", None)],
)
def test_strict_int(spark, text, expected):
    assert spark.createDataFrame([(text,)], "v string").select(strict_int(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("100", 100.0), ("16777217", 16777217.0), ("-", None), ("NaN", None), ("Infinity", None), ("1e400", None),
     ("1.5", 1.5), ("2e3", 2000.0), (" 5", None), ("5\r", None)],
)
def test_finite_decimal(spark, text, expected):
    assert spark.createDataFrame([(text,)], "v string").select(finite_decimal(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize(
    "text, valid",
    [("2020-04-01 17:42:41", True), ("2020-02-30 00:00:00", False), ("2020-04-01T17:42:41", False),
     ("2020-04-01 17:42:41.123", False), ("2020-4-1 17:42:41", False), ("2020-04-01 24:00:00", False),
     ("2020-04-01 10:00:60", False), ("1585763000", False), ("not a time", False)],
)
def test_click_event_time_is_strict(spark, text, valid):
    got = spark.createDataFrame([(text,)], "v string").select(F.unix_seconds(click_event_time(F.col("v")))).first()[0]
    if valid:
        expected = int(datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=datetime.timezone.utc).timestamp())
        assert got == expected
    else:
        assert got is None


def test_access_time_converts_offsets_to_utc(spark):
    df = spark.createDataFrame(
        [("[13/Mar/2026:05:24:52", "-0500]"), ("[14/Mar/2026:15:09:40", "+0530]"), ("[30/Feb/2026:00:00:00", "+0000]"),
         ("[13/mar/2026:05:24:52", "+0000]"), ("[13/Mar/2026:05:24:52", "+0000")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(access_request_epoch(F.col("a"), F.col("b"))).collect()]
    utc = datetime.timezone.utc
    assert got[0] == int(datetime.datetime(2026, 3, 13, 10, 24, 52, tzinfo=utc).timestamp())
    assert got[1] == int(datetime.datetime(2026, 3, 14, 9, 39, 40, tzinfo=utc).timestamp())
    assert got[2:] == [None, None, None]


def _reference_split(text: str, delimiter: str) -> list[str]:
    """Split with trailing empty pieces dropped and an empty string kept as one piece."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces



@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=[",", " ", "\t", "a", "b", "é", "\r"], max_size=12), min_size=1, max_size=60))
def test_java_split_matches_reference_on_random_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(java_split(F.col("v"), ",")).collect()]
    assert got == [_reference_split(t, ",") for t in texts]
