"""Parsing order time text to UTC, against a plain-Python statement of the rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.functions.times import parse_utc
from pyspark.sql import functions as F

_RULE = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:(T| )(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?"
    r"(Z|[+-]\d{2}:\d{2})?)?", re.ASCII)


def expected(text):
    """The parsing rule written out in Python."""
    if text is None:
        return None
    m = _RULE.fullmatch(text)
    if not m:
        return None
    y, mo, d, sep, h, mi, s, fr, z = m.groups()
    if z and sep != "T":
        return None
    try:
        day = dt.datetime(int(y), int(mo), int(d))
    except ValueError:
        return None
    if not sep:
        return day
    h, mi, s = int(h), int(mi), int(s)
    if h > 23 or mi > 59 or s > 59:
        return None
    us = int((fr or "")[:6].ljust(6, "0"))
    local = day + dt.timedelta(hours=h, minutes=mi, seconds=s, microseconds=us)
    if z and z != "Z":
        oh, om = int(z[1:3]), int(z[4:6])
        if oh > 18 or om > 59:
            return None
        sign = -1 if z[0] == "-" else 1
        local -= sign * dt.timedelta(hours=oh, minutes=om)
    return local


CASES = [
    "2024-03-01T08:00:00.000Z", "2024-03-01T23:59:59.999Z", "2024-03-01T23:30:00-05:00",
    "2024-03-01T01:30:00+09:00", "2024-03-01T10:00:00+05:30", "2024-03-01",
    "2024-03-01 12:34:56", "2024-03-01T12:34:56", "2024-02-29T00:00:00Z", "2023-02-29",
    "2024-02-30", "2024-13-45T99:00:00Z", "0000-00-00 00:00:00", "0001-01-01", "",
    " ", "N/A", "yesterday", "31/02/2024", "2024-03-01 12:34:56Z", "2024-03-01T24:00:00Z",
    "2024-03-01T12:60:00Z", "2024-03-01T12:00:60Z", "2024-03-01T12:00:00+19:00",
    "2024-03-01T12:00:00.1234567Z", " 2024-03-01", "2024-03-01\n", "2024-3-1", None,
]


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r["p"] for r in df.select("i", parse_utc(F.col("t")).alias("p")).orderBy("i").collect()]


def test_listed_cases(spark):
    assert _parse(spark, CASES) == [expected(t) for t in CASES]


def test_offsets_shift_to_utc(spark):
    got = _parse(spark, ["2024-01-01T23:30:00-05:00"])[0]
    assert got == dt.datetime(2024, 1, 2, 4, 30)


_digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
_texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, z: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{z}",
    st.sampled_from(["2024", "1999", "0000", "9999"]),
    st.sampled_from(["01", "02", "12", "13", "00", "7"]),
    st.sampled_from(["01", "28", "29", "30", "31", "32"]),
    st.sampled_from(["T", " ", "t"]),
    st.sampled_from(["00", "23", "24", "9"]),
    st.sampled_from(["00", "59", "60"]),
    st.sampled_from(["00", "59", "60", "30.5", "30.123456789"]),
    st.sampled_from(["", "Z", "+09:00", "-05:00", "+18:59", "+19:00", "-00:30", "z"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(_texts, min_size=1, max_size=40))
def test_generated_texts(spark, texts):
    assert _parse(spark, texts) == [expected(t) for t in texts]


def test_a_text_is_cut_once_each_time_it_is_parsed(spark):
    parsed = spark.createDataFrame([("2025-01-02",)], "text string").select(parse_utc(F.col("text")).alias("time"))
    assert parsed._jdf.queryExecution().analyzed().toString().count("regexp_") == 1
