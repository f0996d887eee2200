"""Scalar expressions: event-time parsing, minute waits, keys and text forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.functions import (
    hours_spanned,
    iso_text,
    minutes_between,
    parse_day_first_minute,
    parse_event_time,
    seconds_between,
    surrogate_key,
)

PARSE_CASES = [
    ("2026-06-01T10:00:00", dt.datetime(2026, 6, 1, 10)),
    ("2026-06-01 10:00:00", dt.datetime(2026, 6, 1, 10)),
    ("2026-06-01T10:00:00Z", dt.datetime(2026, 6, 1, 10)),
    ("2026-06-01T10:00:00+01:00", dt.datetime(2026, 6, 1, 9)),
    ("2026-06-01T10:00:00-02:30", dt.datetime(2026, 6, 1, 12, 30)),
    ("2026-06-01T10:00:00.5", dt.datetime(2026, 6, 1, 10, 0, 0, 500000)),
    ("2026-09-09T20:12:04.216838+00:00", dt.datetime(2026, 9, 9, 20, 12, 4, 216838)),
    ("2026-01-01T00:30:00+01:00", dt.datetime(2025, 12, 31, 23, 30)),
    ("2026-02-30T10:00:00", None),
    ("2026-06-01 25:61:00", None),
    ("0000-00-00T00:00:00", None),
    ("14:05:00", None),
    ("", None),
    ("yesterday", None),
    ("N/A", None),
    ("not recorded", None),
    ("31/12/2025 14:05", None),
    ("2026-06-01T10:00:00.1234567", None),
    ("2026-06-01T10:00", None),
    (" 2026-06-01T10:00:00", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(s,) for s, _ in PARSE_CASES], "s string")
    got = [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [want for _, want in PARSE_CASES]


def test_parse_day_first_minute(spark):
    df = spark.createDataFrame([("31/12/2025 14:05",), ("31/02/2025 14:05",), ("2025-12-31",)], "s string")
    got = [r.t for r in df.select(parse_day_first_minute("s").alias("t")).collect()]
    assert got == [dt.datetime(2025, 12, 31, 14, 5), None, None]


@pytest.mark.parametrize(
    "start,end,minutes",
    [
        ("2026-01-01 10:00:59", "2026-01-01 10:01:00", 1),
        ("2026-01-01 10:01:00", "2026-01-01 10:00:59", -1),
        ("2026-01-01 10:00:00", "2026-01-01 10:00:59.999999", 0),
        ("2026-02-01 00:00:00", "2026-01-01 03:00:00", -44460),
        ("2026-03-29 00:30:00", "2026-03-29 03:30:00", 180),
    ],
)
def test_minutes_between_counts_boundaries(spark, start, end, minutes):
    df = spark.sql(f"select timestamp_ntz'{start}' a, timestamp_ntz'{end}' b")
    assert df.select(minutes_between("a", "b")).first()[0] == minutes


def test_waits_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        # 2026-03-29 01:00 is a wall-clock hour London skips; UTC values are unaffected.
        df = spark.sql("select timestamp_ntz'2026-03-29 00:30:00' a, timestamp_ntz'2026-03-29 01:30:00' b")
        assert df.select(minutes_between("a", "b")).first()[0] == 60
        assert df.select(seconds_between("a", "b")).first()[0] == 3600.0
        assert df.select(iso_text("b")).first()[0] == "2026-03-29T01:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hours_spanned_keeps_hours_the_session_zone_skips(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.sql("select timestamp_ntz'2026-03-29 00:30:00' a, timestamp_ntz'2026-03-29 03:10:00' b")
        hours = df.select(hours_spanned("a", "b")).first()[0]
        assert hours == [dt.datetime(2026, 3, 29, h) for h in range(4)]
        assert df.select(hours_spanned("b", "a")).first()[0] == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_surrogate_key_matches_known_hashes(spark):
    df = spark.sql(
        "select 'Test_Patient_ID_6' k, timestamp_ntz'2026-01-01 00:00:00' a, timestamp_ntz'2026-01-02 00:00:00' b,"
        " cast(null as string) n"
    )
    row = df.select(surrogate_key("k", "a"), surrogate_key("k", "b"), surrogate_key("n", "a")).first()
    assert row[0] == "ce9e53c008cb7a2bc693943af02db29e"
    assert row[1] == "83832d634bbbf10386504a3ad9fe45d9"
    assert row[2] != surrogate_key_of(spark, "", "2026-01-01 00:00:00")


def surrogate_key_of(spark, key, ts):
    return spark.sql(f"select '{key}' k, timestamp_ntz'{ts}' a").select(surrogate_key("k", "a")).first()[0]


def test_iso_text(spark):
    df = spark.sql(
        "select timestamp_ntz'2026-06-01 10:00:00' a, timestamp_ntz'2026-06-01 10:00:00.1' b,"
        " timestamp_ntz'2026-06-01 10:00:00.000001' c"
    )
    row = df.select(iso_text("a"), iso_text("b"), iso_text("c")).first()
    assert tuple(row) == ("2026-06-01T10:00:00", "2026-06-01T10:00:00.100000", "2026-06-01T10:00:00.000001")


def test_lowercase_is_full_unicode(spark):
    df = spark.createDataFrame([("ÇELIN  THALMIBEL",), ("DVOŘEN",)], "s string")
    assert [r[0] for r in df.select(F.lower("s")).collect()] == ["çelin  thalmibel", "dvořen"]
