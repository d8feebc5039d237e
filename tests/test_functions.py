"""Scalar expressions: rounding, names, hashes, ages, bands, time text, contact details."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from somnus.functions import contact
from somnus.functions.clinical import severity_category
from somnus.functions.dates import age_in_years, date_lit, iso_wallclock_ok, parse_iso_wallclock
from somnus.functions.keys import hash_phone
from somnus.functions.rates import half_up_ratio


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_half_up_ratio(spark):
    got = one(spark, half_up_ratio("n", "d"), "n long, d long",
              [(57, 800), (1, 32), (0, 0), (1, 8), (2, 3), (5, None)])
    assert got == [0.0713, 0.0313, None, 0.125, 0.6667, None]


def test_full_name_null_when_a_part_is_null(spark):
    got = one(spark, F.concat(F.col("a"), F.lit(" "), F.col("b")), "a string, b string",
              [("Ann", None), ("Ann", "Lee")])
    assert got == [None, "Ann Lee"]


def test_phone_hash_uses_digits_only(spark):
    got = one(spark, hash_phone("p"), "p string",
              [("(555) 010-0000",), ("555.010.0000",), ("+1 555 010 0000",),
               ("555-010-0000 x12",), ("n/a",), (None,)])
    assert got[0] == got[1]
    assert got[2] != got[0] and got[3] != got[0]
    assert got[4] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[5] is None


def test_age_ignores_birthday(spark):
    got = one(spark, age_in_years("dob", date_lit("2024-01-01")), "dob date",
              [(dt.date(2000, 12, 31),), (None,)])
    assert got == [24, None]


def test_severity_bands(spark):
    rows = [(v,) for v in (4.9, 5.0, 14.9, 15.0, 29.9, 30.0, None, float("nan"))]
    got = one(spark, severity_category("x"), "x double", rows)
    assert got == ["normal", "mild", "mild", "moderate", "moderate", "severe", "unknown", "unknown"]


@pytest.mark.parametrize("text,expected,ok", [
    ("2024-01-01T10:00:00+05:00", dt.datetime(2024, 1, 1, 10), True),
    ("2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 10), True),
    ("2024-01-01T10:00:00Z", dt.datetime(2024, 1, 1, 10), True),
    ("2024-05-27T09:36:00.000Z", dt.datetime(2024, 5, 27, 9, 36), True),
    ("2024-05-27T09:36:00.123456-04:00", dt.datetime(2024, 5, 27, 9, 36, 0, 123456), True),
    ("2023-12-22", dt.datetime(2023, 12, 22), True),
    ("2024-02-30T10:00:00", None, False),
    ("yesterday", None, False),
    ("2024-01-01T10:00", None, False),
    (None, None, True),
])
def test_parse_iso_wallclock(spark, text, expected, ok):
    df = spark.createDataFrame([(text,)], "t string")
    parsed = parse_iso_wallclock("t")
    row = df.select(parsed.alias("ts"), iso_wallclock_ok("t", parsed).alias("ok")).first()
    assert row["ts"] == expected and row["ok"] == ok


def test_parse_iso_wallclock_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10T02:30:00-05:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(parse_iso_wallclock("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


# Contact details below are made up for the test.
def test_contact_detection(spark):
    rows = [("call (200) 100-0064 today",), ("reach +1 200 100 0064 x12",),
            ("mail ann.lee@example.org now",), ("id 12345 only",), ("a@b",),
            ("digits 200100006412",), ("seen 2023-01-02 13:08",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    got = df.select(contact.has_email("c"), contact.has_phone("c")).collect()
    assert [tuple(r) for r in got] == [
        (False, True), (False, True), (True, False), (False, False), (False, False),
        (False, False), (False, True), (None, None)]


def test_redaction(spark):
    rows = [("Call (200) 100-0064 or mail ann.lee@example.org.\nThanks",),
            ("+1 200-100-0064 and x@y.z",), ("nothing here",), (None,)]
    df = spark.createDataFrame(rows, "c string")
    text, count = contact.redact("c")
    got = [tuple(r) for r in df.select(text, count).collect()]
    assert got == [("Call [REDACTED] or mail [REDACTED]\nThanks", 2),
                   ("[REDACTED] and [REDACTED]", 2), ("nothing here", 0), (None, 0)]
