"""Column readers on hand-written edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.functions.calendar import date_key, is_weekend
from carestar.functions.dates import lenient_date, lenient_timestamp, strict_date
from carestar.functions.ids import id_text, short_id
from carestar.functions.numbers import cents, decimal_numeral
from carestar.functions.text import is_blank, normalize_upper, strip_any_space, trim_spaces

D = dt.date


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05", D(2024, 3, 5)), (" 2024-3-5 ", D(2024, 3, 5)), ("2024-03", D(2024, 3, 1)),
    ("2024", D(2024, 1, 1)), ("2024-03-05 14:20:00", D(2024, 3, 5)), ("2024-03-05T23:30:00-05:00", D(2024, 3, 5)),
    ("2024/03/05", None), ("n/a", None), ("TBD", None), ("", None), (None, None),
    ("2024-02-30", None), ("2024-13-01", None), ("2009-12-31", D(2009, 12, 31)),
])
def test_lenient_date(spark, text, expected):
    assert one(spark, lenient_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1990-12-31", D(1990, 12, 31)), ("1990-2-3", None), ("1990-02-30", None), ("2/3/1990", None),
    ("", None), ("unknown", None), (None, None), (" 1990-12-31", None),
])
def test_strict_date(spark, text, expected):
    assert one(spark, strict_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05T23:30:00-05:00", dt.datetime(2024, 3, 6, 4, 30)),
    ("2024-03-05T23:30:00Z", dt.datetime(2024, 3, 5, 23, 30)),
    ("2024-03-05 23:30", dt.datetime(2024, 3, 5, 23, 30)),
    ("2024-03-05T23:30:00.123", dt.datetime(2024, 3, 5, 23, 30, 0, 123000)),
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    (" 2024-03-05T01:02:03 ", dt.datetime(2024, 3, 5, 1, 2, 3)),
    ("2024-03-05T24:00:00", None), ("2024-02-30T10:00:00", None), ("n/a", None), (None, None),
    ("2024-3-5T10:00:00", None),
])
def test_lenient_timestamp(spark, text, expected):
    assert one(spark, lenient_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1234.50", 1234.5), (" -5 ", -5.0), ("+.5", 0.5), ("1e3", 1000.0), ("12.", 12.0),
    ("1,234.50", None), ("$12.00", None), ("n/a", None), ("12d", None), ("NaN", None), (None, None),
])
def test_decimal_numeral(spark, text, expected):
    assert one(spark, decimal_numeral, text) == expected


def test_text_cleaning(spark):
    # Made-up names for the test, with a tab and a no-break space around them.
    assert one(spark, trim_spaces, "  Mira \t") == "Mira \t"
    assert one(spark, trim_spaces, " Zoë ") == "Zoë "
    assert one(spark, strip_any_space, "\t Zoë  ") == "Zoë"
    assert one(spark, normalize_upper, " i16.9 ") == "I16.9"
    assert one(spark, is_blank, " \t ") is True
    assert one(spark, is_blank, "") is True
    assert one(spark, is_blank, " x ") is False


def test_calendar_helpers(spark):
    assert one(spark, date_key, D(2010, 1, 1), "date") == 0
    assert one(spark, date_key, D(2024, 9, 24), "date") == 5380
    assert one(spark, date_key, D(2009, 12, 31), "date") is None
    assert one(spark, date_key, D(2036, 1, 1), "date") is None
    assert one(spark, is_weekend, D(2024, 9, 21), "date") is True
    assert one(spark, is_weekend, None, "date") is False
    assert str(one(spark, cents, 2.675, "double")) == "2.68"


def test_short_ids_keep_every_text_apart(spark):
    uuid = "1a6ce3da-005d-407f-a1da-f5f9acd2955e"
    texts = [uuid, uuid.upper(), uuid.replace("-", ""), uuid + "\n", "", "\0", "sixteen letters!", "Łucja 日本", " ", "0" * 36, None]
    df = spark.createDataFrame([(text,) for text in texts], "id string").withColumn("short", short_id(F.col("id")))
    rows = df.withColumn("back", id_text(F.col("short"))).collect()
    assert all(r.back == r.id for r in rows) and len({r.short and bytes(r.short) for r in rows}) == len(texts)
    assert {r.id: r.short and len(r.short) for r in rows}[uuid] == 16
