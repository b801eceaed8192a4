"""Column parsers and normalisers on hand-picked values, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions import (
    coerce_int,
    default_quantity,
    normalize_email,
    normalize_phone_digits,
    normalize_phone_e164,
    parse_timestamp,
    round_money,
    strip_text,
    title_case,
)


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_email(spark):
    got = apply(spark, normalize_email, [" Ann .Lee@Example.COM ", "", "   ", "NA", None, "a\tb@x.org\n"])
    assert got == ["ann.lee@example.com", None, "", "na", None, "ab@x.org"]


def test_phone_digits(spark):
    got = apply(spark, normalize_phone_digits, ["+91 98765-43210", "12345678", "1234567", "9.12345E+11", "9.1234E+11"])
    assert got == ["919876543210", "12345678", None, "91234511", None]


def test_phone_e164(spark):
    got = apply(
        spark,
        normalize_phone_e164,
        ["+91 98765-43210", "098765 43210", "9876543210", "9123456789", "12345678", "", "(103) 582.3758", None],
    )
    assert got == [
        "+919876543210", "+919876543210", "+919876543210", "+919123456789", "12345678", None, "1035823758", None,
    ]


def test_parse_timestamp(spark):
    got = apply(
        spark,
        parse_timestamp,
        ["03-04-2024", "23-04-2024", "2024-03-01T01:00:00+05:30", "31-02-2024", "junk", "", "2025-01-17T08:07:47Z",
         "2025-01-08 21:02:17", "2025-13-45T10:00:00Z", " 2024-05-06 ", None],
    )
    assert got == [
        dt.datetime(2024, 3, 4), dt.datetime(2024, 4, 23), dt.datetime(2024, 2, 29, 19, 30), None, None, None,
        dt.datetime(2025, 1, 17, 8, 7, 47), dt.datetime(2025, 1, 8, 21, 2, 17), None, dt.datetime(2024, 5, 6), None,
    ]


def test_parse_timestamp_of_common_exporters(spark):
    texts = ["2024-04-03T10:00:00.123456789Z", "2024-04-03T15:30:00+0530", "2024-04-03 15:30:00.5+05:30", "2024-04-03"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    assert [r[0] for r in df.orderBy("i").select(parse_timestamp("v")).collect()] == [
        dt.datetime(2024, 4, 3, 10, 0, 0, 123456),
        dt.datetime(2024, 4, 3, 10, 0),
        dt.datetime(2024, 4, 3, 10, 0, 0, 500000),
        dt.datetime(2024, 4, 3),
    ]


def test_parse_timestamp_day_first(spark):
    df = spark.createDataFrame([("03-04-2024",)], "v string")
    assert df.select(parse_timestamp("v", day_first=True)).first()[0] == dt.datetime(2024, 4, 3)


def test_round_money(spark):
    got = apply(spark, round_money, ["2.675", "-1.005", "12", "1e2", "inf", "1,200.50", "", "N/A", "12.675", None])
    assert got == [Decimal("2.68"), Decimal("-1.01"), Decimal("12.00"), Decimal("100.00"), None, None, None, None,
                   Decimal("12.68"), None]


def test_coerce_int(spark):
    got = apply(spark, coerce_int, ["7", "3.0", "1e2", "2.7", "x", "", " 123 ", "C123", None])
    assert got == [7, 3, 100, None, None, None, 123, None, None]


def test_default_quantity(spark):
    got = apply(spark, default_quantity, ["2.7", "-2.7", "0", "x", "", "1 pc", "two", "-1", None])
    assert got == [2, -2, 0, 1, 1, 1, 1, -1, 1]


def test_strip_text(spark):
    got = apply(spark, strip_text, ["\t  a \n", " b　", "", "  "])
    assert got == ["a", "b", "", ""]


def test_title_case(spark):
    got = apply(spark, title_case, ["o'neil", "a&b", "north-east", "COD", "3m", " new town ", None, "", "ÓSPET"])
    assert got == ["O'Neil", "A&B", "North-East", "Cod", "3M", " New Town ", None, "", "Óspet"]


@pytest.mark.parametrize("text", ["hello world", "HELLO-world", "it's a test", "x1y2", "ABC def GHI"])
def test_title_case_matches_python_on_ascii(spark, text):
    assert apply(spark, title_case, [text]) == [text.title()]
