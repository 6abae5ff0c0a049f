"""Parsers of feed text, including malformed and edge values."""

import datetime as dt
from decimal import Decimal

import pytest

from ridelake.functions.casts import limit_text, parse_date, parse_decimal, parse_time
from ridelake.functions.text import flag_set, missing_to_null


def run(spark, values, parser):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    p = parser("v")
    return [(r["value"], r["failed"]) for r in df.select(p.value.alias("value"), p.failed.alias("failed")).collect()]


def test_dates(spark):
    got = run(spark, ["2026-3-5", "2026-03-05", "2026-02-30", "01/03/2026", "", None, " 2026-03-05", "2026-13-01"],
              parse_date)
    assert got == [(dt.date(2026, 3, 5), False), (dt.date(2026, 3, 5), False), (None, True), (None, True),
                   (None, False), (None, False), (None, True), (None, True)]


def test_times(spark):
    got = run(spark, ["9:05:07", "24:00:00", "23:59:59", "12:60:00", "", None, "1:2", "7:8:9"], parse_time)
    assert got == [("09:05:07", False), (None, True), ("23:59:59", False), (None, True), (None, False),
                   (None, False), (None, True), ("07:08:09", False)]


def test_numbers(spark):
    got = run(spark, ["", " 4.50 ", "1e-05", "0.1234565", " ", "NaN", "1234567890123", "-2.5", "+.5", "null", None],
              parse_decimal)
    assert got == [(None, False), (Decimal("4.5"), False), (Decimal("0.00001"), False), (Decimal("0.123457"), False),
                   (None, True), (None, True), (None, True), (Decimal("-2.5"), False), (Decimal("0.5"), False),
                   (None, True), (None, False)]


def test_length_limit(spark):
    df = spark.createDataFrame([(v,) for v in ["abc", "abc  ", "abcde", " abcd", None]], "v string")
    p = limit_text("v", 4)
    rows = [(r[0], r[1]) for r in df.select(p.value, p.failed).collect()]
    assert rows == [("abc", False), ("abc ", False), ("abcd", True), (" abc", True), (None, False)]


@pytest.mark.parametrize("token", ["", "#N/A", "NA", "null", "NaN", "None", "n/a", "<NA>", "-nan"])
def test_missing_tokens_become_null(spark, token):
    df = spark.createDataFrame([(token,)], "v string")
    assert df.select(missing_to_null("v")).first()[0] is None


@pytest.mark.parametrize("text", [" ", "Null ", " NA", "4.50", "nULL"])
def test_other_text_is_kept(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(missing_to_null("v")).first()[0] == text


def test_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["1.0", "1", " 1 ", "0", None, "NaN"]], "v string")
    assert [r[0] for r in df.select(flag_set("v")).collect()] == [True, True, True, False, False, False]


def test_text_with_a_final_line_break_fails(spark):
    row = [("2026-03-05\n", "08:00:00\n", "4.5\n")]
    df = spark.createDataFrame(row, "d string, t string, n string")
    parsed = (parse_date("d"), parse_time("t"), parse_decimal("n"))
    assert df.select(*(p.failed for p in parsed)).first() == (True, True, True)
