"""Strict parsing of exported text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchyard.functions import calendar_columns
from switchyard.functions.parsing import (
    first_digit_run_int,
    strict_date,
    strict_int,
    strict_timestamp_ntz,
    trimmed_or_null,
)


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_agent_id_styles_give_one_number(spark):
    assert _one(spark, first_digit_run_int, ["A1042", "1042", "AGT-1042", "A001042"]) == [1042] * 4


def test_agent_id_takes_first_digit_run(spark):
    values = ["X12-34", "-7", "abc", "", None, "A99999999999", "AGT-", " a1000021 ", "000000000000001"]
    assert _one(spark, first_digit_run_int, values) == [12, 7, None, None, None, None, None, 1000021, 1]


def test_agent_id_edge_of_int_range(spark):
    assert _one(spark, first_digit_run_int, ["A2147483647", "A2147483648"]) == [2147483647, None]


def test_integer_text(spark):
    values = [" 312 ", "+312", "312.0", "\t12\t", "n/a", "", None, "-5", "99999999999", "1_000", "312\n", "1 2"]
    assert _one(spark, strict_int, values) == [312, 312, None, 12, None, None, None, -5, None, None, None, None]


def test_flags_are_integers_not_words(spark):
    flags = _one(spark, lambda c: strict_int(c) != 0, ["0", "2", "-1", "True", "1"])
    assert flags == [False, True, True, None, True]


def test_dates_must_be_exact_and_real(spark):
    values = ["2026-05-18", "5/18/2026", "11/09/2026", "2026-02-30", "2026-1-05", " 2026-05-18", None]
    assert _one(spark, strict_date, values) == [dt.date(2026, 5, 18), None, None, None, None, None, None]


def test_timestamps_must_be_exact_and_valid(spark):
    values = [
        "2026-05-18 22:14:07",
        "2026-05-18 7:00:00",
        "2026-05-18 24:00:00",
        "2026-02-29 07:00:00",
        "2026-05-18 07:00:60",
        "2026-05-18T07:00:00",
        None,
    ]
    assert _one(spark, strict_timestamp_ntz, values) == [dt.datetime(2026, 5, 18, 22, 14, 7)] + [None] * 6


def test_reason_trim_and_blank(spark):
    values = ["", "   ", "\tx\t", "\tPayment issue  ", "payment issue", None, "Ré-activation"]
    assert _one(spark, trimmed_or_null, values) == [None, None, "x", "Payment issue", "payment issue", None, "Ré-activation"]


@pytest.mark.parametrize(
    "day,expected",
    [
        (dt.date(2027, 1, 1), (5, "Friday", True, 53, 1, "January", 2027, "2027-01")),
        (dt.date(2026, 11, 29), (7, "Sunday", False, 48, 11, "November", 2026, "2026-11")),
        (dt.date(2026, 11, 2), (1, "Monday", True, 45, 11, "November", 2026, "2026-11")),
    ],
)
def test_calendar_attributes(spark, day, expected):
    df = spark.createDataFrame([(day,)], "d date")
    assert tuple(df.select(*calendar_columns("d")).first()) == expected
