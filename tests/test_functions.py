"""Column functions: rounding, parsing, week labels and display formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitrep import functions as S


def one(spark, expr, schema="x double", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "x,digits,expected",
    [(22.5, 0, 22.0), (23.5, 0, 24.0), (-2.5, 0, -2.0), (150.5, 0, 150.0), (0.00125, 4, 0.0012), (17.1055, 3, 17.106)],
)
def test_round_half_even(spark, x, digits, expected):
    assert one(spark, S.round_half_even("x", digits), value=x) == pytest.approx(expected)


def test_safe_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (None, 2), (3, 4)], "a long, b long")
    assert [r[0] for r in df.select(S.safe_ratio("a", "b")).collect()] == [None, None, 0.75]


@pytest.mark.parametrize(
    "text,day,ts",
    [
        ("2021-03-01, 14:05:00", dt.date(2021, 3, 1), dt.datetime(2021, 3, 1, 14, 5)),
        # one space instead of ", " shifts the fixed time offset by one character
        ("2021-03-01 14:05:00", dt.date(2021, 3, 1), dt.datetime(2021, 3, 1, 4, 5)),
        ("2021-02-30, 10:00:00", None, None),
        ("N/A", None, None),
        (None, None, None),
        ("2021-03-01, 25:00:00", dt.date(2021, 3, 1), None),
    ],
)
def test_report_date_parsing(spark, text, day, ts):
    df = spark.createDataFrame([(text,)], "t string").withColumn("d", S.parse_date_prefix("t"))
    row = df.select("d", S.parse_report_timestamp("t", "d").alias("ts")).first()
    assert (row.d, row.ts) == (day, ts)


@pytest.mark.parametrize(
    "day,start,label,previous",
    [
        (dt.date(2021, 1, 31), dt.date(2021, 1, 31), "Jan 31-6", "Jan 24-30"),
        (dt.date(2021, 1, 23), dt.date(2021, 1, 17), "Jan 17-23", "Jan 10-16"),
        (dt.date(2020, 12, 31), dt.date(2020, 12, 27), "Dec 27-2", "Dec 20-26"),
    ],
)
def test_weeks_start_on_sunday(spark, day, start, label, previous):
    df = spark.createDataFrame([(day,)], "d date").withColumn("s", S.week_start("d"))
    row = df.select("s", S.week_label("s").alias("l"), S.week_label("s", -1).alias("p")).first()
    assert (row.s, row.l, row.p) == (start, label, previous)


def test_date_styles(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 1),)], "d date")
    row = df.select(*[S.format_date("d", s).alias(s) for s in ("long", "axis", "stamp")]).first()
    assert (row.long, row.axis, row.stamp) == ("March 01, 2021", "Mar-01", "01MAR2021")


def test_as_date_accepts_text_dates_and_columns(spark):
    assert one(spark, S.as_date("2021-03-01"), value=1.0) == dt.date(2021, 3, 1)
    assert one(spark, S.as_date(F.lit(dt.date(2020, 1, 1))), value=1.0) == dt.date(2020, 1, 1)
