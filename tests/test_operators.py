"""Operators on small made-up tables: strict sums, total rows, grids, joins and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitrep.operators.aggregates import column_max, grand_total, strict_sum, summarise_totals
from sitrep.operators.cleaning import as_of_window, complete_weeks, latest_snapshot, recode, trailing_days
from sitrep.operators.joins import enrich, expand_grid, lookup_scalar
from sitrep.operators.windows import label_latest, last_n_per_group, period_change, running_total

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_strict_sums_and_totals(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", None, 5), ("b", 2, 1)], "k string, x long, y long")
    assert rows(summarise_totals(df, ["k"], ["x", "y"])) == [("a", 2, None, 10), ("b", 1, 2, 1)]
    assert rows(grand_total(df, ["x", "y"], "k", "All")) == [("All", None, 11)]
    empty = df.where("k = 'none'")
    assert rows(grand_total(empty, ["x", "y"], "k", "All")) == [("All", 0, 0)]
    assert df.agg(strict_sum("y", zero_when_empty=True)).first()[0] == 11


def test_date_filters(spark):
    df = spark.createDataFrame([(D(2021, 1, d),) for d in range(1, 32)], "d date")
    assert df.transform(lambda t: trailing_days(t, "d", 30)).count() == 31
    assert df.transform(lambda t: trailing_days(t, "d", 6)).count() == 7
    assert [r.d for r in latest_snapshot(df, "d", 1).collect()] == [D(2021, 1, 30)]
    window = as_of_window(df, "d", "2021-01-20")
    assert sorted(r.d for r in window.collect()) == [D(2021, 1, d) for d in range(12, 19)]
    weeks = complete_weeks(df, "d", "2021-01-09")
    assert min(r.d for r in weeks.collect()) == D(2021, 1, 9) and max(r.d for r in weeks.collect()) == D(2021, 1, 30)
    assert df.select(column_max(df, "d").alias("m")).first().m == D(2021, 1, 31)


def test_grid_and_joins(spark):
    seen = spark.createDataFrame([("a", D(2021, 1, 1)), ("b", D(2021, 1, 3)), (None, D(2021, 1, 2))], "k string, d date")
    assert rows(expand_grid(seen, "k", seen, "d")) == sorted(
        [(k, D(2021, 1, d)) for k in "ab" for d in (1, 2, 3)], key=repr
    )
    dim = spark.createDataFrame([("a", 10)], "key string, pop long")
    assert rows(enrich(seen.where("k is not null"), dim, "k", "key", ["pop"])) == [
        ("a", D(2021, 1, 1), 10),
        ("b", D(2021, 1, 3), None),
    ]
    assert seen.select(lookup_scalar(dim, F.col("key") == "a", "pop").alias("p")).first().p == 10
    assert rows(recode(dim, "key", {"a": "A"})) == [("A", 10)]


def test_windows(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("a", 3, 10), ("b", 1, 0), ("b", 2, 4)], "k string, n int, v long")
    assert rows(running_total(df, ["k"], ["n"], {"cum": "v"}).select("k", "n", "cum")) == [
        ("a", 1, 5), ("a", 2, 5), ("a", 3, 15), ("b", 1, 0), ("b", 2, 4)
    ]
    assert rows(last_n_per_group(df, ["k"], ["n"], 1)) == [("a", 3, 10), ("b", 2, 4)]
    labelled = df.select("k", "n", label_latest(df, ["k"], "n").alias("w"))
    assert {(r.k, r.n): r.w for r in labelled.collect()}[("a", 3)] == "thisweek"
    change = {(r.k, r.n): r.c for r in period_change(df, ["k"], ["n"], {"c": "v"}).collect()}
    assert change[("a", 1)] is None and change[("a", 3)] is None and change[("b", 2)] is None
