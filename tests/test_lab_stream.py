"""Totals kept current from the lab feed: what a batch reads, moves and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitrep.sources import typed_tables
from sitrep.streaming import lab_stream

D = dt.date


def test_touched_dates_are_found_without_moving_the_stored_rows(spark, tmp_path):
    path = f"{tmp_path}/table"
    rows = [(1, D(2021, 1, 5)), (2, D(2021, 1, 6)), (3, D(2021, 2, 5)), (4, None)]
    typed_tables.write_typed(spark.createDataFrame(rows, "id long, report_day date"), path, "report_day")
    stored = typed_tables.read_typed(spark, path, with_period=True)
    dates = spark.createDataFrame([(D(2021, 1, 5),)], "report_day date")
    touched = lab_stream._touched(stored, dates, ["2021-01"])
    assert [r["id"] for r in touched.collect()] == [1]
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_totals_of_named_periods_are_merged_without_reading_others(spark, tmp_path, monkeypatch):
    path, schema = f"{tmp_path}/table", "day date, n long"
    first = [(D(2021, 1, 5), 1), (D(2021, 2, 5), 2), (D(2021, 2, 6), 3)]
    typed_tables.merge_into(spark, spark.createDataFrame(first, schema), path, ["day"], "day")
    read, inner = [], typed_tables._read_periods

    def noted(spark, path, version, periods):
        read.extend(periods)
        return inner(spark, path, version, periods)

    with monkeypatch.context() as m:
        m.setattr(typed_tables, "_read_periods", noted)
        delivery = spark.createDataFrame([(D(2021, 2, 5), 20), (D(2021, 3, 1), 4)], schema)
        typed_tables.merge_into(spark, delivery, path, ["day"], "day", within=["2021-02", "2021-03"])
    assert "2021-01" not in read
    table = sorted(map(tuple, typed_tables.read_typed(spark, path).select("day", "n").collect()))
    assert table == [first[0], (D(2021, 2, 5), 20), first[2], (D(2021, 3, 1), 4)]
    with pytest.raises(ValueError):
        typed_tables.merge_into(spark, delivery.withColumn("id", F.lit(1)), path, ["id"], "day", within=["2021-02"])
