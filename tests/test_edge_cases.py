"""Edge cases of the reporting rules, on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import fixtures as fx
from sitrep.plans import cases as cases_plan
from sitrep.sources.tables import CASE_SCHEMA

D = dt.date


def test_trend_series_keeps_negative_revisions(spark):
    rows = [
        (1, "Canada", D(2021, 3, d), None, 100 + d, 0, 1, -5 if d == 2 else 3, 0, 50) for d in range(1, 4)
    ]
    cases = spark.createDataFrame(rows, CASE_SCHEMA)
    values = {r.date: r.value for r in cases_plan.trend_series(cases).where("measure = 'numtoday'").collect()}
    assert values[D(2021, 3, 2)] == -5
    assert len(values) == 3
