"""Small made-up inputs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sitrep.plans import brief, cases, lab_products
from sitrep.sources.lab_feed import LAB_SCHEMA, usable_rows
from sitrep.sources.tables import CASE_COLUMNS, CASE_SCHEMA, REGISTRY_SCHEMA

D = dt.date


def feed(spark, *rows):
    """Submissions from (id, day, jurisdiction, tests, positives)."""
    made = [(i, f"{day}, 10:00:00", name, "Lab", tests, pos, None, f"{day}, 11:00:00", None) for i, day, name, tests, pos in rows]
    return usable_rows(spark.createDataFrame(made, LAB_SCHEMA))


def sheet(spark, *rows):
    """Case rows from dictionaries; other columns are NULL."""
    return spark.createDataFrame([[r.get(c) for c in CASE_COLUMNS] for r in rows], CASE_SCHEMA)


def test_growth_that_doubles_daily(spark):
    rows = [{"prname": "A", "date": D(2021, 3, d), "numtoday": n} for d, n in ((1, 0), (2, 1), (3, 3), (4, -5), (5, 15))]
    rows += [{"prname": "B", "date": D(2021, 3, d), "numtoday": 4} for d in (1, 2)]
    fit = {r.prname: r for r in cases.case_growth_fit(sheet(spark, *rows, rows[0])).collect()}
    assert fit["A"].points == 4 and fit["A"].growth_rate == pytest.approx(math.log(2))
    assert fit["A"].intercept == pytest.approx(0, abs=1e-12) and fit["A"].doubling_days == pytest.approx(1)
    assert (fit["B"].points, fit["B"].growth_rate, fit["B"].doubling_days) == (2, None, None)


def test_missing_case_days_are_filled(spark):
    rows = sheet(
        spark,
        {"pruid": 1, "prname": "A", "date": D(2021, 3, 1), "numtotal": 10, "numtoday": 4, "numdeathstoday": 1},
        {"pruid": 1, "prname": "A", "date": D(2021, 3, 3), "numtotal": 12, "numtoday": 2, "numdeathstoday": 0},
        {"pruid": 2, "prname": "B", "date": D(2021, 3, 2), "numtotal": 5, "numtoday": 5, "numdeathstoday": 0},
    )
    got = {(r.prname, r.date.day): (r.numtotal, r.numtoday, r.numdeathstoday) for r in cases.case_panel_filled(rows).collect()}
    assert got == {("A", 1): (10, 4, 1), ("A", 2): (10, 0, 0), ("A", 3): (12, 2, 0), ("B", 2): (5, 5, 0), ("B", 3): (5, 0, 0)}


def test_completeness_counts_feed_dates(spark):
    rows = feed(
        spark, (1, "2021-03-01", "A", 5, 1), (2, "2021-03-01", "A", None, 1), (3, "2021-03-04", "A", None, None),
        (4, "2021-03-02", "B", 5, 1), (5, "2021-03-09", "B", 5, 1),
    )
    got = {r.jurisdiction: tuple(r)[1:] for r in lab_products.reporting_completeness(rows).collect()}
    assert got == {"A": (D(2021, 3, 1), D(2021, 3, 4), 3, 2, 1, 1, 1), "B": (D(2021, 3, 2), D(2021, 3, 9), 2, 2, 1, 0, 0)}


def test_brief_counts_only_filled_cells(spark, tmp_path):
    days = [("A", 1), ("A", 2), ("B", 2), ("B", 3), ("B", 3)]
    rows = sheet(spark, *[{"prname": n, "date": D(2021, 3, d), "numtotal": d, "numtoday": 1} for n, d in days])
    registry = spark.createDataFrame([], REGISTRY_SCHEMA)
    published = str(tmp_path / "wide")
    cases.recent_cases_wide(cases.recent_cases_cells(rows, registry)).write.parquet(published)
    assert brief._row_count(spark, "recent_cases_wide", published, "parquet") == 8
