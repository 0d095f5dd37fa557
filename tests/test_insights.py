"""Name matching, positivity products and reproduction numbers against brute force. Inputs are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import fixtures as fx
import numpy as np
import pytest
from data_folders import sf_dir

from sitrep import jobs
from sitrep.functions.gamma import gamma_points
from sitrep.operators.aggregates import period_labels
from sitrep.plans.name_matching import match_names
from sitrep.plans.outlook import reproduction_number
from sitrep.sources.tables import CASE_COLUMNS, CASE_SCHEMA


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_names_match_as_by_comparing_all(spark):
    rng = random.Random(5)
    names = ["", "a", "Île", "ILE", "île ", *("".join(rng.choices("abÉ ", k=rng.randint(1, 7))) for _ in range(60))]
    names = sorted(set(names))
    spellings = [*names[::3], *("".join(rng.choices("abÉ ", k=rng.randint(0, 8))) for _ in range(150)), "far from all", None, "a"]
    got = match_names(
        spark.createDataFrame([(s,) for s in spellings], "spelling string"), spark.createDataFrame([(n,) for n in [*names, None]], "jurisdiction string")
    ).collect()
    form = lambda text: " ".join(text.split()).upper()
    expected = {}
    for s in {s for s in spellings if s is not None}:
        near = sorted((edits(form(s), form(n)), n) for n in names)
        near = [(d, n) for d, n in near if d == near[0][0] and d <= 2]
        match = s if s in names else near[0][1] if len(near) == 1 else None
        expected[s] = (match, near[0][0] if near else None)
    assert len(got) == len(expected)
    assert {r.spelling: (r.match, r.distance) for r in got} == expected


def test_shortened_names_are_not_broadcast(spark):
    names = spark.range(20).selectExpr("concat('place ', id * 1000) AS jurisdiction")
    found = match_names(names.selectExpr("jurisdiction AS spelling"), names)
    assert all(r.match == r.spelling for r in found.collect())
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin [_key" in plan and "BroadcastHashJoin [_key" not in plan


def test_gamma_points_hold_their_probability():
    for shape in (1, 2, 7, 300, 1999, 2000, 50_000):
        for p in (0.025, 0.975):
            x = gamma_points(np.array([shape]), p)[0]
            grid = np.linspace(max(0.0, shape - 12 * math.sqrt(shape) - 5), x, 400_001)
            density = np.exp((shape - 1) * np.log(np.maximum(grid, 1e-300)) - grid - math.lgamma(shape))
            assert np.trapezoid(density, grid) == pytest.approx(p, abs=1e-6)


def test_reproduction_number_by_hand(spark):
    rng = random.Random(2)
    start = dt.date(2021, 3, 1)
    counts = [rng.randint(-3, 40) for _ in range(30)]
    made = [(start + dt.timedelta(days=i), n) for i, n in enumerate(counts) if i != 12]
    rows = [[{"prname": "Ashby", "date": d, "numtoday": n, "numdeathstoday": 0}.get(c) for c in CASE_COLUMNS] for d, n in made]
    later = [{"prname": "Brill", "date": start + dt.timedelta(days=33), "numtoday": 9}.get(c) for c in CASE_COLUMNS]
    got = {r.date: r for r in reproduction_number(spark.createDataFrame([*rows, *rows[:3], later], CASE_SCHEMA)).collect()}
    new = [0 if i == 12 else max(n, 0) for i, n in enumerate(counts)] + [0] * 4
    weights = [s * math.exp(-s / 2) for s in range(1, 15)]
    assert sorted(got) == [start + dt.timedelta(days=i) for i in range(20, 34)]
    for i in range(20, 34):
        pressure = sum(w / sum(weights) * new[t - s] for t in range(i - 6, i + 1) for s, w in enumerate(weights, 1))
        row = got[start + dt.timedelta(days=i)]
        assert row.new_cases == sum(new[i - 6 : i + 1]) and row.pressure == pytest.approx(pressure)
        assert row.reproduction == pytest.approx((row.new_cases + 1) / (pressure + 0.2))
        assert row.lower < row.reproduction < row.upper


def test_outages_add_up_to_the_completeness_report(spark):
    missing: dict[str, int] = {}
    for r in jobs.reporting_outages(spark, sf_dir()).collect():
        missing[r.jurisdiction] = missing.get(r.jurisdiction, 0) + r.missing_days
    report = {r.jurisdiction: r.missing_days + r.trailing_gap for r in jobs.reporting_completeness(spark, sf_dir()).collect()}
    assert missing == {j: n for j, n in report.items() if n}


def test_change_drivers_add_up_to_the_national_change(spark):
    sums: dict[dt.date, list[float]] = {}
    for r in jobs.positivity_change_drivers(spark, sf_dir()).collect():
        total = sums.setdefault(r.week_start, [0.0, r.national_change])
        total[0] += r.own_effect + r.mix_effect
    assert len(sums) > 100 and all(abs(a - b) < 1e-12 for a, b in sums.values())


def test_period_labels_name_the_latest_and_the_previous_period(spark):
    weeks = [("A", 1, 10, "w10"), ("A", 2, 11, "w11"), ("A", 3, 12, "w12"), ("B", 1, 11, "w11"), ("B", 2, 12, "w12"), ("C", 1, 13, "w13")]
    df = spark.createDataFrame(weeks, "k string, n int, start int, label string")
    assert tuple(period_labels(df, "n", "label", "start", (0, 1, 5)).first()) == ("w12", "w11", None)
    assert tuple(period_labels(df.limit(0), "n", "label", "start").first()) == (None, None)


def test_week_headers_name_both_weeks(spark):
    columns = jobs.week_over_week_formatted(spark, sf_dir()).columns
    assert columns[1:3] == ["Tests per report (Dec 11-17)", "Tests per report (Dec 18-24)"]
