"""Properties checked against brute force over small generated inputs with odd rows.

Generated rows are invented for the tests: a few jurisdictions, a few days, counts
that may be missing, zero or negative, and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import fixtures as fx
from sitrep.operators.windows import carry_across_keys, fill_forward, number_rows
from sitrep.plans import cases as cases_plan
from sitrep.sources.tables import CASE_SCHEMA

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

count = st.one_of(st.none(), st.integers(-20, 500))
lab_row = st.tuples(
    st.sampled_from(["Alberta", "Yukon", "Nunavut ", "Île Verte"]),
    st.sampled_from(["2021-03-01", "2021-03-02", "2021-03-04", "2021-03-07"]),
    count,
    count,
    st.one_of(st.none(), st.floats(0, 100, allow_nan=False).map(lambda x: round(x, 1))),
)


def rowset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_carry_across_keys_matches_a_scan(spark, rows):
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.v_carried for r in carry_across_keys(df, ["k"], ["v"]).collect()}
    last, expected = None, {}
    for k, v in sorted(rows):
        expected[k] = last
        if v is not None:
            last = v
    assert got == expected


@SLOW
@given(st.lists(st.text(alphabet="abcÉé ", min_size=0, max_size=4), min_size=1, max_size=40, unique=True))
def test_number_rows_is_a_dense_total_order(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.no for r in number_rows(df, ["name"], "no").collect()}
    ordered = sorted(names, key=lambda s: s.encode("utf-8"))
    assert got == {n: i + 1 for i, n in enumerate(ordered)}


def test_to_long_inverts_by_pivot(spark):
    rnd = random.Random(7)
    rows = []
    for name in ["Alberta", "Yukon", "Canada"]:
        for day in range(1, 6):
            vals = [rnd.choice([None, rnd.randint(-3, 900)]) for _ in range(6)]
            rows.append((1, name, dt.date(2021, 3, day), None, *vals))
    rows.append(rows[0])
    cases = spark.createDataFrame(rows, CASE_SCHEMA)
    long = cases_plan.cases_long(cases)
    wide = long.groupBy("prname", "date").pivot("measure", cases_plan.CASE_MEASURES).agg(F.first("value"))
    original = cases.select("prname", "date", *cases_plan.CASE_MEASURES).distinct()
    assert rowset(wide.select(*original.columns)) == rowset(original)
    assert long.count() == 6 * original.count()


@SLOW
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(1, 6), st.one_of(st.none(), st.integers(0, 9))),
        min_size=1,
        max_size=30,
        unique_by=lambda t: (t[0], t[1]),
    ),
    st.booleans(),
)
def test_fill_forward_matches_a_scan(spark, rows, across):
    df = spark.createDataFrame(rows, "k string, d int, v int")
    got = {(r.k, r.d): r.v for r in fill_forward(df, ["k"], ["d"], ["v"], across_keys=across).collect()}
    expected, carried = {}, None
    for k in sorted({r[0] for r in rows}):
        last = carried if across else None
        for _, d, v in sorted(r for r in rows if r[0] == k):
            last = v if v is not None else last
            expected[(k, d)] = last
        carried = last if last is not None else carried
    assert got == expected
