"""Approximate quantiles checked against exact ranks computed by brute force."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from data_folders import sf_dir
from sitrep import jobs


def within_rank_error(values: list[int], answer: int, q: float, eps: float = 0.01) -> bool:
    n = len(values)
    at_or_below = bisect_right(values, answer)
    below = bisect_left(values, answer)
    return answer in values and at_or_below >= math.floor(q * n - eps * n) and below <= math.ceil(q * n + eps * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_test_quantiles(spark, scale):
    tables = sf_dir(scale)
    typed = jobs.ingest_lab_submissions(spark, tables)
    values = defaultdict(list)
    for r in typed.where("tests_performed IS NOT NULL").select("jurisdiction", "tests_performed").collect():
        values[r[0]].append(r[1])
    out = jobs.approx_daily_test_quantiles(spark, tables).collect()
    assert {r.jurisdiction for r in out} == set(values)
    for r in out:
        v = sorted(values[r.jurisdiction])
        assert (r.n, r.max_tests) == (len(v), v[-1])
        for q, a in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank_error(v, a, q), (r.jurisdiction, q, a)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_update_delay_quantiles(spark, scale):
    tables = sf_dir(scale)
    typed = jobs.ingest_lab_submissions(spark, tables)
    values = defaultdict(list)
    for r in typed.where("update_day IS NOT NULL").select("jurisdiction", "report_day", "update_day").collect():
        values[r[0]].append((r[2] - r[1]).days)
    out = jobs.approx_update_delay_quantiles(spark, tables).collect()
    assert {r.jurisdiction for r in out} == set(values)
    for r in out:
        v = sorted(values[r.jurisdiction])
        assert (r.n, r.max_delay, r.late_rows) == (len(v), v[-1], sum(d > 3 for d in v))
        for q, a in ((0.5, r.p50), (0.95, r.p95)):
            assert within_rank_error(v, a, q), (r.jurisdiction, q, a)
