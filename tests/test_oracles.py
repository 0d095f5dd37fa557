"""Every job with reference SQL beside it gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from data_folders import sf_dir
from oracle import assert_same_rows
from sitrep import jobs

ROOT = Path(jobs.__file__).resolve().parent
SQL = {p.stem: p for p in [*ROOT.glob("plans/*.sql"), *ROOT.glob("sources/*.sql")]}
JOBS = sorted(name for name in SQL if hasattr(jobs, name))


def test_every_sql_has_a_job():
    assert set(JOBS) == set(SQL)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    tables = sf_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, tables), SQL[name].read_text(), tables)
