"""The command line runs a job over a folder of tables and writes its result."""

from __future__ import annotations

from data_folders import sf_dir
from sitrep.__main__ import job_names, main
from sitrep.sources.sinks import read_report


def test_job_names_are_the_table_jobs():
    names = job_names()
    assert "seven_day_summary" in names and "daily_brief_run" in names and "output_dir" not in names


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "summary")
    main(["seven_day_summary", sf_dir(), "--as-of", "2022-06-15", "--out", out])
    written = read_report(spark, out)
    assert "Canada" in {r.Jurisdiction for r in written.collect()}
    assert written.columns[:2] == ["Jurisdiction", "Population"]
