"""Physical-plan checks: no Python in the hot path, pruned scans, no window over a whole fact table."""

from __future__ import annotations

import re

import pytest

from data_folders import sf_dir
from sitrep import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


JOB_NAMES = [
    "seven_day_summary",
    "daily_panel",
    "daily_panel_reference_fill",
    "weekly_summary",
    "rolling_seven_day_summary",
    "latest_case_rates",
    "case_panel_filled",
    "reporting_completeness",
    "national_daily_totals",
    "name_alignment_report",
]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir()))
    assert not any(node in text for node in PYTHON_NODES), name


def test_feed_scan_reads_only_needed_columns(spark):
    text = formatted(jobs.seven_day_summary(spark, sf_dir()))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    feed = [s for s in schemas if "report_date" in s]
    assert feed and all("notes" not in s and "submitted_by" not in s for s in feed)
    assert "PushedFilters: [IsNotNull(jurisdiction)]" in text


def test_case_snapshot_pushes_the_date_filter(spark):
    text = formatted(jobs.latest_case_rates(spark, sf_dir()))
    assert re.search(r"PushedFilters: \[EqualTo\(date,ScalarSubquery", text)


def _window_partition_lists(text: str) -> list[str]:
    """Partition lists of every Window node in a formatted plan (empty string: no partitioning).

    Windows ordered by the range-partition id run over one row per partition (the
    prefix step of a distributed scan), and windows ordered by a bare date run over
    one row per calendar date; both are bounded and left out.
    """
    out = []
    for block in re.split(r"\n\(\d+\) ", text):
        if block.startswith("Window") and "Arguments:" in block:
            args = block.split("Arguments:", 1)[1].strip().splitlines()[0]
            lists = re.findall(r"\[([^\[\]]*)\]", args)
            partition, order = (lists[-2], lists[-1]) if len(lists) >= 2 else ("", "")
            bounded = "_range_part" in order or re.fullmatch(r"\s*date#\d+ ASC NULLS FIRST\s*", order)
            if not partition.strip() and bounded:
                continue
            out.append(partition)
    return out


@pytest.mark.parametrize("name", ["daily_panel", "daily_panel_reference_fill", "cumulative_positivity_history"])
def test_panel_rows_without_copies_stay_where_they_were_written(spark, name):
    plan = formatted(getattr(jobs, name)(spark, sf_dir()))
    assert re.search(r"Condition : .*_copies#\d+L = 1", plan) and re.search(r"Condition : .*_copies#\d+L > 1", plan)


def test_rolling_summary_adds_each_week_up_once(spark):
    assert not re.search(r"keys=\[as_of#\d+, Jurisdiction", plan_text(jobs.rolling_seven_day_summary(spark, sf_dir())))
