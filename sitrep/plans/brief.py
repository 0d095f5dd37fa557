"""The daily brief: every report product for one run date, published once each.

Each product has its own folder under the run's folder, where ``sources.sinks.published``
finds its table. A rerun skips finished products: a stopped run resumes at its first
unfinished product, and no product is ever published twice.

Products that build on others read them as published, so each is computed once per run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitrep.functions import as_date
from sitrep.plans import cases as cases_plan
from sitrep.plans import daily_panel as panel_plan
from sitrep.plans import report_tables, seven_day, weekly
from sitrep.session import cut_lineage
from sitrep.sources.sinks import publish_once, published, read_report

#: Products in publication order, with the format each is published in.
PRODUCTS: list[tuple[str, str]] = [
    ("daily_incremental_export", "csv"),
    ("daily_cumulative_export", "csv"),
    ("seven_day_summary", "parquet"),
    ("seven_day_formatted", "parquet"),
    ("weekly_summary", "parquet"),
    ("week_over_week", "parquet"),
    ("latest_week_positivity", "parquet"),
    ("latest_case_rates", "parquet"),
    ("situation_table", "parquet"),
    ("recent_cases_wide", "parquet"),
    ("deaths_table", "parquet"),
    ("trend_series", "parquet"),
]

RUN_SCHEMA = T.StructType([T.StructField("product", T.StringType()), T.StructField("row_count", T.LongType())])


@dataclass(frozen=True)
class BriefInputs:
    usable: DataFrame
    cases: DataFrame
    population: DataFrame
    facility: DataFrame
    registry: DataFrame
    weekly_cutoff: str | _dt.date = "2021-01-23"
    weeks: int = 12

    def known_by(self, run_date) -> BriefInputs:
        """Reports and case rows dated up to ``run_date``, with the corrections made to them since."""
        d = as_date(run_date)
        return replace(
            self,
            usable=self.usable.where(F.col("report_day") <= d),
            cases=self.cases.where(F.col("date") <= d),
        )


def _builders(inputs: BriefInputs, as_of, folder: str | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Lazy builders of every product; those that need another product read it from ``folder`` if it is there."""
    memo: dict[str, DataFrame] = {}

    def get(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        spark = inputs.usable.sparkSession
        finished = folder and published(spark, f"{folder}/{name}")
        if finished:
            return read_report(spark, finished)
        if name not in memo:
            memo[name] = make()
        return memo[name]

    def recent_panel():
        latest = panel_plan.panel_latest_date(inputs.usable)
        recent = panel_plan.last_dates(panel_plan.daily_panel(inputs.usable, materialize=False), latest)
        if folder is None:
            return recent
        return read_report(recent.sparkSession, publish_once(recent, f"{folder}/recent_panel"))

    def panel():
        return get("recent_panel", recent_panel)

    def latest():
        return panel_plan.panel_latest_date(inputs.usable)

    def summary():
        return get("seven_day_summary", lambda: seven_day.seven_day_summary(inputs.usable, inputs.population, as_of))

    def weekly_rows():
        return get("weekly_summary", lambda: weekly.weekly_summary(inputs.usable, inputs.weekly_cutoff, inputs.weeks))

    def positivity():
        return get("latest_week_positivity", lambda: weekly.latest_week_positivity(weekly_rows()))

    def rates():
        return get("latest_case_rates", lambda: cases_plan.latest_case_rates(inputs.cases, inputs.population))

    def situation():
        row = positivity().select("header").limit(1).collect()
        header = row[0]["header"] if row and row[0]["header"] else "Percent Positivity"
        cumulative = panel_plan.daily_cumulative(panel(), latest())
        return report_tables.situation_table(rates(), cumulative, summary(), positivity(), inputs.registry, header)

    def recent_wide():
        cells = cut_lineage(cases_plan.recent_cases_cells(inputs.cases, inputs.registry))
        return cases_plan.recent_cases_wide(cells)

    return {
        "daily_incremental_export": lambda: panel_plan.daily_incremental(panel(), latest()),
        "daily_cumulative_export": lambda: panel_plan.daily_cumulative(panel(), latest()),
        "seven_day_summary": summary,
        "seven_day_formatted": lambda: report_tables.seven_day_formatted(summary(), inputs.registry),
        "weekly_summary": weekly_rows,
        "week_over_week": lambda: weekly.week_over_week(weekly_rows()),
        "latest_week_positivity": positivity,
        "latest_case_rates": rates,
        "situation_table": situation,
        "recent_cases_wide": recent_wide,
        "deaths_table": lambda: report_tables.deaths_table(
            inputs.cases, inputs.population, inputs.facility, inputs.registry
        ),
        "trend_series": lambda: cases_plan.trend_series(inputs.cases),
    }


def build_product(inputs: BriefInputs, as_of, name: str) -> DataFrame:
    """One product of the brief for run date ``as_of``, unpublished."""
    return _builders(inputs, as_of)[name]()


def _row_count(spark: SparkSession, name: str, path: str, fmt: str) -> int:
    """Rows of a published product; the wide case table counts its filled cells."""
    table = read_report(spark, path, fmt=fmt)
    if name != "recent_cases_wide":
        return table.count()
    cells = [F.count(F.col(f"`{c}`")) for c in table.columns if c not in ("row_order", "Location")]
    return table.agg(sum(cells, F.lit(0))).first()[0]


def run_brief(spark: SparkSession, inputs: BriefInputs, as_of, folder: str) -> DataFrame:
    """Build and publish every product for run date ``as_of`` under ``folder``.

    Returns one row per product with the number of rows it holds. Finished products
    are left as they are; their counts are read from the published tables.
    """
    builders = _builders(inputs, as_of, folder)
    counts = []
    for name, fmt in PRODUCTS:
        path = published(spark, f"{folder}/{name}") or publish_once(builders[name](), f"{folder}/{name}", fmt)
        counts.append((name, _row_count(spark, name, path, fmt)))
    return spark.createDataFrame(counts, RUN_SCHEMA)


def run_backfill(spark: SparkSession, inputs: BriefInputs, run_dates: list[_dt.date], folder: str) -> DataFrame:
    """One brief per run date, each from reports and case rows dated up to it.

    Runs are independent and restartable: a finished run's products are skipped.
    Returns (as_of, product, row_count) for every run.
    """
    out = None
    for d in run_dates:
        counts = run_brief(spark, inputs.known_by(d), d, f"{folder}/as_of={d.isoformat()}").select(
            F.lit(d).alias("as_of"), "product", "row_count"
        )
        out = counts if out is None else out.unionByName(counts)
    return out
