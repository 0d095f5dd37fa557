"""Runnable jobs: each reads the report inputs from a folder of tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults taken
from the data (the run date defaults to the feed's latest usable report date). The
folder holds ``lab_submissions``, ``case_counts``, ``population``,
``facility_deaths`` and ``jurisdiction_codes``, one Parquet file each.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.functions import parse_date_prefix
from sitrep.operators.aggregates import column_max
from sitrep.plans import brief as brief_plan
from sitrep.plans import cases as cases_plan
from sitrep.plans import daily_panel as panel_plan
from sitrep.plans import distributions
from sitrep.plans import document as document_plan
from sitrep.plans import lab_products as lab_plan
from sitrep.plans import name_matching, outlook, positivity
from sitrep.plans import quality as quality_plan
from sitrep.plans import report_tables
from sitrep.plans import seven_day
from sitrep.plans import weekly as weekly_plan
from sitrep.session import cut_lineage, shared_dir, staged
from sitrep.sources.case_sheet import read_case_sheet, typed_case_rows
from sitrep.sources.dimensions import load_dimension
from sitrep.sources.exports import read_exports
from sitrep.sources.lab_feed import TYPED_COLUMNS, ingest, quarantined_rows, read_lab_feed, usable_rows
from sitrep.sources.sheet_range import facility_deaths_from_sheets
from sitrep.sources.sinks import read_report, write_report
from sitrep.sources.tables import CASE_COLUMNS, SCHEMAS, read_table, table_path
from sitrep.sources.typed_tables import read_typed, write_typed

#: First date the weekly report trusts: earlier history is incomplete for some jurisdictions.
WEEKLY_CUTOFF = "2021-01-23"
#: Weeks kept per jurisdiction in the weekly report.
WEEKS_KEPT = 12
#: Run date replayed by the as-known summary, mid-way through the history.
AS_KNOWN_RUN_DATE = "2022-06-15"


def output_dir(spark: SparkSession, product: str, tables_dir: str) -> str:
    """Where a job publishes ``product`` for the inputs in ``tables_dir``, under the shared folder."""
    tag = os.path.basename(tables_dir.rstrip("/")) + "-" + hashlib.sha1(tables_dir.encode()).hexdigest()[:8]
    return f"{shared_dir(spark)}/sitrep/{product}/{tag}"


def _new_output_dir(spark: SparkSession, product: str, tables_dir: str) -> str:
    return f"{output_dir(spark, product, tables_dir)}/{uuid.uuid4().hex}"


def _exported_feeds(spark: SparkSession, exports_dir: str, sheet_last_row: int | None = None) -> dict[str, DataFrame]:
    return {
        "lab_submissions": read_lab_feed(spark, f"{exports_dir}/lab_submissions.csv", "csv"),
        "case_counts": read_case_sheet(spark, f"{exports_dir}/case_counts.csv", "csv"),
        "facility_deaths": facility_deaths_from_sheets(spark, f"{exports_dir}/facility_deaths", last_row=sheet_last_row),
    }


def import_exports(spark: SparkSession, exports_dir: str, tables_dir: str) -> None:
    """Fill ``tables_dir`` from exported files, so that every job can run on them.

    ``exports_dir`` has ``lab_submissions.csv``, ``case_counts.csv``, ``population.csv``
    and ``jurisdiction_codes.csv`` (files or folders of files with headers, columns by name) and
    ``facility_deaths``, a folder of sheets whose table starts at ``B3``.
    """
    tables = _exported_feeds(spark, exports_dir)
    for name in ("population", "jurisdiction_codes"):
        tables[name] = read_exports(spark, f"{exports_dir}/{name}.csv", SCHEMAS[name], ["jurisdiction"])
    for name, table in tables.items():
        table.write.parquet(table_path(tables_dir, name))


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_rows(read_lab_feed(spark, table_path(tables_dir, "lab_submissions")))


def default_run_date(usable: DataFrame):
    """The latest usable report date, as a scalar subquery."""
    return column_max(usable, "report_day")


def seven_day_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Testing metrics per jurisdiction and nationally for the seven report dates ending two days before the run date."""
    usable = _usable(spark, tables_dir)
    as_of = default_run_date(usable) if as_of is None else as_of
    return seven_day.seven_day_summary(usable, read_table(spark, tables_dir, "population"), as_of)


def rolling_seven_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day summary for every run date of the feed's history, for a backfilled series."""
    return seven_day.rolling_seven_day_summary(_usable(spark, tables_dir), read_table(spark, tables_dir, "population"))


def seven_day_summary_as_known(spark: SparkSession, tables_dir: str, as_of=AS_KNOWN_RUN_DATE) -> DataFrame:
    """The seven-day summary as it could have been published on the run date, beside the final figures."""
    return seven_day.seven_day_summary_as_known(
        _usable(spark, tables_dir), read_table(spark, tables_dir, "population"), as_of
    )


def daily_panel(spark: SparkSession, tables_dir: str, gap_policy: str = "resume") -> DataFrame:
    """The repaired, gap-free daily panel with running totals, the seed series and national rows."""
    return panel_plan.daily_panel(_usable(spark, tables_dir), gap_policy)


def daily_panel_reference_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily panel with totals frozen at a gap and carried down the table across jurisdictions."""
    return panel_plan.daily_panel(_usable(spark, tables_dir), "freeze")


def _export(spark: SparkSession, tables_dir: str, product: str, build) -> DataFrame:
    usable = _usable(spark, tables_dir)
    panel = panel_plan.daily_panel(usable, materialize=False)
    out = build(panel, panel_plan.panel_latest_date(usable))
    path = _new_output_dir(spark, product, tables_dir)
    write_report(out, path, "csv")
    return read_report(spark, path, out.schema, "csv")


def daily_incremental_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the last 31 dates of daily values as a headered CSV table and reads it back."""
    return _export(spark, tables_dir, "daily_incremental_export", panel_plan.daily_incremental)


def daily_cumulative_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the last 31 dates of cumulative values as a headered CSV table and reads it back."""
    return _export(spark, tables_dir, "daily_cumulative_export", panel_plan.daily_cumulative)


def cumulative_positivity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative percent positive and tests per thousand people for every jurisdiction and panel date."""
    return panel_plan.cumulative_positivity(
        panel_plan.daily_panel(_usable(spark, tables_dir)), read_table(spark, tables_dir, "population")
    )


def _weekly(spark: SparkSession, tables_dir: str, cutoff=WEEKLY_CUTOFF, weeks: int | None = WEEKS_KEPT) -> DataFrame:
    return weekly_plan.weekly_summary(_usable(spark, tables_dir), cutoff, weeks)


def weekly_summary(spark: SparkSession, tables_dir: str, cutoff=WEEKLY_CUTOFF, weeks: int = WEEKS_KEPT) -> DataFrame:
    """Sunday-to-Saturday weekly testing summary, last twelve complete weeks from the cut-off."""
    return _weekly(spark, tables_dir, cutoff, weeks)


def week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each jurisdiction's latest two weeks side by side, with relative changes."""
    return weekly_plan.week_over_week(_weekly(spark, tables_dir))


def week_over_week_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest two weeks side by side as display text, under headers naming both weeks."""
    return weekly_plan.week_over_week_formatted(_weekly(spark, tables_dir))


def latest_week_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest weekly positivity per jurisdiction as percent text, under a header naming the week."""
    return weekly_plan.latest_week_positivity(_weekly(spark, tables_dir))


def weekly_summary_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly summary over every complete week, with no cut-off and no limit on weeks."""
    return _weekly(spark, tables_dir, None, None)


def weekly_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week changes for every week of every jurisdiction."""
    return weekly_plan.weekly_change_history(_weekly(spark, tables_dir, None, None))


def week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week, its labels and its status for every observed report date."""
    return weekly_plan.week_calendar(_usable(spark, tables_dir))


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_counts")


def latest_case_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest day's case counts per jurisdiction with population and new cases per 100,000."""
    return cases_plan.latest_case_rates(_cases(spark, tables_dir), read_table(spark, tables_dir, "population"))


def case_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and deaths per 100,000 for every jurisdiction and day."""
    return cases_plan.case_rate_history(_cases(spark, tables_dir), read_table(spark, tables_dir, "population"))


def weekly_case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and deaths per jurisdiction with a rate per 100,000."""
    return cases_plan.weekly_case_summary(_cases(spark, tables_dir), read_table(spark, tables_dir, "population"))


def deaths_ltc_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each jurisdiction's latest deaths that occurred in long-term care."""
    return cases_plan.deaths_ltc_share(
        _cases(spark, tables_dir),
        read_table(spark, tables_dir, "facility_deaths"),
        read_table(spark, tables_dir, "jurisdiction_codes"),
    )


def latest_case_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each jurisdiction's case rows on its own seven latest dates."""
    return cases_plan.latest_case_rows(_cases(spark, tables_dir))


def cases_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case sheet as one row per jurisdiction, date and measure."""
    return cases_plan.cases_long(_cases(spark, tables_dir))


def case_panel_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case sheet completed to every day, cumulative counts carried over missing days."""
    return cases_plan.case_panel_filled(_cases(spark, tables_dir))


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display order of every jurisdiction in the registry or the case sheet."""
    return cases_plan.report_order(read_table(spark, tables_dir, "jurisdiction_codes"), _cases(spark, tables_dir))


def recent_cases_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the wide recent-cases table (one column per date and measure) and returns its cells."""
    cells = cases_plan.recent_cases_cells(_cases(spark, tables_dir), read_table(spark, tables_dir, "jurisdiction_codes"))
    cells = cut_lineage(cells)
    write_report(cases_plan.recent_cases_wide(cells), _new_output_dir(spark, "recent_cases_wide", tables_dir))
    return cells


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: the national fourteen latest days of new cases, new deaths and active cases."""
    return cases_plan.trend_series(_cases(spark, tables_dir))


def case_growth_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares growth rate and doubling time of each jurisdiction's recent new cases."""
    return cases_plan.case_growth_fit(_cases(spark, tables_dir))


def _ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(read_lab_feed(spark, table_path(tables_dir, "lab_submissions")))


def repaired_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submission with positives and percent filled in from each other and negatives clamped."""
    return lab_plan.repaired_submissions(_ingested(spark, tables_dir))


def running_test_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative repaired tests and positives per jurisdiction and report date."""
    return lab_plan.running_test_totals(lab_plan.repaired_submissions(_ingested(spark, tables_dir)))


def national_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National daily tests, positives and percent positive from the repaired submissions."""
    return lab_plan.national_daily_totals(lab_plan.repaired_submissions(_ingested(spark, tables_dir)))


def entity_date_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jurisdiction-by-observed-date grid with each pair's number of usable reports."""
    return lab_plan.entity_date_grid(_usable(spark, tables_dir))


def strict_entity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time strict totals per jurisdiction of the unclamped feed."""
    return lab_plan.strict_entity_totals(_usable(spark, tables_dir))


def lab_case_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lab positives beside daily new cases, to find feeds that disagree."""
    return lab_plan.lab_case_reconciliation(_ingested(spark, tables_dir), _cases(spark, tables_dir))


def duplicate_submission_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jurisdiction-days with several submissions, how many are resends, and their totals."""
    return lab_plan.duplicate_submission_report(_usable(spark, tables_dir))


def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely and how recently each jurisdiction reports."""
    return lab_plan.reporting_completeness(_usable(spark, tables_dir))


def reporting_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of report dates that a jurisdiction missed, with its length and whether it lasts."""
    return lab_plan.reporting_outages(_usable(spark, tables_dir))


def positivity_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's change in national positivity, split into the jurisdictions' own changes and shifts in who tests."""
    return positivity.positivity_change_drivers(repaired_submissions(spark, tables_dir))


def small_area_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly positivity that stays reliable for jurisdictions with few tests."""
    return positivity.small_area_positivity(repaired_submissions(spark, tables_dir))


def positivity_death_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many weeks positivity runs ahead of deaths in each jurisdiction."""
    return positivity.positivity_death_lead(repaired_submissions(spark, tables_dir), weekly_case_summary(spark, tables_dir))


def jurisdiction_name_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry name meant by each spelling of a jurisdiction in the lab feed."""
    spellings = read_lab_feed(spark, table_path(tables_dir, "lab_submissions")).select(F.col("jurisdiction").alias("spelling"))
    return name_matching.match_names(spellings, read_table(spark, tables_dir, "jurisdiction_codes"))


def lab_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw lab feed breaking each data-quality rule."""
    return quality_plan.lab_feed_validation(read_lab_feed(spark, table_path(tables_dir, "lab_submissions")))


def case_sheet_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sheet rows breaking consistency rules."""
    return quality_plan.case_sheet_validation(_cases(spark, tables_dir))


def name_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every jurisdiction name or code in any source, where it occurs, and whether it clashes."""
    return quality_plan.name_alignment_report(
        read_lab_feed(spark, table_path(tables_dir, "lab_submissions")),
        _cases(spark, tables_dir),
        read_table(spark, tables_dir, "population"),
        read_table(spark, tables_dir, "jurisdiction_codes"),
        read_table(spark, tables_dir, "facility_deaths"),
    )


def approx_daily_test_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of tests per submission per jurisdiction, for plausibility bounds."""
    return distributions.daily_test_quantiles(_ingested(spark, tables_dir))


def approx_update_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distribution of days from report to last update per jurisdiction."""
    return distributions.update_delay_quantiles(_ingested(spark, tables_dir))


def _ingest_feed(raw: DataFrame, out: str) -> DataFrame:
    spark = raw.sparkSession
    write_typed(quarantined_rows(raw), f"{out}/quarantine", parse_date_prefix("latest_update_date"))
    write_typed(ingest(raw), f"{out}/submissions", "report_day")
    return read_typed(spark, f"{out}/submissions").select(*TYPED_COLUMNS)


def ingest_lab_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed submissions table and the quarantine of unusable rows; returns the typed table.

    Both are replaced as a whole by a new version, so a rerun after a stop leaves the same tables.
    """
    raw = read_lab_feed(spark, table_path(tables_dir, "lab_submissions"))
    return _ingest_feed(raw, output_dir(spark, "ingest_lab_submissions", tables_dir))


def ingest_lab_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """``ingest_lab_submissions`` for a folder of CSV exports that differ in column order, headers and columns.

    The files are parsed once, into Parquet.
    """
    raw = staged(read_lab_feed(spark, exports_dir, "csv"))
    return _ingest_feed(raw, output_dir(spark, "ingest_lab_exports", exports_dir))


def ingest_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed case table keyed by (prname, date); fails on conflicting rows for one key."""
    rows = typed_case_rows(read_case_sheet(spark, table_path(tables_dir, "case_counts")))
    out = output_dir(spark, "ingest_case_counts", tables_dir)
    write_typed(rows, out, "date")
    return read_typed(spark, out).select(*CASE_COLUMNS)


def load_population_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The population dimension, checked to hold each jurisdiction once."""
    return load_dimension(spark, table_path(tables_dir, "population"), "population", "jurisdiction")


def _brief_inputs(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> brief_plan.BriefInputs:
    registry_dir = registry_dir or tables_dir
    return brief_plan.BriefInputs(
        usable=_usable(spark, tables_dir),
        cases=_cases(spark, tables_dir),
        population=read_table(spark, registry_dir, "population"),
        facility=read_table(spark, tables_dir, "facility_deaths"),
        registry=read_table(spark, registry_dir, "jurisdiction_codes"),
        weekly_cutoff=WEEKLY_CUTOFF,
        weeks=WEEKS_KEPT,
    )


def _latest_report_date(inputs: brief_plan.BriefInputs) -> _dt.date:
    return inputs.usable.agg(F.max("report_day")).first()[0]


def daily_brief_run(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Builds and publishes every brief product for one run date; resumes after a stop.

    Returns one row per product with its row count.
    """
    inputs = _brief_inputs(spark, tables_dir)
    run_date = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else (as_of or _latest_report_date(inputs))
    folder = f"{output_dir(spark, 'daily_brief_run', tables_dir)}/as_of={run_date.isoformat()}"
    return brief_plan.run_brief(spark, inputs, run_date, folder)


def backfill_daily_brief(spark: SparkSession, tables_dir: str, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Publishes one brief per run date from ``start`` to ``end``.

    Each run sees only reports and case rows dated up to its run date. Finished runs
    and products are skipped on a rerun. Returns (as_of, product, row_count).
    """
    first, last = (_dt.date.fromisoformat(d) if isinstance(d, str) else d for d in (start, end))
    run_dates = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return brief_plan.run_backfill(spark, _brief_inputs(spark, tables_dir), run_dates, output_dir(spark, "backfill_daily_brief", tables_dir))


def seven_day_formatted(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The seven-day summary as display text, in display order."""
    usable = _usable(spark, tables_dir)
    as_of = default_run_date(usable) if as_of is None else as_of
    summary = seven_day.seven_day_summary(usable, read_table(spark, tables_dir, "population"), as_of)
    return report_tables.seven_day_formatted(summary, read_table(spark, tables_dir, "jurisdiction_codes"))


def situation_table(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The brief's cases, deaths and testing table on the latest case date."""
    inputs = _brief_inputs(spark, tables_dir)
    run_date = as_of or _latest_report_date(inputs)
    return brief_plan.build_product(inputs, run_date, "situation_table")


def deaths_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest deaths beside population and long-term-care deaths, by jurisdiction code."""
    return report_tables.deaths_table(
        _cases(spark, tables_dir),
        read_table(spark, tables_dir, "population"),
        read_table(spark, tables_dir, "facility_deaths"),
        read_table(spark, tables_dir, "jurisdiction_codes"),
    )


def site_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly tests, positives and positivity per jurisdiction and testing site."""
    return weekly_plan.site_weekly_summary(_ingested(spark, tables_dir))


def case_aberration_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a jurisdiction's new cases are unusually high against its own preceding week."""
    return outlook.case_aberration_alerts(_cases(spark, tables_dir))


def case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each jurisdiction's expected new cases for the next seven days, and a backtest on the last seven."""
    return outlook.case_forecast(_cases(spark, tables_dir))


def reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each case infects, per jurisdiction and day, with a 95% range."""
    return outlook.reproduction_number(_cases(spark, tables_dir))


def late_report_nowcast(spark: SparkSession, tables_dir: str, as_of=AS_KNOWN_RUN_DATE) -> DataFrame:
    """National tests and positives of the latest 28 days, scaled up for reports still to come."""
    return outlook.late_report_nowcast(_usable(spark, tables_dir), as_of)


def brief_document(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every printed cell of the brief: its two tables, its charts' values and the deaths table."""
    return _document(_brief_inputs(spark, tables_dir), as_of)


def _document(inputs: brief_plan.BriefInputs, as_of) -> DataFrame:
    run_date = as_of or _latest_report_date(inputs)
    situation, trends, deaths = (
        brief_plan.build_product(inputs, run_date, name) for name in ("situation_table", "trend_series", "deaths_table")
    )
    cells = cases_plan.recent_cases_cells(inputs.cases, inputs.registry)
    return document_plan.brief_document(situation, cells, trends, deaths)


def brief_document_from_exports(
    spark: SparkSession, exports_dir: str, registry_dir: str, as_of=None, sheet_last_row: int | None = None
) -> DataFrame:
    """Reads exported files, writes the brief's printed cells as a table and returns it.

    ``exports_dir`` has the CSV lab feed, the CSV case sheet and the long-term-care sheets, as
    for ``import_exports``; ``registry_dir`` has the tables ``population`` and
    ``jurisdiction_codes``. Each sheet's table ends at ``sheet_last_row``. The files are parsed
    once, into Parquet, because the brief reads them several times.
    """
    folder = _new_output_dir(spark, "brief_document", exports_dir)
    for name, table in _exported_feeds(spark, exports_dir, sheet_last_row).items():
        table.write.parquet(table_path(folder, name))
    inputs = _brief_inputs(spark, folder, registry_dir)
    _document(inputs, as_of).write.parquet(f"{folder}/document")
    return read_report(spark, f"{folder}/document")
