"""Products of the daily case sheet: latest rates, recent history, trends and a gap-filled panel.

The case sheet has one row per jurisdiction and day, including the supplied national
total and repatriated travellers. Identical repeated rows count once
(``sources.tables.distinct_cases``), and "latest" means the table-wide latest date
unless a product says a jurisdiction's own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitrep.functions import format_count, format_date, per_capita, safe_ratio, week_label, week_start
from sitrep.operators.aggregates import column_max
from sitrep.operators.joins import enrich
from sitrep.operators.ordering import TOTAL_LABEL, order_keys, with_row_order
from sitrep.operators.reshape import to_long, to_wide
from sitrep.operators.windows import last_n_per_group, number_dates, number_rows
from sitrep.sources.tables import CASE_COLUMNS, distinct_cases

CASE_MEASURES = ["numtotal", "numrecover", "numdeaths", "numtoday", "numdeathstoday", "numactive"]


def _population(df: DataFrame, population: DataFrame, key: str = "prname") -> DataFrame:
    return enrich(df, population, key, "jurisdiction", [F.col("population").alias("Population")])


def latest_case_rates(cases: DataFrame, population: DataFrame) -> DataFrame:
    """The latest day's counts per jurisdiction with population and new cases per 100,000.

    The latest date is the whole table's, the same for every jurisdiction; one that
    did not report on it is absent.
    """
    latest = cases.where(F.col("date") == column_max(cases, "date"))
    rows = distinct_cases(latest)
    return _population(rows, population).select(
        "prname",
        "date",
        "numtotal",
        "numtoday",
        "numactive",
        "numdeaths",
        "numdeathstoday",
        "Population",
        per_capita("numtoday", "Population", 100_000, 1).alias("caseper"),
    )


def case_rate_history(cases: DataFrame, population: DataFrame) -> DataFrame:
    """New cases and deaths per 100,000 for every jurisdiction and day."""
    rows = _population(distinct_cases(cases), population)
    return rows.select(
        "prname",
        "date",
        "numtoday",
        "numdeathstoday",
        "Population",
        per_capita("numtoday", "Population", 100_000, 1).alias("caseper"),
        per_capita("numdeathstoday", "Population", 100_000, 1).alias("deathper"),
    )


def weekly_case_summary(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Sunday-to-Saturday weekly new cases and deaths per jurisdiction with a rate per 100,000.

    Partial weeks at either end are kept; ``days_reported`` says how many days a week holds.
    """
    weekly = (
        distinct_cases(cases)
        .withColumn("week_start", week_start("date"))
        .groupBy("prname", "week_start")
        .agg(
            F.count(F.lit(1)).alias("days_reported"),
            F.sum("numtoday").alias("week_cases"),
            F.sum("numdeathstoday").alias("week_deaths"),
        )
    )
    return _population(weekly, population).select(
        "prname",
        "week_start",
        week_label("week_start").alias("Week"),
        "days_reported",
        "week_cases",
        "week_deaths",
        per_capita("week_cases", "Population", 100_000, 1).alias("cases_per_100k"),
    )


def deaths_ltc_share(cases: DataFrame, facility: DataFrame, registry: DataFrame) -> DataFrame:
    """Share of each jurisdiction's latest total deaths that occurred in long-term care.

    The jurisdiction's code comes from the registry (the name itself when absent) and
    the facility sheet is matched on it exactly. Shares above 1 are kept: the two
    sheets come from different sources.
    """
    latest = distinct_cases(cases.where(F.col("date") == column_max(cases, "date")))
    coded = enrich(latest, registry, "prname", "jurisdiction", [F.col("code").alias("_code")]).withColumn(
        "code", F.coalesce("_code", "prname")
    )
    joined = enrich(coded, facility, "code", "code", ["deaths_in_ltc"])
    return joined.select(
        "prname", "code", "numdeaths", "deaths_in_ltc", safe_ratio("deaths_in_ltc", "numdeaths").alias("ltc_share")
    )


def latest_case_rows(cases: DataFrame, n: int = 7) -> DataFrame:
    """Each jurisdiction's rows on its own ``n`` latest dates, ``rank`` 1 being the latest."""
    top = last_n_per_group(distinct_cases(cases), ["prname"], ["date"], n, rank_col="rank")
    return top.select("prname", "date", F.col("rank").cast("int").alias("rank"), *[c for c in CASE_COLUMNS if c not in ("prname", "date")])


def cases_long(cases: DataFrame) -> DataFrame:
    """One row per jurisdiction, date and measure; NULL values kept as rows."""
    return to_long(distinct_cases(cases), ["prname", "date"], CASE_MEASURES, "measure", "value")


def case_panel_filled(cases: DataFrame) -> DataFrame:
    """One row per jurisdiction and day from its first date to the table's latest date.

    A missing day is ``filled``: no new cases or deaths, and the cumulative counts of
    the jurisdiction's latest earlier row (NULL where that row has NULL). ``pruid`` is
    the one on the jurisdiction's latest row.
    """
    rows = distinct_cases(cases)
    latest = column_max(cases, "date")
    spans = rows.groupBy("prname").agg(
        F.min("date").alias("_first"), F.max_by("pruid", "date").alias("pruid")
    )
    days = spans.select("prname", "pruid", F.explode(F.sequence("_first", latest)).alias("date"))
    kept = ["numtotal", "numrecover", "numdeaths", "numactive"]
    present = rows.select(
        "prname", "date", "numtoday", "numdeathstoday", F.struct(*kept).alias("_row")
    )
    joined = days.join(present, ["prname", "date"], "left")
    w = Window.partitionBy("prname").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = joined.withColumn("_carried", F.last("_row", ignorenulls=True).over(w))
    filled = F.col("_row").isNull()
    return carried.select(
        "prname",
        "date",
        "pruid",
        filled.alias("filled"),
        *[F.col(f"_carried.{c}").alias(c) for c in ("numtotal", "numrecover", "numdeaths")],
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("numtoday")).alias("numtoday"),
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("numdeathstoday")).alias("numdeathstoday"),
        F.col("_carried.numactive").alias("numactive"),
    )


def report_order(registry: DataFrame, cases: DataFrame, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Display order of every jurisdiction named in the registry or the case sheet.

    Ranked names come first by rank (ties by name), then unranked names by code
    point order; the national total is always last.
    """
    names = (
        registry.select(F.col("jurisdiction").alias("name"))
        .unionByName(cases.select(F.col("prname").alias("name")))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    ranked = enrich(names, registry, "name", "jurisdiction", ["display_order", F.col("code").alias("_code")])
    numbered = number_rows(ranked, order_keys("name", "display_order", total_label), "row_order")
    return numbered.select(
        "name",
        F.coalesce("_code", "name").alias("code"),
        "display_order",
        "row_order",
        F.when(F.col("name") == F.lit(total_label), F.lit("Total")).otherwise(F.col("name")).alias("display_label"),
    )


def recent_cases_cells(cases: DataFrame, registry: DataFrame, n: int = 7, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Cells of the recent-cases table: total and new cases on each jurisdiction's ``n`` latest dates.

    One row per cell with its ``header`` (``Total cases, March 01, 2021``) and its
    comma-grouped value. ``col_order`` orders the headers by date, total before new;
    ``row_order`` orders the locations, the national total (shown as ``Total``) last.
    """
    top = last_n_per_group(distinct_cases(cases), ["prname"], ["date"], n)
    cells = top.select(
        "prname",
        "date",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("_idx"), F.lit("Total cases").alias("_label"), format_count("numtotal").alias("value")),
                F.struct(F.lit(2).alias("_idx"), F.lit("Total new cases").alias("_label"), format_count("numtoday").alias("value")),
            )
        ).alias("_cell"),
    ).select("prname", "date", "_cell.*")
    dates = number_dates(cells, "date", "_date_no")
    cells = cells.join(F.broadcast(dates), "date")
    cells = with_row_order(cells, "prname", registry, "row_order", total_label)
    return cells.select(
        "row_order",
        F.when(F.col("prname") == F.lit(total_label), F.lit("Total")).otherwise(F.col("prname")).alias("Location"),
        ((F.col("_date_no") - 1) * 2 + F.col("_idx")).cast("int").alias("col_order"),
        F.concat(F.col("_label"), F.lit(", "), format_date("date", "long")).alias("header"),
        "value",
    )


def recent_cases_wide(cells: DataFrame) -> DataFrame:
    """The cells pivoted to one column per header in ``col_order``, one row per location.

    The header list is read from the cells first: one entry per distinct date among
    the jurisdictions' latest dates, so its length is bounded by the calendar span.
    """
    headers = [r["header"] for r in cells.select("col_order", "header").distinct().orderBy("col_order").collect()]
    return to_wide(cells, ["row_order", "Location"], "header", "value", headers)


def trend_series(cases: DataFrame, entity: str = TOTAL_LABEL, n: int = 14) -> DataFrame:
    """Chart data: one entity's ``n`` latest days of new cases, new deaths and active cases.

    Each point carries its axis label (``Mar-03``) and the chart ceiling, the largest
    value of the measure over every row of the sheet. Negative revisions are kept.
    """
    rows = distinct_cases(cases.where(F.col("prname") == F.lit(entity)))
    recent = rows.orderBy(F.col("date").desc()).limit(n)
    measures = ["numtoday", "numdeathstoday", "numactive"]
    ceilings = to_long(cases.agg(*[F.max(m).alias(m) for m in measures]), [], measures, "measure", "ceiling")
    long = to_long(recent, ["date"], measures, "measure", "value")
    return long.join(F.broadcast(ceilings), "measure").select(
        "measure", "date", "value", format_date("date", "axis").alias("axis_label"), "ceiling"
    )


def case_growth_fit(cases: DataFrame, days: int = 14) -> DataFrame:
    """Least-squares growth of ``ln(new cases + 1)`` over each jurisdiction's ``days`` latest days.

    Days with unknown or negative new cases are left out. The slope is the daily
    growth rate; with a positive slope the doubling time is ``ln 2 / slope``. Fewer
    than three points, or all on one day, give no fit.
    """
    top = last_n_per_group(distinct_cases(cases), ["prname"], ["date"], days)
    keep = F.col("numtoday").isNotNull() & (F.col("numtoday") >= 0)
    first_kept = F.min(F.when(keep, F.col("date"))).over(Window.partitionBy("prname"))
    pts = top.select(
        "prname",
        F.when(keep, F.datediff("date", first_kept).cast("double")).alias("x"),
        F.when(keep, F.log1p(F.col("numtoday").cast("double"))).alias("y"),
    )
    fit = pts.groupBy("prname").agg(
        F.count("x").alias("points"),
        F.var_pop("x").alias("_var_x"),
        F.regr_slope("y", "x").alias("_b"),
        F.regr_intercept("y", "x").alias("_a"),
    )
    ok = (F.col("points") >= 3) & (F.col("_var_x") > 0)
    b = F.when(ok, F.col("_b"))
    return fit.select(
        "prname",
        "points",
        b.alias("growth_rate"),
        F.when(ok, F.col("_a")).alias("intercept"),
        F.when(b > 0, F.lit(math.log(2)) / b).alias("doubling_days"),
    )
