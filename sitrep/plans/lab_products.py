"""Per-submission, per-day and per-jurisdiction products of the lab feed.

Many of these reduce the feed to one line per jurisdiction and day before anything
else: a jurisdiction that sends hundreds of submissions a day then costs the same as
any other in every later shuffle and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitrep.functions import round_half_even, safe_ratio
from sitrep.operators.cleaning import clamped_percent, imputed_count, imputed_percent, non_negative
from sitrep.operators.joins import expand_grid
from sitrep.operators.windows import number_dates
from sitrep.sources.tables import distinct_cases


def repaired_submissions(ingested: DataFrame) -> DataFrame:
    """Each submission with positives and percent filled in from each other and negatives clamped.

    ``ingested`` is the typed submissions table (one row per submission).
    """
    pos = imputed_count("positive_test_results", "tests_performed", "percent_positive_test_results")
    with_pos = ingested.withColumn("positives_imputed", pos)
    pct = imputed_percent("percent_positive_test_results", "positives_imputed", "tests_performed")
    return with_pos.withColumn("percent_imputed", pct).select(
        "submission_id",
        "jurisdiction",
        F.col("report_day").alias("date"),
        "positives_imputed",
        "percent_imputed",
        non_negative("tests_performed").alias("tests_clamped"),
        non_negative("positives_imputed").alias("positives_clamped"),
        clamped_percent("percent_imputed", "tests_performed", "positives_imputed").alias("percent_clamped"),
    )


def daily_lab_totals(repaired: DataFrame) -> DataFrame:
    """Per jurisdiction and date: submissions and clamped tests and positives (NULLs as 0)."""
    return repaired.groupBy("jurisdiction", "date").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.coalesce(F.sum("tests_clamped"), F.lit(0)).alias("tests"),
        F.coalesce(F.sum("positives_clamped"), F.lit(0)).alias("positives"),
    )


def running_test_totals(repaired: DataFrame) -> DataFrame:
    """Cumulative clamped tests and positives per jurisdiction by report date.

    The running sum is a window over one row per jurisdiction and date.
    """
    day = daily_lab_totals(repaired)
    w = Window.partitionBy("jurisdiction").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return day.select(
        "jurisdiction",
        "date",
        F.col("tests").alias("day_tests"),
        F.col("positives").alias("day_positives"),
        F.sum("tests").over(w).alias("cum_tests"),
        F.sum("positives").over(w).alias("cum_positives"),
    )


def national_daily_totals(repaired: DataFrame) -> DataFrame:
    """National tests, positives and percent positive per report date.

    One unknown count makes that day's national figure unknown. Aggregated in two
    levels (jurisdiction-day, then day) so the distinct count of jurisdictions needs
    no separate pass.
    """
    day = repaired.groupBy("date", "jurisdiction").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("tests_clamped").alias("_tests_known"),
        F.count("positives_clamped").alias("_pos_known"),
        F.sum("tests_clamped").alias("_tests"),
        F.sum("positives_clamped").alias("_pos"),
    )
    nat = day.groupBy("date").agg(
        F.count(F.lit(1)).alias("jurisdictions"),
        F.when(F.sum("_tests_known") == F.sum("_rows"), F.sum("_tests")).alias("tests"),
        F.when(F.sum("_pos_known") == F.sum("_rows"), F.sum("_pos")).alias("positives"),
    )
    return nat.withColumn(
        "percent_positive", round_half_even(safe_ratio("positives", "tests") * F.lit(100.0), 3)
    )


def entity_date_grid(usable: DataFrame) -> DataFrame:
    """Every reporting jurisdiction paired with every observed date, with its number of usable reports."""
    counts = usable.groupBy("jurisdiction", F.col("report_day").alias("date")).agg(F.count(F.lit(1)).alias("reports"))
    grid = expand_grid(counts, "jurisdiction", counts, "date")
    return grid.join(counts, ["jurisdiction", "date"], "left").select(
        "jurisdiction", "date", F.coalesce("reports", F.lit(0)).alias("reports")
    )


def strict_entity_totals(usable: DataFrame) -> DataFrame:
    """All-time totals per jurisdiction of the unclamped feed; one unknown count makes a total unknown."""
    rows = usable.withColumn(
        "_pos", imputed_count("positive_test_results", "tests_performed", "percent_positive_test_results")
    ).withColumn("_neg", F.col("tests_performed") - F.col("_pos"))
    day = rows.groupBy("jurisdiction", "report_day").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[agg for c in ("tests_performed", "_pos", "_neg") for agg in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_known"))],
    )

    def strict(c: str):
        return F.when(F.sum(f"{c}_known") == F.sum("_rows"), F.sum(f"{c}_sum"))

    totals = day.groupBy("jurisdiction").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("days"),
        strict("tests_performed").alias("tests"),
        strict("_pos").alias("positives"),
        strict("_neg").alias("negatives"),
        F.sum("tests_performed_sum").alias("known_tests"),
    )
    return totals.withColumn("positivity", safe_ratio("positives", "tests", 4))


def lab_case_reconciliation(ingested: DataFrame, cases: DataFrame) -> DataFrame:
    """Daily lab positives beside daily new cases per jurisdiction and date, names matched exactly."""
    lab = (
        ingested.withColumn(
            "_pos", imputed_count("positive_test_results", "tests_performed", "percent_positive_test_results")
        )
        .groupBy("jurisdiction", F.col("report_day").alias("date"))
        .agg(F.sum("tests_performed").alias("lab_tests"), F.sum("_pos").alias("lab_positives"))
    )
    case = distinct_cases(cases).select(
        F.col("prname").alias("jurisdiction"), "date", F.col("numtoday").alias("case_new")
    )
    return lab.join(case, ["jurisdiction", "date"], "full").select(
        "jurisdiction",
        "date",
        "lab_tests",
        "lab_positives",
        "case_new",
        (F.col("lab_positives") - F.col("case_new")).alias("difference"),
    )


def duplicate_submission_report(usable: DataFrame) -> DataFrame:
    """Jurisdiction-days with two or more usable submission rows, and what adding them up would give.

    Resends repeat a submission's whole row, so rows are first reduced per
    submission (copies, tests over the copies, its site); the jurisdiction-day
    level then needs a single distinct count, of sites.
    """
    per_submission = usable.groupBy("jurisdiction", F.col("report_day").alias("date"), "submission_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum("tests_performed").alias("_tests"),
        F.first("submitted_by", ignorenulls=True).alias("_site"),
    )
    per_day = per_submission.groupBy("jurisdiction", "date").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct("_site").alias("sites"),
        F.sum("_tests").alias("tests_sum"),
    )
    return per_day.where(F.col("rows") >= 2).select(
        "jurisdiction",
        "date",
        "rows",
        "submissions",
        (F.col("rows") - F.col("submissions")).alias("resent_rows"),
        "sites",
        "tests_sum",
    )


def reporting_completeness(usable: DataFrame) -> DataFrame:
    """How completely and how recently each jurisdiction reports.

    Missing days and the trailing gap count *feed* dates (dates on which anyone
    reported), found by numbering the distinct feed dates, a table bounded by the
    calendar span.
    """
    day = usable.groupBy("jurisdiction", F.col("report_day").alias("date")).agg(
        F.count(F.lit(1)).alias("_rows"), (F.count("tests_performed") == 0).alias("_all_null_tests")
    )
    per_entity = day.groupBy("jurisdiction").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("days_reported"),
        F.sum(F.col("_all_null_tests").cast("long")).alias("days_null_tests"),
    )
    feed = number_dates(day, "date", "_no")
    last_no = feed.agg(F.max("_no")).scalar()
    first = F.broadcast(feed.select(F.col("date").alias("first_date"), F.col("_no").alias("_first_no")))
    last = F.broadcast(feed.select(F.col("date").alias("last_date"), F.col("_no").alias("_last_no")))
    joined = per_entity.join(first, "first_date").join(last, "last_date")
    return joined.select(
        "jurisdiction",
        "first_date",
        "last_date",
        "rows",
        "days_reported",
        (F.col("_last_no") - F.col("_first_no") + 1 - F.col("days_reported")).cast("long").alias("missing_days"),
        (last_no - F.col("_last_no")).cast("long").alias("trailing_gap"),
        "days_null_tests",
    )


def reporting_outages(usable: DataFrame) -> DataFrame:
    """Every stretch of feed dates that a jurisdiction missed after its first report.

    Feed dates are those on which anyone reported; a date without any report neither ends an
    outage nor counts in it. Each reported date is compared with the jurisdiction's next one by
    their places in the calendar of feed dates, so no grid of missing dates is built. The last
    outage is ``ongoing`` if it reaches the latest feed date.
    """
    day = usable.select("jurisdiction", F.col("report_day").alias("date")).distinct()
    in_order = Window.orderBy("date")
    calendar = number_dates(day, "date", "_no").select(
        "date",
        "_no",
        F.lead("date").over(in_order).alias("_date_after"),
        F.lag("date").over(in_order).alias("_date_before"),
        F.last("date").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("_latest"),
        F.last("_no").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("_latest_no"),
    )
    reports = Window.partitionBy("jurisdiction").orderBy("date")
    next_no = F.lead("_no").over(reports)
    stretches = day.join(calendar, "date").select(
        "jurisdiction",
        F.col("_date_after").alias("start_date"),
        F.coalesce(F.lead("_date_before").over(reports), "_latest").alias("end_date"),
        (F.coalesce(next_no - 1, "_latest_no") - F.col("_no")).cast("long").alias("missing_days"),
        F.col("date").alias("last_report"),
        next_no.isNull().alias("ongoing"),
    )
    return stretches.where(F.col("missing_days") > 0)
