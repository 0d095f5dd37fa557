"""Early warning and short-term estimates: unusual case days, case forecasts and late lab reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitrep.functions import as_date, safe_ratio
from sitrep.functions.gamma import gamma_point
from sitrep.operators.aggregates import column_max
from sitrep.operators.cleaning import non_negative, text_dates_between
from sitrep.plans.cases import case_panel_filled
from sitrep.sources.lab_feed import with_imputed_positives
from sitrep.sources.tables import distinct_cases

#: Days from a case to those it infects: ``s * exp(-s / 2)`` for ``s`` = 1 to 14, scaled to a sum of 1.
_RAW_DELAYS = [s * math.exp(-s / 2) for s in range(1, 15)]
INFECTION_DELAYS = [w / sum(_RAW_DELAYS) for w in _RAW_DELAYS]
_WEEK = 7


def case_aberration_alerts(cases: DataFrame) -> DataFrame:
    """Every jurisdiction's days, with an alert where new cases are unusually high.

    A day is compared with the seven days that ended two days before it, so that a rise
    does not raise its own baseline. The threshold is the baseline's mean plus three sample
    standard deviations; with a day missing from the baseline there is none, and no verdict.
    """
    week = Window.partitionBy("prname").orderBy(F.unix_date("date").cast("long")).rangeBetween(-9, -3)
    compared = distinct_cases(cases).select(
        "prname",
        "date",
        "numtoday",
        F.count(F.lit(1)).over(week).cast("int").alias("baseline_days"),
        F.sum("numtoday").over(week).alias("_sum"),
        F.sum(F.col("numtoday") * F.col("numtoday")).over(week).alias("_squares"),
    )
    full = F.col("baseline_days") == 7
    mean = F.col("_sum") / 7
    # From whole-number sums, the deviation does not depend on the order of the rows.
    threshold = mean + 3 * F.sqrt((7 * F.col("_squares") - F.col("_sum") * F.col("_sum")) / 42)
    return compared.select(
        "prname",
        "date",
        "numtoday",
        "baseline_days",
        F.when(full, mean).alias("baseline_mean"),
        F.when(full, threshold).alias("threshold"),
        # The margin keeps rounding errors from raising an alert over a flat baseline.
        F.when(full, F.col("numtoday") > threshold + 0.000001).alias("alert"),
    )


def case_forecast(cases: DataFrame, damping: float = 0.75) -> DataFrame:
    """New cases expected on each of the seven days after the sheet's latest date, with a backtest.

    The latest week's daily mean grows or shrinks at the rate at which it differs from the week
    before: by at most a factor of two a week, and damped, because waves slow down. The
    backtest forecasts the sheet's last seven days the same way from the rows before them.
    ``last_known`` is the last date whose rows a forecast uses. Jurisdictions without rows in
    the latest week carry the mean of the week before, or 0.
    """
    latest = column_max(cases, "date")

    def daily_mean(weeks_ago: int):
        last = F.date_sub(latest, 7 * weeks_ago)
        inside = (F.col("date") > F.date_sub(last, 7)) & (F.col("date") <= last)
        mean = F.avg(F.when(inside, F.col("numtoday")))
        return F.when(mean < 0, 0.0).otherwise(mean)

    weeks = distinct_cases(cases).groupBy("prname").agg(
        F.min("date").alias("_first"), *[daily_mean(i).alias(f"_week{i}") for i in range(3)]
    )
    runs = F.array(
        *[
            F.struct(
                F.date_sub(latest, 7 * i).alias("last_known"),
                F.coalesce(f"_week{i}", f"_week{i + 1}", F.lit(0.0)).alias("_level"),
                F.coalesce(f"_week{i + 1}", f"_week{i}", F.lit(0.0)).alias("_before"),
            )
            for i in range(2)
        ]
    )
    known = weeks.select("prname", "_first", F.explode(runs).alias("_run")).select("prname", "_first", "_run.*")
    days = known.where(F.col("_first") <= F.col("last_known")).withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(7))))
    growth = F.least(F.greatest((F.col("_level") + 1) / (F.col("_before") + 1), F.lit(0.5)), F.lit(2.0))
    # The mean stands for the middle of its week, three days before last_known.
    weeks_on = (F.col("_ahead") + 3) / 7
    return days.select(
        "prname",
        F.date_add("last_known", F.col("_ahead")).alias("date"),
        "last_known",
        (F.col("_level") * F.pow(growth, damping * weeks_on)).alias("forecast"),
    )


def late_report_nowcast(usable: DataFrame, as_of) -> DataFrame:
    """National tests and positives of the 28 days before ``as_of``, scaled up for reports still to come.

    ``completeness`` is the share of tests that had arrived as many days after their report
    date, among reports dated 180 to 91 days before ``as_of``, which are nearly all in. The final
    columns hold every report that arrived since, to judge the estimate.

    Submissions are summed by report and update date first; all later steps work on those
    sums, whose number the calendar bounds.
    """
    run_date = as_date(as_of)
    age = F.datediff(run_date, "report_day") - 1
    recent, reference = age.between(0, 27), age.between(90, 179)
    dated = text_dates_between(usable, "report_date", F.date_sub(run_date, 180), F.date_sub(run_date, 1))
    submissions = dated.where((recent | reference) & F.col("update_day").isNotNull()).dropDuplicates(["submission_id"])
    sums = with_imputed_positives(submissions).groupBy("report_day", "update_day").agg(
        F.sum(non_negative("tests_performed")).alias("tests"), F.sum(non_negative("positives")).alias("positives")
    )
    known = F.col("update_day") < run_date
    delay = F.greatest(F.datediff("update_day", "report_day"), F.lit(0))
    ages = F.when(recent, F.array(age)).when(known, F.sequence(F.lit(0), F.lit(27)))
    by_age = sums.withColumn("age", F.explode(ages)).groupBy("age").agg(
        *[F.sum(F.when(recent & known, F.col(c))).alias(f"known_{c}") for c in ("tests", "positives")],
        *[F.sum(F.when(recent, F.col(c))).alias(f"final_{c}") for c in ("tests", "positives")],
        F.sum(F.when(reference, F.when(delay <= F.col("age"), F.col("tests")).otherwise(0))).alias("_in_time"),
        F.sum(F.when(reference, F.col("tests"))).alias("_reference"),
    )
    days = usable.sparkSession.range(28).select(F.col("id").cast("int").alias("age"))
    filled = days.join(by_age, "age", "left").withColumn("completeness", safe_ratio("_in_time", "_reference"))

    def total(name: str):
        return F.coalesce(name, F.lit(0)).cast("long")

    return filled.select(
        F.date_sub(run_date, F.col("age") + 1).alias("date"),
        total("known_tests").alias("known_tests"),
        total("known_positives").alias("known_positives"),
        "completeness",
        safe_ratio(total("known_tests"), "completeness").alias("expected_tests"),
        safe_ratio(total("known_positives"), "completeness").alias("expected_positives"),
        total("final_tests").alias("final_tests"),
        total("final_positives").alias("final_positives"),
    )


def reproduction_number(cases: DataFrame) -> DataFrame:
    """How many people each case infects, per jurisdiction and day, with a 95% range.

    A day's ``pressure`` is the number of recent cases weighted by ``INFECTION_DELAYS``, the new cases to expect
    if each case infected one person. ``reproduction`` compares the new cases of the seven days ending
    on the date with their pressure, both with a small prior count, and its range is that of a
    gamma distribution. Rows start when all 20 earlier days are known. A jurisdiction's filled
    panel has one row a day, so earlier days are earlier rows.
    """
    panel = case_panel_filled(cases).select("prname", "date", F.greatest("numtoday", F.lit(0)).alias("_new"))
    in_order = Window.partitionBy("prname").orderBy("date")
    weighted = [F.lag("_new", s).over(in_order) * F.lit(w) for s, w in enumerate(INFECTION_DELAYS, 1)]
    days = panel.withColumns({"_pressure": sum(weighted[1:], weighted[0]), "_day": F.row_number().over(in_order)})
    week = in_order.rowsBetween(1 - _WEEK, Window.currentRow)
    sums = days.select(
        "prname", "date", "_day", F.sum("_new").over(week).alias("new_cases"), F.sum("_pressure").over(week).alias("pressure")
    ).where(F.col("_day") >= len(INFECTION_DELAYS) + _WEEK)
    shape = F.col("new_cases") + 1
    found = sums.withColumn("reproduction", shape / (F.col("pressure") + 0.2))
    return found.select(
        "prname",
        "date",
        "new_cases",
        "pressure",
        "reproduction",
        gamma_point(shape, "reproduction", 0.025).alias("lower"),
        gamma_point(shape, "reproduction", 0.975).alias("upper"),
    )
