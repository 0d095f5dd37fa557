"""Approximate per-jurisdiction distributions of daily tests and reporting delay.

Quantiles use Spark's ``percentile_approx``, a mergeable sketch built map-side and
combined per group, so a jurisdiction with many submissions is summarised without
gathering its values in one place. The accuracy setting bounds the rank error at
``1 / accuracy`` of the group size, far inside the 1% the plausibility checks need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def daily_test_quantiles(ingested: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of tests per submission, per jurisdiction (NULL tests skipped)."""
    q = F.percentile_approx("tests_performed", [0.5, 0.9, 0.99], ACCURACY)
    return (
        ingested.where(F.col("tests_performed").isNotNull())
        .groupBy("jurisdiction")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("tests_performed").alias("max_tests"))
        .select("jurisdiction", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))], "max_tests")
    )


def update_delay_quantiles(ingested: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Days from report date to last update per jurisdiction: median, 95th percentile, maximum, late rows."""
    delays = ingested.where(F.col("update_day").isNotNull()).select(
        "jurisdiction", F.datediff("update_day", "report_day").alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.95], ACCURACY)
    return (
        delays.groupBy("jurisdiction")
        .agg(
            F.count(F.lit(1)).alias("n"),
            q.alias("_q"),
            F.max("delay").alias("max_delay"),
            F.count(F.when(F.col("delay") > late_after_days, F.lit(1))).alias("late_rows"),
        )
        .select("jurisdiction", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "max_delay", "late_rows")
    )
