"""What a delivery of the lab feed changed in the stored submissions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.sources.lab_feed import merge_typed_delivery
from sitrep.sources.typed_tables import current_version, rows_changed_since

_TOTALS = {"submissions": "1", "tests": "tests_performed", "positives": "positive_test_results"}


def daily_total_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Jurisdiction-days whose number of submissions, tests or positives differs between two states of their rows.

    Both states are added up side by side in one aggregation; unknown counts add nothing.
    """
    states = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))

    def total(value: str, is_after: bool):
        return F.coalesce(F.sum(F.when(F.col("_after") == is_after, F.expr(value))), F.lit(0)).cast("long")

    sides = {"before": False, "after": True}
    totals = [total(v, is_after).alias(f"{n}_{side}") for n, v in _TOTALS.items() for side, is_after in sides.items()]
    changed = reduce(lambda a, b: a | b, [F.col(f"{n}_before") != F.col(f"{n}_after") for n in _TOTALS])
    return states.groupBy("jurisdiction", "report_day").agg(*totals).where(changed)


def delivery_changes(spark: SparkSession, table: str, since: int) -> DataFrame:
    """``daily_total_changes`` of the typed submissions table since its version ``since``.

    Only the periods that were rewritten since are read. The old version stays on disk, so the
    report can be made again after a stop.
    """
    return daily_total_changes(*rows_changed_since(spark, table, since))


def merge_and_report(spark: SparkSession, delivery: DataFrame, table: str) -> DataFrame:
    """Merge typed submissions into ``table`` and return the jurisdiction-days whose totals that changed."""
    since = current_version(spark, table)
    merge_typed_delivery(spark, delivery, table)
    return delivery_changes(spark, table, since)
