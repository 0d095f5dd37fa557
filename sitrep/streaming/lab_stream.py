"""Structured Streaming over the lab feed.

Submissions land as files in a folder; each micro-batch is merged into the typed
submissions table with the same idempotent merge a batch delivery uses
(``sources.typed_tables.merge_into``). The typed table is the deduplication state:
a resent submission is found there and left out, so no streaming state store has to
remember every id ever seen, and no row is dropped however late it arrives.

Daily, national and weekly totals are kept current the same way: a batch
recomputes only the dates (weeks) it touched, from the typed table restricted to
those, and merges the values that changed into the result table. The touched dates are
bounded by the calendar, so they are sent to the table's rows and no row is shuffled to find them.
Replaying a batch after a failure recomputes the same values, so together with the
stream checkpoint every submission counts exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.functions import week_start
from sitrep.plans.lab_products import daily_lab_totals, national_daily_totals, repaired_submissions
from sitrep.sources.lab_feed import LAB_SCHEMA, ingest, quarantined_rows, usable_rows, with_imputed_positives
from sitrep.sources.sinks import publish_once
from sitrep.sources.typed_tables import PART, merge_into, period_of, read_typed


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lab feed as a stream of Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(LAB_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _touched(table: DataFrame, dates: DataFrame, periods: list[str]) -> DataFrame:
    """Rows of ``table`` whose date appears in ``dates``; only the folders of ``periods`` are read."""
    return table.where(F.col(PART).isin(periods)).drop(PART).join(F.broadcast(dates), dates.columns, "left_semi")


class LabStreamSink:
    """The per-batch work: quarantine, merge into the typed table, refresh chosen totals.

    ``folder`` holds ``submissions`` (typed table), ``quarantine`` (per batch,
    published once) and the totals tables that are switched on.
    ``granularity`` is the typed tables' partition period, ``month`` or ``day``.
    """

    def __init__(
        self, folder: str, daily: bool = False, national: bool = False, weekly: bool = False, granularity: str = "month"
    ):
        self.folder = folder
        self.daily, self.national, self.weekly = daily, national, weekly
        self.granularity = granularity

    @property
    def submissions(self) -> str:
        return f"{self.folder}/submissions"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            publish_once(quarantined_rows(batch), f"{self.folder}/quarantine/batch_id={batch_id}")
            merge_into(spark, ingest(batch), self.submissions, ["submission_id"], "report_day", self.granularity)
            usable = usable_rows(batch)
            if self.daily or self.national:
                self._refresh_days(spark, usable)
            if self.weekly:
                self._refresh_weeks(spark, usable)
        finally:
            batch.unpersist()

    def _typed(self, spark: SparkSession) -> DataFrame:
        return read_typed(spark, self.submissions, with_period=True)

    def _periods(self, dates: DataFrame) -> list[str]:
        """The periods of the only column of ``dates``."""
        return [p for (p,) in dates.select(period_of(dates.columns[0], self.granularity)).distinct().collect()]

    def _refresh_days(self, spark: SparkSession, usable: DataFrame) -> None:
        days = usable.select("report_day").distinct()
        periods = self._periods(days)
        repaired = repaired_submissions(_touched(self._typed(spark), days, periods))
        if self.daily:
            self._merge_totals(daily_lab_totals(repaired), "daily_totals", ["jurisdiction", "date"], periods)
        if self.national:
            self._merge_totals(national_daily_totals(repaired), "national_totals", ["date"], periods)

    def _refresh_weeks(self, spark: SparkSession, usable: DataFrame) -> None:
        weeks = usable.select(week_start("report_day").alias("week_start")).distinct()
        days = F.sequence(F.col("week_start"), F.date_add("week_start", 6))
        periods = self._periods(weeks.select(F.explode(days).alias("report_day")))
        rows = _touched(self._typed(spark).withColumn("week_start", week_start("report_day")), weeks, periods)
        totals = with_imputed_positives(rows).groupBy("jurisdiction", "week_start").agg(
            F.count(F.lit(1)).alias("submissions"),
            F.sum("tests_performed").alias("tests"),
            F.sum("positives").alias("positives"),
        )
        self._merge_totals(totals, "weekly_totals", ["jurisdiction", "week_start"], periods)

    def _merge_totals(self, totals: DataFrame, name: str, keys: list[str], periods: list[str]) -> None:
        merge_into(totals.sparkSession, totals, f"{self.folder}/{name}", keys, keys[-1], self.granularity, within=periods)


def run_lab_stream(
    stream: DataFrame, sink: LabStreamSink, checkpoint: str, until_caught_up: bool = True
):
    """Start the stream into ``sink`` with its checkpoint; with ``until_caught_up`` process
    what has landed and stop (``availableNow``), otherwise keep running."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
