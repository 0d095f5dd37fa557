"""Structured Streaming over the case sheet: the latest row per jurisdiction.

A streaming aggregation keeps, per jurisdiction, the row with the latest date
(``max_by``); its state is one row per jurisdiction. In ``update`` mode each batch
emits the jurisdictions whose latest row changed, and ``foreachBatch`` replaces those
rows in the result table. A row for an older date arriving later never wins the
``max_by``, so it cannot replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.sources.tables import CASE_COLUMNS, CASE_SCHEMA
from sitrep.sources.typed_tables import merge_into


def read_case_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CASE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def latest_rows(stream: DataFrame) -> DataFrame:
    """Per prname, its row with the latest date, as a streaming aggregation."""
    return (
        stream.where(F.col("prname").isNotNull() & F.col("date").isNotNull())
        .groupBy("prname")
        .agg(F.max_by(F.struct(*CASE_COLUMNS), "date").alias("_row"))
        .select("_row.*")
    )


class LatestRowSink:
    """Replaces the changed jurisdictions' rows in the result table, a typed table with one row each.

    A stopped batch leaves the table as it was, and a replayed one writes the same rows.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        merge_into(changed.sparkSession, changed.select(*CASE_COLUMNS), self.path, ["prname"], "date")


def run_case_stream(stream: DataFrame, path: str, checkpoint: str, until_caught_up: bool = True):
    writer = (
        latest_rows(stream)
        .writeStream.outputMode("update")
        .foreachBatch(LatestRowSink(path))
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
