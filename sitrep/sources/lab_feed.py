"""The lab-test feed: declared schema, usable rows, quarantine and the typed table.

A submission is *usable* when it names a jurisdiction and characters 1-10 of its
report date form a valid date. The typed table keeps each usable submission once;
a resent submission repeats its id and its whole row, a corrected one repeats its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitrep.functions import parse_date_prefix, parse_report_timestamp
from sitrep.operators.cleaning import imputed_count
from sitrep.operators.windows import last_n_per_group
from sitrep.sources.exports import read_exports
from sitrep.sources.typed_tables import merge_into

LAB_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("report_date", T.StringType()),
        T.StructField("jurisdiction", T.StringType()),
        T.StructField("submitted_by", T.StringType()),
        T.StructField("tests_performed", T.LongType()),
        T.StructField("positive_test_results", T.LongType()),
        T.StructField("percent_positive_test_results", T.DoubleType()),
        T.StructField("latest_update_date", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

TYPED_COLUMNS = [
    "submission_id",
    "jurisdiction",
    "submitted_by",
    "report_day",
    "report_ts",
    "update_day",
    "tests_performed",
    "positive_test_results",
    "percent_positive_test_results",
]


#: Without these, no row of an export can be placed in a report.
REQUIRED_COLUMNS = ["submission_id", "report_date", "jurisdiction"]


def read_lab_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw feed with the declared schema (no inference); ``fmt`` is ``parquet`` or ``csv``.

    CSV exports, a file or a folder of files, have their columns by name in any order and in
    plain or display form (``report_date``, ``Report.Date``); see ``exports.read_exports``.
    """
    if fmt == "csv":
        return read_exports(spark, path, LAB_SCHEMA, REQUIRED_COLUMNS)
    return spark.read.schema(LAB_SCHEMA).format(fmt).load(path)


def is_usable(raw: DataFrame):
    return F.col("jurisdiction").isNotNull() & parse_date_prefix("report_date").isNotNull()


def with_typed_columns(raw: DataFrame) -> DataFrame:
    """Adds ``report_day``, ``report_ts`` and ``update_day`` parsed from the text columns."""
    return raw.withColumn("report_day", parse_date_prefix("report_date")).withColumns(
        {
            "report_ts": parse_report_timestamp("report_date", "report_day"),
            "update_day": parse_date_prefix("latest_update_date"),
        }
    )


def usable_rows(raw: DataFrame) -> DataFrame:
    """Usable submissions with typed dates, resends *included*.

    Report products that add up rows as they arrive use this; ``ingest`` keeps each
    submission once.
    """
    return with_typed_columns(raw).where(F.col("jurisdiction").isNotNull() & F.col("report_day").isNotNull())


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be placed in a report, kept whole for inspection."""
    return raw.where(~F.coalesce(is_usable(raw), F.lit(False)))


def ingest(raw: DataFrame) -> DataFrame:
    """The typed submissions table: one row per usable ``submission_id``.

    Of several versions of a submission the one updated last stays; one without an update
    date counts as the oldest. Resends are dropped with a shuffle on the id, which is uniform,
    so no hot jurisdiction concentrates in one task. The free-text notes are not carried.
    """
    clock = F.right("latest_update_date", F.lit(8)).alias("_update_clock")
    rows = usable_rows(raw).select(*TYPED_COLUMNS, clock)
    return last_n_per_group(rows, ["submission_id"], ["update_day", "_update_clock"], 1).select(*TYPED_COLUMNS)


def with_imputed_positives(df: DataFrame, out: str = "positives") -> DataFrame:
    """``out`` = reported positives, else ``round(tests * percent / 100)``; no clamping."""
    return df.withColumn(
        out, imputed_count("positive_test_results", "tests_performed", "percent_positive_test_results")
    )


def merge_delivery(spark: SparkSession, delivery: DataFrame, table: str, granularity: str = "month") -> None:
    """Merge a raw delivery of the feed into the typed table at ``table`` by ``submission_id``.

    The delivery is typed the same way as a first ingest (usable rows, the latest version of
    each id); a delivered id replaces the stored row, a new id is inserted, none is deleted.
    """
    merge_typed_delivery(spark, ingest(delivery), table, granularity)


def merge_typed_delivery(spark: SparkSession, delivery: DataFrame, table: str, granularity: str = "month") -> None:
    """``merge_delivery`` for rows that have the typed table's columns already."""
    merge_into(spark, delivery.select(*TYPED_COLUMNS), table, ["submission_id"], "report_day", granularity, ["update_day"])
