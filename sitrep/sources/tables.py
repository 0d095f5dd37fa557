"""Reading the report inputs from a folder of tables, one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitrep.sources.lab_feed import LAB_SCHEMA

CASE_SCHEMA = T.StructType(
    [
        T.StructField("pruid", T.LongType()),
        T.StructField("prname", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("update", T.StringType()),
        T.StructField("numtotal", T.LongType()),
        T.StructField("numrecover", T.LongType()),
        T.StructField("numdeaths", T.LongType()),
        T.StructField("numtoday", T.LongType()),
        T.StructField("numdeathstoday", T.LongType()),
        T.StructField("numactive", T.LongType()),
    ]
)
CASE_COLUMNS = [f.name for f in CASE_SCHEMA.fields]

POPULATION_SCHEMA = T.StructType([T.StructField("jurisdiction", T.StringType()), T.StructField("population", T.LongType())])

FACILITY_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("facilities_with_outbreaks", T.LongType()),
        T.StructField("resident_cases", T.LongType()),
        T.StructField("staff_cases", T.LongType()),
        T.StructField("deaths_in_ltc", T.LongType()),
        T.StructField("as_of", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("jurisdiction", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("display_order", T.LongType()),
    ]
)

SCHEMAS = {
    "lab_submissions": LAB_SCHEMA,
    "case_counts": CASE_SCHEMA,
    "population": POPULATION_SCHEMA,
    "facility_deaths": FACILITY_SCHEMA,
    "jurisdiction_codes": REGISTRY_SCHEMA,
}

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def distinct_cases(cases: DataFrame) -> DataFrame:
    """Case rows with identical repeats counted once, NULL keys dropped.

    Repeats of a (prname, date) are identical copies, so deduplicating on the key is
    enough. The deduplication is a partial aggregate: copies collapse map-side
    before anything is shuffled, so even a large group of copies of one row costs
    one row per task. Windows and aggregates per ``prname`` then shuffle the distinct
    rows, at most one per jurisdiction and day.
    """
    keyed = cases.where(F.col("prname").isNotNull() & F.col("date").isNotNull())
    return keyed.dropDuplicates(["prname", "date"])
