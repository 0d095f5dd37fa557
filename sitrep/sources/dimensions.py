"""Small lookup tables (population, codes, facility sheets) with their uniqueness checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitrep.sources.tables import SCHEMAS
from sitrep.sources.typed_tables import assert_unique


def load_dimension(spark: SparkSession, path: str, name: str, key: str) -> DataFrame:
    """Read dimension ``name`` with its declared schema and fail if ``key`` repeats."""
    dim = spark.read.schema(SCHEMAS[name]).parquet(path)
    assert_unique(dim, [key], name)
    return dim
