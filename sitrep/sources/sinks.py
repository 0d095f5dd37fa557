"""Publishing tables: one folder per product, written atomically and at most once.

Every attempt to publish a product writes a folder of its own. Spark's file commit protocol
puts a ``_SUCCESS`` marker there only after every task of the write has committed, so the
folder with the marker is the product. An interrupted attempt is ignored, and nothing that
already exists is ever replaced or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Headered CSV that keeps leading and trailing spaces inside values (names may carry them).
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def published(spark: SparkSession, path: str) -> str | None:
    """The folder of the finished table of the product at ``path``; None while there is none."""
    fs, folder = hadoop_path(spark, path)
    attempts = sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []
    finished = (f"{path}/{name}" for name in attempts if fs.exists(hadoop_path(spark, f"{path}/{name}/_SUCCESS")[1]))
    return next(finished, None)


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to the new folder ``path`` as ``parquet`` or headered ``csv``; an error if it exists.

    Display headers such as ``Total cases, March 01, 2021`` are kept as column names
    in both formats.
    """
    if fmt == "csv":
        df.write.options(**CSV_OPTIONS).csv(path)
    else:
        df.write.format(fmt).save(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a published table back; ``csv`` needs the ``schema`` it was written with."""
    if fmt == "csv":
        reader = spark.read.options(**CSV_OPTIONS)
        return (reader.schema(schema) if schema is not None else reader).csv(path)
    return spark.read.format(fmt).load(path)


def publish_once(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the product at ``path`` unless that is finished; returns the finished table's folder."""
    spark = df.sparkSession
    if published(spark, path) is None:
        write_report(df, f"{path}/attempt-{uuid.uuid4().hex}", fmt)
    return published(spark, path)
