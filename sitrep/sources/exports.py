"""Exported CSV files read by column name.

Exports of one table may come from several systems: their files order the columns
differently, spell the headers differently, hold columns of their own or lack some. Spark
gives every file of a folder the columns of one of them, so the files are first grouped by
their header, and each group is read with its own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitrep.sources.sinks import hadoop_path

#: ``NA`` and unquoted blanks are missing; quoted text arrives unchanged, line breaks and outer spaces included.
READ_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADERS_AT_ONCE = 32


def header_key(name: str) -> str:
    """What a header is recognised by: its letters and digits, in lower case."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def _files(spark: SparkSession, path: str) -> list[str]:
    """The data files at ``path`` (a file or a folder), as Spark's readers would list them."""
    fs, root = hadoop_path(spark, path)
    if fs.getFileStatus(root).isFile():
        return [path]
    found, entries = [], fs.listFiles(root, True)
    while entries.hasNext():
        file = entries.next()
        inside = file.getPath().toString()[len(fs.makeQualified(root).toString()) :]
        if file.getLen() and not any(part.startswith(("_", ".")) for part in inside.split("/")):
            found.append(file.getPath().toString())
    return sorted(found)


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of ``file`` with text in it, unpacked if its name says that it is compressed."""
    jvm = spark.sparkContext._jvm
    fs, hpath = hadoop_path(spark, file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(hpath)
    stream = fs.open(hpath)
    try:
        unpacked = codec.createInputStream(stream) if codec is not None else stream
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(unpacked, "UTF-8"))
        line = reader.readLine()
        while line is not None and not line.strip():
            line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def _read_group(spark: SparkSession, files: list[str], schema: T.StructType, required: Sequence[str]) -> DataFrame:
    """Files with one header as ``schema``: columns by name, unknown ones ignored, missing ones NULL."""
    position: dict[str, int] = {}
    headers = spark.read.options(**READ_OPTIONS).csv(files[0]).columns
    for i, name in enumerate(headers):
        position.setdefault(header_key(name), i)
    lacking = [name for name in required if header_key(name) not in position]
    if lacking:
        raise ValueError(f"{files[0]} lacks columns {lacking}")
    text = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(headers))])
    rows = spark.read.schema(text).options(**READ_OPTIONS).csv(files)

    def column(field: T.StructField):
        at = position.get(header_key(field.name))
        value = F.lit(None) if at is None else F.col(f"c{at}")
        return value.try_cast(field.dataType).alias(field.name)

    return rows.select(*[column(f) for f in schema.fields])


def read_exports(spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """Every CSV file at ``path`` as one table with ``schema``, columns matched by their headers.

    Case, dots, spaces and underscores in headers don't matter. A value that doesn't fit its
    column's type is NULL, as is a column that a file lacks; a file without one of the
    ``required`` columns is an error. Headers can't hold line breaks. The driver lists the files,
    as Spark does for any folder, and reads one line of each, many at a time; the rows are
    read by one scan per distinct header.
    """
    files = _files(spark, path)
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        lines = list(pool.map(lambda file: _first_line(spark, file), files))
    groups: dict[str, list[str]] = defaultdict(list)
    for file, line in zip(files, lines):
        if line:
            groups[line].append(file)
    if not groups:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [_read_group(spark, group, schema, required) for group in groups.values()])
