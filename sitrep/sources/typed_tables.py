"""Typed tables on shared storage: first ingest, in-place merges and dimension checks.

A typed table is a folder of Parquet files partitioned by ``part_period``, the month
(``yyyy-MM``, the default) or the day (``yyyy-MM-dd``) of the row's date. Every write goes
to a new folder. The table's latest file under ``versions`` lists the folders that hold each
period, and appears by one rename after all data is written: readers see the table before
a write or after it, never in between, and a stopped write changes nothing.

A merge puts new rows beside their period's stored ones and rewrites only the periods that
hold an older version of a delivered row, so a row whose date was corrected moves. Delivered rows
that are stored already are left out. Replaying a delivery, or rerunning one after a stop,
yields the same table. Folders that no version in use lists may be deleted by hand.

Months suit batch deliveries; on a very large table with frequent corrections, day periods
keep each merge's rewrite to the days it corrects.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitrep.session import staged
from sitrep.sources.sinks import hadoop_path

PART = "part_period"
NO_PERIOD = "__HIVE_DEFAULT_PARTITION__"
GRANULARITY = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}
#: A period in this many folders is rewritten into one by the next merge that adds to it.
FOLDERS_PER_PERIOD = 32


def period_of(date_col, granularity: str = "month"):
    """The partition value of a date: its month or its day as text."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(col, GRANULARITY[granularity])


def _version(spark: SparkSession, path: str, number: int) -> dict:
    """Content of a version: the row schema and the folders of each period."""
    fs, file = hadoop_path(spark, f"{path}/versions/{number}")
    stream = fs.open(file)
    try:
        version = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    # Versions written before periods could have several folders name the only one as text.
    version["folders"] = {p: [f] if isinstance(f, str) else f for p, f in version["folders"].items()}
    return version


def _latest_version(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Number and content of the latest version; 0 and None before the first."""
    fs, folder = hadoop_path(spark, f"{path}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    latest = max((int(n) for n in names if n.isdigit()), default=0)
    return latest, _version(spark, path, latest) if latest else None


def _write_version(spark: SparkSession, df: DataFrame, path: str, number: int, kept: dict[str, list[str]]) -> None:
    """Write ``df``, which has its period, beside the folders ``kept``, then make both the version ``number``."""
    written = f"written={uuid.uuid4().hex}"
    df.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{path}/{written}")
    fs, folder = hadoop_path(spark, f"{path}/{written}")
    names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
    new = {n.partition("=")[2]: f"{written}/{n}" for n in names if n.startswith(f"{PART}=")}
    folders = kept | {period: [*kept.get(period, []), folder] for period, folder in new.items()}
    _switch(spark, path, number, {"schema": df.drop(PART).schema.jsonValue(), "folders": folders})


def _switch(spark: SparkSession, path: str, number: int, version: dict) -> None:
    """Make ``version`` the table's latest by one rename; an error if another writer took its number."""
    fs, draft = hadoop_path(spark, f"{path}/versions/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(version).encode()))
    stream.close()
    _, final = hadoop_path(spark, f"{path}/versions/{number}")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{path}: another writer made version {number} first")


def _read_periods(spark: SparkSession, path: str, version: dict, periods: Iterable[str]) -> DataFrame:
    schema = T.StructType.fromJson(version["schema"]).add(PART, T.StringType())
    folders = [f for p in periods for f in version["folders"].get(p, [])]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{f}" for f in folders]).select(schema.names)


def write_typed(df: DataFrame, path: str, date_col: str | Column, granularity: str = "month") -> None:
    """Write ``df`` as the whole typed table at ``path`` (replacing any previous one)."""
    spark = df.sparkSession
    _write_version(spark, df.withColumn(PART, period_of(date_col, granularity)), path, _latest_version(spark, path)[0] + 1, {})


def read_typed(spark: SparkSession, path: str, with_period: bool = False) -> DataFrame:
    """The latest version of a typed table, without its partition column unless ``with_period``."""
    number, version = _latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no typed table at {path}")
    table = _read_periods(spark, path, version, version["folders"])
    return table if with_period else table.drop(PART)


def newest_per_key(df: DataFrame, keys: Sequence[str], newest: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by the columns ``newest`` (NULL is least), ties settled by the other columns.

    The choice depends on the rows alone, so every evaluation of the plan makes the same one.
    """
    rest = [c for c in df.columns if c not in keys and c not in newest]
    if not newest and not rest:
        return df.distinct()
    best = df.groupBy(*keys).agg(F.max(F.struct(*newest, *rest)).alias("_row"))
    return best.select(*keys, "_row.*").select(df.columns)


def _content(df: DataFrame, keys: Sequence[str]) -> Column:
    """A hash of a row's columns other than its ``keys``. Spark's hash passes over NULLs, so each is told apart by a flag."""
    rest = [F.col(c) for c in sorted(df.columns) if c not in keys and c != PART]
    return F.xxhash64(F.lit(0), *[part for c in rest for part in (c.isNull(), c)])


def merge_into(
    spark: SparkSession,
    delivery: DataFrame,
    path: str,
    keys: Sequence[str],
    date_col: str,
    granularity: str = "month",
    newest: Sequence[str] = (),
    within: Sequence[str] | None = None,
) -> None:
    """Upsert ``delivery`` into the typed table at ``path``, which has each of ``keys`` once.

    Present keys take the delivered row, new keys are inserted, nothing is deleted. Where the
    delivery has several rows of one key, the greatest by the columns ``newest`` counts.
    Creates the table when it does not exist yet. Of the stored rows only keys, periods and a hash
    are compared with the delivery. What it adds or changes is written first: the touched periods
    and the merged rows must come from one copy of it. Only the names of the touched periods,
    bounded by the calendar, pass through the driver.

    Where ``date_col`` is one of ``keys``, a stored row of a delivered key lies in that row's own period.
    A caller who knows the delivery's periods can name them in ``within``; no others are read then.
    """
    if within is not None and date_col not in keys:
        raise ValueError(f"rows can move between periods, since {date_col} is not a key")
    delivered = newest_per_key(delivery, keys, newest).withColumn(PART, period_of(date_col, granularity))
    number, version = _latest_version(spark, path)
    if version is None:
        _write_version(spark, delivered, path, 1, {})
        return
    folders = version["folders"]
    stored = _read_periods(spark, path, version, folders if within is None else within)
    known = stored.select(*keys, F.col(PART).alias("_old_period"), _content(stored, keys).alias("_old_content"))
    compared = delivered.join(known, list(keys), "left")
    is_new = F.col("_old_content").isNull()
    changes = staged(
        compared.where(is_new | (F.col("_old_content") != _content(delivered, keys)))
        .withColumn("_replaces", ~is_new)
        .drop("_old_content")
    )
    replacing = changes.where("_replaces")
    periods = changes.select(PART, F.lit(False)).union(replacing.select("_old_period", F.lit(True))).distinct().collect()
    rewritten = {p or NO_PERIOD for p, replaced in periods if replaced or len(folders.get(p or NO_PERIOD, [])) >= FOLDERS_PER_PERIOD}
    merged = changes.select(*stored.columns)
    if rewritten:
        current = _read_periods(spark, path, version, rewritten)
        merged = current.join(replacing.select(*keys), list(keys), "left_anti").select(*stored.columns).unionByName(merged)
    _write_version(spark, merged, path, number + 1, {p: f for p, f in folders.items() if p not in rewritten})


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the typed table's latest version, 0 before the first."""
    return _latest_version(spark, path)[0]


def rows_changed_since(spark: SparkSession, path: str, number: int) -> tuple[DataFrame, DataFrame]:
    """Rows of every period written to since version ``number``, as they were then and as they are now.

    Periods whose folders both versions share are not read.
    """
    _, now = _latest_version(spark, path)
    then = _version(spark, path, number) if number else {"schema": now["schema"], "folders": {}}
    changed = [p for p in now["folders"] | then["folders"] if now["folders"].get(p) != then["folders"].get(p)]
    return _read_periods(spark, path, then, changed).drop(PART), _read_periods(spark, path, now, changed).drop(PART)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail if two rows share ``keys``; returns ``df`` unchanged otherwise."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {tuple(dup[0][k] for k in keys)} appears {dup[0]['count']} times")
    return df
