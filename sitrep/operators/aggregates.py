"""Aggregations with report semantics.

Reports add counts *strictly*: one unknown term makes the sum unknown, where Spark's
``sum`` skips NULLs. Strict sums are partial-aggregation friendly (a sum and two
counts), so they stay map-side combined and never gather a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitrep.functions._cols import ColumnOrName, col_of


def strict_sum(x: ColumnOrName, zero_when_empty: bool = False) -> Column:
    """Sum that is NULL when any term is NULL.

    ``zero_when_empty`` gives 0 for an empty input, the way a total over no members
    is 0.
    """
    c = col_of(x)
    total = F.sum(c)
    if zero_when_empty:
        total = F.coalesce(total, F.lit(0))
    return F.when(F.count(c) == F.count(F.lit(1)), total)


def summarise_totals(df: DataFrame, keys: Sequence[str], cols: Sequence[str], count_name: str = "n") -> DataFrame:
    """Row count and strict sums of ``cols`` per group of ``keys``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *[strict_sum(c).alias(c) for c in cols])


def grand_total(df: DataFrame, cols: Sequence[str], key: str, label: str) -> DataFrame:
    """One total row labelled ``label`` in column ``key``: strict sums of ``cols``, 0 over no rows.

    Always exactly one row, even for an empty input (a rollup would give none).
    """
    return df.agg(*[strict_sum(c, zero_when_empty=True).alias(c) for c in cols]).select(
        F.lit(label).alias(key), *cols
    )


def column_max(df: DataFrame, col: str) -> Column:
    """The table-wide maximum of ``col`` as a scalar subquery (NULLs skipped).

    Used inside filters and projections of other plans; Spark runs it once and the
    value never passes through Python.
    """
    return df.agg(F.max(col)).scalar()


def period_labels(df: DataFrame, index: str, label: str, start: str, offsets: Sequence[int] = (0, 1)) -> DataFrame:
    """Labels of the latest period and of earlier ones, as one row of columns ``label_<offset>``.

    The latest period is the one with the highest ``index``, the later of equal ones; entities may
    number their periods differently, so the ones before it follow from their ``start``. NULL where
    no row has a period that early. One entry per period of the calendar is gathered.
    """
    periods = df.where(F.col(start).isNotNull()).groupBy(F.col(start).alias("_start")).agg(
        F.max(index).alias("_index"), F.max(label).alias("_label")
    )
    found = periods.agg(
        F.sort_array(F.collect_list(F.struct("_start", "_label")), asc=False).alias("_periods"),
        F.max(F.struct("_index", "_start")).alias("_top"),
    )
    upto = F.filter("_periods", lambda p: p["_start"] <= F.col("_top._start"))
    return found.select(*[F.try_element_at(upto, F.lit(offset + 1))["_label"].alias(f"label_{offset}") for offset in offsets])
