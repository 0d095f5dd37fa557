"""Window operators over entity-by-date panels.

Every window here is partitioned by an entity key, or runs over a table whose size is
bounded by the calendar (one row per date). Two operators need an order over a whole
table of entities, global numbering and carrying a value across entities; both run as
a range-partitioned scan plus a prefix over per-partition summaries, never as a
window without ``partitionBy``, which would pull the whole table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitrep.functions._cols import ColumnOrName, col_of
from sitrep.session import cut_lineage

_PART = "_range_part"


def _n_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned once and written with each row's partition number.

    Range limits come from a sample and may differ between two runs of the same plan, so
    everything that uses the partition numbers must read this one copy.
    """
    return cut_lineage(df.repartitionByRange(_n_parts(df), *order).withColumn(_PART, F.spark_partition_id()))


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], cols: dict[str, str]
) -> DataFrame:
    """Running sums per key in ``order``, NULL terms counted as 0.

    ``cols`` maps output names to the columns summed. Use on tables with few rows per
    key (one per date); ``plans.daily_panel`` splits hot keys by day first.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.coalesce(F.sum(F.coalesce(col_of(src), F.lit(0))).over(w), F.lit(0)) for out, src in cols.items()})


def fill_forward(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], cols: Sequence[str], across_keys: bool = False
) -> DataFrame:
    """Replace NULLs in ``cols`` by the last non-NULL value before them in ``order``.

    Per key by default. With ``across_keys`` a key whose first rows are NULL takes
    the last value of the keys before it (in key order), the way a fill down a table
    sorted by key behaves; that carry runs on one row per key
    (``carry_across_keys``), never as a window over the whole table.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    if not across_keys:
        return filled
    last_per_key = filled.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*[col_of(o) for o in order]))).alias(c) for c in cols]
    )
    carried = carry_across_keys(last_per_key, list(keys), list(cols)).select(*keys, *[f"{c}_carried" for c in cols])
    return filled.join(carried, list(keys), "left").withColumns(
        {c: F.coalesce(F.col(c), F.col(f"{c}_carried")) for c in cols}
    ).drop(*[f"{c}_carried" for c in cols])


def number_periods(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str = "period_no") -> DataFrame:
    """Number each key's rows 1.. in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def period_change(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], cols: dict[str, str]) -> DataFrame:
    """Relative change of each column against the key's previous row: ``(this - last) / last``.

    ``cols`` maps output names to the columns compared; NULL on a key's first row
    and where the previous value is NULL or 0.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {out: F.try_divide(F.col(c) - F.lag(c).over(w), F.lag(c).over(w).cast("double")) for out, c in cols.items()}
    )


def last_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int, rank_col: str | None = None
) -> DataFrame:
    """Rows ranked 1..n per group, 1 being the last in ``order``.

    ``order`` is given ascending; the rank counts from its end. Spark plans this as a
    ``WindowGroupLimit`` that drops rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*[col_of(o).desc() for o in order])
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def label_latest(df: DataFrame, keys: Sequence[str], index: str, this: str = "thisweek", last: str = "lastweek") -> Column:
    """``this`` on each group's highest ``index``, ``last`` elsewhere."""
    top = F.max(index).over(Window.partitionBy(*keys))
    return F.when(F.col(index) == top, F.lit(this)).otherwise(F.lit(last))


def number_dates(dates: DataFrame, date: str, name: str) -> DataFrame:
    """Number the distinct values of ``date`` 1..n in order.

    For calendar tables only: one row per distinct date, so the table is bounded by
    the span of the data (about 366 rows a year), and a single ordered window over
    it is cheaper than a distributed numbering.
    """
    distinct = dates.select(date).where(F.col(date).isNotNull()).distinct()
    return distinct.withColumn(name, F.row_number().over(Window.orderBy(date)))


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Number every row 1..n in ``order`` over the whole table, distributed.

    The table is range-partitioned on ``order``; each partition numbers its rows, and
    a prefix sum of the per-partition counts (one row per partition) gives each
    partition its offset. ``order`` should be total, or ties are numbered arbitrarily.
    """
    order_cols = [col_of(o) for o in order]
    ranged = _in_ranges(df, order_cols)
    local = ranged.withColumn("_local_no", F.row_number().over(Window.partitionBy(_PART).orderBy(*order_cols)))
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(_PART, "_offset")
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("_offset") + F.col("_local_no")).cast("int"))
        .drop(_PART, "_offset", "_local_no")
    )


def carry_across_keys(df: DataFrame, order: Sequence[ColumnOrName], cols: Sequence[str], suffix: str = "_carried") -> DataFrame:
    """For each row, the last non-NULL value of each of ``cols`` on an *earlier* row in ``order``.

    Adds ``<col><suffix>`` columns; NULL where no earlier row has a value. ``order``
    runs over the whole table (it is meant for one row per entity), and is evaluated
    as a distributed prefix scan: range partitions carry within themselves, and the
    last value of every earlier partition fills the start of the next.
    """
    order_cols = [col_of(o) for o in order]
    ranged = _in_ranges(df, order_cols)
    within = Window.partitionBy(_PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(within) for c in cols})
    order_struct = F.struct(*order_cols)
    part_last = ranged.groupBy(_PART).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_pl_{c}") for c in cols]
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    part_carry = part_last.select(
        _PART, *[F.last(f"_pl_{c}", ignorenulls=True).over(before).alias(f"_pc_{c}") for c in cols]
    )
    out = local.join(F.broadcast(part_carry), _PART, "left")
    return out.withColumns({f"{c}{suffix}": F.coalesce(F.col(f"_in_{c}"), F.col(f"_pc_{c}")) for c in cols}).drop(
        _PART, *[f"_in_{c}" for c in cols], *[f"_pc_{c}" for c in cols]
    )
