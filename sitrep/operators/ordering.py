"""Display order of report rows.

A report sorts its entities by a configured rank (the code registry's
``display_order``); unranked names follow by name, and the national total is always
last. The rank is emitted as a ``row_order`` column, because a written table keeps
no row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitrep.operators.windows import number_rows

TOTAL_LABEL = "Canada"


def level_rank(col: str, levels: Sequence[str]) -> Column:
    """Position of ``col`` in a fixed list of levels, 1-based; NULL if unlisted."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col)), F.lit(0))


def order_by_levels(df: DataFrame, col: str, levels: Sequence[str], out: str = "row_order") -> DataFrame:
    """Add ``out``, the rank of ``col`` in a fixed list of levels; unlisted values rank last (NULL).

    The fixed list stands in for a registry when a report has its own display order.
    Sort on ``out`` (nulls last) and then on ``col`` to display.
    """
    return df.withColumn(out, level_rank(col, levels))


def order_keys(name: str, display_order: str, total_label: str = TOTAL_LABEL) -> list[Column]:
    """Sort keys: ranked names first by rank then name, unranked by name, total last."""
    return [
        (F.col(name) == F.lit(total_label)).asc_nulls_last(),
        F.col(display_order).asc_nulls_last(),
        F.col(name).asc_nulls_last(),
    ]


def with_row_order(
    df: DataFrame,
    name: str,
    registry: DataFrame,
    out: str = "row_order",
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Add ``out``: 1..n over the distinct values of ``name`` in display order.

    ``registry`` has ``jurisdiction`` and ``display_order``; names absent from it
    count as unranked. The numbering runs over the distinct names (one row per
    entity), then joins back on the name.
    """
    names = df.select(F.col(name).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    ranks = registry.select(F.col("jurisdiction").alias("_name"), F.col("display_order").alias("_display_order"))
    ranked = number_rows(names.join(ranks, "_name", "left"), order_keys("_name", "_display_order", total_label), out)
    return df.join(ranked.select(F.col("_name").alias(name), out), name, "left")
