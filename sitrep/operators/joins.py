"""Joins: dimension enrichment, entity-by-date grids and scalar lookups.

Dimension tables (population, codes, facility sheets) grow with the number of
entities, so no join is hinted: Spark broadcasts a dimension whose measured size allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, cols: Sequence[str | Column]) -> DataFrame:
    """Left join ``cols`` of ``dim`` onto ``df`` where ``df[left_on] == dim[right_on]``.

    The dimension key must be unique (checked at load time); unmatched rows get NULLs.
    The right key is dropped; names are compared exactly.
    """
    right = dim.select(F.col(right_on).alias("_dim_key"), *cols)
    return df.join(right, df[left_on] == right["_dim_key"], "left").drop("_dim_key")


def expand_grid(entities: DataFrame, key: str, dates: DataFrame, date: str) -> DataFrame:
    """Every distinct ``key`` paired with every distinct ``date``.

    The date list is one entry per calendar day present, so its size is bounded by
    the span of the data, not its volume. It is gathered once into a sorted array (a
    scalar subquery) and exploded next to each entity, so the grid is generated in
    place on the entities' partitions; no pairing of rows across a join.
    """
    date_list = dates.where(F.col(date).isNotNull()).agg(F.sort_array(F.collect_set(date)).alias("_dates")).scalar()
    return entities.where(F.col(key).isNotNull()).select(key).distinct().select(key, F.explode(date_list).alias(date))


def lookup_scalar(dim: DataFrame, predicate: Column, value: str) -> Column:
    """One value from a dimension as a scalar subquery, e.g. the national population.

    NULL when no row matches; an error if several do.
    """
    return dim.where(predicate).select(value).scalar()
