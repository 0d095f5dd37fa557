"""Row-level repair of submissions and date filters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitrep.functions import as_date, round_half_even, safe_ratio, week_start
from sitrep.functions._cols import ColumnOrName, col_of
from sitrep.operators.aggregates import column_max


def snake_case(name: str) -> str:
    """``Report.Date`` -> ``report_date``; ``# Deaths in LTC`` -> ``deaths_in_ltc``."""
    words = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    return re.sub(r"[^0-9a-zA-Z]+", "_", words).strip("_").lower()


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case.

    Run it first on exported files: Spark would read a dot in a header such as
    ``Report.Date`` as access to a struct field.
    """
    return df.toDF(*[snake_case(c) for c in df.columns])


def imputed_count(count: ColumnOrName, total: ColumnOrName, percent: ColumnOrName) -> Column:
    """The reported count, else ``round(total * percent / 100)`` (ties to even)."""
    t, p = col_of(total).cast("double"), col_of(percent).cast("double")
    return F.coalesce(col_of(count), F.rint(t * p / F.lit(100.0)).cast("long"))


def imputed_percent(percent: ColumnOrName, count: ColumnOrName, total: ColumnOrName) -> Column:
    """The reported percent, else ``round(count / total * 100, 3)``; NULL for a 0 total."""
    return F.coalesce(col_of(percent), round_half_even(safe_ratio(count, total) * F.lit(100.0), 3))


def clamped_percent(percent: ColumnOrName, total: ColumnOrName, count: ColumnOrName) -> Column:
    """0 when either count is negative, NULL when that is unknown, else ``percent``.

    ``when(cond, 0).when(~cond, x)`` keeps the third, unknown, case NULL, unlike
    ``otherwise`` or ``greatest``.
    """
    neg = (col_of(total) < 0) | (col_of(count) < 0)
    return F.when(neg, F.lit(0.0)).when(~neg, col_of(percent))


def non_negative(x: ColumnOrName) -> Column:
    """Negative corrections become 0; NULL stays NULL."""
    c = col_of(x)
    return F.when(c < 0, F.lit(0).cast("long")).otherwise(c)


def flag_and_zero_gaps(df: DataFrame, probe: str, cols: Sequence[str], flag: str) -> DataFrame:
    """``flag`` = 1 where ``probe`` is NULL (else NULL); there every one of ``cols`` becomes 0."""
    gap = F.col(probe).isNull()
    return df.withColumn(flag, F.when(gap, F.lit(1))).withColumns(
        {c: F.when(gap, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in cols}
    )


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values of ``col`` by ``mapping``; unmatched values stay as they are."""
    return df.replace(dict(mapping), subset=[col])


def text_dates_between(df: DataFrame, text: str, first, last=None) -> DataFrame:
    """Rows whose ``text`` starts with a ``yyyy-MM-dd`` date from ``first`` to ``last`` (open if not given).

    Such text sorts as its date does, so Parquet can skip row groups by this filter, which it
    can't by one on the parsed date. Use it beside that one.
    """
    df = df.where(F.col(text) >= F.date_format(first, "yyyy-MM-dd"))
    return df if last is None else df.where(F.col(text) < F.date_format(F.date_add(last, 1), "yyyy-MM-dd"))


def as_of_window(df: DataFrame, date: str, as_of, days: int = 7, lag: int = 1) -> DataFrame:
    """Rows dated ``as_of - days - lag`` .. ``as_of - lag - 1``: the reporting week
    that ended before the run date, leaving ``lag`` days for late reports."""
    a = as_date(as_of)
    return df.where(F.col(date).between(F.date_sub(a, days + lag), F.date_sub(a, lag + 1)))


def trailing_days(df: DataFrame, date: str, days: int = 30) -> DataFrame:
    """Rows from the table's latest ``date`` minus ``days`` through that date."""
    return df.where(F.col(date) >= F.date_sub(column_max(df, date), days))


def latest_snapshot(df: DataFrame, date: str, offset_days: int = 0) -> DataFrame:
    """Rows on the table-wide latest date (or ``offset_days`` before it)."""
    latest = column_max(df, date)
    return df.where(F.col(date) == (F.date_sub(latest, offset_days) if offset_days else latest))


def complete_weeks(df: DataFrame, date: str, start=None) -> DataFrame:
    """Drop the week holding the latest date (complete or not) and dates before ``start``."""
    out = df.where(F.col(date) < week_start(column_max(df, date)))
    return out if start is None else out.where(F.col(date) >= as_date(start))
