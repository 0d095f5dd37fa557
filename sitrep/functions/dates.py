"""Date and week column expressions.

Submissions carry their report time as text, ``YYYY-MM-DD, HH:MM:SS``: the date is
characters 1-10 and the time characters 13-20. Weeks run Sunday to Saturday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitrep.functions._cols import ColumnOrName, col_of

DATE_PATTERN = "yyyy-MM-dd"
TIME_PATTERN = "H:mm:ss"


def as_date(value) -> Column:
    """A date literal from ``date``/``str``, or a Column passed through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def parse_date_prefix(text: ColumnOrName) -> Column:
    """The date in characters 1-10 of ``text``; NULL unless they form a valid ``yyyy-MM-dd``."""
    return F.try_to_date(F.substring(col_of(text), 1, 10), DATE_PATTERN)


def parse_report_timestamp(text: ColumnOrName, day: ColumnOrName, time_at: int = 13) -> Column:
    """``day`` plus the ``H:mm:ss`` time read from characters ``time_at`` to ``time_at + 7``.

    The result is a ``timestamp_ntz`` (wall clock, no zone). With a single space after
    the date, ``2021-03-01 14:05:00`` reads ``4:05:00``: the offset is fixed on purpose.
    NULL when the time text is not a valid time.
    """
    clock = F.try_to_timestamp(F.substring(col_of(text), time_at, 8), F.lit(TIME_PATTERN))
    offset = F.make_dt_interval(F.lit(0), F.hour(clock), F.minute(clock), F.second(clock).cast("decimal(18,6)"))
    return F.when(clock.isNotNull(), F.to_timestamp_ntz(F.date_format(col_of(day), DATE_PATTERN)) + offset)


def week_start(d: ColumnOrName) -> Column:
    """The Sunday on or before ``d``."""
    c = col_of(d)
    return F.date_sub(c, F.dayofweek(c) - 1)


def week_label(start: ColumnOrName, offset_weeks: int = 0) -> Column:
    """Short label of the Sunday-to-Saturday week starting on ``start``: ``Jan 31-6``.

    Month abbreviation and day of the first day, then the day of the last day; no year
    and no second month. ``offset_weeks=-1`` labels the week before.
    """
    s = F.date_add(col_of(start), 7 * offset_weeks) if offset_weeks else col_of(start)
    return F.concat(F.date_format(s, "MMM d"), F.lit("-"), F.dayofmonth(F.date_add(s, 6)).cast("string"))


def format_date(d: ColumnOrName, style: str) -> Column:
    """Display text for a date.

    ``long``: ``March 01, 2021`` (table headers); ``axis``: ``Mar-01`` (chart axes);
    ``stamp``: ``01MAR2021`` (run stamps).
    """
    c = col_of(d)
    if style == "long":
        return F.date_format(c, "MMMM dd, yyyy")
    if style == "axis":
        return F.date_format(c, "MMM-dd")
    if style == "stamp":
        return F.upper(F.date_format(c, "ddMMMyyyy"))
    raise ValueError(f"unknown date style {style!r}")
