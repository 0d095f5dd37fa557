"""Numeric column expressions: half-to-even rounding, guarded ratios and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitrep.functions._cols import ColumnOrName, col_of


def round_half_even(x: ColumnOrName, digits: int = 0) -> Column:
    """Round to ``digits`` places with ties to even (22.5 -> 22, 0.00125 -> 0.0012).

    ``rint`` rounds the scaled double to the nearest integer with ties to even, the
    same rule as IEEE arithmetic; Spark's ``round`` sends ties away from zero.
    """
    c = col_of(x)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: ColumnOrName, den: ColumnOrName, digits: int | None = None) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    r = F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
    return r if digits is None else round_half_even(r, digits)


def per_capita(x: ColumnOrName, population: ColumnOrName, per: int, digits: int | None = None) -> Column:
    """``x / population * per``: a rate per ``per`` people; NULL when population is 0 or NULL."""
    r = safe_ratio(x, population) * F.lit(float(per))
    return r if digits is None else round_half_even(r, digits)


def negatives_per_positive(tests: ColumnOrName, positives: ColumnOrName, digits: int | None = None) -> Column:
    """Negative tests per positive test, NULL when positives are NULL or 0."""
    t, p = col_of(tests), col_of(positives)
    return safe_ratio(t - p, p, digits)


def relative_change(this: ColumnOrName, last: ColumnOrName) -> Column:
    """``(this - last) / last``; NULL when ``last`` is NULL or 0."""
    t, last_ = col_of(this), col_of(last)
    return safe_ratio(t - last_, last_)
