"""Column expressions: native Spark functions, so they stay inside whole-stage codegen."""

from sitrep.functions.dates import (
    as_date,
    format_date,
    parse_date_prefix,
    parse_report_timestamp,
    week_label,
    week_start,
)
from sitrep.functions.numbers import (
    negatives_per_positive,
    per_capita,
    relative_change,
    round_half_even,
    safe_ratio,
)

__all__ = [
    "as_date",
    "format_date",
    "negatives_per_positive",
    "parse_date_prefix",
    "parse_report_timestamp",
    "per_capita",
    "relative_change",
    "round_half_even",
    "safe_ratio",
    "week_label",
    "week_start",
]
