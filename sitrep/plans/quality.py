"""Data-quality reports published beside each run: rule counts and name alignment.

Each rule report has exactly one row per rule, with a count of 0 allowed, so a run's
report always has the same shape. Counts come from a single pass of conditional sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitrep.functions import parse_date_prefix
from sitrep.sources.tables import CASE_COLUMNS, distinct_cases

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _rule_rows(counts: DataFrame, rules: list[str]) -> DataFrame:
    return counts.unpivot([], rules, "rule", "failing_rows").select("rule", F.col("failing_rows").cast("long"))


def _flag(cond: Column) -> Column:
    """1 where ``cond`` is true; a NULL comparison does not meet a rule."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def lab_feed_validation(raw: DataFrame) -> DataFrame:
    """Rows of the raw lab feed breaking each rule the reports depend on, resends included.

    ``resent_row`` counts copies beyond the first of each submission id: rows less distinct ids,
    from a second scan of that column alone, so that the other counts need no shuffle by id.
    """
    tests, pos, pct, jur = (
        F.col("tests_performed"),
        F.col("positive_test_results"),
        F.col("percent_positive_test_results"),
        F.col("jurisdiction"),
    )
    rules = {
        "null_jurisdiction": jur.isNull(),
        "bad_report_date": parse_date_prefix("report_date").isNull(),
        "null_tests": tests.isNull(),
        "negative_tests": tests < 0,
        "negative_positives": pos < 0,
        "percent_only": pos.isNull() & pct.isNotNull(),
        "no_positives_or_percent": pos.isNull() & pct.isNull(),
        "percent_out_of_range": (pct < 0) | (pct > 100),
        "positives_exceed_tests": pos > tests,
        "padded_jurisdiction": jur != F.regexp_replace(jur, _EDGE_SPACE, ""),
    }
    *before, last = rules
    names = [*before, "resent_row", last]
    distinct_ids = raw.select("submission_id").distinct().agg(F.count(F.lit(1))).scalar()
    sums = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.coalesce(F.sum(_flag(c)), F.lit(0)).alias(n) for n, c in rules.items()])
    return _rule_rows(sums.withColumn("resent_row", F.col("_rows") - distinct_ids), names)


def case_sheet_validation(cases: DataFrame) -> DataFrame:
    """Case-sheet rows breaking consistency rules: repeats, negative counts, broken running totals, missing days.

    ``total_break`` and ``deaths_break`` compare a row with the same jurisdiction's
    row on the latest earlier date; ``missing_day`` counts dates between a
    jurisdiction's first and last with no row.
    """
    repeats = cases.groupBy(*CASE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_extra")).agg(
        F.coalesce(F.sum("_extra"), F.lit(0)).alias("repeated_row")
    )
    rows = distinct_cases(cases)
    w = Window.partitionBy("prname").orderBy("date")
    checked = rows.select(
        "prname",
        "date",
        _flag(F.col("numtoday") < 0).alias("negative_new_cases"),
        _flag(F.col("numdeathstoday") < 0).alias("negative_new_deaths"),
        _flag(F.col("numtotal") != F.lag("numtotal").over(w) + F.col("numtoday")).alias("total_break"),
        _flag(F.col("numdeaths") != F.lag("numdeaths").over(w) + F.col("numdeathstoday")).alias("deaths_break"),
        _flag(F.col("numactive") != F.col("numtotal") - F.col("numrecover") - F.col("numdeaths")).alias("active_mismatch"),
    )
    per_entity = checked.groupBy("prname").agg(
        *[F.sum(c).alias(c) for c in ("negative_new_cases", "negative_new_deaths", "total_break", "deaths_break", "active_mismatch")],
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).alias("missing_day"),
    )
    names = ["negative_new_cases", "negative_new_deaths", "total_break", "deaths_break", "active_mismatch", "missing_day"]
    totals = per_entity.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
    return _rule_rows(repeats, ["repeated_row"]).unionByName(_rule_rows(totals, names))


def normalized_name(name: Column) -> Column:
    """Name with edge white space removed, inner runs made one space, upper-cased."""
    return F.upper(F.regexp_replace(F.regexp_replace(name, _EDGE_SPACE, ""), r"(?U)\s+", " "))


def name_alignment_report(
    lab: DataFrame, cases: DataFrame, population: DataFrame, registry: DataFrame, facility: DataFrame
) -> DataFrame:
    """Every jurisdiction name or code in any source, where it occurs, and whether it clashes.

    A clash is another distinct string with the same normalized form: names that fail
    to join only because of spacing or case.
    """
    sources = {
        "in_lab": lab.select(F.col("jurisdiction").alias("name")),
        "in_cases": cases.select(F.col("prname").alias("name")),
        "in_population": population.select(F.col("jurisdiction").alias("name")),
        "in_registry": registry.select(F.col("jurisdiction").alias("name")),
        "as_code": registry.select(F.col("code").alias("name")),
        "in_facility": facility.select(F.col("code").alias("name")),
    }
    flags = list(sources)
    tagged = None
    for flag, df in sources.items():
        part = df.where(F.col("name").isNotNull()).distinct().select(
            "name", *[F.lit(f == flag).alias(f) for f in flags]
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    names = tagged.groupBy("name").agg(*[F.max(f).alias(f) for f in flags])
    names = names.withColumn("normalized", normalized_name(F.col("name")))
    return names.withColumn("clash", F.count(F.lit(1)).over(Window.partitionBy("normalized")) > 1)
