"""Small hand-made inputs: invented jurisdictions, counts and dates, built for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sitrep.sources.lab_feed import LAB_SCHEMA, usable_rows
from sitrep.sources.tables import CASE_SCHEMA, POPULATION_SCHEMA, REGISTRY_SCHEMA, FACILITY_SCHEMA


def lab_raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw feed rows from (jurisdiction, 'YYYY-MM-DD', tests, positives, percent) tuples."""
    out = []
    for i, (j, d, t, p, pct) in enumerate(rows):
        out.append((1000 + i, f"{d}, 08:30:00", j, f"{j} lab", t, p, pct, f"{d}, 09:00:00", None))
    return spark.createDataFrame(out, LAB_SCHEMA)


def lab_usable(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return usable_rows(lab_raw(spark, rows))


# H1: daily panel. Dates are in March 2021.
H1 = [
    ("Alberta", "2021-03-01", 1000, None, 2.25),
    ("Alberta", "2021-03-02", 200, 10, None),
    ("Alberta", "2021-03-04", 300, 7, None),
    ("Manitoba", "2021-03-02", 100, 4, None),
    ("Manitoba", "2021-03-03", -5, 1, None),
    ("Manitoba", "2021-03-04", 50, None, None),
    ("Yukon", "2021-03-01", 0, 0, None),
    ("Yukon", "2021-03-02", None, 2, 1.0),
    ("Yukon", "2021-03-03", 40, 1, None),
]

# H2: seven-day summary for run date 2021-03-10.
H2 = [
    ("Alberta", "2021-03-01", 999, 99, None),
    ("Alberta", "2021-03-02", 200, 10, None),
    ("Alberta", "2021-03-08", 300, 7, None),
    ("Alberta", "2021-03-09", 999, 99, None),
    ("Yukon", "2021-03-03", 40, 0, None),
    ("Yukon", "2021-03-03", -10, 0, None),
    ("Yukon", "2021-03-05", 20, 0, None),
]
H2_AS_OF = dt.date(2021, 3, 10)

# H3: weekly summary with cut-off 2021-01-23.
H3 = [
    ("Alberta", "2021-01-22", 999, 99, None),
    ("Alberta", "2021-01-23", 100, 10, None),
    ("Alberta", "2021-01-24", 200, 10, None),
    ("Alberta", "2021-01-30", 101, 5, None),
    ("Alberta", "2021-01-31", 400, 10, None),
    ("Alberta", "2021-02-13", 999, 99, None),
    ("Yukon", "2021-01-23", 10, 1, None),
    ("Yukon", "2021-01-25", 20, 1, None),
    ("Yukon", "2021-02-01", 50, 1, None),
]
H3_CUTOFF = dt.date(2021, 1, 23)


def population(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("Alberta", 4_000_000), ("Yukon", 40_000), ("Canada", 38_000_000)], POPULATION_SCHEMA
    )


def registry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [
            ("Alberta", "AB", 2),
            ("Yukon", "YT", 11),
            ("Repatriated travellers", "Repatriated travellers", 14),
            ("Canada", "CA", None),
        ],
        REGISTRY_SCHEMA,
    )


def facility(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("AB", 1, 1, 1, 1200, "x"), ("CA", 1, 1, 1, 1200, "x")], FACILITY_SCHEMA)


def cases(spark: SparkSession) -> DataFrame:
    """H4: case sheet rows (prname, date, numtotal, numtoday, numactive, numdeaths, numdeathstoday)."""
    rows = [
        ("Alberta", "2021-03-03", 134700, 400, 4600, 1900, 5),
        ("Alberta", "2021-03-04", 135000, 300, 4500, 1910, 10),
        ("Yukon", "2021-03-03", 72, 0, 0, 1, 0),
        ("Repatriated travellers", "2021-03-03", 13, 0, 0, 0, 0),
        ("Repatriated travellers", "2021-03-04", 13, 0, 0, 0, 0),
        ("Canada", "2021-03-03", 134785, 400, 4600, 1901, 5),
        ("Canada", "2021-03-04", 135085, 300, 4500, 1911, 10),
    ]
    out = [
        (i, n, dt.date.fromisoformat(d), None, tot, None, deaths, today, dtoday, active)
        for i, (n, d, tot, today, active, deaths, dtoday) in enumerate(rows)
    ]
    return spark.createDataFrame(out, CASE_SCHEMA)
