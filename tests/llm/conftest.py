"""A session that splits uneven joins even of small tables, to see whether a plan lets it."""

from __future__ import annotations

import pytest


@pytest.fixture
def split_joins(spark):
    """Counts the joins that Spark split, in the plan of a table that was already computed."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    for key, value in low.items():
        spark.conf.set(key, value)
    yield lambda table: table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("skew=true")
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
