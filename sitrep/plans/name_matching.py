"""Misspelt jurisdiction names mapped to the registry.

Comparing every spelling with every registry name would grow with the product of both. Two
texts that are at most k edits apart become equal after deleting at most k characters from
each, so spellings and names meet in an equality join on those shortened texts, and only names
that met are compared letter by letter.

A name has hundreds of shortened texts. Spark measures the names before they are shortened, so both
sides are first spread over all shuffle partitions, and the join asks for a sorted one: a
broadcast would pass every shortened text through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitrep.plans.quality import normalized_name


def _without_one(text: Column, first: Column | None = None) -> Column:
    """``text`` less one character at each place from ``first`` (counted from 1) on."""
    first = F.lit(1) if first is None else first
    places = F.when(F.length(text) >= first, F.sequence(first, F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))).alias("text")))


def _shortened(text: Column, edits: int) -> Column:
    """Hashes of ``text`` and of what is left of it after deleting up to ``edits`` characters, each once."""
    level = F.array(F.struct(F.lit(1).alias("place"), text.alias("text")))
    texts = level
    for _ in range(edits):
        level = F.flatten(F.transform(level, lambda t: _without_one(t["text"], t["place"])))
        texts = F.concat(texts, level)
    return F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t["text"])))


def _with_keys(forms: DataFrame, form: str, edits: int) -> DataFrame:
    """``forms`` once per shortened text of the column ``form``, whose hash is ``_key``."""
    tasks = int(forms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return forms.repartition(tasks, form).withColumn("_key", F.explode(_shortened(F.col(form), edits)))


def match_names(spellings: DataFrame, registry: DataFrame, edits: int = 2) -> DataFrame:
    """The registry name nearest to each distinct ``spelling``, at most ``edits`` characters away.

    Edits are insertions, deletions and replacements between names without regard to case and outer
    or repeated spaces. ``distance`` is the fewest to any registry name (NULL if none is near);
    ``match`` is that name, NULL if several are equally near. A spelling that is a registry name
    matches itself. NULL names on either side are left out.
    """
    asked = spellings.where(F.col("spelling").isNotNull()).select("spelling").distinct()
    names = registry.where(F.col("jurisdiction").isNotNull()).select(F.col("jurisdiction").alias("name")).distinct()
    asked_forms = asked.withColumn("_form", normalized_name(F.col("spelling")))
    name_forms = names.withColumn("_name_form", normalized_name(F.col("name")))
    met = _with_keys(asked_forms, "_form", edits).hint("merge").join(_with_keys(name_forms, "_name_form", edits), "_key")
    near = met.withColumn("distance", F.levenshtein("_form", "_name_form", edits)).where(F.col("distance") >= 0)
    itself = F.when(F.col("name") == F.col("spelling"), F.col("name"))
    best = (
        near.select("spelling", "name", "distance")
        .distinct()
        .groupBy("spelling", "distance")
        .agg(F.count(F.lit(1)).alias("names"), F.min("name").alias("name"), F.max(itself).alias("itself"))
        .groupBy("spelling")
        .agg(F.min(F.struct("distance", "names", "name", "itself")).alias("best"))
    )
    match = F.coalesce("best.itself", F.when(F.col("best.names") == 1, F.col("best.name")))
    return asked.join(best, "spelling", "left").select("spelling", match.alias("match"), F.col("best.distance").cast("int").alias("distance"))
