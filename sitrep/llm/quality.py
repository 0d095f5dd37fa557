"""Documents worth training on: fixed rules first, then likeness to trusted text.

Words and word pairs are hashed into a fixed number of bins. A bin's weight is the logarithm of
how much oftener trusted documents have it than the whole corpus; a document's score is the mean
weight of its words and pairs, so long and short ones compare. A document is kept if it scores no
worse than nearly all trusted ones. Weights are whole numbers, so a score never depends on the
order of a sum. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"
#: Characters that are markup or filler rather than prose.
SYMBOL = "[#*$%&|<>]"
BINS = 1 << 14
#: One unit of a weight: a millionth of a natural logarithm.
UNIT = 1_000_000


@dataclass(frozen=True)
class QualityModel:
    """Bin weights in ``UNIT`` (comma-separated, ``BINS`` of them) and the least mean weight to keep."""

    weights: str
    least: float


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACE), "")


def _from(values: Column, first: int) -> Column:
    return F.slice(values, first, F.greatest(F.size(values) - (first - 1), F.lit(0)))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _pairs(hashes: Column) -> Column:
    """Hashes of neighbouring words, from the words' own."""
    return F.transform(_from(hashes, 2), lambda h, i: hashes[i].bitwiseXOR(F.shiftleft(h, 1)))


def _with_hashes(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with its words, their hashes and those of their pairs, each array finished before the next reads it."""
    return docs.withColumn("_words", _words(text)).withColumn("_hashes", _hashes(F.col("_words"))).withColumn("_pairs", _pairs(F.col("_hashes")))


def _bin(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BINS)).cast("int")


def _score(hashes: Column, pairs: Column, weights: str) -> Column:
    """Mean weight of a document's words and pairs; NULL without any."""
    table = F.split(F.lit(weights), ",").cast("array<long>")
    total = lambda found: F.aggregate(found, F.lit(0).cast("long"), lambda seen, h: seen + F.get(table, _bin(h)))
    return F.try_divide(total(hashes) + total(pairs), F.size(hashes) + F.size(pairs)) / F.lit(UNIT)


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    most_trusted: int = 200_000, kept_share: float = 0.995, fewest_words: int = 50,
) -> QualityModel:
    """Weights from all of ``docs`` and those of them whose ids are in ``trusted``.

    Half of the trusted documents, by a hash of their ids, count for the weights; the other half,
    which the weights have not seen, set the threshold: it keeps ``kept_share`` of those with
    ``fewest_words`` words or more. Of more than ``most_trusted`` ids, about so many are drawn by a hash of the id: a sample that
    stays the same and can be broadcast whatever the table's size. Without trusted documents nothing
    can be compared: all weights are 0 and every score passes. Only the weights, ``BINS``
    numbers, pass through the driver.
    """
    ids = trusted.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    share = F.least(F.lit(1.0), F.try_divide(F.lit(float(most_trusted)), ids.agg(F.count(F.lit(1))).scalar()))
    sample = F.broadcast(ids.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000_007)) < share * 1_000_000_007))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    fits = F.pmod(F.xxhash64("_id", F.lit("half")), F.lit(2)) == 0
    marked = texts.join(sample.where(fits).withColumn("_trusted", F.lit(1)), "_id", "left")
    hashed = _with_hashes(marked, F.col("_text"))
    bins = hashed.select("_trusted", F.explode(F.concat("_hashes", "_pairs")).alias("_hash"))
    counts = bins.groupBy(_bin(F.col("_hash")).alias("bin")).agg(F.count("_trusted").alias("trusted"), F.count(F.lit(1)).alias("all"))
    every = docs.sparkSession.range(BINS).select(F.col("id").alias("bin")).join(counts, "bin", "left").fillna(0)
    found = every.agg(
        F.sort_array(F.collect_list(F.struct("bin", "trusted", "all"))).alias("bins"), F.sum("trusted").alias("trusted"), F.sum("all").alias("all")
    )
    weight = lambda b: F.rint((F.log((b["trusted"] + 1) / (F.col("trusted") + BINS)) - F.log((b["all"] + 1) / (F.col("all") + BINS))) * UNIT)
    weights = F.when(F.col("trusted") > 0, F.transform("bins", weight)).otherwise(F.transform("bins", lambda b: F.lit(0.0)))
    text = found.select(F.array_join(weights.cast("array<long>"), ",")).first()[0]
    unseen = _with_hashes(texts.join(sample.where(~fits), "_id", "left_semi"), F.col("_text"))
    scores = unseen.select(F.when(F.size("_words") >= fewest_words, _score(F.col("_hashes"), F.col("_pairs"), text)).alias("score"))
    least = scores.agg(F.percentile("score", F.lit(1 - kept_share))).first()[0]
    return QualityModel(text, float("-inf") if least is None else least)


def _covered(starts: Column, width: int) -> Column:
    """How many places lie within ``width`` of one of the ascending ``starts``."""
    none = F.struct(F.lit(0).alias("total"), F.lit(-width).alias("last"))
    add = lambda seen, at: F.struct((seen["total"] + F.least(F.lit(width), at - seen["last"])).alias("total"), at.alias("last"))
    return F.aggregate(starts, none, add, lambda seen: seen["total"])


def judge_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text",
    fewest_words: int = 50, most_repeated_percent: int = 50,
) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``score`` and ``kept`` (replacing columns of those names).

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters that are markup or
    filler; ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in
    sequences of three that the text has more than once. A text fails the fixed rules with too few
    words or with too many repeated ones, and is kept if it passes them and scores at least as the model
    asks. NULL texts count as empty. Every row is judged by itself, repeated rows and ids alike.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    hashes, pairs, ordered = F.col("_hashes"), F.col("_pairs"), F.col("_ordered")
    triples = F.transform(_from(hashes, 3), lambda h, i: pairs[i].bitwiseXOR(F.shiftleft(h, 2)))
    some_repeat = F.size("_triples") > F.size(F.array_distinct("_triples"))
    by_hash = F.sort_array(F.arrays_zip(F.col("_triples").alias("hash"), F.sequence(F.lit(1), F.size("_triples")).alias("at")))
    is_same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    repeats = F.filter(ordered, lambda t, i: is_same(t, F.get(ordered, i - 1)) | is_same(t, F.get(ordered, i + 1)))
    measured = (
        _with_hashes(docs, F.col(text_col))
        .withColumns({"_lines": lines, "_triples": triples})
        .withColumn("_ordered", F.when(some_repeat, by_hash))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(_covered(F.sort_array(repeats["at"]), 3), F.lit(0)).cast("long"),
                "score": _score(hashes, pairs, model.weights),
            }
        )
        .drop("_words", "_hashes", "_pairs", "_lines", "_triples", "_ordered")
    )
    # Spark moves no later filter below an observed table. It would put the definitions of the arrays
    # into the filter, at every place that reads them, and compute them once per word.
    measured = measured.observe(f"quality-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("documents"))
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("score") >= F.lit(model.least), F.lit(False))
    return measured.withColumn("base_failed", failed).withColumn("kept", kept)


def judged_documents(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document; those labelled good and not toxic are the trusted ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_quality_model(docs, labels.where("quality = 1 AND toxic = 0"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return judge_quality(docs, model).select("doc_id", *names)
