"""Language identification that weighs a text against what its page and its host declare."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitrep.session import cut_lineage

GRAMS = 1 << 16
TEXT_WEIGHT = 0.3
HOST_STRENGTH = 5.0
LEAST_POSTERIOR = 0.5
PASSAGE = 64
SMOOTHING = 5000.0
ANY_LANGUAGE = 0.3


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed byte trigrams: ``weights[gram, i]`` for ``languages[i]``, the last column for none of them."""

    languages: list[str]
    weights: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the whole lower-cased text, its ends marked by spaces."""
    data = np.frombuffer(f" {text.lower()}  ".encode(), np.uint8).astype(np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def background(letters: np.ndarray) -> np.ndarray:
    """Likelihood of each hashed trigram if its bytes are independent, with shares ``letters``, or if all trigrams are equally likely."""
    every, total = np.arange(256, dtype=np.uint32), np.zeros(GRAMS)
    pairs = np.outer(letters, letters).ravel()
    for first in np.flatnonzero(letters).tolist():
        grams = (np.uint32(first << 16) | every[:, None] << 8 | every) * np.uint32(2654435761) >> np.uint32(16)
        total += np.bincount(grams.ravel(), letters[first] * pairs, GRAMS)
    return 0.5 * total + 0.5 / GRAMS


def language_code(label: Column) -> Column:
    """A label's or declaration's leading letters in lower case (``EN-us`` is ``en``), or NULL if it has none."""
    code = F.lower(F.regexp_extract(label.cast("string"), r"^\s*([A-Za-z]+)", 1))
    return F.when(code != "", code)


def train_language_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", label_rows: int = 1000
) -> LanguageModel:
    """Trigram frequencies of every language in the table, each from about ``label_rows`` of its texts, or all if it has fewer.

    Labels are taken as language codes, so ``EN`` and ``en-us`` are both ``en``. Texts are picked
    by their hash and copies count once: the same rows give the same model however they are stored.
    Trigrams that a label's texts lack are as likely as in the background: what a text in
    none of the languages looks like. Rows with a NULL text or without a code are left out; if no
    other is there, the model has no languages and accepts nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), language_code(F.col(label_col)).alias("label")).dropna()
    rows = rows.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30))
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("place"), F.min("place")).collect()
    if not sizes:
        return LanguageModel([], np.zeros((GRAMS, 1), np.float32))
    shares = F.create_map(*[F.lit(x) for label, n, first in sizes for x in (label, max(label_rows / n, first))])
    picked = rows.filter(F.col("place") <= shares[F.col("label")]).distinct().repartition("label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                text = text.as_py()
                own = counts.setdefault(label, np.zeros(GRAMS + 256, np.int64))
                own[:GRAMS] += np.bincount(trigrams(text), minlength=GRAMS)
                own[GRAMS:] += np.bincount(np.frombuffer(f" {text.lower()} ".encode(), np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
            ["label", "counts"],
        )

    found = {label: np.frombuffer(counts, np.int64) for label, counts in picked.mapInArrow(count, "label string, counts binary").collect()}
    languages = sorted(found)
    counts = np.stack([found[name] for name in languages], axis=1)
    letters = (counts[GRAMS:] / counts[GRAMS:].sum(0)).mean(1)
    none = background(letters)[:, None]
    likely = (counts[:GRAMS] + SMOOTHING * none) / (counts[:GRAMS].sum(0) + SMOOTHING)
    return LanguageModel(languages, np.hstack((np.log(likely), np.log(none) + ANY_LANGUAGE)).astype(np.float32))


def _text_evidence(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``evidence`` and drops ``text``: log-likelihood per language, 0 for the best, and of none; NULL without a letter.

    None of the languages is weighed against the best one of each short passage, so a text
    that mixes known languages isn't taken for an unknown one.
    """
    weights = model.weights
    fields = [f for f in rows.schema if f.name != "text"]

    def score(text: str | None) -> list[float] | None:
        if not text or not any(map(str.isalpha, text)):
            return None
        grams = trigrams(text)
        passages = np.add.reduceat(weights[grams], np.arange(0, len(grams), PASSAGE)).astype(np.float64)
        total = passages.sum(0)
        total[:-1] -= total[:-1].max()
        total[-1] -= passages[:, :-1].max(1).sum()
        return (total * TEXT_WEIGHT).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in fields], scores], [*[f.name for f in fields], "evidence"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return rows.mapInArrow(run, f"{schema}, evidence array<double>")


def _shares(logs: Column) -> Column:
    """Log-scores as probabilities."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    return F.transform(powers, lambda x: x / total)


def identify_languages(
    rows: DataFrame, model: LanguageModel, keys: list[str], text: Column, declared: Column | None = None, host: Column | None = None
) -> DataFrame:
    """``keys`` with ``language``, its ``posterior`` and whether it is ``accepted``, for every row.

    Bayes' rule combines

    * the likelihood of the whole ``text`` under each language's byte trigrams,
    * the likelihood of the ``declared`` language, from how often texts of each language
      carry each declaration in these rows,
    * the prior of the ``host``: its other texts' languages, smoothed towards those of its
      address suffix, which are smoothed towards those of all rows.

    A row without a letter has no language and isn't accepted; nor is one whose best language
    has a posterior under one half, as when the text is unlike every known language. NULL or unknown declarations and NULL hosts say nothing.
    Repeated rows and repeated keys stay. Other columns are left out.
    """
    known = len(model.languages)
    if not known:
        nothing = F.lit(None)
        return rows.select(*keys, nothing.cast("string").alias("language"), nothing.cast("double").alias("posterior"), F.lit(False).alias("accepted"))
    size = known + 1
    code = language_code(declared if declared is not None else F.lit(None))
    scored = cut_lineage(
        _text_evidence(
            rows.select(
                F.struct(*keys).alias("key"),
                text.cast("string").alias("text"),
                F.when(code.isin(model.languages), code).alias("declared"),
                (host if host is not None else F.lit(None)).cast("string").alias("host"),
            ),
            model,
        )
    ).withColumn("share", _shares(F.col("evidence")))
    sums = [F.sum(F.col("share")[i]).alias(f"n{i}") for i in range(size)]

    by_declared = {r["declared"]: r[1:] for r in scored.groupBy("declared").agg(*sums).collect()}
    seen = np.array([[x or 0.0 for x in by_declared.get(d, [0.0] * size)] for d in model.languages])
    overall = np.array([[x or 0.0 for x in n] for n in by_declared.values()] or [[0.0] * size]).sum(0) + 1
    before = np.hstack((np.eye(known), np.full((known, 1), 1 / known))) + 0.1
    likely = np.log((seen + before) / (seen + before).sum(0))
    said = F.create_map(*[x for d, logs in zip(model.languages, likely.tolist()) for x in (F.lit(d), F.array(*map(F.lit, logs)))])

    hosts = scored.filter("host IS NOT NULL").groupBy("host").agg(*sums).na.fill(0.0)
    hosts = hosts.withColumn("suffix", F.element_at(F.split("host", r"\."), -1))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"m{i}") for i in range(size)])
    total = sum(F.col(f"m{i}") for i in range(size))
    smoothed = [(F.col(f"m{i}") + HOST_STRENGTH * float(overall[i] / overall.sum())) / (total + HOST_STRENGTH) for i in range(size)]
    suffixes = suffixes.select("suffix", F.array(*smoothed).alias("parent"))
    hosts = hosts.join(suffixes, "suffix").select("host", "parent", F.array(*[f"n{i}" for i in range(size)]).alias("own"))
    hosts = cut_lineage(hosts)  # Spark splits a host with many rows only if neither side is aggregated in the stage of the join

    start = F.array(*[F.lit(math.log(x / overall.sum())) for x in overall])
    prior = F.when(
        F.col("own").isNotNull(),
        F.transform("own", lambda n, i: F.log(F.greatest(n - F.col("share")[i], F.lit(0.0)) + HOST_STRENGTH * F.col("parent")[i])),
    ).otherwise(start)
    none = F.array(*[F.lit(0.0)] * size)
    logs = F.zip_with(F.zip_with("evidence", prior, lambda a, b: a + b), F.coalesce(said[F.col("declared")], none), lambda a, b: a + b)
    best = F.array_max(F.arrays_zip(F.slice("posteriors", 1, known).alias("posterior"), F.array(*map(F.lit, model.languages)).alias("language")))
    return (
        scored.join(hosts, "host", "left")
        .select("key", _shares(logs).alias("posteriors"))
        .select("key.*", best.alias("best"))
        .select(
            *keys,
            F.when(F.col("best.posterior").isNotNull(), F.col("best.language")).alias("language"),
            F.col("best.posterior").alias("posterior"),
            F.coalesce(F.col("best.posterior") >= LEAST_POSTERIOR, F.lit(False)).alias("accepted"),
        )
    )


def page_text(html: Column) -> Column:
    """A page's text: scripts, styles, comments and tags become spaces."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def page_language(html: Column) -> Column:
    """The language that a page's opening tag declares, or an empty string."""
    return F.regexp_extract(html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)


def languages_of_texts(spark, tables_dir: str) -> DataFrame:
    """The language of every document and every web page.

    Pages bring their markup and address; documents bring the language and the source that
    they were delivered with. The text model learns from labelled documents.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host")).union(
        pages.select(F.lit(None).cast("long"), "page_id", page_text(F.col("html")), page_language(F.col("html")), F.expr("try_parse_url(url, 'HOST')"))
    )
    return identify_languages(texts, train_language_model(docs), ["doc_id", "page_id"], F.col("text"), F.col("declared"), F.col("host"))
