"""Quality measures by hand-written rules and the verdict's held-out accuracy, on made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitrep.llm.quality import QualityModel, judge_quality, judged_documents, train_quality_model

SCHEMA = "doc_id long, text string, n_words string, score string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    triples = list(zip(words, words[1:], words[2:]))
    often = Counter(triples)
    covered = {i + j for i, t in enumerate(triples) if often[t] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["the", "of", "é𝄞", "a\x85b", "x|y", "<b>", "#", "100%", *(f"w{i}" for i in range(9))]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\r\n", "\t", "\x0b"]) for _ in range(n))
    texts = [say(rng.randint(0, 130)) for _ in range(80)]
    return [*texts, None, "", " \n\t", "x", "a b", "a b c", "a b c a b c", "go " * 400, "line\nline\n\n\n line\nline", "z" * 9000, say(20_000)]


def test_measures_as_by_hand(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 70, t, "own", "own") for i, t in enumerate(texts)] + [(None, texts[0], None, None)], SCHEMA)
    judged = judge_quality(docs.repartition(3), QualityModel(",".join(["0"] * (1 << 14)), 0.0)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    key = lambda row: repr((row[0], row[1] or ""))
    expected = sorted([((i % 70), t, measures(t)) for i, t in enumerate(texts)] + [(None, texts[0], measures(texts[0]))], key=key)
    assert [(r.doc_id, r.text, tuple(r[n] for n in names)) for r in sorted(judged, key=key)] == expected
    assert all(r.kept is not None and r.kept == (not r.base_failed) for r in judged)


def test_the_verdict_holds_on_documents_it_was_not_fitted_to(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_quality_model(docs, labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0"))
    judged = judge_quality(docs, model).where("NOT base_failed").join(labels, "doc_id")
    shares = {r.quality: r.kept for r in judged.where("toxic = 0 AND doc_id % 2 = 1").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.1


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "some words " * 40), (1, "some words " * 40), (2, None)]])
def test_without_trusted_documents_only_the_rules_decide(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = judge_quality(docs, train_quality_model(docs, spark.createDataFrame([], "doc_id long"))).collect()
    assert len(judged) == len(rows) and all(r.kept == (not r.base_failed) for r in judged)


def test_a_drawn_sample_of_trusted_documents_stays_the_same(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.repeat(F.lit(" v"), F.col("id").cast("int"))).alias("text"))
    some, again, every = (train_quality_model(docs.repartition(n), docs, most_trusted=m) for n, m in ((2, 100), (5, 100), (2, 300)))
    assert some == again != every


def test_verdicts_on_a_table(spark, tmp_path):
    good = "a plain sentence about the weather and the sea " * 1 + " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{good} {i}") for i in range(30)] + [(30, " ".join(f"x{i} |" for i in range(40))), (31, "short")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(25)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in judged_documents(spark, str(tmp_path)).collect()}
    gone = {i for i, r in got.items() if not r.kept}
    assert gone >= {30, 31} and len(gone) <= 4
    assert (got[30].n_words, got[30].n_symbols, got[30].base_failed) == (80, 40, False) and got[31].base_failed
