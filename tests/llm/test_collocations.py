"""Phrase mining against counting every phrase, on made-up documents with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sitrep.llm import collocations

SCHEMA = "doc_id long, text string, lang string, count string, phrase string"


def made_up_documents() -> list[tuple]:
    rng = random.Random(8)
    words = ["New", "york", "É", "été", "the", "of", "\x85x", "a\x00b", *(f"w{i}" for i in range(12))]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]) for _ in range(n))
    texts = [say(rng.randint(0, 80)) for _ in range(70)]
    texts += ["New York City hall is " * 9, "new york city hall", "one two three four five six. " * 7, None, "", " \t", "...", "x" * 5000, "go " * 300]
    rows = [(i % 61, t, rng.choice(["en", "en", "fr", None]), "own", "own") for i, t in enumerate(texts)]
    return [*rows, *rows[:5], (None, texts[0], "en", None, None)]


def count_all(rows: list[tuple], longest: int) -> tuple[Counter, Counter]:
    """Occurrences of every phrase, and words, by language."""
    found, words = Counter(), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        words[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            found.update((lang, tuple(own[i : i + n])) for n in range(1, longest + 1) for i in range(len(own) - n + 1))
    return found, words


def expected_collocations(rows: list[tuple], fewest: int) -> dict[tuple, tuple]:
    found, words = count_all(rows, 5)
    often = {k: a for k, a in found.items() if a >= fewest and len(k[1]) > 1}
    expected = {}
    for (lang, phrase), a in often.items():
        inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
        if any(b >= a and at == lang and len(longer) > len(phrase) and inside(longer) for (at, longer), b in often.items()):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = found[lang, phrase[:k]], found[lang, phrase[k:]]
            cuts.append((1000 * a * words[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        expected[lang, " ".join(phrase)] = (a, l, r, words[lang], score)
    return expected


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 1500])
def test_collocations_as_by_counting_all(spark, chunk_bytes):
    rows = made_up_documents()
    phrases = collocations.frequent_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), fewest=3, chunk_bytes=chunk_bytes)
    found, words = count_all(rows, 5)
    counts = {(r.lang, r.phrase): r["count"] for r in phrases.collect()}
    assert counts == {(l, " ".join(p)): n for (l, p), n in found.items() if n >= 3} | {(l, None): n for l, n in words.items()}
    got = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in collocations.collocations(phrases).collect()}
    assert got == expected_collocations(rows, 3) and len(got) > 50


def test_phrases_that_share_a_fingerprint_are_told_apart():
    rows = made_up_documents()
    found = collocations.Sequences([collocations.words_and_breaks(r[1]) for r in rows], [r[2] or "und" for r in rows])
    starts = found.starts(2)
    spelled = found.spell(2, starts, np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64))
    counts = Counter()
    for lang, phrase, n in zip(spelled["lang"], spelled["phrase"], spelled["count"]):
        counts[lang, tuple(phrase.split(" "))] += n
    assert counts == {k: n for k, n in count_all(rows, 2)[0].items() if len(k[1]) == 2}


def test_counts_are_right_when_many_phrases_share_a_fingerprint(spark):
    # Fingerprints cut down to a few values, so that unlike phrases meet within and between chunks.
    rows = made_up_documents()
    documents = [collocations.Sequences([collocations.words_and_breaks(r[1])], [r[2] or "und"]) for r in rows]
    whole = collocations.Sequences.fingerprints
    few = lambda self, n, s, base=collocations.BASE: whole(self, n, s, base) % np.uint64(50) if base == collocations.BASE else whole(self, n, s, base)
    with pytest.MonkeyPatch.context() as m:
        m.setattr(collocations.Sequences, "fingerprints", few)
        rounds = collocations._Frequent(range(1, 3), 3, 1)
        asked = [[q for _, q in rounds.ask(d)] for d in documents]
        answers = iter(rounds.answer([q for questions in asked for q in questions]))
        counts = Counter()
        for document, questions in zip(documents, asked):
            for part in rounds.use(document, [next(answers) for _ in questions])[0]:
                for lang, phrase, n in zip(part["lang"], part["phrase"], part["count"]):
                    counts[lang, tuple(phrase.split(" "))] += n
    expected = count_all(rows, 2)[0]
    assert all(counts[k] == n for k, n in expected.items() if n >= 3) and set(counts) <= set(expected)


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 10**11 + 3, 10**13 + 7, 10**12 + 9, 10**11 + 11
    rows = [("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r), ("en", None, 0, n)]
    row = collocations.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, count long")).first()
    assert row.score == 1000 * a * n // (l * r)


def test_no_documents_no_phrases(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(collocations.frequent_phrases(none)).count() == 0
    empty = spark.createDataFrame([(1, None, None, "", "")], SCHEMA)
    assert [tuple(r) for r in collocations.frequent_phrases(empty).collect()] == [("und", None, 0, 0)]


def test_top_phrases_of_a_table(spark, tmp_path):
    rows = [(i, "red hot chili. the red door, the hot sun", "en") for i in range(120)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in collocations.top_collocations(spark, str(tmp_path)).collect()]
    assert got == [
        ("en", 1, "red hot chili", 120, 240, 120, 1080, 4500),
        ("en", 2, "the hot sun", 120, 240, 120, 1080, 4500),
        ("en", 3, "the red door", 120, 240, 120, 1080, 4500),
    ]
