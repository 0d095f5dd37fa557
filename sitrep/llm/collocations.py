"""Phrases whose words occur together more often than apart, found by Rabin-Karp fingerprints.

No phrase is spelled out before it is known to be frequent. Each chunk of documents hashes
its word sequences by numpy prefix polynomials and asks, once per distinct fingerprint, whether
the whole corpus has it often enough; the place in the question points back to the occurrences.
The first chunk that asks about a frequent fingerprint spells it out, with its total count. This happens
twice: for single words and pairs, then for longer sequences, which can be frequent only where all
their pairs are. Every question also has a second hash of the words. Where these differ, several texts
share a fingerprint: then every chunk spells out its own, and they are counted by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitrep.llm.byte_tokens import Codes
from sitrep.llm.chunks import CHUNK_BYTES, ask_buckets, in_chunks
from sitrep.session import cut_lineage

BASE = 0x9E3779B97F4A7C15
CHECK_BASE = 0xD6E8FEB86659FD93
#: Stands for punctuation and line ends between words; no UTF-8 text has this byte.
BREAK = b"\xff"
_FOLD = bytearray(range(256))
_FOLD[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_FOLD[ord("\t")] = ord(" ")
for _mark in b".,;:!?\n\v\f\r":
    _FOLD[_mark] = BREAK[0]
_FOLD = bytes(_FOLD)


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, with ``BREAK`` at each sentence mark and line end."""
    return (text or "").encode().translate(_FOLD).replace(BREAK, b" \xff ").split()


class Sequences:
    """Word sequences of several texts, each in its language, with fingerprints for every length."""

    def __init__(self, texts: list[list[bytes]], langs: list[str], counts: np.ndarray | None = None):
        codes = Codes()
        spans = [[*text, BREAK] for text in texts]
        lengths = np.fromiter(map(len, spans), np.int64, len(spans))
        self.codes = np.fromiter((codes[w] for span in spans for w in span), np.int64, int(lengths.sum()))
        self.words = list(codes)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        names, lang = np.unique(np.array(langs, object), return_inverse=True) if langs else (np.empty(0, object), np.empty(0, np.int64))
        self.langs, self.lang = names.tolist(), np.repeat(lang, lengths)
        self.salts = np.fromiter((xxhash.xxh3_64_intdigest(n, 1) for n in self.langs), np.uint64, len(self.langs))
        self.counts = np.repeat(np.ones(len(spans), np.int64) if counts is None else counts, lengths)
        is_break = self.codes == codes.get(BREAK, -1)
        self.breaks = np.concatenate(([0], np.cumsum(is_break)))
        self.hashes = hashes[self.codes]

    def starts(self, length: int) -> np.ndarray:
        """Where sequences of ``length`` words without a break start."""
        return np.flatnonzero(self.breaks[length:] == self.breaks[: len(self.breaks) - length])

    def fingerprints(self, length: int, starts: np.ndarray, base: int = BASE) -> np.ndarray:
        """Hashes of the sequences at ``starts``; equal words in another language or number differ.

        Prefix sums of a polynomial over all words give each sequence's own by one subtraction.
        """
        powers = np.full(len(self.codes), base, np.uint64).cumprod()
        prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.hashes * powers, dtype=np.uint64)))
        inverse = np.full(len(self.codes), pow(base, -1, 1 << 64), np.uint64).cumprod()
        found = (prefix[starts + length] - prefix[starts]) * inverse[starts]
        found = (found ^ self.salts[self.lang[starts]]) + np.uint64(length)
        found = (found ^ (found >> np.uint64(32))) * np.uint64(BASE)
        return found ^ (found >> np.uint64(29))

    def spell(self, length: int, starts: np.ndarray, fingerprints: np.ndarray, totals: np.ndarray) -> dict[str, list]:
        """The distinct sequences at ``starts`` as rows ``lang, phrase, words, count``.

        Sequences with one fingerprint are compared word by word: each is spelled out by itself.
        ``totals`` are their counts in the whole corpus; 0 stands for the count here.
        """
        order = np.argsort(fingerprints, kind="stable")
        starts, ordered, totals = starts[order], fingerprints[order], totals[order]
        columns = [self.lang[starts], *[self.codes[starts + i] for i in range(length)]]
        new = np.ones(len(starts), bool)
        new[1:] = (ordered[1:] != ordered[:-1]) | np.any([c[1:] != c[:-1] for c in columns], axis=0)
        first = np.flatnonzero(new)
        counts = np.add.reduceat(self.counts[starts], first) if len(first) else np.empty(0, np.int64)
        counts = np.where(totals[first] > 0, totals[first], counts)
        words = [[self.words[c] for c in self.codes[starts[first] + i].tolist()] for i in range(length)]
        return {
            "lang": [self.langs[i] for i in self.lang[starts[first]].tolist()],
            "phrase": [b" ".join(w).decode() for w in zip(*words)],
            "words": [length] * len(first),
            "count": counts.tolist(),
        }


def _joined(parts: list[dict[str, list]]) -> pa.Table:
    types = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "count": pa.int64()}
    return pa.table({name: pa.array([v for p in parts for v in p[name]], kind) for name, kind in types.items()})


_QUESTION = np.dtype([("print", "<u8"), ("check", "<u4"), ("count", "<u4")])
#: Marks a fingerprint that several texts of one chunk share.
_SHARED = 0


class _Frequent:
    """One round of questions: which of the sequences of some lengths occur ``fewest`` times or more."""

    def __init__(self, lengths: range, fewest: int, buckets: int):
        self.lengths, self.fewest, self.buckets = lengths, fewest, buckets

    def distinct(self, found: Sequences) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts by length, all fingerprints; the distinct ones, where each bucket's begin, and each occurrence's place among them."""
        starts = [found.starts(n) for n in self.lengths]
        prints = np.concatenate([found.fingerprints(n, s) for n, s in zip(self.lengths, starts)])
        distinct, place = np.unique(prints, return_inverse=True)
        own = (distinct >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        return starts, prints, own, np.flatnonzero(np.diff(own, prepend=np.uint64(1 << 63))), place

    def ask(self, found: Sequences) -> Iterator[tuple[int, bytes]]:
        starts, prints, own, cuts, place = self.distinct(found)
        checks = np.concatenate([found.fingerprints(n, s, CHECK_BASE) for n, s in zip(self.lengths, starts)]).astype(np.uint32) | np.uint32(1)
        asked = np.zeros(len(own), _QUESTION)
        asked["print"][place] = prints
        asked["check"][place] = checks
        asked["check"][place[asked["check"][place] != checks]] = _SHARED
        asked["count"] = np.bincount(place, np.concatenate([found.counts[s] for s in starts]), len(own))
        for bucket, part in zip(own[cuts].tolist(), np.split(asked, cuts[1:])):
            yield bucket, part["print"].tobytes() + part["check"].tobytes() + part["count"].tobytes()

    def answer(self, asked: list[bytes]) -> list[bytes]:
        """Per question: a bit for each frequent fingerprint, then a bit for each to spell out and those's totals."""
        sizes = [len(a) // _QUESTION.itemsize for a in asked]
        column = lambda kind, at: np.concatenate([np.frombuffer(a, kind, n, at * n) for a, n in zip(asked, sizes)])
        prints, checks, counts = column("<u8", 0), column("<u4", 8), column("<u4", 12)
        order = np.argsort(prints, kind="stable")
        first = np.flatnonzero(np.diff(prints[order], prepend=~prints[order[:1]]))
        spread = lambda values: np.repeat(values, np.diff(np.append(first, len(prints))))
        totals = np.add.reduceat(counts[order].astype(np.int64), first)
        low, high = np.minimum.reduceat(checks[order], first), np.maximum.reduceat(checks[order], first)
        often, shared = totals >= self.fewest, (low != high) | (low == _SHARED)
        spell = spread(often & shared)
        spell[first] |= often
        result = np.zeros((3, len(prints)), np.int64)
        result[:, order] = spread(often), spell, spread(np.where(shared, 0, totals))
        parts = np.split(result, np.cumsum(sizes)[:-1], axis=1)
        return [np.packbits(p[0] > 0).tobytes() + np.packbits(p[1] > 0).tobytes() + p[2][p[1] > 0].tobytes() for p in parts]

    def use(self, found: Sequences, answers: list[bytes]) -> tuple[list[dict[str, list]], list[np.ndarray]]:
        """The sequences that this chunk spells out, and where all frequent ones start, by length."""
        starts, prints, own, cuts, place = self.distinct(found)
        often, totals = np.zeros(len(own), bool), np.full(len(own), -1, np.int64)
        for start, end, given in zip(cuts, np.append(cuts, len(own))[1:], answers, strict=True):
            n, width = end - start, (end - start + 7) // 8
            often[start:end], spell = (np.unpackbits(np.frombuffer(given, np.uint8, width, i * width), count=n).astype(bool) for i in (0, 1))
            totals[start:end][spell] = np.frombuffer(given, np.int64, -1, 2 * width)
        ends = np.cumsum([len(s) for s in starts])[:-1]
        by_length = zip(self.lengths, starts, *(np.split(a, ends) for a in (prints, often[place], totals[place])))
        spelled, kept = [], []
        for length, at, own_prints, is_often, total in by_length:
            spelled.append(found.spell(length, at[total >= 0], own_prints[total >= 0], total[total >= 0]))
            kept.append(at[is_often])
        return spelled, kept


def frequent_phrases(
    docs: DataFrame, fewest: int = 100, longest: int = 5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """``(lang, phrase, words, count)`` for every sequence of up to ``longest`` words that a language has ``fewest`` times.

    A to Z are lower-cased. Words are split at spaces and tabs; sequences end at ``. , ; : ! ?`` and line
    ends. Overlapping occurrences all count. A row per language with a NULL phrase counts all its
    words. NULL texts count as empty, a NULL language as ``und``; repeated rows count each time, and
    ids only spread the rows.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    )
    chunks, buckets = in_chunks(rows, "doc_id", "text", chunk_bytes)
    short, long = _Frequent(range(1, 3), fewest, buckets), _Frequent(range(3, longest + 1), fewest, buckets)

    def read(table: pa.Table) -> Sequences:
        return Sequences([words_and_breaks(t.as_py()) for t in table["text"]], table["lang"].to_pylist())

    def totals(found: Sequences) -> dict[str, list]:
        own = np.bincount(found.lang[found.starts(1)], minlength=len(found.langs))
        return {"lang": found.langs, "phrase": [None] * len(own), "words": [0] * len(own), "count": own.tolist()}

    def shorten(table: pa.Table, answers: list[bytes]) -> pa.Table:
        """Frequent words and pairs, and (with ``words`` = -1) every run of three words or more whose pairs are all frequent."""
        found = read(table)
        spelled, (_, pairs) = short.use(found, answers)
        cuts = np.flatnonzero(np.diff(pairs, prepend=-2) != 1)
        first, sizes = pairs[cuts], np.diff(np.append(cuts, len(pairs))) + 1
        runs: dict[tuple[int, bytes], int] = {}
        for start, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            run = found.lang[start], b" ".join([found.words[c] for c in found.codes[start : start + size].tolist()])
            runs[run] = runs.get(run, 0) + 1
        held = {
            "lang": [found.langs[lang] for lang, _ in runs],
            "phrase": [run.decode() for _, run in runs],
            "words": [-1] * len(runs),
            "count": list(runs.values()),
        }
        return _joined([totals(found), *spelled, held]).combine_chunks()

    def read_runs(table: pa.Table) -> tuple[pa.Table, Sequences]:
        is_run = np.equal(table["words"].to_numpy(), -1)
        runs = table.filter(pa.array(is_run))
        texts = [p.encode().split(b" ") for p in runs["phrase"].to_pylist()]
        return table.filter(pa.array(~is_run)), Sequences(texts, runs["lang"].to_pylist(), runs["count"].to_numpy())

    def spell_long(table: pa.Table, answers: list[bytes]) -> pa.Table:
        done, found = read_runs(table)
        return pa.concat_tables([done, _joined(long.use(found, answers)[0])])

    if longest > 2:
        shortened = ask_buckets(chunks, lambda t: short.ask(read(t)), short.answer, shorten)
        counted = ask_buckets(shortened, lambda t: long.ask(read_runs(t)[1]), long.answer, spell_long, "lang string, phrase string, words int, count long")
    else:
        counted = ask_buckets(chunks, lambda t: short.ask(read(t)), short.answer, lambda t, a: read_runs(shorten(t, a))[0], "lang string, phrase string, words int, count long")
    sums = counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return sums.where((F.col("count") >= fewest) | F.col("phrase").isNull()).where(F.col("words") <= longest)


def _part(first, size):
    return F.array_join(F.slice("_split", first, size), " ")


def collocations(phrases: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Scored phrases of two words or more, from ``frequent_phrases`` output.

    Cutting a phrase in two gives ``floor(1000 * a * n / (l * r))``: how much oftener it occurs (``a`` times among ``n``
    words) than its parts (``l`` and ``r`` times) would meet by chance, in thousandths. The lowest-scoring cut counts, the
    first of equal ones. A phrase is left out if a longer one that holds it occurs at least ``covered_percent``
    percent as often.
    """
    phrases = cut_lineage(phrases)
    parts = phrases.where("words > 0").select("lang", "phrase", "count")
    split = phrases.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("_split"))
    inner = split.where("words > 2").select(
        "lang", "a", "_split", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("_size")
    ).select("lang", "a", "_split", "_size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1)).alias("_from"))
    longer = inner.groupBy("lang", _part(F.col("_from"), F.col("_size")).alias("phrase")).agg(F.max("a").alias("_longer"))
    own = split.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < covered_percent * F.col("a"), F.lit(True)))
    cuts = own.select("lang", "phrase", "a", "_split", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("_left"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_right")
    )
    left = parts.select("lang", F.col("phrase").alias("_left"), F.col("count").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("_right"), F.col("count").alias("r"))
    totals = phrases.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    known = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(totals, "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(38, 0)) * a * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)")
    lowest = known.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("_cut"))
    return lowest.select("lang", "phrase", *[F.col(f"_cut.{c}") for c in ("a", "l", "r", "n", "score")])


def top_collocations(spark, tables_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of up to five words of each language of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(frequent_phrases(docs)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
