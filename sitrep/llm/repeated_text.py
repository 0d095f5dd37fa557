"""Removal of passages that repeat across documents, found by hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitrep.llm.chunks import CHUNK_BYTES, ask_buckets, in_chunks

BASE = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(docs: Iterable[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every full window of words, the position of its first word, and each document's number of words.

    Positions count words over all documents; no window crosses from one into the next. Only one
    document's words are held at a time.
    """
    hashed = [np.fromiter(map(xxhash.xxh3_64_intdigest, doc), np.uint64, len(doc)) for doc in docs]
    lengths = np.fromiter(map(len, hashed), np.int64, len(hashed))
    words = np.concatenate([np.empty(0, np.uint64), *hashed])
    n = max(0, len(words) - window + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes *= BASE
        hashes += words[i : n + i]
    doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    starts = np.flatnonzero(doc[:n] == doc[window - 1 :]) if n else np.empty(0, np.int64)
    return hashes[starts], starts, lengths


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, chunk_bytes: int = CHUNK_BYTES,
    respace: bool = True,
) -> DataFrame:
    """``docs`` without the words covered by a ``window`` that also starts in a document with a smaller id.

    Words are split at ASCII white space. Every window of every text is hashed and compared
    over the whole corpus as it was before any removal; overlapping windows merge into
    maximal removed runs. The text column then holds the kept words joined by one space, and
    ``n_words`` and ``n_removed`` (replacing columns of those names) count words before and
    removed. Windows are told apart by 64-bit hashes. Without ``respace``, texts that lose
    nothing stay as they were, NULL included.

    NULL texts count as empty and become empty. Rows without an id keep all their words and
    remove none elsewhere; rows with equal ids remove nothing from each other. All other
    columns pass through.
    """
    chunks, buckets = in_chunks(docs, id_col, text_col, chunk_bytes)

    def words_of(text: pa.StringScalar) -> list[bytes]:
        return (text.as_py() or "").encode().split()

    def open_docs(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        table = table.sort_by(id_col)
        named = table[id_col].is_valid().to_numpy(zero_copy_only=False)
        return table, named, *window_hashes((words_of(t) if ok else [] for t, ok in zip(table[text_col], named)), window)

    def by_bucket(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        return own, np.flatnonzero(np.diff(own)) + 1

    def ask(table: pa.Table) -> Iterator[tuple[int, bytes]]:
        hashes = np.unique(open_docs(table)[2])
        own, cuts = by_bucket(hashes)
        for part, bucket in zip(np.split(hashes, cuts), own[np.concatenate(([0], cuts))] if len(own) else []):
            yield int(bucket), part.tobytes()

    def answer(asked: list[bytes]) -> list[bytes]:
        parts = [np.frombuffer(a, np.uint64) for a in asked]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        earlier = np.zeros(len(hashes), bool)
        earlier[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        ends = np.cumsum([len(p) for p in parts])[:-1]
        return [np.packbits(e).tobytes() for e in np.split(earlier, ends)]

    def unrepeated(ids: np.ndarray, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, answers: list[bytes]) -> np.ndarray:
        """Whether each word stays, by its position."""
        removed = np.zeros(int(lengths.sum()) + 1, np.int32)
        if len(hashes):
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
            group = np.cumsum(new) - 1
            sizes = np.diff(np.concatenate(([0], by_bucket(ordered[new])[1], [group[-1] + 1])))
            bits = [np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(answers, sizes, strict=True)]
            ids = np.repeat(ids, lengths)[starts[order]]
            repeated = np.concatenate(bits)[group].astype(bool) | (ids > ids[new][group])
            np.add.at(removed, starts[order[repeated]], 1)
            np.subtract.at(removed, starts[order[repeated]] + window, 1)
        return np.cumsum(removed)[:-1] == 0

    def use(table: pa.Table, answers: list[bytes]) -> pa.Table:
        table, named, hashes, starts, lengths = open_docs(table)
        keep = unrepeated(table[id_col].drop_null().to_numpy(), hashes, starts, lengths[named], answers)
        del hashes, starts
        texts, sizes, counts, at = [], [], [], 0
        for original, ok, n in zip(table[text_col], named, lengths.tolist()):
            words = words_of(original)
            kept = list(compress(words, keep[at : at + n].tolist())) if ok else words
            at += n
            texts.append(b" ".join(kept).decode() if respace or len(kept) < len(words) else original.as_py())
            sizes.append(len(words))
            counts.append(len(words) - len(kept))
        made = {text_col: pa.array(texts, pa.string()), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(counts, pa.int64())}
        return pa.table([made[f.name] if f.name in made else table[f.name] for f in schema], names=schema.names)

    fields = [f for f in docs.schema if f.name not in ("n_words", "n_removed")]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return ask_buckets(chunks, ask, answer, use, schema)


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """Words of each document, those removed as repeats of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
