"""Packing of tokenized documents into training sequences, in order, with chosen cuts."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitrep.llm.word_tokens import WordEncoder

SLICE_BYTES = 2 << 20
SENTENCE_CUT, TOKEN_CUT = 4, 64


def choose_cuts(points: list[int], penalties: list[int], capacity: int) -> list[int]:
    """The cuts that minimise padding plus penalties, from the first of ``points`` to the last.

    Neighbouring points must lie at most ``capacity`` apart. With ``cost(i)`` the least
    cost of packing everything before point ``i``, a sequence from ``j`` to ``i`` gives
    ``cost(i) = cost(j) + capacity - (points[i] - points[j]) + penalties[i]``. So the best
    ``j`` has the least ``cost(j) + points[j]`` among those in reach: a sliding minimum.
    """
    total, back, queue = [0] * len(points), [0] * len(points), deque([0])
    for i in range(1, len(points)):
        while points[i] - points[queue[0]] > capacity:
            queue.popleft()
        back[i] = queue[0]
        total[i] = cost = total[queue[0]] + capacity + penalties[i]
        while queue and total[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
    cuts, i = [points[-1]], len(points) - 1
    while i:
        i = back[i]
        cuts.append(points[i])
    return cuts[::-1]


def whole_powers(start: int, end: int) -> list[int]:
    """Cuts after ``start`` that split up to ``end`` into sequences whose lengths are powers of two."""
    cuts = []
    while start < end:
        start += 1 << (end - start).bit_length() - 1
        cuts.append(start)
    return cuts


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096
) -> DataFrame:
    """Documents as pieces of sequences of at most ``capacity`` tokens.

    Each document's tokens are followed by ``end_id``. Every partition packs its own
    documents in their order, so nothing is shuffled. Cuts fall between documents (free),
    after a sentence or, where a sentence is long, between tokens, whichever gives the least
    padding plus penalties. A partition's last tokens fill sequences whose lengths are powers
    of two, which need no padding.

    Returns per piece ``doc_id, start`` (the document's tokens before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the sequence's tokens before it). A NULL or empty text is one ``end_id``;
    NULL and repeated ids are packed like others; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as spec:
        spec = spec.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        stops = np.zeros(int(max(encoder.merger.max_token_value, end_id)) + 1, bool)
        stops[encoder.sentence_ends] = True
        sequence = TaskContext.get().partitionId() << 33
        ids, begins, sizes = pa.array([], pa.int64()), np.empty(0, np.int64), np.empty(0, np.int64)
        tokens, base = np.empty(0, np.int32), 0
        for batch, last in _slices(batches):
            if batch is not None:
                new = encoder.encode(batch.column("text").to_pylist())
                lengths = np.fromiter(map(len, new), np.int64, len(new)) + 1
                begins = np.concatenate((begins, base + len(tokens) + np.cumsum(lengths) - lengths))
                sizes = np.concatenate((sizes, lengths))
                ids = pa.concat_arrays([ids, batch.column("doc_id")])
                end = np.array([end_id], np.int32)
                tokens = np.concatenate([tokens, *(part for n in new for part in (n, end))])
            if not len(tokens):
                continue
            penalty = np.full(len(tokens) + 1, -1)
            penalty[:: max(1, capacity // 16)] = TOKEN_CUT
            penalty[1:][stops[tokens]] = SENTENCE_CUT
            penalty[[0, len(tokens)]] = 0
            penalty[begins[begins >= base] - base] = 0
            points = np.flatnonzero(penalty >= 0)
            cuts = choose_cuts(points.tolist(), penalty[points].tolist(), capacity)
            tail = cuts[-2]
            cuts = cuts[:-1] + (whole_powers(tail, len(tokens)) if last else [])
            if len(cuts) > 1:
                cuts = np.array(cuts) + base
                edges = np.unique(np.concatenate((cuts, begins[(begins > base) & (begins < cuts[-1])])))
                starts, lengths = edges[:-1], np.diff(edges)
                doc, own = np.searchsorted(begins, starts, "right") - 1, np.searchsorted(cuts, starts, "right") - 1
                raw = tokens.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(doc)),
                        pa.array(starts - begins[doc]),
                        pa.array(lengths),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip((starts - base).tolist(), (edges[1:] - base).tolist())], pa.binary()),
                        pa.array(sizes[doc]),
                        pa.array(sequence + own),
                        pa.array(starts - cuts[own]),
                    ],
                    ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
                )
                sequence += len(cuts) - 1
                tokens, base = tokens[cuts[-1] - base :], int(cuts[-1])
                open_docs = np.flatnonzero(begins + sizes > base)
                ids, begins, sizes = ids.take(pa.array(open_docs)), begins[open_docs], sizes[open_docs]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch | None, bool]]:
    """Batches cut to about ``SLICE_BYTES`` of text, then an end mark."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a), False
    yield None, True


def packed_documents(spark, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens, one row per piece with a checksum of its ids."""
    vocabulary = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary, end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
