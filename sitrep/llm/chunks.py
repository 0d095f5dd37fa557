"""Documents in chunks that fit one task, and lookups between chunks and hashed buckets.

Some questions about a document need the whole corpus ("does this window occur earlier?",
"which token ids has this word?"). Asking them for every position would shuffle a row per
position. Here each chunk of documents asks about every distinct item once, items meet in
buckets by hash, and each bucket answers its chunks. A very frequent item costs one
question per chunk, so no bucket gathers all its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20


def pack(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
        writer.write_batch(rows)
    return out.getvalue().to_pybytes()


def unpack(values: pa.ChunkedArray) -> pa.Table:
    """The rows of all packed values, in their order."""
    return pa.concat_tables([pa.ipc.open_stream(v.as_buffer()).read_all() for v in values]).combine_chunks()


def _numbers(ids: pa.Array) -> np.ndarray:
    return ids.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


def chunk_limits(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> np.ndarray:
    """The ids at which a new chunk begins, so that the texts between two of them have at most ``chunk_bytes``.

    Ids are sorted with their texts' sizes only, and summed in pieces of an eighth of a chunk. A
    chunk is larger only by a text that is itself longer than a piece, or by rows that share one id.
    """
    piece = max(1, chunk_bytes // 8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column("size").to_numpy(zero_copy_only=False).astype(np.int64)
                first = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // piece, prepend=-1))
                ids = _numbers(batch.column("id"))[first]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.add.reduceat(sizes, first))], ["id", "size"])

    sizes = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).alias("size")).filter("id IS NOT NULL")
    pieces = sizes.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "id double, size long")
    limits, held = [], 0
    for start, size in sorted(map(tuple, pieces.collect())):
        if held and held + size > chunk_bytes:
            limits.append(start)
            held = 0
        held += size
    return np.unique(np.array(limits, np.float64))


def in_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``(chunk, rows)`` with the packed documents, and the number of buckets for questions about them.

    Chunks are ranges of ``id_col`` with at most about ``chunk_bytes`` of text, so a smaller id
    never lies in a later chunk and equal ids share one. Rows without an id have chunks of
    their own, numbered below 0 and filled by each task in turn. There are as many buckets as the texts'
    total size has chunks; only the range limits pass through the driver.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, math.ceil(size / chunk_bytes))
    limits = chunk_limits(docs, id_col, text_col, chunk_bytes) if n > 1 else np.empty(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nameless, held = -1 - (TaskContext.get().partitionId() << 32), 0
        for batch in batches:
            ids = batch.column(id_col)
            chunk = np.searchsorted(limits, _numbers(ids.fill_null(0)), "right")
            for i in np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False)).tolist():
                own = len(batch.column(text_col)[i].as_buffer() or b"")
                if held and held + own > chunk_bytes:
                    nameless, held = nameless - 1, 0
                chunk[i] = nameless
                held += own
            order = np.argsort(chunk, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1):
                if len(own):
                    rows = pack(batch.take(pa.array(own)))
                    yield pa.RecordBatch.from_arrays([pa.array([chunk[own[0]]], pa.int64()), pa.array([rows])], ["chunk", "rows"])

    return docs.mapInArrow(run, "chunk long, rows binary"), n


def ask_buckets(
    chunks: DataFrame,
    ask: Callable[[pa.Table], Iterator[tuple[int, bytes]]],
    answer: Callable[[list[bytes]], list[bytes]],
    use: Callable[[pa.Table, list[bytes]], pa.Table],
    schema=None,
) -> DataFrame:
    """Look items up across all chunks and compute a table per chunk from the answers.

    The result has the rows of these tables, by ``schema``; without one it has them packed in
    chunks again, for further lookups.

    ``ask`` turns a chunk's documents into ``(bucket, questions)``; ``answer`` gets the
    questions that all chunks sent to one bucket, in the order of the chunks, and returns
    as many answers; ``use`` gets the documents again, in the same order, with their answers, ordered by bucket.
    """

    def questions(key: tuple, group: pa.Table) -> pa.Table:
        asked = list(ask(unpack(group.sort_by("rows")["rows"])))
        return pa.table(
            {
                "bucket": pa.array([b for b, _ in asked], pa.int32()),
                "chunk": pa.array([key[0].as_py()] * len(asked), pa.int64()),
                "asked": pa.array([q for _, q in asked], pa.binary()),
            }
        )

    def answers(group: pa.Table) -> pa.Table:
        group = group.sort_by("chunk")
        given = answer([q.as_py() for q in group["asked"]])
        return group.select(["bucket", "chunk"]).append_column("answer", pa.array(given, pa.binary()))

    def results(group: pa.Table, given: pa.Table) -> pa.Table:
        made = use(unpack(group.sort_by("rows")["rows"]), [a.as_py() for a in given.sort_by("bucket")["answer"]])
        if schema is not None:
            return made
        return pa.table({"chunk": group["chunk"].slice(0, 1), "rows": pa.array([pack(made.to_batches()[0])], pa.binary())})

    asked = chunks.groupBy("chunk").applyInArrow(questions, "bucket int, chunk long, asked binary")
    given = asked.groupBy("bucket").applyInArrow(answers, "bucket int, chunk long, answer binary")
    return chunks.groupBy("chunk").cogroup(given.groupBy("chunk")).applyInArrow(results, schema or "chunk long, rows binary")
