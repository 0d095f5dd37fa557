"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within the radius are found in ``2^(radius+1) - 1`` hash tables. Table ``v``
keeps the bits whose label has odd overlap with ``v``. Any ``radius`` labels leave some
``v`` orthogonal to all of them, so two fingerprints that differ in at most ``radius`` bits
agree on every bit of at least one table: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitrep.llm.components import connected_components
from sitrep.session import cut_lineage

BITS = 64
BUCKET_ROWS = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is set in over half their hashes.

    A to Z are lower-cased and words are split at ASCII white space. A text with fewer words
    than a shingle is one shingle; NULL and texts without words have fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts)
    )
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all left out by at least one mask."""
    labels = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    return [
        sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))
    ]


def _signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def near_labels(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each unsigned fingerprint the index of the first one that it reaches by steps of at most ``radius`` bits."""
    labels, left = np.arange(len(prints)), np.arange(len(prints))
    while left.size:
        seed, left = left[0], left[1:]
        front = np.array([seed])
        while front.size and left.size:
            block, front = front[:64], front[64:]
            near = (np.bitwise_count(prints[left] ^ prints[block][:, None]) <= radius).any(0)
            labels[left[near]] = seed
            front, left = np.concatenate((front, left[near])), left[~near]
    return labels


def _links_within(buckets: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes of each bucket as its near pairs do, one per node at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 4
        for batch in _with_end(batches):
            if batch is not None:
                rest = [np.concatenate((r, c.to_numpy(zero_copy_only=False))) for r, c in zip(rest, batch.columns)]
            table, key, prints, nodes = rest
            if not len(key):
                continue
            cuts = np.flatnonzero((np.diff(table) != 0) | (np.diff(key) != 0)) + 1
            bounds = [0, *cuts.tolist(), *([len(key)] if batch is None else [])]
            links = []
            for start, end in zip(bounds, bounds[1:]):
                if end - start > 1:
                    own = nodes[start:end]
                    first = own[near_labels(prints[start:end].view(np.uint64), radius)]
                    links.append(np.stack((own, first))[:, own != first])
            rest = [r[bounds[-1] :] for r in rest]
            if links:
                a, b = np.concatenate(links, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    rows = buckets.select(F.col("table").cast("long"), "key", "fingerprint", "node")
    return rows.repartition("table", "key").sortWithinPartitions("table", "key", "node").mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links that connect the nodes of ``prints(node, fingerprint)`` exactly as all pairs within ``radius`` would.

    Fingerprints must be distinct. Buckets of up to ``bucket_rows`` are compared in one task.
    A larger bucket is split without losing a pair: its members differ only in the bits
    that the table leaves out, and two of them within the radius share a value that is at
    most half the radius away from each. Such a value has a bounded number of neighbours.

    Each fingerprint has a row per table. Spark measures them before they are repeated and might
    send them all to every executor, so the join with the shared buckets asks for a sorted one.
    """
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks)])
    rows = prints.select("node", "fingerprint", F.inline(tables))
    shared = rows.groupBy("table", "key").count().filter("count > 1")
    rows = cut_lineage(rows.hint("merge").join(shared, ["table", "key"]))
    small, large = rows.filter(F.col("count") <= bucket_rows), rows.filter(F.col("count") > bucket_rows)
    if large.isEmpty():
        return _links_within(small, radius)
    steps = [
        (t, _signed(sum(1 << i for i in flipped)))
        for t, m in enumerate(masks)
        for k in range((radius + 1) // 2 + 1)
        for flipped in combinations([i for i in range(BITS) if not m >> i & 1], k)
    ]
    steps = prints.sparkSession.createDataFrame(steps, "table int, step long")
    between = large.join(F.broadcast(steps), "table").withColumn("key", F.col("fingerprint").bitwiseXOR(F.col("step")))
    return _links_within(small, radius).union(_links_within(between, radius))


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, radius: int = 3,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Copies share a fingerprint and are linked through it once, however many there are.
    Texts without words share fingerprint zero. Rows without an id get a fingerprint and, if
    any linked row has an id, its component. Repeated rows stay, other columns are left out.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(near_links(distinct.filter("node IS NOT NULL"), radius, bucket_rows))
    labels = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, up to four differing bits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    groups = simhash_groups(docs, shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
