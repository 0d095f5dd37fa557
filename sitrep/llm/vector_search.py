"""Exact top-k search by inner product, skipping blocks of rows that can't reach the top."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS, SHARD_ROWS, LANE_QUERIES = 128, 8_192, 8_192


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components and all of them are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def in_boxes(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The positions ``at`` in an order whose blocks of ``BLOCK_ROWS`` hold similar rows: halved along the widest component."""
    if len(at) <= BLOCK_ROWS:
        return at
    values = rows[at]
    order = at[np.argsort(values[:, np.ptp(values, axis=0).argmax()], kind="stable")]
    half = math.ceil(len(at) / BLOCK_ROWS) // 2 * BLOCK_ROWS
    return np.concatenate((in_boxes(rows, order[:half]), in_boxes(rows, order[half:])))


def products(block: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Scores of a block's rows."""
    return block @ query


def best_in_shard(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """Query ids, row ids and scores of each query's ``k`` best rows of one shard, its own id left out.

    Rows lie in blocks of similar vectors. A block's bound for a query sums, over the
    query's components, the product with the block's largest (or, for negative ones, smallest)
    component. Blocks are scored from the highest bound on, until bounds fall below the
    k-th best score.
    """
    order = in_boxes(rows, np.arange(len(ids)))
    ids, rows = ids[order], rows[order]
    if float(np.abs(rows).max()) * float(np.abs(queries).max()) * rows.shape[1] < 2**53:
        rows, queries = rows.astype(np.float64), queries.astype(np.float64)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found: list[list[np.ndarray]] = [[], [], []]
    for own, query, bound in zip(query_ids, queries, bounds):
        top, top_ids, least = np.empty(0, rows.dtype), np.empty(0, np.int64), None
        for block in np.argsort(-bound, kind="stable"):
            if least is not None and bound[block] < least:
                break
            at = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = products(rows[at], query)
            hit = ids[at] != own
            if least is not None:
                hit &= scores >= least
            if hit.any():
                top, top_ids = np.concatenate((top, scores[hit])), np.concatenate((top_ids, ids[at][hit]))
                keep = np.lexsort((top_ids, -top))[:k]
                top, top_ids = top[keep], top_ids[keep]
                least = top[-1] if len(top) == k else None
        for column, values in zip(found, (np.full(len(top), own), top_ids, top)):
            column.append(values)
    return [np.concatenate(column).astype(np.int64) for column in found]


def top_k_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product for each query.

    Both tables have ``vec_id`` and an integer ``vector`` (array of longs). Every query meets
    every row but those with its own id; queries and rows of different lengths never meet.
    Ties go to the smaller ``vec_id``. A query with fewer than ``k`` partners gets them all,
    one without any is absent. Rows with a NULL id are left out. Repeated rows count each, but a
    repeated query is asked once, with the least vector if they differ.

    Rows are hashed into shards and queries into lanes of the same bounded size. A task searches
    one shard for one lane, so no task grows with the tables, and a vector is sent once for
    each ``LANE_QUERIES`` queries or ``SHARD_ROWS`` rows that it meets.
    """
    rows, queries = (t.filter("vec_id IS NOT NULL").select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), F.size("vector").alias("dims")) for t in (rows, queries))
    queries = queries.groupBy("vec_id").agg(F.min(F.struct("vector", "dims")).alias("asked")).select("vec_id", "asked.*")
    shards, lanes = (max(1, math.ceil(t.count() / n)) for t, n in ((rows, SHARD_ROWS), (queries, LANE_QUERIES)))
    own, every = (lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    rows = rows.withColumn("shard", own(shards)).withColumn("lane", every(lanes))
    queries = queries.withColumn("lane", own(lanes)).withColumn("shard", every(shards))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(held):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        (query_ids, vectors), (ids, values) = (
            (t["vec_id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (asked, held)
        )
        return pa.table(best_in_shard(ids, values, query_ids, vectors, k), names=names)

    keys = ["dims", "shard", "lane"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, its components taken in steps of 1/64."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").filter(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = vectors.select("vec_id", steps.alias("vector"))
    return top_k_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)
