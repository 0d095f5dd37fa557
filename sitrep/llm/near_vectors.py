"""Near-duplicate embeddings through an inverted multi-index.

A vector's halves are coded by two independent codebooks, and the pairs of codes form a grid
of cells. Each vector lies in its nearest cell and visits the next nearest ones, in the order
of summed distances, to be compared exactly with the vectors that lie there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitrep.llm.components import connected_components
from sitrep.llm.vector_search import usable
from sitrep.session import cut_lineage

CELL_ROWS, BLOCK_ROWS = 256, 2_048
TRAINING_ROWS = 64
SAMPLE_ROWS = 2_048
RECALL = 0.99


def train_codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` centres of ``points`` by k-means, from a fixed random start."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:size]]
    for _ in range(rounds):
        nearest = np.concatenate([distances(points[i : i + SAMPLE_ROWS], centres).argmin(1) for i in range(0, len(points), SAMPLE_ROWS)])
        centres = np.stack([points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre, up to a constant per point."""
    return (centres**2).sum(1) - 2 * points @ centres.T


def nearest_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """For each vector its ``visits`` nearest cells in order.

    Both halves' centres are sorted by distance. The cell of the r-th and s-th centre has at
    least ``r * s`` cells no farther than itself, so only pairs of ranks with a product of up
    to ``visits`` can be among the nearest.
    """
    half = vectors.shape[1] // 2
    first, second = distances(vectors[:, :half], books[0]), distances(vectors[:, half:], books[1])
    a, b = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
    ranks = np.array([(r, s) for r in range(a.shape[1]) for s in range(min(b.shape[1], visits // (r + 1)))])
    i, j = a[:, ranks[:, 0]], b[:, ranks[:, 1]]
    total = np.take_along_axis(first, i, 1) + np.take_along_axis(second, j, 1)
    order = total.argsort(1, kind="stable")[:, :visits]
    return np.take_along_axis(i * len(books[1]) + j, order, 1)


def cell_ranks(vectors: np.ndarray, cells: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many cells are as near to each vector as the one given for it, that cell included.

    They are counted per centre of the first half in the sorted distances of the second, so the
    grid is never laid out.
    """
    half, rows = vectors.shape[1] // 2, np.arange(len(vectors))
    first, second = distances(vectors[:, :half], books[0]), distances(vectors[:, half:], books[1])
    total = first[rows, cells // len(books[1])] + second[rows, cells % len(books[1])] + 1e-9
    return np.array([np.searchsorted(np.sort(b), t - a, "right").sum() for a, b, t in zip(first, second, total)])


def visits_needed(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], threshold: float, recall: float) -> int:
    """Cells to visit so that, of vectors just at the threshold, a share of ``recall`` meet.

    Each vector of the sample gets a made-up partner with exactly that cosine, in a random
    direction. The two meet if either visits the other's cell. At most SAMPLE_ROWS vectors are tried.
    """
    sample = sample[:SAMPLE_ROWS]
    noise = np.random.default_rng(11).standard_normal(sample.shape)
    noise -= (noise * sample).sum(1, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    partners = threshold * sample + math.sqrt(max(0.0, 1 - threshold**2)) * noise
    mine, theirs = nearest_cells(sample, books, 1)[:, 0], nearest_cells(partners, books, 1)[:, 0]
    rank = np.minimum(cell_ranks(sample, theirs, books), cell_ranks(partners, mine, books))
    return int(np.quantile(rank, recall, method="higher"))


def linked(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each node of ``left`` and ``right`` reaches over the links in ``near``."""
    top = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(near, left[:, None], top).min(0))
        new_left = np.minimum(left, np.where(near, new_right, top).min(1))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def near_vector_groups(vectors: DataFrame, threshold: float = 0.98, recall: float = RECALL) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors with equal labels and a cosine of at least ``threshold`` are linked; all links
    are verified in double precision, and a share of about ``recall`` or more is found.
    ``n_links`` counts a vector's direct links, ``component_id`` is the smallest id reachable,
    and ``kept`` marks the vector that stands for its component.

    Equal vectors are compared once and counted for all their copies. A NULL label, and a vector that
    is NULL, empty, zero or has a NULL or non-finite component, links with nothing. So do
    rows without an id. Vectors of different lengths are never linked. The grid is fitted to the
    commonest length and sized for its largest label; vectors of other lengths share one cell a label.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    takes_part = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.expr("label IS NOT NULL AND vec_id IS NOT NULL")
    distinct = cut_lineage(
        rows.filter(takes_part).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding"))
    )
    lengths = distinct.groupBy("label", "dims").count().groupBy("dims").agg(F.sum("count").alias("rows"), F.max("count").alias("largest"))
    total, dims, largest = lengths.agg(F.max(F.struct("rows", "dims", "largest"))).first()[0] or (0, 0, 0)
    size = max(1, math.ceil(math.sqrt(largest / CELL_ROWS)))
    share = min(1.0, 2 * TRAINING_ROWS * size / max(1, total))
    picked = distinct.filter((F.col("dims") == dims) & (F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000))
    sample = unit(np.array([r[0] for r in picked.select("embedding").limit(2 * TRAINING_ROWS * size).collect()] or [[1.0, 0.0]]))
    half = sample.shape[1] // 2
    books = (train_codebook(sample[:, :half], size), train_codebook(sample[:, half:], size))
    visits = visits_needed(sample, books, threshold, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("dims").to_numpy()
            cells = np.zeros((len(lengths), 1), np.int64).tolist()
            own = np.flatnonzero(lengths == sample.shape[1])
            if len(own):
                values = batch.column("embedding").take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)
                for at, found in zip(own, nearest_cells(unit(values), books, visits).tolist()):
                    cells[at] = found
            columns = [batch.column(n) for n in ("label", "dims", "node", "copies", "embedding")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cells, pa.list_(pa.int64()))], ["label", "dims", "node", "copies", "embedding", "cells"])

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    placed = distinct.mapInArrow(
        place, f"label {kinds['label']}, dims int, node long, copies long, embedding {kinds['embedding']}, cells array<bigint>"
    )
    placed = cut_lineage(placed)
    grid = ["label", "dims", "cell"]
    lying = placed.withColumn("cell", F.col("cells")[0])
    visiting = placed.withColumn("cell", F.explode("cells"))
    blocks = lambda name: F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name)
    # Written, so that Spark can split the joins below where one cell holds many vectors.
    parts = cut_lineage(lying.groupBy(*grid).agg(blocks("rows")).join(visiting.groupBy(*grid).agg(blocks("columns")), grid))
    spread = lambda own, others: (
        F.pmod(F.xxhash64("node"), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(others) - 1)),
    )
    row, column = spread("rows", "columns")
    lying = lying.join(parts, grid).withColumn("row", row).withColumn("column", column)
    row, column = spread("columns", "rows")
    visiting = visiting.join(parts, grid).withColumn("column", row).withColumn("row", column)

    def compare(here: pa.Table, guests: pa.Table) -> pa.Table:
        names = ["node", "links", "root"]
        if not len(here) or not len(guests):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        values, others = (unit(t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)) for t in (here, guests))
        nodes, other_nodes = here["node"].to_numpy(), guests["node"].to_numpy()
        near = (values @ others.T >= threshold) & (nodes[:, None] != other_nodes)
        if near.any():
            # A pair meets twice if each visits the other's cell: it counts where the smaller node is the guest.
            home = np.array([c[0] for c in guests["cells"].to_pylist()])
            visited = np.array(here["cells"].to_pylist())
            twice = np.zeros(near.shape, bool)
            for cells in visited.T:
                twice |= cells[:, None] == home
            near &= ~(twice & (other_nodes > nodes[:, None]))
        roots, other_roots = linked(near, nodes, other_nodes)
        links, other_links = near @ guests["copies"].to_numpy(), here["copies"].to_numpy() @ near
        found = [np.concatenate(p) for p in ((nodes, other_nodes), (links, other_links), (roots, other_roots))]
        return pa.table([f[found[1] > 0] for f in found], names=names)

    keys = [*grid, "row", "column"]
    columns = [F.col(c).alias(c) for c in (*keys, "node", "copies", "embedding", "cells")]
    found = cut_lineage(
        lying.select(columns).groupBy(*keys).cogroup(visiting.select(columns).groupBy(*keys)).applyInArrow(compare, "node long, links long, root long")
    )
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select("label", "embedding", "node", "copies", "links", "component")
    )
    component = F.coalesce("component", "node", "vec_id")
    taking, rest = rows.filter(takes_part), rows.filter(~takes_part)
    return (
        taking.join(counted, ["label", "embedding"])
        .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), component.alias("component_id"))
        .union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_duplicate_embeddings(spark, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings: equal labels and a cosine of at least 0.98."""
    return near_vector_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
