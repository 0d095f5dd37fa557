"""Vector operators, components and preference formatting against brute force and by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sitrep.llm import components, near_vectors, preferences, vector_search
from sitrep.llm.components import connected_components

NAN = float("nan")


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: random ones, near partners at many distances, copies, scaled copies and odd rows."""
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, 16))
    base[300:600] = base[:300] + rng.standard_normal((300, 16)) * rng.uniform(0.02, 0.3, (300, 1))
    base[600:700] = base[0]
    base[700:720] = base[1] * 3
    rows = [(i, v.tolist(), i % 300 % 2) for i, v in enumerate(base)]
    odd = [(1000, None, 0), (1001, [], 0), (1002, [0.0] * 16, 0), (1003, [NAN] * 16, 0), (1004, [None, *[1.0] * 15], 0), (1005, base[0].tolist(), None), (1020, [1.0, 2.0], 0), (1021, [2.0, 4.0], 0)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_near_vectors_are_found_and_verified(vectors):
    rows = vectors.toPandas()
    rows = rows[rows.vec_id < 1000]
    unit = near_vectors.unit(np.stack(rows.embedding))
    near = (unit @ unit.T >= 0.98) & (rows.label.to_numpy()[:, None] == rows.label.to_numpy())
    np.fill_diagonal(near, False)
    found = near_vectors.near_vector_groups(vectors).toPandas().set_index("vec_id")
    links = found.n_links.loc[rows.vec_id].to_numpy()
    assert (links <= near.sum(1)).all() and links.sum() >= 0.97 * near.sum()
    assert len(found) == 908 and found.n_links.loc[1000:1005].sum() == 0 and found.kept.loc[1000:1005].all()
    assert (found.kept == (found.index == found.component_id)).all()


def test_cell_ranks_follow_the_visiting_order():
    rng = np.random.default_rng(5)
    books = rng.standard_normal((9, 4)), rng.standard_normal((7, 4))
    points = rng.standard_normal((40, 8))
    order = near_vectors.nearest_cells(points, books, 63)
    assert (np.sort(order, axis=1) == np.arange(63)).all()
    for rank in (1, 2, 30, 63):
        assert (near_vectors.cell_ranks(points, order[:, rank - 1], books) == rank).all()
        assert (near_vectors.nearest_cells(points, books, rank) == order[:, :rank]).all()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-9, 9, (700, 5))
    rows[500:] = rows[0]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(2000, [1, 2])], "vec_id long, vector array<bigint>")
    found = vector_search.top_k_products(table.filter("vec_id % 50 = 0"), table, 7).collect()
    expected = []
    for q in range(0, 700, 50):
        scores = rows @ rows[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k_products(table.filter("false"), table, 7).count() == 0


def test_blocks_out_of_reach_are_not_scored(monkeypatch):
    # Made-up vectors in 40 tight groups, dealt over all ids.
    rng = np.random.default_rng(8)
    centres = rng.integers(-500, 500, (40, 6))
    rows = centres[np.arange(4000) % 40] + rng.integers(-5, 5, (4000, 6))
    scored, score = [], vector_search.products
    monkeypatch.setattr(vector_search, "products", lambda block, query: scored.append(len(block)) or score(block, query))
    asked = np.arange(0, 4000, 100)
    query_ids, found, scores = vector_search.best_in_shard(np.arange(4000), rows, asked, rows[asked], 5)
    for q in asked:
        exact = rows @ rows[q]
        order = [i for i in np.lexsort((np.arange(4000), -exact)) if i != q][:5]
        assert found[query_ids == q].tolist() == order and scores[query_ids == q].tolist() == exact[order].tolist()
    assert sum(scored) < 0.2 * len(asked) * len(rows)


def test_nearest_embeddings_of_every_twentieth_vector(spark, tmp_path):
    rng = np.random.default_rng(11)
    values = rng.uniform(-1, 1, (90, 4)).astype(np.float32)
    odd = [(100, None), (120, [NAN] * 4), (121, [float("inf")] * 4), (122, [None, 1.0, 1.0, 1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps, expected = np.floor(values.astype(np.float64) * 64).astype(int), []
    for q in range(0, 90, 20):
        scores = steps @ steps[q]
        order = [i for i in np.lexsort((np.arange(90), -scores)) if i != q][:20]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(order)]
    found = vector_search.nearest_embeddings(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and sorted(map(tuple, found.collect())) == expected


def test_embedding_groups_equal_brute_force(spark, tmp_path):
    # Made-up vectors: chains of close partners, copies, and two labels.
    rng = np.random.default_rng(12)
    base = rng.standard_normal((400, 16))
    for i in range(100, 300):
        base[i] = base[i - 100] + rng.standard_normal(16) * 0.01
    base[390:] = base[0]
    labels = np.arange(400) % 100 % 2
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(base, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = near_vectors.unit(base)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    group = np.arange(400)
    for _ in range(9):
        group = np.where(near, group, 400).min(1)
    found = sorted(near_vectors.near_duplicate_embeddings(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in found] == [(i, near[i].sum() - 1, group[i], group[i] == i) for i in range(400)]


def test_a_repeated_query_is_asked_once(spark):
    # Made-up rows: the query's row three times, and ten partners.
    rows = [(0, [1, 0])] * 3 + [(i, [i, 1]) for i in range(1, 11)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>")
    found = vector_search.top_k_products(table.filter("vec_id = 0"), table, 6).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(n, 11 - n, 11 - n) for n in range(1, 7)]


def test_one_long_vector_and_many_small_labels_leave_the_grid_in_use(spark, monkeypatch):
    # Made-up vectors: one label with 3,000, 500 labels with one each, and one vector that is far longer.
    rng = np.random.default_rng(6)
    base = rng.standard_normal((3500, 8))
    base[1500:3000] = base[:1500] * 2 + 0.01
    rows = [(i, v.tolist(), 0 if i < 3000 else i) for i, v in enumerate(base)] + [(9000, [1.0] * 99, 0)]
    sizes, fit = [], near_vectors.train_codebook
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 100)
    monkeypatch.setattr(near_vectors, "train_codebook", lambda points, size, *a: sizes.append((points.shape[1], size)) or fit(points, size, *a))
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert sizes == [(4, 6), (4, 6)]
    assert len(found) == 3501 and sum(found[i].component_id == found[i + 1500].component_id for i in range(1500)) > 1400


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert near_vectors.near_vector_groups(none).count() == 0


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(3)
    path = [(i, i + 1) for i in range(100, 160)]
    links = path + [(5, 9), (9, 5), (9, 9), (None, 3), (700, 5)] + [(900, 1000 + i) for i in range(50)]
    rng.shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {i: 100 for i in range(100, 161)} | {5: 5, 9: 5, 700: 5, 900: 900} | {1000 + i: 900 for i in range(50)}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_node_with_most_links_is_split(spark, split_joins):
    # Made-up links: one node with 20,000, and as many small groups.
    links = spark.createDataFrame([(i, 0) for i in range(1, 20_000)] + [(30_000 + 2 * i, 30_001 + 2 * i) for i in range(2000)], "a long, b long").repartition(8)
    for star in (components._large_star(links), components._small_star(links.select("b", "a").toDF("a", "b"))):
        star.collect()
        assert split_joins(star)


def test_common_turns_are_rendered_once(spark):
    # Made-up chat turns.
    both = [(1, s, 0, "system", "Be kind.") for s in ("chosen", "rejected")] + [(1, s, 1, "user", "Hi") for s in ("chosen", "rejected", "rejected")]
    own = [(1, "chosen", 2, "assistant", "Hello!"), (1, "rejected", 2, "assistant", None), (1, "rejected", 3, None, "Rude")]
    other = [(2, "chosen", 0, "user", "Same"), (2, "rejected", 0, "user", "Same"), (3, "chosen", 5, "assistant", "Alone"), (None, "chosen", 0, "user", "x"), (4, "neither", 0, "user", "x")]
    rows = spark.createDataFrame([(*r, "extra") for r in both + own + other], "pair_id long, side string, turn long, role string, text string, prompt string")
    found = {r.pair_id: r for r in preferences.format_preferences(rows).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1].prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n" and found[1].common_turns == 2
    assert [tuple(p) for p in found[1].chosen] == [("<|im_start|>assistant\n", False), ("Hello!<|im_end|>\n", True)]
    assert [tuple(p) for p in found[1].rejected] == [
        ("<|im_start|>assistant\n", False), ("<|im_end|>\n", True), ("<|im_start|>user\n", False), ("Rude<|im_end|>\n", False),
    ]
    assert found[2].common_turns == 1 and not found[2].chosen and not found[2].rejected
    assert found[3].prompt == "" and len(found[3].chosen) == 2 and not found[3].rejected
