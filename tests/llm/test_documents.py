"""Text operators against brute force, on made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from sitrep.llm import byte_tokens, chunks, language, packing, piece_counts, repeated_bytes, repeated_text, simhash, word_tokens
from sitrep.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, n_removed string"
VOCABULARY = os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[tuple]:
    """Random words, exact and near copies, shared passages, and rows with gaps."""
    rng = random.Random(5)
    words = ["the", "of", "Häuser,", "don't", "x", "naïve.", "42", "日本語", "a\x85b", "ΣΑΣ"] + [f"w{i}" for i in range(300)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [say(rng.randint(1, 120)) for _ in range(60)]
    passage = say(40)
    texts += [texts[3], texts[3], texts[4] + " end", f"{say(20)}\n{passage}  {say(9)}", f"{passage}\t{say(5)}", passage + passage]
    texts += [None, "", "   ", " \n", "!", "a" * 3000, say(6000)]
    return [(i * 7 % 101, t, "en", "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(docs) -> list[tuple[int, str]]:
    return sorted((r.doc_id, r.text or "") for r in docs.collect())


def components(ids: np.ndarray, near: np.ndarray) -> list[int]:
    labels = ids.copy()
    while True:
        new = np.minimum(labels, np.where(near, labels, 1 << 60).min(1))
        if (new == labels).all():
            return labels.tolist()
        labels = new


@pytest.mark.parametrize("bucket_rows", [10**6, 2])
def test_every_pair_within_the_radius_is_linked(docs, bucket_rows):
    rows = sorted(simhash.simhash_groups(docs, shingle_words=2, radius=6, bucket_rows=bucket_rows).collect())
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 6
    assert [r.component_id for r in rows] == components(np.array([r.doc_id for r in rows]), near)
    assert len(rows) == docs.count() > len({r.component_id for r in rows})


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_every_set_of_bits(radius):
    masks, rng = simhash.covering_masks(radius), random.Random(radius)
    for _ in range(3000):
        bits = sum(1 << i for i in rng.sample(range(64), radius))
        assert any(not bits & m for m in masks)


def test_fingerprint_by_hand():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b", "b É", "É d")]
    expected = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint("A\tb  É\nD", 2) % 2**64 == expected
    assert simhash.fingerprint("A b", 4) % 2**64 == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_rows_without_id_stay_out_of_the_way(spark):
    # Made-up rows: copies with and without an id.
    rows = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (2, "a b c"), (None, "other words here")], "doc_id long, text string")
    groups = simhash.simhash_groups(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (0, 2), (2, 2), (5, 2)]
    assert {r.n_removed for r in repeated_text.remove_repeated_passages(rows, window=2).filter("doc_id IS NULL").collect()} == {0}


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 3000])
def test_repeated_passages_go_as_by_brute_force(docs, chunk_bytes):
    window, seen, expected = 5, {}, {}
    texts = [(i, t.encode().split()) for i, t in in_order(docs)]
    for i, words in texts:
        for k in range(len(words) - window + 1):
            seen.setdefault(tuple(words[k : k + window]), i)
    for i, words in texts:
        gone = {k + j for k in range(len(words) - window + 1) if seen[tuple(words[k : k + window])] < i for j in range(window)}
        expected[i] = (b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone))
    rest = repeated_text.remove_repeated_passages(docs, window=window, chunk_bytes=chunk_bytes)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rest.collect()} == expected
    assert {r.lang for r in rest.collect()} == {"en"}


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 3000])
def test_repeated_bytes_go_as_by_brute_force(docs, chunk_bytes):
    length, seen, expected = 60, set(), {}
    for i, text in in_order(docs):
        text, gone = text.encode(), set()
        for k in range(len(text) - length + 1):
            if text[k : k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(text[k : k + length])
        expected[i] = (bytes(b for k, b in enumerate(text) if k not in gone), len(text), sum(k - 1 not in gone for k in gone))
    rest = repeated_bytes.remove_repeated_bytes(docs, length=length, chunk_bytes=chunk_bytes).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, len(r.spans)) for r in rest} == expected


@pytest.mark.parametrize("crowds", [(2, 4096), (10**9, 5)])
def test_a_frequent_passage_is_not_compared_in_one_place(spark, monkeypatch, crowds):
    # Made-up texts: one passage in every document between words that are mostly its own, some of them shared.
    monkeypatch.setattr(repeated_bytes, "CROWD_IN_CHUNK", crowds[0])
    monkeypatch.setattr(repeated_bytes, "CROWD", crowds[1])
    rng, length, seen, expected = random.Random(8), 60, set(), {}
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, edges = say(90), [say(40) for _ in range(30)]
    texts = [say(50) + (rng.choice(edges) if i % 3 else say(40)) + passage + (rng.choice(edges) if i % 2 else say(40)) for i in range(400)]
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - length + 1):
            if text[k : k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(text[k : k + length])
        expected[i] = "".join(c for k, c in enumerate(text) if k not in gone).encode()
    size = spark.sparkContext.accumulator(0)
    compare = repeated_bytes.repeated_starts
    monkeypatch.setattr(repeated_bytes, "repeated_starts", lambda texts, n: size.add(len(texts) > 150) or compare(texts, n))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rest = repeated_bytes.remove_repeated_bytes(rows, length=length, chunk_bytes=30_000).collect()
    assert {r.doc_id: bytes(r.kept) for r in rest} == expected
    assert size.value == 0


def test_transform_finds_repeated_starts():
    rng = random.Random(3)
    for _ in range(200):
        length = rng.randint(1, 9)
        texts = [bytes(rng.choice(b"ab\x00\xff") for _ in range(rng.randint(length, 30))) for _ in range(rng.randint(1, 6))]
        seen: set[bytes] = set()
        for text, got in zip(texts, repeated_bytes.repeated_starts(texts, length)):
            for k, repeated in enumerate(got.tolist()):
                assert repeated == (text[k : k + length] in seen)
                seen.add(text[k : k + length])


def test_byte_tokens_equal_the_library_and_decode_to_the_text(docs):
    ranks = byte_tokens.read_ranks(f"{VOCABULARY}/byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_tokens.encode_corpus(docs, ranks, decoded=True, chunk_bytes=3000)
    texts = dict(in_order(docs))
    for r in byte_tokens.decode_corpus(encoded.withColumnRenamed("decoded", "first"), ranks).collect():
        assert np.frombuffer(r.tokens, "<u4").tolist() == encoding.encode_ordinary(texts[r.doc_id])
        assert r.first == r.decoded == texts[r.doc_id].encode()


def test_chunks_are_bounded_by_their_bytes(spark):
    # Made-up rows: long texts with neighbouring ids among short ones, and many rows without an id.
    rows = [(i, f"{i} " + "long " * 400 if 500 <= i < 540 else f"{i} short") for i in range(2000)] + [(None, f"no id {i} " * 9) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    packed, _ = chunks.in_chunks(table, "doc_id", "text", 10_000)
    held = {}
    for chunk, part in packed.collect():
        held.setdefault(chunk, []).extend(chunks.unpack([pa.scalar(bytes(part))]).to_pylist())
    assert sorted((r["doc_id"] or -1, r["text"]) for own in held.values() for r in own) == sorted((i or -1, t) for i, t in rows)
    assert max(sum(len(r["text"]) for r in own) for own in held.values()) <= 10_000 + 2100
    named = sorted((chunk, r["doc_id"]) for chunk, own in held.items() for r in own if r["doc_id"] is not None)
    assert [i for _, i in named] == list(range(2000))
    assert len(held) < 60


def test_words_are_cut_only_where_tokens_may_be():
    ranks = byte_tokens.read_ranks(f"{VOCABULARY}/byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice([" ", " ", "\n", "a", "'s", "'", "1", ".", "é", "\t", "\x85", "\xa0", "\x1c", "\0", "ll"]) for _ in range(rng.randint(0, 9)))
        assert [t for w in byte_tokens.cut_words(text) for t in encoding.encode_ordinary(w)] == encoding.encode_ordinary(text)


def test_packing_keeps_every_token_once_with_little_padding(docs):
    path = f"{VOCABULARY}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, end_id=2, capacity=256).collect()
    for doc_id, text in in_order(docs):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        tokens = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
        assert tokens == tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(tokens)}
    sizes = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sizes.get(p.sequence_id, 0)
        sizes[p.sequence_id] = p.offset + p.length
    assert max(sizes.values()) <= 256
    assert sum(256 - n for n in sizes.values() if n & (n - 1)) < 0.1 * sum(sizes.values())


def test_cuts_have_the_least_cost():
    rng = random.Random(2)
    for _ in range(100):
        points = sorted({0, *(rng.randint(1, 40) for _ in range(12))})
        if max(b - a for a, b in zip(points, points[1:])) > 15:
            continue
        penalties = [rng.randint(0, 9) for _ in points]
        best = {0: 0}
        for i, p in enumerate(points[1:], 1):
            best[p] = min(best[q] + 15 - (p - q) for q in points[:i] if p - q <= 15) + penalties[i]
        cuts = packing.choose_cuts(points, penalties, 15)
        assert sum(15 - (b - a) + penalties[points.index(b)] for a, b in zip(cuts, cuts[1:])) == best[points[-1]]


def test_word_encoder_forgets_without_harm(monkeypatch):
    monkeypatch.setattr(word_tokens, "CACHED_WORDS", 3)
    with open(f"{VOCABULARY}/word_bpe_49k.json", encoding="utf-8") as spec:
        encoder = word_tokens.WordEncoder(spec.read())
    first = encoder.encode(["one two three four", None])
    encoder.encode(["five six"])
    assert first[0].tolist() == encoder.encode(["one two three four"])[0].tolist() and not len(first[1])


def test_piece_counts_equal_a_unigram_tokenizer(docs):
    pieces = piece_counts.read_pieces(f"{VOCABULARY}/piece_bpe_32k.model")
    unigram = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    rows = {r.doc_id: r for r in piece_counts.count_tokens(docs, pieces).collect()}
    for doc_id, text in in_order(docs):
        words = [piece_counts.WORD_START + w.decode() for w in text.encode().split()]
        known = [w for w in words if all(c in pieces for c in w)]
        assert rows[doc_id].n_words == len(words)
        if len(known) == len(words):
            assert rows[doc_id].n_tokens == sum(len(unigram.encode(w).ids) for w in words)


def test_near_links_send_no_hash_table_whole(spark):
    prints = spark.range(4000).selectExpr("id AS node", "shiftleft(xxhash64(id div 2), 1) + id % 2 AS fingerprint")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        links = simhash.near_links(prints, 4).distinct().count()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert links == 2000


def test_fitted_scores_count_as_the_own_encoder_does(spark):
    path = f"{VOCABULARY}/piece_bpe_32k.model"
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    encoder = SentencePieceProcessor(model_file=path)
    expected = sum(len(encoder.encode(r.text or "")) for r in docs.select("text").collect())
    found = piece_counts.count_tokens(docs, piece_counts.fit_scores(docs, path, sample_rows=300)).agg(F.sum("n_tokens")).first()[0]
    assert abs(found / expected - 1) < 0.03


def test_scores_are_fitted_on_every_text(spark):
    path = f"{VOCABULARY}/piece_bpe_32k.model"
    encoder = SentencePieceProcessor(model_file=path)
    docs = spark.range(12_000).selectExpr("concat('number ', id, ' the') AS text")
    scores = piece_counts.fit_scores(docs.union(docs), path)
    texts = [f"number {i} the" for i in range(12_000)]
    used = Counter(encoder.id_to_piece(p) for t in texts for p in encoder.encode(t))
    total = used.total() + piece_counts.PRIOR_PIECES
    for piece in ("▁number", "▁the", "▁", "7"):
        assert scores[piece] == pytest.approx(math.log((used[piece] + piece_counts.PRIOR_PIECES / len(scores)) / total))


def test_every_piece_has_a_score_without_texts(no_docs):
    path = f"{VOCABULARY}/piece_bpe_32k.model"
    scores = piece_counts.fit_scores(no_docs, path)
    assert scores.keys() == piece_counts.read_pieces(path).keys() and len(set(scores.values())) == 1


def test_piece_counts_by_hand():
    counter = piece_counts.PieceCounter({"a": -1.0, "b": -1.0, "ab": -1.5, "abb": -9.0, "ba": -2.0})
    assert counter.count(["abba", "ab", "", "aéb", "ab", "ba"]).tolist() == [2, 1, 0, 4, 1, 1]


def test_language_evidence(spark):
    # Made-up texts in two toy languages; hosts and declarations speak where the text doesn't.
    rng = random.Random(9)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(i, say("abcde" if i % 2 else "vwxyz", 9), "xx" if i % 2 else "yy", "one.aa" if i % 2 else "two.bb") for i in range(200)]
    odd = [(1000, "m", "XX-us", None), (1001, "m", None, "two.bb"), (1002, None, "xx", "one.aa"), (1003, " 42!", None, None), (None, "abcde", "zz", "")]
    table = spark.createDataFrame(rows + odd, "id long, text string, said string, host string")
    model = language.train_language_model(table.filter("id < 100"), "text", "said")
    found = {r.id: r for r in language.identify_languages(table, model, ["id"], F.col("text"), F.col("said"), F.col("host")).collect()}
    alone = language.identify_languages(table.filter("id BETWEEN 100 AND 199"), model, ["id"], F.col("text")).collect()
    assert len(found) == 205
    assert all(r.language == ("xx" if r.id % 2 else "yy") for r in alone)
    assert (found[1000].language, found[1001].language, found[None].language) == ("xx", "yy", "xx")
    assert not found[1002].accepted and found[1002].language is None and not found[1003].accepted
    assert language.train_language_model(table.filter("false"), "text", "said").languages == []


def test_rare_languages_are_known_and_unknown_ones_rejected(spark):
    # Made-up toy languages of a few syllables each; "zz" is never labelled, "yy" seldom.
    rng = random.Random(6)
    syllables = {name: ["".join(rng.choice("abcdefghijklmnoprstuvz") for _ in range(3)) for _ in range(25)] for name in ("xx", "yy", "zz")}
    say = lambda name, n: " ".join("".join(rng.choices(syllables[name], k=2)) for _ in range(n))
    rows = [(i, say("xx", 30), "xx") for i in range(3000)] + [(i, say("yy", 30), "yy") for i in range(3000, 3010)]
    model = language.train_language_model(spark.createDataFrame(rows, "id long, text string, lang string"), label_rows=20)
    assert model.languages == ["xx", "yy"]
    texts = [(i, say(("xx", "yy", "zz")[i % 3], 30)) for i in range(90)] + [(90, say("xx", 40) + " " + say("yy", 40) + " " + say("xx", 40)), (91, "Это предложение написано по-русски.")]
    found = {r.id: r for r in language.identify_languages(spark.createDataFrame(texts, "id long, text string"), model, ["id"], F.col("text")).collect()}
    assert all(found[i].accepted == (i % 3 < 2) for i in range(90))
    assert all(found[i].language == ("xx", "yy")[i % 3] for i in range(90) if i % 3 < 2)
    assert found[90].accepted and found[90].language == "xx" and not found[91].accepted


def test_labels_match_their_declarations(spark):
    # Made-up toy languages under labels in several spellings.
    rng = random.Random(2)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(9))
    rows = [(i, say("abcde" if i % 2 else "vwxyz"), ("XX", "yy-Abcd", "xx_us", "YY")[(i + 1) % 4 if i % 2 == 0 else (i - 1) % 4]) for i in range(200)]
    table = spark.createDataFrame([*rows, (200, "m", "XX-us"), (201, "abcde", "42")], "id long, text string, lang string")
    models = [language.train_language_model(t) for t in (table, table.repartition(7))]
    assert models[0].languages == ["xx", "yy"] and (models[0].weights == models[1].weights).all()
    found = {r.id: r.language for r in language.identify_languages(table, models[0], ["id"], F.col("text"), F.col("lang")).collect()}
    assert found[200] == found[201] == "xx"


def test_a_host_with_most_rows_is_split(spark, split_joins):
    # Made-up texts, nearly all of one host.
    rows = [(i, "abc abd" if i % 2 else "xyz xyw", "xx" if i % 2 else "yy", "hot.aa" if i % 20 else f"h{i}.bb") for i in range(20_000)]
    table = spark.createDataFrame(rows, "id long, text string, lang string, host string").repartition(8)
    found = language.identify_languages(table, language.train_language_model(table), ["id"], F.col("text"), host=F.col("host"))
    assert {(r.id % 2, r.language) for r in found.collect()} == {(1, "xx"), (0, "yy")}
    assert split_joins(found) == 1


def test_pages_lose_their_markup(spark):
    html = "<!DOCTYPE html><HTML class=x lang='de-AT'><script>var t='</p>'</script><!-- a --><p>Guten <b>Tag</b></p>"
    row = spark.createDataFrame([(html,)], "html string").select(language.page_text(F.col("html")).alias("t"), language.page_language(F.col("html")).alias("l")).first()
    assert row.t.split() == ["Guten", "Tag"] and row.l == "de"


def test_empty_tables(no_docs):
    ranks = byte_tokens.read_ranks(f"{VOCABULARY}/byte_bpe_50k.tiktoken")
    for result in (
        simhash.simhash_groups(no_docs),
        repeated_text.remove_repeated_passages(no_docs),
        repeated_bytes.remove_repeated_bytes(no_docs),
        byte_tokens.encode_corpus(no_docs, ranks, decoded=True),
        packing.pack_documents(no_docs, f"{VOCABULARY}/word_bpe_49k.json", end_id=2),
        piece_counts.count_tokens(no_docs, {"a": -1.0}),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(4)
    say = lambda n: " ".join("".join(rng.choice("abdegilmnorstu") for _ in range(6)) for _ in range(n))
    clean = [say(80) for _ in range(30)]
    passage = say(60)
    texts = [*clean, clean[0], passage + " " + say(50), say(50) + " " + passage, None, "", "?!"]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == [*range(30), 31, 32]
    assert all(kept[i] == clean[i] for i in range(30)) and passage in kept[31] and len(kept[32].split()) == 50
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept)


def test_pipeline_stages_judge_rows_not_ids(spark, tmp_path):
    # Made-up rows: clean texts that share their id with a rejected one or have none, and repeated rows.
    import corpus_pipeline

    rng = random.Random(14)
    clean = [" ".join("".join(rng.choice("abdegilmnorstu") for _ in range(6)) for _ in range(60)) for _ in range(6)]
    rows = [(1, clean[0]), (1, "?!"), (1, None), (2, clean[1]), (2, clean[1]), (2, clean[2]), (None, clean[3]), (None, clean[3]), (None, clean[1]), (9, clean[4]), (8, clean[4]), (None, "42"), (7, clean[5])]
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x", 5) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, doc string, row int")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "doc", "row"]
    kept = sorted(((r.doc_id or 0, r.text) for r in docs.collect()))
    assert kept == sorted([(1, clean[0]), (2, clean[1]), (2, clean[2]), (0, clean[3]), (8, clean[4]), (7, clean[5])])


def test_pipeline_stages_write_no_second_copy_of_the_texts(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, f"one  text {i}", "en", "s", 11) for i in range(3)], "doc_id long, text string, lang string, source string, n_chars long")
    staged = os.path.join(shared_dir(spark), "staged")
    before = set(os.listdir(staged)) if os.path.isdir(staged) else set()
    for _, stage in corpus_pipeline.STAGES[:2]:
        stage(spark, docs, "").collect()
    assert (set(os.listdir(staged)) if os.path.isdir(staged) else set()) == before
    kept = repeated_text.remove_repeated_passages(docs, respace=False)
    assert sorted(r.text for r in kept.collect()) == [f"one  text {i}" for i in range(3)]


@pytest.mark.parametrize("n", [0, 3])
def test_nothing_is_accepted_without_labelled_texts(spark, tmp_path, n):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, "some text", None, "s", 9) for i in range(n)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "http://a.example/", "<p>text</p>")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = language.languages_of_texts(spark, str(tmp_path)).collect()
    assert len(found) == n + 1 and not any(r.accepted or r.language for r in found)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def tables(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_every_column_of_near_duplicate_documents(spark, docs, tables):
    prints = {}
    for i, text in in_order(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    groups = components(ids, np.bitwise_count(values[:, None] ^ values) <= 4)
    found = sorted(simhash.near_duplicate_documents(spark, tables).select("doc_id", "fingerprint", "component_id").collect())
    assert [tuple(r) for r in found] == [(i, f"{p:016x}", g) for (i, p), g in zip(prints.items(), groups)]


def test_every_column_of_documents_without_repeats(spark, docs, tables):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in in_order(docs)]
    first, expected = {}, []
    for i, words in texts:
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for i, words in texts:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        expected.append((i, len(words), len(gone), digest(" ".join(w for k, w in enumerate(words) if k not in gone).encode())))
    assert sorted(map(tuple, repeated_text.documents_without_repeats(spark, tables).collect())) == expected


def test_every_column_of_documents_without_repeated_bytes(spark, docs, tables):
    seen, expected = set(), []
    for i, text in in_order(docs):
        text, gone = text.encode(), set()
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(text[k : k + 100])
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        expected.append((i, len(text), len(gone), sum(k - 1 not in gone for k in gone), digest(kept)))
    rows = repeated_bytes.documents_without_repeated_bytes(spark, tables).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, rows.collect())) == expected


def test_every_column_of_packed_documents(spark, docs, tables):
    tokenizer = Tokenizer.from_file(f"{VOCABULARY}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    pieces, held, ends = packing.packed_documents(spark, tables).collect(), {}, {}
    ids = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [2], "<u4") for i, t in in_order(docs)}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == held.get(p.doc_id, 0) and p.doc_tokens == len(ids[p.doc_id])
        held[p.doc_id] = p.start + p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : held[p.doc_id]].tobytes())
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert held == {i: len(own) for i, own in ids.items()} and max(ends.values()) <= 4096


def test_every_column_of_document_token_counts(spark, docs, tables):
    pieces = piece_counts.fit_scores(docs, f"{VOCABULARY}/piece_bpe_32k.model")
    counter = piece_counts.PieceCounter(pieces)
    words = {i: [piece_counts.WORD_START + w for w in re.findall(r"[^\x20\x09-\x0D]+", t)] for i, t in in_order(docs)}
    expected = [(i, len(own), counter.count(own).sum()) for i, own in words.items()]
    assert sorted(map(tuple, piece_counts.document_token_counts(spark, tables).collect())) == expected


def test_digest_columns_of_the_whole_table(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = dict(in_order(docs))
    for r in byte_tokens.encoded_documents(spark, str(tmp_path)).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    rows = repeated_bytes.documents_without_repeated_bytes(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows) > 0


def test_word_windows_are_hashed_with_one_text_of_words_in_memory():
    from sitrep.llm.repeated_text import window_hashes

    class Words(list):
        alive = most = 0

        def __init__(self, words):
            super().__init__(words)
            Words.alive += 1
            Words.most = max(Words.most, Words.alive)

        def __del__(self):
            Words.alive -= 1

    texts = [b"a b c d", b"", b"a b c", b"x"] * 5
    hashes, starts, lengths = window_hashes((Words(t.split()) for t in texts), 3)
    assert Words.most <= 2
    assert lengths.tolist() == [4, 0, 3, 1] * 5
    assert starts.tolist() == [8 * i + at for i in range(5) for at in (0, 1, 4)]
    assert hashes[0] == hashes[2] != hashes[1]
