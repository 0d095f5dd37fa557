"""Removal of byte strings that occur earlier in the corpus, confirmed on a Burrows-Wheeler transform.

Every string of the minimum length is anchored at the 48-byte gram with the smallest hash in
it, so equal strings have equal anchors wherever they stand. The strings of a text that share
an anchor overlap and form a fragment. Chunks first ask which fragments occur earlier as a
whole: those are copies. Fragments that only share their anchor with different ones may
still have strings in common. They meet in the anchor's bucket, where a Burrows-Wheeler
transform of the fragments tells equal strings apart.

The edges of a frequent passage differ in every document but share an anchor. The strings of
such crowded anchors are compared by their own hashes instead, each distinct one once per
chunk, so they spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitrep.llm.byte_tokens import gather
from sitrep.llm.chunks import CHUNK_BYTES, ask_buckets, in_chunks

GRAM = 48
SLICE_BYTES = 1 << 20
FINER = 8
CROWD_IN_CHUNK = 64
CROWD = 4096
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = 30


def fragments(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``starts`` of ``length``-byte strings with one anchor: first start, size and anchor hash."""
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    words = text.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    grams = np.zeros(len(text) - GRAM + 1, np.uint64)
    for at in range(0, GRAM, 8):
        grams = (grams ^ words[at : at + len(grams)]) * SPREAD
        grams ^= grams >> np.uint64(29)
    grams *= SPREAD
    low = grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    reach, wanted = 1, length - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    anchors = (low[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(starts) != 1))))
    return starts[first], np.diff(np.concatenate((first, [len(starts)]))), grams[anchors[first]]


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``text`` sorted by at least ``length`` symbols from there on.

    Ranks by some symbols are joined, two or three at a time, to ranks by as many times more.
    Symbols are under 512 and the last one occurs nowhere else, so reading on from the start is harmless.
    """
    keys, known = np.zeros(len(text), np.uint64), 7
    for i in range(known):
        keys = keys << np.uint64(9) | np.roll(text, -i).astype(np.uint64)
    times = 3 if len(text) < 1 << 21 else 2
    while True:
        order = np.argsort(keys)
        if known >= length:
            return order
        ranks = np.empty(len(text), np.uint64)
        ordered = keys[order]
        ranks[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
        keys = ranks
        for i in range(1, times):
            keys = keys << np.uint64(63 // times) | np.roll(ranks, -i * known)
        known *= times


def short_prefix_bounds(symbols: np.ndarray, length: int) -> np.ndarray:
    """Where neighbouring suffixes share fewer than ``length`` symbols, from their transform alone.

    ``symbols[i]`` stands before the i-th suffix. The interval of all suffixes that begin with a
    string gives, by one backward step per symbol, the intervals of the strings one symbol
    longer. Going breadth first, an interval's end is reached first by the shortest string
    that ends there, whose length less one is the common prefix at that bound. Intervals whose end is known
    aren't followed, and the search stops at ``length``: bounds left open share at least that much.
    """
    back, every = np.empty(len(symbols), np.int64), np.arange(len(symbols))
    back[np.argsort(symbols, kind="stable")] = every
    bound = np.zeros(len(symbols) + 1, bool)
    begins, ends = np.array([0]), np.array([len(symbols)])
    for _ in range(length):
        sizes = ends - begins
        single = sizes == 1
        wide, sizes = begins[~single], sizes[~single]
        places = gather(every, wide, sizes)
        steps = (np.repeat(np.arange(len(wide)), sizes) << 9 | symbols[places]) << PLACE_BITS | places
        steps.sort()
        new = np.flatnonzero(np.diff(steps >> PLACE_BITS, prepend=-1))
        last = np.concatenate((new[1:], [len(steps)]))[: len(new)] - 1
        places = steps & ((1 << PLACE_BITS) - 1)
        begins = np.concatenate((back[begins[single]], back[places[new]]))
        ends = np.concatenate((back[ends[single] - 1], back[places[last]])) + 1
        fresh = ~bound[ends]
        begins, ends = begins[fresh], ends[fresh]
        bound[ends] = True
        if not len(ends):
            break
    return bound[:-1]


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, at which places a ``length``-byte string starts that also starts in an earlier text or place."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + np.int16(2)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.concatenate((np.insert(data, np.cumsum(sizes), 1), np.zeros(1, np.int16)))
    order = suffix_order(data, length)
    groups = np.cumsum(short_prefix_bounds(data[order - 1], length))
    begins = np.cumsum(sizes + 1) - sizes - 1
    whole = np.zeros(len(data), bool)
    whole[gather(np.arange(len(data)), begins, sizes - length + 1)] = True
    kept = whole[order]
    order, groups = order[kept], groups[kept]
    first = np.full(groups[-1] + 1 if len(groups) else 0, len(data))
    np.minimum.at(first, groups, order)
    repeated = np.zeros(len(data), bool)
    repeated[order] = order > first[groups]
    return [repeated[b : b + n - length + 1] for b, n in zip(begins, sizes)]


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """``(doc_id, n_bytes, kept, spans)``: texts without the bytes of any ``length``-byte string seen before.

    A string was seen before if it also starts in a document with a smaller id or earlier in
    the same one; overlaps count, and strings are judged on the corpus as it was. ``kept`` has
    the remaining bytes (which may cut a character in two) and ``spans`` the maximal removed runs
    as ``(start, end)``. ``length`` must be at least 56. Fragments are told apart by 64-bit hashes.

    NULL texts count as empty. Rows with equal ids follow each other in the order of their
    texts. Rows without an id keep everything and remove nothing elsewhere. Other columns are left out.

    An anchor is crowded if one chunk has more than ``CROWD_IN_CHUNK`` different fragments of
    it, or all chunks together more than ``CROWD``. Its strings are told apart by 64-bit hashes too.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chunks, buckets = in_chunks(rows, "doc_id", "text", chunk_bytes)

    def cut(table: pa.Table) -> tuple[pa.Table, bytes, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Documents in order, their joined bytes and offsets, and their fragments with the hash of each."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = [(t.as_py() or "").encode() for t in table["text"]]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        counts = np.where(table["doc_id"].is_valid().to_numpy(), np.maximum(sizes - length + 1, 0), 0)
        text = b"".join(texts)
        cuts = [0, *(np.flatnonzero(np.diff(offsets[1:] // SLICE_BYTES)) + 1).tolist(), len(texts)]
        parts = []
        for a, b in zip(cuts, cuts[1:]):
            part = np.frombuffer(text, np.uint8, offsets[b] - offsets[a], offsets[a]) if offsets[b] > offsets[a] else np.empty(0, np.uint8)
            first, size, anchor = fragments(part, gather(np.arange(len(part)), offsets[a:b] - offsets[a], counts[a:b]), length)
            parts.append((first + offsets[a], size, anchor))
        found = tuple(map(np.concatenate, zip(*parts)))
        hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(found[0].tolist(), (found[0] + found[1] + length - 1).tolist())),
            np.uint64, len(found[0]),
        )
        return table, text, offsets, found, hashes

    def by_bucket(anchors: np.ndarray, buckets: int) -> list[np.ndarray]:
        """Fragments by the bucket of their anchor, in their order."""
        own = (anchors >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        order = np.argsort(own, kind="stable")
        return [p for p in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(p)]

    def bucket_of(anchor: np.uint64, buckets: int) -> int:
        return (int(anchor) >> 32) * buckets >> 32

    def firsts(hashes: np.ndarray) -> np.ndarray:
        return np.sort(np.unique(hashes, return_index=True)[1])

    def distinct(anchors: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fragments to ask about, the hashes to send, and the different fragments of anchors crowded in this chunk.

        A crowded anchor is asked about once, with its own hash in place of a fragment's.
        """
        first = firsts(hashes)
        _, one, place, count = np.unique(anchors[first], return_index=True, return_inverse=True, return_counts=True)
        crowded = count[place] > CROWD_IN_CHUNK
        asked = np.sort(np.concatenate((np.flatnonzero(~crowded), one[count > CROWD_IN_CHUNK])))
        return first[asked], np.where(crowded[asked], anchors[first[asked]], hashes[first[asked]]), first[crowded]

    def ask_copies(table: pa.Table) -> Iterator[tuple[int, bytes]]:
        _, _, _, (_, _, anchors), hashes = cut(table)
        first, sent, _ = distinct(anchors, hashes)
        for part in by_bucket(anchors[first], buckets):
            yield bucket_of(anchors[first[part[0]]], buckets), np.concatenate((anchors[first[part]], sent[part])).tobytes()

    def answer_copies(asked: list[bytes]) -> list[bytes]:
        """Per fragment: 1 if an earlier chunk has it, 3 if it is new and its anchor crowded, 2 if it is new but others share its anchor, else 0."""
        parts = [np.frombuffer(a, np.uint64).reshape(2, -1) for a in asked]
        anchors, hashes = np.concatenate(parts, axis=1)
        known = np.ones(len(hashes), bool)
        first = firsts(hashes)
        known[first] = False
        _, place, count = np.unique(anchors[first], return_inverse=True, return_counts=True)
        crowded = (count > CROWD) | (np.bincount(place, anchors[first] == hashes[first], len(count)) > 0)
        result = known.astype(np.uint8)
        result[first] = np.where(crowded[place], 3, np.where(count[place] > 1, 2, 0))
        return [r.tobytes() for r in np.split(result, np.cumsum([p.shape[1] for p in parts])[:-1])]

    def use_copies(table: pa.Table, answers: list[bytes]) -> pa.Table:
        table, _, offsets, (starts, sizes, anchors), hashes = cut(table)
        first, _, crowded = distinct(anchors, hashes)
        state = np.ones(len(hashes), np.uint8)
        for part, told in zip(by_bucket(anchors[first], buckets), answers, strict=True):
            state[first[part]] = np.frombuffer(told, np.uint8)
        state[crowded] = 3
        doc = np.searchsorted(offsets, starts, "right") - 1
        rows = np.stack((starts - offsets[doc], sizes, anchors.view(np.int64)), axis=1)
        ends = np.arange(len(offsets))
        for name, wanted in (("copied", 1), ("open", 2), ("crowded", 3)):
            own = state == wanted
            cuts = np.searchsorted(doc[own], ends)
            data = rows[own]
            table = table.append_column(name, pa.array([data[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
        return table

    def open_fragments(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Texts of the chunk's open fragments, their documents and their (start, size, anchor)."""
        texts, owners, found = [], [], [np.empty((0, 3), np.int64)]
        for i, (text, held) in enumerate(zip(table["text"], table["open"])):
            if len(held.as_buffer()):
                rows, text = np.frombuffer(held.as_buffer(), np.int64).reshape(-1, 3), text.as_py().encode()
                texts += [text[a : a + n + length - 1] for a, n, _ in rows.tolist()]
                owners += [i] * len(rows)
                found.append(rows)
        return texts, np.array(owners, np.int64), np.concatenate(found)

    def crowded_strings(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the strings that start in fragments of crowded anchors, their documents and their starts."""
        hashes, owners, places = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, (text, held) in enumerate(zip(table["text"], table["crowded"])):
            if len(held.as_buffer()):
                rows, text = np.frombuffer(held.as_buffer(), np.int64).reshape(-1, 3), text.as_py().encode()
                starts = np.concatenate([np.arange(a, a + n) for a, n, _ in rows.tolist()])
                hashes += [xxhash.xxh3_64_intdigest(text[a : a + length]) for a in starts.tolist()]
                owners.append(np.full(len(starts), i))
                places.append(starts)
        return np.array(hashes, np.uint64), np.concatenate(owners), np.concatenate(places)

    def ask_strings(table: pa.Table) -> Iterator[tuple[int, bytes]]:
        texts, _, found = open_fragments(table)
        anchors = found[:, 2].view(np.uint64) if len(found) else np.empty(0, np.uint64)
        for part in by_bucket(np.ascontiguousarray(anchors), FINER * buckets):
            sizes = np.array([len(part), *(len(texts[i]) for i in part)], np.int64)
            yield bucket_of(anchors[part[0]], FINER * buckets), sizes.tobytes() + b"".join([texts[i] for i in part])
        hashes = np.unique(crowded_strings(table)[0])
        for part in by_bucket(hashes, buckets):
            yield FINER * buckets + bucket_of(hashes[part[0]], buckets), bytes(8) + hashes[part].tobytes()

    def answer_strings(asked: list[bytes]) -> list[bytes]:
        """A bit per string: whether it starts earlier. Questions that begin with a count of 0 hold hashes of strings."""
        if not any(asked[0][:8]):
            parts = [np.frombuffer(a, np.uint64, offset=8) for a in asked]
            earlier = np.ones(sum(map(len, parts)), bool)
            earlier[firsts(np.concatenate(parts))] = False
            return [np.packbits(e).tobytes() for e in np.split(earlier, np.cumsum([len(p) for p in parts])[:-1])]
        texts, counts = [], []
        for a in asked:
            n = int(np.frombuffer(a, np.int64, 1)[0])
            ends = 8 * (n + 1) + np.concatenate(([0], np.cumsum(np.frombuffer(a, np.int64, n, 8))))
            texts += [a[x:y] for x, y in zip(ends.tolist(), ends[1:].tolist())]
            counts.append(n)
        found, at, answers = repeated_starts(texts, length), 0, []
        for n in counts:
            answers.append(np.packbits(np.concatenate(found[at : at + n])).tobytes())
            at += n
        return answers

    def use_strings(table: pa.Table, answers: list[bytes]) -> pa.Table:
        _, owners, found = open_fragments(table)
        texts = [(t.as_py() or "").encode() for t in table["text"]]
        extra: dict[int, list[np.ndarray]] = {}
        hashes, holders, starts = crowded_strings(table)
        strings, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        by_hash = by_bucket(strings, buckets)
        in_fragments, in_strings = answers[: len(answers) - len(by_hash)], answers[len(answers) - len(by_hash) :]
        earlier = np.zeros(len(strings), bool)
        for part, told in zip(by_hash, in_strings, strict=True):
            earlier[part] = np.unpackbits(np.frombuffer(told, np.uint8), count=len(part))
        seen = earlier[place] | (first[place] != np.arange(len(hashes)))
        for doc, at in zip(holders[seen].tolist(), starts[seen].tolist()):
            extra.setdefault(doc, []).append((at, 1, 0))
        if len(found):
            for part, told in zip(by_bucket(np.ascontiguousarray(found[:, 2]).view(np.uint64), FINER * buckets), in_fragments, strict=True):
                sizes = found[part, 1]
                seen = np.flatnonzero(np.unpackbits(np.frombuffer(told, np.uint8), count=int(sizes.sum())))
                own = np.searchsorted(np.cumsum(sizes), seen, "right")
                places = found[part[own], 0] + seen - (np.cumsum(sizes) - sizes)[own]
                for doc, at in zip(owners[part[own]].tolist(), places.tolist()):
                    extra.setdefault(doc, []).append((at, 1, 0))
        kept, spans = [], []
        for i, (text, copied) in enumerate(zip(texts, table["copied"])):
            rows = np.frombuffer(copied.as_buffer(), np.int64).reshape(-1, 3)
            if i in extra:
                rows = np.concatenate((rows, extra[i]))
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, rows[:, 0], 1)
            np.subtract.at(change, rows[:, 0] + rows[:, 1] + length - 1, 1)
            gone = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2).tolist() if len(rows) else []
            spans.append([{"start": a, "end": b} for a, b in edges])
            kept.append(b"".join([text[a:b] for a, b in zip([0, *(e for _, e in edges)], [*(s for s, _ in edges), len(text)])]))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_bytes": pa.array(list(map(len, texts)), pa.int64()),
                "kept": pa.array(kept, pa.binary()),
                "spans": pa.array(spans, pa.list_(span)),
            }
        )

    judged = ask_buckets(chunks, ask_copies, answer_copies, use_copies)
    return ask_buckets(
        judged, ask_strings, answer_strings, use_strings,
        "doc_id long, n_bytes long, kept binary, spans array<struct<start: bigint, end: bigint>>",
    )


def documents_without_repeated_bytes(spark, tables_dir: str) -> DataFrame:
    """Bytes of each document, those removed because a 100-byte string occurs earlier, and a digest of the rest."""
    rest = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rest.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
