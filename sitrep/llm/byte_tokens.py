"""Byte-level BPE over a corpus: each distinct word is encoded once, whoever uses it."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitrep.llm.chunks import CHUNK_BYTES, ask_buckets, in_chunks, pack, unpack

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATCHES = regex.compile(SPLIT).findall
WHITE_RUN = re.compile(r"\s\s|\0")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file: a vocabulary of fixed size."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codes(dict):
    """Numbers items in the order in which they are first looked up."""

    def __missing__(self, item):
        self[item] = code = len(self)
        return code


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` given by ``starts`` and ``lengths``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def cut_words(text: str) -> list[str]:
    """A text in words that ``SPLIT`` never joins: cut before single spaces and around single line ends.

    ``SPLIT`` gives a space to the word after it and keeps runs of white space together, so a
    text that has such runs is cut by ``SPLIT`` itself.
    """
    if WHITE_RUN.search(text):
        return MATCHES(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def encode_corpus(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
    decoded: bool = False, chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """``(doc_id, tokens)``: every text's token ids as little-endian unsigned 32-bit integers.

    With ``decoded``, a column of that name has the bytes that the ids stand for.

    Texts are cut into words, and words by ``SPLIT``. Each chunk of documents sends its distinct words
    to their buckets, a bucket encodes each of its words once, and the chunk puts the ids
    back in the order of its words. No special tokens are made: their spellings are
    ordinary text. NULL and empty texts have no tokens. Rows with a NULL id or a repeated
    id are encoded like others; other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chunks, buckets = in_chunks(rows, "doc_id", "text", chunk_bytes)
    kind = np.uint16 if max(ranks.values()) < 1 << 16 else np.uint32

    def words_of(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Each document's words as codes, the distinct words by bucket, and their codes in that order."""
        codes = Codes()
        docs = [np.array(list(map(codes.__getitem__, cut_words(t.as_py() or ""))), np.int64) for t in table["text"]]
        words = np.array(list(codes), object)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in codes), np.uint64, len(codes))
        own = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(own, kind="stable")
        cuts = np.flatnonzero(np.diff(own[order])) + 1
        return docs, [(own[part[0]], words[part]) for part in np.split(order, cuts) if len(part)], order

    def ask(table: pa.Table) -> Iterator[tuple[int, bytes]]:
        for bucket, words in words_of(table)[1]:
            sizes = np.fromiter(map(len, words), np.uint32, len(words))
            yield int(bucket), pack(pa.record_batch([pa.array(["".join(words)]), pa.array([sizes.tobytes()])], ["text", "sizes"]))

    def asked_words(question: bytes) -> list[str]:
        text, sizes = unpack([pa.scalar(question)]).to_pylist()[0].values()
        ends = np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64).tolist()
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    def answer(asked: list[bytes]) -> list[bytes]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        codes = Codes()
        parts = [np.array([codes[w] for w in asked_words(a)]) for a in asked]
        tokens = [encoding.encode_ordinary(w) for w in codes]
        lengths = np.fromiter(map(len, tokens), np.uint32, len(tokens))
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        flat = np.fromiter(chain.from_iterable(tokens), kind, int(lengths.sum()))
        return [
            pack(pa.record_batch([pa.array([v.tobytes()]) for v in (gather(flat, starts[p], lengths[p].astype(np.int64)), lengths[p])], ["tokens", "sizes"]))
            for p in parts
        ]

    def use(table: pa.Table, answers: list[bytes]) -> pa.Table:
        docs, _, order = words_of(table)
        tokens = []
        if answers:
            given = unpack(pa.array(answers, pa.binary())).to_pylist()
            flat = np.concatenate([np.frombuffer(g["tokens"], kind) for g in given])
            lengths = np.concatenate([np.frombuffer(g["sizes"], np.uint32) for g in given]).astype(np.int64)
            starts, place = np.cumsum(lengths) - lengths, np.argsort(order)
            starts, lengths = starts[place], lengths[place]
            tokens = [gather(flat, starts[d], lengths[d]).astype("<u4").tobytes() for d in docs]
        made = {"doc_id": table["doc_id"], "tokens": pa.array(tokens or [b""] * len(docs), pa.binary())}
        if decoded:
            made["decoded"] = decode(made["tokens"], ranks)
        return pa.table(made)

    names = ["tokens", "decoded"] if decoded else ["tokens"]
    schema = T.StructType([rows.schema["doc_id"], *[T.StructField(n, T.BinaryType()) for n in names]])
    return ask_buckets(chunks, ask, answer, use, schema)


def decode(tokens: pa.Array, ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each value's tokens, looked up in the token table. NULL stays NULL; an unknown id is an error."""
    token_bytes = {rank: token for token, rank in ranks.items()}.__getitem__
    return pa.array(
        [b"".join(map(token_bytes, np.frombuffer(t.as_buffer(), "<u4").tolist())) if t.is_valid else None for t in tokens],
        pa.binary(),
    )


def decode_corpus(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a binary column ``decoded`` (replacing one of that name) for its ``tokens``."""
    kept = [f for f in encoded.schema if f.name != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            columns = [*[batch.column(f.name) for f in kept], decode(batch.column("tokens"), ranks)]
            yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], "decoded"])

    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))


def encoded_documents(spark, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    ranks = read_ranks(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_corpus(docs, ranks, decoded=True).select(
        "doc_id",
        F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
