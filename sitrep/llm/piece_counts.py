"""Token counts under a vocabulary of scored pieces, without tokenizing any text.

A word's best split has the highest sum of piece scores. The forward scores of a word depend
only on what stands before each position, so words that begin alike share them: walking the
distinct words in order visits the nodes of their trie, and each node is scored once.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sitrep.llm.byte_tokens import Codes

WORD_START = "▁"
UNKNOWN = 10.0
PRIOR_PIECES = 1000.0
CACHED_WORDS = 500_000
_WORD_END = re.compile(rb"(?<=[^ ]) ")


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a ``.model`` file, without its control, unknown and byte pieces."""
    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not any(f(i) for f in special)}


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Counter[bytes]]:
    """How often each part of the texts occurs, cut at spaces after words, about ``CACHED_WORDS`` distinct ones at a time.

    No piece reaches from a word over a space, so these parts have the pieces of the whole texts.
    """
    words = Counter()
    for batch in batches:
        for text in batch.column("text"):
            if len(text.as_buffer()):
                words.update(_WORD_END.split(text.as_buffer().to_pybytes()))
            if len(words) > CACHED_WORDS:
                yield words
                words = Counter()
    yield words


def fit_scores(docs: DataFrame, path: str, text_col: str = "text", sample_rows: int | None = None) -> dict[str, float]:
    """Log-probabilities of the pieces of a ``.model`` file, from how often its own encoder uses each.

    The scores in the file of a merging vocabulary are ranks of its merges, whose sums say nothing
    about a split. Here the words of all texts, copies of a text counted once, are encoded, each
    distinct word once per task. With ``sample_rows``, only about so many texts count, picked by
    their hash. A thousand further uses are spread evenly over all pieces, so those that the texts
    lack have a score too, as all do on an empty table.
    """
    pieces = read_pieces(path)
    with open(path, "rb") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=spec)
        used = np.zeros(model.vocab_size(), np.int64)
        for words in _counted_words(batches):
            used[model.piece_to_id(WORD_START)] += words.pop(b"", 0)
            for word, n in words.items():
                for piece in model.encode(word.decode()):
                    used[piece] += n
        ids = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array([model.id_to_piece(i) for i in ids.tolist()], pa.string()), pa.array(used[ids])], ["piece", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text")).dropna()
    if sample_rows is not None:
        place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
        texts = texts.filter(place < sample_rows / max(1, texts.agg(F.approx_count_distinct(place)).first()[0]))
    used = dict(texts.distinct().mapInArrow(run, "piece string, n long").groupBy("piece").sum("n").collect())
    total = sum(used.get(p, 0) for p in pieces) + PRIOR_PIECES
    return {p: math.log((used.get(p, 0) + PRIOR_PIECES / len(pieces)) / total) for p in pieces}


class PieceCounter:
    """Counts the pieces in each word's best split.

    A character without a piece of its own counts as one token for each of its bytes, at a
    score below any piece's. Of splits with equal scores, the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self.known: dict[str, float | None] = {p[:n]: None for p in pieces for n in range(1, len(p))}
        self.known |= pieces
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN

    def count(self, words: list[str]) -> np.ndarray:
        """Token counts of ``words``, in their order."""
        known, counts, before = self.known, np.zeros(len(words), np.int64), ""
        scores, sizes, begun = [0.0], [0], [[]]  # per trie depth: best score, its tokens, starts of pieces still open
        for at in sorted(range(len(words)), key=words.__getitem__):
            word, depth = words[at], 0
            for a, b in zip(before, word):
                if a != b:
                    break
                depth += 1
            del scores[depth + 1 :], sizes[depth + 1 :], begun[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                best, starts = None, []
                for start in (*begun[-1], end - 1):
                    score = known.get(word[start:end], self)
                    if score is self:
                        continue
                    starts.append(start)
                    if score is not None:
                        split = (scores[start] + score, -sizes[start] - 1)
                        if best is None or split > best:
                            best = split
                if known.get(word[end - 1]) is None:
                    split = (scores[-1] + self.unknown, -sizes[-1] - len(word[end - 1].encode()))
                    best = split if best is None else max(best, split)
                scores.append(best[0])
                sizes.append(-best[1])
                begun.append(starts)
            counts[at], before = sizes[-1], word
        return counts


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every text.

    Words are split at ASCII white space, which itself costs nothing but marks their start.
    NULL and empty texts have no words and no tokens. NULL and repeated ids are counted like
    others; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, codes, counts = PieceCounter(pieces), Codes(), np.empty(0, np.int64)
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            if len(codes) > CACHED_WORDS:
                codes, counts = Codes(), np.empty(0, np.int64)
            known = len(codes)
            docs = [np.array(list(map(codes.__getitem__, (t.as_py() or "").encode().split())), np.int64) for t in batch.column("text")]
            new = [WORD_START + w.decode() for w in list(codes)[known:]]
            counts = np.concatenate((counts, counter.count(new)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, docs)), pa.int64()), pa.array([counts[d].sum() for d in docs], pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document, to budget a training run."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, fit_scores(docs, os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
