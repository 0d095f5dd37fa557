"""Token ids of whole texts under a BPE vocabulary with word ends, one lookup per word."""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from sitrep.llm.byte_tokens import Codes, gather

CACHED_WORDS = 500_000
END = "\x01"
UNUSUAL = regex.compile("[\x01\x1c-\x1fΣ]")


class WordEncoder:
    """Encodes texts as ``tokenizers`` does for a lower-casing byte-level BPE file with ``</w>`` word ends.

    White space always ends a word there, so each distinct word is encoded once and then
    looked up. New words are merged together by ``tiktoken``, with the word end written as a
    control character; words that hold that character or letters whose lower case depends
    on their neighbours go to ``tokenizers`` itself.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(spec)
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"] for t in parts["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks, self.sentence_ends = {}, []
        for token, rank in parts["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix("</w>")
                ranks[bytes(byte[c] for c in word) + END.encode() * (word != token)] = rank
                if word != token and word[-1:] in (".", "!", "?"):
                    self.sentence_ends.append(rank)
        self.line = ranks[b"\n"]
        self.merger = tiktoken.Encoding(
            "words", pat_str=f"[^{END}\n]+{END}|\n", mergeable_ranks=ranks, special_tokens={}
        )
        self._forget()

    def _forget(self) -> None:
        self.codes, self.tokens, self.starts, self.lengths = Codes(), np.empty(0, np.int32), *[np.empty(0, np.int64)] * 2

    def _learn(self, words: list[bytes]) -> None:
        words = [w.decode() for w in words]
        plain = "\n".join(["" if UNUSUAL.search(w) else w for w in words]) + "\n"
        marked = self.split.sub(rf"\g<0>{END}", unicodedata.normalize("NFC", plain).lower())
        ids = np.array(self.merger.encode_ordinary(regex.sub(r"[^\S\n]+", "", marked)), np.int32)
        ends = np.flatnonzero(ids == self.line)
        lengths = np.diff(ends, prepend=-1) - 1
        parts = np.split(ids, np.cumsum(lengths + 1))[:-1] if UNUSUAL.search("".join(words)) else None
        if parts:
            parts = [
                np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, np.int32) if UNUSUAL.search(w) else p[:-1]
                for w, p in zip(words, parts)
            ]
            ids, lengths = np.concatenate(parts), np.array(list(map(len, parts)))
        else:
            ids = np.delete(ids, ends)
        self.starts = np.concatenate((self.starts, len(self.tokens) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.tokens = np.concatenate((self.tokens, ids))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; NULL counts as empty."""
        if len(self.codes) > CACHED_WORDS:
            self._forget()
        known = len(self.codes)
        docs = [np.array(list(map(self.codes.__getitem__, (t or "").encode().split())), np.int64) for t in texts]
        if len(self.codes) > known:
            self._learn(list(self.codes)[known:])
        return [gather(self.tokens, self.starts[d], self.lengths[d]) for d in docs]
