"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The last token of a prefix's encoding is unique: it is the vocabulary token
ending there that can stand after the last token of the prefix before it.  So
one pass over a word finds, for every prefix, its last token; following these
back from the end gives the ids.  An automaton over the vocabulary yields the
tokens that end at each byte.  Two tokens can stand side by side unless some
merge would have joined across their border before both were complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tokens import WORDS, ChunkEncoder, byte_characters, slices

class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file in JSON.

    Inside, strings of bytes are Latin-1 strings: one character per byte.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        to_byte = byte_characters()
        vocabulary = content["model"]["vocab"]
        plain = {t: "".join(chr(to_byte[c]) for c in t) for t in vocabulary}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._bytes = {i: plain[t].encode("latin-1") for t, i in vocabulary.items()}
        self._bytes |= {i: t.encode() for t, i in self.special.items()}
        self._merge: dict[tuple[int, int], int] = {}
        # A token's edges: the pieces that its border byte belonged to while it
        # grew, each with the time (a merge's rank) at which it was merged away.
        self._left = {i: [(i, inf)] for i in self._bytes}
        self._right = {i: [(i, inf)] for i in self._bytes}
        whole = {i for t, i in vocabulary.items() if len(t) == 1}
        for rank, pair in enumerate(content["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, made = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self._merge[left, right] = rank
            if made not in whole and {left, right} <= whole and not self._joined_earlier(left, right, rank):
                whole.add(made)
                self._left[made] = [(made, inf), (left, rank), *self._left[left][1:]]
                self._right[made] = [(made, inf), (right, rank), *self._right[right][1:]]
        self._token = {plain[t]: i for t, i in vocabulary.items() if i in whole}
        self._endings = ahocorasick.Automaton()
        for text, i in self._token.items():
            self._endings.add_word(text, (i, len(text)))
        self._endings.make_automaton()
        self._apart: dict[tuple[int, int], bool] = {}
        self._words = regex.compile(WORDS)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _joined_earlier(self, left: int, right: int, before: float = inf) -> bool:
        """Whether a merge across the border comes before rank ``before``.
        Equal pairs merge from the left, hence the two kinds of comparison."""
        for x, x_gone in self._right[left]:
            for y, y_gone in self._left[right]:
                rank = self._merge.get((x, y), inf)
                if rank < x_gone and rank <= y_gone and rank < before:
                    return True
        return False

    def _side_by_side(self, left: int, right: int) -> bool:
        pair = (left, right)
        if pair not in self._apart:
            if len(self._apart) > 1_000_000:
                self._apart.clear()
            self._apart[pair] = not self._joined_earlier(left, right)
        return self._apart[pair]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word, given as a Latin-1 string of its bytes."""
        if word in self._token:
            return [self._token[word]]
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for at, (token, length) in self._endings.iter(word):
            end = at + 1
            if last[end] is None:
                before = last[end - length]
                if end == length or before is not None and self._side_by_side(before[0], token):
                    last[end] = (token, length)
        ids, end = [], len(word)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def ids(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens give their ids."""
        out: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for word in self._words.findall(part):
                    out += self.word_ids(word.encode().decode("latin-1"))
        return out

    def text(self, ids: Sequence[int]) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8
        become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace")


_CODECS: dict[str, tuple[BytePairCodec, ChunkEncoder]] = {}


def worker_codec(tokenizer_file: str) -> tuple[BytePairCodec, ChunkEncoder]:
    """This Python worker's codec for a file, kept from task to task."""
    if tokenizer_file not in _CODECS:
        codec = BytePairCodec(tokenizer_file)
        new = lambda strings: [np.array(codec.ids(s), "<u4").tobytes() for s in strings]
        _CODECS[tokenizer_file] = codec, ChunkEncoder(new)
    return _CODECS[tokenizer_file]


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and
    ``decoded`` (the text that the ids stand for) of every row of ``docs``.

    A null text counts as empty: no ids and an empty decoded text.  Rows are
    taken one by one, so repeated rows and null ids stay.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, encoder = worker_codec(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([codec.text(np.frombuffer(i, "<u4").tolist()) for i in ids], pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        coded, "doc_id bigint, n_tokens bigint, ids binary, decoded string")
