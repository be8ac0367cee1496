"""Token ids of whole texts, with the work shared between repeated words.

A byte-level tokenizer never joins what stands before a single space to what
follows it, so a text is the sequence of its space-separated chunks, and the
ids of a chunk are the same wherever it occurs.  ``ChunkEncoder`` remembers
the ids of chunks it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import regex

#: A space with other than white space on both sides.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


#: Where byte-level vocabularies of this family cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable
    Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(256, 512))
    return {chr(b if b in printable else next(other)): b for b in range(256)}


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def chunks_of(text: str) -> list:
    """The chunks of a text: a string for a chunk that follows a space, a
    tuple of the whole string for others: the first, which follows none, and a
    last one that ends in white space."""
    first, *parts = BOUNDARY.split(text)
    if parts and parts[-1][-1].isspace():
        parts[-1] = (" " + parts[-1], "end")
    return [(first, "end") if first[-1].isspace() else (first,), *parts]


def is_chunk(part: str | tuple[str]) -> bool:
    """Whether a part between two spaces is a chunk: it holds something, and no
    white space stands next to those spaces."""
    text = part if isinstance(part, str) else part[0]
    return text != "" and text == text.strip()


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_new`` gives the ids of many strings at once.  The first ``limit``
    chunks stay in memory, where most words in use are soon among them; of later
    ones, only the latest do.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], limit: int = 1_000_000):
        self._encode_new = encode_new
        self._limit = limit
        self._known: dict = {}
        self._latest: dict = {}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text; a null text counts as empty and has none."""
        known, found, gaps = self._known.get, [], []
        for text in texts:
            if not text:
                found.append([])
                continue
            parts = text.split(" ")
            parts[0] = (parts[0],)
            ids = list(map(known, parts))
            lacking = [(at, parts[at]) for at, i in enumerate(ids) if i is None] if None in ids else []
            # Parts that are known are chunks; if the others are too, so is every part.
            if not all(is_chunk(part) for _, part in lacking):
                parts = chunks_of(text)
                ids = list(map(known, parts))
                lacking = [(at, parts[at]) for at, i in enumerate(ids) if i is None]
            found.append(ids)
            gaps.append((ids, lacking))
        if new := list({c for _, lacking in gaps for _, c in lacking} - self._latest.keys()):
            strings = [c[0] if isinstance(c, tuple) else " " + c for c in new]
            self._latest.update(zip(new, self._encode_new(strings)))
        for ids, lacking in gaps:
            for at, chunk in lacking:
                ids[at] = self._latest[chunk]
        if len(self._known) < self._limit:
            self._known.update(self._latest)
            self._latest = {}
        elif len(self._latest) > self._limit // 8:
            self._latest = {}
        return [b"".join(ids) for ids in found]


def library_encoder(tokenizer_file: str) -> ChunkEncoder:
    """A ``ChunkEncoder`` over the tokenizers library and one of its files.

    For byte-level files, new chunks are cut into words here and go straight to
    the library's model, which takes half the time of a full call for each.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    content = json.loads(tokenizer.to_str())
    cutter = content["pre_tokenizer"] or {}
    plain = (cutter.get("type"), cutter.get("use_regex"), cutter.get("add_prefix_space")) == ("ByteLevel", True, False)
    special = [t["content"] for t in content["added_tokens"]]
    words, model = regex.compile(WORDS), tokenizer.model
    characters = {b: c for c, b in byte_characters().items()}

    space = characters[ord(" ")]

    def word_ids(word: str) -> list[int]:
        return [t.id for t in model.tokenize("".join(map(characters.__getitem__, word.encode())))]

    ends = lru_cache(word_ids)

    def ids(text: str) -> bytes:
        if not plain or content["normalizer"]:
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        start = text.rstrip(".,")
        letters = start.removeprefix(" ")
        if letters.isalpha():  # most chunks: one word and its full stop or comma
            if letters.isascii():  # these letters stand for themselves
                found = [t.id for t in model.tokenize(space + letters if len(letters) < len(start) else letters)]
            else:
                found = word_ids(start)
            if len(start) < len(text):
                found = found + ends(text[len(start):])
        elif any(t in text for t in special):
            found = tokenizer.encode(text, add_special_tokens=False).ids
        else:
            found = [i for word in words.findall(text) for i in word_ids(word)]
        return array("I", found).tobytes()

    return ChunkEncoder(lambda strings: [ids(s) for s in strings])


def slices(batch, size: int = 256) -> Iterator:
    """An Arrow batch in parts of few rows, so that long texts are in memory a
    few at a time."""
    for at in range(0, batch.num_rows, size):
        yield batch.slice(at, size)


_ENCODERS: dict[str, ChunkEncoder] = {}


def worker_encoder(tokenizer_file: str) -> ChunkEncoder:
    """This Python worker's encoder for a file, kept from task to task."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = library_encoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]
