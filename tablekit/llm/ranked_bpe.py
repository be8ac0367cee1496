"""Byte-level encoding and decoding by a file of ranked tokens.

A rank file lists byte strings, the ones merged first with the lowest ranks.  It
is turned into a sentencepiece model as it stands: every byte becomes a
character, every token a piece that scores the higher the lower its rank, and
text is not normalised.  That library then merges in the order of the ranks.  Texts
are cut into words first, as no token may reach across words.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablekit.llm.tokens import WORDS, ChunkEncoder, byte_characters, slices


def read_ranks(rank_file: str) -> list[bytes]:
    """The tokens of a rank file (base64 and rank on every line), by rank."""
    with open(rank_file, "rb") as file:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in file if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"the ranks in {rank_file} have gaps")
    return [ranked[rank] for rank in range(len(ranked))]


def piece_model(pieces: Sequence[str]) -> bytes:
    """A serialised sentencepiece model that merges ``pieces`` in their order; a
    piece's id is its place."""
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece, score=-rank)
    # The library wants a piece for unknown characters; all bytes are known, so it is never used.
    model.pieces.add(piece="<unk>" * 9, score=0, type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.unk_piece = model.pieces[-1].piece
    return model.SerializeToString()


class RankedCodec:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: str, words: str = WORDS):
        to_byte = byte_characters()
        self._character = {byte: character for character, byte in to_byte.items()}
        pieces = ["".join(map(self._character.__getitem__, token)) for token in read_ranks(rank_file)]
        self._whole = {piece: [rank] for rank, piece in enumerate(pieces)}
        self._model = SentencePieceProcessor(model_proto=piece_model(pieces))
        self._bytes = [bytes(map(to_byte.__getitem__, self._model.id_to_piece(i))) for i in range(len(pieces))]
        self._words = regex.compile(words)

    def ids(self, texts: Sequence[str]) -> list[list[int]]:
        """Ids of each text.  A word that is a token is that token, even one that
        no row of merges leads to."""
        split = [self._words.findall(text) for text in texts]
        mapped = {w: w.encode().decode("latin-1").translate(self._character) for w in set(chain.from_iterable(split))}
        found = {w: self._whole.get(m) for w, m in mapped.items()}
        rest = [w for w, ids in found.items() if ids is None]
        found.update(zip(rest, self._model.encode([mapped[w] for w in rest], num_threads=1)))
        return [list(chain.from_iterable(map(found.__getitem__, words))) for words in split]

    def bytes(self, ids: Sequence[int]) -> bytes:
        """The bytes that ids stand for; cut off inside a character, they are no UTF-8."""
        return b"".join(map(self._bytes.__getitem__, ids))


_CODECS: dict[str, tuple[RankedCodec, ChunkEncoder]] = {}


def worker_codec(rank_file: str) -> tuple[RankedCodec, ChunkEncoder]:
    """This Python worker's codec for a file, kept from task to task."""
    if rank_file not in _CODECS:
        codec = RankedCodec(rank_file)
        new = lambda strings: [array("I", ids).tobytes() for ids in codec.ids(strings)]
        _CODECS[rank_file] = codec, ChunkEncoder(new)
    return _CODECS[rank_file]


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and
    ``decoded`` (the bytes that the ids stand for) of every row of ``docs``.

    A null text counts as empty: no ids and no bytes.  Strings of special tokens
    are ordinary text.  Rows are taken one by one: repeated rows and null ids
    stay, and an empty table gives an empty one.  Only ``doc_id`` and ``text`` are read.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, encoder = worker_codec(rank_file)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([codec.bytes(np.frombuffer(i, "<u4").tolist()) for i in ids], pa.binary())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        coded, "doc_id bigint, n_tokens bigint, ids binary, decoded binary")
