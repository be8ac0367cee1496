"""Alignment of two tokenizers: where a byte-level and a piece vocabulary cut a text alike.

A text is read as bytes, with a space before it.  Where tokens of both tokenizers
end at the same byte, a group of tokens closes.  What is known of a range of bytes
is a ``Fragment``: tokens up to the first common end, whose group may have begun
earlier, then closed groups, then tokens whose group is still open.  Fragments of
neighbouring ranges join to that of both, in any order of joining.  So the ranges of
a very long text are encoded in different tasks and joined in rounds.

Tokens never reach across a single space between two words, so a range can be
encoded with no more of the text around it than up to the next such space.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablekit.llm.ranked_bpe import read_ranks, worker_codec
from tablekit.llm.tokens import BOUNDARY, WORDS, slices
from tablekit.runtime import fresh_path

#: White space that is too long for the pattern matcher of the tiktoken library.
LONG_GAP = re.compile(r"\s{1000}")

#: Fragments that one round of joining puts together.
JOINED_AT_ONCE = 16

#: a and b: ids as little-endian unsigned 32-bit numbers.  groups: for each group how many ids of a and of b it holds.
ALIGNED = "doc_id bigint, a binary, b binary, groups binary"


class Fragment(NamedTuple):
    """The tokens that end in a range of bytes.  ``groups`` has a row for every
    common end, with the tokens of ``a`` and ``b`` since the one before; tokens
    after the last one are open."""

    a: np.ndarray
    b: np.ndarray
    groups: np.ndarray

    def then(self, other: Fragment) -> Fragment:
        groups = other.groups.copy()
        if len(groups):
            groups[0] += np.array([len(self.a), len(self.b)], groups.dtype) - self.groups.sum(axis=0, dtype=groups.dtype)
        return Fragment(*map(np.concatenate, ((self.a, other.a), (self.b, other.b), (self.groups, groups))))

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, start: int, end: int) -> Fragment:
        """The fragment of the bytes after ``start`` up to ``end``, given where each token ends."""
        in_a, in_b = (slice(*np.searchsorted(ends, [start, end], "right")) for ends in (a_ends, b_ends))
        a_ends, b_ends = a_ends[in_a] - start, b_ends[in_b] - start
        ends = np.zeros(end - start + 1, np.uint8)
        ends[a_ends] = 1
        ends[b_ends] += 1
        until = np.column_stack([np.flatnonzero(ends[own] == 2) + 1 for own in (a_ends, b_ends)])
        return cls(a[in_a], b[in_b], np.diff(until, axis=0, prepend=0).astype("<u4"))

    def packed(self) -> tuple[bytes, bytes, bytes]:
        return tuple(np.ascontiguousarray(x, "<u4").tobytes() for x in self)

    @classmethod
    def unpacked(cls, a: bytes, b: bytes, groups: bytes) -> Fragment:
        return cls(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), np.frombuffer(groups, "<u4").reshape(-1, 2))


class TwoTokenizers:
    """A byte-level vocabulary (a) and a piece vocabulary (b) over the same texts."""

    def __init__(self, rank_file: str, piece_file: str):
        a_bytes = read_ranks(rank_file)
        self._a = tiktoken.Encoding("ranked", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(a_bytes)}, special_tokens={})
        self._rank_file = rank_file
        self._b = SentencePieceProcessor(model_file=piece_file)
        self._b_bytes = [bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, tokens)), np.int64) for tokens in (a_bytes, self._b_bytes))

    def _a_ids(self, text: str) -> list[int]:
        if LONG_GAP.search(text):  # the library gives up on these
            return worker_codec(self._rank_file)[0].ids([text])[0]
        return self._a.encode_ordinary(text)

    def whole(self, texts: Sequence[str | None]) -> list[tuple[bytes, bytes, bytes]]:
        """The packed fragment of each text; empty where the pieces don't spell it."""
        a, b = [], []
        for text, ids in zip(texts, self._b.encode([t or "" for t in texts], num_threads=1)):
            spelt = text and b"".join(map(self._b_bytes.__getitem__, ids)) == (" " + text).encode()
            a.append(array("I", self._a_ids(" " + text)).tobytes() if spelt else b"")
            b.append(array("I", ids).tobytes() if spelt else b"")
        # The texts are aligned as one; then each takes its groups.
        groups = self._fragment(b"".join(a), b"".join(b)).groups
        cuts = np.searchsorted(np.cumsum(groups[:, 0], dtype=np.int64), np.cumsum([len(x) // 4 for x in a]), "right") * 8
        packed = groups.tobytes()
        return [(x, y, packed[start:end]) for x, y, (start, end) in zip(a, b, pairwise([0, *cuts.tolist()]))]

    def _fragment(self, a: bytes, b: bytes, start: int = 0, end: int | None = None) -> Fragment:
        a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        return Fragment.of(a, b, a_ends, b_ends, start, int(a_ends[-1]) if end is None and len(a) else end or 0)

    def ranges(self, texts: Sequence[str], starts: Sequence[int], ends: Sequence[int]) -> list[tuple[bytes, bytes, bytes]]:
        """The packed fragments of byte ranges, each in a text around it."""
        return [self._fragment(a, b, start, end).packed() if a else (b"", b"", b"")
                for (a, b, _), start, end in zip(self.whole(texts), starts, ends)]


def ranges_of(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cuts a long text into ranges of about ``size`` characters: for each a text
    around it that begins and ends between words, and the range's first and last byte in that text."""
    text = " " + text
    safe = [0, *(m.start() for m in BOUNDARY.finditer(text)), len(text)]
    edges = [0]
    for at in range(size, len(text), size):
        if bisect_right(safe, at) > bisect_right(safe, edges[-1]):  # else one word fills all of it
            edges.append(at)
    for start, end in pairwise([*edges, len(text)]):
        first, last = safe[bisect_right(safe, start) - 1], safe[bisect_left(safe, end)]
        before = len(text[first:start].encode())
        yield text[first + 1:last], before, before + len(text[start:end].encode())


_PAIRS: dict[tuple[str, str], TwoTokenizers] = {}


def worker_pair(*files: str) -> TwoTokenizers:
    """This Python worker's tokenizers, kept from task to task."""
    if files not in _PAIRS:
        _PAIRS[files] = TwoTokenizers(*files)
    return _PAIRS[files]


def _columns(names: str, first: Sequence[pa.Array], fragments: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
    columns = [*first, *(pa.array(c, pa.binary()) for c in (zip(*fragments) if fragments else ((), (), ())))]
    return pa.RecordBatch.from_arrays(columns, names=names.split())


def _stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared scratch folder, tightly packed, and read again."""
    path = fresh_path(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def align(docs: DataFrame, rank_file: str, piece_file: str, range_size: int = 32_768) -> DataFrame:
    """The tokens of both tokenizers and their groups for every row of ``docs``
    (see ``ALIGNED``), as a stored table.

    Texts that are null, empty or not spelt by the pieces have no tokens.  Texts
    of over ``range_size`` characters are cut into ranges.  Rows are taken one by
    one, so repeated rows and null ids stay; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    is_long = F.coalesce(F.length("text") > range_size, F.lit(False))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = worker_pair(rank_file, piece_file)
        for batch in batches:
            for part in slices(batch, 64):
                yield _columns("doc_id a b groups", [part["doc_id"]], pair.whole(part["text"].to_pylist()))

    whole = docs.where(~is_long).mapInArrow(short, ALIGNED)
    return _stored(whole.unionByName(_align_long(docs.where(is_long), rank_file, piece_file, range_size)), "aligned")


def _align_long(docs: DataFrame, rank_file: str, piece_file: str, range_size: int) -> DataFrame:
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                (row,) = part.to_pylist()
                rows = [(row["row"], row["doc_id"], n, *found) for n, found in enumerate(ranges_of(row["text"], range_size))]
                types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["row", "doc_id", "n", "text", "start", "end"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = worker_pair(rank_file, piece_file)
        for batch in batches:
            for part in slices(batch, 16):
                found = pair.ranges(*(part[c].to_pylist() for c in ("text", "start", "end")))
                yield _columns("row doc_id n a b groups", [part["row"], part["doc_id"], part["n"]], found)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        fragments = [Fragment.unpacked(*r) for r in zip(rows["a"], rows["b"], rows["groups"])]
        spelt = all(len(f.a) for f in fragments)
        a, b, groups = reduce(Fragment.then, fragments).packed() if spelt else (b"", b"", b"")
        return rows[["row", "doc_id"]].iloc[:1].assign(n=rows["n"].iat[0] // JOINED_AT_ONCE, a=[a], b=[b], groups=[groups])

    ranges = _stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        cut, "row bigint, doc_id bigint, n bigint, text string, start bigint, end bigint"), "text-ranges")
    last = ranges.agg(F.max("n")).first()[0] or 0
    schema = "row bigint, doc_id bigint, n bigint, a binary, b binary, groups binary"
    fragments = ranges.repartition(spark.sparkContext.defaultParallelism).mapInArrow(encode, schema)
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("n") / JOINED_AT_ONCE)).applyInPandas(join, schema)
        last //= JOINED_AT_ONCE
    return fragments.select("doc_id", "a", "b", "groups")


def _links(part: pa.RecordBatch) -> tuple[Fragment, np.ndarray]:
    """The tokens of some rows as one fragment, and a number for the pair of
    tokens that ends each group."""
    every = Fragment.unpacked(*(b"".join(part[c].to_pylist()) for c in ("a", "b", "groups")))
    ends = np.cumsum(every.groups, axis=0, dtype=np.int64) - 1
    return every, every.a[ends[:, 0]].astype(np.int64) << 32 | every.b[ends[:, 1]]


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, ``count`` of every pair of tokens that end together
    somewhere, and ``best``: whether no other pair with this ``b_id`` is more frequent.

    Of two such tokens one spells the end of the other.  So there are no more
    pairs than the two vocabularies have bytes, however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, new = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            found, places = np.unique(np.concatenate([pairs, *new]), return_inverse=True)
            weights = np.concatenate([counts, np.ones(len(places) - len(counts), np.int64)])
            return found, np.bincount(places, weights, len(found)).astype(np.int64)

        for batch in batches:
            for part in slices(batch, 64):
                new.append(_links(part)[1])
                if sum(map(len, new)) > 2_000_000:
                    (pairs, counts), new = summed(), []
        pairs, counts = summed()
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "count"])

    pairs = aligned.select("a", "b", "groups").mapInArrow(count, "pair bigint, count bigint").groupBy("pair").agg(
        F.sum("count").alias("count")).select(F.shiftright("pair", 32).alias("a_id"), F.expr("pair & 4294967295").alias("b_id"), "count")
    return pairs.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b_id")))


def link_scores(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """For every row of ``aligned``: ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    (pairs of tokens that end together), ``n_best`` (those that are ``best`` in
    ``pairs``), ``count_sum`` (over their counts) and ``groups`` as text, such as
    ``5,7|2;9|3``: ids of the first tokenizer, then those of the second, group by group."""
    found = pairs.select((F.shiftleft("a_id", 32) + F.col("b_id")).alias("pair"), "count", "best").toPandas().sort_values("pair")
    table = aligned.sparkSession.sparkContext.broadcast([found[c].to_numpy() for c in ("pair", "count", "best")])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = table.value
        names: list[str] = []
        for batch in batches:
            for part in slices(batch, 64):
                every, links = _links(part)
                at = np.searchsorted(pair, links)
                sizes = [np.array([len(x) for x in part[c].to_pylist()], np.int64) // w for c, w in (("a", 4), ("b", 4), ("groups", 8))]
                edges = np.r_[0, np.cumsum(sizes[2])]
                per_row = lambda values: np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][edges])
                tokens = every_token(every)
                names += [f"{i}{end}" for i in range(len(names) // 4, int(tokens.max(initial=-1)) // 4 + 1) for end in ",|,;"]
                ends = np.cumsum(sizes[0] + sizes[1]).tolist()
                texts = ["".join(map(names.__getitem__, tokens[start:end].tolist()))[:-1] for start, end in pairwise([0, *ends])]
                columns = [*sizes, sizes[2], per_row(best[at]), per_row(count[at])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns), pa.array(texts, pa.string())],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return aligned.mapInArrow(scored, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                      "count_sum bigint, groups string")


def every_token(fragment: Fragment) -> np.ndarray:
    """All tokens, group by group and ``a`` before ``b``, as 4 times the id, plus 1
    for the last of its kind in a group, plus 2 for those of ``b``."""
    groups = fragment.groups.astype(np.int64)
    ends = np.cumsum(groups, axis=0)
    out = np.empty(len(fragment.a) + len(fragment.b), np.int64)
    last_a, last_b = ends[:, 0] + ends[:, 1] - groups[:, 1] - 1, ends[:, 0] + ends[:, 1] - 1
    out[np.arange(len(fragment.a)) + np.repeat(ends[:, 1] - groups[:, 1], groups[:, 0])] = fragment.a.astype(np.int64) * 4
    out[np.arange(len(fragment.b)) + np.repeat(ends[:, 0], groups[:, 1])] = fragment.b.astype(np.int64) * 4 + 2
    out[last_a] += 1
    out[last_b] += 1
    return out
