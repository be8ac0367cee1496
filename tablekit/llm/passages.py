"""Removal of passages that an earlier document already holds.

A passage is a window of consecutive words.  Hashing every window of every
document would shuffle a row for each word, so a difference cover picks
anchors: hashed runs of words that start at positions which, modulo a period,
lie in a small set.  For any two positions some shift below the period puts
both into the set.  So two equal windows always share an anchor at the same
place inside both, whatever their positions.  Only windows around an anchor
that several documents hold are extended to full length and compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.native import bigint
from tablekit.llm.tokens import slices

#: A perfect difference cover: every difference modulo 7 is one of two members.
PERIOD, COVER = 7, (0, 1, 3)

#: What ``words_of`` finds, in a text.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Positions of a document and the two halves of the hash of what starts there.
Hashed = tuple[list[int], list[int], list[int]]


def words_of(text: str | None) -> list[bytes]:
    """The words between ASCII white space, unchanged, as UTF-8."""
    return (text or "").encode().split()


def anchors(words: list[bytes], window: int) -> Hashed:
    """The anchors of a document.  Their hashes have 48 bits, the upper ones of
    64: a chance match only costs the comparison of a window."""
    length = window - PERIOD + 1
    last = len(words) - length
    digest = xxhash.xxh64_intdigest
    starts = [at for block in range(0, last + 1, PERIOD) for shift in COVER if (at := block + shift) <= last]
    return starts, [(digest(b" ".join(words[at:at + length])) >> 16 << 16) - (1 << 63) for at in starts], [0] * len(starts)


def windows_around(words: list[bytes], window: int, shared: list[int]) -> Hashed:
    """The full windows, with 128-bit hashes, that hold an anchor of which the
    start is in ``shared``."""
    last, half = len(words) - window, (1 << 64) - 1
    starts = sorted({at for anchor in shared for at in range(max(anchor - PERIOD + 1, 0), min(anchor, last) + 1)})
    hashes = [xxhash.xxh3_128_intdigest(b" ".join(words[at:at + window])) for at in starts]
    return starts, [(h >> 64) - (1 << 63) for h in hashes], [(h & half) - (1 << 63) for h in hashes]


def _placed(docs: DataFrame, hashed: Callable[[dict], Hashed]) -> DataFrame:
    """What ``hashed`` finds in the rows, as one row for each key (``more``,
    ``key``) of a document: ``at``, the first place that holds it, and
    ``further``, the other places, null if there are none.

    Of the documents in a batch that hold a key, the one with the smallest id
    stands for all (``first``), and the others are settled.  ``met`` marks keys
    that another document of the batch holds too.

    Columns that differ from row to row stand side by side: the shuffled rows
    compress better that way.
    """
    names = ["first", "met", "at", "more", "key", "doc_id", "further"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 512):
                read = part.select([c for c in part.schema.names if c != "row"])
                found = [(row["doc_id"], *hashed(row)) for row in read.to_pylist()]
                doc = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
                at, key, more = (np.array([x for f in found for x in f[i]], np.int64) for i in (1, 2, 3))
                order = np.lexsort((doc, more, key))
                doc, at, key, more = doc[order], at[order].astype(np.int32), key[order], more[order]
                new_key = np.r_[len(key) > 0, (key[1:] != key[:-1]) | (more[1:] != more[:-1])][:len(key)]
                leads = new_key | np.r_[True, doc[1:] != doc[:-1]][:len(key)]
                further = _further(at, leads)
                order, doc, at, key, more, new_key = (c[leads] for c in (order, doc, at, key, more, new_key))
                starts = np.flatnonzero(new_key)
                sizes = np.diff(np.r_[starts, len(key)])
                smallest, largest = doc[starts], doc[starts + sizes - 1]
                columns = [doc == np.repeat(smallest, sizes), np.repeat(smallest < largest, sizes), at, more, key, doc]
                back = np.argsort(order)  # a document's rows together again: they compress well
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[back]) for c in columns), further.take(pa.array(back))], names=names)

    return docs.mapInArrow(
        rows, "first boolean, met boolean, at int, more bigint, key bigint, doc_id bigint, further array<int>")


def _further(at: np.ndarray, leads: np.ndarray) -> pa.ListArray:
    """For each place that leads a run, the rest of the run; null if it is alone."""
    rest = np.diff(np.r_[np.flatnonzero(leads), len(at)]) - 1
    ends = np.r_[0, np.cumsum(rest)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(at[~leads]), mask=pa.array(rest == 0))


def _with_holders(placed: DataFrame) -> DataFrame:
    """Adds ``smallest`` and ``largest``, the ids that hold a key among the
    documents that stand for their batch.  Settled rows are spread by document:
    a key that very many documents hold fills no single task."""
    same = Window.partitionBy("key", "more", F.when(F.col("first"), F.lit(None)).otherwise(F.col("doc_id")))
    return placed.withColumns({"smallest": F.min("doc_id").over(same), "largest": F.max("doc_id").over(same)})


def _positions(rows: DataFrame, name: str) -> DataFrame:
    places = F.concat(F.collect_list("at"), F.flatten(F.collect_list("further")))
    return rows.groupBy("doc_id").agg(places.alias(name))


def remove_repeats(docs: DataFrame, *carried: str, window: int = 13) -> DataFrame:
    """Every row of ``docs`` without the words of repeated passages: columns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words that stay,
    joined by single spaces).  If columns of ``docs`` are carried, ``row`` (a
    struct of them) comes first, and last ``rest``: the text as it was, line breaks
    and indentation included, without the passages.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller ``doc_id``.  Runs are judged on the texts as they
    come in.  Null texts have no words.  Rows that share a ``doc_id`` should be
    copies; they are never held against each other.  Rows without a ``doc_id``
    keep all words and remove none elsewhere.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    row = [F.struct(*carried).alias("row")] if carried else []
    docs = docs.select(*row, bigint(docs, "doc_id"), "text")
    named = docs.where("doc_id IS NOT NULL")

    # A copy of an earlier text repeats it whole; only the first one is searched.
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = texts.join(firsts, "digest").where("first_id < doc_id").select("doc_id", F.lit(True).alias("copy")).distinct()
    searched = named.join(copies, "doc_id", "left_anti")

    found = _placed(searched, lambda row: anchors(words_of(row["text"]), window))
    shared = _positions(_with_holders(found).where("met OR smallest < largest"), "shared")
    # All columns are read each time, so that all joins share one shuffle.
    found = _placed(named.join(shared, "doc_id"),
                    lambda row: windows_around(words_of(row["text"]), window, row["shared"]))
    repeated = _positions(_with_holders(found).where("NOT first OR smallest < doc_id"), "repeated")

    own = [c for c in docs.columns if c != "text"]
    new = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()} | ({"rest": pa.string()} if carried else {})
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in own)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text, starts, copy in zip(*(part[c].to_pylist() for c in ("text", "repeated", "copy"))):
                    words = words_of(text)
                    gone = _removed(len(words), window, starts or (), copy)
                    rows.append((len(words), sum(end - start for start, end in gone), _kept(words, gone),
                                 _rest(text, gone) if carried else None))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), new.values())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in own), *columns], names=[*own, *new])

    marked = named.join(repeated, "doc_id", "left").join(copies, "doc_id", "left").select(
        *docs.columns, "repeated", "copy").unionByName(docs.where("doc_id IS NULL").select(
            "*", F.lit(None).cast("array<int>").alias("repeated"), F.lit(None).cast("boolean").alias("copy")))
    return marked.mapInArrow(cut, f"{kinds}, n_words bigint, n_removed bigint, kept string{', rest string' if carried else ''}")


def _removed(n_words: int, window: int, repeated: Iterable[int], copy: bool | None) -> list[tuple[int, int]]:
    """The ranges of words to cut, in order and apart from each other."""
    if copy and n_words >= window:
        return [(0, n_words)]
    gone: list[tuple[int, int]] = []
    for at in sorted(repeated):
        start = gone.pop()[0] if gone and at <= gone[-1][1] else at
        gone.append((start, at + window))
    return gone


def _kept(words: list[bytes], gone: list[tuple[int, int]]) -> str:
    kept, at = [], 0
    for start, end in gone:
        kept += words[at:start]
        at = end
    return b" ".join(kept + words[at:]).decode()


def _rest(text: str | None, gone: list[tuple[int, int]]) -> str | None:
    """The text without ranges of its words.  Of the white space on both sides of
    a range, the side with more line breaks stays."""
    if not gone:
        return text
    spans = [word.span() for word in WORD.finditer(text)]
    if gone == [(0, len(spans))]:
        return ""
    rest, at = [], 0
    for start, end in gone:
        before = spans[start - 1][1] if start else 0
        after = spans[end][0] if end < len(spans) else len(text)
        left, right = text[before:spans[start][0]], text[spans[end - 1][1]:after]
        keep_left = start == 0 or (end < len(spans) and left.count("\n") > right.count("\n"))
        rest += [text[at:before], left if keep_left else right]
        at = after
    return "".join(rest) + text[at:]


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages taken out of ``text`` and
    ``n_chars`` counted again.  All else stays as it is, white space included."""
    cut = remove_repeats(docs, *(c for c in docs.columns if c not in ("text", "n_chars")))
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("bigint")}
    return cut.select(*[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
