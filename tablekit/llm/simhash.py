"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles.  Fingerprints within a few differing bits are
linked, and linked documents form groups.

To find the links, read the fingerprints as paths of a binary trie and walk
pairs of nodes down together: each pair carries the bits in which its paths
differ so far, and is dropped once these exceed the limit.  The upper levels
are dealt out over the cluster.  Two fingerprints with at most ``d`` differing
bits agree in one of ``d + 1`` bands of bits, so for each band a trie that
starts with it needs only the pairs that agree there; every band value is then
a trie of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import components
from tablekit.llm.tokens import slices
from tablekit.runtime import stored

#: Fingerprints of one band value that a task joins in one go.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text, as an unsigned number.

    Words stand between ASCII white space, with A-Z in lower case.  Every
    shingle counts as often as it occurs.  A text with fewer words than a
    shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, last = xxhash.xxh64_digest, max(len(words) - shingle + 1, 1)
    hashes = b"".join([digest(b" ".join(words[i:i + shingle]), 42) for i in range(last)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    ones = sum(bits[i:i + 255].sum(0, dtype=np.uint8).astype(np.int64) for i in range(0, last, 255))
    return int(np.packbits(2 * ones > last).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)``; the 64 bits are held in a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                prints = np.array([fingerprint(t, shingle) for t in part["text"].to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))],
                                                 names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def trie_links(left: np.ndarray, right: np.ndarray, left_group: np.ndarray, right_group: np.ndarray,
               max_bits: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints of the same group that differ in at most
    ``max_bits`` bits.  Both sides are sorted by group, then by fingerprint.

    Every group is a trie on either side, and the walk starts with the pair of
    its roots.  It goes down ``step`` levels at a time.  A node is a run of
    equal prefixes; a pair of nodes lives while its prefixes differ in few
    enough bits.
    """
    sides, groups = (left, right), (left_group, right_group)
    starts = [np.flatnonzero(np.r_[len(g) > 0, g[1:] != g[:-1]]) for g in groups]
    pairs = np.stack(np.intersect1d(*[g[s] for g, s in zip(groups, starts)], return_indices=True)[1:], 1)
    for depth in range(step, 65, step):
        prefixes, first_child, children = [], [], []
        for at, (side, group) in enumerate(zip(sides, groups)):
            prefix = side >> np.uint64(64 - depth)
            new = np.flatnonzero(np.r_[len(side) > 0, (prefix[1:] != prefix[:-1]) | (group[1:] != group[:-1])])
            first = np.searchsorted(new, np.r_[starts[at], len(side)])
            prefixes.append(prefix[new])
            first_child.append(first[pairs[:, at]])
            children.append(np.diff(first)[pairs[:, at]])
            starts[at] = new
        total = children[0] * children[1]
        kept = [np.zeros((0, 2), np.int64)]
        # Child pairs are made for a bounded number of node pairs at a time.
        for part in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(np.cumsum(total) // 1_000_000)) + 1):
            which = np.repeat(part, total[part])
            within = np.arange(len(which)) - np.repeat(np.cumsum(total[part]) - total[part], total[part])
            a = first_child[0][which] + within // children[1][which]
            b = first_child[1][which] + within % children[1][which]
            near = np.bitwise_count(prefixes[0][a] ^ prefixes[1][b]) <= max_bits
            kept.append(np.stack([a[near], b[near]], 1))
        pairs = np.concatenate(kept)
    return pairs[:, 0], pairs[:, 1]


def spanning(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """Of the links ``a[i], b[i]``, those that first connect two groups."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[max(p, q)] = min(p, q)
            yield x, y


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits``
    differing bits of each other.  ``prints`` holds distinct fingerprints.

    A band value with more than ``BLOCK`` fingerprints is dealt into blocks,
    and each pair of blocks is joined on its own, so no task holds them all.
    Links that close a circle inside one join are left out: they connect
    nothing new.
    """
    bands = max_bits + 1
    width = 64 // bands
    banded = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")).withColumn(
        "value", F.expr(f"shiftrightunsigned(fingerprint, band * {width}) & {(1 << width) - 1}L"))
    sizes = banded.groupBy("band", "value").count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = banded.join(sizes, ["band", "value"]).withColumn("own", own).select(
        "band", "value", "fingerprint", "own",
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).select(
        "band", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).alias("second"), "fingerprint")
    keys = ["band", "value", "i", "j"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, keys):
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            group = np.cumsum(np.r_[False, np.any([np.diff(rows[k].to_numpy()) != 0 for k in keys], axis=0)])
            one_block = rows["i"].to_numpy() == rows["j"].to_numpy()
            second = rows["second"].to_numpy()
            one, other = ~second, second | one_block
            a, b = trie_links(prints[one], prints[other], group[one], group[other], max_bits)
            found = list(spanning(prints[one][a].view(np.int64), prints[other][b].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[s] for f in found], pa.int64()) for s in (0, 1)], names=["a", "b"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").mapInArrow(joined, "a bigint, b bigint")


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows again, cut so that no group of equal keys is divided."""
    kept: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]).combine_chunks() if kept is not None else table
        differs = np.any([table[k].to_numpy() != table[k][-1].as_py() for k in keys], axis=0)
        end = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        if end:
            yield table.slice(0, end)
        kept = table.slice(end)
    if kept is not None and kept.num_rows:
        yield kept


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` (the
    smallest ``doc_id`` that links reach) for every row of ``docs``.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay, in one component.  A row without ``doc_id`` gets its
    component too; it is never the component's id unless all its documents
    lack one, which leaves that id null.  Other columns are not read.
    """
    printed = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return printed.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without all but the first document of each group.

    Rows that share the first document's id are that document and stay, and so
    do rows without ``doc_id``, which cannot be told apart.
    """
    found = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle, max_bits)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns)
