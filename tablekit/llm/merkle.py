"""A manifest of a table as a hash tree, with a version for every changed row.

The digests of the rows are the leaves of one tree per group, and the groups'
roots are the leaves of the tree on top.  On every level each two neighbours make
one node; the last one may stand alone.  Trees are built in aligned blocks: a task
holds the nodes above a thousand neighbours, and the blocks' roots are
the nodes that the next level of blocks is built on.

A changed row gives a version of the whole tree.  Nodes are never altered: the
version copies the nodes between the changed leaf and the root and shares all
others with the first tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.runtime import stored


class Node(NamedTuple):
    digest: str
    left: Node | None = None
    right: Node | None = None


def joined(left: Node, right: Node | None) -> Node:
    """The node above one or two neighbours."""
    return Node(sha256((left.digest + (right.digest if right else "")).encode()).hexdigest(), left, right)


def tree(leaves: Sequence[str], levels: int) -> Node:
    """The root that lies ``levels`` above some neighbouring leaves."""
    nodes = [Node(digest) for digest in leaves]
    for _ in range(levels):
        nodes = [joined(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else None) for i in range(0, len(nodes), 2)]
    return nodes[0]


def proofs(root: Node, levels: int, above: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """The proof of every leaf, from left to right: the neighbours on its way up,
    each marked ``<`` if it stands on the left and ``>`` if on the right."""
    if not levels:
        yield above
        return
    yield from proofs(root.left, levels - 1, ((">" + root.right.digest,) if root.right else ("",)) + above)
    if root.right:
        yield from proofs(root.right, levels - 1, ("<" + root.left.digest,) + above)


def version(root: Node, levels: int, at: int, leaf: str) -> Node:
    """The tree with another leaf at place ``at``: new nodes from there to the
    root, all others shared."""
    if not levels:
        return Node(leaf)
    if at >> (levels - 1) & 1:
        return joined(root.left, version(root.right, levels - 1, at, leaf))
    return joined(version(root.left, levels - 1, at, leaf), root.right)


def folded(digest: str, proof: Sequence[str]) -> str:
    """The root that a node and its proof lead to."""
    for neighbour in proof:
        pair = neighbour[1:] + digest if neighbour[:1] == "<" else digest + neighbour[1:]
        digest = sha256(pair.encode()).hexdigest()
    return digest


def field_digest(*columns: Column) -> Column:
    """The digest of a row's fields: each is ``-`` if null, else its length in
    UTF-8 bytes, a colon and its value, so no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: str) -> Column:
    """One digest for all neighbours of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda neighbour: F.substring(neighbour, 2, 64)), ""), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Stored ``nodes`` with ``place``, counted from 0 within each ``tree`` by
    ``order``, and ``size``, the nodes of the tree.

    The rows are sorted over all tasks; only the number of rows that each task has
    of each tree is added up."""
    ordered = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "row", F.monotonically_increasing_id()), "ordered-nodes").withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part")
    spans = parts.select("tree", "part", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return ordered.join(spans, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _in_blocks(nodes: DataFrame, most: int) -> DataFrame:
    """``nodes`` with their ``block``, a tree of up to ``most`` levels, and its ``levels``."""
    return nodes.withColumns({"block": F.shiftright("place", most), "levels": F.least(
        F.lit(most), F.length(F.ltrim(F.bin(F.col("size") - 1), F.lit("0"))))})


def _block_roots(nodes: DataFrame, most: int) -> DataFrame:
    """The nodes that the blocks of ``nodes`` end in."""
    def root(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first = rows.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [-(-int(first["size"]) >> most)],
                             "digest": [tree(rows["digest"].tolist(), int(first["levels"])).digest]})

    roots = _in_blocks(nodes, most).select("tree", "block", "place", "size", "levels", "digest").groupBy("tree", "block").applyInPandas(
        root, "tree string, place bigint, size bigint, digest string")
    return stored(roots, "block-roots").withColumns({"key": F.lit(None).cast("string"), "now": F.lit(None).cast("string")})


def _proven(nodes: DataFrame, most: int, over_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with their ``proof``, ``subroot``, ``root`` and ``version_root``.
    ``over_roots`` gives the same for the roots of the trees."""
    roots = _block_roots(nodes, most)
    largest = roots.agg(F.max("size")).first()[0]
    above = over_roots(roots) if largest in (None, 1) else _proven(roots, most, over_roots)
    kind = nodes.schema["key"].dataType.simpleString()

    def descend(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("place"), above.iloc[0]
        levels, onward = int(rows["levels"].iat[0]), tuple(top["proof"])
        block = tree(rows["digest"].tolist(), levels)
        ends = [top["root"] if now is None else folded(version(block, levels, at, now).digest, onward)
                for at, now in enumerate(rows["now"].tolist())]
        return rows[["tree", "key", "place", "digest"]].assign(
            proof=list(map(list, proofs(block, levels, onward))), subroot=top["subroot"], root=top["root"], version_root=ends)

    return _in_blocks(nodes, most).groupBy("tree", "block").cogroup(
        above.select("tree", "place", "proof", "subroot", "root").groupBy("tree", "place")).applyInPandas(
        descend, f"tree string, key {kind}, place bigint, digest string, proof array<string>, subroot string, root string, "
                 "version_root string")


def manifest(rows: DataFrame, group: str, key: str, leaf: Column, now: Column, block_levels: int = 10) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``leaf`` (its digest), ``proof``, the
    ``subroot`` of its group, the ``root`` of all, and ``version_root``, the root if
    this row alone had the digest ``now``.

    Where ``now`` is null or equal to ``leaf``, the row has not changed and both roots are one.  A
    group's leaves stand in the order of ``key``, nulls first, and rows that share a
    key in that of their digests; groups stand in the order of their UTF-8 bytes,
    null first.  Repeated rows each have a leaf.  An empty table gives an empty
    manifest.  A task holds ``2 ** block_levels`` rows at a time.  Other columns are only read by ``leaf`` and ``now``.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), F.col(key).alias("key"),
                         leaf.alias("digest"), now.alias("now")).withColumn("now", F.expr("nullif(now, digest)"))

    def in_top_tree(roots: DataFrame) -> DataFrame:
        groups = roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", "now")
        top = _proven(_placed(groups, ["key"]), block_levels, lambda root: root.select(
            "tree", "place", F.array().cast("array<string>").alias("proof"), F.col("digest").alias("subroot"), F.col("digest").alias("root")))
        return top.select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"), "root")

    return _proven(_placed(stored(leaves, "leaves"), ["key", "digest", "now"]), block_levels, in_top_tree).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "proof", "subroot", "root", "version_root")
