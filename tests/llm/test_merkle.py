"""The hash tree against a plain version that builds whole levels."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablekit.llm import merkle

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's neighbours from the leaf on."""
    nodes, members, ways = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for side, other in ((i, i + 1), (i + 1, i)):
                for leaf in members[side]:
                    ways[leaf].append(nodes[other])
        members = [sum(members[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_manifest_matches_whole_levels(spark, block_levels):
    # Made-up rows: groups of 1, 2, 5, 8 and 13, a null and an empty group, a null key, repeated rows.
    rows = [(10 * n + i, g, f"é{i}" if i % 3 else None) for n, (g, size) in enumerate(
        [("a", 1), ("é", 2), ("b", 5), ("Z", 8), (None, 13), ("", 3)]) for i in range(size)] + [(None, "b", "x"), (21, "b", "é1")]
    table = spark.createDataFrame(rows, "id bigint, g string, tree string").repartition(3)
    leaf, changed = merkle.field_digest(F.col("id"), F.col("tree")), merkle.field_digest(F.lit("changed"))
    got = merkle.manifest(table, "g", "id", leaf, F.when(F.col("id") % 3 == 0, changed), block_levels).withColumn(
        "digest", merkle.proof_digest("proof")).collect()

    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    keyed = lambda g: sorted(((i is not None, i, H(field(i), field(t))) for i, h, t in rows if h == g), key=lambda x: (x[0], x[1] or 0, x[2]))
    leaves = {g: [digest for *_, digest in keyed(g)] for g in groups}

    def root_of(leaves):
        return plain_tree([plain_tree(leaves[g])[0] for g in groups])[0]

    root, upper = plain_tree([plain_tree(leaves[g])[0] for g in groups])
    expected = []
    for n, g in enumerate(groups):
        subroot, ways = plain_tree(leaves[g])
        for at, ((_, i, digest), way) in enumerate(zip(keyed(g), ways)):
            other = [*leaves[g][:at], H(field("changed")), *leaves[g][at + 1:]] if i is not None and i % 3 == 0 else leaves[g]
            expected.append((i, digest, subroot, root, H(*way, *upper[n]), root_of(leaves | {g: other})))
    assert sorted(((r.id, r.leaf, r.subroot, r.root, r.digest, r.version_root) for r in got), key=repr) == sorted(expected, key=repr)
    assert all(merkle.folded(r.leaf, r.proof) == r.root for r in got)


def test_a_version_shares_what_it_does_not_copy():
    first = merkle.tree([H(str(i)) for i in range(7)], 3)
    second = merkle.version(first, 3, 5, H("other"))
    assert second.left is first.left and second.right.right is first.right.right
    assert second.right.left.left is first.right.left.left and second.digest != first.digest


def test_an_empty_table_has_an_empty_manifest(spark):
    table = spark.createDataFrame([], "id bigint, g string")
    assert merkle.manifest(table, "g", "id", F.lit("x"), F.lit(None).cast("string")).count() == 0
