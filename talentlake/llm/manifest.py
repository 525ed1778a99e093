"""Merkle manifest of a dataset: one root digest, and for every row a witness that it belongs to it.

Rows are leaves of one tree per group, and the groups' roots are leaves of a last tree. Leaves are
appended one after another: each complete subtree stays open until its sibling is complete, and holds
the partial witnesses of its leaves. When the sibling completes, both sides' witnesses grow by the
other's digest. Blocks of leaves are built in parallel, and their roots are then appended in the same
way, one level of blocks after another.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.order import numbered
from talentlake.llm.tables import stored

#: Levels of a tree that one task builds at a time; a block has two to this power leaves.
BLOCK_LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

LEFT, RIGHT, ALONE = b"<>-"


def leaf_digest(*fields: str | Column) -> Column:
    """Hex SHA-256 over the fields, each as ``-`` if null, else its UTF-8 byte count, a colon and the value."""
    values = [F.col(f) if isinstance(f, str) else f for f in fields]
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def parent(*children: bytes) -> bytes:
    """Digest of the children's digests in hex."""
    return hashlib.sha256(b"".join(c.hex().encode() for c in children)).digest()


class Witnesses:
    """A tree that grows leaf by leaf, and for every leaf the siblings on its path so far."""

    def __init__(self, leaves: int, levels: int) -> None:
        self.sides = np.full((leaves, levels), ALONE, np.uint8)
        self.siblings = np.zeros((leaves, levels, 32), np.uint8)
        self.leaves = 0
        #: Complete subtrees without a sibling, highest first: (height, first leaf, leaf after the last, digest).
        self.open: list[tuple[int, int, int, bytes]] = []

    def _join(self, left: tuple, right: tuple) -> tuple[int, int, int, bytes]:
        """The subtree above two siblings; their leaves' witnesses grow by the other's digest."""
        height = left[0]
        for subtree, other, side in ((left, right, RIGHT), (right, left, LEFT)):
            self.siblings[subtree[1]:subtree[2], height] = np.frombuffer(other[3], np.uint8)
            self.sides[subtree[1]:subtree[2], height] = side
        return height + 1, left[1], right[2], parent(left[3], right[3])

    def append(self, digest: bytes) -> None:
        node = (0, self.leaves, self.leaves + 1, digest)
        self.leaves += 1
        while self.open and self.open[-1][0] == node[0]:
            node = self._join(self.open.pop(), node)
        self.open.append(node)

    def close(self, levels: int = 0) -> tuple[int, bytes]:
        """Height and digest of the root, at least ``levels`` high; a subtree without a sibling is hashed alone."""
        node = self.open.pop()
        while self.open or node[0] < levels:
            if self.open and self.open[-1][0] == node[0]:
                node = self._join(self.open.pop(), node)
            else:
                node = (node[0] + 1, *node[1:3], parent(node[3]))
        self.open.append(node)
        return node[0], node[3]


def block_witnesses(block: pa.Table) -> pa.Table:
    """One block's rows with ``sides``, ``siblings`` and the block's ``top``.

    A block that is not its group's only one grows to the full height, so that all tops stand on one level.
    """
    block = block.sort_by("position")
    tree = Witnesses(len(block), BLOCK_LEVELS)
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    height, top = tree.close(BLOCK_LEVELS if block["size"][0].as_py() > 1 << BLOCK_LEVELS else 0)
    sides, siblings = tree.sides[:, :height], tree.siblings[:, :height]
    added = {"sides": pa.array([s.tobytes().decode() for s in sides], pa.string()),
             "siblings": pa.array([b[s != ALONE].tobytes() for s, b in zip(sides, siblings)], pa.binary()),
             "top": pa.array([top] * len(block), pa.binary())}
    for name, column in added.items():
        block = block.append_column(name, column)
    return block


def grown(nodes: DataFrame, name: str) -> DataFrame:
    """``nodes`` (group, position, size, digest and others) with ``sides``, ``siblings`` and the group's ``top``."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
                       + ["sides string", "siblings binary", "top binary"])
    block = F.shiftright("position", BLOCK_LEVELS)
    built = stored(nodes.groupBy("group", block.alias("_block")).applyInArrow(block_witnesses, schema), name)
    if (built.agg(F.max("size")).first()[0] or 0) <= 1 << BLOCK_LEVELS:
        return built
    tops = built.where(F.col("position") % (1 << BLOCK_LEVELS) == 0).select(
        "group", block.alias("position"), (F.shiftright(F.col("size") - 1, BLOCK_LEVELS) + 1).alias("size"),
        F.col("top").alias("digest"))
    return extended(built.withColumn("_block", block), grown(tops, name).withColumnRenamed("position", "_block"),
                    ["group", "_block"]).drop("_block")


def extended(lower: DataFrame, upper: DataFrame, on: list[str]) -> DataFrame:
    """``lower`` with witnesses that go on through the tree above, whose leaves are the tops of ``lower``."""
    above = upper.select(*on, F.col("sides").alias("_sides"), F.col("siblings").alias("_siblings"), F.col("top").alias("_top"))
    return (lower.join(above, on).withColumn("sides", F.concat("sides", "_sides"))
            .withColumn("siblings", F.concat("siblings", "_siblings")).withColumn("top", F.col("_top"))
            .drop("_sides", "_siblings", "_top"))


def folded(leaf: str | Column, sides: str | Column, siblings: str | Column) -> Column:
    """The root in hex that a leaf's hex digest and its witness lead to."""

    @F.pandas_udf("string")
    def fold(leaves: pd.Series, sides: pd.Series, siblings: pd.Series) -> pd.Series:
        out = []
        for leaf, path, others in zip(leaves, sides, siblings):
            digest, at = bytes.fromhex(leaf), 0
            for side in path.encode():
                other = others[at:at + 32]
                at += 0 if side == ALONE else 32
                digest = parent(digest) if side == ALONE else parent(other, digest) if side == LEFT else parent(digest, other)
            out.append(digest.hex())
        return pd.Series(out, dtype=object)

    return fold(leaf, sides, siblings)


def manifest(docs: DataFrame, key: str = "doc_id", group: str = "lang", fields: tuple[str, ...] = FIELDS,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, leaf, subroot, root, sides, siblings, *keep): every row's digest and its witness.

    Leaves are :func:`leaf_digest` of ``fields``, in order of ``key`` within their ``group``; nulls come
    first, rows with equal keys follow by digest. Two neighbours make a node, a last one alone makes one
    by itself, until one node is left: the group's ``subroot``. The subroots, in bytewise order of the
    groups and null first, make the ``root`` in the same way. ``sides`` says for every level whether the
    sibling stands left (``<``) or right (``>``) or is missing (``-``); ``siblings`` holds their raw
    digests one after another. An empty table has no rows. ``keep`` names other columns to carry along,
    none of them named like an output; the rest is not read.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(docs.select(F.col(key).alias("_key"), named.alias("group"), F.unhex(leaf_digest(*fields)).alias("digest"),
                                *keep), "leaves")
    trees = stored(grown(numbered(leaves, "group", ["_key", "digest"], "ordered-leaves"), "tree"), "trees")
    tops = trees.where("position = 0").select(F.lit("").alias("all"), F.col("group").alias("name"), F.col("top").alias("digest"))
    last = grown(numbered(tops, "all", ["name"], "subroots").withColumnRenamed("all", "group"), "last-tree")
    trees = trees.withColumn("subroot", F.col("top"))
    whole = extended(trees, last.drop("group").withColumnRenamed("name", "group"), ["group"])
    return whole.select(F.col("_key").alias(key), *[F.lower(F.hex(c)).alias(new) for c, new in (
        ("digest", "leaf"), ("subroot", "subroot"), ("top", "root"))], "sides", "siblings", *keep)


def audited(found: DataFrame, leaf: str) -> DataFrame:
    """A manifest with ``folded_root``, which ``leaf`` (hex digests of the rows as they are now) leads to, and ``verified``."""
    return found.withColumn("folded_root", folded(F.col(leaf), F.col("sides"), F.col("siblings"))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
