"""A Merkle manifest of a dataset, with a version of the tree for every changed row.

Every row is a leaf. Leaves of a group (such as a source) stand in id order; runs of three neighbours
are hashed into their parent until one node, the group's root, remains. The groups' roots, in group
order, are joined the same way into the dataset's root.

The tree is persistent: a changed leaf makes a version that shares every node but the leaf's
ancestors, which are copied. Work goes in aligned blocks of 3 ** ``block_levels`` neighbours, each a
whole subtree in one task, however many rows a group has. A block's root goes on as a node of the next
levels; the path from there to the dataset's root is handed down to the blocks, where versions end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from crossbar.operators.rows import dense_index

FANOUT = 3

_NODE = "tree long, place long, size long, digest string"
_PATH = "tree long, place long, befores array<string>, afters array<string>, top string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[str | Column]) -> Column:
    """A row's leaf: the SHA-256 of its values, each as UTF-8 length, colon and value, or ``-`` if null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    pieces = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.sha2(F.concat(*pieces), 256)


def _depth(size: int) -> int:
    """Levels above the leaves of a tree."""
    depth = 0
    while size > 1:
        size, depth = -(-size // FANOUT), depth + 1
    return depth


def _subtree(digests: list[str], size: int, block_levels: int) -> list[list[str]]:
    """The levels of a block, lowest first, for a block of a level with ``size`` nodes in all."""
    levels = [digests]
    for _ in range(min(block_levels, _depth(size))):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """For each level, the digests before and after a node's ancestor in its run."""
    befores, afters = [], []
    for level in levels[:-1]:
        low = at - at % FANOUT
        befores.append("".join(level[low:at]))
        afters.append("".join(level[at + 1 : low + FANOUT]))
        at //= FANOUT
    return befores, afters


def copy_path(digest: str, befores: Sequence[str], afters: Sequence[str]) -> list[str]:
    """A version's own nodes from its leaf up to the root; it shares all others."""
    nodes = [digest]
    for before, after in zip(befores, afters):
        nodes.append(sha256(before + nodes[-1] + after))
    return nodes


@dataclass(frozen=True)
class _Blocks:
    """The work on blocks of ``levels`` levels."""

    levels: int

    @property
    def width(self) -> int:
        return FANOUT**self.levels

    def of(self, nodes: DataFrame) -> GroupedData:
        return nodes.groupBy("tree", F.floor(F.col("place") / self.width).cast("long").alias("_block"))

    def _read(self, table: pa.Table) -> tuple[dict[str, list], list[list[str]]]:
        rows = table.sort_by("place").to_pydict()
        return rows, _subtree(rows["digest"], rows["size"][0], self.levels)

    def roots(self, nodes: DataFrame) -> DataFrame:
        """The nodes ``levels`` levels up; trees that have ended pass through."""

        def root(table: pa.Table) -> pa.Table:
            rows, levels = self._read(table)
            values = [[rows["tree"][0]], [rows["place"][0] // self.width], [-(-rows["size"][0] // self.width)], levels[-1]]
            return pa.table(values, names=["tree", "place", "size", "digest"])

        return self.of(nodes.select("tree", "place", "size", "digest")).applyInArrow(root, _NODE)

    def paths(self, nodes: DataFrame, largest: int) -> DataFrame:
        """For every node, the siblings on its way up and its tree's root; ``largest`` is the largest tree's size."""
        if largest <= 1:
            none = F.array().cast("array<string>")
            return nodes.select("tree", "place", none.alias("befores"), none.alias("afters"), F.col("digest").alias("top"))

        def extend(table: pa.Table, above: pa.Table) -> pa.Table:
            (rows, levels), up = self._read(table), above.to_pylist()[0]
            found = [_siblings(levels, i) for i in range(len(rows["place"]))]
            columns = {
                "tree": pa.array(rows["tree"], pa.int64()),
                "place": pa.array(rows["place"], pa.int64()),
                "befores": pa.array([b + up["befores"] for b, _ in found], pa.list_(pa.string())),
                "afters": pa.array([a + up["afters"] for _, a in found], pa.list_(pa.string())),
                "top": pa.array([up["top"]] * len(found)),
            }
            return pa.table(columns)

        above = self.paths(self.roots(nodes).checkpoint(), -(-largest // self.width))
        rows = self.of(nodes.select("tree", "place", "size", "digest"))
        return rows.cogroup(above.groupBy("tree", "place")).applyInArrow(extend, _PATH)

    def versions(self, leaves: DataFrame, above: DataFrame, id_type: str, keep_nodes: bool) -> DataFrame:
        """Each leaf's version: its path copied up to the dataset's root."""

        def copy(table: pa.Table, parent: pa.Table) -> pa.Table:
            (rows, levels), up = self._read(table), parent.to_pylist()[0]
            proofs, versions, ends = [], [], []
            for i, changed in enumerate(rows["changed"]):
                befores, afters = _siblings(levels, i)
                befores, afters = befores + up["befores"], afters + up["afters"]
                nodes = copy_path(changed or rows["digest"][i], befores, afters)
                proofs.append(sha256("".join(b + a for b, a in zip(befores, afters))))
                versions.append(nodes[1:] if keep_nodes and changed else None)
                ends.append(nodes[-1])
            columns = {
                "id": pa.array(rows["id"], table.schema.field("id").type),
                "leaf": pa.array(rows["digest"], pa.string()),
                "group_root": pa.array([up["top"]] * len(ends)),
                "root": pa.array([up["root"]] * len(ends)),
                "proof": pa.array(proofs, pa.string()),
                "version": pa.array(versions, pa.list_(pa.string())),
                "version_root": pa.array(ends, pa.string()),
            }
            return pa.table(columns)

        schema = f"id {id_type}, leaf string, group_root string, root string, proof string, version array<string>, version_root string"
        return self.of(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(copy, schema)


def tree_versions(leaves: DataFrame, group: str, id_col: str, leaf: str, changed: str, *, keep_nodes: bool = False, block_levels: int = 7) -> DataFrame:
    """Build the tree over ``leaves`` and, for each row with a digest in ``changed``, the version it makes.

    Returns per row ``id, leaf, group_root, root``, ``proof`` (the digest of all siblings on the way to
    the root, left to right), ``version_root`` (the root of the row's version; the root itself where
    nothing changed) and, with ``keep_nodes``, ``version``: the nodes that the version doesn't share.

    A null group is a group of its own and comes first; null ids come first in their group. Rows that
    repeat an id are leaves of their own, in the order of their digests. No rows give no tree.
    """
    rows = leaves.select(
        F.col(group).alias("group"), F.col(id_col).alias("id"), F.col(leaf).alias("digest"), F.col(changed).alias("changed")
    )
    placed, _ = dense_index(rows, ["group", "id", "digest", "changed"])
    # A group is known by the place of its first leaf, which also gives the order of groups.
    groups = placed.groupBy("group").agg(F.min("_g").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    known = groups.withColumnRenamed("group", "_group")
    nodes = placed.join(known, F.col("group").eqNullSafe(F.col("_group"))).select(
        "id", "digest", "changed", "tree", (F.col("_g") - F.col("tree")).alias("place"), "size"
    )
    blocks = _Blocks(block_levels)
    largest = groups.agg(F.max("size")).first()[0] or 0
    above = blocks.paths(blocks.roots(nodes).checkpoint(), -(-largest // blocks.width)).checkpoint()

    tops, count = dense_index(above.where("place = 0").select("tree", F.col("top").alias("digest")), ["tree"])
    tops = tops.withColumnRenamed("tree", "_tree").select(
        "_tree", F.lit(0).cast("long").alias("tree"), F.col("_g").alias("place"), F.lit(count).cast("long").alias("size"), "digest"
    )
    ends = blocks.paths(tops, count).select(
        "place", F.col("befores").alias("_befores"), F.col("afters").alias("_afters"), F.col("top").alias("root")
    )
    ends = tops.select("_tree", "place").join(ends, "place").drop("place")
    whole = above.join(ends, F.col("tree") == F.col("_tree")).select(
        "tree",
        "place",
        F.concat("befores", "_befores").alias("befores"),
        F.concat("afters", "_afters").alias("afters"),
        "top",
        "root",
    )
    found = blocks.versions(nodes, whole, dict(leaves.dtypes)[id_col], keep_nodes)
    return found if keep_nodes else found.drop("version")
