"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf. Leaves of a tree stand in order, and every few neighbours have a parent that
hashes their digests, up to one root for each tree and one over all trees. A parent keeps a copy of
its hash state from before each child. To fold a changed leaf into a new root, the state before its
place is resumed with the new digest and the siblings to its right; what stands to its left is
never hashed again.

Leaves are handled in blocks of neighbours, and the tops of the blocks are leaves of the next round.
A task holds one block, whatever the size of a tree.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelens.llm.text import stored
from carelens.operators.joins import bounded_broadcast

#: Children of a parent.
FANOUT = 2

#: Leaves of a block at most.
BLOCK_LEAVES = 2048

_STEPS = "array<struct<before: string, after: string>>"


def digest_of(*columns: Column) -> Column:
    """SHA-256 of a row: each value's UTF-8 length, a colon and the value, or a dash for null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Level(NamedTuple):
    """Neighbouring nodes, and the state of their parents' hashes before each of them."""

    nodes: list[bytes]
    states: list

    @classmethod
    def of(cls, nodes: list[bytes], fanout: int) -> tuple[Level, list[bytes]]:
        """A level and the parents of its nodes."""
        states, parents = [], []
        for k, node in enumerate(nodes):
            if k % fanout == 0:
                state = hashlib.sha256()
            states.append(state.copy())
            state.update(node)
            if k % fanout == fanout - 1 or k == len(nodes) - 1:
                parents.append(state.hexdigest().encode())
        return cls(nodes, states), parents


def _levels(leaves: int, fanout: int) -> int:
    """Levels between so many leaves and their root."""
    n = 0
    while leaves > 1:
        leaves, n = -(-leaves // fanout), n + 1
    return n


def _grown(nodes: list[bytes], total: int, fanout: int, block: int) -> tuple[list[Level], bytes]:
    """The levels over the nodes of one block of a tree with ``total`` nodes, and the block's top."""
    levels = []
    for _ in range(min(_levels(total, fanout), _levels(block, fanout))):
        level, nodes = Level.of(nodes, fanout)
        levels.append(level)
    return levels, nodes[0]


def _siblings(levels: list[Level], place: int, fanout: int) -> list[tuple[bytes, bytes]]:
    """The digests before and after a node and each of its ancestors, below a common parent."""
    found = []
    for level in levels:
        first = place - place % fanout
        found.append((b"".join(level.nodes[first:place]), b"".join(level.nodes[place + 1 : first + fanout])))
        place //= fanout
    return found


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by ``order``, and the tree's ``total``; no task sees a whole tree."""
    rows = rows.withColumn("tie", F.monotonically_increasing_id())  # equal rows need not share a task
    key = ["tree", *order, "tie"]
    ranged = rows.repartitionByRange(*key).sortWithinPartitions(*key).drop("tie").withColumn("row", F.monotonically_increasing_id())
    ranged = stored(ranged.withColumn("part", F.shiftright("row", 33)), "ordered-leaves")
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"))
    joined = ranged.join(bounded_broadcast(stored(parts, "leaf-ranges")), ["tree", "part"])
    return joined.withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("row", "part", "first", "before")


def _tops(nodes: DataFrame, fanout: int, block: int) -> DataFrame:
    """``tree``, ``block``, the ``top`` of each block of nodes, and the tree's ``total``."""

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        total, place = rows.column("total")[0].as_py(), rows.column("place")[0].as_py()
        _, found = _grown([d.encode() for d in rows.column("leaf").to_pylist()], total, fanout, block)
        return pa.table({"tree": rows.column("tree")[:1], "block": [place // block], "top": [found.decode()], "total": [total]})

    grouped = nodes.select("tree", "place", "leaf", "total").groupBy("tree", F.expr(f"place div {block}"))
    return stored(grouped.applyInArrow(top, "tree string, block long, top string, total long"), "block-tops")


def _paths(nodes: DataFrame, fanout: int, block: int) -> DataFrame:
    """The siblings on the way from each node to its tree's root: ``tree``, ``place``, ``steps``, ``root``.

    For tables of block tops: a row carries its whole path.
    """

    def paths(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        levels, top = _grown([d.encode() for d in rows.column("leaf").to_pylist()], rows.column("total")[0].as_py(), fanout, block)
        steps = [[{"before": b.decode(), "after": a.decode()} for b, a in _siblings(levels, k, fanout)] for k in range(len(rows))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table([rows.column("tree"), rows.column("place"), pa.array(steps, kind), pa.array([top.decode()] * len(rows))], ["tree", "place", "steps", "root"])

    found = nodes.select("tree", "place", "leaf", "total").groupBy("tree", F.expr(f"place div {block}")).applyInArrow(
        paths, f"tree string, place long, steps {_STEPS}, root string"
    )
    return _continued(stored(found, "node-paths"), _tops(nodes, fanout, block), fanout, block)


def _continued(nodes: DataFrame, tops: DataFrame, fanout: int, block: int) -> DataFrame:
    """Lead ``nodes`` (``place``, ``steps`` to the top of their block, ``root``: that top) on to the roots of their trees."""
    higher = tops.where(F.col("total") > block)
    if higher.isEmpty():
        return nodes
    above = _paths(higher.select("tree", F.col("block").alias("place"), F.col("top").alias("leaf"), F.ceil(F.col("total") / block).alias("total")), fanout, block)
    above = above.select("tree", F.col("place").alias("block"), F.col("steps").alias("more"), F.col("root").alias("higher"))
    joined = nodes.withColumn("block", F.expr(f"place div {block}")).join(above, ["tree", "block"], "left")
    return joined.select(
        "tree", "place", F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more")).alias("steps"), F.coalesce("higher", "root").alias("root")
    )


class Manifest(NamedTuple):
    """The digests of a dataset's rows and of the nodes above them."""

    leaves: DataFrame  #: a row each: ``id``, ``tree``, ``place`` in it, the tree's ``total``, ``leaf`` and ``changed``
    blocks: DataFrame  #: a row for each block of leaves: ``tree``, ``block``, ``steps`` to the root, ``subroot``, ``root``
    fanout: int
    block_leaves: int


def build_manifest(
    rows: DataFrame, leaf: Column, tree: Column, order: Column, changed: Column | None = None, fanout: int = FANOUT, block_leaves: int = BLOCK_LEAVES
) -> Manifest:
    """Build the manifest of ``rows``, whose digests are ``leaf``.

    Rows with equal ``tree`` form a tree, by ascending ``order``, which also is their id; rows of
    equal order stand by their digests. Nulls come first, and rows without tree form one of their
    own. The roots of the trees, by ascending names, are the leaves of the tree above them. An
    empty table gives an empty manifest. ``changed`` has the digests that rows have by now, to be
    checked with ``folded``; no other column is read.
    """
    size = fanout
    while size * fanout <= block_leaves:
        size *= fanout
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))  # never null, in the same order
    leaves = rows.select(named.alias("tree"), order.alias("id"), leaf.alias("leaf"), (leaf if changed is None else changed).alias("changed"))
    placed = stored(_numbered(stored(leaves, "leaves"), "id", "leaf"), "placed-leaves")
    tops = _tops(placed, fanout, size)
    alone = tops.select("tree", (F.col("block") * size).alias("place"), F.array().cast(_STEPS).alias("steps"), F.col("top").alias("root"))
    blocks = stored(_continued(alone, tops, fanout, size).withColumnRenamed("root", "subroot"), "block-paths")
    roots = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("leaf"))
    roots = stored(_numbered(stored(roots, "subroots"), "name"), "placed-subroots")
    top = _paths(roots, fanout, size).join(roots.select("place", "name"), "place")
    top = top.select(F.col("name").alias("tree"), F.col("steps").alias("more"), "root")
    blocks = blocks.join(bounded_broadcast(stored(top, "subroot-paths")), "tree").select(
        "tree", F.expr(f"place div {size}").alias("block"), F.concat("steps", "more").alias("steps"), "subroot", "root"
    )
    return Manifest(placed, stored(blocks, "leaf-blocks"), fanout, size)


def folded(manifest: Manifest) -> DataFrame:
    """For every row, the root that follows if this row alone has its ``changed`` digest.

    Returns ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the siblings on the way to the root, from
    left to right) and ``folded_root``.
    """
    _, _, fanout, size = manifest

    def fold(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, above = rows.sort_by("place"), above.to_pylist()[0]
        leaves = [d.encode() for d in rows.column("leaf").to_pylist()]
        levels, _ = _grown(leaves, rows.column("total")[0].as_py(), fanout, size)
        path = [(hashlib.sha256(s["before"].encode()), s["after"].encode()) for s in above["steps"]]
        higher = "".join(s["before"] + s["after"] for s in above["steps"]).encode()
        roots, proofs = [], []
        for k, digest in enumerate(rows.column("changed").to_pylist()):
            digest, place, siblings = digest.encode(), k, _siblings(levels, k, fanout)
            for level, (_, after) in zip(levels, siblings):
                state = level.states[place].copy()
                state.update(digest + after)
                digest, place = state.hexdigest().encode(), place // fanout
            for before, after in path:
                state = before.copy()
                state.update(digest + after)
                digest = state.hexdigest().encode()
            roots.append(digest.decode())
            proofs.append(hashlib.sha256(b"".join(b + a for b, a in siblings) + higher).hexdigest())
        same = lambda name: pa.array([above[name]] * len(rows), pa.string())
        return pa.table(
            [rows.column("id"), rows.column("leaf"), same("subroot"), same("root"), pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
            ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"],
        )

    rows = manifest.leaves.withColumn("block", F.expr(f"place div {size}"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(
        fold, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
