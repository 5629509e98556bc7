"""A hash tree over the rows of a table, kept as append logs in postorder.

Rows are leaves. Each group of rows (a language, say) is a binary tree in the
order of its leaves, and the trees' roots, in the order of their groups, are
the leaves of one more tree: its root vouches for the whole table.

Trees are written as logs of aligned segments. A segment is the subtree above
2 ** ``height`` consecutive leaves; one builder writes its nodes in the order
in which they are complete, so a node follows everything below it. The place of
any node follows from the sizes of the subtrees before it alone. A proof reads
its siblings at such places; nothing is searched. The segments' roots are the
leaves of the next tier, until every tree has one node left.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.ranking import with_position
from gridledger.llm.scratch import Scratch
from gridledger.operators.joins import broadcast_if_small

#: Levels of a segment above its leaves: a builder holds at most 2 ** (HEIGHT + 1) nodes.
HEIGHT = 12
#: Proofs of segment roots that are broadcast; a proof takes about 3 kB. More are joined by a shuffle.
BROADCAST_PROOFS = 10_000

# A node beside the path from a leaf to the root: its digest stands left or right of
# the path's. Both are empty where the path's node has no sibling.
SIBLING = "struct<left:string,right:string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the UTF-8 byte count, ``:`` and the value."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(siblings, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _subtree_size(leaves: np.ndarray, level: int) -> np.ndarray:
    """Nodes of a subtree of ``level`` levels over so many leaves; the last node of a level may have one child."""
    return sum(-(-leaves >> k) for k in range(level + 1))


def node_place(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """0-based place in the log of the nodes ``index`` of a level, in a tree of so many leaves."""
    start = index.astype(np.int64) << level
    # Complete subtrees before the node: two nodes a leaf, less one for each subtree not joined yet.
    before = 2 * start - np.bitwise_count(start.astype(np.uint64)).astype(np.int64)
    return before + _subtree_size(np.minimum(leaves - start, 1 << level), level) - 1


def _segment(segment: int, size: int, most: int) -> tuple[int, int]:
    """Leaves and levels of a segment in a tree of ``size`` leaves."""
    return min(1 << most, size - (segment << most)), min(most, (size - 1).bit_length())


def _write_segment(nodes: pa.Table, most: int) -> pa.Table:
    """The log of a segment of at most ``most`` levels, from its leaves."""
    nodes = nodes.sort_by("index")
    tree, segment, size = (nodes[c][0].as_py() for c in ("tree", "segment", "size"))
    leaves, height = _segment(segment, size, most)
    digests, log = nodes["digest"].to_pylist(), np.empty(int(_subtree_size(np.int64(leaves), height)), dtype=object)
    for level in range(height + 1):
        if level:
            digests = [hashlib.sha256("".join(digests[k : k + 2]).encode()).hexdigest() for k in range(0, len(digests), 2)]
        log[node_place(level, np.arange(len(digests)), leaves)] = digests
    leaf_of = np.full(len(log), -1)
    leaf_of[node_place(0, np.arange(leaves), leaves)] = np.arange(leaves)
    return pa.table(
        {
            "tree": pa.array(np.full(len(log), tree)),
            "segment": pa.array(np.full(len(log), segment)),
            "size": pa.array(np.full(len(log), size)),
            "place": pa.array(np.arange(len(log))),
            "digest": pa.array(log, pa.string()),
            "row": nodes["row"].combine_chunks().take(pa.array(leaf_of, mask=leaf_of < 0)),
        }
    )


def _read_proofs(log: pa.Table, most: int) -> pa.Table:
    """The siblings of every leaf of a segment, read from its log."""
    log = log.sort_by("place")
    tree, segment, size = (log[c][0].as_py() for c in ("tree", "segment", "size"))
    leaves, height = _segment(segment, size, most)
    at = np.arange(leaves)
    left, right = np.full((2, leaves, height), -1)
    for level in range(height):
        node = at >> level
        beside = node ^ 1
        known = beside << level < leaves
        place = node_place(level, beside[known], leaves)
        left[known, level] = np.where(beside[known] < node[known], place, -1)
        right[known, level] = np.where(beside[known] > node[known], place, -1)
    digests, own = log["digest"].combine_chunks(), pa.array(node_place(0, at, leaves))
    sides = [
        pa.compute.fill_null(digests.take(pa.array(side.ravel(), mask=side.ravel() < 0)), "") for side in (left, right)
    ]
    paths = pa.ListArray.from_arrays(
        pa.array(np.arange(leaves + 1, dtype=np.int32) * height), pa.StructArray.from_arrays(sides, ["left", "right"])
    )
    return pa.table(
        {
            "tree": pa.array(np.full(leaves, tree)),
            "index": pa.array(at + (segment << most)),
            "segment": pa.array(np.full(leaves, segment)),
            "digest": digests.take(own),
            "row": log["row"].combine_chunks().take(own),
            "siblings": paths,
        }
    )


def _tiers(nodes: DataFrame, largest: int, height: int, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """Logs of all tiers above ``nodes`` (tree, index, size, digest, row), and the trees' roots (tree, digest)."""
    logs = []
    while True:
        row = nodes.schema["row"].dataType.simpleString()
        grouped = nodes.withColumn("segment", F.shiftright("index", height)).groupBy("tree", "segment")
        log = scratch.save(
            grouped.applyInArrow(
                lambda leaves: _write_segment(leaves, height),
                f"tree long, segment long, size long, place long, digest string, row {row}",
            )
        )
        logs.append(log)
        # A segment's root is complete last.
        tops = log.groupBy("tree", "segment", "size").agg(F.max_by("digest", "place").alias("digest"))
        if largest <= 1 << height:
            return logs, scratch.save(tops.select("tree", "digest"))
        largest = -(-largest >> height)
        nodes = tops.select(
            "tree",
            F.col("segment").alias("index"),
            F.shiftright(F.col("size") + ((1 << height) - 1), height).alias("size"),
            "digest",
            F.lit(None).cast("boolean").alias("row"),
        )


def _proofs(logs: list[DataFrame], height: int) -> DataFrame:
    """Siblings on the path from every leaf of the first tier to its tree's root."""
    above = None
    for log in reversed(logs):
        row = log.schema["row"].dataType.simpleString()
        found = log.groupBy("tree", "segment").applyInArrow(
            lambda nodes: _read_proofs(nodes, height), f"tree long, index long, segment long, digest string, row {row}, siblings array<{SIBLING}>"
        )
        if above is not None:
            rest = above.select("tree", F.col("index").alias("segment"), F.col("siblings").alias("rest"))
            found = found.join(broadcast_if_small(rest, BROADCAST_PROOFS), ["tree", "segment"]).withColumn(
                "siblings", F.concat("siblings", "rest")
            )
        above = found.select("tree", "index", "digest", "row", "siblings")
    return above


@dataclass
class Manifest:
    """The stored logs of a table's trees, and the digest that vouches for all its rows."""

    root: str | None
    subroots: DataFrame
    logs: list[DataFrame]
    group_logs: list[DataFrame]
    height: int

    def proofs(self) -> DataFrame:
        """``row``, ``leaf``, ``subroot`` and ``siblings`` (from the leaf up to the table's root) of every row."""
        # One path for each group of rows.
        groups = _proofs(self.group_logs, self.height).select(
            F.col("row").alias("tree"), F.col("digest").alias("subroot"), F.col("siblings").alias("rest")
        )
        return (
            _proofs(self.logs, self.height)
            .join(broadcast_if_small(groups, BROADCAST_PROOFS), "tree")
            .select("row", F.col("digest").alias("leaf"), "subroot", F.concat("siblings", "rest").alias("siblings"))
        )


def build(
    docs: DataFrame,
    leaf: Column,
    group: str = "lang",
    order: str = "doc_id",
    carry: dict[str, Column] | None = None,
    height: int = HEIGHT,
) -> Manifest:
    """Write the logs of ``docs``, one tree for each value of ``group`` with leaves in the order of ``order``.

    ``carry`` names values that stay with each row and come back with its proof.
    Nulls sort first, in groups and within them. Rows that share a place in the
    order are sorted by ``leaf``; repeated rows are leaves of their own. A table
    without rows has the root None.
    """
    scratch = Scratch(docs.sparkSession)
    carried = F.struct(*[value.alias(name) for name, value in (carry or {order: F.col(order)}).items()])
    rows = docs.select(
        F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("digest"), carried.alias("row"),
        F.monotonically_increasing_id().alias("tie"),
    )
    keys = [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest"), F.col("tie")]
    placed = with_position(rows, keys, scratch)
    # A tree is named by the position of its first leaf, which keeps the groups' order.
    trees = scratch.save(placed.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("size")))
    largest, count = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    named = trees.withColumnRenamed("group", "of")
    nodes = placed.join(broadcast_if_small(named, BROADCAST_PROOFS), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("index"), "size", "digest", "row"
    )
    logs, subroots = _tiers(nodes, largest, height, scratch)
    groups = with_position(subroots, ["tree"], scratch).select(
        F.lit(0).cast("long").alias("tree"), F.col("position").alias("index"), F.lit(count).cast("long").alias("size"),
        "digest", F.col("tree").alias("row"),
    )
    group_logs, root = _tiers(groups, count, height, scratch)
    top = root.first()
    return Manifest(top and top["digest"], subroots, logs, group_logs, height)
