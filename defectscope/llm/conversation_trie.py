"""The prefix tree of conversations: which openings they share, and what storing each opening once saves.

Conversations are sorted by their turns and cut into ranges.  One task takes
each range, numbers its different turns, and inserts its conversations into a
ternary search tree, the middle one first and then the middle of each half, so
that the tree stays balanced.  Nodes are made after their parents, so one pass
from the last node to the first adds up members, leaves and savings.

An opening can go on in the next range, and one that very many conversations
share fills several.  A node in several ranges is counted as a leaf, as a
child and with its own text by one of them only, so its parts can just be
added.  For that, each task must know how many turns its first and its last
conversation share with the neighbouring ranges: two numbers a range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectscope.sinks.tables import ensure_checkpoint_dir

KEY = 16  # bytes that stand for a turn
TREE = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long, shared boolean, parent_shared boolean"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, from a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    A null turn comes first, and turns of equal number are ordered by role and
    text, where null counts as empty.  Repeated rows are repeated turns.
    """
    row = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    in_order = F.sort_array(F.collect_list(row))
    return turns.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _keys(turns: Column) -> Column:
    """The digest of each turn's role and text."""

    def key(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    return F.transform(F.coalesce(turns, F.array()), key)


def conversation_ends(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and the ``node`` of :func:`conversation_trie` that holds the whole conversation."""
    node = F.aggregate(_keys(F.col("turns")), F.lit(b""), lambda parent, key: F.unhex(F.md5(F.concat(parent, F.unhex(key)))))
    return conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), node.alias("node"))


@dataclass
class _Tree:
    """A ternary search tree as parallel lists; entry 0 is the root, which has no turn."""

    turn: list[int] = field(default_factory=lambda: [-1])
    less: list[int] = field(default_factory=lambda: [0])  # 0 where there is no such node
    more: list[int] = field(default_factory=lambda: [0])
    below: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [0])
    size: list[int] = field(default_factory=lambda: [0])
    members: list[int] = field(default_factory=lambda: [0])
    lowest: list[int] = field(default_factory=lambda: [1 << 63])

    def _child(self, node: int, turn: int, size: int) -> int:
        link, at = self.below, node
        while link[at]:
            at = link[at]
            if self.turn[at] == turn:
                return at
            link = self.less if turn < self.turn[at] else self.more
        link[at] = len(self.turn)
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.below, 0), (self.parent, node),
                              (self.size, size), (self.members, 0), (self.lowest, 1 << 63)):
            column.append(value)
        return link[at]

    def insert(self, turns: list[int], sizes: list[int], members: int, lowest: int) -> None:
        node = 0
        self._add(node, members, lowest)
        for turn, size in zip(turns, sizes, strict=True):
            node = self._child(node, turn, size)
            self._add(node, members, lowest)

    def _add(self, node: int, members: int, lowest: int) -> None:
        self.members[node] += members
        self.lowest[node] = min(self.lowest[node], lowest)

    def path(self, turns: list[int]) -> list[int]:
        """The nodes from the root along ``turns``, which the tree holds."""
        nodes = [0]
        for turn in turns:
            nodes.append(self._child(nodes[-1], turn, 0))
        return nodes


def _middles(count: int) -> Iterator[int]:
    """All of ``range(count)``: the middle one, then the middles of what is left on both sides, and so on."""
    parts = [(0, count)]
    for low, high in parts:
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def _shard_nodes(rows: pa.Table, with_previous: int, with_next: int) -> pa.RecordBatch:
    """The nodes of one range of sorted conversations, which shares turns with its neighbours; -1 if there is none."""
    paths = rows.column("path").to_pylist()
    sizes = rows.column("sizes").to_pylist()
    ids = rows.column("conv_id").to_pylist()
    halves = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
    kinds, of = np.unique(halves.astype(np.uint64), axis=0, return_inverse=True)
    turns, digests = of.ravel().tolist(), [row.tobytes() for row in kinds.astype(">u8")]
    ends = np.cumsum([len(p) // KEY for p in paths]).tolist()

    first = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    after = [*first[1:], len(paths)]
    tree = _Tree()
    for i in _middles(len(first)):
        low, high = first[i], after[i]
        tree.insert(turns[ends[low] - len(sizes[low]) : ends[low]], sizes[low], high - low, min(ids[low:high]))

    count = len(tree.turn)
    shared, owned = [False] * count, [1] * count
    start = tree.path(turns[: ends[0]])
    end = tree.path(turns[ends[-1] - len(sizes[-1]) : ends[-1]])
    for node in start[: with_previous + 1]:
        shared[node], owned[node] = True, 0
    for node in end[: with_next + 1]:
        shared[node] = True
    # The next range holds the last conversation's opening too, and says whether it is a leaf.
    leaves = [int(not below) for below in tree.below]
    if with_next == len(end) - 1:
        leaves[end[-1]] = 0
    children = [0] * count
    saved = [(m - o) * s for m, o, s in zip(tree.members, owned, tree.size, strict=True)]
    for node in range(count - 1, 0, -1):
        parent = tree.parent[node]
        children[parent] += owned[node]
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]

    names, depth = [b""], [0]
    for node in range(1, count):
        parent = tree.parent[node]
        names.append(md5(names[parent] + digests[tree.turn[node]]).digest())
        depth.append(depth[parent] + 1)
    above = tree.parent[1:]
    columns = [names, [None, *(names[p] for p in above)], depth, tree.lowest, [None, *(tree.lowest[p] for p in above)], tree.members,
               children, leaves, saved, shared, [False, *(shared[p] for p in above)]]
    kinds_of = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.bool_(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds_of, strict=True)], [c.split()[0] for c in TREE.split(", ")])


def _shared_turns(a: bytes | None, b: bytes | None) -> int:
    if a is None or b is None:
        return -1
    size = min(len(a), len(b)) // KEY
    same = (np.frombuffer(a, np.uint8, size * KEY) == np.frombuffer(b, np.uint8, size * KEY)).reshape(-1, KEY).all(axis=1)
    return size if same.all() else int(same.argmin())


def _neighbours(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range, how many turns its first and last conversation share with the ranges before and after it."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = first = last = None
        for batch in batches:
            if batch.num_rows:
                if first is None:
                    shard, first = batch.column("shard")[0].as_py(), batch.column("path")[0].as_py()
                last = batch.column("path")[-1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([first]), pa.array([last])], ["shard", "first", "last"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, before, after = (batch.column(c).to_pylist() for c in ("first", "last", "before", "after"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), pa.array(map(_shared_turns, before, first), pa.int32()),
                 pa.array(map(_shared_turns, last, after), pa.int32())],
                ["shard", "with_previous", "with_next"])

    in_order = Window.orderBy("shard")
    found = shards.select("shard", "path").mapInArrow(edges, "shard int, first binary, last binary").select(
        "*", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    return {r[0]: (r[1], r[2]) for r in found.mapInArrow(shared, "shard int, with_previous int, with_next int").collect()}


def conversation_trie(conversations: DataFrame, shard_turns: int = 200_000) -> DataFrame:
    """One row for each different opening of ``conversations``, which have a ``conv_id`` and ``turns`` with role and text.

    An opening is a conversation's first ``depth`` turns; the root, with none,
    is everybody's.  Returns ``node`` and ``parent``, digests that name the
    opening and the one a turn shorter; ``depth``; ``conv_id``, the smallest
    with this opening, and ``parent_conv_id``, that of the parent; ``n_convs``
    with this opening; ``n_children``; ``n_leaves``, openings from here on that
    nobody continues; and ``saved_bytes``, the UTF-8 bytes of text from here on
    that needn't be stored if each opening is stored once.

    Null turns, roles and texts count as empty, rows without a conv_id are left
    out, and a repeated conv_id is a conversation each time.  Other columns are
    ignored.  Without conversations there are no nodes.

    ``shard_turns`` is about how many turns one task takes.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    keys = _keys(F.col("turns"))
    sizes = F.transform(F.coalesce("turns", F.array()), lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)))
    encoded = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.unhex(F.concat_ws("", keys)).alias("path"), sizes.alias("sizes")).checkpoint()
    turns = encoded.agg(F.sum(F.size("sizes"))).first()[0] or 0
    shards = encoded.repartitionByRange(turns // shard_turns + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn(
        "shard", F.spark_partition_id()).checkpoint()
    neighbours = _neighbours(shards)

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held) if (held := [b for b in batches if b.num_rows]) else None
        if rows is not None:
            yield _shard_nodes(rows, *neighbours[rows.column("shard")[0].as_py()])

    parts = shards.mapInArrow(trees, TREE).checkpoint()
    merged = parts.where("shared").groupBy("node", "parent", "depth", "shared", "parent_shared").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
    nodes = parts.where("NOT shared").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("parent"), F.lit(True).alias("parent_shared"), F.col("conv_id").alias("merged_conv_id"))
    return nodes.join(parents, ["parent", "parent_shared"], "left").select(
        "node", "parent", "depth", "conv_id", F.coalesce("merged_conv_id", "parent_conv_id").alias("parent_conv_id"), *SUMS)
