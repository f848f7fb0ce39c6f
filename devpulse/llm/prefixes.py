"""The tree of all beginnings that conversations share, by adaptive radix trees.

Training on many conversations repeats the turns they have in common.  The tree has a node
for each distinct sequence of first turns and says how often it occurs and what is saved
if it is only processed once.

A turn becomes an id of 16 bytes, a conversation the ids one after the other.  Distinct
conversations are sorted, and each learns how many turns it shares with the one before
it: the nodes below those are its own, so every node is counted once.  Tasks then build
radix trees of any part of the conversations.  What a node has in the trees of several
tasks adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.common import saved

WIDTH = 16  # bytes of a turn's id
TREE_BYTES = 4 << 20  # keys in one radix tree before its nodes are handed on
NO_ID = (1 << 63) - 1


class Branches:
    """Children by byte, in a layout that grows with their number.

    Up to 16 are searched by their bytes, up to 48 found through an index of 256 places,
    more stand in 256 places of their own.
    """

    __slots__ = ("keys", "index", "nodes")

    def __init__(self) -> None:
        self.keys: bytearray | None = bytearray()
        self.index: bytearray | None = None
        self.nodes: list = []

    def get(self, byte: int) -> Node | None:
        if self.keys is not None:
            place = self.keys.find(byte)
            return self.nodes[place] if place >= 0 else None
        if self.index is not None:
            return self.nodes[self.index[byte] - 1] if self.index[byte] else None
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one at ``byte``."""
        if self.keys is not None:
            place = self.keys.find(byte)
            if place >= 0:
                self.nodes[place] = node
                return
            if len(self.keys) < 16:
                self.keys.append(byte)
                self.nodes.append(node)
                return
            self.index = bytearray(256)
            for place, key in enumerate(self.keys, 1):
                self.index[key] = place
            self.keys = None
        if self.index is not None:
            if self.index[byte]:
                self.nodes[self.index[byte] - 1] = node
                return
            if len(self.nodes) < 48:
                self.nodes.append(node)
                self.index[byte] = len(self.nodes)
                return
            self.nodes = [self.nodes[place - 1] if place else None for place in self.index]
            self.index = None
        self.nodes[byte] = node

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


@dataclass(slots=True)
class Node:
    """The bytes that lead here from the parent, and the conversation that ends here."""

    path: bytes
    entry: tuple[Totals, str] | None = None
    branches: Branches = field(default_factory=Branches)


def insert(root: Node, key: bytes, entry: tuple[Totals, str]) -> None:
    """Add a conversation; a path is split where the key leaves it."""
    node, at = root, 0
    while at < len(key):
        child = node.branches.get(key[at])
        if child is None:
            node.branches.put(key[at], Node(key[at:], entry))
            return
        path, rest = child.path, key[at : at + len(child.path)]
        if path != rest:
            same = next((i for i, (a, b) in enumerate(zip(path, rest)) if a != b), len(rest))
            upper = Node(path[:same])
            child.path = path[same:]
            upper.branches.put(child.path[0], child)
            node.branches.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.path)
    node.entry = entry


@dataclass(slots=True)
class Totals:
    """Sums over the conversations below a place in the tree."""

    n_convs: int = 0
    conv_id: int = NO_ID
    ends: int = 0  # places where a conversation ends that doesn't continue its forerunner
    saved: int = 0
    children: int = 0  # new nodes next below
    shared: int = 1 << 62  # fewest turns that a conversation shares with its forerunner
    extends: bool = False  # whether that one continues its forerunner
    sizes: list[int] = field(default_factory=list)  # of the turns' texts, from any of them

    def add(self, other: Totals) -> None:
        self.n_convs += other.n_convs
        self.conv_id = min(self.conv_id, other.conv_id)
        self.ends += other.ends
        self.saved += other.saved
        self.children += other.children
        if other.shared < self.shared:
            self.shared, self.extends = other.shared, other.extends
        self.sizes = self.sizes or other.sizes


def turn_names(name: bytes, path: bytes) -> tuple[list[bytes], bytes]:
    """Names of the nodes that follow ``name`` along ``path``, and the bytes left over."""
    names = [name]
    whole = len(path) // WIDTH * WIDTH
    for at in range(0, whole, WIDTH):
        names.append(hashlib.blake2b(names[-1] + path[at : at + WIDTH], digest_size=WIDTH).digest())
    return names, path[whole:]


def tree_nodes(root: Node) -> Iterator[tuple]:
    """What this tree knows of each of its turn-aligned places, as rows of ``NODE``.

    A place is new if the first conversation that passes it, in the order of all, is in
    this tree.  Sums of the subtree count new places only.
    """
    # Places are named on the way down; sums are made on the way back.
    visited: list[tuple[Node, int, int, list[bytes]]] = []
    waiting = [(root, -1, 0, b"", b"")]
    while waiting:
        node, above, depth, name, begun = waiting.pop()
        names, rest = turn_names(name, begun + node.path)
        for child in node.branches:
            waiting.append((child, len(visited), depth + len(names) - 1, names[-1], rest))
        visited.append((node, above, depth, names))
    sums = [Totals() for _ in visited]
    for (node, above, depth, names), total in zip(reversed(visited), reversed(sums)):
        if node.entry:
            total.add(node.entry[0])
        for turn in range(len(names) - 1, 0 if above >= 0 else -1, -1):
            at = depth + turn
            new = total.shared < at
            size = total.sizes[at - 1] if at else 0
            total.saved += total.n_convs * size - new * size
            ended = node.entry[1] if node.entry and turn == len(names) - 1 else None
            parent = names[turn - 1] if turn else None
            yield names[turn], parent, at, total.n_convs, total.conv_id, total.children, total.ends + (new and total.extends), total.saved, ended
            total.children = int(new)
        if above >= 0:
            sums[above].add(total)


NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[(n, pa.int64()) for n in ("depth", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")], ("ends_sha256", pa.string())])


def partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Radix trees of the conversations at hand, as rows of their nodes."""

    def rows(root: Node) -> Iterator[pa.RecordBatch]:
        for some in batched(tree_nodes(root), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), NODE)], schema=NODE)

    root, held = Node(b""), 0
    for batch in batches:
        for key, sizes, conv_id, n, ended, shared, extends in zip(*(c.to_pylist() for c in batch.columns)):
            insert(root, key, (Totals(n, conv_id, not extends, 0, 0, shared, extends, sizes), ended))
            held += len(key) + WIDTH
            if held > TREE_BYTES:
                yield from rows(root)
                root, held = Node(b""), 0
    if held:
        yield from rows(root)


def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversation ids sorted by sequence, as one row a sequence.

    Ids pass by one after the other, so a sequence may have any number.
    """
    names = ["sequence", "conv_id", "n", "ends_sha256"]
    sequence, first, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for now, group in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), itemgetter(0)):
            ids = [i for _, i in group]
            if now != sequence:
                if n:
                    done.append((sequence, first, n, digest.hexdigest()))
                sequence, first, n, digest = now, ids[0], 0, hashlib.sha256()
            digest.update(("," * (n > 0) + ",".join(map(str, ids))).encode())
            n += len(ids)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (sequence, first, n, digest.hexdigest())], names)


def compared(whole: bool):
    """Sorted keys with what each shares with the one before it.

    The first key has no forerunner if these are the ``whole`` of all; otherwise that
    stays open, and the last key is added once more as a ``marker`` for the next part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, last = None, None
        for batch in batches:
            shared, extends = [], []
            for key in batch.column("key").to_pylist():
                if before is None:
                    same = -1 if whole else None
                else:
                    most = min(len(before), len(key))
                    same = next((i for i in range(0, most, WIDTH) if before[i : i + WIDTH] != key[i : i + WIDTH]), most) // WIDTH
                shared.append(same)
                extends.append(before is not None and same * WIDTH == len(before))
                before = key
            if len(batch):
                last = batch.slice(len(batch) - 1)
            yield replaced(batch, shared=pa.array(shared, pa.int64()), extends=pa.array(extends, pa.bool_()))
        if last is not None and not whole:
            yield replaced(last, marker=pa.array([True]))

    return run


def replaced(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(n, c) for n, c in zip(batch.schema.names, batch.columns)], batch.schema.names)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """Turn rows ``(conv_id, turn, role, text)`` as one row ``(conv_id, turns)`` a conversation.

    Turns are sorted by ``turn``, null first, and those with the same by role and text.  A
    null role or text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return rows.groupBy("conv_id").agg(sorted_turns.alias("turns"))


def turn_id(turn: Column) -> Column:
    return F.substring(F.sha2(F.concat(F.length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text), 256), 1, 2 * WIDTH)


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations ``(conv_id, turns)``.

    ``turns`` lists a conversation's roles and texts, without nulls; it may be empty or
    null.  A node is named by ``conv_id``, the smallest of its members, and ``depth``, its
    number of turns; ``parent_conv_id`` and ``depth - 1`` name its parent.  ``n_convs``
    counts members, ``n_children`` nodes next below, ``n_leaves`` childless nodes of the
    subtree, the node itself included.  ``saved_tokens`` adds up, over the subtree, the
    bytes of each node's last text for all members but one.  ``ends_sha256`` is a digest
    of the ids, in order and joined by commas, of the conversations that end at the node.

    Conversations without an id are left out.  An id that occurs twice counts twice.
    Without conversations there are no nodes.
    """
    known = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(F.coalesce("turns", F.array()), turn_id), "")).alias("key"),
        F.transform("turns", lambda t: F.octet_length(t.text).cast("long")).alias("sizes"),
    )
    known = saved(known.withColumn("sequence", F.unhex(F.sha2("key", 256))), "conversations")
    ended = known.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    ended = ended.mapInArrow(members, "sequence binary, conv_id long, n long, ends_sha256 string")
    distinct = known.groupBy("sequence").agg(F.any_value("key").alias("key"), F.any_value("sizes").alias("sizes")).join(ended, "sequence")
    open_rows = distinct.select(
        "key", "sizes", "conv_id", "n", "ends_sha256", F.lit(None).cast("long").alias("shared"), F.lit(None).cast("boolean").alias("extends"), F.lit(False).alias("marker")
    )
    open_rows = saved(open_rows, "sequences")
    parts = saved(open_rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(compared(whole=False), open_rows.schema), "sorted")
    # The first key of each part meets the last key of the part before it.
    edges = parts.where("marker or shared is null").repartition(1).sortWithinPartitions("key", "marker")
    edges = edges.mapInArrow(compared(whole=True), open_rows.schema).where("not marker")
    rows = parts.where("not marker and shared is not null").union(edges).drop("marker")
    schema = "node binary, parent binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = rows.mapInArrow(partial_nodes, schema).groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    nodes = saved(nodes, "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
