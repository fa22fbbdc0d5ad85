"""The trie of all conversations: every distinct beginning, and how many share it.

Conversations are sorted by their turns and cut into shards, so that those with a
common beginning lie together.  A beginning that reaches into another shard is
always one of the first conversation of some shard.  These few form the skeleton:
each shard adds up its part of them, and the parts are combined afterwards.  All other
nodes of the trie are finished inside their shard, in one pass over sorted rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.llm.ordered_blocks import first_keys, place_in_blocks
from spacetile.llm.texts import batch_of
from spacetile.sources.shared import stage_table

# Bytes of a turn's digest; a conversation's path is the digests of its turns in order.
TURN = 16
# Conversation ids whose text goes into one row when they end at a skeleton node.
IDS_PER_ROW = 500
ROWS_PER_BATCH = 5000

NUMBERS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, chars long, owner int, parent_owner int, ids string, place long")
NODE_ARROW = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[c.split()[1]]) for c in NODE.split(", ")])


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the rows of ``turns(conv_id, turn, role, text)`` gathered by conversation.

    Turns are in the order of ``turn``, null first, ties by role and text; null roles and
    texts become empty.  Rows without a ``conv_id`` belong to no conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(said))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _common(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    most = min(len(a), len(b)) // TURN
    if a[:most * TURN] == b[:most * TURN]:
        return most
    return next(i for i in range(most) if a[i * TURN:(i + 1) * TURN] != b[i * TURN:(i + 1) * TURN])


def skeleton_owners(paths: list[bytes]) -> list[np.ndarray]:
    """For each shard's first path and each depth, the first shard whose first path begins the same way.

    ``(owner, depth)`` names a skeleton node.
    """
    owners: list[np.ndarray] = []
    for i, path in enumerate(paths):
        own = np.full(len(path) // TURN + 1, i, np.int32)
        if i:
            shared = _common(paths[i - 1], path) + 1
            own[:shared] = owners[-1][:shared]
        owners.append(own)
    return owners


@dataclass
class OpenNode:
    """A beginning whose conversations are still being read."""

    chars: int
    owner: int | None  # set for skeleton nodes
    first: int  # smallest conversation
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None  # hash of the conversations that end here
    ids: list = field(default_factory=list)
    waiting: list = field(default_factory=list)  # finished children, until this node's smallest conversation is known


class Shard:
    """Turns the sorted conversations of one shard into rows of nodes."""

    def __init__(self, number: int, paths: list[bytes], owners: list[np.ndarray]):
        self.borders = [(paths[i], owners[i]) for i in (number, number + 1) if i < len(paths)]
        self.number, self.ids_rows = number, 0
        self.path, self.open, self.rows = b"", [], []

    def _owner(self, path: bytes, depth: int) -> int | None:
        return next((int(own[depth]) for border, own in self.borders
                     if len(own) > depth and border[:depth * TURN] == path[:depth * TURN]), None)

    def add(self, path: bytes, chars: list[int], conv: int) -> None:
        shared = _common(self.path, path) if self.open else -1
        while len(self.open) > shared + 1:
            self._close()
        for depth in range(len(self.open), len(path) // TURN + 1):
            self.open.append(OpenNode(chars[depth - 1] if depth else 0, self._owner(path, depth), conv))
        self.path = path
        for node in self.open:
            node.n_convs += 1
            node.first = min(node.first, conv)
        last = self.open[-1]
        if last.owner is not None:
            last.ids.append(str(conv))
            if len(last.ids) == IDS_PER_ROW:
                self._hand_on_ids(last, len(self.open) - 1)
        elif last.ends is None:
            last.ends = hashlib.sha256(str(conv).encode())
        else:
            last.ends.update(b",%d" % conv)

    def _hand_on_ids(self, node: OpenNode, depth: int) -> None:
        if node.ids:
            place = (self.number << 32) + self.ids_rows
            self.rows.append((None, depth, None, None, None, None, None, None, None, node.owner, None, ",".join(node.ids), place))
            self.ids_rows += 1
            node.ids = []

    def _close(self) -> None:
        depth, node = len(self.open) - 1, self.open.pop()
        for child in node.waiting:
            self.rows.append((child[0], depth + 1, node.first, *child[1:], None, None, None, None, None))
        above = self.open[-1] if self.open else None
        if node.owner is not None:  # its parent, if any, is a skeleton node too
            self._hand_on_ids(node, depth)
            self.rows.append((node.first, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None,
                              node.chars, node.owner, None, None, None))
            return
        leaves, saved = node.n_leaves or 1, node.saved + (node.n_convs - 1) * node.chars
        ends = (node.ends or hashlib.sha256()).hexdigest()
        done = (node.first, node.n_convs, node.n_children, leaves, saved, ends)
        if above.owner is None:
            above.waiting.append(done)
        else:
            self.rows.append((node.first, depth, None, *done[1:], None, None, above.owner, None, None))
        above.n_children += 1
        above.n_leaves += leaves
        above.saved += saved

    def finish(self) -> None:
        while self.open:
            self._close()


def _finish_skeleton(parts: pa.Table, owners: list[np.ndarray]) -> pa.Table:
    """Add the numbers of every skeleton node's skeleton children, deepest first."""
    columns = {c: parts.column(c).to_numpy().copy() for c in parts.column_names}
    owner, depth = columns["owner"], columns["depth"]
    row_of = {key: i for i, key in enumerate(zip(owner.tolist(), depth.tolist(), strict=True))}
    parents = np.array([row_of[int(owners[o][d - 1]), d - 1] if d else -1 for o, d in row_of], np.int64)
    columns["saved_tokens"] += (columns["n_convs"] - 1) * columns["chars"]
    for level in range(int(depth.max(initial=0)), -1, -1):
        own = np.flatnonzero(depth == level)
        columns["n_leaves"][own] = np.maximum(columns["n_leaves"][own], 1)
        if level:
            np.add.at(columns["n_children"], parents[own], 1)
            for c in ("n_leaves", "saved_tokens"):
                np.add.at(columns[c], parents[own], columns[c][own])
    columns["parent_conv_id"] = pa.array(columns["conv_id"][parents], mask=parents < 0)
    return pa.table(columns)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of ``owner, depth`` over its pieces of comma-joined ids."""
    schema = pa.schema([("owner", pa.int32()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    key, state = None, None
    for batch in batches:
        done = []
        for owner, depth, ids in zip(*[c.to_pylist() for c in batch.columns[:3]], strict=True):
            if (owner, depth) == key:
                state.update(b"," + ids.encode())
                continue
            if key:
                done.append((*key, state.hexdigest()))
            key, state = (owner, depth), hashlib.sha256(ids.encode())
        if done:
            yield batch_of(schema, list(zip(*done, strict=True)))
    if key:
        yield batch_of(schema, [[key[0]], [key[1]], [state.hexdigest()]])


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per node of the trie over ``conversations(conv_id, turns)``.

    ``turns`` is an array of ``role, text``.  A node of depth d stands for a distinct
    sequence of d turns; its members are the conversations that begin with it, and the
    root, of depth 0, has all of them, also those without turns.  Returned are

    * ``conv_id``: the smallest member; with ``depth`` it names the node
    * ``parent_conv_id``: that of the node one turn shorter, null for the root
    * ``n_convs``, ``n_children``, ``n_leaves``: members, nodes one turn longer, and
      childless nodes at or below this one
    * ``saved_tokens``: the characters that storing each shared turn once would save at
      or below this node: members beyond the first times the length of the last turn
    * ``ends_sha256``: SHA-256 of the ids of members that end here, ascending and joined by commas

    A conversation that comes twice counts twice.  Null turns, roles and texts count as
    empty.  Without conversations there are no nodes.  ``shards`` is the session's number
    of shuffle partitions by default.
    """
    spark = conversations.sparkSession
    role, text = [lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text")]
    said = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    digest = lambda t: F.md5(F.concat(F.char_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))
    sorted_by = ["path", "conv_id"]
    keyed = stage_table(conversations.where("conv_id is not null").select(
        F.unhex(F.array_join(F.transform(said, digest), "")).alias("path"),
        F.transform(said, lambda t: F.char_length(text(t))).alias("chars"), F.col("conv_id").cast("long").alias("conv_id")), "paths")
    firsts = first_keys(keyed, sorted_by, shards)
    paths = [path for path, _ in firsts]
    owners = skeleton_owners(paths)
    skeleton = spark.sparkContext.broadcast((paths, owners))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, path, chars, conv in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if shard is None or number != shard.number:
                    rows = []
                    if shard:
                        shard.finish()
                        rows = shard.rows
                    shard = Shard(number, *skeleton.value)
                    shard.rows = rows
                shard.add(path, chars, conv)
                if len(shard.rows) >= ROWS_PER_BATCH:
                    yield batch_of(NODE_ARROW, list(zip(*shard.rows, strict=True)))
                    shard.rows = []
        if shard:
            shard.finish()
            yield batch_of(NODE_ARROW, list(zip(*shard.rows, strict=True)))

    placed = keyed.select(place_in_blocks(keyed, firsts, sorted_by)["block"].alias("shard"), "path", "chars", "conv_id")
    walked = placed.repartition(max(1, len(firsts)), "shard").sortWithinPartitions("shard", *sorted_by).mapInArrow(walk, NODE)
    nodes = stage_table(walked, "nodes")

    parts = nodes.where("owner is not null and ids is null").groupBy("owner", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars"), *[F.sum(c).alias(c) for c in NUMBERS])
    # At most one row for each shard and depth of its first conversation.
    finished = _finish_skeleton(parts.toArrow(), owners)
    frame = spark.createDataFrame(finished) if len(finished) else parts.withColumn("parent_conv_id", F.lit(None).cast("long"))
    ends = (nodes.where("ids is not null").select("owner", "depth", "ids", "place").repartition("owner", "depth")
            .sortWithinPartitions("owner", "depth", "place").mapInArrow(_hash_ids, "owner int, depth long, ends_sha256 string"))
    columns = ["conv_id", "depth", "parent_conv_id", *NUMBERS, "ends_sha256"]
    top = frame.join(ends, ["owner", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    parents = frame.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))
    rest = nodes.where("owner is null").join(parents, ["parent_owner", "depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    return top.select(*columns).unionByName(rest.select(*columns))
