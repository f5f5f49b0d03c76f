"""The trie of all conversations' beginnings, with totals of every subtree.

Models that cache the state after a prompt save the tokens of each beginning that conversations
share.  A node stands for one distinct sequence of first turns; its subtree shows what sharing saves.

Nodes carry 128-bit digests of their turns, so no step moves a text twice.  Totals are summed by
time-forward processing: conversations are dealt to shards, each shard's nodes are sorted from the
deepest level up, and every node sends its totals to its parent through a priority queue.  Shards
have copies of the nodes they share, above all of the root; the copies' totals are then added up.
So the most common first turn is spread over all shards, like any other.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import struct
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import stored

NODE = ["node", "node_low"]
PARENT = ["parent", "parent_low"]
BEGINNINGS = "conv_id long, depth int, node long, node_low long, parent long, parent_low long, bytes long, last boolean"
TOTALS = "node long, node_low long, n_children long, n_leaves long, saved_tokens long"
ROOT = bytes(16)
IDS_PER_PIECE = 10_000


class SpillingQueue:
    """A priority queue of tuples that keeps about ``limit`` of them in memory.

    The others lie in sorted runs in unnamed files, which end with the task.
    """

    def __init__(self, limit: int = 500_000) -> None:
        self._limit, self._near, self._runs, self._made = limit, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self._near, item)
        if len(self._near) > self._limit:
            run = tempfile.TemporaryFile()
            for kept in sorted(self._near):
                pickle.dump(kept, run)
            run.seek(0)
            self._near = []
            self._made += 1
            self._next_of(run, self._made)

    def _next_of(self, run, number: int) -> None:
        try:
            heapq.heappush(self._runs, (pickle.load(run), number, run))
        except EOFError:
            run.close()

    def peek(self) -> tuple | None:
        return min([x[0] for x in [self._near, *self._runs[:1]] if x], default=None)

    def pop(self) -> tuple:
        if self._runs and (not self._near or self._runs[0][0] < self._near[0]):
            item, number, run = heapq.heappop(self._runs)
            self._next_of(run, number)
            return item
        return heapq.heappop(self._near)


def _batches(rows: Iterator[tuple], schema: str, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every beginning of every conversation, from turns in order; one turn at a time is in memory."""

    def rows() -> Iterator[tuple]:
        before, held, digest = None, None, ROOT
        for conv_id, is_turn, role, text in _rows(batches):
            if held is None or conv_id != before:
                if held:
                    yield (*held, True)
                before, digest = conv_id, ROOT
                held = (conv_id, 0, *struct.unpack("<qq", ROOT), None, None, 0)
            if is_turn:
                yield (*held, False)
                role, text = role.encode(), text.encode()
                parent, digest = digest, hashlib.blake2b(b"%b%d %b%b" % (digest, len(role), role, text), digest_size=16).digest()
                held = (conv_id, held[1] + 1, *struct.unpack("<qq", digest), *struct.unpack("<qq", parent), len(text))
        if held:
            yield (*held, True)

    yield from _batches(rows(), BEGINNINGS)


def _shard_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of one shard's nodes, which arrive from the deepest level up."""

    def rows() -> Iterator[tuple]:
        queue = SpillingQueue()

        def done(key: tuple, parent: tuple, own: list[int]) -> tuple:
            children = 0
            while (first := queue.peek()) and first[:3] == key:
                _, _, _, child, leaves, saved = queue.pop()
                children, own[1], own[2] = children + child, own[1] + leaves, own[2] + saved
            if parent[0] is not None and any(own):
                queue.push((key[0] + 1, *parent, *own))
            return (key[1], key[2], children, own[1], own[2])

        key = parent = own = None
        for depth, node, low, *above, child, leaf, saved in _rows(batches):
            if key != (here := (-depth, node, low)):
                if key:
                    yield done(key, parent, own)
                key, parent, own = here, tuple(above), [0, 0, 0]
            own = [own[0] + child, own[1] + leaf, own[2] + saved]
        if key:
            yield done(key, parent, own)

    yield from _batches((r for r in rows() if any(r[2:])), TOTALS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order and are read one at a time."""

    def rows() -> Iterator[tuple]:
        key = digest = None
        for *here, piece in _rows(batches):
            if key != here:
                if key:
                    yield (*key, digest.hexdigest())
                key, digest = here, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        if key:
            yield (*key, digest.hexdigest())

    yield from _batches(rows(), "node long, node_low long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of turn, null first, then role and text; repeated rows are turns of
    their own, and a null role or text counts as empty.  ``conversations`` may list further conv_ids,
    of conversations without a turn.  Further columns don't matter.  Without any row there is no node.

    Returned per node: conv_id, the smallest conversation beginning with it; depth, its turns (the
    root has none); parent_conv_id, the parent's conv_id; n_convs, the conversations beginning with it;
    n_children; n_leaves, the nodes without children in its subtree; saved_tokens, over the subtree, the
    last text's bytes times all conversations but one; ends_sha256 of the sorted conv_ids that end here.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    said = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", *text)
    if conversations is not None:
        empty = F.lit("")
        said = said.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).alias("turn"), empty.alias("role"), empty.alias("text")))
    in_order = said.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    beginnings = stored(in_order.drop("turn").mapInArrow(_beginnings, BEGINNINGS), "beginnings")

    same = [F.max(c).alias(c) for c in ("depth", *PARENT, "bytes")]
    nodes = stored(
        beginnings.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same, F.min("last").alias("leaf")),
        "trie-nodes",
    )

    # Each conversation brings its whole path into its shard; a node's own values go to the shard of its conv_id.
    place = ["conv_id", "depth", *NODE, *PARENT]
    none = F.lit(0).cast("long")
    paths = beginnings.select(*place, none.alias("child"), none.alias("leaf"), none.alias("saved"))
    values = nodes.select(*place, F.lit(1).cast("long").alias("child"), F.col("leaf").cast("long"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    shards = paths.unionByName(values).repartition("conv_id").sortWithinPartitions(F.desc("depth"), *NODE)
    totals = shards.drop("conv_id").mapInArrow(_shard_totals, TOTALS).groupBy(*NODE).agg(
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))
    )

    part = F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("part")
    pieces = beginnings.filter("last").groupBy(*NODE, part).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "part").drop("part").mapInArrow(_digests, "node long, node_low long, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("node_low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, NODE).join(ends, NODE, "left").join(parents, PARENT, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
