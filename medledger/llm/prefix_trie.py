"""The prefix tree of conversations: which of them begin alike, how far, and what caching that saves.

Conversations are sorted by their turns, so those that begin alike lie side by
side, and the turns that two neighbours share tell where their branches part.
A block of the sorted rows is built into a forest by union-find: the links
between neighbours are taken deepest first, and each join hangs a branch on
the node where it leaves the branches to its left.

Only the way from the root to a block's first and to its last conversation can
go on in another block.  All other nodes are finished and written.  The two
ways are kept with the sums of what was finished below them.  They are sorted
in turn and built into forests by the same steps, until one block holds all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.session import run_dir

#: Bytes that stand for a turn: the front part of its SHA-256.
TURN = 16
#: Conversations in a block, and bytes of their keys, at most.
BLOCK = 50_000
BLOCK_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max

#: What is known of a node apart from its open children.
PART = pa.struct([("depth", pa.int64()), ("n", pa.int64()), ("first", pa.int64()), ("children", pa.int64()),
                  ("leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string())])
ROW = pa.schema([
    ("kind", pa.string()), ("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("ids", pa.string()), ("key", pa.binary()),
    ("sizes", pa.list_(pa.int64())), ("parts", pa.list_(PART))])
TABLE = ("kind string, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ids string, key binary, sizes array<long>, "
         "parts array<struct<depth:long,n:long,first:long,children:long,leaves:long,saved:long,ends:string>>")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


@dataclass
class Way:
    """The way from the root to a turn: its turns' keys and text sizes, and parts of the nodes on it."""

    key: bytes
    sizes: list[int]
    parts: list[dict]


def shared_turns(a: bytes, b: bytes) -> int:
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + TURN] == b[at:at + TURN]:
        at += TURN
    return at // TURN


class Forest:
    """The nodes of sorted ways, numbered so that each comes after its parent."""

    def __init__(self, ways: list[Way]):
        self.ways = ways
        depths = [len(w.key) // TURN for w in ways]
        #: Turns that a way shares with the one before it; deeper ones are nodes of its own.
        self.shared = shared = [-1] + [shared_turns(a.key, b.key) for a, b in zip(ways, ways[1:], strict=False)]
        self.start = start = np.concatenate([[0], np.cumsum([d - s for d, s in zip(depths, shared, strict=True)])]).tolist()
        self.hangs_on = hangs_on = self._join()
        size = start[-1]
        self.depth, self.size, self.owner = (np.zeros(size, np.int64) for _ in range(3))
        self.parent = np.arange(size) - 1
        for i, way in enumerate(ways):
            new = slice(start[i], start[i + 1])
            if start[i] < start[i + 1]:
                self.depth[new] = np.arange(shared[i] + 1, depths[i] + 1)
                self.size[new] = ([0] + way.sizes)[shared[i] + 1:]
                self.owner[new] = i
                self.parent[start[i]] = hangs_on[i]
        self.n, self.children, self.leaves, self.saved = (np.zeros(size, np.int64) for _ in range(4))
        self.first = np.full(size, NO_ID)
        self.ends: list[str | None] = [None] * size
        for i, way in enumerate(ways):
            for node, part in zip(self.nodes_at(i, [p["depth"] for p in way.parts]), way.parts, strict=True):
                self.n[node] += part["n"]
                self.first[node] = min(self.first[node], NO_ID if part["first"] is None else part["first"])
                self.children[node] += part["children"]
                self.leaves[node] += part["leaves"]
                self.saved[node] += part["saved"]
                self.ends[node] = self.ends[node] or part["ends"]

    def _join(self) -> list[int]:
        """The node that each way's own nodes hang on, by union-find over links between neighbours, deepest first."""
        leftmost = list(range(len(self.ways)))

        def find(i: int) -> int:
            while leftmost[i] != i:
                leftmost[i] = leftmost[leftmost[i]]
                i = leftmost[i]
            return i

        hangs_on = [-1] * len(self.ways)
        # Equal depths keep their order, so what lies to the left is joined before.
        for i in sorted(range(1, len(self.ways)), key=self.shared.__getitem__, reverse=True):
            left = find(i - 1)
            hangs_on[i] = self.start[left] + self.shared[i] - self.shared[left] - 1
            leftmost[i] = left
        return hangs_on

    def nodes_at(self, i: int, depths: list[int]) -> list[int]:
        """The nodes of way ``i`` at some depths, given in rising order."""
        found, above, at = [], self.hangs_on[i], self.shared[i]
        for depth in reversed(depths):
            if depth > self.shared[i]:
                found.append(self.start[i] + depth - self.shared[i] - 1)
                continue
            while at > depth:
                above, at = int(self.parent[above]), at - 1
            found.append(above)
        return found[::-1]

    def add_up(self, is_open: np.ndarray) -> None:
        """Finish the nodes that aren't open, the deepest first, and add each to its parent."""
        order = np.argsort(self.depth, kind="stable")
        order = order[~is_open[order]]
        cuts = np.flatnonzero(np.diff(self.depth[order])) + 1
        for nodes in reversed(np.split(order, cuts)):
            self.leaves[nodes] = np.where(self.children[nodes], self.leaves[nodes], 1)
            self.saved[nodes] += (self.n[nodes] - 1) * self.size[nodes]
            nodes = nodes[self.parent[nodes] >= 0]
            above = self.parent[nodes]
            for total in (self.n, self.leaves, self.saved):
                np.add.at(total, above, total[nodes])
            np.add.at(self.children, above, 1)
            np.minimum.at(self.first, above, self.first[nodes])

    def names(self, i: int) -> list[bytes]:
        """Names of all nodes on a way, from the root on: digests of the turns up to there."""
        running, key = hashlib.blake2b(digest_size=TURN), self.ways[i].key
        out = [running.digest()]
        for at in range(0, len(key), TURN):
            running.update(key[at:at + TURN])
            out.append(running.copy().digest())
        return out


def contracted(ways: list[Way], last: bool, named: bool) -> pa.RecordBatch:
    """Finished nodes of a block, and its first and last way with what is known of their nodes.

    In the ``last`` block every node is finished.  ``named`` blocks hold nodes
    that others wait for.
    """
    forest = Forest(ways)
    total = len(forest.depth)
    is_open = np.zeros(total, bool)
    sides = {} if last else dict.fromkeys((0, len(ways) - 1))
    for i in sides:
        sides[i] = forest.nodes_at(i, list(range(len(ways[i].key) // TURN + 1)))
        is_open[sides[i]] = True
    forest.add_up(is_open)

    rows, kept = [], set()
    name_of: dict[int, bytes] = {}
    for i, nodes in sides.items():
        name_of |= dict(zip(nodes, forest.names(i), strict=True))
        new = [node for node in nodes if node not in kept]
        kept |= set(nodes)
        parts = [{"depth": int(forest.depth[x]), "n": int(forest.n[x]), "first": None if forest.first[x] == NO_ID else int(forest.first[x]),
                  "children": int(forest.children[x]), "leaves": int(forest.leaves[x]), "saved": int(forest.saved[x]),
                  "ends": forest.ends[x]} for x in new]
        if parts:
            rows.append({"kind": "way", "key": ways[i].key, "sizes": ways[i].sizes, "parts": parts})
    if named:
        for i in range(len(ways)):
            if forest.start[i] < forest.start[i + 1]:
                name_of |= dict(zip(range(forest.start[i], forest.start[i + 1]), forest.names(i)[forest.shared[i] + 1:], strict=True))

    done = np.flatnonzero(~is_open)
    above = forest.parent[done]
    waits = (above >= 0) & is_open[above]
    known = (above >= 0) & ~waits
    finished = {
        "kind": pa.repeat("node", len(done)),
        "node": pa.array([name_of[x] for x in done.tolist()] if named else [None] * len(done), pa.binary()),
        "parent": pa.array([name_of[p] if w else None for p, w in zip(above.tolist(), waits.tolist(), strict=True)], pa.binary()),
        "conv_id": pa.array(forest.first[done]), "depth": pa.array(forest.depth[done]),
        "parent_conv_id": pa.array(forest.first[above], mask=~known), "n_convs": pa.array(forest.n[done]),
        "n_children": pa.array(forest.children[done]), "n_leaves": pa.array(forest.leaves[done]),
        "saved_tokens": pa.array(forest.saved[done]), "ends_sha256": pa.array([forest.ends[x] for x in done.tolist()], pa.string())}
    nodes = pa.RecordBatch.from_arrays(
        [finished.get(f.name, pa.nulls(len(done), f.type)).cast(f.type) for f in ROW], schema=ROW)
    return pa.concat_batches([nodes, pa.RecordBatch.from_pylist(rows, ROW)])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_block(rows: list[tuple[bytes, int, list[int]]]) -> pa.RecordBatch:
    """A block of (key, conv_id, sizes), sorted by key and id.

    Equal conversations are one way.  The first and the last of a block may go
    on in its neighbours, so their ids are handed on as text.
    """
    ways: list[Way] = []
    ids: list[list[int]] = []
    for key, conv_id, sizes in rows:
        if not ways or ways[-1].key != key:
            ways.append(Way(key, sizes, []))
            ids.append([])
        ids[-1].append(conv_id)
    handed_on = []
    for i, (way, members) in enumerate(zip(ways, ids, strict=True)):
        text = ",".join(map(str, members))
        at_edge = i in (0, len(ways) - 1)
        way.parts = [{"depth": len(way.key) // TURN, "n": len(members), "first": members[0], "children": 0, "leaves": 0,
                      "saved": 0, "ends": None if at_edge else sha256(text)}]
        if at_edge:
            name = hashlib.blake2b(way.key, digest_size=TURN).digest()
            handed_on.append({"kind": "ids", "node": name, "conv_id": members[0], "ids": text})
    return pa.concat_batches([contracted(ways, last=False, named=False), pa.RecordBatch.from_pylist(handed_on, ROW)])


def blocks(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches in blocks of about ``limit`` rows and of bounded size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(1, min(limit, BLOCK_BYTES * batch.num_rows // max(1, batch.column("key").nbytes)))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            if sum(b.num_rows for b in held) >= limit or sum(b.column("key").nbytes for b in held) >= BLOCK_BYTES:
                yield pa.concat_batches(held)
                held = []
    if held:
        yield pa.concat_batches(held)


def built(sorted_rows: DataFrame, build: Callable[[pa.RecordBatch], pa.RecordBatch], path: str, limit: int) -> DataFrame:
    """The table that ``build`` makes of every block of the sorted rows."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks((b for b in batches if b.num_rows), limit):
            out = build(rows)
            for at in range(0, out.num_rows, BLOCK):
                yield out.slice(at, BLOCK)

    sorted_rows.mapInArrow(work, TABLE).write.partitionBy("kind").parquet(path)
    return sorted_rows.sparkSession.read.schema(TABLE).parquet(path)


def keyed(conversations: DataFrame) -> DataFrame:
    """(key, conv_id, sizes): the turns' digests in a row, and the UTF-8 bytes of each text."""
    turns = F.transform("turns", lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    digest = F.transform("turns", lambda t: F.left(F.sha2(F.concat(
        F.char_length(t.role).cast("string"), F.lit(":"), t.role, t.text).cast("binary"), 256), F.lit(2 * TURN)))
    return (conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.coalesce(turns, F.array()).alias("turns"))
            .select(F.unhex(F.array_join(digest, "")).alias("key"), "conv_id",
                    F.transform("turns", lambda t: F.octet_length(t.text).cast("long")).alias("sizes")))


def joined_ids(handed_on: DataFrame) -> DataFrame:
    """(node, digest) of ids that lie in several blocks, hashed one piece after the other."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name != node:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = name, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))],
                                             ["node", "digest"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "digest"])

    rows = handed_on.select("node", "conv_id", "ids").repartition("node").sortWithinPartitions("node", "conv_id")
    return rows.mapInArrow(work, "node binary, digest string")


def nodes(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every node of the prefix tree of (conv_id, turns): distinct first turns of one conversation or more.

    ``conv_id`` is the smallest member's, ``n_convs`` counts members and
    ``n_leaves`` the childless nodes from here on.  ``saved_tokens`` sums, from
    here on, the bytes of each node's last text that its other members needn't
    compute again.  ``ends_sha256`` is the digest of the ids of conversations
    that end here.  Ids are whole numbers; rows without one are left out, NULL
    roles and texts are empty, and a conversation without turns ends at the
    root.  Without conversations there are no nodes.  ``block`` is how many
    conversations a task holds at once.
    """
    spark: SparkSession = conversations.sparkSession
    folder = run_dir(spark, "prefix-tree")
    keyed(conversations).write.parquet(f"{folder}/conversations")
    rows = spark.read.parquet(f"{folder}/conversations")

    def first_level(block: pa.RecordBatch) -> pa.RecordBatch:
        return conversation_block(list(zip(*(block.column(c).to_pylist() for c in ("key", "conv_id", "sizes")), strict=True)))

    lower = built(rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"), first_level, f"{folder}/0",
                  block)
    uppers, level = [], lower
    while True:
        ways = level.where("kind = 'way'").select("key", "sizes", "parts")
        size = ways.count()
        last = size <= block

        def next_level(block: pa.RecordBatch, last: bool = last) -> pa.RecordBatch:
            return contracted([Way(**w) for w in block.to_pylist()], last, named=True)

        dealt = ways.coalesce(1) if last else ways.repartitionByRange(-(-size // block), "key")
        level = built(dealt.sortWithinPartitions("key"), next_level, f"{folder}/{len(uppers) + 1}", block)
        uppers.append(level)
        if last:
            break

    ends = joined_ids(lower.where("kind = 'ids'"))
    lower, upper = (part.where("kind = 'node'") for part in (lower, reduce(DataFrame.unionByName, uppers)))
    upper = upper.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", "digest")).checkpoint()
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    found = lower.select("parent", *RESULT).unionByName(upper.select("parent", *RESULT))
    waiting = found.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return found.where("parent is null").select(*RESULT).unionByName(waiting.select(*RESULT)).fillna(
        {"ends_sha256": sha256("")})
