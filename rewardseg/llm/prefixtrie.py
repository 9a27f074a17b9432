"""The tree of conversation beginnings, and what sharing them would save.

Conversations are sorted by their turns and dealt to shards, so a node's members
stand together. Only beginnings of the first conversation of a shard can have
members in two shards. These nodes, the skeleton, are known to every task. A task
finishes all other nodes of its shard alone, and adds up its part of each skeleton
node; the parts are then combined.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardseg.settings import materialize

# Turns in a shard, about.
SHARD_TURNS = 500_000
# Conversations looked at for each shard when choosing where shards begin.
SAMPLED = 20
# Ids that are passed on together for a skeleton node.
CHUNK_IDS = 10_000

# Bytes that stand for a turn in a path.
_TURN = 16
_NODES = (
    "conv_id long, depth long, parent_conv_id long, parent long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, node long, first_end long, ends string"
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = hashlib.sha256().hexdigest()


class _Node:
    """A beginning of conversations, with what is known of its members so far."""

    __slots__ = ("children", "conv_id", "convs", "depth", "ends", "leaves", "length", "parent", "saved", "skeleton")

    def __init__(self, parent: _Node | None, length: int, skeleton: int | None):
        self.parent, self.length, self.skeleton = parent, length, skeleton
        self.depth = parent.depth + 1 if parent else 0
        self.conv_id = self.ends = None
        self.convs = self.children = self.leaves = self.saved = 0

    def add(self, conv_id: int, convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.convs += convs


class Skeleton:
    """The tree of the paths at which shards begin; node 0 is the root."""

    def __init__(self, paths: list[bytes]):
        self.numbers: dict[tuple[int, bytes], int] = {}
        self.parents: list[int | None] = [None]
        for path in paths:
            node = 0
            for begin in range(0, len(path), _TURN):
                node = self._child(node, path[begin : begin + _TURN])

    def _child(self, node: int, turn: bytes) -> int:
        if (node, turn) not in self.numbers:
            self.numbers[node, turn] = len(self.parents)
            self.parents.append(node)
        return self.numbers[node, turn]


def paths_of(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (16 bytes for each turn) and ``lengths`` of the turns' texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("length"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.length").alias("lengths"))


def _shard(begins: list[tuple[bytes, int]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist(), strict=True)
            shards = pa.array([bisect_right(begins, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shards], ["conv_id", "path", "lengths", "shard"])

    return scan


def _shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from the start."""
    most = min(len(one), len(other)) // _TURN
    if one[: most * _TURN] == other[: most * _TURN]:
        return most
    return next(k for k in range(most) if one[k * _TURN : (k + 1) * _TURN] != other[k * _TURN : (k + 1) * _TURN])


class _Shard:
    """Builds nodes from sorted conversations; ``rows`` takes the finished ones."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.rows = skeleton, []
        self.path, self.stack, self.held = b"", [_Node(None, 0, 0)], []

    def add(self, conv_id: int, path: bytes, lengths: list[int]) -> None:
        shared = _shared_turns(self.path, path)
        while len(self.stack) > shared + 1:
            self.finish()
        for depth in range(shared, len(lengths)):
            parent, number = self.stack[-1], None
            if parent.skeleton is not None:
                number = self.skeleton.numbers.get((parent.skeleton, path[depth * _TURN : (depth + 1) * _TURN]))
            self.stack.append(_Node(parent, lengths[depth], number))
        self.path, node = path, self.stack[-1]
        node.add(conv_id, 1)
        if node.skeleton is not None:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) == CHUNK_IDS:
                self.pass_ends(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def pass_ends(self, node: _Node) -> None:
        if node.ends:
            self.rows.append((*[None] * 9, node.skeleton, node.ends[0], ",".join(map(str, node.ends))))
        node.ends = None

    def finish(self) -> None:
        """Take the last node from the stack, with all its members in this shard seen."""
        node = self.stack.pop()
        parent = node.parent
        if parent and node.convs:
            parent.add(node.conv_id, node.convs)
        if node.skeleton is not None:
            self.pass_ends(node)
            if node.convs:
                sums = node.convs, node.children, node.leaves, node.saved
                self.rows.append((node.conv_id, node.length, None, None, *sums, None, node.skeleton, None, None))
            return
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.length
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
        self.held.append(node)
        if parent.skeleton is not None:  # all below it are finished, so their parents are known
            for own in self.held:
                ends = own.ends.hexdigest() if own.ends else _NO_ENDS
                above = (None, parent.skeleton) if own is node else (own.parent.conv_id, None)
                self.rows.append((own.conv_id, own.depth, *above, own.convs, own.children, own.leaves, own.saved, ends, None, None, None))
            self.held = []


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    arrays = [pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _shard_nodes(skeleton: Skeleton):
    """Conversations sorted by path and id to finished nodes, and to parts of skeleton nodes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(skeleton)
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                shard.add(*row)
                if len(shard.rows) > 10_000:
                    yield _batch(shard.rows, _NODES)
                    shard.rows = []
        while shard.stack:
            shard.finish()
        yield _batch(shard.rows, _NODES)

    return scan


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ids) sorted by node and first id to a hash for each node."""
    last, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if node == last:
                digest.update(b"," + ids.encode())
                continue
            if last is not None:
                done.append((last, digest.hexdigest()))
            last, digest = node, hashlib.sha256(ids.encode())
        yield _batch(done, "node long, ends_sha256 string")
    if last is not None:
        yield _batch([(last, digest.hexdigest())], "node long, ends_sha256 string")


def _finished_skeleton(skeleton: Skeleton, parts: DataFrame, ends: DataFrame) -> list[tuple]:
    """Rows (node, then the result) of the skeleton, from the sums of its parts."""
    found = {row.node: row for row in parts.toLocalIterator()}
    hashes = {row.node: row.ends_sha256 for row in ends.toLocalIterator()}
    children, leaves, saved, depths = ([0] * len(skeleton.parents) for _ in range(4))
    for node, parent in enumerate(skeleton.parents):
        depths[node] = 0 if parent is None else depths[parent] + 1
    rows = []
    for node in reversed(range(len(skeleton.parents))):  # children have larger numbers than their parents
        if (own := found.get(node)) is None:
            continue
        children[node] += own.n_children
        leaves[node] = leaves[node] + own.n_leaves or 1
        saved[node] += own.saved_tokens + (own.n_convs - 1) * own.length
        parent = skeleton.parents[node]
        if parent is not None:
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        above = None if parent is None else found[parent].conv_id
        sums = own.n_convs, children[node], leaves[node], saved[node]
        rows.append((node, own.conv_id, depths[node], above, *sums, hashes.get(node, _NO_ENDS)))
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name in ``conv_id`` further ones, without turns.

    ``conv_id`` is the smallest of the conversations that begin so, ``n_convs``
    their number, ``depth`` the number of turns, and ``parent_conv_id`` the
    ``conv_id`` of the beginning one turn shorter. ``n_children`` beginnings are
    one turn longer, and ``n_leaves`` of those that continue this one (or itself)
    have none. ``saved_tokens`` is what storing texts once for all conversations
    that share them saves, in characters, from this one's last turn on.
    ``ends_sha256`` covers the ids, in order, of conversations that end here.

    Turns are in order of ``turn``, NULL first; those with equal numbers are in
    a fixed order that depends on their texts. NULL roles and texts are empty.
    Turns without ``conv_id`` and other columns are ignored; no conversations
    give no rows. A task holds the turns of one conversation, 50 bytes each.
    """
    spark = turns.sparkSession
    paths = materialize(paths_of(turns, conversations), "paths")
    count, size = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("lengths")), F.lit(0))).first()
    shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD_TURNS))
    sampled = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(max(1, count // (SAMPLED * shards)))) == 0)
    sampled = sorted((bytes(row.path), row.conv_id) for row in sampled.select("path", "conv_id").toLocalIterator())
    begins = sorted({sampled[k * len(sampled) // shards] for k in range(1, shards)}) if sampled else []
    skeleton = Skeleton([path for path, _ in begins])

    dealt = paths.mapInArrow(_shard(begins), "conv_id long, path binary, lengths array<long>, shard int")
    ordered = dealt.repartitionById(shards, "shard").sortWithinPartitions("path", "conv_id").select("conv_id", "path", "lengths")
    nodes = materialize(ordered.mapInArrow(_shard_nodes(skeleton), _NODES), "nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.where("node IS NOT NULL AND ends IS NULL").groupBy("node")
    parts = parts.agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("length"), *sums)
    ends = nodes.where("ends IS NOT NULL").repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends")
    rows = _finished_skeleton(skeleton, parts, ends.mapInArrow(_joined_ends, "node long, ends_sha256 string"))
    schema = "parent long, " + ", ".join(f"{name} {'string' if name == 'ends_sha256' else 'long'}" for name in _RESULT)
    finished = spark.createDataFrame(rows, schema)
    above = finished.select("parent", F.col("conv_id").alias("above"))
    local = nodes.where("node IS NULL").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return local.select(_RESULT).unionByName(finished.select(_RESULT))
