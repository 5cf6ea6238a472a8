"""The trie of all conversation beginnings, and what sharing them would save.

Each turn becomes an id of fixed width: a digest of its role and text, then its
number of words, most significant byte first. A conversation is the bytes of its
turns' ids in a row. Sorted, conversations with a common beginning lie together, so
that each task builds radix trees over consecutive blocks of them. Wherever a tree's
depth is a whole number of ids, its sums give one node of the trie.

A beginning that reaches over a block's border is counted in parts. All sums are
made so that the parts add up: a node or leaf counts only in one of the blocks that
share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import stored

DIGEST_BYTES, COUNT_BYTES = 16, 4
WIDTH = DIGEST_BYTES + COUNT_BYTES

# A block ends after so many conversations or so many bytes of turn ids.
BLOCK_ROWS, BLOCK_BYTES = 8192, 1 << 24

_PARTS = ("block long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, side int, parent_side int, prefix binary, ends string")


class Few:
    """Up to 16 branches: their bytes in a row, searched in turn."""

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.keys.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Few | Indexed:
        """Add or replace a branch; returns the layout that holds all branches now."""
        at = self.keys.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            wider = Indexed()
            for key, old in zip(self.keys, self.nodes):
                wider.put(key, old)
            return wider.put(byte, node)
        else:
            self.keys.append(byte)
            self.nodes.append(node)
        return self


class Indexed:
    """Up to 48 branches: a place for every byte says which branch it takes."""

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> Indexed | Full:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            wider = Full()
            for key, place in enumerate(self.places):
                if place:
                    wider.put(key, self.nodes[place - 1])
            return wider.put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self


class Full:
    """One branch for every byte."""

    def __init__(self):
        self.slots: list[Node | None] = [None] * 256

    @property
    def nodes(self) -> list[Node]:
        return [n for n in self.slots if n is not None]

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.slots[byte] = node
        return self


class Node:
    """A run of bytes without a branch, the rows that end behind it, and the branches there."""

    __slots__ = ("path", "rows", "branches")

    def __init__(self, path: bytes):
        self.path, self.rows, self.branches = path, [], Few()


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


class RadixTree:
    """An adaptive radix tree: paths without branches are one node, and layouts grow with their branches."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, row: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            below = node.branches.get(key[at])
            if below is None:
                below = Node(key[at:])
                node.branches = node.branches.put(key[at], below)
            elif not key.startswith(below.path, at):
                shared = common_bytes(below.path, key[at:at + len(below.path)])
                upper = Node(below.path[:shared])
                below.path = below.path[shared:]
                upper.branches = upper.branches.put(below.path[0], below)
                node.branches = node.branches.put(key[at], upper)
                below = upper
            node = below
            at += len(node.path)
        node.rows.append(row)


def block_nodes(keys: list[bytes], ids: list[int], before: int, after: int, block: int = 0) -> list[list]:
    """Trie nodes of sorted conversations, or their parts, as rows of ``_PARTS``.

    ``before`` and ``after`` are the numbers of turns that the first and last
    conversation share with the one before and behind the block, -1 if there is none.
    """
    tree = RadixTree()
    for row, key in enumerate(keys):
        tree.insert(key, row)
    order = [(tree.root, -1, 0, 0)]  # node, place of the node above, first and last byte
    for place, (node, _, _, end) in enumerate(order):
        order += [(below, place, end, end + len(below.path)) for below in node.branches.nodes]
    # Sums below each node: conversations, first and last row, smallest id, leaves, savings, new nodes next below, their rows
    sums: list[list] = [[0, len(keys), -1, None, 0, 0, 0, []] for _ in order]
    digests = _prefix_digests(keys[0], before), _prefix_digests(keys[-1], after)
    out = []
    for place in range(len(order) - 1, -1, -1):
        node, above, start, end = order[place]
        n, first, last, smallest, leaves, saved, tops, below = sums[place]
        sums[place] = []
        if node.rows:
            n, first, last = n + len(node.rows), min(first, node.rows[0]), max(last, node.rows[-1])
            smallest = min([ids[r] for r in node.rows] + ([] if smallest is None else [smallest]))
        for depth in range(end // WIDTH, (start // WIDTH) if above >= 0 else -1, -1):
            from_before = first == 0 and depth <= before
            goes_on = last == len(keys) - 1 and depth <= after
            shared = from_before or goes_on
            side = (0 if from_before else 1) if shared else None
            words = int.from_bytes(keys[first][depth * WIDTH - COUNT_BYTES:depth * WIDTH]) if depth else 0
            saved += (n - (not from_before)) * words
            leaves += not below and not goes_on
            ending = ",".join([str(ids[r]) for r in node.rows]) if depth * WIDTH == end else ""
            for row in below:
                row[3], row[10] = None if shared else smallest, side
            below = [[block, depth, smallest, None, n, tops, leaves, saved,
                      None if shared else hashlib.sha256(ending.encode()).hexdigest(), side, None,
                      digests[side][depth] if shared else None, ending if shared else None]]
            out += below
            tops = int(not from_before)
        if above >= 0:
            up = sums[above]
            sums[above] = [up[0] + n, min(up[1], first), max(up[2], last), smallest if up[3] is None else min(up[3], smallest),
                           up[4] + leaves, up[5] + saved, up[6] + tops, up[7] + below]
    return out


def _prefix_digests(key: bytes, turns: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``turns`` ids of ``key``."""
    digest = hashlib.sha256()
    found = [digest.digest()]
    for at in range(0, turns * WIDTH, WIDTH):
        digest.update(key[at:at + WIDTH])
        found.append(digest.digest())
    return found


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and the ids of all its turns in a row as ``key``.

    ``conversations`` may name further ``conv_id`` values that have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn_id = F.concat(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary")),
                       F.lpad(F.hex(words.cast("long")), 2 * COUNT_BYTES, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn"), turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"])
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("key"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``. Turns
    are ordered by ``turn``, null first; those with equal numbers by a digest of role
    and text, so that reruns agree. Null roles and texts count as empty, repeated rows
    as repeated turns, rows without ``conv_id`` as none; other columns play no part.
    ``conversations`` may name further ids, of conversations without turns. No
    conversations at all give no rows. One conversation's turn ids (20 bytes each) must
    fit in a task.

    Columns: ``conv_id``, the smallest id of the conversations that begin so;
    ``depth`` in turns (0: the root); ``parent_conv_id``, the ``conv_id`` of the node
    above; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children in the
    subtree; ``saved_tokens``, the words that needn't be computed again if the subtree's
    turns are computed once; ``ends_sha256``, a digest of the ids, ascending, of the
    conversations that end here.
    """
    keys = conversation_keys(turns, conversations)
    ordered = cut_lineage(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))
    borders = _borders(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, after_all = borders.get(part, (-1, -1))
        block, held, ids, size = part << 32, [], [], 0
        for batch in batches:
            for conv_id, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if len(held) >= BLOCK_ROWS or size >= BLOCK_BYTES:
                    after = common_bytes(held[-1], key) // WIDTH
                    yield _batch(block_nodes(held, ids, before, after, block), schema)
                    block, held, ids, size, before = block + 1, [], [], 0, after
                held.append(key)
                ids.append(conv_id)
                size += len(key)
        if held:
            yield _batch(block_nodes(held, ids, before, after_all, block), schema)

    schema = _arrow_schema(ordered, _PARTS)
    return _joined(stored(ordered.mapInArrow(run, _PARTS), "trie-parts"))


def _arrow_schema(df: DataFrame, columns: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(columns))


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, the turns that its first and last key share with their neighbours outside.

    This takes two keys of each partition to the driver.
    """
    ends = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    found: dict[int, tuple[int, int]] = {}
    part = last = None
    for row in ends.orderBy("part").toLocalIterator():
        shared = -1 if part is None else common_bytes(last, bytes(row["first"])) // WIDTH
        if part is not None:
            found[part] = found[part][0], shared
        part, last = row["part"], bytes(row["last"])
        found[part] = shared, -1
    return found


def _ends_digests(parts: DataFrame) -> DataFrame:
    """``prefix`` and the digest of its ending ids, fed in order from all blocks that hold some."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = digest = None
        for batch in batches:
            done = []
            for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != prefix:
                    if prefix is not None:
                        done.append((prefix, digest.hexdigest()))
                    prefix, digest = key, hashlib.sha256(ends.encode())
                else:
                    digest.update(b"," + ends.encode())
            if done:
                yield _batch(done, schema)
        if prefix is not None:
            yield _batch([(prefix, digest.hexdigest())], schema)

    columns = "prefix binary, ends_sha256 string"
    schema = _arrow_schema(parts, columns)
    rows = parts.filter("ends <> ''").select("prefix", "ends", "block").repartition("prefix").sortWithinPartitions("prefix", "block")
    return rows.mapInArrow(run, columns)


def _joined(nodes: DataFrame) -> DataFrame:
    """Whole nodes from the parts of those that several blocks share.

    A node finds its parent by a block that has both, so that no key gathers more
    rows than a block.
    """
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.filter("side is not null")
    merged = parts.groupBy("prefix").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counts],
        F.min(F.struct("block", "parent_side")).alias("at")).join(_ends_digests(parts), "prefix", "left")
    whole = nodes.filter("side is null").select("block", "parent_side", "depth", "conv_id", "parent_conv_id", *counts, "ends_sha256").unionByName(
        merged.select("at.block", "at.parent_side", "depth", "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), *counts,
                      F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
    parents = parts.join(merged.select("prefix", F.col("conv_id").alias("above")), "prefix").select(
        "block", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), "above")
    return whole.join(parents, ["block", "parent_side", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *counts, "ends_sha256")
