"""Count how conversations share their first turns.

Conversations that begin with the same turns share a path of nodes from the
root; each node is the sequence of turns that leads to it.

1. Tasks read whole conversations in order and name every sequence of first
   turns by a digest. For each block of turns a minimal perfect hash gives the
   distinct digests slots from 0 without gaps, each checked against the digest
   stored in it, and counts are scattered into flat arrays by slot.
2. The counts of all blocks are added by digest. Every node now has an owner:
   the block that holds its smallest conversation, and so all nodes above it.
3. Each block adds up what lies below its nodes through an array of parent
   slots, deepest first, and the sums of all blocks are added by digest.

So a subtree that most conversations share is spread over all blocks. A very long
conversation is cut into several blocks, which pass on their sums in turn.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.shipping import ship_by_value
from ridewatch.llm.pieces import mix
from ridewatch.session import stored

BLOCK_TURNS = 100_000
ROOT, NOWHERE = bytes(16), b"\xff" * 16
NODES = ("task int, block int, digest binary, parent binary, depth long, words long, n long, n_ends long, conv_id long, "
         "is_end boolean")
SUMS = "digest binary, n_children long, n_leaves long, saved_tokens long"


class PerfectHash:
    """Slots from 0 to n - 1 for n distinct 128-bit keys, and a check of each key looked up."""

    def __init__(self, keys: np.ndarray):
        self.levels, left, first = [], keys, 0
        while len(left):
            at = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append((alone, first + np.cumsum(alone) - 1))
            first += int(alone.sum())
            left = left[~alone[at]]
        self.keys = np.empty_like(keys)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(mix(keys[:, 0] + salt) ^ keys[:, 1]) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            at = self._place(keys[left], level, len(alone))
            slots[left[alone[at]]] = rank[at[alone[at]]]
            left = left[~alone[at]]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that the table lacks."""
        slots = self._slots(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(axis=1), slots, -1) if len(self.keys) else slots


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _distinct(keys: np.ndarray) -> np.ndarray:
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    return keys[order[np.append(True, (np.diff(keys[order], axis=0) != 0).any(axis=1))]] if len(keys) else keys


def _binary(keys: np.ndarray) -> pa.Array:
    data, ends = np.ascontiguousarray(keys), np.arange(0, 16 * len(keys) + 1, 16, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _count_block(task: int, block: int, steps: list[tuple], ends: list[tuple]):
    """Nodes of one block. steps: digest, parent, depth, words and conversation of each turn; ends: digest and conversation."""
    keys = _keys([s[0] for s in steps])
    table = PerfectHash(_distinct(keys))
    n, slot = len(table.keys), table.find(keys)
    parents, last = _keys([s[1] for s in steps]), table.find(_keys([e[0] for e in ends]))
    depth, words, conv = (np.array([s[i] for s in steps], np.int64) for i in (2, 3, 4))
    parent, level, size = np.empty_like(table.keys), np.empty(n, np.int64), np.empty(n, np.int64)
    parent[slot], level[slot], size[slot] = parents, depth, words
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, conv)
    own = np.array([e[1] for e in ends], np.int64)
    columns = [pa.array(np.full(n, task, np.int32)), pa.array(np.full(n, block, np.int32)), _binary(table.keys), _binary(parent),
               pa.array(level), pa.array(size), pa.array(np.bincount(slot, minlength=n)),
               pa.array(np.bincount(last, minlength=n)), pa.array(smallest), pa.array(np.zeros(n, bool))]
    names = [x.split()[0] for x in NODES.split(", ")]
    yield pa.RecordBatch.from_arrays(columns, names)
    if len(ends):
        none = {"digest": pa.array([e[0] for e in ends]), "conv_id": pa.array(own), "is_end": pa.array(np.ones(len(own), bool))}
        yield pa.RecordBatch.from_arrays([none.get(c, pa.nulls(len(own), x.type)) for c, x in zip(names, columns)], names)


def _read(batches):
    """Whole conversations, one after the other, to the nodes of blocks of turns."""
    from pyspark import TaskContext
    task, block, steps, ends = TaskContext.get().partitionId(), 0, [], []
    conv = digest = depth = None
    for batch in batches:
        for one, begins, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "begins", "role", "text"))):
            if one != conv:
                if conv is not None:
                    ends.append((digest, conv))
                if len(steps) >= BLOCK_TURNS:
                    yield from _count_block(task, block, steps, ends)
                    block, steps, ends = block + 1, [], []
                conv, digest, depth = one, ROOT, 0
                steps.append((ROOT, NOWHERE, 0, 0, conv))
            if begins:
                continue
            if len(steps) >= 2 * BLOCK_TURNS:  # in the middle of a long conversation
                yield from _count_block(task, block, steps, ends)
                block, steps, ends = block + 1, [], []
            role, text = role.encode(), text.encode()
            before, depth = digest, depth + 1
            digest = hashlib.blake2b(b"%b%d:%b%b" % (before, len(role), role, text), digest_size=16).digest()
            steps.append((digest, before, depth, len(text.split()), conv))
    if conv is not None:
        ends.append((digest, conv))
        yield from _count_block(task, block, steps, ends)


def _sum_block(rows: pa.Table, carried: dict[bytes, np.ndarray]) -> pa.RecordBatch:
    """Add up what one block owns below each of its nodes.

    ``carried`` holds the children, leaves and tokens that the block after this one has below nodes of this one.
    """
    here, owned = rows.filter(rows["parent"].is_valid()), rows.filter(rows["parent"].is_null())
    keys, parents, depth = _keys(here["digest"].to_pylist()), _keys(here["parent"].to_pylist()), here["depth"].to_numpy()
    table = PerfectHash(keys)
    slot, up = table.find(keys), table.find(parents)
    above = np.empty(len(keys), np.int64)
    above[slot] = up
    at = table.find(_keys(owned["digest"].to_pylist()))
    own = np.zeros(len(keys), np.int64)
    own[at] = 1
    children, below = np.zeros(len(keys), np.int64), np.zeros((len(keys), 2), np.int64)
    np.add.at(children, above[at][above[at] >= 0], 1)
    below[at] = np.stack([owned["n"].to_numpy(), owned["words"].to_numpy()], axis=1)
    for digest, more in carried.items():
        node = table.find(_keys([digest]))
        children[node] += more[0]
        below[node] += more[1:]
    carried.clear()
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inside = up[level] >= 0
        np.add.at(below, up[level][inside], below[slot[level][inside]])
        for i in level[~inside & (depth[level] > 0)]:
            first = parents[i].tobytes()
            carried[first] = carried.get(first, 0) + np.append(own[slot[i]], below[slot[i]])
    return pa.RecordBatch.from_arrays([_binary(table.keys), pa.array(children), *(pa.array(below[:, i].copy()) for i in (0, 1))],
                                      [x.split()[0] for x in SUMS.split(", ")])


def _accumulate(batches):
    """Blocks of each task, the last first."""
    held, name, carried = [], None, {}
    for batch in batches:
        task, block = batch.column("task").to_numpy(), batch.column("block").to_numpy()
        cuts = np.flatnonzero(np.diff(task) | np.diff(block)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a == b:
                continue
            if held and name != (task[a], block[a]):
                yield _sum_block(pa.Table.from_batches(held), carried)
                held = []
            held.append(batch.slice(a, b - a))
            name = task[a], block[a]
    if held:
        yield _sum_block(pa.Table.from_batches(held), carried)


def _digest_ends(batches):
    """Digest of the sorted conversations that end at each node, however many they are."""
    node = found = None
    for batch in batches:
        out = []
        for one, conv in zip(batch.column("digest").to_pylist(), batch.column("conv_id").to_pylist()):
            if one != node:
                if node is not None:
                    out.append((node, found.hexdigest()))
                node, found = one, hashlib.sha256(b"%d" % conv)
            else:
                found.update(b",%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.string())],
                                         ["digest", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_pydict({"digest": [node], "ends_sha256": [found.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, each a distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; turns without a number come
    first, equal numbers go by role and text, and a null role or text is empty.
    ``conversations`` may name more conv_ids, which have no turns. Rows without
    a conv_id are left out; without any conversation there are no nodes.

    Returns for each node: conv_id, its smallest conversation; depth;
    parent_conv_id; n_convs that begin with it; n_children; n_leaves, the
    childless nodes in its subtree; saved_tokens, the words of the subtree's
    turns that are repeats; ends_sha256 of the conversations that end there, sorted
    and comma-joined. Subtrees include their top; the root has no turns.
    """
    def empty(column: str):
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(False).alias("begins"), "turn",
                        empty("role").alias("role"), empty("text").alias("text"))
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        nothing = F.lit("")
        rows = rows.unionByName(more.select("conv_id", F.lit(True).alias("begins"), F.lit(None).cast(turns.schema["turn"].dataType)
                                            .alias("turn"), nothing.alias("role"), nothing.alias("text")))
    # By a hash of the key: a shuffle by the key itself is left out if both inputs had one, and their tasks stay apart.
    rows = rows.where(F.col("conv_id").isNotNull()).repartition(F.xxhash64("conv_id"))
    rows = rows.sortWithinPartitions("conv_id", F.desc("begins"), F.asc_nulls_first("turn"), "role", "text")
    local = stored(rows.mapInArrow(_read, NODES), "conversations")
    ends, local = local.where("is_end"), local.where("not is_end")

    owner = F.min(F.struct("conv_id", "task", "block")).alias("owner")
    nodes = local.groupBy("digest").agg(owner, F.max("parent").alias("parent"), F.max("depth").alias("depth"),
                                        F.max("words").alias("words"), F.sum("n").alias("n_convs"), F.sum("n_ends").alias("n_ends"))
    nodes = stored(nodes, "conversations")
    owned = nodes.select("owner.task", "owner.block", "digest", F.lit(None).cast("binary").alias("parent"), "depth",
                         ((F.col("n_convs") - 1) * F.col("words")).alias("words"),
                         (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("n"))
    both = local.select(owned.columns).unionByName(owned).repartition("task").sortWithinPartitions("task", F.desc("block"))
    sums = both.mapInArrow(_accumulate, SUMS)
    last = ends.select("digest", "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
    last = last.mapInArrow(_digest_ends, "digest binary, ends_sha256 string")

    parts = nodes.select("digest", "owner.conv_id", "parent", "depth", "n_convs")
    parts = parts.unionByName(sums, allowMissingColumns=True).unionByName(last, allowMissingColumns=True)
    added = [F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    whole = stored(parts.groupBy("digest").agg(*[F.max(c).alias(c) for c in ("conv_id", "parent", "depth", "n_convs")], *added,
                                               F.max("ends_sha256").alias("ends_sha256")), "conversations")
    above = whole.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


ship_by_value(__name__)
