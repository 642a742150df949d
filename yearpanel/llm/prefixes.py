"""The trie of conversations that begin alike.

Conversations are sorted by the hashes of their turns, so that those with a
common beginning lie side by side. Two neighbours are linked at the depth up to
which they agree. Within a block of the sorted rows, union-find takes these
links from the deepest to the shallowest: each time two components meet, they do
so in a node where the trie branches.

Only beginnings of a block's first and last conversation can go on in the blocks
around it. Those few nodes are summed up over all blocks; what two neighbouring
blocks both counted is taken off again. All other nodes are complete at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearpanel.llm.storage import saved, shared_folder

_TURN = 16  # bytes a turn: 12 of its hash and 4 for its number of characters
_DIGEST = hashlib.sha256(b"").hexdigest()

NODES = {
    "key": pa.binary(),  # of nodes that other blocks may share
    "parent_key": pa.binary(),  # of parents that other blocks may share
    "conv_id": pa.int64(),
    "depth": pa.int32(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends": pa.string(),  # ids of the conversations that end here, or their digest in complete nodes
    "block": pa.int64(),
    "head": pa.binary(),  # first and last conversation of a task
    "tail": pa.binary(),
}
_SCHEMA = pa.schema(list(NODES.items()))
_DDL = ", ".join(f"{n} {({pa.binary(): 'binary', pa.int64(): 'long', pa.int32(): 'int', pa.string(): 'string'})[t]}" for n, t in NODES.items())


def _agree(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * _TURN] == b[: middle * _TURN] else (low, middle - 1)
    return low


def _lengths(path: bytes) -> list[int]:
    """Characters in the first 0, 1, 2 and so on turns."""
    return [0, *np.frombuffer(path, ">u4")[_TURN // 4 - 1 :: _TURN // 4].cumsum(dtype=np.int64).tolist()]


def _keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a conversation, from the empty one on."""
    state = hashlib.blake2b(digest_size=16)
    out = [state.digest()]
    for at in range(0, len(path), _TURN):
        state.update(path[at : at + _TURN])
        out.append(state.digest())
    return out


@dataclass
class _Node:
    """A node where the trie branches or a conversation ends, with what lies below it."""

    depth: int
    item: int  # a distinct conversation below it
    n: int = 0
    least: int = 2**63
    ends: str = ""
    children: int = 0
    leaves: int = 0
    below: int = 0  # saved characters of all nodes below
    first: bool = False  # whether it is a beginning of the block's first or last conversation
    last: bool = False
    parent: _Node | None = None


def _forest(ids: list[int], paths: list[bytes]) -> tuple[list[_Node], list[list[int]]]:
    """Nodes of a block of sorted conversations where the trie branches or ends, and the lengths of distinct ones."""
    heads = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
    distinct = [paths[i] for i in heads]
    lengths = [_lengths(p) for p in distinct]
    nodes = []
    for item, (lo, hi) in enumerate(zip(heads, [*heads[1:], len(paths)], strict=True)):
        nodes.append(_Node(len(distinct[item]) // _TURN, item, hi - lo, min(ids[lo:hi]), ",".join(map(str, sorted(ids[lo:hi])))))
    nodes[0].first = nodes[-1].last = True
    top, group = list(nodes), list(range(len(nodes)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    def hang(node: _Node, under: _Node) -> None:
        node.parent = under
        under.n += node.n
        under.least = min(under.least, node.least)
        under.children += 1
        under.leaves += node.leaves or 1
        under.below += node.below + (node.n - 1) * (lengths[node.item][node.depth] - lengths[node.item][under.depth])
        under.first |= node.first
        under.last |= node.last

    links = sorted((-_agree(distinct[i - 1], distinct[i]), i) for i in range(1, len(distinct)))
    for depth, i in links:  # among equal depths from left to right, so that only the left side can have a node there
        left, right = find(i - 1), find(i)
        meet = top[left]
        if meet.depth > -depth:
            meet = _Node(-depth, i)
            nodes.append(meet)
            hang(top[left], meet)
        hang(top[right], meet)
        group[right], top[left] = left, meet
    if top[find(0)].depth:
        root = _Node(0, 0)
        nodes.append(root)
        hang(top[find(0)], root)
    return nodes, lengths


def _block(ids: list[int], paths: list[bytes], block: int) -> pa.RecordBatch:
    """Every node of a block's trie, also those between two branches."""
    nodes, lengths = _forest(ids, paths)
    first, last = _keys(paths[0]), _keys(paths[-1])
    key_at = lambda node, depth: first[depth] if node.first else last[depth] if node.last else None
    rows = []
    for node in nodes:
        above, up = node.parent.depth if node.parent else -1, lengths[node.item]
        for depth in range(node.depth, above, -1):
            own = depth == node.depth
            parent = node if depth - 1 > above else node.parent
            key = key_at(node, depth)
            parent_key = key_at(parent, depth - 1) if parent else None
            parent_id = parent.least if parent and parent_key is None else None
            ends = node.ends if own else ""
            ends = ends if key else hashlib.sha256(ends.encode()).hexdigest()
            saves = node.below + (node.n - 1) * (up[node.depth] - up[max(depth - 1, 0)])
            counts = node.n, node.children if own else 1, node.leaves or 1, saves
            rows.append((key, parent_key, node.least, depth, parent_id, *counts, ends, block, None, None))
    return _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SCHEMA.types, strict=True)], schema=_SCHEMA)


def _seam(before: bytes, after: bytes) -> list[tuple]:
    """What two neighbouring blocks count twice, as rows to add to the nodes that they share."""
    depth = _agree(before, after)
    keys, up = _keys(before[: depth * _TURN]), _lengths(before[: depth * _TURN])
    went_on = -int(depth * _TURN == len(before))  # the last conversation looked like a leaf but was none, or was counted again
    return [(keys[d], None, None, d, None, 0, -int(d < depth), went_on, up[depth] - up[max(d - 1, 0)], "", None, None, None) for d in range(depth + 1)]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's ``id`` and ``path``: the hashes and lengths of its turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat_ws(":", F.char_length(role), role, text).cast("binary"))
    turn = F.concat(F.substring(content, 1, 2 * _TURN - 8), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    hashed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("id"), F.struct("turn", turn.alias("hex")).alias("turn"))
    if conversations is not None:
        hashed = hashed.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("id")), allowMissingColumns=True)
    path = F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["hex"]), "")
    return hashed.groupBy("id").agg(F.unhex(path).alias("path"))


def _digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each key's ``ends`` in the order of blocks, taken piece by piece, however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for next_key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if next_key == key:
                    state.update(b",")
                else:
                    done.append((key, state.hexdigest() if state else None))
                    key, state = next_key, hashlib.sha256()
                state.update(ends.encode())
            keys, found = zip(*done, strict=True) if done else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], names=["key", "digest"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "digest"])

    ordered = pieces.where("ends <> ''").select("key", "block", "ends").repartition("key").sortWithinPartitions("key", "block")
    return ordered.mapInArrow(run, "key binary, digest string").where("key is not null")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of ``depth`` d stands for the first d turns of all its ``n_convs``
    members, and bears the smallest of their ids as ``conv_id``; the two
    identify it. ``parent_conv_id`` is that of the node one turn shorter, null
    for the root. ``n_children`` counts the ways in which the node goes on, and
    ``n_leaves`` the nodes at or below it that do not. ``saved_tokens`` are the
    characters that storing each shared turn once saves at and below the node.
    ``ends_sha256`` is the digest of the ids, in order and separated by commas,
    of conversations that end here.

    Turns are ordered by number, nulls first, and equal numbers by content. Null
    roles and texts are empty ones. Rows without conv_id are left out; repeated
    rows are turns of their own. ``conversations`` may name ids (conv_id) that
    have no turns: they end at the root. Without any conversation there is no
    node. Other columns are ignored.

    A task holds one block of conversations, each turn as 16 bytes.
    """
    folder = shared_folder(turns.sparkSession)
    paths = saved(_paths(turns, conversations), folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        head = tail = None
        for n, batch in enumerate(b for b in batches if b.num_rows):
            ids, found = batch["id"].to_pylist(), batch["path"].to_pylist()
            yield _block(ids, found, task + n)
            if head is None:
                head = found[0]
            else:
                yield _batch(_seam(tail, found[0]))
            tail = found[-1]
        if head is not None:
            yield _batch([(*[None] * 10, task, head, tail)])

    # Sorting by id as well spreads even a third of all conversations over many tasks if they are the same.
    in_order = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    nodes = saved(in_order.mapInArrow(run, _DDL), folder)

    def seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, after in zip(batch["tail"].to_pylist(), batch["next"].to_pylist(), strict=True):
                yield _batch(_seam(before, after))

    tasks = nodes.where("head is not null").select("tail", F.expr("lead(head) over (order by block)").alias("next")).where("next is not null")
    shared = nodes.where("key is not null")
    added = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = shared.union(tasks.mapInArrow(seams, _DDL)).groupBy("key", "depth").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in added)
    )
    merged = saved(merged.join(_digests(shared), "key", "left").withColumn("ends", F.coalesce("digest", F.lit(_DIGEST))).drop("digest"), folder)
    complete = nodes.where("key is null and head is null")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return complete.unionByName(merged, allowMissingColumns=True).join(parents, "parent_key", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
        *added,
        F.col("ends").alias("ends_sha256"),
    )
