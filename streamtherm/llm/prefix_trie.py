"""A trie of conversations: what they have in common from their first turn on.

A conversation's path is the row of its turns' keys.  Sorted by path, conversations are dealt into shards, each
a run of neighbours in the trie, so a first turn that very many share is spread over several.  A shard is
packed into a double array: a node's child under turn ``t`` is at ``base[node] + t``, and ``check`` there names
the node.  Going down these arrays finds the node where a conversation ends, and going up along ``check``
sums the nodes up.

Only nodes on a shard's first or last path can reach into other shards.  Their sums are merged over all shards
afterwards.  There are few of them: two paths a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtherm.llm.stored import stored

KEY = np.dtype([("a", ">u8"), ("b", ">u8"), ("size", ">u4")])  # of a turn: half a SHA-256 digest, length of its text
SHARD_BYTES = 8 << 20  # of paths
ID_BLOCK = 100_000  # ids of equal conversations are joined in blocks of this range
FITS_TRIED = 64

NODES = ("shard long, chain int, depth long, node binary, parent binary, conv_id long, parent_conv_id long, n_convs long,"
         " n_children long, n_leaves long, saved_tokens long, size long, has_child boolean, ends_sha256 string")


class Path(NamedTuple):
    """A distinct conversation: its path, how many there are, their smallest id and the hash of all their ids."""

    keys: bytes
    count: int
    low_id: int
    ends: str


class Edges(NamedTuple):
    """Nodes 1, 2, ... of a trie (0 is the root): each one's parent, last turn and depth."""

    parent: np.ndarray
    turn: np.ndarray
    depth: np.ndarray


def edges_of(turn: np.ndarray, start: np.ndarray, size: np.ndarray) -> Edges:
    """The nodes of sorted distinct paths, which are ``turn[start: start + size]``."""
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(turn))
    depth = place - start[row]
    before = np.maximum(row - 1, 0)
    same = (row > 0) & (depth < size[before])
    same[same] = turn[(start[before] + depth)[same]] == turn[same]
    new = np.maximum.accumulate(np.where(same, -1, place)) >= start[row] if len(turn) else same
    place, depth = place[new], depth[new]
    order = np.lexsort((place, depth))
    total = len(turn) + 1
    # the parent is the last new node before it that is one turn shorter
    above = np.searchsorted((depth * total + place)[order], (depth - 1) * total + place) - 1
    parent = np.where(depth > 0, order[above] + 1, 0) if len(order) else depth
    return Edges(parent, turn[new], depth + 1)


class DoubleArray:
    """A trie whose ``base`` and ``check`` have a place for each node; the root is at 0."""

    def __init__(self, edges: Edges):
        order = np.lexsort((edges.turn, edges.parent))
        parent, turn = edges.parent[order], edges.turn[order]
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])) if len(order) else order
        count = np.diff(np.append(first, len(order)))
        base = np.zeros(len(first), np.int64)
        used = np.zeros(len(order) + int(turn.max(initial=0)) + 2, bool)
        used[0], end, low = True, 1, 1
        for k in np.argsort(-count, kind="stable"):
            if count[k] == 1:
                break
            turns = turn[first[k]: first[k] + count[k]]
            free = low + np.flatnonzero(~used[low: end])[:FITS_TRIED] - turns[0]
            fits = free[~used[free[:, None] + turns].any(axis=1)] if len(free) and free.max() + turns[-1] < len(used) else free[:0]
            base[k] = fits[0] if len(fits) else end - turns[0]
            if len(fits) == 0 and len(free) == FITS_TRIED:
                low = free[-1] + turns[0]  # these places are left to nodes with one child
            last = base[k] + turns[-1]
            if last >= len(used):
                used = np.append(used, np.zeros(len(used) + last, bool))
            used[base[k] + turns] = True
            end = max(end, last + 1)
        single = count == 1
        used = np.append(used, np.zeros(single.sum(), bool))
        base[single] = np.flatnonzero(~used)[: single.sum()] - turn[first[single]]
        self.at = np.zeros(len(order) + 1, np.int64)  # each node's place
        self.at[order + 1] = np.repeat(base, count) + turn
        self.base = np.zeros(self.at.max() + 1, np.int64)
        self.check = np.full(len(self.base), -1)
        self.base[self.at[parent[first]]] = base
        self.check[self.at[order + 1]] = self.at[parent]

    def child(self, place: np.ndarray, turn: np.ndarray) -> np.ndarray:
        found = self.base[place] + turn
        if not np.array_equal(self.check[found], place):
            raise KeyError("no such child")
        return found


def shard_nodes(paths: list[Path], shard: int) -> pa.RecordBatch:
    """All nodes of the sorted paths: finished ones, and those that other shards may hold too.

    Unfinished nodes have a ``chain``, 0 for the first path and 1 for the last, and sums that leave out
    themselves and the unfinished nodes below them.
    """
    keys = np.frombuffer(b"".join(p.keys for p in paths), KEY)
    a, b = keys["a"].astype(np.uint64), keys["b"].astype(np.uint64)
    order = np.lexsort((b, a))
    turn = np.zeros(len(keys), np.int64)
    turn[order[1:]] = np.cumsum((a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))
    size = np.array([len(p.keys) // KEY.itemsize for p in paths])
    start = np.cumsum(size) - size
    edges = edges_of(turn, start, size)
    trie = DoubleArray(edges)

    end = np.zeros(len(paths), np.int64)
    chains = [[0], [0]]
    for depth in range(size.max()):
        going = np.flatnonzero(size > depth)
        end[going] = trie.child(end[going], turn[start[going] + depth])
        for chain, row in zip(chains, (0, -1)):
            if size[row] > depth:
                chain.append(int(end[row]))

    places = len(trie.base)
    depth, text = np.zeros(places, np.int64), np.zeros(places, np.int64)
    depth[trie.at[1:]] = edges.depth
    length = np.zeros(len(turn), np.int64)
    length[turn] = keys["size"]
    text[trie.at[1:]] = length[edges.turn]
    shared = np.zeros(places, bool)
    shared[chains[0] + chains[1]] = True
    convs, children, leaves, saved = (np.zeros(places, np.int64) for _ in range(4))
    low, has_child = np.full(places, np.iinfo(np.int64).max), np.zeros(places, bool)
    convs[end], low[end] = [p.count for p in paths], [p.low_id for p in paths]
    nodes = trie.at[1:][np.argsort(-edges.depth, kind="stable")]
    for level in np.split(nodes, np.flatnonzero(np.diff(depth[nodes])) + 1):
        up = trie.check[level]
        np.add.at(convs, up, convs[level])
        np.minimum.at(low, up, low[level])
        has_child[up] = True
        level = level[~shared[level]]
        up = trie.check[level]
        leaves[level] += ~has_child[level]
        saved[level] += (convs[level] - 1) * text[level]
        for total, part in ((children, 1), (leaves, leaves[level]), (saved, saved[level])):
            np.add.at(total, up, part)

    names: dict[int, bytes] = {}
    for chain, row in zip(chains, (0, -1)):
        digest, path = hashlib.sha256(), paths[row].keys
        for k, place in enumerate(chain):
            if k:
                digest.update(path[(k - 1) * KEY.itemsize: k * KEY.itemsize])
            names[place] = digest.digest()[:16]
    ends = dict(zip(end.tolist(), (p.ends for p in paths)))
    done = nodes[~shared[nodes]]
    above = trie.check[done]
    again = np.isin(chains[1], chains[0])
    place = np.concatenate([done, chains[0], chains[1]]).astype(np.int64)
    once = np.append(np.ones(len(done) + len(chains[0]), bool), ~again)
    chain = np.repeat([-1, 0, 1], [len(done), *map(len, chains)])
    open_ = chain >= 0
    parents = [names.get(p) for p in above.tolist()]
    for path in chains:
        parents += [None, *(names[p] for p in path[:-1])]
    sums = [pa.array(np.where(once, x[place], 0)) for x in (convs, children, leaves, saved)]
    return pa.record_batch([
        pa.array(np.full(len(place), shard)), pa.array(chain.astype(np.int32), mask=~open_), pa.array(depth[place]),
        pa.array([names.get(p) for p in place.tolist()], pa.binary()), pa.array(parents, pa.binary()), pa.array(low[place]),
        pa.array(low[np.maximum(trie.check[place], 0)], mask=open_), *sums, pa.array(text[place]), pa.array(has_child[place]),
        pa.array([ends.get(p) for p in place.tolist()], pa.string())], [part.split()[0] for part in NODES.split(", ")])


def distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """One path for each run of rows with the same one, whose blocks of ids ascend."""
    path = count = low = digest = None
    for batch in batches:
        for keys, _, n, first, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if keys != path:
                if path is not None:
                    yield Path(path, count, low, digest.hexdigest())
                path, count, low, digest = keys, 0, first, hashlib.sha256()
            digest.update((b"," if count else b"") + ids.encode())
            count += n
    if path is not None:
        yield Path(path, count, low, digest.hexdigest())


def trie_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths, size, shard = [], 0, TaskContext.get().partitionId() << 32
    for path in distinct_paths(batches):
        paths.append(path)
        size += len(path.keys) + KEY.itemsize
        if size > SHARD_BYTES:
            yield shard_nodes(paths, shard)
            paths, size, shard = [], 0, shard + 1
    if paths:
        yield shard_nodes(paths, shard)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path) of every conversation."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    key = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", key.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("turn")).getField("key"), "")).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, a node each, from the empty one (depth 0) on.

    ``turns`` needs ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may list further values of ``conv_id``, for those without turns.  Turns are taken in order, null
    first, and ones of equal number in an order that follows from their content; repeated rows are repeated
    turns.  Null roles and texts count as empty, and rows without a conv_id take no part.  No conversations
    give no nodes.  A conversation's path is held as a whole, at 20 bytes a turn.

    Columns: conv_id (the smallest of the conversations that begin like this), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes below without children, or 1), saved_tokens (code points that needn't be stored
    or computed again, summed over the node and all below: those of its last text for all
    conversations but one) and ends_sha256 (of the joined ids of the conversations that end here).
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    paths = stored(conversation_paths(turns, conversations).groupBy("path", block.alias("block")).agg(
        F.count("*").alias("count"), F.min("conv_id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")), "paths")
    size = paths.agg(F.sum(F.length("path") + KEY.itemsize)).first()[0] or 0
    nodes = stored(paths.repartitionByRange(1 + size // SHARD_BYTES, "path").sortWithinPartitions("path", "block")
                   .mapInArrow(trie_shards, NODES), "trie_nodes")
    done, parts = nodes.where("chain is null"), nodes.where("chain is not null")

    merged = parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.max("size").alias("size"),
        F.max("has_child").alias("has_child"), F.max("ends_sha256").alias("ends_sha256"),
        F.min(F.struct("shard", "chain")).alias("owner"))
    merged = stored(merged, "shared_nodes")
    # a shared node counts for itself and those above it in one of its shards
    own = F.col("owner") == F.struct("shard", "chain")
    counted = parts.join(merged.select("node", "owner", F.col("n_convs").alias("all"), F.col("has_child").alias("inner")), "node")
    below = Window.partitionBy("shard", "chain").orderBy(F.desc("depth"))
    sums = counted.select(
        "node", F.sum(F.col("n_leaves") + F.when(own & ~F.col("inner"), 1).otherwise(0)).over(below).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(own, (F.col("all") - 1) * F.col("size")).otherwise(0)).over(below).alias("saved_tokens"))
    sums = sums.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    children = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    shared = merged.join(sums, "node").join(children, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))

    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent"]
    found = done.select(*columns, "parent_conv_id").unionByName(shared.select(*columns), allowMissingColumns=True)
    return found.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
