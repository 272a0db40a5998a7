"""The trie of conversations against a plain dictionary of their beginnings."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from streamtherm.llm import prefix_trie as module
from streamtherm.llm.prefix_trie import DoubleArray, Edges, prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie's rows, from every conversation's list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    inner = {node[:-1] for node in members if node}
    rows = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below[node]), sum(n not in inner for n in below[node]),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_bytes", [1, 200, 8 << 20])
def test_nodes_equal_those_of_a_dictionary(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(module, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(module, "ID_BLOCK", 7)
    draw = random.Random(shard_bytes)
    said = ["hi", "", "ab c", "é🙂", "user"]  # made-up turns
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(said[: 2 + c % 4])) for _ in range(draw.choice([0, 1, 2, 3, 9]))]
                     for c in range(-5, 120)}
    for c in range(200, 260):  # a very common beginning, and a long conversation
        conversations[c] = [("user", "hi")] * (3 + c % 3)
    conversations[300] = [("user", "hi")] * 60
    rows = [(c, t or None, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns.repartition(5), ids).collect()), key=str)
    assert got == plain_trie(conversations)


def test_empty_and_turnless_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(3,), (10,), (3,)], "conv_id long")
    assert list(map(tuple, prefix_trie(turns, ids).collect())) == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,10").hexdigest())]


def test_double_arrays_hold_every_child_once():
    draw = np.random.default_rng(0)
    parent, turn = [], []
    for node in range(400):  # up to 40 children under random turns
        for t in draw.choice(500, draw.integers(1, 40) if node % 9 == 0 else 1, replace=False):
            parent.append(node)
            turn.append(t)
    edges = Edges(np.array(parent), np.array(turn), np.ones(len(turn), int))
    trie = DoubleArray(edges)
    assert len(set(trie.at.tolist())) == len(turn) + 1
    assert np.array_equal(trie.child(trie.at[edges.parent], edges.turn), trie.at[1:])
