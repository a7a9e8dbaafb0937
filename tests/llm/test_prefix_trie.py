"""The trie of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from churnlens.llm import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, conv string, key int, depth int, part int"


def plain(conversations):
    """Rows of the trie of {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    least = {node: min((n for n in names if n is not None), default=None) for node, names in members.items()}
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, names in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(names) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, names in members.items():
        ends = ",".join(str(n) for n in sorted(n for n in names if n is not None and len(conversations[n]) == len(node)))
        parent = least[node[:-1]] if node else None
        rows.append((least[node], len(node), parent, len(names), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("height", [8, 2])
def test_matches_a_plain_trie(spark, monkeypatch, height):
    monkeypatch.setattr(prefix_trie, "BAND_HEIGHT", height)
    draw = random.Random(5)
    # The turns are made up for the test.
    conversations = {i: [(draw.choice("ua"), draw.choice(["", "é", "two words"])) for _ in range(draw.randint(1, 6))] for i in range(200)}
    conversations |= {300 + i: [("u", "same"), ("a", "same again")] for i in range(50)}
    conversations |= {400: [("u", str(i)) for i in range(70)], 401: [("u", str(i)) for i in range(60)], None: [("u", "same")]}
    rows = [(name, i, *turn) for name, turns in conversations.items() for i, turn in enumerate(turns)]
    rows = [(name, None if i == 0 else i, role, text or None) for name, i, role, text in rows]
    draw.shuffle(rows)
    turns = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], COLUMNS)
    silent = spark.createDataFrame([(500,), (501,), (3,)], "conv_id long")
    found = prefix_trie.build_trie(turns, conversations=silent).collect()
    assert sorted(map(tuple, found), key=str) == plain(conversations | {500: [], 501: []})


def test_empty_tables(spark):
    turns = spark.createDataFrame([], COLUMNS)
    assert prefix_trie.build_trie(turns).count() == 0
    silent = spark.createDataFrame([(7,), (10,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie.build_trie(turns, conversations=silent).collect()] == plain({7: [], 10: []})
