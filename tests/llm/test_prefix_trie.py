"""The trie of conversations against one built node by node. Turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from riskloom.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, parent string"


def built(rows, also=()):
    turns = defaultdict(list, {c: [] for c in also})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path in members:
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
    return sorted(
        repr((own[0], len(path), members[path[:-1]][0] if path else None, len(own), children.get(path, 0), leaves[path], saved[path],
              hashlib.sha256(",".join(str(c) for c in own if paths[c] == path).encode()).hexdigest()))
        for path, own in members.items()
    )


@pytest.fixture(scope="module")
def rows():
    draw, made = random.Random(9), []
    for conv in range(-3, 90):
        made += [(conv, k, draw.choice(["user", None, ""]), draw.choice(["a", "é", None])) for k in range(draw.randint(1, 5))]
    # Long conversations that part after 3, 8, 16 and 20 turns, and copies of one.
    for conv, parts in zip(range(100, 108), (3, 8, 16, 20, 40, 40, 40, 7), strict=True):
        made += [(conv, k, "user", "same" if k < parts else f"own {conv}") for k in range(40 if conv < 107 else 7)]
    made += [(200, None, "user", "no turn"), (200, 0, "user", "x"), (200, 0, "user", "x"), (None, 1, "user", "no conversation"), (201, 0, "ab", "c"), (202, 0, "a", "bc")]
    return made + [(203, 0, "user", "long " * 20_000)]


def found(spark, rows, also=None):
    turns = spark.createDataFrame([r + ("n", 1, "p") for r in rows], SCHEMA)
    named = spark.createDataFrame([(c,) for c in also], "conv_id long") if also else None
    return sorted(repr(tuple(r)) for r in prefix_trie.prefix_trie(turns, named).collect())


def test_trie_matches_one_built_node_by_node(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LISTED_IDS", 2)
    assert found(spark, rows) == built(rows)
    also = [300, 301, 5, 5, None]
    assert found(spark, rows, also) == built(rows, [c for c in also if c])


def test_conversations_without_turns(spark):
    assert found(spark, [], [7, 3]) == built([], [3, 7])
    assert found(spark, []) == []
