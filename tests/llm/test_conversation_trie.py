"""The prefix tree of conversations against a plain count of all openings."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from mindlake.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain(conversations):
    """The rows of the tree from sequences of turns (role, text) by conv_id."""
    members = defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, own in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(own) - 1) * len(opening[-1][1].encode()) if opening else 0
    return sorted((min(own), len(opening), min(members[opening[:-1]]) if opening else -1, len(own), children[opening],
                   leaves[opening], saved[opening], sha256(",".join(
                       str(c) for c in sorted(own) if len(conversations[c]) == len(opening)).encode()).hexdigest())
                  for opening, own in members.items())


def found(tree):
    return sorted(tuple(-1 if value is None else value for value in row) for row in tree.collect())


def test_shared_openings(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BAND", 4)
    monkeypatch.setattr(conversation_trie, "IDS", 8)
    # Made-up turns, few of them different, so that conversations share long openings.
    pick = random.Random(1)
    said = {k: tuple((pick.choice("ua"), pick.choice(["é", "no"])) for _ in range(pick.randrange(6))) for k in range(120)}
    said |= {k: said[0] for k in range(-40, 0)} | {200: (("u", "a"),) * 90, 201: (("u", "a"),) * 70 + (("u", "b"),) * 9}
    rows = [(k, turn, role, text, "clash") for k, turns in said.items() for turn, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(k,) for k in said], "conv_id long")
    assert found(conversation_trie.prefix_tree(turns, ids)) == plain(said)


def test_odd_rows(spark):
    # Made-up turns: one without a number comes first, and one without an id belongs nowhere.
    rows = [(1, 5, None, "b", None), (1, None, "u", None, None), (2, 0, "u", "", None), (2, 1, "", "b", None),
            (2, 1, "", "b", None), (None, 0, "u", "x", None), (3, 0, "u", "long " * 50_000, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    want = {1: (("u", ""), ("", "b")), 2: (("u", ""), ("", "b"), ("", "b")), 3: (("u", "long " * 50_000),)}
    assert found(conversation_trie.prefix_tree(turns)) == plain(want)
    assert conversation_trie.prefix_tree(turns.limit(0)).count() == 0
