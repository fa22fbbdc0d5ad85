import hashlib
import random
from collections import defaultdict

import pytest

from spacetile.llm.prefix_trie import conversations_of, prefix_trie


def brute_force(conversations):
    """All nodes with their members, then every number from its definition."""
    members = defaultdict(list)
    for conv, turns in conversations:
        turns = [(r or "", t or "") for r, t in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
    rows = []
    for node, held in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = ",".join(map(str, sorted(c for c, n in held if n == len(node))))
        rows.append((
            min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations():
    """Made-up chat turns: common beginnings, one conversation held very often, empty and repeated ones."""
    rng = random.Random(4)
    turns = [("user", "hi"), ("assistant", "Grüße"), ("user", ""), (None, None), ("usera", "b"), ("user", "ab"), ("assistant", "x" * 50)]
    found = [(i, [turns[min(6, int(rng.expovariate(0.9)))] for _ in range(rng.randrange(0, 6))]) for i in range(-20, 250)]
    found += [(1000 + i, [turns[0], turns[1], turns[0]]) for i in range(150)]
    found += [(5000, turns * 6), (5001, turns * 6), (5001, turns * 6), (5002, None)]
    rng.shuffle(found)
    return found


@pytest.mark.parametrize("shards", [1, 5, 60])
def test_equals_brute_force(spark, monkeypatch, shards):
    monkeypatch.setattr("spacetile.llm.prefix_trie.IDS_PER_ROW", 7)
    rows = made_up_conversations()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turns array<struct<role:string,text:string>>, depth int")
    got = prefix_trie(frame, shards)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)


def test_turns_are_gathered_in_order(spark):
    # Made-up chat turns.
    rows = [(1, 2, "user", "c"), (1, None, "user", "b"), (1, None, None, "z"), (1, 1, "user", None), (1, 2, "user", "c"), (None, 1, "user", "x"), (2, 0, "user", "d")]
    got = conversations_of(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {
        1: [("", "z"), ("user", "b"), ("user", ""), ("user", "c"), ("user", "c")], 2: [("user", "d")]}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")).collect() == []
