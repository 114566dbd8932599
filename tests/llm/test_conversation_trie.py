"""Openings of conversations against a plain search of all prefixes."""

import random

import pytest
from pyspark.sql import functions as F

from defectscope.llm.conversation_trie import conversation_ends, conversation_trie, gather_turns

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, node string, shard int"


def brute(rows):
    members = {}
    for i, turns in rows:
        path = tuple((a or "", b or "") for a, b in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
    below = {}
    for path in members:
        for d in range(len(path) + 1):
            below.setdefault(path[:d], []).append(path)
    out = []
    for path, ids in members.items():
        children = sum(len(p) == len(path) + 1 for p in below[path])
        leaves = sum(len(below[p]) == 1 for p in below[path])
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below[path] if p)
        out.append((len(path), min(ids), min(members[path[:-1]]) if path else None, len(ids), children, leaves, saved))
    return sorted(out, key=repr)


# Invented chat turns.
def conversations(seed):
    draw = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é"), (None, "ok"), ("", "ok"), ("user", None), ("userh", "i")]
    rows = [(i * 13 % 401, draw.choices(turns, [9, 3, 1, 1, 1, 1, 1], k=draw.choice([0, 1, 2, 3, 5]))) for i in range(300)]
    rows += [(1000 + i, rows[7][1] + [("user", "hi")] * 3) for i in range(120)]  # a large group of copies
    return rows + [(2000, [("user", str(k)) for k in range(400)]), (2001, None), (-5, [("user", "hi")])]


@pytest.mark.parametrize("shard_turns", [7, 60, 200_000])
def test_equals_all_prefixes(spark, shard_turns):
    rows = conversations(shard_turns)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows] + [(None, [("user", "hi")], "x", 1)], SCHEMA)
    nodes = conversation_trie(docs, shard_turns).collect()
    assert len({bytes(r["node"]) for r in nodes}) == len(nodes)
    names = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    assert sorted((tuple(r[c] for c in names) for r in nodes), key=repr) == brute(rows)


def test_ends_name_the_node_of_the_whole_conversation(spark):
    rows = conversations(1)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    nodes = {bytes(r["node"]): r for r in conversation_trie(docs, 50).collect()}
    length = dict(rows)
    for conv_id, node in conversation_ends(docs).collect():
        assert nodes[bytes(node)]["depth"] == len(length[conv_id] or [])
        assert nodes[bytes(node)]["conv_id"] <= conv_id


def test_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    only_empty = conversation_trie(spark.createDataFrame([(4, [], "", 0), (3, None, "", 0)], SCHEMA)).drop("node").collect()
    assert [tuple(r) for r in only_empty] == [(None, 0, 3, None, 2, 0, 1, 0)]


def test_gathers_turns_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 2, "a", None), (2, 0, "a", "y"), (2, 0, "a", "y")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("", "first"), ("a", ""), ("b", "x")], 2: [("a", "y"), ("a", "y")]}
    assert found.where(F.size("turns") == 0).count() == 0
