"""The trie of shared conversation openings against one built from plain tuples."""

from __future__ import annotations

import random

import pytest

from riskloom.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, ends long"


def plain_trie(conversations):
    """Rows as (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, ends)."""
    members = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [a for a in below if not any(len(b) == len(a) + 1 and b[:-1] == a for b in below)]
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                     sum(len(other) == len(node) + 1 for other in below), len(leaves),
                     sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                     tuple(i for i in ids if conversations[i] == node)))
    return sorted(rows, key=str)


def found(trie):
    ends = {}
    for row in sorted(trie.ends.collect(), key=lambda row: row["first_id"]):
        ends.setdefault(bytes(row["node"]), []).extend(row["conv_ids"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return sorted(((*(row[c] for c in columns), tuple(ends.get(bytes(row["node"]), ()))) for row in trie.nodes.collect()), key=str)


@pytest.mark.parametrize("shard_size", [1, 3, 4096])
def test_equals_plain_trie(spark, shard_size):
    random.seed(shard_size)
    # Made up for the test: few different turns, so that openings repeat; a third of all conversations are equal.
    turns = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", "")]
    conversations = {i: tuple(random.choices(turns, k=random.randrange(6))) for i in range(60)}
    conversations |= {i: tuple(turns) for i in range(60, 90)} | {200: tuple(turns * 30), 201: tuple(turns * 30), 202: ()}
    rows = [(i, turn or None, role or None, text or None, "x", 1)
            for i, own in conversations.items() for turn, (role, text) in enumerate(own)]
    random.shuffle(rows)
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), members, shard_size=shard_size)
    assert found(trie) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0), (None, 0, "user", "a", "", 0), (2, None, None, None, "", 0)]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(
        {1: (("user", "a"), ("user", "a")), 2: (("", ""),)})
    empty = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert empty.nodes.count() == empty.ends.count() == 0
