"""The prefix tree against plain Python; the dialogues are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm.prefix_trie import prefix_tree, shard_nodes

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for own, turn, role, text in rows:
        if own is not None:
            turns[own].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {own: [x[2:] for x in sorted(all_)] for own, all_ in turns.items()}
    members, children, leaves, saved = defaultdict(set), defaultdict(int), defaultdict(int), defaultdict(int)
    for own, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].add(own)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        words = (len(own) - 1) * len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += words
            leaves[node[:depth]] += children.get(node, 0) == 0
    end = lambda node, own: ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node))
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children.get(node, 0),
                   leaves[node], saved[node], hashlib.sha256(end(node, own).encode()).hexdigest())
                  for node, own in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@pytest.mark.parametrize("shard", [3, 4096])
def test_equals_plain_python_with_any_shards(spark, shard):
    made = random.Random(1)
    rows = []
    for own in range(300):
        for turn in range(made.choice([1, 2, 3, 9])):
            rows.append((own * 7, turn, made.choice(["user", None]), made.choice(["hi there", "hi", "", None])))
    rows += [(5000 + i, 0, "user", "the same start") for i in range(150)]
    rows += [(9000, turn, "user", f"long {turn}") for turn in range(200)]
    rows += [(8999, None, "user", "first"), (8999, 0, "user", "later"), (None, 1, "user", "nobody's")]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"node": F.lit(1), "own": F.lit("x"), "words": F.lit(2)})
    assert found(prefix_tree(df, shard_conversations=shard)) == by_hand(rows)


def test_conversations_without_turns_and_empty_tables(spark):
    rows = [(3, 0, "user", "a b c"), (4, 0, "user", "a b c"), (4, 1, "user", "d")]
    ids = spark.createDataFrame([(1,), (3,), (12,), (2,), (None,)], "conv_id long")
    assert found(prefix_tree(spark.createDataFrame(rows, SCHEMA), ids)) == by_hand(rows, [1, 12, 2])
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(empty).count() == 0
    assert found(prefix_tree(empty, ids)) == by_hand([], [1, 2, 3, 12])


def test_nodes_of_a_shard_come_before_their_subtrees():
    a, b = b"a" * 16, b"b" * 16
    nodes = shard_nodes([4, 6, 9], [[a, b], [a], []], [[1, 2], [1], []])
    assert nodes["parent"] == [-1, 0, 1] and nodes["size"] == [3, 2, 1]
    assert nodes["members"] == [3, 2, 1] and nodes["ends"] == ["9", "6", "4"]
