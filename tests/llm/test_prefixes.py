"""The tree of conversation beginnings against a dictionary of all of them."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from topicnet.llm import prefixes


def plain_tree(convs):
    """The tree's rows for {conv_id: [(role, text), ...]}; -1 stands for no parent."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        children[node[:-1] if node else None].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        here, below = members[node], children[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + ((len(here) - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(conv) for conv in here if len(convs[conv]) == len(node))
        parent = members[node[:-1]][0] if node else -1
        rows.append((here[0], len(node), parent, len(here), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def tree(spark, convs, parts=5):
    rows = [(conv, turn, role, text, "x") for conv, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(parts)
    found = prefixes.prefix_tree(turns, spark.createDataFrame([(conv,) for conv in convs], "conv_id long"))
    return sorted(tuple(-1 if value is None else value for value in row) for row in found.collect())


@pytest.fixture(scope="module")
def convs():
    # Made up: short turns that often agree, an empty conversation, copies, and two long ones with a common start.
    rng = np.random.default_rng(1)
    found = {i: [("user", "é" * int(x)) for x in rng.integers(0, 2, rng.integers(0, 7))] for i in range(80)}
    found |= {i: [("user", "same"), ("assistant", "")] for i in range(200, 260)} | {300: [("system", "y" * 100_000)]}
    found[400] = [("user", str(i % 7)) for i in range(3000)]
    return found | {401: found[400][:2500] + [("user", "z")] * 50, 402: [("assistant", "same"), ("assistant", "")]}


def test_tree_equals_plain_python(spark, convs):
    assert tree(spark, convs) == plain_tree(convs)


def test_a_full_sketch_only_means_more_grouping(spark, convs, monkeypatch):
    monkeypatch.setattr(prefixes, "MOST_CELLS", 4)
    assert tree(spark, convs) == plain_tree(convs)


def test_odd_turns(spark):
    # Made up: nulls, a turn without a conversation, and no turns at all.
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 5, "user", "a"), (2, 6, "", ""), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert sorted((row.conv_id, row.depth, row.n_convs) for row in prefixes.prefix_tree(turns).collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2)]
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0
    alone = spark.createDataFrame([(3,), (7,), (3,)], "conv_id long")
    assert tree(spark, {3: [], 7: []}) == [tuple(-1 if v is None else v for v in row) for row in prefixes.prefix_tree(turns.limit(0), alone).collect()]
