"""The conversation trie against a version that keeps every node in a dictionary."""

import hashlib
import random
import re

import pytest

from feira.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def plain_version(rows):
    """The same columns, node by node."""
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv, turns, _ in rows:
        if conv is None:
            continue
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        leaves = [o for o in below if not any(len(x) == len(o) + 1 and x[:-1] == o for x in below)]
        children = [o for o in below if len(o) == len(node) + 1]
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(out, key=repr)


def conversations(seed: int, count: int):
    """Conversations made up for the test, with many shared openings."""
    pick = random.Random(seed)
    rows = []
    for k in range(count):
        turns = [(pick.choice(["user", "bot", None]), pick.choice(["a b", "c", None, "d  e\tf"])) for _ in range(pick.choice([0, 1, 2, 3, 6]))]
        rows.append((k * 7 % count - 5, turns if pick.random() < 0.9 else None, "x"))
    opening = [("user", "the same words again")] * 4
    return rows + [(1000 + k, opening, "x") for k in range(count)] + [(3, opening[:2], "x"), (3, opening[:2], "x"), (None, opening, "x")]


@pytest.mark.parametrize("per_forest", [1_000_000, 60, 9])
def test_nodes_equal_the_plain_version(spark, monkeypatch, per_forest):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_FOREST", per_forest)
    rows = conversations(per_forest, 60)
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_version(rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, None, "x")],
        [(5, [], "x"), (4, None, "x"), (5, [], "x")],
        [(9, [("u", "a")] * 300, "x"), (8, [("u", "a")] * 299 + [("u", "b " * 50_000)], "x")],
    ],
)
def test_odd_tables(spark, rows):
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_version(rows)
