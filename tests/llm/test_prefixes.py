"""The tree of conversation beginnings against plain dictionaries.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib

import numpy as np

from devpulse.llm import prefixes


def plain_tree(conversations):
    passing, ending = {}, {}
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            passing.setdefault(tuple(turns[:d]), []).append(conv_id)
        ending.setdefault(tuple(turns), []).append(conv_id)
    out = []
    for node, members in passing.items():
        below = [n for n in passing if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(passing[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = hashlib.sha256(",".join(map(str, sorted(ending.get(node, [])))).encode()).hexdigest()
        parent = min(passing[node[:-1]]) if node else None
        out.append((min(members), len(node), parent, len(members), len(children), len(leaves), saved, ends))
    return sorted(out, key=str)


def tree_of(spark, conversations):
    frame = spark.createDataFrame([(i, t, 0) for i, t in conversations], "conv_id long, turns array<struct<role:string,text:string>>, node int")
    return sorted(map(tuple, prefixes.prefix_tree(frame).collect()), key=str)


def test_tree_equals_plain_version(spark, monkeypatch):
    rng = np.random.default_rng(2)
    say = lambda: (str(rng.choice(["user", "assistant", ""])), str(rng.choice(["hi", "", "grüße", "no"])))
    talks = [(int(i), [say() for _ in range(int(rng.integers(0, 6)))]) for i in rng.permutation(300) - 20]
    talks += [(1000 + i, [("user", "hi")] * 3) for i in range(40)]
    talks += [(2000 + i, [("user", "hi"), ("user", str(i))]) for i in range(70)]
    talks += [(3000, [("user", "again")] * 300), (3001, [("user", "again")] * 200)]
    whole = plain_tree(talks[:-2] + [(i, t[:7]) for i, t in talks[-2:]])
    few = talks[:-2] + [(i, t[:7]) for i, t in talks[-2:]]
    assert tree_of(spark, few) == whole
    monkeypatch.setattr(prefixes, "TREE_BYTES", 200)  # many small trees
    assert tree_of(spark, few) == whole
    assert len(tree_of(spark, talks[-2:])) == 301


def test_turn_rows_in_order(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 2, "user", None), (1, 2, "bot", "c"), (None, 0, "user", "x")]
    turns = prefixes.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(t) for t in turns.where("conv_id = 1").first().turns] == [("", "a"), ("user", "b"), ("bot", "c"), ("user", "")]
    assert prefixes.prefix_tree(turns).count() == 5
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0


def test_branches_keep_all_children():
    for count in (4, 16, 17, 48, 49, 256):
        branches = prefixes.Branches()
        for byte in range(count):
            branches.put(byte * 5 % 256, prefixes.Node(b"old"))
            branches.put(byte * 5 % 256, prefixes.Node(bytes([byte])))
        assert sorted(n.path for n in branches) == [bytes([b]) for b in range(count)]
        assert branches.get(5).path == b"\x01" and (count == 256 or branches.get(255) is None)
