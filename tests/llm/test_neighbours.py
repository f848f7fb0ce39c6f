"""The search for high inner products against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest

from devpulse.llm import neighbours


def plain_search(rows, asks, top=5):
    fit = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in fit:
        if asks(q):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in fit if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("group_rows", [8, 50, 4096])
def test_search_equals_all_pairs(spark, monkeypatch, group_rows):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(group_rows)
    centres = rng.normal(size=(6, 8)) * 20
    rows = [(int(i), (centres[i % 6] + rng.normal(size=8) * 0.1).tolist()) for i in rng.permutation(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # equal vectors tie
    rows += [(2000, None), (2002, [math.nan] * 8), (2004, [math.inf] + [0.0] * 7), (2006, [None] + [1.0] * 7), (2008, [0.0] * 8), (2010, [1.5, -2.5]), (2012, []), (-4, [-1e3] * 8)]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, cell int, piece string")
    found = neighbours.nearest_by_product(table, table.where("vec_id % 2 = 0"))
    assert sorted(map(tuple, found.collect())) == plain_search(rows, lambda i: i % 2 == 0)


def test_far_groups_are_left_out():
    pivots = np.array([[1000.0, 0], [-1000.0, 0], [0, 900.0]])
    groups = neighbours.Groups(pivots, np.ones(3, int), np.full(3, 5.0), np.tile(np.arange(6.0), (3, 1)))
    assert groups.wanted(0, 5.0, 5).tolist() == [0]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0, 2.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert neighbours.nearest_by_product(table, table).count() == 0
    empty = table.limit(0)
    assert neighbours.nearest_by_product(empty, empty).count() == 0
    two = table.union(spark.createDataFrame([(7, [-1.0, 0.5])], table.schema))
    rows = sorted(map(tuple, neighbours.nearest_by_product(two, two).collect()))
    assert rows == [(0, 1, 7, 0), (7, 1, 0, 0), (7, 2, 0, 0)]
