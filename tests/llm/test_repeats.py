"""Removal of repeated passages against a plain dictionary of all 50-byte strings."""

from __future__ import annotations

import hashlib

import numpy as np

from devpulse.llm import repeats


def plain_removals(rows):
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(doc_id, first.get(text[i : i + 50], doc_id))
    out = []
    for doc_id, text in rows:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone[i + 1 : i + 51] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        out.append((doc_id, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def check(spark, rows):
    frame = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, chunk string")
    got = repeats.removals(frame).drop("spans").collect()
    assert sorted(map(tuple, got)) == plain_removals([(i, (t or "").encode()) for i, t in rows])
    return frame


def test_removals_equal_plain_version(spark):
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcdeé"), 5)) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(words, n))
    passages = [say(n) for n in (8, 9, 10, 30, 200)]
    rows = [(1000 - i if i % 2 else i, say(5) + passages[i % 5] + say(int(rng.integers(0, 40))) + passages[(i * 7) % 5][i % 9 :]) for i in range(80)]
    rows += [(2000, rows[3][1]), (2001, rows[3][1]), (2002, None), (2003, ""), (2004, "é" * 400), (2005, "é" * 300), (2006, "ab" * 30), (2007, "x" * 49), (2008, "x" * 50), (2009, "x" * 51)]
    rows += [(2010, "".join(p[:60] for p in passages)), (2010, passages[4])]
    frame = check(spark, rows)
    kept = repeats.without_repeats(frame)
    assert kept.columns == frame.columns and kept.count() == len(rows)
    assert {r.text for r in kept.where("doc_id in (2002, 2001)").collect()} == {None, ""}


def test_removals_of_two_letter_texts(spark):
    rng = np.random.default_rng(1)
    base = "".join(rng.choice(list("ab"), 400))
    rows = []
    for i in range(60):
        a, b = sorted(rng.integers(0, 400, 2))
        rows.append((i, base[a:b] + base[: int(rng.integers(0, 90))]))
    check(spark, rows)


def test_removals_when_each_read_brings_rows_in_another_order(spark):
    rng = np.random.default_rng(2)
    say = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    passages = [say(80) for _ in range(20)]
    rows = [(i, say(i % 50) + passages[i % 20] + say(30)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    def shuffled(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")  # so that each step reads the rows anew
    try:
        got = repeats.removals(frame.mapInArrow(shuffled, frame.schema)).drop("spans").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert sorted(map(tuple, got)) == plain_removals([(i, t.encode()) for i, t in rows])


def test_removals_of_empty_table(spark, odd_docs):
    assert repeats.removals(odd_docs.limit(0)).count() == 0


def test_intervals_are_left_diverse_and_complete():
    text = np.frombuffer(b"", np.uint8)
    body = bytes(range(60, 120))
    extracts = [b"x" + body + b"1", b"y" + body + b"2", b"y" + body + b"3"]
    text = np.frombuffer(b"".join(extracts), np.uint8)
    found, extract, offset = repeats.maximal_repeats(text, np.cumsum([len(e) for e in extracts]), np.arange(3), np.array([5, 6, 7]))
    groups = {(int(size), int(low), tuple(sorted(zip(extract[a:b].tolist(), offset[a:b].tolist())))) for a, b, size, low in found}
    assert groups == {(60, 5, ((0, 1), (1, 1), (2, 1))), (61, 6, ((1, 0), (2, 0)))}
