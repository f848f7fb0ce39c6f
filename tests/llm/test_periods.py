"""Runs of words against a plain search over all periods."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from devpulse.llm import periods


def plain_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periods.word_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0d]+", text or "") if w]
        runs = plain_runs(words)
        assert (i, got[i].n_words, [tuple(r) for r in got[i].runs]) == (i, len(words), runs)
        assert got[i].collapsed == plain_collapse(words, runs)
    return docs


def test_runs_equal_plain_search(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", " \t ", "a", "a " * 11, "a " * 12, "a\x0b" * 500, "é é é " * 9, ("b " * 30) + "a", "x " + "a b " * 40 + "a c " * 3]
    for size in (2, 3, 9):  # few different words give many overlapping runs
        texts += [" ".join(rng.choice(list("abcdefghi")[:size], int(rng.integers(0, 90)))) for _ in range(60)]
    for _ in range(40):
        line = " ".join(rng.choice(list("abcdefghijklm"), int(rng.integers(1, 15))))
        between = [" ".join(rng.choice(list("nopq"), int(rng.integers(0, 3)))) for _ in range(8)]
        texts.append(" ".join(f"{line} {b}" for b in between) + f" {line}" * int(rng.integers(0, 5)))
    check(spark, texts)


def test_digests_of_odd_rows(spark, odd_docs):
    rows = periods.run_digests(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    none = hashlib.sha256(b"").hexdigest()
    assert tuple(by_id[4])[1:] == (0, None, None, None, None, none, none)
    first = by_id[1]  # 12 times the same 19 words
    assert tuple(first)[1:6] == (1, 0, 228, 19, 12000)
    assert first.runs_sha256 == hashlib.sha256(b"0,228,19\n").hexdigest()
    assert periods.run_digests(odd_docs.limit(0)).count() == 0


def test_long_periodic_text_is_one_run():
    runs = periods.runs_in(np.arange(200_000) % 7, np.zeros(200_000, np.int64), 1)
    assert runs.tolist() == [[0, 0, 200_000, 7]]
