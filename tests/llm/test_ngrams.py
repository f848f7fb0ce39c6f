"""The language model against plain counts; its probabilities must sum to one."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest

from devpulse.llm import ngrams


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "FREQUENT", 20)
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(40)]
    follow = {w: rng.choice(words, 4) for w in words}
    rows = []
    for i in range(300):
        text = [str(rng.choice(words))]
        while rng.random() < 0.95:
            text.append(str(rng.choice(follow.get(text[-1], words))) if rng.random() < 0.9 else f"rare{rng.integers(0, 90)}")
        rows.append((i, " ".join(text)))
    rows += [(300, None), (301, ""), (302, "W1  w2\tnever-seen")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n long")
    seen = docs.where("doc_id < 250")
    model = ngrams.train(seen)
    count = Counter(t for i, x in rows if i < 250 for t in [*x.split(), None])
    assert (model.tokens, model.vocabulary) == (sum(count.values()), len(count))
    got = {r.doc_id: r for r in ngrams.score(docs, model).collect()}
    for i, text in rows:
        tokens = [*(text or "").lower().split(), None]
        base = sum(log10((count[t] + 1) / (model.tokens + model.vocabulary + 1)) for t in tokens)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(count[t] > 0 for t in tokens))
        assert got[i].base_score == pytest.approx(base)
    unseen = range(250, 300)
    assert sum(got[i].score for i in unseen) > sum(got[i].base_score for i in unseen) + 20
    # After any context, the chances of all known words, the end and an unknown word make one.
    known = ngrams.WordHashes()
    every = [known[w.encode()] for w in count if w is not None] + [int(ngrams.END), 12345]
    for context in (known[b"w1"], known[b"w7"], int(ngrams.START), 999):
        tokens = np.array([t for e in every for t in (context, e)], np.uint64)
        _, _, chance = model.logs(tokens, np.arange(0, len(tokens), 2))
        assert (10**chance).sum() == pytest.approx(1)


def test_empty_training_table(spark, odd_docs):
    model = ngrams.train(odd_docs.limit(0))
    rows = ngrams.score(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and {r.score for r in rows} == {0.0} == {r.base_score for r in rows}
