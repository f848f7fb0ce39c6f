"""SimHash, MinHash and embedding near duplicates against plain all-pairs versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash

from graphs import connected
from devpulse.llm import common, embeddings, minhash, simhash


def plain_simhash(text):
    words = bytes((text or "").encode().lower()).split()
    parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chain_star_and_ring(spark):
    pairs = [(i, i + 1) for i in range(20, 40)] + [(1, i) for i in range(2, 12)] + [(50, 51), (51, 52), (52, 50)]
    got = {r.node: r.component for r in common.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = connected({n for p in pairs for n in p}, pairs)
    assert got == want
    assert common.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_equals_all_pairs(spark, odd_docs):
    rows = odd_docs.collect()
    prints = [(r.doc_id, plain_simhash(r.text)) for r in rows]
    pairs = [(a, b) for a, x in prints for b, y in prints if (x ^ y).bit_count() <= 4]
    want = connected({r.doc_id for r in rows}, pairs)
    got = simhash.near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted((d, f"{p:016x}", want[d]) for d, p in prints)
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_one_row_of_each_simhash_component_stays(spark):
    # Made-up texts: copies that share an id, copies without one, and a text of its own.
    mill, barn = "the river ran past an old stone mill " * 9, "nobody had worked there since the last war " * 9
    rows = [(7, mill), (5, mill), (5, mill), (None, mill), (None, barn), (None, barn), (8, "spring")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, mill), (None, barn), (8, "spring")], key=str)


def test_simhash_links_reach_every_distance_up_to_four(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    prints = list({x ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for x in base for k in range(7) for _ in range(6)})
    frame = spark.createDataFrame(list(zip(prints, range(len(prints)))), "fp long, node long")
    got = {r.node: r.component for r in common.components(simhash.near_links(frame)).collect()}
    pairs = [(i, j) for i, x in enumerate(prints) for j, y in enumerate(prints[:i]) if (x ^ y).bit_count() <= 4]
    want = connected(range(len(prints)), pairs)
    assert all(got.get(n, n) == c for n, c in want.items())


def test_simhash_of_empty_table(spark, odd_docs):
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_minhash_edits(spark, odd_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in minhash.fingerprint_edits(docs).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (next_id, other) in zip(rows, [*rows[1:], rows[0]]):
        half = len(text) // 2
        copy = text[: len(text) - half] + other[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(copy.encode()).hexdigest())
        assert row.near_next == minhash.likeness(minhash.signature(text), minhash.signature(other))
        assert (row.fingerprint == got[next_id].fingerprint) == (row.near_next == 1)
    assert got[1].fingerprint == got[2].fingerprint and got[4].fingerprint == got[5].fingerprint
    one = docs.where("doc_id = 1")
    assert minhash.fingerprint_edits(one).first().near_next == 1
    assert minhash.fingerprint_edits(docs.limit(0)).count() == 0


def test_minhash_likeness_estimates_jaccard():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(2000)]
    a = " ".join(words)
    b = " ".join("z" if rng.random() < 0.04 else w for w in words)
    x, y = set(minhash.shingles(a)), set(minhash.shingles(b))
    assert abs(minhash.likeness(minhash.signature(a), minhash.signature(b)) - len(x & y) / len(x | y)) < 0.2


def test_minhash_near_duplicates(spark, odd_docs):
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(odd_docs).collect()}
    rows = {r.doc_id: set(minhash.shingles(r.text)) for r in odd_docs.collect()}
    alike = [(a, b) for a, x in rows.items() for b, y in rows.items() if x == y or len(x & y) >= 0.8 * len(x | y)]
    assert got == connected(rows, alike)


def test_partners_are_found_across_blocks(monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    monkeypatch.setattr(minhash, "OVERLAP", 3)
    bands, nodes = np.repeat([5, 6, 9], [1, 20, 9]), np.arange(30)
    prints = np.tile(np.arange(minhash.HASHES, dtype=np.int32), (30, 1))
    prints[:, :20] = nodes[:, None]  # 44 of 64 entries are equal
    table = pa.table({"band": bands, "node": nodes, "print": pa.array(list(prints), pa.list_(pa.int32()))})
    pairs = [tuple(r.values()) for b in minhash.likest_before(iter(table.to_batches(max_chunksize=13))) for r in b.to_pylist()]
    assert all(bands[a] == bands[b] and b < a for a, b in pairs) and len(set(pairs)) == len(pairs)
    assert {a for a, _ in pairs} == set(range(30)) - {0, 1, 21}  # all but the first of each band


def test_minhash_links_texts_that_share_a_template(spark):
    # Made-up letters: one long template, each with a few to many words of its own.
    rng = np.random.default_rng(8)
    texts = []
    for i in range(400):
        words = [f"w{n}" for n in range(300)]
        for at in rng.choice(300, rng.integers(3, 10), replace=False):
            words[at] = f"own{i}x{at}"
        texts.append((i, " ".join(words)))
    sets = [set(minhash.shingles(t).tolist()) for _, t in texts]
    alike = [(a, b) for a in range(400) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    together = np.mean([got[a] == got[b] for a, b in alike])
    assert len(alike) > 300 and together > 0.95
    # Nothing is joined that no chain of similar texts joins.
    want = connected(range(400), alike)
    assert all(want[i] == want[c] for i, c in got.items())


def plain_links(rows, least=0.93):
    """All pairs of usable vectors with equal labels."""
    ok = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    return [(a, b) for a, x, p in ok for b, y, q in ok if a != b and p == q and len(x) == len(y) and x @ y >= least * np.linalg.norm(x) * np.linalg.norm(y)]


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for center in rng.normal(size=(12, 16)):
        for _ in range(8):
            rows.append((len(rows), (center + rng.normal(size=16) * 0.08).tolist(), len(rows) % 2))
    zero, copies = [0.0] * 16, rows[0][1]
    for vector, label in ((None, 1), ([], 1), (zero, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), (copies, None), (copies, 0), (copies, 0), ([1e200] * 16, 1), ([2.0, 1.0], 1)):
        rows.append((len(rows), vector, label))
    pairs = plain_links(rows)
    want = connected([r[0] for r in rows], pairs)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, key string")
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame).collect()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {
        i: (sum(a == i for a, _ in pairs), c, c == i) for i, c in want.items()
    }
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_close_vectors_meet_in_a_large_label():
    rng = np.random.default_rng(6)
    size, pairs = 100_000, 2000
    rows = rng.normal(size=(size, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    # The first 2,000 vectors each get a partner at a cosine of 0.93 to 0.95.
    cosine, side = rng.uniform(0.93, 0.95, (pairs, 1)), rows[pairs : 2 * pairs]
    side = side - (side * rows[:pairs]).sum(axis=1, keepdims=True) * rows[:pairs]
    rows[-pairs:] = cosine * rows[:pairs] + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    met = np.zeros(pairs, bool)
    for keys in embeddings.sort_keys(rows, embeddings.passes_for(size)):
        place = np.argsort(np.argsort(keys, kind="stable"))
        met |= np.abs(place[:pairs] - place[-pairs:]) <= embeddings.WINDOW
    assert met.mean() > 0.995


def test_links_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 10)
    rng = np.random.default_rng(4)
    vectors = np.ones(8) + rng.normal(size=(45, 8)) * 0.02
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert {r.n_links for r in embeddings.near_duplicates(frame, window=3).collect()} == {44}


def test_joined_pairs_connect_the_same_vectors():
    rng = np.random.default_rng(3)
    for size in (0, 1, 30, 300):
        pairs = np.sort(rng.integers(-200, 200, (2, size)), axis=0)
        got = embeddings.joined(pairs)
        nodes = set(pairs.ravel().tolist())
        want = connected(nodes, pairs.T.tolist())
        assert dict(got[::-1].T.tolist()) == {n: low for n, low in want.items() if n != low}
