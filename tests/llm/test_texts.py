"""Quality scores, source mixing, BPE round trips and web archives."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken

from devpulse.llm import bpe, mixing, quality, warc


def test_classifier_tells_held_out_texts_apart(spark):
    rng = np.random.default_rng(0)
    words = ["amber", "birch", "cold", "dune", "ember", "fjord", "gale", "harbour"]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, int(rng.integers(5, 400))))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "amber dune")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], 0) for r in rows] + [(5000, 1, 0), (None, 1, 0), (901, None, 0)], "doc_id long, quality int, text int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    unseen = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1]
    assert np.mean([(scores[i] >= 0.5) == good for i, _, good in unseen]) > 0.95
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and 150 < kept.count() < 250


def test_chunks_cover_every_byte():
    for size in (0, 1, 1023, 1024, 1025, 5000):
        chunks = quality.chunked(bytes(range(256)) * 20 if size == 5120 else b"a" * size)
        assert sum((c != quality.PAD).sum() for c in chunks) >= size
        assert len(chunks) == max(1, -(-(size - 128) // 896))


def test_classifier_without_usable_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score(odd_docs, quality.fit(odd_docs, labels)).collect()} == {0.5}


def plain_targets(sizes):
    """Share by weight, stop sources at three times their size, reshare the excess."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        level = rest / max(1, sum(weight[s] for s in order if s not in full))
        over = {s for s in order if s not in full and weight[s] * level > 3 * sizes[s] + 1e-9}
        if not over:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(1)
    sources = ["a", "b", None, "ü", "z", "tiny", "none"]
    rows = [(i, " ".join("w" * int(rng.integers(1, 60))), sources[i % 5]) for i in range(600)]
    rows += [(1000, "one two", "tiny"), (1001, "", "none"), (1002, None, "none"), (1003, "a b c", "a"), (1003, "a b c", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, target int")
    got = mixing.mix(mixing.sized(docs)).select("doc.doc_id", F_source(), "size", "target", "source_size", "repeats").collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert 0 <= r.repeats <= 3 and r.source_size == sizes[r.origin]
        assert r.target == pytest.approx(want[r.origin])
        taken[r.origin] += r.repeats * r.size
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixed(docs.limit(0)).count() == 0


def F_source():
    from pyspark.sql import functions as F

    return F.col("doc.source").alias("origin")


def test_fill_is_exact_where_a_sum_exists():
    rng = np.random.default_rng(5)
    for _ in range(200):
        sizes = np.unique(rng.integers(1, 40, 6))
        counts = rng.integers(1, 9, len(sizes))
        wanted = rng.integers(0, counts + 1)
        budget = int((wanted * sizes).sum())
        if budget < (sizes * counts).sum():
            taken = mixing.fill(sizes, counts, budget)
            assert (taken >= 0).all() and (taken <= counts).all()
            assert budget - 40 <= (taken * sizes).sum() <= budget


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


def test_bpe_equals_tiktoken(odd_docs, ranks):
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.round_trips(odd_docs, ranks, with_ids=True).collect()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    for row in got:
        ids = plain.encode_ordinary(texts[row.doc_id])
        assert list(row.ids) == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_long_words_merge_like_short_ones(ranks):
    codec = bpe.Codec(ranks)
    words = [b"thththononouinwh" * 3, b"x" * 97, "Übergrößenträger".encode() * 4, bytes(range(200, 250))]
    assert [codec.merge_long(w) for w in words] == codec.encode(words)
    assert codec.decode(codec.encode(words)) == words


@pytest.fixture
def pages(spark):
    body = "<p>" + "lorem ipsum " * 200 + "</p>"
    rows = [(1, "http://a.test/x y", body), (2, None, body), (7, "http://b.test/%20é", body), (3, "u", "<p>short</p>"), (4, "u", "<p>short</p>"), (5, "u", None), (6, "u", ""), (-8, "u", "é" * 900)]
    return spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, digest string")


def test_archives_round_trip(pages):
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages)).collect()}
    for row in pages.collect():
        payload, record = (row.html or "").encode(), got[row.page_id]
        revisit = row.page_id in (1, 2)
        assert (record.record_type, record.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert (record.url, record.payload_bytes, record.payload_digest) == (row.url, len(payload), hashlib.sha1(payload).hexdigest())
        assert record.payload == (None if revisit else payload)
    assert len(got) == pages.count()
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_archives_of_pages_with_missing_and_repeated_ids(spark):
    big, other = "a" * 1200, "b" * 1200
    rows = [(None, big), (None, "short"), (5, big), (5, other), (9, big), (9, big), (None, "c" * 1200), (None, "c" * 1200)]
    pages = spark.createDataFrame([(i, "u", html) for i, html in rows], "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages)).collect()
    digest = {hashlib.sha1(html.encode()).hexdigest(): html[0] for _, html in rows}
    got = sorted((r.page_id or 0, digest[r.payload_digest], r.record_type, r.refers_to or 0) for r in records)
    assert got == [
        (0, "a", "revisit", 9), (0, "c", "response", 0), (0, "c", "response", 0), (0, "s", "response", 0),
        (5, "a", "revisit", 9), (5, "b", "response", 0), (9, "a", "response", 0), (9, "a", "response", 0),
    ]


def test_damaged_archive_is_refused(scratch):
    archive = warc.ArchiveWriter(scratch)
    payload = b"made up for this test"
    archive.add(warc.encode_record(1, "u", payload, hashlib.sha1(payload).hexdigest(), None))
    archive.add(warc.encode_record(2, "u", payload, hashlib.sha1(b"other").hexdigest(), None))  # a wrong digest, on purpose
    archive.close()
    records = warc.read_archive(archive.path)
    assert next(records)[-1] == payload
    with pytest.raises(warc.BadRecord):
        next(records)
    cut = archive.path + ".cut"
    with open(archive.path, "rb") as whole, open(cut, "wb") as part:
        part.write(whole.read()[:-5])
    with pytest.raises(warc.BadRecord):
        list(warc.read_archive(cut))
