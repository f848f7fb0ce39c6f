"""MinHash fingerprints of documents, and near duplicates found with them.

A fingerprint keeps, for each of 64 universal hash functions, the smallest value over
a text's five-word shingles.  The share of equal entries estimates the Jaccard
similarity of two texts' shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.common import components, read, saved

SHINGLE_WORDS = 5
HASHES = 64
BANDS = 16
MIN_SIMILARITY = 0.8
PARTNERS = 3
BLOCK, OVERLAP = 1024, 256
EMPTY = np.full(HASHES, 0xFFFFFFFF, np.uint32)
# h(x) = (a * x + b) >> 32 on 64-bit words is a universal family for 32-bit x.
MULTIPLY, ADD = np.random.default_rng(5).integers(0, 1 << 63, (2, HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """32-bit hashes of a text's shingles; a shorter text is one shingle, an empty one none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    starts = np.concatenate(([0], ends[: count - 1])).tolist()
    digest = xxhash.xxh32_intdigest
    return np.array([digest(joined[a:b]) for a, b in zip(starts, (ends[-count:] - 1).tolist())], np.uint64)


def signature(text: str | None) -> np.ndarray:
    hashed, lowest = shingles(text), EMPTY
    for at in range(0, len(hashed), 2048):
        values = (MULTIPLY * hashed[at : at + 2048] + ADD) >> np.uint64(32)
        lowest = np.minimum(lowest, values.min(axis=1).astype(np.uint32))
    return lowest


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def in_order(docs: DataFrame) -> DataFrame:
    """Partitions of descending ``doc_id``, each followed by the row that comes next.

    The table is cut at quantiles of the ids.  A partition's first row is also sent to
    the end of the one before it, marked ``guest``; the very first follows the very last.
    Texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"))
    cuts = sorted(set(ids.select(F.col("id").cast("double")).approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    bounds = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    place = F.size(F.filter(bounds, lambda c: c > F.col("id").cast("double"))).alias("part")
    heads = ids.groupBy(place).agg(F.max("id").alias("head"))  # one row per partition
    turn = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(turn), F.max("part").over(Window.partitionBy()))
    heads = heads.select(F.col("head"), before.alias("host"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), "doc_id", "text")
    rows = rows.join(F.broadcast(heads), F.col("id") == F.col("head"), "left").withColumn("part", place)
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))
    seats = F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest))).alias("seat")
    dealt = rows.select("id", "doc_id", "text", seats).select("seat.*", "id", "doc_id", "text").repartitionById(parts, "part")
    return dealt.sortWithinPartitions("guest", F.desc("id"), F.xxhash64("text")).select("guest", "doc_id", "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy, and compare it with the copy and the next text.

    The next document is the one with the next smaller ``doc_id``.  Null texts count as
    empty; two texts without words are alike, and unlike any other.  Rows that share a
    ``doc_id`` follow each other in the order of a hash of their texts, and a null
    ``doc_id`` comes last.  Other columns are ignored.
    """
    import hashlib

    def row(doc_id: int, text: str, own: np.ndarray, other: str, next_print: np.ndarray) -> tuple:
        copy = edited(text, other)
        changed = signature(copy)
        digest = hashlib.sha256(copy.encode()).hexdigest()
        hexed = [x.astype(">u4").tobytes().hex() for x in (own, changed)]
        return doc_id, len(text), digest, *hexed, likeness(own, changed), likeness(own, next_print)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for guest, doc_id, text in zip(*(batch.column(c) for c in ("guest", "doc_id", "text"))):
                text = text.as_py() or ""
                if last is not None or not guest.as_py():
                    own = signature(text)
                    if last is not None:
                        rows.append(row(*last, text, own))
                    last = None if guest.as_py() else (doc_id.as_py(), text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs).mapInArrow(run, schema)


def likest_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each node with the likest ones before it in its band, ``node`` and ``other``.

    Rows come sorted by band.  A row sees those before it in its block of rows and the
    end of the block before.
    """
    held = None
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK - OVERLAP):
            rows = batch.slice(at, BLOCK - OVERLAP)
            prints = rows.column("print").flatten().to_numpy().reshape(-1, HASHES)
            new = [rows.column(c).to_numpy() for c in ("band", "node")] + [prints]
            known = 0 if held is None else len(held[0])
            band, node, prints = new if held is None else [np.concatenate(both) for both in zip(held, new)]
            equal = np.zeros((len(band) - known, len(band)), np.int16)
            for column in np.ascontiguousarray(prints.T):
                equal += column[known:, None] == column
            place = np.arange(len(band))
            equal[(band[known:, None] != band) | (place[known:, None] <= place)] = 0
            for _ in range(PARTNERS):
                best = equal.argmax(axis=1)
                line = np.arange(len(best))
                found = equal[line, best] > 0
                equal[line, best] = 0
                yield pa.RecordBatch.from_arrays([pa.array(node[known:][found]), pa.array(node[best[found]])], ["node", "other"])
            held = [x[-OVERLAP:] for x in (band, node, prints)]


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable over verified similar texts.

    Documents with equal fingerprints are one node.  Nodes that share one of 16 bands of
    their fingerprint are compared by their fingerprints in blocks.  Each is paired with the
    band's smallest node and with the ``PARTNERS`` likest ones before it, so a band shared by
    very many texts gives a few pairs a text, not all of them.  The Jaccard similarity of each
    pair's shingles is then computed exactly.  Null texts count as empty, repeated rows get
    the same component, and rows with a null ``doc_id`` link nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() for x in batch.column("text")]
            prints = pa.array([signature(t).view(np.int32) for t in texts], pa.list_(pa.int32()))
            sets = pa.array([np.unique(shingles(t)).astype(np.int64) for t in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints, sets], ["doc_id", "print", "shingles"])

    prints = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print array<int>, shingles array<long>"), "prints")
    key = F.struct(F.xxhash64("print").alias("x"), F.xxhash64(F.lit(1), "print").alias("y")).alias("twin")
    nodes = saved(prints.groupBy(key).agg(F.min("doc_id").alias("node"), F.first("print").alias("print"), F.first("shingles").alias("shingles")), "nodes")
    width = HASHES // BANDS
    bands = [F.xxhash64(F.lit(i), F.slice("print", i * width + 1, width)) for i in range(BANDS)]
    # A band's nodes are put in the order of the next two bands, so that like ones are close.
    places = F.array(*[F.struct(*[bands[(i + n) % BANDS].alias(c) for n, c in enumerate(("band", "next", "after"))]) for i in range(BANDS)])
    banded = saved(nodes.where("node is not null").select(F.explode(places).alias("place"), "node").select("place.*", "node"), "bands")
    lowest = saved(banded.groupBy("band").agg(F.min("node").alias("other"), F.count("*").alias("n")).where("n > 1"), "lowest")
    shared = saved(banded.join(lowest, "band"), "shared")
    order = ["band", "next", "after", "node"]
    # Ranges of the order, not bands, are dealt to tasks, so a very common band is split.
    dealt = shared.join(nodes.select("node", "print"), "node").repartitionByRange(*order).sortWithinPartitions(*order)
    close = dealt.select("band", "node", "print").mapInArrow(likest_before, "node long, other long")
    pairs = saved(shared.select("node", "other").union(close).where("node <> other").distinct(), "pairs")
    sets = nodes.select("node", "shingles")
    both = pairs.join(sets, "node").join(sets.select(F.col("node").alias("other"), F.col("shingles").alias("others")), "other")
    common = F.size(F.array_intersect("shingles", "others"))
    alike = common >= min_similarity * (F.size("shingles") + F.size("others") - common)
    found = components(both.where(alike).select(F.col("node").alias("a"), F.col("other").alias("b")))
    labels = saved(nodes.join(found, "node", "left").select("twin", F.coalesce("component", "node").alias("component_id")), "labels")
    return prints.select("doc_id", key).join(labels, "twin").select("doc_id", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all ``documents`` and an edited copy of each."""
    return fingerprint_edits(read(spark, folder, "documents"))
