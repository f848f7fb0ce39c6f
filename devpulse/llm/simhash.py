"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  If two fingerprints differ in at most ``2r + 1`` bits,
one of their two 32-bit halves differs in at most ``r`` bits.  Every distinct
fingerprint is therefore stored under each half and under every value close to
it, so that two such fingerprints meet under a common value.  Those that meet are
compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.common import BLOCK_ROWS, chosen, components, key_groups, numbered, read, saved

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
HALF = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    count = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: count - 1])).tolist()
    stops = (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def ball(bits: int, radius: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``radius`` of them set."""
    return [sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(bits), r)]


def spanning_links(prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the same nodes as all links among ``prints`` do.

    A node that was reached is not compared again, so a dense group costs little
    more than one pass over it, and no list of all its pairs is made.
    """
    links = []
    left = np.arange(len(prints))
    while left.size > 1:
        front, left = [left[0]], left[1:]
        while front and left.size:
            x = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[x]) <= max_distance
            if near.any():
                hit = left[near]
                links.append((np.full(hit.size, nodes[x]), nodes[hit]))
                front.extend(hit)
                left = left[~near]
    return links


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between nodes whose fingerprints differ in at most ``max_distance`` bits.

    ``prints`` has one row ``(fp, node)`` for each distinct fingerprint.  The links
    connect exactly what all such pairs connect, but not every pair is listed.
    """
    # Both sides of a pair are moved, so each needs half the distance of a half.
    masks = ball(HALF, (max_distance // 2 + 1) // 2)
    low, high = F.col("fp").bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned("fp", HALF)
    keys = [low.bitwiseXOR(F.lit(m)) for m in masks] + [high.bitwiseXOR(F.lit(m | 1 << HALF)) for m in masks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, "key"):
            key, fp, node = (table.column(c).to_numpy() for c in ("key", "fp", "node"))
            starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            sizes = np.diff(np.append(starts, key.size))
            two = starts[sizes == 2]
            two = two[np.bitwise_count((fp[two] ^ fp[two + 1]).view(np.uint64)) <= max_distance]
            links = [(node[two], node[two + 1])]
            for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                links += spanning_links(fp[at : at + size].view(np.uint64), node[at : at + size], max_distance)
            a, b = (np.concatenate(x) for x in zip(*links))
            pairs = np.unique(np.stack([a, b], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    probes = prints.select(F.explode(F.array(*keys)).alias("key"), "fp", "node")
    return probes.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_distance`` bits.  Null texts count as
    empty; texts without words all have fingerprint zero.  Repeated rows stay and
    get the same component.  A null ``doc_id`` never becomes a component's id unless
    all of its documents have none.  Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one node, so exact copies never meet in one task.
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "nodes")
    found = components(near_links(nodes.where("node is not null"), max_distance))
    labels = saved(
        nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")), "labels"
    )
    return prints.join(labels, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component exactly one row stays.

    It is one with the smallest ``doc_id``; a null ``doc_id`` counts as the largest.
    """
    # Numbers tell apart rows that share an id or have none.
    rows = numbered(docs, "rows")
    row = F.col("block") * BLOCK_ROWS + F.col("at")
    found = near_duplicates(rows.select(row.alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    doc_id = F.col("doc.doc_id").cast("long")
    ranked = rows.select(row.alias("row"), F.struct(doc_id.isNull().alias("none"), doc_id.alias("id"), "block", "at").alias("rank"))
    kept = found.join(ranked, "row").groupBy("component_id").agg(F.min("rank").alias("first"))
    return chosen(rows, kept.select("first.block", "first.at", F.lit(1).alias("n")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicates(read(spark, folder, "documents"))
