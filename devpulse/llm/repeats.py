"""Remove passages that already stand in an earlier document, by suffix arrays.

Any repeat of 50 bytes contains an anchor: the 20-byte string with the smallest hash
among those in it.  Anchors that occur in several documents are found first.  Their
surroundings are then gathered by anchor, and an enhanced suffix array over them gives
the tree of common-prefix intervals.  An interval whose occurrences differ in the byte
before them is a maximal repeat, and is reported with all of its occurrences.

Documents are dealt into chunks once.  The steps exchange packed arrays between chunks
and buckets of hashes, and a string that many documents share travels once a chunk.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.llm.common import read

MIN_BYTES = 50
ANCHOR = 20
REACH = MIN_BYTES - ANCHOR  # how far before an anchor a repeat that needs it can start
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 1 << 20
LOW = np.uint64(16)  # bits of a hash not sent; a chance match only costs a look
NO_ID = (1 << 63) - 1
TABLE = np.random.default_rng(23).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position, built from halves."""
    whole, done = None, 0
    part, width = TABLE[text], 1
    while True:
        if size & width:
            if whole is None:
                whole = part[: len(text) - width + 1]
            else:
                count = len(text) - done - width + 1
                whole = whole[:count] * np.uint64(pow(BASE, width, 1 << 64)) + part[done : done + count]
            done += width
        if done == size:
            break
        part = part[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
        width *= 2
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ (whole >> np.uint64(32))


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; every 50-byte window holds one."""
    if len(text) < MIN_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = gram_hashes(text, ANCHOR)
    lowest = np.pad(sliding(hashes, REACH + 1, np.minimum), REACH)
    at = np.flatnonzero(sliding(lowest, REACH + 1, np.maximum) == hashes)
    return at, hashes[at] * np.uint64(BASE)  # anchors have small hashes; spread them again


def chunk_anchors(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all anchors in a chunk: document, position and hash."""
    found = [anchors(t) for t in texts]
    doc = np.repeat(np.arange(len(texts)), [len(at) for at, _ in found])
    return doc, np.concatenate([at for at, _ in found]), np.concatenate([h for _, h in found])


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many bytes each sorted row shares with the one before it."""
    same = rows[1:] == rows[:-1]
    return np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))


def intervals(prefix: list[int], left: list[int], ids: list[int]) -> list[tuple[int, int, int, int]]:
    """Scan the common-prefix intervals of a suffix array with a stack.

    ``prefix[i]`` is what suffix i shares with suffix i - 1, ``left`` the byte before each
    suffix (negative: unknown) and ``ids`` its document.  Returns the left-diverse
    intervals of at least 50 bytes: first, end, length, smallest document.
    """
    found = []
    stack: list[list[int]] = []  # length, first, left byte or -1 when they differ, smallest document
    for i in range(1, len(ids) + 1):
        length = prefix[i] if i < len(ids) else 0
        first, byte, low = i - 1, left[i - 1], ids[i - 1]
        while stack and stack[-1][0] > length:
            size, first, other, least = stack.pop()
            byte = byte if byte == other else -1
            low = low if low < least else least
            if byte < 0:
                found.append((first, i, size, low))
        if length >= MIN_BYTES:
            if stack and stack[-1][0] == length:
                top = stack[-1]
                top[2] = byte if byte == top[2] else -1
                top[3] = min(top[3], low)
            else:
                stack.append([length, first, byte, low])
    return found


def maximal_repeats(text: np.ndarray, ends: np.ndarray, owner: np.ndarray, ids: np.ndarray) -> tuple:
    """Maximal repeats among extracts, with all occurrences.

    ``text`` holds the extracts one after the other, up to ``ends``.  ``ids[owner[i]]``
    is the document of extract i.  Returns the intervals and, in the suffix array's
    order, each suffix's extract and offset.
    """
    sizes = np.diff(ends, prepend=0)
    counts = sizes - MIN_BYTES + 1
    extract = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(extract)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (ends - sizes)[extract] + offset
    # Suffixes that share 50 bytes with none in another document can't repeat.
    order = np.argsort(hashes := gram_hashes(text, MIN_BYTES)[start])
    hashes, extract, offset, start = hashes[order], extract[order], offset[order], start[order]
    left = np.where(offset > 0, text[start - 1].astype(np.int64), -1 - extract)
    head = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    doc = ids[owner[extract]]
    several = np.minimum.reduceat(doc, head) != np.maximum.reduceat(doc, head)
    # If the same byte precedes all of them, the longer repeat to the left is reported.
    diverse = np.minimum.reduceat(left, head) != np.maximum.reduceat(left, head)
    kept = np.repeat(several & diverse, np.diff(np.append(head, len(hashes))))
    extract, offset, start, left, doc = (x[kept] for x in (extract, offset, start, left, doc))
    width = int(sizes.max())
    rows = np.zeros((len(start), -(-width // 8) * 8), np.uint8)
    room = sizes[extract] - offset
    padded = np.pad(text, (0, width))
    for i in range(width):
        rows[:, i] = np.where(i < room, padded[start + i], 0)
    order = np.lexsort(rows.view(">u8").T[::-1])
    rows, room = rows[order], room[order]
    prefix = np.zeros(len(order), np.int64)
    if len(order) > 1:
        prefix[1:] = np.minimum(common_prefixes(rows), np.minimum(room[1:], room[:-1]))
    found = intervals(prefix.tolist(), np.where(left < 0, -1, left)[order].tolist(), doc[order].tolist())
    return np.array(found, np.int64).reshape(-1, 4), extract[order], offset[order]


def packed(**columns) -> pa.Table:
    return pa.table({k: v if isinstance(v, (pa.Array, np.ndarray)) else pa.array(v) for k, v in columns.items()})


def texts_of(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer((x.as_py() or "").encode(), np.uint8) for x in table.column("text")]


def in_order(table: pa.Table) -> pa.Table:
    """A chunk's rows in one fixed order; each shuffle read may bring them in another.

    Steps name documents by their place, so all of them need the same order.  Rows that
    tie have the same id and text, and lose the same passages.
    """
    return table.sort_by([("id", "ascending"), ("text", "ascending")])


def press(values: np.ndarray) -> bytes:
    """An array for the shuffle: equal bytes of all values side by side, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(planes.tobytes(), 1)


def unpress(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    planes = [np.frombuffer(zstandard.decompress(x.as_py()), np.uint8).reshape(width, -1) for x in column]
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p in planes]


def split_at(keys: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal sorted keys: key, first, end."""
    head = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else []
    return [(int(keys[a]), a, b) for a, b in zip(head, [*head[1:], len(keys)])]


def spans(docs: DataFrame, finish, schema: str | StructType, buckets: int) -> DataFrame:
    """Find the repeats in chunked documents and hand each chunk its spans.

    ``finish(table, doc, start, end)`` gets a chunk and the spans to remove from it.
    """
    narrow = np.uint64(64 - 24)

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> narrow) * np.uint64(buckets) >> np.uint64(24)).astype(np.int32)

    def distinct(table: pa.Table) -> tuple:
        """A chunk's anchors by hash: the distinct ones, and which several documents have."""
        doc, at, hashes = chunk_anchors(texts_of(table))
        order = np.argsort(hashes, kind="stable")
        doc, at, hashes = doc[order], at[order], hashes[order]
        head = np.flatnonzero(np.concatenate((np.ones(min(1, len(hashes)), bool), hashes[1:] != hashes[:-1])))
        several = np.minimum.reduceat(doc, head) != np.maximum.reduceat(doc, head) if len(head) else np.zeros(0, bool)
        return doc, at, hashes, head, several

    def send_hashes(table: pa.Table) -> pa.Table:
        _, _, hashes, head, several = distinct(table)
        keys, chunk = hashes[head], table.column("chunk")[0].as_py()
        runs = split_at(bucket_of(keys))
        return packed(
            bucket=pa.array([k for k, _, _ in runs], pa.int32()),
            chunk=pa.array([chunk] * len(runs), pa.int32()),
            hashes=pa.array([press(np.diff(keys[a:b] >> LOW, prepend=np.uint64(0))) for _, a, b in runs], pa.binary()),
            several=pa.array([np.packbits(several[a:b]).tobytes() for _, a, b in runs], pa.binary()),
        )

    def find_shared(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(h, dtype=np.uint64) for h in unpress(table.column("hashes"), np.uint64)]
        several = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(h)) for x, h in zip(table.column("several"), hashes)]
        every, shared = np.concatenate(hashes), np.concatenate(several).astype(bool)
        order = np.argsort(every)
        twin = every[order][1:] == every[order][:-1]
        shared[order[1:][twin]] = shared[order[:-1][twin]] = True
        # A hash in several chunks is shared in all of them; one within a chunk is marked already.
        parts = np.split(shared, np.cumsum([len(h) for h in hashes])[:-1])
        return packed(chunk=table.column("chunk").combine_chunks(), bucket=table.column("bucket").combine_chunks(), shared=pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()))

    def send_extracts(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return extracts.empty_table()
        table = in_order(table)
        texts = texts_of(table)
        doc, at, hashes, head, _ = distinct(table)
        answers = answers.sort_by("bucket")
        sizes = [b - a for _, a, b in split_at(bucket_of(hashes[head]))]
        flags = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n) for x, n in zip(answers.column("shared"), sizes)]
        shared = np.repeat(np.concatenate(flags).astype(bool), np.diff(np.append(head, len(hashes))))
        doc, at, hashes = doc[shared], at[shared], hashes[shared]
        ids, chunk, rows = table.column("id").to_numpy(), table.column("chunk")[0].as_py(), []
        for bucket, a, b in split_at(bucket_of(hashes)):
            known: dict[bytes, int] = {}
            start = np.maximum(at[a:b] - REACH, 0)
            which = [known.setdefault(texts[d][s : p + MIN_BYTES].tobytes(), len(known)) for d, s, p in zip(doc[a:b], start, at[a:b])]
            lengths = np.array([len(x) for x in known], np.uint8)
            arrays = (np.frombuffer(b"".join(known), np.uint8), lengths, np.array(which, np.uint32), doc[a:b].astype(np.uint32), ids[doc[a:b]], start.astype(np.int64))
            rows.append((bucket, chunk, *map(press, arrays)))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), extracts)], schema=extracts) if rows else extracts.empty_table()

    def find_repeats(table: pa.Table) -> pa.Table:
        get = lambda name, kind: unpress(table.column(name), kind)
        lengths, which, doc, ids, start = (get(n, k) for n, k in (("lengths", np.uint8), ("which", np.uint32), ("doc", np.uint32), ("ids", np.int64), ("start", np.int64)))
        base = np.cumsum([0, *map(len, lengths)])
        which = np.concatenate([w + b for w, b in zip(which, base)])
        chunk = np.repeat(table.column("chunk").to_numpy(), [len(d) for d in doc])
        doc, ids, start = map(np.concatenate, (doc, ids, start))
        text = np.concatenate(get("extracts", np.uint8))
        ends = np.cumsum(np.concatenate(lengths), dtype=np.int64)
        # One suffix stands for all documents that share an extract within a chunk; those
        # after the first of them repeat it whole.
        first = np.full(len(ends), NO_ID)
        np.minimum.at(first, which, ids)
        found, extract, offset = maximal_repeats(text, ends, np.arange(len(ends)), first)
        size = np.diff(ends, prepend=0)
        covers = [(which[late], np.zeros(late.sum(), np.int64), size[which[late]], ids[late], doc[late], chunk[late], start[late]) for late in [ids > first[which]]]
        # The longest repeat that each suffix starts and an earlier document has.
        best = np.zeros(len(extract), np.int64)
        count = found[:, 1] - found[:, 0]
        total = np.cumsum(count)
        edges = np.unique(np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, 500000)))
        for part, many in zip(np.split(found, edges[1:]), np.split(count, edges[1:])):
            member = np.arange(many.sum()) + np.repeat(part[:, 0] - np.cumsum(many) + many, many)
            later = first[extract[member]] > np.repeat(part[:, 3], many)
            np.maximum.at(best, member[later], np.repeat(part[:, 2], many)[later])
        member = np.flatnonzero(best)
        # It goes from the first documents that hold the suffix's extract; later ones lose it whole.
        leads = np.flatnonzero(ids == first[which])
        order = leads[np.argsort(which[leads], kind="stable")]
        begin = np.searchsorted(which[order], np.arange(len(ends) + 1))
        held = begin[extract[member] + 1] - begin[extract[member]]
        at = order[np.arange(held.sum()) + np.repeat(begin[extract[member]] - np.cumsum(held) + held, held)]
        member = np.repeat(member, held)
        covers.append((which[at], offset[member], best[member], ids[at], doc[at], chunk[at], start[at]))
        _, offset, length, _, doc, chunk, start = (np.concatenate(c) for c in zip(*covers))
        order = np.lexsort((start + offset, doc, chunk))
        doc, chunk, begin, end = doc[order], chunk[order], (start + offset)[order], (start + offset + length)[order]
        runs = split_at(chunk)
        merged = [merge(doc[a:b].astype(np.int64), begin[a:b], end[a:b]) for _, a, b in runs]
        return packed(chunk=pa.array([k for k, _, _ in runs], pa.int32()), **{n: pa.array([m[i].tobytes() for m in merged], pa.binary()) for i, n in enumerate(("docs", "begins", "ends"))})

    def hand_over(table: pa.Table, found: pa.Table) -> pa.Table:
        doc, begin, end = (np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in found.column(c)] or [np.zeros(0, np.int64)]) for c in ("docs", "begins", "ends"))
        order = np.lexsort((begin, doc))
        return finish(in_order(table), *merge(doc[order], begin[order], end[order]))

    extracts = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), *[(n, pa.binary()) for n in ("extracts", "lengths", "which", "doc", "ids", "start")]])
    # The same exchange of the texts feeds all three steps that read them.
    chunks = docs.groupBy("chunk")
    hashes = chunks.applyInArrow(send_hashes, "bucket int, chunk int, hashes binary, several binary")
    shared = hashes.groupBy("bucket").applyInArrow(find_shared, "chunk int, bucket int, shared binary")
    sent = docs.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        send_extracts, "bucket int, chunk int, extracts binary, lengths binary, which binary, doc binary, ids binary, start binary"
    )
    repeats = sent.groupBy("bucket").applyInArrow(find_repeats, "chunk int, docs binary, begins binary, ends binary")
    return docs.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(hand_over, schema)


def merge(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite sorted spans of the same document that touch or overlap."""
    if not len(doc):
        return doc, begin, end
    wide = int(end.max()) + 2
    reach = np.maximum.accumulate(doc * wide + end)
    new = np.concatenate(([True], (doc * wide + begin)[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)
    return doc[new], begin[new], reach[last] - doc[new] * wide


def chunked(docs: DataFrame) -> tuple[DataFrame, int]:
    """Documents with their chunk, and a number of buckets for their anchors.

    ``rest`` holds the columns besides ``text``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // CHUNK_BYTES))
    rest = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    key = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(count)).cast("int")
    known = docs.select(key.alias("chunk"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text", rest.alias("rest"))
    return known, max(count, -(-size // BUCKET_BYTES))


def pieces(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """What remains of a text without the spans."""
    return b"".join(text[a:b].tobytes() for a, b in zip([0, *ends], [*begins, len(text)]))


def each_text(table: pa.Table, doc: np.ndarray, begin: np.ndarray, end: np.ndarray):
    bounds = np.searchsorted(doc, np.arange(len(table) + 1))
    for i, text in enumerate(texts_of(table)):
        some = slice(bounds[i], bounds[i + 1])
        yield text, begin[some], end[some]


def removals(docs: DataFrame) -> DataFrame:
    """What deduplication removes from each text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    A byte goes if it is covered by 50 bytes that also start in a document with a
    smaller ``doc_id``.  Texts are UTF-8 bytes, null ones empty.  A null ``doc_id``
    counts as the largest, and rows with equal ids don't take from each other.
    ``spans`` lists the first and end byte of each removed run.
    """

    def finish(table: pa.Table, doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
        rows = [
            (len(t), int((b - a).sum()), len(a), hashlib.sha256(pieces(t, a, b)).hexdigest(), np.stack([a, b], axis=1).tolist())
            for t, a, b in each_text(table, doc, begin, end)
        ]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64()))]
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        return pa.table([table.column("id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    known, buckets = chunked(docs.select("doc_id", "text"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>"
    return spans(known, finish, schema, buckets).withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; no row is dropped.

    A character that a cut splits goes too.
    """

    def finish(table: pa.Table, doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
        kept = [pieces(t, a, b).decode(errors="ignore") for t, a, b in each_text(table, doc, begin, end)]
        texts = [k if x.is_valid else None for k, x in zip(kept, table.column("text"))]
        return pa.table([pa.array(texts, pa.string()), table.column("rest")], ["text", "rest"])

    known, buckets = chunked(docs)
    out = spans(known, finish, StructType([known.schema["text"], known.schema["rest"]]), buckets)
    return out.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What deduplication removes from all ``documents``."""
    return removals(read(spark, folder, "documents")).drop("spans")
