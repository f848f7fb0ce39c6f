"""Document quality from a small byte-level convolutional network, in numpy.

Bytes are embedded, learned filters slide over overlapping chunks that cover the
whole text, each filter's largest response in a chunk is kept, and the chunks'
scores are averaged into one probability.  The network is trained on a bounded
sample of labelled rows and is a few kilobytes in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.common import read

PAD = 256
CHUNK = 1024
STEP = 896
WIDTH = 12
STRIDE = 4
DEPTH = 6
FILTERS = 24
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1


@dataclass
class Network:
    embed: np.ndarray  # (257, DEPTH); the last row stands for padding and stays zero
    filters: np.ndarray  # (WIDTH * DEPTH, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    out: np.ndarray  # (FILTERS + 1,), the last entry is the offset

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """The bytes under each filter position: (chunks, positions, WIDTH)."""
        return np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per chunk and filter: the largest response, and the position that gave it."""
        seen = self.embed[self.windows(chunks)].reshape(-1, WIDTH * DEPTH) @ self.filters
        seen = seen.reshape(len(chunks), -1, FILTERS)
        at = seen.argmax(axis=1)
        return np.take_along_axis(seen, at[:, None], axis=1)[:, 0] + self.bias, at

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        top = np.empty((len(chunks), FILTERS), np.float32)
        for i in range(0, len(chunks), 32):
            seen = self.embed[self.windows(chunks[i : i + 32])].reshape(-1, WIDTH * DEPTH) @ self.filters
            top[i : i + 32] = seen.reshape(-1, (CHUNK - WIDTH) // STRIDE + 1, FILTERS).max(axis=1)
        return np.maximum(top + self.bias, 0) @ self.out[:-1] + self.out[-1]


def chunked(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover every byte of a text; the last one is padded."""
    count = max(1, -(-(len(text) - (CHUNK - STEP)) // STEP))
    padded = np.full((count - 1) * STEP + CHUNK, PAD, np.int16)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def train(chunks: np.ndarray, labels: np.ndarray, epochs: int = 6, seed: int = 7) -> Network:
    """Fit the network by Adam on chunks that carry their document's label."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.5, (257, DEPTH)).astype(np.float32),
        rng.normal(0, 0.15, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.append(rng.normal(0, 0.3, FILTERS), 0).astype(np.float32),
    )
    net.embed[PAD] = 0
    if len(chunks) == 0 or labels.min() == labels.max():
        net.out[:] = 0  # nothing to tell apart: every text gets one half, or the only label seen
        net.out[-1] = 0 if len(chunks) == 0 else 4 * (2 * labels[0] - 1)
        return net
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    weights = [net.embed, net.filters, net.bias, net.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(chunks))
        for i in range(0, len(order), 64):
            rows = order[i : i + 64]
            top, at = net.pooled(chunks[rows])
            active = np.maximum(top, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ net.out[:-1] + net.out[-1], -30, 30)))
            error = ((chance - labels[rows]) * share[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * net.out[:-1] * (top > 0)  # (rows, FILTERS)
            under = net.windows(chunks[rows])[np.arange(len(rows))[:, None], at]  # (rows, FILTERS, WIDTH)
            inputs = net.embed[under].reshape(len(rows), FILTERS, -1)
            grads = [np.zeros_like(net.embed), np.einsum("rfi,rf->if", inputs, back), back.sum(0)]
            np.add.at(grads[0], under, (back[:, :, None] * net.filters.T).reshape(*under.shape, DEPTH))
            grads[0][PAD] = 0
            grads.append(np.append(error @ active, error.sum()).astype(np.float32))
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def held_out(doc_id: str = "doc_id"):
    """Rows never used for training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4000, excerpts: int = 2) -> Network:
    """Train on at most ``max_rows`` labelled documents outside the held-out third.

    The rows are those with the smallest hashes of their ids.  From each, the driver
    receives ``excerpts`` pieces of one chunk each, so what it holds is bounded however
    long the texts are.  Rows without a label or a text are not used.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("label_id"), F.col("quality").cast("int").alias("quality"))
        .where(F.col("quality").isin(0, 1) & F.col("label_id").isNotNull() & ~held_out("label_id"))
        .orderBy(F.xxhash64("label_id"), "label_id", "quality")
        .limit(max_rows)
    )
    room = F.greatest(F.length("text") - CHUNK, F.lit(0)) + 1
    pieces = [F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit(i)), room) + 1).cast("int"), CHUNK) for i in range(excerpts)]
    rows = (
        docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))  # at most max_rows rows
        .where("text is not null")
        .select("doc_id", "quality", F.array(*pieces).alias("pieces"))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.pieces))
    chunks = [(chunked(p.encode())[0], r.quality) for r in rows for p in dict.fromkeys(r.pieces)]
    return train(np.array([c for c, _ in chunks], np.int16).reshape(-1, CHUNK), np.array([q for _, q in chunks], np.int64))


def scores(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability that each whole text is good; null texts count as empty."""
    found: list[np.ndarray] = []
    waiting: list[np.ndarray] = []
    size = 0
    for i, text in enumerate(texts, 1):
        waiting.append(chunked((text.as_py() or "").encode()))
        size += len(waiting[-1])
        if size >= 512 or i == len(texts):
            sizes = np.array([len(t) for t in waiting])
            logits = net.logits(np.concatenate(waiting)).astype(np.float64)
            found.append(np.add.reduceat(logits, np.cumsum(sizes) - sizes) / sizes)
            waiting, size = [], 0
    return 1 / (1 + np.exp(-np.clip(np.concatenate(found or [np.zeros(0)]), -30, 30)))


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) over all bytes of every text.

    Null texts count as empty, and an empty text is scored like a chunk of padding.
    Every row gets a score, repeated ones the same.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(scores(net, batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents`` with a network fitted to ``labels.quality``."""
    docs = read(spark, folder, "documents")
    net = fit(docs, read(spark, folder, "labels"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score(docs, net).select("doc_id", held_out().alias("held_out"), "score", predicted)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their own columns."""
    net = fit(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(net, batch.column("text")) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
