"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts words and word pairs.  The model is a set of sorted arrays, each in
pieces of equal key range: word hashes with their counts, and pairs of word numbers
with theirs.  They lie in the shared folder, and workers map them into memory, so no
worker holds the model and its size may grow with the corpus.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.common import mounted_dir, read, saved

START, END = np.uint64(1), np.uint64(2)  # stand before and after every text
PART_BYTES = 6 << 20
FREQUENT = 2000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def tokens(self, text: str | None) -> np.ndarray:
        """START, the hashes of a text's words, and END."""
        words = (text or "").encode().lower().split()
        return np.concatenate(([START], np.fromiter(map(self.__getitem__, words), np.uint64, len(words)), [END]))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of a few megabytes of text, their tokens end to end, and where each row starts."""
    known = WordHashes()
    for batch in batches:
        found, size, first = [], 0, 0
        for i, text in enumerate(batch.column("text"), 1):
            found.append(known.tokens(text.as_py()))
            size += len(found[-1]) * 8
            if size >= PART_BYTES or i == batch.num_rows:
                starts = np.cumsum([0, *map(len, found[:-1])])
                yield batch.slice(first, i - first), np.concatenate(found), starts
                found, size, first = [], 0, i
        if len(known) > 400000:
            known.clear()  # words are hashed anew; this only bounds memory


def write_array(path: str, values: np.ndarray) -> None:
    """Write under a name of its own first, so a repeated task never leaves half a file."""
    part = f"{path}.{uuid.uuid4().hex}"
    values.tofile(part)
    os.replace(part, path)


@dataclass
class Pieces:
    """A mapping from sorted 64-bit keys to their places, in files of equal key range."""

    folder: str
    sizes: list[int]

    def __post_init__(self):
        self.base = np.cumsum([0, *self.sizes])
        self.open: dict[tuple[str, int], np.ndarray] = {}

    def __getstate__(self):
        return {"folder": self.folder, "sizes": self.sizes}

    def __setstate__(self, state):
        self.__init__(**state)

    def piece(self, name: str, kind: type, i: int) -> np.ndarray:
        if (name, i) not in self.open:
            self.open[name, i] = np.memmap(f"{self.folder}/{name}-{i}", kind, "r") if self.sizes[i] else np.zeros(0, kind)
        return self.open[name, i]

    def find(self, keys: np.ndarray, where: np.ndarray) -> np.ndarray:
        """The place of each key, or -1; ``where`` is the piece each key belongs to."""
        order = np.lexsort((keys, where))
        edges = np.searchsorted(where[order], np.arange(len(self.sizes) + 1))
        out = np.full(len(keys), -1, np.int64)
        for i in np.flatnonzero(np.diff(edges)):
            if self.sizes[i]:
                some = order[edges[i] : edges[i + 1]]
                stored = self.piece("keys", np.uint64, i)
                at = np.minimum(np.searchsorted(stored, keys[some]), len(stored) - 1)
                out[some] = np.where(stored[at] == keys[some], at + self.base[i], -1)
        return out

    def take(self, name: str, kind: type, places: np.ndarray) -> np.ndarray:
        """The values of array ``name`` at places, 0 where the place is -1."""
        out = np.zeros(len(places), kind)
        order = np.argsort(places)
        edges = np.searchsorted(places[order], self.base)
        for i in np.flatnonzero(np.diff(edges)):
            some = order[edges[i] : edges[i + 1]]
            out[some] = self.piece(name, kind, i)[places[some] - self.base[i]]
        return out


def spread(keys: np.ndarray, count: int) -> np.ndarray:
    """A piece for each key by its upper bits, after mixing."""
    return ((((keys * MIX) ^ (keys >> np.uint64(29))) * MIX >> np.uint64(40)) * np.uint64(count) >> np.uint64(24)).astype(np.int64)


def pair_piece(first: np.ndarray, pairs: np.ndarray, frequent: np.ndarray, count: int) -> np.ndarray:
    """Pairs stay with their first word, unless that word is frequent and would fill a piece."""
    return spread(np.where(frequent, pairs, first.astype(np.uint64)), count)


def discounts(n: list[int]) -> list[float]:
    """What to take off counts of 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if min(n) <= 0:
        return [0.5, 0.75, 0.9]  # too little text for estimates
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.0), i + 1.0) for i in range(3)]


@dataclass
class Model:
    words: Pieces
    pairs: Pieces
    tokens: int  # in the training texts, ends included
    vocabulary: int
    kinds: int  # distinct pairs
    pair_discounts: list[float]
    word_discounts: list[float]
    word_backoff: float

    def word_places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, back = np.unique(hashes, return_inverse=True)
        places = self.words.find(distinct, spread(distinct, len(self.words.sizes)))
        return distinct, places, back

    def logs(self, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token after START: its count, its base and its model log10 probability."""
        _, places, back = self.word_places(tokens)
        count = self.words.take("counts", np.int64, places)
        kinds = self.words.take("kinds", np.int64, places)
        follow = np.stack([self.words.take(f"follow{i}", np.int64, places) for i in (1, 2, 3)])
        cut = np.array([0.0, *self.word_discounts])[np.minimum(kinds, 3)]
        lower = (kinds - cut) / max(self.kinds, 1) + self.word_backoff / (self.vocabulary + 1)
        backoff = np.where(count > 0, np.array(self.pair_discounts) @ follow / np.maximum(count, 1), 1.0)
        here = np.ones(len(tokens), bool)
        here[starts] = False
        second = np.flatnonzero(here)
        a, b = back[second - 1], back[second]
        known = (places[a] >= 0) & (places[b] >= 0)
        pairs = places[a[known]].astype(np.uint64) << np.uint64(32) | places[b[known]].astype(np.uint64)
        distinct, at, again = np.unique(pairs, return_index=True, return_inverse=True)
        first = a[known][at]
        where = pair_piece(places[first], distinct, count[first] > FREQUENT, len(self.pairs.sizes))
        seen = np.zeros(len(second), np.int64)
        seen[known] = self.pairs.take("counts", np.int64, self.pairs.find(distinct, where))[again]
        cut = np.array([0.0, *self.pair_discounts])[np.minimum(seen, 3)]
        chance = (seen - cut) / np.maximum(count[a], 1) + backoff[a] * lower[b]
        base = (count[b] + 1) / (self.tokens + self.vocabulary + 1)
        return count[b], np.log10(base), np.log10(chance)


def train(docs: DataFrame) -> Model:
    """Count all words and pairs of ``text`` and write the model's arrays.

    Null texts count as empty.  An empty table gives a model under which every text has
    probability 1.  More than 4 billion distinct words are refused.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders = [mounted_dir(spark, n) for n in ("words", "pairs")]
    for folder in folders:
        os.makedirs(folder)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in parts(batches):
            word, n = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(spread(word, count)), pa.array(word.view(np.int64)), pa.array(n)], ["piece", "word", "n"])

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is not None:
            piece, word, n = (table.column(c).to_numpy() for c in ("piece", "word", "n"))
            order = np.argsort(word.view(np.uint64))
            write_array(f"{folders[0]}/keys-{piece[0]}", word.view(np.uint64)[order])
            write_array(f"{folders[0]}/counts-{piece[0]}", n[order])
            yield pa.RecordBatch.from_arrays([pa.array(piece[:1]), pa.array([len(n)]), pa.array([n.sum()]), pa.array([n[word == START].sum()])], ["piece", "size", "n", "texts"])

    texts = docs.select("text")
    counted = texts.mapInArrow(count_words, "piece long, word long, n long").groupBy("piece", "word").agg(F.sum("n").alias("n"))
    written = saved(counted.repartitionById(count, F.col("piece").cast("int")).mapInArrow(write_words, "piece long, size long, n long, texts long"), "word-pieces").collect()
    sizes = [0] * count  # one number per partition
    for row in written:
        sizes[row.piece] = row.size
    if sum(sizes) >= 1 << 32:
        raise ValueError("more than 4 billion distinct words")
    words = Pieces(folders[0], sizes)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, starts in parts(batches):
            distinct, back = np.unique(tokens, return_inverse=True)
            places = words.find(distinct, spread(distinct, count))
            often = words.take("counts", np.int64, places) > FREQUENT
            second = np.delete(np.arange(len(tokens)), starts)
            pairs = places[back[second - 1]].astype(np.uint64) << np.uint64(32) | places[back[second]].astype(np.uint64)
            pairs, at, n = np.unique(pairs, return_index=True, return_counts=True)
            first = back[second[at] - 1]
            piece = pair_piece(places[first], pairs, often[first], count)
            order = np.argsort(piece, kind="stable")
            edges = np.searchsorted(piece[order], np.arange(count + 1))
            full = np.flatnonzero(np.diff(edges))
            blobs = [[x[order[edges[i] : edges[i + 1]]].tobytes() for i in full] for x in (pairs, n.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *[pa.array(b, pa.binary()) for b in blobs]], ["piece", "pairs", "n"])

    def write_pairs(table: pa.Table) -> pa.Table:
        piece = table.column("piece")[0].as_py()
        pairs, n = (np.concatenate([np.frombuffer(x.as_py(), k) for x in table.column(c)]) for c, k in (("pairs", np.uint64), ("n", np.uint32)))
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order]
        head = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        pairs, n = pairs[head], np.add.reduceat(n.astype(np.int64), head)
        write_array(f"{folders[1]}/keys-{piece}", pairs)
        write_array(f"{folders[1]}/counts-{piece}", n)
        # What each word needs to know: how many pairs it starts with counts 1, 2, 3 or
        # more, and how many it ends.
        low = np.minimum(n, 3)
        firsts = np.unique((pairs >> np.uint64(32)) << np.uint64(2) | low.astype(np.uint64), return_counts=True)
        seconds = np.unique((pairs & np.uint64(0xFFFFFFFF)) << np.uint64(2), return_counts=True)
        facts, times = (np.concatenate(x) for x in zip(firsts, seconds))
        to = np.searchsorted(words.base, facts >> np.uint64(2), side="right") - 1
        order = np.argsort(to, kind="stable")
        edges = np.searchsorted(to[order], np.arange(count + 1))
        full = np.flatnonzero(np.diff(edges))
        blobs = [[x[order[edges[i] : edges[i + 1]]].tobytes() for i in full] for x in (facts, times.astype(np.uint32))]
        sizes = [[piece] * len(full), [len(pairs)] * len(full), [[int((n == k).sum()) for k in (1, 2, 3, 4)]] * len(full)]
        return pa.table([pa.array(full.astype(np.int32)), *[pa.array(b, pa.binary()) for b in blobs], *[pa.array(x, k) for x, k in zip(sizes, (pa.int32(), pa.int64(), pa.list_(pa.int64())))]], ["to", "facts", "times", "piece", "size", "counts"])

    def write_facts(table: pa.Table) -> pa.Table:
        i = table.column("to")[0].as_py()
        known = np.zeros((4, sizes[i]), np.int64)
        for facts, times in zip(table.column("facts"), table.column("times")):
            fact, n = np.frombuffer(facts.as_py(), np.uint64), np.frombuffer(times.as_py(), np.uint32)
            np.add.at(known, ((fact & np.uint64(3)).astype(int), (fact >> np.uint64(2)).astype(np.int64) - words.base[i]), n)
        for name, values in zip(("kinds", "follow1", "follow2", "follow3"), known):
            write_array(f"{folders[0]}/{name}-{i}", values)
        return pa.table([pa.array([[int((known[0] == k).sum()) for k in (1, 2, 3, 4)] + [int((known[0] > 2).sum())]], pa.list_(pa.int64()))], ["kinds"])

    blobs = texts.mapInArrow(count_pairs, "piece int, pairs binary, n binary")
    facts = saved(blobs.groupBy("piece").applyInArrow(write_pairs, "to int, facts binary, times binary, piece int, size long, counts array<long>"), "pair-pieces")
    pair_sizes, pair_counts = [0] * count, np.zeros(4, np.int64)
    for row in facts.select("piece", "size", "counts").distinct().collect():  # one row per partition
        pair_sizes[row.piece] = row["size"]
        pair_counts += row["counts"]
    kinds = saved(facts.groupBy("to").applyInArrow(write_facts, "kinds array<long>"), "word-facts").collect()
    n = np.sum([r.kinds for r in kinds] or [[0] * 5], axis=0).tolist()
    cut = discounts(n[:4])
    held = sum(pair_sizes)
    begun = sum(r.texts for r in written)
    return Model(
        words, Pieces(folders[1], pair_sizes), sum(r.n for r in written) - begun, max(0, sum(sizes) - 1), held,
        discounts(pair_counts.tolist()), cut, (cut[0] * n[0] + cut[1] * n[1] + cut[2] * n[4]) / held if held else 1.0,
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row: ``doc_id, n_tokens, n_known, base_score, score``, the scores in log10.

    The end of a text counts as a token, so null and empty texts have one.  A text's
    perplexity is ``10 ** (-score / n_tokens)``.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens, starts in parts(batches):
            count, base, chance = model.logs(tokens, starts)
            begin = starts - np.arange(len(starts))
            sums = [np.add.reduceat(x, begin) for x in (np.ones(len(count), np.int64), (count > 0).astype(np.int64), base, chance)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums)], names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out() -> Column:
    """A seventh of the rows, by a checksum of the id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on six sevenths of ``documents`` and score all of them."""
    docs = read(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
