"""Find stretches of words that repeat at once, such as a line said again and again.

A run is a stretch with a smallest period of q words and at least two periods long that
no neighbouring word extends.  Moved on by q words it meets itself, so its first and its
second copy start a maximal pair: two places that share as many words as the run is
longer than q, with different words before them.  Maximal pairs whose distance is no
more than the words they share are exactly the runs.

They are found bottom-up in the tree of common-prefix intervals of a suffix array.  Each
interval keeps its occurrences in the order of the text, classed by the word before
them.  When two intervals unite, an occurrence pairs with its nearest neighbours of the
other interval if their classes differ; those further away only give multiples of the
period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
PART_BYTES = 2 << 20  # text looked at together; a longer one is looked at alone
MIX = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and how many words each shares with the next in order.

    ``words`` are numbers of which the last occurs once.  Ranks by the first word become
    ranks by the first 2, 4, 8... words until no two are equal.
    """
    last = len(words) - 1
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < last:
        then = ranks[-1][np.minimum(np.arange(len(words)) + (1 << len(ranks) - 1), last)]
        ranks.append(np.unique(ranks[-1] * np.int64(len(words)) + then, return_inverse=True)[1])
        ranks[-2] = ranks[-2].astype(np.int32)
    order = np.argsort(ranks[-1])
    one, two = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(words), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][one] == ranks[level][two]).astype(np.int64) << level
        shared[:-1] += step
        one, two = np.minimum(one + step, last), np.minimum(two + step, last)
    return order, shared


def pair_runs(suffixes: list[int], shared: list[int], before: list[int], least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of ``least`` words or more.

    ``shared[i]`` is what suffix i has in common with the next one in order.
    """
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []
    for suffix, common in zip(suffixes, shared):
        here = [suffix]
        while open_intervals and open_intervals[-1][0] >= common:
            length, there = open_intervals.pop()
            if len(here) > len(there):
                here, there = there, here
            for i in here:
                place = bisect(there, i)
                for j in there[max(place - 1, 0) : place + 1]:
                    gap = abs(i - j)
                    if gap <= length and gap + length >= least and before[i] != before[j]:
                        run = (min(i, j), gap + length)
                        found[run] = min(gap, found.get(run, gap))
            for i in here:
                insort(there, i)
            here = there
        if 2 * common >= least:
            open_intervals.append((common, here))
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(words: np.ndarray, doc: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` documents hold some ``size`` words in a row twice or more."""
    marked = np.zeros(count, bool)
    if len(words) < size:
        return marked
    mixed = (words.astype(np.uint64) + np.uint64(1)) * MIX
    mixed ^= mixed >> np.uint64(29)
    starts = len(words) - size + 1
    grams = doc[:starts].astype(np.uint64) * MIX
    for k in range(size):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + mixed[k : k + starts]
    whole = doc[:starts] == doc[size - 1 :]
    grams, doc = grams[whole], doc[:starts][whole]
    order = np.argsort(grams)
    marked[doc[order[1:]][grams[order[1:]] == grams[order[:-1]]]] = True
    return marked


def runs_in(words: np.ndarray, doc: np.ndarray, count: int, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of ``count`` documents as rows: document, start, length, period.

    ``words`` numbers the words of all documents in turn, ``doc`` says whose they are.
    """
    # A run shares half of its words, or more, with itself moved on by one period.
    some = repetitive(words, doc, -(-least // 2), count)
    chosen = some[doc]
    if not chosen.any():
        return np.zeros((0, 4), np.int64)
    names = np.flatnonzero(some)
    nth = np.searchsorted(names, doc[chosen])
    sizes = np.bincount(nth)
    first = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(len(nth) + len(names), np.int64)
    text[np.arange(len(nth)) + nth] = words[chosen]
    text[first + sizes] = words.max() + 1 + np.arange(len(names))  # an end of its own for each
    order, shared = suffix_array(text)
    near = 2 * np.maximum(shared, np.roll(shared, 1)) >= least
    before = np.concatenate(([-1], text[:-1]))
    found = pair_runs(order[near].tolist(), shared[near].tolist(), before.tolist(), least)
    runs = np.array(found, np.int64).reshape(-1, 3)
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    runs[:, 0] -= first[owner]
    runs = np.column_stack([names[owner], runs])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapsed(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text its number of words, its runs, and its words without repeated periods."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    filled = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(filled)
    doc = pc.list_parent_indices(split).filter(filled).to_numpy()
    sizes = np.bincount(doc, minlength=len(texts))
    runs = runs_in(words.dictionary_encode().indices.to_numpy(), doc, len(texts), least)
    begins = (np.cumsum(sizes) - sizes)[runs[:, 0]] + runs[:, 1]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begins + runs[:, 3], 1)
    np.add.at(change, begins + runs[:, 2], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = lambda counts: pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    left = pa.ListArray.from_arrays(ends(np.bincount(doc[kept], minlength=len(texts))), words.filter(pa.array(kept)))
    rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(ends(np.bincount(runs[:, 0], minlength=len(texts))), rows)
    return pa.array(sizes, pa.int64()), listed, pc.binary_join(left, " ")


def word_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """The runs of ``least`` words or more in each text: ``doc_id, n_words, runs, collapsed``.

    Words are what ASCII white space parts.  ``runs`` lists ``start`` (word number, from
    0), ``length`` and ``period``, by start, then period.  ``collapsed`` holds the words
    that remain, joined by one space, when of each run only its first period is kept.
    There is one row for each row of ``docs``, whatever its ``doc_id``; a null text has no
    words.  Texts are looked at whole, each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bytes_before = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(bytes_before // PART_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a < b:
                    columns = [batch.column(0)[a:b], *collapsed(batch.column(1)[a:b], least)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """``word_runs`` with the longest run spelt out and the rest as digests.

    Of runs of the same length the one that starts first, then the one with the smaller
    period, counts as the longest.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return word_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest.start).alias("start"),
        longest.length.alias("length"),
        (-longest.period).alias("period"),
        F.floor(1000 * longest.length / -longest.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
