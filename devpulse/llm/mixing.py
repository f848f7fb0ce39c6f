"""Mix sources to target weights by fitting each source's word budget exactly.

Documents are counted by exact length.  What a source's budget leaves after whole
repeats and an even share of every length is small, and a bounded-knapsack search
over the lengths fills it.  Documents of each length are then taken in the order of
a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.common import chosen, numbered, read, saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SLOTS = 64
SEED = 17


def targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size`` and ``target``, from one row per source.

    Weights 1, 2, 3 repeat over the sources in code-point order, null last, and share
    the whole size.  A target stops at three times its source's size, and the excess
    goes to the others by weight.  With ratio r = most/weight in rising order, the
    first k sources stop, where k is the first at which the rest's common level is
    below the next ratio.
    """
    order = Window.orderBy("source")  # one row per source
    rising = Window.orderBy("ratio", "source")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(order) - 1) % len(WEIGHTS) + 1).cast("int"))
    ranked = (
        sizes.withColumn("weight", weight)
        .withColumn("most", MOST_REPEATS * F.col("source_size"))
        .withColumn("ratio", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("stopped", F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("weights", F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.coalesce("stopped", F.lit(0))) / F.col("weights"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
    )
    return ranked.select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")
    )


def fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest ``budget``.

    At most ``counts`` of each; ``budget`` is below the size of all and no length is zero.  Every length
    first gives an even share.  What is left is passed down the lengths, longest
    first, until it is below twice the longest length, and the knapsack fits the rest.
    """
    taken = np.floor(counts * (budget / (sizes * counts).sum() * (1 - 1e-12))).astype(np.int64)
    rest = budget - int((sizes * taken).sum())
    span = 2 * int(sizes.max())
    for i in np.argsort(-sizes):
        more = min(int(counts[i] - taken[i]), max(0, rest - span) // int(sizes[i]))
        taken[i] += more
        rest -= more * int(sizes[i])
    # last[w]: the bundle (length and number of documents) that first made w words possible.
    last = np.full(rest + 1, -1, np.int64)
    last[0] = 0
    bundles = [(0, 0)]
    for i in np.flatnonzero((sizes <= rest) & (counts > taken)):
        free, k = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while free > 0 and last[rest] < 0:
            k = min(k, free)
            words = k * int(sizes[i])
            made = np.flatnonzero((last[: rest + 1 - words] >= 0) & (last[words:] < 0)) + words
            last[made] = len(bundles)
            bundles.append((int(i), k))
            free, k = free - k, 2 * k
    at = int(np.flatnonzero(last >= 0).max())
    while at > 0:
        i, k = bundles[last[at]]
        taken[i] += k
        at -= k * int(sizes[i])
    return taken


def quotas(lengths: DataFrame) -> DataFrame:
    """Per source and length: ``repeats`` for every document and ``extra`` documents once more.

    ``lengths`` has ``source, size, docs, source_size, target``.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ignore_index=True)
        total, target = int(rows.source_size[0]), int(round(rows.target[0]))
        repeats = min(target // total, MOST_REPEATS) if total else 0
        extra = np.zeros(len(rows), np.int64)
        if repeats < MOST_REPEATS and total:
            some = rows["size"].to_numpy() > 0
            extra[some] = fill(rows["size"].to_numpy()[some], rows.docs.to_numpy()[some], target - repeats * total)
        return rows[["source", "size"]].assign(repeats=repeats, extra=extra)

    return lengths.groupBy("source").applyInPandas(run, "source string, size long, repeats long, extra long")


def sized(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with what mixing needs to know of it.

    ``source`` is a key that sorts by code point with null last; ``size`` is the number
    of words (null and empty texts: 0).
    """
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("place"),
    )


def mix(docs: DataFrame) -> DataFrame:
    """Sized documents with ``source_size``, ``target`` and ``repeats`` (0 to 3 times taken).

    Each source's taken words come as near its target as whole documents allow.  Rows
    without words are never taken more often than their source as a whole.  Rows that
    agree in id, source and text are interchangeable.  An empty table gives no rows.
    """
    slot = F.pmod("place", F.lit(SLOTS)).alias("slot")
    counts = saved(docs.groupBy("source", "size", slot).agg(F.count("*").alias("docs")), "lengths")
    goals = saved(targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))), "targets")
    lengths = counts.groupBy("source", "size").agg(F.sum("docs").alias("docs")).join(goals, "source")
    # A length's extra documents come from its first slots, so only one slot is cut by rank.
    before = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    shares = saved(
        counts.join(saved(quotas(lengths), "quotas"), ["source", "size"])
        .withColumn("extra", F.col("extra") - F.coalesce(F.sum("docs").over(before), F.lit(0)))
        .join(goals, "source")
        .select("source", "size", "slot", "source_size", "target", "repeats", "extra"),
        "shares",
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("place"))
    return (
        docs.withColumn("slot", slot)
        .join(shares, ["source", "size", "slot"])
        .withColumn("repeats", F.col("repeats") + (rank <= F.col("extra")).cast("long"))
        .drop("slot", "extra", "place")
    )


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each of all ``documents``, in words."""
    docs = sized(read(spark, folder, "documents").select("doc_id", "source", "text"))
    narrow = saved(docs.withColumn("doc", F.struct("doc.doc_id")), "sizes")  # texts are read once
    return mix(narrow).select("doc.doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows that the mix takes, each as often as it is taken, with their own columns."""
    rows = numbered(docs, "rows")
    narrow = sized(rows.select("block", "at", "doc.doc_id", "doc.source", "doc.text")).withColumn("doc", F.struct("doc.block", "doc.at"))
    taken = mix(saved(narrow, "sizes")).where("repeats > 0 and size > 0")
    return chosen(rows, taken.select("doc.*", F.col("repeats").alias("n")))
