"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of concatenated random-hyperplane bits, sorts the
vectors of a label by it, and compares each with the next ones in that order.  Close
vectors agree in most bits and stand near each other in some pass.  Verified pairs of
all passes are united into components.  Links are then counted exactly inside each
component, so a dense group larger than the window loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.common import components, key_groups, read, saved

MIN_COSINE = 0.93
LEAST_PASSES = 12
MISSED = 0.001
WINDOW = 32
BITS = 48
BLOCK = 1024
SEED = 11


def unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_for(size: int, min_cosine: float = MIN_COSINE, window: int = WINDOW) -> int:
    """Passes after which a pair of cosine ``min_cosine`` among ``size`` vectors is missed once in 1,000 times.

    Two vectors stand within a window if they agree in the bits that cut the sort into
    runs of its length.  They agree in one bit with a chance that their angle sets.
    """
    agree = 1 - np.arccos(np.clip(min_cosine, -1, 1)) / np.pi
    met = agree ** np.log2(max(size / window, 1))
    return max(LEAST_PASSES, int(np.ceil(np.log(MISSED) / np.log1p(-met)))) if 0 < met < 1 else LEAST_PASSES


def sort_keys(rows: np.ndarray, passes: int) -> Iterator[np.ndarray]:
    """For each pass the hyperplane bits of unit vectors as one number."""
    rng = np.random.default_rng([SEED, rows.shape[1]])
    for _ in range(passes):
        yield (rows @ rng.normal(size=(rows.shape[1], BITS)) > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def keyed(vectors: DataFrame, passes: int) -> DataFrame:
    """Each vector once per pass with its sort ``key``; ``lane`` is its pass and label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in np.unique(batch.column("dims")):
                part = batch.filter(pa.array(batch.column("dims").to_numpy() == dims))
                for i, keys in enumerate(sort_keys(unit(part.column("embedding")), passes)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), i, np.int32)), pa.array(keys), *[part.column(c) for c in kept]],
                        ["pass", "key", *kept],
                    )

    kept = ["label", "dims", "node", "embedding"]
    return vectors.select(*kept).mapInArrow(run, "pass int, key long, label long, dims int, node long, embedding array<double>")


def joined(pairs: np.ndarray) -> np.ndarray:
    """At most one pair per node, with the smallest node it reaches over ``pairs``.

    These pairs connect the same nodes, so a dense group sends on few of its links.
    """
    nodes, places = np.unique(pairs, return_inverse=True)
    a, b = places.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return np.stack([nodes[root[moved]], nodes[moved]])


def window_links(vectors: DataFrame, min_cosine: float, passes: int, window: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all vectors found close within ``window`` places in any pass.

    The sort is cut into partitions at places that differ between passes; pairs
    across a cut are left to the other passes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: pa.RecordBatch | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                table = pa.Table.from_batches([part] if tail is None else [tail, part]).combine_chunks()
                tail = table.slice(max(0, len(table) - window)).combine_chunks().to_batches()[0]
                yield compare(table)

    def compare(table: pa.Table) -> pa.RecordBatch:
        lane = np.stack([table.column(c).to_numpy() for c in ("pass", "label", "dims")])
        node, found = table.column("node").to_numpy(), []
        starts = np.flatnonzero(np.concatenate(([True], (lane[:, 1:] != lane[:, :-1]).any(axis=0))))
        for a, b in zip(starts, [*starts[1:], len(table)]):
            rows = unit(table.column("embedding").slice(a, b - a).combine_chunks())
            for step in range(1, min(window, b - a - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= min_cosine) + a
                found.append(np.stack([node[near], node[near + step]]))
        pairs = joined(np.concatenate(found or [np.zeros((2, 0), np.int64)], axis=1))
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    order = ["pass", "label", "dims", "key"]
    return keyed(vectors, passes).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long")


def link_counts(members: DataFrame, min_cosine: float) -> DataFrame:
    """Per node: the rows whose vectors are close to its own, its own ones included.

    ``members`` has ``component, node, copies, embedding``.  A component is cut into
    blocks, and each pair of blocks meets in a group of its own, so no task holds more
    than two blocks and large components spread over many tasks.
    """
    sizes = saved(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    asks = placed.select("*", F.explode(others).alias("other"), F.lit(True).alias("asks"))
    asked = placed.where("blocks > 1").select("*", F.explode(others).alias("other"), F.lit(False).alias("asks"))
    pair = F.xxhash64("component", F.when(F.col("asks"), F.col("block")).otherwise(F.col("other")), F.when(F.col("asks"), F.col("other")).otherwise(F.col("block")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, "pair"):
            pairs = table.column("pair").to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
            for a, b in zip(starts, [*starts[1:], len(table)]):
                group = table.slice(a, b - a).combine_chunks()
                rows = unit(group.column("embedding").combine_chunks())
                ask = group.column("asks").to_numpy()
                answer = ~ask if group.column("blocks")[0].as_py() > 1 else ask
                copies = group.column("copies").to_numpy()[answer]
                near = ((rows[ask] @ rows[answer].T) >= min_cosine) @ copies
                yield pa.RecordBatch.from_arrays([pa.array(group.column("node").to_numpy()[ask]), pa.array(near)], ["node", "near"])

    both = asks.union(asked).select(pair.alias("pair"), "blocks", "asks", "node", "copies", "embedding")
    return both.repartition("pair").sortWithinPartitions("pair").mapInArrow(run, "node long, near long").groupBy("node").agg(F.sum("near").alias("near"))


def near_duplicates(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int | None = None, window: int = WINDOW
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors are close when their labels are equal and their cosine is at least
    ``min_cosine``.  Vectors that are null, empty or zero, hold null or non-finite
    components, or have no label link with nothing and are kept.  Equal vectors are
    compared once but all counted.  Unless ``passes`` is given, it grows with the largest
    label.  Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(
        F.exists(values, lambda x: x != 0) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)
    )
    twin = F.when(usable, F.struct(F.xxhash64("label", values).alias("x"), F.xxhash64(F.lit(SEED), "label", values).alias("y")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("embedding"), twin.alias("twin"))
    distinct = saved(
        rows.where("twin is not null")
        .groupBy("twin")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("dims", F.size("embedding")),
        "vectors",
    )
    if passes is None:
        largest = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
        passes = passes_for(largest, min_cosine, window)
    found = components(window_links(distinct, min_cosine, passes, window))
    counts = link_counts(distinct.join(found, "node"), min_cosine)
    labels = saved(
        distinct.select("twin", "node", "copies").join(found, "node", "left").join(counts, "node", "left")
        .select("twin", (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")),
        "labels",
    )
    out = rows.select("vec_id", "twin").join(labels, "twin", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all ``embeddings``."""
    return near_duplicates(read(spark, folder, "embeddings"))
