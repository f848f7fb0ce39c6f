"""Exact search for the vectors with the highest inner products, as a Voronoi join.

Vectors are grouped by their nearest pivot.  A summary of each group, its radius and its
few smallest distances, bounds every inner product between two groups.  From the lower
bounds follows a score that each query of a group is sure to reach with enough vectors;
groups whose upper bound stays below it can't hold an answer.  Queries go only to the
groups that are left, a hot group being cut into slices, and are answered there.  Each
query's few best answers of all slices are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.common import read, saved

TOP = 5
SCALE = 256
LIMIT = (1 << 26) - 1  # largest size of a scaled component: with 2,048 of them sums fit a long
GROUP_ROWS = 4096  # vectors a pivot, on average, and at most about as many a slice
QUERY_ROWS = 1024


def scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """Each vector as a row of whole numbers ``floor(256 x)``, short ones followed by zeros."""
    rows = np.zeros((len(vectors), width))
    sizes = vectors.value_lengths().to_numpy()
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows[np.arange(width) < sizes[:, None]] = np.clip(flat, -LIMIT, LIMIT)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole-number rows, exact."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


@dataclass
class Groups:
    """What is known of each group: one entry, or one row of ``nearest``, a pivot."""

    pivots: np.ndarray
    slices: np.ndarray  # how many slices each is cut into
    radius: np.ndarray
    nearest: np.ndarray  # its smallest distances from the pivot, infinite if there are fewer

    def near(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each row, and its distance."""
        nearest = np.argmin((self.pivots**2).sum(axis=1) - 2 * rows @ self.pivots.T, axis=1)
        return nearest, np.linalg.norm(rows - self.pivots[nearest], axis=1)

    def wanted(self, pivot: int, reach: float, top: int) -> np.ndarray:
        """Groups that may hold one of the best ``top`` answers of queries up to ``reach`` from a pivot.

        For q = p + e and y = c + f the product q.y differs from p.c by at most
        |p||f| + |e||c| + |e||f|.
        """
        centre = self.pivots @ self.pivots[pivot]
        size, sizes = np.linalg.norm(self.pivots[pivot]), np.linalg.norm(self.pivots, axis=1)
        known = np.isfinite(self.nearest)
        sure = np.sort(np.where(known, (centre - reach * sizes)[:, None] - (size + reach) * np.where(known, self.nearest, 0), -np.inf), axis=None)
        floor = sure[-top - 1] if len(sure) > top else -np.inf  # a query is one of the vectors itself
        best = centre + reach * sizes + (size + reach) * self.radius
        slack = 1 + 1e-9 * (size + reach) * (sizes + self.radius)  # for rounding
        return np.flatnonzero((best + slack >= floor) & (self.slices > 0))


def summary(assigned: DataFrame, top: int) -> list:
    """Per group: vectors, radius and smallest distances; each task reduces its own first."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: dict[int, int] = {}
        radius: dict[int, float] = {}
        nearest: dict[int, list[float]] = {}
        for batch in batches:
            cells, distances = (c.to_numpy() for c in batch.columns)
            order = np.lexsort((distances, cells))
            found, first = np.unique(cells[order], return_index=True)
            for cell, some in zip(found.tolist(), np.split(distances[order], first[1:])):
                count[cell] = count.get(cell, 0) + len(some)
                radius[cell] = max(radius.get(cell, 0.0), float(some[-1]))
                nearest[cell] = sorted([*nearest.get(cell, []), *some[: top + 1].tolist()])[: top + 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(count), pa.int32()), pa.array(list(count.values()), pa.int64()), pa.array(list(radius.values()), pa.float64()), pa.array(list(nearest.values()), pa.list_(pa.float64()))],
            ["cell", "n", "radius", "nearest"],
        )

    parts = assigned.select("cell", "distance").mapInArrow(reduce, "cell int, n long, radius double, nearest array<double>")
    smallest = F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, top + 1)
    return parts.groupBy("cell").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), smallest.alias("nearest")).collect()


def grouped(vectors: DataFrame, width: int, top: int) -> tuple[DataFrame, Groups]:
    """Vectors with their group and distance, and what is known of the groups.

    There is one pivot for every 4,096 vectors, so the summaries stay a small part of
    the data.
    """
    count = max(1, -(-vectors.count() // GROUP_ROWS))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).select("embedding").toArrow()
    pivots = np.unique(scaled(sample.column(0).combine_chunks(), width).reshape(-1, width), axis=0)
    none = np.zeros(len(pivots), np.int64)
    groups = Groups(pivots, none, none.astype(float), np.full((len(pivots), top + 1), np.inf))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, distances = groups.near(scaled(batch.column(1), width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells, pa.int32()), pa.array(distances)], ["vec_id", "embedding", "cell", "distance"]
            )

    schema = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, cell int, distance double"
    assigned = saved(vectors.mapInArrow(assign, schema), "cells")
    known = Groups(groups.pivots, none.copy(), groups.radius.copy(), groups.nearest.copy())
    for cell, n, radius, nearest in summary(assigned, top):
        known.slices[cell], known.radius[cell] = -(-n // GROUP_ROWS), radius
        known.nearest[cell, : len(nearest)] = nearest
    return assigned, known


def best_matches(table: pa.Table, queries: pa.RecordBatch, width: int, top: int) -> pa.RecordBatch:
    """The best ``top`` answers that one slice has for each query; ties go to the smaller id."""
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], scaled(table.column("embedding").combine_chunks(), width)[order]
    asked = queries.column("vec_id").to_numpy()
    scores = products(scaled(queries.column("embedding"), width), rows)
    own = asked[:, None] == ids
    scores[own] = -np.iinfo(np.int64).max
    chosen = np.argsort(-scores, axis=1, kind="stable")[:, :top] if len(ids) <= 4 * top else top_columns(scores, top)
    found = np.take_along_axis(scores, chosen, axis=1)
    real = ~np.take_along_axis(own, chosen, axis=1)
    query = np.repeat(asked, real.sum(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[chosen][real]), pa.array(found[real])], ["query_id", "vec_id", "score"])


def top_columns(scores: np.ndarray, top: int) -> np.ndarray:
    """In each row the columns of the highest scores, equal ones from left to right."""
    bound = -np.partition(-scores, top - 1, axis=1)[:, top - 1 : top]
    order = np.where(scores > bound, 0, np.where(scores == bound, 1, 2))
    return np.argsort(order, axis=1, kind="stable")[:, :top]


def nearest_by_product(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """For each query the ``top`` vectors with the highest scores: ``query_id, rank, vec_id, score``.

    Both frames hold ``vec_id`` and ``embedding``; ``queries`` are some of the ``vectors``,
    and none is its own answer.  The score is the inner product of the components as whole
    numbers ``floor(256 x)``, kept within 2**26; equal scores go to the smaller ``vec_id``.
    Vectors that are null, hold a null or a number that isn't finite, or have no
    ``vec_id`` take no part.  A shorter vector counts as if zeros followed.  Of queries that share an id, the
    smallest vector asks; vectors that share an id are all searched.  Without vectors
    there are no rows.
    """
    vectors, queries = usable(vectors), usable(queries)
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    assigned, groups = grouped(vectors, width, top)
    first = np.cumsum(groups.slices) - groups.slices
    asking = saved(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors with the slice that holds them."""
        for batch in batches:
            cells, ids = batch.column("cell").to_numpy(), batch.column("vec_id").to_numpy()
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            piece = first[cells] + (mixed % groups.slices[cells].astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(np.zeros(len(batch), bool)), batch.column("vec_id"), batch.column("embedding")], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries, once for each slice that they must see."""
        for batch in batches:
            cells, reach = groups.near(scaled(batch.column("embedding"), width))
            for cell in np.unique(cells).tolist():
                some = np.flatnonzero(cells == cell)
                wanted = groups.wanted(cell, float(reach[some].max()), top)
                for piece in np.concatenate([np.arange(first[c], first[c] + groups.slices[c]) for c in wanted]).tolist():
                    rows = batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), piece)), pa.array(np.ones(len(some), bool)), *rows.columns], names)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One slice at a time: its vectors are held, its queries pass by in blocks."""
        piece, held = None, []
        for batch in batches:
            pieces = batch.column("piece").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(pieces) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if pieces[a] != piece:
                    piece, held = pieces[a], []
                if not asks[a]:
                    held.append(batch.slice(a, b - a))
                    continue
                vectors = pa.Table.from_batches(held)
                for start in range(a, b, QUERY_ROWS):
                    yield best_matches(vectors, batch.slice(start, min(QUERY_ROWS, b - start)), width, top)

    names = ["piece", "asks", "vec_id", "embedding"]
    schema = f"piece long, asks boolean, vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    placed = assigned.mapInArrow(place, schema).union(asking.mapInArrow(send, schema))
    found = placed.repartition("piece").sortWithinPartitions("piece", "asks").mapInArrow(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth of all ``embeddings`` the five with the highest scores."""
    vectors = read(spark, folder, "embeddings")
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"))
