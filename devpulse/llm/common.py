"""Helpers shared by the corpus operators: saved steps, keyed streaming, components."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.session import run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and read it back.

    This cuts the lineage, so a lost executor costs only the step it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BLOCK_ROWS = 4096


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Save rows as structs ``doc``, numbered by ``block`` and place ``at`` in it.

    The table is bucketed by block, so ``chosen`` finds its rows without moving them.
    """
    spark = docs.sparkSession
    path = run_dir(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    row = F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    rows = rows.select(F.floor(F.col("row") / BLOCK_ROWS).alias("block"), (F.col("row") % BLOCK_ROWS).cast("int").alias("at"), "doc")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "block").option("path", path).saveAsTable(table)
    saved_rows = spark.table(table)
    saved_rows.schema  # resolved by now; the files stay when the name goes
    spark.sql(f"DROP TABLE {table}")
    return saved_rows


def chosen(rows: DataFrame, choices: DataFrame) -> DataFrame:
    """The ``numbered`` rows that ``choices`` takes, each ``n`` times, with their own columns.

    ``choices`` has ``block, at, n``, at most one for each row.  They are packed into one
    list a block, which travels to the rows.
    """
    every = rows.select("block", "at").join(choices, ["block", "at"], "left")
    lists = every.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).cast("int").alias("n")))).alias("_n"))
    lists = lists.select("block", F.transform("_n", lambda x: x.n).alias("_n"))
    taken = rows.join(saved(lists, "choices").hint("shuffle_hash"), "block").select("doc", F.get("_n", "at").alias("n")).where("n > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "n"))).select("doc.*")


def mounted_dir(spark: SparkSession, name: str) -> str:
    """A new folder for files that Python workers open themselves.

    It lies in the shared folder, which all executors must then have mounted.
    """
    target = urlparse(run_dir(spark, name))
    if target.scheme not in ("", "file"):
        raise ValueError(f"{name} need a folder that all executors mount, not {target.scheme}:")
    return target.path


def key_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``key`` into tables that never split a key's rows.

    Only one batch and the rows of one key are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        first = int(np.searchsorted(keys, keys[-1], side="left"))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if first:
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = []
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(node, component)``.

    ``component`` is the smallest node reachable.  Nodes without a link are not
    listed.  Alternates the large-star and small-star steps until nothing
    changes; the neighbour minima are aggregated per task before the shuffle, and
    both join sides are stored tables, so a node with very many links is split.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or now[0] == 0:
            roots = links.select("b", "b").distinct()
            return links.union(roots).toDF("node", "component")
        mark = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "low")
        links = saved(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        low = saved(links.groupBy("a").agg(F.min("b").alias("m")), "low")
        moved = links.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(moved.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
