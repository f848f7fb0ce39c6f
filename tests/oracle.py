"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``{root}/*.parquet`` table, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """A hashable, engine-neutral form of a value."""
    if isinstance(value, Row):
        return tuple(sorted((k, normal(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((str(k), normal(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return ("__list__",) + tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float) and value == int(value):
        return int(value)
    return value


def spark_rows(df: DataFrame) -> collections.Counter:
    names = df.columns
    return collections.Counter(tuple(normal(r[n]) for n in names) for r in df.collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    got = rel.columns
    index = [got.index(c) for c in columns]
    return collections.Counter(tuple(normal(row[i]) for i in index) for row in rel.fetchall())


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str:
    """Empty when equal; otherwise a short report of rows only one side has."""
    mine = spark_rows(df)
    theirs = duck_rows(con, sql, df.columns)
    if mine == theirs:
        return ""
    only_spark = list((mine - theirs).elements())[:limit]
    only_duck = list((theirs - mine).elements())[:limit]
    return (
        f"spark {sum(mine.values())} rows, duckdb {sum(theirs.values())} rows\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
