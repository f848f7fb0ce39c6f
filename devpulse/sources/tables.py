"""Typed reads of stored tables and a versioned store for their next versions.

A table is read with its declared schema, never an inferred one.  Before the
read, the file's own schema (footer metadata only) is compared with the
declaration, so a missing or mistyped column fails the job instead of quietly
becoming nulls.

Plain Parquet cannot be updated in place.  A job computes the next version of a
table and writes it to a new folder; it never overwrites a folder it may still
be reading.  ``Catalog`` hands out the newest version of each table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from devpulse import schemas
from devpulse.session import run_dir


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def _loose(dtype: DataType) -> DataType:
    """The same type with every nullability flag set, for comparison."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _loose(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_loose(dtype.elementType), True)
    if isinstance(dtype, MapType):
        return MapType(_loose(dtype.keyType), _loose(dtype.valueType), True)
    return dtype


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _loose(found[field.name]) != _loose(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema after checking the file's own."""
    try:
        actual = spark.read.parquet(path).schema
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    check_schema(actual, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Typed full read of ``{root}/{name}.parquet`` with the declared schema."""
    return read_parquet(spark, table_path(root, name), schemas.TABLES[name], name, missing_ok)


def with_changes(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``table`` with the rows of each key in ``changes`` replaced by those of ``changes``."""
    return table.join(changes.select(*key), key, "left_anti").select(*table.columns).unionByName(changes.select(*table.columns))


def newest_rows(changes: DataFrame, key: list[str], version: str) -> DataFrame:
    """For each key the row with the highest ``version``, which is dropped."""
    rest = [c for c in changes.columns if c not in (*key, version)]
    last = changes.groupBy(*key).agg(F.max(F.struct(version, *rest)).alias("_last"))
    return last.select(*key, *[F.col(f"_last.{c}").alias(c) for c in rest])


# Changed rows are kept beside a table until there are this many sets of them.
MOST_CHANGES = 8

# Tables that a job may create on its first run, so their absence means empty.
OPTIONAL_TABLES = {
    "project_repositories",
    "templates",
    "read_receipts",
    "email_receipts",
    "event_rejects",
    "chain_rejects",
    "email_outbox",
    "notification_audience",
    "landed_events",
}


# An audience can be a text of many MB.  Checking the size after every row keeps a writer
# from holding a hundred of them, and zstd packs their ids well.  Row groups are small,
# because a reader unpacks the texts of thousands of a group's rows at once.
_LONG_TEXTS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.check.estimate": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size.row.check.min": "1",
    "parquet.block.size.row.check.max": "1",
}
WRITE_OPTIONS = {name: _LONG_TEXTS for name in ("notifications", "created_notifications", "queued")}


RUNS = "number long, tables map<string,string>"


class Catalog:
    """Stored tables under ``root`` plus the versions this run has written.

    ``table(name)`` returns the newest version: the last one saved by this
    catalog, else the stored table.  ``save(name, df)`` writes ``df`` as the
    next version into a folder of its own under the store folder, which is
    created below the session's shared folder unless one is given, and returns
    the saved rows read back, which also cuts the lineage.  ``save_changes`` writes
    only the changed rows of a table, and ``save_values`` only the changed values of a
    column; readers see them in place of the older ones.

    ``finish()`` makes what a run saved the state that later catalogs on the same
    store start from.  Tables of a run that broke off are never seen by others.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._store = store.rstrip("/") if store else None
        self._current: dict[str, str] = {}
        self._version: dict[str, int] = {}
        self._checked: dict[str, DataFrame] = {}
        self._changes: dict[str, tuple[list[str], list[str]]] = {}  # key and folders, oldest first
        self._values: dict[str, list[tuple[str, str, str]]] = {}  # key, column and folder, oldest first
        self._run = uuid.uuid4().hex
        if store:
            last = self._finished()
            self._current = last["tables"] if last else {}

    def _finished(self) -> Row | None:
        """The last finished run on this store: its number and each table's folder."""
        try:
            runs = self.spark.read.schema(RUNS).parquet(f"{self.store}/runs")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return None
        return runs.orderBy(F.desc("number")).first()

    def finish(self) -> None:
        """Record this run as complete, with the newest version of each table."""
        for name in {*self._changes, *self._values}:
            self.save(name, self.table(name))
        last = self._finished()
        run = self.spark.createDataFrame([(last["number"] + 1 if last else 1, self._current)], RUNS)
        run.coalesce(1).write.mode("append").parquet(f"{self.store}/runs")

    @property
    def store(self) -> str:
        if self._store is None:
            self._store = run_dir(self.spark, "store")
        return self._store

    def table(self, name: str) -> DataFrame:
        rows, schema = self._changed(name), schemas.TABLES[name]
        for key, column, path in self._values.get(name, []):
            values = self.spark.read.schema(StructType([schema[key], schema[column]])).parquet(path)
            new = values.withColumnRenamed(column, "_new")
            rows = rows.join(new, key, "left").withColumn(column, F.coalesce("_new", column)).select(*schema.fieldNames())
        return rows

    def _changed(self, name: str) -> DataFrame:
        if name not in self._changes:
            return self._whole(name)
        key, paths = self._changes[name]
        read = self.spark.read.schema(schemas.TABLES[name])
        parts = [read.parquet(path).withColumn("_version", F.lit(i)) for i, path in enumerate(paths)]
        return with_changes(self._whole(name), newest_rows(reduce(DataFrame.union, parts), key, "_version"), key)

    def _whole(self, name: str) -> DataFrame:
        path = self._current.get(name)
        schema = schemas.TABLES[name]
        if path is not None:
            return self.spark.read.schema(schema).parquet(path)
        if name not in self._checked:
            # The stored table's schema is checked on first use only.
            self._checked[name] = read_table(self.spark, self.root, name, missing_ok=name in OPTIONAL_TABLES)
        return self._checked[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)

    def work_path(self, name: str) -> str:
        """A new folder under the store for rows a job saves mid-run."""
        key = f"work/{name}"
        version = self._version.get(key, 0) + 1
        self._version[key] = version
        return f"{self.store}/work/{name}/{self._run}-{version:05d}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` to a new work folder and return it read back (lineage cut)."""
        path = self.work_path(name)
        df.write.options(**WRITE_OPTIONS.get(name, {})).mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def restrict(self, name: str, rows: DataFrame) -> None:
        """Let this catalog's jobs see only ``rows`` of a stored table."""
        self._checked[name] = rows

    def save_changes(self, name: str, rows: DataFrame, key: list[str]) -> None:
        """Write new rows, one for each ``key``, that replace the table's rows with that key."""
        if name in self._values:  # else those older values would hide the new rows'
            self.save(name, self.table(name))
        path = self.work_path(f"{name}-changes")
        rows.select(*schemas.TABLES[name].fieldNames()).write.options(**WRITE_OPTIONS.get(name, {})).mode("errorifexists").parquet(path)
        paths = self._changes.setdefault(name, (key, []))[1]
        paths.append(path)
        if len(paths) > MOST_CHANGES:
            self.save(name, self.table(name))

    def save_values(self, name: str, rows: DataFrame, key: str, column: str) -> None:
        """Write new values of one column, one for each ``key``; the table's other columns stay.

        So a change to rows with long texts neither writes nor moves these.
        """
        path = self.work_path(f"{name}-{column}")
        rows.select(key, column).write.mode("errorifexists").parquet(path)
        paths = self._values.setdefault(name, [])
        paths.append((key, column, path))
        if len(paths) > MOST_CHANGES:
            self.save(name, self.table(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        version = self._version.get(name, 0) + 1
        path = f"{self.store}/{name}/{self._run}-{version:05d}"
        columns = [f.name for f in schemas.TABLES[name].fields]
        df.select(*columns).write.options(**WRITE_OPTIONS.get(name, {})).mode("errorifexists").parquet(path)
        self._version[name] = version
        self._current[name] = path
        self._changes.pop(name, None)
        self._values.pop(name, None)
        return self.table(name)
