"""Request scope: which developers and projects a contribution request covers.

A request names logins and project names, either of which may be empty.
Empty lists are filled from the tables: with neither, every registered login
and every project; with projects only, the contributors of those projects;
with logins only, every project.  Pages cut ordered key lists into fixed-size
pieces; paging happens once, over keys, never over joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.contributions import project_repo_names
from devpulse.session import run_dir

PAGE_SIZE = 1000


def users_by_login(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Users whose login equals a requested login exactly; null logins never match."""
    wanted = logins.select(F.col("login").alias("github_user_name")).filter(F.col("github_user_name").isNotNull())
    return users.join(wanted, "github_user_name", "left_semi").select("id", "github_user_name", "address")


def project_contributors(
    projects: DataFrame, repositories: DataFrame, users: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Registered users with a stored row on a repo of a requested project (all when ``names`` is None)."""
    chosen = projects if names is None else projects.join(
        names.select(F.col("name").alias("project_name")), "project_name", "left_semi"
    )
    repos = project_repo_names(chosen).select("repo_name")
    contributors = repositories.join(repos, "repo_name", "left_semi").select(F.col("user_id").alias("id"))
    return (
        users.filter(F.col("github_user_name").isNotNull())
        .join(contributors, "id", "left_semi")
        .select("id", "github_user_name")
    )


def user_projects(projects: DataFrame, repositories: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct ``(user_id, project_id)`` where the user has a stored row on a project repo."""
    stored = repositories.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return (
        stored.select("user_id", "repo_name")
        .join(project_repo_names(projects), "repo_name")
        .select("user_id", "project_id")
        .distinct()
    )


def _clean(values: DataFrame, column: str) -> DataFrame:
    return values.select(F.col(column).alias("value")).filter(
        F.col("value").isNotNull() & (F.col("value") != "")
    ).distinct()


def resolve_scope(
    users: DataFrame,
    projects: DataFrame,
    repositories: DataFrame,
    logins: DataFrame,
    names: DataFrame,
) -> DataFrame:
    """The filled request as rows ``(kind, value)`` with kinds ``login`` and ``project``.

    ``logins`` has a ``login`` column and ``names`` a ``name`` column.  Null and
    empty entries are dropped.  Which lists are empty is decided with one
    cheap probe each.
    """
    given_logins = _clean(logins, "login")
    given_names = _clean(names, "name")
    no_logins = given_logins.isEmpty()
    no_names = given_names.isEmpty()
    all_names = _clean(projects, "project_name")
    if no_logins and no_names:
        login_rows, name_rows = _clean(users, "github_user_name"), all_names
    elif no_logins:
        named = given_names.select(F.col("value").alias("name"))
        login_rows = _clean(project_contributors(projects, repositories, users, named), "github_user_name")
        name_rows = given_names
    elif no_names:
        login_rows, name_rows = given_logins, all_names
    else:
        login_rows, name_rows = given_logins, given_names
    return login_rows.select(F.lit("login").alias("kind"), "value").unionByName(
        name_rows.select(F.lit("project").alias("kind"), "value")
    )


def requested(
    users: DataFrame,
    projects: DataFrame,
    repositories: DataFrame,
    logins: DataFrame | None = None,
    names: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The users and projects that a request covers.

    A list that is not given counts as empty, and ``resolve_scope`` fills it.
    Without project names, projects that have no name are covered too.
    """
    if logins is None and names is None:
        return users, projects
    spark = users.sparkSession
    logins = spark.createDataFrame([], "login string") if logins is None else logins
    names = spark.createDataFrame([], "name string") if names is None else names
    scope = resolve_scope(users, projects, repositories, logins, names)

    def covered(table: DataFrame, kind: str, column: str) -> DataFrame:
        wanted = scope.filter(F.col("kind") == kind).select(F.col("value").alias(column))
        return table.join(wanted, column, "left_semi").select(*table.columns)

    some = projects if _clean(names, "name").isEmpty() else covered(projects, "project", "project_name")
    return covered(users, "login", "github_user_name"), some


def number_in_order(df: DataFrame, *order: str, name: str = "pos") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them all into one task.

    Rows are range-partitioned and sorted within partitions; each row's place
    is its partition's offset (from a table of per-partition counts, one row
    per partition) plus its place inside the partition.  The partitioned rows are
    saved first, so that counts and places come from one and the same partitioning.
    """
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    path = run_dir(df.sparkSession, "numbered")
    placed.write.parquet(path)
    ordered = df.sparkSession.read.schema(placed.schema).parquet(path)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def page_keys(keys: DataFrame, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Keys with ``pos`` on 1-based ``page``: pos ``(page-1)*size+1 .. page*size``."""
    first = (page - 1) * size + 1
    return keys.filter(F.col("pos").between(first, first + size - 1)).select("pos", "key")


def page_users(users: DataFrame, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """One page of users ordered by id, with their position.

    Only the rows up to the page's end are kept per task before the merge, so
    the cost is bounded by the page, not the table.
    """
    skip = (page - 1) * size
    picked = users.select("id", "github_user_name").orderBy("id").offset(skip).limit(size)
    return picked.select(
        (F.row_number().over(Window.orderBy("id")) + F.lit(skip)).cast("bigint").alias("position"),
        "id",
        "github_user_name",
    )
