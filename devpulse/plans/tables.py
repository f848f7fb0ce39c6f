"""Jobs over stored tables: typed scans, scope lookups, integrity audits, templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import integrity as ops
from devpulse.operators import scope
from devpulse.sources.tables import Catalog, read_table


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed full read of users with its declared schema; a mismatch fails the read."""
    return read_table(spark, root, "users")


def project_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Registered developers with stored contributions to any project's repos."""
    catalog = Catalog(spark, root)
    return scope.project_contributors(catalog.projects, catalog.repositories, catalog.users)


def user_projects(spark: SparkSession, root: str) -> DataFrame:
    """Per developer, the projects whose repos the developer has stored rows on."""
    catalog = Catalog(spark, root)
    return scope.user_projects(catalog.projects, catalog.repositories, catalog.users)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every key violating the declared key, uniqueness, not-null and reference rules."""
    catalog = Catalog(spark, root)
    return ops.constraint_violations(
        catalog.repositories, catalog.users, catalog.contracts, catalog.user_badges, catalog.badges
    )


def cascade_deleted_users(catalog: Catalog, deleted: DataFrame) -> DataFrame:
    """Remove deleted users' contribution rows and their links; write both next versions."""
    repositories = catalog.save("repositories", ops.delete_users(catalog.repositories, deleted))
    catalog.save("project_repositories", ops.delete_links(catalog.project_repositories, repositories))
    return repositories


def templates_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Templates referenced by queued notifications, looked up in the template table.

    One row per referenced template id with the number of notifications using
    it; ``template`` is null when the table lacks the id.
    """
    catalog = Catalog(spark, root)
    referenced = (
        catalog.notifications.filter(F.col("template").isNotNull())
        .groupBy(F.col("template").alias("id"))
        .agg(F.count(F.lit(1)).alias("notifications"))
    )
    return referenced.join(catalog.templates, "id", "left").select("id", "template", "notifications")
