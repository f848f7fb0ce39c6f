"""Table integrity: audits of the declared rules, and cascades.

Plain Parquet enforces no keys.  ``constraint_violations`` checks the stored
tables against the declared primary-key, uniqueness, not-null and reference
rules and lists every violating key with how many rows carry it.
``cascade_changes`` applies the declared cascades: deleting a user removes
their contribution rows and those rows' project links; re-keying rewrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rule(rows: DataFrame, rule: str) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), F.col("key_value").cast("string").alias("key_value"), "rows")


def _repeated_or_null(table: DataFrame, key: str, rule: str) -> DataFrame:
    counted = table.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return _rule(counted.filter(F.col("key_value").isNull() | (F.col("rows") > 1)), rule)


def _missing_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str, rule: str) -> DataFrame:
    orphans = child.filter(F.col(key).isNotNull()).join(
        parent.select(F.col(parent_key).alias(key)), key, "left_anti"
    )
    return _rule(orphans.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows")), rule)


def constraint_violations(
    repositories: DataFrame,
    users: DataFrame,
    contracts: DataFrame,
    user_badges: DataFrame,
    badges: DataFrame,
) -> DataFrame:
    """One row per violated rule and key value, with the number of rows carrying it."""
    unique_address = contracts.filter(F.col("address").isNotNull()).groupBy(
        F.col("address").alias("key_value")
    ).agg(F.count(F.lit(1)).alias("rows"))
    incomplete = user_badges.filter(
        F.col("user_id").isNull() | F.col("badge_id").isNull() | F.col("awarded_at").isNull()
    ).groupBy(F.col("id").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        _repeated_or_null(repositories, "id", "repositories_pk"),
        _repeated_or_null(contracts, "id", "contracts_pk"),
        _rule(unique_address.filter(F.col("rows") > 1), "contracts_address_unique"),
        _rule(incomplete, "user_badges_not_null"),
        _missing_parent(repositories, "user_id", users, "id", "repositories_user_fk"),
        _missing_parent(user_badges, "user_id", users, "id", "user_badges_user_fk"),
        _missing_parent(user_badges, "badge_id", badges, "id", "user_badges_badge_fk"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def delete_users(repositories: DataFrame, deleted: DataFrame) -> DataFrame:
    """Repositories without the rows of deleted users; rows of unknown users stay."""
    return repositories.join(deleted.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(
        *repositories.columns
    )


def delete_links(links: DataFrame, repositories: DataFrame) -> DataFrame:
    """Project links whose repository row still exists."""
    return links.join(repositories.select(F.col("id").alias("repository_id")), "repository_id", "left_semi")


def rekey_users(repositories: DataFrame, mapping: DataFrame) -> DataFrame:
    """Repositories with user ids rewritten by ``mapping(old_id, new_id)``."""
    renamed = repositories.join(
        mapping.select(F.col("old_id").alias("user_id"), "new_id").dropDuplicates(["user_id"]), "user_id", "left"
    )
    return renamed.withColumn("user_id", F.coalesce(F.col("new_id"), F.col("user_id"))).select(*repositories.columns)


def delete_projects(links: DataFrame, deleted: DataFrame) -> DataFrame:
    """Project links without those of deleted projects."""
    return links.join(deleted.select(F.col("id").alias("project_id")), "project_id", "left_anti")
