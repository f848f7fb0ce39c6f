"""Activity for many requests at once.

A request asks for some developers on some projects.  Its id is a key through the whole
plan, so the feed, the chain replies and the stored tables are read once, however many
requests there are, and no request changes another's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import activity as ops
from devpulse.operators import contributions as contrib
from devpulse.operators.audience import hackathon_member_rows
from devpulse.operators.contracts import MAINNET, TESTNET
from devpulse.plans.contracts import run_contracts
from devpulse.plans.contributions import run_contributions
from devpulse.sources.tables import Catalog


def resolve_requests(repositories: DataFrame, users: DataFrame, developers: DataFrame, repos: DataFrame) -> DataFrame:
    """The registered developers of each request: ``request_id, user_id, login, address``.

    ``developers`` holds ``request_id, user_id`` and ``repos`` holds ``request_id,
    repo_name``.  A request that names no registered developer gets those with a stored
    contribution to its repos.
    """
    known = contrib.registered_users(users)
    named = developers.select("request_id", "user_id").distinct().join(known, "user_id")
    open_repos = repos.join(named.select("request_id").distinct(), "request_id", "left_anti")
    contributors = repositories.select("user_id", "repo_name").distinct().join(open_repos, "repo_name")
    found = contributors.select("request_id", "user_id").distinct().join(known, "user_id")
    return named.unionByName(found)


def run_requests(catalog: Catalog, developers: DataFrame, projects: DataFrame) -> DataFrame:
    """What each requested developer contributed to the request's projects, deployed and earned.

    ``developers`` holds ``request_id, user_id`` and ``projects`` holds ``request_id,
    project_id``.  One row for each request and developer; a developer in several requests
    gets a row in each.
    """
    names = contrib.project_repo_names(catalog.projects)
    repos = catalog.keep("requested_repos", projects.join(names, "project_id").select("request_id", "repo_name").distinct())
    asked = catalog.keep("requested_developers", resolve_requests(catalog.repositories, catalog.users, developers, repos))

    rows = run_contributions(catalog).filter(F.col("repo_name").isNotNull())
    mine = rows.drop("login").join(asked.select("request_id", "user_id"), "user_id").join(repos, ["request_id", "repo_name"], "left_semi")
    contributed = mine.groupBy("request_id", "user_id").agg(
        F.count_distinct("repo_name").alias("repos"),
        F.sum(F.coalesce("commits", F.lit(0))).alias("commits"),
        F.min("first_contribution").alias("first_contribution"),
        F.max("last_contribution").alias("last_contribution"),
    )

    # Contracts and badges belong to the developer, whatever the request.
    wallets = asked.select(F.col("address").alias("account")).filter(F.col("account").isNotNull()).distinct()
    owned = run_contracts(catalog).join(wallets, "account", "left_semi").select("account", "chain_id", "address").distinct()
    deployed = owned.groupBy(F.col("account").alias("address")).agg(
        F.count(F.when(F.col("chain_id") == MAINNET, F.col("address"))).alias("mainnet_contracts"),
        F.count(F.when(F.col("chain_id") == TESTNET, F.col("address"))).alias("testnet_contracts"),
    )
    awards = ops.badges_by_user(catalog.users, catalog.user_badges, catalog.badges)
    earned = awards.select("user_id", F.size("badges").cast("long").alias("badges"))

    answer = asked.join(contributed, ["request_id", "user_id"], "left").join(deployed, "address", "left").join(earned, "user_id", "left")
    counts = ["repos", "commits", "mainnet_contracts", "testnet_contracts", "badges"]
    return answer.fillna(0, counts).select(
        "request_id", "user_id", "login", "repos", "commits", "first_contribution", "last_contribution", *counts[2:]
    )


def hackathon_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per hackathon and participant: contributions to its projects, contracts and badges."""
    catalog = Catalog(spark, root)
    entered = catalog.projects.join(catalog.hackathons.select(F.col("id").alias("hackathon_id")), "hackathon_id", "left_semi")
    projects = entered.select(F.col("hackathon_id").alias("request_id"), F.col("id").alias("project_id"))
    members = hackathon_member_rows(catalog.hackathons, catalog.projects).withColumnRenamed("hackathon_id", "request_id")
    return run_requests(catalog, members, projects).withColumnRenamed("request_id", "hackathon_id")
