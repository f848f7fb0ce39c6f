"""One activity profile per registered developer.

A profile joins three branches: contribution rows (by user), contracts of the
user's wallet on mainnet then testnet, and badge awards.  Each branch is first
reduced to one row per user, so the branches never multiply each other, and a
missing branch gives an empty list, never null.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.functions.json import strict_json
from devpulse.functions.repos import strip_space
from devpulse.functions.times import local_millis
from devpulse.operators.contributions import CONTRIBUTION_FIELDS, sorted_structs

BADGE_FIELDS = ["name", "description", "category", "points"]


def registered(users: DataFrame) -> DataFrame:
    return users.filter(F.col("github_user_name").isNotNull())


def evidence_ids(evidence: Column) -> Column:
    """Evidence cut to ``[{id}]``; null, malformed or non-array text gives ``[]``."""
    items = strict_json(evidence, "array<string>", '["end"]', lambda last: F.get(last, 0) == "end")
    ids = F.transform(items, lambda x: F.struct(F.get_json_object(x, "$.id").alias("id")))
    return F.coalesce(ids, F.array().cast(schemas.EVIDENCE))


def normalize_badge_awards(user_badges: DataFrame) -> DataFrame:
    """Awards with evidence as ids only and award time as epoch-millisecond text."""
    return user_badges.select(
        "id",
        "user_id",
        "badge_id",
        local_millis(F.col("awarded_at")).cast("string").alias("awarded_at"),
        evidence_ids(F.col("evidence")).alias("evidence"),
    )


def user_badge_rows(users: DataFrame, user_badges: DataFrame, badges: DataFrame) -> DataFrame:
    """Registered users with their awards and badge details; users without awards kept."""
    awards = user_badges.select(
        "user_id", F.col("id").alias("award_id"), "badge_id", "awarded_at", "evidence"
    )
    details = badges.select(F.col("id").alias("badge_id"), *BADGE_FIELDS)
    return (
        registered(users)
        .select(F.col("id").alias("user_id"), F.col("github_user_name").alias("login"))
        .join(awards, "user_id", "left")
        .join(details, "badge_id", "left")
        .select("user_id", "login", "award_id", "badge_id", "awarded_at", "evidence", *BADGE_FIELDS)
    )


def badges_by_user(users: DataFrame, user_badges: DataFrame, badges: DataFrame) -> DataFrame:
    """Per registered user: awards of known badges with details, by award time then id."""
    awards = normalize_badge_awards(user_badges)
    known = awards.join(
        badges.select(F.col("id").alias("badge_id"), *BADGE_FIELDS), "badge_id"
    )
    nested = known.groupBy("user_id").agg(
        sorted_structs(
            [F.col("awarded_at").cast("bigint"), F.col("id")],
            [
                F.col("badge_id").alias("id"),
                *[F.col(c) for c in BADGE_FIELDS],
                F.col("awarded_at"),
                F.col("evidence"),
            ],
        ).alias("badges")
    )
    empty = F.array().cast(nested.schema["badges"].dataType)
    return (
        registered(users)
        .select(F.col("id").alias("user_id"))
        .join(nested, "user_id", "left")
        .select("user_id", F.coalesce(F.col("badges"), empty).alias("badges"))
    )


def contributions_by_user_id(rows: DataFrame) -> DataFrame:
    """Contribution rows nested per user, by repo name then first contribution."""
    return (
        rows.filter(F.col("repo_name").isNotNull())
        .groupBy("user_id")
        .agg(
            sorted_structs(
                [F.col("repo_name"), F.col("first_contribution"), F.col("commits"), F.col("repo_id"), F.col("last_contribution")],
                [F.col(c) for c in CONTRIBUTION_FIELDS],
            ).alias("contributions")
        )
    )


def contracts_by_user(multichain: DataFrame) -> DataFrame:
    """``multichain_contracts`` rows nested per user: mainnet first, then by address."""
    return multichain.groupBy("user_id").agg(
        sorted_structs(
            [F.col("chain_rank"), F.col("address"), F.col("timestamp")],
            [F.col("chain_id"), F.col("address"), F.col("timestamp")],
        ).alias("contracts")
    )


def assemble_activity(
    users: DataFrame, contributions: DataFrame, contracts: DataFrame, badges: DataFrame
) -> DataFrame:
    """One profile per registered user from three per-user branches."""
    profile = (
        registered(users)
        .select(F.col("github_user_name").alias("login"), F.col("id").alias("user_id"))
        .join(contributions, "user_id", "left")
        .join(contracts, "user_id", "left")
        .join(badges, "user_id", "left")
    )
    out = []
    for name, frame in (("contributions", contributions), ("contracts", contracts), ("badges", badges)):
        empty = F.array().cast(frame.schema[name].dataType)
        out.append(F.coalesce(F.col(name), empty).alias(name))
    return profile.select("login", "user_id", *out)


def profile_json(profiles: DataFrame) -> DataFrame:
    """Each profile as one JSON document with its three lists; nulls are written."""
    document = F.struct(
        F.col("contributions").alias("contributionsData"),
        F.col("contracts").alias("chainData"),
        F.col("badges").alias("badgesData"),
    )
    return profiles.select(
        "user_id", "login", F.to_json(document, {"ignoreNullFields": "false"}).alias("json")
    )


def changed_profiles(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Current profiles that differ from the earlier ones, or are new; list order doesn't matter."""
    lists = ["contributions", "contracts", "badges"]
    before = earlier.select("user_id", F.struct(*[F.sort_array(c).alias(c) for c in lists]).alias("_before"))
    now = F.struct(*[F.sort_array(c).alias(c) for c in lists])
    return current.join(before, "user_id", "left").filter(~now.eqNullSafe(F.col("_before"))).select(*current.columns)


def loose_form(value: Column) -> Column:
    """A login or wallet without outer white space, A to Z in lower case."""
    return F.translate(strip_space(value), string.ascii_uppercase, string.ascii_lowercase)


def near_misses(users: DataFrame, column: str, found: DataFrame) -> DataFrame:
    """Values of ``found`` that equal a user's ``column`` only in their loose form.

    ``found`` has ``found``; gives ``user_id``, ``registered`` and ``found``.
    """
    known = users.filter(F.col(column).isNotNull()).select(F.col("id").alias("user_id"), F.col(column).alias("registered"))
    strange = found.filter(F.col("found").isNotNull()).distinct().join(known.select(F.col("registered").alias("found")), "found", "left_anti")
    loose = known.withColumn("_loose", loose_form(F.col("registered"))).filter(F.col("_loose") != "")
    return strange.withColumn("_loose", loose_form(F.col("found"))).join(loose, "_loose").select("user_id", "registered", "found")


def uncredited_activity(users: DataFrame, events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Events and contracts credited to nobody because a login or wallet is written otherwise."""
    parts = []
    done = events.select(F.col("actor.login").alias("found"), "id")
    deployed = contracts.select(F.col("deployer_address").alias("found"), F.struct("chain_id", "address").alias("id"))
    for kind, column, rows in (("login", "github_user_name", done), ("wallet", "address", deployed)):
        missed = near_misses(users, column, rows.select("found"))
        # Only rows under such a value are counted.
        lost = rows.join(missed.select("found"), "found", "left_semi").distinct().groupBy("found").agg(F.count(F.lit(1)).alias("lost"))
        parts.append(missed.join(lost, "found").select(F.lit(kind).alias("kind"), "user_id", "registered", "found", "lost"))
    return parts[0].unionByName(parts[1])
