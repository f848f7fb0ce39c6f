"""Contribution state: per developer and project repository, how many events,
first and last when, kept up to date incrementally.

The stored ``repositories`` table holds one row per developer and repo as last
written, with a high-water mark (``last_contribution``).  A run advances stored
rows by the events strictly after their mark and adds rows for new
(developer, project repo) pairs.  Events at or before a mark are ignored for
good, which makes replays harmless; ``recount_contributions`` rebuilds the state
from the whole feed to recover late events.

Every step is a ``DataFrame -> DataFrame`` function.  Events are aggregated
before they meet the smaller tables, so the largest input is shuffled once, and
aggregations combine map-side, so a very active login costs one partial row per
task rather than one hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.ids import uuid_from_key
from devpulse.functions.repos import repo_names

CONTRIBUTION_FIELDS = ["repo_name", "repo_id", "commits", "first_contribution", "last_contribution"]


def _event_order(event_ms: Column, event_id: Column) -> Column:
    """Newest event first by time, ties to the greatest id compared as a number."""
    return F.struct(event_ms.alias("ms"), event_id.try_cast("decimal(38,0)").alias("n"), event_id.alias("id"))


def contribution_stats(events: DataFrame) -> DataFrame:
    """Per ``(login, repo_name)`` over counted events: count, oldest, newest, newest repo id.

    ``events`` are ``timed_events`` rows: one per distinct id with a parsed time.
    ``commits`` counts events of every type.  Grouping is exact.
    """
    newest = F.max(F.struct(_event_order(F.col("event_ms"), F.col("id")).alias("k"), F.col("repo_id")))
    return events.groupBy("login", "repo_name").agg(
        newest.alias("_newest"),
        F.count(F.lit(1)).alias("commits"),
        F.min("event_ms").alias("first_contribution"),
        F.max("event_ms").alias("last_contribution"),
    ).select(
        "login",
        "repo_name",
        F.col("_newest.repo_id").cast("string").alias("repo_id"),
        "commits",
        "first_contribution",
        "last_contribution",
    )


def project_repo_names(projects: DataFrame) -> DataFrame:
    """Distinct ``(project_id, repo_name)`` from each project's comma-separated list."""
    return (
        projects.select(F.col("id").alias("project_id"), F.explode(repo_names(F.col("github_repository"))).alias("repo_name"))
        .dropDuplicates(["project_id", "repo_name"])
    )


def project_repos(names: DataFrame) -> DataFrame:
    """The distinct repo names any project lists."""
    return names.select("repo_name").distinct()


def repo_owner_project(names: DataFrame) -> DataFrame:
    """One owner per repo name: the greatest listing project id, by code point."""
    return names.groupBy("repo_name").agg(F.max("project_id").alias("project_id"))


def login_owners(users: DataFrame) -> DataFrame:
    """``(login, user_id)`` for registered logins; a shared login goes to the smallest id."""
    return (
        users.filter(F.col("github_user_name").isNotNull())
        .groupBy(F.col("github_user_name").alias("login"))
        .agg(F.min("id").alias("user_id"))
    )


def registered_users(users: DataFrame) -> DataFrame:
    """Users in scope of the contribution jobs: those with a code-hosting login."""
    return users.filter(F.col("github_user_name").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("github_user_name").alias("login"), "address"
    )


def new_contributions(
    stats: DataFrame, users: DataFrame, names: DataFrame, repositories: DataFrame
) -> DataFrame:
    """Stats of registered logins on project repos whose ``(user_id, repo_name)`` is unstored."""
    stored_pairs = repositories.select("user_id", "repo_name")
    return (
        stats.join(project_repos(names), "repo_name", "left_semi")
        .join(login_owners(users), "login")
        .join(stored_pairs, ["user_id", "repo_name"], "left_anti")
        .select("user_id", "login", *CONTRIBUTION_FIELDS)
    )


def stored_project_rows(repositories: DataFrame, users: DataFrame, names: DataFrame) -> DataFrame:
    """Stored rows of registered users on project repos, with the user's login."""
    return (
        repositories.join(project_repos(names), "repo_name", "left_semi")
        .join(registered_users(users).select("user_id", "login"), "user_id")
    )


def events_after_high_water(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Each stored row paired with its developer's events on its repo after its mark.

    ``stored`` comes from ``stored_project_rows``.  Only events strictly later
    than ``last_contribution`` (null counts as 0) pair up.
    """
    pairs = stored.select(
        F.col("id").alias("repository_id"),
        "login",
        "repo_name",
        F.coalesce(F.col("last_contribution"), F.lit(0)).alias("_mark"),
    ).join(events.select("login", "repo_name", F.col("id").alias("event_id"), "event_ms"), ["login", "repo_name"])
    return pairs.filter(F.col("event_ms") > F.col("_mark")).select("repository_id", "event_id", "event_ms")


def contribution_deltas(pairs: DataFrame) -> DataFrame:
    """Per stored row with later events: how many and the newest time."""
    return pairs.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_ms").alias("newest")
    )


def update_repositories(repositories: DataFrame, deltas: DataFrame) -> DataFrame:
    """Advance stored rows by their deltas; rows without one stay as they are.

    ``commits`` grows by the count (a null count so far is 0) and
    ``last_contribution`` moves to the newer of itself and the delta's newest.
    ``first_contribution``, ``repo_id``, ``repo_name`` and ``user_id`` never change.
    """
    joined = repositories.join(deltas, repositories["id"] == deltas["repository_id"], "left")
    has_delta = F.col("n").isNotNull()
    return joined.select(
        "id",
        "repo_id",
        "repo_name",
        "user_id",
        F.when(has_delta, F.coalesce(F.col("commits"), F.lit(0)) + F.col("n"))
        .otherwise(F.col("commits"))
        .alias("commits"),
        "first_contribution",
        F.when(has_delta, F.greatest(F.coalesce(F.col("last_contribution"), F.lit(0)), F.col("newest")))
        .otherwise(F.col("last_contribution"))
        .alias("last_contribution"),
    )


def repository_id(user_id: Column, repo_name: Column) -> Column:
    """The id a new stored row gets: the same on every rerun for the pair."""
    return uuid_from_key(user_id.alias("user_id"), repo_name.alias("repo_name"))


def insert_repositories(repositories: DataFrame, new: DataFrame) -> DataFrame:
    """The next repositories table: every stored row plus each new row with a fresh id."""
    added = new.select(
        repository_id(F.col("user_id"), F.col("repo_name")).alias("id"),
        "repo_id",
        "repo_name",
        "user_id",
        "commits",
        "first_contribution",
        "last_contribution",
    )
    return repositories.select(*added.columns).unionByName(added)


def wanted_links(repositories: DataFrame, owners: DataFrame) -> DataFrame:
    """Each row on an owned repo with its owner: ``project_id, repository_id, user_id, repo_name``."""
    return (
        repositories.join(owners, "repo_name")
        .select("project_id", F.col("id").alias("repository_id"), "user_id", "repo_name")
        .dropDuplicates(["project_id", "repository_id"])
    )


def add_links(links: DataFrame, wanted: DataFrame) -> DataFrame:
    """All stored links and the wanted ones that are missing, so a rerun adds nothing."""
    key = ["project_id", "repository_id"]
    return links.select(*key).unionByName(wanted.select(*key).join(links, key, "left_anti"))


def repair_links(links: DataFrame, wanted: DataFrame, projects: DataFrame, repositories: DataFrame) -> DataFrame:
    """Each stored or wanted link once, with an ``action``.

    ``removed`` links belong to a deleted project or contribution row, ``added`` ones were
    missing.  All others are ``kept``, also those whose project doesn't own the repo.
    """
    key = ["project_id", "repository_id"]
    both = links.select(*key, F.lit(True).alias("_stored")).unionByName(wanted.select(*key, F.lit(False).alias("_stored")))
    once = both.groupBy(*key).agg(F.max("_stored").alias("_stored"))
    there = lambda table, column: table.select(F.col("id").alias(column), F.lit(True).alias(f"_{column}")).distinct()
    checked = once.join(there(projects, "project_id"), "project_id", "left").join(there(repositories, "repository_id"), "repository_id", "left")
    alive = F.col("_project_id").isNotNull() & F.col("_repository_id").isNotNull()
    action = F.when(~F.col("_stored"), "added").when(alive, "kept").otherwise("removed")
    return checked.select(*key, action.alias("action"))


def union_contributions(new: DataFrame, advanced: DataFrame) -> DataFrame:
    """New rows (origin ``new``), then advanced stored rows (origin ``stored``).

    ``advanced`` are ``update_repositories`` rows already limited to registered
    users on project repos.
    """
    columns = ["user_id", *CONTRIBUTION_FIELDS]
    return new.select(*columns, F.lit("new").alias("origin")).unionByName(
        advanced.select(*columns, F.lit("stored").alias("origin"))
    )


def flag_new_rows(next_repositories: DataFrame, repositories: DataFrame) -> DataFrame:
    """Rows of the next table with ``is_new``: true when the id was not stored before."""
    before = repositories.select(F.col("id"), F.lit(False).alias("is_new")).dropDuplicates(["id"])
    return next_repositories.join(before, "id", "left").withColumn(
        "is_new", F.coalesce(F.col("is_new"), F.lit(True))
    )


def contribution_rows(users: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row per registered user and row of ``flagged``; users with none get one padded row.

    ``flagged`` holds ``user_id``, the contribution fields and ``is_new``.
    """
    rows = flagged.select("user_id", *CONTRIBUTION_FIELDS, "is_new")
    return registered_users(users).select("login", "user_id").join(rows, "user_id", "left").select(
        "login", "user_id", *CONTRIBUTION_FIELDS, "is_new"
    )


def sorted_structs(sort_keys: list[Column], fields: list[Column]) -> Column:
    """``collect_list`` of ``fields`` sorted by ``sort_keys`` (ascending, nulls first)."""
    item = F.struct(F.struct(*sort_keys).alias("k"), F.struct(*fields).alias("v"))
    return F.transform(F.sort_array(F.collect_list(item)), lambda x: x.getField("v"))


def contributions_by_user(logins: DataFrame, rows: DataFrame) -> DataFrame:
    """Nest contribution rows per requested login; unknown or idle logins get ``[]``.

    ``rows`` are ``contribution_rows``; entries are sorted by repo name, then
    first contribution (nulls first), then commits.
    """
    value_fields = [*CONTRIBUTION_FIELDS, "is_new"]
    nested = (
        rows.filter(F.col("repo_name").isNotNull())
        .groupBy("login")
        .agg(
            sorted_structs(
                [F.col("repo_name"), F.col("first_contribution"), F.col("commits"), F.col("repo_id"), F.col("last_contribution"), F.col("is_new")],
                [F.col(c) for c in value_fields],
            ).alias("contributions")
        )
    )
    empty = F.array().cast(nested.schema["contributions"].dataType)
    return (
        logins.select("login")
        .distinct()
        .join(nested, "login", "left")
        .select("login", F.coalesce(F.col("contributions"), empty).alias("contributions"))
    )


def contributions_json(nested: DataFrame) -> DataFrame:
    """Each login's contribution list as one JSON array; nulls are written."""
    return nested.select(
        "login", F.to_json(F.col("contributions"), {"ignoreNullFields": "false"}).alias("json")
    )


def project_catalog(projects: DataFrame, repositories: DataFrame) -> DataFrame:
    """Every project with its stored rows; a project without any gets one padded row."""
    pairs = project_repo_names(projects).join(repositories, "repo_name").select(
        "project_id",
        F.col("id").alias("repository_id"),
        "repo_name",
        "repo_id",
        "user_id",
        "first_contribution",
        "last_contribution",
    )
    return projects.select(F.col("id").alias("project_id"), "project_name").join(pairs, "project_id", "left")


def contributions_by_project(projects: DataFrame, repositories: DataFrame, users: DataFrame) -> DataFrame:
    """Per project: stored contribution state over its repos, from registered users.

    ``contributors`` counts distinct users and ``repos`` distinct repo names with
    stored rows; ``commits`` sums the stored counts (a null count is 0); the
    bounds are the oldest first and newest last contribution.  A project
    without stored rows gets zeros and null bounds.
    """
    rows = project_repo_names(projects).join(
        repositories.join(registered_users(users).select("user_id"), "user_id", "left_semi"), "repo_name"
    )
    totals = rows.groupBy("project_id").agg(
        F.countDistinct("user_id").alias("contributors"),
        F.countDistinct("repo_name").alias("repos"),
        F.sum(F.coalesce(F.col("commits"), F.lit(0))).alias("commits"),
        F.min("first_contribution").alias("first_contribution"),
        F.max("last_contribution").alias("last_contribution"),
    )
    return (
        projects.select(F.col("id").alias("project_id"), "project_name")
        .join(totals, "project_id", "left")
        .select(
            "project_id",
            "project_name",
            F.coalesce(F.col("contributors"), F.lit(0)).alias("contributors"),
            F.coalesce(F.col("repos"), F.lit(0)).alias("repos"),
            F.coalesce(F.col("commits"), F.lit(0)).cast("bigint").alias("commits"),
            "first_contribution",
            "last_contribution",
        )
    )


def classify_catalog(catalog: DataFrame) -> DataFrame:
    """Mark each catalog row tracked (a stored repo id) or untracked."""
    return catalog.select("project_id", "repository_id", F.col("repo_id").isNotNull().alias("is_tracked"))


def default_contribution_bounds(repositories: DataFrame) -> DataFrame:
    """Stored bounds as epoch milliseconds, a missing bound becoming 0."""
    return repositories.select(
        "id",
        F.coalesce(F.col("first_contribution"), F.lit(0)).cast("bigint").alias("first_contribution"),
        F.coalesce(F.col("last_contribution"), F.lit(0)).cast("bigint").alias("last_contribution"),
    )


def recount_contributions(stats: DataFrame, users: DataFrame, names: DataFrame) -> DataFrame:
    """Contribution state rebuilt from the whole feed, ignoring stored rows."""
    return (
        stats.join(project_repos(names), "repo_name", "left_semi")
        .join(login_owners(users), "login")
        .select("user_id", "login", *CONTRIBUTION_FIELDS)
    )


def project_months(activity: DataFrame, names: DataFrame) -> DataFrame:
    """Per project and month: events, distinct pushed commits, developers and newcomers.

    ``activity`` are ``sources.events.project_events`` rows.  A project gets the events of
    all repos it lists.  A developer is new in the month of their first event on it.
    """
    # Repos are reduced before they meet the projects that share them.
    by_repo = activity.groupBy("repo_name", "month", "login").agg(F.count(F.lit(1)).alias("events"))
    people = by_repo.join(names, "repo_name").groupBy("project_id", "login", "month").agg(F.sum("events").alias("events"))
    since = F.min("month").over(Window.partitionBy("project_id", "login"))
    months = people.withColumn("_since", since).groupBy("project_id", "month").agg(
        F.sum("events").alias("events"),
        F.count("login").alias("developers"),
        F.count(F.when(F.col("_since") == F.col("month"), F.col("login"))).alias("new_developers"),
    )
    pushed = activity.select("repo_name", "month", F.explode("commits").alias("sha")).distinct()
    commits = pushed.join(names, "repo_name").select("project_id", "month", "sha").distinct()
    counted = commits.groupBy("project_id", "month").agg(F.count("sha").alias("commits"))
    return months.join(counted, ["project_id", "month"], "left").select(
        "project_id", "month", "events", F.coalesce("commits", F.lit(0)).alias("commits"), "developers", "new_developers"
    )


def bypassed_rows(repositories: DataFrame, events: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs of a stored row and an event that no later run would count.

    ``events`` are newly landed; those at or before the mark of their developer's row on
    their repo are ignored for good.  Gives ``id``, ``login``, ``repo_name``, ``event_id``.
    """
    marks = repositories.select("id", "user_id", "repo_name", F.coalesce("last_contribution", F.lit(0)).alias("_mark"))
    owned = events.select(F.col("id").alias("event_id"), "login", "repo_name", "event_ms").join(login_owners(users), "login")
    return owned.join(marks, ["user_id", "repo_name"]).filter(F.col("event_ms") <= F.col("_mark")).select(
        "id", "login", "repo_name", "event_id"
    )


def repair_rows(repositories: DataFrame, bypassed: DataFrame, recount: DataFrame) -> DataFrame:
    """Stored rows, those in ``bypassed`` with their pair's ``recount``, flagged ``repaired``."""
    fields = ["repo_id", "commits", "first_contribution", "last_contribution"]
    right = recount.select("user_id", "repo_name", F.struct(*fields).alias("_right"))
    ids = bypassed.select("id").distinct().withColumn("repaired", F.lit(True))
    judged = repositories.join(ids, "id", "left").fillna(False, ["repaired"])
    joined = judged.join(right, ["user_id", "repo_name"], "left")
    return joined.select(
        "id", "user_id", "repo_name", *[F.when(F.col("repaired"), F.col(f"_right.{c}")).otherwise(F.col(c)).alias(c) for c in fields], "repaired"
    )


SPAN_MICROS = 30 * 24 * 3600 * 1_000_000  # one period of a hackathon's afterlife


def hackathon_periods(activity: DataFrame, hackathons: DataFrame, projects: DataFrame, names: DataFrame) -> DataFrame:
    """Per hackathon and 30-day period since its start: events, projects and developers.

    ``activity`` are ``sources.events.project_events`` rows.  A repo that several of a
    hackathon's projects list counts once.  ``returning`` developers were there in period 0.
    """
    started = hackathons.filter(F.col("starts_at").isNotNull()).select(F.col("id").alias("hackathon_id"), F.unix_micros("starts_at").alias("_start"))
    entered = projects.select(F.col("id").alias("project_id"), "hackathon_id").join(started, "hackathon_id").join(names, "project_id")
    repos = entered.select("hackathon_id", "_start", "repo_name").distinct()
    since = F.col("event_ms") * 1000 - F.col("_start")
    after = activity.join(repos, "repo_name").filter(since >= 0).withColumn("period", F.floor(since / SPAN_MICROS).cast("int"))
    by_repo = after.groupBy("hackathon_id", "period", "repo_name", "login").agg(F.count(F.lit(1)).alias("events"))
    people = by_repo.groupBy("hackathon_id", "period", "login").agg(F.sum("events").alias("events"))
    first = F.min("period").over(Window.partitionBy("hackathon_id", "login"))
    periods = people.withColumn("_first", first).groupBy("hackathon_id", "period").agg(
        F.sum("events").alias("events"), F.count("login").alias("developers"), F.count(F.when(F.col("_first") == 0, F.col("login"))).alias("returning")
    )
    busy = by_repo.select("hackathon_id", "period", "repo_name").distinct().join(entered, ["hackathon_id", "repo_name"])
    active = busy.groupBy("hackathon_id", "period").agg(F.count_distinct("project_id").alias("projects"))
    return periods.join(active, ["hackathon_id", "period"]).select("hackathon_id", "period", "events", "projects", "developers", "returning")
