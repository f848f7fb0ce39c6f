"""Contribution jobs over a folder of stored tables.

``compute_contributions`` chains the operators into the next repositories
table, its project links and the per-user reply.  ``user_contributions`` runs
it: it quarantines events without a parseable time, writes the next
repositories and link tables as new versions, and answers from what it wrote,
so a rerun over the written state changes nothing.

The other functions here are the single steps as jobs of ``(spark, root)``,
each reading the tables it needs from ``root``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.times import instant_literal
from devpulse.operators import contributions as ops
from devpulse.operators.scope import requested
from devpulse.sources import events as feed
from devpulse.session import run_dir
from devpulse.sources.tables import Catalog


@dataclass
class ContributionState:
    """Lazy results of one contribution run."""

    names: DataFrame
    events: DataFrame
    repositories: DataFrame
    changed: DataFrame  # the rows of ``repositories`` that are new or advanced
    rows: DataFrame
    rejects: DataFrame


def _events_on_project_repos(github_events: DataFrame, names: DataFrame) -> DataFrame:
    return feed.timed_events(github_events, ops.project_repos(names))


def compute_contributions(
    users: DataFrame,
    projects: DataFrame,
    repositories: DataFrame,
    github_events: DataFrame,
) -> ContributionState:
    names = ops.project_repo_names(projects)
    events = _events_on_project_repos(github_events, names)
    stored = ops.stored_project_rows(repositories, users, names)
    # Events under a shared login belong to its smallest user id only.
    owned = stored.join(ops.login_owners(users), ["login", "user_id"], "left_semi")
    deltas = ops.contribution_deltas(ops.events_after_high_water(owned, events))
    advanced = ops.update_repositories(repositories, deltas)
    new = ops.new_contributions(ops.contribution_stats(events), users, names, repositories)
    next_repositories = ops.insert_repositories(advanced, new)
    moved = repositories.join(deltas.select(F.col("repository_id").alias("id")), "id", "left_semi")
    return ContributionState(
        names=names,
        events=events,
        repositories=next_repositories,
        changed=ops.insert_repositories(ops.update_repositories(moved, deltas), new),
        rows=reply_rows(next_repositories, repositories, users, names),
        rejects=feed.event_time_rejects(github_events),
    )


def reply_rows(
    next_repositories: DataFrame, repositories: DataFrame, users: DataFrame, names: DataFrame
) -> DataFrame:
    """The per-user reply from the next repositories table."""
    in_scope = ops.stored_project_rows(next_repositories, users, names)
    return ops.contribution_rows(users, ops.flag_new_rows(in_scope, repositories))


def covered(
    catalog: Catalog, logins: DataFrame | None = None, names: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The users and projects of a request, saved so that later steps don't resolve it again."""
    users, projects = requested(catalog.users, catalog.projects, catalog.repositories, logins, names)
    if logins is None and names is None:
        return users, projects
    return catalog.keep("requested_users", users), catalog.keep("requested_projects", projects)


def run_contributions(
    catalog: Catalog,
    events: DataFrame | None = None,
    logins: DataFrame | None = None,
    names: DataFrame | None = None,
) -> DataFrame:
    """Advance and extend contribution state; write the next versions; return the reply.

    ``events`` are the landed events of this run, by default the whole feed.
    ``logins`` (``login``) and ``names`` (``name``) ask for some developers and
    projects only: the state of all others stays as it is.
    """
    events = catalog.github_events if events is None else events
    repositories = catalog.repositories
    users, projects = covered(catalog, logins, names)
    asked = events
    if logins is not None or names is not None:
        known = users.select(F.col("github_user_name").alias("_login"))
        asked = events.join(known, F.col("actor.login") == F.col("_login"), "left_semi")
    state = compute_contributions(users, projects, repositories, asked)
    catalog.save("event_rejects", feed.event_time_rejects(events))
    written = catalog.save("repositories", state.repositories)
    # Links and the reply start from the written table, not the event plan.  A repo's
    # owner is chosen among all projects, whatever was asked for.
    owners = ops.repo_owner_project(ops.project_repo_names(catalog.projects))
    catalog.save("project_repositories", ops.add_links(catalog.project_repositories, ops.wanted_links(written, owners)))
    return reply_rows(written, repositories, users, state.names)


def user_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Per registered developer and project repo: advanced stored rows plus new rows."""
    return run_contributions(Catalog(spark, root))


def monthly_contribution_runs(spark: SparkSession, root: str) -> DataFrame:
    """Advance contribution state month by month of landing; return the last repositories table.

    Each run opens the store anew and continues from the last finished run.
    """
    store = run_dir(spark, "monthly")
    days = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    landed = Catalog(spark, root).github_events
    for row in landed.select(F.trunc(days, "month").alias("month")).distinct().orderBy("month").collect():  # one row a month
        catalog = Catalog(spark, root, store)
        begin = dt.datetime.combine(row.month, dt.time())
        end = (begin + dt.timedelta(days=31)).replace(day=1)
        # A range on the column itself reaches the scan, which skips other months.
        run_contributions(catalog, landed.filter((F.col("fetched_at") >= instant_literal(begin)) & (F.col("fetched_at") < instant_literal(end))))
        catalog.finish()
    columns = ["user_id", "repo_name", "repo_id", "commits", "first_contribution", "last_contribution"]
    return Catalog(spark, root, store).repositories.select(*columns)


def contribution_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per login and repo over the whole feed: events, oldest, newest, newest repo id."""
    return ops.contribution_stats(feed.timed_events(Catalog(spark, root).github_events))


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Each landed event row flattened, with its time in epoch milliseconds."""
    return feed.normalize_events(Catalog(spark, root).github_events)


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per distinct event id, from its earliest landing."""
    return feed.ingest_events(Catalog(spark, root).github_events)


def project_repo_names(spark: SparkSession, root: str) -> DataFrame:
    """Clean repo names of each project's repository list."""
    return ops.project_repo_names(Catalog(spark, root).projects)


def repo_owner_project(spark: SparkSession, root: str) -> DataFrame:
    """One owner project per listed repo name."""
    return ops.repo_owner_project(ops.project_repo_names(Catalog(spark, root).projects))


def _stored_and_events(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    names = ops.project_repo_names(catalog.projects)
    stored = ops.stored_project_rows(catalog.repositories, catalog.users, names)
    return stored, _events_on_project_repos(catalog.github_events, names)


def events_after_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows paired with their developer's events after the row's mark."""
    stored, events = _stored_and_events(Catalog(spark, root))
    return ops.events_after_high_water(stored, events)


def contribution_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Per stored row with later events: their number and the newest time."""
    stored, events = _stored_and_events(Catalog(spark, root))
    return ops.contribution_deltas(ops.events_after_high_water(stored, events))


def update_repositories(spark: SparkSession, root: str) -> DataFrame:
    """The repositories table with stored rows advanced by their deltas (written)."""
    catalog = Catalog(spark, root)
    stored, events = _stored_and_events(catalog)
    deltas = ops.contribution_deltas(ops.events_after_high_water(stored, events))
    return catalog.save("repositories", ops.update_repositories(catalog.repositories, deltas))


def new_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Registered developer and project repo pairs with events and no stored row."""
    catalog = Catalog(spark, root)
    names = ops.project_repo_names(catalog.projects)
    events = _events_on_project_repos(catalog.github_events, names)
    return ops.new_contributions(ops.contribution_stats(events), catalog.users, names, catalog.repositories)


def insert_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows plus new pairs with fresh ids, written as the next version."""
    catalog = Catalog(spark, root)
    repositories = catalog.repositories
    names = ops.project_repo_names(catalog.projects)
    events = _events_on_project_repos(catalog.github_events, names)
    new = ops.new_contributions(ops.contribution_stats(events), catalog.users, names, repositories)
    return catalog.save("repositories", ops.insert_repositories(repositories, new))


def link_project_repositories(spark: SparkSession, root: str) -> DataFrame:
    """Links of the next repositories table to the projects owning their repos (written)."""
    catalog = Catalog(spark, root)
    repositories = catalog.repositories
    names = ops.project_repo_names(catalog.projects)
    events = _events_on_project_repos(catalog.github_events, names)
    new = ops.new_contributions(ops.contribution_stats(events), catalog.users, names, repositories)
    next_repositories = ops.insert_repositories(repositories, new)
    wanted = catalog.keep("links", ops.wanted_links(next_repositories, ops.repo_owner_project(names)))
    catalog.save("project_repositories", ops.add_links(catalog.project_repositories, wanted))
    return wanted


def repair_project_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored links without those of deleted rows and with the missing ones (written)."""
    catalog = Catalog(spark, root)
    projects, repositories = catalog.projects, catalog.repositories
    wanted = ops.wanted_links(repositories, ops.repo_owner_project(ops.project_repo_names(projects)))
    judged = catalog.keep("links", ops.repair_links(catalog.project_repositories, wanted, projects, repositories))
    catalog.save("project_repositories", judged.filter("action <> 'removed'"))
    return judged


def union_contributions(spark: SparkSession, root: str) -> DataFrame:
    """New rows then advanced stored rows, tagged by origin."""
    catalog = Catalog(spark, root)
    users, repositories = catalog.users, catalog.repositories
    names = ops.project_repo_names(catalog.projects)
    events = _events_on_project_repos(catalog.github_events, names)
    stored = ops.stored_project_rows(repositories, users, names)
    deltas = ops.contribution_deltas(ops.events_after_high_water(stored, events))
    advanced = ops.stored_project_rows(ops.update_repositories(repositories, deltas), users, names)
    new = ops.new_contributions(ops.contribution_stats(events), users, names, repositories)
    return ops.union_contributions(new, advanced)


def project_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every project with its stored rows, padded for projects without any."""
    catalog = Catalog(spark, root)
    return ops.project_catalog(catalog.projects, catalog.repositories)


def contributions_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Per project: contributors, repos, event counts and bounds from the stored state."""
    catalog = Catalog(spark, root)
    return ops.contributions_by_project(catalog.projects, catalog.repositories, catalog.users)


def classify_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows marked tracked or untracked."""
    catalog = Catalog(spark, root)
    return ops.classify_catalog(ops.project_catalog(catalog.projects, catalog.repositories))


def default_contribution_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Stored bounds as numbers, missing ones as 0."""
    return ops.default_contribution_bounds(Catalog(spark, root).repositories)


def recount_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Contribution state rebuilt from the whole feed; writes a fresh repositories version."""
    catalog = Catalog(spark, root)
    names = ops.project_repo_names(catalog.projects)
    events = _events_on_project_repos(catalog.github_events, names)
    recount = ops.recount_contributions(ops.contribution_stats(events), catalog.users, names)
    counted = catalog.keep("recount", recount)
    catalog.save("repositories", ops.insert_repositories(catalog.repositories.limit(0), counted))
    return counted


def project_activity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per project and month: events, pushed commits, developers and newcomers."""
    catalog = Catalog(spark, root)
    names = ops.project_repo_names(catalog.projects)
    # Two aggregations start from these rows.
    activity = catalog.keep("project_events", feed.project_events(catalog.github_events, ops.project_repos(names)))
    return ops.project_months(activity, names)


def repair_late_contributions(catalog: Catalog, since: dt.datetime) -> DataFrame:
    """Recount only the stored rows that events landed from ``since`` on have bypassed.

    An event is late if it first landed then, yet happened no later than its row's mark.
    Writes the next repositories table; all other rows stay as they are.
    """
    users, repositories, landed = catalog.users, catalog.repositories, catalog.github_events
    names = ops.project_repo_names(catalog.projects)
    moment = instant_literal(since)
    recent = _events_on_project_repos(landed.filter(F.col("fetched_at") >= moment), names)
    suspects = catalog.keep("suspects", ops.bypassed_rows(repositories, recent, users))
    # Later polls of events that had landed before are no news.
    known = feed.normalize_events(landed.filter(F.col("fetched_at") < moment)).filter("event_ms is not null")
    late = catalog.keep("late", suspects.join(known.select(F.col("id").alias("event_id")), "event_id", "left_anti"))
    pairs = late.select(F.col("login").alias("_login"), F.col("repo_name").alias("_repo")).distinct()
    touched = landed.join(pairs, (F.col("actor.login") == F.col("_login")) & (F.col("repo.name") == F.col("_repo")), "left_semi")
    recount = ops.recount_contributions(ops.contribution_stats(feed.timed_events(touched)), users, names)
    repaired = catalog.keep("repaired", ops.repair_rows(repositories, late, recount))
    catalog.save("repositories", repaired)
    return repaired.select("user_id", "repo_name", "repo_id", "commits", "first_contribution", "last_contribution", "repaired")


def hackathon_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per hackathon and 30-day period since its start: how many projects and developers go on."""
    catalog = Catalog(spark, root)
    names = ops.project_repo_names(catalog.projects)
    entered = names.join(catalog.projects.filter("hackathon_id is not null").select(F.col("id").alias("project_id")), "project_id", "left_semi")
    activity = catalog.keep("project_events", feed.project_events(catalog.github_events, ops.project_repos(entered)))
    return ops.hackathon_periods(activity, catalog.hackathons, catalog.projects, names)
