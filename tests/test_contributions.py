"""Worked cases for contribution state, from small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import event, project, stored, table, user, write_tables
from devpulse.functions.repos import repo_names
from devpulse.functions.times import event_millis
from devpulse.operators import contributions as ops
from devpulse.plans.contributions import compute_contributions, run_contributions
from devpulse.sources import events as feed
from devpulse.sources.tables import Catalog


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_event_time_forms(spark):
    # Made-up time texts in every accepted form, plus rejected ones.
    cases = {
        "2025-01-01T00:00:00Z": 1735689600000,
        "2025-01-01 00:00:00+00:00": 1735689600000,
        "2025-01-01T00:00:00.1239Z": 1735689600123,
        "2025-01-01T05:30:00+05:30": 1735689600000,
        "2024-12-31T19:00:00-05:00": 1735689600000,
        "1735689600000": 1735689600000,
        "": None,
        "2025-01-01T00:00:00": None,
        "2025-02-30T00:00:00Z": None,
        "soon": None,
        " 1735689600000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["ms"] for r in df.select("t", event_millis(F.col("t")).alias("ms")).collect()}
    assert got == {**cases, None: None}


def test_repo_list_cleaning(spark):
    df = spark.createDataFrame(
        [("https://api.github.com/repos/o/a, o/b ,https://github.com/o/c,\t o/d　,,",)], "l string"
    )
    assert df.select(repo_names(F.col("l")).alias("n")).first()["n"] == [
        "o/a",
        "o/b",
        "https://github.com/o/c",
        "o/d",
    ]


def test_first_load(spark):
    users = table(spark, "users", [user("u1", "ann")])
    projects = table(spark, "projects", [project("p1", "o/a")])
    repositories = table(spark, "repositories", [])
    events = table(
        spark,
        "github_events",
        [
            event("1", "ann", "o/a", "300"),
            event("2", "ann", "o/a", "200"),
            event("3", "ann", "o/a", "100"),
            event("4", "ann", "o/z", "50"),
            event("3", "ann", "o/a", "100", fetched="2025-06-02T00:00:00"),
        ],
    )
    state = compute_contributions(users, projects, repositories, events)
    assert rows_of(state.rows, "login", "repo_name", "commits", "first_contribution", "last_contribution", "is_new") == [
        ("ann", "o/a", 3, 100, 300, True)
    ]


def test_high_water_mark_and_second_contributor(spark):
    users = table(spark, "users", [user("u1", "ann"), user("u2", "bob")])
    projects = table(spark, "projects", [project("p1", "o/a")])
    repositories = table(spark, "repositories", [stored("r1", "u1", "o/a", 3, 100, 300)])
    events = table(
        spark,
        "github_events",
        [
            event("10", "ann", "o/a", "400"),
            event("11", "ann", "o/a", "300"),
            event("12", "ann", "o/a", "250"),
            event("13", "bob", "o/a", "500"),
        ],
    )
    state = compute_contributions(users, projects, repositories, events)
    assert rows_of(state.rows, "login", "commits", "first_contribution", "last_contribution", "is_new") == [
        ("ann", 4, 100, 400, False),
        ("bob", 1, 500, 500, True),
    ]


def test_unknown_and_idle_logins_get_empty_lists(spark):
    users = table(spark, "users", [user("u1", "ann"), user("u2", "idle")])
    projects = table(spark, "projects", [project("p1", "o/a")])
    events = table(spark, "github_events", [event("1", "ann", "o/a", "100"), event("2", "ghost", "o/a", "100")])
    state = compute_contributions(users, projects, table(spark, "repositories", []), events)
    logins = spark.createDataFrame([("ann",), ("ghost",), ("idle",), ("Ann",)], "login string")
    nested = {r["login"]: r["contributions"] for r in ops.contributions_by_user(logins, state.rows).collect()}
    assert [c["commits"] for c in nested["ann"]] == [1]
    assert nested["ghost"] == [] and nested["idle"] == [] and nested["Ann"] == []


def test_duplicated_stored_rows_each_advance(spark):
    users = table(spark, "users", [user("u1", "ann")])
    projects = table(spark, "projects", [project("p1", "o/a")])
    repositories = table(
        spark,
        "repositories",
        [stored("r1", "u1", "o/a", 3, 100, 300), stored("r2", "u1", "o/a", 1, None, None)],
    )
    events = table(spark, "github_events", [event("1", "ann", "o/a", "350")])
    state = compute_contributions(users, projects, repositories, events)
    assert rows_of(state.repositories, "id", "commits", "last_contribution") == [("r1", 4, 350), ("r2", 2, 350)]


def test_rerun_over_written_state_changes_nothing(spark, scratch):
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "users": [user("u1", "ann"), user("u2", "bob")],
            "projects": [project("p1", "o/a, https://api.github.com/repos/o/b"), project("p2", "o/b")],
            "repositories": [stored("r1", "u1", "o/a", 3, 100, 300)],
            "github_events": [
                event("1", "ann", "o/a", "400"),
                event("2", "bob", "o/b", "200"),
                event("3", "bob", "o/b", "2025-01-01T00:00:00Z"),
                event("4", "bob", "o/b", "not a time"),
            ],
        },
    )
    catalog = Catalog(spark, root, store=scratch + "/store")
    first = rows_of(run_contributions(catalog), "login", "repo_name", "commits", "last_contribution")
    repositories_once = rows_of(catalog.repositories, "id", "commits", "last_contribution")
    links_once = rows_of(catalog.project_repositories, "project_id", "repository_id")
    second = rows_of(run_contributions(catalog), "login", "repo_name", "commits", "last_contribution")
    assert first == second
    assert rows_of(catalog.repositories, "id", "commits", "last_contribution") == repositories_once
    assert rows_of(catalog.project_repositories, "project_id", "repository_id") == links_once
    assert [r["id"] for r in catalog.event_rejects.collect()] == ["4"]
    # o/b is listed by p1 and p2; the greater id owns it.
    assert {r["project_id"] for r in catalog.project_repositories.join(catalog.repositories.withColumnRenamed("id", "repository_id"), "repository_id").filter(F.col("repo_name") == "o/b").collect()} == {"p2"}


def test_time_ordered_batches_equal_one_batch(spark):
    users = table(spark, "users", [user("u1", "ann"), user("u2", "bob")])
    projects = table(spark, "projects", [project("p1", "o/a,o/b")])
    feed_rows = [
        event(str(i), "ann" if i % 2 else "bob", "o/a" if i % 3 else "o/b", str(1000 + i * 10)) for i in range(30)
    ]
    cut = 1000 + 15 * 10
    events = table(spark, "github_events", feed_rows)
    empty = table(spark, "repositories", [])
    first = compute_contributions(users, projects, empty, events.filter(F.col("created_at").cast("long") < cut))
    second = compute_contributions(users, projects, first.repositories, events.filter(F.col("created_at").cast("long") >= cut))
    whole = ops.recount_contributions(ops.contribution_stats(feed.timed_events(events)), users, ops.project_repo_names(projects))
    got = rows_of(second.repositories, "user_id", "repo_name", "commits", "first_contribution", "last_contribution")
    want = rows_of(whole, "user_id", "repo_name", "commits", "first_contribution", "last_contribution")
    assert got == want


def test_late_event_is_ignored_until_recount(spark):
    users = table(spark, "users", [user("u1", "ann")])
    projects = table(spark, "projects", [project("p1", "o/a")])
    repositories = table(spark, "repositories", [stored("r1", "u1", "o/a", 2, 100, 300)])
    events = table(spark, "github_events", [event("9", "ann", "o/a", "250")])
    state = compute_contributions(users, projects, repositories, events)
    assert rows_of(state.repositories, "commits", "last_contribution") == [(2, 300)]


def test_newest_repo_id_ties_to_greatest_numeric_id(spark):
    events = table(
        spark,
        "github_events",
        [event("9", "ann", "o/a", "500", repo_id=1), event("10", "ann", "o/a", "500", repo_id=2)],
    )
    stats = ops.contribution_stats(feed.timed_events(events)).first()
    assert stats["repo_id"] == "2" and stats["commits"] == 2


def test_request_leaves_other_state_alone(spark, scratch):
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "users": [user("u1", "ann", address="0xa"), user("u2", "bob", address="0xb"), user("u3", "cat")],
            "projects": [project("p1", "o/a, o/b", name="Alpha"), project("p2", "o/b", name="Beta"), project("p3", "o/c")],
            "repositories": [stored("r1", "u1", "o/a", 3, 100, 300), stored("r2", "u2", "o/a", 5, 100, 300)],
            "github_events": [
                event("1", "ann", "o/a", "400"),
                event("2", "bob", "o/a", "400"),
                event("3", "ann", "o/b", "200"),
                event("4", "ann", "o/c", "200"),
                event("5", "cat", "o/a", "not a time"),
            ],
        },
    )
    logins = spark.createDataFrame([("ann",), ("nobody",), (None,)], "login string")
    names = spark.createDataFrame([("Alpha",)], "name string")

    def state_after(store, **request):
        catalog = Catalog(spark, root, store=scratch + store)
        reply = rows_of(run_contributions(catalog, **request), "login", "repo_name", "commits")
        assert [r["id"] for r in catalog.event_rejects.collect()] == ["5"]
        return reply, rows_of(catalog.repositories, "user_id", "repo_name", "commits"), catalog

    reply, state, catalog = state_after("/both", logins=logins, names=names)
    assert reply == [("ann", "o/a", 4), ("ann", "o/b", 1)]
    assert state == [("u1", "o/a", 4), ("u1", "o/b", 1), ("u2", "o/a", 5)]
    # o/b belongs to the project with the greater id, though only the other was asked for.
    assert {r["project_id"] for r in catalog.project_repositories.join(catalog.repositories.withColumnRenamed("id", "repository_id"), "repository_id").filter(F.col("repo_name") == "o/b").collect()} == {"p2"}
    # Without names every project counts, also one that has no name.
    assert state_after("/logins", logins=logins)[0] == [("ann", "o/a", 4), ("ann", "o/b", 1), ("ann", "o/c", 1)]
    # Without logins the project's contributors count: those with a stored row.
    assert state_after("/names", names=names)[0] == [("ann", "o/a", 4), ("ann", "o/b", 1), ("bob", "o/a", 6)]
