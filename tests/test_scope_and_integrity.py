"""Scope, paging, integrity audits, typed reads and plan shapes."""

from __future__ import annotations

import os

import pytest

from builders import project, stored, table, user, write_tables
from devpulse.operators import integrity, scope
from devpulse.plans import activity, contracts, contributions, notifications
from devpulse.sources.tables import SchemaMismatch, read_table


def test_number_in_order_matches_brute_force(spark):
    # Made-up keys with mixed case, spaces and non-ASCII text.
    keys = ["b", "a", "Z", " a", "é", "ab", "a b", "zz", "B", "0", "~"] + [f"k{i:03d}" for i in range(50)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    numbered = sorted((r["pos"], r["key"]) for r in scope.number_in_order(df, "key").collect())
    expected = list(enumerate(sorted(keys, key=lambda s: s.encode("utf-8")), start=1))
    assert numbered == expected


def test_pages_are_one_based_and_bounded(spark):
    keys = spark.createDataFrame([(i, f"k{i}") for i in range(1, 2501)], "pos bigint, key string")
    assert [r["pos"] for r in scope.page_keys(keys, 2).orderBy("pos").collect()][:2] == [1001, 1002]
    assert scope.page_keys(keys, 3).count() == 500
    assert scope.page_keys(keys, 4).count() == 0
    users = table(spark, "users", [user(f"u{i:04d}", f"l{i}") for i in range(1500)])
    page = scope.page_users(users, 2).orderBy("position").collect()
    assert (page[0]["position"], page[0]["id"], len(page)) == (1001, "u1000", 500)


def test_resolve_scope_cases(spark):
    users = table(spark, "users", [user("u1", "ann"), user("u2", "bob"), user("u3", None), user("u4", "")])
    projects = table(spark, "projects", [project("p1", "o/a", name="Alpha"), project("p2", "o/b", name="Beta")])
    repositories = table(spark, "repositories", [stored("r1", "u1", "o/a", 1, 1, 1), stored("r2", "u3", "o/a", 1, 1, 1)])

    def scope_of(logins, names):
        ls = spark.createDataFrame([(x,) for x in logins], "login string")
        ns = spark.createDataFrame([(x,) for x in names], "name string")
        return sorted((r["kind"], r["value"]) for r in scope.resolve_scope(users, projects, repositories, ls, ns).collect())

    assert scope_of([], ["Alpha", "", None]) == [("login", "ann"), ("project", "Alpha")]
    assert scope_of(["bob"], []) == [("login", "bob"), ("project", "Alpha"), ("project", "Beta")]
    assert scope_of([], []) == [("login", "ann"), ("login", "bob"), ("project", "Alpha"), ("project", "Beta")]
    assert scope_of(["x"], ["Beta"]) == [("login", "x"), ("project", "Beta")]


def test_constraint_violations(spark):
    repositories = table(
        spark,
        "repositories",
        [stored("r1", "u1", "o/a", 1, 1, 1), stored("r1", "u9", "o/b", 1, 1, 1), stored(None, None, "o/c", 1, 1, 1)],
    )
    users = table(spark, "users", [user("u1", "ann")])
    contracts_ = table(
        spark,
        "contracts",
        [{"id": 1, "address": "0xc"}, {"id": 2, "address": "0xc"}, {"id": 2, "address": None}, {"id": 3, "address": None}],
    )
    awards = table(
        spark,
        "user_badges",
        [{"id": "a1", "user_id": "u1", "badge_id": "b1"}, {"id": "a2", "user_id": "u7", "badge_id": "b9"}],
    )
    badges = table(spark, "badges", [{"id": "b1"}])
    got = sorted(
        ((r["rule"], r["key_value"], r["rows"])
         for r in integrity.constraint_violations(repositories, users, contracts_, awards, badges).collect()),
        key=lambda t: (t[0], t[1] or ""),
    )
    assert got == [
        ("contracts_address_unique", "0xc", 2),
        ("contracts_pk", "2", 2),
        ("repositories_pk", None, 1),
        ("repositories_pk", "r1", 2),
        ("repositories_user_fk", "u9", 1),
        ("user_badges_badge_fk", "b9", 1),
        ("user_badges_not_null", "a1", 1),
        ("user_badges_not_null", "a2", 1),
        ("user_badges_user_fk", "u7", 1),
    ]


def test_cascades(spark):
    repositories = table(spark, "repositories", [stored("r1", "u1", "o/a", 1, 1, 1), stored("r2", "u2", "o/a", 1, 1, 1),
                                                stored("r3", "u9", "o/a", 1, 1, 1)])
    links = table(spark, "project_repositories", [{"project_id": "p1", "repository_id": "r1"}, {"project_id": "p2", "repository_id": "r2"}])
    deleted = spark.createDataFrame([("u1",)], "id string")
    kept = integrity.delete_users(repositories, deleted)
    assert sorted(r["id"] for r in kept.collect()) == ["r2", "r3"]
    assert [r["repository_id"] for r in integrity.delete_links(links, kept).collect()] == ["r2"]
    mapping = spark.createDataFrame([("u2", "u5")], "old_id string, new_id string")
    assert sorted(r["user_id"] for r in integrity.rekey_users(repositories, mapping).collect()) == ["u1", "u5", "u9"]
    assert [r["project_id"] for r in integrity.delete_projects(links, spark.createDataFrame([("p1",)], "id string")).collect()] == ["p2"]


def test_typed_read_fails_on_schema_mismatch(spark, scratch):
    write_tables(spark, scratch, {"users": [user("u1", "ann")]})
    assert read_table(spark, scratch, "users").count() == 1
    spark.createDataFrame([("u1", 5)], "id string, email int").write.parquet(scratch + "/broken.parquet")
    with pytest.raises(SchemaMismatch):
        from devpulse.sources.tables import read_parquet
        from devpulse import schemas

        read_parquet(spark, scratch + "/broken.parquet", schemas.USERS, "users")


@pytest.mark.parametrize(
    "job",
    [
        contributions.user_contributions,
        contributions.contribution_stats,
        contracts.account_contracts,
        activity.user_activity,
        notifications.suppress_settled,
        notifications.user_inbox,
        notifications.users_by_id_or_email,
    ],
)
def test_plans_have_no_python_and_no_nested_loops(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = notifications.unsent_notifications(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(status" in plan
    assert "ReadSchema: struct<id:bigint,type:string,content_type:string,status:string,audience:string,created_at:timestamp>" in plan
