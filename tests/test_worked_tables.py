"""One small set of tables, with what each lookup, join and profile job must give for it.

People, repos, wallets, chain replies and badges are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from builders import event, notification, project, request, state, stored, ts, user, write_tables
from devpulse.operators import scope
from devpulse.plans import activity, contracts, contributions, notifications, tables
from devpulse.sources.tables import Catalog

MAIN, TEST = 43114, 43113


def reply(rid: int, kind: str, key: str, chain: int, body: dict) -> dict:
    return {"response_id": rid, "kind": kind, "key": key, "chain_id": chain, "ok": True, "body": json.dumps(body),
            "fetched_at": ts("2025-06-01T00:00:00")}


def listing(rid: int, wallet: str, chain: int, *addresses: str) -> dict:
    return reply(rid, "deployments", wallet, chain, {"contracts": [{"address": a} for a in addresses]})


def lookup(rid: int, address: str, chain: int, deployer: str, seconds: int) -> dict:
    return reply(rid, "transaction", address, chain, {"nativeTransaction": {"from": {"address": deployer}, "blockTimestamp": seconds}})


def contract(cid: int, chain: int | None, address: str, deployer: str, seconds: int) -> dict:
    return {"id": cid, "chain_id": chain, "address": address, "deployer_address": deployer, "timestamp": seconds}


def award(aid: str, uid: str, badge: str, evidence: str | None) -> dict:
    return {"id": aid, "user_id": uid, "badge_id": badge, "awarded_at": dt.datetime(2025, 1, 1), "evidence": evidence}


TABLES = {
    "users": [
        user("u-ann", "ann", address="0xa", roles=["devrel"]),
        user("u-bob", "Bob ", address="0xB"),  # neither the login bob nor the wallet 0xb
        user("u-cy", None, address="0xc"),
        user("u-dee", "dee"),
    ],
    "projects": [project("p1", "o/a, https://api.github.com/repos/o/b"), project("p2", "o/a"), project("p3", None)],
    "repositories": [
        stored("r1", "u-ann", "o/a", 3, 100, 200),
        stored("r2", "u-ann", "o/a", 1, 250, 250),
        stored("r3", "u-bob", "o/elsewhere", 5, None, None),
        stored("r4", "u-bob", "o/b", 1, 50, 50, repo_id=None),
    ],
    "github_events": [event("1", "ann", "o/a", "300"), event("2", "dee", "o/b", "400", repo_id=2), event("3", "bob", "o/a", "500")],
    "chain_responses": [
        listing(1, "0xa", MAIN, "0x2", "0x1"),
        lookup(2, "0x1", MAIN, "0xa", 11),
        listing(3, "0xa", TEST, "0x0"),
        lookup(4, "0x0", TEST, "0xa", 5),
        listing(5, "0xb", MAIN),
    ],
    "contracts": [contract(7, MAIN, "0x2", "0xa", 22), contract(8, None, "0x8", "0xa", 1), contract(9, MAIN, "0x3", "0xB", 9)],
    "badges": [{"id": "b1", "name": "First", "description": "d", "category": None, "points": 5}],
    "user_badges": [award("a1", "u-ann", "b1", '[{"id": "e1", "n": 1}]'), award("a2", "u-ann", "gone", None), award("a3", "ghost", "b1", None)],
    "hackathons": [],
    "notification_requests": [request(1, "u-ann", users=["u-bob"]), request(2, "u-ann", users=["u-bob", "x@x.example"]), request(3, "u-bob", True)],
    "notifications": [
        {**notification(1, "u-ann"), "template": "t1"},
        {**notification(4, "u-ann", status="sent"), "template": "t1"},
        {**notification(5, "u-ann", status="retry"), "template": "t9"},
    ],
    "templates": [{"id": "t1", "template": "Hi {{name}}"}, {"id": "t2", "template": None}],
    "delivery_states": [
        state(1, "inbox", 4, "u-ann", "retry"),
        state(2, "inbox", 1, "u-ann", "sent"),
        state(3, "email", 4, "u-ann", "sent"),  # settled, and so is its notification
        state(4, "inbox", 99, "u-ann", "retry"),  # no longer queued
        state(5, "inbox", 1, "u-bob", "read"),
        state(6, "email", 5, "u-ann", "error"),
    ],
}
BADGE = ("b1", "First", "d", None, 5, "1735689600000", [("e1",)])
ANN = {
    "contributions": [("o/a", "1", 4, 100, 300), ("o/a", "1", 2, 250, 300)],
    "contracts": [(MAIN, "0x1", 11), (MAIN, "0x2", 22), (TEST, "0x0", 5)],
    "badges": [BADGE],
}
PROFILES = [
    ("ann", "u-ann", *ANN.values()),
    ("Bob ", "u-bob", [("o/b", None, 1, 50, 50)], [], []),
    ("dee", "u-dee", [("o/b", "2", 1, 400, 400)], [], []),
]

EXPECTED = {
    activity.user_activity: ("login, user_id, contributions, contracts, badges", PROFILES),
    activity.assemble_activity: ("login, user_id, contributions, contracts, badges", PROFILES),
    activity.badges_by_user: ("user_id, badges", [("u-ann", [BADGE]), ("u-bob", []), ("u-dee", [])]),
    activity.user_badge_rows: (
        "user_id, award_id, badge_id, name, points",
        [("u-ann", "a1", "b1", "First", 5), ("u-ann", "a2", "gone", None, None), ("u-bob", None, None, None, None), ("u-dee", None, None, None, None)],
    ),
    activity.multichain_contracts: (
        "user_id, chain_rank, chain_id, address, timestamp",
        [("u-ann", 1, MAIN, "0x1", 11), ("u-ann", 1, MAIN, "0x2", 22), ("u-ann", 2, TEST, "0x0", 5)],
    ),
    contracts.contracts_by_account: (
        "account, chain_id, contracts",
        [("0xa", MAIN, [("0x1", "0xa", 11, True), ("0x2", "0xa", 22, False)]), ("0xa", TEST, [("0x0", "0xa", 5, True)]), ("0xb", MAIN, [])],
    ),
    contracts.contracts_by_deployer: ("id, chain_id, address, deployer_address, timestamp", [(7, MAIN, "0x2", "0xa", 22)]),
    contracts.union_contracts: (
        "chain_id, address, deployer_address, timestamp, origin",
        [(MAIN, "0x1", "0xa", 11, "new"), (TEST, "0x0", "0xa", 5, "new"), (MAIN, "0x2", "0xa", 22, "stored")],
    ),
    contributions.union_contributions: (
        "user_id, repo_name, repo_id, commits, first_contribution, last_contribution, origin",
        [
            ("u-dee", "o/b", "2", 1, 400, 400, "new"),
            ("u-ann", "o/a", "1", 4, 100, 300, "stored"),
            ("u-ann", "o/a", "1", 2, 250, 300, "stored"),
            ("u-bob", "o/b", None, 1, 50, 50, "stored"),
        ],
    ),
    contributions.project_catalog: (
        "project_id, repository_id, repo_name, repo_id, user_id, first_contribution",
        [
            *((p, *row) for p in ("p1", "p2") for row in (("r1", "o/a", "1", "u-ann", 100), ("r2", "o/a", "1", "u-ann", 250))),
            ("p1", "r4", "o/b", None, "u-bob", 50),
            ("p3", None, None, None, None, None),
        ],
    ),
    contributions.classify_catalog: (
        "project_id, repository_id, is_tracked",
        [("p1", "r1", True), ("p1", "r2", True), ("p1", "r4", False), ("p2", "r1", True), ("p2", "r2", True), ("p3", None, False)],
    ),
    contributions.default_contribution_bounds: (
        "id, first_contribution, last_contribution",
        [("r1", 100, 200), ("r2", 250, 250), ("r3", 0, 0), ("r4", 50, 50)],
    ),
    contributions.contributions_by_project: (
        "project_id, contributors, commits, first_contribution, last_contribution",
        [("p1", 2, 5, 50, 250), ("p2", 1, 4, 100, 250), ("p3", 0, 0, None, None)],
    ),
    tables.user_projects: ("user_id, project_id", [("u-ann", "p1"), ("u-ann", "p2"), ("u-bob", "p1")]),
    tables.templates_by_id: ("id, template, notifications", [("t1", "Hi {{name}}", 2), ("t9", None, 1)]),
    notifications.delivery_states_by_status: (
        "id, channel, notification_id, audience, status",
        [(1, "inbox", 4, "u-ann", "retry"), (2, "inbox", 1, "u-ann", "sent"), (6, "email", 5, "u-ann", "error")],
    ),
}


@pytest.fixture(scope="module")
def root(spark) -> str:
    return write_tables(spark, tempfile.mkdtemp(prefix="devpulse-worked-"), TABLES)


def plain(value):
    """Rows and lists of rows as tuples and lists."""
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return [plain(v) for v in value] if isinstance(value, list) else value


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_gives_the_expected_rows(spark, root, job):
    columns, rows = EXPECTED[job]
    got = [plain(r) for r in job(spark, root).select(*columns.split(", ")).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_profile_documents_keep_null_fields(spark, root):
    documents = {r.login: json.loads(r.json) for r in activity.export_json(spark, root).collect()}
    assert documents["Bob "] == {
        "contributionsData": [{"repo_name": "o/b", "repo_id": None, "commits": 1, "first_contribution": 50, "last_contribution": 50}],
        "chainData": [],
        "badgesData": [],
    }
    names = ("id", "name", "description", "category", "points", "awarded_at")
    assert documents["ann"]["badgesData"] == [{**dict(zip(names, BADGE)), "evidence": [{"id": "e1"}]}]


def test_logins_compare_exactly(spark, root):
    asked = spark.createDataFrame([("ann",), ("ann",), ("Dee",), ("Bob",), (None,)], "login string")
    found = scope.users_by_login(Catalog(spark, root).users, asked).collect()
    assert [tuple(r) for r in found] == [("u-ann", "ann", "0xa")]


def test_only_new_requests_join_the_queue(spark, root, scratch):
    now = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    catalog = Catalog(spark, root, store=scratch)
    for _ in range(2):  # the second run finds all of them queued
        notifications.run_create_notifications(catalog, now)
        queue = {r.id: (r.title, r.status, r.audience) for r in catalog.notifications.collect()}
        assert catalog.notifications.count() == len(queue) and set(queue) == {1, 2, 4, 5}  # request 3 may reach nobody
        assert queue[1] == ("title 1", "pending", "u-ann")
        assert queue[2] == ("request 2", "pending", "u-bob,x@x.example")


def test_inbox_keeps_twenty_unread_items(spark, scratch):
    items = range(1, 23)
    folder = write_tables(spark, scratch, {
        "notifications": [notification(i, "u-ann", status="sent") for i in items],
        "delivery_states": [state(i, "inbox", i, "u-ann", "read" if i == 22 else "sent") for i in items],
    })
    kept = notifications.inbox_top_k(spark, folder).select("rank", "notification_id").collect()
    assert sorted(map(tuple, kept)) == [(rank, 22 - rank) for rank in range(1, 21)]
