"""Requests, monthly activity, reach, repairs and sending, from small tables made up here."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from builders import event, notification, project, state, stored, table, ts, user, write_tables
from devpulse.operators.delivery import notification_reach
from devpulse.plans import contributions, requests
from devpulse.plans.sending import send_outbox
from devpulse.sources import chain
from devpulse.sources.tables import Catalog


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=str)


def push(eid, login, repo, when, payload, **more):
    return {**event(eid, login, repo, when, **more), "payload": payload}


def test_activity_of_two_requests_at_once(spark, scratch):
    reply = lambda rid, kind, key, body: {"response_id": rid, "kind": kind, "key": key, "chain_id": 43114, "ok": True, "body": json.dumps(body), "error": None, "fetched_at": ts("2025-06-01T00:00:00")}
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "users": [user("u1", "ann", address="0xA"), user("u2", "bob"), user("u3", None)],
            # The first names its members, the second only has a contributor.
            "projects": [project("p1", "o/a,o/b", "h1", ["u1", "u3", "gone"]), project("p2", "o/b", "h1", None), project("p3", "o/c", "h2", ["u3"]), project("p4", "o/a", "unknown", ["u2"])],
            "hackathons": [{"id": "h1"}, {"id": "h2"}, {"id": "h3"}],
            "repositories": [stored("r1", "u1", "o/a", 2, 100, 200), stored("r2", "u1", "o/c", 5, 50, 60), stored("r3", "u2", "o/c", 7, None, None)],
            "github_events": [event("1", "ann", "o/b", "300"), event("2", "ann", "o/a", "400"), event("3", "bob", "o/a", "500")],
            "chain_responses": [reply(1, "deployments", "0xA", {"contracts": [1, {"address": "0xc"}]}), reply(2, "transaction", "0xc", {"nativeTransaction": {"from": {"address": "0xA"}, "blockTimestamp": 9}})],
            "contracts": [],
            "badges": [],
            "user_badges": [],
        },
    )
    columns = ["hackathon_id", "user_id", "repos", "commits", "first_contribution", "last_contribution", "mainnet_contracts", "badges"]
    assert rows_of(requests.hackathon_activity(spark, root), *columns) == [
        ("h1", "u1", 2, 4, 100, 400, 1, 0),
        ("h2", "u1", 1, 5, 50, 60, 1, 0),
        ("h2", "u2", 1, 7, None, None, 0, 0),
    ]
    # A listing with an odd element is usable.
    assert chain.ingest_rejects(Catalog(spark, root).chain_responses).count() == 0


def test_months_of_a_project(spark, scratch):
    commits = lambda *shas: json.dumps({"commits": [{"sha": s} for s in shas]})
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "projects": [project("p1", "o/a,o/b"), project("p2", "o/b")],
            "github_events": [
                push("1", "ann", "o/a", "2025-01-31T23:59:59Z", commits("x", "y")),
                push("1", "ann", "o/a", "2025-01-31T23:59:59Z", commits("late"), fetched="2025-06-09T00:00:00"),
                push("2", "ann", "o/b", "2025-02-01T00:00:00Z", commits("x", "", 5, None)),
                push("3", "bob", "o/b", "2025-02-03T00:00:00Z", commits("x")[:-1]),  # cut off
                push("4", None, "o/b", "2025-02-03T00:00:00Z", '{"commits": [7, {"sha": "z"}]}'),
                push("5", "bob", "o/b", "2025-02-04T00:00:00Z", '{"commits": {"sha": "q"}}'),
                push("6", "cy", "o/b", "2025-02-05T00:00:00Z", commits("w"), kind="IssuesEvent"),
                push("7", "cy", "o/x", "2025-02-05T00:00:00Z", commits("w")),
                push("8", "cy", "o/b", "never", commits("w")),
            ],
        },
    )
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert rows_of(contributions.project_activity_by_month(spark, root)) == [
        ("p1", january, 1, 2, 1, 1),
        ("p1", february, 5, 2, 3, 2),
        ("p2", february, 5, 2, 3, 3),
    ]


def test_reach_counts_each_recipient_once(spark):
    people = [user("ann", email="ann@x.example"), user("bob", email="bob@x.example"), user("cy")]
    queue = [notification(1, "ann,ann@x.example,bob,cy,ghost,", status="sent"), notification(2, "")]
    states = [
        state(1, "inbox", 1, "ann", "read"), state(2, "inbox", 1, "ann", "sent"), state(3, "email", 1, "ann@x.example", "sent"),
        state(4, "email", 1, "bob@x.example", "sent"), state(5, "inbox", 1, "bob", "error"), state(6, "inbox", 1, "ghost", "sent"), state(7, "inbox", 2, "ann", "sent"),
    ]
    reach = notification_reach(table(spark, "notifications", queue), table(spark, "delivery_states", states), table(spark, "users", people))
    assert rows_of(reach, "notification_id", "recipients", "inbox", "read", "email", "unreached") == [(1, 3, 1, 1, 2, 1), (2, 0, 0, 0, 0, 0)]


def test_late_events_are_recounted_alone(spark, scratch):
    old, new = "2025-02-01T00:00:00", "2025-03-02T00:00:00"
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "users": [user("u1", "ann"), user("u2", "bob")],
            "projects": [project("p1", "o/a,o/b")],
            "repositories": [stored("r1", "u1", "o/a", 1, 300, 300), stored("r2", "u1", "o/a", 9, 1, 100), stored("r3", "u2", "o/b", 1, 200, 200), stored("r4", "u1", "o/b", 1, None, None)],
            "github_events": [
                event("1", "ann", "o/a", "300", fetched=old),
                event("2", "ann", "o/a", "150", fetched=new),  # before the first row's mark only
                event("3", "bob", "o/b", "200", fetched=old),
                event("3", "bob", "o/b", "200", fetched=new),  # polled again
                event("4", "bob", "o/b", "900", fetched=new),  # not late
            ],
        },
    )
    catalog = Catalog(spark, root, store=scratch + "/store")
    repaired = contributions.repair_late_contributions(catalog, dt.datetime(2025, 3, 1))
    assert rows_of(repaired, "user_id", "repo_name", "commits", "first_contribution", "last_contribution", "repaired") == [
        ("u1", "o/a", 2, 150, 300, True), ("u1", "o/a", 9, 1, 100, False), ("u1", "o/b", 1, None, None, False), ("u2", "o/b", 1, 200, 200, False),
    ]
    assert rows_of(catalog.repositories, "id", "commits") == [("r1", 2), ("r2", 9), ("r3", 1), ("r4", 1)]


def test_links_are_repaired_once(spark, scratch):
    link = lambda p, r: {"project_id": p, "repository_id": r}
    root = write_tables(
        spark,
        scratch + "/in",
        {
            "projects": [project("p1", "o/a"), project("p2", "o/a")],
            "repositories": [stored("r1", "u1", "o/a", 1, 1, 1), stored("r2", "u2", "o/z", 1, 1, 1)],
            "project_repositories": [link("p1", "r1"), link("p1", "r1"), link("gone", "r1"), link("p1", "gone"), link("p1", "r2")],
        },
    )
    assert rows_of(contributions.repair_project_links(spark, root)) == [
        ("gone", "r1", "removed"), ("p1", "gone", "removed"), ("p1", "r1", "kept"), ("p1", "r2", "kept"), ("p2", "r1", "added"),
    ]


def mail_service(fails_at=None):
    """A made-up mail service: "ok" is sent, "later" once put off, "mute" never answered."""

    def send(kind, items):
        assert all(i["delivery_key"] == f"email/{i['notification_id']}/{i['audience']}" and i["title"] for i in items)
        sending = items[0]["sending"]
        if sending == fails_at:
            raise RuntimeError("the service is down")
        known = {"ok@x.example": ("sent", ""), "later@x.example": ("retry", "busy") if sending == 1 else ("sent", "")}
        return [known.get(i["audience"]) for i in items]

    return send


def test_outbox_is_sent_until_settled_across_a_stop(spark, scratch):
    people = [user(n, email=f"{n}@x.example", means={"message": [False, True]}) for n in ("ok", "later", "mute")]
    states = [state(1, "email", 1, "mute@x.example", "retry", 1, "Unknown error")]
    root = write_tables(spark, scratch + "/in", {"users": people, "notifications": [notification(1, "ok,later,mute")], "delivery_states": states})
    with pytest.raises(Exception, match="service is down"):
        send_outbox(Catalog(spark, root), scratch + "/mail", mail_service(fails_at=2))
    catalog = Catalog(spark, root)
    settled = send_outbox(catalog, scratch + "/mail", mail_service())
    expected = [(1, "later@x.example", 2, "sent", "", 2), (1, "mute@x.example", 2, "error", "Unknown error", 3), (1, "ok@x.example", 1, "sent", "", 1)]
    assert rows_of(settled) == expected
    assert rows_of(catalog.delivery_states, "audience", "status", "attempts") == [(a, s, n) for _, a, _, s, _, n in expected]
    assert rows_of(send_outbox(Catalog(spark, root), scratch + "/mail", mail_service(fails_at=3))) == expected
