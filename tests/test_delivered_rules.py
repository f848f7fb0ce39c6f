"""Worked cases of delivery, webhook replies, shared logins, strict parsing and saved runs.

All people, ids, replies and broken texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import event, notification, project, state, stored, table, ts, user, write_tables
from devpulse.functions.times import event_millis
from devpulse.operators import activity, delivery
from devpulse.plans import contributions
from devpulse.plans.notifications import run_tick, run_until_settled
from devpulse.sources import chain
from devpulse.sources.tables import Catalog
from devpulse.streaming import jobs

NOW = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def key(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_mail_flag_without_address_gives_no_delivery_and_the_loop_ends(spark, scratch):
    tables = {
        "users": [user("ann", "ann", None, means={"message": [False, True]}), user("bob", "bob", "", means={"message": [False, False]})],
        "notifications": [notification(1, "ann"), notification(2, "bob"), notification(3, "")],
        "delivery_states": [],
    }
    root = write_tables(spark, scratch + "/in", tables)
    rows = key(run_until_settled(Catalog(spark, root), NOW), "notification_id", "audience", "status", "error", "attempts")
    assert rows == [(2, "bob", "error", "No notification means enabled", 3), (3, "", "error", "User not found", 3)]


def test_webhook_replies_decide_mail_outcomes(spark, scratch):
    mail = {"message": [False, True], "marketing": [False, True]}
    people = [user(n, n, f"{n}@x.example", means=mail) for n in ("ann", "bob", "cat", "dan", "eve")]
    receipt = lambda rid, who, status, error=None: {"receipt_id": rid, "notification_id": 1, "audience": f"{who}@x.example", "status": status, "error": error}
    tables = {
        "users": people,
        "notifications": [notification(1, "ann,bob,cat,dan,eve"), notification(2, "ann", kind="marketing")],
        "delivery_states": [state(7, "email", 1, "cat@x.example", "retry", 5), state(8, "email", 1, "dan@x.example", "retry", 2)],
        "email_receipts": [receipt(1, "ann", "error", "old"), receipt(2, "ann", "sent"), receipt(3, "bob", "error", "bounced"), receipt(4, "cat", "retry", "busy"), receipt(5, "eve", "queued", "later")],
    }
    catalog = Catalog(spark, write_tables(spark, scratch + "/in", tables))
    rows = key(run_tick(catalog, NOW, catalog.email_receipts), "notification_id", "audience", "status", "error", "attempts")
    assert rows == [
        (1, "ann@x.example", "sent", None, 1),
        (1, "bob@x.example", "error", "bounced", 1),
        (1, "cat@x.example", "retry", "busy", 6),
        (1, "dan@x.example", "error", "Unknown error", 3),
        (1, "eve@x.example", "retry", "Unknown error", 1),
        (2, "ann@x.example", "error", "Unsupported notification type", 1),
    ]


def test_later_notifications_join_a_resumed_dispatch(spark, scratch):
    tables = {"users": [user("ann", "ann", means={"message": [True]})], "notifications": [notification(1, "ann")], "delivery_states": []}
    root = write_tables(spark, scratch + "/in", tables)
    run = lambda: key(jobs.stream_dispatch(spark, root, scratch + "/out", scratch + "/checkpoint", "1 second"), "notification_id", "audience", "status")
    assert run() == [(1, "ann", "sent")]
    written = jobs.BatchLog(spark, scratch + "/out").commits().count()
    table(spark, "notifications", [notification(2, "ann")]).write.mode("append").parquet(f"{root}/notifications.parquet")
    assert run() == [(1, "ann", "sent"), (2, "ann", "sent")]
    assert jobs.BatchLog(spark, scratch + "/out").commits().count() == written + 1


def test_shared_login_advances_only_the_smallest_user(spark):
    users = table(spark, "users", [user("u1", "ann"), user("u2", "ann")])
    repositories = table(spark, "repositories", [stored("r2", "u2", "o/a", 3, 100, 300)])
    events = table(spark, "github_events", [event("1", "ann", "o/a", "400")])
    result = contributions.compute_contributions(users, table(spark, "projects", [project("p", "o/a")]), repositories, events)
    assert key(result.repositories, "user_id", "commits") == [("u1", 1), ("u2", 3)]


def test_streams_read_tables_stored_as_folders(spark, scratch):
    events = [event(str(i), "ann", "o/a", str(100 + i)) for i in range(9)]
    table(spark, "github_events", events).repartition(3).write.parquet(f"{scratch}/in/github_events.parquet")
    landed = jobs.stream_ingest_events(spark, scratch + "/in", scratch + "/out", scratch + "/checkpoint")
    assert landed.count() == 9


def test_contract_keeps_the_lookup_that_completed_it(spark, scratch):
    def reply(rid, kind, name, body):
        return {"response_id": rid, "kind": kind, "key": name, "chain_id": 1, "ok": True, "body": body, "fetched_at": ts(f"2025-06-0{rid}T00:00:00")}

    lookup = lambda rid, who: reply(rid, "transaction", "0xc", f'{{"nativeTransaction":{{"from":{{"address":"{who}"}},"blockTimestamp":{rid}}}}}')
    replies = [lookup(1, "old"), lookup(2, "new"), reply(3, "deployments", "0xa", '{"contracts":[{"address":"0xc"}]}'), lookup(4, "late")]
    root = write_tables(spark, scratch + "/in", {"contracts": []})
    for size in (1, 4):
        feed = f"{scratch}/feed{size}"
        for i in range(0, 4, size):
            table(spark, "chain_responses", replies[i : i + size]).coalesce(1).write.mode("append").parquet(feed)
        store = jobs.stream_contracts(spark, root, f"{scratch}/out{size}", f"{scratch}/cp{size}", files_per_batch=1, feed=feed)
        assert key(store, "address", "deployer_address", "timestamp") == [("0xc", "new", 2)]


def test_nothing_may_follow_a_value(spark):
    times = spark.createDataFrame([("12",), ("12\n",), ("2025-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] for r in times.select(event_millis(F.col("t"))).collect()] == [12, None, None]
    texts = ['[1,{"id":"a"},{"id":5},{}]', '[{"id":"a"}] x', '[{"id":"a"}]]', '{"id":"a"}', "[]", None, "[", '[{"id":"a"}]\n']
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(activity.evidence_ids(F.col("t")).alias("e"))
    assert [[x.id for x in r.e] for r in frame.collect()] == [[None, "a", "5", None], [], [], [], [], [], [], ["a"]]
    body = '{"contracts":[{"address":"0xc"}]}'
    replies = [{"response_id": i, "kind": "deployments", "key": "w", "chain_id": 1, "ok": True, "body": b, "fetched_at": NOW} for i, b in enumerate([body, body + " x", body + "}", body + "]", body + "," + body])]
    assert key(chain.ingest_rejects(table(spark, "chain_responses", replies)), "response_id", "reason") == [(i, "bad_body") for i in (1, 2, 3, 4)]


def test_monthly_runs_continue_from_finished_ones_only(spark, scratch):
    rows = [event("1", "ann", "o/a", "400", fetched="2025-01-31T23:00:00"), event("2", "ann", "o/a", "500", fetched="2025-02-01T00:00:00"), event("2", "ann", "o/a", "500", fetched="2025-03-01T00:00:00")]
    tables = {"users": [user("u1", "ann")], "projects": [project("p", "o/a")], "repositories": [], "github_events": rows}
    root = write_tables(spark, scratch + "/in", tables)
    assert key(contributions.monthly_contribution_runs(spark, root), "user_id", "commits", "last_contribution") == [("u1", 2, 500)]
    store = scratch + "/store"
    first = Catalog(spark, root, store)
    contributions.run_contributions(first, first.github_events.limit(0))
    first.finish()
    contributions.run_contributions(Catalog(spark, root, store))  # never finished
    assert Catalog(spark, root, store).repositories.count() == 0
