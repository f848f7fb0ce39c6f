"""Streams equal their batch jobs, also across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import json

from builders import event, notification, project, state, table, ts, user, write_tables
from devpulse import schemas
from devpulse.plans.contracts import compute_contracts
from devpulse.plans.contributions import compute_contributions
from devpulse.plans.notifications import run_until_settled
from devpulse.sources import events as landing
from devpulse.sources.tables import Catalog
from devpulse.streaming import jobs


def land(spark, folder, name, rows):
    """Append one file of ``rows`` to a feed folder."""
    table(spark, name, rows).coalesce(1).write.mode("append").parquet(folder)


def key(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_stream_ingest_events_equals_batch_across_restart(spark, scratch):
    feed = scratch + "/landed events %41"
    first = [event("1", "ann", "o/a", "100"), event("2", "bob", "o/a", "bad time")]
    second = [event("3", "ann", "o/a", "300"), event("1", "ann", "o/a", "100", fetched="2025-06-03T00:00:00")]
    third = [event("1", "ann", "o/a", "100", fetched="2025-06-05T00:00:00"), event("4", "cy", "o/b", "400")]
    land(spark, feed, "github_events", first)
    land(spark, feed, "github_events", second)
    out, checkpoint = scratch + "/out", scratch + "/checkpoint"
    jobs.stream_ingest_events(spark, scratch, out, checkpoint, files_per_batch=1, feed=feed)
    land(spark, feed, "github_events", third)
    landed = jobs.stream_ingest_events(spark, scratch, out, checkpoint, files_per_batch=1, feed=feed)
    whole = landing.ingest_events(table(spark, "github_events", first + second + third))
    columns = schemas.LANDED_EVENTS.fieldNames()
    assert key(landed, *columns) == key(whole, *columns)
    assert landed.count() == 4
    assert [r["id"] for r in jobs.landed_event_rejects(spark, out).collect()] == ["2"]
    # In one batch, the earliest landing counts in whichever file it lies.
    together = jobs.stream_ingest_events(spark, scratch, out + "2", checkpoint + "2", feed=feed)
    assert key(together, *columns) == key(whole, *columns)


def test_stream_contributions_equals_one_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "WHOLE_EVERY", 2)  # changes, the whole table, changes again
    root = write_tables(
        spark,
        scratch + "/in",
        {"users": [user("u1", "ann"), user("u2", "bob")], "projects": [project("p1", "o/a,o/b")], "repositories": []},
    )
    feed = scratch + "/feed"
    early = [event(str(i), "ann" if i % 2 else "bob", "o/a" if i % 3 else "o/b", str(100 + i)) for i in range(10)]
    late = [event(str(i), "ann" if i % 2 else "bob", "o/a" if i % 3 else "o/b", str(100 + i)) for i in range(10, 20)]
    land(spark, feed, "github_events", early)
    land(spark, feed, "github_events", late[:5] + early[:3])
    land(spark, feed, "github_events", late[5:])
    final = jobs.stream_contributions(spark, root, scratch + "/out", scratch + "/checkpoint", files_per_batch=1, feed=feed)
    catalog = Catalog(spark, root)
    whole = compute_contributions(
        catalog.users, catalog.projects, catalog.repositories, table(spark, "github_events", early + late)
    ).repositories
    columns = ["id", "user_id", "repo_name", "commits", "first_contribution", "last_contribution"]
    assert key(final, *columns) == key(whole, *columns)


def test_stream_contracts_waits_for_both_halves(spark, scratch):
    root = write_tables(spark, scratch + "/in", {"contracts": []})
    feed = scratch + "/feed"

    def reply(rid, kind, key_, body, day):
        # Made-up chain replies.
        return {"response_id": rid, "kind": kind, "key": key_, "chain_id": 43114, "ok": True,
                "body": json.dumps(body), "error": None, "fetched_at": ts(f"2025-06-0{day}T00:00:00")}

    listing_a = reply(1, "deployments", "0xA", {"contracts": [{"address": "0xc1"}, {"address": "0xc2"}]}, 1)
    tx_c2 = reply(2, "transaction", "0xc2", {"nativeTransaction": {"from": {"address": "0xA"}, "blockTimestamp": 2}}, 1)
    tx_c1 = reply(3, "transaction", "0xc1", {"nativeTransaction": {"from": {"address": "0xA"}, "blockTimestamp": 1}}, 2)
    tx_c3 = reply(4, "transaction", "0xc3", {"nativeTransaction": {"from": {"address": "0xB"}, "blockTimestamp": 3}}, 2)
    listing_b = reply(5, "deployments", "0xB", {"contracts": [{"address": "0xc3"}]}, 3)
    land(spark, feed, "chain_responses", [listing_a])
    land(spark, feed, "chain_responses", [tx_c2, tx_c1, tx_c3])
    out, checkpoint = scratch + "/out", scratch + "/checkpoint"
    jobs.stream_contracts(spark, root, out, checkpoint, files_per_batch=1, feed=feed)
    land(spark, feed, "chain_responses", [listing_b, {**listing_a, "response_id": 6}])
    final = jobs.stream_contracts(spark, root, out, checkpoint, files_per_batch=1, feed=feed)
    everything = table(spark, "chain_responses", [listing_a, tx_c2, tx_c1, tx_c3, listing_b])
    batch = compute_contracts(everything, table(spark, "contracts", [])).store
    columns = ["chain_id", "address", "deployer_address", "timestamp"]
    assert key(final, *columns) == key(batch, *columns)
    assert final.count() == 3


def settled_by_batch(spark, root, scratch):
    catalog = Catalog(spark, root, store=scratch + "/store")
    run_until_settled(catalog, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    return catalog


STATE = ["channel", "notification_id", "audience", "status", "error", "attempts"]


def test_stream_dispatch_equals_ticks_until_settled(spark, scratch):
    # Made-up recipients: one delivered, one unknown, one e-mail without webhook.
    tables = {
        "users": [user("ann", "ann", "ann@x.example", means={"message": [True, True]})],
        # The second one's only delivery was made before, but its status was never written.
        "notifications": [notification(1, "ann,ghost"), notification(2, "ghost", status="retry")],
        "delivery_states": [state(1, "inbox", 2, "ghost", "sent")],
    }
    root = write_tables(spark, scratch + "/in", tables)
    stream = jobs.DispatchStream(spark, root, scratch + "/out", scratch + "/checkpoint")
    # Stop after the first tick, then resume from the checkpoint.
    stream.run_batch()
    settled = jobs.stream_dispatch(spark, root, scratch + "/out", scratch + "/checkpoint", "1 second")
    batch = settled_by_batch(spark, root, scratch)
    assert key(settled, *STATE) == [r for r in key(batch.delivery_states, *STATE) if r[1] == 1]
    assert ("inbox", 1, "ghost", "error", "User not found", 3) in key(settled, *STATE)
    assert key(stream.queue(), "id", "status") == key(batch.notifications, "id", "status") == [(1, "error"), (2, "sent")]


def test_live_delivery_takes_arrivals_and_receipts_across_restarts(spark, scratch):
    # Made-up recipients and states; one untouched key is stored twice.
    people = [user("ann", "ann", "ann@x.example", means={"message": [True, True]}), user("bob", "bob", means={"message": [True]})]
    states = [state(1, "inbox", 90, "old", "sent"), state(2, "inbox", 90, "old", "retry", 2), state(3, "inbox", 2, "bob", "retry", 1, "x")]
    early, late = [notification(1, "ann,ghost")], [notification(2, "bob"), notification(3, "ann", status="sent")]
    root = write_tables(spark, scratch + "/in", {"users": people, "notifications": early + late, "delivery_states": states})
    folders = [f"{scratch}/{name}" for name in ("out", "checkpoint", "arrivals", "receipts")]

    def resumed():
        return jobs.DispatchStream(spark, root, *folders)

    land(spark, folders[2], "notifications", early)
    stream = resumed()
    stream.run_batch()
    assert {r[1] for r in key(stream.ticked_states(), *STATE)} == {1}
    land(spark, folders[2], "notifications", late)
    stream = resumed()
    stream.run_until_idle()
    expected = key(settled_by_batch(spark, root, scratch).delivery_states, *STATE)
    assert key(stream.states(), *STATE) == expected
    assert key(stream.queue(), "id", "status") == [(1, "error"), (2, "sent"), (3, "sent")]
    # Receipts for a repeated key, a delivered one, and one that no state has.
    land(spark, folders[3], "read_receipts", [{"user_id": u, "notification_id": n} for u, n in (("old", 90), ("bob", 2), ("zoe", 2))])
    stream = resumed()
    stream.run_until_idle()
    read = {("inbox", 90, "old"), ("inbox", 2, "bob")}
    assert key(stream.states(), *STATE) == sorted((*r[:3], "read" if r[:3] in read else r[3], *r[4:]) for r in expected)
