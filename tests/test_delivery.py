"""Delivery ticks, retries and roll-ups, from small tables built here."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from builders import notification, state, user, write_tables
from devpulse.plans.notifications import run_tick, run_until_settled
from devpulse.sources.tables import Catalog

START = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def catalog_with(spark, scratch, notifications, states=(), users=None):
    # Made-up recipients and preferences.
    users = users or [
        user("ann", "ann", "ann@x.example", means={"message": [True, False], "courseCompleted": [True, True]}),
        user("bea", "bea", "bea@x.example", means={"message": [False, True]}),
        user("cal", "cal", None, means=None),
    ]
    root = write_tables(
        spark,
        scratch + "/in",
        {"users": users, "notifications": list(notifications), "delivery_states": list(states)},
    )
    return Catalog(spark, root, store=scratch + "/store")


def states_of(catalog):
    return sorted(
        (r["channel"], r["notification_id"], r["audience"], r["status"], r["attempts"], r["error"])
        for r in catalog.delivery_states.collect()
    )


def status_of(catalog, nid):
    return catalog.notifications.filter(f"id = {nid}").first()["status"]


def test_clean_delivery_ends_sent(spark, scratch):
    catalog = catalog_with(spark, scratch, [notification(1, "ann")])
    run_tick(catalog, START)
    assert states_of(catalog) == [("inbox", 1, "ann", "sent", 1, "")]
    assert status_of(catalog, 1) == "sent"


def test_unknown_recipient_retries_then_errors(spark, scratch):
    catalog = catalog_with(spark, scratch, [notification(1, " ann")])
    seen = []
    for day in range(3):
        run_tick(catalog, START + dt.timedelta(days=day))
        seen.append(states_of(catalog)[0][3:5])
    assert seen == [("retry", 1), ("retry", 2), ("error", 3)]
    assert states_of(catalog)[0][5] == "User not found"
    assert status_of(catalog, 1) == "error"


def test_email_without_webhook_settles_in_three_ticks(spark, scratch):
    catalog = catalog_with(spark, scratch, [notification(1, "bea@x.example")])
    final = sorted((r["status"], r["attempts"]) for r in run_until_settled(catalog, START).collect())
    assert final == [("error", 3)]
    assert status_of(catalog, 1) == "error"


def test_wrong_content_type_fails_at_once(spark, scratch):
    catalog = catalog_with(spark, scratch, [notification(1, "ann", kind="courseCompleted", content_type="text/plain")])
    run_tick(catalog, START)
    rows = states_of(catalog)
    assert ("inbox", 1, "ann", "error", 1, "Invalid content type") in rows
    assert ("email", 1, "ann@x.example", "retry", 1, "Hubspot webhook not configured") in rows


def test_no_channel_and_unsupported_type(spark, scratch):
    catalog = catalog_with(spark, scratch, [notification(1, "cal"), notification(2, "ann", kind="marketing")])
    run_tick(catalog, START)
    rows = states_of(catalog)
    assert ("inbox", 1, "cal", "retry", 1, "No notification means enabled") in rows
    assert rows.count(("inbox", 2, "ann", "error", 1, "Unsupported notification type")) == 0


def test_settled_deliveries_are_never_resent(spark, scratch):
    catalog = catalog_with(
        spark,
        scratch,
        [notification(1, "ann,bea@x.example,ann", status="retry")],
        [state(1, "inbox", 1, "ann", "read", 1), state(2, "email", 1, "bea@x.example", "retry", 1, "x")],
    )
    ticked = run_tick(catalog, START)
    assert [(r["channel"], r["audience"], r["attempts"]) for r in ticked.collect()] == [("email", "bea@x.example", 2)]
    rows = states_of(catalog)
    assert ("inbox", 1, "ann", "read", 1, "") in rows
    assert status_of(catalog, 1) == "retry"


def test_a_tick_writes_statuses_without_the_texts_of_audiences(spark, scratch):
    queue = [notification(1, "ann"), notification(2, " ann"), notification(3, "ann", status="sent")]
    catalog = catalog_with(spark, scratch, queue)
    before = {r["id"]: r.asDict() for r in catalog.notifications.collect()}
    run_tick(catalog, START)
    run_tick(catalog, START + dt.timedelta(days=1))
    written = {path.parent for path in Path(scratch, "store").rglob("*.parquet") if path.is_file()}
    assert written and not any("creator" in spark.read.parquet(str(path)).columns for path in written)
    statuses = {1: "sent", 2: "retry", 3: "sent"}
    assert {r["id"]: r.asDict() for r in catalog.notifications.collect()} == {i: before[i] | {"status": s} for i, s in statuses.items()}


def test_queued_rows_that_share_an_id_become_one(spark, scratch):
    catalog = catalog_with(spark, scratch, [notification(1, " ann"), notification(1, " ann"), notification(2, " ann")])
    for day, status in enumerate(["retry", "retry", "error"]):
        run_tick(catalog, START + dt.timedelta(days=day))
        assert sorted((r["id"], r["status"]) for r in catalog.notifications.collect()) == [(1, status), (2, status)]


def test_duplicate_state_rows_are_replaced_by_one(spark, scratch):
    catalog = catalog_with(
        spark,
        scratch,
        [notification(1, "bea@x.example", status="retry")],
        [state(1, "email", 1, "bea@x.example", "retry", 1, "x"), state(2, "email", 1, "bea@x.example", "retry", 2, "x")],
    )
    run_tick(catalog, START)
    assert states_of(catalog) == [("email", 1, "bea@x.example", "error", 3, "Hubspot webhook not configured")]
    assert [r["id"] for r in catalog.delivery_states.collect()] == [1]


def test_outbox_is_written_before_states(spark, scratch):
    catalog = catalog_with(spark, scratch, [notification(1, "bea@x.example"), notification(2, "bea@x.example", kind="advice")])
    run_tick(catalog, START)
    assert [(r["batch"], r["notification_id"], r["audience"]) for r in catalog.email_outbox.collect()] == [
        ("message", 1, "bea@x.example")
    ]
