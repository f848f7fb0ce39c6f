"""Notification jobs: queue requests, deliver in ticks, read receipts, inboxes.

A tick reads the queue and the delivery states as they stand, saves the
e-mail outbox before anything is sent, then writes the delivery states and
notifications that change.  Ticks run one after the
other, so there is one writer.  ``now`` is an argument everywhere, so a run is
reproducible; left out, it is the current time.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import audience as aud
from devpulse.operators import delivery as dlv
from devpulse.operators import inbox as inb
from devpulse.functions.times import instant_literal, utc_date
from devpulse.sources.tables import Catalog


def now_column(now: dt.datetime | None) -> Column:
    """``now`` as a timestamp literal (naive means UTC); the current time when None."""
    return F.current_timestamp() if now is None else instant_literal(now)


def create_notifications_rows(catalog: Catalog, now: dt.datetime | None = None) -> DataFrame:
    """Requests turned into queue rows (not yet appended)."""
    return aud.create_notifications(
        catalog.notification_requests,
        catalog.users,
        catalog.hackathons,
        catalog.projects,
        catalog.notifications,
        now_column(now),
    )


def run_create_notifications(catalog: Catalog, now: dt.datetime | None = None) -> DataFrame:
    """Append authorised, expanded requests to the queue; return the queued rows."""
    queue = catalog.notifications
    created = catalog.keep("created_notifications", create_notifications_rows(catalog, now))
    catalog.save("notifications", aud.enqueue_notifications(queue, created))
    return created


@dataclass
class Tick:
    """Lazy results of one delivery tick."""

    unsent: DataFrame
    deliveries: DataFrame
    outcomes: DataFrame
    ticked: DataFrame
    outbox: DataFrame


def plan_tick(
    notifications: DataFrame,
    states: DataFrame,
    users: DataFrame,
    now: dt.datetime | None,
    receipts: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda deliveries: deliveries,
) -> Tick:
    """The lazy steps of one tick at instant ``now`` (the current time when None).

    ``keep`` may save the deliveries, so that outbox and outcomes don't resolve all
    recipients once more.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    unsent = dlv.unsent_notifications(notifications)
    resolved = dlv.resolve_recipients(dlv.explode_audience(unsent), users)
    channels = dlv.recipient_channels(resolved, users, unsent)
    routed = dlv.route_channels(channels).withColumn("error", F.lit(None).cast("string"))
    candidates = routed.unionByName(dlv.undeliverable_recipients(channels))
    content = unsent.select(F.col("id").alias("notification_id"), "type", "content_type")
    deliveries = keep(dlv.suppress_settled(candidates, states).join(content, "notification_id"))
    outcomes = dlv.inbox_outcomes(deliveries).unionByName(dlv.email_outcomes(deliveries, receipts))
    ticked = dlv.advance_retries(outcomes, states).withColumn("send_date", utc_date(now))
    return Tick(
        unsent=unsent,
        deliveries=deliveries,
        outcomes=outcomes,
        ticked=ticked,
        outbox=dlv.email_outbox(deliveries, notifications),
    )


TICK_COLUMNS = ["channel", "notification_id", "audience", "status", "error", "attempts", "send_date"]


def run_tick(catalog: Catalog, now: dt.datetime | None = None, receipts: DataFrame | None = None) -> DataFrame:
    """One delivery tick: outbox first, then next states and statuses; returns the tick's rows.

    Only the rows that change are written.
    """
    notifications = catalog.notifications
    # Saved, because several steps look up states; the whole table is read once a tick.
    states = catalog.keep("unsent_states", dlv.unsent_states(catalog.delivery_states, notifications))
    tick = plan_tick(notifications, states, catalog.users, now, receipts, lambda rows: catalog.keep("deliveries", rows))
    catalog.save("email_outbox", tick.outbox)
    ticked = catalog.keep("ticks", tick.ticked.select(*TICK_COLUMNS))
    statuses = dlv.notification_status(dlv.channel_status(ticked, states, tick.unsent))
    catalog.save_changes("delivery_states", dlv.state_changes(states, ticked), dlv.KEY)
    save_statuses(catalog, notifications, dlv.status_changes(notifications, statuses))
    return ticked


def save_statuses(catalog: Catalog, notifications: DataFrame, changes: DataFrame) -> None:
    """Write the changed ``(id, status)`` of the queue; texts of audiences stay where they are.

    Of queued rows that share a changed id, one stays.
    """
    rows = notifications.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    changed = catalog.keep("statuses", changes.distinct().join(rows, "id"))
    repeated = changed.filter("rows > 1").drop("rows")
    if not repeated.isEmpty():
        catalog.save_changes("notifications", notifications.drop("status").join(repeated, "id"), ["id"])
    catalog.save_values("notifications", changed.filter("rows = 1"), "id", "status")


def dispatch_notifications(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """One delivery tick over the queue; writes outbox, states and statuses."""
    return run_tick(Catalog(spark, root), now)


def dispatch_with_webhook(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """One delivery tick whose e-mail outcomes are the mail webhook's landed replies."""
    catalog = Catalog(spark, root)
    return run_tick(catalog, now, catalog.email_receipts)


def run_until_settled(catalog: Catalog, start: dt.datetime | None = None) -> DataFrame:
    """Ticks until no notification is pending or retrying, or a tick changes nothing.

    Tick k runs at ``start`` plus k-1 days.  Returns every key any tick
    touched, with its final state.
    """
    start = start or dt.datetime.now(dt.timezone.utc)
    touched: DataFrame | None = None
    for k in itertools.count():  # a delivery settles within three ticks
        ticked = run_tick(catalog, start + dt.timedelta(days=k))
        keys = ticked.select(*dlv.KEY)
        touched = keys if touched is None else touched.unionByName(keys)
        unsettled = dlv.unsent_notifications(catalog.notifications).limit(1).count()
        if unsettled == 0 or ticked.limit(1).count() == 0:
            break
    final = catalog.delivery_states.select(*TICK_COLUMNS)
    return final.join(touched.distinct(), dlv.KEY, "left_semi")


def dispatch_until_settled(spark: SparkSession, root: str, start: dt.datetime | None = None) -> DataFrame:
    """Final state of every delivery after ticking until the queue is settled."""
    return run_until_settled(Catalog(spark, root), start)


def run_mark_read(catalog: Catalog, receipts: DataFrame) -> DataFrame:
    """Apply read receipts to the delivery states and write the next version."""
    return catalog.save("delivery_states", inb.mark_read(catalog.delivery_states, receipts))


def round_trip(
    catalog: Catalog,
    now: dt.datetime | None,
    receipts_for: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Queue requests, deliver until settled, apply receipts, list every inbox.

    ``receipts_for`` turns the settled delivery states into read receipts
    ``(user_id, notification_id)``.
    """
    run_create_notifications(catalog, now)
    run_until_settled(catalog, now)
    run_mark_read(catalog, receipts_for(catalog.delivery_states))
    return inb.user_inbox(catalog.users, catalog.delivery_states, catalog.notifications)


def user_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Each user's inbox: up to 20 delivered items, unread first, newest first."""
    catalog = Catalog(spark, root)
    return inb.user_inbox(catalog.users, catalog.delivery_states, catalog.notifications)


def inbox_feed(spark: SparkSession, root: str) -> DataFrame:
    """Delivered or read inbox items with their notification content."""
    catalog = Catalog(spark, root)
    return inb.inbox_feed(catalog.delivery_states, catalog.notifications)


def inbox_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Each recipient's first 20 inbox items."""
    catalog = Catalog(spark, root)
    return inb.inbox_top_k(inb.inbox_feed(catalog.delivery_states, catalog.notifications))


def _tick_parts(catalog: Catalog, now: dt.datetime | None = None) -> tuple[Tick, DataFrame]:
    states = catalog.delivery_states
    return plan_tick(catalog.notifications, states, catalog.users, now), states


def unsent_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Queued notifications still to deliver."""
    return dlv.unsent_notifications(Catalog(spark, root).notifications)


def explode_audience(spark: SparkSession, root: str) -> DataFrame:
    """Positioned tokens of every queued notification's audience."""
    return dlv.explode_audience(Catalog(spark, root).notifications)


def resolve_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of unsent notifications resolved to users by id, then e-mail."""
    catalog = Catalog(spark, root)
    unsent = dlv.unsent_notifications(catalog.notifications)
    return dlv.resolve_recipients(dlv.explode_audience(unsent), catalog.users)


def _channels(catalog: Catalog) -> DataFrame:
    unsent = dlv.unsent_notifications(catalog.notifications)
    resolved = dlv.resolve_recipients(dlv.explode_audience(unsent), catalog.users)
    return dlv.recipient_channels(resolved, catalog.users, unsent)


def route_channels(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of resolved recipients by their per-type preferences."""
    return dlv.route_channels(_channels(Catalog(spark, root)))


def undeliverable_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Unknown recipients and recipients with no channel, as inbox failures."""
    return dlv.undeliverable_recipients(_channels(Catalog(spark, root)))


def suppress_settled(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries of this tick that are not settled yet."""
    tick, _ = _tick_parts(Catalog(spark, root))
    return tick.deliveries.select(*dlv.KEY)


def inbox_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each inbox delivery of this tick."""
    tick, _ = _tick_parts(Catalog(spark, root))
    return dlv.inbox_outcomes(tick.deliveries)


def email_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each e-mail delivery of this tick, with no webhook configured."""
    tick, _ = _tick_parts(Catalog(spark, root))
    return dlv.email_outcomes(tick.deliveries)


def advance_retries(spark: SparkSession, root: str) -> DataFrame:
    """This tick's states with attempt counts."""
    tick, _ = _tick_parts(Catalog(spark, root))
    return tick.ticked.drop("send_date")


def delivery_states_by_status(spark: SparkSession, root: str) -> DataFrame:
    """The delivery states a tick needs."""
    catalog = Catalog(spark, root)
    return dlv.delivery_states_by_status(catalog.delivery_states, catalog.notifications)


def channel_status(spark: SparkSession, root: str) -> DataFrame:
    """Each unsent notification's deliveries rolled up per channel."""
    tick, states = _tick_parts(Catalog(spark, root))
    return dlv.channel_status(tick.ticked, states, tick.unsent)


def notification_status(spark: SparkSession, root: str) -> DataFrame:
    """Each unsent notification's deliveries rolled up to one status."""
    tick, states = _tick_parts(Catalog(spark, root))
    return dlv.notification_status(dlv.channel_status(tick.ticked, states, tick.unsent))


def users_by_id_or_email(spark: SparkSession, root: str) -> DataFrame:
    """Users named by any token of any queued audience."""
    catalog = Catalog(spark, root)
    return aud.users_by_id_or_email(catalog.users, dlv.explode_audience(catalog.notifications))


def authorize_audience(spark: SparkSession, root: str) -> DataFrame:
    """Each request's audience trimmed to its creator's rights."""
    catalog = Catalog(spark, root)
    return aud.authorize_audience(catalog.notification_requests, catalog.users, catalog.hackathons)


def drop_empty_audience(spark: SparkSession, root: str) -> DataFrame:
    """Authorised requests with something left to address."""
    catalog = Catalog(spark, root)
    return aud.drop_empty_audience(
        aud.authorize_audience(catalog.notification_requests, catalog.users, catalog.hackathons)
    )


def cohosted_hackathons(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the requested hackathons its creator cohosts."""
    catalog = Catalog(spark, root)
    return aud.cohosted_hackathons(catalog.notification_requests, catalog.users, catalog.hackathons)


def hackathon_members(spark: SparkSession, root: str) -> DataFrame:
    """Per hackathon: distinct members of its projects."""
    catalog = Catalog(spark, root)
    return aud.hackathon_members(catalog.hackathons, catalog.projects)


def _dropped(catalog: Catalog) -> DataFrame:
    return aud.drop_empty_audience(
        aud.authorize_audience(catalog.notification_requests, catalog.users, catalog.hackathons)
    )


def expand_all_audience(spark: SparkSession, root: str) -> DataFrame:
    """Every announcement times every user."""
    catalog = Catalog(spark, root)
    dropped = _dropped(catalog)
    return aud.expand_all_audience(dropped, catalog.users)


def expand_audience(spark: SparkSession, root: str) -> DataFrame:
    """Positioned recipient tokens of each authorised request."""
    catalog = Catalog(spark, root)
    dropped = _dropped(catalog)
    members = aud.hackathon_member_rows(catalog.hackathons, catalog.projects)
    return aud.expand_audience(dropped, catalog.users, members)


def encode_audience(spark: SparkSession, root: str) -> DataFrame:
    """Each authorised request's tokens as the stored comma-separated text."""
    catalog = Catalog(spark, root)
    dropped = _dropped(catalog)
    members = aud.hackathon_member_rows(catalog.hackathons, catalog.projects)
    texts = aud.with_audience(dropped.select("id").distinct(), dropped, catalog.users, members)
    return texts.withColumnRenamed("id", "notification_id")


def notification_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per notification: its recipients, and how many it reached by inbox or e-mail."""
    catalog = Catalog(spark, root)
    return dlv.notification_reach(catalog.notifications, catalog.delivery_states, catalog.users)
