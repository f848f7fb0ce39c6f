"""One delivery tick over the notification queue, as table operations.

Queued notifications still to deliver (``pending`` or ``retry``) are split
into recipient tokens, resolved to users, routed to the inbox and/or e-mail by
each user's per-type preferences, and reduced to one delivery per
``(channel, notification_id, audience)``.  Deliveries already settled on that
key (``sent``, ``read`` or ``error``) are skipped.  Each remaining delivery
gets an outcome, then a state with an attempt count: a retryable failure turns
into a final ``error`` on the third attempt.  Finally each notification's
status is rolled up from its deliveries: retry over error over sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.ids import long_from_key

INBOX = "inbox"
EMAIL = "email"

# Notification types the channels can deliver.
MESSAGE = "message"
COURSE_COMPLETED = "courseCompleted"
DELIVERABLE_TYPES = [MESSAGE, COURSE_COMPLETED]

JSON_CONTENT = "application/json"

# Errors recorded on failed deliveries.
USER_NOT_FOUND = "User not found"
NO_MEANS = "No notification means enabled"
INVALID_CONTENT = "Invalid content type"
UNSUPPORTED_TYPE = "Unsupported notification type"
NO_WEBHOOK = "Hubspot webhook not configured"
NO_REPLY = "Unknown error"

# Outcomes before retry counting.
DELIVERED = "delivered"
FAILED = "failed"
RETRYABLE = "retryable"
POSTPONED = "postponed"  # the webhook asked for another try, however many there were

# A retryable failure is final once this many attempts came before it.
RETRY_LIMIT = 2

UNSENT = ["pending", "retry"]
SETTLED = ["sent", "read", "error"]

KEY = ["channel", "notification_id", "audience"]


def unsent_notifications(notifications: DataFrame) -> DataFrame:
    """Queued notifications still to deliver: status exactly ``pending`` or ``retry``."""
    return notifications.filter(F.col("status").isin(UNSENT)).select(
        "id", "type", "content_type", "status", "audience", "created_at"
    )


def explode_audience(notifications: DataFrame) -> DataFrame:
    """Positioned tokens of each comma-separated audience, untrimmed; ``''`` gives one ``''``."""
    return notifications.select(
        F.col("id").alias("notification_id"),
        F.posexplode(F.split(F.col("audience"), ",", -1)).alias("pos", "token"),
    )


def user_aliases(users: DataFrame) -> DataFrame:
    """One user per token: the user with that id, else the smallest id with that e-mail.

    This table turns "id or e-mail equals the token" into one equi-join.
    """
    by_id = users.select(F.col("id").alias("token"), F.lit(0).alias("rank"), F.col("id").alias("user_id"))
    by_email = users.filter(F.col("email").isNotNull()).select(
        F.col("email").alias("token"), F.lit(1).alias("rank"), F.col("id").alias("user_id")
    )
    named = by_id.unionByName(by_email).filter(F.col("token") != "")  # an empty token names nobody
    best = named.groupBy("token").agg(F.min(F.struct("rank", "user_id")).alias("_best"))
    return best.select("token", F.col("_best.user_id").alias("user_id"))


def resolve_recipients(tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Each token with the user it names, or null; matching is exact."""
    return tokens.join(user_aliases(users), "token", "left").select(
        "notification_id", F.col("pos").cast("int").alias("pos"), "token", "user_id"
    )


def _flag(means: Column, kind: Column, index: int) -> Column:
    return F.coalesce(F.get(F.try_element_at(means, kind), index), F.lit(False))


def recipient_channels(resolved: DataFrame, users: DataFrame, notifications: DataFrame) -> DataFrame:
    """Resolved recipients with the notification type and the user's channel flags."""
    kinds = notifications.select(F.col("id").alias("notification_id"), "type")
    people = users.select(
        F.col("id").alias("user_id"), F.col("email").alias("email"), "notification_means"
    )
    joined = resolved.join(kinds, "notification_id").join(people, "user_id", "left")
    return joined.select(
        "notification_id",
        "token",
        "user_id",
        "email",
        _flag(F.col("notification_means"), F.col("type"), 0).alias("to_inbox"),
        _flag(F.col("notification_means"), F.col("type"), 1).alias("to_email"),
    )


def route_channels(channels: DataFrame) -> DataFrame:
    """Deliveries of recipients with a user: inbox by user id, e-mail by address."""
    known = channels.filter(F.col("user_id").isNotNull())
    inbox = known.filter(F.col("to_inbox")).select(
        F.lit(INBOX).alias("channel"), "notification_id", F.col("user_id").alias("audience")
    )
    email = known.filter(F.col("to_email") & F.col("email").isNotNull()).select(
        F.lit(EMAIL).alias("channel"), "notification_id", F.col("email").alias("audience")
    )
    return inbox.unionByName(email).dropDuplicates(KEY)


def undeliverable_recipients(channels: DataFrame) -> DataFrame:
    """Unknown tokens and users with no channel, as retryable inbox failures."""
    unknown = channels.filter(F.col("user_id").isNull()).select(
        "notification_id", F.col("token").alias("audience"), F.lit(USER_NOT_FOUND).alias("error")
    )
    silent = channels.filter(
        F.col("user_id").isNotNull() & ~F.col("to_inbox") & ~F.col("to_email")
    ).select("notification_id", F.col("user_id").alias("audience"), F.lit(NO_MEANS).alias("error"))
    return (
        unknown.unionByName(silent)
        .dropDuplicates(["notification_id", "audience"])
        .select(F.lit(INBOX).alias("channel"), "notification_id", "audience", "error")
    )


def unsent_states(states: DataFrame, notifications: DataFrame) -> DataFrame:
    """States of the notifications still to deliver: all that a tick needs to know."""
    ids = unsent_notifications(notifications).select(F.col("id").alias("notification_id"))
    return states.join(ids, "notification_id", "left_semi").select(*states.columns)


def settled_keys(states: DataFrame) -> DataFrame:
    return states.filter(F.col("status").isin(SETTLED)).select(*KEY).distinct()


def suppress_settled(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Deliveries whose full key has no settled state; other keys never suppress it."""
    return deliveries.join(settled_keys(states), KEY, "left_anti")


def inbox_outcomes(deliveries: DataFrame) -> DataFrame:
    """Outcome of each inbox delivery; ``deliveries`` carry ``error``, ``type`` and ``content_type``."""
    inbox = deliveries.filter(F.col("channel") == INBOX)
    result = (
        F.when(F.col("error").isNotNull(), F.lit(RETRYABLE))
        .when(F.col("type") == MESSAGE, F.lit(DELIVERED))
        .when((F.col("type") == COURSE_COMPLETED) & (F.col("content_type") == JSON_CONTENT), F.lit(DELIVERED))
        .otherwise(F.lit(FAILED))
    )
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("type") == MESSAGE, F.lit(""))
        .when(F.col("type") == COURSE_COMPLETED, F.when(F.col("content_type") == JSON_CONTENT, F.lit("")).otherwise(F.lit(INVALID_CONTENT)))
        .otherwise(F.lit(UNSUPPORTED_TYPE))
    )
    return inbox.select(*KEY, result.alias("result"), error.alias("error"))


def email_outcomes(deliveries: DataFrame, receipts: DataFrame | None = None) -> DataFrame:
    """Outcome of each e-mail delivery.

    Without a mail webhook (no ``receipts``) deliverable types fail retryably.
    With one, each delivery takes the webhook's latest reply for its key, with the
    reply's error.  A missing reply, or one with another status than ``sent``,
    ``error`` or ``retry``, is a retryable failure.
    """
    email = deliveries.filter(F.col("channel") == EMAIL)
    deliverable = F.col("type").isin(DELIVERABLE_TYPES)
    if receipts is None:
        result = F.when(deliverable, F.lit(RETRYABLE)).otherwise(F.lit(FAILED))
        error = F.when(deliverable, F.lit(NO_WEBHOOK)).otherwise(F.lit(UNSUPPORTED_TYPE))
        return email.select(*KEY, result.alias("result"), error.alias("error"))
    latest = F.max(F.struct("receipt_id", "status", "error")).alias("_last")
    replies = receipts.groupBy("notification_id", "audience").agg(latest).select(
        "notification_id", "audience", F.col("_last.status").alias("_reply"), F.col("_last.error").alias("_reply_error")
    )
    joined = email.drop("error").join(replies, ["notification_id", "audience"], "left")
    result = (
        F.when(~deliverable, F.lit(FAILED))
        .when(F.col("_reply") == "sent", F.lit(DELIVERED))
        .when(F.col("_reply") == "error", F.lit(FAILED))
        .when(F.col("_reply") == "retry", F.lit(POSTPONED))
        .otherwise(F.lit(RETRYABLE))
    )
    error = (
        F.when(~deliverable, F.lit(UNSUPPORTED_TYPE))
        .when(F.col("_reply").isin("sent", "error", "retry"), F.col("_reply_error"))
        .otherwise(F.lit(NO_REPLY))
    )
    return joined.select(*KEY, result.alias("result"), error.alias("error"))


def prior_attempts(states: DataFrame) -> DataFrame:
    """Largest stored attempt count per key."""
    return states.groupBy(*KEY).agg(F.max("attempts").alias("prior"))


def advance_retries(outcomes: DataFrame, states: DataFrame) -> DataFrame:
    """States from outcomes: attempts = prior + 1; the third retryable failure is an error."""
    joined = outcomes.join(prior_attempts(states), KEY, "left")
    prior = F.coalesce(F.col("prior"), F.lit(0))
    status = (
        F.when(F.col("result") == DELIVERED, F.lit("sent"))
        .when(F.col("result") == FAILED, F.lit("error"))
        .when((F.col("result") == POSTPONED) | (prior < RETRY_LIMIT), F.lit("retry"))
        .otherwise(F.lit("error"))
    )
    return joined.select(*KEY, status.alias("status"), "error", (prior + 1).cast("int").alias("attempts"))


def delivery_states_by_status(states: DataFrame, notifications: DataFrame) -> DataFrame:
    """States a tick needs: retrying states of queued notifications, settled ones of unsent ones."""
    queued = notifications.select(F.col("id").alias("notification_id"))
    unsent = unsent_notifications(notifications).select(F.col("id").alias("_unsent"))
    kept = states.join(queued, "notification_id", "left_semi").join(
        unsent, F.col("notification_id") == F.col("_unsent"), "left"
    )
    return kept.filter(
        (F.col("status") == "retry") | (F.col("status").isin("sent", "error") & F.col("_unsent").isNotNull())
    ).select("id", "channel", "notification_id", "audience", "status", "attempts")


def _severity(status: Column) -> Column:
    return F.when(status == "retry", F.lit(3)).when(status == "error", F.lit(2)).otherwise(F.lit(1))


def _from_severity(level: Column) -> Column:
    return F.when(level == 3, F.lit("retry")).when(level == 2, F.lit("error")).otherwise(F.lit("sent"))


def channel_status(ticked: DataFrame, states: DataFrame, unsent: DataFrame) -> DataFrame:
    """Per unsent notification and channel: retry over error over sent.

    Inputs are this tick's states plus earlier settled states (``read`` counts
    as sent) of keys the tick did not touch.
    """
    ids = unsent.select(F.col("id").alias("notification_id"))
    earlier = (
        states.filter(F.col("status").isin(SETTLED))
        .join(ticked.select(*KEY), KEY, "left_anti")
        .select(*KEY, F.when(F.col("status") == "read", F.lit("sent")).otherwise(F.col("status")).alias("status"))
    )
    rows = ticked.select(*KEY, "status").unionByName(earlier).join(ids, "notification_id", "left_semi")
    return rows.groupBy("notification_id", "channel").agg(
        _from_severity(F.max(_severity(F.col("status")))).alias("status")
    )


def notification_status(channels: DataFrame) -> DataFrame:
    """Per notification: retry if either channel retries, else error, else sent."""
    return channels.groupBy("notification_id").agg(
        _from_severity(F.max(_severity(F.col("status")))).alias("status")
    )


def state_id(channel: Column, notification_id: Column, audience: Column) -> Column:
    return long_from_key(channel, notification_id, audience)


def state_changes(states: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One state row for each outcome key, to stand for all its prior rows.

    It keeps the smallest prior id of its key, or gets a hashed id.
    """
    prior_ids = states.groupBy(*KEY).agg(F.min("id").alias("_prior_id"))
    return outcomes.join(prior_ids, KEY, "left").select(
        F.coalesce(F.col("_prior_id"), state_id(F.col("channel"), F.col("notification_id"), F.col("audience"))).alias("id"),
        *KEY,
        "status",
        "error",
        "send_date",
        F.col("attempts").cast("int").alias("attempts"),
    )


def status_changes(notifications: DataFrame, statuses: DataFrame) -> DataFrame:
    """``(id, status)`` of the notifications whose rolled-up status is another than before."""
    new = statuses.select(F.col("notification_id").alias("id"), F.col("status").alias("_new"))
    changed = notifications.join(new, "id").filter(~F.col("status").eqNullSafe(F.col("_new")))
    return changed.select("id", F.col("_new").alias("status"))


def update_notification_status(notifications: DataFrame, statuses: DataFrame) -> DataFrame:
    """Queue rows with their new ``(id, status)``; rows without one are unchanged."""
    new = statuses.select("id", F.col("status").alias("_status"))
    return notifications.join(new, "id", "left").withColumn(
        "status", F.coalesce(F.col("_status"), F.col("status"))
    ).drop("_status").select(*notifications.columns)


def email_outbox(deliveries: DataFrame, notifications: DataFrame) -> DataFrame:
    """This tick's e-mail deliveries of deliverable types, batched by type for the webhook."""
    content = notifications.select(
        F.col("id").alias("notification_id"), F.col("type").alias("batch"), "title", "content", "short_description"
    )
    return (
        deliveries.filter(F.col("channel") == EMAIL)
        .select("notification_id", "audience")
        .join(content, "notification_id")
        .filter(F.col("batch").isin(DELIVERABLE_TYPES))
        .select("batch", "notification_id", "audience", "title", "content", "short_description")
    )


def notification_reach(notifications: DataFrame, states: DataFrame, users: DataFrame) -> DataFrame:
    """Per notification: recipients named, and how many it reached, by which channel.

    Recipients are the distinct users its audience names.  One is reached by a ``sent``
    or ``read`` state under their id in the inbox, or under their address by e-mail.
    """
    named = resolve_recipients(explode_audience(notifications), users).filter(F.col("user_id").isNotNull())
    people = named.select("notification_id", "user_id").distinct().join(users.select(F.col("id").alias("user_id"), "email"), "user_id")
    places = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(a).alias("audience")) for c, a in ((INBOX, "user_id"), (EMAIL, "email"))]))
    wanted = people.select("notification_id", "user_id", places.alias("_place")).select("notification_id", "user_id", "_place.*")
    arrived = states.filter(F.col("status").isin("sent", "read")).groupBy(*KEY).agg(F.max(F.col("status") == "read").alias("read"))
    # Each recipient is reduced to flags before anything is counted.
    inbox, found = F.col("channel") == INBOX, F.col("read").isNotNull()
    flags = wanted.join(arrived, KEY, "left").groupBy("notification_id", "user_id").agg(
        F.max(inbox & found).alias("inbox"), F.max(inbox & F.coalesce("read", F.lit(False))).alias("read"), F.max(~inbox & found).alias("email")
    )
    counts = flags.groupBy("notification_id").agg(
        F.count(F.lit(1)).alias("recipients"),
        *[F.count_if(c).alias(c) for c in ("inbox", "read", "email")],
        F.count_if(~F.col("inbox") & ~F.col("email")).alias("unreached"),
    )
    queued = notifications.select(F.col("id").alias("notification_id"), "type", "creator")
    return queued.join(counts, "notification_id", "left").fillna(0, ["recipients", "inbox", "read", "email", "unreached"])
