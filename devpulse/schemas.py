"""Declared schemas of the stored tables and landed feeds.

Every read uses one of these; nothing is inferred.  Keys compare exactly, so
all text stays as stored.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STRINGS = ArrayType(StringType())

ACCOUNT = _struct(
    ("id", LongType()),
    ("login", StringType()),
    ("display_login", StringType()),
    ("gravatar_id", StringType()),
    ("url", StringType()),
    ("avatar_url", StringType()),
)

REPO = _struct(("id", LongType()), ("name", StringType()), ("url", StringType()))

USERS = _struct(
    ("id", StringType()),
    ("email", StringType()),
    ("github_user_name", StringType()),
    ("address", StringType()),
    ("role", StringType()),
    ("custom_attributes", STRINGS),
    ("notification_means", MapType(StringType(), ArrayType(BooleanType()))),
    ("profile_privacy", StringType()),
    ("created_at", TimestampType()),
)

PROJECTS = _struct(
    ("id", StringType()),
    ("project_name", StringType()),
    ("github_repository", StringType()),
    ("hackathon_id", StringType()),
    ("member_ids", STRINGS),
)

HACKATHONS = _struct(
    ("id", StringType()),
    ("cohosts", STRINGS),
    ("starts_at", TimestampType()),
)

REPOSITORIES = _struct(
    ("id", StringType()),
    ("repo_id", StringType()),
    ("repo_name", StringType()),
    ("user_id", StringType()),
    ("commits", LongType()),
    ("first_contribution", LongType()),
    ("last_contribution", LongType()),
)

PROJECT_REPOSITORIES = _struct(
    ("project_id", StringType()),
    ("repository_id", StringType()),
)

GITHUB_EVENTS = _struct(
    ("id", StringType()),
    ("type", StringType()),
    ("actor", ACCOUNT),
    ("repo", REPO),
    ("payload", StringType()),
    ("public", BooleanType()),
    ("created_at", StringType()),
    ("org", ACCOUNT),
    ("fetched_at", TimestampType()),
)

CHAIN_RESPONSES = _struct(
    ("response_id", LongType()),
    ("kind", StringType()),
    ("key", StringType()),
    ("chain_id", LongType()),
    ("ok", BooleanType()),
    ("body", StringType()),
    ("error", StringType()),
    ("fetched_at", TimestampType()),
)

CONTRACTS = _struct(
    ("id", LongType()),
    ("chain_id", LongType()),
    ("address", StringType()),
    ("deployer_address", StringType()),
    ("timestamp", LongType()),
)

BADGES = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("category", StringType()),
    ("points", IntegerType()),
)

USER_BADGES = _struct(
    ("id", StringType()),
    ("user_id", StringType()),
    ("badge_id", StringType()),
    ("awarded_at", TimestampNTZType()),
    ("awarded_by", StringType()),
    ("evidence", StringType()),
)

AUDIENCE_REQUEST = _struct(("all", BooleanType()), ("users", STRINGS), ("hackathons", STRINGS))

NOTIFICATION_REQUESTS = _struct(
    ("id", LongType()),
    ("creator", StringType()),
    ("type", StringType()),
    ("title", StringType()),
    ("content", StringType()),
    ("content_type", StringType()),
    ("short_description", StringType()),
    ("template", StringType()),
    ("status", StringType()),
    ("audience", AUDIENCE_REQUEST),
    ("requested_at", TimestampType()),
)

NOTIFICATIONS = _struct(
    ("id", LongType()),
    ("type", StringType()),
    ("title", StringType()),
    ("content", StringType()),
    ("content_type", StringType()),
    ("short_description", StringType()),
    ("template", StringType()),
    ("status", StringType()),
    ("audience", StringType()),
    ("creator", StringType()),
    ("created_at", TimestampType()),
)

DELIVERY_STATES = _struct(
    ("id", LongType()),
    ("channel", StringType()),
    ("notification_id", LongType()),
    ("audience", StringType()),
    ("status", StringType()),
    ("error", StringType()),
    ("send_date", DateType()),
    ("attempts", IntegerType()),
)

TEMPLATES = _struct(("id", StringType()), ("template", StringType()))

READ_RECEIPTS = _struct(("user_id", StringType()), ("notification_id", LongType()))

EMAIL_RECEIPTS = _struct(
    ("receipt_id", LongType()),
    ("notification_id", LongType()),
    ("audience", StringType()),
    ("status", StringType()),
    ("error", StringType()),
)

# Response bodies of the chain data service.
DEPLOYMENTS_BODY = _struct(("contracts", ArrayType(StringType())))
TRANSACTION_BODY = _struct(
    (
        "nativeTransaction",
        _struct(("from", _struct(("address", StringType()))), ("blockTimestamp", LongType())),
    )
)

# Badge evidence as the activity profile shows it: only each element's id.
EVIDENCE = ArrayType(_struct(("id", StringType())))

# Quarantined input: landed events whose time does not parse, and chain
# replies that cannot be used.
EVENT_REJECTS = _struct(
    ("id", StringType()),
    ("login", StringType()),
    ("repo_name", StringType()),
    ("created_at", StringType()),
    ("fetched_at", TimestampType()),
)
CHAIN_REJECTS = _struct(
    ("response_id", LongType()),
    ("kind", StringType()),
    ("key", StringType()),
    ("chain_id", LongType()),
    ("reason", StringType()),
    ("error", StringType()),
)
EMAIL_OUTBOX = _struct(
    ("batch", StringType()),
    ("notification_id", LongType()),
    ("audience", StringType()),
    ("title", StringType()),
    ("content", StringType()),
    ("short_description", StringType()),
)
NOTIFICATION_AUDIENCE = _struct(
    ("notification_id", LongType()), ("pos", IntegerType()), ("token", StringType())
)
LANDED_EVENTS = _struct(
    ("id", StringType()),
    ("type", StringType()),
    ("actor_id", LongType()),
    ("login", StringType()),
    ("repo_id", LongType()),
    ("repo_name", StringType()),
    ("payload", StringType()),
    ("created_at", StringType()),
    ("event_ms", LongType()),
    ("fetched_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "event_rejects": EVENT_REJECTS,
    "chain_rejects": CHAIN_REJECTS,
    "email_outbox": EMAIL_OUTBOX,
    "notification_audience": NOTIFICATION_AUDIENCE,
    "landed_events": LANDED_EVENTS,
    "users": USERS,
    "projects": PROJECTS,
    "hackathons": HACKATHONS,
    "repositories": REPOSITORIES,
    "project_repositories": PROJECT_REPOSITORIES,
    "github_events": GITHUB_EVENTS,
    "chain_responses": CHAIN_RESPONSES,
    "contracts": CONTRACTS,
    "badges": BADGES,
    "user_badges": USER_BADGES,
    "notification_requests": NOTIFICATION_REQUESTS,
    "notifications": NOTIFICATIONS,
    "delivery_states": DELIVERY_STATES,
    "templates": TEMPLATES,
    "read_receipts": READ_RECEIPTS,
    "email_receipts": EMAIL_RECEIPTS,
}
