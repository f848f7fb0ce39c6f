"""Landing the code-hosting event feed.

The feed arrives as landed rows, one per delivered event, with repeats: exact
copies and later re-polls of the same event id.  Landing keeps one row per id
(its earliest landing) with the event time parsed; rows whose time does not
parse are also set aside as rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.times import event_millis

LANDED_COLUMNS = [
    "id",
    "type",
    "actor_id",
    "login",
    "repo_id",
    "repo_name",
    "payload",
    "created_at",
    "event_ms",
    "fetched_at",
]


def normalize_events(events: DataFrame) -> DataFrame:
    """One flat row per landed row, repeats kept, with ``event_ms`` parsed.

    ``login``, ``repo_id`` and ``repo_name`` are lifted from the nested actor
    and repo unchanged; the payload is not read.
    """
    return events.select(
        "id",
        "type",
        F.col("actor.login").alias("login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        event_millis(F.col("created_at")).alias("event_ms"),
    )


def _flat_landing(events: DataFrame) -> DataFrame:
    return events.select(
        "id",
        "type",
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        "payload",
        "created_at",
        event_millis(F.col("created_at")).alias("event_ms"),
        "fetched_at",
    )


def earliest_per_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``id``: the one with the earliest ``fetched_at``.

    An aggregation, not a window: each task combines the copies it holds before
    the shuffle, so an id repeated many times costs one row per task.  Ties are
    copies; the smallest row wins so the choice is deterministic.
    """
    rest = [c for c in columns if c not in ("id", "fetched_at")]
    picked = rows.groupBy("id").agg(
        F.min(F.struct(F.col("fetched_at"), *[F.col(c) for c in rest])).alias("_row")
    )
    return picked.select("id", *[F.col(f"_row.{c}").alias(c) for c in rest], F.col("_row.fetched_at").alias("fetched_at")).select(*columns)


def ingest_events(events: DataFrame) -> DataFrame:
    """One typed row per distinct event id, from its earliest landing.

    Nothing is dropped for a missing time, an unregistered login or a private
    flag; ``event_ms`` is null when the time does not parse.
    """
    return earliest_per_id(_flat_landing(events), LANDED_COLUMNS)


def event_time_rejects(events: DataFrame) -> DataFrame:
    """Landed rows whose time does not parse, with the raw text, for quarantine."""
    return (
        _flat_landing(events)
        .filter(F.col("event_ms").isNull())
        .select("id", "login", "repo_name", "created_at", "fetched_at")
    )


def timed_events(events: DataFrame, repos: DataFrame | None = None) -> DataFrame:
    """Events the contribution jobs count: one per distinct id whose time parses.

    Columns ``id, type, login, repo_id, repo_name, event_ms``.  Of several
    parseable landings of an id the earliest is used.  With ``repos``, events elsewhere
    are dropped before the feed is shuffled; all landings of an event name one repo.
    """
    flat = events.select(
        "id",
        "type",
        F.col("actor.login").alias("login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        event_millis(F.col("created_at")).alias("event_ms"),
        "fetched_at",
    ).filter(F.col("event_ms").isNotNull())
    if repos is not None:
        flat = flat.join(repos, "repo_name", "left_semi")
    columns = ["id", "type", "login", "repo_id", "repo_name", "event_ms", "fetched_at"]
    return earliest_per_id(flat, columns).drop("fetched_at")


def pushed_commits(payload: Column) -> Column:
    """The texts under ``sha`` in a push payload's ``commits``; none if it isn't valid JSON."""
    # As the first of two array elements, a payload followed by anything fails to parse.
    both = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(",0]")))
    alone = F.size(F.try_variant_get(both, "$", "array<variant>")) == 2
    listed = F.when(alone, F.try_variant_get(both, "$[0].commits", "array<variant>"))
    is_text = lambda item: F.schema_of_variant(F.try_variant_get(item, "$.sha", "variant")) == "STRING"
    texts = F.transform(listed, lambda item: F.when(is_text(item), F.try_variant_get(item, "$.sha", "string")))
    return F.coalesce(F.filter(texts, lambda sha: sha != ""), F.array().cast("array<string>"))


def project_events(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Counted events on ``repos`` with their UTC month and pushed commits.

    One row for each event id, from its earliest landing with a parseable time: ``login``,
    ``repo_name``, ``event_ms``, ``month`` and ``commits``, the commit ids of a push.  Payloads are reduced
    to those before the feed is shuffled.
    """
    millis = event_millis(F.col("created_at"))
    flat = events.select(
        "id",
        F.col("actor.login").alias("login"),
        F.col("repo.name").alias("repo_name"),
        millis.alias("event_ms"),
        F.when(F.col("type") == "PushEvent", pushed_commits(F.col("payload"))).alias("commits"),
        "fetched_at",
    ).filter(F.col("event_ms").isNotNull())
    columns = ["id", "login", "repo_name", "event_ms", "commits", "fetched_at"]
    picked = earliest_per_id(flat.join(repos, "repo_name", "left_semi"), columns)
    day = F.expr("(event_ms - pmod(event_ms, 86400000)) div 86400000").try_cast("int")
    return picked.select("login", "repo_name", "event_ms", F.trunc(F.date_from_unix_date(day), "month").alias("month"), "commits")
