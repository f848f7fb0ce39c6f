"""Small typed tables for worked cases.

All names, ids, addresses and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from devpulse import schemas

UTC = dt.timezone.utc


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the declared schema of ``name``; missing fields are null."""
    schema = schemas.TABLES[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def user(uid: str, login: str | None = None, email: str | None = None, address: str | None = None,
         roles: list[str] | None = None, means: dict | None = None) -> dict:
    return {
        "id": uid,
        "email": email,
        "github_user_name": login,
        "address": address,
        "role": "user",
        "custom_attributes": roles,
        "notification_means": means,
        "created_at": ts("2025-01-01T00:00:00"),
    }


def event(eid: str, login: str, repo: str, created_at: str, repo_id: int = 1, fetched: str = "2025-06-01T00:00:00",
          kind: str = "PushEvent") -> dict:
    return {
        "id": eid,
        "type": kind,
        "actor": (1, login, login, None, None, None),
        "repo": (repo_id, repo, None),
        "payload": "{}",
        "public": True,
        "created_at": created_at,
        "org": None,
        "fetched_at": ts(fetched),
    }


def project(pid: str, repos: str | None, hackathon: str | None = None, members: list[str] | None = None,
            name: str | None = None) -> dict:
    return {
        "id": pid,
        "project_name": name or pid,
        "github_repository": repos,
        "hackathon_id": hackathon,
        "member_ids": members,
    }


def stored(rid: str, user_id: str, repo: str, commits: int, first: int | None, last: int | None,
           repo_id: str | None = "1") -> dict:
    return {
        "id": rid,
        "repo_id": repo_id,
        "repo_name": repo,
        "user_id": user_id,
        "commits": commits,
        "first_contribution": first,
        "last_contribution": last,
    }


def notification(nid: int, audience: str, kind: str = "message", status: str = "pending",
                 content_type: str | None = "text/plain", created: str = "2025-05-01T00:00:00") -> dict:
    return {
        "id": nid,
        "type": kind,
        "title": f"title {nid}",
        "content": "body",
        "content_type": content_type,
        "short_description": "short",
        "template": None,
        "status": status,
        "audience": audience,
        "creator": "creator",
        "created_at": ts(created),
    }


def state(sid: int, channel: str, nid: int, audience: str, status: str, attempts: int | None = 1,
          error: str | None = "") -> dict:
    return {
        "id": sid,
        "channel": channel,
        "notification_id": nid,
        "audience": audience,
        "status": status,
        "error": error,
        "send_date": dt.date(2025, 6, 1),
        "attempts": attempts,
    }


def request(rid: int, creator: str, all_: bool | None = False, users: list[str] | None = None,
            hackathons: list[str] | None = None, kind: str = "message") -> dict:
    return {
        "id": rid,
        "creator": creator,
        "type": kind,
        "title": f"request {rid}",
        "content": "{}",
        "content_type": "application/json",
        "short_description": "short",
        "template": None,
        "status": "sent",
        "audience": (all_, users, hackathons),
        "requested_at": ts("2025-06-01T00:00:00"),
    }


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``{folder}/{name}.parquet`` and return the folder."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
