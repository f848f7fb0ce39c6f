"""Results do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from builders import table
from devpulse.functions.times import instant_literal, utc_date
from devpulse.operators.activity import normalize_badge_awards


def test_times_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        awards = table(
            spark,
            "user_badges",
            [{"id": "a1", "user_id": "u1", "badge_id": "b1", "awarded_at": dt.datetime(2025, 1, 1, 0, 0, 0, 123456)}],
        )
        assert normalize_badge_awards(awards).first()["awarded_at"] == "1735689600123"
        moment = dt.datetime(2025, 6, 30, 22, 30, tzinfo=dt.timezone.utc)
        row = spark.range(1).select(
            instant_literal(moment).alias("t"), utc_date(moment).alias("d")
        ).selectExpr("unix_millis(t) AS ms", "d").first()
        assert row["ms"] == int(moment.timestamp() * 1000)
        assert row["d"] == dt.date(2025, 6, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
