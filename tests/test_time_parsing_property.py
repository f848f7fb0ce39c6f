"""Event time parsing against a plain-Python parser, on generated texts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from devpulse.functions.times import event_millis

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))
zones = st.one_of(
    st.just("Z"),
    st.tuples(st.sampled_from("+-"), st.integers(0, 14), st.sampled_from([0, 30, 45])).map(
        lambda z: f"{z[0]}{z[1]:02d}:{z[2]:02d}"
    ),
)
texts = st.tuples(instants, st.sampled_from("T "), st.integers(0, 9), st.integers(0, 999_999_999), zones)


def render(case) -> tuple[str, int]:
    """A time text and its epoch milliseconds, computed without Spark."""
    local, sep, digits, fraction, zone = case
    frac = f"{fraction:09d}"[:digits]
    text = local.strftime("%Y-%m-%d") + sep + local.strftime("%H:%M:%S") + (f".{frac}" if digits else "") + zone
    offset = dt.timedelta(0)
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    whole = local.replace(microsecond=0, tzinfo=dt.timezone.utc) - offset
    millis = int(frac[:3].ljust(3, "0")) if digits else 0
    return text, int((whole - EPOCH).total_seconds()) * 1000 + millis


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40), st.lists(st.integers(0, 10**15), max_size=5))
def test_event_millis_matches_plain_parser(spark, cases, numbers):
    expected = dict(render(c) for c in cases)
    expected.update({str(n): n for n in numbers})
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    got = {r["t"]: r["ms"] for r in df.select("t", event_millis(F.col("t")).alias("ms")).collect()}
    assert got == expected
