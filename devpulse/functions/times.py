"""Event time parsing.

The feed writes ``created_at`` as epoch milliseconds in ASCII digits, or as an
ISO-8601 date and time separated by ``T`` or one space, with optional fractional
seconds and a zone of ``Z`` or ``+hh:mm`` / ``-hh:mm``.  Anything else has no
time.  Everything here is a built-in expression, so it stays in generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted textual forms of an event time.
DIGITS_PATTERN = r"^[0-9]+\z"
ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def event_millis(text: Column) -> Column:
    """Epoch milliseconds of an event time, or null when it does not parse.

    Fractions below a millisecond are dropped.
    """
    day = F.regexp_extract(text, ISO_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_PATTERN, 2)
    fraction = F.regexp_extract(text, ISO_PATTERN, 3)
    zone = F.regexp_extract(text, ISO_PATTERN, 4)
    instant = F.try_to_timestamp(
        F.concat(day, F.lit("T"), clock, zone), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    )
    millis = F.rpad(F.substring(fraction, 2, 3), 3, "0").cast("bigint")
    iso_ms = F.unix_seconds(instant) * F.lit(1000) + millis
    return (
        F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))
        .when(text.rlike(ISO_PATTERN), iso_ms)
        .otherwise(F.lit(None).cast("bigint"))
    )


def local_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp without time zone, read as UTC.

    Measured from the epoch as a timestamp without zone, so the session's
    time zone plays no part; sub-milliseconds are dropped.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, ts)


def instant_literal(moment: dt.datetime) -> Column:
    """A timestamp literal for an instant; a naive value is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def utc_date(moment: dt.datetime) -> Column:
    """The UTC calendar date of an instant, as a date literal."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment.astimezone(dt.timezone.utc).date())
