"""Send the e-mail outbox through a function that the caller supplies.

The outbox is saved first.  Then every unsettled e-mail is sent once a round until none is
left, and each round saves the delivery states it leads to.  A job that stopped goes on
with the round it was in: items of that round may be sent again, with the same delivery key
and number, settled ones never.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from devpulse import schemas
from devpulse.functions.times import utc_date
from devpulse.operators import delivery as dlv
from devpulse.plans.notifications import plan_tick
from devpulse.sources.tables import Catalog, with_changes
from devpulse.streaming.batchlog import BatchLog

Reply = tuple[str, str | None]  # status (sent, error or retry) and error text

# Takes a notification type and items of it; gives each item a reply or None.  An item has
# the columns of ``ITEMS``, ``delivery_key`` and ``sending``, the number of this sending from 1.
Sender = Callable[[str, list[dict]], list[Reply | None]]

ITEMS_PER_CALL = 100

ITEMS = StructType([StructField("type", StringType()), *schemas.EMAIL_OUTBOX.fields[1:]])
RESULTS = StructType([*schemas.DELIVERY_STATES.fields]).add("sends", IntegerType())


def send_items(items: DataFrame, send: Sender, sending: int) -> DataFrame:
    """Hand each partition's items to ``send``; gives replies as ``email_receipts`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{**row, "sending": sending} for row in batch.to_pylist()]
            for kind, some in groupby(sorted(rows, key=lambda r: r["type"]), key=lambda r: r["type"]):
                for part in batched(some, ITEMS_PER_CALL):
                    replies = send(kind, list(part))
                    answers = [(sending, r["notification_id"], r["audience"], *(reply or (None, None))) for r, reply in zip(part, replies, strict=True)]
                    yield pa.RecordBatch.from_pylist([dict(zip(schemas.EMAIL_RECEIPTS.fieldNames(), a)) for a in answers], schema=arrow)

    arrow = pa.schema([("receipt_id", pa.int64()), ("notification_id", pa.int64()), *[(n, pa.string()) for n in ("audience", "status", "error")]])
    key = F.concat_ws("/", F.lit(dlv.EMAIL), F.col("notification_id").cast("string"), F.col("audience"))
    return items.withColumn("delivery_key", key).mapInArrow(run, schemas.EMAIL_RECEIPTS)


def send_outbox(
    catalog: Catalog,
    folder: str,
    send: Sender,
    fields: DataFrame | None = None,
    now: dt.datetime | None = None,
    pause: float = 0,
) -> DataFrame:
    """Send every queued e-mail until it is settled; gives each item's sendings and final state.

    ``folder`` holds the job's progress; with one that is in use the job goes on where it
    stopped.  ``fields`` adds columns to the items by ``notification_id`` and ``audience``,
    for instance what a template fills in.  ``pause`` is the time in seconds between rounds.
    """
    log = BatchLog(catalog.spark, folder)
    now = now or dt.datetime.now(dt.timezone.utc)
    states = catalog.delivery_states
    if log.last_batch() is None:
        tick = plan_tick(catalog.notifications, states, catalog.users, now)
        log.write(0, {"outbox": tick.outbox.withColumnRenamed("batch", "type")})
    outbox = log.read_batch("outbox", ITEMS, 0)
    key = ["notification_id", "audience"]
    while True:
        done = log.last_batch()
        results = log.newest("results", RESULTS, dlv.KEY)
        left = outbox.join(results.filter("status <> 'retry'"), key, "left_anti")
        if left.isEmpty():
            break
        if done and pause:
            time.sleep(pause)
        items = left if fields is None else left.join(fields, key, "left")
        # Saved before they are read, so that each item is sent by one write.
        replies = catalog.keep("replies", send_items(items, send, done + 1))
        deliveries = left.select(F.lit(dlv.EMAIL).alias("channel"), *key, "type", F.lit(None).cast("string").alias("error"))
        so_far = with_changes(states, results, dlv.KEY)
        outcomes = dlv.advance_retries(dlv.email_outcomes(deliveries, replies), so_far).withColumn("send_date", utc_date(now))
        log.write(done + 1, {"results": dlv.state_changes(so_far, outcomes).withColumn("sends", F.lit(done + 1))})
    if log.last_batch():
        catalog.save_changes("delivery_states", results, dlv.KEY)
    return results.select(*key, "sends", "status", "error", "attempts")
