"""Structured Streaming drivers that reuse the batch steps.

Each stream reads its feed with a declared schema and runs a batch job per
micro-batch in ``foreachBatch``.  State lives in tables (``BatchLog``), so the
batch jobs, the inbox and read receipts can all read it.  Progress is
checkpointed; a restart resumes after the last committed batch, and a replayed
batch writes a new attempt that readers ignore once an earlier one committed.

* ``stream_ingest_events``: lands the event feed, one row per event id across
  batches and restarts, with unparseable times quarantined.
* ``stream_contributions``: advances contribution state batch by batch.
* ``stream_contracts``: keeps the contract store current from chain replies.
* ``stream_notification_requests``: queues requests as they arrive.
* ``stream_dispatch``: one delivery tick per trigger, also without new input.
* ``DispatchStream``: the same while notifications and read receipts keep arriving.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from devpulse import schemas
from devpulse.operators import audience as aud
from devpulse.operators import contracts as contract_ops
from devpulse.operators import delivery as dlv
from devpulse.operators import inbox
from devpulse.plans.contributions import compute_contributions
from devpulse.plans.notifications import TICK_COLUMNS, plan_tick
from devpulse.session import run_dir, shared_dir
from devpulse.sources import chain
from devpulse.sources import events as landing
from devpulse.sources.tables import read_table, with_changes
from devpulse.streaming.batchlog import BatchLog

# Processing-time interval between delivery ticks.
TICK_INTERVAL = "60 seconds"

# Contribution streams write the whole table once in so many batches.
WHOLE_EVERY = 8

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_feed(
    spark: SparkSession, root: str, name: str, files_per_batch: int | None = None, feed: str | None = None
) -> DataFrame:
    """Stream a feed with the declared schema of table ``name``.

    By default the table ``{name}`` under ``root``, a file or a folder of part files;
    with ``feed``, every Parquet file landing in that folder.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed or f"{root.rstrip('/')}/{name}*.parquet")


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB instead of executor memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def _read_path(uri: str) -> str:
    """A file's encoded address as a path to read, with its pattern characters taken literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


# Event landing ------------------------------------------------------------


def stream_ingest_events(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Land every available event file, then return all landed events.

    Spark's state store remembers which ids have landed, on disk and split by id.  A batch
    therefore reads its own files only, however many events landed before it.  The stream
    carries ids and file names; the events themselves are read once the new ids are known.
    """
    log = BatchLog(spark, out)
    feed_rows = read_feed(spark, root, "github_events", files_per_batch, feed)
    seen_id = F.struct("id", F.lit(None).cast("string").alias("file"))
    seen_file = F.struct(F.lit(None).cast("string").alias("id"), F.col("_metadata.file_path").alias("file"))
    starts_file = F.col("_metadata.row_index") == 0
    keys = feed_rows.select(F.explode(F.when(starts_file, F.array(seen_id, seen_file)).otherwise(F.array(seen_id))).alias("key"))

    def land(batch: DataFrame, batch_id: int) -> None:
        path = run_dir(spark, "new-events")
        batch.write.parquet(path)
        new = spark.read.schema(batch.schema).parquet(path)
        files = [_read_path(row.file) for row in new.filter("file is not null").collect()]
        if files:
            rows = spark.read.schema(schemas.TABLES["github_events"]).parquet(*files)
            fresh = landing.ingest_events(rows.join(new.select("id"), "id", "left_semi"))
            log.write(batch_id, {"events": fresh, "rejects": landing.event_time_rejects(rows)})

    with _state_on_disk(spark):
        query = _run(keys.select("key.*").dropDuplicates(["id", "file"]), land, checkpoint, {"availableNow": True})
    _finish(query)
    return log.read("events", schemas.LANDED_EVENTS)


def landed_event_rejects(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out).read("rejects", schemas.EVENT_REJECTS)


# Contribution state --------------------------------------------------------


def stream_contributions(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Advance repositories by each batch of the event feed; return the final table.

    A batch writes only the rows that it adds or advances; every ``WHOLE_EVERY``-th batch
    writes the whole table instead, so that readers never merge many sets of changes.
    Events at or before a row's mark are ignored, so re-polled events in later batches
    change nothing.
    """
    log = BatchLog(spark, out)
    users = read_table(spark, root, "users")
    projects = read_table(spark, root, "projects")

    def state(before: int) -> DataFrame:
        """The repositories table as it stood before a batch."""
        whole = before // WHOLE_EVERY * WHOLE_EVERY - 1  # the last batch that wrote all rows
        start = read_table(spark, root, "repositories") if whole < 0 else log.read_batch("repositories", schemas.REPOSITORIES, whole)
        return with_changes(start, log.newest("changes", schemas.REPOSITORIES, ["id"], before, after=whole), ["id"])

    def advance(batch: DataFrame, batch_id: int) -> None:
        result = compute_contributions(users, projects, state(batch_id), batch)
        name, rows = ("changes", result.changed) if (batch_id + 1) % WHOLE_EVERY else ("repositories", result.repositories)
        log.write(batch_id, {name: rows.select(*schemas.REPOSITORIES.fieldNames()), "rejects": result.rejects})

    _finish(_run(read_feed(spark, root, "github_events", files_per_batch, feed), advance, checkpoint, {"availableNow": True}))
    last = log.last_batch()
    return state(0 if last is None else last + 1)


# Contract store -------------------------------------------------------------

_LISTED = "chain_id bigint, address string, fetched_at timestamp, response_id bigint"
_LOOKUPS = (
    "chain_id bigint, address string, "
    "reply struct<fetched_at:timestamp,response_id:bigint,deployer_address:string,timestamp:bigint>"
)


def stream_contracts(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Keep the contract store current from chain replies; return the final store.

    A contract is stored as soon as a listing and a usable lookup of it have arrived, in
    any order, with the latest lookup by then.  Halves that still wait for the other are
    handed from batch to batch; those of stored contracts are dropped.  A batch so reads
    the waiting halves and the store's keys, not the replies of earlier batches.
    """
    log = BatchLog(spark, out)
    stored = read_table(spark, root, "contracts")
    listed_schema = spark.createDataFrame([], _LISTED).schema
    lookup_schema = spark.createDataFrame([], _LOOKUPS).schema
    key = ["chain_id", "address"]

    def append(batch: DataFrame, batch_id: int) -> None:
        last = log.last_batch(before=batch_id)
        store = stored.select(*key).unionByName(log.read_before("appended", schemas.CONTRACTS, batch_id).select(*key))

        def waiting(name: str, schema: StructType, arrived: DataFrame) -> DataFrame:
            new = arrived.join(store, key, "left_anti").select(*schema.fieldNames())
            return new if last is None else new.unionByName(log.read_batch(name, schema, last))

        listed = waiting("listed", listed_schema, chain.listed_contracts(batch))
        first = listed.groupBy(*key).agg(F.min(F.struct("fetched_at", "response_id")).alias("place"))
        listed = first.select(*key, "place.*").checkpoint()
        lookups = waiting("lookups", lookup_schema, chain.usable_lookups(batch)).checkpoint()
        added = contract_ops.insert_contracts(stored.limit(0), contract_ops.completed_contracts(listed, lookups)).checkpoint()
        log.write(
            batch_id,
            {
                "listed": listed.join(added, key, "left_anti"),
                "lookups": lookups.join(added, key, "left_anti"),
                "appended": added,
                "rejects": chain.ingest_rejects(batch),
            },
        )

    shared_dir(spark)
    _finish(_run(read_feed(spark, root, "chain_responses", files_per_batch, feed), append, checkpoint, {"availableNow": True}))
    return stored.unionByName(log.read("appended", schemas.CONTRACTS).select(*stored.columns))


# Notification queue ---------------------------------------------------------


def stream_notification_requests(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Queue requests batch by batch; return the queued rows.

    Each batch runs the batch job on its requests against the queue as it
    stands (stored rows plus earlier batches), with ``created_at`` the time
    the batch ran.
    """
    log = BatchLog(spark, out)
    users = read_table(spark, root, "users")
    hackathons = read_table(spark, root, "hackathons")
    projects = read_table(spark, root, "projects")
    queue = read_table(spark, root, "notifications")

    def enqueue(batch: DataFrame, batch_id: int) -> None:
        queued = queue.select("id").unionByName(log.read_before("queued", schemas.NOTIFICATIONS, batch_id).select("id"))
        created = aud.create_notifications(batch, users, hackathons, projects, queued, F.current_timestamp())
        log.write(batch_id, {"queued": created.select(*schemas.NOTIFICATIONS.fieldNames())})

    _finish(_run(read_feed(spark, root, "notification_requests", files_per_batch, feed), enqueue, checkpoint, {"availableNow": True}))
    return log.read("queued", schemas.NOTIFICATIONS)


# Delivery ticks ---------------------------------------------------------------


STATUSES = StructType([schemas.NOTIFICATIONS["id"], schemas.NOTIFICATIONS["status"]])


class DispatchStream:
    """Delivery on a processing-time clock, with arrivals and read receipts in sequence.

    Each batch first queues the notifications that arrived, then runs one delivery tick
    over all that are queued, then applies the read receipts that arrived.  The clock is a
    ``rate-micro-batch`` source, which yields a batch on every trigger even when nothing
    new arrived, so retries keep advancing.

    ``arrivals`` and ``receipts`` are folders where files of ``notifications`` and
    ``read_receipts`` land.  Without ``arrivals`` the queue is the stored table, read anew
    at every tick.

    A batch writes only what it changes: states, statuses and the receipts that hit a
    state.  Batch ``k`` starts from the stored tables and the changes committed before
    it, so a replayed batch and a restart give the same rows.  A batch that changes
    nothing writes nothing.
    """

    def __init__(
        self, spark: SparkSession, root: str, out: str, checkpoint: str, arrivals: str | None = None, receipts: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.log = BatchLog(spark, out)
        self.checkpoint = checkpoint
        self.arrivals = arrivals
        self.receipts = receipts
        self.idle = False  # whether the last batch changed nothing
        self.users = read_table(spark, root, "users")
        shared_dir(spark)

    def queue(self, before: int | None = None) -> DataFrame:
        """Queued notifications with their status, optionally as before a batch."""
        if self.arrivals:
            queued = self.log.read_before("arrivals", schemas.NOTIFICATIONS, before)
        else:
            queued = read_table(self.spark, self.root, "notifications")
        return dlv.update_notification_status(queued, self.log.newest("statuses", STATUSES, ["id"], before))

    def states(self, before: int | None = None) -> DataFrame:
        """Delivery states with all changes, optionally as before a batch."""
        stored = read_table(self.spark, self.root, "delivery_states", missing_ok=True)
        changes = self.log.newest("delivery_states", schemas.DELIVERY_STATES, dlv.KEY, before)
        return inbox.mark_read(with_changes(stored, changes, dlv.KEY), self.log.read_before("receipts", schemas.READ_RECEIPTS, before))

    def advance(self, batch: DataFrame, batch_id: int) -> None:
        """Arrivals, one tick, receipts."""
        # Rows that feed several writes are computed once, by reliable checkpoints.
        notifications, every = self.queue(batch_id), self.states(batch_id)
        arrived = batch.filter("notification is not null").select("notification.*").dropDuplicates(["id"])
        arrived = arrived.join(notifications.select("id"), "id", "left_anti").select(*schemas.NOTIFICATIONS.fieldNames()).checkpoint()
        notifications = notifications.unionByName(arrived)
        states = dlv.unsent_states(every, notifications).checkpoint()
        tick = plan_tick(notifications, states, self.users, dt.datetime.now(dt.timezone.utc), keep=lambda rows: rows.checkpoint())
        ticked = tick.ticked.select(*TICK_COLUMNS).checkpoint()
        statuses = dlv.notification_status(dlv.channel_status(ticked, states, tick.unsent))
        changed = dlv.status_changes(notifications, statuses).checkpoint()
        now = with_changes(every.select(*dlv.KEY), ticked.select(*dlv.KEY), dlv.KEY)
        held = now.filter(F.col("channel") == dlv.INBOX).select(F.col("audience").alias("user_id"), "notification_id")
        read = batch.filter("receipt is not null").select("receipt.*").join(held, ["user_id", "notification_id"], "left_semi").distinct().checkpoint()
        self.idle = all(rows.isEmpty() for rows in (arrived, ticked, changed, read))
        if not self.idle:
            self.log.write(
                batch_id,
                {
                    "outbox": tick.outbox.withColumnRenamed("batch", "type"),  # the log has a batch of its own
                    "arrivals": arrived,
                    "delivery_states": dlv.state_changes(states, ticked),
                    "statuses": changed,
                    "receipts": read,
                },
            )

    def _feed(self, name: str, column: str, folder: str) -> DataFrame:
        # A pattern, because a folder named outright would have to exist by now.
        landed = read_feed(self.spark, self.root, name, feed=f"{folder.rstrip('/')}/*.parquet")
        return landed.select(F.struct(*landed.columns).alias(column))

    def _start(self, trigger: dict) -> StreamingQuery:
        clock = self.spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        stream = clock.select(
            F.lit(None).cast(schemas.NOTIFICATIONS).alias("notification"), F.lit(None).cast(schemas.READ_RECEIPTS).alias("receipt")
        )
        for name, column, folder in (("notifications", "notification", self.arrivals), ("read_receipts", "receipt", self.receipts)):
            if folder:
                stream = stream.unionByName(self._feed(name, column, folder), allowMissingColumns=True)
        return _run(stream, self.advance, self.checkpoint, trigger)

    def start(self, interval: str = TICK_INTERVAL) -> StreamingQuery:
        """Run on the clock until the caller stops the query."""
        return self._start({"processingTime": interval})

    def run_batch(self) -> None:
        """Take in all that has arrived, in one batch, and stop after it."""
        _finish(self._start({"availableNow": True}))

    def run_until_idle(self) -> None:
        """Run batch after batch until one finds nothing to take in, deliver or mark."""
        self.idle = False
        while not self.idle:
            self.run_batch()

    def ticked_states(self) -> DataFrame:
        """Current state of every key that any tick touched."""
        touched = self.log.read("delivery_states", schemas.DELIVERY_STATES).select(*dlv.KEY).distinct()
        return self.states().select(*TICK_COLUMNS).join(touched, dlv.KEY, "left_semi")


def stream_dispatch(
    spark: SparkSession,
    root: str,
    out: str,
    checkpoint: str,
    interval: str = TICK_INTERVAL,
) -> DataFrame:
    """Tick until nothing is left to deliver, then stop; return every touched key's final state."""
    stream = DispatchStream(spark, root, out, checkpoint)
    query = stream.start(interval)
    try:
        while not stream.idle:
            if query.exception() is not None:
                raise query.exception()
            time.sleep(0.2)
    finally:
        query.stop()
    return stream.ticked_states()
