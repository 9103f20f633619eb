"""Consumer that decodes the message log once and upserts the results into the store's tables."""

import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.categories import SERIES
from postpulse.operators.wire import filter_accepted, decode_tweets, filter_rejected
from postpulse.schemas import LOG_POSITION_SCHEMA
from postpulse.session import cached, run_concurrently
from postpulse.sources.logs import MessageSource
from postpulse.sources.store import (
    ARRIVALS,
    CONSUMED_TABLES,
    QUARANTINE,
    RECEIPTS,
    Store,
)
from postpulse.streaming.runner import (
    BATCHES_PER_COMPACTION,
    LastBatchMarker,
    is_compaction_due,
    start,
)

logger = logging.getLogger(__name__)


class BatchLock:
    """Lock that prevents other threads from reading the store while a batch is partly written or compaction is running."""

    def __init__(self):
        self._turn = threading.Lock()
        self._next = threading.Lock()
        self._is_whole = True

    @contextmanager
    def batch(self) -> Iterator[None]:
        """Block readers while a batch runs. If it fails, reads are skipped until a later batch succeeds."""
        with self._in_turn():
            self._is_whole = False
            yield
            self._is_whole = True

    def between_batches(self, read_fn: Callable[[], None]) -> None:
        """Wait for the running batch to finish, then call `read_fn` unless the batch failed."""
        with self._in_turn():
            if self._is_whole:
                read_fn()

    @contextmanager
    def _in_turn(self) -> Iterator[None]:
        # The waiting thread holds `_next`, so back-to-back batches cannot starve a reader.
        with self._next:
            self._turn.acquire()
        try:
            yield
        finally:
            self._turn.release()


def _build_table_rows(
    store: Store, decoded: DataFrame, table: str, run: int | None
) -> DataFrame:
    if table == QUARANTINE:
        return filter_rejected(decoded)
    tweets = filter_accepted(decoded)
    if table == RECEIPTS:
        return tweets.withColumn("run", lit(run))
    if table == ARRIVALS:
        return tweets.withColumn("filed_at", greatest("created", "appended_at"))
    if table == "tweets":
        return store.without_removed(tweets)
    return next(series.rows(tweets) for series in SERIES if series.table == table)


def store_batch(
    store: Store,
    messages: DataFrame,
    tables: Sequence[str] = CONSUMED_TABLES,
    *,
    run: int | None = None,
    gather: bool = False,
    on_stored: Callable[[str], None] | None = None,
) -> None:
    """Upsert a batch of messages into the tables concurrently, calling `on_stored` with each completed table's name.

    Raises if any write fails. Writes are idempotent, so a failed batch can safely be retried.
    No shuffle occurs unless `gather` is set to write fewer files, which helps for small batches over many log partitions.
    """

    def write_table(decoded: DataFrame, table: str, has_rows: bool = True) -> None:
        if has_rows:
            store.table(table).upsert(
                _build_table_rows(store, decoded, table, run), gather
            )
        if on_stored:
            on_stored(table)

    if len(tables) == 1:
        write_table(decode_tweets(messages), tables[0])
        return
    rejected_payload = when(col("reason").isNotNull(), col("msg_value"))
    with cached(
        decode_tweets(messages)
        .withColumn("msg_value", rejected_payload)
        .drop("msg_key")
    ) as decoded:
        total_count, rejected_count = decoded.select(
            count("*"), count("reason")
        ).first()
        if total_count:
            writes = [
                partial(
                    write_table,
                    decoded,
                    table,
                    has_rows=table != QUARANTINE or rejected_count > 0,
                )
                for table in tables
            ]
            run_concurrently(store.spark, writes)
        logger.info(
            "Consumed %d messages, of which %d were unusable",
            total_count,
            rejected_count,
        )


def consume(
    log: MessageSource,
    store: Store,
    tables: Sequence[str] = CONSUMED_TABLES,
    *,
    live: bool = False,
    reset: bool = False,
    run: int | None = None,
    compact_every: int | None = BATCHES_PER_COMPACTION,
    keep_arrivals: bool = False,
    gate: BatchLock | None = None,
) -> StreamingQuery:
    """Start the consumer, creating the store if needed and resuming from its checkpoint.

    Args:
        log: The message source, read from its earliest offset on the first run.
        store: Holds the tables and checkpoints.
        tables: The tables to write. Each set of tables has its own checkpoint, so a table can be backfilled separately.
        live: Run continuously instead of stopping at the log's current end offset.
        reset: Clear the entire store first and replay the log from the beginning.
        run: The run ID. If set, a receipt is written for every accepted message, for use by `build_delivery_report`.
        compact_every: Batches between compactions. The consumer compacts because it must be the only writer.
        keep_arrivals: Also record each accepted message's arrival time, for use by `DashboardClock`.
        gate: Lock held during every batch and compaction.
    """
    if not tables or not set(tables) <= set(CONSUMED_TABLES):
        raise ValueError(f"tables must be some of {CONSUMED_TABLES}, not {tables}")
    if reset:
        store.reset()
    else:
        store.create(tables)

    checkpoint = store.progress("-".join(sorted(tables)))
    optional_tables = {RECEIPTS: run is not None, ARRIVALS: keep_arrivals}
    target_tables = [*tables, *filter(optional_tables.get, optional_tables)]
    markers = {table: LastBatchMarker(checkpoint, table) for table in target_tables}

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id, compact_every):
            run_concurrently(
                store.spark, [store.table(table).compact for table in target_tables]
            )
        # When a failed batch is replayed, skip the tables it was already written to.
        pending_tables = [
            table for table in target_tables if not markers[table].was(batch_id)
        ]
        store_batch(
            store,
            messages,
            pending_tables,
            run=run,
            gather=live,
            on_stored=lambda name: markers[name].advance_to(batch_id),
        )

    batch_handler = gate.batch()(process_batch) if gate else process_batch
    return start(
        log.subscribe().writeStream.foreachBatch(batch_handler), checkpoint, live
    )


def build_delivery_report(store: Store) -> DataFrame:
    """Return each stored tweet's log position, the run that first stored that message, and its accepted message count."""
    position = struct(*LOG_POSITION_SCHEMA.names)
    receipts_by_tweet = store.table(RECEIPTS).read().groupBy("tweet_id")
    deliveries = receipts_by_tweet.agg(
        max_by("run", position).alias("run"), count("*").alias("deliveries")
    )
    stored_tweets = (
        store.table("tweets")
        .read()
        .select("tweet_id", "created", "partition_id", "msg_offset")
    )
    return stored_tweets.join(deliveries, "tweet_id")
