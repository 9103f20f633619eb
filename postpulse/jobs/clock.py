"""Schedule dashboard snapshots at a fixed interval, whether or not messages arrive."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import EPOCH, as_utc, instant, to_micros
from postpulse.jobs.dashboard import all_time_feed, read_snapshots, snapshot_table
from postpulse.operators.feeds import LANGUAGE_FEED, PLATFORM_FEED, REFRESH_PERIOD
from postpulse.operators.ticks import Ticks, compute_recent_feeds
from postpulse.sources.logs import MessageSource
from postpulse.sources.store import ARRIVALS, QUARANTINE, Store
from postpulse.streaming.consumer import BatchLock, consume

# Number of ticks to emit after the log ends, so that the final snapshot shows no recent activity.
TRAILING_PERIODS = 2

_PROGRESS_PREFIX = "through-"


class DashboardClock:
    """Writes one snapshot to the table `<results>/snapshots` at each `period` boundary since the start of the log.

    A snapshot holds the two last-minute feeds as of its tick, in log append time. All pending ticks, e.g. after a
    backlog or downtime, are computed in one batch from the store's arrivals and committed atomically. Snapshots are
    never rewritten. With `all_time`, the latest one in each batch also includes the platform and language feeds.
    """

    def __init__(
        self,
        store: Store,
        results: str,
        period: timedelta = REFRESH_PERIOD,
        lookback: timedelta = REFRESH_PERIOD,
        all_time: bool = True,
    ):
        self.store = store
        self.results = results
        self.period = period
        self.lookback = lookback
        self.all_time = all_time
        self.snapshots = snapshot_table(store.spark, results)
        # List partitions only once, so that the cost per tick does not grow with the snapshot history.
        written_micros = [
            int(name.removeprefix(_PROGRESS_PREFIX))
            for name in self.snapshots.partitions()
            if _PROGRESS_PREFIX in name
        ]
        self._next_tick = (
            timedelta(microseconds=max(written_micros)) // period + 1
            if written_micros
            else None
        )

    def catch_up(self, until: datetime | None = None) -> None:
        """Write the snapshots that are due by the end of the consumed log, but none after `until`."""
        if pending := self._due_by_log():
            self._write(
                pending._replace(last=min(pending.last, self._tick_by(until)))
                if until
                else pending
            )

    def advance_to(self, now: datetime) -> None:
        """Write the snapshots that are due by `now`. If the log is still empty, the schedule starts at `now`."""
        first_tick = self._next_tick
        last_tick = self._tick_by(now)
        if first_tick is None:
            first_tick = pending.first if (pending := self._due_by_log()) else last_tick
        self._write(Ticks(first_tick, last_tick, self.period))

    def run_beside(self, consumer: StreamingQuery, batch_lock: BatchLock) -> None:
        """Write snapshots at every tick while the consumer is active, always between its micro-batches."""
        while consumer.isActive:
            time_to_next_tick = self.period - (datetime.now(UTC) - EPOCH) % self.period
            if not consumer.awaitTermination(
                max(time_to_next_tick.total_seconds(), 0.01)
            ):
                now = datetime.now(UTC)
                batch_lock.between_batches(lambda: self.advance_to(now))
        consumer.awaitTermination()

    def _tick_by(self, timestamp: datetime) -> int:
        return (as_utc(timestamp) - EPOCH) // self.period

    def _due_by_log(self) -> Ticks | None:
        """Return the unwritten ticks from the log's first message to shortly after its last, counting quarantined messages."""
        tables = [self.store.table(name) for name in (ARRIVALS, QUARANTINE)]
        if self._next_tick is None:
            message_dfs = (table.versions() for table in tables)
        else:
            message_dfs = (
                table.versions_since(
                    EPOCH + (self._next_tick - TRAILING_PERIODS) * self.period
                )
                for table in tables
            )
        append_times = DataFrame.union(
            *(df.select(unix_micros("appended_at").alias("time")) for df in message_dfs)
        )
        earliest, latest = append_times.agg(F.min("time"), F.max("time")).first()
        if earliest is None:
            return None
        first_tick = (
            -(-earliest // to_micros(self.period))
            if self._next_tick is None
            else self._next_tick
        )
        return Ticks(
            first_tick, latest // to_micros(self.period) + TRAILING_PERIODS, self.period
        )

    def _write(self, ticks: Ticks) -> None:
        if ticks.first > ticks.last:
            return
        arrivals = self.store.table(ARRIVALS)
        last_tick_offset = ticks.last * self.period
        recent_arrivals = arrivals.versions_since(
            EPOCH + ticks.first * self.period - self.lookback
        )
        feeds = compute_recent_feeds(
            arrivals.versions_of(recent_arrivals, newer_only=True), ticks, self.lookback
        )
        for name in (PLATFORM_FEED, LANGUAGE_FEED) if self.all_time else ():
            totals = all_time_feed(
                self.store, name, f"{self.results}/daily-totals/{name}"
            )
            feeds = feeds.unionByName(
                totals.withColumn("as_of", instant(EPOCH + last_tick_offset))
            )
        name = lit(f"{_PROGRESS_PREFIX}{to_micros(last_tick_offset)}")
        self.snapshots.replace(
            self.snapshots.gathered(feeds.withColumn("snapshot", name))
        )
        self._next_tick = ticks.last + 1


def run_dashboard(
    log: MessageSource,
    store: Store,
    results: str,
    period: timedelta = REFRESH_PERIOD,
    lookback: timedelta = REFRESH_PERIOD,
    *,
    all_time: bool = True,
    until: datetime | None = None,
    live: bool = False,
    **consuming,
) -> DataFrame:
    """Consume the log, write pending snapshots, and return all stored snapshots. `consuming` is passed to `consume`.

    If `live`, keep consuming and writing until the consumer is stopped. Otherwise snapshots end shortly after the log's
    last message, or at `until` if earlier. Set `until` to the current time if the log is still being written.
    """
    clock = DashboardClock(store, results, period, lookback, all_time)
    consume(log, store, keep_arrivals=True, **consuming).awaitTermination()
    if live:
        batch_lock = BatchLock()
        clock.run_beside(
            consume(
                log, store, live=True, keep_arrivals=True, gate=batch_lock, **consuming
            ),
            batch_lock,
        )
    else:
        clock.catch_up(until)
    return read_snapshots(store.spark, results)
