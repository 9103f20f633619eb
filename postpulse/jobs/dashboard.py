"""Per-minute dashboard refresh and the end-to-end pipeline from raw statuses to snapshots."""

import hashlib
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from postpulse.functions.times import as_utc, instant
from postpulse.operators.feeds import FEEDS, REFRESH_PERIOD, feed_rows, lookback_start
from postpulse.schemas import FEED_ROW_SCHEMA, TIMESTAMP, with_fields
from postpulse.sources.files import Location
from postpulse.sources.keyed import KeyedTable
from postpulse.sources.logs import FileLog
from postpulse.sources.partitioned import PartitionedTable
from postpulse.sources.store import Store, TableSource
from postpulse.streaming.collector import DEFAULT_KEYWORDS, collect_statuses
from postpulse.streaming.consumer import consume

SNAPSHOT = with_fields(FEED_ROW_SCHEMA, as_of=TIMESTAMP)


def _sum_feed_counts(feed: DataFrame) -> DataFrame:
    return feed.groupBy("feed", "category").agg(
        F.max("timestamp").alias("timestamp"), F.sum("count").alias("count")
    )


def _get_compacted_totals(
    series: KeyedTable,
    compacted_days: dict[str, Location],
    feed_name: str,
    totals: PartitionedTable,
) -> DataFrame:
    """Return a feed's cached totals over `compacted_days`, building them from stored daily counts on a cache miss."""
    revisions = {
        day: f"{day}.{partition.value}" for day, partition in compacted_days.items()
    }
    cache_key = f"sum.{hashlib.sha256(' '.join(sorted(revisions.values())).encode()).hexdigest()}"
    cache_location = totals.root / f"revision={cache_key}"
    if not cache_location.exists():
        cached_partitions = totals.partitions()
        if missing := {
            day: revision
            for day, revision in revisions.items()
            if revision not in cached_partitions
        }:
            revision = map_from_arrays(lit(list(missing)), lit(list(missing.values())))[
                series.day.cast("string")
            ]
            df = series.files.scan(compacted_days[day] for day in missing).withColumn(
                "revision", revision
            )
            totals.replace(
                totals.gathered(feed_rows(feed_name, df, "revision")), missing.values()
            )
            cached_partitions = totals.partitions()
        totals_df = _sum_feed_counts(
            totals.scan(cached_partitions[revision] for revision in revisions.values())
        )
        totals.replace(totals_df.withColumn("revision", lit(cache_key)), [cache_key])
    return totals.scan([cache_location])


def all_time_feed(store: Store, feed_name: str, totals_path: str) -> DataFrame:
    """Compute the platform or language feed incrementally, avoiding a full scan on every refresh.

    Compacted files are immutable, so they are counted once. The daily counts and their sum are cached at `totals_path`,
    keyed by partition revision. Only partitions with upserts since their last compaction are recounted each time.
    """
    series = store.table(FEEDS[feed_name].table)
    folders = series.folders()
    uncompacted_counts = feed_rows(
        feed_name, series.resolve(series.files.scan(folders.unsettled))
    )
    if not folders.settled:
        return uncompacted_counts
    totals = PartitionedTable(
        store.spark, totals_path, FEED_ROW_SCHEMA, "revision", col("revision")
    )
    return _sum_feed_counts(
        _get_compacted_totals(series, folders.settled, feed_name, totals).unionByName(
            uncompacted_counts
        )
    )


def current_feeds(
    store: TableSource,
    as_of: datetime | None = None,
    lookback: timedelta = REFRESH_PERIOD,
    totals: str | None = None,
) -> DataFrame:
    """Compute the four feeds from the store's current contents.

    Feeds with a lookback read only recent rows. For the others, a `Store`'s daily counts are cached under `totals`.
    """
    since = lookback_start(as_of, lookback)

    def compute_feed(feed_name: str) -> DataFrame:
        feed = FEEDS[feed_name]
        if feed.recent_only:
            return feed_rows(feed_name, store.read(feed.table, since))
        if totals and isinstance(store, Store):
            return all_time_feed(store, feed_name, f"{totals}/{feed_name}")
        return feed_rows(feed_name, store.read(feed.table))

    return reduce(DataFrame.unionByName, map(compute_feed, FEEDS))


def refresh(
    store: TableSource,
    results: str,
    as_of: datetime | None = None,
    lookback: timedelta = REFRESH_PERIOD,
) -> DataFrame:
    """Write a snapshot of the feeds to `<results>/snapshots` for `as_of` (default: now) and return it.

    Rerunning with the same `as_of` overwrites only that snapshot.
    """
    as_of = as_utc(as_of or datetime.now(UTC))
    feeds = current_feeds(store, as_of, lookback, totals=f"{results}/daily-totals")
    snapshot_id = as_of.strftime("%Y%m%dT%H%M%S.%fZ")
    snapshots = snapshot_table(feeds.sparkSession, results)
    snapshots.replace(
        snapshots.gathered(
            feeds.withColumns({"as_of": instant(as_of), "snapshot": lit(snapshot_id)})
        )
    )
    return snapshots.scan([snapshots.root / f"snapshot={snapshot_id}"]).drop("as_of")


def read_snapshots(spark: SparkSession, results: str) -> DataFrame:
    """Return the feed rows of every snapshot with their `as_of`. These are the data points of the time series charts."""
    return snapshot_table(spark, results).scan().select("as_of", *FEED_ROW_SCHEMA.names)


def snapshot_table(spark: SparkSession, results: str) -> PartitionedTable:
    """Return the table `<results>/snapshots`, which has one partition per write."""
    return PartitionedTable(
        spark, f"{results}/snapshots", SNAPSHOT, "snapshot", col("snapshot")
    )


def run_pipeline(
    statuses: DataFrame,
    store: Store,
    base_path: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Collect a stream of statuses into a log, consume the log into the store, and refresh the dashboard.

    `base_path` holds the log, the collector's checkpoint and the snapshots. The collector and consumer each resume from
    their own checkpoint, so scheduled runs process every status once.
    """
    root = Location(store.spark, base_path)
    log = FileLog(store.spark, (root / "log").path)
    collect_statuses(
        statuses, log, (root / "collector-progress").path, keywords
    ).awaitTermination()
    consume(log, store).awaitTermination()
    return refresh(store, root.path, as_of)
