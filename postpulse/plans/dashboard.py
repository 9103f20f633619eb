"""Dashboard queries for feeds, pie charts and time series charts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.times import MINUTE
from postpulse.jobs.charts import write_charts
from postpulse.jobs.clock import run_dashboard
from postpulse.jobs.dashboard import current_feeds, refresh, run_pipeline
from postpulse.operators import timelines
from postpulse.operators.feeds import (
    REFRESH_PERIOD,
    expire_stale,
    latest_counts,
    compute_category_shares,
    filter_recent,
)
from postpulse.sources import scratch
from postpulse.sources.dataset import Dataset, load
from postpulse.sources.logs import RecordedLog
from postpulse.sources.store import Store
from postpulse.streaming.consumer import consume

# Default as-of timestamp for dashboard refreshes.
AS_OF = datetime(2024, 1, 5, tzinfo=UTC)


def refresh_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write a snapshot of the four feeds from the stored tables and return it."""
    return refresh(
        Dataset(spark, folder), scratch.create_folder(spark, "dashboard"), as_of
    )


def statuses_to_dashboard(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run raw statuses through the full pipeline (collector, log, store) and return the dashboard feeds."""
    statuses = Dataset(spark, folder).stream("statuses")
    return run_pipeline(
        statuses,
        Store.temporary(spark),
        scratch.create_folder(spark, "stages"),
        as_of=as_of,
    )


def refresh_on_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the log and return per-minute snapshots of both last-minute feeds, including during outages."""
    log = RecordedLog(spark, Dataset(spark, folder).path("topic_messages"))
    return run_dashboard(
        log,
        Store.temporary(spark),
        scratch.create_folder(spark, "dashboard"),
        all_time=False,
    )


def chart_live_store(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the log into an empty store, then write and return two time series charts and two pie charts."""
    store = Store.temporary(spark)
    consume(
        RecordedLog(spark, Dataset(spark, folder).path("topic_messages")), store
    ).awaitTermination()
    return write_charts(store, scratch.create_folder(spark, "dashboard"))


def expire_stale_feeds(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a feed snapshot as it would be displayed after zero, one and two missed refreshes."""
    view_times = [
        as_of + missed_refreshes * REFRESH_PERIOD for missed_refreshes in range(3)
    ]
    return expire_stale(current_feeds(Dataset(spark, folder), as_of), view_times)


def recent_type_counts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the type feed: latest timestamp and count per tweet type over the last minute."""
    return latest_counts(
        filter_recent(load(spark, folder, "tweet_types"), as_of), "type"
    )


def recent_tweet_count(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the total feed: latest timestamp and tweet count over the last minute."""
    return latest_counts(filter_recent(load(spark, folder, "tweets"), as_of))


def platform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the platform feed: latest timestamp and all-time count per client platform."""
    return latest_counts(load(spark, folder, "platform_types"), "platform")


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language feed: latest timestamp and all-time count per language."""
    return latest_counts(load(spark, folder, "languages"), "language")


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shares for the platform pie chart."""
    return compute_category_shares(
        load(spark, folder, "platform_types").groupBy("platform").count(), "platform"
    )


def language_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shares for the language pie chart."""
    return compute_category_shares(
        load(spark, folder, "languages").groupBy("language").count(), "language"
    )


def stacked_type_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-minute tweet counts, stacked by type for charting."""
    return timelines.stack_types(
        timelines.build_type_timeline(load(spark, folder, "tweet_types"))
    )


def sliding_type_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Count tweets by type over five-minute windows that slide every minute."""
    return timelines.build_type_timeline(
        load(spark, folder, "tweet_types"), size=5 * MINUTE, slide=MINUTE
    )


def tweet_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-minute tweet counts, filling gaps with zero."""
    return timelines.tweet_timeline(load(spark, folder, "tweets"))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect minutes in which a tweet type's volume spiked relative to the preceding hour."""
    return timelines.detect_volume_spikes(load(spark, folder, "tweet_types"))
