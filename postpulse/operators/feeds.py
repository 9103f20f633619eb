"""The dashboard's four feeds, and the freshness rule and percentages applied to them."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from postpulse.functions.numbers import percentage
from postpulse.functions.times import as_utc, instant, shift_time
from postpulse.operators.shuffles import global_aggregate

# The dashboard's refresh interval, also used as the default lookback window and TTL for its values.
REFRESH_PERIOD = timedelta(seconds=60)


class Feed(NamedTuple):
    """A feed definition: row counts of `table` per `category`, within the lookback window or over all time."""

    table: str
    category: str | None
    recent_only: bool


TYPES_FEED = "types_data"
TOTAL_FEED = "tweet_count_data"
PLATFORM_FEED = "platform_data"
LANGUAGE_FEED = "language_data"
FEEDS = {
    TYPES_FEED: Feed("tweet_types", "type", recent_only=True),
    TOTAL_FEED: Feed("tweets", None, recent_only=True),
    PLATFORM_FEED: Feed("platform_types", "platform", recent_only=False),
    LANGUAGE_FEED: Feed("languages", "language", recent_only=False),
}


def lookback_start(
    as_of: datetime | None = None, lookback: timedelta = REFRESH_PERIOD
) -> datetime:
    """Return the start of the lookback window relative to `as_of`, which defaults to now."""
    return as_utc(as_of or datetime.now(UTC)) - lookback


def filter_recent(
    df: DataFrame, as_of: datetime | None = None, lookback: timedelta = REFRESH_PERIOD
) -> DataFrame:
    """Return rows created at or after the start of the lookback window. There is no upper bound."""
    return df.filter(col("created") >= instant(lookback_start(as_of, lookback)))


def latest_counts(df: DataFrame, *categories: str) -> DataFrame:
    """Return `(timestamp, *categories, count)` with the latest `created` and the row count per category.

    Without categories there is always exactly one row. Supports streaming, with one state row per category.
    """
    counts = df.groupBy(*categories).agg(
        F.max("created").alias("timestamp"), count("*").alias("count")
    )
    return counts.select("timestamp", *categories, "count")


def feed_rows(name: str, df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate a feed's source rows into `(feed, category, timestamp, count)`, also grouping by `extra_keys`."""
    column = FEEDS[name].category
    counts = (
        latest_counts(df, column, *extra_keys)
        if column
        else latest_counts(df, *extra_keys)
    )
    category = col(column) if column else lit(None).cast("string")
    return counts.select(
        lit(name).alias("feed"),
        category.alias("category"),
        "timestamp",
        "count",
        *extra_keys
    )


def expire_stale(
    feeds: DataFrame, viewed_at: Sequence[datetime], max_age: timedelta = REFRESH_PERIOD
) -> DataFrame:
    """Return the feed rows shown at each `viewed_at`, setting stale type counts to 0 and dropping other stale rows.

    A row is fresh until `max_age` after its timestamp, inclusive. A row with a null timestamp is stale.
    """
    is_fresh = shift_time("timestamp", max_age) >= col("viewed_at")
    return (
        feeds.withColumn("viewed_at", explode(array(*map(instant, viewed_at))))
        .filter(is_fresh | (col("feed") == TYPES_FEED))
        .select(
            "viewed_at",
            "feed",
            "category",
            "timestamp",
            when(is_fresh, col("count")).otherwise(0).alias("count"),
        )
    )


def compute_category_shares(counts: DataFrame, category: str) -> DataFrame:
    """Return `(category, count, percentage)` with each count's percentage of the total, to one decimal place."""
    total = global_aggregate(counts, F.sum("count"))
    return counts.select(
        category, "count", percentage(col("count"), total).alias("percentage")
    )
