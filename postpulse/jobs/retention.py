"""Data retention: monitor table sizes, apply authors' delete requests, and roll up expired tweets."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from postpulse.functions.times import DAY, HOUR, as_utc, floor_time, instant, utc_day
from postpulse.operators.feed import extract_deleted_ids
from postpulse.session import cached
from postpulse.sources.store import (
    DATA_TABLES,
    RETIRED,
    RETIRED_IDS,
    WITHDRAWN_IDS,
    Store,
    TableSource,
)

REDELIVERY_PERIOD = 30 * DAY


def daily_sizes(
    store: TableSource, table_names: Sequence[str] = DATA_TABLES
) -> DataFrame:
    """Return `(table_name, day, row_count, latest)`: the current row count and latest timestamp per table and day."""
    table_dfs = [
        store.read(name).select(lit(name).alias("table_name"), "created")
        for name in table_names
    ]
    by_table_and_day = reduce(DataFrame.unionByName, table_dfs).groupBy(
        "table_name", utc_day("created").alias("day")
    )
    return by_table_and_day.agg(
        count("*").alias("row_count"), F.max("created").alias("latest")
    )


def apply_delete_notices(store: Store, lines: DataFrame) -> None:
    """Hard-delete from the tweet table every version of the tweets referenced by the feed's delete notices.

    The ids are kept as permanent tombstones, so a late or redelivered message cannot reinsert the tweet.
    """
    tombstones = store.table(WITHDRAWN_IDS)
    with cached(extract_deleted_ids(lines)) as deleted_ids:
        tombstones.upsert(deleted_ids.withColumn("removed_at", current_timestamp()))
        store.table("tweets").delete_keys(deleted_ids)
    tombstones.compact()


def _hourly_counts(tweets: DataFrame) -> DataFrame:
    by_hour_and_language = tweets.groupBy(
        floor_time("created", HOUR).alias("hour_start"), "language"
    )
    return by_hour_and_language.agg(count("*").alias("tweet_count"))


def roll_up_expired_tweets(
    store: Store, cutoff: datetime, remember: timedelta = REDELIVERY_PERIOD
) -> None:
    """Replace tweets created before `cutoff` with counts per hour and language. Tweets with no timestamp are kept.

    Expired ids are kept as tombstones for at least `remember`, which must cover the log's redelivery window.
    The consumer skips messages for those ids in the meantime, to avoid double counting.

    Three tables change, so the delete is staged first, the counts and tombstones are written with its removal id, and
    the delete is committed last. Rows from uncommitted removals are ignored, and cleaned up by the next run. Totals
    therefore stay correct after a failure at any point, regardless of the next cutoff or any data arriving in between.
    """
    tweets, summary, tombstones = map(store.table, ("tweets", RETIRED, RETIRED_IDS))
    tweets.compact()
    summary.compact(keep=store.took_effect())
    cutoff_day = as_utc(cutoff).date()
    is_expired = col("created") < instant(cutoff)
    affected_days = tweets.days_between(last=cutoff_day)
    removal_id = tweets.stage(
        tweets.versions([cutoff_day]).filter(~is_expired), affected_days, gather=False
    )
    expired_tweets = tweets.versions(affected_days).filter(is_expired)
    summary.upsert(
        _hourly_counts(expired_tweets).withColumn("removal", lit(removal_id))
    )
    tombstones.upsert(
        expired_tweets.withColumns(
            {"removal": lit(removal_id), "removed_at": current_timestamp()}
        ),
        gather=False,
    )
    tweets.files.commit(removal_id)

    tombstones.compact(keep=store.took_effect())
    if (
        days_to_purge := tombstones.days_between(
            last=(datetime.now(UTC) - remember - DAY).date()
        )
        & tombstones.folders().compacted.keys()
    ):
        tombstones.files.commit(
            tombstones.stage(tombstones.versions([]), days_to_purge)
        )


def tiered_counts(store: Store) -> DataFrame:
    """Return all-time tweet counts per hour, language and storage `tier` (summary or detail)."""
    rollups = (
        store.table(RETIRED)
        .read()
        .filter(store.took_effect())
        .groupBy("hour_start", "language")
    )
    summary = rollups.agg(F.sum("tweet_count").alias("tweet_count")).withColumn(
        "tier", lit("summary")
    )
    detail = _hourly_counts(store.read("tweets")).withColumn("tier", lit("detail"))
    return summary.unionByName(detail).select(
        "hour_start", "language", "tier", "tweet_count"
    )
