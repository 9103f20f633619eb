"""Queries for store loading, repair and retention."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postpulse.jobs import retention
from postpulse.jobs.repair import backfill_series
from postpulse.operators.categories import SERIES, audit_series
from postpulse.schemas import TWEET_SCHEMA
from postpulse.session import run_concurrently
from postpulse.sources.dataset import Dataset, load
from postpulse.sources.logs import RecordedLog
from postpulse.sources.store import DATA_TABLES, QUARANTINE, Store
from postpulse.streaming.consumer import consume

RETENTION_CUTOFF = datetime(2024, 1, 3, 12, tzinfo=UTC)


def _open_recorded_log(spark: SparkSession, folder: str) -> RecordedLog:
    return RecordedLog(spark, Dataset(spark, folder).path("topic_messages"))


def _create_seeded_store(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> Store:
    store = Store.temporary(spark)
    run_concurrently(
        spark,
        [
            partial(store.import_table, table, Dataset(spark, folder))
            for table in tables
        ],
    )
    return store


def _upsert(spark: SparkSession, folder: str, table: str) -> DataFrame:
    store = _create_seeded_store(spark, folder, [table])
    consume(_open_recorded_log(spark, folder), store, [table]).awaitTermination()
    return store.read(table)


def store_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the log into an empty store and return the union of its four tables."""
    store = Store.temporary(spark)
    consume(_open_recorded_log(spark, folder), store).awaitTermination()
    combined_df = store.read("tweets").withColumn("table_name", lit("tweets"))
    for table, column, _ in SERIES:
        series_df = store.read(table).select(
            lit(table).alias("table_name"), col(column).alias("category"), "created"
        )
        combined_df = combined_df.unionByName(series_df, allowMissingColumns=True)
    return combined_df.select("table_name", "category", *TWEET_SCHEMA.names)


def upsert_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest log message for each tweet into the tweet table and return the table."""
    return _upsert(spark, folder, "tweets")


def upsert_tweet_types(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert tweet types from the log and return the updated type series."""
    return _upsert(spark, folder, "tweet_types")


def upsert_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert client platforms from the log and return the updated platform series."""
    return _upsert(spark, folder, "platform_types")


def upsert_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert languages from the log and return the updated language series."""
    return _upsert(spark, folder, "languages")


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the log and return the quarantined messages with their rejection reasons."""
    store = Store.temporary(spark)
    consume(_open_recorded_log(spark, folder), store, [QUARANTINE]).awaitTermination()
    return store.read(QUARANTINE)


def reset_and_replay_store(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a seeded store, replay the full log, and return daily totals for the tweet and language tables."""
    store = _create_seeded_store(spark, folder, DATA_TABLES)
    consume(_open_recorded_log(spark, folder), store, reset=True).awaitTermination()
    return retention.daily_sizes(store, ["tweets", "languages"])


def audit_category_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between the category series and the tweet table."""
    stored_series = {
        series.table: load(spark, folder, series.table) for series in SERIES
    }
    return audit_series(load(spark, folder, "tweets"), stored_series)


def repair_category_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing category rows from stored tweets and return daily totals for the repaired series."""
    tables = [series.table for series in SERIES]
    store = _create_seeded_store(spark, folder, tables)
    backfill_series(store, load(spark, folder, "tweets"))
    return retention.daily_sizes(store, tables)


def apply_delete_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Hard-delete the posts referenced by the feed's delete notices and return the updated tweet table."""
    store = _create_seeded_store(spark, folder, ["tweets"])
    retention.apply_delete_notices(store, load(spark, folder, "feed_lines"))
    return store.read("tweets")


def retire_old_tweets(
    spark: SparkSession, folder: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Replace tweets older than `cutoff` with hourly rollups and return counts for both storage tiers."""
    store = _create_seeded_store(spark, folder, ["tweets"])
    retention.roll_up_expired_tweets(store, cutoff)
    return retention.tiered_counts(store)
