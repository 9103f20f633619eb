"""Ingestion queries, from the landed feed to the message log."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs import archive
from postpulse.operators import feed, keywords, statuses, wire
from postpulse.schemas import TWEET_SCHEMA
from postpulse.sources import scratch
from postpulse.sources.dataset import Dataset, load
from postpulse.sources.logs import FileLog, read_key_values
from postpulse.streaming.collector import DEFAULT_KEYWORDS, collect_feed


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collector over the landed feed and return the messages it published."""
    work_dir = scratch.create_folder(spark, "collector")
    log = FileLog(spark, f"{work_dir}/log")
    collect_feed(
        Dataset(spark, folder).stream("feed_lines"), log, f"{work_dir}/progress"
    ).awaitTermination()
    return read_key_values(log)


def load_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Route landed lines to typed status, notice and quarantine tables, and return each line's classification."""
    output_path = f"{scratch.create_folder(spark, 'feed')}/lines"
    return feed.line_report(
        archive.load_lines(load(spark, folder, "feed_lines"), output_path)
    )


def track_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived deliveries that match the collector's keyword filter."""
    matched_statuses = statuses.track_keywords(
        load(spark, folder, "statuses"), DEFAULT_KEYWORDS
    )
    return matched_statuses.select("id", "received_at", "text")


def track_keyword_list(spark: SparkSession, folder: str) -> DataFrame:
    """Match each status against the terms in the keyword table."""
    return keywords.match_keywords(
        load(spark, folder, "statuses"), load(spark, folder, "track_terms")
    )


def flatten_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each archived delivery into a tweet row with its country code and ingestion time."""
    return statuses.flatten_statuses(load(spark, folder, "statuses"))


def backfill_tweet_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Build a day-partitioned tweet table from the raw archive and return it."""
    return archive.backfill_tweets(
        load(spark, folder, "statuses"),
        f"{scratch.create_folder(spark, 'archive')}/tweets",
    )


def republish_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored tweets to a new log and return its messages."""
    log = FileLog(spark, scratch.create_folder(spark, "log"))
    archive.republish(load(spark, folder, "tweets"), log)
    return read_key_values(log)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deserialize each log message into a typed row, with nulls for unparseable values."""
    return wire.decode_tweets(load(spark, folder, "topic_messages")).select(
        "partition_id", "msg_offset", *TWEET_SCHEMA.names
    )
