"""Health monitoring queries for the collector and the message log."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import feed, log_health, sketches
from postpulse.sources.dataset import load, load_and_repartition


def landing_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count statuses, malformed lines and notices per landed file to identify corrupt or throttled hours."""
    return feed.landing_file_metrics(load(spark, folder, "feed_lines"))


def missed_by_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of tweets that reached the log too late for their per-minute dashboard refresh."""
    return log_health.count_missed_by_refresh(load(spark, folder, "topic_messages"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing offset ranges in the log."""
    return log_health.offset_gaps(load(spark, folder, "topic_messages"))


def producer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each producer key's load across log partitions."""
    return log_health.summarize_producer_load(load(spark, folder, "topic_messages"))


def redelivered_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Find tweets delivered to the log more than once."""
    return log_health.redelivered_tweets(load(spark, folder, "topic_messages"))


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that would be late under different watermark delays."""
    return log_health.lateness_profile(load(spark, folder, "topic_messages"))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and value types observed in message payloads."""
    return log_health.profile_payload_fields(
        load_and_repartition(spark, folder, "topic_messages")
    )


def collection_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods longer than five minutes in which the collector received no statuses."""
    return log_health.find_collection_outages(load(spark, folder, "statuses"))


def approx_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between posting and collection."""
    return sketches.estimate_delivery_lag(load(spark, folder, "statuses"))
