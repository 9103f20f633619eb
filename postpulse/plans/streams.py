"""Queries that run a streaming job over all available rows of a table and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.categories import tweet_types
from postpulse.operators.wire import accepted_tweets
from postpulse.sources import scratch
from postpulse.sources.dataset import Dataset, load
from postpulse.streaming.alerts import ViralAlerts
from postpulse.streaming.closed_counts import InstantTypeCounts, TypeTimeline
from postpulse.streaming.name_history import NameHistory
from postpulse.streaming.quotes import QuoteMatches
from postpulse.streaming.running_counts import CategoryTotals, KeywordCounts
from postpulse.streaming.sessions import AuthorSessions
from postpulse.streaming.tweet_timeline import TweetTimeline


def stream_watermarked_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by exact timestamp and type for groups finalized by the 10-second watermark."""
    job = InstantTypeCounts(spark, scratch.create_folder(spark, "type-counts"))
    return job.catch_up(
        tweet_types(accepted_tweets(Dataset(spark, folder).stream("topic_messages")))
    )


def stream_type_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Count tweets by type for one-minute windows finalized by the 10-second watermark."""
    job = TypeTimeline(spark, scratch.create_folder(spark, "type-timeline"))
    return job.catch_up(Dataset(spark, folder).stream("tweet_types"))


def stream_tweet_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Count statuses by minute of first delivery, along with each minute's duplicates."""
    job = TweetTimeline(spark, scratch.create_folder(spark, "tweet-timeline"))
    return job.catch_up(Dataset(spark, folder).stream("statuses"))


def stream_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all-time platform and language totals directly from the log."""
    job = CategoryTotals(spark, scratch.create_folder(spark, "category-totals"))
    return job.catch_up(Dataset(spark, folder).stream("topic_messages"))


def stream_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tracked term's hourly share of the tweet stream."""
    job = KeywordCounts(
        spark,
        scratch.create_folder(spark, "keyword-counts"),
        load(spark, folder, "track_terms"),
    )
    return job.catch_up(Dataset(spark, folder).stream("tweets"))


def stream_author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each account's posts with a maximum inactivity gap of 30 minutes."""
    job = AuthorSessions(spark, scratch.create_folder(spark, "sessions"))
    return job.catch_up(Dataset(spark, folder).stream("statuses"))


def stream_quote_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Join each quote to the quoted post, if that post was collected within the preceding hour."""
    job = QuoteMatches(spark, scratch.create_folder(spark, "quote-matches"))
    return job.catch_up(Dataset(spark, folder).stream("tweets"))


def stream_viral_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first time each post reached five retweets within an hour."""
    job = ViralAlerts(spark, scratch.create_folder(spark, "viral-alerts"))
    return job.catch_up(Dataset(spark, folder).stream("statuses"))


def account_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's display name history with validity intervals."""
    job = NameHistory(spark, scratch.create_folder(spark, "name-history"))
    return job.catch_up(Dataset(spark, folder).stream("statuses"))
