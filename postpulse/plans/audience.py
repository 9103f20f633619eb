"""Queries on accounts, hashtags and post engagement."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs.reach import ReachSketchStore
from postpulse.operators import authors, engagement, hashtags, sketches
from postpulse.sources import scratch
from postpulse.sources.dataset import load


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most active accounts per day."""
    return authors.top_authors(load(spark, folder, "statuses"))


def platform_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize platform transitions between each account's consecutive posts."""
    return authors.platform_switches(load(spark, folder, "statuses"))


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each daily cohort of new accounts."""
    return authors.author_retention(load(spark, folder, "statuses"))


def most_replied_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 accounts by replies received."""
    return engagement.most_replied_accounts(load(spark, folder, "tweets"))


def most_quoted_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most quoted posts."""
    return engagement.most_quoted_tweets(load(spark, folder, "tweets"))


def retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, speed and audience of each retweet cascade."""
    return engagement.retweet_cascades(load(spark, folder, "statuses"))


def reply_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's response count and response times for posts addressed to it."""
    return engagement.reply_response_times(load(spark, folder, "statuses"))


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 hashtags by growth in each hour."""
    return hashtags.trending_hashtags(load(spark, folder, "statuses"))


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurring hashtag pairs and their lift."""
    return hashtags.hashtag_pairs(load(spark, folder, "statuses"))


def approx_heavy_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Find hashtags with at least 0.5% of all uses, estimating counts in bounded memory."""
    return sketches.find_frequent_hashtags(load(spark, folder, "statuses"))


def approx_hourly_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct accounts per hour and language."""
    return sketches.estimate_hourly_authors(load(spark, folder, "statuses"))


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly sketches and use them to estimate trailing 24-hour and cumulative distinct accounts."""
    sketch_store = ReachSketchStore(
        spark, f"{scratch.create_folder(spark, 'reach')}/sketches"
    )
    sketch_store.add(load(spark, folder, "statuses"))
    return sketch_store.reach()


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the size of the audience intersection and union for each pair of tracked terms."""
    return sketches.estimate_audience_overlap(
        load(spark, folder, "statuses"), load(spark, folder, "track_terms")
    )
