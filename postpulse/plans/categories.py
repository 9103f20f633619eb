"""Queries that label tweets and break them down by type, platform, language and country."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import breakdowns, categories
from postpulse.schemas import QUOTE, REGULAR, REPLY, RETWEET
from postpulse.sources.dataset import load


def retweets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time series of retweets."""
    return categories.tweets_of_type(load(spark, folder, "tweets"), RETWEET)


def replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time series of replies."""
    return categories.tweets_of_type(load(spark, folder, "tweets"), REPLY)


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time series of quotes."""
    return categories.tweets_of_type(load(spark, folder, "tweets"), QUOTE)


def regular_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time series of regular tweets, excluding only those that are a retweet, reply and quote at once."""
    return categories.tweets_of_type(load(spark, folder, "tweets"), REGULAR)


def label_tweet_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return all four type series, with one row per tweet and label."""
    return categories.tweet_types(load(spark, folder, "tweets"))


def extract_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and platform of each tweet."""
    return categories.platforms(load(spark, folder, "tweets"))


def extract_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and language of each tweet."""
    return categories.languages(load(spark, folder, "tweets"))


def exclusive_tweet_types(spark: SparkSession, folder: str) -> DataFrame:
    """Label tweets by type, treating a tweet as regular only if it is not a retweet, reply or quote."""
    return categories.with_types(load(spark, folder, "tweets"), exclusive=True).select(
        "tweet_id", "type", "created"
    )


def per_tweet_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact counts per category and the number of tweets lost to millisecond key collisions in the stored series."""
    return categories.per_tweet_counts(load(spark, folder, "tweets"))


def platform_share_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each platform's cumulative share as of the end of each hour."""
    return breakdowns.platform_share_history(load(spark, folder, "platform_types"))


def language_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each language's share and rank day over day."""
    return breakdowns.language_mix_shift(load(spark, folder, "languages"))


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate tweets by country, with each country's top language."""
    return breakdowns.country_share(load(spark, folder, "tweets"))


def top_platforms_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five platforms per language, with the rest grouped into one row."""
    return breakdowns.top_platforms_per_language(load(spark, folder, "tweets"))


def activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts for every combination of day, platform, language and country."""
    return breakdowns.activity_cube(load(spark, folder, "tweets"))
