"""Machine learning queries. Each model is saved to a new folder and loaded from there for scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postpulse.learning import (
    automation,
    country,
    forecast,
    retweets,
    segments,
    sentiment,
    topics,
)
from postpulse.sources import scratch
from postpulse.sources.dataset import load, load_and_repartition

FORECAST_DAY = date(2024, 1, 4)


def _new_model_path(spark: SparkSession) -> str:
    return f"{scratch.create_folder(spark, 'learning')}/model"


def forecast_hourly_volume(
    spark: SparkSession, folder: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Return forecast and actual hourly volume per tweet type for the given day."""
    return forecast.forecast_hourly_volume(load(spark, folder, "tweet_types"), day)


def classify_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled statuses and predict the sentiment of every status."""
    labels = load(spark, folder, "status_labels")
    return sentiment.classify_sentiment(
        load_and_repartition(spark, folder, "statuses"), labels, _new_model_path(spark)
    )


def keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model and aggregate daily sentiment for each tracked term."""
    statuses = load_and_repartition(spark, folder, "statuses")
    model_path = _new_model_path(spark)
    sentiment.train(statuses, load(spark, folder, "status_labels"), model_path)
    return sentiment.daily_sentiment(
        statuses, load(spark, folder, "track_terms"), model_path
    )


def detect_automated_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account's likelihood of being automated."""
    labels = load(spark, folder, "author_labels")
    return automation.detect_automated_authors(
        load(spark, folder, "statuses"), labels, _new_model_path(spark)
    )


def infer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the geotagged statuses and predict the country of every status."""
    return country.infer_country(
        load(spark, folder, "statuses"), _new_model_path(spark)
    )


def predict_retweeted(spark: SparkSession, folder: str) -> DataFrame:
    """Score each original post's likelihood of being retweeted."""
    return retweets.predict_retweeted(
        load(spark, folder, "statuses"), _new_model_path(spark)
    )


def segment_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into four segments by retweet, reply and quote activity."""
    return segments.segment_authors(
        load(spark, folder, "statuses"), _new_model_path(spark)
    )


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract topics per language, with their top terms and daily volume."""
    return topics.discover_topics(load(spark, folder, "statuses"))
