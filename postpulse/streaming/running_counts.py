"""Running counts that accept arbitrarily late rows. State has one row per category or hour, regardless of volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.text import platform
from postpulse.functions.times import HOUR, floor_time
from postpulse.operators.feeds import LANGUAGE_FEED, PLATFORM_FEED, latest_counts
from postpulse.operators.keywords import TermList
from postpulse.operators.wire import accepted_tweets
from postpulse.schemas import BIGINT, FEED_ROW_SCHEMA, TIMESTAMP, make_struct
from postpulse.sources.keyed import TableSpec
from postpulse.streaming.runner import StreamingUpsertTable, StreamJob


class CategoryTotals(StreamJob):
    """Maintains all-time counts of accepted messages by platform and language, without deduplicating."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = StreamingUpsertTable(
            self, "totals", TableSpec(FEED_ROW_SCHEMA, key=("feed", "category"))
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        categories = create_map(
            lit(PLATFORM_FEED), platform("source"), lit(LANGUAGE_FEED), col("language")
        )
        rows = accepted_tweets(stream).select(
            "created", explode(categories).alias("feed", "category")
        )
        return self.totals.follow(latest_counts(rows, "feed", "category"))

    def read(self) -> DataFrame:
        return self.totals.read()


class KeywordCounts(StreamJob):
    """Computes hourly mention counts for each tracked term, and their share of all tweets in that hour."""

    def __init__(self, spark: SparkSession, folder: str, track_terms: DataFrame):
        super().__init__(spark, folder)
        self.track_terms = track_terms
        # The row with a null term_id holds the total tweet count for its hour.
        schema = make_struct(hour_start=TIMESTAMP, term_id=BIGINT, mentions=BIGINT)
        self.counts = StreamingUpsertTable(
            self,
            "counts",
            TableSpec(schema, key=("hour_start", "term_id"), time="hour_start"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        timestamped_tweets = stream.filter(col("created").isNotNull())
        tweets = timestamped_tweets.select(
            floor_time("created", HOUR).alias("hour_start"), "tweet_text"
        )
        mentions = (
            TermList(self.track_terms)
            .match(tweets, "tweet_text")
            .select("hour_start", "term_id")
        )
        rows = mentions.unionByName(
            tweets.select("hour_start"), allowMissingColumns=True
        )
        return self.counts.follow(
            rows.groupBy("hour_start", "term_id").agg(count("*").alias("mentions"))
        )

    def read(self) -> DataFrame:
        hourly_total = F.max(when(col("term_id").isNull(), col("mentions"))).over(
            Window.partitionBy("hour_start")
        )
        return (
            self.counts.read()
            .withColumn("hour_tweets", hourly_total)
            .filter(col("term_id").isNotNull())
            .withColumn("share", col("mentions") / col("hour_tweets"))
        )
