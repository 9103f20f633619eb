"""Tweet type counts, appended once the watermark passes them. Their state is then evicted and late rows are dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from postpulse.functions.times import MINUTE, to_interval_string
from postpulse.schemas import BIGINT, STRING, TIMESTAMP, TWEET_TYPE_SCHEMA, make_struct
from postpulse.streaming.watermarked import AppendOnlyJob


class InstantTypeCounts(AppendOnlyJob):
    """Counts a stream of `(created, type)` rows by exact timestamp and type."""

    reads = TWEET_TYPE_SCHEMA
    schema = make_struct(created=TIMESTAMP, type=STRING, count=BIGINT)
    large_state = True

    def rows(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("created", "type").count()


class TypeTimeline(AppendOnlyJob):
    """Counts a stream of `(created, type)` rows by one-minute window and type, for the tweets-per-minute chart."""

    reads = TWEET_TYPE_SCHEMA
    schema = make_struct(
        window_start=TIMESTAMP, type=STRING, count=BIGINT, timestamp=TIMESTAMP
    )
    size: timedelta = MINUTE

    def rows(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(window("created", to_interval_string(self.size)), "type")
            .agg(count("*").alias("count"), F.max("created").alias("timestamp"))
            .withColumn("window_start", col("window.start"))
        )
