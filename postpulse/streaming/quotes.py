"""Match quote tweets to their originals with a stream-stream self-join."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_micros,
)

from postpulse.functions.labels import tweet_type_conditions
from postpulse.functions.times import (
    HOUR,
    MILLISECOND,
    to_interval_string,
    to_micros,
    time_bucket,
)
from postpulse.schemas import BIGINT, QUOTE, STRING, TIMESTAMP, make_struct
from postpulse.streaming.watermarked import AppendOnlyJob

# Approximate maximum number of tweets per partition when prefiltering a backlog. Bounds the IDs held by each task.
PREFILTER_ROWS_PER_TASK = 250_000


def _quotes_another_tweet() -> Column:
    return tweet_type_conditions()[QUOTE] & (col("quoted_status_id") != col("tweet_id"))


class QuoteMatches(AppendOnlyJob):
    """Joins each quote in a tweet stream to its original, if the original was created at most `within` earlier.

    Either side may arrive first. The join's time bounds let Spark evict a tweet from state once the watermark passes
    them. Retried messages are deduplicated by ID and timestamp.

    The join key is the original's ID plus a time bucket of length `within`. Each quote probes its own bucket and the
    previous one. Quotes of a popular tweet therefore move to a different state partition with each bucket, and are
    spread over `lanes` salt values within it. More salt values reduce skew from viral tweets, at the cost of storing
    every tweet once per value. `lanes` must not change between restarts.
    """

    reads = make_struct(
        tweet_id=BIGINT, quoted_status_id=BIGINT, user=STRING, created=TIMESTAMP
    )
    schema = make_struct(
        tweet_id=BIGINT,
        quoted_status_id=BIGINT,
        created=TIMESTAMP,
        quoted_user=STRING,
        quoted_created=TIMESTAMP,
    )
    large_state = True
    within: timedelta = HOUR
    lanes = 4

    def rows(self, stream: DataFrame) -> DataFrame:
        tweets = stream.dropDuplicates(["tweet_id", "created"])
        base_bucket = time_bucket("created", self.within) * self.lanes
        salted_bucket = base_bucket + pmod(F.hash("tweet_id"), lit(self.lanes))
        quotes = tweets.filter(_quotes_another_tweet()).select(
            "tweet_id",
            "quoted_status_id",
            "created",
            explode(array(salted_bucket, salted_bucket - self.lanes)).alias("lane"),
        )
        originals = tweets.select(
            col("tweet_id").alias("quoted_id"),
            col("user").alias("quoted_user"),
            col("created").alias("quoted_created"),
            explode(sequence(base_bucket, base_bucket + (self.lanes - 1))).alias(
                "quoted_lane"
            ),
        )
        return quotes.join(
            originals,
            [
                col("quoted_status_id") == col("quoted_id"),
                col("lane") == col("quoted_lane"),
                col("created") >= col("quoted_created"),
                col("created")
                <= col("quoted_created")
                + expr(f"INTERVAL {to_interval_string(self.within)}"),
            ],
        )

    def needed(self, backlog: DataFrame) -> DataFrame:
        """Filter out tweets that neither quote nor are quoted, since they would occupy state without ever matching.

        All tweets near a backlog's time boundaries are kept, as their quotes may be in an earlier or later backlog.
        """
        event_micros = unix_micros("created")
        row_count, min_micros, max_micros = backlog.select(
            count("*"), F.min(event_micros), F.max(event_micros)
        ).first()
        if not row_count:
            return backlog
        filter_start = max(min_micros, self._advance_to(max_micros) + 1)
        # Spark truncates its watermark to millisecond precision.
        filter_end = max_micros - to_micros(self.within + self.lateness + MILLISECOND)
        if filter_start > filter_end:
            return backlog
        ids = backlog.filter(_quotes_another_tweet()).select(
            explode(array("tweet_id", "quoted_status_id")).alias("id")
        )
        # The hash join stores each ID once, regardless of how often a tweet is quoted.
        partitioned_ids = ids.repartition(
            math.ceil(row_count / PREFILTER_ROWS_PER_TASK), "id"
        ).hint("shuffle_hash")
        return backlog.filter(
            ~event_micros.between(filter_start, filter_end)
            | col("tweet_id").isin(partitioned_ids)
        )

    def _advance_to(self, max_micros: int) -> float:
        """Record the high-water mark in a marker file name and return an upper bound on earlier backlogs' event times.

        Times are epoch microseconds. After a restart the bound may be higher than necessary, which only keeps more rows.
        """
        marker = self.folder / f"latest={max_micros}"
        if existing_markers := self.folder.glob("latest=*"):
            previous_max = int(existing_markers[0].value)
            if max_micros > previous_max:
                existing_markers[0].move_to(marker)
            return previous_max
        if self.folder.glob("progress/offsets/[0-9]*"):
            # The stream previously ran without a marker, so its state may contain quotes with any timestamp.
            return math.inf
        marker.touch()
        return -math.inf
