"""Compute snapshots of the two last-minute feeds at many clock ticks in a single pass over the messages.

A row is valid from the first tick at or after its append time until the last tick at which it is within the lookback
and not yet superseded. Rows are pre-aggregated by validity range, and only those aggregates are exploded into ticks.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
)

from postpulse.functions.numbers import floor_div
from postpulse.functions.times import (
    MILLISECOND,
    floor_time,
    to_micros,
    shift_time,
    time_bucket,
    time_bucket_start,
)
from postpulse.operators.categories import with_types
from postpulse.operators.feeds import TOTAL_FEED, TYPES_FEED
from postpulse.schemas import LOG_POSITION_SCHEMA

# Long ranges from future-dated rows are split into blocks of this many ticks so they can also be pre-aggregated.
_BLOCK_SIZE = 256


class Ticks(NamedTuple):
    """An inclusive range of ticks from `first` to `last`, where tick n falls n * `period` after the epoch."""

    first: int
    last: int
    period: timedelta


def _aggregate_feed_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys, "feed", "category").agg(
        F.max("timestamp").alias("timestamp"), F.sum("count").alias("count")
    )


def compute_recent_feeds(
    messages: DataFrame, ticks: Ticks, lookback: timedelta
) -> DataFrame:
    """Return `(as_of, feed, category, timestamp, count)` from accepted messages, which may contain duplicates."""
    with_first_tick = messages.withColumn(
        "first", -floor_div(-unix_micros("appended_at"), to_micros(ticks.period))
    )
    superseded_at = lead("first").over(Window.partitionBy("tweet_id").orderBy("first"))
    tweets = (
        with_first_tick.groupBy("tweet_id", "first")
        .agg(max_by("created", struct(*LOG_POSITION_SCHEMA.names)).alias("timestamp"))
        .select(
            lit(TOTAL_FEED).alias("feed"),
            "timestamp",
            "first",
            (superseded_at - 1).alias("last"),
        )
    )
    types = (
        with_types(with_first_tick)
        .withColumnRenamed("type", "category")
        .groupBy(
            lit(TYPES_FEED).alias("feed"),
            "category",
            floor_time("created", MILLISECOND).alias("timestamp"),
        )
        .agg(F.min("first").alias("first"))
    )

    def clip_and_aggregate(df: DataFrame, first: Column, last: Column) -> DataFrame:
        bounds = {"first": greatest("first", first), "last": least("last", last)}
        return _aggregate_feed_counts(
            df.withColumns(bounds).filter(col("first") <= col("last")), "first", "last"
        )

    feed_rows = tweets.unionByName(types, allowMissingColumns=True).withColumn(
        "count", lit(1)
    )
    last_recent_tick = time_bucket(shift_time("timestamp", lookback), ticks.period)
    ranges = clip_and_aggregate(
        feed_rows, lit(ticks.first), least(last_recent_tick, lit(ticks.last))
    )
    starts = sequence(
        floor_div(col("first"), _BLOCK_SIZE) * _BLOCK_SIZE,
        col("last"),
        lit(_BLOCK_SIZE),
    )
    blocks = clip_and_aggregate(
        ranges.withColumn("start", explode(starts)),
        col("start"),
        col("start") + _BLOCK_SIZE - 1,
    )

    zero_counts = messages.sparkSession.range(ticks.first, ticks.last + 1).select(
        col("id").alias("tick"), lit(TOTAL_FEED).alias("feed"), lit(0).alias("count")
    )
    tick_counts = blocks.withColumn("tick", explode(sequence("first", "last")))
    as_of = time_bucket_start(col("tick"), ticks.period).alias("as_of")
    return _aggregate_feed_counts(
        tick_counts.unionByName(zero_counts, allowMissingColumns=True), as_of
    )
