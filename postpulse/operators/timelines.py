"""Time-windowed counts. Windows are epoch-aligned, with an inclusive start and an exclusive end."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    least,
    lit,
    sequence,
    sqrt,
)

from postpulse.functions.numbers import WIDE_INTEGER
from postpulse.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    time_bucket,
    time_bucket_start,
)
from postpulse.operators.feeds import latest_counts
from postpulse.operators.ordered import with_trailing_sums
from postpulse.operators.shuffles import global_aggregate, shared
from postpulse.schemas import TYPE_ORDER

# Empty windows are generated in chunks of this size to distribute the work across tasks.
_WINDOWS_PER_RUN = 100_000


def build_type_timeline(
    types: DataFrame, size: timedelta = MINUTE, slide: timedelta | None = None
) -> DataFrame:
    """Return `(window_start, type, count, timestamp)` for each window and type that has rows.

    Pass `slide` for sliding windows. Rows are pre-aggregated once per slide interval, and only those counts are
    exploded into the overlapping windows.
    """
    step = slide or size
    if size % step:
        raise ValueError("the window size must be a multiple of the slide")
    counts = latest_counts(
        types.withColumn("window_start", floor_time("created", step)),
        "window_start",
        "type",
    )
    if step != size:
        last_bucket = time_bucket("window_start", step)
        counts = (
            counts.withColumn(
                "step", explode(sequence(last_bucket - (size // step - 1), last_bucket))
            )
            .groupBy(time_bucket_start(col("step"), step).alias("window_start"), "type")
            .agg(F.sum("count").alias("count"), F.max("timestamp").alias("timestamp"))
        )
    return counts.select("window_start", "type", "count", "timestamp")


def stack_types(timeline: DataFrame) -> DataFrame:
    """Add each window's cumulative count in `TYPE_ORDER` as `stacked`, dropping any other types."""
    type_position = array_position(array(*map(lit, TYPE_ORDER)), col("type"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("window_start").orderBy(type_position)
    )
    known_types = timeline.filter(col("type").isin(*TYPE_ORDER))
    return known_types.select(
        "window_start", "type", "count", cumulative_count.alias("stacked")
    )


def tweet_timeline(
    tweets: DataFrame, size: timedelta = MINUTE, slide: timedelta | None = None
) -> DataFrame:
    """Return `(window_start, count)` for every window from the first timestamped tweet to the last, zero-filling gaps."""
    step = slide or size
    timestamped = tweets.filter(col("created").isNotNull()).select(
        "created", lit("any").alias("type")
    )
    counts = shared(
        build_type_timeline(timestamped, size, slide).select("window_start", "count")
    )
    first_bucket = F.min(time_bucket("window_start", step))
    last_bucket = F.max(time_bucket("window_start", step))
    chunks = counts.select(
        first_bucket.alias("first"), last_bucket.alias("last")
    ).select(
        explode(sequence("first", "last", lit(_WINDOWS_PER_RUN))).alias("first"), "last"
    )
    chunk_buckets = sequence(
        "first", least(col("first") + (_WINDOWS_PER_RUN - 1), "last")
    )
    zero_counts = (
        chunks.repartition("first")
        .select(explode(chunk_buckets).alias("step"))
        .select(
            time_bucket_start(col("step"), step).alias("window_start"),
            lit(0).alias("count"),
        )
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("window_start")
        .agg(F.sum("count").alias("count"))
    )


def detect_volume_spikes(
    types: DataFrame,
    baseline_minutes: int = 60,
    min_count: int = 5,
    z_threshold: int = 3,
) -> DataFrame:
    """Return the minutes in which a type's count is more than `z_threshold` standard deviations above its rolling mean.

    The baseline is the preceding `baseline_minutes`, with empty minutes counted as 0, so a minute is evaluated only
    once the table has that much history. The comparison uses integer sums, and a count exactly at the threshold is
    never a spike.
    """
    minutes = baseline_minutes
    count = col("count").cast(WIDE_INTEGER)
    counts = shared(
        types.groupBy("type", time_bucket("created", MINUTE).alias("minute")).count()
    )
    rolling_sums = with_trailing_sums(
        counts,
        ["type"],
        col("minute"),
        minutes,
        max(minutes, DAY // MINUTE),
        total=count,
        squares=count * count,
    )
    baseline_sum = col("total") - count
    baseline_sum_sq = col("squares") - count * count
    scaled_excess = minutes * count - baseline_sum
    scaled_variance = minutes * baseline_sum_sq - baseline_sum * baseline_sum
    return (
        rolling_sums.filter(
            col("minute") >= global_aggregate(counts, F.min("minute")) + minutes
        )
        .filter(
            (count >= min_count)
            & (scaled_excess > 0)
            & (scaled_excess * scaled_excess > z_threshold**2 * scaled_variance)
        )
        .select(
            "type",
            time_bucket_start(col("minute"), MINUTE).alias("window_start"),
            "count",
            (baseline_sum.cast("double") / minutes).alias("baseline_mean"),
            (sqrt(scaled_variance.cast("double")) / minutes).alias("baseline_stddev"),
        )
    )
