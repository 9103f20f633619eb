"""Message log and collector diagnostics: offset gaps, load, duplicates, late data, outages and schema drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import MapType

from postpulse.functions.numbers import floor_div
from postpulse.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    time_bucket,
)
from postpulse.operators.json_objects import with_json_object
from postpulse.operators.ordered import pair_consecutive_rows, with_running_aggregate
from postpulse.operators.shuffles import HotKeys, salted_join, global_aggregate, shared
from postpulse.operators.statuses import get_first_deliveries
from postpulse.operators.wire import accepted_tweets
from postpulse.schemas import STRING, WIRE_TWEET_SCHEMA
from postpulse.sources import scratch

# Log partitions can be heavily skewed, so each is processed in blocks of this many offsets.
OFFSETS_PER_BLOCK = 16_384

_ANY_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'


def offset_gaps(messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Return the missing offset ranges in each partition, with the append times of the messages on either side."""
    offsets = messages.select("partition_id", "msg_offset", "appended_at")
    prev_offset = col("before.msg_offset")
    next_offset = col("after.msg_offset")
    block = floor_div(col("msg_offset"), block_size)
    return pair_consecutive_rows(
        offsets, ["partition_id"], ["msg_offset"], block, next_offset - prev_offset > 1
    ).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing"),
        col("before.appended_at").alias("before_at"),
        col("after.appended_at").alias("after_at"),
    )


def summarize_producer_load(
    messages: DataFrame, batch_interval: timedelta = 10 * SECOND
) -> DataFrame:
    """Summarize load per partition and message key: volume, peak batch size, and share of the partition and log."""
    batch_stats = messages.groupBy(
        "partition_id", "msg_key", time_bucket("appended_at", batch_interval)
    ).agg(
        count("*").alias("size"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("bytes"),
        F.min("appended_at").alias("first_at"),
        F.max("appended_at").alias("last_at"),
    )
    producer_stats = shared(
        batch_stats.groupBy("partition_id", "msg_key").agg(
            F.sum("size").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("size").alias("peak_batch"),
        )
    )
    partition_totals = producer_stats.groupBy("partition_id").agg(
        F.sum("messages").alias("in_partition")
    )
    return producer_stats.join(partition_totals, "partition_id").select(
        *producer_stats.columns,
        (col("messages") / col("in_partition")).alias("partition_share"),
        (col("messages") / global_aggregate(producer_stats, F.sum("messages"))).alias(
            "log_share"
        ),
    )


def redelivered_tweets(messages: DataFrame) -> DataFrame:
    """Return tweets accepted more than once, counting their distinct payloads, millisecond timestamps and partitions.

    Payloads are compared by SHA-256 digest to avoid shuffling the full text. Multiple distinct counts expand each row
    several times, so they are computed only for the few duplicated ids.
    """
    payload_hash = unhex(sha2("msg_value", 256)).alias("payload")
    deliveries = scratch.save(
        accepted_tweets(messages).select(
            "tweet_id", "partition_id", "created", payload_hash
        ),
        "deliveries",
    )
    counts = deliveries.rows.groupBy("tweet_id").agg(count("*").alias("deliveries"))
    duplicates = scratch.save(counts.filter(col("deliveries") > 1), "repeated-ids").rows
    return (
        salted_join(
            deliveries.rows,
            duplicates,
            "tweet_id",
            HotKeys.among(duplicates, "tweet_id", deliveries.size, weight="deliveries"),
        )
        .groupBy("tweet_id", "deliveries")
        .agg(
            count_distinct("payload").alias("payloads"),
            count_distinct(floor_time("created", MILLISECOND)).alias("instants"),
            count_distinct("partition_id").alias("partitions"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )


def lateness_profile(
    messages: DataFrame,
    thresholds: Sequence[int] = (0, 10, 60, 600, 3600),
    block_size: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Count the accepted messages per partition that exceed each allowed-lateness threshold, in seconds.

    Lateness is how far a message's `created` lags the maximum `created` at earlier offsets in its partition.
    """
    event_times = accepted_tweets(messages).select(
        "partition_id", "msg_offset", "created"
    )
    block = floor_div(col("msg_offset"), block_size)
    with_running_max = with_running_aggregate(
        event_times, ["partition_id"], "msg_offset", block, "created", F.max, greatest
    )
    lateness = micros_between("created", "running")
    late_counts = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            count_if(lateness > to_micros(seconds * SECOND)).alias("late"),
        )
        for seconds in thresholds
    ]
    return (
        with_running_max.groupBy("partition_id")
        .agg(count("*").alias("messages"), array(*late_counts).alias("verdicts"))
        .select("partition_id", "messages", inline("verdicts"))
        .select("partition_id", "allowed_seconds", "messages", "late")
        .withColumn("late_share", col("late") / col("messages"))
    )


def count_missed_by_refresh(
    messages: DataFrame, period: timedelta = MINUTE
) -> DataFrame:
    """Return the tweet count, tweets missed by the live chart and maximum append delay per hour of `created`.

    The chart refreshes at the end of each `period` and covers only that period. A tweet whose first message is appended
    in a later period than it was created in is therefore stored but never charted.
    """
    first_delivery = F.min(struct("appended_at", "created"))
    tweets = (
        accepted_tweets(messages)
        .groupBy("tweet_id")
        .agg(first_delivery.alias("first"))
        .select("first.*")
    )
    missed_count = count_if(
        time_bucket("appended_at", period) > time_bucket("created", period)
    )
    return tweets.groupBy(floor_time("created", HOUR).alias("hour_start")).agg(
        count("*").alias("tweets"),
        missed_count.alias("missed"),
        (missed_count / count("*")).alias("missed_share"),
        (F.max(micros_between("created", "appended_at")) / to_micros(SECOND)).alias(
            "longest_delay"
        ),
    )


def find_time_gaps(df: DataFrame, column: str, threshold: timedelta) -> DataFrame:
    """Return `(silent_from, silent_until)` for consecutive timestamps in `column` more than `threshold` apart.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's min and max need to be sorted.
    """
    buckets = df.groupBy(time_bucket(column, threshold)).agg(
        F.min(column).alias("first"), F.max(column).alias("last")
    )
    exceeds_threshold = micros_between("before.last", "after.first") > to_micros(
        threshold
    )
    gaps = pair_consecutive_rows(
        buckets.select("first", "last"),
        [],
        ["first"],
        time_bucket("first", DAY),
        exceeds_threshold,
    )
    return gaps.select(
        col("before.last").alias("silent_from"),
        col("after.first").alias("silent_until"),
    )


def find_collection_outages(
    statuses: DataFrame, threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return periods with no deliveries, and the number of posts written during each that were delivered afterwards.

    Nothing is received during an outage, so any delayed post written during one must have arrived after it ended.
    Delayed posts are pre-aggregated by posting time, then equi-joined to the outages on the hour bucket.
    """
    outages = find_time_gaps(statuses, "received_at", threshold)
    start = col("silent_from")
    end = col("silent_until")
    posted_at = col("posted_at")
    outage_hours = outages.withColumn(
        "hour", explode(sequence(time_bucket(start, HOUR), time_bucket(end, HOUR)))
    )
    delayed = (
        get_first_deliveries(statuses, "posted_at")
        .filter(posted_at < col("received_at"))
        .groupBy("posted_at")
        .count()
    )
    recovered = (
        delayed.withColumn("hour", time_bucket(posted_at, HOUR))
        .join(outage_hours, "hour")
        .filter((posted_at > start) & (posted_at < end))
    )
    return (
        outages.withColumn("count", lit(0))
        .unionByName(recovered.select(start, end, "count"))
        .groupBy(start, end)
        .agg(F.sum("count").alias("recovered"))
        .select(
            start,
            end,
            (micros_between(start, end) / to_micros(SECOND)).alias("seconds"),
            "recovered",
        )
    )


def _normalize_json_values(column: str) -> Column:
    """Empty JSON string values and shorten digit runs to their first significant digit. Malformed JSON stays malformed."""
    structure_pattern = rf'\G((?:[^"1-9]++|{_ANY_STRING_PATTERN}\s*+:)*+)'
    return regexp_replace(
        column,
        rf'{structure_pattern}(?:("){_VALID_STRING_BODY_PATTERN}"|([1-9])\d*+)',
        "$1$2$2$3",
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last append time for each top-level JSON field and value type.

    Nearly all payloads normalize to a few shapes, so messages are aggregated by shape and only the shapes are parsed.
    """
    agg_exprs = [
        F.sum("messages").alias("messages"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    appended_at = col("appended_at")
    message_stats = messages.withColumns(
        {"messages": lit(1), "first_at": appended_at, "last_at": appended_at}
    )
    shapes = message_stats.groupBy(
        _normalize_json_values("msg_value").alias("shape")
    ).agg(*agg_exprs)

    field_names = map_keys("payload")
    value = col("value")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(field_names, index + 2, size(field_names)), entry["key"]
        )

    json_type = (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    return (
        with_json_object(shapes, "payload", col("shape"), MapType(STRING, STRING))
        .select(
            "*",
            inline(F.filter(map_entries("payload"), is_last_occurrence)).alias(
                "field", "value"
            ),
        )
        .groupBy(
            "field",
            json_type.alias("kind"),
            col("field").isin(WIRE_TWEET_SCHEMA.names).alias("expected"),
        )
        .agg(*agg_exprs)
    )
