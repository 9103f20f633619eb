"""Serialize and deserialize tweets as JSON messages. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, to_json, when

from postpulse.functions.text import is_blank
from postpulse.functions.times import parse_iso
from postpulse.operators.json_objects import preserve_number_format, with_json_object
from postpulse.schemas import (
    STRING,
    TIMESTAMP,
    TWEET_FIELDS,
    WIRE_TWEET_SCHEMA,
    TweetField,
    with_fields,
)

# The wire format includes null fields and uses UTC timestamps with microsecond precision and no zone suffix.
WIRE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def encode_tweets(tweets: DataFrame) -> DataFrame:
    """Serialize each tweet as a message with its id as `key`, compact JSON as `value` and ingest time as `timestamp`.

    Keying by tweet id spreads traffic over all log partitions and keeps the versions of one tweet in order.
    """
    payload = struct(*(col(field.stored).alias(field.wire) for field in TWEET_FIELDS))
    return tweets.select(
        col("tweet_id").cast("string").alias("key"),
        to_json(payload, WIRE_OPTIONS).alias("value"),
        col("created").alias("timestamp"),
    )


def decode_tweets(messages: DataFrame) -> DataFrame:
    """Add the ten tweet columns under their storage names, plus a rejection `reason` that is null for valid messages.

    No messages are dropped. The reason is the first match among empty, malformed, bad_id and bad_created. An invalid
    value in any other field only sets that field to null.
    """
    payload = col("payload")

    def decode_field(field: TweetField) -> Column:
        if field.kind == STRING:
            return preserve_number_format(
                payload[field.wire], col("msg_value"), field.wire
            )
        return (
            parse_iso(payload[field.wire])
            if field.kind == TIMESTAMP
            else payload[field.wire]
        )

    tweet_cols = [decode_field(field).alias(field.stored) for field in TWEET_FIELDS]
    reason = (
        when(
            payload.isNull(),
            when(is_blank(col("msg_value")), "empty").otherwise("malformed"),
        )
        .when(col("tweet_id").isNull(), "bad_id")
        .when(col("created").isNull(), "bad_created")
    )
    return (
        with_json_object(
            messages,
            "payload",
            col("msg_value"),
            with_fields(WIRE_TWEET_SCHEMA, created=STRING),
        )
        .select("*", inline(array(struct(*tweet_cols))))
        .withColumn("reason", reason)
        .drop("payload")
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that passed validation."""
    return decoded.filter(col("reason").isNull()).drop("reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation, with their log position, reason and raw payload."""
    rejected = decoded.filter(col("reason").isNotNull())
    return rejected.select(
        "partition_id", "msg_offset", "appended_at", "reason", "msg_value"
    )


def accepted_tweets(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that pass validation."""
    return filter_accepted(decode_tweets(messages))
