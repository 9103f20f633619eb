"""Explicit schemas for raw statuses, wire messages and stored tweets."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Sentinel values in flattened tweets for a missing account or post ID and a missing place.
NO_ID = -1
NO_COUNTRY = "none"

# Tweet type labels, in chart stacking order.
REGULAR, RETWEET, REPLY, QUOTE = TYPE_ORDER = (
    "Regular tweet",
    "Retweet",
    "Reply",
    "Quote",
)


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema`, overriding the types of matching fields and appending new ones."""
    return make_struct(**({field.name: field.dataType for field in schema} | fields))


class TweetField(NamedTuple):
    """A tweet field's wire-format name, table column name and data type."""

    wire: str
    stored: str
    kind: DataType


# The ten fields of a tweet, in message order.
TWEET_FIELDS = (
    TweetField("tweetId", "tweet_id", BIGINT),
    TweetField("user", "user", STRING),
    TweetField("isRetweet", "is_retweeted", BOOLEAN),
    TweetField("replyUserId", "reply_user_id", BIGINT),
    TweetField("quotedStatusId", "quoted_status_id", BIGINT),
    TweetField("countryCode", "country_code", STRING),
    TweetField("source", "source", STRING),
    TweetField("text", "tweet_text", STRING),
    TweetField("language", "language", STRING),
    TweetField("created", "created", TIMESTAMP),
)

WIRE_TWEET_SCHEMA = make_struct(**{field.wire: field.kind for field in TWEET_FIELDS})
TWEET_SCHEMA = make_struct(**{field.stored: field.kind for field in TWEET_FIELDS})

STATUS_SCHEMA = make_struct(
    id=BIGINT,
    author_id=BIGINT,
    user=make_struct(name=STRING, followers_count=BIGINT),
    retweeted_status=make_struct(id=BIGINT),
    in_reply_to_status_id=BIGINT,
    in_reply_to_user_id=BIGINT,
    quoted_status_id=BIGINT,
    place=make_struct(country_code=STRING),
    source=STRING,
    text=STRING,
    lang=STRING,
    posted_at=TIMESTAMP,
    received_at=TIMESTAMP,
)

FEED_LINE_SCHEMA = make_struct(line_id=BIGINT, file_name=STRING, line=STRING)
MESSAGE_SCHEMA = make_struct(
    msg_offset=BIGINT,
    partition_id=BIGINT,
    appended_at=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
)

# Sort key for write order: the message with the greater key was written later.
LOG_POSITION_SCHEMA = make_struct(
    appended_at=TIMESTAMP, partition_id=BIGINT, msg_offset=BIGINT
)

TWEET_TYPE_SCHEMA = make_struct(created=TIMESTAMP, type=STRING)
PLATFORM_TYPE_SCHEMA = make_struct(created=TIMESTAMP, platform=STRING)
LANGUAGE_SCHEMA = make_struct(created=TIMESTAMP, language=STRING)

FEED_ROW_SCHEMA = make_struct(
    feed=STRING, category=STRING, timestamp=TIMESTAMP, count=BIGINT
)

TRACK_TERM_SCHEMA = make_struct(term_id=BIGINT, term=STRING)
STATUS_LABEL_SCHEMA = make_struct(status_id=BIGINT, sentiment=STRING)
AUTHOR_LABEL_SCHEMA = make_struct(author_id=BIGINT, automated=BOOLEAN)
