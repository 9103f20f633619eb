"""Rules for assigning type labels to stored tweets."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from postpulse.schemas import NO_ID, QUOTE, REGULAR, REPLY, RETWEET


def tweet_type_conditions(exclusive: bool = False) -> dict[str, Column]:
    """Map each tweet type label to its predicate. A null input makes the corresponding predicate null.

    By default a tweet is regular if any of the other three predicates is false, matching the stored series: a plain
    retweet is also a regular tweet. With `exclusive`, all three must be false.
    """
    is_retweet = col("is_retweeted")
    is_reply = col("reply_user_id") != NO_ID
    is_quote = col("quoted_status_id") != NO_ID
    is_regular = (
        ~(is_retweet | is_reply | is_quote)
        if exclusive
        else ~(is_retweet & is_reply & is_quote)
    )
    return {REGULAR: is_regular, RETWEET: is_retweet, REPLY: is_reply, QUOTE: is_quote}


def status_type_flags() -> dict[str, Column]:
    """Return the retweet, reply and quote flags for a raw status. They are not mutually exclusive."""
    return {
        "is_retweet": col("retweeted_status").isNotNull(),
        "is_reply": col("in_reply_to_user_id").isNotNull(),
        "is_quote": col("quoted_status_id").isNotNull(),
    }
