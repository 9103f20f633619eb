"""Transform raw nested statuses into flat tweets. All functions except `get_first_deliveries` support streaming."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, min_by

from postpulse.functions.text import mentions_any
from postpulse.schemas import NO_COUNTRY, NO_ID


def track_keywords(
    posts: DataFrame, keywords: Iterable[str], column: str = "text"
) -> DataFrame:
    """Keep posts that mention a keyword as a whole word or phrase, or all posts if there are no non-blank keywords."""
    if isinstance(keywords, str):
        raise TypeError("keywords must be a list of strings, not one string")
    valid_keywords = [
        trimmed for keyword in keywords if (trimmed := keyword.strip(" "))
    ]
    return (
        posts.filter(mentions_any(col(column), valid_keywords))
        if valid_keywords
        else posts
    )


def with_country_code(statuses: DataFrame) -> DataFrame:
    """Add `country_code` from `place`, defaulting to 'none' when the place or its code is null."""
    return statuses.withColumn(
        "country_code", coalesce("place.country_code", lit(NO_COUNTRY))
    )


def with_ingest_time(posts: DataFrame, clock: str | None = None) -> DataFrame:
    """Add the ingest time as `created`, using the `clock` column if given and the current timestamp otherwise.

    The current timestamp is constant within a batch, so using it leaves the category series with one row per batch
    and category.
    """
    return posts.withColumn("created", col(clock) if clock else current_timestamp())


def flatten_statuses(
    statuses: DataFrame, clock: str | None = "received_at"
) -> DataFrame:
    """Flatten each status into the ten tweet columns. Null reply and quote ids default to -1."""
    return with_ingest_time(with_country_code(statuses), clock).select(
        col("id").alias("tweet_id"),
        col("user.name").alias("user"),
        col("retweeted_status").isNotNull().alias("is_retweeted"),
        coalesce("in_reply_to_user_id", lit(NO_ID)).alias("reply_user_id"),
        coalesce("quoted_status_id", lit(NO_ID)).alias("quoted_status_id"),
        "country_code",
        "source",
        col("text").alias("tweet_text"),
        col("lang").alias("language"),
        "created",
    )


def get_first_deliveries(
    statuses: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Deduplicate statuses by `id`, keeping `received_at` and the requested columns from the earliest delivery.

    Derived columns are computed first to avoid shuffling full text or HTML anchors. Deliveries that tie on
    `received_at` are exact duplicates, so per-column `min_by` cannot mix different rows. Map-side aggregation
    collapses heavily duplicated ids within each task.
    """
    column_exprs = {name: col(name) for name in columns} | derived
    projected = statuses.select(
        "id", "received_at", *(expr.alias(name) for name, expr in column_exprs.items())
    )
    earliest_values = [min_by(name, "received_at").alias(name) for name in column_exprs]
    return projected.groupBy("id").agg(
        F.min("received_at").alias("received_at"), *earliest_values
    )
