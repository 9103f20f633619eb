"""Author metrics: most active accounts, platform switches and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    max_by,
    struct,
)

from postpulse.functions.labels import status_type_flags
from postpulse.functions.text import platform
from postpulse.functions.times import MINUTE, time_bucket, utc_day
from postpulse.operators.ordered import pair_consecutive_rows, top_n_per_group
from postpulse.operators.statuses import get_first_deliveries


def authored_posts(statuses: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return the first deliveries that have an author, with `author_id` and the requested columns."""
    return get_first_deliveries(statuses, "author_id", *columns, **derived).filter(
        col("author_id").isNotNull()
    )


def top_authors(statuses: DataFrame, per_day: int = 20) -> DataFrame:
    """Return each day's most active accounts, with post counts by type and their latest name that day."""
    daily = (
        authored_posts(statuses, name=col("user.name"), **status_type_flags())
        .groupBy(utc_day("received_at").alias("day"), "author_id")
        .agg(
            max_by("name", struct("received_at", "id")).alias("name"),
            count("*").alias("posts"),
            count_if("is_retweet").alias("retweets"),
            count_if("is_reply").alias("replies"),
            count_if("is_quote").alias("quotes"),
        )
    )
    ranked = top_n_per_group(daily, ["day"], [desc("posts"), asc("author_id")], per_day)
    return ranked.select(
        "day", "rank", "author_id", "name", "posts", "retweets", "replies", "quotes"
    )


def platform_switches(statuses: DataFrame) -> DataFrame:
    """Count switches between an author's consecutive posts, and distinct authors, per pair of non-empty platforms."""
    posts = authored_posts(statuses, platform=platform("source")).filter(
        col("platform") != ""
    )
    before = col("before.platform")
    after = col("after.platform")
    return (
        pair_consecutive_rows(
            posts,
            ["author_id"],
            ["received_at", "id"],
            time_bucket("received_at", MINUTE),
            before != after,
        )
        .groupBy(before.alias("from_platform"), after.alias("to_platform"))
        .agg(count("*").alias("switches"), count_distinct("author_id").alias("authors"))
    )


def author_retention(statuses: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of accounts first seen on the same day.

    Posts are deduplicated to one row per account and day before any window function is applied.
    """
    active_days = (
        authored_posts(statuses)
        .select("author_id", utc_day("received_at").alias("day"))
        .distinct()
    )
    return (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("author_id"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size",
            first("active").over(
                Window.partitionBy("cohort_day").orderBy("days_later")
            ),
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )
