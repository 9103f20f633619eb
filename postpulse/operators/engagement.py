"""Engagement metrics for posts and accounts: replies, quotes, retweets and response times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    struct,
    when,
)

from postpulse.functions.labels import tweet_type_conditions
from postpulse.functions.numbers import floor_div
from postpulse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    time_bucket,
)
from postpulse.operators.authors import authored_posts
from postpulse.operators.ordered import top_n, with_rank_range
from postpulse.operators.shuffles import shared
from postpulse.operators.statuses import get_first_deliveries
from postpulse.schemas import QUOTE, REPLY

# Rankings of up to this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_RANKING = 100_000


def _broadcast_ranking_if_small(ranking: DataFrame, count: int) -> DataFrame:
    return broadcast(ranking) if count <= BROADCAST_RANKING else ranking


def _is_rank_in_range(rank: Column) -> Column:
    return rank.between(col("first_rank"), col("last_rank"))


def most_replied_accounts(tweets: DataFrame, count: int = 100) -> DataFrame:
    """Return the most replied-to accounts, with the number of distinct replying user names and the peak hour.

    The ranking needs only hourly counts, so the distinct count is computed for the ranked accounts alone.
    """
    replies = tweets.filter(tweet_type_conditions()[REPLY])
    hour, hourly_count = col("hour"), col("count")
    peak = F.min(when(hour.isNotNull(), struct(-hourly_count, hour, hourly_count)))
    accounts = (
        replies.groupBy("reply_user_id", floor_time("created", HOUR).alias("hour"))
        .count()
        .groupBy("reply_user_id")
        .agg(
            F.sum(hourly_count).alias("replies"),
            peak["hour"].alias("peak_hour"),
            peak["count"].alias("peak_replies"),
        )
    )
    ranking = top_n(accounts, [desc("replies"), asc("reply_user_id")], count)
    return (
        replies.join(_broadcast_ranking_if_small(ranking, count), "reply_user_id")
        .groupBy(*ranking.columns)
        .agg(count_distinct("user").alias("names"))
        .select(
            "rank", "reply_user_id", "replies", "names", "peak_hour", "peak_replies"
        )
    )


def most_quoted_tweets(tweets: DataFrame, count: int = 100) -> DataFrame:
    """Return the most quoted posts, with their author and text if the original post was collected."""
    quote_counts = (
        tweets.filter(tweet_type_conditions()[QUOTE])
        .groupBy("quoted_status_id")
        .agg(
            F.count("*").alias("quotes"),
            count_distinct("language").alias("language_count"),
        )
    )
    ranking = shared(
        top_n(quote_counts, [desc("quotes"), asc("quoted_status_id")], count)
    )
    originals = tweets.select(
        col("tweet_id").alias("quoted_status_id"),
        lit(True).alias("collected"),
        "user",
        "tweet_text",
    ).join(_broadcast_ranking_if_small(ranking, count), "quoted_status_id", "left_semi")
    return (
        ranking.join(originals, "quoted_status_id", "left")
        .fillna({"collected": False})
        .select(
            "rank",
            "quoted_status_id",
            "quotes",
            "language_count",
            "collected",
            "user",
            "tweet_text",
        )
    )


def retweet_cascades(statuses: DataFrame) -> DataFrame:
    """Return each retweeted post's retweet count, distinct retweeters, follower reach and cascade timing.

    `half_at` is the exact median arrival time. Ranking in one-minute buckets avoids sorting a viral post in one task.
    """
    posts = get_first_deliveries(
        statuses,
        "author_id",
        original_id=col("retweeted_status.id"),
        followers=col("user.followers_count"),
    )
    posts = shared(posts, "id")
    retweets = posts.filter(col("original_id").isNotNull())
    reach = (
        retweets.groupBy("original_id", "author_id")
        .agg(
            F.count("*").alias("retweets"),
            F.max(when(col("author_id").isNotNull(), col("followers"))).alias(
                "followers"
            ),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .groupBy("original_id")
        .agg(
            F.sum("retweets").alias("retweets"),
            F.count("author_id").alias("authors"),
            coalesce(F.sum("followers"), lit(0)).alias("audience"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    arrivals = retweets.groupBy(
        "original_id", col("received_at").alias("half_at")
    ).count()
    ranked = with_rank_range(
        arrivals, ["original_id"], "half_at", time_bucket("half_at", MINUTE)
    )
    medians = ranked.filter(_is_rank_in_range(floor_div(col("total") + 1, 2))).select(
        "original_id", "half_at"
    )
    originals = posts.select(
        col("id").alias("original_id"), col("author_id").alias("original_author_id")
    )
    cascades = reach.join(medians, "original_id").join(originals, "original_id", "left")
    return cascades.select(
        *originals.columns,
        "retweets",
        "authors",
        "audience",
        "first_at",
        "half_at",
        "last_at",
    )


def _compute_reply_latencies(statuses: DataFrame) -> DataFrame:
    """Return `(account_id, wait)` per post addressed to another account: microseconds to first response, or null."""
    posts = authored_posts(
        statuses, "posted_at", "in_reply_to_status_id", "in_reply_to_user_id"
    )
    posts = shared(posts.filter(col("posted_at").isNotNull()).drop("received_at"), "id")
    inbound_posts = posts.filter(col("in_reply_to_user_id") != col("author_id")).select(
        "id", col("in_reply_to_user_id").alias("account_id"), "posted_at"
    )
    responses = posts.filter(col("in_reply_to_status_id").isNotNull()).select(
        col("in_reply_to_status_id").alias("answered_id"),
        col("author_id").alias("answered_by"),
        col("posted_at").alias("answered_at"),
    )
    join_conditions = [
        col("answered_id") == col("id"),
        col("answered_by") == col("account_id"),
        col("answered_at") >= col("posted_at"),
    ]
    return (
        inbound_posts.join(responses.distinct(), join_conditions, "left")
        .groupBy("id", "account_id")
        .agg(F.min(micros_between("posted_at", "answered_at")).alias("wait"))
        .drop("id")
    )


def reply_response_times(statuses: DataFrame) -> DataFrame:
    """Return each account's inbound and answered post counts, and its median and maximum reply latency in seconds."""
    wait, total = col("wait"), col("total")
    wait_counts = shared(
        _compute_reply_latencies(statuses).groupBy("account_id", "wait").count()
    )
    account_stats = wait_counts.groupBy("account_id").agg(
        F.sum("count").alias("addressed"),
        F.sum(when(wait.isNotNull(), col("count")).otherwise(0)).alias("answered"),
        (F.max(wait) / to_micros(SECOND)).alias("longest_wait"),
    )
    medians = (
        with_rank_range(
            wait_counts.filter(wait.isNotNull()),
            ["account_id"],
            "wait",
            floor_div(wait, to_micros(MINUTE)),
        )
        .filter(
            _is_rank_in_range(floor_div(total + 1, 2))
            | _is_rank_in_range(floor_div(total, 2) + 1)
        )
        .groupBy("account_id")
        .agg((avg(wait) / to_micros(SECOND)).alias("median_wait"))
    )
    return account_stats.join(medians, "account_id", "left").select(
        "account_id", "addressed", "answered", "median_wait", "longest_wait"
    )
