"""Reply threads and quote chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from postpulse.functions.labels import tweet_type_conditions
from postpulse.graphs.forests import find_roots
from postpulse.graphs.network import find_hot_nodes
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.operators.statuses import get_first_deliveries
from postpulse.schemas import QUOTE
from postpulse.sources import scratch


def reply_threads(statuses: DataFrame) -> DataFrame:
    """Return each status with its thread root (the topmost collected post), its depth and the thread size.

    All three are null for a status whose parent chain leads into a cycle.
    """
    parents = get_first_deliveries(statuses, parent=col("in_reply_to_status_id"))
    posts = scratch.save(parents.select(col("id").alias("node"), "parent"), "posts")
    collected_ids = posts.rows.select(col("node").alias("parent"))
    reply_edges = scratch.save(
        salted_join(
            posts.rows,
            collected_ids,
            "parent",
            find_hot_nodes(posts, "parent"),
            "left_semi",
        ),
        "links",
    )
    replies = find_roots(reply_edges.rows)
    sizes = replies.groupBy("root").agg((count("*") + 1).alias("thread_size"))
    resolved_replies = salted_join(
        replies, sizes, "root", HotKeys.among(replies, "root", reply_edges.size)
    )

    # Replies with no resolved root lead into a cycle and keep the nulls from the left join.
    all_replies = reply_edges.rows.select("node").join(resolved_replies, "node", "left")
    roots = (
        posts.rows.join(reply_edges.rows, "node", "left_anti")
        .select("node", col("node").alias("root"), lit(0).alias("depth"))
        .join(sizes, "root", "left")
        .fillna({"thread_size": 1})
    )
    return roots.unionByName(all_replies).select(
        col("node").alias("id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
        "thread_size",
    )


def quote_chains(tweets: DataFrame) -> DataFrame:
    """Aggregate quote chains by root post: direct and total quote counts, maximum depth and latest quote time."""
    quote_edges = tweets.filter(tweet_type_conditions()[QUOTE]).select(
        col("tweet_id").alias("node"),
        col("quoted_status_id").alias("parent"),
        "created",
    )
    chains = (
        find_roots(quote_edges)
        .groupBy(col("root").alias("origin_id"))
        .agg(
            count_if(col("depth") == 1).alias("direct"),
            count("*").alias("total"),
            F.max("depth").cast("int").alias("max_depth"),
            F.max("created").alias("last_created"),
        )
    )
    return chains.join(
        tweets.select("tweet_id"), col("origin_id") == col("tweet_id"), "left"
    ).select(
        "origin_id",
        col("tweet_id").isNotNull().alias("collected"),
        "direct",
        "total",
        "max_depth",
        "last_created",
    )
