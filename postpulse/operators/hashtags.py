"""Hashtag trends and co-occurrence. Each hashtag is counted once per status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from postpulse.functions.text import hashtags
from postpulse.functions.times import HOUR, floor_time, shift_time
from postpulse.operators.ordered import top_n_per_group
from postpulse.operators.shuffles import global_aggregate, shared
from postpulse.operators.statuses import get_first_deliveries

# Pair generation is split across tasks for posts with more hashtags than this.
_LEADS_PER_TASK = 64


def explode_hashtags(statuses: DataFrame) -> DataFrame:
    """Return `(received_at, hashtag)` for each distinct hashtag in each status."""
    tagged = get_first_deliveries(statuses, tags=hashtags("text"))
    return tagged.select("received_at", explode("tags").alias("hashtag"))


def trending_hashtags(statuses: DataFrame, per_hour: int = 10) -> DataFrame:
    """Return the hashtags with the largest increase in uses over the previous clock hour, ranked within each hour."""
    hashtag_window = Window.partitionBy("hashtag").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(hashtag_window) == shift_time(
        "hour_start", -HOUR
    )
    increase = col("uses") - col("previous_uses")
    trending = (
        explode_hashtags(statuses)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"), "hashtag")
        .agg(count("*").alias("uses"))
        .withColumn(
            "previous_uses",
            when(is_consecutive, lag("uses").over(hashtag_window)).otherwise(0),
        )
        .filter(increase > 0)
    )
    ranked = top_n_per_group(
        trending, ["hour_start"], [increase.desc(), asc("hashtag")], per_hour
    )
    return ranked.select("hour_start", "rank", "hashtag", "uses", "previous_uses")


def hashtag_pairs(statuses: DataFrame, min_support: int = 3) -> DataFrame:
    """Return hashtag pairs that co-occur in at least `min_support` original posts, with their lift.

    Pairs are generated as late as possible. Posts with identical hashtags are first merged into one weighted set, and
    hashtags below `min_support` are pruned from the sets. Neither step affects the resulting counts.
    """
    posts = get_first_deliveries(
        statuses,
        tags=when(col("retweeted_status").isNull(), sort_array(hashtags("text"))),
    )
    tag_sets = shared(
        posts.filter(size("tags") > 0)
        .groupBy("tags")
        .agg(F.min("id").alias("set_id"), count("*").alias("posts"))
    )
    members = tag_sets.select(
        "set_id", "posts", size("tags").alias("size"), explode("tags").alias("hashtag")
    )
    frequent = (
        members.groupBy("hashtag")
        .agg(F.sum("posts").alias("uses"))
        .filter(col("uses") >= min_support)
    )
    pruned = (
        members.filter(col("size") > 1)
        .join(shared(frequent), "hashtag")
        .groupBy("set_id", "posts")
        .agg(sort_array(collect_list(struct("hashtag", "uses"))).alias("tags"))
        .filter(size("tags") > 1)
    )
    pairs = (
        pruned.withColumn(
            "start", explode(sequence(lit(1), size("tags") - 1, lit(_LEADS_PER_TASK)))
        )
        .repartition("set_id", "start")
        .select(
            "*",
            posexplode(F.slice("tags", col("start"), _LEADS_PER_TASK)).alias(
                "step", "a"
            ),
        )
        .select(
            "posts",
            "a",
            explode(
                F.slice("tags", col("start") + col("step") + 1, size("tags"))
            ).alias("b"),
        )
    )
    tagged_post_count = global_aggregate(tag_sets, F.sum("posts")).cast("double")
    return (
        pairs.groupBy(
            col("a.hashtag").alias("hashtag_a"),
            col("b.hashtag").alias("hashtag_b"),
            col("a.uses").alias("uses_a"),
            col("b.uses").alias("uses_b"),
        )
        .agg(F.sum("posts").alias("together"))
        .filter(col("together") >= min_support)
        .select("hashtag_a", "hashtag_b", "together", "uses_a", "uses_b")
        .withColumn(
            "lift",
            col("together")
            * tagged_post_count
            / (col("uses_a").cast("double") * col("uses_b")),
        )
    )
