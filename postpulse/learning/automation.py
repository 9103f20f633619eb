"""Bot detection: score how likely an account is to be automated, using manually labelled training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, count, hypot, log, sin, try_divide, xxhash64

from postpulse.functions.labels import status_type_flags
from postpulse.functions.text import has_link, platform
from postpulse.functions.times import SECOND, to_micros, micros_between
from postpulse.learning.models import (
    to_feature_array,
    hour_of_day_angle,
    fit_scorer,
    log_scale,
    assign_split,
    training_rows,
    with_score,
)
from postpulse.operators.authors import authored_posts
from postpulse.operators.shuffles import global_aggregate, shared
from postpulse.sources import scratch


def _post_features() -> dict[str, Column]:
    """Return the post-level features that are averaged per account."""
    return status_type_flags() | {
        "has_link": has_link(col("text")),
        "has_place": col("place").isNotNull(),
        "followers": log_scale(col("user.followers_count")),
        "clock_x": cos(hour_of_day_angle("received_at")),
        "clock_y": sin(hour_of_day_angle("received_at")),
    }


def _features() -> dict[str, Column]:
    mean_gap = try_divide(
        micros_between("first_at", "last_at") / to_micros(SECOND), col("posts") - 1
    )
    return {name: col(name) for name in _post_features()} | {
        "volume": log("posts"),
        "clients": log("clients"),
        "client_rarity": col("client_rarity"),
        "mean_gap": log_scale(mean_gap),
        "keeps_hours": hypot("clock_x", "clock_y"),
    }


def author_features(statuses: DataFrame) -> DataFrame:
    """Return `(author_id, posts, features)`, covering each account's post mix, posting times and client rarity.

    Every feature derives from sums, minimums or maximums, so even the most active account is aggregated in parallel.
    """
    post_features = {
        name: feature.cast("double") for name, feature in _post_features().items()
    }
    author_client_stats = shared(
        authored_posts(statuses, client=xxhash64(platform("source")), **post_features)
        .groupBy("author_id", "client")
        .agg(
            count("*").alias("uses"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in post_features),
        )
    )
    authors_per_client = author_client_stats.groupBy("client").count()
    client_rarity = authors_per_client.select(
        "client",
        log(global_aggregate(author_client_stats, count("*")) / col("count")).alias(
            "rarity"
        ),
    )
    post_count = F.sum("uses")
    return (
        author_client_stats.join(shared(client_rarity), "client")
        .groupBy("author_id")
        .agg(
            post_count.alias("posts"),
            count("*").alias("clients"),
            (F.sum(col("rarity") * col("uses")) / post_count).alias("client_rarity"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *((F.sum(name) / post_count).alias(name) for name in post_features),
        )
        .select("author_id", "posts", to_feature_array(_features()).alias("features"))
    )


def detect_automated_authors(
    statuses: DataFrame, author_labels: DataFrame, model_path: str
) -> DataFrame:
    """Fit on the training split, save the model, and return `(author_id, posts, split, score)` for every account."""
    labelled = author_features(statuses).join(author_labels, "author_id", "left")
    split = assign_split("author_id", col("automated").isNotNull())
    authors = scratch.save(labelled.withColumn("split", split), "author-features").rows
    fit_scorer(training_rows(authors), "automated", len(_features()), model_path)
    return with_score(authors, model_path).select(
        "author_id", "posts", "split", "score"
    )
