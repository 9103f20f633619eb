"""Predict whether a post will be retweeted, using only features available at arrival time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, greatest, length, lit, sin

from postpulse.functions.labels import status_type_flags
from postpulse.functions.text import has_link
from postpulse.learning.models import (
    to_feature_array,
    hour_of_day_angle,
    fit_scorer,
    log_scale,
    assign_split,
    training_rows,
    with_score,
)
from postpulse.operators.statuses import get_first_deliveries
from postpulse.sources import scratch

# Linear spline knots: follower counts at which the slope of the log-followers effect can change.
_FOLLOWER_KNOTS = (100, 10_000, 1_000_000)


def _features() -> dict[str, Column]:
    log_followers = log_scale(col("followers"))
    return {
        "followers": log_followers,
        **{
            f"above_{knot}": greatest(log_followers - log_scale(lit(knot)), lit(0.0))
            for knot in _FOLLOWER_KNOTS
        },
        "followers_unknown": log_followers.isNull(),
        **{
            name: col(name)
            for name in ("is_reply", "is_quote", "has_link", "has_hashtag")
        },
        "length": log_scale(col("length")),
        "clock_x": cos(hour_of_day_angle("received_at")),
        "clock_y": sin(hour_of_day_angle("received_at")),
    }


def _label_original_posts(statuses: DataFrame) -> DataFrame:
    """Return non-retweet statuses with their raw features and a boolean `retweeted` label."""
    text = col("text")
    type_flags = status_type_flags()
    features_df = get_first_deliveries(
        statuses,
        original_id=col("retweeted_status.id"),
        followers=col("user.followers_count"),
        has_link=has_link(text),
        has_hashtag=text.contains("#"),
        length=length(text),
        **type_flags,
    )
    posts = scratch.save(features_df, "posts").rows
    retweeted = posts.select(
        col("original_id").alias("id"), lit(True).alias("retweeted")
    ).distinct()
    originals = posts.filter(~col("is_retweet")).drop("original_id")
    return originals.join(retweeted, "id", "left").fillna({"retweeted": False})


def predict_retweeted(statuses: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training split, save the model, and return `(id, split, retweeted, score)` for every original post."""
    originals = scratch.save(_label_original_posts(statuses), "originals").rows
    posts = originals.withColumns(
        {
            "split": assign_split("id", lit(True)),
            "features": to_feature_array(_features()),
        }
    )
    fit_scorer(training_rows(posts), "retweeted", len(_features()), model_path)
    return with_score(posts, model_path).select("id", "split", "retweeted", "score")
