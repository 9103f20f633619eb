"""Classify posts as negative, neutral or positive with a model trained on hand-labelled posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_union,
    col,
    concat_ws,
    count,
    count_if,
    lit,
)

from postpulse.functions.text import content_words, unspaced_triples
from postpulse.functions.times import utc_day
from postpulse.learning.models import (
    fit_token_classifier,
    assign_split,
    training_rows,
    with_prediction,
)
from postpulse.operators.keywords import TermList
from postpulse.operators.statuses import get_first_deliveries

SENTIMENTS = ("negative", "neutral", "positive")


def _with_tokens(posts: DataFrame) -> DataFrame:
    """Add `tokens`: words, emoji and a language tag. Languages share a vocabulary to help low-resource ones."""
    tokens = array_union(content_words("text"), unspaced_triples("text"))
    return posts.withColumn(
        "tokens", array_append(tokens, concat_ws(" ", lit("lang:"), "lang"))
    )


def _filter_valid_labels(status_labels: DataFrame) -> DataFrame:
    return status_labels.filter(col("sentiment").isin(*SENTIMENTS)).withColumnRenamed(
        "status_id", "id"
    )


def _with_split(posts: DataFrame) -> DataFrame:
    return posts.withColumn("split", assign_split("id", col("sentiment").isNotNull()))


def train(statuses: DataFrame, status_labels: DataFrame, model_path: str) -> None:
    """Fit complement naive Bayes on the training split and save it."""
    train_labels = training_rows(_with_split(_filter_valid_labels(status_labels)))
    # Spark pushes a semi-join against a small table below the shuffle, so only labelled texts are shuffled.
    examples = (
        get_first_deliveries(statuses, "text", "lang")
        .join(train_labels, "id", "left_semi")
        .join(train_labels, "id")
    )
    weighted = _with_tokens(examples).withColumn("weight", lit(1.0))
    fit_token_classifier(
        weighted,
        "sentiment",
        SENTIMENTS,
        model_path,
        2**17,
        modelType="complement",
        smoothing=3.0,
    )


def predict_sentiment(
    statuses: DataFrame, model_path: str, *extra_cols: str
) -> DataFrame:
    """Return each status's first delivery with `extra_cols` and `predicted` sentiment, scored before the shuffle."""
    return get_first_deliveries(
        with_prediction(_with_tokens(statuses), model_path), "predicted", *extra_cols
    )


def daily_sentiment(
    statuses: DataFrame, track_terms: DataFrame, model_path: str
) -> DataFrame:
    """Count matching statuses by predicted sentiment per day and term, with a `net` sentiment score from -1 to 1."""
    return (
        TermList(track_terms)
        .match(predict_sentiment(statuses, model_path, "text"), "text")
        .groupBy(utc_day("received_at").alias("day"), "term_id", "term")
        .agg(
            count("*").alias("posts"),
            *(count_if(col("predicted") == name).alias(name) for name in SENTIMENTS)
        )
        .withColumn("net", (col("positive") - col("negative")) / col("posts"))
    )


def classify_sentiment(
    statuses: DataFrame, status_labels: DataFrame, model_path: str
) -> DataFrame:
    """Train the model, then return `(id, split, predicted)` for the whole archive."""
    train(statuses, status_labels, model_path)
    labelled = predict_sentiment(statuses, model_path).join(
        _filter_valid_labels(status_labels), "id", "left"
    )
    return _with_split(labelled).select("id", "split", "predicted")
