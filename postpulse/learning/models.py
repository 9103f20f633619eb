"""Shared logistic regression and naive Bayes helpers. Training saves a model, and scoring always loads a saved model."""

import math
import warnings
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from postpulse.functions.times import utc_hour_of_day

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Keys divisible by this value are held out for testing. Held-out rows are scored like all others.
HOLDOUT_MODULUS = 5
# A solver that has not converged after this many iterations is stopped with a warning.
MOST_ITERATIONS = 200


def warn_if_not_converged(solver: str, iterations: int) -> None:
    """Warn if a solver reached the `MOST_ITERATIONS` limit."""
    if iterations >= MOST_ITERATIONS:
        warnings.warn(
            f"{solver} had not converged after {iterations} iterations", stacklevel=2
        )


def assign_split(key: str, is_labelled: Column) -> Column:
    """Assign labelled rows to the train or test split by `key`, and mark the rest as unlabelled."""
    return when(
        is_labelled, when(col(key) % HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
    ).otherwise(UNLABELLED)


def training_rows(rows: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return rows.filter(col("split") == TRAIN)


def to_feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble numeric and boolean features into an array of doubles, replacing nulls with 0."""
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features.values())
    )


def log_scale(count: Column) -> Column:
    """Return log(1 + count), clamping negative counts to 0 and preserving nulls."""
    return log1p(when(count < 0, 0).otherwise(count))


def hour_of_day_angle(time: str) -> Column:
    """Convert the UTC hour of day to radians for cyclical encoding, so that 23:00 is adjacent to midnight."""
    return utc_hour_of_day(time) * (2 * math.pi / 24)


def fit_scorer(
    train_df: DataFrame, label_col: str, num_features: int, path: str
) -> None:
    """Fit a binary logistic regression on the `features` array and save it at `path`, which must not exist.

    One all-zero example per class acts as a prior, so that a model can be fitted even if a class has no rows.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), num_features), col("id") == 1
    )
    examples = train_df.select("features", label_col).union(prior)
    vectors = examples.select(
        array_to_vector("features").alias("vector"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        featuresCol="vector", regParam=0.002, maxIter=MOST_ITERATIONS, tol=1e-4
    ).fit(vectors)
    warn_if_not_converged("logistic regression", model.summary.totalIterations)
    model.save(path)


def with_score(rows: DataFrame, path: str) -> DataFrame:
    """Add a `score` column: the probability predicted from `features` by the logistic regression saved at `path`."""
    model = LogisticRegressionModel.load(path)
    # Express the dot product as a sum that compiles with the query, to avoid converting every row to a vector and back.
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        col("features")[index] * weight for index, weight in enumerate(weights)
    )
    return rows.withColumn("score", 1 / (1 + exp(-(margin + model.intercept))))


def _hash_tokens(rows: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="vector", numFeatures=num_features
    ).transform(rows)


def fit_token_classifier(
    train_df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    path: str,
    num_features: int,
    **options,
) -> None:
    """Fit naive Bayes in one pass on hashed `tokens`, weighted by `weight`, and save it at a new `path`.

    One example with no tokens is added per class, so that the model's class indices match positions in `classes`.
    """
    class_names = lit(list(classes))
    single_row_df = train_df.sparkSession.range(1, numPartitions=1)
    prior = single_row_df.select(
        array().cast("array<string>"), explode(class_names), lit(1.0)
    )
    examples = (
        train_df.select("tokens", label_col, "weight")
        .union(prior)
        .filter(col(label_col).isin(*classes))
    )
    indexed_df = examples.withColumn(
        "label", (array_position(class_names, col(label_col)) - 1).cast("double")
    )
    model = NaiveBayes(featuresCol="vector", weightCol="weight", **options).fit(
        _hash_tokens(indexed_df, num_features)
    )
    model.save(f"{path}/model")
    single_row_df.select(class_names.alias("classes")).write.parquet(f"{path}/classes")


def with_prediction(rows: DataFrame, path: str) -> DataFrame:
    """Add a `predicted` class column by applying the classifier saved at `path` to `tokens`."""
    model = (
        NaiveBayesModel.load(f"{path}/model")
        .setRawPredictionCol("")
        .setProbabilityCol("")
    )
    (classes,) = (
        rows.sparkSession.read.schema("classes array<string>")
        .parquet(f"{path}/classes")
        .first()
    )
    predicted = lit(classes)[col("prediction").cast("int")]
    return model.transform(_hash_tokens(rows, model.numFeatures)).select(
        *rows.columns, predicted.alias("predicted")
    )
