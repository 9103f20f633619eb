"""Grade documents by ordinal regression on hashed text features, and keep those likely to meet a minimum grade."""

import operator
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    exp,
    inline,
    lit,
    row_number,
    size,
    sqrt,
    when,
)

from postpulse.llm import ordinal
from postpulse.llm.rows import bounded_sample, row_as_struct
from postpulse.llm.text import apply_text_udf
from postpulse.sources import scratch

BUCKETS = 2**20
# Word presence features equal `WORD_VALUE`. Frequency features are far more informative and scale to `SHARE_SCALE`.
WORD_VALUE, SHARE_SCALE = 0.5, 10.0
# Smoothing term added to the word count when computing frequencies, to reduce noise in short texts.
SHARE_PADDING = 10
# Lengths in bytes of the word prefixes used as stems, so that related word forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)
# A word or stem is selected only if its total in some grade is at least this many standard deviations from expected.
MIN_ASSOCIATION = 2.5

_FEATURES_SCHEMA = "struct<buckets: array<int>, values: array<float>>"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TO_SHAPE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(), b"A" * 26 + b"9" * 10
)
_PLAIN_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_STEM_MASKS = np.array([[256**length - 1] for length in STEM_BYTES], np.uint64)
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _stem_counts(word_counts: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the word stems and the occurrence count of each bucket."""
    stems = np.array(list(word_counts), "S8").view("<u8") & _STEM_MASKS
    is_complete = stems > _STEM_MASKS >> np.uint64(8)
    counts = np.broadcast_to(
        np.fromiter(word_counts.values(), float, len(word_counts)), stems.shape
    )[is_complete]
    buckets, inverse = np.unique(
        stems[is_complete] * _HASH_FACTOR // np.uint64(2**64 // BUCKETS),
        return_inverse=True,
    )
    return buckets.astype(np.int64), np.bincount(inverse, counts)


def _style_counts(text_bytes: bytes, tokens: list[bytes]) -> dict[bytes, int]:
    """Count the occurrences of each style feature, excluding the first.

    The features are word shapes (a word with its lowercase and non-ASCII characters removed), long shapes, consecutive
    duplicate words, and repeated word 4-grams. Shorter n-grams would repeat in any long text.
    """
    counts = Counter(text_bytes.translate(_TO_SHAPE, _PLAIN_LETTERS).split())
    counts[b"clutter"] = sum(count for shape, count in counts.items() if len(shape) > 2)
    counts[b"stutter"] = sum(map(operator.eq, tokens, tokens[1:]))
    counts[b"echo"] = (
        len(tokens) - 3 - len(set(zip(tokens, tokens[1:], tokens[2:], tokens[3:])))
    )
    return {name: count - 1 for name, count in counts.items() if count > 1}


def _hash_to_buckets(names: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, names), np.int64, len(names)) % BUCKETS


def hashed_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature vector of the full text as `(buckets, values)`, empty if it has no words.

    The first `BUCKETS` buckets hold word presence and the square root of each stem's relative frequency, so a frequent
    stem outweighs one that appears once in a long text. The next `BUCKETS` buckets hold the relative frequencies of
    the style features.
    """
    text_bytes = text.encode()
    tokens = text_bytes.split()
    if not tokens:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    word_counts = Counter(
        text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    )
    stem_buckets, stem_counts = _stem_counts(word_counts)
    style_counts = _style_counts(text_bytes, tokens)
    smoothed_length = len(tokens) + SHARE_PADDING
    buckets = [
        _hash_to_buckets(word_counts),
        stem_buckets,
        _hash_to_buckets(style_counts) + BUCKETS,
    ]
    values = [
        np.full(len(word_counts), WORD_VALUE),
        SHARE_SCALE * np.sqrt(stem_counts / (word_counts.total() + SHARE_PADDING)),
        SHARE_SCALE
        * np.fromiter(style_counts.values(), float, len(style_counts))
        / smoothed_length,
    ]
    return np.concatenate(buckets).astype(np.int32), np.concatenate(values).astype(
        np.float32
    )


def _build_training_examples(
    docs: DataFrame, ratings: DataFrame, max_ratings: int
) -> DataFrame:
    """Return `(example, grade, prior, features)` for a bounded sample of ratings. `prior` is the grade's frequency."""
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    matched_ratings = valid_ratings.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    indexed_ratings = bounded_sample(matched_ratings, max_ratings).withColumns(
        {
            "example": row_number().over(Window.orderBy("grade", "doc_id")),
            "prior": F.count("*").over(Window.partitionBy("grade"))
            / F.count("*").over(Window.partitionBy()),
        }
    )
    sample = broadcast(scratch.save(indexed_ratings, "ratings").rows)
    doc_features = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id", "left_semi")
        .select(
            "doc_id",
            apply_text_udf(hashed_features, _FEATURES_SCHEMA, col("text")).alias(
                "features"
            ),
        )
        .filter(size("features.buckets") > 0)
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
    )
    return scratch.save(doc_features.join(sample, "doc_id"), "rated-features").rows


def _select_informative_buckets(examples: DataFrame) -> DataFrame:
    """Return `(bucket, evidence)` for all style features and for the words and stems associated with the grade.

    `evidence` is the z-score divided by `MIN_ASSOCIATION`, or 1 for a style feature. The result has at most
    `2 * BUCKETS` rows.
    """
    pairs = inline(arrays_zip("features.buckets", "features.values")).alias(
        "bucket", "value"
    )
    entries = examples.select("grade", "prior", pairs)
    prior = col("prior")
    grade_stats = entries.groupBy("bucket", "grade", "prior").agg(
        F.count("*").alias("uses"),
        F.sum("value").alias("total"),
        F.sum(F.pow("value", 2)).alias("squares"),
    )
    count, total, sum_sq = (
        F.sum(name).over(Window.partitionBy("bucket"))
        for name in ("uses", "total", "squares")
    )
    # The 0.25 smoothing term stops a single occurrence in a rare grade from passing the threshold.
    z_score = F.abs(col("total") - prior * total) / sqrt(
        sum_sq * (prior * (1 - prior) + 0.25 / count)
    )
    # Round so that floating-point summation order does not affect the result.
    evidence = when(col("bucket") >= BUCKETS, 1.0).otherwise(
        F.round(z_score / MIN_ASSOCIATION, 2)
    )
    informative = grade_stats.withColumn("evidence", evidence).filter(
        col("evidence") >= 1
    )
    return informative.groupBy("bucket").agg(F.max("evidence").alias("evidence"))


def _collect_sorted_columns(df: DataFrame) -> list[pa.Array]:
    """Collect the columns of a bounded DataFrame, sorted by the first so the fit is independent of partitioning."""
    return [
        column.combine_chunks()
        for column in df.toArrow().sort_by(df.columns[0]).columns
    ]


def _build_feature_matrix(
    examples: DataFrame, buckets: np.ndarray
) -> ordinal.SparseRows:
    """Build a matrix with one row per example, in order, and one column per bucket. Only `buckets` are collected."""
    broadcast_buckets = examples.sparkSession.sparkContext.broadcast(buckets)

    @arrow_udf(_FEATURES_SCHEMA)
    def select_features(features: pa.Array) -> pa.Array:
        bucket_to_column = np.full(2 * BUCKETS, -1, np.int32)
        rows = []
        bucket_to_column[broadcast_buckets.value] = np.arange(
            len(broadcast_buckets.value)
        )
        for row in features:
            columns = bucket_to_column[row["buckets"].values.to_numpy()]
            rows.append(
                (columns[columns >= 0], row["values"].values.to_numpy()[columns >= 0])
            )
        return pa.array(rows, features.type)

    _, rows = _collect_sorted_columns(
        examples.select("example", select_features("features"))
    )
    columns, values = rows.flatten()
    row_indices = np.repeat(
        np.arange(len(rows), dtype=np.int32), columns.value_lengths()
    )
    return ordinal.SparseRows(
        row_indices, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with one weight per bucket, shared by all grades, and a threshold between adjacent grades.

    P(grade >= `grades[k + 1]`) = sigmoid(score - `thresholds[k]`).
    """

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_ratings: int = 10_000,
        lasso: float = 1.0,
    ) -> "QualityModel":
        """Train on at most `max_ratings` rows of `(doc_id, grade)`, where a higher grade is better.

        Ratings are dropped if they contain a null or their document is missing or has no words. Examples are
        deduplicated by document and grade. `lasso` is the L1 penalty, which keeps weakly supported words at weight 0.
        """
        examples = _build_training_examples(docs, ratings, max_ratings)
        _, labels = map(
            np.asarray, _collect_sorted_columns(examples.select("example", "grade"))
        )
        grades, levels = np.unique(labels, return_inverse=True)
        weights = np.zeros(2 * BUCKETS, np.float32)
        if len(grades) < 2:
            return cls(grades.tolist(), [], weights)
        buckets, evidence = map(
            np.asarray, _collect_sorted_columns(_select_informative_buckets(examples))
        )
        weights[buckets], thresholds = ordinal.fit(
            _build_feature_matrix(examples, buckets), levels, lasso, evidence
        )
        return cls(grades.tolist(), thresholds.tolist(), weights)

    def tail_probability(self, score: Column, grade: float) -> Column:
        """Return the probability of `grade` or higher, or 0 for a null score (a text with no words)."""
        level = bisect_left(self.grades, grade)
        if 0 < level < len(self.grades):
            probability = 1 / (1 + exp(self.thresholds[level - 1] - score))
        else:
            probability = lit(float(level == 0))
        return when(score.isNull(), 0.0).otherwise(probability)

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean of the grades."""
        lowest = lit(self.grades[0] if self.grades else None).cast("double")
        grade_pairs = zip(self.grades, self.grades[1:])
        return sum(
            (
                (grade - previous) * self.tail_probability(score, grade)
                for previous, grade in grade_pairs
            ),
            lowest,
        )


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_text(text: str) -> float | None:
        buckets, values = hashed_features(text)
        return (
            float(broadcast_weights.value[buckets] @ values.astype(float))
            if len(buckets)
            else None
        )

    return apply_text_udf(score_text, "double", col("text")).alias("score")


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return `(doc_id, score, expected_grade, tail_probability, keep)` for every row, in one pass without a shuffle.

    `keep` is true if the probability of `min_grade` or higher is at least `min_probability`.

    A text that is null or has no words gets a null score and the lowest grade, and is rejected. A model trained on no
    ratings returns a null expected grade and keeps all other texts. Each row is scored independently on its full text,
    so ids may be null or duplicated. Empty input returns no rows.
    """
    tail_probability = model.tail_probability(col("score"), min_grade)
    return docs.select("doc_id", _score(docs, model)).withColumns(
        {
            "expected_grade": model.expected_grade(col("score")),
            "tail_probability": tail_probability,
            "keep": tail_probability >= min_probability,
        }
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `grade_documents` marks as `keep`."""
    scored = docs.select(row_as_struct(), _score(docs, model))
    return scored.filter(
        model.tail_probability(col("score"), min_grade) >= min_probability
    ).select("row.*")
