"""Tests for the cumulative-link model on simulated data and for the quality classifier on held-out documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from postpulse.llm import ordinal, quality, queries
from postpulse.llm.quality import QualityModel, drop_low_quality, grade_documents
from postpulse.llm.tables import load
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    make_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


def sample_ordinal_data(weights, thresholds, size):
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(size, len(weights)))
    levels = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=size))
    return (
        ordinal.SparseRows(*np.indices(dense.shape).reshape(2, -1), dense.ravel()),
        levels,
    )


def make_graded_text(seed):
    """Generate a synthetic junk, toxic or clean text, depending on `seed % 3`."""
    return [
        make_text(seed).replace(" ", "$$$ "),
        f"{make_text(seed)} you dolt",
        make_text(seed),
    ][seed % 3]


def test_gradient_matches_finite_differences():
    x, levels = sample_ordinal_data([1, -2], [-1, 0.5, 2], 200)
    point = np.array([-0.5, 0.2, -0.3, 0.7, -1.1])

    def loss(params):
        return ordinal.negative_log_likelihood(params, x, levels)

    numerical_gradient = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert loss(point)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    weights, thresholds = ordinal.fit(
        *sample_ordinal_data([1.5, -1, 0], [-2, 0, 0.5, 3], 20_000), lasso=1.0
    )
    assert weights == pytest.approx(
        [1.5, -1, 0], abs=0.06
    ) and thresholds == pytest.approx([-2, 0, 0.5, 3], abs=0.08)


def test_working_set_fit_converges_to_full_fit(monkeypatch):
    x, levels = sample_ordinal_data([2, -1, 0.5, 0.5, -0.7] + [0] * 45, [-1, 1], 1000)
    monkeypatch.setattr(ordinal, "TOLERANCE", 1e-10)
    full_fit = np.concatenate(ordinal.fit(x, levels, lasso=10.0))
    monkeypatch.setattr(ordinal, "COLUMNS_AT_A_TIME", 1)
    assert np.concatenate(ordinal.fit(x, levels, lasso=10.0)) == pytest.approx(
        full_fit, abs=1e-3
    )
    assert full_fit[:5].all() and not ordinal.fit(x, levels, lasso=1e6)[0].any()


def test_fit_assigns_weight_to_duplicate_feature_with_more_evidence():
    x, levels = sample_ordinal_data([2], [0], 500)
    duplicated_x = ordinal.SparseRows(
        np.tile(x.rows, 2), np.repeat([0, 1], 500), np.tile(x.values, 2)
    )
    weights, _ = ordinal.fit(
        duplicated_x, levels, lasso=5.0, evidence=np.array([1.0, 4.0])
    )
    assert weights == pytest.approx([0, 2], abs=0.4)


@pytest.mark.parametrize(
    "text",
    [make_text(1, 40), "dolt dolts doltish éléphant éléphants", "a an the", "?! ?!"],
)
def test_stem_frequency_features_match_reference_counts(text):
    words = [word for word in text.encode().split() if word != b"?!"]
    stem_counts = Counter(
        word[:length]
        for word in words
        for length in quality.STEM_BYTES
        if len(word) >= length
    )
    stem_features = [
        quality.SHARE_SCALE * (count / (len(words) + quality.SHARE_PADDING)) ** 0.5
        for count in stem_counts.values()
    ]
    buckets, values = quality.hashed_features(text)
    expected = sorted([quality.WORD_VALUE] * len(set(words)) + stem_features)
    assert sorted(values[buckets < quality.BUCKETS]) == pytest.approx(expected)


def test_rejects_junk_and_toxic_and_keeps_clean_held_out_documents(spark, large_sample):
    docs = load(spark, large_sample, "documents")
    ratings = queries.load_ratings(spark, large_sample)
    is_held_out = col("doc_id") % 4 == 0
    graded_df = grade_documents(
        docs, QualityModel.fit(docs, ratings.filter(~is_held_out)), queries.CLEAN
    )
    assert "Exchange" not in get_executed_plan(graded_df)
    by_grade = graded_df.join(ratings.filter(is_held_out), "doc_id").groupBy("grade")
    _, keep_rates, mean_grades = zip(
        *rows(by_grade.agg(avg(col("keep").cast("int")), avg("expected_grade")))
    )
    assert (
        keep_rates[queries.JUNK] <= 0.03
        and keep_rates[queries.TOXIC] <= 0.05
        and keep_rates[queries.CLEAN] >= 0.99
    )
    assert mean_grades == pytest.approx([0, 1, 2], abs=0.3)


def test_query_grades_every_document(spark, sample):
    graded_df = queries.quality_grades(spark, sample).filter(
        "tail_probability BETWEEN 0 AND 1 AND keep IS NOT NULL"
    )
    assert rows(graded_df, "doc_id") == rows(load(spark, sample, "documents"), "doc_id")


def test_handles_edge_case_documents_and_ratings_with_capped_sample(spark):
    ends_in_junk = make_text(-3, 40) + " junk$$$" * 200_000
    edge_cases = [
        (None, make_text(-1)),
        (0, make_graded_text(0)),
        (-1, None),
        (-2, " "),
        (-3, ends_in_junk),
    ]
    docs = with_clashing_columns(
        table(
            spark,
            "documents",
            [(n, make_graded_text(n)) for n in range(300)] + edge_cases,
            3,
        )
    )
    grades = [(n, (1, 3, 5)[n % 3]) for n in range(300)] + [
        (None, 1),
        (2, None),
        (2, 5),
        (-1, 5),
        (999, 9),
    ]
    ratings = table(spark, RATINGS_SCHEMA, grades, 2)
    model = QualityModel.fit(docs, ratings, max_ratings=150)
    assert model.grades == [1, 3, 5]
    assert (
        model.thresholds
        == QualityModel.fit(docs.repartition(5), ratings, 150).thresholds
    )

    filtered_df = drop_low_quality(docs, model, min_grade=4)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (None,),
        *((n,) for n in range(2, 300, 3)),
    ]
    graded_df = grade_documents(docs, model, min_grade=3)
    assert rows(graded_df.filter("score IS NULL")) == [
        (-2, None, 1.0, 0.0, False),
        (-1, None, 1.0, 0.0, False),
    ]
    assert (
        graded_df.filter("keep").count() == 201
        and rows(grade_documents(docs.limit(0), model, 3)) == []
    )


@pytest.mark.parametrize(
    ("grades", "expected", "keep"),
    [([], None, True), ([(0, 2)], 2, True), ([(0, 1)], 1, False)],
)
def test_predicts_constant_with_fewer_than_two_grades(spark, grades, expected, keep):
    docs = make_documents(spark, ["some words", ""])
    graded_df = grade_documents(
        docs, QualityModel.fit(docs, table(spark, RATINGS_SCHEMA, grades)), min_grade=2
    )
    assert rows(graded_df, "doc_id", "expected_grade", "keep") == [
        (0, expected, keep),
        (1, expected, False),
    ]


def test_predicts_mean_grade_when_features_are_uninformative(spark):
    docs = make_documents(spark, ["some words"] * 4)
    model = QualityModel.fit(
        docs, table(spark, RATINGS_SCHEMA, enumerate([1, 2, 2, 2]))
    )
    assert (
        rows(grade_documents(docs, model, min_grade=2), "expected_grade")
        == [(pytest.approx(1.75),)] * 4
    )
