"""Test ML jobs for accuracy on held-out rows and for leakage of those rows into training."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from postpulse.learning import country, models, segments, topics
from postpulse.learning.country import infer_country
from postpulse.learning.forecast import forecast_hourly_volume
from postpulse.learning.sentiment import SENTIMENTS
from postpulse.learning.topics import discover_topics
from postpulse.plans import load_reference_sql, predictions
from postpulse.sources import scratch
from postpulse.sources.dataset import load
from tests.support import (
    at,
    deduplicate_statuses,
    make_df,
    collect_records,
    rows,
    run_sql,
    make_status,
    write_dataset,
)


def table(df):
    return pd.DataFrame(collect_records(df))


def get_test_split(df):
    return table(df.where("split = 'test'"))


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    return (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * (~labels).sum()
    )


def gain_over_majority_baseline(predicted, actual):
    return (predicted == actual).mean() - actual.value_counts(normalize=True).max()


def test_sentiment_beats_majority_baseline(spark, large_sample):
    labels_pdf = table(
        load(spark, large_sample, "status_labels").withColumnRenamed("status_id", "id")
    )
    test_pdf = get_test_split(
        predictions.classify_sentiment(spark, large_sample)
    ).merge(labels_pdf)
    assert gain_over_majority_baseline(test_pdf.predicted, test_pdf.sentiment) >= 0.12


def test_keyword_sentiment_aggregates_predictions_for_matching_posts(
    spark, awkward_tables, awkward_data
):
    predicted = dict(
        rows(predictions.classify_sentiment(spark, awkward_data), "id", "predicted")
    )
    day_by_id = {
        post["id"]: post["received_at"].date()
        for post in deduplicate_statuses(awkward_tables["statuses"])
    }
    matches = rows(
        run_sql(awkward_data, load_reference_sql("track_keyword_list")), "id", "term_id"
    )
    records = collect_records(predictions.keyword_sentiment(spark, awkward_data))
    counts = Counter(
        {
            (row["day"], row["term_id"], sentiment): row[sentiment]
            for row in records
            for sentiment in SENTIMENTS
        }
    )
    assert counts == Counter(
        (day_by_id[post_id], term_id, predicted[post_id])
        for post_id, term_id in matches
    )
    assert all(
        row["net"] == (row["positive"] - row["negative"]) / row["posts"]
        for row in records
    )


def test_automated_accounts_score_higher(spark, large_sample):
    labels_pdf = table(load(spark, large_sample, "author_labels").dropna())
    test_pdf = get_test_split(
        predictions.detect_automated_authors(spark, large_sample)
    ).merge(labels_pdf)
    assert area_under_curve(test_pdf.score, test_pdf.automated) >= 0.8


def test_infer_country_beats_majority_baseline(spark, large_sample):
    test_pdf = get_test_split(predictions.infer_country(spark, large_sample))
    assert (
        gain_over_majority_baseline(test_pdf.predicted, test_pdf.country_code) >= 0.15
    )


def test_known_author_country_takes_precedence_over_language(spark, tmp_path):
    def make_post(status_id, author_id, country_code=None):
        return make_status(
            status_id,
            author_id=author_id,
            place=country_code and {"country_code": country_code},
        )

    geotagged_posts = [
        make_post(1, 1, "US"),
        make_post(2, 2, "US"),
        make_post(3, 3, "NZ"),
        make_post(4, 5, "DE"),
    ]
    statuses_df = make_df(
        spark,
        "statuses",
        [*geotagged_posts, make_post(5, 3), make_post(6, 5), make_post(7, None)],
    )
    predicted = dict(
        rows(infer_country(statuses_df, str(tmp_path / "model")), "id", "predicted")
    )
    assert predicted == {1: "US", 2: "US", 3: "NZ", 4: "US", 5: "NZ", 6: "US", 7: "US"}


def test_retweeted_posts_score_higher(spark, sample):
    test_pdf = get_test_split(predictions.predict_retweeted(spark, sample))
    assert area_under_curve(test_pdf.score, test_pdf.retweeted) >= 0.7


@pytest.fixture(scope="module")
def other_test_answers(awkward_tables, tmp_path_factory):
    """Return per-query overrides of the edge-case tables with held-out labels, places and outcomes changed."""

    def override_held_out_rows(table_name, key, **fields):
        return [
            row | fields if (row[key] or 0) % 5 == 0 else row
            for row in awkward_tables[table_name]
        ]

    statuses = [
        (
            row | {"retweeted_status": {"id": row["id"] // 5 * 5}}
            if row["retweeted_status"] == {"id": 99999}
            else row
        )
        for row in override_held_out_rows(
            "statuses", "author_id", place={"country_code": "ZZ"}
        )
    ]
    return {
        "classify_sentiment": {
            "status_labels": override_held_out_rows(
                "status_labels", "status_id", sentiment="neutral"
            )
        },
        "detect_automated_authors": {
            "author_labels": override_held_out_rows(
                "author_labels", "author_id", automated=True
            )
        },
        "infer_country": {"statuses": statuses},
        "predict_retweeted": {"statuses": statuses},
    }


@pytest.mark.parametrize(
    ("name", "key", "output"),
    [
        ("classify_sentiment", "id", "predicted"),
        ("detect_automated_authors", "author_id", "score"),
        ("infer_country", "id", "predicted"),
        ("predict_retweeted", "id", "score"),
    ],
)
def test_all_edge_case_rows_are_scored_without_label_leakage(
    spark, tmp_path, awkward_tables, awkward_data, other_test_answers, name, key, output
):
    query = getattr(predictions, name)
    posts = deduplicate_statuses(awkward_tables["statuses"])
    expected_keys = {
        post[key]
        for post in posts
        if name != "predict_retweeted" or post["retweeted_status"] is None
    } - {None}
    scored_rows = rows(query(spark, awkward_data), key, output)
    assert [row[0] for row in scored_rows] == sorted(expected_keys) and all(
        row[1] is not None for row in scored_rows
    )
    rescored_rows = rows(
        query(
            spark, write_dataset(tmp_path, **awkward_tables | other_test_answers[name])
        ),
        key,
        output,
    )
    assert dict(rescored_rows) == pytest.approx(dict(scored_rows), abs=1e-6)


def test_segments_are_compact_and_centroids_are_written(spark, sample, tmp_path):
    authors_pdf = table(
        segments.segment_authors(
            load(spark, sample, "statuses"), str(tmp_path / "centres")
        )
    )
    feature_cols = list(segments.SHARES)
    points = authors_pdf[feature_cols].to_numpy()
    centroids = authors_pdf.groupby("segment")[feature_cols].mean()
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (squared_distances.argmin(axis=1) == authors_pdf.segment).mean() >= 0.98
    )
    assert (
        squared_distances[np.arange(len(points)), authors_pdf.segment].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )
    assert dict(
        rows(spark.read.parquet(str(tmp_path / "centres")), "segment", "size")
    ) == Counter(authors_pdf.segment)


def test_each_distinct_point_gets_own_segment_when_fewer_points_than_segments(
    spark, tmp_path
):
    posts = [
        make_status(1),
        make_status(2, author_id=2),
        make_status(3, author_id=3, retweet_of=1),
        make_status(4, author_id=None),
    ]
    segmented_df = segments.segment_authors(
        make_df(spark, "statuses", posts), str(tmp_path / "centres")
    )
    assert rows(segmented_df, "author_id", "retweet_share", "segment") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
    ]


def test_forecast_beats_mean_baseline(spark, large_sample):
    forecast_pdf = table(predictions.forecast_hourly_volume(spark, large_sample))
    hourly_mean_sql = "SELECT type, count(*) / 72 FROM tweet_types WHERE epoch(created) < epoch(DATE '2024-01-04') GROUP BY type"
    baseline = forecast_pdf.type.map(dict(rows(run_sql(large_sample, hourly_mean_sql))))
    assert len(forecast_pdf) == 4 * 24
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() <= 0.85 * (
        baseline - forecast_pdf.actual
    ).abs().sum()


def test_forecast_excludes_target_day_from_training(spark):
    history = [{"created": at(hours=hour), "type": "Reply"} for hour in range(48)]
    target_day_rows = [
        {"created": at(second, days=2), "type": tweet_type}
        for second in range(9)
        for tweet_type in ("Reply", "New")
    ]
    forecast_df = forecast_hourly_volume(
        make_df(spark, "tweet_types", history + target_day_rows), date(2024, 1, 3)
    )
    assert rows(forecast_df) == [
        ("Reply", at(days=2, hours=hour), 1.0, 0 if hour else 9) for hour in range(24)
    ]


def test_forecast_uses_full_history_and_weights_recent_days_higher(spark):
    def make_hourly_rows(tweet_type, days_ago, rows_per_hour):
        return [
            {"created": at(days=-day, hours=hour), "type": tweet_type}
            for day in days_ago
            for hour in range(24)
        ] * rows_per_hour

    history = (
        make_hourly_rows("Ended", range(34, 104), 1)
        + make_hourly_rows("Grown", range(21, 61), 1)
        + make_hourly_rows("Grown", range(1, 21), 2)
    )
    history += (
        make_hourly_rows("Resumed", range(31, 61), 3)
        + make_hourly_rows("Resumed", [1], 1)
        + make_hourly_rows("Resumed", [20_000], 1)
    )
    forecast_df = forecast_hourly_volume(
        make_df(spark, "tweet_types", history), date(2024, 1, 1)
    )
    assert set(rows(forecast_df, "type", "forecast")) == {
        ("Ended", 1.0),
        ("Grown", 2.0),
        ("Resumed", 3.0),
    }


def test_infer_country_predicts_rarest_class_and_enforces_max_countries(
    spark, tmp_path, monkeypatch
):
    indexed_codes = enumerate([*range(500), *range(501)])
    geotagged_posts = [
        make_status(
            i,
            author_id=5 * i + 1,
            lang=f"l{code // 500}",
            place={"country_code": f"C{code}"},
        )
        for i, code in indexed_codes
    ]
    statuses_df = make_df(
        spark,
        "statuses",
        [*geotagged_posts, make_status(-1, author_id=None, lang="l1")],
    )
    assert (
        infer_country(statuses_df, str(tmp_path / "model"))
        .where("id = -1")
        .first()
        .predicted
        == "C500"
    )
    monkeypatch.setattr(country, "MAX_COUNTRIES", 500)
    with pytest.raises(ValueError, match="country codes"):
        infer_country(statuses_df, str(tmp_path / "other"))


def test_warns_when_solver_does_not_converge(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(models, "MOST_ITERATIONS", 1)
    with pytest.warns(UserWarning, match="had not converged"):
        predictions.predict_retweeted(spark, awkward_data)


def test_discover_topics_handles_rare_words_and_text_without_spaces(spark):
    rng = random.Random(1)
    common_vocabularies = [
        [f"w{topic}x{word}" for word in range(20)] for topic in range(16)
    ]
    rare_words = [f"rare{word}" for word in range(6)]
    japanese_vocabularies = [
        ["かきくけ", "さしすせ", "たちつて"],
        ["なにぬね", "はひふへ", "まみむめ"],
    ]
    texts = [
        ("en", " ".join(rng.sample(words, 8)))
        for words in common_vocabularies
        for _ in range(150)
    ]
    texts += [("en", " ".join(rng.sample(rare_words, 4))) for _ in range(30)]
    texts += [
        ("ja", "".join(rng.sample(words, 3)))
        for words in japanese_vocabularies
        for _ in range(200)
    ]
    posts = [
        make_status(status_id, lang=lang, text=f"iPhone {text}")
        for status_id, (lang, text) in enumerate(texts)
    ]
    topic_rows = collect_records(discover_topics(make_df(spark, "statuses", posts)))
    assert Counter((row["language"], row["posts"]) for row in topic_rows) == {
        ("en", 150): 16,
        ("en", 30): 1,
        ("ja", 200): 2,
    }
    assert all(row["topic"] for row in topic_rows)
    assert [
        sorted(row["words"].split()) for row in topic_rows if row["topic"] == 17
    ] == [rare_words]


def test_discover_topics_separates_known_vocabularies_and_counts_every_post(spark):
    vocabularies = [
        words.split()
        for words in (
            "battery charge cable power",
            "camera photo lens zoom",
            "buy deal sale shop",
        )
    ]
    texts = [
        " ".join(["iPhone", *words[:skip_index], *words[skip_index + 1 :]])
        for words in vocabularies
        for skip_index in range(4)
    ] * 5
    posts = [
        make_status(status_id, text=text, lang=["en", "EN-gb"][status_id % 2])
        for status_id, text in enumerate(texts)
    ]
    edge_cases = [
        make_status(-1, text=None),
        make_status(-2, text="", lang=None),
        posts[0],
    ]
    topic_rows = collect_records(
        discover_topics(make_df(spark, "statuses", posts + edge_cases))
    )
    assert sorted(
        sorted(row["words"].split()) for row in topic_rows if row["topic"]
    ) == sorted(map(sorted, vocabularies))
    assert sorted((row["language"], row["posts"]) for row in topic_rows) == [
        ("en", 1),
        *[("en", 20)] * 3,
        ("und", 1),
    ]


def test_discover_topics_persists_no_pairs_and_shuffles_posts_only_for_large_vocabulary(
    spark, monkeypatch, request
):
    # Synthetic posts, including retweets that mix the topics evenly.
    rng = random.Random(2)
    vocabularies = [[f"w{topic}x{word}" for word in range(5)] for topic in range(3)]
    posts = [
        make_status(i, text=" ".join(rng.sample(vocabularies[i % 3], 4)))
        for i in range(90)
    ]
    posts += [
        make_status(-i, retweet_of=1, text=" ".join(map(rng.choice, vocabularies)))
        for i in range(1, 9)
    ]
    statuses_df = make_df(
        spark,
        "statuses",
        [*posts, make_status(100, text=None), make_status(101, text="alone")],
    )
    plans, original_save = {}, scratch.save

    def save_spy(df, purpose, **kwargs):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        assert "met" not in df.columns
        return original_save(df, purpose, **kwargs)

    monkeypatch.setattr(scratch, "save", save_spy)
    topic_rows = rows(discover_topics(statuses_df), "topic", "words", "posts")
    assert len(topic_rows) == 4 and sum(count for *_, count in topic_rows) == 100
    assert (
        plans["theme-words"].count("Exchange")
        == plans["theme-volumes"].count("Exchange")
        == 1
    )
    request.getfixturevalue("as_if_huge")
    assert rows(discover_topics(statuses_df), "topic", "words", "posts") == topic_rows
    assert "EvalPython" not in plans["theme-volumes"] and not any(
        "Broadcast" in plan for plan in plans.values()
    )


@pytest.mark.parametrize("at_once", [20, 10**6])
@pytest.mark.parametrize("reach", [0, 2, 8])
def test_batched_cooccurrence_counts_match_brute_force(
    spark, monkeypatch, reach, at_once
):
    rng = random.Random(4)
    nodes = [rng.randint(-(2**63), 2**63 - 1) for _ in range(30)]
    posts = [rng.sample(nodes, length) for length in [0, 1, 2, 5, 12, 30] * 10]
    pairs = (
        sorted((a, b))
        for post in posts
        for i, a in enumerate(post, 1)
        for b in post[i : i + reach]
    )
    expected = sorted(
        (*pair, count) for pair, count in Counter(map(tuple, pairs)).items()
    )
    monkeypatch.setattr(topics, "PAIRS_AT_ONCE", at_once)
    assert (
        rows(
            topics._count_cooccurrences(
                spark.createDataFrame(zip(posts), "nodes array<bigint>"), reach
            )
        )
        == expected
    )
