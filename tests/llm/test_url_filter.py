"""Test URL rules against a reference implementation and boosted trees on held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from postpulse.llm import queries, url_filter
from postpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    label_by_words,
    lexical_features,
)
from tests.llm.corpus import (
    get_executed_plan,
    make_text,
    read,
    table,
    with_clashing_columns,
)
from tests.support import rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://EXAMPLE.com/en/",
    "http://example.com/EN/",
    "https://a.www.example.com/en/x?y=/z#w",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://com/",
    "http://É.net/fr/\nx",
    "http://a.net?/es/",
    "x?u=http://a.net/es/://b",
    "http://a.org/" + "long/" * 50_000,
]


def by_rules(url):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url).groups()
        if "://" in (url or "")
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in queries.URL_RULES
        if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def make_labelled_urls(seed, count):
    rng = random.Random(seed)
    for index in range(count):
        name = make_text(rng.random(), 2).replace(" ", "")
        slug = make_text(rng.random(), 3).replace(" ", "-")
        blocked_urls = [
            f"http://{rng.getrandbits(48):x}.example/{slug}",
            f"https://{name}.example/{slug}?"
            + "&".join(f"p{i}={rng.randrange(99)}" for i in range(5)),
            f"https://{name}.invalid/{slug}",
            f"https://{name}.example/{slug}.exe",
        ]
        allowed_url = (
            f"https://{name}.example/{slug}{rng.choice(['', '/', '.htm', '?page=2'])}"
        )
        yield (
            (rng.choice(blocked_urls), True) if index % 3 == 0 else (allowed_url, False)
        )


def test_query_applies_rules_and_blocks_unwanted_hosts_without_udfs_or_shuffle(
    spark, sample
):
    result = queries.url_verdicts(spark, sample)
    expected = []
    for page in read(sample, "pages"):
        host, path, rule, verdict = by_rules(page["url"])
        model_verdict = (
            ALLOW
            if set(re.split("[.-]", host)).isdisjoint(url_filter.BLOCKLIST_WORDS)
            else BLOCK
        )
        expected.append((page["page_id"], host, path, rule, verdict or model_verdict))
    assert rows(result, "page_id", "host", "path", "rule", "verdict") == sorted(
        expected
    )
    assert not re.search("Python|Arrow|UDF|hashpartitioning", get_executed_plan(result))


def test_gbt_classifies_held_out_urls_and_sql_scores_match_fitted_model(
    spark, monkeypatch
):
    mllib_scores, original_fit = [], GBTClassifier.fit

    def fit_and_score(classifier, train_df):
        fitted = original_fit(classifier, train_df)
        mllib_scores.extend(
            p
            for (p,) in fitted.transform(train_df)
            .select(vector_to_array("probability")[1])
            .collect()
        )
        return fitted

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_score)
    train_rows = list(make_labelled_urls(1, 900))
    test_rows = list(make_labelled_urls(2, 600))
    model = UrlModel.fit(
        table(
            spark,
            LABELLED_URL_SCHEMA,
            [*train_rows, (None, True), ("http://a.example/", None)],
        )
    )
    predictions = classify_urls(
        table(spark, "pages", enumerate(url for url, _ in train_rows + test_rows)),
        model,
    )
    _, verdicts, probabilities = zip(
        *rows(predictions, "page_id", "verdict", "block_probability")
    )
    assert sorted(probabilities[:900]) == pytest.approx(sorted(mllib_scores))
    assert (
        sum(
            (verdict == BLOCK) == is_blocked
            for verdict, (_, is_blocked) in zip(verdicts[900:], test_rows)
        )
        >= 0.98 * 600
    )


def test_training_sample_is_capped_at_max_examples(spark):
    model = UrlModel.fit(
        table(spark, LABELLED_URL_SCHEMA, make_labelled_urls(1, 600), partitions=4),
        max_examples=50,
        trees=1,
    )
    assert (
        model.suffixes.filter("kind = 'host_suffix'").agg(F.sum("seen")).first()[0]
        == 50
    )


def test_lexical_features_compute_entropy_and_counts(spark):
    url = "http://a-1.example/x/%2F/?p=1&q=22"
    schema = "url string, host string, path string, query string"
    url_parts = table(spark, schema, [(url, "a-1.example", "/x/%2F/", "p=1&q=22")])
    features = url_parts.withColumns(lexical_features()).first()
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert features.url_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert (
        features.path_depth,
        features.parameters,
        features.escapes,
        features.host_hyphens,
    ) == (2, 2, 1, 1)
    assert features.url_digit_ratio == 5 / len(url)


@pytest.mark.parametrize(
    ("examples", "otherwise"), [([], ALLOW), ([("http://a.example/", True)], BLOCK)]
)
def test_classifies_edge_case_and_duplicate_urls_with_empty_or_single_class_training_set(
    spark, examples, otherwise
):
    model = UrlModel.fit(table(spark, LABELLED_URL_SCHEMA, examples))
    pages = with_clashing_columns(
        table(spark, "pages", [(None, url) for url in EDGE_CASE_URLS * 2])
    )
    expected = Counter(
        (*parts, verdict or otherwise)
        for *parts, verdict in map(by_rules, EDGE_CASE_URLS * 2)
    )
    assert (
        Counter(
            rows(
                classify_urls(pages, model, queries.URL_RULES),
                "host",
                "path",
                "rule",
                "verdict",
            )
        )
        == expected
    )
    assert rows(classify_urls(pages.limit(0), model)) == []


def test_model_trains_on_edge_case_urls_and_longer_host_breaks_rule_tie(spark):
    pages = table(
        spark,
        "pages",
        enumerate(["http://a.org/b/", "http://casino.example/", *EDGE_CASE_URLS]),
    )
    model = UrlModel.fit(label_by_words(with_clashing_columns(pages)), trees=2)
    rules = [Rule(BLOCK, "org", "/b/"), Rule(ALLOW, "a.org")]
    predictions = rows(classify_urls(pages, model, rules), "page_id", "rule", "verdict")
    assert predictions[0] == (0, "a.org/", ALLOW) and {
        verdict for *_, verdict in predictions
    } <= {ALLOW, BLOCK}
