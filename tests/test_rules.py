"""Test edge cases of row-level rules. All texts and payloads, including malformed ones, are synthetic."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from postpulse.functions.numbers import percentage
from postpulse.functions.text import (
    content_words,
    hashtags,
    mentions_any,
    platform,
    unspaced_triples,
)
from postpulse.functions.times import parse_iso
from postpulse.operators.categories import tweet_types, tweets_of_type, with_types
from postpulse.operators.keywords import match_keywords
from postpulse.operators.log_health import profile_payload_fields
from postpulse.operators.statuses import flatten_statuses, track_keywords
from postpulse.operators.wire import decode_tweets
from postpulse.schemas import TYPE_ORDER
from tests.support import (
    make_source_anchor,
    at,
    make_df,
    make_message,
    collect_records,
    rows,
    make_status,
    make_tweet,
)


def assert_maps_to(spark, column_fn, expected):
    """Assert that a column function maps each text to its expected value."""
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert {
        row["text"]: row["out"]
        for row in collect_records(texts_df.withColumn("out", column_fn(col("text"))))
    } == expected


def test_platform_extracts_anchor_text_verbatim(spark):
    expected = {
        make_source_anchor("R&amp;D "): "R&amp;D ",
        "<a href>A</a> <a href>B</a>": "A</a> <a href>B",
        None: None,
    }
    unmatched = [
        "web",
        '<A HREF="u">X</A>',
        '<a rel="x" href="u">X</a>',
        make_source_anchor("two\nlines"),
    ]
    assert_maps_to(spark, platform, expected | dict.fromkeys(unmatched, ""))


def test_mentions_any_matches_whole_words_ignoring_ascii_case(spark):
    matches = ["#IPHONE!", "iphones iphone", "😀iPhone😀", "「iPhone」", "a.b", "Été"]
    non_matches = [
        "iphones",
        "my_iphone",
        "ぬiPhone",
        "𝐀iphone",
        "iphone²",
        "İphone",
        "axb",
        "été",
        "",
    ]
    expected = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert_maps_to(
        spark, lambda text: mentions_any(text, ["iPhone", "a.b", "Été"]), expected
    )


@pytest.mark.parametrize("terms", [["iPhone", "a a", "++", "Été"], ["", " ", None]])
def test_match_keywords_matches_whole_words_ignoring_ascii_case(spark, any_size, terms):
    texts = ["#IPHONE!", "𝐀iphone iphone²", "aa a a", "c++", "+++", "été", "ÉTé", None]
    statuses_df = make_df(
        spark,
        "statuses",
        [make_status(status_id, text=text) for status_id, text in enumerate(texts)] * 2,
    )
    terms_df = make_df(
        spark,
        "track_terms",
        [{"term_id": term_id, "term": term} for term_id, term in enumerate(terms)],
    )
    expected = (
        [(0, 0), (2, 1), (4, 2), (6, 3)]
        if terms[0]
        else [(status_id, None) for status_id in range(len(texts))]
    )
    assert rows(match_keywords(statuses_df, terms_df), "id", "term_id") == expected


def test_match_keywords_agrees_with_keyword_filter_on_newer_unicode_letters(
    spark, any_size
):
    texts = [
        text
        for code_point in (0x870, 0x31350, 0x1D400)
        for text in (f"iphone{chr(code_point)}", f"{chr(code_point)}iphone")
    ]
    statuses_df = make_df(
        spark,
        "statuses",
        [make_status(status_id, text=text) for status_id, text in enumerate(texts)],
    )
    matches_df = match_keywords(
        statuses_df, make_df(spark, "track_terms", [{"term_id": 1, "term": "iPhone"}])
    )
    assert rows(matches_df, "id") == rows(track_keywords(statuses_df, ["iPhone"]), "id")


def test_numeric_literal_in_string_field_is_decoded_verbatim(spark):
    literals = [
        "1.50",
        "100000000.0",
        "1e400",
        "-1E+400",
        "-0",
        "0.1234567890123456789012",
        "12",
        "2.5e-3",
    ]
    payload_template = '{"source":"a \\"text\\":7.70 \\\\","x":{"text":-9.90},"text" : %s ,"user":"1.5","tweetId":1}'
    messages_df = make_df(
        spark,
        "topic_messages",
        [
            make_message(offset, payload_template % literal)
            for offset, literal in enumerate(literals)
        ],
    )
    decoded = rows(
        decode_tweets(messages_df), "msg_offset", "tweet_text", "user", "tweet_id"
    )
    assert decoded == [
        (offset, literal, "1.5", 1) for offset, literal in enumerate(literals)
    ]


def test_keyword_filter_keeps_all_rows_for_blank_keywords_and_rejects_bare_string(
    spark,
):
    statuses_df = make_df(spark, "statuses", [make_status(1, text=None)])
    assert track_keywords(statuses_df, [" "]).count() == 1
    with pytest.raises(TypeError):
        track_keywords(statuses_df, "iPhone")


def test_hashtags_are_lowercased_and_deduplicated(spark):
    assert_maps_to(
        spark,
        lambda _: hashtags("text"),
        {"a#É_1#b ##é_1 # #😀": ["é_1", "b"], "none": None},
    )


def test_tokenization_excludes_urls_mentions_and_html_entities(spark):
    text = "RT @some_one: Great, great café😀 &lt;3 https://a.example/x?y #Top"
    assert_maps_to(
        spark,
        content_words,
        {text: ["rt", "great", "café", "😀", "3", "top"], None: []},
    )
    assert_maps_to(
        spark,
        unspaced_triples,
        {"ぬゆくた ぬゆ": ["ぬゆく", "ゆくた"], "привет": [], None: []},
    )


def test_parse_iso_parses_valid_timestamps_and_returns_null_otherwise(spark):
    valid = {
        "2024-01-01T00:00:01.123456789": at(1.123456),
        "2024-01-01T00:01": at(60),
        "2024-01-01T00:01Z": at(60),
        "2024-01-01T01:00:02+01:00": at(2),
        "2024-01-01T01:00+01": at(0),
    }
    invalid = [
        "2024",
        "2024-01-01",
        "2024-13-01T00:00",
        "2024-01-01T00:00:00\n",
        "1704067200",
        "soon",
        "",
        None,
    ]
    assert_maps_to(spark, parse_iso, valid | dict.fromkeys(invalid))


def test_percentage_rounds_half_up(spark):
    df = spark.createDataFrame([(29, 2000), (1, 3), (0, 0)], "part long, total long")
    assert rows(df.select(percentage(df.part, df.total))) == [(None,), (1.5,), (33.3,)]


def test_single_pass_labelling_matches_per_type_filters(spark):
    cases = list(product([True, False, None], [5, -1, None], [5, -1, None]))
    field_overrides = [
        dict(zip(("is_retweeted", "reply_user_id", "quoted_status_id"), case))
        for case in cases
    ]
    tweets_df = make_df(
        spark,
        "tweets",
        [
            make_tweet(i, at(i), **overrides)
            for i, overrides in enumerate(field_overrides)
        ],
    )
    filtered_rows = [
        row for label in TYPE_ORDER for row in rows(tweets_of_type(tweets_df, label))
    ]
    assert rows(tweet_types(tweets_df)) == sorted(filtered_rows)

    def get_regular_tweet_cases(exclusive):
        regular_df = with_types(tweets_df, exclusive).filter("type = 'Regular tweet'")
        return [cases[tweet_id] for (tweet_id,) in rows(regular_df, "tweet_id")]

    assert get_regular_tweet_cases(exclusive=False) == [
        case for case in cases if case[0] is False or -1 in case
    ]
    assert get_regular_tweet_cases(exclusive=True) == [(False, -1, -1)]


def test_flatten_statuses_uses_current_time_without_clock_column(spark):
    assert rows(
        flatten_statuses(make_df(spark, "statuses", [make_status(1)]), clock=None),
        "created",
    )[0][0] > at(days=365)


def test_decode_tweets_reports_rejection_reasons(spark):
    created_field = '"created":"2024-01-01T00:00"'
    valid_json = f'{{"tweetId":9223372036854775807,{created_field}}}'
    payloads_by_reason = {
        None: [
            valid_json,
            f' {{"isRetweet":"yes","user":7,"tweetId":1,{created_field}}} ',
        ],
        "empty": [None, "", "  "],
        "malformed": [
            valid_json[:-1],
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
            "null",
            "17",
        ],
        "bad_id": [
            "{}",
            *(
                f"{{{id_field},{created_field}}}"
                for id_field in ('"tweetid":1', '"tweetId":"1"', '"tweetId":1.0')
            ),
        ],
        "bad_created": ['{"tweetId":1}', '{"tweetId":1,"created":1704067200}'],
    }
    payloads_by_reason["bad_id"].append(valid_json.replace("807", "808"))
    payloads_by_reason["malformed"].append(valid_json + '],"closed":true}')
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    messages_df = make_df(
        spark,
        "topic_messages",
        [make_message(offset, payload) for offset, payload in enumerate(expected)],
    )
    assert dict(rows(decode_tweets(messages_df), "msg_value", "reason")) == expected


def test_field_profile_treats_json_like_strings_as_strings(spark):
    valid = [
        r'{"a1" : "12", "b":"\":{", "c":{"d":"x"}, "e":["x",10], "f":-10.50e12, "g":1, "g":null}',
        '{"a1":true}',
    ]
    malformed = ['{"x":01}', r'{"x":"\q"}', '{"x":"a\nb"}', '{"x":"cut', '{"x":"a""b"}']
    messages_df = make_df(
        spark,
        "topic_messages",
        [
            make_message(offset, payload)
            for offset, payload in enumerate(valid + malformed)
        ],
    )
    expected_types = (
        "a1 boolean, a1 string, b string, c object, e array, f number, g null"
    )
    assert rows(profile_payload_fields(messages_df), "field", "kind") == [
        tuple(pair.split()) for pair in expected_types.split(",")
    ]
