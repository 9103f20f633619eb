"""Fuzz the parsers with mistyped and malformed JSON, using Python's parser as the reference. All data is synthetic."""

import json
import random
from collections import Counter

from postpulse.operators.feed import classify_lines, line_report, extract_deleted_ids
from postpulse.operators.log_health import profile_payload_fields
from postpulse.operators.wire import decode_tweets
from tests.support import (
    START,
    feed_line,
    make_df,
    make_message,
    make_feed_lines,
    make_payload,
    collect_records,
    rows,
    make_status,
    make_tweet,
)

MISTYPED_VALUES = [
    None,
    True,
    0,
    -7,
    2**63 - 1,
    2**63,
    1.5,
    1e22,
    "",
    "12",
    "true",
    'q"\\\n😀',
]
MISTYPED_VALUES += [[], [1, {"id": 2}], {}, {"id": "x"}]
JSON_TYPE_NAMES = {type(None): "null", bool: "boolean", int: "number", float: "number"}
JSON_TYPE_NAMES |= {str: "string", list: "array", dict: "object"}


def make_json_variants(*originals, count=3000):
    rng = random.Random(11)

    def mutate_fields(value):
        if not isinstance(value, dict):
            return value
        fields = [
            (
                name,
                (
                    rng.choice(MISTYPED_VALUES)
                    if rng.random() < 0.15
                    else mutate_fields(v)
                ),
            )
            for name, v in value.items()
        ]
        return dict(rng.sample(fields, len(fields) - (rng.random() < 0.2)))

    for _ in range(count):
        value = mutate_fields(json.loads(rng.choice(originals)))
        text = json.dumps(
            value,
            ensure_ascii=rng.random() < 0.5,
            separators=rng.choice([",:", (" , ", " : ")]),
        )
        pos = rng.choice(
            [
                index
                for index, character in enumerate(text + ",")
                if character in '{}[]",'
            ]
        )
        corrupted = [
            text[:pos],
            text[:pos] + text[pos + 1 :],
            text[:pos] + rng.choice('{}[]",\t') + text[pos:],
        ]
        yield rng.choice([text] * 6 + corrupted)


def get_typed_field(text, path, expected_type):
    """Return the value at a dotted path in a JSON string if it has the expected type, otherwise None."""
    try:
        value = json.loads(text)
    except ValueError:
        return None
    for name in path.split(".") if path else ():
        value = value.get(name) if isinstance(value, dict) else None
    return (
        value
        if type(value) is expected_type and (expected_type is not int or value < 2**63)
        else None
    )


def test_message_fields_are_decoded_independently(spark):
    texts = list(make_json_variants(make_payload(make_tweet(5, reply_user_id=6))))
    decoded = decode_tweets(
        make_df(
            spark,
            "topic_messages",
            [make_message(*entry) for entry in enumerate(texts)],
        )
    )
    for row in collect_records(decoded):
        text = row["msg_value"]
        assert (row["reason"] in ("empty", "malformed")) == (
            get_typed_field(text, "", dict) is None
        ), text
        assert row["tweet_id"] == get_typed_field(text, "tweetId", int), text
        assert row["is_retweeted"] == get_typed_field(text, "isRetweet", bool), text
        assert row["reply_user_id"] == get_typed_field(text, "replyUserId", int), text
        assert get_typed_field(text, "text", str) in (None, row["tweet_text"]), text
        assert row["created"] == (
            START
            if get_typed_field(text, "created", str) == "2024-01-01T00:00:00.000000"
            else None
        ), text


def test_feed_fields_are_parsed_independently_at_every_nesting_level(spark):
    post = make_status(
        5,
        retweet_of=4,
        user={"name": "Ann", "followers_count": 3},
        place={"country_code": "DE"},
    )
    texts = list(
        make_json_variants(
            feed_line(post),
            feed_line(post),
            '{"delete":{"status":{"id":9}}}',
            '{"limit":{"track":2}}',
        )
    )
    lines = make_df(spark, "feed_lines", make_feed_lines(texts))
    for row in collect_records(line_report(classify_lines(lines))):
        text = texts[row["line_id"]]
        if (
            get_typed_field(text, "id", int) is None
            or get_typed_field(text, "received_at", str)
            != "2024-01-01T00:00:00.000000Z"
        ):
            is_notice = (
                get_typed_field(text, "delete", dict) is not None
                or get_typed_field(text, "limit", dict) is not None
            )
            assert row["kind"] == (
                "notice" if is_notice else "bad" if text else "blank"
            ), text
            continue
        assert (row["kind"], row["id"]) == (
            "status",
            get_typed_field(text, "id", int),
        ), text
        assert row["retweeted_id"] == get_typed_field(
            text, "retweeted_status.id", int
        ), text
        assert get_typed_field(text, "user.name", str) in (None, row["user_name"]), text
        assert get_typed_field(text, "place.country_code", str) in (
            None,
            row["country_code"],
        ), text

    deleted_ids = [get_typed_field(text, "delete.status.id", int) for text in texts]
    assert rows(extract_deleted_ids(lines)) == sorted(
        (tweet_id,) for tweet_id in deleted_ids if tweet_id is not None
    )


def test_field_profile_counts_all_fields_of_valid_json_objects(spark):
    texts = list(make_json_variants(make_payload(make_tweet(5))))
    objects = [get_typed_field(text, "", dict) or {} for text in texts]
    expected = Counter(
        (name, JSON_TYPE_NAMES[type(value)])
        for obj in objects
        for name, value in obj.items()
    )
    profile = profile_payload_fields(
        make_df(
            spark,
            "topic_messages",
            [make_message(*entry) for entry in enumerate(texts)],
        )
    )
    assert {
        (name, json_type): count
        for name, json_type, count in rows(profile, "field", "kind", "messages")
    } == expected
