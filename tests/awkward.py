"""A small random edge-case dataset with ties, nulls, duplicates, cycles, hot keys and boundary values.

All data, including the malformed payloads, is synthetic.
"""

import random
from datetime import timedelta

from postpulse.schemas import TYPE_ORDER
from tests.support import (
    make_source_anchor,
    at,
    feed_line,
    make_message,
    make_feed_lines,
    make_payload,
    make_status,
    make_tweet,
)

LARGE_ID = 2**62
ACCOUNTS = [7] * 6 + [-5, -1, 0, 1, 2, 3, 10, 15, LARGE_ID + 1, LARGE_ID + 2, None]
LANGUAGES = ["en", "en", "en", "EN", "ja", "en-gb", "", None]
COUNTRIES = ["US", "US", "us", "DE", "none", "", None]
NAMES = ["Ann", "ann", " Ann", "Bö 😀", 'Quo"te\\', "", None]
SOURCES = [
    make_source_anchor(name)
    for name in ["Phone"] * 4
    + ["phone", "Web", "R&amp;D", "ぬゆ 🐦", "Ｚ", "", "Two\nLines"]
]
SOURCES += [make_source_anchor("A") + " " + make_source_anchor("B"), "web", "", None]
WORDS = "iPhone iPhone #IPHONE! iphones my_iphone 𝐀iphone #a #A #b #É #é #z_9#a #𝐀 #".split()
WORDS += "c++ xc++ os7.1 os7x1 😀 Ébrulo ébrulo".split()
WORDS += ["two words", "two  words", "a/b\\c", '"', "\n", "\t"]
TERMS = [
    "iPhone",
    " IPHONE ",
    "c++",
    "os7.1",
    "two words",
    "#a",
    "😀",
    "Ébrulo",
    "a/b\\c",
    "unused",
    "",
    "  ",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "plain text",
    "[1,2]",
    "{}",
    "17",
    '{"id":1,"tweetId":1,"text":"cut o',
]


def _random_boundary_time(choice):
    """Return a time near a day, cutoff or lookback boundary, using offsets that cause ties and hit job thresholds."""
    origin = choice(
        [
            at(0),
            at(days=2),
            at(days=2, hours=12),
            at(days=4, minutes=-1),
            at(days=4, minutes=-1),
        ]
    )
    seconds = choice([0, 0, 0, 10, 60, 70, -300, -1800, -3600, -3660, -7200])
    return origin + timedelta(
        seconds=seconds, microseconds=choice([0, 0, 0, 1, -1, 999, 1000])
    )


def _text(choice):
    return choice(
        [None, ""] + [" ".join(choice(WORDS) for _ in range(choice(range(1, 9))))] * 20
    )


def _random_statuses(choice, ids):
    deliveries = {}
    for _ in range(2 * len(ids)):
        status_id = choice(ids + [ids[0]] * 30)
        received_at = _random_boundary_time(choice)
        deliveries[status_id, received_at] = make_status(
            status_id,
            received_at,
            author_id=choice(ACCOUNTS),
            user=choice(
                [None]
                + [
                    {
                        "name": choice(NAMES),
                        "followers_count": choice([None, 0, 5, 900]),
                    }
                ]
                * 9
            ),
            retweeted_status=choice(
                [None] * 5
                + [{"id": None}, {"id": choice(ids[:9])}, {"id": ids[1]}, {"id": 99999}]
            ),
            in_reply_to_status_id=choice(
                [None, 99999, ids[2], choice(ids), choice(ids[:20]), choice(ids[:20])]
            ),
            in_reply_to_user_id=choice(ACCOUNTS),
            quoted_status_id=choice([None, None, -1, choice(ids)]),
            place=choice([None, {"country_code": choice(COUNTRIES)}]),
            source=choice(SOURCES),
            text=_text(choice),
            lang=choice(LANGUAGES),
            posted_at=choice(
                [None, received_at - timedelta(minutes=17)]
                + [_random_boundary_time(choice)] * 6
            ),
        )
    return [row for row in deliveries.values() for _ in range(choice([1, 1, 1, 2]))]


def _random_tweet(choice, tweet_id, ids):
    return make_tweet(
        tweet_id,
        choice([None] + [_random_boundary_time(choice)] * 15),
        user=choice(NAMES),
        is_retweeted=choice([True, False, None]),
        reply_user_id=choice(ACCOUNTS + [-1] * 9),
        quoted_status_id=choice(
            [
                None,
                -1,
                -1,
                -1,
                99999,
                tweet_id,
                ids[3],
                choice(ids),
                choice(ids),
                choice(ids),
            ]
        ),
        country_code=choice(COUNTRIES),
        source=choice(SOURCES),
        tweet_text=_text(choice),
        language=choice(LANGUAGES),
    )


def _maybe_corrupt(choice, payload, field_names):
    """Return the payload, occasionally replacing it with garbage, mistyping a field or adding extra characters."""
    name = choice(field_names)
    mistyped = payload.replace(
        f'"{name}":',
        f'"{name}":{choice(["1.5", "[1]", chr(34) + "12" + chr(34)])},"moved":',
        1,
    )
    return choice(
        [payload] * 12
        + [
            mistyped,
            mistyped,
            choice(MALFORMED_PAYLOADS),
            payload + " x",
            f" {payload} ",
        ]
    )


def tables(seed):
    """Generate the rows of every table in the dataset, keyed by table name."""
    choice = random.Random(seed).choice
    ids = [*range(-2, 150), *range(LARGE_ID, LARGE_ID + 50)]
    statuses = _random_statuses(choice, ids)

    messages = []
    for partition, count in {0: 200, 1: 60, 5: 1}.items():
        offset = 65_500
        for _ in range(count):
            offset += choice([1] * 8 + [2, 70_000])
            value = make_payload(
                _random_tweet(choice, choice(ids[100:] + [ids[100]] * 40), ids)
            )
            value = _maybe_corrupt(
                choice,
                value,
                ["tweetId", "isRetweet", "replyUserId", "quotedStatusId", "created"],
            )
            messages.append(
                make_message(
                    offset,
                    value,
                    partition,
                    _random_boundary_time(choice),
                    choice(["a", "A", None]),
                )
            )

    typed_fields = ["id", "place", "quoted_status_id", "received_at"]
    lines = [
        _maybe_corrupt(choice, feed_line(row), typed_fields) for row in statuses[:150]
    ]
    lines += [
        feed_line({"delete": {"status": {"id": choice([*ids, 99999, "3", None])}}})
        for _ in range(40)
    ]
    lines += [
        '{"limit":{"track":3}}',
        '{"limit":3}',
        '{"delete":{}}',
        '{"\\u0064elete":{"status":{"id":4}}}',
    ]

    def make_time_series(column, values):
        times = (_random_boundary_time(choice) for _ in range(400))
        pairs = {
            (time.replace(microsecond=time.microsecond // 1000 * 1000), choice(values))
            for time in times
        }
        return [{"created": created, column: value} for created, value in sorted(pairs)]

    return {
        "statuses": statuses,
        "feed_lines": make_feed_lines(lines),
        "topic_messages": messages,
        "tweets": [_random_tweet(choice, tweet_id, ids) for tweet_id in ids[:170]],
        "tweet_types": make_time_series("type", [*TYPE_ORDER, "retweet"]),
        "platform_types": make_time_series(
            "platform", ["Phone"] * 40 + ["phone", "Web", "", "Rare"]
        ),
        "languages": make_time_series("language", ["en"] * 60 + ["EN", "ja", ""]),
        "track_terms": [
            {"term_id": term_id, "term": term} for term_id, term in enumerate(TERMS)
        ],
        "status_labels": [
            {
                "status_id": i,
                "sentiment": choice(["negative", "positive", "Neutral", None]),
            }
            for i in ids
        ],
        "author_labels": [
            {"author_id": i, "automated": choice([True, False, None])}
            for i in (-5, 0, 1, 2, 3, 7, 404)
        ],
    }
