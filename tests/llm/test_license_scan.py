"""Tests for patience alignment and for license detection on verbatim notices, reworded notices and near misses."""

import random
from itertools import combinations

import pytest

from postpulse.llm import license_texts, queries
from postpulse.llm.license_scan import scan_licenses
from postpulse.llm.license_texts import TEMPLATES, Template
from postpulse.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    make_text,
    read,
    table,
    with_clashing_columns,
)
from tests.support import rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan(spark, texts):
    return scan_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()


def test_longest_increasing_subsequence_matches_brute_force():
    for seed in range(100):
        values = random.Random(seed).sample(range(20), seed % 10)
        actual = [
            value
            for _, value in longest_increasing_subsequence(list(enumerate(values)))
        ]
        increasing = [
            list(c)
            for n in range(len(values) + 1)
            for c in combinations(values, n)
            if list(c) == sorted(c)
        ]
        assert actual in increasing and len(actual) == len(increasing[-1])


def test_alignment_pairs_equal_words_in_order():
    for seed in range(200):
        left = make_text(seed, 40).split()
        right = make_text(seed + 0.5, 15).split() + left[::-1][: seed % 40]
        pairs = align(left, right)
        assert all(left[i] == right[j] for i, j in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_aligns_repeated_words_between_anchors():
    assert align(
        "A p the q B r the s C".split(), "z A x the y B x the y C".split()
    ) == [
        (0, 1),
        (2, 3),
        (4, 5),
        (6, 7),
        (8, 9),
    ]


def test_query_matches_substring_search_without_shuffle(spark, sample):
    result = queries.document_licenses(spark, sample)
    actual = {
        row.doc_id: {match.license for match in row.matches} for row in result.collect()
    }
    docs = read(sample, "documents")
    assert actual == {
        doc["doc_id"]: {NOTICES[line] for line in NOTICES if line in doc["text"]}
        for doc in docs
    }
    assert "Exchange" not in get_executed_plan(result)


def test_uniquely_identifies_and_locates_every_template(spark):
    texts = [
        f"😀 {make_text(i)}\n{template.text}\n{make_text(-i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template, text, row in zip(TEMPLATES, texts, scan(spark, texts), strict=True):
        (match,) = row.matches
        assert (row.license, row.category, row.coverage) == (
            template.license,
            template.category,
            1.0,
        )
        assert text[match.start : match.end] == template.text.rstrip(".")


def test_matches_reworded_licenses_but_not_mentions(spark):
    words = license_texts.MIT.upper().split()
    reworded = "\n * ".join(
        "ACME tool" if i % 9 == 8 else word for i, word in enumerate(words)
    )
    scattered = " ".join(
        f"{word} {make_text(word, 5)}"
        for word in "Released under the MIT License".split()
    )
    mentions = [
        "She has a driving license and studies at MIT.",
        "Apache 2.0 flew.",
        "We reserved all the rights.",
    ]
    results = scan(
        spark,
        [
            reworded,
            "licensed under the MIT license",
            " ".join(words[:40]),
            scattered,
            *mentions,
        ],
    )
    assert [row.license for row in results] == ["MIT", "MIT", *[None] * 5]
    assert 0.85 < results[0].coverage < 0.92 and results[1].coverage == 0.8


def test_most_restrictive_license_grant_takes_precedence(spark):
    multi_license, reserved = scan(
        spark, [" ".join(NOTICES), f"All rights reserved. {license_texts.BSD_3_CLAUSE}"]
    )
    assert [match.license for match in multi_license.matches] == list(NOTICES.values())
    assert (multi_license.license, reserved.license) == ("CC-BY-NC-4.0", "BSD-3-Clause")


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    data = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, make_text(1, 200_000) + " All rights reserved." * 500),
    ]
    docs = with_clashing_columns(table(spark, "documents", data))
    result = scan_licenses(docs).selectExpr("doc_id", "license", "size(matches)")
    assert rows(result) == [
        (None, None, 0),
        (1, None, 0),
        (1, None, 0),
        (2, "All-Rights-Reserved", 500),
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(docs, [Template("Own", "permissive", "absent", "Use it freely")])
