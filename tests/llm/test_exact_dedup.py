"""Tests for exact deduplication with hot keys, hash collisions and edge-case rows."""

import pytest
from pyspark.sql.functions import length

from postpulse.llm import queries
from postpulse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from postpulse.llm.tables import load
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, rows

LONG_TEXT = "word " * 300_000
TEXTS = [
    *["hot", "HOT", "cold"] * 100,
    "hot ",
    None,
    "",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "a",
    *map(str, range(30)),
]


def test_query_matches_reference_sql_without_python_udfs(spark, sample):
    result = queries.exact_copies(spark, sample)
    assert_rows_equal(
        result, run_sql(load(spark, sample, "documents"), queries.EXACT_COPIES_SQL)
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


@pytest.mark.parametrize("digest", [sha256, length], ids=["strong", "clashing"])
def test_deduplicates_on_full_text_despite_hash_collisions(spark, any_size, digest):
    docs = make_documents(spark, TEXTS, partitions=5)
    columns = ("doc_id", "keep_id", "group_size", "kept")
    expected = rows(run_sql(docs, queries.EXACT_COPIES_SQL), *columns)
    assert rows(exact_duplicates(docs, digest), *columns) == expected
    deduped_df = drop_exact_duplicates(docs, digest)
    assert rows(deduped_df, "doc_id", "text") == [
        (row[0], TEXTS[row[0]]) for row in expected if row[3]
    ]
    assert "salt" in get_executed_plan(deduped_df)


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    data = [
        (None, "a"),
        (1, "a", "de"),
        (1, "a", "en"),
        (1, "a", "en"),
        (1, "b"),
        (None, "c"),
        (2, ""),
        (3, None),
    ]
    docs = with_clashing_columns(table(spark, "documents", data, partitions=3))
    assert rows(exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 1, 4, False),
        (1, 1, 1, True),
        *[(1, 1, 4, True)] * 3,
        (2, 3, 2, False),
        (3, 3, 2, True),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text", "lang") == [
        (None, "c", None),
        (1, "a", "en"),
        (1, "b", None),
        (3, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(exact_duplicates(make_documents(spark, []))) == []
