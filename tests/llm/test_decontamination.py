"""Tests for BM25 retrieval against exhaustive scoring, and for detecting full, partial and edited benchmark items."""

import math
import re
from collections import Counter

import pytest

from postpulse.llm import bm25, decontamination, queries
from postpulse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    make_text,
    read,
    table,
    with_clashing_columns,
)
from tests.support import rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = make_text("question", 30)
ANSWER = make_text("answer", 20)
ESSAY = make_text("essay", 700)


def collect_leaks(docs, items, *match_args):
    results = find_contamination(docs, items, *match_args).collect()
    assert all(row.contaminated == bool(row.leaks) for row in results)
    return {
        row.doc_id: [
            (x.item_id, x.question_overlap, x.answer_overlap) for x in row.leaks
        ]
        for row in results
    }


def test_block_max_wand_matches_exhaustive_bm25(spark, any_size):
    entries = [Counter(make_text(i, 3 + i % 30).split()) for i in range(400)]
    doc_freq = Counter(term for entry in entries for term in entry)
    avg_length = sum(e.total() for e in entries) / 400

    def score(query, entry):
        return sum(
            math.log(1 + (400 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (
                entry[term]
                * 2.2
                / (entry[term] + 1.2 * (0.25 + 0.75 * entry.total() / avg_length))
            )
            for term in query & entry.keys()
        )

    data = [(0, 7 * i, list(entry.elements())) for i, entry in enumerate(entries)]
    impacts = bm25.impacts(
        table(spark, "shard int, entry bigint, terms array<string>", data, partitions=3)
    )
    index = bm25.build_posting_lists(impacts).select(
        "term", "bound", "entries", "impacts", "block_bounds"
    )
    postings = {term: rest for term, *rest in index.collect()}
    assert max(len(blocks) for *_, blocks in postings.values()) > 3
    for seed in range(60):
        query, threshold = (
            set(make_text(seed, 5 + 4 * seed).split()),
            (0.1, 0.3, 0.6)[seed % 3],
        )
        scores = {
            7 * i: score(query, entry) / score(entry.keys(), entry)
            for i, entry in enumerate(entries)
        }
        actual = dict(
            bm25.block_max_wand(
                (
                    bm25.PostingCursor(*postings[term])
                    for term in query & postings.keys()
                ),
                threshold,
            )
        )
        assert actual == pytest.approx(
            {entry: value for entry, value in scores.items() if value >= threshold}
        )


def test_query_finds_exactly_the_documents_containing_benchmark_items(spark, sample):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"\w+", text.casefold())))

    items = {
        item["item_id"]: normalize(item["text"]) for item in read(sample, "benchmark")
    }
    texts = {doc["doc_id"]: normalize(doc["text"]) for doc in read(sample, "documents")}
    expected = {
        doc_id: [item for item in sorted(items) if items[item] in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_leaks(spark, sample)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("term_words", "shard_words"), [(3, 10**6), (1, 10**6), (3, 300)]
)
def test_detects_full_partial_and_edited_items_at_any_offset(
    spark, monkeypatch, term_words, shard_words
):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard_words)
    edited = " ".join(
        "other" if i % 10 == 5 else word
        for i, word in enumerate(f"{QUESTION} {ANSWER}".split())
    )
    leaks_by_text = {
        f"{QUESTION.upper()}?\n“{ANSWER.replace(' ', ', ')}”": [(1, 1.0, 1.0)],
        QUESTION: [(1, 1.0, 0.0)],
        ANSWER: [(1, 0.0, 1.0)],
        edited: [(1, 0.9, 0.9)],
        ESSAY: [(2, 1.0, 0.0)],
        "問題：日本で一番高い山は何ですか。富士山です": [(3, 1.0, 1.0)],
        " ".join(reversed(f"{QUESTION} {ANSWER}".split())): [],
        " ".join(QUESTION.split()[:14]): [],
    }
    cases = [
        (f"{make_text(n, n)} x {text} x", leaks)
        for n in range(0, 140, 7)
        for text, leaks in leaks_by_text.items()
    ]
    docs = make_documents(spark, [text for text, _ in cases])
    config = MatchConfig(term_words=term_words)
    items = table(
        spark,
        ITEMS_SCHEMA,
        [
            (1, QUESTION, ANSWER),
            (2, ESSAY),
            (3, "日本で一番高い山は何ですか", "富士山"),
        ],
    )
    assert collect_leaks(docs, items, config) == {
        doc_id: leaks for doc_id, (_, leaks) in enumerate(cases)
    }
    clean_ids = [(doc_id,) for doc_id, (_, leaks) in enumerate(cases) if not leaks]
    assert rows(drop_contaminated(docs, items, config), "doc_id") == clean_ids


def test_detects_short_answer_without_its_long_question(spark):
    items = table(
        spark,
        ITEMS_SCHEMA,
        [(1, make_text("long question", 55), make_text("short answer", 8))],
    )
    assert collect_leaks(
        make_documents(spark, [f"{make_text(1)} {make_text('short answer', 8)}"]), items
    ) == {0: [(1, 0.0, 1.0)]}


def test_handles_edge_case_documents_and_items(spark):
    data = [
        (None, QUESTION),
        (1, None),
        (2, ""),
        (3, "yes"),
        (3, QUESTION),
        (4, f"{make_text(1, 200_000)} {QUESTION}"),
    ]
    docs = with_clashing_columns(table(spark, "documents", data))
    item_rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "", ""),
        (4, "yes"),
        (None, make_text(1, 20)),
    ]
    items = with_clashing_columns(table(spark, ITEMS_SCHEMA, item_rows))
    hit = [(1, 1.0, 0.0)]
    assert collect_leaks(docs, items) == {None: hit, 1: [], 2: [], 3: hit, 4: hit}
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and rows(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "yes"),
    ]
    assert "hashpartitioning" not in get_executed_plan(clean_df)
    assert (
        not any(collect_leaks(docs, items.limit(0)).values())
        and collect_leaks(docs.limit(0), items) == {}
    )
