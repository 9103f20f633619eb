"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounded copy counts."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest

from postpulse.llm import mixing, queries
from postpulse.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    read,
    table,
    with_clashing_columns,
)
from tests.support import collect_records, rows


def expected_targets(sizes):
    """Allocate all words by cyclic 5:2:1 weights, capping each source at 3x its size and redistributing the excess."""
    weights, capped = (
        dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
        ),
        {},
    )
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_mix_matches_targets(plan_rows, docs, tolerance):
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in docs}
    totals = Counter()
    for doc_id, _, source in docs:
        totals[source] += sizes[doc_id]
    assert sorted((row["doc_id"], row["size"]) for row in plan_rows) == sorted(
        sizes.items()
    )
    for source, target in expected_targets(totals).items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert all(
            row["source_size"] == totals[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(0 <= row["copies"] <= 3 for row in source_rows)
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=tolerance
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in source_rows
            if 1e-200 < row["rate"] < 2.999999
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_query_meets_targets_with_one_tilt_per_source_without_python_udfs(
    spark, sample
):
    result = queries.source_mix(spark, sample)
    plan_rows = collect_records(result)
    assert_mix_matches_targets(
        plan_rows,
        [
            (doc["doc_id"], doc["text"], doc["source"])
            for doc in read(sample, "documents")
        ],
        0.005,
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in plan_rows)
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_handles_skewed_tiny_empty_and_null_sources_deterministically(
    spark, any_size, monkeypatch
):
    monkeypatch.setattr(mixing, "LANE_DOCUMENTS", 100)
    rng = random.Random(3)
    sources = (
        ["B"] * 2
        + ["a"] * 40
        + ["hot"] * 600
        + ["ｚ"] * 30
        + ["😀"] * 90
        + [None] * 200
        + [""] * 50
    )
    docs = [
        (i, "w " * round(rng.lognormvariate(3, 1.2)), source)
        for i, source in enumerate(sources)
    ]
    docs += [
        (-1, None, "blank"),
        (-2, " \n", "blank"),
        (-3, "", "hot"),
        (-4, "w " * 20_000, "hot"),
    ]
    data = [(doc_id, text, None, source) for doc_id, text, source in docs]
    plan_df, rerun_df = (
        plan_mix(table(spark, "documents", data, partitions), cyclic_weights(5, 2, 1))
        for partitions in (1, 7)
    )
    assert_mix_matches_targets(collect_records(plan_df), docs, 0.01)
    assert rows(plan_df, "doc_id", "copies") == rows(rerun_df, "doc_id", "copies")


def test_source_downsampled_below_one_document_per_lane_meets_target(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "LANE_DOCUMENTS", 50)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'equal length' AS text", "'only' AS source"
    )
    plan_df = plan_mix(docs, cyclic_weights(1), share=0.005)
    assert sum(copies for (copies,) in rows(plan_df, "copies")) == pytest.approx(
        100, abs=5
    )


def test_mix_upsamples_full_rows_with_null_and_duplicate_ids_and_extra_columns(spark):
    upsampled_rows = [
        (None, "a b", None, "small"),
        (1, "c d", None, "small"),
        (1, "c d", None, "small"),
    ]
    dropped_rows = [
        (1, "c d", None, "unwanted"),
        (2, "w " * 200_000, None, None),
        (3, None, None, "small"),
    ]
    docs = with_clashing_columns(
        table(spark, "documents", upsampled_rows + dropped_rows)
    )
    mixed_df = mix_sources(docs, named_weights({"small": 1}))
    assert mixed_df.columns == docs.columns
    assert Counter(rows(mixed_df, "doc_id", "text", "lang", "source")) == Counter(
        upsampled_rows * 3
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(plan_mix(make_documents(spark, []), cyclic_weights(1))) == []
