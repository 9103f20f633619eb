"""Tests for the corpus pipeline stages, run in sequence and individually on edge-case inputs."""

from collections import Counter

import pytest

import corpus_pipeline
from postpulse.llm import queries
from postpulse.llm.__main__ import main
from postpulse.llm.simhash import near_duplicates
from postpulse.llm.tables import load
from postpulse.sources import scratch
from tests.llm.corpus import make_text, read, table, with_clashing_columns
from tests.support import rows


def test_every_stage_takes_effect_without_modifying_retained_rows(spark, sample):
    docs = load(spark, sample, "documents")
    original = {row[0]: row for row in rows(docs)}
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            scratch.save(
                stage(spark, results[-1] if results else docs, sample), name
            ).rows
        )
        assert results[-1].columns == docs.columns and all(
            row == original[row[0]] for row in rows(results[-1])
        )
    high_quality, exact_deduped, near_deduped, decontaminated, mixed = (
        Counter(doc_id for (doc_id,) in rows(df, "doc_id")) for df in results
    )

    labels = read(sample, "labels")
    clean_ids = [
        label["doc_id"]
        for label in labels
        if (label["quality"], label["toxic"]) == (1, 0)
    ]
    junk_ids = [label["doc_id"] for label in labels if label["quality"] == 0]
    assert len(high_quality.keys() & clean_ids) >= 0.98 * len(clean_ids) and len(
        high_quality.keys() & junk_ids
    ) <= 0.05 * len(junk_ids)
    assert exact_deduped == Counter(
        {original[doc_id][1]: doc_id for doc_id in sorted(high_quality)}.values()
    )
    assert near_deduped == Counter(
        {
            component_id
            for (component_id,) in rows(near_duplicates(results[1]), "component_id")
        }
    )
    contaminated = Counter(
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample).collect()
        if row.contaminated
    )
    assert decontaminated == near_deduped - contaminated != near_deduped
    assert mixed.keys() < decontaminated.keys() and set(mixed.values()) == {1, 2, 3}

    pipeline_df = corpus_pipeline.run(spark, sample)
    assert rows(pipeline_df) == rows(results[-1])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in pipeline_df.inputFiles()
    )


def test_cli_saves_report(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr("postpulse.llm.__main__.build_session", lambda: spark)
    main(["exact_copies", sample, str(tmp_path / "report")])
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == rows(
        queries.exact_copies(spark, sample)
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.select_by_quality, [None, -4, -3, -3]),
        (corpus_pipeline.remove_exact_copies, [None, -4, -3, -1]),
        (corpus_pipeline.remove_near_copies, [None, -4, -3, -2]),
        (corpus_pipeline.remove_benchmark_leaks, [None, -4, -3, -3, -2, -1]),
        (corpus_pipeline.mix_to_weights, [None, -4, -3, -3]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample, stage, expected):
    data = [
        (None, make_text(1)),
        (-1, None),
        (-2, ""),
        (-3, make_text(3)),
        (-3, make_text(3)),
        (-4, make_text(4, 100_000)),
    ]
    docs = with_clashing_columns(table(spark, "documents", data))
    result = stage(spark, docs, sample)
    assert result.dtypes == docs.dtypes and rows(result, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in expected
    ]
    assert stage(spark, docs.limit(0), sample).collect() == []
