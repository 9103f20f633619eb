"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory, which contains `labels` and
`benchmark`. It returns rows from its input unmodified and preserves all columns, regardless of their names. Empty input
produces empty output, and each text is always evaluated as a whole.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.decontamination import drop_contaminated
from postpulse.llm.exact_dedup import drop_exact_duplicates
from postpulse.llm.mixing import mix_sources
from postpulse.llm.quality import QualityModel, drop_low_quality
from postpulse.llm.queries import (
    CLEAN,
    SOURCE_WEIGHTS,
    load_benchmark_items,
    load_ratings,
)
from postpulse.llm.simhash import drop_near_duplicates
from postpulse.llm.tables import load
from postpulse.session import build_session
from postpulse.sources import scratch


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic, using a classifier trained on the corpus labels.

    Null and blank texts are dropped. If there are no labels, all others are kept. Duplicate rows get the same result.
    """
    model = QualityModel.fit(
        load(spark, sf_dir, "documents"), load_ratings(spark, sf_dir)
    )
    return drop_low_quality(docs, model, CLEAN)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty; null ids sort last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Documents are linked when the SimHashes of their 4-word shingles are within a Hamming distance of 4.
    Null and blank texts form one cluster, as do duplicate rows.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and blank texts are kept; duplicate rows get the same result."""
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that successive sources are weighted 5, 2, 1 by word count.

    Null counts as a separate source, null and blank texts are excluded, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = load(spark, sf_dir, "documents")
    checkpoint = None
    for name, stage in STAGES:
        checkpoint = scratch.save(stage(spark, docs, sf_dir), name, replaces=checkpoint)
        docs = checkpoint.rows
    return docs


def main() -> None:
    """Write the training mix for a corpus directory, then delete the intermediate tables from the scratch directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="folder of <table>.parquet inputs")
    parser.add_argument("output", help="the new table")
    args = parser.parse_args()
    spark = build_session()
    with scratch.cleaned_up(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
