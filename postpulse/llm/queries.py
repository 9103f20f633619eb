"""Predefined queries that run each operator with its production settings on the full tables of a corpus folder."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from postpulse.llm.decontamination import as_completions, find_contamination
from postpulse.llm.exact_dedup import exact_duplicates
from postpulse.llm.html_extraction import extract_main_text
from postpulse.llm.license_scan import scan_licenses
from postpulse.llm.line_dedup import drop_repeated_lines
from postpulse.llm.mixing import cyclic_weights, plan_mix
from postpulse.llm.quality import QualityModel, grade_documents
from postpulse.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM,
    TokenModel,
    find_secrets,
    generate_seed_samples,
)
from postpulse.llm.simhash import near_duplicates
from postpulse.llm.tables import load
from postpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    label_by_words,
)

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Grades derived from the `quality` and `toxic` flags of the `labels` table.
JUNK, TOXIC, CLEAN = 0, 1, 2

# DuckDB SQL equivalents of two of the queries.
DEDUPLICATED_LINES_SQL = (
    resources.files(__package__) / "sql/deduplicated_lines.sql"
).read_text(encoding="utf-8")
EXACT_COPIES_SQL = (resources.files(__package__) / "sql/exact_copies.sql").read_text(
    encoding="utf-8"
)


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load `(doc_id, grade)`: junk, well-written but toxic, or clean. The grade is null if a flag it needs is null."""
    quality, toxic = col("quality"), col("toxic")
    grade = when(quality == 0, JUNK).when(
        quality == 1, when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    )
    return load(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def load_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the benchmark texts as question-answer pairs, using the last third of each text as the answer."""
    return as_completions(load(spark, folder, "benchmark"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a hash of its remaining text."""
    deduplicated = drop_repeated_lines(load(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's governing license and all license notices found in it."""
    return scan_licenses(load(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    plan = plan_mix(load(spark, folder, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to a tree model trained to detect unwanted hosts."""
    pages = load(spark, folder, "pages")
    classified = classify_urls(pages, UrlModel.fit(label_by_words(pages)), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return exact_duplicates(load(spark, folder, "documents")).withColumnRenamed(
        "digest", "text_sha256"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking documents within Hamming distance 4."""
    groups = near_duplicates(load(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items, and their maximum score and overlaps."""
    findings = find_contamination(
        load(spark, folder, "documents"), load_benchmark_items(spark, folder)
    )
    max_metrics = (
        coalesce(array_max(f"leaks.{metric}"), lit(0.0)).alias(metric)
        for metric in ("score", "question_overlap", "answer_overlap")
    )
    return findings.select(
        "doc_id",
        "contaminated",
        array_distinct("leaks.item_id").alias("item_ids"),
        *max_metrics,
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the spans that match known patterns."""
    docs = load(spark, folder, "documents")
    findings = find_secrets(docs, TokenModel.fit(generate_seed_samples(docs)))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM)
    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and the path it was extracted from."""
    texts = extract_main_text(load(spark, folder, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", length, "path", "by_consensus")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and whether its probability of being clean is at least 0.5."""
    docs = load(spark, folder, "documents")
    return grade_documents(
        docs, QualityModel.fit(docs, load_ratings(spark, folder)), CLEAN
    )


REPORTS = (
    deduplicated_lines,
    document_licenses,
    source_mix,
    url_verdicts,
    exact_copies,
    near_copies,
    benchmark_leaks,
    document_secrets,
    page_texts,
    quality_grades,
)
