"""Classify URLs as allowed or blocked using explicit rules, falling back to a GBT model on lexical features."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    try_divide,
    when,
)

from postpulse.llm.rows import bounded_sample
from postpulse.llm.text import or_empty, url_host, url_path
from postpulse.session import cached
from postpulse.sources import scratch

ALLOW, BLOCK = "allow", "block"

# Keywords for commonly blocked site categories: adult content, gambling, drug sales, advertising, spam and piracy.
BLOCKLIST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "escort",
    "casino",
    "bets",
    "betting",
    "poker",
    "lottery",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "spam",
    "phishing",
    "malware",
    "warez",
    "keygen",
)

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
SUFFIX_PRIOR = 20

_SUFFIXES = ("host_suffix", "path_suffix")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def _with_url_parts(urls: DataFrame) -> DataFrame:
    """Add the `host`, `path` and `query` of each `url`, along with the host and path suffixes."""
    url = or_empty("url")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "query": query}
    ).withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "path_suffix": lower(regexp_extract("path", r"\.(\w{1,8})\z", 1)),
        }
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - try_divide(length(replace(text, character)), length(text))
        return acc - coalesce(probability * log2(probability), lit(0.0))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the `url`, `host`, `path` and `query` columns."""
    url = or_empty("url")
    host = col("host")
    path = col("path")
    query = col("query")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _with_features(
    url_parts: DataFrame, suffixes: DataFrame, block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Return the rows with all features added, and the feature names. `suffixes` is bounded by the sample size."""
    features = lexical_features()
    for name in _SUFFIXES:
        suffix_counts = suffixes.filter(col("kind") == name).select(
            col("suffix").alias(name),
            col("seen").alias(f"{name}_seen"),
            col("blocked").alias(f"{name}_blocked"),
        )
        url_parts = url_parts.join(broadcast(suffix_counts), name, "left")
        seen, blocked = (
            coalesce(f"{name}_{metric}", lit(0)) for metric in ("seen", "blocked")
        )
        features[f"{name}_count"] = seen
        features[f"{name}_block_rate"] = (blocked + SUFFIX_PRIOR * block_rate) / (
            seen + SUFFIX_PRIOR
        )
    return url_parts.withColumns(
        {name: value.cast("double") for name, value in features.items()}
    ), list(features)


def _tree_to_sql(debug_string: str, features: Sequence[str]) -> str:
    """Convert a fitted tree's debug string, which lists nodes in preorder, to nested SQL IF expressions."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def parse_node() -> str:
        feature, threshold, value = next(nodes).groups()
        return (
            f"{value}D"
            if value
            else f"IF({features[int(feature)]} <= {threshold}D, {parse_node()}, {parse_node()})"
        )

    return parse_node()


@dataclass(frozen=True)
class UrlModel:
    """A GBT model compiled to a SQL expression for the block probability, with the suffix counts its features use."""

    probability_sql: str
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 50_000,
        trees: int = 20,
        max_depth: int = 4,
    ) -> "UrlModel":
        """Train on at most `max_examples` distinct `(url, blocked)` rows. Rows containing a null are dropped.

        Single-class input yields a model that always predicts that class. Empty input yields one that allows all URLs.
        """
        valid_examples = labelled.select(
            "url", col("blocked").cast("int").alias("label")
        ).dropna()
        sample = bounded_sample(valid_examples, max_examples)
        # Use a single sorted partition so that the model does not depend on the input partitioning.
        ordered = _with_url_parts(
            sample.repartition(1).sortWithinPartitions("url", "label")
        )
        examples = scratch.save(ordered, "url-examples", block_rate=avg("label"))
        block_rate = examples.figures["block_rate"] or 0.0
        counts = (
            examples.rows.unpivot("label", list(_SUFFIXES), "kind", "suffix")
            .groupBy("kind", "suffix")
            .agg(count("*").alias("seen"), F.sum("label").alias("blocked"))
        )
        suffixes = scratch.save(counts, "url-suffixes").rows
        if block_rate in (0, 1):
            return cls(f"{block_rate}D", suffixes, block_rate)

        featurized, features = _with_features(examples.rows, suffixes, block_rate)
        vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
            featurized
        )
        with cached(vectors.select("features", "label")) as training:
            model = GBTClassifier(
                maxIter=trees,
                maxDepth=max_depth,
                stepSize=0.3,
                minInstancesPerNode=2,
                seed=0,
            ).fit(training)
        margin = " + ".join(
            f"{weight}D * {_tree_to_sql(tree.toDebugString, features)}"
            for tree, weight in zip(model.trees, model.treeWeights)
        )
        return cls(f"1 / (1 + exp(-2 * ({margin})))", suffixes, block_rate)


def label_by_words(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Derive `(url, blocked)` for an unlabelled crawl: blocked if the host contains any of `words` as a whole word."""
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, words))})(?![a-z])"
    return pages.select("url", url_host(col("url")).rlike(pattern).alias("blocked"))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return `(rule, verdict)` for the longest rule matching `host` and `path`, or null if none matches."""
    matches = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must say {ALLOW} or {BLOCK}, not {rule.verdict}")
        host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matches.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `(page_id, url, host, path, rule, verdict, block_probability)` per row, in one pass without a shuffle.

    The longest matching rule takes precedence, with ties going to the longer host and then to a block rule. If no
    rule matches, a URL is blocked when the model's probability is at least `threshold`.

    A URL that is null, empty or missing `://` has an empty host and path and falls back to the model. Rows are
    classified independently, so ids may be null or duplicated. Empty input produces empty output.
    """
    featurized, _ = _with_features(
        _with_url_parts(pages.select("page_id", "url")),
        model.suffixes,
        model.block_rate,
    )
    scored = featurized.withColumns(
        {
            "block_probability": expr(model.probability_sql),
            "fit": _longest_matching_rule(rules),
        }
    )
    model_verdict = when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "url", "host", "path", "fit.rule", verdict, "block_probability"
    )
