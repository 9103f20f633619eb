"""Discover the topics in each language, with their top words and daily volume."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    arrow_udf,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from postpulse.functions.text import UNSPACED, content_words, unspaced_triples
from postpulse.functions.times import utc_day
from postpulse.graphs.communities import find_communities
from postpulse.graphs.network import symmetrize_edges
from postpulse.operators.ordered import top_n_per_group
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.operators.statuses import get_first_deliveries
from postpulse.sources import scratch
from postpulse.sources.scratch import MaterializedTable

UNDETERMINED = "und"
TOP_WORDS_PER_TOPIC = 8
# Minimum ratio of observed to expected co-occurrences for an edge. Words that appear everywhere never reach it.
MIN_LIFT = 1.5
# Per-word statistics (one small row each) are broadcast up to this many words. Larger tables use a shuffle join.
BROADCAST_WORDS = 1_000_000
# Approximate number of word pairs a task counts before emitting partial counts, which bounds its memory.
PAIRS_AT_ONCE = 8_000_000
# Total edge weight per language. Integer weights make sums order-independent, so reruns are deterministic.
_LANGUAGE_WEIGHT = 10**12


def _tokenize(text: Column) -> Column:
    """Return the distinct words of a text, using character trigrams for scripts without spaces."""
    spaced_text = regexp_replace(text, f"{UNSPACED}{{3,}}", " ")
    return array_union(content_words(spaced_text), unspaced_triples(text))


def _word_node_id(word: Column) -> Column:
    """Hash a word and the row's language into a node ID."""
    return xxhash64("language", word)


class _Vocabulary(NamedTuple):
    """A `(language, word, node, uses, meetings)` table of all words, and the hot nodes to salt in shuffle joins."""

    words: MaterializedTable
    common: HotKeys

    def join(self, rows: DataFrame, word_stats: DataFrame, key: str) -> DataFrame:
        """Join `rows` to `word_stats`, which has at most one row per word."""
        if self.words.size <= BROADCAST_WORDS:
            return rows.join(broadcast(word_stats), key)
        return salted_join(rows, word_stats, key, self.common)


def _build_vocabulary(posts: MaterializedTable, window_size: int) -> _Vocabulary:
    """Count each word's uses, and derive its co-occurrences in original posts from positions without forming pairs."""
    length = size("tokens").alias("length")
    position = col("place")
    occurrences = posts.rows.select(
        "language", "is_retweet", length, posexplode("tokens").alias("place", "word")
    )
    neighbours = least(position, lit(window_size)) + least(
        col("length") - 1 - position, lit(window_size)
    )
    counts = occurrences.groupBy("language", "word").agg(
        count("*").alias("uses"),
        F.sum(when(col("is_retweet"), 0).otherwise(neighbours)).alias("meetings"),
    )
    words = scratch.save(counts.withColumn("node", _word_node_id(col("word"))), "words")
    # A word is joined once per occurrence, and once per distinct word it co-occurs with.
    join_loads = words.rows.withColumn(
        "load", greatest("uses", least("meetings", lit(words.size)))
    )
    return _Vocabulary(
        words,
        HotKeys.among(join_loads, "node", posts.figures["uses"] or 0, weight="load"),
    )


def _count_cooccurrences(posts: DataFrame, window_size: int) -> DataFrame:
    """Count word pairs at most `window_size` positions apart as `(src, dst, met)`. `src` is the smaller node ID."""
    words_per_chunk = PAIRS_AT_ONCE // max(window_size, 1) + 1

    def count_pairs(buffer: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        node_lists = pa.concat_arrays(buffer)
        nodes, node_indices = np.unique(
            node_lists.flatten().to_numpy(), return_inverse=True
        )
        lengths = node_lists.value_lengths().to_numpy()
        post_ends = np.repeat(np.cumsum(lengths), lengths)
        for positions in np.array_split(
            np.arange(len(node_indices)), max(len(node_indices) // words_per_chunk, 1)
        ):
            codes = [node_indices[:0]]
            for offset in range(1, window_size + 1):
                positions = positions[positions + offset < post_ends[positions]]
                pair = node_indices[positions], node_indices[positions + offset]
                codes.append(np.minimum(*pair) * len(nodes) + np.maximum(*pair))
            codes, counts = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.record_batch(
                {
                    "src": nodes[codes // len(nodes)],
                    "dst": nodes[codes % len(nodes)],
                    "met": counts,
                }
            )

    def count_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_words = [], 0
        for batch in batches:
            buffer.append(batch["nodes"])
            num_words += len(batch["nodes"].flatten())
            if num_words >= words_per_chunk:
                yield from count_pairs(buffer)
                buffer, num_words = [], 0
        if num_words:
            yield from count_pairs(buffer)

    partial_counts = posts.select("nodes").mapInArrow(
        count_in_chunks, "src bigint, dst bigint, met bigint"
    )
    # Repartition first so that no task builds an aggregation table of all the pairs in its posts.
    return (
        partial_counts.repartition("src", "dst")
        .groupBy("src", "dst")
        .agg(F.sum("met").alias("met"))
    )


def _build_association_edges(
    cooccurrences: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    """Return `(src, dst, weight)` edges for words that co-occur significantly more often than expected by chance.

    The likelihood ratio of a pair's count must exceed the number of possible word pairs in its language, which allows
    about one false positive edge per language regardless of corpus size.
    """
    words = vocabulary.words.rows.where(col("meetings") > 0)
    languages = words.groupBy("language").agg(
        F.sum("meetings").alias("total"), count("*").alias("words")
    )
    word_stats = salted_join(
        words,
        languages,
        "language",
        HotKeys.among(words, "language", vocabulary.words.size),
    )
    sources = word_stats.selectExpr(
        "node AS src", "meetings AS of_src", "language", "total", "words"
    )
    targets = words.selectExpr("node AS dst", "meetings AS of_dst")
    pairs = vocabulary.join(
        vocabulary.join(cooccurrences, sources, "src"), targets, "dst"
    )

    observed = col("met")
    expected = col("of_src") / col("total") * col("of_dst")
    log_ratio = observed * ln(observed / expected) - observed + expected
    is_significant = (observed >= MIN_LIFT * expected) & (
        log_ratio > ln(col("words") ** 2 / 2)
    )
    excess = ceil(observed - expected).alias("excess")
    edges = scratch.save(
        pairs.where(is_significant).select("language", "src", "dst", excess), "ties"
    )
    totals = edges.rows.groupBy("language").agg(F.sum("excess").alias("total"))
    with_totals = salted_join(
        edges.rows,
        totals,
        "language",
        HotKeys.among(edges.rows, "language", edges.size),
    )
    return with_totals.select(
        "src",
        "dst",
        ceil(col("excess") / col("total") * _LANGUAGE_WEIGHT).alias("weight"),
    )


def _cluster_words(
    posts: DataFrame, vocabulary: _Vocabulary, window_size: int
) -> MaterializedTable:
    """Return `(node, theme, salience)` for words with at least one edge. Salience is the word's weighted degree."""
    edges = _build_association_edges(
        _count_cooccurrences(posts, window_size), vocabulary
    )
    saliences = (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(F.sum("weight").alias("salience"))
    )
    members = find_communities(edges, network_weight=_LANGUAGE_WEIGHT).members.rows
    return scratch.save(
        members.select("node", col("label").alias("theme")).join(saliences, "node"),
        "themes",
    )


def _best_topic(nodes: Column, word_scores: DataFrame) -> Column:
    """Return the highest-scoring topic for a post's nodes. `word_scores` must be small enough to broadcast."""
    table = word_scores.toArrow()
    topics, topic_indices = np.unique(table["theme"].to_numpy(), return_inverse=True)
    lookup = (
        table["node"].to_numpy(),
        topic_indices,
        table["evidence"].to_numpy(),
        topics,
    )
    broadcast_lookup = word_scores.sparkSession.sparkContext.broadcast(lookup)

    @arrow_udf("bigint")
    def select_topic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        node_ids, topic_indices, evidence, topics = broadcast_lookup.value
        index = pd.Index(node_ids)
        base = max(len(topics), 1)
        for node_lists in batches:
            matches = index.get_indexer(node_lists.flatten().to_numpy())
            post_indices = np.repeat(
                np.arange(len(node_lists)), node_lists.value_lengths().to_numpy()
            )
            post_indices = post_indices[matches >= 0]
            matches = matches[matches >= 0]
            # The topic index is the lowest digit of each (post, topic) key and score, so the larger topic wins ties.
            keys, key_indices = np.unique(
                post_indices * base + topic_indices[matches], return_inverse=True
            )
            scores = (
                np.bincount(key_indices, evidence[matches]).astype(np.int64) * base
                + keys % base
            )
            best_scores = np.full(len(node_lists), no_score := np.iinfo(np.int64).min)
            np.maximum.at(best_scores, keys // base, scores)
            yield pa.array(topics).take(
                pa.array(best_scores % base, mask=best_scores == no_score)
            )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in each filter on its result.
    return select_topic.asNondeterministic()(nodes)


def _assign_topics(
    posts: DataFrame, word_scores: DataFrame, num_words: int, hot_keys: HotKeys
) -> DataFrame:
    """Add the `theme` with most `evidence` to each post, or null. `word_scores` has `num_words` rows, one per word."""
    if num_words <= BROADCAST_WORDS:
        return posts.withColumn("theme", _best_topic(col("nodes"), word_scores))
    best_topics = (
        salted_join(
            posts.select("post", explode("nodes").alias("node")),
            word_scores,
            "node",
            hot_keys,
        )
        .repartition("post")
        .groupBy("post", "theme")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("post")
        .agg(F.max(struct("evidence", "theme"))["theme"].alias("theme"))
    )
    return posts.join(best_topics.hint("merge"), "post", "left")


def _score_word_topics(assigned_posts: DataFrame) -> MaterializedTable:
    """Return `(node, theme, evidence)` per word in assigned posts: its most overrepresented topic and its score."""
    occurrences = assigned_posts.where(col("theme").isNotNull()).withColumn(
        "node", explode("nodes")
    )
    counts = scratch.save(
        occurrences.groupBy("language", "theme", "node").count(), "theme-words"
    )
    sizes = counts.rows.groupBy("language", "theme").agg(F.sum("count").alias("size"))
    shares = sizes.select(
        "theme",
        (col("size") / F.sum("size").over(Window.partitionBy("language"))).alias(
            "share"
        ),
    )
    observed = col("count")
    expected = col("by_chance")
    # Round to whole thousandths so that sums are order-independent.
    evidence = F.round(1000 * ln((observed + 1) / (expected + 1))).alias("evidence")
    word_scores = (
        salted_join(
            counts.rows,
            shares,
            "theme",
            HotKeys.among(counts.rows, "theme", counts.size),
        )
        .withColumn(
            "by_chance", col("share") * F.sum("count").over(Window.partitionBy("node"))
        )
        .groupBy("node")
        .agg(F.max(struct(observed - expected, "theme", evidence)).alias("best"))
    )
    return scratch.save(
        word_scores.select("node", "best.theme", "best.evidence"),
        "leanings",
        replaces=counts,
    )


def discover_topics(statuses: DataFrame, window_size: int = 8) -> DataFrame:
    """Return daily post counts per language and topic as `(language, topic, words, day, posts, share)`.

    Topics are communities in a word graph whose edges link words that co-occur within `window_size` words in original
    posts more often than by chance. The full vocabulary is used, the number of topics is inferred from the data, and
    all languages are processed together with joins and aggregations. Posts containing clustered words are then used to
    score all other words by topic. Every post, including retweets, is assigned its highest-scoring topic, or a null
    topic if none of its words has a score.
    Topics are numbered from 1 in descending order of size.
    `language` is the lower-cased code without its region, or 'und' if missing.
    """
    lang_code = nullif(lower(substring_index("lang", "-", 1)), lit(""))
    language = coalesce(lang_code, lit(UNDETERMINED))
    is_retweet = col("retweeted_status").isNotNull()
    tokenized = get_first_deliveries(
        statuses, "text", language=language, is_retweet=is_retweet
    ).withColumns(
        {
            "post": monotonically_increasing_id(),
            "day": utc_day("received_at"),
            "tokens": _tokenize(col("text")),
        }
    )
    encoded = tokenized.drop("id", "received_at", "text").withColumn(
        "nodes", transform("tokens", _word_node_id)
    )
    posts = scratch.save(encoded, "post-words", uses=F.sum(size("tokens")))
    vocabulary = _build_vocabulary(posts, window_size)
    clusters = _cluster_words(
        posts.rows.where(~col("is_retweet")), vocabulary, window_size
    )

    seed_scores = clusters.rows.select("node", "theme", lit(1).alias("evidence"))
    word_scores = _score_word_topics(
        _assign_topics(posts.rows, seed_scores, clusters.size, vocabulary.common)
    )
    grouped = _assign_topics(
        posts.rows, word_scores.rows, word_scores.size, vocabulary.common
    ).groupBy("language", "theme", "day")
    volumes = scratch.save(grouped.agg(count("*").alias("posts")), "theme-volumes").rows

    topic_words = clusters.rows.join(
        vocabulary.words.rows.select("node", "word"), "node"
    )
    top_words = top_n_per_group(
        topic_words, ["theme"], [desc("salience"), asc("word")], TOP_WORDS_PER_TOPIC
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))
    labels = top_words.groupBy("theme").agg(
        array_join(ranked_words["word"], " ").alias("words")
    )
    sizes = (
        volumes.groupBy("language", "theme")
        .agg(F.sum("posts").alias("size"))
        .join(labels, "theme")
    )
    topic = row_number().over(
        Window.partitionBy("language").orderBy(desc("size"), "words")
    )
    return (
        volumes.join(
            sizes.select("theme", topic.alias("topic"), "words"), "theme", "left"
        )
        .withColumn(
            "share",
            col("posts") / F.sum("posts").over(Window.partitionBy("language", "day")),
        )
        .select("language", "topic", "words", "day", "posts", "share")
    )
