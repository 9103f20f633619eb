"""Find training documents that leak benchmark items.

The items are indexed with BM25, and every passage of every document is used as a query. Each retrieved item is then
verified by measuring how much of its question and answer the document contains. The index is broadcast, so document
texts are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from postpulse.llm.bm25 import (
    PostingCursor,
    block_max_wand,
    impacts,
    build_posting_lists,
)
from postpulse.llm.rows import row_as_struct
from postpulse.llm.text import WORD, or_empty, apply_text_udf
from postpulse.sources import scratch

# Approximate number of item words per broadcast index shard. Each shard adds one pass over the documents.
SHARD_WORDS = 1_000_000

# Kana and Han are written without spaces, so each character counts as a word.
_UNSPACED = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")
_LEAKS_SCHEMA = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for detecting a leaked item. Matching ignores case, punctuation and spacing."""

    # Size of the word n-grams used as index terms. With 1, every passage matches most items on common words.
    term_words: int = 3
    # Passage length, with 50% overlap. Longer items are indexed in chunks that each fit into a passage.
    passage_words: int = 128
    # A passage retrieves a chunk if it reaches this fraction of the chunk's BM25 score against itself.
    min_score: float = 0.2
    # An item's word is matched if it is part of an n-gram of this size that also occurs in a retrieving passage.
    run_words: int = 4
    # A leak must match this fraction of the question or answer, and this many words unless the item has fewer.
    min_overlap: float = 0.5
    min_words: int = 8


class _IndexShard(NamedTuple):
    """An index shard small enough to fit in a task's memory."""

    # Term-to-ID mapping and, by term ID, the maximum impact and the posting list (entries, impacts, block bounds).
    terms: dict[str, int]
    bounds: list[float]
    lists: list[tuple[np.ndarray, np.ndarray]]
    # Entry-to-item mapping, and each item's ID, words and question length in words.
    item_of: dict[int, int]
    items: dict[int, tuple[int, list[str], int]]

    def cursor(self, term: int) -> PostingCursor:
        return PostingCursor(
            self.bounds[term],
            *(
                values[offsets[term] : offsets[term + 1]]
                for values, offsets in self.lists
            ),
        )


def words_of(text: str) -> list[str]:
    """Tokenize a text into case-folded alphanumeric words."""
    return _WORD.findall(text.casefold())


def _ngrams(words: Sequence[str], length: int) -> Iterator[str]:
    return map(" ".join, zip(*(words[offset:] for offset in range(length))))


def as_completions(items: DataFrame, answer_fraction: float = 1 / 3) -> DataFrame:
    """Split each item's `text` into `(item_id, question, answer)`, using its last words as the expected completion."""
    tokenized = items.select(
        "item_id", regexp_extract_all(or_empty("text"), lit(WORD), 0).alias("words")
    )
    answer_len = floor(size("words") * answer_fraction).cast("int")
    question_len = size("words") - answer_len
    return tokenized.select(
        "item_id",
        array_join(F.slice("words", 1, question_len), " ").alias("question"),
        array_join(F.slice("words", question_len + 1, answer_len), " ").alias("answer"),
    )


def _pieces(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Split each item's terms into equal chunks of at most half a passage, as `(shard, item, entry, terms)`.

    A question and answer that could each be a leak on their own are chunked separately, so neither masks the other.
    """
    question_len = col("asked")
    answer_len = size("words") - col("asked")
    qa_parts = array(
        F.slice("words", 1, question_len),
        F.slice("words", question_len + 1, answer_len),
    )
    should_split = least(question_len, answer_len) >= max(
        config.min_words, config.term_words
    )
    parts = items.withColumn(
        "words", explode(when(should_split, qa_parts).otherwise(array("words")))
    )

    term_count = size("words") - config.term_words + 1
    max_chunk_len = config.passage_words // 2
    chunk_len = ceil(term_count / ceil(term_count / max_chunk_len)).cast("int")
    chunks = parts.withColumn("first", explode(sequence(lit(1), term_count, chunk_len)))
    starts = sequence(col("first"), least(col("first") + chunk_len - 1, term_count))
    terms = transform(
        starts,
        lambda start: array_join(F.slice("words", start, config.term_words), " "),
    )
    return chunks.select(
        "shard",
        "item",
        monotonically_increasing_id().alias("entry"),
        terms.alias("terms"),
    )


def _build_index_shards(items: DataFrame, config: MatchConfig) -> Iterator[_IndexShard]:
    """Build the index and yield one shard at a time. Always yields at least one shard."""
    question, answer = (
        apply_text_udf(words_of, "array<string>", col(name)).alias(name)
        for name in ("question", "answer")
    )
    tokenized = items.select(col("item_id").cast("bigint"), question, answer).select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        concat("question", "answer").alias("words"),
        size("question").alias("asked"),
    )
    valid_items = tokenized.filter(
        col("item_id").isNotNull() & (size("words") >= config.term_words)
    )
    saved_items = scratch.save(valid_items, "items", words=F.sum(size("words")))
    num_shards = math.ceil((saved_items.figures["words"] or 1) / SHARD_WORDS)
    sharded = saved_items.rows.withColumn(
        "shard", pmod(xxhash64("item"), lit(num_shards))
    )
    chunks = scratch.save(_pieces(sharded, config), "item-pieces").rows
    postings = scratch.save(impacts(chunks), "impacts").rows

    for shard in range(num_shards):
        in_shard = col("shard") == shard
        posting_lists = build_posting_lists(postings.filter(in_shard)).toArrow()
        yield _IndexShard(
            terms={
                term: term_id
                for term_id, term in enumerate(posting_lists["term"].to_pylist())
            },
            bounds=posting_lists["bound"].to_pylist(),
            lists=[
                _flatten_list_column(posting_lists[name])
                for name in ("entries", "impacts", "block_bounds")
            ],
            item_of=dict(chunks.filter(in_shard).select("entry", "item").collect()),
            items={
                row.item: (row.item_id, row.words, row.asked)
                for row in sharded.filter(in_shard).collect()
            },
        )


def _flatten_list_column(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column."""
    combined = lists.combine_chunks()
    return combined.values.to_numpy(), combined.offsets.to_numpy()


def _retrieve(
    words: list[str], index: _IndexShard, config: MatchConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield `(item, passage start offset, score)` for every item chunk that a passage retrieves."""
    stride = config.passage_words // 2
    queries = defaultdict(set)
    for position, term in enumerate(
        map(index.terms.get, _ngrams(words, config.term_words))
    ):
        if term is not None:
            queries[position // stride].add(term)
            queries[max(0, position // stride - 1)].add(term)
    for passage, terms in queries.items():
        # Most passages have no WAND pivot, so check the upper bounds before opening any posting list.
        if sum(index.bounds[term] for term in terms) >= config.min_score:
            for entry, score in block_max_wand(
                map(index.cursor, terms), config.min_score
            ):
                yield index.item_of[entry], passage * stride, score


def _find_leaks(text: str, index: _IndexShard, config: MatchConfig) -> list[tuple]:
    """Return the item ID, best score, question overlap and answer overlap for each verified leak in a text."""
    words = words_of(text)
    candidates = defaultdict(list)
    for item, start, score in _retrieve(words, index, config):
        candidates[item].append((score, start))

    leaks = []
    for item, passages in candidates.items():
        item_id, item_words, question_len = index.items[item]
        ngram_size = min(config.run_words, len(item_words))
        missing = set(_ngrams(item_words, ngram_size))
        for _, start in passages:
            missing.difference_update(
                _ngrams(
                    words[start : start + config.passage_words + ngram_size], ngram_size
                )
            )
        matched = [False] * len(item_words)
        for start, ngram in enumerate(_ngrams(item_words, ngram_size)):
            if ngram not in missing:
                matched[start : start + ngram_size] = [True] * ngram_size
        overlaps = [
            sum(part) / len(part) if part else 0.0
            for part in (matched[:question_len], matched[question_len:])
        ]
        if max(overlaps) >= config.min_overlap and sum(matched) >= min(
            config.min_words, len(matched)
        ):
            leaks.append((item_id, round(float(max(passages)[0]), 9), *overlaps))
    return leaks


def _leak_columns(items: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Return one column per index shard, listing the leaks found in `text`."""
    sc = items.sparkSession.sparkContext

    def build_leaks_column(shard: _IndexShard) -> Column:
        # Broadcast a plain tuple so that executors can deserialize it without this package.
        index = sc.broadcast(tuple(shard))
        return apply_text_udf(
            lambda text: _find_leaks(text, _IndexShard(*index.value), config),
            _LEAKS_SCHEMA,
            col("text"),
        ).alias("leaks")

    return map(build_leaks_column, _build_index_shards(items, config))


def find_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `(doc_id, contaminated, leaks)` for every document, given `items` of `(item_id, question, answer)`.

    `leaks` lists `(item_id, score, question_overlap, answer_overlap)` for every leaked item, sorted by ID.

    Null and empty texts are clean, as are all documents if there are no items. A null question or answer is treated as
    empty, with overlap 0. Items with a null ID or shorter than one term are ignored, and duplicate items are listed
    once. Rows with the same `doc_id`, including null, are reported as one document. Empty `docs` returns no rows.
    """
    shard_results = (
        docs.select("doc_id", leaks) for leaks in _leak_columns(items, config)
    )
    doc_leaks = reduce(DataFrame.unionByName, shard_results).select(
        "doc_id", explode_outer("leaks").alias("leak")
    )
    leaks = sort_array(collect_set("leak"))
    return doc_leaks.groupBy("doc_id").agg(
        (count("leak") > 0).alias("contaminated"), leaks.alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no leak. Each row is checked independently."""
    rows = docs.select(row_as_struct())
    checkpoint = None
    for shard, leaks in enumerate(_leak_columns(items, config)):
        if shard:
            # Materialize between passes so that a task never holds more than one shard.
            checkpoint = scratch.save(rows, "clean-so-far", replaces=checkpoint)
            rows = checkpoint.rows
        rows = (
            rows.select("row", "row.text")
            .select("row", leaks)
            .filter(size("leaks") == 0)
            .select("row")
        )
    return rows.select("row.*")
