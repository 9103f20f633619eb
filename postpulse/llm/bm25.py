"""A BM25 inverted index, built by Spark and searched with block-max WAND."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75
# Postings per block. A posting list stores the maximum impact of each block.
BLOCK = 32


def impacts(entries: DataFrame) -> DataFrame:
    """Compute `(shard, entry, term, impact)` from one `(shard, entry, terms)` row per entry.

    An impact is the term's BM25 weight in the entry, normalized by the entry's score against itself. Query scores thus
    lie between 0 and 1, and one threshold works for entries of any length. Statistics are computed across all shards.
    """
    occurrences = entries.select(
        "shard", "entry", size("terms").alias("length"), explode("terms").alias("term")
    )
    term_freqs = occurrences.groupBy("shard", "entry", "length", "term").agg(
        count("*").alias("uses")
    )
    postings = scratch.save(
        term_freqs,
        "postings",
        entries=F.sum(col("uses") / col("length")),
        uses=F.sum("uses"),
    )
    num_entries = round(postings.figures["entries"] or 1)
    avg_length = (postings.figures["uses"] or 1) / num_entries

    doc_freqs = postings.rows.groupBy("term").agg(count("*").alias("entries"))
    idf = log1p((num_entries - col("entries") + 0.5) / (col("entries") + 0.5))
    tf_weight = (
        col("uses")
        * (K1 + 1)
        / (col("uses") + K1 * (1 - B + B * col("length") / avg_length))
    )
    hot_keys = HotKeys.among(doc_freqs, "term", postings.size, weight="entries")
    weighted = salted_join(postings.rows, doc_freqs, "term", hot_keys).withColumn(
        "weight", idf * tf_weight
    )
    self_score = F.sum("weight").over(Window.partitionBy("entry"))
    return weighted.select(
        "shard", "entry", "term", (col("weight") / self_score).alias("impact")
    )


def build_posting_lists(postings: DataFrame) -> DataFrame:
    """Build `(term, bound, entries, impacts, block_bounds)` from one shard's impacts, each list sorted by entry."""
    lists = postings.groupBy("term").agg(
        sort_array(collect_list(struct("entry", "impact"))).alias("list")
    )
    unzipped = lists.select(
        "term", col("list.entry").alias("entries"), col("list.impact").alias("impacts")
    )
    block_starts = sequence(lit(1), size("impacts"), lit(BLOCK))
    block_bounds = transform(
        block_starts, lambda start: array_max(F.slice("impacts", start, BLOCK))
    )
    return unzipped.withColumns(
        {"bound": array_max("impacts"), "block_bounds": block_bounds}
    )


class PostingCursor:
    """A cursor over the posting list of one term."""

    def __init__(
        self,
        bound: float,
        entries: Sequence[int],
        impacts: Sequence[float],
        block_bounds: Sequence[float],
    ):
        self.bound = bound
        self.entries = entries
        self.impacts = impacts
        self.block_bounds = block_bounds
        self.position, self.entry = 0, entries[0]

    def advance(self, target: float) -> bool:
        """Advance to the first entry at or after `target`. Return False if the list is exhausted."""
        self.position = bisect_left(self.entries, target, self.position)
        if self.position == len(self.entries):
            return False
        self.entry = self.entries[self.position]
        return True

    def block_at(self, entry: int) -> tuple[float, float]:
        """Return the maximum impact and last entry of the block that could contain `entry`, without advancing."""
        position = bisect_left(self.entries, entry, self.position)
        if position == len(self.entries):
            return 0.0, math.inf
        block = position // BLOCK
        return (
            self.block_bounds[block],
            self.entries[min((block + 1) * BLOCK, len(self.entries)) - 1],
        )


def block_max_wand(
    cursors: Iterable[PostingCursor], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield `(entry, score)` for every entry whose impacts in the given posting lists sum to at least `threshold`.

    The pivot is the first entry that could reach the threshold given the lists' upper bounds. If the bounds of its
    blocks rule that out, the search skips those blocks. Only entries that pass both checks are scored.
    """
    cursors = list(cursors)
    while True:
        cursors.sort(key=lambda cursor: cursor.entry)
        pivot = bisect_left(
            list(accumulate(cursor.bound for cursor in cursors)), threshold
        )
        if pivot == len(cursors):
            return
        target = entry = cursors[pivot].entry
        leading = [cursor for cursor in cursors if cursor.entry <= entry]
        remaining = cursors[len(leading) :]
        bounds, block_ends = zip(*(cursor.block_at(entry) for cursor in leading))
        if sum(bounds) < threshold:
            target = min(
                min(block_ends) + 1, remaining[0].entry if remaining else math.inf
            )
        elif leading[0].entry == entry:
            score = sum(cursor.impacts[cursor.position] for cursor in leading)
            if score >= threshold:
                yield entry, score
            target = entry + 1
        cursors = [cursor for cursor in leading if cursor.advance(target)] + remaining
