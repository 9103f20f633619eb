"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from postpulse.graphs.components import connected_components
from postpulse.llm.anchors import find_near_duplicate_edges
from postpulse.llm.rows import row_key, row_sort_key, row_as_struct
from postpulse.llm.text import apply_text_udf
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch

SEED = 42
_HASH_BATCH_SIZE = 2**15


def _simhash(text: str, shingle_words: int) -> int:
    # On bytes, `lower` and `split` only handle A-Z and ASCII whitespace.
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as one shingle,
    and a text with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_simhash, shingle_words=shingle_words), "bigint", text
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `(key, fingerprint, keeper, component_size)` for every row. `keeper` is the smallest key in its group."""
    doc_fingerprints = scratch.save(
        docs.select(
            row_key(), fingerprint(col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    aggregates = F.min("keeper").alias("keeper"), F.sum("component_size").alias(
        "component_size"
    )
    singletons = doc_fingerprints.rows.select(
        "fingerprint", col("key").alias("keeper"), lit(1).alias("component_size")
    )
    fingerprints = scratch.save(
        singletons.groupBy("fingerprint").agg(*aggregates), "distinct-fingerprints"
    ).rows

    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "label", "prints")
    linked = scratch.save(
        fingerprints.join(components.drop("prints"), "fingerprint"),
        "linked-fingerprints",
    )
    groups = scratch.save(
        linked.rows.groupBy("label").agg(*aggregates), "near-copies"
    ).rows
    hot_labels = HotKeys.among(linked.rows, "label", linked.size)
    linked_lookup = salted_join(
        linked.rows.select("fingerprint", "label"), groups, "label", hot_labels
    ).drop("label")
    canonical_lookup = fingerprints.join(
        linked.rows, "fingerprint", "left_anti"
    ).unionByName(linked_lookup)

    hot_fingerprints = HotKeys.among(
        fingerprints, "fingerprint", doc_fingerprints.size, weight="component_size"
    )
    return salted_join(
        doc_fingerprints.rows, canonical_lookup, "fingerprint", hot_fingerprints
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, component_size)` for every row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is the smallest
    id in the connected component. The search has no false negatives. Fingerprints are deduplicated first, so exact
    duplicates add no search cost.

    Null and empty texts have fingerprint 0 and are linked like any other. Empty input returns no rows. Duplicate rows
    each appear in the output and count toward the component size. Rows that share only an id are grouped by their own
    text. Null ids sort first.
    """
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` group: a single copy of the row with the smallest id."""
    is_non_canonical = (col("key") != col("keeper")).alias("is_surplus")
    duplicates = _with_canonical_keys(docs, shingle_words, max_distance).filter(
        col("component_size") > 1
    )
    key_counts = (
        duplicates.groupBy("key", is_non_canonical)
        .count()
        .filter(col("is_surplus") | (col("count") > 1))
    )
    duplicate_keys = scratch.save(
        key_counts, "surplus", repeated_keepers=count_if(~col("is_surplus"))
    )
    keyed_docs = docs.select(row_key(), row_as_struct())
    if duplicate_keys.figures["repeated_keepers"]:
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(row_sort_key(col("row")))
        )
        keyed_docs = keyed_docs.withColumn("turn", row_number).filter(col("turn") == 1)
    return keyed_docs.join(
        duplicate_keys.rows.filter("is_surplus"), "key", "left_anti"
    ).select("row.*")
