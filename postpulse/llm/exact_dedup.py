"""Find and drop documents with identical texts, even when duplicate counts are heavily skewed.

Duplicates are aggregated in three stages. Each groups by the full text, so a hash collision never merges two rows:

1. Each task reduces its duplicates to one row with a partial aggregation before the shuffle.
2. A digest's partial results are aggregated in `NUM_SALTS` groups, salted by source partition.
3. The salted groups are merged in a final aggregation.

Only the most frequent digests are salted. For all others, stages 2 and 3 run as a single aggregation, so the corpus is
shuffled once instead of twice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    expr,
    lit,
    max_by,
    pmod,
    sha2,
    spark_partition_id,
    when,
    xxhash64,
)

from postpulse.llm.rows import row_sort_key, row_as_struct
from postpulse.llm.text import or_empty
from postpulse.operators.shuffles import MAX_HOT_KEYS, HotKeys, salted_join
from postpulse.sources import scratch

NUM_SALTS = 64

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes as lower-case hex."""
    return sha2(text, 256)


def _is_hot_digest(digests: DataFrame) -> Column:
    """Return a predicate matching the most frequent `digest` values. Any other digest has under 0.1% of the rows."""
    counts = (
        digests.groupBy(xxhash64("digest").alias("number"))
        .count()
        .filter(col("count") > 1)
    )
    hot_hashes = [
        f"{row.number}L"
        for row in counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    return (
        expr(f"xxhash64(digest) IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else lit(False)
    )


def _aggregate_duplicates(
    df: DataFrame, is_salted: Column, *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one row per `digest` and `text`. Each of `agg_exprs` must be aliased to its input column's name."""
    salt = pmod(spark_partition_id(), lit(NUM_SALTS))
    partial_aggs = (
        df.filter(is_salted)
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "text")
        .agg(*agg_exprs)
    )
    return (
        partial_aggs.drop("salt")
        .unionByName(df.filter(~is_salted))
        .groupBy("digest", "text")
        .agg(*agg_exprs)
    )


def exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, digest)` for every row, keeping the largest `doc_id` per text.

    A null text is treated as empty, and empty input returns no rows. `group_size` counts rows, so repeated rows are
    each counted and get the same result. A null ID ranks lowest. A collision-prone `digest` is slower but does not
    affect correctness.
    """
    texts = docs.select("doc_id", or_empty("text").alias("text")).withColumn(
        "digest", digest(col("text"))
    )
    doc_digests = scratch.save(texts.drop("text"), "digests")
    is_salted = _is_hot_digest(doc_digests.rows)

    def group_duplicates(df: DataFrame) -> DataFrame:
        singletons = df.withColumnRenamed("doc_id", "keep_id").withColumn(
            "group_size", lit(1).cast("bigint")
        )
        return _aggregate_duplicates(
            singletons,
            is_salted,
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )

    groups = scratch.save(group_duplicates(texts).drop("text"), "copies").rows
    hot_keys = HotKeys.among(groups, "digest", doc_digests.size, weight="group_size")
    assigned = salted_join(doc_digests.rows, groups, "digest", hot_keys)

    # A collision-free digest identifies its group. Only rows with colliding digests need to be matched on text.
    collisions = scratch.save(
        groups.groupBy("digest").count().filter(col("count") > 1).select("digest"),
        "clashes",
    )
    if collisions.size:
        colliding = salted_join(texts, collisions.rows, "digest", hot_keys, "left_semi")
        candidates = salted_join(
            colliding,
            group_duplicates(colliding).withColumnRenamed("text", "group_text"),
            "digest",
            hot_keys,
        )
        text_matches = candidates.filter(col("text") == col("group_text")).drop(
            "text", "group_text"
        )
        assigned = salted_join(
            assigned, collisions.rows, "digest", hot_keys, "left_anti"
        ).unionByName(text_matches)
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return assigned.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, digest: Digest = xxhash64) -> DataFrame:
    """Return exactly one row of `docs` per text: the one `exact_duplicates` keeps, even if that row is repeated.

    The other columns are carried through the aggregation to avoid a join back, and also act as tie-breakers.
    """
    text = or_empty("text")
    # Shuffle the text only once, as the grouping key. The row struct only records whether it was null.
    payload = row_as_struct().withField("text", when(col("text").isNotNull(), ""))
    rows = docs.select(
        digest(text).alias("digest"), text.alias("text"), payload.alias("row")
    )
    deduped = _aggregate_duplicates(
        rows, _is_hot_digest(rows), max_by("row", row_sort_key(col("row"))).alias("row")
    )
    return deduped.select(
        col("row").withField("text", concat("row.text", "text")).alias("row")
    ).select("row.*")
