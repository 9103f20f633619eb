"""Helpers for building row keys, preserving rows through joins, and drawing bounded training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from postpulse.llm.text import or_empty


def row_key(*extra_columns: str) -> Column:
    """Build the key that joins results back to a document: its id and a hash of its text and `extra_columns`.

    The key is never null, and it distinguishes rows with the same id but different text.
    """
    return struct(
        "doc_id", xxhash64(or_empty("text"), *extra_columns).alias("content")
    ).alias("key")


def row_as_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's columns. Select `row.*` to unpack."""
    return struct("*").alias("row")


def row_sort_key(row: Column) -> Column:
    """Build a sort key that totally orders rows with equal text: by id, then by the remaining columns of any type."""
    return struct(
        row["doc_id"], row["text"].isNotNull(), to_json(row.dropFields("text"))
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `max_rows` distinct rows.

    Rows are pre-filtered within each partition, so only about `2 * max_rows` are shuffled.
    """
    row_hash = xxhash64(*df.columns)
    candidates = df.filter(
        row_hash / 2.0**64 + 0.5 <= (2 * max_rows + 20) / max(df.count(), 1)
    )
    return candidates.distinct().orderBy(row_hash).limit(max_rows)
