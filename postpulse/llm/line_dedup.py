"""Deduplicate lines that appear in many documents, such as footers, notices and copied passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from postpulse.functions.text import lower_ascii
from postpulse.llm.rows import row_key
from postpulse.llm.text import WHITE_SPACE, or_empty
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch


def _hash_lines(texts_df: DataFrame, min_length: int) -> DataFrame:
    """Return `(key, position, line_hash)` for lines of at least `min_length`, using SHA-256 truncated to 128 bits."""
    lines_df = texts_df.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    line_hash = unhex(substring(sha2(lower_ascii(stripped), 256), 1, 32))
    return lines_df.filter(length(stripped) >= min_length).select(
        "key", "position", line_hash.alias("line_hash")
    )


def _dropped_positions(
    texts_df: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to remove as `(key, dropped)`, for affected documents only."""
    line_hashes = scratch.save(_hash_lines(texts_df, min_length), "lines")
    counts_df = line_hashes.rows.groupBy("line_hash").agg(
        count_distinct("key.doc_id").alias("documents"),
        F.max("key.doc_id").alias("owner"),
        count("*").alias("uses"),
    )
    duplicates_df = scratch.save(
        counts_df.filter(col("documents") >= min_documents), "repeated-lines"
    ).rows
    hot_keys = HotKeys.among(
        duplicates_df, "line_hash", line_hashes.size, weight="uses"
    )
    positions_df = (
        salted_join(
            line_hashes.rows,
            duplicates_df.select("line_hash", "owner"),
            "line_hash",
            hot_keys,
        )
        .filter(~col("key.doc_id").eqNullSafe(col("owner")))
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )
    return scratch.save(positions_df, "dropped-lines", replaces=line_hashes).rows


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines duplicated across many documents and return `(doc_id, text, n_lines, n_dropped)`.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least `min_length` code points
    that appears in at least `min_documents` documents is kept only in the one with the largest `doc_id`.

    Only hashes and positions are aggregated and joined, with the most frequent lines salted to handle skew. Document
    text is shuffled at most once, in the join with the positions to drop.

    Null or empty text counts as one empty line, and a document with all lines removed has empty text. The output has
    one row per input row, so empty input returns no rows. Rows with the same id count as one document. Rows with a
    null id do not count towards `min_documents` and never keep a duplicated line.
    """
    texts_df = docs.select(row_key(), or_empty("text").alias("text"))
    joined_df = texts_df.join(
        _dropped_positions(texts_df, min_documents, min_length), "key", "left"
    )
    lines_df = joined_df.select(
        "key.doc_id", "text", "dropped", split("text", "\n").alias("lines")
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    return lines_df.select(
        "doc_id",
        when(col("dropped").isNull(), col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
    )
