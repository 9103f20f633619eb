"""Reply graph construction and edge transformations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, struct

from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.operators.statuses import get_first_deliveries
from postpulse.sources.scratch import MaterializedTable


def reply_edges(statuses: DataFrame) -> DataFrame:
    """Return `(src, dst, weight)` edges weighted by reply count, excluding self-replies."""
    replies = get_first_deliveries(
        statuses, src=col("author_id"), dst=col("in_reply_to_user_id")
    )
    return (
        replies.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(
        inline(directions),
        *(name for name in edges.columns if name not in ("src", "dst"))
    )


def find_hot_nodes(table: MaterializedTable, column: str) -> HotKeys:
    """Find the skewed nodes in a materialized table that need salting when joining on `column`."""
    return HotKeys.among(table.rows, column, table.size)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, regardless of the size of either side.

    Broadcasts pass through the driver, so an iterative algorithm would collect every node for each join of each iteration.
    """
    return df.hint("merge")


def relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the nodes in `column` using the `(node, label)` mapping. Unmatched nodes are unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
    labelled = salted_join(
        df, with_shuffle_hint(mapping), column, hot_keys, "left"
    ).withColumn(column, coalesce("_label", column))
    return labelled.select(*df.columns)


def contract_edges(edges: MaterializedTable, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using the `(node, label)` mapping."""
    return relabel(
        relabel(edges.rows, "src", labels, find_hot_nodes(edges, "src")),
        "dst",
        labels,
        find_hot_nodes(edges, "dst"),
    )
