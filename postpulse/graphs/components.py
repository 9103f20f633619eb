"""Connected components by iterative graph contraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from postpulse.graphs.forests import find_roots
from postpulse.graphs.network import contract_edges, find_hot_nodes, relabel
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch
from postpulse.sources.scratch import MaterializedTable


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node id, drop self-loops and deduplicate."""
    oriented_edges = edges.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    return oriented_edges.filter(col("src") != col("dst")).distinct()


def _resolve_final_roots(
    passes: Sequence[tuple[DataFrame, HotKeys]],
) -> MaterializedTable:
    """Compose the root mappings of all passes into a final `(node, label)` mapping.

    Passes are processed in reverse, so the large early ones are joined only once. Each step reads the previous result
    twice, so results are materialized; otherwise the query plan would double in size with every pass.
    """
    *earlier_passes, (resolved_roots, _) = passes
    checkpoint = None
    for roots, hot_roots in reversed(earlier_passes):
        checkpoint = scratch.save(
            relabel(roots, "label", resolved_roots, hot_roots).unionByName(
                resolved_roots
            ),
            "roots",
            replaces=checkpoint,
        )
        resolved_roots = checkpoint.rows
    return checkpoint or scratch.save(resolved_roots, "roots")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(account_id, component_id, component_size)` per edge endpoint. A component's id is its smallest node id.

    Each pass attaches every node to its smallest lower-id neighbour, contracts the resulting trees into their roots,
    and keeps only edges between different roots. An unmerged node has a lower-id neighbour in the next pass, so the
    graph shrinks by at least half every two passes, regardless of its diameter.
    """
    remaining_edges = scratch.save(_canonicalize_edges(edges), "links")
    passes = []
    while remaining_edges.size or not passes:
        parents = remaining_edges.rows.groupBy(col("src").alias("node")).agg(
            F.min("dst").alias("parent")
        )
        roots = find_roots(parents).select("node", col("root").alias("label"))
        passes.append((roots, HotKeys.among(roots, "label", remaining_edges.size)))
        remaining_edges = scratch.save(
            _canonicalize_edges(contract_edges(remaining_edges, roots)),
            "links",
            replaces=remaining_edges,
        )

    members = _resolve_final_roots(passes)
    sizes = members.rows.groupBy("label").agg((count("*") + 1).alias("component_size"))
    root_nodes = sizes.withColumn("node", col("label"))
    return (
        salted_join(members.rows, sizes, "label", find_hot_nodes(members, "label"))
        .unionByName(root_nodes)
        .select(
            col("node").alias("account_id"),
            col("label").alias("component_id"),
            "component_size",
        )
    )
