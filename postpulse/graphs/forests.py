"""Find each node's root in a forest of arbitrary depth using pointer jumping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit, struct, when

from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch

# Broadcast the ancestor lookup (one small row per ancestor) once at most this many nodes remain unresolved.
BROADCAST_NODES = 200_000
# Broadcast jumps need no shuffle, so each pass runs several.
_BROADCAST_JUMPS = 7


def _jump_pointers(
    nodes: DataFrame, ancestors: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Advance each unresolved node's pointer to its ancestor's pointer, accumulating the depth."""
    should_jump = ~col("done") & col("_ahead").isNotNull()
    updated_nodes = salted_join(nodes, ancestors, "root", hot_keys, "left").withColumns(
        {
            "root": when(should_jump, col("_ahead.root")).otherwise(col("root")),
            "depth": col("depth") + when(should_jump, col("_ahead.depth")).otherwise(0),
            "done": ~should_jump | col("_ahead.done"),
        }
    )
    return updated_nodes.drop("_ahead")


def _run_pointer_jumping_pass(
    nodes: DataFrame, count: int, progress: DataFrame
) -> DataFrame:
    """Run one pass over the `count` unresolved nodes. `progress` holds the current state of all nodes."""
    ancestors = progress.select(
        col("node").alias("root"), struct("root", "depth", "done").alias("_ahead")
    )
    if count > BROADCAST_NODES:
        return _jump_pointers(nodes, ancestors, HotKeys.among(nodes, "root", count))
    # A jump reaches either a root or another unresolved node's target, so this lookup covers every jump in the pass.
    ancestor_lookup = broadcast(
        ancestors.join(broadcast(nodes.select("root")), "root", "left_semi")
    )
    for _ in range(_BROADCAST_JUMPS):
        nodes = _jump_pointers(nodes, ancestor_lookup, HotKeys({}))
    return nodes


def find_roots(edges: DataFrame) -> DataFrame:
    """Replace each node's `parent` with its `root` (the first ancestor with no parent) and its `depth` below that root.

    `edges` has one row per `node`; extra columns are preserved. Nodes in or below a cycle have no root and are dropped.

    Uses pointer jumping: each pass at least doubles the distance covered and writes only the nodes that were still
    unresolved. If any of those can reach a root, the nearest does so in the next pass, so a pass that resolves no
    nodes means only cycles remain.
    """
    unresolved_count_expr = count_if(~col("done"))
    initial_state = edges.withColumnRenamed("parent", "root").withColumns(
        {"depth": lit(1).cast("bigint"), "done": lit(False)}
    )
    current = scratch.save(initial_state, "links", unfinished=unresolved_count_expr)
    resolved_dfs: list[DataFrame] = []
    while num_unresolved := current.figures["unfinished"]:
        progress = reduce(DataFrame.unionByName, resolved_dfs, current.rows)
        updated_nodes = _run_pointer_jumping_pass(
            current.rows.filter(~col("done")), num_unresolved, progress
        )
        previous = current
        current = scratch.save(updated_nodes, "links", unfinished=unresolved_count_expr)
        if previous.size > num_unresolved:
            resolved_dfs.append(previous.rows.filter("done"))
        else:
            previous.discard()
        if current.figures["unfinished"] == num_unresolved:
            break
    return reduce(
        DataFrame.unionByName, resolved_dfs, current.rows.filter("done")
    ).drop("done")
