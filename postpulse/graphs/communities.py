"""Modularity-based community detection using the Louvain method with synchronous node moves.

The heuristic that prevents two singleton communities from swapping labels is from Lu, Halappanavar and Kalyanaraman,
"Parallel heuristics for scalable community detection", 2015.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from postpulse.graphs.components import connected_components
from postpulse.graphs.network import (
    symmetrize_edges,
    contract_edges,
    find_hot_nodes,
    relabel,
    with_shuffle_hint,
)
from postpulse.operators.shuffles import HotKeys, salted_join, global_aggregate
from postpulse.sources import scratch
from postpulse.sources.scratch import MaterializedTable

# Convergence threshold: local-move passes and levels stop once the modularity gain falls below this value.
TOLERANCE = 0.002


class Communities(NamedTuple):
    """Community assignments as `(node, label)`, plus the nodes and edges of the contracted community graph."""

    members: MaterializedTable
    nodes: MaterializedTable
    graph: MaterializedTable


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(graph: MaterializedTable) -> MaterializedTable:
    """Assign each node to its own community and collect the metrics needed to compute modularity."""
    weight, degree = col("weight"), col("degree")
    nodes = graph.rows.groupBy(col("src").alias("node")).agg(
        F.sum(weight).alias("degree"),
        F.sum(when(col("src") == col("dst"), weight).otherwise(0)).alias("inside"),
        F.count("*").alias("links"),
    )
    metrics = {
        "total": F.sum(degree),
        "inside": F.sum("inside"),
        "squares": F.sum(degree.cast("double") * degree),
    }
    return scratch.save(nodes.withColumn("label", col("node")), "nodes", **metrics)


def _modularity(nodes: MaterializedTable, total_degree: float) -> float:
    return (
        nodes.figures["inside"] - nodes.figures["squares"] / total_degree
    ) / nodes.figures["total"]


def _run_local_move_pass(
    graph: MaterializedTable, hot_nodes: HotKeys, nodes: DataFrame, total_degree: float
) -> DataFrame:
    """Move each node to the neighbouring community with the highest modularity gain, if better than its current one.

    `left` is the node's previous label. The sum of `score` is the modularity before the move, up to scale and offset.
    """
    neighbour_edges = relabel(
        graph.rows.filter(col("src") != col("dst")), "dst", nodes, hot_nodes
    )
    own_community_edges = nodes.select(
        col("node").alias("src"), col("label").alias("dst"), lit(0).alias("weight")
    )
    volumes = nodes.groupBy(col("label").alias("dst")).agg(
        F.sum("degree").alias("volume"), F.count("*").alias("n")
    )
    hot_communities = HotKeys.among(nodes, "label", graph.size, weight="links")
    candidates = salted_join(
        _sum_edge_weights(neighbour_edges.unionByName(own_community_edges)),
        with_shuffle_hint(volumes),
        "dst",
        hot_communities,
    )
    candidates = salted_join(
        candidates.withColumnRenamed("src", "node"),
        with_shuffle_hint(nodes),
        "node",
        hot_nodes,
    )

    is_current = col("dst") == col("label")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - col("degree") * (volume_without_node / total_degree)
    community = struct("n", "volume", "dst")
    best_moves = candidates.groupBy("node", "degree", "links").agg(
        max_by(community, struct(gain, is_current, "dst")).alias("best"),
        F.max(when(is_current, community)).alias("own"),
        F.max(when(is_current, gain)).alias("score"),
    )
    would_swap = (col("own.n") == 1) & (col("best") < col("own"))
    label = when(would_swap, col("own.dst")).otherwise(col("best.dst"))
    return best_moves.select(
        "node",
        "degree",
        "links",
        label.alias("label"),
        col("own.dst").alias("left"),
        "score",
    )


def _optimize_modularity(
    graph: MaterializedTable,
    nodes: MaterializedTable,
    total_degree: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until no node moves or the gain is below `tolerance`, and return the best `(node, label)` assignment."""
    hot_nodes = find_hot_nodes(graph, "src")
    current = nodes
    best = None
    metrics = {
        "score": F.sum("score") / nodes.figures["total"],
        "moves": count_if(col("label") != col("left")),
    }
    for iteration in count():
        updated_nodes = _run_local_move_pass(
            graph,
            hot_nodes,
            current.rows.select("node", "degree", "links", "label"),
            total_degree,
        )
        current = scratch.save(updated_nodes, "moves", **metrics)
        gain = current.figures["score"] - (best.figures["score"] if best else 0)
        if gain > 0 or not best:
            if best:
                best.discard()
            best = current
        # The first pass can reduce modularity, since nodes join neighbours that move at the same time.
        if not current.figures["moves"] or (iteration > 1 and gain < tolerance):
            return best.rows.select("node", col("left").alias("label"))


def find_communities(
    edges: DataFrame, tolerance: float = TOLERANCE, network_weight: int | None = None
) -> Communities:
    """Detect communities in a weighted graph, ignoring edge direction.

    Each level runs local moves and then contracts every community to a single node, until the modularity gain is below
    `tolerance`. If the input consists of disjoint networks that each have total edge weight `network_weight`, each is
    clustered as if it were the only one.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    graph = scratch.save(_sum_edge_weights(symmetrize_edges(edges)), "graph")
    members = nodes = _init_singleton_communities(graph)
    total_degree = 2 * network_weight if network_weight else nodes.figures["total"]
    while graph.size:
        labels = _optimize_modularity(graph, nodes, total_degree, tolerance)
        contracted_graph = scratch.save(
            _sum_edge_weights(contract_edges(graph, labels)), "graph"
        )
        contracted_nodes = _init_singleton_communities(contracted_graph)
        gain = _modularity(contracted_nodes, total_degree) - _modularity(
            nodes, total_degree
        )
        if gain > 0:
            updated_members = relabel(
                members.rows.select("node", "label"),
                "label",
                labels,
                find_hot_nodes(members, "label"),
            )
            members = scratch.save(updated_members, "members", replaces=members)
            graph.discard()
            nodes, graph = contracted_nodes, contracted_graph
        if gain < tolerance:
            break
    return Communities(members, nodes, graph)


def find_largest_component_communities(
    edges: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect communities in the largest connected component of a weighted graph, ignoring edge direction.

    Returns `account_id`, `community_id` (the smallest member id), `community_size`, and `cohesion`: the fraction of the
    community's sent and received replies that are internal to it. The result is deterministic.

    No community spans two components, so components are computed last, on the much smaller community graph.
    """
    members, nodes, graph = find_communities(edges, tolerance)
    component_ids = connected_components(graph.rows).select(
        col("account_id").alias("label"), "component_id"
    )
    communities = scratch.save(
        members.rows.groupBy("label")
        .agg(F.min("node").alias("community_id"), F.count("*").alias("community_size"))
        .join(
            nodes.rows.select(
                "label", (col("inside") / col("degree")).alias("cohesion")
            ),
            "label",
        )
        .join(component_ids, "label", "left")
        .withColumn("component_id", coalesce("component_id", "label")),
        "communities",
    ).rows
    largest_first = struct(-F.sum("community_size"), F.min("community_id"))
    components = communities.groupBy("component_id").agg(largest_first.alias("place"))
    largest_component = communities.filter(
        col("component_id")
        == global_aggregate(components, min_by("component_id", "place"))
    )
    enriched_members = salted_join(
        members.rows, largest_component, "label", find_hot_nodes(members, "label")
    )
    return enriched_members.select(
        col("node").alias("account_id"), "community_id", "community_size", "cohesion"
    )
