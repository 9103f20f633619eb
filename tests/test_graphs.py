"""Test iterative graph jobs against brute-force results on long paths, stars, cycles and random graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from postpulse.graphs.communities import (
    find_communities,
    find_largest_component_communities,
)
from postpulse.graphs.components import connected_components
from postpulse.graphs.forests import find_roots
from postpulse.graphs.influence import page_rank
from postpulse.graphs.network import reply_edges
from postpulse.plans import networks
from postpulse.sources import scratch
from postpulse.sources.dataset import load
from tests.support import deduplicate_statuses, collect_records, rows


def make_edges_df(spark, weights):
    return spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "src long, dst long, weight long",
    )


@pytest.fixture(scope="module")
def network():
    """Return edge weights for a shuffled path, outward and inward stars, and a sparse random graph with very large IDs."""
    rng = random.Random(3)
    path = rng.sample(range(-100, 100), 200)
    star_edges = [(1000, leaf) for leaf in range(1001, 1050)] + [
        (leaf, 2500) for leaf in range(2000, 2050)
    ]
    random_edges = [
        tuple(2**62 + node for node in rng.sample(range(150), 2)) for _ in range(120)
    ]
    return {
        edge: rng.randint(1, 5)
        for edge in [*zip(path, path[1:]), *star_edges, *random_edges]
    }


def test_reply_edges_count_first_deliveries_and_exclude_self_replies(
    spark, awkward_tables, awkward_data
):
    reply_pairs = [
        (post["author_id"], post["in_reply_to_user_id"])
        for post in deduplicate_statuses(awkward_tables["statuses"])
    ]
    expected = Counter(
        pair for pair in reply_pairs if None not in pair and pair[0] != pair[1]
    )
    assert {
        (src, dst): weight
        for src, dst, weight in rows(reply_edges(load(spark, awkward_data, "statuses")))
    } == expected


def test_find_roots_resolves_deep_chains_and_excludes_cycles(spark, any_size):
    parents = {node: node - 1 for node in range(1, 300)} | {
        leaf: 150 for leaf in range(400, 450)
    }
    cycles = {500: 500, 501: 502, 502: 503, 503: 501, 504: 501}
    edges_df = spark.createDataFrame(
        list((parents | cycles).items()), "node long, parent long"
    )
    assert rows(find_roots(edges_df), "node", "root", "depth") == [
        (node, 0, parent + 1) for node, parent in parents.items()
    ]


def test_connected_components_match_min_label_propagation(spark, network, any_size):
    labels = {node: node for edge in network for node in edge}
    while mismatched_edges := [
        (src, dst) for src, dst in network if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    sizes = Counter(labels.values())
    expected = sorted(
        (node, component_id, sizes[component_id])
        for node, component_id in labels.items()
    )
    assert rows(connected_components(make_edges_df(spark, network))) == expected


def test_page_rank_matches_power_iteration(spark, network, any_size):
    nodes = {node for edge in network for node in edge}
    out_weights = Counter()
    in_weights = Counter()
    for (src, dst), weight in network.items():
        out_weights[src] += weight
        in_weights[dst] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (src, dst), weight in network.items():
            contributions[dst] += ranks[src] * weight / out_weights[src]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    expected = [
        (node, pytest.approx(ranks[node], rel=1e-10), in_weights[node])
        for node in sorted(nodes)
    ]
    assert rows(page_rank(make_edges_df(spark, network))) == expected


def test_community_detection_finds_planted_cliques_in_largest_component(
    spark, any_size
):
    cliques = [range(start, start + 8) for start in (0, 10, 20, 30)]
    clique_edges = {pair: 2 for clique in cliques for pair in combinations(clique, 2)}
    other_edges = {(7, 10): 1, (17, 20): 1, (27, 30): 1, (37, 0): 1, (98, 99): 50}
    communities_df = find_largest_component_communities(
        make_edges_df(spark, clique_edges | other_edges)
    )
    expected = [
        (node, clique[0], 8, pytest.approx(112 / 114))
        for clique in cliques
        for node in clique
    ]
    assert rows(communities_df) == expected


def test_lower_tolerance_runs_more_sweeps(spark, monkeypatch):
    # Each sweep propagates community assignments only a short distance from the high-weight end of the path.
    path = {(node, node + 1): node + 1 for node in range(12)}
    sweep_flags, original_save = [], scratch.save

    def save_spy(df, purpose, **kwargs):
        sweep_flags.append(purpose == "moves")
        return original_save(df, purpose, **kwargs)

    monkeypatch.setattr(scratch, "save", save_spy)
    sweep_counts = {}
    for tolerance in (1, 1e-9):
        sweep_flags.clear()
        assert (
            find_communities(make_edges_df(spark, path), tolerance).members.size == 13
        )
        sweep_counts[tolerance] = next(
            len(list(group)) for is_sweep, group in groupby(sweep_flags) if is_sweep
        )
    assert sweep_counts[1e-9] > sweep_counts[1]


def test_community_detection_avoids_broadcasts(spark, monkeypatch):
    plans = defaultdict(str)
    original_save = scratch.save

    def save_spy(df, purpose, **kwargs):
        df.collect()
        plans[purpose] += df._jdf.queryExecution().executedPlan().toString()
        return original_save(df, purpose, **kwargs)

    monkeypatch.setattr(scratch, "save", save_spy)
    triangles = {
        pair: 1
        for start in (0, 10)
        for pair in combinations(range(start, start + 3), 2)
    }
    assert (
        find_communities(make_edges_df(spark, triangles), tolerance=1).nodes.size == 2
    )
    assert plans.keys() == {"graph", "nodes", "moves", "members"}
    assert not [purpose for purpose, plan in plans.items() if "Broadcast" in plan]


def test_sample_communities_have_high_modularity(spark, sample):
    community_by_account = {
        row["account_id"]: row["community_id"]
        for row in collect_records(networks.reply_communities(spark, sample))
    }
    internal_weight, volumes = 0, defaultdict(int)
    for src, dst, weight in rows(reply_edges(load(spark, sample, "statuses"))):
        if src in community_by_account:
            internal_weight += (
                2 * weight * (community_by_account[src] == community_by_account[dst])
            )
            volumes[community_by_account[src]] += weight
            volumes[community_by_account[dst]] += weight
    total_volume = sum(volumes.values())
    modularity = internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )
    assert internal_weight / total_volume > 0.5 and modularity > 0.4
