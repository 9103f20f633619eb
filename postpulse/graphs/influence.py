"""Weighted PageRank of the reply network."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when, zeroifnull

from postpulse.graphs.network import find_hot_nodes
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch

# This many steps share one shuffle of the edges, and are all that a lost executor can cost.
_STEPS_PER_CHECKPOINT = 5


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    """`(node, sent, received)`: each account's outgoing and incoming weight."""
    weight = col("weight")
    zero = lit(0).cast("bigint")
    ends = stack(lit(2), "src", weight, zero, "dst", zero, weight).alias(
        "node", "sent", "received"
    )
    return (
        edges.select(ends)
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )


def _build_transitions(
    edges: DataFrame, accounts: DataFrame, prolific: HotKeys, damping: float
) -> DataFrame:
    """`(node, dst, share)`: the part of a score that goes along each edge, and for receivers a loop without one."""
    sending = salted_join(
        edges.withColumnRenamed("src", "node"), accounts, "node", prolific
    )
    shares = sending.select(
        "node", "dst", (damping * col("weight") / col("sent")).alias("share")
    )
    loops = accounts.filter(col("received") > 0).select(
        "node", col("node").alias("dst")
    )
    return shares.unionByName(loops, allowMissingColumns=True)


def _propagate_flows(
    flows: DataFrame, routes: DataFrame, prolific: HotKeys, steps: Sequence[int]
) -> DataFrame:
    """Each node's `flow_<step>` for consecutive steps, from that of the step before. The loops carry them along."""
    for step in steps:
        arriving = F.sum(col("share") * col(f"flow_{step - 1}")).alias(f"flow_{step}")
        earlier = [f"flow_{done}" for done in steps if done < step]
        carried = [
            F.sum(when(col("share").isNull(), col(name))).alias(name)
            for name in earlier
        ]
        flows = (
            salted_join(routes, flows, "node", prolific)
            .groupBy(col("dst").alias("node"))
            .agg(arriving, *carried)
        )
    return flows


def _compute_base_scores(totals: Sequence[float]) -> list[float]:
    """What every account is given at each step so that the scores sum to 1, from the total flow after each step."""
    bases: list[float] = []
    for _ in totals:
        still_flowing = sum(
            base * total for base, total in zip(reversed(bases), totals[1:])
        )
        bases.append((1 - still_flowing) / (totals[0] or 1))
    return bases


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """`(account_id, score, replies_received)` after exactly `steps` steps from equal scores. Scores sum to 1.

    At each step, whatever is damped or held by an account that replies to no one is shared out equally, as a base.
    Waiting for that sum would end the query at every step. But scores are linear in the bases: if `flow_k` is what
    reaches an account k steps after every account was given 1, its score is the sum of each `flow_k` times the base
    of k steps ago. So the flows are walked with one join and one sum per step, and weighted at the end.
    """
    links = scratch.save(edges, "edges")
    accounts = scratch.save(_compute_weighted_degrees(links.rows), "accounts")
    prolific = find_hot_nodes(links, "src")
    routes = scratch.save(
        _build_transitions(links.rows, accounts.rows, prolific, damping),
        "routes",
        replaces=links,
    )

    flows = accounts.rows.withColumn("flow_0", lit(1.0))
    totals = [accounts.size]
    stretches = [(range(1), flows)]
    for first in range(1, steps + 1, _STEPS_PER_CHECKPOINT):
        stretch = range(first, min(first + _STEPS_PER_CHECKPOINT, steps + 1))
        sums = {f"flow_{step}": F.sum(f"flow_{step}") for step in stretch}
        saved = scratch.save(
            _propagate_flows(flows, routes.rows, prolific, stretch), "flows", **sums
        )
        flows = saved.rows.withColumn("received", lit(0))
        totals += [saved.figures[name] or 0.0 for name in sums]
        stretches.append((stretch, flows))
    routes.discard()

    bases = _compute_base_scores(totals)
    parts = []
    for stretch, rows in stretches:
        weighted = sum(
            bases[steps - step] * zeroifnull(f"flow_{step}") for step in stretch
        )
        parts.append(rows.select("node", "received", weighted.alias("part")))
    by_account = reduce(DataFrame.unionByName, parts).groupBy(
        col("node").alias("account_id")
    )
    return by_account.agg(
        F.sum("part").alias("score"), F.sum("received").alias("replies_received")
    )
