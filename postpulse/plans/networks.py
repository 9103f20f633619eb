"""Graph queries for reply threads, quote chains and the reply network."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.graphs import conversations
from postpulse.graphs.communities import find_largest_component_communities
from postpulse.graphs.components import connected_components
from postpulse.graphs.influence import page_rank
from postpulse.graphs.network import reply_edges
from postpulse.sources.dataset import load


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Map each status to its thread root, the first collected post in the thread."""
    return conversations.reply_threads(load(spark, folder, "statuses"))


def quote_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the root post, size and depth of each quote chain."""
    return conversations.quote_chains(load(spark, folder, "tweets"))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank in the reply graph."""
    return page_rank(reply_edges(load(spark, folder, "statuses")))


def reply_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts by connected component of the reply graph."""
    return connected_components(reply_edges(load(spark, folder, "statuses")))


def reply_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of accounts in the largest connected component of the reply graph."""
    return find_largest_component_communities(
        reply_edges(load(spark, folder, "statuses"))
    )
