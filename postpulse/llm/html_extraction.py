"""Extract the main text of web pages, selecting the content container by per-host consensus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from postpulse.llm.html_blocks import read_page
from postpulse.llm.text import or_empty, apply_text_udf, url_host
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch

_PAGE_SCHEMA = "struct<blocks: array<string>, containers: array<struct<score: double, path: string, first: int, end: int>>>"


def _select_best_container(containers: Column, consensus_paths: Column) -> Column:
    """Select the container with the highest-priority consensus path, falling back to any path if none matches.

    `consensus_paths` is in ascending order of priority. Ties are broken by highest score, then by the earliest,
    shortest and deepest container.
    """

    def sort_key(container: Column) -> Column:
        priority = coalesce(array_position(consensus_paths, container["path"]), lit(0))
        tiebreakers = -container["first"], -container["end"], length(container["path"])
        return struct(
            priority, container["score"], *tiebreakers, container.alias("container")
        )

    return array_max(transform(containers, sort_key))["container"]


def _find_consensus_paths(
    parsed_df: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return consensus paths as `(host, winners)`. `min_share` bounds the array size for any page or path count."""
    choices_df = parsed_df.select(
        "host",
        _select_best_container(col("containers"), array().cast("array<string>")).alias(
            "choice"
        ),
    )
    valid_df = choices_df.filter((col("host") != "") & (col("choice.score") > 0))
    votes = scratch.save(
        valid_df.groupBy("host", "choice.path").agg(count("*").alias("votes")),
        "path-votes",
    )
    host_totals_df = votes.rows.groupBy("host").agg(F.sum("votes").alias("turnout"))
    joined_df = salted_join(
        votes.rows,
        host_totals_df,
        "host",
        HotKeys.among(votes.rows, "host", votes.size),
    )
    # Exclude the empty path: every page has it, so it would override better containers on other pages.
    is_consensus = (col("path") != "") & (
        col("votes") >= greatest(lit(min_votes), min_share * col("turnout"))
    )
    sorted_paths = sort_array(collect_list(struct("votes", "path")))["path"]
    return scratch.save(
        joined_df.filter(is_consensus)
        .groupBy("host")
        .agg(sorted_paths.alias("winners")),
        "host-paths",
    ).rows


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Extract each page's main text, returning `(page_id, url, text, path, by_consensus)` for every input row.

    Each page is parsed once into blocks and scored containers, and votes for the path of its best container. Any path
    with at least `min_votes` votes and `min_share` of its host's total is a consensus path, so a site can have several
    layouts. Text is extracted from the most-voted consensus path present in the page, which prevents a long list of
    teasers from outranking a short article. A page with no consensus path falls back to its own best container.

    The text is the container's blocks joined by blank lines, excluding menus, headers, footers, sidebars, notices,
    ads, forms, scripts, styles and comments. Character references are decoded and whitespace is collapsed.

    Null, empty or textless HTML yields empty text, and malformed markup is parsed on a best-effort basis. Pages without
    a host neither vote nor use consensus paths. Duplicate rows each vote and are each returned, ids may be null or
    duplicated, and empty input returns no rows. On equal votes, the path that sorts last takes priority.
    """
    parsed_page = apply_text_udf(read_page, _PAGE_SCHEMA, col("html")).alias("page")
    parsed_df = pages.select(
        "page_id", "url", url_host(or_empty("url")).alias("host"), parsed_page
    )
    parsed = scratch.save(
        parsed_df.select("page_id", "url", "host", "page.*"), "parsed-pages"
    )
    consensus_df = _find_consensus_paths(parsed.rows, min_votes, min_share)

    joined_df = salted_join(
        parsed.rows,
        consensus_df,
        "host",
        HotKeys.among(parsed.rows, "host", parsed.size),
        "left",
    )
    selected_df = joined_df.withColumn(
        "main", _select_best_container(col("containers"), col("winners"))
    )
    blocks = F.slice(
        "blocks", col("main.first") + 1, col("main.end") - col("main.first")
    )
    return selected_df.select(
        "page_id",
        "url",
        array_join(blocks, "\n\n").alias("text"),
        "main.path",
        coalesce(array_contains("winners", col("main.path")), lit(False)).alias(
            "by_consensus"
        ),
    )
