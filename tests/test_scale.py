"""Scalability tests for large and skewed tables: block-wise windows, salting, pushdown and shuffle avoidance."""

import operator
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from postpulse.functions.numbers import floor_div
from postpulse.operators.ordered import (
    pair_consecutive_rows,
    with_running_aggregate,
    with_trailing_sums,
)
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.operators.statuses import get_first_deliveries
from postpulse.plans import load_reference_sql
from postpulse.plans.catalog import QUERIES
from postpulse.sources import scratch
from postpulse.sources.dataset import load
from tests.support import assert_rows_equal, rows, run_sql

POSITIONS = sorted(random.Random(5).sample(range(-200, 200), 120))


@pytest.fixture
def series(spark):
    return spark.createDataFrame(
        [("hot", p) for p in POSITIONS] + [("lone", 3)], "key string, position long"
    )


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_blockwise_operators_match_single_window_for_any_block_size(series, size):
    block = floor_div(col("position"), size)
    for threshold in (0, 4):
        pairs_df = pair_consecutive_rows(
            series,
            ["key"],
            ["position"],
            block,
            expr("after.position - before.position") > threshold,
        )
        expected = [
            (a, b) for a, b in zip(POSITIONS, POSITIONS[1:]) if b - a > threshold
        ]
        assert (
            rows(pairs_df.selectExpr("before.position AS a", "after.position AS b"))
            == expected
        )

    running_df = with_running_aggregate(
        series, ["key"], "position", block, "position", F.sum, operator.add
    ).filter("key = 'hot'")
    expected = [
        (position, running_sum, sum(POSITIONS))
        for position, running_sum in zip(POSITIONS, accumulate(POSITIONS))
    ]
    assert rows(running_df, "position", "running", "total") == expected

    trailing_df = with_trailing_sums(
        series, ["key"], col("position"), size, size, n=lit(1)
    ).filter("key = 'hot'")
    assert rows(trailing_df, "position", "n") == [
        (p, sum(p - size <= q <= p for q in POSITIONS)) for p in POSITIONS
    ]


def test_salting_spreads_hot_key_and_preserves_join_row_count(spark):
    facts_df = spark.range(900_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    hot_keys = HotKeys.among(facts_df, "key", 900_000)
    assert list(hot_keys.lanes) == [0]
    assert (
        facts_df.groupBy("key", hot_keys.own_lane("key", "id"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100_000
    )
    assert (
        salted_join(facts_df, spark.range(3).toDF("key"), "key", hot_keys).count()
        == 300_002
    )


@pytest.mark.parametrize(
    "name",
    [
        "apply_delete_notices",
        "most_quoted_tweets",
        "most_replied_accounts",
        "quote_chains",
        "redelivered_tweets",
        "reply_threads",
        "statuses_to_dashboard",
        "stream_keyword_counts",
        "track_keyword_list",
        "upsert_tweets",
    ],
)
def test_large_input_code_paths_match_reference_sql(
    spark, awkward_data, as_if_huge, name
):
    assert_rows_equal(
        QUERIES[name](spark, awkward_data),
        run_sql(awkward_data, load_reference_sql(name)),
    )


@pytest.mark.parametrize(
    "name",
    ["decode_messages", "flatten_statuses", "label_tweet_types", "track_keywords"],
)
def test_narrow_transformations_scan_and_parse_once_without_shuffle(
    spark, awkward_data, name
):
    plan = (
        QUERIES[name](spark, awkward_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("FileScan") == 1
        and "Exchange" not in plan
        and plan.count('{"values":[') <= 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "activity_cube",
        "lateness_profile",
        "offset_gaps",
        "platform_share_history",
        "platform_switches",
        "reply_response_times",
        "retweet_cascades",
        "top_platforms_per_language",
        "track_keyword_list",
        "tweet_timeline",
    ],
)
def test_multi_branch_queries_scan_once_without_cartesian_or_nested_loop_joins(
    spark, awkward_data, name
):
    plan = get_final_plan(QUERIES[name](spark, awkward_data))
    term_list_scans = plan.count("FileScan parquet [term_id")
    assert (
        plan.count("FileScan") - term_list_scans == 1
        and term_list_scans <= 1
        and "EvalPython" not in plan
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name",
    ["author_influence", "reply_communities", "reply_components", "reply_threads"],
)
def test_iterative_results_read_from_checkpoint_dir_not_executor_storage(
    spark, awkward_data, name
):
    result_df = QUERIES[name](spark, awkward_data)
    files = result_df.inputFiles()
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    assert "InMemoryRelation" not in plan and "LogicalRDD" not in plan


@pytest.mark.parametrize("name", ["approx_audience_overlap", "keyword_sentiment"])
def test_term_matching_uses_broadcast_join_without_python_udfs(
    spark, awkward_data, name
):
    plan = get_final_plan(QUERIES[name](spark, awkward_data))
    assert "BroadcastHashJoin [_word" in plan and "EvalPython" not in plan


@pytest.mark.parametrize("name", ["predict_retweeted", "redelivered_tweets"])
def test_queries_with_intermediate_tables_read_their_input_once(
    spark, awkward_data, monkeypatch, name
):
    step_dfs, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df, *args: step_dfs.append(df) or original_save(df, *args),
    )
    step_dfs.append(QUERIES[name](spark, awkward_data))
    (source_scan_df,) = (
        df for df in step_dfs if any(awkward_data in file for file in df.inputFiles())
    )
    plan = source_scan_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Expand" not in plan


def test_statuses_bucketed_by_id_are_deduplicated_without_a_shuffle(
    spark, awkward_data, tmp_path
):
    load(spark, awkward_data, "statuses").write.bucketBy(4, "id").saveAsTable(
        "bucketed", path=str(tmp_path / "t")
    )
    posts_df = get_first_deliveries(spark.table("bucketed"), "text")
    assert "Exchange" not in posts_df._jdf.queryExecution().executedPlan().toString()


def test_lookback_query_uses_predicate_pushdown_and_column_pruning(spark, awkward_data):
    plan = get_final_plan(QUERIES["recent_tweet_count"](spark, awkward_data))
    assert (
        "GreaterThanOrEqual(created" in plan
        and "ReadSchema: struct<created:timestamp>" in plan
    )
