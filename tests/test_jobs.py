"""Test how reruns and interruptions affect the dashboard refresh, retention, load and backfill jobs."""

import re

import pyarrow.parquet as pq
import pytest

from postpulse.functions.times import HOUR
from postpulse.jobs import archive, dashboard, retention
from postpulse.jobs.charts import write_charts
from postpulse.sources.dataset import Dataset
from postpulse.sources.partitioned import PartitionedTable
from postpulse.sources.store import DATA_TABLES, RETIRED_IDS, PerTweetView, Store
from postpulse.streaming.consumer import store_batch
from tests.support import (
    Stopped,
    at,
    list_data_files,
    feed_line,
    make_df,
    write_batches,
    make_message,
    make_feed_lines,
    rows,
    make_status,
    stop_at_call,
    make_tweet,
)


def add(store, *tweets, tables=DATA_TABLES):
    store_batch(
        store,
        make_df(
            store.spark,
            "topic_messages",
            [make_message(tweet["tweet_id"], tweet) for tweet in tweets],
        ),
        tables,
    )
    return store


def counts(feeds_df, feed_name):
    return dict(rows(feeds_df.filter(feeds_df.feed == feed_name), "category", "count"))


def test_refresh_overwrites_only_its_own_snapshot(spark, tmp_path):
    store = add(Store.temporary(spark), make_tweet(1, at(0)), make_tweet(2, at(59.999)))
    results_path = str(tmp_path)
    dashboard.refresh(store, results_path, at(60))
    dashboard.refresh(store, results_path, at(120))
    add(store, make_tweet(3, at(10)))
    dashboard.refresh(store, results_path, at(60))
    dashboard.refresh(store, results_path, at(180), lookback=HOUR)
    totals_df = dashboard.read_snapshots(spark, results_path).filter(
        "feed = 'tweet_count_data'"
    )
    assert rows(totals_df, "as_of", "count") == [
        (at(60), 3),
        (at(120), 0),
        (at(180), 3),
    ]


def test_all_time_totals_stay_correct_after_compaction_and_late_rows(spark, tmp_path):
    store = Store.temporary(spark)

    def get_language_totals():
        return counts(
            dashboard.all_time_feed(store, "language_data", str(tmp_path)),
            "language_data",
        )

    add(
        store,
        make_tweet(1, at(0)),
        make_tweet(2, at(days=1)),
        make_tweet(3, at(days=1), language=None),
        tables=["languages"],
    )
    store.table("languages").compact()
    assert get_language_totals() == {"en": 2, None: 1}
    feed_df = dashboard.all_time_feed(store, "language_data", str(tmp_path))
    assert [str(tmp_path) in file for file in feed_df.inputFiles()] == [True]

    add(store, make_tweet(4, at(0)), make_tweet(5, at(1)), tables=["languages"])
    assert get_language_totals() == {"en": 3, None: 1}
    store.table("languages").compact()
    assert get_language_totals() == {"en": 3, None: 1}


def test_tweets_in_same_millisecond_count_once_except_in_per_tweet_view(spark):
    store = add(
        Store.temporary(spark), make_tweet(1, at(0.0001)), make_tweet(2, at(0.0009))
    )
    assert counts(dashboard.current_feeds(store, at(1)), "language_data") == {"en": 1}
    assert counts(
        dashboard.current_feeds(PerTweetView(store), at(1)), "language_data"
    ) == {"en": 2}


def test_write_charts_rerun_updates_without_double_counting(spark, tmp_path):
    store = add(Store.temporary(spark), make_tweet(1, at(0)), make_tweet(2, at(120)))
    write_charts(store, str(tmp_path))
    charts_df = write_charts(
        add(store, make_tweet(3, at(121), language="ja")), str(tmp_path)
    )
    points = rows(charts_df.filter("chart = 'tweet_count'"), "window_start", "count")
    assert points == [(at(0), 1), (at(60), 0), (at(120), 2)]
    assert rows(charts_df.filter("chart = 'languages'"), "category", "percentage") == [
        ("en", 66.7),
        ("ja", 33.3),
    ]


def test_read_since_prunes_irrelevant_day_partitions(spark, any_size):
    def ingest_tweet(offset, tweet):
        store_batch(
            store,
            make_df(spark, "topic_messages", [make_message(offset, tweet)]),
            ["tweets"],
        )

    def get_recent_ids_and_scanned_days():
        recent_df = store.read("tweets", since=at(days=29))
        scanned_days = {
            int(day)
            for day in re.findall(
                r"day=2024-01-(\d\d)", " ".join(recent_df.inputFiles())
            )
        }
        return [tweet_id for (tweet_id,) in rows(recent_df, "tweet_id")], scanned_days

    store = add(
        Store.temporary(spark),
        *(make_tweet(day, at(days=day)) for day in range(30)),
        tables=["tweets"]
    )
    store.table("tweets").compact()
    ingest_tweet(100, make_tweet(30, at(days=29)))
    ingest_tweet(101, make_tweet(2, at(days=29)))
    assert get_recent_ids_and_scanned_days() == ([2, 29, 30], {30})
    ingest_tweet(102, make_tweet(29, at(days=4)))
    assert get_recent_ids_and_scanned_days() == ([2, 30], {5, 30})
    # This message is earlier in the log than the version of the tweet stored in the 2024-01-10 partition.
    ingest_tweet(0, make_tweet(9, at(days=29)))
    assert get_recent_ids_and_scanned_days() == ([2, 30], {5, 10, 30})


def test_read_since_resolves_recently_written_rows_in_single_scan(spark):
    deliveries = [
        (0, make_tweet(1, at(0))),
        (61, make_tweet(1, at(61))),
        (62, make_tweet(2, at(62))),
        (63, make_tweet(2, at(5))),
    ]
    deliveries += [
        (64, make_tweet(3, at(6))),
        (65, make_tweet(4, at(65))),
        (65, make_tweet(4, at(66))),
    ]
    messages = [
        make_message(offset, tweet, appended_at=at(second))
        for offset, (second, tweet) in enumerate(deliveries)
    ]
    store = Store.temporary(spark)
    store_batch(store, make_df(spark, "topic_messages", messages), ["tweets"])
    recent_df = store.read("tweets", since=at(60))
    plan = recent_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert rows(recent_df, "tweet_id", "created") == [(1, at(61)), (4, at(66))]


def test_deleted_tweets_stay_excluded_and_remain_only_in_leftover_folders(
    spark, tmp_path, any_size
):
    store = add(
        Store(spark, str(tmp_path)), make_tweet(1), make_tweet(2), tables=["tweets"]
    )
    notices = [
        feed_line({"delete": {"status": {"id": tweet_id}}}) for tweet_id in (1, 3)
    ]
    for _ in range(2):
        retention.apply_delete_notices(
            store, make_df(spark, "feed_lines", make_feed_lines(notices))
        )
        add(store, make_tweet(1), make_tweet(3), make_tweet(4), tables=["tweets"])
        assert rows(store.read("tweets"), "tweet_id") == [(2,), (4,)]
    leftover_files = {
        file for folder in store.leftovers() for file in list_data_files(folder.path)
    }
    other_tables = [
        pq.ParquetFile(file).read()
        for file in set(list_data_files(str(tmp_path))) - leftover_files
    ]
    assert {
        row["tweet_id"]
        for table in other_tables
        for row in table.to_pylist()
        if "tweet_text" in row
    } == {2, 4}


def test_redelivered_expired_tweet_is_not_recounted_while_its_id_is_retained(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        add(store, make_tweet(1, at(0)), tables=["tweets"])
        assert rows(retention.tiered_counts(store), "tweet_count") == [(1,)]
        retention.roll_up_expired_tweets(store, at(days=1))
        assert rows(retention.tiered_counts(store), "tier", "tweet_count") == [
            ("summary", 1)
        ]
    assert store.table(RETIRED_IDS).versions().count() == 1
    retention.roll_up_expired_tweets(store, at(days=1), remember=-48 * HOUR)
    assert store.table(RETIRED_IDS).versions().count() == 0


def test_pipeline_stages_resume_from_their_checkpoints(spark, tmp_path):
    store = Store.temporary(spark)
    work_dir = str(tmp_path / "work")
    for batch in (
        [make_status(1, at(1)), make_status(2, at(2), text="off topic")],
        [make_status(3, at(3), lang="ja")],
    ):
        write_batches(tmp_path, "statuses", batch)
        feeds_df = dashboard.run_pipeline(
            Dataset(spark, str(tmp_path)).stream("statuses"),
            store,
            work_dir,
            as_of=at(60),
        )
    assert counts(feeds_df, "language_data") == {"en": 1, "ja": 1}
    assert store.table("tweets").versions().count() == 2


def test_rollup_retry_after_interruption_preserves_counts(spark):
    store = add(
        Store.temporary(spark),
        *(make_tweet(i, at(hours=10 * i)) for i in range(4)),
        tables=["tweets"]
    )
    store.table("tweets").compact()
    with stop_at_call(PartitionedTable, "commit", 0), pytest.raises(Stopped):
        retention.roll_up_expired_tweets(store, at(hours=25))
    assert (
        rows(retention.tiered_counts(store), "tier", "tweet_count")
        == [("detail", 1)] * 4
    )

    add(store, make_tweet(9, at(1)), tables=["tweets"])
    for _ in range(2):
        retention.roll_up_expired_tweets(store, at(hours=20))
        assert rows(
            retention.tiered_counts(store), "hour_start", "tier", "tweet_count"
        ) == [
            (at(0), "summary", 2),
            (at(hours=10), "summary", 1),
            (at(hours=20), "detail", 1),
            (at(hours=30), "detail", 1),
        ]


def test_backfill_overwrites_table_and_clears_stale_partitions(spark, tmp_path):
    archive.backfill_tweets(
        make_df(spark, "statuses", [make_status(1, at(0))]), str(tmp_path / "t")
    )
    rerun_df = archive.backfill_tweets(
        make_df(spark, "statuses", [make_status(1), make_status(1, at(days=1))]),
        str(tmp_path / "t"),
    )
    assert rows(rerun_df, "tweet_id", "day") == rows(
        spark.read.parquet(str(tmp_path / "t")), "tweet_id", "day"
    )
    assert rows(rerun_df, "created") == [(at(days=1),)]


def test_malformed_lines_are_quarantined_with_file_name_and_text(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines_df = make_df(
        spark,
        "feed_lines",
        make_feed_lines([feed_line(make_status(1)), '{"id":2,"te', " "]),
    )
    for _ in range(2):
        archive.load_lines(lines_df, str(tmp_path / "t"))
    quarantine_df = spark.read.parquet(str(tmp_path / "t/table=bad"))
    assert rows(quarantine_df, "file_name", "line") == [("feed.jsonl", '{"id":2,"te')]
    assert rows(
        spark.read.parquet(str(tmp_path / "t/table=status")).select("status.id")
    ) == [(1,)]
