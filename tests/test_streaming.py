"""Check that streaming jobs match single-batch results across batch splits, restarts and replays."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from postpulse import cli
from postpulse.functions.times import EPOCH, MINUTE, SECOND, as_utc
from postpulse.operators.categories import tweet_types
from postpulse.operators.wire import accepted_tweets
from postpulse.plans import load_reference_sql
from postpulse.plans.streams import stream_type_timeline
from postpulse.sources import dataset
from postpulse.sources.dataset import Dataset, load
from postpulse.sources.files import Location
from postpulse.sources.keyed import KeyedTable
from postpulse.sources.partitioned import PartitionedTable
from postpulse.streaming import watermarked
from postpulse.streaming.alerts import ViralAlerts
from postpulse.streaming.closed_counts import InstantTypeCounts, TypeTimeline
from postpulse.streaming.name_history import NameHistory
from postpulse.streaming.quotes import QuoteMatches
from postpulse.streaming.running_counts import CategoryTotals, KeywordCounts
from postpulse.streaming.sessions import AuthorSessions
from postpulse.streaming.tweet_timeline import TweetTimeline
from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    write_batches,
    make_message,
    rows,
    run_sql,
    make_status,
    stop_at_call,
    make_tweet,
    write_dataset,
)


def feed(job, folder, table, *batches, prepare=lambda stream_df: stream_df):
    """Write the input batches, run the job on all available data, and return the terminated query."""
    write_batches(folder, table, *batches)
    query = job.start(
        prepare(Dataset(job.spark, str(folder)).stream(table, files_per_batch=1))
    )
    query.awaitTermination()
    return query


def limit_slices(spark, monkeypatch, rows_per_slice):
    """Patch the batch size so watermarked jobs split a backlog into slices of about `rows_per_slice` rows."""
    bytes_per_core = (
        rows_per_slice
        * watermarked.STATE_BYTES_PER_ROW
        // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(dataset, "BATCH_BYTES_PER_CORE", max(1, bytes_per_core))


@pytest.mark.parametrize(
    ("name", "kind", "table"),
    [
        ("stream_tweet_timeline", TweetTimeline, "statuses"),
        ("stream_author_sessions", AuthorSessions, "statuses"),
        ("stream_viral_alerts", ViralAlerts, "statuses"),
        ("account_name_history", NameHistory, "statuses"),
        ("stream_category_totals", CategoryTotals, "topic_messages"),
        ("stream_keyword_counts", KeywordCounts, "tweets"),
    ],
)
def test_out_of_order_batches_match_reference_after_replay_and_compaction(
    spark, tmp_path, awkward_tables, awkward_data, name, kind, table
):
    def make_job():
        extra_args = (
            [load(spark, awkward_data, "track_terms")] if kind is KeywordCounts else []
        )
        job = kind(spark, str(tmp_path / "job"), *extra_args)
        job.compact_every = 2
        return job

    shuffled_rows = random.Random(1).sample(
        awkward_tables[table], len(awkward_tables[table])
    )
    feed(make_job(), tmp_path, table, shuffled_rows[0::3], shuffled_rows[1::3])
    with stop_at_call(KeyedTable, "upsert", 0, after_it=True), pytest.raises(
        Exception, match="Stopped"
    ):
        feed(make_job(), tmp_path, table, shuffled_rows[2::3])
    feed(make_job(), tmp_path, table, [])
    assert_rows_equal(
        make_job().read(), run_sql(awkward_data, load_reference_sql(name))
    )


def test_late_post_merges_two_sessions_across_midnight(spark, tmp_path):
    job = AuthorSessions(spark, str(tmp_path / "job"))
    before, midnight, after = (at(days=1, minutes=minutes) for minutes in (-30, 0, 30))
    feed(job, tmp_path, "statuses", [make_status(1, before), make_status(3, after)])
    assert rows(job.read(), "posts") == [(1,), (1,)]
    feed(
        job,
        tmp_path,
        "statuses",
        [make_status(2, midnight), make_status(1, after, posted_at=before)],
    )
    assert rows(job.read()) == [(1, before, after, 3)]


def test_job_handles_min_and_max_sentinel_timestamps(spark, tmp_path):
    sentinels = [as_utc(datetime.min), as_utc(datetime.max)]
    job = ViralAlerts(spark, str(tmp_path / "job"), min_pace=1)
    feed(
        job,
        tmp_path,
        "statuses",
        [make_status(i, retweet_of=i, posted_at=ts) for i, ts in enumerate(sentinels)],
    )
    assert rows(job.read()) == [(i, ts, 1) for i, ts in enumerate(sentinels)]


def test_closed_window_is_emitted_once_and_drops_late_rows(spark, tmp_path):
    def make_replies(*seconds):
        return [{"created": at(second), "type": "Reply"} for second in seconds]

    job = TypeTimeline(spark, str(tmp_path / "job"))
    feed(job, tmp_path, "tweet_types", make_replies(1, 69.999))
    assert rows(job.read()) == []
    query = feed(
        job,
        tmp_path,
        "tweet_types",
        make_replies(2, 70),
        make_replies(71),
        make_replies(3, 130),
    )
    assert rows(job.read()) == [
        (at(0), "Reply", 2, at(2)),
        (at(60), "Reply", 3, at(71)),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_replaying_out_of_order_files_drops_no_rows_as_late(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dataset, "BATCH_BYTES_PER_CORE", 1)
    write_batches(
        tmp_path,
        "tweet_types",
        *([{"created": at(hours=hour), "type": "Reply"}] for hour in (3, 2, 1, 0)),
    )
    assert rows(stream_type_timeline(spark, str(tmp_path)), "window_start") == [
        (at(hours=hour),) for hour in range(3)
    ]


def test_instant_counts_survive_restart_and_drop_late_rows(spark, tmp_path):
    def run_job(*seconds):
        batch = [
            make_message(i, make_tweet(i, at(second)))
            for i, second in enumerate(seconds)
        ]
        job = InstantTypeCounts(spark, str(tmp_path / "job"))
        feed(
            job,
            tmp_path,
            "topic_messages",
            batch,
            prepare=lambda messages_df: tweet_types(accepted_tweets(messages_df)),
        )
        return rows(job.read(), "created", "count")

    assert run_job(1, 1, 30) == [(at(1), 2)]
    assert run_job(1, 25, 30, 40) == [(at(1), 2), (at(25), 1), (at(30), 2)]


@pytest.mark.parametrize("lanes", [1, 3])
def test_quotes_match_across_restarts_and_expired_state_is_evicted(
    spark, tmp_path, lanes
):
    def run_job(*tweets):
        job = QuoteMatches(spark, str(tmp_path / "job"))
        job.lanes = lanes
        query = feed(job, tmp_path, "tweets", list(tweets))
        evicted_count = sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        return rows(job.read(), "tweet_id", "quoted_status_id"), evicted_count

    assert run_job(make_tweet(2, at(1805), quoted_status_id=1)) == ([], 0)
    at_boundary, past_boundary = (
        make_tweet(i, at(second), quoted_status_id=1)
        for i, second in ((3, 5400), (4, 5400.000001))
    )
    matches, evicted_count = run_job(
        make_tweet(1, at(1800)), at_boundary, past_boundary, make_tweet(5, at(hours=9))
    )
    assert matches == [(2, 1), (3, 1)] and evicted_count >= 4


def catch_up_quotes(spark, folder, *tweets):
    """Write the tweets, process the backlog with a new QuoteMatches instance, and return the matches."""
    write_batches(folder, "tweets", list(tweets))
    return QuoteMatches(spark, str(folder / "job")).catch_up(
        Dataset(spark, str(folder)).stream("tweets")
    )


def test_unmatchable_tweets_are_filtered_before_streaming(spark, tmp_path):
    originals = [make_tweet(hour, at(hours=hour)) for hour in range(10)]
    matches_df = catch_up_quotes(
        spark, tmp_path, *originals, make_tweet(20, at(hours=3), quoted_status_id=2)
    )
    assert rows(matches_df, "tweet_id", "quoted_status_id") == [(20, 2)]
    streamed_df = spark.read.parquet(str(tmp_path / "job/input/spent/*/*.parquet"))
    assert rows(streamed_df, "tweet_id") == [(2,), (8,), (9,), (20,)]


def test_quotes_match_originals_in_earlier_and_later_backlogs(spark, tmp_path):
    pending_quote = make_tweet(3, at(0.0009, hours=5), quoted_status_id=4)
    catch_up_quotes(
        spark,
        tmp_path,
        make_tweet(1, at(0)),
        make_tweet(2, at(-9.999999, hours=4)),
        pending_quote,
    )
    catch_up_quotes(spark, tmp_path, make_tweet(7, at(1), quoted_status_id=1))
    boundary_quote = make_tweet(5, at(-9.999999, hours=5), quoted_status_id=2)
    matches_df = catch_up_quotes(
        spark,
        tmp_path,
        make_tweet(4, pending_quote["created"]),
        boundary_quote,
        make_tweet(6, at(hours=9)),
    )
    assert rows(matches_df, "tweet_id", "quoted_status_id") == [(3, 4), (5, 2)]


def test_pending_quote_matches_without_persisted_max_event_time(spark, tmp_path):
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(QuoteMatches, "needed")
        catch_up_quotes(spark, tmp_path, make_tweet(2, at(5), quoted_status_id=1))
    matches_df = catch_up_quotes(
        spark, tmp_path, make_tweet(1, at(0)), make_tweet(3, at(hours=9))
    )
    assert rows(matches_df, "tweet_id", "quoted_status_id") == [(2, 1)]


def test_quote_matching_handles_nulls_and_duplicates_in_long_backlog(spark, tmp_path):
    matches_df = catch_up_quotes(
        spark,
        tmp_path,
        *[
            make_tweet(1, at(0), user=None, quoted_status_id=None),
            make_tweet(2, at(9), quoted_status_id=1),
        ]
        * 2,
        make_tweet(1, at(5)),
        make_tweet(None, at(9), quoted_status_id=1),
        make_tweet(3, None, quoted_status_id=1),
        make_tweet(4, at(9), quoted_status_id=4),
        make_tweet(5, at(9)),
        make_tweet(5, at(9), quoted_status_id=1),
        make_tweet(None, at(hours=9)),
    )
    assert rows(matches_df) == [
        (2, 1, at(9), None, at(0)),
        (2, 1, at(9), "someone", at(5)),
    ]


def test_nearly_empty_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    write_batches(tmp_path, "tweets", [make_tweet(1)])
    job = QuoteMatches(spark, str(tmp_path / "job"))
    existing_paths = set(local_dir.iterdir())
    query = job.start(
        Dataset(spark, str(tmp_path)).stream("tweets"), live=True, every=SECOND
    )
    try:
        query.processAllAvailable()
        store_dirs = set(local_dir.iterdir()) - existing_paths
        allocated_bytes = [
            file.stat().st_blocks * 512
            for store_dir in store_dirs
            for file in store_dir.glob("workingDir*/MANIFEST-*")
        ]
    finally:
        query.stop()
    assert allocated_bytes and max(allocated_bytes) < 2**20


@pytest.mark.parametrize(
    ("name", "kind", "table", "prepare"),
    [
        (
            "stream_type_timeline",
            TypeTimeline,
            "tweet_types",
            lambda types_df: types_df,
        ),
        ("stream_quote_matches", QuoteMatches, "tweets", lambda tweets_df: tweets_df),
        (
            "stream_watermarked_type_counts",
            InstantTypeCounts,
            "topic_messages",
            cli.LOG_JOBS["type-counts"][1],
        ),
    ],
)
def test_out_of_order_backlog_is_processed_in_multiple_event_time_slices(
    spark,
    tmp_path,
    monkeypatch,
    awkward_tables,
    awkward_data,
    name,
    kind,
    table,
    prepare,
):
    shuffled_rows = random.Random(2).sample(
        awkward_tables[table], len(awkward_tables[table])
    )
    write_batches(tmp_path, table, shuffled_rows[0::2], shuffled_rows[1::2])
    limit_slices(
        spark, monkeypatch, prepare(load(spark, awkward_data, table)).count() // 3
    )
    result_df = kind(spark, str(tmp_path / "job")).catch_up(
        prepare(Dataset(spark, str(tmp_path)).stream(table, 1))
    )
    assert_rows_equal(result_df, run_sql(awkward_data, load_reference_sql(name)))
    assert len(list((tmp_path / "job/progress/sources/0").glob("[0-9]*"))) >= 3


def test_backlog_is_counted_exactly_once_despite_crash_after_each_rename(
    spark, tmp_path, monkeypatch
):
    limit_slices(spark, monkeypatch, 2)
    for minutes in ([9, 1], [1, 0]):
        write_batches(
            tmp_path,
            "tweet_types",
            [{"created": at(minutes=minute), "type": "Reply"} for minute in minutes],
        )
    job = TypeTimeline(spark, str(tmp_path / "job"))
    types_df = Dataset(spark, str(tmp_path)).stream("tweet_types", 1)
    for restart_count in count():
        try:
            with stop_at_call(Location, "move_to", 0, after_it=True):
                job.follow(types_df)
        except Exception as error:
            assert isinstance(error, Stopped) or "Stopped" in str(error)
        else:
            break
    assert restart_count > 5 and rows(job.read(), "window_start", "count") == [
        (at(0), 1),
        (at(60), 2),
    ]


def test_rows_at_and_before_the_epoch_are_counted(spark, tmp_path):
    timestamps = [as_utc(datetime.min), EPOCH - MINUTE, EPOCH]
    write_batches(
        tmp_path,
        "tweet_types",
        [{"created": created, "type": "Reply"} for created in (*timestamps, at(0))],
    )
    types_df = Dataset(spark, str(tmp_path)).stream("tweet_types")
    for job_cls in (InstantTypeCounts, TypeTimeline):
        counts_df = job_cls(spark, str(tmp_path / job_cls.__name__)).catch_up(types_df)
        assert [row[:3] for row in rows(counts_df)] == [
            (created, "Reply", 1) for created in timestamps
        ]


def test_follow_log_matches_redelivered_quotes_once_with_out_of_order_files(
    spark, tmp_path
):
    batches = [
        [make_tweet(3, at(days=9))],
        [make_tweet(4, at(days=9))],
        [make_tweet(2, at(5), quoted_status_id=1), make_tweet(1, at(0))] * 2,
    ]
    log_path = write_batches(
        tmp_path,
        "topic_messages",
        *([make_message(*entry) for entry in enumerate(batch)] for batch in batches),
    )
    command = f"follow-log quote-matches --log recorded:{log_path} --output {tmp_path}/job --files-per-batch 1"
    cli.main(command.split(), spark)
    assert rows(
        QuoteMatches(spark, str(tmp_path / "job")).read(),
        "tweet_id",
        "quoted_status_id",
    ) == [(2, 1)]
    assert QuoteMatches.lanes > 1


def test_live_watermarked_job_processes_new_files_until_stopped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(watermarked, "LIVE_BATCH", SECOND)
    write_batches(
        tmp_path,
        "tweet_types",
        [{"created": at(minutes=minute), "type": "Reply"} for minute in (0, 5)],
    )
    job = TypeTimeline(spark, str(tmp_path / "job"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.follow, Dataset(spark, str(tmp_path)).stream("tweet_types"), live=True
        )
        try:
            for expected_window_count in (1, 2):
                while job.read().count() < expected_window_count:
                    assert not future.done()
                    time.sleep(0.2)
                write_batches(
                    tmp_path,
                    "tweet_types",
                    [{"created": at(minutes=9), "type": "Reply"}],
                )
        finally:
            with stop_at_call(watermarked.TimeOrder, "deliver", 0):
                assert isinstance(future.exception(), Stopped)
    assert (
        rows(job.read(), "window_start") == [(at(0),), (at(minutes=5),)]
        and not spark.streams.active
    )


@pytest.mark.parametrize(
    "kind", [TweetTimeline, AuthorSessions, ViralAlerts, NameHistory]
)
def test_batch_with_late_row_scans_only_nearby_day_partitions(
    spark, tmp_path, monkeypatch, kind
):
    def make_posts(*days):
        return [
            make_status(day, at(days=day, hours=12), retweet_of=0, user={"name": "Ann"})
            for day in days
        ]

    job = kind(spark, str(tmp_path / "job"))
    job.compact_every = 1
    feed(job, tmp_path, "statuses", make_posts(*range(30)), [])
    scanned_days = set()
    original_scan = PartitionedTable.scan

    def scan_spy(table, *folders):
        df = original_scan(table, *folders)
        scanned_days.update(
            int(day) - 1
            for day in re.findall(r"day=2024-01-(\d\d)", " ".join(df.inputFiles()))
        )
        return df

    monkeypatch.setattr(PartitionedTable, "scan", scan_spy)
    feed(job, tmp_path, "statuses", make_posts(3, 30))
    assert {3} <= scanned_days <= {3, 4, 30}


def test_late_post_merges_into_session_ending_days_later(spark, tmp_path):
    job = AuthorSessions(spark, str(tmp_path / "job"))
    feed(
        job,
        tmp_path,
        "statuses",
        [make_status(n, at(minutes=30 * n)) for n in range(200)],
        [make_status(200, at(1))],
    )
    assert rows(job.read()) == [(1, at(0), at(minutes=30 * 199), 201)]


def test_late_statuses_split_update_and_merge_name_history_versions(spark, tmp_path):
    def make_named_status(status_id, hours, name, author_id=1):
        return make_status(
            status_id, at(hours=hours), author_id=author_id, user={"name": name}
        )

    rng = random.Random(4)
    other_statuses = [
        make_named_status(
            n, rng.randrange(400) / 8, rng.choice("aaaaaaaB "), rng.randint(2, 9)
        )
        for n in range(10, 250)
    ]
    batches = [
        [make_named_status(1, 0, "A"), make_named_status(2, 60, "A")],
        [make_named_status(3, 30, "B")],
    ]
    batches += [
        [make_named_status(0, 0, "C"), make_named_status(4, 70, "")],
        [make_named_status(5, 30, "A")],
    ]
    job = NameHistory(spark, str(tmp_path / "job"))
    snapshots = []
    for i, batch in enumerate(batches):
        feed(job, tmp_path, "statuses", batch + other_statuses[i::4])
        snapshots.append(
            [
                name
                for _, name in rows(
                    job.read().filter("author_id = 1"), "version", "name"
                )
            ]
        )
    assert snapshots == [["A"], ["A", "B", "A"], ["A", "B", "A", ""], ["A", ""]]
    (tmp_path / "all").mkdir()
    full_dataset_path = write_dataset(
        tmp_path / "all", statuses=sum(batches, other_statuses)
    )
    assert_rows_equal(
        job.read(),
        run_sql(full_dataset_path, load_reference_sql("account_name_history")),
    )
