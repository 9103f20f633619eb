"""Test the dashboard scheduler: idle intervals, restarts, and synchronization with consumer batches."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from postpulse.functions.times import SECOND
from postpulse.jobs.clock import run_dashboard
from postpulse.jobs.dashboard import read_snapshots
from postpulse.sources.logs import RecordedLog
from postpulse.sources.partitioned import PartitionedTable
from postpulse.sources.store import ARRIVALS, Store
from postpulse.streaming.consumer import BatchLock
from tests.support import (
    Stopped,
    at,
    write_batches,
    make_message,
    rows,
    stop_at_call,
    make_tweet,
)


def totals(snapshots):
    return rows(snapshots.filter("feed = 'tweet_count_data'"), "as_of", "count")


def test_restart_backfills_missing_snapshots_and_preserves_existing_ones(
    spark, tmp_path
):
    store = Store.temporary(spark)

    def append_and_run(*messages):
        log = RecordedLog(spark, write_batches(tmp_path, "topic_messages", messages))
        return totals(run_dashboard(log, store, str(tmp_path / "board")))

    # Tweet 2 arrives with an event time far in the future, which is then corrected to one far in the past.
    initial_totals = append_and_run(
        make_message(0, make_tweet(1, at(0))),
        make_message(1, make_tweet(2, at(days=5))),
        make_message(61, make_tweet(2, at(days=-5))),
    )
    assert initial_totals == [(at(0), 1), (at(60), 2), (at(120), 0), (at(180), 0)]
    store.table(ARRIVALS).compact()
    with stop_at_call(PartitionedTable, "commit", 0), pytest.raises(Stopped):
        append_and_run(
            make_message(170, make_tweet(3, at(180))), make_message(300, "unusable")
        )
    assert (
        append_and_run()
        == append_and_run()
        == [*initial_totals, (at(240), 1), (at(300), 0), (at(360), 0), (at(420), 0)]
    )


def test_live_dashboard_writes_zero_counts_while_idle(spark, tmp_path):
    now = datetime.now(UTC)
    output_dir = str(tmp_path / "board")
    log = RecordedLog(
        spark,
        write_batches(
            tmp_path,
            "topic_messages",
            [make_message(0, make_tweet(1, now), appended_at=now)],
        ),
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_dashboard,
            log,
            Store.temporary(spark),
            output_dir,
            SECOND,
            SECOND,
            live=True,
        )
        while (
            len(list((tmp_path / "board/snapshots").glob("snapshot=*"))) < 2
            and not future.done()
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        timestamps, counts = zip(*totals(future.result()))
    assert counts[0] == 1 and set(counts[2:]) == {0}
    assert {later - earlier for earlier, later in zip(timestamps, timestamps[1:])} == {
        SECOND
    }
    assert rows(
        read_snapshots(spark, output_dir).filter("category = 'en'"), "as_of", "count"
    )[-1] == (timestamps[-1], 1)


def test_batch_lock_allows_reads_only_after_completed_batch():
    lock, events = BatchLock(), []
    with ThreadPoolExecutor() as pool, lock.batch():
        pool.submit(lock.between_batches, lambda: events.append("read"))
        time.sleep(0.1)
        events.append("written")
    with pytest.raises(Stopped), lock.batch():
        raise Stopped
    lock.between_batches(lambda: events.append("read half a batch"))
    assert events == ["written", "read"]
