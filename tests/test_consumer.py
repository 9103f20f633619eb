"""Test the consumer's last-write-wins upserts and idempotency across restarts, failures and replays."""

import pytest

from postpulse.sources import dataset
from postpulse.sources.dataset import Dataset
from postpulse.sources.keyed import KeyedTable
from postpulse.sources.logs import RecordedLog
from postpulse.sources.store import CONSUMED_TABLES, QUARANTINE, Store
from postpulse.streaming.consumer import consume, build_delivery_report, store_batch
from tests.support import (
    at,
    make_df,
    write_batches,
    make_message,
    rows,
    stop_at_call,
    make_tweet,
    write_dataset,
)

# The invalid payloads are synthetic test data.
EARLY_MESSAGES = [
    make_message(1, make_tweet(1, at(days=1), user="old")),
    make_message(2, make_tweet(2, at(0.0001))),
    make_message(3, "{cut"),
]
LATE_MESSAGES = [
    make_message(7, make_tweet(1, at(0.0009), user=None)),
    make_message(8, make_tweet(3, at(5), language="ja")),
    make_message(9, "{}"),
]


def read_store_tables(store):
    return {name: rows(store.read(name)) for name in CONSUMED_TABLES}


def make_recorded_log(spark, data_dir, *batches):
    return RecordedLog(
        spark, write_batches(data_dir, "topic_messages", *batches), files_per_batch=1
    )


@pytest.fixture(scope="module")
def uninterrupted(spark):
    store = Store.temporary(spark)
    store_batch(store, make_df(spark, "topic_messages", EARLY_MESSAGES + LATE_MESSAGES))
    return read_store_tables(store)


def test_latest_message_replaces_entire_row_and_time_series_includes_all_versions(
    uninterrupted,
):
    assert [(row[0], row[1], row[-1]) for row in uninterrupted["tweets"]] == [
        (1, None, at(0.0009)),
        (2, "someone", at(0.0001)),
        (3, "someone", at(5)),
    ]
    assert uninterrupted["languages"] == [
        (at(0), "en"),
        (at(5), "ja"),
        (at(days=1), "en"),
    ]
    assert uninterrupted[QUARANTINE] == [
        (0, 3, at(3), "malformed", "{cut"),
        (0, 9, at(9), "bad_id", "{}"),
    ]


def test_batch_writes_are_idempotent_and_order_independent(spark, uninterrupted):
    store = Store.temporary(spark)
    for batch in (LATE_MESSAGES, EARLY_MESSAGES, EARLY_MESSAGES):
        store_batch(store, make_df(spark, "topic_messages", batch), gather=True)
    assert read_store_tables(store) == uninterrupted


def test_quarantine_is_written_only_for_batches_with_invalid_messages(spark):
    store = Store.temporary(spark)
    completed_tables = []
    store_batch(
        store,
        make_df(spark, "topic_messages", [make_message(1, make_tweet(1))]),
        on_stored=completed_tables.append,
    )
    assert sorted(completed_tables) == sorted(CONSUMED_TABLES)
    assert (
        not store.table(QUARANTINE).files.root.exists()
        and rows(store.read(QUARANTINE)) == []
    )
    store_batch(
        store,
        make_df(
            spark, "topic_messages", [make_message(2, None), make_message(3, "")] * 2
        ),
    )
    assert rows(store.read(QUARANTINE), "msg_offset", "reason") == [
        (2, "empty"),
        (3, "empty"),
    ]


def test_restart_reads_only_new_messages(spark, tmp_path, uninterrupted):
    store = Store.temporary(spark)
    consume(
        make_recorded_log(spark, tmp_path, EARLY_MESSAGES), store, run=1
    ).awaitTermination()
    reopened = Store(spark, store.root.path, store.namespace)
    restarted_query = consume(
        make_recorded_log(spark, tmp_path, LATE_MESSAGES),
        reopened,
        run=2,
        compact_every=1,
    )
    restarted_query.awaitTermination()
    assert sum(batch.numInputRows for batch in restarted_query.recentProgress) == len(
        LATE_MESSAGES
    )
    assert read_store_tables(reopened) == uninterrupted
    assert rows(build_delivery_report(reopened), "tweet_id", "run", "deliveries") == [
        (1, 2, 2),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_backlog_is_split_into_bounded_batches(
    spark, tmp_path, monkeypatch, uninterrupted
):
    monkeypatch.setattr(dataset, "BATCH_BYTES_PER_CORE", 1)
    store = Store.temporary(spark)
    query = consume(
        RecordedLog(
            spark,
            write_batches(tmp_path, "topic_messages", LATE_MESSAGES, EARLY_MESSAGES),
        ),
        store,
        ["tweets"],
    )
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [
        len(LATE_MESSAGES),
        len(EARLY_MESSAGES),
    ]
    assert rows(store.read("tweets")) == uninterrupted["tweets"]


def test_failed_upsert_stops_job_and_restart_completes_batch(
    spark, tmp_path, uninterrupted
):
    store = Store.temporary(spark)
    log = make_recorded_log(spark, tmp_path, EARLY_MESSAGES + LATE_MESSAGES)
    with stop_at_call(KeyedTable, "upsert", 2), pytest.raises(
        Exception, match="Stopped"
    ):
        consume(log, store).awaitTermination()
    consume(log, store).awaitTermination()
    assert read_store_tables(store) == uninterrupted
    assert [store.table(name).versions().count() for name in CONSUMED_TABLES] == [
        4,
        4,
        4,
        4,
        2,
    ]


def test_only_reset_clears_rows_and_checkpoints(spark, tmp_path, uninterrupted):
    store = Store(spark, str(tmp_path / "store"), "reset_test")
    (tmp_path / "old").mkdir()
    store.import_table(
        "tweets",
        Dataset(spark, write_dataset(tmp_path / "old", tweets=[make_tweet(99)])),
    )
    log = make_recorded_log(spark, tmp_path, EARLY_MESSAGES + LATE_MESSAGES)
    consume(log, store).awaitTermination()
    assert rows(store.sql("SELECT tweet_id FROM reset_test.tweets")) == [
        (1,),
        (2,),
        (3,),
        (99,),
    ]
    consume(log, store, reset=True).awaitTermination()
    assert read_store_tables(Store(spark, store.root.path)) == uninterrupted
    assert {
        name: rows(store.sql(f"TABLE reset_test.{name}")) for name in CONSUMED_TABLES
    } == uninterrupted


def test_each_writer_has_its_own_checkpoint(spark, tmp_path, uninterrupted):
    store = Store.temporary(spark)
    log = make_recorded_log(spark, tmp_path, EARLY_MESSAGES + LATE_MESSAGES)
    consume(log, store, ["tweets"]).awaitTermination()
    assert store.read("languages").isEmpty()
    consume(log, store, ["languages"]).awaitTermination()
    assert rows(store.read("languages")) == uninterrupted["languages"]


def test_imported_time_series_is_deduplicated(spark, tmp_path):
    store = Store.temporary(spark)
    export_dir = write_dataset(
        tmp_path, languages=[{"created": at(0), "language": "en"}] * 2
    )
    store.import_table("languages", Dataset(spark, export_dir))
    assert rows(store.read("languages")) == [(at(0), "en")]


def test_store_rejects_conflicting_or_invalid_namespace(spark, tmp_path):
    Store(spark, str(tmp_path / "a"), "taken").create(["languages"])
    with pytest.raises(ValueError, match="does not belong"):
        Store(spark, str(tmp_path / "b"), "taken").reset()
    with pytest.raises(ValueError, match="letters"):
        Store(spark, str(tmp_path), "two words")
