"""Test the collector and the message logs it publishes to."""

import gzip
import json
import os

import pytest
from pyspark.sql.functions import col, raise_error

from postpulse.jobs.archive import republish
from postpulse.operators.wire import accepted_tweets
from postpulse.schemas import MESSAGE_SCHEMA, TWEET_SCHEMA
from postpulse.sources.landing import read_lines
from postpulse.sources.logs import FileLog, KafkaLog, read_key_values
from postpulse.sources.store import Store
from postpulse.streaming.collector import collect_feed
from postpulse.streaming.consumer import consume
from tests.support import at, feed_line, make_df, rows, make_status, make_tweet


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def collect(spark, landing, lines=None, **options):
    log = FileLog(spark, str(landing.parent / "log"))
    lines = lines or read_lines(spark, str(landing), streaming=True, files_per_batch=1)
    collect_feed(
        lines, log, str(landing.parent / "progress"), **options
    ).awaitTermination()
    return rows(read_key_values(log))


def test_restart_processes_each_line_exactly_once(spark, landing):
    # The malformed line is synthetic test data.
    skipped_lines = [
        "",
        '{"limit":{"track":3}}',
        '{"id":9,"text":"iPhone cut o',
        feed_line(make_status(8, text="iPhones")),
    ]
    (landing / "1.jsonl").write_text(
        "\n".join(
            [feed_line(make_status(1)), *skipped_lines, feed_line(make_status(1))]
        )
    )
    assert [key for key, _ in collect(spark, landing)] == ["1", "1"]
    (landing / "2.jsonl.gz").write_bytes(
        gzip.compress(feed_line(make_status(2)).encode())
    )
    assert [key for key, _ in collect(spark, landing)] == ["1", "1", "2"]


def test_new_file_with_old_mtime_is_published(spark, landing):
    (landing / "1.jsonl").write_text(feed_line(make_status(1)))
    collect(spark, landing)
    (landing / "2.jsonl").write_text(feed_line(make_status(2)))
    one_year_ago = (landing / "1.jsonl").stat().st_mtime - 365 * 86_400
    os.utime(landing / "2.jsonl", (one_year_ago, one_year_ago))
    assert [key for key, _ in collect(spark, landing)] == ["1", "2"]


def test_failed_batch_publishes_nothing_and_is_retried(spark, landing):
    (landing / "1.jsonl").write_text(feed_line(make_status(1)))
    failing_stream = read_lines(spark, str(landing), streaming=True).filter(
        raise_error(col("file_name")).isNull()
    )
    with pytest.raises(Exception, match="1.jsonl"):
        collect(spark, landing, failing_stream)
    assert [key for key, _ in collect(spark, landing)] == ["1"]


def test_keywords_match_json_escaped_text(spark, landing):
    escaped = feed_line(make_status(1, text="X")).replace('"X"', '"\\u0063\\u002b+"')
    lines = [
        escaped,
        feed_line(make_status(2, text="un été")),
        feed_line(make_status(3, text="c+")),
    ]
    (landing / "1.jsonl").write_text("\n".join(lines))
    published = collect(spark, landing, keywords=["C++", "été"])
    assert [json.loads(value)["text"] for _, value in published] == ["c++", "un été"]


def test_live_collector_keeps_running(spark, landing):
    (landing / "1.jsonl").write_text(feed_line(make_status(1)))
    log = FileLog(spark, str(landing.parent / "log"))
    query = collect_feed(
        read_lines(spark, str(landing), True),
        log,
        str(landing.parent / "progress"),
        live=True,
    )
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(0.2)
        assert query.isActive and rows(read_key_values(log), "key") == [("1",)]
    finally:
        query.stop()


def test_republished_tweets_round_trip(spark, tmp_path, awkward_tables):
    tweets = make_df(spark, "tweets", awkward_tables["tweets"]).filter(
        "created IS NOT NULL"
    )
    log = FileLog(spark, str(tmp_path))
    republish(tweets, log)
    assert rows(accepted_tweets(log.read()), *TWEET_SCHEMA.names) == rows(tweets)
    assert (
        log.read().select("partition_id", "msg_offset").distinct().count()
        == tweets.count()
    )


def test_last_republished_version_wins_regardless_of_event_time(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    store = Store.temporary(spark)
    for version, seconds in enumerate([9, 9, 5, 5, 5]):
        republish(
            make_df(
                spark,
                "tweets",
                [make_tweet(1, at(seconds), tweet_text=f"version {version}")],
            ),
            log,
        )
    consume(log, store, ["tweets"]).awaitTermination()
    assert rows(store.read("tweets"), "tweet_text") == [("version 4",)]


def test_kafka_log_reads_from_earliest_offset_and_writes_with_acks_all(spark):
    log = KafkaLog(spark, "broker.example:9092", options={"maxOffsetsPerTrigger": "9"})
    expected = {
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
    }
    assert expected.items() <= log.read_options.items()
    assert (
        log.write_options["kafka.acks"] == "all"
        and log.write_options["topic"] == log.read_options["subscribe"]
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = KafkaLog.as_messages(
        spark.createDataFrame([(b"7", "é".encode(), "t", 1, 5, at(3))], schema)
    )
    assert messages.schema == MESSAGE_SCHEMA and rows(messages) == [
        (5, 1, at(3), "7", "é")
    ]
