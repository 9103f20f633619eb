"""Loading, backfilling, compacting and republishing stored posts."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    struct,
    timestamp_micros,
    when,
)

from postpulse.functions.times import utc_day
from postpulse.operators.feed import classify_lines
from postpulse.operators.statuses import flatten_statuses
from postpulse.operators.wire import encode_tweets
from postpulse.schemas import (
    FEED_LINE_SCHEMA,
    STATUS_SCHEMA,
    STRING,
    TWEET_SCHEMA,
    with_fields,
)
from postpulse.sources import scratch
from postpulse.sources.keyed import (
    DayStats,
    KeyedTable,
    TableSpec,
    get_latest_rows,
    format_partition_value,
)
from postpulse.sources.logs import MessageLog
from postpulse.sources.partitioned import PartitionedTable


def status_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Return the raw status table at `path`, keyed by id and versioned by delivery time."""
    return KeyedTable(
        spark,
        path,
        TableSpec(
            STATUS_SCHEMA, key=("id",), version=("received_at",), time="received_at"
        ),
    )


def load_lines(lines: DataFrame, path: str) -> DataFrame:
    """Load numbered feed lines into one table per kind under `path` and return all stored rows.

    `table=status` holds the typed statuses and `table=bad` is the quarantine, with each line's file name and original
    text. Notices keep their text too. The lines are parsed and written in one pass, and a rerun overwrites the tables.
    """
    schema = with_fields(FEED_LINE_SCHEMA, kind=STRING, status=STATUS_SCHEMA)
    tables = PartitionedTable(lines.sparkSession, path, schema, "table", col("kind"))
    classified_lines = classify_lines(lines).withColumn(
        "line", when(col("kind") != "status", col("line"))
    )
    tables.replace(classified_lines, tables.partitions())
    return tables.scan()


def backfill_tweets(statuses: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the latest delivery of each status, flattened and partitioned by day."""
    day = utc_day("created")
    archive = PartitionedTable(statuses.sparkSession, path, TWEET_SCHEMA, "day", day)
    tweets = get_latest_rows(flatten_statuses(statuses), ["tweet_id"], ["created"])
    archive.replace(archive.gathered(tweets), archive.partitions())
    return archive.scan().withColumn("day", day)


def compact_and_report(table: KeyedTable) -> DataFrame:
    """Compact a table and return each day's row counts before and after, and the time range of its remaining rows.

    Compaction already reads back the partitions it rewrites and leaves the rest unchanged, so no rescan is needed.
    """
    by_day = table.versions().groupBy(table.day.alias("day"))
    stats_before = scratch.save(
        by_day.agg(struct(*table.size_columns()).alias("size")), "day-counts"
    ).rows
    rewritten_stats: dict[str, DayStats] = {}
    table.compact(on_sizes=rewritten_stats.update)
    stats_json = lit(
        json.dumps({day: stats._asdict() for day, stats in rewritten_stats.items()})
    )
    stats_map = from_json(
        stats_json,
        "map<string, struct<rows: bigint, earliest: bigint, latest: bigint>>",
    )
    stats_after = coalesce(stats_map[format_partition_value(col("day"))], "size")
    return stats_before.select(
        "day",
        col("size.rows").alias("rows_before"),
        stats_after["rows"].alias("rows_after"),
        timestamp_micros(stats_after["earliest"]).alias("earliest"),
        timestamp_micros(stats_after["latest"]).alias("latest"),
    )


def republish(tweets: DataFrame, log: MessageLog) -> None:
    """Publish stored tweets to a log in wire format, so that another consumer can rebuild them."""
    log.publish(encode_tweets(tweets))
