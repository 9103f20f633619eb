"""Run the collector, the consumer, the dashboard refresh, store maintenance and any query from the command line."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.times import DAY, SECOND
from postpulse.jobs import archive, dashboard, retention
from postpulse.jobs.charts import write_charts
from postpulse.jobs.clock import run_dashboard
from postpulse.jobs.repair import backfill_series
from postpulse.operators.categories import tweet_types
from postpulse.operators.feeds import REFRESH_PERIOD
from postpulse.operators.wire import accepted_tweets
from postpulse.plans.catalog import QUERIES
from postpulse.schemas import STATUS_SCHEMA, TRACK_TERM_SCHEMA
from postpulse.session import build_session
from postpulse.sources import scratch
from postpulse.sources.landing import read_lines, read_statuses
from postpulse.sources.logs import (
    FileLog,
    KafkaLog,
    MessageLog,
    MessageSource,
    RecordedLog,
)
from postpulse.sources.store import CONSUMED_TABLES, PerTweetView, Store
from postpulse.streaming import consumer
from postpulse.streaming.alerts import ViralAlerts
from postpulse.streaming.closed_counts import InstantTypeCounts, TypeTimeline
from postpulse.streaming.collector import DEFAULT_KEYWORDS, collect_feed
from postpulse.streaming.name_history import NameHistory
from postpulse.streaming.quotes import QuoteMatches
from postpulse.streaming.runner import BATCHES_PER_COMPACTION
from postpulse.streaming.running_counts import CategoryTotals, KeywordCounts
from postpulse.streaming.sessions import AuthorSessions
from postpulse.streaming.tweet_timeline import TweetTimeline

FEED_JOBS = {
    "tweet-timeline": TweetTimeline,
    "author-sessions": AuthorSessions,
    "name-history": NameHistory,
    "viral-alerts": ViralAlerts,
}
# Each job that follows the log, with what it needs the messages turned into.
LOG_JOBS = {
    "category-totals": (CategoryTotals, lambda messages: messages),
    "keyword-counts": (KeywordCounts, accepted_tweets),
    "quote-matches": (QuoteMatches, accepted_tweets),
    "type-counts": (
        InstantTypeCounts,
        lambda messages: tweet_types(accepted_tweets(messages)),
    ),
    "type-timeline": (
        TypeTimeline,
        lambda messages: tweet_types(accepted_tweets(messages)),
    ),
}


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


OPTIONS = {
    "--conf": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting",
    },
    "--feed": {"required": True, "help": "folder of landed JSON-lines files"},
    "--log": {
        "required": True,
        "help": "a folder, kafka://host:port/topic?option=value, or recorded:PATH",
    },
    "--store": {"required": True, "help": "folder of the store"},
    "--namespace": {
        "default": "analytics",
        "help": "catalog namespace of the store (default: %(default)s)",
    },
    "--progress": {
        "required": True,
        "help": "folder in which the job saves how far it has read",
    },
    "--output": {"required": True, "help": "folder that the job writes"},
    "--statuses": {"required": True, "help": "Parquet table of raw statuses"},
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--save": {
        "help": "write the result to this new Parquet table instead of showing its first rows"
    },
    "--keywords": {
        "nargs": "*",
        "default": DEFAULT_KEYWORDS,
        "help": "what to track; give none to keep everything",
    },
    "--terms": {"help": "Parquet table of (term_id, term), for keyword-counts"},
    "--tables": {"nargs": "+", "choices": CONSUMED_TABLES, "default": CONSUMED_TABLES},
    "--live": {
        "action": "store_true",
        "help": "keep running in 10-second batches instead of stopping when caught up",
    },
    "--reset": {
        "action": "store_true",
        "help": "empty the store and replay the log from its start",
    },
    "--files-per-batch": {"type": int, "help": "most files to read in one batch"},
    "--compact-every": {
        "type": int,
        "default": BATCHES_PER_COMPACTION,
        "metavar": "BATCHES",
        "help": "0 for never",
    },
    "--dashboard": {
        "help": "folder in which to write a snapshot of the feeds for every minute, even an idle one"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has a zone (default: now)",
    },
    "--lookback": {
        "type": lambda text: float(text) * SECOND,
        "default": REFRESH_PERIOD,
        "metavar": "SECONDS",
    },
    "--per-tweet": {
        "action": "store_true",
        "help": "count tweets instead of the milliseconds in which they came",
    },
    "--remember": {
        "type": lambda text: float(text) * DAY,
        "default": retention.REDELIVERY_PERIOD,
        "metavar": "DAYS",
        "help": "for how long the log can deliver a retired tweet again",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ISO time, UTC unless it has a zone",
    },
}


def open_target_log(
    spark: SparkSession, address: str, files_per_batch: int | None = None
) -> MessageLog:
    """The log that an address names."""
    parts = urlsplit(address)
    if parts.scheme == "recorded":
        raise SystemExit("a recorded log can only be read")
    if parts.scheme == "kafka":
        return KafkaLog(
            spark,
            parts.netloc,
            parts.path.strip("/") or KafkaLog.topic,
            dict(parse_qsl(parts.query)),
        )
    return FileLog(spark, address, files_per_batch)


def open_source_log(spark: SparkSession, args: Namespace) -> MessageSource:
    """The log to read, which may also be a captured one."""
    if args.log.startswith("recorded:"):
        return RecordedLog(
            spark, args.log.removeprefix("recorded:"), args.files_per_batch
        )
    return open_target_log(spark, args.log, args.files_per_batch)


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.exists():
        raise SystemExit(f"there is no store at {args.store}")
    return store


def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed's statuses that mention a keyword to the log."""
    lines = read_lines(
        spark, args.feed, streaming=True, files_per_batch=args.files_per_batch
    )
    collect_feed(
        lines, open_target_log(spark, args.log), args.progress, args.keywords, args.live
    ).awaitTermination()


def consume(spark: SparkSession, args: Namespace) -> None:
    """Keep the store's tables up to date from the log."""
    store = Store(spark, args.store, args.namespace)
    if args.reset:
        store.reset()
    options = {
        "tables": args.tables,
        "live": args.live,
        "compact_every": args.compact_every,
    }
    if args.dashboard:
        run_dashboard(
            open_source_log(spark, args),
            store,
            args.dashboard,
            until=datetime.now(UTC),
            **options,
        )
    else:
        consumer.consume(
            open_source_log(spark, args), store, **options
        ).awaitTermination()


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one snapshot of the dashboard's four feeds."""
    store = _open_existing_store(spark, args)
    return dashboard.refresh(
        PerTweetView(store) if args.per_tweet else store,
        args.output,
        args.as_of,
        args.lookback,
    )


def chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the store's two time charts and two pies."""
    store = _open_existing_store(spark, args)
    return write_charts(PerTweetView(store) if args.per_tweet else store, args.output)


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Collect, consume and refresh once, over whatever has landed since the last time."""
    statuses = read_statuses(spark, args.feed, streaming=True)
    store = Store(spark, args.store, args.namespace)
    return dashboard.run_pipeline(
        statuses, store, args.output, args.keywords, args.as_of
    )


def follow_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming report on the landed feed."""
    job = FEED_JOBS[args.name](spark, args.output)
    job.follow(read_statuses(spark, args.feed, True, args.files_per_batch), args.live)
    return job.read()


def follow_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming report on the log."""
    kind, prepare = LOG_JOBS[args.name]
    if kind is not KeywordCounts:
        job = kind(spark, args.output)
    elif args.terms:
        job = KeywordCounts(
            spark, args.output, spark.read.schema(TRACK_TERM_SCHEMA).parquet(args.terms)
        )
    else:
        raise SystemExit(f"{args.name} needs --terms")
    job.follow(prepare(open_source_log(spark, args).subscribe()), args.live)
    return job.read()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build a day-partitioned tweet table from an archive of raw statuses."""
    archive.backfill_tweets(
        spark.read.schema(STATUS_SCHEMA).parquet(args.statuses), args.output
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Publish the store's tweets to a log."""
    archive.republish(
        _open_existing_store(spark, args).read("tweets"),
        open_target_log(spark, args.log),
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the small files that the consumer left. Stop the consumer first."""
    store = _open_existing_store(spark, args)
    for name in args.tables:
        store.table(name).compact()
    return retention.daily_sizes(store)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Add the rows that the category series lack for stored tweets. Stop the consumer first."""
    store = _open_existing_store(spark, args)
    backfill_series(store, store.read("tweets"))


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove the tweets that the feed's delete notices name. Stop the consumer first."""
    retention.apply_delete_notices(
        _open_existing_store(spark, args), read_lines(spark, args.feed)
    )


def retire(spark: SparkSession, args: Namespace) -> None:
    """Replace old tweets by hourly counts. Stop the consumer first."""
    retention.roll_up_expired_tweets(
        _open_existing_store(spark, args), args.before, args.remember
    )


def leftovers(spark: SparkSession, args: Namespace) -> None:
    """List the store's folders of replaced files. Deleting them frees their space and completes a withdrawal."""
    for folder in _open_existing_store(spark, args).leftovers():
        print(folder.path)


def queries() -> None:
    """List the ready-made queries."""
    width = max(map(len, QUERIES))
    for name, function in QUERIES.items():
        print(f"{name:{width}}  {function.__doc__}")


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query over a folder of tables."""
    result = QUERIES[args.name](spark, args.data)
    return result.write.parquet(args.save) if args.save else result


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    root = argparse.ArgumentParser(prog="postpulse", description=__doc__)
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *options: str, names: Sequence[str] = ()) -> None:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if names:
            command.add_argument(
                "name", choices=names, metavar="NAME", help=", ".join(names)
            )
        for option in (*options, "--conf"):
            command.add_argument(option, **OPTIONS[option])

    streaming = ("--live", "--files-per-batch")
    add(collect, "--feed", "--log", "--progress", "--keywords", *streaming)
    add(
        consume,
        "--log",
        "--store",
        "--namespace",
        "--tables",
        "--reset",
        "--compact-every",
        "--dashboard",
        *streaming,
    )
    add(refresh, "--store", "--output", "--as-of", "--lookback", "--per-tweet")
    add(chart, "--store", "--output", "--per-tweet")
    add(
        run_all, "--feed", "--store", "--namespace", "--output", "--keywords", "--as-of"
    )
    add(follow_feed, "--feed", "--output", *streaming, names=list(FEED_JOBS))
    add(follow_log, "--log", "--output", "--terms", *streaming, names=list(LOG_JOBS))
    add(backfill, "--statuses", "--output")
    add(republish, "--store", "--log")
    add(compact, "--store", "--tables")
    add(repair, "--store")
    add(withdraw, "--store", "--feed")
    add(retire, "--store", "--before", "--remember")
    add(leftovers, "--store")
    add(queries)
    add(query, "--data", "--save", names=list(QUERIES))
    return root


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result, if it has one."""
    args = build_parser().parse_args(argv)
    if args.run is queries:
        queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    spark = spark or build_session(settings=dict(args.conf))
    with scratch.cleaned_up(spark):
        result = args.run(spark, args)
        if result is not None:
            result.show(truncate=60)
