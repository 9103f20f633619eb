"""Collector that publishes statuses matching a keyword to the message log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.text import json_may_mention
from postpulse.operators.feed import parse_statuses
from postpulse.operators.statuses import flatten_statuses, track_keywords
from postpulse.operators.wire import encode_tweets
from postpulse.sources.files import Location
from postpulse.sources.logs import MessageLog
from postpulse.streaming.runner import start

DEFAULT_KEYWORDS = ("iPhone",)


def collect_statuses(
    source: DataFrame,
    sink: MessageLog,
    progress: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    live: bool = False,
) -> StreamingQuery:
    """Publish one message per matching status in the stream, without deduplicating.

    Requires no shuffle. A failed batch is not committed to the `progress` checkpoint, so it is republished on restart.
    """
    messages = encode_tweets(flatten_statuses(track_keywords(source, keywords)))
    return start(
        sink.publisher(messages), Location(source.sparkSession, progress), live
    )


def collect_feed(
    source: DataFrame,
    sink: MessageLog,
    progress: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    live: bool = False,
) -> StreamingQuery:
    """Run the collector on a stream of raw feed lines, skipping lines that are not statuses.

    Parsing is far more expensive than a text search, so lines that cannot match a keyword are filtered out first.
    """
    candidates = source.filter(json_may_mention(col("line"), keywords))
    return collect_statuses(parse_statuses(candidates), sink, progress, keywords, live)
