"""Incremental per-account sessionization of posts that may arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from postpulse.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket,
)
from postpulse.schemas import BIGINT, TIMESTAMP, make_struct, with_fields
from postpulse.session import cached, run_concurrently
from postpulse.sources.keyed import TableSpec
from postpulse.streaming.runner import UpsertJob, StreamingUpsertTable

POST_SCHEMA = make_struct(author_id=BIGINT, id=BIGINT, posted_at=TIMESTAMP)
SESSION_SCHEMA = make_struct(
    author_id=BIGINT, session_start=TIMESTAMP, session_end=TIMESTAMP, posts=BIGINT
)

_POSTS_SPEC = TableSpec(POST_SCHEMA, key=tuple(POST_SCHEMA.names), time="posted_at")
# Sessions are partitioned by end time for lookup by new posts. The few longer than a day go in the undated partition.
_SESSIONS_SPEC = TableSpec(
    with_fields(SESSION_SCHEMA, filed_at=TIMESTAMP),
    key=("author_id", "session_start", "session_end", "filed_at"),
    time="filed_at",
    deleted="posts = 0",
)


def build_partial_sessions(posts: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each account's posts into time buckets of length `gap`. Posts in a bucket always share a session.

    This yields one row per account and bucket, regardless of post volume.
    """
    partial_sessions = posts.groupBy("author_id", time_bucket("posted_at", gap)).agg(
        F.min("posted_at").alias("session_start"),
        F.max("posted_at").alias("session_end"),
        count("*").alias("posts"),
    )
    return partial_sessions.select(*SESSION_SCHEMA.names)


def merge_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge partial sessions into stored ones. Return changed sessions and tombstones (0 posts) for superseded ones."""
    combined = stored_sessions.withColumn("is_new", lit(False)).unionByName(
        partial_sessions.withColumn("is_new", lit(True))
    )
    time_window = Window.partitionBy("author_id").orderBy("session_start", "is_new")
    previous_max_end = F.max("session_end").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("author_id", "number")
    merged_session = struct(
        F.min("session_start").over(session_window).alias("session_start"),
        F.max("session_end").over(session_window).alias("session_end"),
        F.sum("posts").over(session_window).alias("posts"),
    )
    changed_sessions = (
        combined.withColumn(
            "opens",
            coalesce(
                micros_between(previous_max_end, "session_start") > to_micros(gap),
                lit(True),
            ),
        )
        .withColumn("number", F.sum(col("opens").cast("int")).over(time_window))
        .withColumns(
            {"whole": merged_session, "has_new": F.max("is_new").over(session_window)}
        )
        .filter("has_new")
    )
    is_extended = (col("whole.session_start") < col("session_start")) | (
        col("whole.session_end") > col("session_end")
    )
    tombstone = struct(
        "session_start", "session_end", lit(0).cast("bigint").alias("posts")
    )
    updates = array(
        when(col("opens"), col("whole")), when(is_extended & ~col("is_new"), tombstone)
    )
    return changed_sessions.select("author_id", inline(updates)).filter(
        col("posts").isNotNull()
    )


class AuthorSessions(UpsertJob):
    """Groups each account's posts into sessions separated by more than `gap`. Open sessions are included.

    Spark's session windows would have to drop late posts or emit every session in every batch. Instead, each batch is
    deduplicated against stored posts from the same time range, and updates only the sessions its new posts affect.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = 30 * MINUTE):
        super().__init__(spark, folder)
        self.gap = gap
        self.posts = StreamingUpsertTable(self, "posts", _POSTS_SPEC)
        self.sessions = StreamingUpsertTable(self, "sessions", _SESSIONS_SPEC)

    def events(self, stream: DataFrame) -> DataFrame:
        return stream.select(*POST_SCHEMA.names).dropna()

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.posts.prepare(batch_id)
        self.sessions.prepare(batch_id)
        posts = events.distinct()
        event_times = events.select("posted_at")
        stored_posts = self.posts.before(
            batch_id, posts, self.posts.table.versions_around(event_times)
        )
        candidate_versions = self.sessions.table.versions_around(
            event_times, self.gap, self.gap + DAY
        )
        stored_sessions = self.sessions.before(
            batch_id, events.select("author_id").distinct(), candidate_versions
        ).drop("filed_at")
        partition_time = when(
            micros_between("session_start", "session_end") <= to_micros(DAY),
            col("session_end"),
        )
        with cached(
            posts.join(stored_posts, POST_SCHEMA.names, "left_anti")
        ) as new_posts:
            partial_sessions = build_partial_sessions(new_posts, self.gap)
            updates = merge_sessions(
                stored_sessions, partial_sessions, self.gap
            ).withColumn("filed_at", partition_time)
            writes = [
                partial(self.posts.put, new_posts, batch_id),
                partial(self.sessions.put, updates, batch_id),
            ]
            run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self.sessions.read().drop("filed_at")
