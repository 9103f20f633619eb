"""Classify raw feed lines as statuses, notices, keep-alives or malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, struct, when

from postpulse.functions.text import is_blank
from postpulse.functions.times import parse_iso
from postpulse.operators.json_objects import with_json_object
from postpulse.schemas import BIGINT, STATUS_SCHEMA, STRING, make_struct, with_fields

_DELETE = make_struct(status=make_struct(id=BIGINT))
_TIMES = ("posted_at", "received_at")
_LINE = with_fields(
    STATUS_SCHEMA,
    **dict.fromkeys(_TIMES, STRING),
    delete=_DELETE,
    limit=make_struct(track=BIGINT),
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `kind` (blank, status, notice or bad) and its typed `status`, which is null for other kinds.

    A status is a JSON object with an integer id and an ISO received_at. A notice has a delete or limit object, and
    both are added in the `notice` struct.
    """
    parsed = col("parsed")
    fields = [
        (parse_iso(parsed[name]) if name in _TIMES else parsed[name]).alias(name)
        for name in STATUS_SCHEMA.names
    ]
    kind = (
        when(is_blank(col("line")), "blank")
        .when(
            col("status.id").isNotNull() & col("status.received_at").isNotNull(),
            "status",
        )
        .when(parsed["delete"].isNotNull() | parsed["limit"].isNotNull(), "notice")
        .otherwise("bad")
    )
    return (
        with_json_object(lines, "parsed", col("line"), _LINE)
        .withColumn("status", explode(array(struct(*fields))))
        .withColumn("kind", kind)
        .select(
            *lines.columns,
            "kind",
            when(col("kind") == "status", col("status")).alias("status"),
            when(
                col("kind") == "notice", struct("parsed.delete", "parsed.limit")
            ).alias("notice"),
        )
    )


def parse_statuses(lines: DataFrame) -> DataFrame:
    """Parse status lines into the status archive schema. Duplicates are preserved."""
    return classify_lines(lines).filter(col("kind") == "status").select("status.*")


def line_report(classified: DataFrame) -> DataFrame:
    """Return one flattened row per classified line, with the main fields of its status."""
    return classified.select(
        "line_id",
        "kind",
        "status.id",
        "status.author_id",
        col("status.user.name").alias("user_name"),
        col("status.retweeted_status.id").alias("retweeted_id"),
        "status.in_reply_to_user_id",
        "status.quoted_status_id",
        "status.place.country_code",
        "status.source",
        "status.text",
        "status.lang",
        "status.received_at",
    )


def landing_file_metrics(lines: DataFrame) -> DataFrame:
    """Return line counts by kind, the status time range and rate-limit metrics for each landing file.

    A limit notice means that the service withheld matching posts, so that file's time range is undercounted.
    """
    kind = col("kind")
    by_file = classify_lines(lines).groupBy("file_name")
    return by_file.agg(
        count("*").alias("lines"),
        count_if(kind == "status").alias("statuses"),
        count_if(kind == "bad").alias("bad_lines"),
        count("notice.delete").alias("delete_notices"),
        count("notice.limit").alias("limit_notices"),
        F.max("notice.limit.track").alias("most_withheld"),
        F.min("status.received_at").alias("first_at"),
        F.max("status.received_at").alias("last_at"),
    )


def extract_deleted_ids(lines: DataFrame) -> DataFrame:
    """Extract the `tweet_id` from each delete notice in the feed."""
    line = col("line")
    # A delete notice's key is either literal or Unicode-escaped, so all other lines can be skipped before parsing.
    candidates = lines.filter(line.contains('"delete"') | line.contains("\\u00"))
    parsed = with_json_object(candidates, "parsed", line, make_struct(delete=_DELETE))
    return parsed.select(col("parsed.delete.status.id").alias("tweet_id")).dropna()
