"""Test data builders and helpers for comparing results."""

import json
import os
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from postpulse.schemas import STATUS_SCHEMA, TWEET_FIELDS
from postpulse.sources.dataset import TABLES

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds=0.0, **kwargs):
    return START + timedelta(seconds=seconds, **kwargs)


def make_source_anchor(client):
    return f'<a href="https://client.example" rel="nofollow">{client}</a>'


def make_status(status_id, received_at=START, retweet_of=None, **overrides):
    defaults = {
        "author_id": 1,
        "text": "new iPhone",
        "lang": "en",
        "source": make_source_anchor("Phone"),
        "posted_at": received_at,
    }
    retweeted = None if retweet_of is None else {"id": retweet_of}
    explicit_fields = {
        "id": status_id,
        "received_at": received_at,
        "retweeted_status": retweeted,
    }
    return dict.fromkeys(STATUS_SCHEMA.names) | defaults | explicit_fields | overrides


def make_tweet(tweet_id, created=START, **overrides):
    return {
        "tweet_id": tweet_id,
        "user": "someone",
        "is_retweeted": False,
        "reply_user_id": -1,
        "quoted_status_id": -1,
        "country_code": "none",
        "source": make_source_anchor("Phone"),
        "tweet_text": "new iPhone",
        "language": "en",
        "created": created,
    } | overrides


def make_payload(row):
    fields = {field.wire: row[field.stored] for field in TWEET_FIELDS}
    return json.dumps(
        fields,
        default=lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S.%f}",
        separators=",:",
        ensure_ascii=False,
    )


def make_message(offset, value, partition=0, appended_at=None, key="producer"):
    return {
        "msg_offset": offset,
        "partition_id": partition,
        "appended_at": appended_at or at(offset),
        "msg_key": key,
        "msg_value": make_payload(value) if isinstance(value, dict) else value,
    }


def feed_line(row):
    return json.dumps(row, default=lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S.%fZ}")


def deduplicate_statuses(statuses):
    latest_first = sorted(statuses, key=lambda row: row["received_at"], reverse=True)
    return list({row["id"]: row for row in latest_first}.values())


def make_feed_lines(lines):
    return [
        {"line_id": line_id, "file_name": "feed.jsonl", "line": line}
        for line_id, line in enumerate(lines)
    ]


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def make_df(spark, table, rows):
    """Create a DataFrame with the schema of the given dataset table."""
    return spark.createDataFrame(_to_arrow_table(table, rows), TABLES[table])


def write_dataset(data_dir, **tables):
    """Write every dataset table as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])),
            Path(data_dir) / f"{table}.parquet",
        )
    return str(data_dir)


def write_batches(data_dir, table, *batches):
    """Append one file per batch to a table, with increasing modification times so a stream reads them in order."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    for rows in batches:
        path = table_dir / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(_to_arrow_table(table, rows), path)
        mtime = START.timestamp() + len(os.listdir(table_dir))
        os.utime(path, (mtime, mtime))
    return str(table_dir)


def collect_records(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""

    def normalize_timestamp(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: normalize_timestamp(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def sort_rows(tuples):
    """Sort rows with nulls first, using float columns only to break ties."""
    tuples = list(tuples)
    float_columns = {
        index
        for row in tuples
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    sort_columns = sorted(
        range(len(tuples[0]) if tuples else 0), key=float_columns.__contains__
    )
    return sorted(
        tuples,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_columns
        ],
    )


def rows(result, *columns):
    """Return a result's rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_rows_equal(result, expected):
    assert result.columns == expected.column_names
    actual_rows = rows(result)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_call(owner, method, number, after_it=False):
    """Patch a method so call `number` (zero-based) raises `Stopped` instead of running, or after running if `after_it`."""
    original = getattr(owner, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after_it:
            original(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        yield


def list_data_files(directory):
    return sorted(Path(directory.removeprefix("file:")).rglob("*.parquet"))
