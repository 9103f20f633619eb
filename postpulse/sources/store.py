"""Storage for the tweet table, the three category series, the quarantine table, and their writers' checkpoints."""

from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse import schemas
from postpulse.operators.categories import SERIES
from postpulse.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    LOG_POSITION_SCHEMA,
    STRING,
    TIMESTAMP,
    make_struct,
    with_fields,
)
from postpulse.sources import scratch
from postpulse.sources.files import Location
from postpulse.sources.keyed import KeyedTable, TableSpec

QUARANTINE = "quarantine"
RECEIPTS = "receipts"
ARRIVALS = "arrivals"
RETIRED = "retired"
RETIRED_IDS = "retired_ids"
WITHDRAWN_IDS = "withdrawn_ids"
DATA_TABLES = ("tweets", "tweet_types", "platform_types", "languages")
CONSUMED_TABLES = (*DATA_TABLES, QUARANTINE)

TABLE_SPECS = {
    "tweets": TableSpec(
        with_fields(
            schemas.TWEET_SCHEMA,
            **{field.name: field.dataType for field in LOG_POSITION_SCHEMA},
        ),
        key=("tweet_id",),
        version=tuple(LOG_POSITION_SCHEMA.names),
        time="created",
    ),
    "tweet_types": TableSpec(
        schemas.TWEET_TYPE_SCHEMA, key=("type", "created"), time="created"
    ),
    "platform_types": TableSpec(
        schemas.PLATFORM_TYPE_SCHEMA, key=("platform", "created"), time="created"
    ),
    "languages": TableSpec(
        schemas.LANGUAGE_SCHEMA, key=("language", "created"), time="created"
    ),
    QUARANTINE: TableSpec(
        make_struct(
            partition_id=BIGINT,
            msg_offset=BIGINT,
            appended_at=TIMESTAMP,
            reason=STRING,
            msg_value=STRING,
        ),
        key=("partition_id", "msg_offset"),
        time="appended_at",
    ),
    # Optional: one row per accepted message, recording the consumer run that first stored it.
    RECEIPTS: TableSpec(
        with_fields(LOG_POSITION_SCHEMA, tweet_id=BIGINT, run=INT),
        key=tuple(LOG_POSITION_SCHEMA.names),
        version=("-run",),
        time="appended_at",
    ),
    # Optional: the fields that the last-minute feeds need from each accepted message.
    # `filed_at` is the later of the event time and the log append time.
    ARRIVALS: TableSpec(
        with_fields(
            LOG_POSITION_SCHEMA,
            tweet_id=BIGINT,
            is_retweeted=BOOLEAN,
            reply_user_id=BIGINT,
            quoted_status_id=BIGINT,
            created=TIMESTAMP,
            filed_at=TIMESTAMP,
        ),
        key=("tweet_id", "partition_id", "msg_offset"),
        version=("appended_at",),
        time="filed_at",
    ),
    # Aggregated counts of retired tweets, tagged with the removal operation that deleted them.
    RETIRED: TableSpec(
        make_struct(
            hour_start=TIMESTAMP, language=STRING, removal=STRING, tweet_count=BIGINT
        ),
        key=("hour_start", "language", "removal"),
    ),
    # Tombstones that prevent messages from reinserting removed tweets.
    RETIRED_IDS: TableSpec(
        make_struct(tweet_id=BIGINT, removal=STRING, removed_at=TIMESTAMP),
        key=("tweet_id", "removal"),
        version=("removed_at",),
        time="removed_at",
    ),
    WITHDRAWN_IDS: TableSpec(
        make_struct(tweet_id=BIGINT, removed_at=TIMESTAMP),
        key=("tweet_id",),
        version=("-removed_at",),
        time="removed_at",
    ),
}


class TableSource(Protocol):
    """Read interface for the four data tables, implemented by `Store` and by a `Dataset` exported from one."""

    def read(self, name: str, since: datetime | None = None) -> DataFrame: ...


class Store:
    """Keyed tables under one root directory, registered in one catalog namespace.

    Tables and checkpoints share a numbered generation directory. A reset starts the next generation, clearing both
    atomically, so an interruption can never leave empty tables with stale checkpoints. Previous generations remain
    in storage for the owner to delete, unless the store is temporary.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "analytics"):
        if not (namespace.isidentifier() and namespace.isascii()):
            raise ValueError(
                f"namespace {namespace!r} must consist of letters, digits and underscores"
            )
        self.spark = spark
        self.root = Location(spark, Location(spark, root).qualified())
        self.namespace = namespace
        self.generation = self._latest_generation()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store with its own namespace in the session's shared scratch directory."""
        root = Location(spark, scratch.create_folder(spark, "store"))
        return cls(spark, root.path, root.name.replace("-", "_"))

    def exists(self) -> bool:
        """Return whether a store has been created at this location."""
        return self._home.exists()

    def table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, (self._home / name).path, TABLE_SPECS[name])

    def progress(self, writer: str) -> Location:
        """Return the checkpoint location for `writer`."""
        return self._home / "progress" / writer

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a table's current rows, optionally limited to those created at or after `since`."""
        return self.table(name).read(since).drop(*TABLE_SPECS[name].version)

    def took_effect(self) -> Column:
        """Return a predicate for rows whose `removal` was committed. An uncommitted removal deleted nothing."""
        return ~col("removal").isin(self.table("tweets").files.uncommitted())

    def without_removed(self, tweets_df: DataFrame) -> DataFrame:
        """Filter out rows whose `tweet_id` has a withdrawal tombstone or a committed retirement tombstone."""
        for name in (WITHDRAWN_IDS, RETIRED_IDS):
            if (self._home / name).exists():
                tombstones_df = self.table(name).versions_of(tweets_df)
                committed_df = (
                    tombstones_df.filter(self.took_effect())
                    if name == RETIRED_IDS
                    else tombstones_df
                )
                tweets_df = tweets_df.join(committed_df, "tweet_id", "left_anti")
        return tweets_df

    def import_table(self, name: str, source: TableSource) -> None:
        """Bulk load an empty table from `source`, file by file. Any message supersedes an imported row.

        Tweet IDs must be unique. Series rows are upserted, so duplicates in the source count once.
        """
        table = self.table(name)
        write = table.load if table.spec.version else table.upsert
        write(source.read(name), gather=False)

    def create(self, tables: Sequence[str] = CONSUMED_TABLES) -> None:
        """Create the namespace and its tables if they do not exist, preserving any existing data.

        The view `<namespace>.<table>` exposes the current rows, and `<table>_versions` holds all versions.
        """
        self._create_namespace()
        for name in tables:
            spec = TABLE_SPECS[name]
            versions_table = f"{self.namespace}.{name}_versions"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {versions_table} ({spec.schema.toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_literal((self._home / name).make_folder().path)}"
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.namespace}.{name} AS {_build_latest_rows_sql(versions_table, spec)}"
            )

    def sql(self, statement: str) -> DataFrame:
        """Refresh the tables and run a Spark SQL statement that references them as `<namespace>.<table>`."""
        self.create()
        for name in CONSUMED_TABLES:
            self.spark.catalog.refreshTable(f"{self.namespace}.{name}_versions")
        return self.spark.sql(statement)

    def reset(self) -> None:
        """Drop the tables, reset their writers' checkpoints, and recreate the tables empty. Stop the writers first."""
        self._create_namespace()
        for name in CONSUMED_TABLES:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.namespace}.{name}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.namespace}.{name}_versions")
        previous_dir = self._home
        self.generation = self._latest_generation() + 1
        self._home.make_folder()
        scratch.discard(previous_dir)
        self.create()

    def leftovers(self) -> list[Location]:
        """List the directories of superseded files and previous generations, which are unused and safe to delete.

        The store never deletes them, so they still contain withdrawn or retired tweets until the owner does.
        """
        old_generations = [
            path
            for path in self.root.glob("generation-*")
            if _parse_generation_number(path) < self.generation
        ]
        return old_generations + [
            path
            for name in TABLE_SPECS
            for path in self.table(name).files.superseded.glob("*")
        ]

    @property
    def _home(self) -> Location:
        return self.root / f"generation-{self.generation}"

    def _latest_generation(self) -> int:
        return max(
            map(_parse_generation_number, self.root.glob("generation-*")), default=1
        )

    def _create_namespace(self) -> None:
        owner_comment = f"Store at {self.root.path}"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} COMMENT {_quote_sql_literal(owner_comment)} "
            f"LOCATION {_quote_sql_literal((self.root / 'namespace').path)}"
        )
        if self.spark.catalog.getDatabase(self.namespace).description != owner_comment:
            raise ValueError(
                f"namespace {self.namespace} exists and does not belong to the store at {self.root.path}"
            )


class PerTweetView:
    """A view of a `TableSource` whose category series have one row per tweet instead of one per millisecond.

    The stored series are deduplicated by category and millisecond, so they undercount a high-volume stream.
    """

    def __init__(self, tables: TableSource):
        self.tables = tables

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        for series in SERIES:
            if series.table == name:
                return series.rows(self.tables.read("tweets", since))
        return self.tables.read(name, since)


def _parse_generation_number(generation: Location) -> int:
    return int(generation.name.rpartition("-")[2])


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_latest_rows_sql(versions_table: str, spec: TableSpec) -> str:
    columns = ", ".join(
        f"`{name}`" for name in spec.schema.names if name not in spec.version
    )
    if not spec.version:
        return f"SELECT DISTINCT {columns} FROM {versions_table}"
    window_spec = f"PARTITION BY {', '.join(spec.key)} ORDER BY {', '.join(f'{name} DESC' for name in spec.version)}"
    return f"SELECT {columns} FROM (SELECT *, row_number() OVER ({window_spec}) AS n FROM {versions_table}) WHERE n = 1"
