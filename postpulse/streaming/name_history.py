"""Display name history (SCD Type 2) per account, updated incrementally from statuses that may arrive out of order."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from postpulse.functions.times import DAY, HOUR, time_bucket, time_bucket_start
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.schemas import BIGINT, INT, STRING, TIMESTAMP, make_struct
from postpulse.session import cached, run_concurrently
from postpulse.sources.keyed import TableSpec
from postpulse.streaming.runner import UpsertJob, StreamingUpsertTable

NAME_PERIOD_SCHEMA = make_struct(
    author_id=BIGINT,
    version=INT,
    name=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    last_seen=TIMESTAMP,
    sightings=BIGINT,
)

_OBSERVATION_KEY = ["author_id", "received_at"]
_RUN_COLUMNS = ["author_id", "name", "valid_from", "last_seen", "sightings"]
_OBSERVATIONS_SPEC = TableSpec(
    make_struct(author_id=BIGINT, received_at=TIMESTAMP, id=BIGINT, name=STRING),
    key=tuple(_OBSERVATION_KEY),
    time="received_at",
)
_HISTORY_SPEC = TableSpec(
    NAME_PERIOD_SCHEMA, key=("author_id", "version"), deleted="sightings = 0"
)


def _merge_consecutive_runs(runs: DataFrame, bucket: Column) -> DataFrame:
    """Merge consecutive runs with the same name within each account and `bucket`."""
    time_window = Window.partitionBy("author_id", "block").orderBy(
        "valid_from", "last_seen"
    )
    return (
        runs.withColumn("block", bucket)
        .withColumn("opens", ~col("name").eqNullSafe(lag("name").over(time_window)))
        .withColumn("run", count_if("opens").over(time_window))
        .groupBy("author_id", "block", "run", "name")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .select(*_RUN_COLUMNS, col("run").cast("int").alias("version"))
    )


def _find_affected_ranges(stored_runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `(author_id, first, last, sightings)` for each account's range of runs that a different name may split."""
    change_ranges = changes.groupBy("author_id").agg(
        F.min("received_at").alias("earliest"),
        F.max("received_at").alias("latest"),
        when(F.min("name") == F.max("name"), F.min("name")).alias("only_name"),
    )
    return (
        stored_runs.join(change_ranges, "author_id")
        .filter(
            (col("last_seen") >= col("earliest")) & (col("valid_from") <= col("latest"))
        )
        .groupBy("author_id")
        .agg(
            F.min("valid_from").alias("first"),
            F.max("last_seen").alias("last"),
            F.sum("sightings").alias("sightings"),
            every(col("name").eqNullSafe(col("only_name"))).alias("agrees"),
        )
        .filter(~col("agrees"))
        .drop("agrees")
    )


class NameHistory(UpsertJob):
    """Maintains one row per run of consecutive observations of an account with the same name.

    Statuses are deduplicated by account and timestamp, keeping the highest ID. New observations usually just extend
    the stored runs. A run's observations are reread only when a late observation may split it. Observations are
    pre-aggregated by hour, which reduces a high-volume account to one row per hour and name change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sightings = StreamingUpsertTable(self, "sightings", _OBSERVATIONS_SPEC)
        self.history = StreamingUpsertTable(self, "history", _HISTORY_SPEC)

    def events(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_OBSERVATION_KEY, "id", "user.name").dropna()

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.sightings.prepare(batch_id)
        self.history.prepare(batch_id)
        authors = events.select("author_id").distinct()
        with (
            cached(self._changes(events, batch_id)) as changes,
            cached(
                self.history.before(batch_id, authors, self.history.table.versions())
            ) as stored_runs,
            cached(_find_affected_ranges(stored_runs, changes)) as affected_ranges,
        ):
            updated_runs = self._revised(
                stored_runs, changes, affected_ranges, batch_id
            )
            tombstones = stored_runs.join(
                updated_runs, list(_HISTORY_SPEC.key), "left_anti"
            ).withColumn("sightings", lit(0))
            writes = [
                partial(self.sightings.put, changes, batch_id),
                partial(
                    self.history.put,
                    updated_runs.exceptAll(stored_runs).unionByName(tombstones),
                    batch_id,
                ),
            ]
            run_concurrently(self.spark, writes)

    def _changes(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's observations that are new (`adds` = 1) or replace a stored observation (`adds` = 0)."""
        deduplicated = events.groupBy(*_OBSERVATION_KEY).agg(
            F.max("id").alias("id"), max_by("name", "id").alias("name")
        )
        candidate_versions = self.sightings.table.versions_around(
            events.select("received_at")
        )
        existing = self.sightings.before(
            batch_id, deduplicated.select(*_OBSERVATION_KEY), candidate_versions
        )
        existing = existing.select(*_OBSERVATION_KEY, col("id").alias("was"))
        is_new = col("was").isNull()
        changes = deduplicated.join(existing, _OBSERVATION_KEY, "left").filter(
            is_new | (col("id") > col("was"))
        )
        return changes.withColumn("adds", is_new.cast("int")).drop("was")

    def _revised(
        self,
        stored_runs: DataFrame,
        changes: DataFrame,
        affected_ranges: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return the full updated history for the accounts in the batch."""
        table = self.sightings.table
        time_ranges = affected_ranges.drop("sightings")
        day_buckets = time_ranges.select(
            explode(
                sequence(time_bucket("first", DAY), time_bucket("last", DAY))
            ).alias("day")
        )
        days = table.days_of(
            day_buckets.select(time_bucket_start(col("day"), DAY).alias("received_at"))
        )
        if days:
            hot_keys = HotKeys.among(
                affected_ranges,
                "author_id",
                affected_ranges.agg(F.sum("sightings")).first()[0],
                "sightings",
            )
            prior_versions = salted_join(
                table.versions(days).filter(col("batch_id") < batch_id),
                time_ranges,
                "author_id",
                hot_keys,
            )
            stored_observations = table.resolve(
                prior_versions.filter(
                    col("received_at").between(col("first"), col("last"))
                )
            )
            changes = (
                changes.unionByName(
                    stored_observations.select(
                        *_OBSERVATION_KEY, "id", "name", lit(1).alias("adds")
                    )
                )
                .groupBy(*_OBSERVATION_KEY)
                .agg(max_by("name", "id").alias("name"), F.sum("adds").alias("adds"))
            )
            is_unaffected = col("first").isNull() | ~col("valid_from").between(
                col("first"), col("last")
            )
            stored_runs = stored_runs.join(time_ranges, "author_id", "left").filter(
                is_unaffected
            )

        singleton_runs = changes.select(
            "author_id", "name", "received_at", "received_at", "adds"
        ).toDF(*_RUN_COLUMNS)
        hourly_runs = _merge_consecutive_runs(
            singleton_runs, time_bucket("valid_from", HOUR)
        )
        runs = _merge_consecutive_runs(
            hourly_runs.select(*_RUN_COLUMNS).unionByName(
                stored_runs.select(*_RUN_COLUMNS)
            ),
            lit(0),
        )
        valid_to = lead("valid_from").over(
            Window.partitionBy("author_id").orderBy("version")
        )
        return runs.withColumn("valid_to", valid_to).select(*NAME_PERIOD_SCHEMA.names)

    def read(self) -> DataFrame:
        return self.history.read()
