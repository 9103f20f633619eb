"""Shared base classes and helpers for starting streaming jobs and incrementally updating their results."""

from abc import ABC, abstractmethod
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.functions.times import to_interval_string
from postpulse.schemas import BIGINT, with_fields
from postpulse.session import PARQUET_TIMESTAMP_CONF, cached, is_local_mode, unless_set
from postpulse.sources.files import Location
from postpulse.sources.keyed import KeyedTable, TableSpec

LIVE_BATCH = timedelta(seconds=10)
# One hour of batches at the live trigger interval.
BATCHES_PER_COMPACTION = 360

# Cached batches are bounded in size and short-lived, so compression costs more than it saves.
_COMMON_STREAM_CONF = PARQUET_TIMESTAMP_CONF | {
    "spark.sql.inMemoryColumnarStorage.compressed": "false"
}

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store in each partition preallocates 4 MB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# On local disk without Hadoop's native library, the default checkpoint manager spawns several processes per file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start(
    writer: DataStreamWriter,
    progress: Location,
    live: bool,
    every: timedelta = LIVE_BATCH,
) -> StreamingQuery:
    """Start a query checkpointed at `progress`, triggering at interval `every` if `live`, or else with `availableNow`."""
    trigger = (
        {"processingTime": to_interval_string(every)}
        if live
        else {"availableNow": True}
    )
    conf = _COMMON_STREAM_CONF | (
        _LOCAL_CHECKPOINT_CONF if progress.qualified().startswith("file:") else {}
    )
    with unless_set(progress.spark, conf):
        return (
            writer.option("checkpointLocation", progress.path)
            .trigger(**trigger)
            .start()
        )


def is_compaction_due(batch_id: int, every: int | None) -> bool:
    """Return whether tables should be compacted before this batch."""
    return bool(every) and batch_id > 0 and batch_id % every == 0


class LastBatchMarker:
    """Tracks the last batch written to a table, using a marker file name in the checkpoint directory."""

    def __init__(self, progress: Location, table: str):
        self.folder = progress / "stored" / table

    def was(self, batch_id: int) -> bool:
        return (self.folder / str(batch_id)).exists()

    def advance_to(self, batch_id: int) -> None:
        marker = self.folder / str(batch_id)
        if existing_markers := self.folder.glob("[0-9]*"):
            existing_markers[0].move_to(marker)
        else:
            marker.touch()


class StreamJob(ABC):
    """A streaming job that stores its results, state and checkpoint in `folder` and resumes from there on restart."""

    # Enable for jobs whose state grows with input volume, to keep it on executor disks (RocksDB) instead of the heap.
    large_state = False
    compact_every: int | None = BATCHES_PER_COMPACTION

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    def start(
        self, stream: DataFrame, live: bool = False, every: timedelta = LIVE_BATCH
    ) -> StreamingQuery:
        """Start or resume the job."""
        conf = dict(_ROCKSDB_STATE_CONF) if self.large_state else {}
        if is_local_mode(self.spark):
            # State partitions are never coalesced, and the default of 200 would overload a single machine.
            conf["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with unless_set(self.spark, conf):
            return start(self.writer(stream), self.folder / "progress", live, every)

    def follow(self, stream: DataFrame, live: bool = False) -> None:
        """Run the job until all available data is processed, or indefinitely if `live`."""
        self.start(stream, live).awaitTermination()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.follow(stream)
        return self.read()


class UpsertJob(StreamJob):
    """A job that accepts arbitrarily late rows.

    No watermark could bound a state store, so state is kept in day-partitioned tables instead. Each batch reads and
    updates only the data it can affect.
    """

    @abstractmethod
    def events(self, stream: DataFrame) -> DataFrame:
        """Project the stream to the columns the job needs."""

    @abstractmethod
    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Merge one batch into the stored tables. Must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self.apply(batch_df, batch_id)

        return self.events(stream).writeStream.foreachBatch(process_batch)


class StreamingUpsertTable:
    """A keyed table for streaming upserts, versioned by batch ID so that the latest batch takes precedence.

    Each batch reads stored rows as they were before that batch, so replays are idempotent.
    """

    def __init__(self, job: StreamJob, name: str, spec: TableSpec):
        versioned_spec = replace(
            spec,
            schema=with_fields(spec.schema, batch_id=BIGINT),
            version=("batch_id",),
        )
        self.job = job
        self.table = KeyedTable(job.spark, (job.folder / name).path, versioned_spec)

    def prepare(self, batch_id: int) -> None:
        """Compact the table if due, excluding rows written by a failed attempt at this batch."""
        if is_compaction_due(batch_id, self.job.compact_every):
            self.table.compact(keep=col("batch_id") < batch_id)

    def before(
        self, batch_id: int, lookup_keys: DataFrame, versions: DataFrame
    ) -> DataFrame:
        """Return the rows matching `lookup_keys` as they were before the given batch.

        `versions` is the subset of the table to search. It must include every version of each key it contains.
        """
        prior_versions = versions.filter(col("batch_id") < batch_id)
        return self.table.resolve(
            prior_versions.join(lookup_keys, lookup_keys.columns, "left_semi")
        ).drop("batch_id")

    def put(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert rows, versioned with the given batch ID."""
        self.table.upsert(updates.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def follow(self, aggregation: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the groups of a streaming aggregation that changed in each batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.prepare(batch_id)
            self.put(batch_df, batch_id)

        return aggregation.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")
