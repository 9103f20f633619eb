"""Message logs that connect the collector to the consumer.

Publishers write `(key, value, timestamp)` rows. Subscribers read `MESSAGE_SCHEMA` rows from the earliest offset.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from postpulse.schemas import MESSAGE_SCHEMA, STRING, TIMESTAMP, make_struct
from postpulse.sources.dataset import stream_files
from postpulse.sources.files import Location

# Maximum messages per core in each micro-batch when catching up on a Kafka backlog.
BATCH_MESSAGES_PER_CORE = 1_000_000

_PUBLISHED_SCHEMA = make_struct(key=STRING, value=STRING, timestamp=TIMESTAMP)


class MessageSource(Protocol):
    """A readable message log."""

    def subscribe(self) -> DataFrame:
        """Return the log as a streaming DataFrame."""

    def read(self) -> DataFrame:
        """Return the log's current contents as a batch DataFrame."""


class MessageLog(MessageSource, Protocol):
    """A readable and writable message log. Failed writes raise an exception rather than drop messages."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of messages."""


@dataclass(frozen=True)
class RecordedLog:
    """A log captured to Parquet with its original partitions and offsets. Offsets need not be contiguous."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def subscribe(self) -> DataFrame:
        return stream_files(
            self.spark, self.path, MESSAGE_SCHEMA, files_per_batch=self.files_per_batch
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


@dataclass(frozen=True)
class FileLog:
    """A Parquet-backed log for deployments without a broker. Supports one exactly-once streaming publisher.

    Each file is a partition, with the row index as the offset. Streamed messages keep their own timestamps, so the
    last received version of a tweet takes precedence regardless of micro-batch boundaries. Batch messages are stamped
    with the write time, so the latest correction takes precedence regardless of the tweet's event time.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        timestamped = messages.select(
            "key", "value", current_timestamp().alias("timestamp")
        )
        timestamped.write.mode("append").parquet(self._folder("bulk"))

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        timestamped = messages.select(
            "key",
            "value",
            coalesce("timestamp", current_timestamp()).alias("timestamp"),
        )
        return timestamped.writeStream.format("parquet").option(
            "path", self._folder("live")
        )

    def subscribe(self) -> DataFrame:
        return self._both(
            lambda path: stream_files(
                self.spark,
                path,
                _PUBLISHED_SCHEMA,
                files_per_batch=self.files_per_batch,
            )
        )

    def read(self) -> DataFrame:
        return self._both(
            lambda path: self.spark.read.schema(_PUBLISHED_SCHEMA).parquet(path)
        )

    def _folder(self, name: str) -> str:
        # Readers of a streaming sink see only the files in its commit log, so batch writes need a separate folder.
        return (Location(self.spark, self.path) / name).make_folder().path

    def _both(self, read_folder) -> DataFrame:
        live, bulk = (
            read_folder(self._folder(name)).select(
                col("_metadata.row_index").alias("msg_offset"),
                xxhash64("_metadata.file_name").alias("partition_id"),
                col("timestamp").alias("appended_at"),
                col("key").alias("msg_key"),
                col("value").alias("msg_value"),
            )
            for name in ("live", "bulk")
        )
        return live.unionByName(bulk)


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once; the keyed tables deduplicate redeliveries. `options` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    topic: str = "tweets_topic"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            # Split offsets into even ranges so that a skewed partition is read by multiple tasks.
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * BATCH_MESSAGES_PER_CORE),
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        messages.select("key", "value").write.format("kafka").options(
            **self.write_options
        ).save()

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .options(**self.write_options)
        )

    def subscribe(self) -> DataFrame:
        return self.as_messages(
            self.spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def read(self) -> DataFrame:
        return self.as_messages(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert the connector's binary records to `MESSAGE_SCHEMA`."""
        return records.select(
            col("offset").alias("msg_offset"),
            col("partition").cast("bigint").alias("partition_id"),
            col("timestamp").alias("appended_at"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
        )


def read_key_values(log: MessageSource) -> DataFrame:
    """Read a log's messages as `(key, value)` rows."""
    return log.read().select(
        col("msg_key").alias("key"), col("msg_value").alias("value")
    )
