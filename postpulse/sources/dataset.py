"""A folder of read-only Parquet tables, each named `<table>.parquet`."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postpulse import schemas
from postpulse.functions.times import instant
from postpulse.sources.files import Location

TABLES = {
    "statuses": schemas.STATUS_SCHEMA,
    "feed_lines": schemas.FEED_LINE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "tweets": schemas.TWEET_SCHEMA,
    "tweet_types": schemas.TWEET_TYPE_SCHEMA,
    "platform_types": schemas.PLATFORM_TYPE_SCHEMA,
    "languages": schemas.LANGUAGE_SCHEMA,
    "track_terms": schemas.TRACK_TERM_SCHEMA,
    "status_labels": schemas.STATUS_LABEL_SCHEMA,
    "author_labels": schemas.AUTHOR_LABEL_SCHEMA,
}

# Per-core micro-batch size limit, so backlog batches can be cached and progress is checkpointed often.
BATCH_BYTES_PER_CORE = 256 * 2**20
# Pass as `files_per_batch` to read all available files in one micro-batch.
ALL_FILES = 2**31 - 1
# The default maxFileAge skips files over a week older than the newest one seen, such as old files moved into the folder.
_UNLIMITED_FILE_AGE = "365000d"
# Spark's minimum split size is 4 MB, so a table smaller than this per-core threshold leaves most cores idle.
_SMALL_TABLE_BYTES_PER_CORE = 2 * 2**20


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum micro-batch size in bytes for processing a backlog."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    kind: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder or single file, limiting micro-batches by `files_per_batch` if set, otherwise by bytes."""
    reader = (
        spark.readStream.format(kind)
        .schema(schema)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
    location = Location(spark, path)
    if location.is_file():
        reader = reader.option("basePath", location.parent.path)
        # The file source requires a folder or a glob, so wrap the file name in a single-alternative glob.
        path = f"{location.parent.pattern}/{{{location.name}}}"
    return reader.load(path)


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables in a folder. Schemas are always explicit, never inferred."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str, since: datetime | None = None) -> DataFrame:
        """Read a table, optionally filtering to rows created at or after `since`."""
        df = self.spark.read.schema(TABLES[name]).parquet(self.path(name))
        return df.filter(col("created") >= instant(since)) if since else df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_files(
            self.spark, self.path(name), TABLES[name], files_per_batch=files_per_batch
        )


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a dataset."""
    return Dataset(spark, folder).read(name)


def load_and_repartition(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it across all cores only if it is small."""
    dataset = Dataset(spark, folder)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, dataset.path(name)).size()
        < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return dataset.read(name).repartition(num_cores) if is_small else dataset.read(name)
