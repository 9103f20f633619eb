"""Readers for the landing zone: folders of raw JSON Lines files delivered by the upstream service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse.operators.feed import parse_statuses
from postpulse.schemas import STRING, make_struct
from postpulse.sources.dataset import stream_files


def read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the plain or compressed text files at `path` as `(file_name, line)` rows."""
    if streaming:
        text_df = stream_files(
            spark, path, make_struct(value=STRING), "text", files_per_batch
        )
    else:
        text_df = spark.read.text(path)
    return text_df.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line")
    )


def read_statuses(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse statuses from the text files at `path`, skipping notices, keep-alives and malformed lines."""
    return parse_statuses(read_lines(spark, path, streaming, files_per_batch))
