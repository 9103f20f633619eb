"""Working folders and intermediate tables in the shared folder that `spark.checkpoint.dir` names.

What is written there outlives any executor. These folders are also the only place where the library deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from postpulse.session import is_local_mode
from postpulse.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_created_paths: set[str] = set()


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the session's shared folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def create_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named folder in the shared folder and return its path."""
    path = (
        (get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}")
        .make_folder()
        .qualified()
    )
    _created_paths.add(path)
    return path


def discard(location: Location) -> bool:
    """Delete a path if it is within a folder made by `create_folder` in this process. Return whether it was deleted."""
    target = location.qualified()
    if not any(
        f"{target}/".startswith(f"{folder}/") for folder in tuple(_created_paths)
    ):
        return False
    fs, path = location.hadoop()
    fs.delete(path, True)
    _created_paths.discard(target)
    return True


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete folders made by `create_folder` inside the block. DataFrames backed by them become unreadable."""
    existing_paths = set(_created_paths)
    try:
        yield
    finally:
        for folder in _created_paths - existing_paths:
            discard(Location(spark, folder))


class MaterializedTable(NamedTuple):
    """An intermediate table with its row count and any metrics observed during the write."""

    rows: DataFrame
    size: int
    figures: dict[str, Any]
    location: Location

    def discard(self) -> None:
        """Delete the table's files. Its rows cannot be read afterwards."""
        discard(self.location)


def save(
    rows: DataFrame,
    purpose: str,
    replaces: MaterializedTable | None = None,
    **figures: Column,
) -> MaterializedTable:
    """Materialize `rows` as a table in the shared folder and read it back.

    This truncates the lineage, gives the optimizer accurate size statistics, and computes the aggregates in `figures`
    during the write. The table passed as `replaces` is deleted once the new one is written.
    """
    spark = rows.sparkSession
    folder = create_folder(spark, purpose)
    observation = Observation()
    observed_df = rows.observe(
        observation, count("*").alias("size"), *(v.alias(k) for k, v in figures.items())
    )
    observed_df.write.mode("append").parquet(folder)
    metrics = dict(observation.get)
    if replaces:
        replaces.discard()
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    return MaterializedTable(
        materialized_df, metrics.pop("size"), metrics, Location(spark, folder)
    )
