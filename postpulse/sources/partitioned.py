"""A partitioned Parquet table that overwrites partitions by staging new data and swapping it in.

An in-place overwrite deletes a partition before its replacement exists, so a crash in between loses data. Here all new
partitions are fully written before the first swap, and the next write completes any interrupted swap.
"""

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StructType

from postpulse.session import PARQUET_TIMESTAMP_CONF, unless_set
from postpulse.sources import scratch
from postpulse.sources.files import Location

logger = logging.getLogger(__name__)

_READY_MARKER = "_READY"


class PartitionedTable:
    """A table partitioned by the `value` expression into `<column>=<value>` folders. Supports one writer at a time.

    Extra keyword arguments to the write methods define subpartitions within each partition.

    Replaced folders are retained in `<path>.superseded` for the storage owner to clean up. If the table is in a
    scratch folder created by this run, they are deleted immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        value: Column,
    ):
        self.spark = spark
        self.schema = schema
        self.column = column
        self.value = value
        self.root = Location(spark, path.rstrip("/"))
        self.staged = Location(spark, f"{self.root.path}.staged")
        self.superseded = Location(spark, f"{self.root.path}.superseded")

    def partitions(self) -> dict[str, Location]:
        """Map each partition value to its current folder."""
        roots = [self.root, *self._unfinished_swaps()]
        return {
            folder.value: folder
            for root in roots
            for folder in root.glob(f"{self.column}=*")
        }

    def subfolders(self, name: str) -> list[Location]:
        """List the `<name>=*` subfolders of all current partitions."""
        current = set(self.partitions().values())
        roots = {folder.parent for folder in current}
        return [
            child
            for root in roots
            for child in root.glob(f"{self.column}=*/{name}=*")
            if child.parent in current
        ]

    def scan(self, folders: Iterable[Location] | None = None) -> DataFrame:
        """Read the given folders, or the whole table by default."""
        paths = [
            folder.pattern
            for folder in (self.partitions().values() if folders is None else folders)
        ]
        if not paths:
            return (
                self.spark.range(0)
                .select(inline(array(lit(None).cast(self.schema))))
                .limit(0)
            )
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition value to avoid small files. Skewed partitions are split across tasks.

        Each task writes one file per partition value in its input. Input that is already roughly in storage order,
        such as a log segment or the table's own files, is therefore best written without this shuffle.
        """
        return rows.select(*self.schema.names, self.value.alias(self.column)).hint(
            "rebalance", self.column
        )

    def append(self, rows: DataFrame, **subpartitions: str) -> None:
        """Append rows without reading or rewriting existing data."""
        self.recover()
        self._write(rows, self.root, subpartitions)

    def replace(
        self, rows: DataFrame, partitions: Iterable[str] = (), **subpartitions: str
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any others listed in `partitions`."""
        self.commit(self.stage(rows, partitions, **subpartitions))

    def stage(
        self, rows: DataFrame, partitions: Iterable[str] = (), **subpartitions: str
    ) -> str:
        """Write replacement partitions to a staging folder and return its name. The table is unchanged until commit."""
        stage = self.staged / uuid.uuid4().hex
        self._write(rows, stage, subpartitions)
        for value in partitions:
            (stage / f"{self.column}={value}").make_folder()
        return stage.name

    def commit(self, stage_name: str) -> None:
        """Commit a staged overwrite. It takes effect atomically when its marker file is created."""
        self.recover()
        (self.staged / stage_name / _READY_MARKER).touch()
        self.recover()

    def uncommitted(self) -> list[str]:
        """Return the names of staged overwrites that have not been committed."""
        return [
            stage.name
            for stage in self.staged.glob("*")
            if not (stage / _READY_MARKER).exists()
        ]

    def recover(self) -> None:
        """Complete any pending partition swaps for committed overwrites."""
        for stage in self._unfinished_swaps():
            archive = self.superseded / stage.name
            for folder in stage.glob(f"{self.column}=*"):
                target = self.root / folder.name
                if target.exists():
                    target.move_to(archive / folder.name)
                folder.move_to(target)
            replaced_any = archive.exists()
            stage.move_to(archive / "_stage")
            if not scratch.discard(archive) and replaced_any:
                logger.info(
                    "The files replaced in %s are kept in %s",
                    self.root.path,
                    archive.path,
                )

    def _write(
        self, rows: DataFrame, target: Location, subpartitions: dict[str, str]
    ) -> None:
        partition_cols = {self.column: self.value} | {
            name: lit(value) for name, value in subpartitions.items()
        }
        output_df = rows.select(
            *self.schema.names,
            *(value.alias(name) for name, value in partition_cols.items()),
        )
        with unless_set(rows.sparkSession, PARQUET_TIMESTAMP_CONF):
            output_df.write.mode("append").partitionBy(*partition_cols).parquet(
                target.path
            )

    def _unfinished_swaps(self) -> list[Location]:
        return [marker.parent for marker in self.staged.glob(f"*/{_READY_MARKER}")]
