"""Hourly HyperLogLog sketches of authors, used to estimate reach without rescanning statuses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_union_agg, lit
from pyspark.sql.types import BinaryType

from postpulse.functions.times import utc_day
from postpulse.operators.sketches import (
    build_hourly_author_sketches,
    estimate_rolling_reach,
)
from postpulse.schemas import TIMESTAMP, make_struct
from postpulse.sources.partitioned import PartitionedTable


class ReachSketchStore:
    """Hourly sketches stored at `path`, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = make_struct(hour_start=TIMESTAMP, sketch=BinaryType())
        self.table = PartitionedTable(spark, path, schema, "day", utc_day("hour_start"))

    def add(self, statuses: DataFrame) -> None:
        """Idempotently merge statuses into the sketches, rewriting only the affected day partitions."""
        new_sketches = build_hourly_author_sketches(statuses).withColumn(
            "is_new", lit(True)
        )
        merged = (
            new_sketches.unionByName(self.table.scan(), allowMissingColumns=True)
            .withColumn("day", self.table.value)
            .withColumn("touched", F.max("is_new").over(Window.partitionBy("day")))
            .filter("touched")
            .groupBy("day", "hour_start")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
        self.table.replace(merged)

    def reach(self) -> DataFrame:
        """Estimate trailing 24-hour and cumulative distinct accounts at the end of every stored hour."""
        return estimate_rolling_reach(self.table.scan())
