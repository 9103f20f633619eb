"""Streaming per-minute status counts that stay correct with duplicate and late-arriving rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from postpulse.functions.times import MINUTE, floor_time
from postpulse.schemas import BIGINT, TIMESTAMP, make_struct
from postpulse.session import cached, run_concurrently
from postpulse.sources.keyed import TableSpec
from postpulse.streaming.runner import UpsertJob, StreamingUpsertTable

_COUNTED_IDS_SPEC = TableSpec(
    make_struct(id=BIGINT, minute=TIMESTAMP), key=("id",), time="minute"
)
_MINUTE_COUNTS_SPEC = TableSpec(
    make_struct(minute=TIMESTAMP, ids=BIGINT, deliveries=BIGINT),
    key=("minute",),
    time="minute",
)


class TweetTimeline(UpsertJob):
    """Counts each status ID once, in the minute of its earliest delivery. Other rows count as repeats in their own minute.

    An earlier delivery can arrive late and require a count to be retracted, which streaming aggregations do not
    support. The job stores the minute in which each ID is counted and updates only the minutes that a batch changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counted = StreamingUpsertTable(self, "counted", _COUNTED_IDS_SPEC)
        self.minutes = StreamingUpsertTable(self, "minutes", _MINUTE_COUNTS_SPEC)

    def events(self, stream: DataFrame) -> DataFrame:
        return stream.select("id", floor_time("received_at", MINUTE).alias("minute"))

    def apply(self, events: DataFrame, batch_id: int) -> None:
        self.counted.prepare(batch_id)
        self.minutes.prepare(batch_id)
        earliest_per_id = events.groupBy("id").agg(F.min("minute").alias("minute"))
        stored_ids = self.counted.before(
            batch_id,
            earliest_per_id.select("id"),
            self.counted.table.versions_of(events),
        )
        id_updates = earliest_per_id.join(
            stored_ids.withColumnRenamed("minute", "was"), "id", "left"
        ).filter(col("was").isNull() | (col("minute") < col("was")))
        with cached(id_updates):
            writes = [
                partial(self.counted.put, id_updates, batch_id),
                partial(
                    self.minutes.put,
                    self._revised_minutes(events, id_updates, batch_id),
                    batch_id,
                ),
            ]
            run_concurrently(self.spark, writes)

    def _revised_minutes(
        self, events: DataFrame, id_updates: DataFrame, batch_id: int
    ) -> DataFrame:
        def build_delta(minute_col, ids=0, deliveries=0):
            return struct(
                col(minute_col).alias("minute"),
                lit(ids).alias("ids"),
                lit(deliveries).alias("deliveries"),
            )

        def sum_by_minute(df):
            return df.groupBy("minute").agg(
                F.sum("ids").alias("ids"), F.sum("deliveries").alias("deliveries")
            )

        id_deltas = id_updates.select(
            inline(array(build_delta("minute", ids=1), build_delta("was", ids=-1)))
        ).dropna()
        deltas = sum_by_minute(
            id_deltas.unionByName(
                events.select(inline(array(build_delta("minute", deliveries=1))))
            )
        )
        changed_minutes = deltas.select("minute")
        stored_counts = self.minutes.before(
            batch_id,
            changed_minutes,
            self.minutes.table.versions_around(changed_minutes),
        )
        return sum_by_minute(deltas.unionByName(stored_counts))

    def read(self) -> DataFrame:
        return self.minutes.read().select(
            col("minute").alias("window_start"),
            col("ids").alias("count"),
            (col("deliveries") - col("ids")).alias("repeats"),
        )
