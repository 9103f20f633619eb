"""Generate one alert per post, for the first time its retweet rate reaches a threshold."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    min_by,
    sequence,
    unix_micros,
)

from postpulse.functions.times import HOUR, to_micros, time_bucket
from postpulse.operators.ordered import with_trailing_sums
from postpulse.schemas import BIGINT, TIMESTAMP, make_struct
from postpulse.sources.keyed import KeyedTable, TableSpec
from postpulse.streaming.runner import UpsertJob, is_compaction_due

_RETWEET_SCHEMA = make_struct(original_id=BIGINT, id=BIGINT, posted_at=TIMESTAMP)
_ALERT_SCHEMA = make_struct(original_id=BIGINT, alert_at=TIMESTAMP, pace=BIGINT)


def find_first_alerts(
    retweets: DataFrame, period: timedelta, min_pace: int
) -> DataFrame:
    """Return when each post first reached `min_pace` distinct retweets in a trailing `period`, and the count then."""
    counts = retweets.groupBy("original_id", "posted_at").agg(
        count_distinct("id").alias("count")
    )
    period_micros = to_micros(period)
    return (
        with_trailing_sums(
            counts,
            ["original_id"],
            unix_micros("posted_at"),
            period_micros,
            period_micros,
            pace=col("count"),
        )
        .filter(col("pace") >= min_pace)
        .groupBy("original_id")
        .agg(
            F.min("posted_at").alias("alert_at"),
            min_by("pace", "posted_at").alias("pace"),
        )
    )


class ViralAlerts(UpsertJob):
    """Incrementally updates alerts from a stream of statuses, including arbitrarily late retweets.

    Each micro-batch upserts its retweets and recomputes only the surrounding time buckets of the affected posts. New
    retweets can only make an alert earlier or its `pace` higher, so the table keeps the earliest, then highest, alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: timedelta = HOUR,
        min_pace: int = 5,
    ):
        super().__init__(spark, folder)
        self.period, self.min_pace = period, min_pace
        retweets_spec = TableSpec(
            _RETWEET_SCHEMA, key=tuple(_RETWEET_SCHEMA.names), time="posted_at"
        )
        self.retweets = KeyedTable(
            spark, (self.folder / "retweets").path, retweets_spec
        )
        alerts_spec = TableSpec(
            _ALERT_SCHEMA, key=("original_id",), version=("-alert_at", "pace")
        )
        self.alerts = KeyedTable(spark, (self.folder / "alerts").path, alerts_spec)

    def events(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            col("retweeted_status.id").alias("original_id"), "id", "posted_at"
        ).dropna()

    def apply(self, events: DataFrame, batch_id: int) -> None:
        if is_compaction_due(batch_id, self.compact_every):
            self.retweets.compact()
            self.alerts.compact()
        self.retweets.upsert(events)
        bucket = time_bucket("posted_at", self.period)
        affected_keys = events.select(
            "original_id", explode(sequence(bucket - 1, bucket + 1)).alias("period")
        )
        history = self.retweets.versions_around(
            events.select("posted_at"), self.period, self.period
        )
        affected_retweets = history.withColumn("period", bucket).join(
            affected_keys.distinct(), affected_keys.columns, "left_semi"
        )
        self.alerts.upsert(
            find_first_alerts(affected_retweets, self.period, self.min_pace)
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
