"""Forecast next-day hourly volume per tweet type from historical daily seasonality."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
)

from postpulse.functions.numbers import floor_div
from postpulse.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    instant,
    time_bucket,
    time_bucket_start,
)
from postpulse.operators.shuffles import shared

# Smoothing kernel: weights for the baseline counts of the previous, current and next hour.
_SMOOTHING = {-1: 0.25, 0: 0.5, 1: 0.25}


def forecast_hourly_volume(
    tweet_types: DataFrame, day: date, half_weight_days: float = 14
) -> DataFrame:
    """Return `(type, hour_start, forecast, actual)` for the 24 UTC hours of `day`, for each type seen before that day.

    An hour's baseline is the weighted median for that hour of day over all earlier days on which the type had rows,
    with empty hours filled with 0. The median keeps a single spike or outage out of the forecast. Weights decay with
    age, falling to half at `half_weight_days` before the type's last active day, and never reach zero. Rows from `day`
    onward are excluded from the forecast and only supply `actual`.
    """
    midnight = datetime.combine(day, time(), UTC)
    start_hour = (midnight - EPOCH) // HOUR
    hour = col("hour")
    observed = tweet_types.filter(col("created") < instant(midnight + DAY))
    hourly_counts = shared(
        observed.groupBy("type", time_bucket("created", HOUR).alias("hour")).count()
    )
    history = hourly_counts.filter(hour < start_hour)

    type_window = Window.partitionBy("type")
    day_start = col("day") * 24
    scaled_age = (F.max("day").over(type_window) - col("day")) / half_weight_days
    active_days = history.groupBy("type", floor_div(hour, 24).alias("day")).agg(
        F.min(hour).alias("first")
    )
    active_days = active_days.withColumns(
        {
            "first": F.min("first").over(type_window),
            "weight": ceil(10_000 / (1 + scaled_age * scaled_age)),
        }
    )
    hours = sequence(greatest("first", day_start), day_start + 23)
    baseline = (
        active_days.select(
            "type", explode(hours).alias("hour"), lit(0).alias("count"), "weight"
        )
        .unionByName(history, allowMissingColumns=True)
        .groupBy("type", "hour")
        .agg(F.sum("count").alias("count"), F.max("weight").alias("weight"))
        .groupBy("type", pmod(hour, lit(24)).alias("clock"))
        .agg(percentile("count", 0.5, col("weight")).alias("typical"))
    )
    kernel = create_map(
        *(lit(value) for entry in _SMOOTHING.items() for value in entry)
    )
    contributions = baseline.select(
        "*", explode(kernel).alias("offset", "weight")
    ).select(
        "type",
        (start_hour + pmod(col("clock") + col("offset"), lit(24))).alias("hour"),
        (col("weight") * col("typical")).alias("part"),
    )
    hour_spine = (
        history.select("type")
        .distinct()
        .withColumn("hour", explode(lit(list(range(start_hour, start_hour + 24)))))
    )
    return (
        contributions.unionByName(hour_spine.withColumn("part", lit(0.0)))
        .unionByName(hourly_counts.filter(hour >= start_hour), allowMissingColumns=True)
        .groupBy("type", time_bucket_start(hour, HOUR).alias("hour_start"))
        .agg(
            F.sum("part").alias("forecast"),
            coalesce(F.sum("count"), lit(0)).alias("actual"),
        )
        .filter(col("forecast").isNotNull())
    )
