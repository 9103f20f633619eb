"""Approximate aggregations using fixed-size, mergeable sketches, where exact results would need a row per account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from postpulse.functions.times import (
    DAY,
    HOUR,
    floor_time,
    micros_between,
    time_bucket,
    time_bucket_start,
)
from postpulse.operators.hashtags import explode_hashtags
from postpulse.operators.keywords import TermList
from postpulse.operators.ordered import with_running_aggregate
from postpulse.operators.shuffles import global_aggregate, shared
from postpulse.operators.statuses import get_first_deliveries

# HyperLogLog with 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

# Hashtags are hash-partitioned across this many frequent-items sketches, so no single task merges every partial sketch.
_HASHTAG_SALT_BUCKETS = 16


def _author_sketch(bits: int = SKETCH_BITS) -> Column:
    return hll_sketch_agg("author_id", bits).alias("sketch")


def _deliveries_by_hour(statuses: DataFrame) -> DataFrame:
    return statuses.filter(col("author_id").isNotNull()).withColumn(
        "hour_start", floor_time("received_at", HOUR)
    )


def estimate_hourly_authors(statuses: DataFrame) -> DataFrame:
    """Estimate the number of distinct authors per delivery hour and language."""
    sketches = (
        _deliveries_by_hour(statuses)
        .groupBy("hour_start", "lang")
        .agg(_author_sketch())
    )
    return sketches.select(
        "hour_start", "lang", hll_sketch_estimate("sketch").alias("authors")
    )


def build_hourly_author_sketches(statuses: DataFrame) -> DataFrame:
    """Return `(hour_start, sketch)` with a HyperLogLog sketch of the authors in each delivery hour."""
    return _deliveries_by_hour(statuses).groupBy("hour_start").agg(_author_sketch())


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 24-hour and cumulative distinct author counts as of the end of each hour."""
    hour = time_bucket("hour_start", HOUR)
    trailing = (
        sketches.withColumn("hour", explode(sequence(hour, hour + 23)))
        .groupBy(time_bucket_start(col("hour"), HOUR).alias("hour_start"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("authors_24h"))
    )
    cumulative = with_running_aggregate(
        sketches,
        [],
        "hour_start",
        time_bucket("hour_start", DAY),
        "sketch",
        hll_union_agg,
        hll_union,
    )
    return (
        cumulative.select("hour_start", hll_sketch_estimate("running").alias("to_date"))
        .join(trailing, "hour_start")
        .select(
            "hour_start",
            "authors_24h",
            greatest("authors_24h", "to_date").alias("authors_to_date"),
        )
    )


def find_frequent_hashtags(
    statuses: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return estimated counts for all hashtags with at least `min_share` of uses, and none below `min_share - tolerance`.

    A frequent-items sketch tracking n items has an error below 3.5 / n of its input count. The sketches are sized to
    keep the error within half the tolerance, and the cutoff is `min_share - tolerance / 2`.
    """
    top_k = int(1 / (min_share - tolerance)) + 1
    max_tracked = int(2 * 3.5 / tolerance) + 1
    buckets = shared(
        explode_hashtags(statuses)
        .groupBy(pmod(xxhash64("hashtag"), lit(_HASHTAG_SALT_BUCKETS)).alias("lane"))
        .agg(
            count("*").alias("seen"),
            call_function(
                "approx_top_k", col("hashtag"), lit(top_k), lit(max_tracked)
            ).alias("leaders"),
        )
    )
    return (
        buckets.select(inline("leaders"))
        .filter(
            col("count")
            >= (min_share - tolerance / 2) * global_aggregate(buckets, F.sum("seen"))
        )
        .select(col("item").alias("hashtag"), col("count").alias("uses"))
    )


def estimate_delivery_lag(statuses: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate hourly percentiles of posting-to-first-delivery lag in microseconds, with rank error 1 / `accuracy`."""
    lags = get_first_deliveries(
        statuses, lag=micros_between("posted_at", "received_at")
    ).filter(col("lag").isNotNull())
    percentiles = (50, 90, 99)
    hourly = lags.groupBy(floor_time("received_at", HOUR).alias("hour_start")).agg(
        count("*").alias("status_count"),
        percentile_approx(
            "lag", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("lags"),
    )
    estimates = [
        col("lags")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return hourly.select("hour_start", "status_count", *estimates)


def estimate_audience_overlap(statuses: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Estimate the size of the author intersection and union for each pair of mentioned terms.

    Statuses are aggregated to one sketch per term, and only the sketches are paired, using an equi-join on row number.
    The intersection accumulates the errors of three estimates, so a higher-precision sketch is used.
    """
    posts = statuses.filter(col("author_id").isNotNull()).select("author_id", "text")
    matches = TermList(track_terms).match(posts, "text")
    term_sketches = shared(
        matches.groupBy("term_id").agg(_author_sketch(SKETCH_BITS + 1)), "term_id"
    )
    term_indexes = term_sketches.select(
        "term_id", row_number().over(Window.orderBy("term_id")).alias("number")
    )
    indexed_sketches = term_sketches.join(term_indexes, "term_id")
    left = indexed_sketches.select(
        "number", col("term_id").alias("term_a"), col("sketch").alias("a")
    )
    right = indexed_sketches.filter(col("number") > 1).select(
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
        col("term_id").alias("term_b"),
        col("sketch").alias("b"),
    )
    cardinalities = left.join(right, "number").withColumns(
        {
            "either_authors": hll_sketch_estimate(hll_union("a", "b")),
            "apart": hll_sketch_estimate("a") + hll_sketch_estimate("b"),
        }
    )
    intersection_size = greatest(
        lit(0), least(col("apart") - col("either_authors"), "either_authors")
    )
    return cardinalities.select(
        "term_a", "term_b", intersection_size.alias("both_authors"), "either_authors"
    )
