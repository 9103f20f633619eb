"""Tweet shares by platform, language and country, and their trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    min_by,
    rank,
    row_number,
    sequence,
    struct,
    when,
)

from postpulse.functions.labels import tweet_type_conditions
from postpulse.functions.numbers import percentage
from postpulse.functions.text import platform
from postpulse.functions.times import HOUR, floor_time, utc_day
from postpulse.operators.ordered import top_n_per_group
from postpulse.operators.shuffles import global_aggregate, shared
from postpulse.schemas import NO_COUNTRY, QUOTE, REPLY, RETWEET


def _zero_filled_period_counts(
    df: DataFrame, period: Column, category: str, before_first_seen: bool
) -> DataFrame:
    """Count rows per category in every non-empty period, filling gaps with zeros.

    Returns `period`, the category, `count`, `count_to_date`, and the period's `total` and `total_to_date`. Periods are
    indexed using just one small row each, then each count is exploded over the indices up to its category's next count.
    """
    counts = shared(df.groupBy(period.alias("period"), category).count(), "period")
    period_window = Window.orderBy("period")
    unbounded_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = (
        counts.groupBy("period")
        .agg(F.sum("count").alias("total"))
        .withColumn("number", row_number().over(period_window))
        .withColumn("total_to_date", F.sum("total").over(period_window))
        .withColumn("last", F.count("*").over(unbounded_window))
    )
    category_window = Window.partitionBy(category).orderBy("seen_in")
    seen_in = col("seen_in")
    span_start = when(
        lit(before_first_seen) & lag(seen_in).over(category_window).isNull(), 1
    ).otherwise(seen_in)
    spans = counts.join(
        periods.select("period", col("number").alias("seen_in"), "last"), "period"
    ).select(
        category,
        "count",
        "seen_in",
        F.sum("count").over(category_window).alias("count_to_date"),
        sequence(
            span_start, coalesce(lead(seen_in).over(category_window) - 1, "last")
        ).alias("numbers"),
    )
    return (
        spans.withColumn("number", explode("numbers"))
        .join(periods, "number")
        .select(
            "period",
            category,
            when(col("number") == seen_in, col("count")).otherwise(0).alias("count"),
            when(col("number") >= seen_in, col("count_to_date"))
            .otherwise(0)
            .alias("count_to_date"),
            "total",
            "total_to_date",
        )
    )


def platform_share_history(platform_types: DataFrame) -> DataFrame:
    """Return cumulative platform shares at the end of each non-empty hour, carrying inactive platforms forward."""
    hourly = _zero_filled_period_counts(
        platform_types, floor_time("created", HOUR), "platform", before_first_seen=False
    )
    return hourly.select(
        col("period").alias("hour_start"),
        "platform",
        col("count").alias("added"),
        col("count_to_date").alias("count"),
        percentage(col("count_to_date"), col("total_to_date")).alias("percentage"),
    )


def language_mix_shift(languages: DataFrame) -> DataFrame:
    """Return each language's count, share and rank per non-empty day, with its share on the previous calendar day."""
    daily = _zero_filled_period_counts(
        languages, utc_day("created"), "language", before_first_seen=True
    ).select(
        col("period").alias("day"),
        "language",
        "count",
        (col("count") / col("total")).alias("share"),
    )
    language_window = Window.partitionBy("language").orderBy("day")
    is_consecutive = lag("day").over(language_window) == date_sub("day", 1)
    return daily.withColumns(
        {
            "previous_share": when(is_consecutive, lag("share").over(language_window)),
            "rank": rank().over(Window.partitionBy("day").orderBy(desc("count"))),
        }
    )


def country_share(tweets: DataFrame) -> DataFrame:
    """Return each country's count, percentage of all and of geotagged tweets, and most frequent language."""
    count = col("count")
    language = col("language")
    counts = shared(tweets.groupBy("country_code", "language").count())
    has_country = ~col("country_code").isin(NO_COUNTRY, "")
    language_sort_key = when(language.isNotNull(), struct(-count, language))
    countries = counts.groupBy("country_code").agg(
        F.sum(count).alias("count"),
        min_by(language, language_sort_key).alias("top_language"),
    )
    return countries.select(
        "country_code",
        "count",
        percentage(count, global_aggregate(counts, F.sum(count))).alias("percentage"),
        when(
            has_country,
            percentage(
                count, global_aggregate(counts, F.sum(when(has_country, count)))
            ),
        ).alias("located_percentage"),
        "top_language",
    )


def top_platforms_per_language(tweets: DataFrame, limit: int = 5) -> DataFrame:
    """Return each language's top platforms by `rank`, plus a remainder row with a null platform for all the others.

    The remainder is the language's total minus its top platforms, so the long tail is never ranked in a single task.
    """
    sources = tweets.groupBy("language", "source").count()
    counts = sources.groupBy("language", platform("source").alias("platform")).agg(
        F.sum("count").alias("tweet_count")
    )
    counts = shared(counts).withColumn("platforms", lit(1))
    ranked = top_n_per_group(
        counts, ["language"], [desc("tweet_count"), asc_nulls_last("platform")], limit
    )
    measures = ("platforms", "tweet_count")
    totals = counts.groupBy("language").agg(
        lit(limit + 1).alias("rank"), *(F.sum(m).alias(m) for m in measures)
    )

    language_window = Window.partitionBy("language")
    is_top = col("rank") <= limit

    def subtract_top_from_total(measure: str) -> Column:
        return col(measure) - when(is_top, 0).otherwise(
            F.sum(when(is_top, col(measure))).over(language_window)
        )

    return (
        ranked.unionByName(totals, allowMissingColumns=True)
        .select(
            "language",
            "rank",
            "platform",
            *(subtract_top_from_total(measure).alias(measure) for measure in measures)
        )
        .filter(col("platforms") > 0)
        .withColumn(
            "share", col("tweet_count") / F.sum("tweet_count").over(language_window)
        )
    )


def activity_cube(tweets: DataFrame) -> DataFrame:
    """Compute counts for all 16 grouping sets of day, platform, language and country.

    `rolled_up` is a bitmask of the omitted dimensions, with values 8, 4, 2 and 1 respectively.

    A plain cube with a distinct count would shuffle every user name 16 times. Instead, tweets are pre-aggregated by
    user and dimensions, which also reduces skew, and each user is rolled up in one task. A plain count then suffices.
    """
    dimension_bits = {"day": 8, "platform": 4, "language": 2, "country_code": 1}
    conditions = tweet_type_conditions()
    measures = {
        "tweet_count": F.count("*"),
        "retweets": count_if(conditions[RETWEET]),
        "replies": count_if(conditions[REPLY]),
        "quotes": count_if(conditions[QUOTE]),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        tweets.withColumns({"day": utc_day("created"), "platform": platform("source")})
        .groupBy(*dimension_bits, "user")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .repartition("user")
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(dimension_bits.values()))))
        )
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *dimension_bits, "user")
        .agg(*sums)
        .groupBy("rolled_up", *dimension_bits)
        .agg(*sums, F.count("user").alias("names"))
    )
