"""The three category series derived from tweets: type, client platform and language."""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from postpulse.functions.labels import tweet_type_conditions
from postpulse.functions.text import platform
from postpulse.functions.times import MILLISECOND, floor_time


def tweets_of_type(tweets: DataFrame, label: str, exclusive: bool = False) -> DataFrame:
    """Return `(created, type)` for tweets with the given label. The predicate is pushed down to the scan."""
    return tweets.filter(tweet_type_conditions(exclusive)[label]).select(
        "created", lit(label).alias("type")
    )


def with_types(tweets: DataFrame, exclusive: bool = False) -> DataFrame:
    """Explode each tweet into one row per matching `type` label, in a single pass over the input."""
    labels = array(
        *(
            when(condition, label)
            for label, condition in tweet_type_conditions(exclusive).items()
        )
    )
    return tweets.withColumn("type", explode(labels)).filter(col("type").isNotNull())


def tweet_types(tweets: DataFrame, exclusive: bool = False) -> DataFrame:
    """Return `(created, type)` for every label of every tweet."""
    return with_types(tweets, exclusive).select("created", "type")


def platforms(tweets: DataFrame) -> DataFrame:
    """Return `(created, platform)` for every tweet."""
    return tweets.select("created", platform("source").alias("platform"))


def languages(tweets: DataFrame) -> DataFrame:
    """Return `(created, language)` for every tweet."""
    return tweets.select("created", "language")


class Series(NamedTuple):
    """A category series: its table, its category column and the function that derives it from tweets."""

    table: str
    column: str
    derive: Callable[[DataFrame], DataFrame]

    def rows(self, tweets: DataFrame) -> DataFrame:
        """Derive series rows from tweets with a non-null `created`, truncated to the table's millisecond precision."""
        timestamped = tweets.filter(col("created").isNotNull())
        return self.derive(timestamped).withColumn(
            "created", floor_time("created", MILLISECOND)
        )


SERIES = (
    Series("tweet_types", "type", tweet_types),
    Series("platform_types", "platform", platforms),
    Series("languages", "language", languages),
)


def _category_rows(tweets: DataFrame) -> DataFrame:
    """Return `(dimension, category, created)` for all three series in a single scan of the tweets."""

    def make_entry(dimension, category):
        return struct(lit(dimension).alias("dimension"), category.alias("category"))

    entries = array(
        *(
            when(condition, make_entry("type", lit(label)))
            for label, condition in tweet_type_conditions().items()
        ),
        make_entry("platform", platform("source")),
        make_entry("language", col("language")),
    )
    return (
        tweets.filter(col("created").isNotNull())
        .select(inline(entries), floor_time("created", MILLISECOND).alias("created"))
        .filter(col("dimension").isNotNull())
    )


def per_tweet_counts(tweets: DataFrame) -> DataFrame:
    """Count each category's tweets, distinct millisecond timestamps, and series rows lost to timestamp collisions."""
    return (
        _category_rows(tweets)
        .groupBy("dimension", "category")
        .agg(
            count("*").alias("tweet_count"), count_distinct("created").alias("instants")
        )
        .withColumn("lost", col("tweet_count") - col("instants"))
    )


def audit_series(
    tweets: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile the series with the tweets: list expected rows not stored (missing) and unexpected ones (orphan).

    `stored_tables` maps table names to DataFrames. A single aggregation replaces three null-safe full outer joins.
    """
    dfs = [_category_rows(tweets).withColumn("is_stored", lit(False))]
    dfs += [
        stored_tables[series.table].select(
            lit(series.column).alias("dimension"),
            col(series.column).alias("category"),
            "created",
            lit(True).alias("is_stored"),
        )
        for series in SERIES
    ]
    table_by_dimension = create_map(
        *(lit(name) for series in SERIES for name in (series.column, series.table))
    )
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy("dimension", "category", "created")
        .agg(
            bool_or(~col("is_stored")).alias("expected"),
            bool_or("is_stored").alias("stored"),
        )
        .filter(col("expected") != col("stored"))
        .select(
            table_by_dimension[col("dimension")].alias("table_name"),
            "category",
            "created",
            when(col("expected"), "missing").otherwise("orphan").alias("problem"),
        )
    )
