"""Skew-aware join and shuffle utilities."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
)

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = 100_000
# Only the most frequent keys are salted. Any other key has less than 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000
# Expected number of sampled rows for a key at the hot key threshold, which is enough to detect it.
_HOT_KEY_SAMPLE_COUNT = 100


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values with too many rows for one task. `lanes` maps each value to its number of salt buckets.

    Hot keys only affect partitioning, so a missed or wrongly included key does not change the result.
    """

    lanes: Mapping[Any, int]

    @classmethod
    def among(
        cls, rows: DataFrame, key: str, size: int, weight: str | None = None
    ) -> "HotKeys":
        """Detect the hot values of `key`, where `size` is an upper bound on the row count.

        For pre-aggregated input, `weight` names the column of row counts and `size` bounds their sum.
        """
        if size <= HOT_KEY_ROWS:
            return cls({})
        if weight:
            counts_df = rows.groupBy(key).agg(F.sum(weight).alias("rows"))
        else:
            fraction = min(1.0, _HOT_KEY_SAMPLE_COUNT / HOT_KEY_ROWS)
            counts_df = (
                rows.select(key)
                .sample(fraction, seed=0)
                .groupBy(key)
                .agg((F.count("*") / fraction).alias("rows"))
            )
        hot_keys_df = counts_df.filter(
            col(key).isNotNull() & (col("rows") > HOT_KEY_ROWS)
        )
        top_keys = hot_keys_df.orderBy(desc("rows")).limit(MAX_HOT_KEYS).collect()
        max_buckets = 4 * rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            {
                value: min(max_buckets, math.ceil(4 * count / HOT_KEY_ROWS))
                for value, count in top_keys
            }
        )

    def own_lane(self, key: str, *columns: str) -> Column:
        """Return each row's salt, hashed from `columns` so that it is deterministic across task retries."""
        return pmod(F.hash(*columns), self._lane_count(key))

    def every_lane(self, key: str) -> Column:
        """Return a generator expression that emits one row per salt bucket of the key."""
        return explode(sequence(lit(0), self._lane_count(key) - 1))

    def _lane_count(self, key: str) -> Column:
        if not self.lanes:
            return lit(1)
        bucket_counts = map_from_arrays(
            lit(list(self.lanes)), lit(list(self.lanes.values()))
        )
        return when(col(key).isin(list(self.lanes)), bucket_counts[col(key)]).otherwise(
            1
        )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key, salting the fact table's `hot_keys`.

    Neither side has to be small. `how` must not preserve unmatched dimension rows: use inner, left, semi or anti.
    """
    if not hot_keys.lanes:
        return fact_df.join(dim_df, key, how)
    salted_df = fact_df.withColumn("_lane", hot_keys.own_lane(key, *fact_df.columns))
    return salted_df.join(
        dim_df.withColumn("_lane", hot_keys.every_lane(key)), [key, "_lane"], how
    ).drop("_lane")


def shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Add an optimizer barrier so that query branches reuse one shuffle instead of each scanning and shuffling.

    Spark reuses an exchange only if every branch needs the same columns and rows from it. Passing the columns through
    a generator blocks per-branch column pruning and predicate pushdown. The `keys` bypass the generator to preserve
    any partitioning on them. Rows with a null key are dropped.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    for key in keys:
        rows = rows.filter(col(key).isNotNull())
    return rows.select(*keys, inline(array(struct(*value_columns))))


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows as a scalar subquery, avoiding a window's shuffle to a single partition."""
    return rows.select(aggregate).scalar()
