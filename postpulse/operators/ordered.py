"""Order-dependent calculations per key that avoid sorting all of a key's rows in one task.

A window partitioned by key sends all rows for that key to a single task. These operators split each key into ordered
blocks, process the blocks in parallel, and merge the results using one or two summary rows per block. A `block`
expression must be monotonically non-decreasing in the sort order.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from postpulse.functions.numbers import floor_div
from postpulse.operators.shuffles import shared


def pair_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    condition: Column,
) -> DataFrame:
    """Return consecutive row pairs per key that match `condition`, with non-key columns in `before` and `after` structs.

    Only the first and last row of each block are windowed across blocks; interior pairs stay partitioned by block.
    """
    row_struct = struct(*(name for name in df.columns if name not in keys))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    pairs = df.withColumn("_block", block).select(
        *keys,
        lag(row_struct).over(block_window).alias("before"),
        row_struct.alias("after"),
        when(
            lag("_block").over(block_window).isNotNull(),
            lead("_block").over(block_window),
        ).alias("_inside"),
    )
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy(
        *(f"after.{name}" for name in order_by)
    )
    return (
        pairs.filter(col("_inside").isNull() | condition)
        .select(
            *keys,
            coalesce("before", lag("after").over(boundary_window)).alias("before"),
            "after",
        )
        .filter(col("before").isNotNull() & condition)
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    value_col: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the cumulative `aggregate` of `value_col` per key as `running`, and the key's overall aggregate as `total`.

    `order_by` must be unique within a key, and `combine` must merge two partial results of `aggregate`.
    """
    block_keys = [*keys, "_block"]
    partitioned = shared(
        df.withColumn("_block", block).repartition(*block_keys), *block_keys
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*block_keys).orderBy(order_by)
    block_summaries = (
        partitioned.groupBy(*block_keys)
        .agg(aggregate(value_col).alias(value_col))
        .withColumn("_through", aggregate(value_col).over(key_window))
        .select(
            *block_keys,
            lag("_through").over(key_window).alias("_carried"),
            aggregate(value_col).over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    return (
        partitioned.join(block_summaries, block_keys)
        .withColumn("_inside", aggregate(value_col).over(block_window))
        .withColumn(
            "running", coalesce(combine(col("_carried"), col("_inside")), "_inside")
        )
        .drop("_block", "_carried", "_inside")
    )


def with_rank_range(
    counts: DataFrame, keys: Sequence[str], order_by: str, block: Column
) -> DataFrame:
    """Add `first_rank` and `last_rank` for the `count` occurrences of each `order_by` value, plus the key's `total`."""
    ranked = with_running_aggregate(
        counts, keys, order_by, block, "count", F.sum, operator.add
    )
    return ranked.withColumnRenamed("running", "last_rank").withColumn(
        "first_rank", expr("last_rank - count + 1")
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    span: int,
    block_size: int,
    **values: Column,
) -> DataFrame:
    """Add a rolling sum of each value per key, over the inclusive integer range `[position - span, position]`.

    Rows near the end of a block are replicated into the next so that blocks can be processed independently. Each sum
    is the difference of two cumulative sums, because a sliding frame would be recomputed for every row.
    """
    if block_size < span:
        raise ValueError("a block must be at least as long as the span")
    source_block, overlap_block = (
        floor_div(col("_position") + offset, block_size) for offset in (0, span)
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")

    def sum_up_to(value, offset):
        return coalesce(
            F.sum(value).over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            lit(0),
        )

    return (
        df.withColumn("_position", position)
        .withColumn("_block", explode(sequence(source_block, overlap_block)))
        .withColumns(
            {
                name: sum_up_to(value, 0) - sum_up_to(value, -span - 1)
                for name, value in values.items()
            }
        )
        .filter(col("_block") == source_block)
        .drop("_position", "_block")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Each task shuffles at most `n` rows per group."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their `rank`. Only those rows pass through the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )
