"""Upsample and downsample documents so that each source contributes its target share of words to a training mix."""

import math
import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    ln,
    nullif,
    pmod,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from postpulse.llm.rows import row_key, row_as_struct
from postpulse.llm.text import or_empty, word_count
from postpulse.operators.ordered import with_rank_range
from postpulse.operators.shuffles import HotKeys, salted_join
from postpulse.sources import scratch
from postpulse.sources.scratch import MaterializedTable

# Newton's method stops once every source's expected word count is within this relative error of its target.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 60
# Rates are rounded in per-source hash buckets (lanes) of about this many documents, regardless of source size.
LANE_DOCUMENTS = 256
_ROW_BATCH_SIZE = 100_000

# A function that adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def _source_key() -> Column:
    """Return a non-null join key for `source` that sorts by code point, with the null source last."""
    return coalesce(concat(lit("0"), "source"), lit("1"))


def cyclic_weights(*weights: float) -> Weights:
    """Assign `weights` round-robin to the sources, ordered by code point with null last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        key_prefix = substring("source_key", 1, 3)
        ranked_df = with_rank_range(
            sources_df.withColumn("count", lit(1)), [], "source_key", key_prefix
        )
        index = ((col("first_rank") - 1) % len(weights)).cast("int")
        return ranked_df.select(
            *sources_df.columns,
            get(lit([float(weight) for weight in weights]), index).alias("weight"),
        )

    return add_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including the null source, get the `default` weight."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source") == name, float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default)))
        )

    return add_weights


def _with_targets(sources_df: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until every target is within source capacity."""
    capacity = col("source_size") * float(max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(capacity, words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_repeats: int) -> Column:
    """Return a document's expected number of copies, given its `size` and its source's `tilt`."""
    return (
        when((col("target") == 0) | (col("size") == 0), 0.0)
        .when(
            col("target") >= col("source_size") * float(max_repeats), float(max_repeats)
        )
        .otherwise(exp(least(col("tilt") * col("size"), lit(math.log(max_repeats)))))
    )


def _newton_step(
    histogram: MaterializedTable,
    hot_keys: HotKeys,
    sources_df: DataFrame,
    max_repeats: int,
) -> DataFrame:
    """Compute each source's `error` at its current tilt, and update the tilt if the error exceeds the tolerance.

    The gradient of the dual is the expected word count minus the target. Each document has exactly one source, so the
    Hessian is diagonal. The step is taken on the log of the word count, which is nearly linear in the tilt. A step that
    would leave the bracket `(low, high)` falls back to the bracket's geometric mean.
    """
    tilt = col("tilt")
    target = col("target")
    words = col("words")
    expected_words = _sampling_rate(max_repeats) * col("size") * col("rows")
    is_uncapped = tilt * col("size") < math.log(max_repeats)
    totals_df = (
        salted_join(
            histogram.rows.select("source_key", "size", "rows"),
            sources_df,
            "source_key",
            hot_keys,
        )
        .groupBy(*sources_df.columns)
        .agg(
            F.sum(expected_words).alias("words"),
            F.sum(when(is_uncapped, expected_words * col("size"))).alias("curvature"),
        )
    )
    low = when(words < target, tilt).otherwise(col("low"))
    high = when(words > target, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(
        ln(try_divide(words, target)) * words, col("curvature")
    )
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        signum(low) * sqrt(low * high)
    )
    error = F.abs(words - target) / greatest(target, lit(1.0))
    return totals_df.withColumns(
        {
            "low": low,
            "high": high,
            "error": error,
            "tilt": when(error > TOLERANCE, next_tilt).otherwise(tilt),
        }
    ).drop("words", "curvature")


def _with_tilts(
    histogram: MaterializedTable, sources_df: DataFrame, max_repeats: int
) -> DataFrame:
    """Add the `tilt` at which each source's expected word count matches its target."""
    log_ratio = coalesce(ln(try_divide("target", "source_size")), lit(0.0))

    def tilt_for_uniform_size(size_col: str) -> Column:
        return coalesce(try_divide(log_ratio, col(size_col)), lit(0.0))

    bounds = tilt_for_uniform_size("least_size"), tilt_for_uniform_size("greatest_size")
    sources_df = sources_df.withColumns(
        {
            "tilt": tilt_for_uniform_size("usual_size"),
            "low": least(*bounds),
            "high": greatest(*bounds),
        }
    )
    hot_keys = HotKeys.among(histogram.rows, "source_key", histogram.size)
    checkpoint = None
    for _ in range(MAX_NEWTON_STEPS):
        updated_df = _newton_step(histogram, hot_keys, sources_df, max_repeats)
        checkpoint = scratch.save(
            updated_df, "tilts", replaces=checkpoint, error=F.max("error")
        )
        sources_df = checkpoint.rows
        if (checkpoint.figures["error"] or 0) <= TOLERANCE:
            return sources_df
    warnings.warn(
        f"the mix's rates still miss a target by a share of {checkpoint.figures['error']:.2g}",
        stacklevel=2,
    )
    return sources_df


def _round_rates_to_copies(rates_df: DataFrame, max_repeats: int) -> DataFrame:
    """Round each fractional `rate` to an integer number of `copies` using error diffusion.

    Each hash bucket is processed from its longest document to its shortest, carrying the rounding error in words
    forward, so its total ends within about one short document of its expected word count. A source's buckets use
    evenly spaced rounding offsets (0.5 for a single bucket), so their errors cancel out even if they are identical.
    """
    key_hash = xxhash64("key")
    num_buckets = ceil(col("documents") / LANE_DOCUMENTS)
    bucket_offset = ((pmod(key_hash, num_buckets) + 0.5) / num_buckets).alias(
        "lane_offset"
    )
    document = struct(
        (col("size") * col("rows")).alias("words"),
        key_hash.alias("draw"),
        "key",
        "size",
        "rows",
        "rate",
    )
    buckets_df = rates_df.groupBy("source", "source_size", "target", bucket_offset).agg(
        sort_array(collect_list(document), asc=False).alias("document")
    )

    def round_with_carry(acc: Column, doc: Column) -> Column:
        adjusted_rate = doc.rate + coalesce(try_divide(acc.owed, doc.words), lit(0.0))
        copies = greatest(
            lit(0), least(lit(max_repeats), floor(adjusted_rate + col("lane_offset")))
        )
        residual = acc.owed + (doc.rate - copies) * doc.words
        return struct(
            residual.alias("owed"), concat(acc.copies, array(copies)).alias("copies")
        )

    initial_acc = struct(
        lit(0.0).alias("owed"), array().cast("array<bigint>").alias("copies")
    )
    rounded_df = buckets_df.withColumn(
        "copies",
        aggregate("document", initial_acc, round_with_carry, lambda acc: acc.copies),
    )
    exploded_df = rounded_df.select(
        "source", "source_size", "target", inline(arrays_zip("document", "copies"))
    )
    return exploded_df.select("source", "source_size", "target", "document.*", "copies")


def _build_sampling_plan(
    docs: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Compute the `copies` of each distinct document, along with the number of input `rows` it represents."""
    sizes_df = docs.select(
        row_key("source"), "source", word_count(or_empty("text")).alias("size")
    )
    distinct_df = sizes_df.groupBy("key", "source", "size").agg(
        count("*").alias("rows")
    )
    sizes = scratch.save(distinct_df.withColumn("source_key", _source_key()), "sizes")

    words = col("size") * col("rows")
    histogram_df = sizes.rows.groupBy("source_key", "source", "size").agg(
        F.sum("rows").alias("rows"), count("*").alias("documents")
    )
    histogram = scratch.save(histogram_df, "size-histogram", words=F.sum(words))
    source_stats_df = histogram.rows.groupBy("source_key", "source").agg(
        F.sum(words).alias("source_size"),
        F.sum("documents").alias("documents"),
        F.min(nullif("size", lit(0))).alias("least_size"),
        F.max("size").alias("greatest_size"),
        try_divide(F.sum(words.cast("double") * col("size")), F.sum(words)).alias(
            "usual_size"
        ),
    )
    weighted_df = scratch.save(weights(source_stats_df), "sources").rows
    targets_df = _with_targets(
        weighted_df, share * (histogram.figures["words"] or 0), max_repeats
    )
    sources_df = _with_tilts(histogram, targets_df, max_repeats)

    hot_keys = HotKeys.among(sources_df, "source_key", sizes.size, weight="documents")
    rates_df = salted_join(
        sizes.rows, sources_df.drop("source"), "source_key", hot_keys
    ).withColumn("rate", _sampling_rate(max_repeats))
    return _round_rates_to_copies(rates_df, max_repeats)


def plan_mix(
    docs: DataFrame, weights: Weights, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Return the per-row sampling plan as `(doc_id, source, size, source_size, target, rate, copies)`.

    Sizes are word counts. A budget of `share` times the total word count is split across sources by `weights`. Each
    source is capped at `max_repeats` times its size, and the excess is redistributed to the others.

    Rates are computed by entropy balancing. Among all rates up to `max_repeats` that meet the targets, they minimize
    the relative entropy to sampling every document once, which gives `exp(tilt * size)` with one tilt per source. The
    tilts are found by Newton's method on the convex dual, with one aggregation over document sizes per step. As a
    result, long documents are repeated first when upsampling and dropped first when downsampling. The number of copies
    is deterministic across reruns.

    Null or empty text has size 0 and is never sampled. A null source is treated like any other source. The output has
    one row per input row, so empty input returns no rows. Duplicate rows each count towards their source and get the
    same number of copies. Ids may be null or duplicated.
    """
    # Explode in two stages to avoid building one huge array for a heavily duplicated row.
    plan_df = (
        _build_sampling_plan(docs, weights, share, max_repeats)
        .withColumn(
            "first", explode(sequence(lit(1), col("rows"), lit(_ROW_BATCH_SIZE)))
        )
        .withColumn(
            "repeat",
            explode(
                sequence("first", least(col("first") + (_ROW_BATCH_SIZE - 1), "rows"))
            ),
        )
    )
    return plan_df.select(
        "key.doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: Weights, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Build the training mix by emitting as many copies of each row of `docs` as `plan_mix` specifies."""
    sampled_df = (
        _build_sampling_plan(docs, weights, share, max_repeats)
        .filter(col("copies") > 0)
        .select("key", "copies")
    )
    joined_df = docs.select(row_key("source"), row_as_struct()).join(
        scratch.save(sampled_df, "mix").rows, "key"
    )
    return joined_df.withColumn(
        "copy", explode(sequence(lit(1), col("copies")))
    ).select("row.*")
