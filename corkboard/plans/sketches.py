"""Estimates from fixed-size sketches, for when exact aggregations would shuffle the whole feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import split_tags
from corkboard.operators.cleaning import cleaned
from corkboard.operators.decoding import decode_messages, decode_postings

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
# A tag's count is overestimated by at most 3.5 / _TRACKED_TAGS of all tag occurrences.
_TRACKED_TAGS = 8_000
# Merge per-task tag sketches into this many groups first, so one task does not merge them all.
_MERGE_GROUPS = 256


def store_pin_summaries(messages: DataFrame, location: str) -> DataFrame:
    """Write and return a new table of post counts and pin ID HLL sketches per day and category."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("unique_id"), _REGISTER_BITS)
    summaries = (
        decode_postings(messages, ["category"])
        .groupBy(F.to_date("msg_ts").alias("post_day"), "category")
        .agg(F.count("*").alias("posts"), sketch.alias("pins"))
    )
    summaries.write.parquet(location)
    return messages.sparkSession.read.schema(summaries.schema).parquet(location)


def estimate_distinct_pins(summaries: DataFrame) -> DataFrame:
    """Count postings and estimate distinct pins per day and category, per category, and overall."""
    measures = [
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"),
        F.hll_sketch_estimate(F.hll_union_agg("pins")).alias("pins_estimate"),
    ]

    def aggregate_at_grain(grain: str, *keys: str) -> DataFrame:
        return (
            summaries.groupBy(*keys)
            .agg(*measures)
            .select(F.lit(grain).alias("grain"), "*")
        )

    return (
        aggregate_at_grain("day", "post_day", "category")
        .unionByName(
            aggregate_at_grain("category", "category"), allowMissingColumns=True
        )
        .unionByName(aggregate_at_grain("all"), allowMissingColumns=True)
    )


def estimate_follower_quantiles(messages: DataFrame) -> DataFrame:
    """Return the number of non-null follower counts and their estimated p50, p90 and p99 by day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "followers", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        decode_messages(messages, ["follower_count"])
        .withColumn("followers", cleaned("follower_count"))
        .groupBy(F.to_date("msg_ts").alias("post_day"))
        .agg(
            F.count("followers").alias("known"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
        .filter(F.col("known") > 0)
    )


def estimate_frequent_tags(messages: DataFrame, one_in: int = 200) -> DataFrame:
    """Return tags with a relative frequency of at least ``1 / one_in``, with estimated counts.

    Counts are never underestimated, so there are no false negatives. Tags just below the threshold
    may also be returned.
    """
    if not 0 < one_in <= _TRACKED_TAGS // 10:
        raise ValueError(f"one_in must be between 1 and {_TRACKED_TAGS // 10}")
    tag_occurrences = decode_messages(messages, ["tag_list"]).select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        F.explode(split_tags(F.col("tag_list"))).alias("tag"),
    )
    partial_sketches = tag_occurrences.groupBy("merge_group").agg(
        F.count("*").alias("uses"),
        F.expr(f"approx_top_k_accumulate(tag, {_TRACKED_TAGS})").alias("summary"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("uses").alias("total_uses"),
        F.expr(f"approx_top_k_combine(summary, {_TRACKED_TAGS})").alias("summary"),
    )
    top_tags = F.expr(f"approx_top_k_estimate(summary, {2 * one_in})")
    return (
        merged_sketch.select(F.inline(top_tags), "total_uses")
        .toDF("tag", "posts_estimate", "total_uses")
        .filter(F.col("posts_estimate") * one_in >= F.col("total_uses"))
    )
