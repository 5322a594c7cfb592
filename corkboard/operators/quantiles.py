"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.numbers import int_div
from corkboard.operators.joins import join_skewed
from corkboard.operators.ordering import with_preceding_sum
from corkboard.workspace import materialize

_VALUES_PER_SLICE = 1 << 20


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    weight: Column | None = None,
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer ``value`` per key.

    ``percentiles`` maps output column names to percentages. For n non-null values in ascending
    order, percentile p is the value at rank ceil(p * n / 100). ``known`` is n and ``not_known`` is
    the null count. Each row is weighted by ``weight``, which defaults to 1.

    Spark's built-in exact percentiles hold a group's distinct values in one task's memory. This
    implementation keeps them in a distributed histogram.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    histogram = materialize(
        df.groupBy(*keys, value.alias("value")).agg(frequency.alias("rows"))
    )
    histogram = histogram.select(F.struct(*keys).alias("group"), "value", "rows")
    non_null_count = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    totals = histogram.groupBy("group").agg(
        F.sum(non_null_count).alias("known"),
        F.sum(F.col("rows") - non_null_count).alias("not_known"),
    )
    cumulative = with_preceding_sum(
        histogram,
        "below",
        non_null_count,
        keys=["group"],
        slices=[int_div(F.col("value"), _VALUES_PER_SLICE)],
        order="value",
    )
    scaled_rank = (F.col("below") + F.col("rows")) * 100
    percentile_cols = [
        F.min(F.when(scaled_rank >= F.col("known") * percent, F.col("value"))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return (
        join_skewed(cumulative, totals, "group")
        .select("*", "group.*")
        .groupBy(*keys, "known", "not_known")
        .agg(*percentile_cols)
    )
