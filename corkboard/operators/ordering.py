"""Row numbers, running aggregates and top-N queries that never load a whole group into one task.

A plain window sorts all rows for a key in one task, and a topic has only three partitions. These
operators split each key's rows into *slices* that are contiguous in the sort order, process the
slices in parallel, and carry one summary row per slice forward to later slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.numbers import int_div
from corkboard.workspace import materialize


def integer_slices(value: Column) -> list[Column]:
    """Return coarse and fine slice IDs for a mostly dense integer sort key, such as an offset."""
    return [int_div(value, 1 << 24), int_div(value, 1 << 10)]


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Repartition ``df`` into roughly equal-sized ranges of ``order`` (ascending, nulls last).

    The source partition ID acts as a salt, so even large runs of identical rows are split up.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order]
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.repartitionByRange(*sort_cols, "_origin").drop("_origin")


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str] = (), flag: str | None = None
) -> DataFrame:
    """Add consecutive zero-based row numbers, ascending by ``order`` with nulls last.

    Without ``order``, the numbering is arbitrary and needs no shuffle. Rows are numbered
    separately for each value of the boolean column ``flag``. They are materialized first, so the
    numbering is stable across task retries.
    """
    if order:
        df = partition_by_range(df, order)
    if local_order := [*([flag] if flag else []), *order]:
        df = df.sortWithinPartitions(*map(F.asc_nulls_last, local_order))
    materialized = materialize(
        df.withColumns(
            {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    flag_value = F.col(flag).cast("boolean") if flag else F.lit(True)
    sliced = materialized.withColumn(
        "_slice", F.struct(flag_value.alias("side"), "_task")
    )
    # IDs are consecutive within a slice, and a task has at most three slices, which bounds the
    # size of both the window and the broadcast.
    slice_stats = sliced.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first")
    )
    running_window = Window.partitionBy("_slice.side").orderBy("_slice._task")
    offset = F.sum("rows").over(running_window) - F.col("rows") - F.col("first")
    offsets = F.broadcast(slice_stats.select("_slice", offset.alias("_shift")))
    joined = sliced.join(offsets, "_slice", "left")
    return joined.select(*df.columns, (F.col("_id") + F.col("_shift")).alias(name))


def with_preceding_sum(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    slices: Sequence[Column],
    order: str,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows with the same key; 0 for the first row.

    ``slices`` go from coarse to fine, and rows are ordered by them and then by ``order``.
    ``df`` is evaluated twice.
    """

    def null_safe_add(*terms: Column) -> Column:
        return sum(F.coalesce(term, F.lit(0)) for term in terms)

    return _with_preceding_aggregate(
        df, name, value, F.sum, null_safe_add, [_grouping_key(keys), *slices], order
    )


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    slices: Sequence[Column],
    order: str,
) -> DataFrame:
    """Add the maximum non-null ``value`` over preceding rows with the same key, or null if none.

    For a struct whose first field is the order column, this is the previous row's value. See
    ``with_preceding_sum`` for the other arguments.
    """
    return _with_preceding_aggregate(
        df, name, value, F.max, F.greatest, [_grouping_key(keys), *slices], order
    )


def _grouping_key(keys: Sequence[str]) -> Column:
    return F.struct(*keys) if keys else F.lit(0)


def _with_preceding_aggregate(
    df: DataFrame,
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    levels: Sequence[Column],
    order: str,
) -> DataFrame:
    """Aggregate preceding rows within the finest slices, then recurse on the slice summaries."""
    # A single struct key makes the join null-safe and lets it share a shuffle with the window.
    slice_col = f"_slice{len(levels)}"
    fields = [f"level{depth}" for depth in range(len(levels))]
    sliced = df.withColumn(
        slice_col, F.struct(*(c.alias(f) for c, f in zip(levels, fields)))
    )
    window = (
        Window.partitionBy(slice_col)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_agg = sliced.withColumn(name, aggregate(value).over(window))
    if len(levels) == 1:
        return local_agg.drop(slice_col)
    *coarser, finest = (f"{slice_col}.{field}" for field in fields)
    summaries = sliced.groupBy(slice_col).agg(aggregate(value).alias("_whole"))
    carry_col = f"{slice_col}_carry"
    preceding_agg = _with_preceding_aggregate(
        summaries,
        carry_col,
        F.col("_whole"),
        aggregate,
        combine,
        [*map(F.col, coarser)],
        finest,
    )
    joined = local_agg.join(preceding_agg.select(slice_col, carry_col), slice_col)
    return joined.select(
        *df.columns, combine(F.col(name), F.col(carry_col)).alias(name)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their one-based row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task emits at
    most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
