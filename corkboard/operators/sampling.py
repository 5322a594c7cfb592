"""Previews, positional lookups and samples that are independent of the physical data layout.

Row positions are zero-based, ascending by the ``order_by`` columns with nulls last.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.ordering import with_row_number
from corkboard.workspace import materialize

PREVIEW_ROWS = 20
DEFAULT_SEED = 100
_KEY_RANGES = 256


def preview(df: DataFrame, order_by: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """Print and return the first ``n`` rows, using a single scan and no full sort."""
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    top_rows = materialize(df.orderBy(*sort_cols).limit(n)).orderBy(*sort_cols).limit(n)
    top_rows.show(n)
    return top_rows


def get_rows_at_positions(
    df: DataFrame, order_by: Sequence[str], positions: Iterable[int]
) -> DataFrame:
    """Return the rows at ``positions`` with their ``row_position``, ignoring any out of range.

    Rows are counted by range bucket of the leading sort column, which must be numeric. Only the
    buckets containing a requested position are sorted.
    """
    bucket_id = _range_bucket_id(df, order_by[0])
    counts = dict(df.groupBy(bucket_id).count().collect())
    offsets = list(
        accumulate((counts.get(n, 0) for n in range(_KEY_RANGES + 1)), initial=0)
    )
    valid_positions = sorted(
        {position for position in positions if 0 <= position < offsets[-1]}
    )
    target_buckets = {
        bisect_right(offsets, position) - 1 for position in valid_positions
    }
    skipped_counts = (
        0 if n in target_buckets else counts.get(n, 0) for n in range(_KEY_RANGES + 1)
    )
    rank_offset = _array_literal(accumulate(skipped_counts), "bigint")[bucket_id]
    return (
        with_row_number(
            df.filter(bucket_id.isin(list(target_buckets))), "_rank", order_by
        )
        .select((rank_offset + F.col("_rank")).alias("row_position"), *df.columns)
        .filter(F.col("row_position").isin(valid_positions))
    )


def _range_bucket_id(df: DataFrame, col_name: str) -> Column:
    """Return each row's approximate quantile bucket ID, with nulls in the last bucket."""
    probabilities = [n / _KEY_RANGES for n in range(1, _KEY_RANGES)]
    bounds = _array_literal(
        df.approxQuantile(col_name, probabilities, 1 / _KEY_RANGES), "double"
    )
    steps = F.lit(
        [_KEY_RANGES >> shift for shift in range(1, _KEY_RANGES.bit_length())]
    )

    def bisect(acc: Column, step: Column) -> Column:
        return acc + F.when(
            F.get(bounds, acc + step - 1) < F.col(col_name), step
        ).otherwise(0)

    return F.when(F.col(col_name).isNull(), _KEY_RANGES).otherwise(
        F.aggregate(steps, F.lit(0), bisect)
    )


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call instead of one per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )


def random_sample_with_replacement(
    df: DataFrame,
    order_by: Sequence[str],
    draws: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample rows uniformly with replacement, adding ``draw_no`` and ``row_position``.

    ``draws`` defaults to the row count. Each position is a hash of the seed and the draw number,
    so unlike ``rand(seed)`` it is deterministic regardless of partitioning.
    """
    numbered = with_row_number(df, "row_position", order_by)
    row_count = numbered.count()
    draws = row_count if draws is None or row_count == 0 else draws
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    position = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % max(
        row_count, 1
    )
    positions = df.sparkSession.range(draws).select(
        F.col("id").alias("draw_no"), position.alias("row_position")
    )
    return positions.join(numbered, "row_position").select(
        "draw_no", "row_position", *df.columns
    )
