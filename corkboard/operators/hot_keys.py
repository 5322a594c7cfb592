"""Isolate hot keys, which have too many rows to process in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.workspace import materialize

HOT_KEY_THRESHOLD = 256
# Well below the threshold, so hash collisions between normal keys do not make a bucket hot.
_ROWS_PER_BUCKET = HOT_KEY_THRESHOLD // 8


def split_hot_keys(
    df: DataFrame, key: str, estimated_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into normal rows, with at most ``HOT_KEY_THRESHOLD`` rows per key, and hot rows.
    All rows for a key end up in the same DataFrame.

    Rows are counted by hash bucket, which avoids shuffling keys but treats every key in a hot
    bucket as hot. ``estimated_rows`` only sets the number of buckets, so it need not be exact.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(estimated_rows // _ROWS_PER_BUCKET + 1))
    bucket_counts = df.groupBy(bucket.alias("_bucket")).count()
    hot_buckets = materialize(
        bucket_counts.filter(F.col("count") > HOT_KEY_THRESHOLD).select("_bucket")
    )
    if hot_buckets.isEmpty():
        return df, df.limit(0)
    is_hot = bucket == F.col("_bucket")
    return df.join(hot_buckets, is_hot, "left_anti"), df.join(
        hot_buckets, is_hot, "left_semi"
    )
