"""Join helpers for data with skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for materialized tables with a few numeric columns. Broadcasting avoids shuffling the
    much wider side of the join. Above the limit, it falls back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` that was aggregated by the join key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle. A lookup already partitioned by the key needs no shuffle, which silently disables skew
    join optimization; rebalancing the lookup re-enables it. If its runtime size is small enough,
    Spark broadcasts it instead. A lookup read from a materialized table needs no such workaround.
    """
    return df.join(lookup.hint("rebalance"), on, how)
