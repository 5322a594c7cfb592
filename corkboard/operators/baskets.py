"""Sets of items ("baskets") of any size, such as the tags of each pin.

A *short* basket is stored as one array. A *long* basket is stored as one row per item, so it never
has to fit in a single task's memory.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.joins import join_skewed
from corkboard.workspace import materialize

MAX_SHORT_BASKET_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets, split by size.

    ``short`` has one (basket, items) row per basket of up to ``short_limit`` items, sorted.
    ``long`` has one (basket, item, size) row per item of larger baskets, or is None if none exist.
    """

    short: DataFrame
    long: DataFrame | None
    short_limit: int

    @classmethod
    def of(cls, df: DataFrame, short_limit: int = MAX_SHORT_BASKET_SIZE) -> "Baskets":
        """Build baskets by merging the item arrays (second column) per basket key (first column).

        Items are counted first, so that no basket over ``short_limit`` is collected into an array.
        """
        df = df.toDF("basket", "items")
        raw_sizes = df.groupBy("basket").agg(F.sum(F.size("items")).alias("load"))
        oversized = materialize(raw_sizes.filter(F.col("load") > short_limit))
        # Empty arrays do not count towards the limit, so they must not be collected either.
        non_empty_items = F.when(F.size("items") > 0, F.col("items"))
        merged_items = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list(non_empty_items)))
        )
        long_df = None
        if not oversized.isEmpty():
            basket_items = _explode_items(df.join(oversized, "basket"))
            is_long = F.col("size") > short_limit
            short_after_dedup = basket_items.filter(~is_long).select(
                "basket", F.array("item")
            )
            df = df.join(oversized, "basket", "left_anti").union(short_after_dedup)
            long_df = (
                None
                if basket_items.filter(is_long).isEmpty()
                else basket_items.filter(is_long)
            )
        short_df = (
            df.groupBy("basket")
            .agg(merged_items.alias("items"))
            .filter(F.size("items") > 0)
        )
        return cls(materialize(short_df), long_df, short_limit)

    def count(self) -> int:
        long_count = (
            0 if self.long is None else self.long.select("basket").distinct().count()
        )
        return self.short.count() + long_count

    def item_counts(self) -> DataFrame:
        """Return one (item, uses) row per item, with the number of baskets that contain it."""
        items = self.short.select(F.explode("items").alias("item"))
        if self.long is not None:
            items = items.unionByName(self.long.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("uses"))

    @cached_property
    def distinct_long(self) -> DataFrame | None:
        """``long`` deduplicated by item set, with the number of identical baskets in ``copies``."""
        if self.long is None:
            return None
        # Order-independent 128-bit hash of the item set.
        fingerprint = [
            F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
            for half in ("hi", "lo")
        ]
        representatives = (
            self.long.groupBy("basket")
            .agg(*fingerprint)
            .groupBy("hi", "lo")
            .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
        )
        return materialize(
            self.long.join(representatives.select("basket", "copies"), "basket")
        )


def _explode_items(df: DataFrame) -> DataFrame:
    """Explode the item arrays into distinct (basket, item) rows, with each basket's ``size``."""
    exploded = df.select("basket", F.explode("items").alias("item"))
    # Deduplicate on a struct to avoid skew. Otherwise Spark would reuse the partitioning by basket
    # and process the largest basket in a single task.
    dedup_key = F.struct("basket", "item").alias("member")
    basket_items = materialize(exploded.select(dedup_key).distinct().select("member.*"))
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return materialize(join_skewed(basket_items, sizes, "basket"))
