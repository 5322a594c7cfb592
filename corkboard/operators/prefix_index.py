"""An index in which baskets with high Jaccard similarity share a bucket, and others rarely do.

With items sorted by ascending frequency, similar baskets have overlapping prefixes ("Can we beat
the prefix filtering?", Wang, Li and Feng, 2012). Each basket is indexed by keys built from its
prefix items. Items and baskets are encoded as integers, so most stages shuffle no strings.

Prefix filtering finds every pair with a required overlap of up to eight items. Larger baskets would
produce too many prefix keys and are indexed by MinHash bands instead, which have a low false
negative rate even at the threshold.

Buckets whose keys start with the same item form a *group*. A basket is shuffled to each of its
groups once, with its items, and only then exploded into keys. Groups too large for one task are
instead materialized as individual entries to be joined by key, as are the MinHash bands.

Very frequent items still put dissimilar baskets in the same bucket. Every entry therefore has a
64-bit sketch of its basket, which prunes most such pairs within the bucket with no false negatives
("Bitmap filter", Sandes, Teodoro and Melo, 2017).
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.numbers import int_div, ceil_div
from corkboard.operators.baskets import Baskets
from corkboard.workspace import materialize

# Searching this many entries uses about 200 MB in one task.
GROUP_LIMIT = 500_000
# (min overlap, max overlap, items per key). Pairs with a small required overlap are found by
# multi-item keys, which keep buckets small. Longer baskets would produce too many such keys.
_BANDS = ((2, 2, 2), (3, 8, 3))
_HASHES_PER_KEY = 4
# The probability that two large baskets exactly at the threshold share no key.
_MISS_RATE = 0.01


class PrefixIndex:
    """A materialized index of the baskets with at least ``min_size`` items.

    ``names`` has one row (id, basket) per basket. An entry is a row (key, id, size, sketch, reach)
    per basket and bucket, where ``reach`` is the maximum size of a match first found in that
    bucket. ``grouped`` lists DataFrames of entries, with their ``group`` and item ``codes``,
    partitioned and sorted by group, for groups of at most ``group_limit`` entries. ``entries``
    holds all remaining entries.
    """

    def __init__(
        self,
        baskets: Baskets,
        threshold: Fraction,
        min_size: int,
        group_limit: int = GROUP_LIMIT,
    ):
        self._threshold = threshold = Fraction(threshold).limit_denominator(1_000)
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        # Two baskets are similar if their overlap is at least this fraction of their summed sizes.
        self.share = threshold / (1 + threshold)
        if math.ceil(2 * min_size * self.share) < _BANDS[0][0]:
            raise ValueError(
                "threshold and min_size must call for at least two shared items"
            )
        if threshold * (baskets.short_limit + 1) <= _BANDS[-1][1]:
            raise ValueError("the limit of short baskets is too low for this threshold")
        self._min_size = min_size
        self._short_limit = baskets.short_limit

        counts = baskets.item_counts()
        items = materialize(counts.withColumn("code", F.monotonically_increasing_id()))
        baskets_with_ids = _assign_basket_ids(baskets, min_size)
        self.names = baskets_with_ids.select("id", "basket")
        long_baskets = (
            None if baskets.long is None else baskets.long.join(self.names, "basket")
        )
        self._sets = _encode_baskets(baskets_with_ids, long_baskets, items)
        self._long = None
        if long_baskets is not None:
            shared_items = long_baskets.join(items.filter("uses > 1"), "item")
            self._long = materialize(shared_items.select("id", "code"))
        self.grouped, entries = [], [
            self._minhash_entries(baskets_with_ids, long_baskets)
        ]
        for min_overlap, max_overlap, key_length in _BANDS:
            prefixes = self._first_items(min_overlap, max_overlap)
            group_sizes = (
                self._short_entries(prefixes, key_length).groupBy("group").count()
            )
            hot_groups = materialize(group_sizes.filter(F.col("count") > group_limit))
            if not hot_groups.isEmpty():
                hot_entries = self._short_entries(
                    prefixes.join(hot_groups, "group", "left_semi"), key_length
                )
                entries.append(hot_entries.drop("group", "codes"))
                prefixes = prefixes.join(hot_groups, "group", "left_anti")
            prefixes = prefixes.repartition(
                _num_partitions(prefixes), "group"
            ).sortWithinPartitions("group")
            self.grouped.append(self._short_entries(prefixes, key_length))
        self.entries = materialize(reduce(DataFrame.unionByName, entries))
        referenced_sets = self._sets.join(
            self.entries.select("id").distinct(), "id", "left_semi"
        )
        self._codes = materialize(referenced_sets.select("id", "codes"))

    def similar_among(self, candidates: DataFrame) -> DataFrame:
        """Return (id, other_id, similarity) for distinct candidate pairs that meet the threshold.

        ``candidates`` needs ``id``, ``size`` and ``sketch``, plus their ``other_`` counterparts.
        """
        size = F.col("size")
        other_size = F.col("other_size")
        overlap = F.col("overlap")
        # Each bit that differs between the sketches implies an item that only one basket has.
        hamming_distance = F.bit_count(
            F.col("sketch").bitwiseXOR(F.col("other_sketch"))
        )
        total, ratio = size + other_size, self.share
        may_be_similar = (
            total - hamming_distance
        ) * ratio.denominator >= total * 2 * ratio.numerator
        pairs = candidates.filter(may_be_similar & (F.col("id") != F.col("other_id")))
        pairs = pairs.select("id", "other_id", size, other_size)
        return (
            self._with_overlap(pairs.distinct())
            .filter(other_size <= self._reach(overlap))
            .select(
                "id",
                "other_id",
                (overlap / (size + other_size - overlap)).alias("similarity"),
            )
        )

    def _least_overlap(self) -> Column:
        """Return the overlap a basket requires with its smallest possible match."""
        size = F.col("size")
        min_match_size = F.greatest(
            _multiply_ceil(size, self._threshold), F.lit(self._min_size)
        )
        return _multiply_ceil(size + min_match_size, self.share)

    def _reach(self, overlap: Column) -> Column:
        """Return the maximum match size for which ``overlap`` meets the threshold."""
        return int_div(overlap * self.share.denominator, self.share.numerator) - F.col(
            "size"
        )

    def _first_items(self, min_overlap: int, max_overlap: int) -> DataFrame:
        """Explode each basket into one row per item that could be the first shared with a match."""
        required_overlap = F.greatest(self._least_overlap(), F.lit(min_overlap))
        return (
            self._sets.withColumn(
                "spare", (F.array_size("codes") - required_overlap).cast("int")
            )
            .filter((F.col("spare") >= 0) & (required_overlap <= max_overlap))
            .withColumn("place_1", F.explode(F.sequence(F.lit(1), F.col("spare") + 1)))
            .withColumn("group", F.element_at("codes", F.col("place_1")))
        )

    def _short_entries(self, df: DataFrame, key_length: int) -> DataFrame:
        """Build an entry for each combination of ``key_length`` items that could be the first
        shared with a match. The later the last item's position, the smaller that match must be.
        """
        positions = [F.col("place_1")]
        for i in range(2, key_length + 1):
            next_positions = F.sequence(positions[-1] + 1, F.col("spare") + i)
            df = df.withColumn(f"place_{i}", F.explode(next_positions))
            positions.append(F.col(f"place_{i}"))
        key = F.xxhash64(
            *(F.element_at("codes", position) for position in positions)
        ).alias("key")
        max_match_size = self._reach(
            F.array_size("codes") - positions[-1] + key_length
        ).alias("reach")
        return df.select(key, "id", "size", "sketch", max_match_size, "group", "codes")

    def _minhash_entries(
        self, baskets_with_ids: DataFrame, long_baskets: DataFrame | None
    ) -> DataFrame:
        """Build one entry per MinHash band for each basket that can have a large overlap."""
        large_sets = self._sets.filter(
            F.col("codes").isNull() | (F.array_size("codes") > _BANDS[-1][1])
        )
        collision_prob = min(float(self._threshold) ** _HASHES_PER_KEY, 1 - _MISS_RATE)
        num_bands = math.ceil(math.log(_MISS_RATE, 1 - collision_prob))
        min_hashes = [
            F.min(F.xxhash64("hash", "band", F.lit(n))) for n in range(_HASHES_PER_KEY)
        ]

        def build_band_entries(basket_items: DataFrame) -> DataFrame:
            return (
                basket_items.select(
                    "id", "size", "sketch", F.xxhash64("item").alias("hash")
                )
                .withColumn("band", F.explode(F.lit(list(range(num_bands)))))
                .groupBy("id", "size", "sketch", "band")
                .agg(F.xxhash64(*min_hashes).alias("key"))
                .select(
                    "key",
                    "id",
                    "size",
                    "sketch",
                    self._reach(F.col("size")).alias("reach"),
                )
            )

        # Shuffle short baskets before exploding them; the aggregation reuses this partitioning.
        short_baskets = baskets_with_ids.filter(
            F.array_size("items") > _BANDS[-1][1]
        ).select("id", "items")
        short_baskets = short_baskets.join(large_sets, "id").repartition(
            _num_partitions(short_baskets), "id"
        )
        entries = build_band_entries(
            short_baskets.withColumn("item", F.explode("items"))
        )
        if long_baskets is None:
            return entries
        return entries.union(
            build_band_entries(long_baskets.select("id", "item").join(large_sets, "id"))
        )

    def _with_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add ``overlap``, using array intersection for short baskets and a join for long ones."""
        both_short = F.greatest("size", "other_size") <= self._short_limit
        codes = self._codes
        overlap = F.size(F.array_intersect("codes", "other_codes")).alias("overlap")
        short_overlaps = (
            pairs.filter(both_short)
            .join(codes.toDF("other_id", "other_codes"), "other_id")
            .join(codes, "id")
            .select(*pairs.columns, overlap)
        )
        if self._long is None:
            return short_overlaps
        basket_items = self._long.select("id", "code").union(
            codes.select("id", F.explode("codes"))
        )
        shared_items = (
            pairs.filter(~both_short)
            .join(basket_items, "id")
            .join(basket_items.toDF("other_id", "code"), ["other_id", "code"])
        )
        return short_overlaps.union(shared_items.groupBy(*pairs.columns).count())


def _num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count for data that is exploded after the shuffle."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _multiply_ceil(value: Column, factor: Fraction) -> Column:
    return ceil_div(value * factor.numerator, factor.denominator)


def _assign_basket_ids(baskets: Baskets, min_size: int) -> DataFrame:
    """Return materialized rows (basket, items, size, id). ``items`` is null for long baskets."""
    df = baskets.short.withColumn("size", F.size("items").cast("long"))
    if baskets.long is not None:
        long_baskets = baskets.long.select("basket", "size").distinct()
        df = df.unionByName(long_baskets, allowMissingColumns=True)
    df = df.filter(F.col("size") >= min_size)
    return materialize(df.withColumn("id", F.monotonically_increasing_id()))


def _encode_baskets(
    baskets_with_ids: DataFrame, long_baskets: DataFrame | None, items: DataFrame
) -> DataFrame:
    """Return materialized rows (id, codes, size, sketch). ``codes`` is null for long baskets; for
    short ones it lists the items that also occur in another basket, by ascending frequency.
    """
    shared_item = F.when(F.col("uses") > 1, F.struct("uses", "code"))
    codes = F.sort_array(F.collect_list(shared_item))["code"].alias("codes")
    item_bit = F.expr("shiftleft(1L, int(pmod(xxhash64(code), 64)))")
    agg_exprs = F.count("*").alias("size"), F.bit_or(item_bit).alias("sketch")
    encoded = (
        baskets_with_ids.select("id", F.explode("items").alias("item"))
        .join(items, "item")
        .repartition("id")
        .groupBy("id")
        .agg(codes, *agg_exprs)
    )
    if long_baskets is not None:
        long_baskets = long_baskets.join(items, "item").groupBy("id").agg(*agg_exprs)
        encoded = encoded.unionByName(long_baskets, allowMissingColumns=True)
    return materialize(encoded)
