"""Exact co-occurrence counts for items in baskets.

Generating all pairs in a basket is quadratic in its size. This is done for short baskets, whose
size is bounded. Long baskets are probed instead, and their pairs are generated only where several
distinct baskets overlap, so a single very large basket has linear cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.numbers import ceil_div
from corkboard.operators.baskets import Baskets
from corkboard.operators.joins import join_skewed
from corkboard.workspace import materialize

_FEW_ITEMS = 16


def count_short_basket_pairs(baskets: Baskets) -> DataFrame:
    """Return one (a, b, shared) row per item pair with a < b, counting short baskets only."""
    # Deduplicate baskets first when generating their pairs costs more than finding the duplicates.
    should_dedup = F.size("items") > _FEW_ITEMS
    deduplicated = baskets.short.filter(should_dedup).groupBy("items").count()
    weighted = deduplicated.union(
        baskets.short.filter(~should_dedup).select("items", F.lit(1))
    )
    remaining_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        weighted.select("*", F.posexplode("items").alias("place", "a"))
        .select("a", F.explode(remaining_items).alias("b"), "count")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared"))
    )


def find_frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return (a, b, shared, lift) with a < b for each pair in at least ``min_support`` baskets."""
    pairs = count_short_basket_pairs(baskets)
    if baskets.long is not None:
        pairs = materialize(pairs)
        long_pairs = _generate_long_basket_pairs(baskets, pairs, min_support)
        pairs = (
            pairs.union(long_pairs)
            .groupBy("a", "b")
            .agg(F.sum("shared").alias("shared"))
        )
    counts = materialize(baskets.item_counts())
    support_product = F.col("uses_a").cast("double") * F.col("uses_b")
    lift = F.col("shared").cast("double") * baskets.count() / support_product
    return (
        pairs.filter(F.col("shared") >= min_support)
        .join(counts.toDF("a", "uses_a"), "a")
        .join(counts.toDF("b", "uses_b"), "b")
        .select("a", "b", "shared", lift.alias("lift"))
    )


def _generate_long_basket_pairs(
    baskets: Baskets, short_pairs: DataFrame, min_support: int
) -> DataFrame:
    """Return (a, b, copies) for the pairs in each distinct long basket that could be frequent.

    An item is rare if it occurs in fewer than ``min_support`` long baskets. A frequent pair with a
    rare item must also occur in a short basket, so it is taken from ``short_pairs`` and looked up
    in those few long baskets.
    """
    long_df = baskets.distinct_long
    rare_flags = long_df.groupBy("item").agg(
        (F.sum("copies") < min_support).alias("scarce")
    )
    basket_items = materialize(long_df.join(materialize(rare_flags), "item"))
    rare = basket_items.filter("scarce")
    frequent = basket_items.filter(~F.col("scarce"))

    def probe(rare_col: str, other_col: str, other_items: DataFrame) -> DataFrame:
        return (
            short_pairs.join(rare.withColumnRenamed("item", rare_col), rare_col)
            .join(
                other_items.withColumnRenamed("item", other_col),
                ["basket", other_col],
                "left_semi",
            )
            .select("a", "b", "copies")
        )

    both_frequent = _generate_tiled_pairs(
        frequent, frequent, baskets.short_limit
    ).filter(F.col("a") < F.col("b"))
    return both_frequent.union(probe("a", "b", basket_items)).union(
        probe("b", "a", frequent)
    )


def count_neighbours(baskets: Baskets, short_edges: DataFrame) -> DataFrame:
    """Return one (item, neighbours) row per item that shares a basket with another item.

    ``short_edges`` contains the distinct (a, b) pairs of the short baskets, in both directions.
    Items that occur in the same set of long baskets are collapsed into one representative
    (``leader``), weighted by the group size. Neighbours in a group's largest basket (``home``) are
    counted from the basket size, without generating pairs.
    """
    if baskets.long is None:
        return short_edges.groupBy(F.col("a").alias("item")).agg(
            F.count("*").alias("neighbours")
        )
    long_df = baskets.distinct_long
    # 128-bit hash of the set of baskets that contain the item.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(half), "basket")) for half in (0, 1))
    )
    largest_basket = F.max(F.struct("size", "basket")).alias("home")
    item_fingerprints = long_df.groupBy("item").agg(
        fingerprint.alias("holders"), largest_basket
    )
    groups = item_fingerprints.groupBy("holders").agg(
        F.min("item").alias("leader"), F.count("*").alias("members")
    )
    items = materialize(
        join_skewed(item_fingerprints, groups, "holders").drop("holders")
    )
    leaders = items.filter(F.col("item") == F.col("leader"))
    leader_baskets = materialize(long_df.join(leaders, "item"))

    def exclude_largest_basket(edges: DataFrame) -> DataFrame:
        largest_baskets = items.select(F.col("item").alias("a"), "home.basket")
        basket_items = long_df.select("basket", F.col("item").alias("b"))
        return edges.join(largest_baskets, "a", "left").join(
            basket_items, ["basket", "b"], "left_anti"
        )

    other_baskets = leader_baskets.filter(F.col("basket") != F.col("home.basket"))
    extra_edges = exclude_largest_basket(
        _generate_tiled_pairs(other_baskets, leader_baskets, baskets.short_limit)
        .select("a", "b")
        .distinct()
    )
    extra_edges = materialize(
        extra_edges.select(F.col("a").alias("leader"), F.col("b").alias("other"))
    )
    extra_counts = (
        extra_edges.join(
            leaders.select(F.col("item").alias("other"), "members"), "other"
        )
        .groupBy("leader")
        .agg(F.sum("members").alias("further"))
    )
    long_neighbour_count = F.col("home.size") - 1 + F.coalesce("further", F.lit(0))
    leader_map = items.select("item", "leader")
    short_only_edges = (
        exclude_largest_basket(short_edges.select("a", "b"))
        .join(leader_map.toDF("a", "leader"), "a", "left")
        .join(leader_map.toDF("b", "other"), "b", "left")
        .join(extra_edges, ["leader", "other"], "left_anti")
    )
    return (
        join_skewed(items, extra_counts, "leader", "left")
        .select("item", long_neighbour_count.alias("neighbours"))
        .union(short_only_edges.select("a", F.lit(1)))
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _generate_tiled_pairs(
    left: DataFrame, right: DataFrame, block_size: int
) -> DataFrame:
    """Return (a, b, copies) for each pair of ``left`` and ``right`` items in the same basket.

    A basket's items are hashed into blocks of about ``block_size``. Each block is replicated to the
    tiles in its row or column before the join, which spreads one basket across many tasks.
    """
    block_counts = right.groupBy("basket").agg(
        ceil_div(F.count("*"), block_size).alias("strips")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["basket", "copies", "strip_a", "strip_b"]

    def replicate_blocks(
        basket_items: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        block_id = F.pmod(F.xxhash64("item"), "strips").alias(f"strip_{side}")
        return (
            join_skewed(basket_items, block_counts, "basket")
            .repartition(num_partitions, "basket", block_id)
            .groupBy("basket", "copies", "strips", block_id)
            .agg(F.collect_list("item").alias(side))
            .withColumn(
                f"strip_{other_side}",
                F.explode(F.sequence(F.lit(0), F.col("strips") - 1)),
            )
            .repartition(num_partitions, *join_keys)
        )

    return (
        replicate_blocks(left, "a", "b")
        .join(replicate_blocks(right, "b", "a").hint("merge"), join_keys)
        .select(F.explode("a").alias("a"), "b", "copies")
        .select("a", F.explode("b").alias("b"), "copies")
    )
