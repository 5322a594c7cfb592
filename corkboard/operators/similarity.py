"""Find a few matches for each basket by Jaccard similarity, without comparing all pairs.

A basket is first compared only with the few smallest members of each of its ``PrefixIndex``
buckets. It is then compared with progressively larger samples of the other eligible members until
it has enough matches or runs out of candidates. Large clusters of near-duplicates therefore resolve
at linear cost, and no bucket is truncated.

Bucket groups that fit in one task are searched locally, so their candidate pairs are never
shuffled. The remaining buckets are searched with joins. Both strategies run the same rounds and so
select the same matches.
"""

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.operators.baskets import Baskets
from corkboard.operators.bucket_search import (
    PARTNERS_SCHEMA,
    SAMPLE_GROWTH,
    search_groups,
)
from corkboard.operators.joins import join_skewed
from corkboard.operators.ordering import top_per_group
from corkboard.operators.prefix_index import GROUP_LIMIT, PrefixIndex
from corkboard.workspace import discard, materialize

# Bucket members with equal values in these columns are eligible for the same matches.
_CANDIDATE_CLASS_KEYS = ["key", "other_size", "other_reach"]


def find_similar_baskets(
    baskets: Baskets,
    threshold: Fraction,
    wanted: int,
    min_size: int,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return up to ``wanted`` matches per basket as rows (basket, partner, similarity).

    Matches have a similarity of at least ``threshold``. Baskets smaller than ``min_size`` are
    excluded. ``group_limit`` only affects how the work is distributed.
    """
    index = PrefixIndex(baskets, threshold, min_size, group_limit)
    search = partial(search_groups, share=index.share, wanted=wanted, front=wanted + 2)
    search_results = _search_by_joins(index, wanted) + [
        entries.withColumn("draw", F.xxhash64("id")).mapInArrow(search, PARTNERS_SCHEMA)
        for entries in index.grouped
    ]
    # The searches run independently, so drop any rounds after a basket already had enough matches.
    earliest_matches = (
        reduce(DataFrame.unionByName, search_results)
        .repartition("id")
        .groupBy("id", "other_id", "similarity")
        .agg(F.min("round").alias("round"))
        .withColumn("rank", F.rank().over(Window.partitionBy("id").orderBy("round")))
        .filter(F.col("rank") <= wanted)
    )
    matches = _top_matches(earliest_matches.drop("round", "rank"), wanted)
    named = matches.join(index.names.toDF("other_id", "partner"), "other_id").join(
        index.names, "id"
    )
    return named.select("basket", "partner", "similarity")


def _top_matches(matches: DataFrame, wanted: int) -> DataFrame:
    return materialize(
        top_per_group(matches, ["id"], [F.desc("similarity"), "other_id"], wanted)
    )


def _search_by_joins(index: PrefixIndex, wanted: int) -> list[DataFrame]:
    """Return one DataFrame per ``round`` with the best matches so far for its active baskets."""
    entries = index.entries

    def drop_completed(df: DataFrame, matches: DataFrame) -> DataFrame:
        return materialize(
            df.join(matches.filter(F.col("place") == wanted), "id", "left_anti")
        )

    smallest_members = materialize(_smallest_bucket_members(entries, wanted + 1))
    matches = _top_matches(
        index.similar_among(
            entries.join(smallest_members, "key").filter(_passes_size_filter())
        ),
        wanted,
    )
    active_entries = drop_completed(
        entries.join(smallest_members.filter("overflows"), "key", "left_semi"), matches
    )
    pending, members = _find_candidate_classes(active_entries, entries)
    round_results = [matches]
    prev_sample_size, sample_size = 0, SAMPLE_GROWTH
    while not pending.isEmpty():
        sample = members.filter(
            F.col("turn").between(prev_sample_size, sample_size - 1)
        )
        new_matches = index.similar_among(
            join_skewed(pending, sample, _CANDIDATE_CLASS_KEYS)
        )
        prev_matches = matches.join(
            pending.select("id").distinct(), "id", "left_semi"
        ).drop("place")
        matches = _top_matches(prev_matches.union(new_matches).distinct(), wanted)
        round_results.append(matches)
        prev_pending = pending
        pending = drop_completed(
            pending.filter(F.col("class_size") > sample_size), matches
        )
        discard(prev_pending)
        prev_sample_size = sample_size
        sample_size = sample_size * SAMPLE_GROWTH
    discard(entries, smallest_members, active_entries, pending)
    return [
        df.drop("place").withColumn("round", F.lit(n))
        for n, df in enumerate(round_results)
    ]


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    columns = ("id", "size", "sketch", "reach")
    return entries.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _passes_size_filter() -> Column:
    return (F.col("other_size") <= F.col("reach")) & (
        F.col("size") <= F.col("other_reach")
    )


def _smallest_bucket_members(entries: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` smallest members of each bucket, plus the next one flagged ``overflows``.

    Single-member buckets, which are the majority, are excluded.
    """
    order_by = ["other_size", F.desc("other_reach"), "other_id"]
    rank = F.col("place")
    return (
        top_per_group(_with_other_prefix(entries), ["key"], order_by, n + 1)
        .withColumn("members", F.max(rank).over(Window.partitionBy("key")))
        .filter(F.col("members") > 1)
        .withColumn("overflows", rank > n)
        .drop("place", "members")
    )


def _find_candidate_classes(
    active_entries: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``active_entries`` joined to the eligible classes in their buckets, and the members of
    those buckets, each with a pseudorandom sampling position (``turn``) below its class size.
    """
    keys = active_entries.select("key").distinct()
    members = materialize(join_skewed(_with_other_prefix(entries), keys, "key"))
    classes = materialize(
        members.groupBy(*_CANDIDATE_CLASS_KEYS).agg(F.count("*").alias("class_size"))
    )
    position = F.pmod(F.xxhash64("other_id"), "class_size").alias("turn")
    candidates = members.join(classes, _CANDIDATE_CLASS_KEYS).select(
        *_CANDIDATE_CLASS_KEYS, "other_id", "other_sketch", position
    )
    return (
        materialize(active_entries.join(classes, "key").filter(_passes_size_filter())),
        candidates,
    )
