"""Tag tables and reports. A pin's tags are the union of the tags across all of its rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.text import split_tags
from corkboard.operators.baskets import Baskets
from corkboard.operators.centrality import rank_items
from corkboard.operators.cooccurrence import find_frequent_pairs
from corkboard.operators.decoding import decode_postings
from corkboard.operators.hot_keys import split_hot_keys
from corkboard.operators.ordering import top_per_group


def _drop_null_ids(pins: DataFrame) -> DataFrame:
    return pins.filter(F.col("unique_id").isNotNull())


def explode_pin_tags(pins: DataFrame) -> DataFrame:
    """Return one row per ``unique_id`` and ``tag``, with the count of input rows for that pair."""
    return (
        _drop_null_ids(pins)
        .select("unique_id", F.explode(split_tags(F.col("tag_list"))).alias("tag"))
        .groupBy("unique_id", "tag")
        .agg(F.count("*").alias("row_count"))
    )


def tag_baskets(pins: DataFrame) -> Baskets:
    """Build one basket of tags per pin."""
    return Baskets.of(
        _drop_null_ids(pins).select("unique_id", split_tags(F.col("tag_list")))
    )


def store_tag_index(pins: DataFrame, output_path: str) -> DataFrame:
    """Write the output of ``explode_pin_tags`` to a new Parquet table and read it back.

    The table is sorted by tag, so a filter on a single tag skips most of the data. The secondary
    sort on ``unique_id`` still distributes a very common tag across many files.
    """
    index = explode_pin_tags(pins)
    index.orderBy("tag", "unique_id").write.parquet(output_path)
    return pins.sparkSession.read.schema(index.schema).parquet(output_path)


def top_tags_by_category(pins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's ``top_n`` most used tags, with the share of its pins using each."""
    # The null tag is a sentinel that holds the category's total pin count and always ranks first.
    counts = (
        _explode_category_tags(pins)
        .groupBy("category", "tag")
        .agg(F.count("*").alias("pins"))
    )
    ranked = top_per_group(counts, ["category"], [F.desc("pins"), "tag"], top_n + 1)
    share = F.col("pins") / F.max("pins").over(Window.partitionBy("category"))
    return ranked.select(
        "category",
        (F.col("place") - 1).alias("place"),
        "tag",
        "pins",
        share.alias("share"),
    ).filter(F.col("tag").isNotNull())


def _explode_category_tags(pins: DataFrame) -> DataFrame:
    """Return (category, tag) rows for each pin and category: its distinct tags plus a null tag.

    Tag lists are exploded after the shuffle, so each id is shuffled once per row instead of once
    per tag. Only hot keys are exploded first, which distributes their rows across tasks.
    """

    def explode_with_null_tag(tags: Column) -> Column:
        return F.explode(F.array_append(tags, None)).alias("tag")

    regular_pins, hot_pins = split_hot_keys(
        _drop_null_ids(pins), "unique_id", pins.count()
    )
    # A window sorts the rows once. A grouped collect_set sorts on both sides of the shuffle.
    pin_window = Window.partitionBy("unique_id", "category").orderBy("tag_list")
    unbounded_window = pin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected = regular_pins.select(
        "category",
        F.row_number().over(pin_window).alias("row_no"),
        F.collect_set("tag_list").over(unbounded_window).alias("tag_lists"),
    ).filter(F.col("row_no") == 1)
    distinct_tags = F.array_distinct(F.flatten(F.transform("tag_lists", split_tags)))
    hot_exploded = hot_pins.select(
        "category", "unique_id", explode_with_null_tag(split_tags(F.col("tag_list")))
    )
    hot_tags = hot_exploded.distinct().drop("unique_id")
    return collected.select(
        "category", explode_with_null_tag(distinct_tags)
    ).unionByName(hot_tags)


def top_trending_tags(messages: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's ``top_n`` tags by day-over-day increase in distinct posted pins."""
    daily_counts = (
        decode_postings(messages, ["tag_list"])
        .withColumn("tag", F.explode(split_tags(F.col("tag_list"))))
        .groupBy(F.to_date("msg_ts").alias("post_day"), "tag")
        .agg(F.count_distinct("unique_id").alias("pins"))
    )
    prev_day_window = (
        Window.partitionBy("tag").orderBy(F.unix_date("post_day")).rangeBetween(-1, -1)
    )
    trending = (
        daily_counts.withColumn(
            "pins_before", F.coalesce(F.sum("pins").over(prev_day_window), F.lit(0))
        )
        .withColumn("gain", F.col("pins") - F.col("pins_before"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_per_group(trending, ["post_day"], [F.desc("gain"), "tag"], top_n)
    return ranked.select("post_day", "place", "tag", "pins", "pins_before", "gain")


def compute_tag_cooccurrence(pins: DataFrame, min_pins: int = 3) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_pins`` pins, with their lift."""
    return find_frequent_pairs(tag_baskets(pins), min_pins).toDF(
        "tag_a", "tag_b", "pins", "lift"
    )


def compute_tag_pagerank(pins: DataFrame) -> DataFrame:
    """Compute each tag's PageRank and degree in the tag co-occurrence graph."""
    return rank_items(tag_baskets(pins)).withColumnRenamed("item", "tag")
