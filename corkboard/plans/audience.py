"""Audience reports on pin categories, followers, downloads and postings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.text import is_http_url
from corkboard.operators.cleaning import clean, cleaned
from corkboard.operators.decoding import decode_postings
from corkboard.operators.hot_keys import split_hot_keys
from corkboard.operators.ordering import top_per_group
from corkboard.operators.quantiles import exact_percentiles
from corkboard.schema import RECORD_ORDER


def summarize_categories(pins: DataFrame) -> DataFrame:
    """Roll up counts, download rate and follower statistics by media type, category and overall."""
    category = F.col("category")
    media_type = F.col("is_image_or_video")
    grain = (
        F.when(F.grouping(category) == 1, "all")
        .when(F.grouping(media_type) == 1, "category")
        .otherwise("media")
    )
    distinct_pins = (
        F.when(grain == "all", F.count_if("first_of_all"))
        .when(grain == "category", F.count_if("first_in_category"))
        .otherwise(F.count_if("first_in_media"))
    )
    # Add a dummy row, excluded from the counts, so empty input still produces a grand total.
    dummy_row = pins.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("counts")
    )
    return (
        clean(pins)
        .withColumn("counts", F.lit(True))
        .unionByName(dummy_row, allowMissingColumns=True)
        .unionByName(_flag_first_pin_rows(pins), allowMissingColumns=True)
        .rollup(category, media_type)
        .agg(
            grain.alias("grain"),
            F.struct(
                F.count_if("counts").alias("row_count"),
                distinct_pins.alias("pins"),
                F.avg(F.col("downloaded").cast("int")).alias("download_rate"),
                F.avg("follower_count").alias("mean_followers"),
                F.max("follower_count").alias("max_followers"),
            ).alias("measures"),
        )
        .select("grain", category, media_type, "measures.*")
        .filter((F.col("row_count") > 0) | (F.col("grain") == "all"))
    )


def _flag_first_pin_rows(pins: DataFrame) -> DataFrame:
    """Flag each pin's first row overall, per category, and per category and media type.

    Counting the flags gives distinct pin counts with a single shuffle of the IDs. A distinct count
    in a rollup would shuffle them once per grain.
    """
    pins_with_id = pins.filter(F.col("unique_id").isNotNull())
    pin_groups = pins_with_id.select("unique_id", "category", "is_image_or_video")
    regular_rows, hot_rows = split_hot_keys(pin_groups, "unique_id", pins.count())
    pin_window = Window.partitionBy("unique_id").orderBy(
        "category", "is_image_or_video"
    )

    def has_changed(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.lag(name).over(pin_window))

    # After deduplication, even a hot key has fewer rows than the final report.
    flagged = regular_rows.union(hot_rows.distinct()).select(
        "category",
        "is_image_or_video",
        (F.row_number().over(pin_window) == 1).alias("first_of_all"),
        has_changed("category").alias("other_category"),
        has_changed("is_image_or_video").alias("other_media"),
    )
    return (
        flagged.withColumn(
            "first_in_category", F.col("first_of_all") | F.col("other_category")
        )
        .withColumn("first_in_media", F.col("first_in_category") | F.col("other_media"))
        .drop("other_category", "other_media")
    )


def top_pins_by_followers(pins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top pins per category, ranked by their maximum follower count in that category."""
    max_followers = (
        pins.filter(F.col("unique_id").isNotNull())
        .groupBy("category", "unique_id")
        .agg(F.max(cleaned("follower_count")).alias("followers"))
        .filter(F.col("followers").isNotNull())
    )
    ranked = top_per_group(
        max_followers, ["category"], [F.desc("followers"), "unique_id"], top_n
    )
    return ranked.select("category", "place", "unique_id", "followers")


def follower_distribution(pins: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of follower counts per category."""
    percentiles = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}
    return exact_percentiles(pins, ["category"], cleaned("follower_count"), percentiles)


def images_to_download(pins: DataFrame) -> DataFrame:
    """Return images whose downloads all failed, with pin count, max followers and save folder."""
    failed = ~F.col("downloaded")
    return (
        clean(pins)
        .filter(is_http_url(F.col("image_src")) & F.col("downloaded").isNotNull())
        .groupBy("image_src")
        .agg(
            F.bool_and(failed).alias("never_fetched"),
            F.count_distinct(F.when(failed, F.col("unique_id"))).alias("pins"),
            F.max(F.when(failed, F.col("follower_count"))).alias("max_followers"),
            F.min(F.when(failed, F.col("save_location"))).alias("save_folder"),
        )
        .filter("never_fetched")
        .drop("never_fetched")
    )


def top_pins_by_post_count(messages: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most posted pins, with their first and last timestamps and follower counts."""
    posting = F.struct(*RECORD_ORDER, cleaned("follower_count").alias("followers"))
    totals = (
        decode_postings(messages, ["follower_count"])
        .select("unique_id", posting.alias("posting"))
        .groupBy("unique_id")
        .agg(
            F.count("*").alias("posts"),
            F.min("posting").alias("first"),
            F.max("posting").alias("last"),
        )
    )
    order = [F.desc("posts"), "unique_id"]
    return (
        totals.orderBy(*order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*order)).alias("place"),
            "unique_id",
            "posts",
            F.col("first.msg_ts").alias("first_ts"),
            F.col("last.msg_ts").alias("last_ts"),
            F.col("first.followers").alias("first_followers"),
            F.col("last.followers").alias("last_followers"),
        )
    )


def daily_novelty(messages: DataFrame, source: DataFrame) -> DataFrame:
    """Count postings, distinct pins and new pins per day, with cumulative source coverage."""
    day = F.col("post_day")
    postings = decode_postings(messages, []).withColumn("post_day", F.to_date("msg_ts"))
    # Union in the source rows as postings with a null day, so each table is scanned once.
    source_ids = source.select("unique_id").filter(F.col("unique_id").isNotNull())
    combined = postings.unionByName(source_ids, allowMissingColumns=True)
    pin_days = combined.groupBy("unique_id", day).count()
    # Every window partition below has at most one row per day.
    pin_window = Window.partitionBy("unique_id")
    daily_counts = (
        pin_days.withColumn("is_new", day == F.min(day).over(pin_window))
        .withColumn("in_source", F.bool_or(day.isNull()).over(pin_window))
        .groupBy(day)
        .agg(
            F.sum("count").alias("posts"),
            F.count("*").alias("pins"),
            F.count_if("is_new").alias("new_pins"),
            F.count_if(F.col("is_new") & F.col("in_source")).alias("covered"),
        )
    )
    cumulative_window = Window.orderBy(day.asc_nulls_first())
    source_pin_count = F.max(F.when(day.isNull(), F.col("pins"))).over(
        cumulative_window
    )
    return (
        daily_counts.withColumn(
            "pins_so_far", F.sum("new_pins").over(cumulative_window)
        )
        .withColumn(
            "source_coverage",
            F.sum("covered").over(cumulative_window) / source_pin_count,
        )
        .filter(day.isNotNull())
        .drop("covered")
    )
