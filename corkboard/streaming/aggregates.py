"""Persisted streaming aggregations over the topic. All use map-side partial aggregation."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.cleaners import PLACEHOLDERS, parse_count
from corkboard.functions.text import split_tags
from corkboard.functions.times import floor_time
from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import (
    decode_messages,
    decode_postings,
    pin_schema,
    with_records,
)
from corkboard.schema import PIN_FIELDS, RECORD_ORDER
from corkboard.streaming.runner import StreamJob, start_upserting


def start_category_counts(
    messages: DataFrame, location: str, follow: bool = False
) -> StreamJob:
    """Aggregate post, downloaded post and follower totals by hour and category."""
    counts = (
        clean(decode_messages(messages, ["category", "downloaded", "follower_count"]))
        .groupBy(_hour_start(), "category")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("downloaded").alias("downloaded_posts"),
            F.sum("follower_count").alias("follower_sum"),
        )
    )
    return start_upserting(counts, ["hour_start", "category"], location, follow)


def start_tag_windows(
    messages: DataFrame,
    location: str,
    follow: bool = False,
    length: str = "6 hours",
    step: str = "2 hours",
    min_posts: int = 3,
) -> StreamJob:
    """Count posts per tag over sliding windows, emitting a row once it reaches ``min_posts``."""
    counts = (
        decode_messages(messages, ["tag_list"])
        .select("msg_ts", F.explode(split_tags(F.col("tag_list"))).alias("tag"))
        .groupBy(F.window("msg_ts", length, step), "tag")
        .agg(F.count("*").alias("posts"))
        .filter(F.col("posts") >= min_posts)
        .select("window.start", "window.end", "tag", "posts")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )
    return start_upserting(counts, ["window_start", "tag"], location, follow)


def start_quality_monitor(
    messages: DataFrame, location: str, follow: bool = False
) -> StreamJob:
    """Track hourly volume, undecodable messages, placeholders and unparseable follower counts."""

    def has_placeholder(record: Column) -> Column:
        return reduce(
            operator.or_, (record[name] == text for name, text in PLACEHOLDERS.items())
        )

    def has_unparsed_count(record: Column) -> Column:
        return (
            record["follower_count"].isNotNull()
            & parse_count(record["follower_count"]).isNull()
        )

    metrics = (
        with_records(
            messages, "msg_value", pin_schema([*PLACEHOLDERS, "follower_count"])
        )
        .groupBy(_hour_start())
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("size_bytes"),
            F.count_if(F.size("records") == 0).alias("dropped_messages"),
            F.sum(F.size("records")).alias("records"),
            F.sum(F.size(F.filter("records", has_placeholder))).alias(
                "placeholder_records"
            ),
            F.sum(F.size(F.filter("records", has_unparsed_count))).alias(
                "unparsed_followers"
            ),
        )
    )
    return start_upserting(metrics, ["hour_start"], location, follow)


def start_latest_pins(
    messages: DataFrame, location: str, follow: bool = False
) -> StreamJob:
    """Maintain the latest cleaned record, its timestamp and the post count for each pin.

    Records are ordered by event time, so a late-arriving message never overwrites a newer one.
    """
    cols = [name for name in PIN_FIELDS if name != "unique_id"]
    latest_pins = (
        clean(decode_postings(messages))
        .groupBy("unique_id")
        .agg(
            F.max(F.struct(*RECORD_ORDER, *cols)).alias("newest"),
            F.count("*").alias("posts"),
        )
        .select("unique_id", "newest.*", "posts")
        .select(*PIN_FIELDS, F.col("msg_ts").alias("last_ts"), "posts")
    )
    return start_upserting(latest_pins, ["unique_id"], location, follow)


def start_burst_detection(
    messages: DataFrame,
    location: str,
    follow: bool = False,
    gap: timedelta = timedelta(minutes=30),
    min_posts: int = 3,
) -> StreamJob:
    """Detect bursts of at least ``min_posts`` posts of a pin, each within ``gap`` of the last.

    The stream aggregates by pin and time bucket of length ``gap``. A bucket cannot span two bursts,
    so sessionization only merges adjacent buckets on read. Unlike a session window, this spreads a
    hot key across tasks and needs no retraction when a late post merges two bursts.
    """
    buckets = (
        decode_postings(messages, [])
        .groupBy("unique_id", floor_time(F.col("msg_ts"), gap).alias("period"))
        .agg(
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.count("*").alias("posts"),
        )
    )
    job = start_upserting(buckets, ["unique_id", "period"], location, follow)
    return job.viewed_as(
        lambda df: _merge_sessions(df, gap).filter(F.col("posts") >= min_posts)
    )


def _merge_sessions(buckets: DataFrame, gap: timedelta) -> DataFrame:
    pin_window = Window.partitionBy("unique_id").orderBy("period")
    return (
        buckets.withColumn(
            "silence", F.col("first_ts") - F.lag("last_ts").over(pin_window)
        )
        .withColumn(
            "burst_no", F.count_if(F.col("silence") > F.lit(gap)).over(pin_window)
        )
        .groupBy("unique_id", "burst_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("posts").alias("posts"),
        )
        .drop("burst_no")
    )


def _hour_start() -> Column:
    return floor_time(F.col("msg_ts"), timedelta(hours=1)).alias("hour_start")
