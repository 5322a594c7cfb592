"""Reports on rejected, lost, duplicate and late records across the endpoint, topic and archive."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.json_text import is_json, decode_utf8
from corkboard.functions.times import floor_time, millis_between
from corkboard.operators.decoding import decode_objects, decode_postings, with_records
from corkboard.operators.ordering import integer_slices, with_preceding_max
from corkboard.operators.quantiles import exact_percentiles
from corkboard.operators.validation import is_accepted, validate_bodies
from corkboard.schema import MESSAGE_POSITION, PIN_FIELDS
from corkboard.sources.archive import DOCUMENT_PATTERN, key_matches
from corkboard.workspace import materialize

# Inclusive upper bound of each lateness band, in milliseconds.
LATENESS_BANDS = {"on_time": 0, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def summarize_rejections(requests: DataFrame) -> DataFrame:
    """Count rejected requests by day, field and reason, with their share of the day's requests."""
    # Append a null fault to every request to compute the daily total in the same pass.
    faults = F.explode(F.array_append("faults", None)).alias("fault")
    is_total = F.col("fault").isNull()
    daily_total = F.max(F.when(is_total, F.col("requests"))).over(
        Window.partitionBy("request_day")
    )
    return (
        validate_bodies(requests)
        .select(F.to_date("received_at").alias("request_day"), "request_id", faults)
        .groupBy("request_day", "fault")
        .agg(
            F.count("*").alias("requests"),
            F.min("request_id").alias("first_request_id"),
        )
        .withColumn("share", F.col("requests") / daily_total)
        .filter(~is_total)
        .select("request_day", "fault.*", "requests", "share", "first_request_id")
    )


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that decoding drops or leaves incomplete, with their raw payload.

    ``reason`` is no_value, malformed, no_records or incomplete. For incomplete messages,
    ``null_fields`` lists the fields that are null in at least one record.
    """
    size = F.coalesce(F.length("msg_value"), F.lit(0))
    missing = [
        F.when(F.exists(f"records.{name}", F.isnull), name)
        for name in sorted(PIN_FIELDS)
    ]
    null_fields = F.concat_ws(",", *missing)
    has_records = F.size("records") > 0
    reason = (
        F.when(has_records, "incomplete")
        .when(size == 0, "no_value")
        .when(is_json(decode_utf8(F.col("msg_value"))), "no_records")
        .otherwise("malformed")
    )
    return (
        with_records(messages, "msg_value")
        .withColumns({"reason": reason, "null_fields": null_fields, "size_bytes": size})
        .filter(~has_records | (F.col("null_fields") != ""))
        .select(
            *MESSAGE_POSITION,
            "reason",
            "null_fields",
            "size_bytes",
            "msg_ts",
            "msg_value",
        )
    )


def quarantine_dead_letters(messages: DataFrame, location: str) -> DataFrame:
    """Write the output of ``find_dead_letters`` to a new table and return that table."""
    dead_letters = find_dead_letters(messages)
    dead_letters.write.parquet(location)
    return messages.sparkSession.read.schema(dead_letters.schema).parquet(location)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps before and after each gap."""
    offset = F.col("msg_offset")
    prev_offset = F.col("earlier.msg_offset")
    return (
        _with_preceding_partition_max(messages, F.struct("msg_offset", "msg_ts"))
        .filter(offset - prev_offset > 1)
        .select(
            "msg_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing_offsets"),
            F.col("earlier.msg_ts").alias("ts_before"),
            F.col("msg_ts").alias("ts_after"),
        )
    )


def summarize_lateness(messages: DataFrame) -> DataFrame:
    """Count messages per partition and lateness band.

    Lateness is measured from the maximum timestamp at earlier offsets in the partition. The counts
    show how many messages a given watermark delay would drop.
    """
    late_ms = millis_between(F.col("msg_ts"), F.greatest("earlier", "msg_ts"))
    bands = [
        F.when(F.col("late_ms") <= limit, name)
        for name, limit in LATENESS_BANDS.items()
    ]
    return (
        _with_preceding_partition_max(messages, F.col("msg_ts"))
        .withColumn("late_ms", late_ms)
        .groupBy("msg_partition", F.coalesce(*bands, F.lit("longer")).alias("band"))
        .agg(F.count("*").alias("messages"), F.max("late_ms").alias("max_late_ms"))
    )


def _with_preceding_partition_max(messages: DataFrame, value: Column) -> DataFrame:
    return with_preceding_max(
        messages.select(*MESSAGE_POSITION, "msg_ts"),
        "earlier",
        value,
        keys=["msg_partition"],
        slices=integer_slices(F.col("msg_offset")),
        order="msg_offset",
    )


def reconcile(
    requests: DataFrame, messages: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return pins whose accepted, published and archived record counts do not all match.

    A negative surplus means data loss at that stage; a positive one means duplicates or records
    from another producer.
    """
    stages = {
        "accepted": validate_bodies(requests).filter(is_accepted()),
        "published": decode_postings(messages, []),
        "archived": decode_objects(
            objects.filter(key_matches(DOCUMENT_PATTERN)), ["unique_id"]
        ),
    }
    stage_dfs = (
        stages[name].select("unique_id", F.lit(name).alias("stage")) for name in stages
    )
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .filter(F.col("unique_id").isNotNull())
        .groupBy("unique_id")
        .agg(*(F.count_if(F.col("stage") == name).alias(name) for name in stages))
        .withColumn("topic_surplus", F.col("published") - F.col("accepted"))
        .withColumn("archive_surplus", F.col("archived") - F.col("published"))
        .filter((F.col("topic_surplus") != 0) | (F.col("archive_surplus") != 0))
    )


def summarize_archiving_delay(messages: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute daily percentiles of the delay from a pin's latest posting to a record's archival.

    Records with no prior posting of the same pin are counted as ``unmatched``.
    """
    percentiles = exact_percentiles(
        _with_latest_posting(messages, objects).withColumn(
            "archive_day", F.to_date("at")
        ),
        ["archive_day"],
        millis_between(F.col("posted_at"), F.col("at")),
        {"median_ms": 50, "p99_ms": 99, "max_ms": 100},
        weight=F.col("archived"),
    )
    return percentiles.select(
        "archive_day",
        (F.col("known") + F.col("not_known")).alias("records"),
        F.col("not_known").alias("unmatched"),
        "median_ms",
        "p99_ms",
        "max_ms",
    )


def _with_latest_posting(messages: DataFrame, objects: DataFrame) -> DataFrame:
    """As-of join archived records to postings, using a running maximum per pin over their union.

    For a hot key, an equi-join on the pin ID would pair every posting with every archived record.
    """
    postings = decode_postings(messages, []).select(
        "unique_id", F.col("msg_ts").alias("at"), F.lit(False).alias("in_archive")
    )
    archived = decode_objects(objects, ["unique_id"]).select(
        "unique_id", F.col("modified_at").alias("at"), F.lit(True).alias("in_archive")
    )
    # With one row per pin and timestamp, clock resolution bounds the size of a pin's hourly slice.
    timeline = (
        postings.unionByName(archived)
        .groupBy("unique_id", "at")
        .agg(
            F.count_if("in_archive").alias("archived"),
            F.max(F.when(~F.col("in_archive"), F.col("at"))).alias("posted_at"),
        )
    )
    matched = with_preceding_max(
        materialize(timeline),
        "posted_before",
        F.col("posted_at"),
        keys=["unique_id"],
        slices=[floor_time(F.col("at"), timedelta(hours=1))],
        order="at",
    )
    latest_posted_at = F.coalesce("posted_at", "posted_before").alias("posted_at")
    return matched.filter(F.col("archived") > 0).select(
        "at", "archived", latest_posted_at
    )
