"""Reprocessing from the topic: full rebuilds, single-day backfills and replay from a timestamp."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.times import timestamp_ntz_literal
from corkboard.operators.cleaning import clean, curate
from corkboard.operators.decoding import decode_messages
from corkboard.schema import CURATED_FIELDS, MESSAGE_SCHEMA
from corkboard.sources.outputs import DailyTable, empty_dataframe
from corkboard.sources.topic import at_or_after


def curated_table(spark: SparkSession, location: str) -> DailyTable:
    """Return the curated pins table, partitioned by ``post_day``."""
    schema = _curate_by_day(empty_dataframe(spark, MESSAGE_SCHEMA)).schema
    return DailyTable(spark, location, schema, "post_day")


def rebuild(messages: DataFrame, location: str, day: date | None = None) -> DailyTable:
    """Overwrite the curated partition for ``day``, or for every day with records if omitted."""
    if day is not None:
        midnight = datetime.combine(day, time())
        start = timestamp_ntz_literal(midnight)
        end = timestamp_ntz_literal(midnight + timedelta(days=1))
        messages = messages.filter((F.col("msg_ts") >= start) & (F.col("msg_ts") < end))
    curated = _curate_by_day(messages)
    table = DailyTable(messages.sparkSession, location, curated.schema, "post_day")
    if day is None:
        table.replace_days(curated)
    else:
        table.replace_day(curated, day)
    return table


def replay_from(messages: DataFrame, start: datetime) -> DataFrame:
    """Return the cleaned records a consumer would read after seeking to ``start``.

    Each partition resumes at its first offset with a timestamp at or after ``start``. Late messages
    at higher offsets are included, even if their timestamps precede ``start``.
    """
    starting_offsets = (
        messages.filter(F.col("msg_ts") >= timestamp_ntz_literal(start))
        .groupBy("msg_partition")
        .agg(F.min("msg_offset"))
        .collect()
    )
    return clean(decode_messages(messages.filter(at_or_after(dict(starting_offsets)))))


def _curate_by_day(messages: DataFrame) -> DataFrame:
    records = decode_messages(messages, CURATED_FIELDS)
    return curate(
        records.withColumn("post_day", F.to_date("msg_ts")), keep=["post_day"]
    )
